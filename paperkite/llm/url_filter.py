"""Allowlist and blocklist filtering by host and path, without joining pages to rules.

A rule's key is its host concatenated with its path. Each URL generates one candidate key per rule
shape (host label count, path length): a host suffix followed by a path prefix. The distinct
candidate keys of the corpus form the universe of two Bloom filter cascades, one per verdict, which
are probed in a plain projection. Only Spark SQL functions are used.
"""

import json
import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.llm.bloom_cascade import Cascade
from paperkite.session import materialize, short_lived_tables

ALLOW, BLOCK = "allow", "block"

# Number of matching rules evaluated per pass over the pages. Each takes under 8 bytes.
RULES_PER_PASS = 2_000_000


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on each page's ``url``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``, and any number of rows. A rule
    matches its host and all subdomains if its path is a prefix of the page's path. Rule paths must
    be empty, null or start with a slash. The longest rule wins, with ties broken by the longer
    host; if rules conflict, block wins. Rules without a host or a valid verdict are ignored.

    If no rule matches, ``rule`` is null and the verdict is ``default``. A null URL, or one without
    ``://``, has an empty host and path. Every row is classified, including duplicates and URLs of
    any length, and empty input returns no rows. Existing columns with one of the four output names
    are overwritten; others are preserved. ``pages`` is read twice and must not change in between.
    """
    rule_keys = _build_rule_keys(rules)
    # One shape per distinct (label count, path length), regardless of how many rules share it.
    shapes = [
        tuple(shape)
        for shape in rule_keys.select("labels", "path_length").distinct().collect()
    ]
    url = F.col("url")
    # The rule column holds the best match so far as a struct until the final projection.
    no_match = F.lit(None).cast(
        "struct<length: int, host_length: int, key: string, verdict: string>"
    )
    classified = pages.withColumns(
        {"host": url_host(url), "path": url_path(url), "rule": no_match}
    )
    candidate_keys = _build_candidate_keys(F.col("host"), F.col("path"), shapes)
    passes = _build_filter_cascades(
        classified.select(F.explode(candidate_keys).alias("key")),
        rule_keys,
        rules_per_pass,
    )
    for pass_index, cascades in enumerate(passes):
        classified = materialize(classified) if pass_index else classified
        classified = classified.withColumn(
            "rule", F.greatest("rule", _longest_matching_rule(candidate_keys, cascades))
        )
    best_match = F.col("rule")
    return classified.withColumns(
        {
            "rule": best_match["key"],
            "verdict": F.coalesce(best_match["verdict"], F.lit(default)),
        }
    )


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (host != "") & path.rlike("^(/|$)") & F.col("verdict").isin(ALLOW, BLOCK)
    return rules.where(is_valid).select(
        F.concat(host, path).alias("key"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        "verdict",
    )


def _build_candidate_keys(
    host: Column, path: Column, shapes: list[tuple[int, int]]
) -> Column:
    def build_key(shape: Column) -> Column:
        domain = F.call_function("substring_index", host, F.lit("."), -shape[0])
        return F.concat(domain, F.left(path, shape[1]))

    shapes_literal = F.from_json(F.lit(json.dumps(shapes)), "array<array<int>>")
    return F.array_distinct(F.transform(shapes_literal, build_key))


def _build_filter_cascades(
    candidate_keys: DataFrame, rule_keys: DataFrame, rules_per_pass: int
) -> Iterator[dict[str, Cascade]]:
    """Lazily build one cascade per verdict for each pass. Unmatched rules take no space."""
    block_flags = rule_keys.groupBy("key").agg(
        F.bool_or(F.col("verdict") == BLOCK).alias("blocks")
    )
    universe = materialize(candidate_keys.distinct().join(block_flags, "key", "left"))
    num_passes = math.ceil(
        universe.where(F.col("blocks").isNotNull()).count() / rules_per_pass
    )

    def build_cascade(pass_index: int, verdict: str) -> Cascade:
        in_pass = F.pmod(F.xxhash64("key"), F.lit(num_passes)) == pass_index
        is_member = in_pass & F.col("blocks").eqNullSafe(verdict == BLOCK)
        with short_lived_tables():
            return Cascade.of(universe.select("key", is_member.alias("listed")))

    return (
        {v: build_cascade(pass_index, v) for v in (ALLOW, BLOCK)}
        for pass_index in range(num_passes)
    )


def _longest_matching_rule(
    candidate_keys: Column, cascades: dict[str, Cascade]
) -> Column:
    def match_key(key: Column) -> Column:
        sort_fields = (
            F.length(key).alias("length"),
            F.length(F.substring_index(key, "/", 1)).alias("host_length"),
            key.alias("key"),
        )
        return F.coalesce(
            *(
                F.when(
                    cascade.contains(key),
                    F.struct(*sort_fields, F.lit(verdict).alias("verdict")),
                )
                for verdict, cascade in cascades.items()
            )
        )

    return F.array_max(F.transform(candidate_keys, match_key))
