"""Test the Bloom filter cascade against exact membership and URL verdicts against brute-force matching."""

import random
import re

import pytest
from pyspark.sql import functions as F

from paperkite.llm import queries
from paperkite.llm.bloom_cascade import Cascade
from paperkite.llm.url_filter import classify_urls
from tests.helpers import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)

RULE_SCHEMA = "host string, path string, verdict string"


def make_pages_df(spark, urls):
    return make_df(
        spark, "url string, rule int, key string", [(url, 1, "kept") for url in urls]
    )


def test_cascade_is_exact_over_universe_and_uses_few_bytes_per_key(spark):
    key = F.col("id").cast("string").alias("key")
    universe_df = spark.range(200_000).select(
        key, (F.col("id") % 40 == 0).alias("listed")
    )
    cascade = Cascade.of(universe_df)
    assert len(cascade.levels) > 1 and cascade.bits < 32 * 5_000
    assert universe_df.where(
        cascade.contains(F.col("key")) != F.col("listed")
    ).isEmpty()


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = [
        (None, "", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("http://", "", "", None, "allow"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?x=/", "a.net", "", None, "allow"),
        ("http://NET/", "net", "/", "net/", "block"),
        (
            "http://É.Example.NET/en/a?b#c",
            "É.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        (
            "x://example.com/de/\n://b",
            "example.com",
            "/de/\n://b",
            "example.com/de/",
            "block",
        ),
        (
            f"s://{'a.' * 50_000}org/fr/",
            f"{'a.' * 50_000}org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
    ] * 2
    pages_df = make_pages_df(spark, [url for url, *_ in expected])
    classified_df = classify_urls(
        pages_df, make_df(spark, RULE_SCHEMA, queries.URL_RULES)
    )
    assert_same_rows(
        collect_sorted_tuples(classified_df, "url", "host", "path", "rule", "verdict"),
        expected,
    )
    assert {row["key"] for row in collect_dicts(classified_df)} == {"kept"}


@pytest.mark.parametrize("rules_per_pass", [10**6, 150])
def test_verdicts_match_brute_force_with_many_rules(spark, rules_per_pass):
    rng = random.Random(5)

    def sample_host_and_path(num_labels, num_segments):
        host = ".".join(rng.choices("abcde", k=num_labels))
        return host, "/".join(["", *rng.choices("xy", k=num_segments)])

    rules = [
        (
            *sample_host_and_path(rng.randint(2, 4), rng.randint(0, 3)),
            rng.choice(["allow", "block"]),
        )
        for _ in range(300)
    ]
    url_parts = [
        sample_host_and_path(rng.randint(1, 5), rng.randint(0, 4)) for _ in range(3000)
    ]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                rule_host + path_prefix,
                verdict,
            )
            for rule_host, path_prefix, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        expected.append(
            (host, path, *max(matching_rules, default=(None, "block"))[-2:])
        )
    pages_df = make_pages_df(
        spark, [f"https://{host}{path}" for host, path in url_parts]
    )
    rules_df = make_df(
        spark, RULE_SCHEMA, [*rules, (None, "/", "allow"), ("a", None, None)]
    )
    classified_df = classify_urls(pages_df, rules_df, "block", rules_per_pass)
    assert_same_rows(
        collect_sorted_tuples(classified_df, "host", "path", "rule", "verdict"),
        expected,
    )


def test_handles_empty_tables(spark):
    assert classify_urls(
        make_pages_df(spark, []), make_df(spark, RULE_SCHEMA, queries.URL_RULES)
    ).isEmpty()
    classified_df = classify_urls(
        make_pages_df(spark, ["http://a.net/"]), make_df(spark, RULE_SCHEMA, [])
    )
    assert collect_sorted_tuples(classified_df, "rule", "verdict") == [(None, "allow")]


def test_query_matches_reference_sql_without_joins_or_python_udfs(spark, data_dir):
    result_df = queries.classify_page_urls(spark, data_dir)
    assert not re.search(
        "Join|Exchange|Python|Arrow|html", get_physical_plan(result_df)
    )
    assert_same_rows(
        collect_dicts(result_df),
        run_sql(data_dir, queries.URL_VERDICTS_SQL).to_pylist(),
    )


def test_very_long_url_is_classified_without_truncation(spark):
    host = "a." * 100_000 + "example.com"
    path = "/de/" + "x" * 1_000_000
    rules_df = make_df(spark, RULE_SCHEMA, queries.URL_RULES)
    classified_df = classify_urls(
        make_pages_df(spark, [f"https://{host}{path}?q"]), rules_df
    )
    assert collect_sorted_tuples(classified_df, "host", "path", "verdict") == [
        (host, path, "block")
    ]
