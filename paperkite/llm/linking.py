"""Shared utilities for operators that cluster documents by Jaccard similarity of shingle sets.

Documents with identical sets map to a single *node*, so exact duplicates add no further cost.
Candidates come from *postings*, an inverted index in which nodes that share a key may be linked.
Connected components are computed without verifying every candidate pair, since a pair within one
component cannot change the result.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperkite.functions.numbers import total
from paperkite.llm import documents
from paperkite.llm.batches import Batches, map_partitions, run_start_mask
from paperkite.llm.documents import TEXT_KEY
from paperkite.operators.components import connected_components
from paperkite.operators.joins import broadcast_if_small, skew_aware_join
from paperkite.session import materialize

PAIR_COLUMNS = ["node", "other_node"]

# Filters candidate pairs to those that meet the similarity threshold.
PairVerifier = Callable[[DataFrame], DataFrame]
# Yields, for each set in a batch: its size, its keys, and numeric arrays aligned with the keys.
KeyIterator = Iterator[tuple[int, *tuple[np.ndarray, ...]]]

# Above this average pool size, merging components first is cheaper than verifying all pairs.
_LARGE_POOL_THRESHOLD = 16
_POSTINGS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class Similarity:
    """Link sets of ``shingle_words``-word shingles with Jaccard similarity >= ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(f"impossible settings: {self}")

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, to avoid rounding errors on borderline pairs."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def reached(self, overlap, size, other_size):
        """Check whether an overlap meets the threshold. Accepts scalars, arrays or columns."""
        numerator, denominator = self.ratio
        return denominator * overlap >= numerator * (size + other_size - overlap)


class DistinctSets:
    """Deduplicate keyed texts into nodes, using each profile's ``size`` and ``fingerprint``."""

    def __init__(self, texts: DataFrame, profiles: DataFrame) -> None:
        self._texts = texts
        self.profiles = materialize(
            profiles.withColumn("node", F.monotonically_increasing_id())
        )
        sort_key = F.struct(F.isnull("doc_id").alias("nameless"), *TEXT_KEY, "node")
        self.firsts = materialize(
            self.profiles.where("size > 0")
            .groupBy("fingerprint")
            .agg(F.min(sort_key).alias("first"))
            .select("fingerprint", "first.node", "first.doc_id", "first.checksum")
        )

    def nodes(self) -> DataFrame:
        """Return the profile of each distinct non-empty set."""
        return self.profiles.join(self.firsts, "node", "semi")

    def members(self) -> DataFrame:
        """Return every input row with its set's node (null for empty sets) and minimum id."""
        set_ids = self.firsts.select(
            "fingerprint", "node", F.col("doc_id").alias("set_id")
        )
        return skew_aware_join(
            self.profiles.drop("node"), set_ids, "fingerprint"
        ).select(
            *TEXT_KEY,
            "node",
            F.col("size").alias("n_shingles"),
            F.coalesce("set_id", "doc_id").alias("set_id"),
        )

    def texts_of(self, nodes: DataFrame) -> DataFrame:
        """Return one ``text`` per requested ``node``, without shuffling the other texts."""
        requested = self.firsts.join(nodes.select("node").distinct(), "node", "semi")
        keys = materialize(requested.select("node", *TEXT_KEY))
        matched = documents.join_texts(self._texts, keys)
        return matched.select("node", "text").dropDuplicates(["node"])

    def named_groups(self, components: DataFrame) -> DataFrame:
        """Return every input row with ``n_shingles`` and the minimum id in its component."""
        with_ids = components.join(self.firsts, "node")
        min_ids = with_ids.groupBy("component").agg(F.min("doc_id").alias("first"))
        labels = skew_aware_join(components, min_ids, "component").select(
            "node", "first"
        )
        return skew_aware_join(self.members(), labels, "node").select(
            *TEXT_KEY, "n_shingles", F.coalesce("first", "set_id").alias("component_id")
        )


@dataclass(frozen=True)
class PooledCandidates:
    """Candidate pairs in compact form: each row matches a posting to a pool of ``pooled`` postings.

    Postings in a pool are equal on every column the filters use, so a posting list dominated by
    one component needs few comparisons.
    """

    rows: DataFrame
    pooled: DataFrame

    def counts(self) -> tuple[int, int]:
        """Return the number of posting-to-pool matches and the number of pairs they expand to."""
        return tuple(self.rows.agg(F.count("*"), total("other_sets")).first())

    def first_pairs(self) -> DataFrame:
        """Return one representative pair for each node and each component it matches."""
        best_match = F.min_by("other_first", F.struct("other_position", "other_first"))
        pairs = self.rows.groupBy("node", "other_component").agg(
            best_match.alias("other_node")
        )
        return pairs.drop("other_component")

    def all_pairs(self) -> DataFrame:
        join_keys = rename_as_other(self.pooled.drop("node"), "key").columns
        pairs = skew_aware_join(
            self.rows, rename_as_other(self.pooled, "key"), join_keys, "inner"
        )
        return pairs.select(PAIR_COLUMNS).distinct()


@dataclass(frozen=True)
class Postings:
    """An inverted index with columns ``key``, ``node``, ``size`` and ``position``.

    Linked sets share some key at which ``position`` shingles of each are absent from the other.
    At that key they also satisfy ``sieve``, a filter on additional columns and their ``other_``
    counterparts.
    """

    rows: DataFrame
    similarity: Similarity
    sieve: Column | None = None

    def central_pairs(self) -> DataFrame:
        """Pair each set with a likely match: the most frequent leader of its posting lists.

        A list's leader is the set with the lowest position, and thus the fewest rare shingles.
        """
        leaders = self.rows.groupBy("key").agg(
            F.min(F.struct("position", "node", "size")).alias("leader")
        )
        with_leaders = skew_aware_join(
            self.rows, rename_as_other(leaders.select("key", "leader.*"), "key"), "key"
        )
        candidates = with_leaders.where(
            (F.col("node") != F.col("other_node")) & self._has_room()
        )
        top_leader = F.max(F.struct("count", "other_node"))["other_node"]
        return (
            candidates.groupBy(PAIR_COLUMNS)
            .count()
            .groupBy("node")
            .agg(top_leader.alias("other_node"))
        )

    def meetings(self, components: DataFrame) -> PooledCandidates:
        """Return all candidate pairs whose nodes are not yet in the same ``component``."""
        postings = materialize(with_components(self.rows, components))
        indexed = postings.where(self._is_indexed())
        pools = indexed.groupBy(indexed.drop("node").columns).agg(
            F.min("node").alias("first"), F.count("*").alias("sets")
        )
        is_ordered = F.struct("other_size", "other_component") < F.struct(
            "size", "component"
        )
        is_unconnected = F.col("component") != F.col("other_component")
        matches = skew_aware_join(
            postings, rename_as_other(pools, "key"), "key", "inner"
        )
        if self.sieve is not None:
            matches = matches.where(self.sieve)
        return PooledCandidates(
            materialize(matches.where(is_ordered & is_unconnected & self._has_room())),
            indexed,
        )

    def crowd(self, components: DataFrame, max_components: int) -> DataFrame | None:
        """Return the nodes of small components that are posted under a hot key, or None.

        Here a key is hot if it indexes more than ``max_components`` small components.
        """
        indexed = self.rows.where(self._is_indexed())
        frequent_keys = materialize(
            indexed.groupBy("key").count().where(F.col("count") > max_components)
        )
        if not (key_count := frequent_keys.count()):
            return None
        postings = skew_aware_join(
            self.rows,
            broadcast_if_small(frequent_keys.select("key"), key_count),
            "key",
            "semi",
        )
        large_components = (
            components.groupBy("component")
            .count()
            .where(F.col("count") > max_components)
        )
        small_component_postings = materialize(
            skew_aware_join(
                with_components(postings, components),
                large_components,
                "component",
                "anti",
            )
        )
        component_counts = (
            small_component_postings.where(self._is_indexed())
            .groupBy("key")
            .agg(F.count_distinct("component"))
        )
        hot_keys = component_counts.toDF("key", "groups").where(
            F.col("groups") > max_components
        )
        nodes = materialize(
            skew_aware_join(small_component_postings, hot_keys, "key", "semi")
            .select("node")
            .distinct()
        )
        return None if nodes.isEmpty() else nodes

    def components(
        self,
        components: DataFrame,
        verify: PairVerifier,
        settled: DataFrame | None = None,
    ) -> DataFrame:
        """Merge the given components using every link found among the postings.

        While candidates connect large components, a few representative pairs are verified first.
        The last pass verifies all pairs still unconnected, except those among ``settled`` nodes.
        """
        previous_pair_count = math.inf
        while True:
            candidates = self.meetings(
                components
                if settled is None
                else _collapse_settled_components(components, settled)
            )
            match_count, pair_count = candidates.counts()
            if not pair_count:
                return components
            if (
                not _LARGE_POOL_THRESHOLD * match_count
                < pair_count
                < previous_pair_count / 2
            ):
                return merge_components(components, verify(candidates.all_pairs()))
            components = merge_components(components, verify(candidates.first_pairs()))
            previous_pair_count = pair_count

    def _is_indexed(self) -> Column:
        """Prefix filter: check whether a posting can still link to a set of equal or larger size."""
        size = F.col("size")
        return self.similarity.reached(size - F.col("position"), size, size)

    def _has_room(self) -> Column:
        max_overlap = F.expr("least(size - position, other_size - other_position)")
        return self.similarity.reached(max_overlap, F.col("size"), F.col("other_size"))


def _collapse_settled_components(
    components: DataFrame, settled: DataFrame
) -> DataFrame:
    """Collapse all components that contain only settled nodes into a single component."""
    unsettled = components.join(settled, "node", "anti").select("component").distinct()
    unchanged = skew_aware_join(components, unsettled, "component", "semi")
    return materialize(
        unchanged.union(
            settled.join(unchanged, "node", "anti").select("node", F.lit(-1))
        )
    )


def build_shared_postings(
    sets: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], KeyIterator],
    value_columns: Sequence[str] = ("position",),
) -> DataFrame:
    """Return ``key``, ``node``, ``size`` and ``position`` for each key shared by multiple sets.

    ``value_columns`` names the numeric arrays that accompany the keys; ``position`` defaults to 0
    if not listed. A key repeated within a chunk is already known to be shared, so only one of its
    rows is grouped with those from other chunks. The rest are salted to avoid skew, so a hot key
    collects just one row per chunk.
    """

    def build_postings(chunk: list[tuple]) -> dict:
        nodes, sizes, key_arrays, *value_arrays = zip(*chunk)
        keys = np.concatenate(key_arrays)
        lengths = np.array(list(map(len, key_arrays)))
        sort_order = np.argsort(keys)
        is_first, is_unique = np.empty((2, len(keys)), bool)
        is_first[sort_order] = run_start_mask(keys[sort_order])
        is_unique[sort_order] = is_first[sort_order] & np.roll(is_first[sort_order], -1)
        return {
            "key": keys,
            "node": np.repeat(nodes, lengths),
            "size": np.repeat(sizes, lengths),
            "first": is_first,
            "alone": is_unique,
            **dict(zip(value_columns, map(np.concatenate, value_arrays))),
        }

    def explode_keys(batches: Batches) -> Iterator[dict]:
        chunk, posting_count = [], 0
        for batch in batches:
            for node, (size, keys, *values) in zip(
                batch["node"].to_pylist(), extract_keys(batch)
            ):
                chunk.append((node, size, keys, *values))
                posting_count += len(keys)
                if posting_count >= _POSTINGS_PER_CHUNK:
                    yield build_postings(chunk)
                    chunk, posting_count = [], 0
        if chunk:
            yield build_postings(chunk)

    posting_schema = ", ".join(
        f"{name} long" for name in ("key", "node", "size", *value_columns)
    )
    salted_window = Window.partitionBy("key", F.when(~F.col("first"), F.col("node")))
    shared = (
        map_partitions(
            sets, explode_keys, f"{posting_schema}, first boolean, alone boolean"
        )
        .withColumn("holders", F.count("*").over(salted_window))
        .where("holders > 1 or not alone")
        .drop("first", "alone", "holders")
    )
    return (
        shared
        if "position" in value_columns
        else shared.withColumn("position", F.lit(0))
    )


def compute_components(links: DataFrame) -> DataFrame:
    """Return a materialized mapping from each linked ``node`` to its ``component``."""
    return materialize(connected_components(links.select(PAIR_COLUMNS)))


def merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """Merge components using additional links, which must already be materialized."""
    return (
        components
        if links.isEmpty()
        else compute_components(links.select(PAIR_COLUMNS).union(components))
    )


def with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node itself."""
    joined = skew_aware_join(
        rows, broadcast_if_small(components, components.count()), "node"
    )
    return joined.withColumn("component", F.coalesce("component", "node"))


def filter_unconnected_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the pairs whose nodes are not in the same component."""
    joined = with_both(
        pairs, broadcast_if_small(components, components.count()), "component"
    )
    return joined.where("(component = other_component) IS NOT TRUE").select(
        pairs.columns
    )


def get_pair_nodes(pairs: DataFrame) -> DataFrame:
    """Explode each pair into two ``node`` rows."""
    return pairs.select(F.explode(F.array(*PAIR_COLUMNS)).alias("node"))


def rename_as_other(rows: DataFrame, *kept: str) -> DataFrame:
    """Prefix all columns except ``kept`` with ``other_``, for the second set of a pair."""
    return rows.toDF(
        *(name if name in kept else f"other_{name}" for name in rows.columns)
    )


def with_both(pairs: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    """Join the given node columns onto both sides of each pair."""
    attributes = nodes.select("node", *columns)
    return skew_aware_join(
        skew_aware_join(pairs, attributes, "node"),
        rename_as_other(attributes),
        "other_node",
    )


def keep_first_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the minimum-id row of each group from ``named_groups``, with all its columns."""
    is_canonical = F.every(F.col("doc_id").eqNullSafe(F.col("component_id")))
    key_stats = groups.groupBy(*TEXT_KEY).agg(
        F.count("*").alias("rows"), is_canonical.alias("stays")
    )
    duplicate_keys = materialize(key_stats.where("rows > 1 or not stays"))
    unique_docs = documents.anti_join_keys(docs, duplicate_keys)
    repeated_keys = duplicate_keys.where("stays")
    return (
        unique_docs
        if repeated_keys.isEmpty()
        else unique_docs.union(documents.select_one_per_key(docs, repeated_keys))
    )
