"""Near-duplicate detection using an LSH forest over MinHash signatures.

Based on Bawa, Condie and Ganesan, "LSH forest: self-tuning indexes for similarity search" (2005).
Each signature is split into one *path* per tree, with one byte per MinHash. A tree is represented
by its sorted paths, so sets with a long common prefix are adjacent. A set's *region* is its
shortest prefix shared by sufficiently few sets, so trees are shallow where the corpus is sparse and
deep where it is dense. Neighbours within a region are candidate pairs, and every link is verified
against the full shingle sets.

The number of trees is chosen so that a linked pair shares a *root* (a minimum-length prefix) in at
least one tree with high probability. A longer prefix could separate such a pair. So if an oversized
root still contains multiple components after its neighbours are linked, its sets are also compared
using an exact prefix filter on their rarest shingles. If even those shingles are frequent, as in
templated text, the sets are indexed in a *subforest* instead, which has many more trees and much
deeper roots. The false-negative bound is therefore independent of corpus density.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperkite.llm import linking
from paperkite.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    map_partitions,
    rebatch_by_key,
)
from paperkite.llm.documents import TEXT_KEY, TEXT_KEY_SCHEMA, select_keyed_texts
from paperkite.llm.linking import (
    PAIR_COLUMNS,
    DistinctSets,
    KeyIterator,
    Postings,
    Similarity,
)
from paperkite.llm.words import build_shingle_sets, tokenize_on_whitespace
from paperkite.operators.joins import (
    broadcast_if_small,
    skew_aware_join,
    repartition_for_parallelism,
)
from paperkite.session import keeping_only_result, materialize, get_shuffle_partitions

_CANDIDATE_SCHEMA = "node long, other_node long, agreement int, crowded boolean"
_SEED = 2005
# Two links per set are enough to connect almost all of a near-duplicate cluster.
_INITIAL_CANDIDATES_PER_NODE = 2
_MAX_SUBFOREST_DEPTH = 64
_SETS_PER_CHUNK = 256


@dataclass(frozen=True)
class ForestSettings(Similarity):
    """Similarity criteria and LSH forest parameters.

    A region uses the shortest prefix of ``min_depth`` to ``max_depth`` MinHashes that matches at
    most ``region_size`` sets. ``miss`` bounds the false-negative probability for a pair exactly at
    the threshold; more similar pairs are missed far less often. It determines both the number of
    trees and the depth of the ``grove_trees`` subforest trees. Sets are indexed in the subforest if
    they would match more than ``grove_trees // 2`` components on a single shingle.
    """

    min_depth: int = 5
    max_depth: int = 10
    region_size: int = 16
    grove_trees: int = 512
    miss: float = 1e-6

    def __post_init__(self) -> None:
        super().__post_init__()
        if not (
            0 < self.min_depth <= self.max_depth
            and 0 < self.miss < 1 < self.region_size
        ):
            raise ValueError(f"impossible settings: {self}")

    @property
    def trees(self) -> int:
        """The number of trees, budgeting half of ``miss`` for pairs that share no root."""
        miss_per_tree = 1 - self.threshold**self.min_depth
        return math.ceil(math.log(self.miss / 2, miss_per_tree)) if miss_per_tree else 1

    @property
    def grove_depth(self) -> int:
        """The subforest depth, budgeting the other half of ``miss`` for sharing no root there."""
        min_collision_prob = 1 - (self.miss / 2) ** (1 / self.grove_trees)
        depths = range(_MAX_SUBFOREST_DEPTH + 1)
        return max(
            depth for depth in depths if self.threshold**depth >= min_collision_prob
        )

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature positions for a candidate pair.

        Outside the subforest, the other half of ``miss`` is budgeted for pairs below this cutoff.
        """
        if self.threshold == 1:
            return self.max_depth
        num_hashes = self.trees * self.max_depth
        match_counts = np.arange(num_hashes + 1)
        log_binomials = np.r_[
            0, np.cumsum(np.log((num_hashes - match_counts[:-1]) / match_counts[1:]))
        ]
        log_odds = math.log(self.threshold) - math.log1p(-self.threshold)
        pmf = np.exp(
            log_binomials
            + match_counts * log_odds
            + num_hashes * math.log1p(-self.threshold)
        )
        return int(np.searchsorted(np.cumsum(pmf), self.miss / 2))


@keeping_only_result
def near_duplicate_groups(
    docs: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return ``doc_id``, ``checksum``, ``n_shingles`` and ``component_id`` for every row.

    ``component_id`` is the minimum ``doc_id`` in the connected component. Links have no false
    positives, and a pair exactly at the threshold is linked.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased, and are never truncated. Shingles
    are compared by 64-bit hash. A text shorter than one shingle yields a single shingle; a null or
    blank text yields none and is never linked. Rows with null or duplicate ids are processed
    normally, other columns are ignored, and empty input produces empty output.
    """
    texts = select_keyed_texts(docs)
    sets = DistinctSets(texts, _compute_signatures(texts, settings))
    leaves = _find_shared_leaves(sets.nodes(), settings)
    candidates = materialize(
        _find_candidate_neighbours(leaves, sets.profiles, settings)
    )
    oversized_root_leaves = leaves.where("crowded").select("root", "node")
    candidate_nodes = linking.get_pair_nodes(candidates).union(
        oversized_root_leaves.select("node")
    )
    shingles = materialize(_compute_shingles(sets.texts_of(candidate_nodes), settings))
    top_pairs = materialize(_select_top_candidates(candidates))
    components = linking.compute_components(
        _verify_pairs(shingles, settings, top_pairs)
    )
    unverified_pairs = _deduplicate_pairs(candidates.where("not crowded")).join(
        top_pairs, PAIR_COLUMNS, "anti"
    )
    unresolved_nodes = materialize(
        _find_nodes_in_mixed_roots(oversized_root_leaves, components)
    )
    return sets.named_groups(
        _finalize_components(
            components, unverified_pairs, unresolved_nodes, shingles, settings
        )
    )


def drop_near_duplicates(
    docs: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Keep the minimum-id row of each near-duplicate group, with all its columns."""
    return linking.keep_first_per_group(docs, near_duplicate_groups(docs, settings))


def compute_min_hashes(sets: list[np.ndarray], num_hashes: int) -> np.ndarray:
    """Return a signature row of ``num_hashes`` one-byte MinHashes for each set of 64-bit hashes."""
    sizes = np.array([len(hashes) for hashes in sets])
    offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
    hashes = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    # The values are already hashed, so an odd multiplier is a sufficient permutation.
    multipliers = (
        np.random.default_rng(_SEED).integers(1 << 32, size=num_hashes, dtype=np.uint32)
        | 1
    )
    min_values = np.empty((num_hashes, len(offsets)), np.uint32)
    permuted = np.empty_like(hashes)
    for multiplier, row in zip(multipliers, min_values):
        np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), offsets, out=row
        )
    signatures = np.zeros((len(sets), num_hashes), np.uint8)
    signatures[sizes > 0] = (min_values * multipliers[:1] >> 24).T
    return signatures


def find_region_pairs(
    paths: np.ndarray, min_depth: int, region_size: int
) -> tuple[np.ndarray, ...]:
    """Return the index pairs of rows that share a region, given a sorted matrix of paths.

    If more than ``region_size`` paths are identical, each is paired only with nearby rows.
    """
    matches_next = np.c_[paths[1:] == paths[:-1], np.zeros(len(paths) - 1, bool)]
    prefix_lengths = np.pad(matches_next.argmin(axis=1), region_size)
    # A prefix is too short for a row if region_size + 1 consecutive rows including it share it.
    window_prefix_lengths = sliding_window_view(prefix_lengths, region_size).min(axis=1)
    max_oversized_depths = sliding_window_view(
        window_prefix_lengths, region_size + 1
    ).max(axis=1)
    depths = np.clip(max_oversized_depths + 1, min_depth, paths.shape[1])
    region_ids = np.cumsum(prefix_lengths[region_size - 1 : -region_size] < depths)
    offsets = range(1, region_size)
    left_indices = [
        np.flatnonzero(region_ids[offset:] == region_ids[:-offset])
        for offset in offsets
    ]
    return np.concatenate(left_indices), np.concatenate(
        [rows + offset for offset, rows in zip(offsets, left_indices)]
    )


def _compute_signatures(texts: DataFrame, settings: ForestSettings) -> DataFrame:
    def profile_batch(batch: pa.RecordBatch) -> dict:
        sets = build_shingle_sets(
            tokenize_on_whitespace(batch["text"]), settings.shingle_words
        )
        signatures = compute_min_hashes(sets, settings.trees * settings.max_depth)
        return {
            **{name: batch[name] for name in TEXT_KEY},
            "size": [len(hashes) for hashes in sets],
            "fingerprint": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
            "signature": [row.tobytes() for row in signatures],
        }

    profile_schema = "size long, fingerprint binary, signature binary"
    return map_batches(texts, profile_batch, f"{TEXT_KEY_SCHEMA}, {profile_schema}")


def _compute_shingles(texts: DataFrame, settings: ForestSettings) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> dict:
        sets = build_shingle_sets(
            tokenize_on_whitespace(batch["text"]), settings.shingle_words
        )
        sizes = np.array([len(hashes) for hashes in sets])
        shingles = to_list_array(np.concatenate(sets).view(np.int64), sizes)
        return {"node": batch["node"], "size": sizes, "shingles": shingles}

    return map_batches(
        texts, shingle_batch, "node long, size long, shingles array<long>"
    )


@keeping_only_result
def _find_shared_leaves(nodes: DataFrame, settings: ForestSettings) -> DataFrame:
    """Return ``node``, ``tree`` and ``root`` for shared roots; ``crowded`` flags oversized ones."""
    tree_index = F.explode(F.sequence(F.lit(0), F.lit(settings.trees - 1))).alias(
        "tree"
    )
    prefix = F.substring(
        "signature", F.col("tree") * settings.max_depth + 1, settings.min_depth
    )
    leaves = nodes.select("node", "signature", tree_index).select(
        "node", "tree", F.xxhash64("tree", prefix).alias("root")
    )
    shared_roots = materialize(
        leaves.groupBy("root")
        .count()
        .where("count > 1")
        .select("root", (F.col("count") > settings.region_size).alias("crowded"))
    )
    return skew_aware_join(
        leaves, broadcast_if_small(shared_roots, shared_roots.count()), "root", "inner"
    )


def _find_candidate_neighbours(
    leaves: DataFrame, profiles: DataFrame, settings: ForestSettings
) -> DataFrame:
    """Pair each set with neighbours that have similar signatures, and report their ``agreement``.

    The trees are range-partitioned and sorted. A small root stays in one partition and yields all
    its neighbour pairs; an oversized (``crowded``) root may span many partitions and yields only
    each set's nearest neighbour within its region.
    """
    depth = settings.max_depth
    min_agreement = settings.least_agreement

    def scan_partition(batches: Batches) -> Iterator[dict]:
        for batch in rebatch_by_key(batches, "unit"):
            roots = batch["root"].to_numpy().view(np.uint8).reshape(batch.num_rows, -1)
            paths = np.c_[roots, _to_byte_matrix(batch["path"])]
            signatures = _to_byte_matrix(batch["signature"])
            min_depth = roots.shape[1] + settings.min_depth
            left, right = find_region_pairs(paths, min_depth, settings.region_size)
            agreement = np.tile((signatures[left] == signatures[right]).sum(axis=1), 2)
            left, right = np.r_[left, right], np.r_[right, left]
            is_oversized = batch["crowded"].to_numpy(zero_copy_only=False)[left]
            sort_order = np.argsort(-agreement, kind="stable")
            keep_mask = ~is_oversized
            keep_mask[sort_order[np.unique(left[sort_order], return_index=True)[1]]] = (
                True
            )
            keep_mask &= agreement >= min_agreement
            yield {
                "node": batch["node"].take(left[keep_mask]),
                "other_node": batch["node"].take(right[keep_mask]),
                "agreement": agreement[keep_mask],
                "crowded": is_oversized[keep_mask],
            }

    path = F.substring("signature", F.col("tree") * depth + 1, depth)
    salted_root = F.xxhash64("root", F.when(F.col("crowded"), F.col("node")))
    with_signatures = leaves.join(profiles.select("node", "signature"), "node")
    sorted_leaves = (
        with_signatures.withColumns({"path": path, "unit": salted_root})
        .repartitionByRange(
            get_shuffle_partitions(with_signatures.sparkSession),
            "root",
            F.when(F.col("crowded"), path),
            "unit",
        )
        .sortWithinPartitions("root", "path", "unit")
    )
    candidates = map_partitions(sorted_leaves, scan_partition, _CANDIDATE_SCHEMA)
    return candidates.groupBy(*PAIR_COLUMNS, "agreement").agg(
        F.every("crowded").alias("crowded")
    )


def _to_byte_matrix(values: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(
        len(values), -1
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return (
        pairs.select(F.least(*PAIR_COLUMNS), F.greatest(*PAIR_COLUMNS))
        .toDF(*PAIR_COLUMNS)
        .distinct()
    )


def _select_top_candidates(candidates: DataFrame) -> DataFrame:
    agreement_window = Window.partitionBy("node").orderBy(
        F.desc("agreement"), F.xxhash64(*PAIR_COLUMNS)
    )
    ranked = candidates.withColumn("rank", F.row_number().over(agreement_window))
    return _deduplicate_pairs(
        ranked.where(F.col("rank") <= _INITIAL_CANDIDATES_PER_NODE)
    )


def _verify_pairs(
    shingles: DataFrame, similarity: Similarity, pairs: DataFrame
) -> DataFrame:
    """Materialize the pairs whose full shingle sets meet the similarity threshold."""
    with_shingles = linking.with_both(
        pairs.select(PAIR_COLUMNS), shingles, "size", "shingles"
    )
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("long")
    meets_threshold = similarity.reached(overlap, F.col("size"), F.col("other_size"))
    return materialize(with_shingles.where(meets_threshold).select(PAIR_COLUMNS))


def _finalize_components(
    components: DataFrame,
    unverified_pairs: DataFrame,
    unresolved_nodes: DataFrame,
    shingles: DataFrame,
    settings: ForestSettings,
) -> DataFrame:
    """Merge components using the links among ``unverified_pairs`` and ``unresolved_nodes``."""
    verify = partial(_verify_pairs, shingles, settings)
    if unresolved_nodes.isEmpty():
        return linking.merge_components(
            components,
            verify(linking.filter_unconnected_pairs(unverified_pairs, components)),
        )
    postings = Postings(
        _rarest_shingles(shingles.join(unresolved_nodes, "node"), settings), settings
    )
    # The postings cover all pairs of unresolved nodes, and prune more of them before verification.
    labeled_pairs = linking.with_both(unverified_pairs, unresolved_nodes, "component")
    uncovered_pairs = labeled_pairs.where(
        "component is null or other_component is null"
    ).select(PAIR_COLUMNS)
    pairs = linking.filter_unconnected_pairs(
        uncovered_pairs.union(postings.central_pairs()), components
    )
    components = linking.merge_components(components, verify(pairs))
    hot_key_nodes = postings.crowd(components, settings.grove_trees // 2)
    if hot_key_nodes is not None:
        subforest = Postings(
            _build_subforest_postings(
                shingles.join(hot_key_nodes, "node", "semi"), settings
            ),
            settings,
        )
        components = subforest.components(components, verify)
    return postings.components(components, verify, settled=hot_key_nodes)


def _find_nodes_in_mixed_roots(leaves: DataFrame, components: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` under roots that span multiple components."""
    leaves = linking.with_components(leaves, components)
    root_flags = leaves.groupBy("root").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    return (
        skew_aware_join(leaves, root_flags.where("mixed"), "root", "semi")
        .drop("root")
        .distinct()
    )


@keeping_only_result
def _rarest_shingles(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Build prefix-filter postings: shingles that could be the rarest two linked sets share.

    Shingles that occur in only one component rank as the rarest and need no posting.
    """
    exploded = sets.select(
        "node", "component", "size", F.explode("shingles").alias("key")
    )
    is_shared = F.min("component") < F.max("component")
    frequencies = materialize(
        exploded.groupBy("key")
        .agg(F.when(is_shared, F.count("*")).alias("holders"))
        .dropna()
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "key")
    suffix_length, size = F.col("rest"), F.col("size")
    return (
        skew_aware_join(
            exploded,
            broadcast_if_small(frequencies, frequencies.count()),
            "key",
            "inner",
        )
        .withColumn("rest", F.row_number().over(frequency_window).cast("long"))
        .where(similarity.reached(suffix_length, size, suffix_length))
        .select("key", "node", "size", (size - suffix_length).alias("position"))
    )


@keeping_only_result
def _build_subforest_postings(sets: DataFrame, settings: ForestSettings) -> DataFrame:
    """Build postings for the subforest roots shared by multiple sets."""
    num_trees = settings.grove_trees
    depth = settings.grove_depth

    def compute_root_keys(batch: pa.RecordBatch) -> KeyIterator:
        coefficients = np.random.default_rng(_SEED).integers(
            1 << 63, size=(num_trees, depth + 1)
        )
        shingle_sets = [
            hashes.view(np.uint64)
            for hashes in batch["shingles"].to_numpy(zero_copy_only=False)
        ]
        for start in range(0, len(shingle_sets), _SETS_PER_CHUNK):
            chunk = shingle_sets[start : start + _SETS_PER_CHUNK]
            for hashes, signature in zip(
                chunk, compute_min_hashes(chunk, num_trees * depth)
            ):
                paths = signature.reshape(num_trees, depth)
                keys = coefficients[:, 0] + (coefficients[:, 1:] * paths).sum(axis=1)
                yield len(hashes), keys, np.zeros_like(keys)

    return linking.build_shared_postings(
        repartition_for_parallelism(sets.select("node", "shingles"), "node"),
        compute_root_keys,
    )
