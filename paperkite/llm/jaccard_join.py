"""An exact Jaccard self-join on word shingles, using vertical partitioning.

Based on Rong et al., "Fast and scalable distributed set similarity joins for big data analytics"
(2017). All shingles are sorted in one global order, rarest first, and pivots split that order into
fragments of equal weight. Each document's set is split into one segment per fragment. For a
candidate pair, the overlap is computed independently in each fragment and the partial overlaps
are summed, so no task needs two whole documents.

Candidates come from prefix, positional and segment length filters, which have no false negatives:
similar sets share a prefix shingle, have enough shingles after it to reach the required overlap,
and have segments of nearly equal lengths. When even the prefix shingles are hot keys, as in
templated text, the affected sets are joined on ``fragment_signatures`` instead. Identical sets are
deduplicated before the join. Shingles are compared by hashes of at least 56 bits.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperkite.functions.numbers import total
from paperkite.llm import fragment_signatures, linking
from paperkite.llm.batches import (
    to_list_array,
    map_batches,
    create_empty_df,
    sum_arrays,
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
from paperkite.operators.joins import skew_aware_join, repartition_for_parallelism
from paperkite.session import keeping_only_result, materialize

# The global order is split into this many cells. A set's histogram over the cells is stored in
# its ``outline`` column. A fragment is a contiguous range of cells.
_NUM_CELLS = 256
_NUM_CLASSES = 255
_CLASS_SHIFT = np.uint64(56)

# At about twenty shingles per counter, a shingle shared by a dozen texts is still detectable.
_BYTES_PER_COUNTER = 128
# Every task allocates four bytes per counter.
_FEWEST_COUNTERS = 1 << 22
_MOST_COUNTERS = 1 << 24


@dataclass(frozen=True)
class JoinSettings(Similarity):
    """Similarity criteria for the join, plus tuning options that do not affect the result.

    ``fragments`` must divide 256. ``counters`` is the size of the shingle frequency sketch, which
    is broadcast at one byte per counter and by default scales with the corpus. Sets that would be
    paired with more than ``crowd_size`` groups on one shingle are joined on signatures instead.
    Each extra bit in ``signature_bits`` nearly doubles the number of signatures and lets them cover
    larger fragments.
    """

    fragments: int = 8
    counters: int | None = None
    crowd_size: int = 256
    signature_bits: int = 8

    def __post_init__(self) -> None:
        super().__post_init__()
        if _NUM_CELLS % self.fragments or self.signature_bits < 1:
            raise ValueError(f"impossible settings: {self}")

    def prefix_length(self, size: int) -> int:
        """Return the prefix length guaranteed to contain a shingle of every similar set."""
        numerator, denominator = self.ratio
        return min(size, size * (denominator - numerator) // denominator + 1)


def choose_sketch_size(text_bytes: int) -> int:
    """Return a frequency sketch size proportional to ``text_bytes``, clamped to fixed bounds."""
    return min(max(text_bytes // _BYTES_PER_COUNTER, _FEWEST_COUNTERS), _MOST_COUNTERS)


@keeping_only_result
def near_duplicate_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``checksum``, ``n_shingles`` and ``component_id`` for every row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component of similar pairs.
    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A text
    shorter than a shingle counts as one shingle. A null or wordless text has no shingles and
    matches nothing. Rows with a null or duplicate id are treated like any other, extra columns are
    ignored, and empty input gives empty output.

    Near-duplicate groups are found without comparing all their pairs. Each set is first compared
    with one central neighbour. After that, only pairs from different groups can change the result.
    While candidates remain between large groups, a few of their pairs are verified first. Finally,
    all remaining candidates are verified.
    """
    context = _JoinContext(docs, settings)
    groups = linking.compute_components(context.links(context.prefixes.central_pairs()))
    hot_nodes = context.prefixes.crowd(groups, settings.crowd_size)
    if hot_nodes is not None:
        groups = context.signatures(hot_nodes).components(groups, context.links)
    return context.sets.named_groups(
        context.prefixes.components(groups, context.links, hot_nodes)
    )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping of documents to sets.

    A set is identified by its smallest ``doc_id``. The first DataFrame has ``set_id``, the greater
    ``other_set_id``, ``overlap`` and ``jaccard``. The second has ``doc_id``, ``n_shingles`` and
    ``set_id`` for every row. Edge cases are handled as in ``near_duplicate_groups``.
    """
    context = _JoinContext(docs, settings)
    groups = create_empty_df(docs.sparkSession, "node long, component long")
    hot_nodes = context.prefixes.crowd(groups, settings.crowd_size)
    hot_pairs = groups.toDF(*PAIR_COLUMNS)
    if hot_nodes is not None:
        hot_pairs = context.signatures(hot_nodes).meetings(groups).all_pairs()
        groups = hot_nodes.withColumn("component", F.lit(-1))
    candidates = hot_pairs.union(context.prefixes.meetings(groups).all_pairs())
    links = linking.with_both(context.links(candidates), context.sets.firsts, "doc_id")
    union_size = F.col("size") + F.col("other_size") - F.col("overlap")
    pairs = links.select(
        F.least("doc_id", "other_doc_id").alias("set_id"),
        F.greatest("doc_id", "other_doc_id").alias("other_set_id"),
        "overlap",
        (F.col("overlap") / union_size).alias("jaccard"),
    )
    return pairs, context.sets.members().select("doc_id", "n_shingles", "set_id")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    return linking.keep_first_per_group(docs, near_duplicate_groups(docs, settings))


@dataclass(frozen=True)
class _GlobalOrder:
    """Orders shingles by estimated frequency and then by hash, packed into one 64-bit sort key.

    Any order gives exact results. This one keeps shared boilerplate out of the prefixes.
    """

    shingle_words: int
    classes: Broadcast
    pivots: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, settings: JoinSettings) -> "_GlobalOrder":
        def count_shingles(counters: np.ndarray, batch: pa.RecordBatch) -> None:
            shingle_sets = build_shingle_sets(
                tokenize_on_whitespace(batch["text"]), settings.shingle_words
            )
            np.add.at(
                counters,
                _counter_index(np.concatenate(shingle_sets), len(counters)),
                np.uint32(1),
            )

        sketch_size = settings.counters or choose_sketch_size(
            *texts.agg(total(F.octet_length("text"))).first()
        )
        counts = sum_arrays(
            texts.select("text"), count_shingles, (sketch_size,), np.uint32
        )
        frequencies, counters_per_frequency = np.unique(counts, return_counts=True)
        weights = frequencies.astype(np.float64) * counters_per_frequency
        weights /= max(weights.sum(), 1)
        frequency_classes = (
            (np.cumsum(weights) - weights) * (_NUM_CLASSES - 1)
        ).astype(np.uint8)
        cdf = np.r_[0, np.cumsum(np.bincount(frequency_classes, weights, _NUM_CLASSES))]
        quantiles = np.interp(
            np.arange(1, _NUM_CELLS) / _NUM_CELLS, cdf, np.arange(_NUM_CLASSES + 1)
        )
        classes = frequency_classes[np.searchsorted(frequencies, counts)]
        return cls(
            settings.shingle_words,
            texts.sparkSession.sparkContext.broadcast(classes),
            np.ldexp(quantiles, int(_CLASS_SHIFT)).astype(np.uint64),
        )

    def sorted_sets(self, texts: pa.Array) -> list[np.ndarray]:
        classes = self.classes.value

        def to_sorted_keys(hashes: np.ndarray) -> np.ndarray:
            frequency_classes = classes[_counter_index(hashes, len(classes))].astype(
                np.uint64
            )
            return np.sort(frequency_classes << _CLASS_SHIFT | hashes >> np.uint64(8))

        return [
            to_sorted_keys(hashes)
            for hashes in build_shingle_sets(
                tokenize_on_whitespace(texts), self.shingle_words
            )
        ]

    def cell_sizes(self, keys: np.ndarray) -> np.ndarray:
        return np.bincount(np.searchsorted(self.pivots, keys), minlength=_NUM_CELLS)


def _counter_index(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    return (hashes % np.uint64(num_counters)).view(np.int64)


class _JoinContext:
    """Holds the intermediate tables shared by all steps of one join."""

    def __init__(self, docs: DataFrame, settings: JoinSettings) -> None:
        texts = select_keyed_texts(docs)
        self._settings = settings
        self._order = _GlobalOrder.of(texts, settings)
        self.sets = DistinctSets(
            texts, _build_set_profiles(texts, self._order, settings)
        )

        def iter_prefix_keys(batch: pa.RecordBatch) -> KeyIterator:
            for size, prefix in zip(
                batch["size"].to_pylist(), batch["prefix"].to_pylist()
            ):
                keys = np.frombuffer(prefix, np.int64)
                yield size, keys, np.arange(len(keys))

        nodes = self.sets.nodes().select("node", "size", "prefix")
        self.prefixes = Postings(
            materialize(linking.build_shared_postings(nodes, iter_prefix_keys)),
            settings,
        )

    def signatures(self, nodes: DataFrame) -> Postings:
        """Build signature postings in which every similar pair among ``nodes`` shares a key."""
        settings = self._settings
        bits = self._settings.signature_bits

        def iter_signatures(batch: pa.RecordBatch) -> KeyIterator:
            for shingles in build_shingle_sets(
                tokenize_on_whitespace(batch["text"]), settings.shingle_words
            ):
                yield len(shingles), *fragment_signatures.signatures(
                    shingles, settings, bits
                )

        texts = repartition_for_parallelism(self.sets.texts_of(nodes), "node")
        postings = materialize(
            linking.build_shared_postings(
                texts, iter_signatures, fragment_signatures.RING_COLUMNS
            )
        )
        return Postings(
            postings, settings, fragment_signatures.passes_ring_filter(settings)
        )

    @keeping_only_result
    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the similarity threshold, with both sizes and ``overlap``."""
        with_histograms = linking.with_both(
            pairs, self.sets.profiles, "size", "outline"
        )
        pairs = materialize(
            _apply_segment_length_filter(with_histograms, self._settings)
        )
        if pairs.isEmpty():
            return pairs.withColumn("overlap", F.lit(0).cast("long"))
        texts = self.sets.texts_of(linking.get_pair_nodes(pairs))
        segments = materialize(
            _split_into_segments(texts, self._order, self._settings.fragments)
        )
        segment_pairs = skew_aware_join(
            skew_aware_join(pairs, segments, "node", "inner"),
            linking.rename_as_other(segments, "fragment"),
            ["other_node", "fragment"],
            "inner",
        )
        partial_overlap = F.size(F.array_intersect("grams", "other_grams"))
        overlaps = segment_pairs.groupBy(pairs.columns).agg(
            F.sum(partial_overlap).alias("overlap")
        )
        return overlaps.where(
            self._settings.reached(F.col("overlap"), F.col("size"), F.col("other_size"))
        )


def _build_set_profiles(
    texts: DataFrame, order: _GlobalOrder, settings: JoinSettings
) -> DataFrame:
    """Compute each shingle set's size, fingerprint, prefix and cell histogram (modulo 256)."""

    def profile_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = order.sorted_sets(batch["text"])
        return {
            **{name: batch[name] for name in TEXT_KEY},
            "size": [len(keys) for keys in shingle_sets],
            "fingerprint": [xxhash.xxh3_128_digest(keys) for keys in shingle_sets],
            "prefix": [
                keys[: settings.prefix_length(len(keys))].tobytes()
                for keys in shingle_sets
            ],
            "outline": [
                order.cell_sizes(keys).astype(np.uint8).tobytes()
                for keys in shingle_sets
            ],
        }

    profile_schema = "size long, fingerprint binary, prefix binary, outline binary"
    return map_batches(texts, profile_batch, f"{TEXT_KEY_SCHEMA}, {profile_schema}")


def _apply_segment_length_filter(pairs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Prune pairs using cell size differences as a lower bound on their symmetric difference."""
    columns = [*PAIR_COLUMNS, "size", "other_size"]

    def filter_batch(batch: pa.RecordBatch) -> dict:
        left, right = (
            np.frombuffer(b"".join(batch[name].to_pylist()), np.uint8).reshape(
                -1, _NUM_CELLS
            )
            for name in ("outline", "other_outline")
        )
        min_diff = np.minimum(left - right, right - left).sum(axis=1, dtype=np.int64)
        sizes = batch["size"].to_numpy(), batch["other_size"].to_numpy()
        is_candidate = settings.reached((sum(sizes) - min_diff) // 2, *sizes)
        return {name: batch[name].filter(is_candidate) for name in columns}

    return map_batches(pairs, filter_batch, pairs.select(columns).schema)


def _split_into_segments(
    texts: DataFrame, order: _GlobalOrder, num_fragments: int
) -> DataFrame:
    """Split each shingle set at the pivots, returning one row per non-empty segment."""

    def split_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = order.sorted_sets(batch["text"])
        cell_sizes = np.array([order.cell_sizes(keys) for keys in shingle_sets])
        lengths = cell_sizes.reshape(len(shingle_sets), num_fragments, -1).sum(axis=2)
        rows, fragment_ids = np.nonzero(lengths)
        segments = to_list_array(
            np.concatenate(shingle_sets).view(np.int64), lengths[rows, fragment_ids]
        )
        return {
            "node": batch["node"].take(rows),
            "fragment": fragment_ids,
            "grams": segments,
        }

    return map_batches(texts, split_batch, "node long, fragment int, grams array<long>")
