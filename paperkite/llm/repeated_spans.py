"""Exact substring deduplication based on the candidate matches from a suffix index.

The index reports the segments that have a long match. A segment that occurs twice in full is
entirely duplicated, so the interior of a copied passage is resolved without reading any text. The
remaining segments are at the boundary of a repeat or are false positives: their bytes are fetched
and compared, window by window, with the segments that have the same head. Comparisons use 64-bit
hashes and are limited to segments with equal heads. Texts without a match are not shuffled.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperkite.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    map_partitions,
    concat_ranges,
    run_start_mask,
    rebatch_by_key,
)
from paperkite.llm.documents import TEXT_KEY, TEXT_KEY_SCHEMA, select_keyed_texts
from paperkite.llm.suffix_index import (
    IndexConfig,
    SuffixIndex,
    concat_text_bytes,
    compute_window_hashes,
)
from paperkite.llm.words import combine_hashes
from paperkite.operators.joins import (
    MAYBE_LISTED,
    flag_with_bloom_filter,
    skew_aware_join,
    probably_listed,
)
from paperkite.session import (
    new_intermediate_folder,
    keeping_only_result,
    materialize,
    get_shuffle_partitions,
)

# A head with more distinct segments than this is salted across several cells (comparison groups).
SEGMENTS_PER_CELL = 500
# Each segment has many windows, so a salted head's windows go to this many times as many cells.
_WINDOW_HASH_PARTITIONS = np.uint64(16)

_SPAN_SCHEMA = f"{TEXT_KEY_SCHEMA}, start int, end int"
# Confirmed duplicate spans have a null cell. Other rows hold windows to compare in the given cell.
_SPAN_BATCH_SCHEMA = "cell long, spans array<struct<doc_id long, checksum int, start int, end int, hash long>>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary"


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 200,
    batches: int = 3,
    cell_stretches: int = SEGMENTS_PER_CELL,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``min_bytes`` substring that also occurs elsewhere.

    The input is indexed in ``batches`` parts, which does not affect the result. Repeats never cross
    document boundaries, but may overlap or occur within one document. They are detected on the
    original input, so all occurrences are removed. See ``remove_spans`` for the output format and
    ``index_and_deduplicate_batch`` for incremental deduplication.
    """
    return remove_spans(
        docs, _find_table_spans(docs, min_bytes, batches, cell_stretches)
    )


def index_and_deduplicate_batch(
    index: SuffixIndex, batch: DataFrame, previous_docs: DataFrame
) -> DataFrame:
    """Index a batch and remove its spans that repeat within the batch or in ``previous_docs``.

    Returns the output of ``remove_spans`` for the batch. A previous document is only reprocessed if
    the merge scan found a long match in it on one of the batch's heads.
    """
    index.add(batch)
    corpus = batch.select("doc_id", "text").union(
        previous_docs.select("doc_id", "text")
    )
    find_spans = keeping_only_result(repeated_spans)
    return remove_spans(
        batch, find_spans(corpus, index.latest_matches(), index.shape.window_bytes)
    )


@keeping_only_result
def _find_table_spans(
    docs: DataFrame, min_bytes: int, batches: int, cell_size: int
) -> DataFrame:
    return repeated_spans(
        docs, _find_table_matches(docs, min_bytes, batches), min_bytes, cell_size
    )


@keeping_only_result
def _find_table_matches(docs: DataFrame, min_bytes: int, batches: int) -> DataFrame:
    spark = docs.sparkSession
    head_bytes = min(IndexConfig.head_bytes, max(8, math.ceil(min_bytes / 2)))
    config = IndexConfig(min_bytes, head_bytes, get_shuffle_partitions(spark))
    index = SuffixIndex(spark, new_intermediate_folder(spark), config)
    for batch_id in range(batches):
        index.add(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch_id))
    return index.matches()


def repeated_spans(
    docs: DataFrame,
    matches: DataFrame,
    min_bytes: int,
    cell_stretches: int = SEGMENTS_PER_CELL,
) -> DataFrame:
    """Return the text key, ``start`` and ``end`` of each repeated byte range in the indexed docs.

    ``matches`` must come from an index with a window size of ``min_bytes``. Ranges may overlap.
    """
    content_key = ["head", "digest"]
    # Any occurrence can represent a segment; these aggregates all take their value from one row.
    location_aggs = [
        F.first(name).alias(name) for name in (*TEXT_KEY, "start", "length")
    ]
    occurs_once = F.expr("count(*) = 1 AND max(surplus) = 0").alias("once")
    segments = materialize(
        matches.groupBy(content_key).agg(occurs_once, *location_aggs)
    )
    duplicates = skew_aware_join(
        matches, segments.where("not once").select(content_key), content_key, "semi"
    )
    unresolved_heads = (
        segments.groupBy("head")
        .agg(F.count("*").alias("kinds"), F.bool_or("once").alias("open"))
        .where("kinds > 1 and open")
        .select("head", F.ceil(F.col("kinds") / cell_stretches).alias("cells"))
    )
    cell = F.xxhash64("head", F.pmod("digest", "cells"))
    candidates = skew_aware_join(
        segments, unresolved_heads, "head", "inner"
    ).withColumn("cell", cell)
    with_bytes = _attach_segment_bytes(
        select_keyed_texts(docs), materialize(candidates)
    )
    span_batches = materialize(
        _apply_per_cell(
            with_bytes, partial(_compare_segments, min_bytes), _SPAN_BATCH_SCHEMA
        )
    )
    within_cell_spans = (
        span_batches.where("cell is null").select(F.inline("spans")).drop("hash")
    )
    cross_cell_spans = _apply_per_cell(
        span_batches.where("cell is not null"),
        _find_cross_cell_duplicates,
        _SPAN_SCHEMA,
    )
    full_segment_spans = duplicates.select(
        *TEXT_KEY, "start", F.expr("start + length + surplus AS end")
    )
    return full_segment_spans.union(within_cell_spans).union(cross_cell_spans)


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` byte ranges and the ``kept`` bytes per row.

    Ranges are merged and sorted, each with a ``start`` and an exclusive ``end``. The output is
    binary because a range may split a multi-byte character. Null text is treated as empty and long
    text is never truncated. A run of a single character counts as a repeat once it is longer than a
    window. Duplicate rows count as repeats of each other, and each produces an output row. Rows
    with null IDs are included, other columns are ignored, and empty input gives empty output.
    ``spans`` is read twice, so it should be materialized.
    """

    def remove_from_batch(batch: pa.RecordBatch) -> list[dict]:
        results = []
        for row in batch.to_pylist():
            data, removed = row["data"], _merged(row["spans"] or [])
            bounds = [0, *(offset for span in removed for offset in span), len(data)]
            kept = b"".join(
                data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
            results.append(
                {
                    "doc_id": row["doc_id"],
                    "n_bytes": len(data),
                    "removed": removed,
                    "kept": kept,
                }
            )
        return results

    spans_by_text = spans.groupBy(*TEXT_KEY).agg(
        F.collect_set(F.array("start", "end")).alias("spans")
    )
    flagged = flag_with_bloom_filter(select_keyed_texts(docs), spans.select(*TEXT_KEY))
    texts = flagged.select(
        *TEXT_KEY, MAYBE_LISTED, F.col("text").cast("binary").alias("data")
    )
    candidates = skew_aware_join(
        texts.where(MAYBE_LISTED), spans_by_text, TEXT_KEY, nulls_match=True
    )
    unchanged = texts.where(~F.col(MAYBE_LISTED))
    return map_batches(
        candidates.select("doc_id", "data", "spans"), remove_from_batch, _RESULT_SCHEMA
    ).union(unchanged.select("doc_id", F.length("data"), F.array(), "data"))


def _merged(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _attach_segment_bytes(texts: DataFrame, stretches: DataFrame) -> DataFrame:
    """Add each segment's bytes as ``data``, joining each text once to the list of its segments."""
    segment_cols = ("cell", "cells", "head", "once", "start", "length")
    key = F.struct(*TEXT_KEY).alias("key")
    segments_by_text = stretches.groupBy(key).agg(
        F.collect_list(F.struct(*segment_cols)).alias("wanted")
    )
    candidate_texts = probably_listed(texts, stretches.select(*TEXT_KEY))
    distinct_texts = candidate_texts.groupBy(key).agg(
        F.first(F.col("text").cast("binary")).alias("data")
    )
    return (
        distinct_texts.join(segments_by_text, "key")
        .select("key.*", "data", F.inline("wanted"))
        .withColumn("data", F.substring("data", F.col("start") + 1, F.col("length")))
    )


def _apply_per_cell(
    rows: DataFrame, compare_fn: Callable[[pa.RecordBatch], Iterator[dict]], schema: str
) -> DataFrame:
    def process_partition(batches: Batches) -> Iterator[dict]:
        for cell_batch in rebatch_by_key(batches, "cell"):
            yield from compare_fn(cell_batch)

    return map_partitions(
        rows.repartition("cell").sortWithinPartitions("cell"), process_partition, schema
    )


def _flag_first_and_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return two masks: one representative per distinct key, and all keys that have a duplicate."""
    order = np.argsort(keys)
    is_first = run_start_mask(keys[order])
    masks = np.empty((2, len(keys)), bool)
    masks[:, order] = is_first, ~(is_first & np.roll(is_first, -1))
    return masks


def _compare_segments(width: int, stretches: pa.RecordBatch) -> Iterator[dict]:
    """Yield the spans that repeat in a batch of complete cells, then the windows to compare next.

    The distinct windows of a salted head are repartitioned by hash so that equal windows land in
    the same cell. There are enough target cells that each gets a fraction of a source cell's output.
    """
    data, lengths = concat_text_bytes(stretches["data"])
    window_counts = lengths - width + 1
    offsets = np.cumsum(lengths) - lengths
    positions = concat_ranges(offsets, window_counts)
    rows = np.repeat(np.arange(len(window_counts)), window_counts)
    heads, cell_counts = (
        stretches[name].to_numpy().view(np.uint64)[rows] for name in ("head", "cells")
    )
    hashes = combine_hashes(compute_window_hashes(data, width)[positions], heads)
    is_first, is_duplicate = _flag_first_and_duplicated(hashes)
    starts = positions + (stretches["start"].to_numpy() - offsets)[rows]

    def build_spans(first_idx: np.ndarray, last_idx: np.ndarray) -> pa.StructArray:
        keys = [stretches[name].take(rows[first_idx]) for name in TEXT_KEY]
        columns = [
            *keys,
            starts[first_idx],
            starts[last_idx] + width,
            hashes[first_idx].view(np.int64),
        ]
        return pa.StructArray.from_arrays(columns, [*TEXT_KEY, "start", "end", "hash"])

    duplicate_idx = np.flatnonzero(
        is_duplicate & stretches["once"].to_numpy(zero_copy_only=False)[rows]
    )
    is_run_start = run_start_mask(
        positions[duplicate_idx] - np.arange(len(duplicate_idx))
    )
    confirmed_spans = build_spans(
        duplicate_idx[is_run_start], duplicate_idx[np.roll(is_run_start, -1)]
    )
    yield {
        "cell": [None],
        "spans": to_list_array(confirmed_spans, np.array([len(confirmed_spans)])),
    }
    shuffle_idx = np.flatnonzero(is_first & (cell_counts > 1))
    partition_ids = hashes[shuffle_idx] % (
        cell_counts[shuffle_idx] * _WINDOW_HASH_PARTITIONS
    )
    target_cells = combine_hashes(heads[shuffle_idx], partition_ids).view(np.int64)
    shuffle_idx, (target_cells, sizes) = shuffle_idx[
        np.argsort(target_cells)
    ], np.unique(target_cells, return_counts=True)
    yield {
        "cell": target_cells,
        "spans": to_list_array(build_spans(shuffle_idx, shuffle_idx), sizes),
    }


def _find_cross_cell_duplicates(parcels: pa.RecordBatch) -> Iterator[dict]:
    """Yield the windows whose hash occurs in more than one source cell."""
    windows = pa.RecordBatch.from_struct_array(parcels["spans"].flatten())
    _, is_duplicate = _flag_first_and_duplicated(windows["hash"].to_numpy())
    yield {name: windows[name].filter(is_duplicate) for name in windows.column_names}
