"""An incremental index of sparse suffix arrays, organized as log-structured levels.

A *window* is a byte sequence of the minimum repeat length. Each window is anchored at its
minimizer: the suffix whose fixed-length prefix, its *head*, has the lowest hash in the window.
Equal windows select equal heads, so only anchored suffixes (about one in eighty) are indexed. An
entry represents the *segment* of text covered by all windows anchored at its suffix. Periodic text
produces consecutive identical segments, which collapse into one entry with the extra bytes counted
in ``surplus``.

Each new batch gets a sharded suffix array, with entries sorted by the bytes of their heads. It is
merge-scanned against every existing level and then stored. Levels of equal size are merged using
the logarithmic method (Bentley and Saxe, 1980), so n batches leave at most log n + 1 levels and
each entry is rewritten at most that many times. All levels use the same bucketing, so neither the
scan nor a merge shuffles them.

The scan does not read the text. Each entry stores a short hash, or *fingerprint*, for each block of
bytes ``after`` and ``before`` its head. When entries are sorted by fingerprints, an entry's longest
common prefix is with an adjacent entry, and the same holds in the backward direction. Fingerprints
can only overestimate a match length, so an entry has no repeat if its combined forward and backward
match is shorter than a window.
"""

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from paperkite.filesystem import FileSystem
from paperkite.llm.batches import map_batches, run_start_mask
from paperkite.llm.documents import TEXT_KEY, TEXT_KEY_SCHEMA, select_keyed_texts
from paperkite.llm.words import combine_hashes, sliding_uint64_view
from paperkite.operators.joins import skew_aware_join, probably_listed
from paperkite.session import SHUFFLE_CLEANUP_SETTINGS, with_defaults

_SEGMENT_SCHEMA = f"{TEXT_KEY_SCHEMA}, start int, length int, surplus int, digest long"
_ENTRY_SCHEMA = (
    f"shard int, head binary, after int, before int, {_SEGMENT_SCHEMA}, paired boolean"
)
_MATCH_SCHEMA = f"head long, {_SEGMENT_SCHEMA}"

_SHARDS_PER_BUCKET = 1024
_WORD_BYTES = 8
# One direction's fingerprints are packed into an int, with the nearest block in the highest bits.
_BLOCKS, _MARK_BITS = 8, 4
_BATCH_PREFIX = "batch-"
# By default Spark uses bucketed scans only for joins and aggregates, but level merges need them too.
_SPARK_CONF = {
    **SHUFFLE_CLEANUP_SETTINGS,
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}


@dataclass(frozen=True)
class IndexConfig:
    """Settings that are fixed for the lifetime of an index.

    A longer head gives fewer false positives but more entries. Each bucket is merged by one task.
    """

    window_bytes: int = 200
    head_bytes: int = 32
    buckets: int = 200

    def __post_init__(self) -> None:
        if not _WORD_BYTES <= self.head_bytes <= self.window_bytes:
            raise ValueError(
                f"a head has at least {_WORD_BYTES} bytes and fits in a window"
            )

    @property
    def block_bytes(self) -> int:
        """The granularity, in bytes, at which the scan measures common prefixes."""
        return max(1, math.ceil((self.window_bytes - self.head_bytes) / _BLOCKS))

    @property
    def name(self) -> str:
        settings = {**asdict(self), "block_bytes": self.block_bytes}
        return "-".join(f"{field}_{value}" for field, value in settings.items())


class SuffixIndex:
    """A persistent suffix index that later applications can reopen to add more batches.

    Batch n is stored in one directory, committed by a rename. It contains the matches introduced by
    that batch and the level covering the last 2^k batches, where 2^k is the largest power of two
    dividing n. A level superseded by a merge is deleted if this instance wrote it, and is otherwise
    left to the retention policy.
    """

    def __init__(
        self, spark: SparkSession, location: str, config: IndexConfig = IndexConfig()
    ):
        self._spark, self.shape = spark, config
        self._files = FileSystem(spark, location)
        self._folder = self._files.qualified(f"{location}/{config.name}")
        self._own_levels: set[int] = set()
        if unexpected_names := set(self._files.names(location)) - {config.name}:
            raise ValueError(
                f"{location} holds something else: {', '.join(sorted(unexpected_names))}"
            )

    @property
    def batch_count(self) -> int:
        return sum(
            name.startswith(_BATCH_PREFIX) for name in self._files.names(self._folder)
        )

    def levels(self) -> dict[int, int]:
        """Map the ID of the batch that stores each live level to the number of batches it covers."""
        levels, batch_id = {}, self.batch_count
        while batch_id:
            levels[batch_id] = _level_size(batch_id)
            batch_id -= levels[batch_id]
        return levels

    def add(self, docs: DataFrame) -> None:
        """Index a batch of documents and record its matches within itself and with earlier batches.

        The batch should be materialized so that retried tasks read the same rows.
        """
        batch_id = self.batch_count + 1
        levels = self.levels()
        levels_to_merge = [
            level_id
            for level_id, size in levels.items()
            if size < _level_size(batch_id)
        ]
        entries = _build_entries(select_keyed_texts(docs), self.shape).repartition(
            self.shape.buckets, "shard"
        )
        with (
            with_defaults(self._spark, _SPARK_CONF),
            self._files.work_folder(self._folder) as staging_dir,
            self._files.work_folder(self._folder) as scratch_dir,
        ):
            level_paths = {
                level_id: f"{self._path(level_id)}/level" for level_id in levels
            }
            level_paths[batch_id] = (
                f"{scratch_dir if levels_to_merge else staging_dir}/level"
            )
            self._write_level(entries, level_paths[batch_id])
            with self._table(f"{scratch_dir}/all", level_paths) as table_name:
                all_entries = self._spark.table(table_name)
                _find_new_matches(all_entries, batch_id, self.shape).write.parquet(
                    f"{staging_dir}/matches"
                )
                if levels_to_merge:
                    merged_entries = all_entries.where(
                        F.col("level").isin(batch_id, *levels_to_merge)
                    )
                    self._write_level(
                        merged_entries.drop("level"), f"{staging_dir}/level"
                    )
            self._files.rename(staging_dir, self._path(batch_id))
        self._own_levels.add(batch_id)
        for level_id in self._own_levels.intersection(levels_to_merge):
            self._files.remove_own(f"{self._path(level_id)}/level")

    def matches(self) -> DataFrame:
        """Return one row per segment that may share a window with another, with ``head`` hashed."""
        return self._matches_of(range(1, self.batch_count + 1))

    def latest_matches(self) -> DataFrame:
        """Return the ``matches`` whose head occurs in the latest batch.

        Most other matches are filtered out before the shuffle.
        """
        latest_id = self.batch_count
        latest = self._matches_of([latest_id])
        previous = self._matches_of(range(1, latest_id))
        heads = latest.select("head")
        return latest.union(
            skew_aware_join(
                probably_listed(previous, heads), heads.distinct(), "head", "semi"
            )
        )

    def _matches_of(self, batch_ids: Iterable[int]) -> DataFrame:
        paths = [f"{self._path(batch_id)}/matches" for batch_id in batch_ids]
        return (
            self._spark.read.schema(_MATCH_SCHEMA)
            .parquet(*paths)
            .fillna({"surplus": 0})
        )

    def _path(self, batch_id: int) -> str:
        return f"{self._folder}/{_BATCH_PREFIX}{batch_id:06d}"

    def _write_level(self, entries: DataFrame, path: str) -> None:
        with self._table(path) as table_name:
            entries.write.insertInto(table_name)

    @contextmanager
    def _table(
        self, path: str, level_paths: dict[int, str] | None = None
    ) -> Iterator[str]:
        """Temporarily register a level as a catalog table so that Spark knows its bucketing.

        If ``level_paths`` is given, each level becomes a partition of the table, so one task reads
        the same bucket from every level.
        """
        table_name = f"suffix_level_{uuid.uuid4().hex}"
        self._files.make_folder(path)
        self._spark.sql(
            f"""CREATE TABLE {table_name} ({_ENTRY_SCHEMA}) USING parquet
                OPTIONS (compression 'zstd', 'parquet.enable.dictionary' 'false')
                {"PARTITIONED BY (level int)" if level_paths else ""}
                CLUSTERED BY (shard) SORTED BY (shard, head, after)
                INTO {self.shape.buckets} BUCKETS
                LOCATION {{path}}""",
            path=path,
        )
        try:
            for level_id, level_path in (level_paths or {}).items():
                add_partition_sql = f"ALTER TABLE {table_name} ADD PARTITION (level = {level_id}) LOCATION {{path}}"
                self._spark.sql(add_partition_sql, path=level_path)
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def _level_size(batch_id: int) -> int:
    return batch_id & -batch_id


def _find_new_matches(
    entries: DataFrame, new_batch_id: int, config: IndexConfig
) -> DataFrame:
    """Return the entries that have a long match now but had none before the new batch."""
    head = F.col("head")
    shard_window = Window.partitionBy("shard").orderBy("head", "after")
    matches_neighbour = (head == F.lag(head).over(shard_window)) | (
        head == F.lead(head).over(shard_window)
    )
    candidates = (
        entries.withColumn("shared", F.col("paired") | matches_neighbour)
        .where("shared")
        .withColumn("is_new", F.col("level") == new_batch_id)
    )
    has_any_match = _has_long_match(Window.partitionBy("shard", "head"), config)
    has_same_generation_match = _has_long_match(
        Window.partitionBy("shard", "head", "is_new"), config
    )
    return (
        candidates.withColumn("matched", has_any_match)
        .withColumn("known", ~F.col("is_new") & has_same_generation_match)
        .where("matched and not known")
        .select(
            F.xxhash64(head).alias("head"),
            *TEXT_KEY,
            "start",
            "length",
            "surplus",
            "digest",
        )
    )


def _has_long_match(head_window: WindowSpec, config: IndexConfig) -> Column:
    """Return whether an entry may share a full window with another entry that has the same head.

    A ``paired`` entry also represents entries salted to other shards. Their fingerprints are not
    available here, so it is treated as matching every entry with that head.
    """
    max_match_bytes = config.head_bytes + sum(
        (_longest_common_prefix_blocks(direction, head_window) + 1) * config.block_bytes
        - 1
        for direction in ("after", "before")
    )
    is_long_enough = F.coalesce(max_match_bytes >= config.window_bytes, F.lit(False))
    return F.bool_or("paired").over(head_window) | is_long_enough


def _longest_common_prefix_blocks(direction: str, head_window: WindowSpec) -> Column:
    """Return the longest fingerprint prefix shared with another entry, or null if none exists."""
    fingerprints = F.col(direction)
    ordered_window = head_window.orderBy(direction)
    diffs = [
        fingerprints.bitwiseXOR(offset_fn(fingerprints).over(ordered_window))
        for offset_fn in (F.lag, F.lead)
    ]
    min_diff = F.least(*(diff.cast("long").bitwiseAND(0xFFFFFFFF) for diff in diffs))
    return sum(
        (min_diff < 1 << _MARK_BITS * block).cast("int") for block in range(_BLOCKS)
    )


def _build_entries(texts: DataFrame, config: IndexConfig) -> DataFrame:
    """Build index entries for the anchored suffixes of all texts.

    Suffixes that share a head within an Arrow batch are flagged as ``paired``. One of them goes to
    the head's shard so that other entries can match it; the rest are salted to avoid shard skew.
    """
    num_shards = config.buckets * _SHARDS_PER_BUCKET

    def build_batch_entries(batch: pa.RecordBatch) -> dict:
        data, lengths = concat_text_bytes(batch["text"])
        head_hashes = compute_window_hashes(data, config.head_bytes)
        rows, anchors, starts, ends, surplus = _split_into_segments(
            head_hashes, lengths, config
        )
        heads = [
            data[anchor : anchor + config.head_bytes] for anchor in anchors.tolist()
        ]
        spans = zip(starts.tolist(), ends.tolist())
        digests = np.array(
            [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in spans], np.uint64
        )
        bytes_after = ends - config.head_bytes - anchors
        bytes_before = anchors - starts
        hashes = np.array([xxhash.xxh3_64_intdigest(head) for head in heads], np.uint64)
        _, first_idx, inverse, counts = np.unique(hashes, True, True, True)
        shard_keys = combine_hashes(hashes, anchors.astype(np.uint64))
        shard_keys[first_idx] = hashes[first_idx]
        return {
            "shard": shard_keys % np.uint64(num_shards),
            "head": heads,
            "after": _compute_block_fingerprints(
                head_hashes, anchors, config.block_bytes, bytes_after, digests
            ),
            "before": _compute_block_fingerprints(
                head_hashes, anchors, -config.block_bytes, bytes_before, digests
            ),
            **{name: batch[name].take(rows) for name in TEXT_KEY},
            "start": starts - (np.cumsum(lengths) - lengths)[rows],
            "length": ends - starts,
            "surplus": surplus,
            "digest": digests.view(np.int64),
            "paired": (counts[inverse] > 1) | (surplus > 0),
        }

    return map_batches(
        texts.where(F.octet_length("text") >= config.window_bytes),
        build_batch_entries,
        _ENTRY_SCHEMA,
    )


def _compute_block_fingerprints(
    head_hashes: np.ndarray,
    anchors: np.ndarray,
    step: int,
    available_bytes: np.ndarray,
    digests: np.ndarray,
) -> np.ndarray:
    """Pack the fingerprints for one direction. Blocks outside the segment use its digest instead."""
    fingerprints = np.zeros(len(anchors), np.uint64)
    for block in range(1, _BLOCKS + 1):
        block_hashes = head_hashes.take(anchors + block * step, mode="clip")
        hashes = np.where(
            block * abs(step) <= available_bytes,
            block_hashes,
            digests << np.uint64(block * _MARK_BITS),
        )
        fingerprints = fingerprints << np.uint64(_MARK_BITS) | hashes >> np.uint64(
            64 - _MARK_BITS
        )
    return fingerprints.astype(np.uint32).view(np.int32)


def _split_into_segments(
    head_hashes: np.ndarray, lengths: np.ndarray, config: IndexConfig
) -> tuple[np.ndarray, ...]:
    """Return the row index, anchor, start, end and surplus of each segment.

    Every text must be at least one window long.
    """
    # Pack the position into the low bits so the minimum also gives the argmin, leftmost on ties.
    position_bits = np.uint64(32)
    minimizers = head_hashes << position_bits | np.arange(
        len(head_hashes), dtype=np.uint64
    )
    for step in _doubling_steps(1, config.window_bytes - config.head_bytes + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    text_starts = np.cumsum(lengths) - lengths
    text_last_windows = text_starts + lengths - config.window_bytes
    is_segment_start = run_start_mask(minimizers)
    is_segment_start[text_starts] = True
    starts = np.flatnonzero(is_segment_start)
    rows = np.searchsorted(text_starts, starts, "right") - 1
    last_windows = np.minimum(
        np.r_[starts[1:], len(minimizers)] - 1, text_last_windows[rows]
    )
    in_bounds = starts <= last_windows
    anchors = minimizers[starts[in_bounds]].astype(np.uint32).astype(np.int64)
    rows = rows[in_bounds]
    starts = starts[in_bounds]
    ends = last_windows[in_bounds] + config.window_bytes
    is_first = ~_flag_consecutive_duplicates(
        head_hashes, rows, starts, ends - starts, config.head_bytes
    )
    surplus = ends[np.roll(is_first, -1)] - ends[is_first]
    return rows[is_first], anchors[is_first], starts[is_first], ends[is_first], surplus


def _flag_consecutive_duplicates(
    hashes: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    width: int,
) -> np.ndarray:
    """Flag segments equal to the previous one in the same text, using hashes of ``width`` bytes."""
    candidate_idx = np.flatnonzero(~run_start_mask(rows) & ~run_start_mask(lengths))
    for offset in range(0, lengths.max(), width):
        positions = np.minimum(offset, lengths[candidate_idx] - width)
        candidate_idx = candidate_idx[
            hashes[starts[candidate_idx] + positions]
            == hashes[starts[candidate_idx - 1] + positions]
        ]
    return np.bincount(candidate_idx, minlength=len(rows)) > 0


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the byte length of each."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    return b"".join(texts.cast(pa.binary()).to_pylist()), lengths


def compute_window_hashes(data: bytes, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each ``width``-byte sliding window by doubling from eight bytes."""
    hashes = combine_hashes(sliding_uint64_view(data).copy(), np.uint64(width))
    for step in _doubling_steps(_WORD_BYTES, width):
        hashes = combine_hashes(hashes[:-step], hashes[step:])
    return hashes


def _doubling_steps(current_width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a window to ``target_width`` by combining it with shifted copies."""
    while current_width < target_width:
        yield (step := min(current_width, target_width - current_width))
        current_width += step
