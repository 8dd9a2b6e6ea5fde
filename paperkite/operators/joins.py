"""Equi-join helpers: skew handling, broadcasts gated by row count, and Bloom filter pre-filtering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperkite.session import get_shuffle_partitions

MAX_BROADCAST_ROWS_SETTING = "spark.paperkite.maxBroadcastRows"
MAX_BROADCAST_ROWS = 1_000_000

MAYBE_LISTED = "maybe_listed"
# Caps the broadcast size of the Bloom filter, which has one row per non-zero 64-bit word.
_BLOOM_FILTER_WORDS = 1 << 22
_BITS_PER_KEY = 4


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether this many narrow rows (e.g. an id and a number) are safe to broadcast."""
    return row_count <= int(
        spark.conf.get(MAX_BROADCAST_ROWS_SETTING, str(MAX_BROADCAST_ROWS))
    )


def broadcast_if_small(rows: DataFrame, max_row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if the upper bound on its row count allows it.

    Without the hint, Spark would shuffle the other side before detecting that this side is small.
    """
    return (
        F.broadcast(rows) if fits_broadcast(rows.sparkSession, max_row_count) else rows
    )


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the shuffle partition count before a step that is expensive for its input size.

    Adaptive query execution (AQE) sizes partitions by input bytes, and would give such a step too
    few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows``, whose join key may be heavily skewed, to ``lookup_df``.

    AQE broadcasts the lookup table if it is small at runtime, and otherwise splits skewed
    partitions. It can only split when both sides come directly from a shuffle, which is not the
    case for a table just aggregated by the join key. Null-safe equality hashes differently from
    the plain key, which forces a new shuffle on both sides.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if not nulls_match:
        lookup_df = lookup_df.dropna(subset=join_keys)
    key_aliases = {key: f"_looked_up_{key}" for key in join_keys}
    condition = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def flag_with_bloom_filter(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """Add ``maybe_listed``, true for every row whose key is in ``listed`` and a few false positives.

    ``listed`` must contain only the key columns. Use this to pre-filter large rows before parsing
    or shuffling them. Only a Bloom filter of bounded size is broadcast, however many keys there
    are. The false positive rate is about 0.1% for ten million keys and 10% for fifty million.
    """
    keys = [F.col(field.name).cast(field.dataType) for field in listed.schema]
    word_index, mask = _bloom_word_and_mask(F.xxhash64(*keys))
    bloom_filter = listed.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_contain = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.withColumn(MAYBE_LISTED, might_contain).drop("_word", "_bits")


def probably_listed(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """Keep the rows flagged by :func:`flag_with_bloom_filter`.

    The result may include false positives, so it must be followed by an exact join.
    """
    return flag_with_bloom_filter(rows, listed).where(MAYBE_LISTED).drop(MAYBE_LISTED)


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index (the low bits of its hash) and its mask in that word."""
    mask = F.lit(0).cast("bigint")
    for i in range(1, _BITS_PER_KEY + 1):
        bit_position = (
            F.shiftrightunsigned(key_hash, 64 - 6 * i).bitwiseAND(63).cast("int")
        )
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
        )
    return key_hash.bitwiseAND(_BLOOM_FILTER_WORDS - 1), mask
