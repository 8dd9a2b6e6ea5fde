"""Explode integer ranges into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.operators.joins import repartition_for_parallelism

_BLOCK_SIZE = 65_536


def expand_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Emit one row per integer from ``first`` to ``last`` inclusive; an empty range emits none.

    Long ranges are split into blocks and repartitioned, so no task or array holds a whole range.
    """
    first = first.cast("bigint")
    last = last.cast("bigint")
    block_starts = F.explode(F.sequence(first, last, F.lit(_BLOCK_SIZE)))
    blocks = repartition_for_parallelism(
        df.where(first <= last).withColumn("_start", block_starts),
        *df.columns,
        "_start",
    )
    block_values = F.sequence(
        "_start", F.least(F.col("_start") + (_BLOCK_SIZE - 1), last)
    )
    return blocks.withColumn(output_col, F.explode(block_values)).drop("_start")
