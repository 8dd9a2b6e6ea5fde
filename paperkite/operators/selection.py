"""Deduplication and top-N selection per group, with map-side pruning before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperkite.operators.ordering import Order, with_position

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Order, **aggregates: Column
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire last row by ``order``. Null keys form one group.

    Each named aggregate is computed over all rows for the key and added as a column, replacing any
    existing column of that name.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    return (
        df.groupBy(*keys)
        .agg(
            F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select(*keys, "_latest.*", *aggregates)
    )


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    limit: int,
    output_col: str = "position",
) -> DataFrame:
    """Keep the first ``limit`` rows of each group, with a 1-based row number in ``output_col``."""
    # Up to this threshold, Spark applies the per-group limit before the shuffle.
    if limit <= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        group_window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(output_col, F.row_number().over(group_window)).where(
            F.col(output_col) <= limit
        )
    top_rows = with_position(df, keys, order, output_col).where(
        F.col(output_col) <= limit
    )
    return top_rows.withColumn(output_col, F.col(output_col).cast("int"))
