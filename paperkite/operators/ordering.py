"""Skew-resistant window operations: row numbers, running sums and neighbouring values.

A window function processes a whole group in one task. This module samples the data to find
oversized groups and splits each into contiguous slices. Windows run per slice, and a small summary
table with one row per slice supplies the carry-over from the other slices. Results are exact: the
sample only affects load balancing.

An ``Order`` is a list of sort keys (ascending, nulls first) that must be unique within a group. The
input is read more than once, so expensive or non-deterministic input should be materialized first.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from paperkite.operators.joins import skew_aware_join
from paperkite.session import get_shuffle_partitions

Order = Sequence[Column | str]

# Groups with fewer rows than this are not worth splitting.
MIN_SLICE_ROWS_SETTING = "spark.paperkite.minSliceRows"
MIN_SLICE_ROWS = 100_000
# Caps the size of the sample, the boundary list and the broadcast carry-over table.
MAX_SLICES = 16_384

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32
_BLOCK_SIZE_MULTIPLIER = 32
_IS_BOUNDARY_COL = "_is_cut"
_SLICE_COL = "_slice"
_POINT_COL = "_point"


def descending(column: Column | str) -> Column:
    """Return a sort key that orders a numeric column descending. Unlike negation, it cannot overflow."""
    return -1 - (F.col(column) if isinstance(column, str) else column)


def nulls_last(*columns: Column | str) -> list[Column | str]:
    """Return sort keys that order each column with nulls last."""
    return [key for column in columns for key in (F.isnull(column), column)]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped and ordered by :func:`ordered_groups`. Chained operations share one shuffle."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _has_cuts: bool

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding internal columns."""
        return self._rows.drop(_IS_BOUNDARY_COL, _SLICE_COL, _POINT_COL)

    def position(self, output_col: str, start: int = 1) -> "OrderedGroups":
        """Add consecutive row numbers within each group, beginning at ``start``."""
        slice_row_number = F.row_number().over(self._slice_window()).cast("bigint") + (
            start - 1
        )
        return self._plus_earlier_slices(output_col, slice_row_number, F.lit(1))

    def running_sum(self, value: Column | str, output_col: str) -> "OrderedGroups":
        """Add the cumulative sum of a non-null value within each group, including the current row."""
        cumulative_window = self._slice_window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._plus_earlier_slices(
            output_col, F.sum(value).over(cumulative_window), value
        )

    def previous(self, value: Column | str, output_col: str) -> "OrderedGroups":
        """Add the last non-null value before each row in its group."""
        return self._nearest(value, output_col, looking_back=True)

    def following(self, value: Column | str, output_col: str) -> "OrderedGroups":
        """Add the first non-null value after each row in its group."""
        return self._nearest(value, output_col, looking_back=False)

    def surrounding(
        self, value: Column | str, output_col: str, radius: int
    ) -> "OrderedGroups":
        """Collect ``value`` from each row and up to ``radius`` rows on either side into an array.

        If any group is split, rows are instead bucketed into blocks by position, and rows near a
        block boundary are replicated into the adjacent block.
        """
        if not self._has_cuts:
            window_values = F.collect_list(value).over(
                self._slice_window().rowsBetween(-radius, radius)
            )
            return replace(self, _rows=self._rows.withColumn(output_col, window_values))
        block_size = _BLOCK_SIZE_MULTIPLIER * radius + 1
        block_ids = [
            F.expr(f"(_position + {offset}) DIV {block_size}")
            for offset in (0, -radius, radius)
        ]
        block_window = Window.partitionBy(*self._keys, "_block").orderBy("_position")
        df = (
            self.position("_position")
            ._rows.withColumn(
                "_block", F.explode(F.array_distinct(F.array(*block_ids)))
            )
            .withColumn(
                output_col,
                F.collect_list(value).over(block_window.rowsBetween(-radius, radius)),
            )
            .where(F.col("_block") == block_ids[0])
        )
        return replace(self, _rows=df.drop("_position", "_block"))

    def _slice_window(self, ascending: bool = True) -> WindowSpec:
        direction = F.asc if ascending else F.desc
        return Window.partitionBy(*self._keys, _SLICE_COL).orderBy(
            direction(_POINT_COL)
        )

    def _slices_before(self, ascending: bool = True) -> WindowSpec:
        direction = F.asc if ascending else F.desc
        group_window = Window.partitionBy(*self._keys).orderBy(direction(_SLICE_COL))
        return group_window.rowsBetween(Window.unboundedPreceding, -1)

    def _plus_earlier_slices(
        self, output_col: str, slice_running_total: Column, value: Column | str
    ) -> "OrderedGroups":
        df = self._rows.withColumn(output_col, slice_running_total)
        if self._has_cuts:
            carry_over = F.sum("_summary").over(self._slices_before())
            df = self._with_carried(df, F.sum(value), carry_over)
            df = df.withColumn(
                output_col, F.col(output_col) + F.coalesce("_carried", F.lit(0))
            )
        return replace(self, _rows=df.drop("_carried"))

    def _nearest(
        self, value: Column | str, output_col: str, looking_back: bool
    ) -> "OrderedGroups":
        preceding_window = self._slice_window(looking_back).rowsBetween(
            Window.unboundedPreceding, -1
        )
        df = self._rows.withColumn(
            output_col, F.last(value, ignorenulls=True).over(preceding_window)
        )
        if self._has_cuts:
            agg_func = F.max_by if looking_back else F.min_by
            summary = agg_func(value, F.when(F.isnotnull(value), F.col(_POINT_COL)))
            carry_over = F.last("_summary", ignorenulls=True).over(
                self._slices_before(looking_back)
            )
            df = self._with_carried(df, summary, carry_over)
            df = df.withColumn(output_col, F.coalesce(output_col, "_carried"))
        return replace(self, _rows=df.drop("_carried"))

    def _with_carried(
        self, df: DataFrame, summary: Column, carry_over: Column
    ) -> DataFrame:
        """Join in each slice's carry-over from the other slices of its group.

        Only split groups are summarized, so the broadcast table has at most two rows per boundary.
        """
        slice_key = [*self._keys, _SLICE_COL]
        slice_carry_overs = (
            self._rows.where(_IS_BOUNDARY_COL)
            .groupBy(*slice_key)
            .agg(summary.alias("_summary"))
            .select(*slice_key, carry_over.alias("_carried"))
        )
        return skew_aware_join(
            df, F.broadcast(slice_carry_overs), slice_key, nulls_match=True
        )


def ordered_groups(df: DataFrame, keys: Sequence[str], order: Order) -> OrderedGroups:
    """Group rows by ``keys`` and sort each group by ``order``.

    Null keys are grouped together. If ``keys`` is empty, all rows form a single group.
    """
    fields = [
        part for index, key in enumerate(order) for part in (F.lit(f"key_{index}"), key)
    ]
    with_sort_key = df.withColumn(_POINT_COL, F.named_struct(*fields))
    range_key = F.struct(
        F.xxhash64(F.lit(0), *keys).alias("group"), F.col(_POINT_COL).alias("point")
    )
    boundary_groups, boundaries = _choose_slice_boundaries(
        with_sort_key.select(range_key.alias("place"))
    )
    is_split = range_key["group"].isin(set(boundary_groups))
    sliced = with_sort_key.withColumns(
        {_IS_BOUNDARY_COL: is_split, _SLICE_COL: F.when(is_split, 0)}
    )
    # A row's slice index is the number of boundaries before it, found by an unrolled binary search.
    for power in reversed(range(len(boundary_groups).bit_length())):
        is_past_boundary = (
            F.get(boundaries, F.col(_SLICE_COL) + (2**power - 1)) < range_key
        )
        sliced = sliced.withColumn(
            _SLICE_COL,
            F.col(_SLICE_COL) + F.when(is_past_boundary, 2**power).otherwise(0),
        )
    return OrderedGroups(sliced, tuple(keys), bool(boundary_groups))


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    output_col: str = "position",
    start: int = 1,
) -> DataFrame:
    """Add each row's row number within its group."""
    return ordered_groups(df, keys, order).position(output_col, start).rows


def _choose_slice_boundaries(range_keys: DataFrame) -> tuple[list[int], Column | None]:
    """Sample slice boundaries for large groups.

    Returns the group hash of each boundary and a sorted array of the boundaries, or ``([], None)``
    if the whole input fits in one slice.
    """
    spark = range_keys.sparkSession
    row_count = range_keys.count()
    slice_count = min(_SLICES_PER_PARTITION * get_shuffle_partitions(spark), MAX_SLICES)
    min_slice_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
    rows_per_slice = max(min_slice_rows, math.ceil(row_count / slice_count))
    if row_count <= rows_per_slice:
        return [], None

    group_window = Window.partitionBy("place.group").orderBy("place")
    is_slice_end = F.row_number().over(group_window) % _SAMPLES_PER_SLICE == 0
    has_enough_remaining = F.isnotnull(
        F.lead("place", _SAMPLES_PER_SLICE // 2).over(group_window)
    )
    boundary_groups, boundaries_json = (
        range_keys.sample(
            fraction=min(1.0, _SAMPLES_PER_SLICE / rows_per_slice), seed=0
        )
        .withColumn("is_cut", is_slice_end & has_enough_remaining)
        .where("is_cut")
        .agg(F.sort_array(F.collect_list("place")).alias("cuts"))
        .select("cuts.group", F.to_json("cuts"))
        .first()
    )
    # Embed the boundaries as a literal so that every task and retry sees the same values.
    return boundary_groups, F.from_json(
        F.lit(boundaries_json), ArrayType(range_keys.schema["place"].dataType)
    )
