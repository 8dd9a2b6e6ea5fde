"""Approximate nearest neighbour search in three dimensions, without an all-pairs comparison.

Points that are close in space are usually close on a Z-order curve, and shifted copies of the curve
cover its discontinuities (Liao, Lopez and Leutenegger, "High dimensional similarity search with
space filling curves", 2001). Each point is compared with a fixed number of points on a few such
curves, so the cost per point is the same in dense and sparse regions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.operators.ordering import ordered_groups
from paperkite.session import materialize

_NUM_CURVES = 3
_WINDOW_ROWS_PER_NEIGHBOUR = 3
_CELLS_PER_UNIT = 2**12
_CELLS_PER_AXIS = 2**20


def find_nearest_neighbours(
    points: DataFrame, key: str, group_col: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Find each point's ``k`` approximate nearest neighbours in its group, or all if there are fewer.

    Returns the key, ``position`` (1-based, nearest first), the group, ``neighbour`` (the
    neighbour's key) and the exact Euclidean ``distance``.
    """
    curve_points = materialize(points.select(key, group_col, *axes)).withColumn(
        "curve", F.explode(F.lit(list(range(_NUM_CURVES))))
    )
    z_ordered = ordered_groups(
        curve_points, [group_col, "curve"], [_z_order(axes), key]
    )
    with_candidates = z_ordered.surrounding(
        F.struct(key, *axes), "nearby", _WINDOW_ROWS_PER_NEIGHBOUR * k
    ).rows

    def compute_distance(other: Column) -> Column:
        squared_diffs = [(other[axis] - F.col(axis)) ** 2 for axis in axes]
        return F.struct(
            F.sqrt(sum(squared_diffs)).alias("distance"), other[key].alias("neighbour")
        )

    def take_nearest(candidates: Column) -> Column:
        return F.slice(F.sort_array(candidates), 1, k).alias("nearest")

    other_points = F.filter("nearby", lambda other: other[key] != F.col(key))
    return (
        with_candidates.select(
            key, group_col, take_nearest(F.transform(other_points, compute_distance))
        )
        .groupBy(key, group_col)
        .agg(take_nearest(F.array_distinct(F.flatten(F.collect_list("nearest")))))
        .select(key, group_col, F.posexplode("nearest").alias("index", "found"))
        .selectExpr(
            key, "index + 1 AS position", group_col, "found.neighbour", "found.distance"
        )
    )


def _z_order(axes: Sequence[str]) -> Column:
    """Compute a point's Morton code on its curve by interleaving the bits of its cell indices."""
    shift = F.col("curve") * (_CELLS_PER_AXIS // _NUM_CURVES)

    def spread_bits(axis: str) -> Column:
        cell = F.pmod(F.floor(F.col(axis) * _CELLS_PER_UNIT) + shift, _CELLS_PER_AXIS)
        # Parsing the binary digits as octal inserts two zero bits between adjacent bits.
        return F.conv(F.bin(cell), 8, 10).cast("bigint")

    x, y, z = map(spread_bits, axes)
    return x * 4 + y * 2 + z
