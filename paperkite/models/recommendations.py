"""Creator recommendations for brands, based on order history.

The model assumes that a brand picks a category in proportion to its past bookings, then a creator
in that category in proportion to how many brands have booked them. With a small exploration rate,
it picks from the whole market instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperkite.operators.joins import skew_aware_join
from paperkite.operators.ordering import descending, with_position
from paperkite.operators.ranges import expand_range
from paperkite.operators.selection import first_per_group
from paperkite.plans.creators import primary_category
from paperkite.session import materialize

PAIR_KEYS = ("brand_id", "kol_id")

# The probability that a brand picks from the whole market rather than its usual categories.
_EXPLORATION_RATE = 0.05


def recommend(history: DataFrame, creators: DataFrame | None, k: int = 10) -> DataFrame:
    """Return each brand's top ``k`` creators from the history, excluding those it has booked.

    Without ``creators`` there are no categories, so ranking falls back to overall popularity.

    Creators are ranked within groups (``shelf``): one per category, plus a null group for the whole
    market. A brand's top ``k`` unbooked creators in a group rank no lower than ``k`` plus its
    bookings in that group, so limiting candidates to those ranks is exact and avoids a cross join.
    """
    booked_pairs = history.select(*PAIR_KEYS).distinct()
    groups = F.array(F.lit(None).cast("string"))
    if creators is not None:
        categories = creators.select(
            F.col("user_id").alias("kol_id"), primary_category().alias("category")
        )
        booked_pairs = skew_aware_join(booked_pairs, categories, "kol_id")
        groups = F.array_union(groups, F.array("category"))
    bookings = materialize(
        booked_pairs.select(*PAIR_KEYS, F.explode(groups).alias("shelf"))
    )

    def count_bookings(alias: str, *keys: str) -> DataFrame:
        return bookings.groupBy(*keys).agg(F.count("*").alias(alias))

    popularity_order = [descending("brands"), "kol_id"]
    ranked = with_position(
        count_bookings("brands", "shelf", "kol_id"),
        ["shelf"],
        popularity_order,
        "place",
    )
    group_counts = count_bookings("visits", "brand_id", "shelf")
    brand_totals = group_counts.where(F.isnull("shelf")).selectExpr(
        "brand_id", "visits AS bookings"
    )
    preferences = skew_aware_join(group_counts, brand_totals, "brand_id")
    preferences = skew_aware_join(
        preferences, count_bookings("demand", "shelf"), "shelf", nulls_match=True
    )

    candidate_ranks = expand_range(preferences, F.lit(1), F.col("visits") + k, "place")
    candidates = skew_aware_join(
        candidate_ranks, ranked, ["shelf", "place"], "inner", nulls_match=True
    )
    affinity = F.when(F.isnull("shelf"), _EXPLORATION_RATE).otherwise(
        F.expr("visits / bookings")
    )
    scored = (
        candidates.groupBy(*PAIR_KEYS)
        .agg(F.max(affinity * F.col("brands") / F.col("demand")).alias("score"))
        .join(bookings.where(F.isnull("shelf")), list(PAIR_KEYS), "left_anti")
    )
    top_k = first_per_group(scored, ["brand_id"], [-F.col("score"), "kol_id"], k)
    return top_k.select("brand_id", "position", "kol_id", "score")


def with_booking_outcome(
    recommendations: DataFrame, later_orders: DataFrame
) -> DataFrame:
    """Add ``booked_later``, which flags whether the brand later booked the recommended creator."""
    later_bookings = (
        later_orders.select(*PAIR_KEYS)
        .distinct()
        .withColumn("booked_later", F.lit(True))
    )
    return skew_aware_join(recommendations, later_bookings, PAIR_KEYS).fillna(
        {"booked_later": False}
    )
