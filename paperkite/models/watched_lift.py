"""Difference-in-differences estimate of the lift in likes from paid promotion of tracked notes.

A tracked note is visited right after publication and again at least a week later. Growth between
the two visits is compared between notes whose promotion started in that interval (treatment) and
notes that were never promoted (control). Each note is its own baseline, so brands promoting notes
that start well does not bias the estimate, unless those notes also grow faster organically.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.functions.times import (
    api_time,
    hours_between,
    epoch_millis_to_local_time,
)
from paperkite.models.promotion_lift import Z_95
from paperkite.operators.joins import skew_aware_join
from paperkite.plans.creators import fans_tier
from paperkite.settings import LOCAL_TIME_ZONE
from paperkite.sources.web_pages import VISIT_ORDER

UNKNOWN_TIER = -1


@dataclass(frozen=True)
class ObservationWindow:
    """An eligible note's maximum age at its first visit and minimum age at its last, in hours."""

    first_hours: float = 2.0
    last_hours: float = 168.0


def build_tracked_notes(
    visits: DataFrame,
    promotions: DataFrame,
    creators: DataFrame,
    window: ObservationWindow = ObservationWindow(),
) -> DataFrame:
    """Return each eligible note's follower tier, first and last likes, and ``promoted`` flag.

    Both visits must have a positive like count. A note whose promotion start is unknown or not
    strictly between the visits is neither treatment nor control, and is excluded.
    """
    visit_order = F.struct(*VISIT_ORDER)
    snapshot = F.struct("fetched_at", "likes", "published_ms")
    notes = (
        visits.dropna(subset=["note_id", "likes"])
        .groupBy("note_id")
        .agg(
            F.min_by(snapshot, visit_order).alias("first"),
            F.max_by(snapshot, visit_order).alias("last"),
            F.min_by("author_id", F.when(F.isnotnull("author_id"), visit_order)).alias(
                "user_id"
            ),
        )
    )
    published_at = epoch_millis_to_local_time(
        F.col("first.published_ms"), LOCAL_TIME_ZONE
    )
    eligible_notes = notes.where(
        (hours_between(published_at, F.col("first.fetched_at")) <= window.first_hours)
        & (hours_between(published_at, F.col("last.fetched_at")) >= window.last_hours)
        & (F.least("first.likes", "last.likes") > 0)
    )
    promotion_starts = promotions.groupBy("note_id").agg(
        F.min(api_time("heat_start_time")).alias("began"), F.lit(True).alias("listed")
    )
    cohort = eligible_notes.join(promotion_starts, "note_id", "left").where(
        "listed IS NULL OR (began > first.fetched_at AND began < last.fetched_at)"
    )
    tiers = creators.select("user_id", fans_tier().alias("fans_tier"))
    return skew_aware_join(cohort, tiers, "user_id").select(
        "note_id",
        F.coalesce("fans_tier", F.lit(UNKNOWN_TIER)).alias("fans_tier"),
        F.isnotnull("listed").alias("promoted"),
        F.col("first.likes").alias("first_likes"),
        F.col("last.likes").alias("last_likes"),
    )


def lift(tracked_notes: DataFrame) -> DataFrame:
    """Estimate the multiplicative lift in likes, per follower tier and overall (null tier).

    Also returns a 95% confidence interval from unpooled variances and the incremental likes due to
    promotion. The lift, both bounds and the incremental likes are null if either the treatment or
    the control group has fewer than two notes.
    """
    is_promoted = F.col("promoted")
    log_growth = F.ln(F.col("last_likes") / F.col("first_likes"))
    treated = F.when(is_promoted, log_growth)
    control = F.when(~is_promoted, log_growth)

    def variance_of_mean(values: Column) -> Column:
        return F.try_divide(F.var_samp(values), F.count(values))

    std_error = F.sqrt(variance_of_mean(treated) + variance_of_mean(control))
    effect = F.when(std_error.isNotNull(), F.avg(treated) - F.avg(control))
    promoted_likes = F.sum(F.when(is_promoted, F.col("last_likes").cast("double")))
    return tracked_notes.rollup("fans_tier").agg(
        F.count(treated).alias("promoted_notes"),
        F.count(control).alias("control_notes"),
        F.exp(effect).alias("lift"),
        F.exp(effect - Z_95 * std_error).alias("lift_low"),
        F.exp(effect + Z_95 * std_error).alias("lift_high"),
        (promoted_likes * (1 - F.exp(-effect))).alias("extra_likes"),
    )
