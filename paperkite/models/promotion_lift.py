"""Estimation of the lift in likes from paid promotion, using coarsened exact matching.

Each promoted note is matched with unpromoted notes that were observed at a similar age and whose
authors have similar follower and read counts. Likes are log-transformed so that a few outliers do
not dominate the result. The estimate is observational and subject to selection bias: if brands
promote the notes that would have done better anyway, the lift is overstated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.functions.numbers import round_money, ratio, total
from paperkite.functions.times import (
    api_time,
    hours_between,
    epoch_millis_to_local_time,
)
from paperkite.operators.joins import skew_aware_join
from paperkite.plans.creators import fans_tier
from paperkite.settings import LOCAL_TIME_ZONE
from paperkite.sources.web_pages import get_latest_notes

# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.96
# Note age is capped here because likes hardly change afterwards.
_MATURITY_DAYS = 15


def _log2_bucket(value: Column) -> Column:
    return F.floor(F.log2(value + 1.0))


def build_note_observations(
    notes: DataFrame, promotions: DataFrame, creators: DataFrame
) -> DataFrame:
    """Return each note's latest like count, bucketed covariates and promotion status.

    Notes whose promotion began after that count was fetched are neither treated nor controls, and
    are excluded.
    """
    notes_with_likes = notes.where(F.isnotnull("likes"))
    promotions_by_note = promotions.groupBy("note_id").agg(
        F.min(api_time("heat_start_time")).alias("promoted_from"),
        total("spend").alias("spend"),
    )
    authors = creators.select(
        F.col("user_id").alias("author_id"),
        fans_tier().cast("string").alias("fans_tier"),
        _log2_bucket(F.col("click_mid_num")).alias("reads_band"),
    )
    published_at = epoch_millis_to_local_time(F.col("published_ms"), LOCAL_TIME_ZONE)
    age_days = hours_between(published_at, F.col("fetched_at")) / 24
    latest_notes = get_latest_notes(
        notes_with_likes, "author_id", "published_ms", "likes"
    )
    return (
        skew_aware_join(
            latest_notes.join(promotions_by_note, "note_id", "left"),
            authors,
            "author_id",
        )
        .where("(promoted_from > fetched_at) IS NOT TRUE")
        .select(
            F.coalesce("fans_tier", F.lit("unknown")).alias("fans_tier"),
            "reads_band",
            _log2_bucket(F.least(age_days, F.lit(_MATURITY_DAYS))).alias("age_band"),
            F.isnotnull("spend").alias("promoted"),
            "likes",
            "spend",
        )
    )


def estimate_lift(observations: DataFrame) -> DataFrame:
    """Estimate the average treatment effect on promoted notes, per follower tier and for 'all'.

    ``lift`` is the multiplicative effect on likes, with a 95% confidence interval. ``likes``,
    ``extra_likes`` and ``spend`` cover only matched notes: those with a control in their stratum.
    """
    strata = (
        observations.withColumn("outcome", F.log1p("likes"))
        .groupBy("fans_tier", "reads_band", "age_band")
        .agg(
            F.expr("count_if(promoted) AS treated"),
            F.expr("count_if(NOT promoted) AS controls"),
            F.expr("avg(outcome) FILTER (WHERE promoted) AS treated_mean"),
            F.expr("avg(outcome) FILTER (WHERE NOT promoted) AS control_mean"),
            F.expr("var_pop(outcome) FILTER (WHERE promoted) AS treated_variance"),
            F.expr("var_pop(outcome) FILTER (WHERE NOT promoted) AS control_variance"),
            F.expr("sum(double(likes)) FILTER (WHERE promoted) AS likes"),
            F.sum("spend").alias("spend"),
        )
        .where("treated > 0")
    )

    def sum_matched(expression: str) -> Column:
        return total(F.when(F.col("controls") > 0, F.expr(expression)))

    num_matched = sum_matched("treated")
    effect = ratio(sum_matched("treated * (treated_mean - control_mean)"), num_matched)
    sum_of_squares = sum_matched(
        "treated * treated_variance + controls * control_variance"
    )
    pooled_variance = ratio(sum_of_squares, sum_matched("treated + controls - 2"))
    std_error = ratio(
        F.sqrt(pooled_variance * sum_matched("treated * (1 + treated / controls)")),
        num_matched,
    )
    extra_likes = sum_matched("likes") * (1 - F.exp(-effect))
    return (
        strata.withColumn("fans_tier", F.explode(F.array("fans_tier", F.lit("all"))))
        .groupBy("fans_tier")
        .agg(
            F.sum("treated").alias("promoted_notes"),
            num_matched.alias("matched_notes"),
            sum_matched("controls").alias("control_notes"),
            F.exp(effect).alias("lift"),
            F.exp(effect - Z_95 * std_error).alias("lift_low"),
            F.exp(effect + Z_95 * std_error).alias("lift_high"),
            sum_matched("likes").alias("likes"),
            extra_likes.alias("extra_likes"),
            ratio(extra_likes, num_matched).alias("extra_likes_per_note"),
            round_money(sum_matched("spend")).alias("spend"),
            ratio(sum_matched("spend"), extra_likes).alias("cost_per_extra_like"),
        )
    )
