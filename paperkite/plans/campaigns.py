"""Campaign performance reports: KPI attainment, spend efficiency and creator retention."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperkite.functions.numbers import round_money, ratio
from paperkite.functions.times import format_month
from paperkite.functions.urls import canonical_url, first_url
from paperkite.operators.columns import (
    concat_batches,
    require_columns,
    with_costly_columns,
)
from paperkite.operators.selection import first_per_group
from paperkite.plans.costs import build_ledger_entries, ledger_aggregates
from paperkite.plans.payouts import VIRAL_LIKES, with_submission_time
from paperkite.settings import KpiTargets
from paperkite.sources.layouts import PUBLISHED_POSTS


def like_metric_conditions(likes: Column) -> dict[str, Column]:
    """Return the filter condition for each metric. The three like bands are disjoint."""
    return {
        "likes_10000": likes >= 10_000,
        "likes_1000": likes.between(1_000, 9_999),
        "likes_100": likes.between(100, 999),
        "posts": F.lit(True),
    }


def count_posts_by_like_band(
    posts: DataFrame, likes_col: str, by: Sequence[str]
) -> DataFrame:
    """Count posts per group, with one column per metric. Supports streaming DataFrames."""
    conditions = like_metric_conditions(F.col(likes_col))
    return posts.groupBy(*by).agg(
        *(F.count_if(cond).alias(name) for name, cond in conditions.items())
    )


def _unpivot_with_targets(band_counts: DataFrame, targets: KpiTargets) -> DataFrame:
    metric_targets = asdict(targets)
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.lit(target).cast("bigint").alias("target"),
            F.col(metric).alias("actual"),
        )
        for metric, target in metric_targets.items()
    ]
    return band_counts.select("*", F.inline(F.array(*metric_structs))).drop(
        *metric_targets
    )


def build_kpi_report(
    published_posts: DataFrame,
    targets: KpiTargets = KpiTargets(),
    by: Sequence[str] = ("campaign_id",),
) -> DataFrame:
    """Compare the target and actual number of tracked posts for each campaign and metric."""
    require_columns(published_posts, [*by, *PUBLISHED_POSTS.headers], "published posts")
    report = _unpivot_with_targets(
        count_posts_by_like_band(published_posts, "likes", by), targets
    )
    return report.withColumn("met", F.col("actual") >= F.col("target"))


def find_target_hit_dates(
    posts: DataFrame, targets: KpiTargets = KpiTargets()
) -> DataFrame:
    """Find the submission with which each campaign reached each target, and the days it took."""
    timed_posts = with_submission_time(posts)
    metric_targets = asdict(targets)
    conditions = like_metric_conditions(F.col("like_number"))
    matched_metrics = F.array(
        *(F.when(cond, name) for name, cond in conditions.items())
    )
    post_metrics = timed_posts.select(
        "campaign_id",
        "submission_id",
        "submitted_at",
        F.explode(matched_metrics).alias("metric"),
    ).where(F.isnotnull("metric"))
    earliest_posts = first_per_group(
        post_metrics,
        ["campaign_id", "metric"],
        ["submitted_at", "submission_id"],
        max(*metric_targets.values(), 1),
    )
    # Each window partition is small by now and still includes the campaign's first post.
    first_submitted_at = F.min("submitted_at").over(Window.partitionBy("campaign_id"))
    milestones = earliest_posts.select(
        "campaign_id",
        "metric",
        F.col("position").cast("bigint").alias("target"),
        "submission_id",
        F.col("submitted_at").alias("reached_at"),
        F.datediff("submitted_at", first_submitted_at).alias("days_taken"),
    )
    report = _unpivot_with_targets(
        count_posts_by_like_band(timed_posts, "like_number", ["campaign_id"]), targets
    )
    return report.join(milestones, ["campaign_id", "metric", "target"], "left")


def compute_tracking_coverage(
    posts: DataFrame, published_posts: DataFrame
) -> DataFrame:
    """Measure how well each campaign's tracking sheet (the KPI source) covers the posts it pays for.

    Counts the distinct links that are both submitted and tracked, only submitted by creators, and
    only tracked by staff. ``untracked_viral`` counts untracked links that claim enough likes for
    a bonus.
    """
    all_links = concat_batches(
        posts.selectExpr(
            "campaign_id", "note_url AS link", "like_number AS claimed_likes"
        ),
        published_posts.selectExpr(
            "campaign_id", "post_link AS link", "true AS tracked"
        ),
    )
    is_submitted = F.isnotnull("claimed_likes")
    is_tracked = F.isnotnull("tracked")
    return (
        with_costly_columns(all_links, {"url": canonical_url(first_url("link"))})
        .where(F.isnotnull("url"))
        .groupBy("campaign_id", "url")
        .agg(
            F.max("claimed_likes").alias("claimed_likes"),
            F.max("tracked").alias("tracked"),
        )
        .groupBy("campaign_id")
        .agg(
            F.count_if(is_submitted & is_tracked).alias("matched_links"),
            F.count_if(~is_tracked).alias("untracked_links"),
            F.count_if(~is_submitted).alias("unclaimed_links"),
            F.count_if(~is_tracked & (F.col("claimed_likes") >= VIRAL_LIKES)).alias(
                "untracked_viral"
            ),
            ratio(
                F.count_if(is_submitted & is_tracked), F.count_if(is_submitted)
            ).alias("coverage"),
        )
    )


def summarize_spend(
    campaigns: DataFrame, earnings: DataFrame, cost_sheet: DataFrame, kpis: DataFrame
) -> DataFrame:
    """Summarize payouts, fees, engagement and the number of targets met for each campaign."""
    payouts = earnings.groupBy("campaign_id").agg(F.sum("amount").alias("payouts"))
    costs = (
        build_ledger_entries(cost_sheet)
        .groupBy("campaign_id")
        .agg(*ledger_aggregates())
    )
    targets_met = kpis.groupBy("campaign_id").agg(
        F.count_if("met").cast("int").alias("targets_met")
    )
    total_spend = round_money(F.expr("payouts + creator_fees + promotion_fees"))
    return (
        campaigns.select("campaign_id", "product_name")
        .join(payouts, "campaign_id", "left")
        .join(costs, "campaign_id", "left")
        .join(targets_met, "campaign_id", "left")
        .fillna(0)
        .select(
            "campaign_id",
            "product_name",
            "payouts",
            round_money("creator_fees").alias("creator_fees"),
            round_money("promotion_fees").alias("promotion_fees"),
            total_spend.alias("total_spend"),
            "engagement",
            ratio(total_spend, F.col("engagement")).alias("cost_per_engagement"),
            "targets_met",
        )
    )


def build_retention_cohorts(posts: DataFrame) -> DataFrame:
    """Compute monthly creator retention, with cohorts defined by the month of the first post."""
    monthly_activity = (
        with_submission_time(posts.where("nickname != ''"))
        .groupBy("nickname", F.trunc("submitted_at", "month").alias("month"))
        .agg(F.count("*").alias("posts"))
    )
    # Partitions of both windows hold at most one row per calendar month.
    first_month = F.min("month").over(Window.partitionBy("nickname"))
    cohort_size = F.max("creators").over(Window.partitionBy("cohort"))
    return (
        monthly_activity.withColumn("first_month", first_month)
        .groupBy(
            format_month("first_month").alias("cohort"),
            F.months_between("month", "first_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("creators"), F.sum("posts").alias("posts"))
        .withColumn("retention", F.col("creators") / cohort_size)
    )
