"""Approximate distinct counts, percentiles and frequent tags from single-pass, fixed-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.functions.numbers import tier
from paperkite.functions.text import null_if_empty, trim
from paperkite.functions.times import epoch_millis_to_local_time, format_month
from paperkite.functions.urls import first_url
from paperkite.plans.followers import parse_followers
from paperkite.plans.payouts import with_submission_time
from paperkite.settings import LOCAL_TIME_ZONE, PayoutRules
from paperkite.sources.web_pages import get_latest_notes

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# With this many counters, the error in a tag's count is below 0.1% of all tag uses.
_TAG_COUNTERS = 10_000


def estimate_creator_reach(posts: DataFrame) -> DataFrame:
    """Count posts and estimate distinct creators and links per day, per month and for 'all'.

    Only daily sketches are built from the posts. Monthly and overall estimates use their unions.
    """
    sketch_inputs = {
        "creators": null_if_empty("nickname"),
        "links": first_url("note_url"),
    }
    daily_sketches = (
        with_submission_time(posts)
        .groupBy(F.to_date("submitted_at").alias("day"))
        .agg(
            F.count("*").alias("posts"),
            *(
                F.hll_sketch_agg(value, _HLL_BITS).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
    )
    periods = F.array(F.col("day").cast("string"), format_month("day"), F.lit("all"))
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("posts").alias("posts"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def _approx_percentiles(column: str, *percentiles: int) -> list[Column]:
    """Build percentile aggregates (``p50``, ``p90``, ...) that share a single sketch."""
    quantiles = [percentile / 100 for percentile in percentiles]
    values = F.percentile_approx(column, quantiles, _PERCENTILE_ACCURACY)
    return [
        values[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]


def estimate_like_percentiles(
    posts: DataFrame, rules: PayoutRules = PayoutRules()
) -> DataFrame:
    """Estimate p50, p90 and p99 like counts for each follower tier of the agency rate card."""
    tiers = [(threshold, f"{threshold:g}") for threshold, _ in rules.agency_rates]
    return (
        parse_followers(posts, "raw_fans")
        .withColumn("fans_tier", tier(F.col("wan"), tiers, "unknown"))
        .groupBy("fans_tier")
        .agg(
            F.count("*").alias("posts"), *_approx_percentiles("like_number", 50, 90, 99)
        )
    )


def compute_price_benchmarks(creators: DataFrame) -> DataFrame:
    """Compute the range and quartiles of list prices per content tag and post format.

    A price of 0 means the format is not offered and is excluded.
    """
    return (
        creators.withColumn("content_tag", F.explode(F.array_distinct("content_tags")))
        .selectExpr("content_tag", "picture_price AS picture", "video_price AS video")
        .unpivot("content_tag", ["picture", "video"], "post_format", "price")
        .where("price > 0")
        .groupBy("content_tag", "post_format")
        .agg(
            F.count("*").alias("creators"),
            F.min("price").alias("min_price"),
            *_approx_percentiles("price", 25, 50, 75),
            F.max("price").alias("max_price"),
        )
    )


def find_trending_keywords(notes: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return keywords with an estimated ``min_share`` or more of a publication month's tag uses."""
    tags = F.array_remove(
        F.array_distinct(F.transform(F.split("keywords", ","), trim)), ""
    )
    month = format_month(
        epoch_millis_to_local_time(F.col("published_ms"), LOCAL_TIME_ZONE)
    )
    top_k = 2 * int(1 / min_share)
    return (
        get_latest_notes(notes, "published_ms", "keywords")
        .select(month.alias("month"), F.explode(tags).alias("tag"))
        .groupBy("month")
        .agg(
            F.count("*").alias("tag_uses"),
            F.expr(f"approx_top_k(tag, {top_k}, {max(top_k, _TAG_COUNTERS)})").alias(
                "top"
            ),
        )
        .select("month", F.inline("top").alias("keyword", "notes"), "tag_uses")
        .where(F.col("notes") >= min_share * F.col("tag_uses"))
    )
