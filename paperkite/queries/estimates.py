"""Approximate aggregates, ratings and predictions. Models are trained by :mod:`paperkite.jobs.learning`."""

from pyspark.sql import DataFrame, SparkSession

from paperkite.jobs import learning
from paperkite.models import audiences, sketches, standing
from paperkite.queries.data_folder import DataFolder
from paperkite.session import new_scratch_folder
from paperkite.sinks.delivery import Report
from paperkite.sources.layouts import (
    API_PAGES,
    CREATOR_DETAILS,
    PUBLISHED_POSTS,
    SUBMISSIONS,
    WEB_CAPTURES,
)

# Time-based train/test splits: each model trains on data before its cutoff and is tested on the rest.
PRICE_CUTOFF = "2025-11-15"
VIRAL_CUTOFF = "2025-11-01"
CLAIM_CUTOFF = "2025-10-01"
ORDER_CUTOFF = "2025-10-01"


def approx_creator_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct creator and link counts per day, per month and overall."""
    return sketches.estimate_creator_reach(DataFolder(spark, data_dir).posts())


def approx_like_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate like count percentiles per follower tier, for setting bonus thresholds."""
    return sketches.estimate_like_percentiles(DataFolder(spark, data_dir).posts())


def approx_price_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the market price range per content category and post format."""
    return sketches.compute_price_benchmarks(DataFolder(spark, data_dir).creators())


def approx_trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent keyword tags on captured notes in each month."""
    return sketches.find_trending_keywords(DataFolder(spark, data_dir).notes())


def approx_lookalike_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five lookalikes for each creator by audience size, readership and price."""
    return audiences.find_lookalikes(DataFolder(spark, data_dir).creators())


def creator_market_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score creators by PageRank on the brand-creator booking graph."""
    return standing.compute_creator_pagerank(DataFolder(spark, data_dir).orders())


def creator_performance_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each creator's effect on likes relative to the average, controlling for campaign."""
    return standing.fit_performance_effects(
        DataFolder(spark, data_dir).table(PUBLISHED_POSTS)
    )


def _read_scores(spark: SparkSession, report: Report) -> DataFrame:
    return spark.read.parquet(f"{report.folder}/scores")


def predict_creator_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict picture post prices for recently observed creators, as a benchmark for their quotes."""
    data = DataFolder(spark, data_dir)
    input_paths = data.path(API_PAGES), data.path(CREATOR_DETAILS)
    output_dir = new_scratch_folder(spark, "price-model")
    return _read_scores(
        spark, learning.predict_prices(spark, *input_paths, output_dir, PRICE_CUTOFF)
    )


def predict_viral_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent post's probability of reaching 1,000 likes, without using its engagement counts."""
    submissions_path = DataFolder(spark, data_dir).path(SUBMISSIONS)
    output_dir = new_scratch_folder(spark, "viral-model")
    return _read_scores(
        spark,
        learning.predict_viral_posts(spark, submissions_path, output_dir, VIRAL_CUTOFF),
    )


def detect_inflated_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each recent bonus claim's risk of being inflated, to prioritize pages for verification."""
    data = DataFolder(spark, data_dir)
    input_paths = data.path(SUBMISSIONS), data.path(WEB_CAPTURES)
    output_dir = new_scratch_folder(spark, "claim-model")
    return _read_scores(
        spark,
        learning.detect_inflated_claims(spark, *input_paths, output_dir, CLAIM_CUTOFF),
    )


def segment_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster creators into six segments by audience and price."""
    data = DataFolder(spark, data_dir)
    input_paths = data.path(API_PAGES), data.path(CREATOR_DETAILS)
    output_dir = new_scratch_folder(spark, "segments")
    return _read_scores(
        spark, learning.segment_creators(spark, *input_paths, output_dir)
    )


def recommend_creators_for_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten creators for each brand to invite, and flag those it later booked."""
    data = DataFolder(spark, data_dir)
    input_paths = data.path(API_PAGES), data.path(CREATOR_DETAILS)
    output_dir = new_scratch_folder(spark, "recommendations")
    return _read_scores(
        spark,
        learning.recommend_creators(spark, *input_paths, output_dir, ORDER_CUTOFF),
    )
