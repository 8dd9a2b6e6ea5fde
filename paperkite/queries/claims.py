"""Queries that validate creators' claims."""

from pyspark.sql import DataFrame, SparkSession

from paperkite.plans import claims, ownership
from paperkite.queries.data_folder import DataFolder
from paperkite.sources.layouts import CAMPAIGNS, SUBMISSIONS, WEB_CAPTURES


def claimed_vs_captured_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare claimed likes with the page capture nearest in time, and flag unearned bonuses."""
    data = DataFolder(spark, data_dir)
    return claims.compare_claims_to_captures(data.table(SUBMISSIONS), data.notes())


def paid_notes_taken_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rewarded posts whose page was unavailable in the latest capture."""
    data = DataFolder(spark, data_dir)
    return claims.find_taken_down_posts(data.post_amounts(), data.notes())


def duplicate_link_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links claimed more than once, with the bonus paid on the duplicates."""
    return claims.find_duplicate_claims(DataFolder(spark, data_dir).posts())


def verify_post_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each rewarded post is from the payee's account and within the campaign dates."""
    data = DataFolder(spark, data_dir)
    campaigns = data.table(CAMPAIGNS)
    captures = data.table(WEB_CAPTURES)
    return ownership.post_ownership(
        data.post_amounts(), data.payees(), campaigns, captures, data.creators()
    )
