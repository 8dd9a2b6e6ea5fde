"""Queries that normalize and validate follower counts."""

from pyspark.sql import DataFrame, SparkSession

from paperkite.plans import followers
from paperkite.queries.data_folder import DataFolder
from paperkite.sources.layouts import SUBMISSIONS


def normalize_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize submitted follower counts to wan (10,000s) and flag issues, in sheet order.

    Use :func:`paperkite.jobs.sheets.normalize_followers` to export them with human-readable remarks.
    """
    return followers.build_follower_report(
        DataFolder(spark, data_dir).table(SUBMISSIONS)
    ).drop("remark")


def follower_issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the follower entries that need manual review, by campaign and issue."""
    return followers.summarize_issues(DataFolder(spark, data_dir).table(SUBMISSIONS))


def follower_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the strict and lenient parsing results for each raw follower count."""
    return followers.compare_parsing_rules(
        DataFolder(spark, data_dir).table(SUBMISSIONS)
    )
