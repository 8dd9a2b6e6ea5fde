"""Health checks for paginated export runs."""

from pyspark.sql import DataFrame, SparkSession

from paperkite.plans import capture_health
from paperkite.queries.data_folder import DataFolder


def capture_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness and record count of each export run."""
    return capture_health.audit_captures(DataFolder(spark, data_dir).page_heads())


def capture_page_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-page and cumulative record counts for each accepted export run."""
    return capture_health.compute_page_progress(
        DataFolder(spark, data_dir).page_heads()
    )


def resume_capture_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages to refetch so that failed export runs can resume without a full restart.

    Use :func:`paperkite.jobs.exports.plan_capture_resume` to export them as a work list.
    """
    return capture_health.find_pages_to_refetch(
        DataFolder(spark, data_dir).page_heads()
    )
