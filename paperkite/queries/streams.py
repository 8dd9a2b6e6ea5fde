"""Queries that run a streaming job until it has processed all available input in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from paperkite.queries.data_folder import DataFolder
from paperkite.session import new_scratch_folder
from paperkite.sources.layouts import (
    AGENCY_ROSTER,
    API_PAGES,
    SHEET_FILES,
    SUBMISSIONS,
    WEB_CAPTURES,
)
from paperkite.streaming import captures, submissions, visits


def stream_payout_accruals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each creator's earnings per campaign as submissions arrive."""
    data = DataFolder(spark, data_dir)
    return submissions.accrue_payouts(
        spark,
        data.path(SUBMISSIONS),
        new_scratch_folder(spark, "accruals"),
        data.path(AGENCY_ROSTER),
    )


def stream_kpi_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each campaign's daily post counts per like band as submissions arrive."""
    source_path = DataFolder(spark, data_dir).path(SUBMISSIONS)
    return submissions.track_kpi_progress(
        spark, source_path, new_scratch_folder(spark, "kpi-progress")
    )


def stream_submission_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the rows of each valid submission sheet exactly once as uploads arrive."""
    source_path = DataFolder(spark, data_dir).path(SHEET_FILES)
    return submissions.load_submission_uploads(
        spark, source_path, new_scratch_folder(spark, "uploads")
    )


def stream_task_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the status of each order export and release it once all its pages have arrived."""
    source_path = DataFolder(spark, data_dir).path(API_PAGES)
    return captures.release_task_captures(
        spark, source_path, new_scratch_folder(spark, "task-captures")
    )


def stream_note_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest valid metrics for each note link as page captures arrive."""
    source_path = DataFolder(spark, data_dir).path(WEB_CAPTURES)
    return visits.track_note_metrics(
        spark, source_path, new_scratch_folder(spark, "note-metrics")
    )


def stream_viral_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per note and like threshold, when a capture first shows the threshold is met."""
    source_path = DataFolder(spark, data_dir).path(WEB_CAPTURES)
    return visits.raise_viral_alerts(
        spark, source_path, new_scratch_folder(spark, "viral-alerts")
    )


def stream_claim_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each submission to the captures of its page over the following three days."""
    data = DataFolder(spark, data_dir)
    location = new_scratch_folder(spark, "claim-checks")
    return visits.check_claims(
        spark, data.path(SUBMISSIONS), data.path(WEB_CAPTURES), location
    )
