"""Queries for paid promotions."""

from pyspark.sql import DataFrame, SparkSession

from paperkite.jobs import exports
from paperkite.jobs.merges import merge_promotions
from paperkite.models import promotion_lift, watched_lift
from paperkite.operators.records import profile_fields
from paperkite.plans import costs, promotions
from paperkite.queries.data_folder import DataFolder
from paperkite.session import new_scratch_folder
from paperkite.sources.layouts import API_PAGES, COST_SHEET, WATCH_CAPTURES
from paperkite.sources.web_pages import parse_note_pages

REPORT_DATE_RANGE = {"first_day": "2025-11-03", "last_day": "2025-12-18"}


def export_heat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported promotion records that start within the reporting period.

    Use :func:`paperkite.jobs.exports.export_heat_report` to apply custom filters and write the files.
    """
    snapshots = promotions.parse_promotion_snapshots(
        DataFolder(spark, data_dir).heat_records()
    )
    filtered = promotions.filter_promotions(snapshots, **REPORT_DATE_RANGE)
    return filtered.select(
        *promotions.RECORD_POSITION_COLUMNS, *promotions.PROMOTION_COLUMNS
    )


def deliver_heat_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all promotion records as a wide CSV and read back the individual cells."""
    pages_path = DataFolder(spark, data_dir).path(API_PAGES)
    report = exports.export_heat_report(
        spark, pages_path, new_scratch_folder(spark, "heat-report")
    )
    return exports.read_heat_report_cells(spark, report)


def reconcile_promotion_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each account's booked promotion fees with platform-reported spend."""
    data = DataFolder(spark, data_dir)
    cost_sheet = data.table(COST_SHEET)
    return costs.reconcile_promotion_fees(
        cost_sheet, data.promotions(), data.creators()
    )


def upsert_heat_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each promotion's latest cumulative totals and return the resulting table."""
    pages_path = DataFolder(spark, data_dir).path(API_PAGES)
    return merge_promotions(
        spark, pages_path, new_scratch_folder(spark, "promotions")
    ).drop("record")


def heat_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields observed in promotion records: order, value types and first-seen date."""
    records = DataFolder(spark, data_dir).heat_records()
    return profile_fields(
        records, "record", promotions.RECORD_POSITION_COLUMNS, "fetched_at"
    )


def promotion_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each promotion's cumulative totals to additive deltas per export day."""
    records = DataFolder(spark, data_dir).heat_records()
    return promotions.compute_daily_spend(promotions.parse_promotion_snapshots(records))


def promotion_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost efficiency of paid promotion by creator category and follower tier."""
    data = DataFolder(spark, data_dir)
    return promotions.compute_promotion_efficiency(data.promotions(), data.creators())


def estimate_promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lift in likes from promotion, relative to comparable unpromoted notes."""
    data = DataFolder(spark, data_dir)
    observations = promotion_lift.build_note_observations(
        data.notes(), data.promotions(), data.creators()
    )
    return promotion_lift.estimate_lift(observations)


def watched_promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lift in tracked notes' like growth rate after promotion, per follower tier."""
    data = DataFolder(spark, data_dir)
    note_captures = parse_note_pages(data.table(WATCH_CAPTURES))
    return watched_lift.lift(
        watched_lift.build_tracked_notes(
            note_captures, data.promotions(), data.creators()
        )
    )
