"""Jobs that process spreadsheets maintained and uploaded by staff."""

from pyspark.sql import SparkSession

from paperkite.operators.columns import to_headers
from paperkite.plans import campaigns, costs, followers
from paperkite.session import materialize
from paperkite.settings import KpiTargets, Site
from paperkite.sinks.delivery import Report, deliver
from paperkite.sources import sheets, uploads
from paperkite.sources.layouts import (
    COST_SHEET,
    PUBLISHED_POSTS,
    SHEET_FILES,
    SUBMISSIONS,
)
from paperkite.sources.tables import decode_files, read_table

# Column name to display header mappings for the follower report and the ledger.
FOLLOWER_HEADERS = {
    "position": "序号",
    "raw_value": "原始值",
    "wan": "统一为万(数值)",
    "remark": "备注",
}
LEDGER_HEADERS = {
    "position": "position",
    "campaign_id": "campaign",
    **costs.ENTRY_HEADERS,
}


def normalize_followers(spark: SparkSession, submissions: str, output: str) -> Report:
    """Write follower counts in wan (10,000s) with remarks, by campaign, and report issue counts."""
    layout = SUBMISSIONS.narrowed_to("submission_id", "campaign_id", "fans")
    submissions_df = read_table(spark, submissions, layout)
    with deliver(spark, output) as delivery:
        followers_df = followers.build_follower_report(submissions_df).orderBy(
            "campaign_id", "position"
        )
        delivery.csv("followers", to_headers(followers_df, FOLLOWER_HEADERS))
        summary = followers.summarize_issues(submissions_df, by=()).first()
        delivery.note(
            with_issues=summary.with_issues, unrecognised=summary.unrecognised
        )
    return delivery.report


def report_kpis(
    spark: SparkSession,
    published_posts: str,
    output: str,
    targets: KpiTargets = KpiTargets(),
    site: Site = Site(),
) -> Report:
    """Write each campaign's post counts, per like-count bucket and in total, against its targets."""
    posts_df = read_table(spark, published_posts, PUBLISHED_POSTS, site)
    with deliver(spark, output) as delivery:
        kpis_df = campaigns.build_kpi_report(posts_df, targets)
        delivery.csv("kpis", kpis_df.orderBy("campaign_id", "metric"))
    return delivery.report


def write_cost_ledger(spark: SparkSession, cost_sheet: str, output: str) -> Report:
    """Write the cost sheet as a sorted ledger of engagement, creator fees and promotion fees."""
    ledger_df = costs.build_ledger(read_table(spark, cost_sheet, COST_SHEET))
    with deliver(spark, output) as delivery:
        delivery.workbooks("ledger", ledger_df, LEDGER_HEADERS, ["position"])
    return delivery.report


def ingest_sheets(spark: SparkSession, files: str, output: str) -> Report:
    """Load all cells from CSV files and workbooks into one table, and report unreadable files.

    ``files`` is a directory or glob of spreadsheets, or a '.parquet' table of uploads.
    """
    if files.rstrip("/").endswith(".parquet"):
        files_df = read_table(spark, files, SHEET_FILES)
        chunks_df = materialize(sheets.decode_sheets(files_df))
    else:
        files_df = sheets.list_files(spark, files).select("file_id", "file_name")
        chunks_df = materialize(decode_files(spark, files))
    with deliver(spark, output) as delivery:
        delivery.table("files", files_df.drop("file_bytes"))
        delivery.table("cells", sheets.extract_sheet_cells(chunks_df))
        delivery.findings("unreadable_files", sheets.unreadable_files(chunks_df))
    return delivery.report


def validate_uploads(spark: SparkSession, sheet_files: str, output: str) -> Report:
    """Write each upload's validation result, and quarantine rejected files with their raw bytes."""
    files_df = read_table(spark, sheet_files, SHEET_FILES)
    uploads_df = materialize(uploads.check_uploads(files_df).drop("records"))
    with deliver(spark, output) as delivery:
        delivery.table("verdicts", uploads.get_validation_results(uploads_df))
        contents_df = files_df.select("file_id", "file_name", "file_bytes")
        delivery.table(
            "quarantine",
            uploads.get_rejected_uploads(uploads_df).join(contents_df, "file_id"),
        )
    return delivery.report
