"""Queries over uploaded spreadsheets."""

from pyspark.sql import DataFrame, SparkSession

from paperkite.jobs import merges
from paperkite.plans import uploaded_payouts
from paperkite.queries.data_folder import DataFolder
from paperkite.session import materialize, new_scratch_folder
from paperkite.settings import PayoutRules
from paperkite.sources import sheets, uploads
from paperkite.sources.layouts import COST_SHEET, SHEET_FILES


def ingest_csv_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells of all uploaded CSV files, regardless of encoding.

    :func:`paperkite.jobs.sheets.ingest_sheets` also accepts a folder and reports invalid files.
    """
    files_df = DataFolder(spark, data_dir).table(SHEET_FILES)
    return sheets.extract_sheet_cells(
        sheets.decode_sheets(files_df, sheets.CSV_SUFFIXES)
    )


def ingest_workbook_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells of the first sheet of each uploaded workbook.

    :func:`paperkite.jobs.sheets.ingest_sheets` also accepts a folder and reports invalid files.
    """
    files_df = DataFolder(spark, data_dir).table(SHEET_FILES)
    chunks_df = sheets.decode_sheets(files_df, sheets.WORKBOOK_SUFFIXES)
    return sheets.extract_sheet_cells(chunks_df).drop("encoding")


def validate_sheet_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file selected for each upload and whether it has all required columns.

    :func:`paperkite.jobs.sheets.validate_uploads` also quarantines invalid uploads.
    """
    return uploads.get_validation_results(
        uploads.check_uploads(DataFolder(spark, data_dir).table(SHEET_FILES))
    )


def roster_from_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creators eligible for the agency rate, based on each campaign's roster upload."""
    files_df = DataFolder(spark, data_dir).table(SHEET_FILES)
    checked_df = materialize(uploads.check_uploads(files_df, ["roster"]))
    return uploaded_payouts.build_campaign_rosters(
        files_df, checked_df, PayoutRules().agency
    )


def settle_uploaded_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's payouts directly from its uploaded sheets.

    :func:`paperkite.jobs.payouts.settle_uploaded_sheets` writes each campaign's payout sheet.
    """
    files_df = DataFolder(spark, data_dir).table(SHEET_FILES)
    checked_df = materialize(
        uploads.check_uploads(files_df, ["submissions", "accounts", "roster"])
    )
    return uploaded_payouts.settle_uploads(checked_df).selectExpr(
        "campaign_id",
        "submission_id AS row_num",
        "registration_id AS account_row_num",
        "nickname",
        "fans",
        "note_url",
        "like_number",
        "post_rank",
        "is_mcn",
        "base_reward",
        "amount_of_reward",
        "remark",
        "cloud_name",
        "cloud_bank_number",
    )


def merge_cost_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert uploaded corrections into the stored cost table and return the result."""
    data_folder = DataFolder(spark, data_dir)
    return merges.merge_cost_uploads(
        spark,
        data_folder.path(COST_SHEET),
        data_folder.path(SHEET_FILES),
        new_scratch_folder(spark, "costs"),
    )
