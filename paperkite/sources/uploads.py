"""Resolve uploaded sheets to their source files and validate them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperkite.operators.columns import concat_batches
from paperkite.operators.joins import skew_aware_join, probably_listed
from paperkite.session import materialize
from paperkite.sources import sheets
from paperkite.sources.layouts import UPLOAD_KINDS
from paperkite.sources.rosters import missing_roster_headers

_UPLOAD_COLUMNS = ("file_id", "campaign_id", "sheet_kind")
VALIDATION_COLUMNS = (
    *_UPLOAD_COLUMNS,
    "read_file_id",
    "status",
    "missing_headers",
    "data_rows",
)


def check_uploads(files: DataFrame, kinds: Sequence[str] = ()) -> DataFrame:
    """Decode uploads of the given kinds (default: all) into chunks with a validation status.

    The status is 'ok', 'missing_columns', 'unreadable', 'unsupported' (legacy .xls format) or
    'not_found'. A file of unknown type resolves to its campaign's latest CSV of the same base name.
    """
    uploads = files.where(F.col("sheet_kind").isin(*kinds)) if kinds else files
    is_sheet = sheets.file_suffix("file_name").isin(*sheets.SHEET_SUFFIXES)
    non_sheets = materialize(_join_sibling_csv(uploads.where(~is_sheet), files))
    # Only the few uploads that resolve to a sibling CSV are joined with the file contents.
    redirected = non_sheets.where(F.isnotnull("read_file_id")).drop("suffix")
    contents = files.select(
        F.col("file_id").alias("read_file_id"), "file_name", "file_bytes"
    )
    siblings = probably_listed(contents, redirected.select("read_file_id"))
    readable = concat_batches(
        uploads.where(is_sheet).withColumn("read_file_id", F.col("file_id")),
        skew_aware_join(redirected, siblings, "read_file_id", "inner"),
    )
    skip_reason = F.when(F.col("suffix") == sheets.LEGACY_SUFFIX, "unsupported")
    skipped = non_sheets.where(F.isnull("read_file_id")).select(
        *_UPLOAD_COLUMNS,
        F.lit(0).alias("chunk_num"),
        skip_reason.otherwise("not_found").alias("status")
    )
    return concat_batches(_check_headers(sheets.decode_sheets(readable)), skipped)


def check_streamed_uploads(files: DataFrame) -> DataFrame:
    """Like :func:`check_uploads`, without the CSV fallback: other file types are 'unsupported'."""
    non_sheets = files.where(
        ~sheets.file_suffix("file_name").isin(*sheets.SHEET_SUFFIXES)
    )
    skipped = non_sheets.selectExpr(
        *_UPLOAD_COLUMNS, "0 AS chunk_num", "'unsupported' AS status"
    )
    return concat_batches(_check_headers(sheets.decode_sheets(files)), skipped)


def _check_headers(chunks: DataFrame) -> DataFrame:
    """Add each file's validation status and the required headers missing for its sheet kind."""
    sheet_kind = F.col("sheet_kind")
    missing = F.when(F.isnotnull("read_error"), None)
    missing = missing.when(sheet_kind == "roster", missing_roster_headers())
    for kind, layout in UPLOAD_KINDS.items():
        missing = missing.when(
            sheet_kind == kind, sheets.missing_headers(layout.headers.values())
        )
    status = (
        F.when(F.isnotnull("read_error"), "unreadable")
        .when(F.size("missing_headers") > 0, "missing_columns")
        .otherwise("ok")
    )
    validated_chunks = chunks.withColumn(
        "missing_headers", missing.otherwise(F.array())
    )
    return validated_chunks.withColumn("status", status)


def get_validation_results(validated_chunks: DataFrame) -> DataFrame:
    """Return one validation result per upload, without the file content."""
    return validated_chunks.where("chunk_num = 0").select(*VALIDATION_COLUMNS)


def get_rejected_uploads(validated_chunks: DataFrame) -> DataFrame:
    """Return one row per rejected upload, with the rejection reason."""
    return validated_chunks.where("chunk_num = 0 AND status != 'ok'").select(
        *_UPLOAD_COLUMNS, "status", "missing_headers", "read_error"
    )


def get_accepted_chunks(validated_chunks: DataFrame, kind: str) -> DataFrame:
    """Return the chunks of all accepted uploads of the given kind."""
    return validated_chunks.where(
        (F.col("status") == "ok") & (F.col("sheet_kind") == kind)
    )


def get_latest_accepted_chunks(validated_chunks: DataFrame, kind: str) -> DataFrame:
    """Return the chunks of each campaign's latest accepted upload of the given kind."""
    accepted_chunks = get_accepted_chunks(validated_chunks, kind)
    latest_files = accepted_chunks.groupBy("campaign_id").agg(
        F.max("file_id").alias("file_id")
    )
    return accepted_chunks.join(latest_files.select("file_id"), "file_id", "left_semi")


def _join_sibling_csv(uploads: DataFrame, files: DataFrame) -> DataFrame:
    """Join each non-sheet upload to the sibling CSV to read in its place, if there is one."""
    suffix = sheets.file_suffix("file_name")
    csv_files = (
        files.where(suffix.isin(*sheets.CSV_SUFFIXES))
        .groupBy("campaign_id", F.col("file_name").alias("csv_name"))
        .agg(F.max("file_id").alias("csv_file_id"))
    )
    csv_name = F.concat(F.regexp_replace("file_name", r"\.[^.]*\z", ""), F.lit(".csv"))
    upload_keys = uploads.select(
        *_UPLOAD_COLUMNS, suffix.alias("suffix"), csv_name.alias("csv_name")
    )
    read_file_id = F.when(F.col("suffix") != sheets.LEGACY_SUFFIX, F.col("csv_file_id"))
    joined = skew_aware_join(upload_keys, csv_files, ["campaign_id", "csv_name"])
    return joined.select(*_UPLOAD_COLUMNS, "suffix", read_file_id.alias("read_file_id"))
