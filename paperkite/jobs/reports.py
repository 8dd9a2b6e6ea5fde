"""Client reports for each campaign, validated by reading the written files back."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperkite.functions.numbers import round_money
from paperkite.operators.columns import concat_batches
from paperkite.plans import costs, notes, posting_audit
from paperkite.session import materialize
from paperkite.settings import Site
from paperkite.sinks.delivery import Report, deliver, format_file_timestamp
from paperkite.sinks.workbooks import MAX_DATA_ROWS
from paperkite.sources import sheets
from paperkite.sources.layouts import CAMPAIGNS, COST_SHEET, LINK_LINES, WEB_CAPTURES
from paperkite.sources.tables import decode_files, read_table

_MANIFEST_SCHEMA = """campaign_id bigint, report string, file_num int, file_name string, data_rows bigint,
    text_length bigint, first_entry string, last_entry string, amount_total double"""


@dataclass(frozen=True)
class _ReportSpec:
    """A report's data, headers, sort order, row label column and optional amount column to sum."""

    name: str
    rows: DataFrame
    headers: Mapping[str, str]
    order: Sequence[str]
    entry: str
    amount: str | None = None

    @property
    def shown(self) -> dict[str, str]:
        """The display headers in DataFrame column order."""
        return {
            name: self.headers[name]
            for name in self.rows.columns
            if name in self.headers
        }


def deliver_campaign_reports(
    spark: SparkSession,
    links: str,
    web_captures: str,
    campaigns: str,
    cost_sheet: str,
    output: str,
    window: posting_audit.AuditWindow,
    stamp: str | None = None,
    site: Site = Site(),
    max_rows: int = MAX_DATA_ROWS,
) -> Report:
    """Write each campaign's note report, posting audit and cost ledger, plus a manifest.

    File names end in ``stamp``, a 'yyyyMMdd_HHmmss' timestamp that defaults to the current time.
    The manifest is built from the written files, and nothing is published unless row counts match.
    """
    stamp = stamp or format_file_timestamp()
    if not re.fullmatch("[0-9]{8}_[0-9]{6}", stamp):
        raise ValueError(f"the stamp {stamp!r} is not in the form yyyyMMdd_HHmmss")
    lines_df = read_table(spark, links, LINK_LINES)
    captures_df = read_table(spark, web_captures, WEB_CAPTURES)
    audit_links_df = posting_audit.filter_audit_links(lines_df)
    profiles_df = posting_audit.get_audited_profiles(audit_links_df, captures_df)
    recent_notes_df = posting_audit.recent_notes(
        audit_links_df,
        posting_audit.get_recent_feed_items(profiles_df, captures_df, window, site),
        read_table(spark, campaigns, CAMPAIGNS.narrowed_to("campaign_id", "keywords")),
    )
    report_specs = (
        _ReportSpec(
            "notes",
            materialize(
                notes.note_metrics(lines_df, captures_df, with_authors=True, site=site)
            ),
            notes.NOTE_HEADERS | notes.AUTHOR_HEADERS,
            order=["line_id"],
            entry="url",
        ),
        _ReportSpec(
            "audit",
            materialize(recent_notes_df),
            posting_audit.AUDIT_HEADERS,
            order=["line_id", "feed_pos"],
            entry="note_url",
        ),
        _ReportSpec(
            "costs",
            materialize(costs.build_ledger(read_table(spark, cost_sheet, COST_SHEET))),
            costs.ENTRY_HEADERS,
            order=["position"],
            entry="account_name",
            amount="amount",
        ),
    )
    with deliver(spark, output) as delivery:
        manifest_dfs = [spark.createDataFrame([], _MANIFEST_SCHEMA).limit(0)]
        for spec in report_specs:
            write_options = {
                "per": ["campaign_id"],
                "stamp": stamp,
                "max_rows": max_rows,
            }
            suffix = delivery.workbooks(
                spec.name, spec.rows, spec.shown, spec.order, **write_options
            )
            if suffix:
                chunks_df = _read_report_chunks(spark, delivery.path(spec.name), suffix)
                manifest_dfs.append(_build_validated_manifest(spec, chunks_df))
        delivery.table("manifest", concat_batches(*manifest_dfs))
    return delivery.report


def _read_report_chunks(spark: SparkSession, report_dir: str, suffix: str) -> DataFrame:
    """Read a report's files as chunks. Workbooks take one pass; CSVs are sorted by size first."""
    if suffix in sheets.WORKBOOK_SUFFIXES:
        return sheets.decode_sheets(sheets.read_binary_files(spark, report_dir))
    return decode_files(spark, report_dir)


def _build_validated_manifest(spec: _ReportSpec, chunks_df: DataFrame) -> DataFrame:
    """Build one manifest row per report file. Raise if any campaign's row count does not match."""
    string_cols = [
        name
        for name, dtype in spec.rows.dtypes
        if dtype == "string" and name in spec.headers
    ]
    amount = F.col(spec.amount) if spec.amount else F.lit(None)
    file_name_pattern = rf"\A{spec.name}-(.+)-([0-9]+)_"
    manifest_df = materialize(
        sheets.extract_sheet_rows(chunks_df, ["file_name"], spec.shown)
        .groupBy("file_name")
        .agg(
            F.lit(spec.name).alias("report"),
            F.count("*").alias("data_rows"),
            F.sum(F.length(F.concat_ws("", *string_cols))).alias("text_length"),
            F.min_by(spec.entry, "row_num").alias("first_entry"),
            F.max_by(spec.entry, "row_num").alias("last_entry"),
            round_money(F.sum(amount.cast("double"))).alias("amount_total"),
        )
        .withColumn(
            "campaign_id",
            F.regexp_extract("file_name", file_name_pattern, 1).cast("bigint"),
        )
        .withColumn(
            "file_num", F.regexp_extract("file_name", file_name_pattern, 2).cast("int")
        )
    )
    actual_counts_df = manifest_df.groupBy("campaign_id").agg(
        F.sum("data_rows").alias("found")
    )
    counts_df = (
        spec.rows.groupBy("campaign_id")
        .count()
        .join(actual_counts_df, "campaign_id", "full")
    )
    if mismatch := counts_df.where("count IS DISTINCT FROM found").first():
        campaign_id, expected, actual = mismatch
        raise RuntimeError(
            f"{spec.name} of campaign {campaign_id} has {expected} rows but its files {actual}"
        )
    return manifest_df
