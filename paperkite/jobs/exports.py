"""Jobs that export captured API responses as files for users and downstream systems."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperkite.operators.columns import to_headers
from paperkite.operators.joins import skew_aware_join
from paperkite.operators.ordering import ordered_groups
from paperkite.operators.records import COLUMNS_PER_TABLE, records_to_tables
from paperkite.plans import capture_health, creators, invitations, orders, promotions
from paperkite.plans.posting_audit import AuditWindow
from paperkite.session import materialize
from paperkite.settings import CampaignBrief, Site
from paperkite.sinks.delivery import Report, deliver
from paperkite.sinks.text_files import write_json
from paperkite.sinks.versions import VersionedFolder
from paperkite.sources.captures import (
    SearchPaging,
    get_accepted_pages,
    extract_raw_records,
    page_heads,
)
from paperkite.sources.layouts import API_PAGES, CREATOR_DETAILS, WEB_CAPTURES
from paperkite.sources.link_lists import read_campaign_lines, read_lines
from paperkite.sources.sheets import extract_sheet_cells
from paperkite.sources.tables import decode_files, read_table
from paperkite.sources.web_pages import parse_note_pages

_ARCHIVE_SCHEMA = "capture_id bigint, page_num int, task_pos int, task string"
_CELL_SCHEMA = "row_num bigint, column_position int, field string, cell_text string"


def _read_pages(spark: SparkSession, api_pages: str, endpoint: str) -> DataFrame:
    return read_table(spark, api_pages, API_PAGES).where(F.col("endpoint") == endpoint)


def export_task_orders(
    spark: SparkSession,
    api_pages: str,
    output: str,
    wanted: orders.OrderFilter = orders.OrderFilter(),
) -> Report:
    """Write accepted tasks as nested JSON and their orders as CSV; report rejected captures.

    The filter applies to the orders only. All accepted tasks are written.
    """
    pages_df = _read_pages(spark, api_pages, "tasks")
    page_meta_df = page_heads(pages_df)
    accepted_df = materialize(get_accepted_pages(pages_df, "tasks", page_meta_df))
    with deliver(spark, output) as delivery:
        delivery.json(
            "tasks",
            orders.extract_raw_tasks(accepted_df).orderBy(*orders.TASK_POSITION_KEYS),
            "task",
        )
        filtered_df = orders.filter_orders(orders.order_sightings(accepted_df), wanted)
        sorted_df = filtered_df.orderBy(*orders.ORDER_POSITION_KEYS)
        delivery.csv("orders", to_headers(sorted_df, orders.ORDER_HEADERS))
        delivery.findings(
            "rejected_captures", capture_health.rejected_captures(page_meta_df)
        )
    return delivery.report


def archive_tasks(spark: SparkSession, api_pages: str, location: str) -> DataFrame:
    """Append tasks from unarchived captures to a JSON archive and return the full archive.

    Each ``task`` is a JSON string that preserves the captured number formatting and key order.
    """
    archive = VersionedFolder(spark, location)

    def get_version_paths(subdir: str) -> list[str]:
        return [f"{version.folder}/{subdir}" for version in archive.newest_first()]

    pages_df = _read_pages(spark, api_pages, "tasks")
    if archive.latest():
        pages_df = skew_aware_join(
            pages_df,
            spark.read.parquet(*get_version_paths("captures")),
            "capture_id",
            "left_anti",
        )
    accepted_df = materialize(get_accepted_pages(pages_df, "tasks"))
    with archive.draft() as draft:
        write_json(
            orders.extract_raw_tasks(accepted_df),
            f"{draft.folder}/tasks",
            nested="task",
        )
        accepted_df.select("capture_id").distinct().write.parquet(
            f"{draft.folder}/captures"
        )
    return spark.read.schema(_ARCHIVE_SCHEMA).json(
        get_version_paths("tasks"), mode="FAILFAST"
    )


def export_heat_report(
    spark: SparkSession,
    api_pages: str,
    output: str,
    first_day: str | None = None,
    last_day: str | None = None,
    title: str | None = None,
    columns_per_sheet: int = COLUMNS_PER_TABLE,
) -> Report:
    """Write promotions that start in a date range as JSON, and as CSV with one column per key.

    Columns that do not fit in the 'report' sheet overflow into 'report-2' and so on. Both formats
    preserve numeric precision. For duplicate keys, CSV keeps the last value and JSON keeps all.
    """
    pages_df = _read_pages(spark, api_pages, "heat")
    page_meta_df = page_heads(pages_df)
    accepted_df = get_accepted_pages(pages_df, "heat", page_meta_df)
    snapshots_df = promotions.parse_promotion_snapshots(
        extract_raw_records(accepted_df, "heat")
    )
    filtered_df = promotions.filter_promotions(snapshots_df, first_day, last_day, title)
    sort_keys = promotions.RECORD_POSITION_COLUMNS
    records_df = materialize(filtered_df.select(*sort_keys, "record"))
    with deliver(spark, output) as delivery:
        delivery.json("records", records_df.orderBy(*sort_keys), nested="record")
        sheet_dfs = records_to_tables(
            records_df, "record", sort_keys, columns_per_sheet
        )
        for sheet_num, sheet_df in enumerate(sheet_dfs, 1):
            delivery.csv(
                "report" if sheet_num == 1 else f"report-{sheet_num}", sheet_df
            )
        delivery.findings(
            "rejected_captures", capture_health.rejected_captures(page_meta_df)
        )
    return delivery.report


def read_heat_report_cells(
    spark: SparkSession, report: Report, columns_per_sheet: int = COLUMNS_PER_TABLE
) -> DataFrame:
    """Read every non-empty cell from the CSV files of an exported heat report."""
    if "report" not in report.figures:
        return spark.createDataFrame([], _CELL_SCHEMA)
    sheet_num = F.regexp_extract("path", r"/report-?([0-9]*)/[^/]*\z", 1).try_cast(
        "int"
    )
    chunks_df = decode_files(spark, f"{report.folder}/report*/*.csv")
    chunks_df = materialize(
        chunks_df.withColumn("sheet", F.coalesce(sheet_num, F.lit(1)))
    )
    files_df = chunks_df.where("chunk_num = 0").select(
        "file_id", "sheet", "record_count"
    )
    running_counts = ordered_groups(files_df, ["sheet"], ["file_id"]).running_sum(
        "record_count", "so_far"
    )
    return skew_aware_join(
        extract_sheet_cells(chunks_df), running_counts.rows, "file_id"
    ).selectExpr(
        "so_far - record_count + row_num AS row_num",
        f"(sheet - 1) * {columns_per_sheet} + col_num AS column_position",
        "header AS field",
        "cell_text",
    )


def build_creator_catalogue(
    spark: SparkSession,
    api_pages: str,
    output: str,
    paging: SearchPaging = SearchPaging(),
    site: Site = Site(),
) -> Report:
    """Write the creators found by searches; report rejected captures and skipped pages."""
    pages_df = _read_pages(spark, api_pages, "search")
    page_meta_df = page_heads(pages_df, paging)
    with deliver(spark, output) as delivery:
        catalogue_df = creators.build_catalogue(pages_df, page_meta_df, site)
        delivery.workbooks(
            "creators",
            catalogue_df,
            creators.CATALOGUE_HEADERS,
            creators.SEARCH_POSITION_KEYS,
        )
        delivery.findings(
            "rejected_captures", capture_health.rejected_captures(page_meta_df)
        )
        delivery.findings("skipped_pages", capture_health.skipped_pages(page_meta_df))
    return delivery.report


def lookup_creator_profiles(
    spark: SparkSession,
    links: str,
    creator_details: str,
    output: str,
    site: Site = Site(),
) -> Report:
    """Write the catalogue row for each profile link in input order; report unmatched links."""
    details_df = read_table(spark, creator_details, CREATOR_DETAILS)
    profiles_df = materialize(
        creators.resolve_profile_links(
            read_lines(spark, links, "lookup"), details_df, site
        )
    )
    with deliver(spark, output) as delivery:
        delivery.workbooks(
            "creators", profiles_df, creators.CATALOGUE_HEADERS, ["line_id"]
        )
        unmatched_df = profiles_df.where("status != 'ok'").drop(
            *creators.CATALOGUE_HEADERS
        )
        delivery.findings("not_found", unmatched_df)
    return delivery.report


def shortlist_creators(
    spark: SparkSession,
    api_pages: str,
    creator_details: str,
    output: str,
    search: creators.CreatorSearchCriteria = creators.CreatorSearchCriteria(),
    metric: str = "click_mid_num",
) -> Report:
    """Write the creators that match the search criteria, sorted by the metric descending."""
    snapshots_df = creators.creator_sightings(
        read_table(spark, api_pages, API_PAGES),
        read_table(spark, creator_details, CREATOR_DETAILS),
    )
    shortlist_df = creators.search_creators(
        creators.current_creators(snapshots_df), search, metric
    )
    with deliver(spark, output) as delivery:
        delivery.csv("shortlist", shortlist_df.orderBy("position"))
    return delivery.report


def build_invitations(
    spark: SparkSession,
    lists: str,
    output: str,
    campaigns: str | None = None,
    campaign_id: int | None = None,
    brief: CampaignBrief = CampaignBrief(),
) -> Report:
    """Write one JSON invitation per listed creator and report rejected lines. Nothing is sent.

    Campaign details come from the ``campaigns`` table if given, otherwise from the parameters.
    """
    lines_df, campaigns_df = read_campaign_lines(
        spark, lists, "invite", campaigns, campaign_id, brief
    )
    with deliver(spark, output) as delivery:
        invitations_df = invitations.invitations(lines_df, campaigns_df).orderBy(
            "line_id"
        )
        delivery.json(
            "invitations", to_headers(invitations_df, invitations.INVITATION_KEYS)
        )
        delivery.findings(
            "lines_left_out", invitations.find_rejected_lines(lines_df, campaigns_df)
        )
    return delivery.report


def recruit_creators(
    spark: SparkSession,
    web_captures: str,
    api_pages: str,
    creator_details: str,
    output: str,
    brief: CampaignBrief,
    start_date: str,
    max_picture_price: float = math.inf,
    max_video_price: float = math.inf,
    site: Site = Site(),
) -> Report:
    """Write invitations for creators within the price limits whose notes match the keywords.

    Nothing is sent. Only notes from ``start_date`` ('yyyyMMdd') onward are considered. The
    'recruits' table ranks the creators.
    """
    start_millis = AuditWindow(start_date).start_millis()
    if not (brief.keywords or "").strip():
        raise ValueError("give the keywords to recruit by")
    notes_df = parse_note_pages(read_table(spark, web_captures, WEB_CAPTURES), site)
    snapshots_df = creators.creator_sightings(
        read_table(spark, api_pages, API_PAGES),
        read_table(spark, creator_details, CREATOR_DETAILS),
    )
    creators_df = creators.current_creators(snapshots_df)
    recruits_df = invitations.build_recruitment_invitations(
        notes_df, creators_df, brief, start_millis, max_picture_price, max_video_price
    )
    with deliver(spark, output) as delivery:
        ranked_df = delivery.table("recruits", recruits_df).orderBy("position")
        delivery.json("invitations", to_headers(ranked_df, invitations.INVITATION_KEYS))
    return delivery.report


def plan_capture_resume(spark: SparkSession, api_pages: str, output: str) -> Report:
    """Write the list of pages to refetch for failed export runs. Nothing is fetched."""
    page_meta_df = page_heads(read_table(spark, api_pages, API_PAGES))
    with deliver(spark, output) as delivery:
        delivery.json("work_list", capture_health.find_pages_to_refetch(page_meta_df))
    return delivery.report
