"""Jobs that process link lists and captured web pages."""

from pyspark.sql import SparkSession

from paperkite.operators.joins import skew_aware_join
from paperkite.plans import notes, posting_audit
from paperkite.session import materialize
from paperkite.settings import CampaignBrief, Site
from paperkite.sinks.delivery import Report, deliver, format_file_timestamp
from paperkite.sources import web_pages
from paperkite.sources.layouts import CAMPAIGNS, WEB_CAPTURES
from paperkite.sources.link_lists import (
    lines_without_link,
    numbered_links,
    read_campaign_lines,
    read_lines,
)
from paperkite.sources.tables import read_table


def read_link_lists(
    spark: SparkSession, lists: str, output: str, list_kind: str = "note"
) -> Report:
    """Extract links from pasted lists into a table, and report lines with no link.

    ``lists`` is the path to a table of lines, or to '.txt' files that are all of type ``list_kind``.
    """
    lines_df = read_lines(spark, lists, list_kind)
    with deliver(spark, output) as delivery:
        delivery.table("links", numbered_links(lines_df))
        delivery.findings("lines_without_link", lines_without_link(lines_df))
    return delivery.report


def parse_pages(
    spark: SparkSession, web_captures: str, output: str, site: Site = Site()
) -> Report:
    """Parse each note or profile page capture into a typed row and write it without the HTML."""
    captures_df = read_table(spark, web_captures, WEB_CAPTURES)
    with deliver(spark, output) as delivery:
        delivery.table("notes", web_pages.parse_note_pages(captures_df, site))
        delivery.table("profiles", web_pages.profile_pages(captures_df))
    return delivery.report


def report_note_metrics(
    spark: SparkSession,
    links: str,
    web_captures: str,
    output: str,
    with_authors: bool = False,
    site: Site = Site(),
) -> Report:
    """Write each listed note's title and engagement in list order, optionally with its author."""
    lines_df = read_lines(spark, links, "note")
    captures_df = read_table(spark, web_captures, WEB_CAPTURES)
    headers = notes.NOTE_HEADERS | (notes.AUTHOR_HEADERS if with_authors else {})
    with deliver(spark, output) as delivery:
        metrics_df = notes.note_metrics(lines_df, captures_df, with_authors, site)
        delivery.workbooks(
            "notes", metrics_df, headers, ["line_id"], stamp=format_file_timestamp()
        )
        delivery.findings("lines_without_link", lines_without_link(lines_df, "note"))
    return delivery.report


def audit_recent_notes(
    spark: SparkSession,
    links: str,
    web_captures: str,
    output: str,
    window: posting_audit.AuditWindow,
    keywords: str | None = None,
    campaigns: str | None = None,
    campaign_id: int | None = None,
    site: Site = Site(),
) -> Report:
    """Write each audited creator's recent notes; report unusable profiles and inactive creators.

    Notes are flagged using the space-separated ``keywords``, or those in the ``campaigns`` table.
    """
    brief = CampaignBrief(keywords=keywords)
    layout = CAMPAIGNS.narrowed_to("campaign_id", "keywords")
    lines_df, keywords_df = read_campaign_lines(
        spark, links, "profile", campaigns, campaign_id, brief, layout
    )
    audit_links_df = posting_audit.filter_audit_links(lines_df)
    captures_df = read_table(spark, web_captures, WEB_CAPTURES)
    profiles_df = posting_audit.get_audited_profiles(audit_links_df, captures_df)
    feed_items_df = materialize(
        posting_audit.get_recent_feed_items(profiles_df, captures_df, window, site)
    )
    usable_df = profiles_df.select("profile_url")
    inactive_df = usable_df.join(
        feed_items_df.where("accessible"), "profile_url", "left_anti"
    )
    with deliver(spark, output) as delivery:
        recent_notes_df = posting_audit.recent_notes(
            audit_links_df, feed_items_df, keywords_df
        )
        headers = posting_audit.AUDIT_HEADERS
        sort_cols = ["line_id", "feed_pos"]
        delivery.workbooks(
            "recent_notes",
            recent_notes_df,
            headers,
            sort_cols,
            stamp=format_file_timestamp(),
        )
        delivery.findings(
            "unusable_profiles",
            skew_aware_join(audit_links_df, usable_df, "profile_url", "left_anti"),
        )
        delivery.findings(
            "nothing_new",
            skew_aware_join(audit_links_df, inactive_df, "profile_url", "left_semi"),
        )
    return delivery.report


def queue_link_refetch(
    spark: SparkSession, links: str, web_captures: str, output: str
) -> Report:
    """Write a queue of listed links that have no successful capture yet, without fetching them."""
    captures_df = read_table(spark, web_captures, WEB_CAPTURES)
    queue_df = notes.refetch_queue(read_lines(spark, links, "note"), captures_df)
    with deliver(spark, output) as delivery:
        delivery.json("work_list", queue_df.orderBy("first_line_id"))
    return delivery.report
