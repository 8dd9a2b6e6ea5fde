"""Check whether audited creators have posted campaign content since a start date."""

import re
from dataclasses import dataclass
from datetime import date
from functools import partial
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperkite.functions.text import contains_any, words
from paperkite.functions.times import day_start_millis
from paperkite.operators.joins import skew_aware_join
from paperkite.session import materialize
from paperkite.settings import LOCAL_TIME_ZONE, Site
from paperkite.sources import web_pages
from paperkite.sources.link_lists import listed_links

INACCESSIBLE_NAME = "无法访问"

# The audit sheet's columns and their display headers.
AUDIT_HEADERS = {
    "nickname": "平台名称",
    "profile_url": "主页链接",
    "fans_text": "粉丝量",
    "title": "标题",
    "keywords": "keywords",
    "description": "description链接",
    "note_url": "url",
    "like_text": "点赞数",
    "collect_text": "收藏数",
    "comment_text": "评论数",
    "has_keyword": "是否包含关键词",
}

# Audit sheet columns read from a note's meta tags, mapped to (tag, default if inaccessible).
_NOTE_TEXT_FIELDS = {
    **{field: (field, "") for field in ("title", "keywords", "description")},
    **{f"{counter}_text": (counter, "0") for counter in web_pages.COUNTERS},
}


@dataclass(frozen=True)
class AuditWindow:
    """Lookback limits for a feed: a 'yyyyMMdd' start date (from midnight) and a maximum note count."""

    start_date: str
    time_zone: str = LOCAL_TIME_ZONE
    note_limit: int = 4

    def __post_init__(self) -> None:
        try:
            if not re.fullmatch("[0-9]{8}", self.start_date):
                raise ValueError("not in the form yyyyMMdd")
            date.fromisoformat(self.start_date)
            ZoneInfo(self.time_zone)
        except (ValueError, ZoneInfoNotFoundError) as error:
            start = f"{self.start_date!r} in {self.time_zone}"
            raise ValueError(f"invalid start date {start}: {error}") from error

    def start_millis(self) -> Column:
        """Return the start of the window in epoch milliseconds."""
        return day_start_millis(F.lit(self.start_date), self.time_zone)


def filter_audit_links(lines: DataFrame) -> DataFrame:
    """Return the profile links to audit from the link list lines."""
    links = listed_links(lines, "profile")
    return links.selectExpr("line_id", "campaign_id", "url AS profile_url")


def get_audited_profiles(links: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the feed of each audited profile whose latest visit has status 'ok'."""
    latest_visits = web_pages.parse_latest_visits(
        captures, links.select("profile_url"), web_pages.profile_feeds
    )
    valid_profiles = latest_visits.where("status = 'ok'").withColumnRenamed(
        "url", "profile_url"
    )
    feeds = valid_profiles.select(
        "profile_url", "nickname", "fans_by_type", "feed", "pinned_ids"
    )
    return materialize(feeds)


def get_recent_feed_items(
    profiles: DataFrame, captures: DataFrame, window: AuditWindow, site: Site = Site()
) -> DataFrame:
    """Return each feed's unpinned notes in order, until one is too old or exceeds the note limit.

    This is a take-while rather than a filter: a recent note that follows an old one is excluded.
    Inaccessible notes are included, but neither count towards the limit nor end the scan.
    """
    text_columns = {
        column: F.col(f"{tag}.content")
        for column, (tag, _) in _NOTE_TEXT_FIELDS.items()
    }
    items = web_pages.explode_feed_items(profiles, site).where("NOT pinned")
    parse_tags = partial(web_pages.note_tags, site=site)
    tags = web_pages.parse_latest_visits(captures, items.select("note_url"), parse_tags)
    pages = tags.withColumns(text_columns).select(
        "url", "fetch_status", "note_times", *text_columns
    )

    not_null_predicate = " AND ".join(
        f"{column} IS NOT NULL" for column in text_columns
    )
    published_millis = F.when(
        F.expr(f"fetch_status = 'ok' AND {not_null_predicate}"),
        F.expr("get(filter(note_times, entry -> entry.note_id = note_id), 0).millis"),
    )
    is_accessible = F.isnotnull("published")
    # Window partitions stay small: each holds one page's feed, a single row before the explode.
    running_window = Window.partitionBy("profile_url").orderBy("feed_pos")
    exceeds_limit = F.count("published").over(running_window) > window.note_limit
    too_old = F.min("published").over(running_window) < window.start_millis()
    output_fields = {
        "nickname": ("nickname", INACCESSIBLE_NAME),
        "fans_text": ("fans_by_type", ""),
        **{
            column: (column, default)
            for column, (_, default) in _NOTE_TEXT_FIELDS.items()
        },
    }
    return (
        skew_aware_join(items, pages.withColumnRenamed("url", "note_url"), "note_url")
        .withColumn("published", published_millis)
        .withColumn("past_end", exceeds_limit | too_old)
        .where("past_end IS NOT TRUE")
        .select(
            "profile_url",
            "feed_pos",
            "note_url",
            is_accessible.alias("accessible"),
            *(
                F.when(is_accessible, F.col(source)).otherwise(default).alias(column)
                for column, (source, default) in output_fields.items()
            ),
        )
    )


def recent_notes(links: DataFrame, items: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return each link's recent notes, flagging descriptions that contain a campaign keyword."""
    campaign_keywords = campaigns.select(
        "campaign_id", words("keywords").alias("wanted")
    )
    notes = skew_aware_join(
        skew_aware_join(links, campaign_keywords, "campaign_id"),
        items,
        "profile_url",
        "inner",
    )
    return notes.withColumn("has_keyword", contains_any("description", "wanted")).drop(
        "wanted"
    )


def evaluate_compliance(
    links: DataFrame, profiles: DataFrame, items: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return one verdict per campaign and audited profile, with the supporting note counts."""
    key_columns = ["campaign_id", "profile_url"]
    audited_links = links.select(*key_columns).distinct()
    counts = (
        recent_notes(audited_links, items, campaigns)
        .groupBy(*key_columns)
        .agg(
            F.count_if("accessible").alias("recent_notes"),
            F.count_if("has_keyword").alias("campaign_notes"),
            F.count_if(~F.col("accessible")).alias("inaccessible_notes"),
        )
    )
    valid_profiles = profiles.select("profile_url", F.lit(True).alias("usable"))
    return (
        skew_aware_join(
            audited_links.join(counts, key_columns, "left"),
            valid_profiles,
            "profile_url",
        )
        .fillna(0)
        .selectExpr(
            *key_columns,
            """CASE
                   WHEN usable IS NULL THEN 'no_profile'
                   WHEN campaign_notes > 0 THEN 'posted_campaign'
                   WHEN recent_notes > 0 THEN 'posted_other'
                   WHEN inaccessible_notes > 0 THEN 'unknown'
                   ELSE 'not_posted'
               END AS verdict""",
            "recent_notes",
            "campaign_notes",
            "inaccessible_notes",
        )
    )
