"""Build the creator catalogue from searches and lookups, keep it up to date, and query it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.functions import urls
from paperkite.functions.json_text import parse_object
from paperkite.functions.numbers import tier
from paperkite.operators.columns import concat_batches, where_all, with_costly_columns
from paperkite.operators.joins import skew_aware_join, probably_listed
from paperkite.operators.ordering import (
    descending,
    nulls_last,
    ordered_groups,
    with_position,
)
from paperkite.operators.records import snake_case, struct_type
from paperkite.operators.selection import first_per_group, latest_per_key
from paperkite.session import materialize
from paperkite.settings import Site
from paperkite.sources.captures import get_accepted_pages, extract_page_records
from paperkite.sources.link_lists import listed_links

# Creator record schema: JSON key -> (data type, SQL default used when the key is absent).
_FIELDS = {
    "userId": ("string", "''"),
    "name": ("string", "''"),
    "redId": ("string", "''"),
    "location": ("string", "''"),
    "personalTags": ("array<string>", "array()"),
    "picturePrice": ("double", "NULL"),
    "videoPrice": ("double", "NULL"),
    "businessNoteCount": ("bigint", "NULL"),
    "contentTags": ("array<string>", "array()"),
    "featureTags": ("array<string>", "array()"),
    "gender": ("string", "NULL"),
    "tradeType": ("string", "''"),
    "fansNum": ("bigint", "NULL"),
    "clickMidNum": ("bigint", "NULL"),
    "videoClickMidNum": ("bigint", "NULL"),
}

CREATOR_COLUMNS = tuple(map(snake_case, _FIELDS))
# Maps the 17 catalogue columns to their headers.
CATALOGUE_HEADERS = {
    "market_home_url": "market_home_url",
    "site_home_url": "site_home_url",
    **dict(zip(CREATOR_COLUMNS, _FIELDS)),
}
SEARCH_POSITION_KEYS = ("capture_id", "page_num", "pos")

# Columns that identify a creator observation and break ties between equal timestamps.
OBSERVATION_KEYS = ("is_detail", "origin_id", "page_num", "pos")
_OBSERVATION_ORDER = ("last_seen", *OBSERVATION_KEYS)

FANS_TIERS = (0, 1_000, 5_000, 10_000, 50_000)
NO_LIMIT = -1


def _with_creator_columns(df: DataFrame) -> DataFrame:
    """Parse the JSON ``record`` into columns. Defaults apply to absent keys, not explicit nulls."""
    record_schema = struct_type(
        {key: data_type for key, (data_type, _) in _FIELDS.items()}
    )
    parsed = with_costly_columns(df, {"fields": F.from_json("record", record_schema)})
    keys_with_defaults = [
        key for key, (_, default_sql) in _FIELDS.items() if default_sql != "NULL"
    ]
    has_null_field = F.expr(
        " OR ".join(f"fields.{key} IS NULL" for key in keys_with_defaults)
    )
    parsed = with_costly_columns(
        parsed, {"keys": F.when(has_null_field, F.json_object_keys("record"))}
    )
    column_exprs = []
    for key, (_, default_sql) in _FIELDS.items():
        fallback_expr = f"if(array_contains(keys, '{key}'), NULL, {default_sql})"
        column_exprs.append(
            f"coalesce(fields.{key}, {fallback_expr}) AS {snake_case(key)}"
        )
    return parsed.selectExpr("* EXCEPT (record, fields, keys)", *column_exprs)


def _with_home_urls(creators: DataFrame, site: Site) -> DataFrame:
    return creators.withColumns(
        {
            "market_home_url": urls.market_home_url("user_id", site),
            "site_home_url": urls.site_home_url("user_id", site),
        }
    )


def _extract_detail_record() -> Column:
    """Extract the creator JSON from a detail response body, or null if there is none."""
    return F.regexp_substr(
        parse_object("body", "data: string")["data"], F.lit(r"(?s)\A\{.*")
    )


def build_catalogue(
    pages: DataFrame, page_headers: DataFrame | None = None, site: Site = Site()
) -> DataFrame:
    """Build one catalogue row per creator record on accepted search pages, keeping duplicates."""
    records = extract_page_records(
        get_accepted_pages(pages, "search", page_headers), "search"
    )
    creators = _with_home_urls(_with_creator_columns(records), site)
    return creators.select(*SEARCH_POSITION_KEYS, *CATALOGUE_HEADERS)


def resolve_profile_links(
    lines: DataFrame, details: DataFrame, site: Site = Site()
) -> DataFrame:
    """Resolve each listed profile link to a catalogue row, using the latest response for its ID.

    The status is 'missing' if there is no response and 'unusable' if it contains no creator.
    """
    links = listed_links(lines, "lookup").withColumn(
        "lookup_id", urls.last_path_segment("url")
    )
    candidate_details = probably_listed(
        details, links.select(F.col("lookup_id").alias("user_id"))
    )
    latest_details = latest_per_key(
        candidate_details, ["user_id"], ["fetched_at", "detail_id"]
    )
    responses = latest_details.select(
        F.col("user_id").alias("lookup_id"), _extract_detail_record().alias("record")
    )
    creators = _with_creator_columns(
        responses.withColumn("usable", F.isnotnull("record"))
    )
    is_usable = F.col("usable")
    lookup_results = _with_home_urls(creators, site).select(
        "lookup_id",
        is_usable,
        F.when(is_usable, F.struct(*CATALOGUE_HEADERS)).alias("creator"),
    )
    status = F.when(is_usable, "ok").when(~is_usable, "unusable").otherwise("missing")
    return skew_aware_join(links, lookup_results, "lookup_id").select(
        "line_id",
        "campaign_id",
        "url",
        "lookup_id",
        status.alias("status"),
        "creator.*",
    )


def creator_sightings(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Union the creator records from searches and detail lookups, dropping those without an ID."""
    search_records = extract_page_records(
        get_accepted_pages(pages, "search"), "search"
    ).selectExpr(
        "false AS is_detail",
        "capture_id AS origin_id",
        "page_num",
        "pos",
        "fetched_at",
        "record",
    )
    detail_records = details.select(
        F.lit(True).alias("is_detail"),
        F.col("detail_id").alias("origin_id"),
        "fetched_at",
        _extract_detail_record().alias("record"),
    )
    observations = _with_creator_columns(
        concat_batches(search_records, detail_records)
    ).where("user_id != ''")
    return observations.selectExpr(
        "* EXCEPT (fetched_at)", "fetched_at AS first_seen", "fetched_at AS last_seen"
    )


def current_creators(sightings: DataFrame) -> DataFrame:
    """Return each creator's latest whole record. Can also merge its own outputs, in any order."""
    return latest_per_key(
        sightings, ["user_id"], _OBSERVATION_ORDER, first_seen=F.min("first_seen")
    )


def to_creator_table(creators: DataFrame) -> DataFrame:
    """Project current creators to the output schema, dropping columns used only for merging."""
    source_expr = "if(is_detail, 'detail', 'search') AS source"
    return creators.selectExpr(*CREATOR_COLUMNS, source_expr, "first_seen", "last_seen")


def extract_price_observations(sightings: DataFrame) -> DataFrame:
    """Return observations that have both list prices, with only the columns price history needs."""
    price_cols = ["picture_price", "video_price"]
    return sightings.dropna(subset=price_cols).select(
        "user_id", *price_cols, *_OBSERVATION_ORDER
    )


def build_price_history(prices: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one version per run of equal prices, valid until the next."""
    price_pair = F.struct("picture_price", "video_price")
    is_change = ~price_pair.eqNullSafe(F.col("earlier"))
    timeline = (
        ordered_groups(materialize(prices), ["user_id"], _OBSERVATION_ORDER)
        .previous(price_pair, "earlier")
        .running_sum(is_change.cast("int"), "version")
        .following(F.when(is_change, F.col("last_seen")), "next_change")
    )
    version = F.col("version").cast("int").alias("version")
    return timeline.rows.groupBy(
        "user_id", version, "picture_price", "video_price"
    ).agg(
        F.min("last_seen").alias("valid_from"),
        F.max("next_change").alias("valid_to"),
        F.count("*").alias("sightings"),
    )


def primary_category() -> Column:
    """Return a creator's primary category, which is the first content tag."""
    return F.get("content_tags", 0)


def fans_tier() -> Column:
    """Return the highest follower tier a creator reaches, or null for a missing or negative count."""
    return tier(F.col("fans_num"), zip(FANS_TIERS, FANS_TIERS), None).cast("bigint")


@dataclass(frozen=True)
class CreatorSearchCriteria:
    """Creator search filters. None, '', an empty list or a price limit of -1 disables a filter.

    Every word of the keyword must occur in the name or in a tag. Price ranges are inclusive
    (min, max) pairs. A creator must match at least one tag from each tag list given.
    """

    keyword: str | None = None
    picture_price: Sequence[float | None] | None = None
    video_price: Sequence[float | None] | None = None
    gender: str | None = None
    location: str | None = None
    personal_tags: Sequence[str] | None = None
    content_tags: Sequence[str] | None = None
    feature_tags: Sequence[str] | None = None

    def conditions(self) -> list[Column]:
        tag_cols = ("personal_tags", "content_tags", "feature_tags")
        # Search words contain no spaces, so a match cannot span two concatenated values.
        search_text = F.concat_ws(" ", "name", *tag_cols)
        conditions = [
            search_text.contains(word)
            for word in (self.keyword or "").split(" ")
            if word
        ]
        for price_col in ("picture_price", "video_price"):
            min_price, max_price = getattr(self, price_col) or (None, None)
            if min_price not in (None, NO_LIMIT):
                conditions.append(F.col(price_col) >= min_price)
            if max_price not in (None, NO_LIMIT):
                conditions.append(F.col(price_col) <= max_price)
        if self.gender:
            conditions.append(F.col("gender") == self.gender)
        if self.location:
            conditions.append(F.col("location").contains(self.location))
        for tag_col in tag_cols:
            if requested_tags := getattr(self, tag_col):
                conditions.append(
                    F.arrays_overlap(tag_col, F.lit(list(requested_tags)))
                )
        return conditions


def search_creators(
    creators: DataFrame, criteria: CreatorSearchCriteria, metric: str = "click_mid_num"
) -> DataFrame:
    """Return the creators matching the criteria, ranked by ``metric`` in descending order."""
    output_cols = [
        "name",
        "location",
        "gender",
        "picture_price",
        "video_price",
        "fans_num",
        metric,
    ]
    output_cols = list(dict.fromkeys(output_cols))
    matches = materialize(
        where_all(creators, criteria.conditions()).select("user_id", *output_cols)
    )
    ranked = with_position(matches, [], [*nulls_last(descending(metric)), "user_id"])
    return ranked.select("user_id", "position", *output_cols)


def get_top_creators(
    creators: DataFrame, metric: str = "click_mid_num", top_n: int = 20
) -> DataFrame:
    """Return the top ``top_n`` creators by ``metric`` for each content tag."""
    output_cols = dict.fromkeys(
        ["user_id", "name", metric, "fans_num", "picture_price"]
    )
    creator_tags = creators.where(F.isnotnull(metric)).select(
        F.explode(F.array_distinct("content_tags")).alias("content_tag"), *output_cols
    )
    top_creators = first_per_group(
        creator_tags, ["content_tag"], [descending(metric), "user_id"], top_n
    )
    return top_creators.select("content_tag", "position", *output_cols)
