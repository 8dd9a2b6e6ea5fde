"""Parse captured note and profile pages into typed rows without shuffling the HTML in joins."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.functions import markup, urls
from paperkite.functions.json_text import parse_object, undefined_as_null
from paperkite.functions.numbers import displayed_count
from paperkite.operators.columns import with_costly_columns
from paperkite.operators.joins import probably_listed
from paperkite.operators.selection import latest_per_key
from paperkite.session import materialize
from paperkite.settings import Site
from paperkite.sources.pinned_notes import pinned_note_ids

VISIT_COLUMNS = ("fetch_id", "url", "fetched_at")
VISIT_ORDER = ("fetched_at", "fetch_id")
COUNTERS = ("like", "collect", "comment")
NOT_AVAILABLE = "N/A"

_STATE_PREFIX_PATTERN = r"\Awindow\.__INITIAL_STATE__="
_NOTE_STATE_SCHEMA = (
    "note: struct<noteDetailMap: map<string, struct<note: struct<time: bigint>>>>"
)
_PROFILE_STATE_SCHEMA = """
    user: struct<
        userPageData: struct<
            basicInfo: struct<nickname: string, redId: string>,
            interactions: array<struct<type: string, name: string, count: string>>>,
        notes: array<array<struct<id: string, xsecToken: string>>>>
"""


def parse_embedded_state(elements: Column, schema: str) -> Column:
    """Parse the JSON state embedded in the page body's second script; null if malformed."""
    script = F.regexp_replace(
        markup.get_body_script(elements, 1), _STATE_PREFIX_PATTERN, ""
    )
    return parse_object(undefined_as_null(script), schema)


def get_latest_visits(visits: DataFrame, key: str = "url") -> DataFrame:
    """Return the latest visit per key, dropping visits with a null key."""
    return latest_per_key(visits.where(F.isnotnull(key)), [key], VISIT_ORDER)


def parse_latest_visits(
    captures: DataFrame, links: DataFrame, parser: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Parse the latest visit to each URL in the single-column DataFrame ``links``."""
    latest = get_latest_visits(captures.select(*VISIT_COLUMNS)).join(
        links.toDF("url").distinct(), "url"
    )
    return _parse_selected_visits(captures, latest, parser)


def get_latest_profiles(captures: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Parse the latest profile visit, across all URLs, per user in single-column ``user_ids``."""
    profiles = captures.where(F.col("url").contains(urls.PROFILE_PATH))
    visits = profiles.select(*VISIT_ORDER, urls.profile_id("url").alias("user_id"))
    latest = get_latest_visits(visits, "user_id").join(
        user_ids.toDF("user_id").distinct(), "user_id"
    )
    return _parse_selected_visits(profiles, latest, profile_pages)


def _parse_selected_visits(
    captures: DataFrame, visits: DataFrame, parser: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Parse visits selected by metadata alone, without shuffling their HTML.

    The prefilter is approximate, so a few extra captures may be parsed before the join drops them.
    """
    fetch_ids = materialize(visits.select("fetch_id"))
    return parser(probably_listed(captures, fetch_ids)).join(fetch_ids, "fetch_id")


def note_tags(captures: DataFrame, site: Site = Site()) -> DataFrame:
    """Parse every capture as a note page and return the raw values.

    The title, keywords, description, like, collect and comment columns hold meta tags: null if the
    tag is missing, otherwise a struct with nullable content. ``note_times`` lists the notes that
    have a timestamp in the page state. The status is 'timeout', 'failed' (fetch error or missing
    counter tag), 'inaccessible' (no title tag, as on removed notes and challenge pages) or 'ok'.
    """
    tag_names = {
        "title": "og:title",
        "keywords": "keywords",
        "description": "description",
        **{counter: site.counter_tag_prefix + counter for counter in COUNTERS},
    }
    elements = F.col("elements")
    meta_tags = F.col("metas")
    parsed = captures.withColumn(
        "elements", markup.extract_elements("html")
    ).withColumns(
        {
            "metas": markup.extract_meta_tags(elements),
            "author_url": F.concat(
                F.lit(site.host), markup.find_link_by_class(elements, "name")
            ),
            "state": parse_embedded_state(elements, _NOTE_STATE_SCHEMA),
        }
    )
    tag_cols = {
        column: markup.find_meta_tag(meta_tags, name)
        for column, name in tag_names.items()
    }
    return parsed.withColumns(tag_cols).selectExpr(
        *VISIT_COLUMNS,
        "fetch_status",
        """CASE
               WHEN fetch_status = 'timeout' THEN 'timeout'
               WHEN fetch_status != 'ok' THEN 'failed'
               WHEN title IS NULL THEN 'inaccessible'
               WHEN `like` IS NULL OR collect IS NULL OR comment IS NULL THEN 'failed'
               ELSE 'ok'
           END AS status""",
        *tag_names,
        "author_url",
        """filter(
               transform(map_entries(state.note.noteDetailMap),
                         entry -> struct(entry.key AS note_id, entry.value.note.time AS millis)),
               entry -> entry.millis IS NOT NULL
           ) AS note_times""",
    )


def parse_note_pages(captures: DataFrame, site: Site = Site()) -> DataFrame:
    """Return one typed row per note page visit. Content is null unless the status is 'ok'."""
    tags = note_tags(captures.where(~F.col("url").contains(urls.PROFILE_PATH)), site)
    note_time = F.array_min("note_times")
    content_cols = {
        **{
            name: F.col(f"{name}.content")
            for name in ("title", "keywords", "description")
        },
        **{
            f"{counter}s": displayed_count(f"{counter}.content") for counter in COUNTERS
        },
        "author_id": urls.profile_id("author_url"),
        "note_id": note_time["note_id"],
        "published_ms": note_time["millis"],
    }
    return _finalize_parsed_visits(tags, VISIT_COLUMNS, content_cols)


def get_latest_notes(notes: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from the latest visit to each note, across all of its URLs."""
    return get_latest_visits(notes.select("note_id", *VISIT_ORDER, *columns), "note_id")


def profile_pages(captures: DataFrame) -> DataFrame:
    """Return one typed row per profile page visit. Content is null unless the status is 'ok'.

    The page identifies the follower count both by type and by label; both values are kept.
    """
    return _finalize_parsed_visits(
        _parse_profile_states(captures),
        (*VISIT_COLUMNS, "user_id"),
        _profile_summary_columns(),
    )


def profile_feeds(captures: DataFrame) -> DataFrame:
    """Return the rows of :func:`profile_pages` with each page's feed and pinned note ids."""
    feed_cols = {
        "feed": F.get("state.user.notes", 0),
        "pinned_ids": pinned_note_ids(F.col("html")),
    }
    content_cols = {**_profile_summary_columns(), **feed_cols}
    return _finalize_parsed_visits(
        _parse_profile_states(captures), (*VISIT_COLUMNS, "user_id"), content_cols
    )


def explode_feed_items(feeds: DataFrame, site: Site = Site()) -> DataFrame:
    """Explode feeds into one row per item, with its 1-based position, URL and pinned flag."""
    items = feeds.select("*", F.posexplode("feed").alias("index", "item"))
    return items.withColumns(
        {
            "feed_pos": F.col("index") + 1,
            "note_id": F.col("item.id"),
            "note_url": urls.note_url("item.id", "item.xsecToken", site),
            "pinned": F.expr("array_contains(pinned_ids, item.id) IS TRUE"),
        }
    ).drop("feed", "pinned_ids", "index", "item")


def _parse_profile_states(captures: DataFrame) -> DataFrame:
    profiles = captures.where(F.col("url").contains(urls.PROFILE_PATH))
    parsed = profiles.withColumn(
        "elements", markup.extract_elements("html")
    ).withColumns(
        {
            "user_id": urls.profile_id("url"),
            "state": parse_embedded_state(F.col("elements"), _PROFILE_STATE_SCHEMA),
        }
    )
    status = (
        F.when(F.col("fetch_status") != "ok", "not_fetched")
        .when(F.isnull("state.user.userPageData"), "broken")
        .otherwise("ok")
    )
    return parsed.withColumns(
        {"status": status, "page": F.col("state.user.userPageData")}
    )


def _profile_summary_columns() -> dict[str, Column]:
    by_type = F.expr(
        "try_element_at(filter(page.interactions, item -> item.type = 'fans'), 1)"
    )
    by_name = F.expr(
        "try_element_at(filter(page.interactions, item -> item.name = '粉丝'), -1)"
    )
    return {
        "nickname": F.col("page.basicInfo.nickname"),
        "red_id": F.col("page.basicInfo.redId"),
        "fans_by_type": F.nvl2(by_type, by_type["count"], F.lit("0")),
        "fans_by_name": F.nvl2(by_name, by_name["count"], F.lit(NOT_AVAILABLE)),
        "feed_size": F.expr("nvl(array_size(get(state.user.notes, 0)), 0)"),
    }


def _finalize_parsed_visits(
    parsed: DataFrame,
    passthrough_cols: tuple[str, ...],
    content_cols: dict[str, Column],
) -> DataFrame:
    """Select the output columns, evaluating content once per page and only for status 'ok'."""
    content = F.struct(*(value.alias(name) for name, value in content_cols.items()))
    status = F.col("status")
    result_cols = {"outcome": status, "content": F.when(status == "ok", content)}
    return with_costly_columns(parsed, result_cols).selectExpr(
        *passthrough_cols, "outcome AS status", "content.*"
    )
