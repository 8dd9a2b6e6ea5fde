"""Validate paginated export runs (captures) and extract the records from their pages.

Page 1 reports the page count. That is the capture's upper bound, and pages beyond it are ignored.
A missing or invalid page within the bound rejects the whole capture, since a partial export could
be mistaken for a complete one. The rules vary by endpoint:

========  =======================  ==========================  ====================
endpoint  a page is valid if       bound                       a later failed page
========  =======================  ==========================  ====================
search    success is true          total / page size           is skipped
tasks     code is 0                totalPage                   rejects the capture
heat      code is 0 and success    totalPage, or the first     rejects the capture
          is true                  empty page if earlier
========  =======================  ==========================  ====================
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.functions.evaluation import let
from paperkite.functions.json_members import extract_array_items
from paperkite.functions.json_text import parse_object
from paperkite.operators.columns import with_costly_columns
from paperkite.operators.joins import (
    MAYBE_LISTED,
    flag_with_bloom_filter,
    skew_aware_join,
)
from paperkite.session import materialize

# Maps each endpoint to the key under "data" that holds its records.
RECORD_LIST_FIELDS = {"search": "kols", "tasks": "list", "heat": "list"}

CAPTURE_KEY = ("endpoint", "capture_id")
PAGE_KEY = (*CAPTURE_KEY, "page_num")

# Response status schema per endpoint. Fields that its validation rule ignores may hold any value.
_STATUS_FIELDS = {
    "search": "code: string, success: boolean",
    "tasks": "code: int, success: string",
    "heat": "code: int, success: boolean",
}

# Schema of "data" per endpoint. Other endpoints may use the same keys with different types.
_DATA_FIELDS = {
    "search": "total: bigint, kols: array<struct<>>",
    "tasks": "totalPage: int, list: array<struct<orderVos: array<struct<>>>>",
    "heat": "totalPage: int, list: array<struct<>>",
}


@dataclass(frozen=True)
class SearchPaging:
    """Pagination settings of a creator search: creators per page and an optional page limit."""

    page_size: int = 20
    max_pages: int | None = None

    def __post_init__(self) -> None:
        if self.page_size < 1 or (self.max_pages is not None and self.max_pages < 1):
            raise ValueError("page size and page cap must be at least 1")


def page_heads(
    pages: DataFrame,
    paging: SearchPaging = SearchPaging(),
    endpoints: Sequence[str] = tuple(RECORD_LIST_FIELDS),
) -> DataFrame:
    """Return one row per ingested page with its response metadata and number of copies."""
    endpoint_pages = pages.where(F.col("endpoint").isin(*endpoints))
    metadata_exprs = [
        F.when(F.col("endpoint") == name, _parse_page_metadata(name, paging))
        for name in endpoints
    ]
    page_metadata = with_costly_columns(
        endpoint_pages, {"head": F.coalesce(*metadata_exprs)}
    ).selectExpr(
        *PAGE_KEY,
        "head IS NOT NULL AS is_json",
        "head.code",
        "head.msg",
        "head.good IS TRUE AS good",
        "int(greatest(1, head.announced)) AS announced",
        "bigint(nvl(head.records, 0)) AS records",
        "nvl(head.order_rows, 0) AS order_rows",
    )
    return materialize(
        page_metadata.groupBy(*page_metadata.columns).agg(F.count("*").alias("copies"))
    )


def _parse_page_metadata(endpoint: str, paging: SearchPaging) -> Column:
    """Parse page metadata from the body using the endpoint's schema; null if parsing fails."""

    def build_metadata(envelope: Column) -> Column:
        code = envelope["code"].try_cast("int")
        data = envelope["data"]
        success = envelope["success"]
        no_error = code == 0
        records = data[RECORD_LIST_FIELDS[endpoint]]
        order_rows = F.lit(0).cast("bigint")
        if endpoint == "search":
            total_pages = F.ceil(F.coalesce(data["total"], F.lit(0)) / paging.page_size)
            is_valid = success
            page_count = F.least(total_pages, F.lit(paging.max_pages))
        elif endpoint == "tasks":
            is_valid, page_count = no_error, data["totalPage"]
            order_rows += F.array_size(F.flatten(F.array_compact(records["orderVos"])))
        else:
            is_valid = no_error & success
            page_count = data["totalPage"]
        metadata = F.struct(
            code.alias("code"),
            envelope["msg"].alias("msg"),
            is_valid.alias("good"),
            page_count.cast("bigint").alias("announced"),
            F.array_size(records).alias("records"),
            order_rows.alias("order_rows"),
        )
        return F.when(envelope.isNotNull(), metadata)

    schema = f"{_STATUS_FIELDS[endpoint]}, msg: string, data: struct<{_DATA_FIELDS[endpoint]}>"
    return let(parse_object("body", schema), build_metadata)


def validate_captures(page_metadata: DataFrame) -> DataFrame:
    """Return one row per capture with its page bound and the first page that rejects it, if any.

    Each page also emits a placeholder row for the next page number. The lowest placeholder with no
    ingested page is the first gap, so gaps are found without sorting or collecting the pages.
    """
    page_status = (
        page_metadata.selectExpr("*", "explode(array(true, false)) AS landed")
        .groupBy(*CAPTURE_KEY, F.expr("page_num + if(landed, 0L, 1L) AS page"))
        .agg(
            F.expr("bool_or(landed AND good) AS good"),
            F.expr("bool_or(landed AND is_json AND endpoint = 'search') AS skippable"),
            F.expr(
                "bool_or(landed AND good AND records = 0 AND endpoint = 'heat') AS is_end"
            ),
            F.expr(
                "max(announced) FILTER (WHERE landed AND good AND page_num = 1) AS announced"
            ),
        )
    )
    capture_stats = page_status.groupBy(*CAPTURE_KEY).agg(
        F.expr("max(announced) AS announced"),
        F.expr("min(page) FILTER (WHERE page >= 1 AND is_end) AS first_empty"),
        F.expr(
            "min(page) FILTER (WHERE page > 1 AND NOT good AND NOT skippable) AS first_fatal"
        ),
    )
    return capture_stats.selectExpr(
        *CAPTURE_KEY,
        "CASE WHEN announced IS NOT NULL THEN int(least(announced, first_empty)) END AS bound",
        """CASE WHEN bound IS NULL THEN 1 WHEN first_fatal <= bound THEN int(first_fatal)
           END AS fatal_page""",
    )


def validate_pages(page_metadata: DataFrame) -> DataFrame:
    """Join page metadata to its capture's validation result and flag the accepted pages."""
    return skew_aware_join(
        page_metadata, validate_captures(page_metadata), CAPTURE_KEY
    ).selectExpr(
        "*",
        "(page_num BETWEEN 1 AND bound) IS TRUE AS in_bound",
        "good AND in_bound AND fatal_page IS NULL AS accepted",
    )


def get_accepted_pages(
    pages: DataFrame, endpoint: str, page_metadata: DataFrame | None = None
) -> DataFrame:
    """Return an endpoint's accepted pages, deduplicated, based on their ``page_metadata``.

    Most pages are accepted and have no duplicates, so they skip the shuffle. Only pages that a
    Bloom filter flags as possibly rejected or duplicated go through the anti join and deduplication.
    """
    endpoint_pages = pages.where(F.col("endpoint") == endpoint)
    join_keys = ["capture_id", "page_num"]
    validated = validate_pages(
        page_heads(endpoint_pages, endpoints=[endpoint])
        if page_metadata is None
        else page_metadata
    )
    rejected_or_duplicate = materialize(
        validated.where("NOT accepted OR copies > 1").select(*join_keys, "accepted")
    )
    if rejected_or_duplicate.isEmpty():
        return endpoint_pages
    flagged = flag_with_bloom_filter(
        endpoint_pages, rejected_or_duplicate.select(*join_keys)
    )
    candidates = flagged.where(MAYBE_LISTED).join(
        rejected_or_duplicate.where("NOT accepted"), join_keys, "left_anti"
    )
    deduplicated = candidates.dropDuplicates(join_keys)
    return (
        flagged.where(~F.col(MAYBE_LISTED)).unionByName(deduplicated).drop(MAYBE_LISTED)
    )


def extract_page_records(
    pages: DataFrame, endpoint: str, record_type: str = "string"
) -> DataFrame:
    """Explode pages into one row per record, as JSON text or typed, with its 1-based position.

    Use the JSON text only to parse declared fields: its decimals are round-tripped through doubles
    and may lose precision.
    """
    records_field = RECORD_LIST_FIELDS[endpoint]
    body = F.from_json("body", f"data struct<{records_field}: array<{record_type}>>")
    return _explode_records(pages, body["data"][records_field])


def extract_raw_records(pages: DataFrame, endpoint: str) -> DataFrame:
    """Like :func:`extract_page_records`, but keep full numeric precision for pass-through use."""
    return _explode_records(
        pages, extract_array_items("body", ["data", RECORD_LIST_FIELDS[endpoint]])
    )


def _explode_records(pages: DataFrame, records: Column) -> DataFrame:
    exploded = F.posexplode(records).alias("pos", "record")
    rows = pages.select("capture_id", "page_num", "fetched_at", exploded)
    return rows.withColumn("pos", F.col("pos") + 1)
