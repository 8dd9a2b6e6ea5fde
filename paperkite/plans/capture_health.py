"""Check paginated exports for completeness and list the pages to refetch. Performs no fetching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperkite.functions.numbers import total
from paperkite.operators.ordering import ordered_groups
from paperkite.operators.ranges import expand_range
from paperkite.sources.captures import (
    CAPTURE_KEY,
    PAGE_KEY,
    validate_captures,
    validate_pages,
)


def audit_captures(page_headers: DataFrame) -> DataFrame:
    """Return each capture's counts and status: 'complete', 'partial' (pages skipped) or 'rejected'."""
    is_accepted = F.col("accepted")
    status = (
        F.when(F.isnotnull("fatal_page"), "rejected")
        .when(F.bool_or(F.col("in_bound") & ~is_accepted), "partial")
        .otherwise("complete")
    )
    count_cols = ("pages_landed", "repeated_rows")
    return (
        validate_pages(page_headers)
        .groupBy(*CAPTURE_KEY, "bound", "fatal_page")
        .agg(
            F.count("*").alias("pages_landed"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            status.alias("status"),
            total(F.when(is_accepted, F.col("records"))).alias("records"),
            total(F.when(is_accepted, F.col("order_rows"))).alias("order_rows"),
        )
        .select(
            *CAPTURE_KEY,
            *count_cols,
            "bound",
            "status",
            "fatal_page",
            "records",
            "order_rows"
        )
    )


def compute_page_progress(page_headers: DataFrame) -> DataFrame:
    """Return each accepted page's record count and the running total within its capture."""
    pages = (
        validate_pages(page_headers)
        .where("accepted")
        .select(*PAGE_KEY, "bound", "records")
    )
    ordered_pages = ordered_groups(pages, CAPTURE_KEY, ["page_num"])
    return ordered_pages.running_sum("records", "running_records").rows


def _find_failed_pages(expected_pages: DataFrame, page_headers: DataFrame) -> DataFrame:
    """Return the expected pages that failed, with reason 'missing', 'not_json' or 'refused'."""
    is_json = F.col("is_json")
    reason = F.when(is_json, "refused").when(~is_json, "not_json").otherwise("missing")
    failed_pages = expected_pages.join(page_headers, list(PAGE_KEY), "left").where(
        "good IS NOT TRUE"
    )
    return failed_pages.select(*PAGE_KEY, reason.alias("reason"), "code", "msg")


def find_pages_to_refetch(page_headers: DataFrame) -> DataFrame:
    """Find missing or failed pages up to each capture's bound, or only page 1 if it has no bound."""
    last_page = F.coalesce("bound", F.lit(1))
    expected_pages = expand_range(
        validate_captures(page_headers), F.lit(1), last_page, "page"
    )
    return _find_failed_pages(
        expected_pages.selectExpr(*CAPTURE_KEY, "int(page) AS page_num"), page_headers
    )


def rejected_captures(page_headers: DataFrame) -> DataFrame:
    """Return each rejected capture with its first fatal page and the failure reason."""
    rejected = validate_captures(page_headers).where(F.isnotnull("fatal_page"))
    return _find_failed_pages(
        rejected.selectExpr(*CAPTURE_KEY, "fatal_page AS page_num"), page_headers
    )


def skipped_pages(page_headers: DataFrame) -> DataFrame:
    """Return the refused pages that were skipped in otherwise accepted searches."""
    skipped = validate_pages(page_headers).where(
        "fatal_page IS NULL AND in_bound AND NOT good"
    )
    return skipped.select(*PAGE_KEY, "code", "msg")
