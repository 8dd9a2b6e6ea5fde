"""Read agency rosters, whose sheets have no fixed headers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperkite.settings import Site
from paperkite.sources import sheets, tables
from paperkite.sources.layouts import (
    AGENCY_ROSTER,
    ROSTER_AGENCY_HEADER,
    ROSTER_NICKNAME_HEADERS,
)


def find_nickname_header() -> Column:
    """Return the nickname header of a chunk's file; null means the roster is unusable."""
    return sheets.first_present_header(ROSTER_NICKNAME_HEADERS)


def _is_multi_agency_roster() -> Column:
    return F.array_contains("headers", ROSTER_NICKNAME_HEADERS[0])


def missing_roster_headers() -> Column:
    """Return the missing required headers. Only multi-agency rosters need an agency column."""
    return F.when(
        _is_multi_agency_roster(), sheets.missing_headers([ROSTER_AGENCY_HEADER])
    ).otherwise(F.array())


def extract_roster_rows(
    chunks: DataFrame, keep_columns: Sequence[str], own_agency: str
) -> DataFrame:
    """Extract nickname and agency rows. Single-agency rosters are assigned to ``own_agency``."""
    rows = sheets.extract_sheet_rows(
        chunks.withColumn("mixed", _is_multi_agency_roster()),
        [*keep_columns, "mixed"],
        {"nickname": find_nickname_header(), "agency": ROSTER_AGENCY_HEADER},
    )
    agency = F.when(F.col("mixed"), F.col("agency")).otherwise(own_agency)
    return rows.select(*keep_columns, "nickname", agency.alias("agency"))


def read_roster(
    spark: SparkSession, path: str | None, own_agency: str, site: Site = Site()
) -> DataFrame | None:
    """Read a roster, or return None if no path is given or the sheet has no nickname column."""
    if not path:
        return None
    if not tables.is_sheet_path(path):
        return tables.read_table(spark, path, AGENCY_ROSTER)
    chunks = tables.read_sheets(spark, path, site)
    tables.require_headers(chunks, missing_roster_headers())
    valid_chunks = chunks.where(find_nickname_header().isNotNull())
    return (
        None
        if valid_chunks.isEmpty()
        else extract_roster_rows(valid_chunks, [], own_agency)
    )
