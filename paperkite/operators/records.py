"""Flatten JSON records into columns, using a declared schema or keys discovered in the data."""

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperkite.functions.json_members import cell_text, members
from paperkite.operators.columns import with_costly_columns
from paperkite.operators.ordering import with_position
from paperkite.session import materialize

# Maximum number of columns in a spreadsheet.
COLUMNS_PER_TABLE = 16_384


def snake_case(key: str) -> str:
    """Convert a camelCase key to a snake_case column name."""
    return re.sub("(?=[A-Z])", "_", key).lower()


def struct_type(fields: Mapping[str, str]) -> str:
    """Build a struct DDL string from a mapping of field names to Spark types."""
    return (
        "struct<" + ", ".join(f"{key}: {dtype}" for key, dtype in fields.items()) + ">"
    )


def unpack_struct(struct_col: str, fields: Mapping[str, str]) -> list[str]:
    """Return SQL expressions that select a struct's fields as snake_case columns."""
    return [f"{struct_col}.{key} AS {snake_case(key)}" for key in fields]


def profile_fields(
    records: DataFrame, json_col: str, order: Sequence[str], time_col: str
) -> DataFrame:
    """Profile each top-level JSON key: presence and null counts, value types and first-seen time.

    Keys are numbered by first appearance, by ``order`` and then by position within the record. A
    key duplicated within a record counts once, with its last value.
    """
    entries = F.posexplode_outer(members(json_col)).alias("place", "member")
    field_stats = materialize(
        records.select(*order, time_col, entries)
        .withColumn("kind", F.col("member.kind"))
        .groupBy(F.col("member.key").alias("field"))
        .agg(
            F.min(F.struct(*order, "place")).alias("first_place"),
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("records_begun"),
            F.count("*").alias("present"),
            F.count_if(F.isnull("kind")).alias("null_values"),
            F.sort_array(F.collect_set("kind")).alias("kinds"),
            F.min(time_col).alias("first_seen"),
        )
    )
    record_count = field_stats.agg(F.sum("records_begun")).scalar()
    return with_position(
        field_stats.where(F.isnotnull("field")), [], ["first_place"]
    ).select(
        "field",
        F.col("position").cast("int").alias("column_position"),
        "present",
        "null_values",
        (record_count - F.col("present")).alias("absent"),
        "kinds",
        "first_seen",
    )


def records_to_tables(
    records: DataFrame,
    json_col: str,
    order: Sequence[str],
    max_columns: int = COLUMNS_PER_TABLE,
) -> Iterator[DataFrame]:
    """Flatten JSON records into sorted tables with one string column per key, in first-seen order.

    Each table has the same rows and at most ``max_columns`` columns, named exactly as the keys.
    Numbers keep full precision, and a key duplicated within a record takes its last value. Only key
    names are collected to the driver, one table at a time.
    """
    entries = F.transform(members(json_col), lambda x: F.struct(x["key"], cell_text(x)))
    parsed = with_costly_columns(records, {"_cells": F.map_from_entries(entries)})
    cells_df = materialize(parsed.select(*order, "_cells"))
    key_positions = cells_df.select(
        *order, F.posexplode(F.map_keys("_cells")).alias("_place", "_key")
    )
    first_occurrences = key_positions.groupBy("_key").agg(
        F.min(F.struct(*order, "_place")).alias("first")
    )
    keys = (
        key
        for (key,) in first_occurrences.orderBy("first")
        .select("_key")
        .toLocalIterator()
    )
    while table_keys := list(islice(keys, max_columns)):
        columns = (
            F.try_element_at("_cells", F.lit(key)).alias(key) for key in table_keys
        )
        yield cells_df.orderBy(*order).select(*columns)
