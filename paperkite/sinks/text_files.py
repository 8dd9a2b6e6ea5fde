"""JSON Lines and Parquet output. Each writer returns the number of rows it wrote."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F

from paperkite.operators.columns import column_named


def to_json_text(value: Column | str) -> Column:
    """Serialize a value to JSON, keeping null fields and leaving non-ASCII text unescaped."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def write_json(df: DataFrame, folder: str, nested: str | None = None) -> int:
    """Write one JSON object per line.

    The ``nested`` column must already hold compact JSON. It is embedded verbatim as the last field.
    """
    other_columns = [column_named(name) for name in df.columns if name != nested]
    line = to_json_text(F.struct(*other_columns))
    if nested:
        key = ("," if other_columns else "") + json.dumps(nested, ensure_ascii=False)
        value = F.coalesce(column_named(nested), F.lit("null"))
        line = F.concat(
            F.regexp_replace(line, r"\}\z", ""), F.lit(f"{key}:"), value, F.lit("}")
        )
    return save_and_count(
        df.select(line.alias("line")), lambda writer: writer.text(folder)
    )


def write_parquet(df: DataFrame, folder: str) -> int:
    """Write a Parquet table for downstream jobs."""
    return save_and_count(df, lambda writer: writer.parquet(folder))


def save_and_count(df: DataFrame, save: Callable[[DataFrameWriter], None]) -> int:
    """Call ``save`` with the DataFrame's writer and count the rows in the same pass."""
    observation = Observation()
    save(df.observe(observation, F.count("*").alias("rows")).write)
    return observation.get["rows"]
