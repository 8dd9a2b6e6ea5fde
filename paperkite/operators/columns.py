"""Helpers for validating, renaming and cleaning DataFrame columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.functions.text import trim


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns. Lists them all so they can be fixed at once."""

    def __init__(self, source: str, missing: Sequence[str]) -> None:
        super().__init__(f"{source} lacks required columns: {', '.join(missing)}")
        self.missing = list(missing)


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`MissingColumnsError` listing any missing columns."""
    existing_cols = set(df.columns)
    missing = [name for name in required if name not in existing_cols]
    if missing:
        raise MissingColumnsError(source, missing)
    return df


def column_named(name: str) -> Column:
    """Reference a column by its exact name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def from_headers(df: DataFrame, headers: Mapping[str, str], source: str) -> DataFrame:
    """Rename display headers to column names using a name-to-header map; drop unmapped columns."""
    require_columns(df, headers.values(), source)
    return df.select(*map(column_named, headers.values())).toDF(*headers)


def to_headers(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Select the mapped columns in mapping order and rename them to their display headers."""
    return df.select(*map(column_named, headers)).toDF(*headers.values())


def drop_blank(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is null or empty. Whitespace-only values are kept."""
    return df.where(F.col(column) != "")


def trim_strings(df: DataFrame, except_for: Sequence[str] = ()) -> DataFrame:
    """Trim Unicode whitespace from every string column not in ``except_for``."""
    string_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in except_for
    ]
    return df.withColumns({name: trim(name) for name in string_cols})


def concat_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def where_all(df: DataFrame, conditions: Iterable[Column]) -> DataFrame:
    """Keep the rows that meet every condition, or all rows if there are no conditions."""
    return reduce(lambda acc, condition: acc.where(condition), conditions, df)


def with_costly_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns that are evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines projected expressions into the filter, which would re-parse a page
    for each condition. Emitting the columns from a generator blocks that pushdown.
    """
    fields = [expr.alias(name) for name, expr in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
