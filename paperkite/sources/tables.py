"""Read input tables from Parquet, JSON Lines, CSV or Excel files."""

import posixpath
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperkite.filesystem import FileSystem
from paperkite.functions.numbers import plain_decimal, plain_integer
from paperkite.functions.times import api_time, iso_date
from paperkite.operators.columns import (
    MissingColumnsError,
    concat_batches,
    require_columns,
)
from paperkite.operators.joins import skew_aware_join
from paperkite.operators.ordering import with_position
from paperkite.session import materialize
from paperkite.settings import Site
from paperkite.sources import sheets
from paperkite.sources.large_csv import read_large_csvs
from paperkite.sources.layouts import API_PAGES, WEB_CAPTURES, Layout

# CSV files above this size are read in parallel instead of being decoded by a single task.
MAX_CSV_BYTES_SETTING = "spark.paperkite.maxCsvBytes"
MAX_CSV_BYTES = 64 * 2**20

_CAPTURE_KEYS = {
    API_PAGES.name: ("capture_id", "page_num"),
    WEB_CAPTURES.name: ("fetch_id",),
}
_JSON_SUFFIXES = (".json", ".jsonl")
_TABLE_SUFFIXES = ("", ".parquet", *_JSON_SUFFIXES)


def read_parquet(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read a Parquet table with its declared schema.

    Capture tables with fewer partitions than cores are repartitioned so parsing uses every core.
    """
    df = spark.read.schema(layout.schema).parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if layout.name in _CAPTURE_KEYS and df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, *_CAPTURE_KEYS[layout.name])
    return df


def read_table(
    spark: SparkSession, path: str, layout: Layout, site: Site = Site()
) -> DataFrame:
    """Read an input table, inferring the file format from the path suffix.

    '.parquet' or no suffix is read as Parquet, and '.json' or '.jsonl' as JSON Lines. Any other
    path is a spreadsheet or a glob of spreadsheets. Each sheet is a separate campaign, numbered in
    path order, and rows are numbered in sheet order. If a Parquet table or spreadsheet lacks
    required columns, the error lists all of them.
    """
    if is_sheet_path(path):
        chunks = read_form_sheets(spark, path, layout, site)
        df = _extract_form_rows(chunks, "file_id", layout)
        if layout.row_id:
            df = with_position(df, [], ["file_id", "row_num"], layout.row_id)
        return df.select(*layout.types)
    if _get_suffix(path) in _JSON_SUFFIXES:
        return spark.read.schema(layout.schema).json(path, mode="FAILFAST")
    require_columns(spark.read.parquet(path), layout.types, path)
    return read_parquet(spark, path, layout)


def read_table_with_stable_ids(
    spark: SparkSession,
    path: str,
    layout: Layout,
    site: Site = Site(),
    reused_names: bool = False,
) -> DataFrame:
    """Read a table like :func:`read_table`, giving sheet rows ids that are stable across runs.

    A sheet's campaign id is a 62-bit hash of its path, starting at the first segment that contains
    a wildcard. A row's id is the campaign id plus its row number, so adding files or appending rows
    does not change existing ids. With ``reused_names``, the hash also includes the first record to
    distinguish exports that share a file name.
    """
    if not is_sheet_path(path):
        return read_table(spark, path, layout, site)
    chunks = read_form_sheets(spark, path, layout, site)
    rel_path = F.substring_index(
        "path", "/", -1 - re.sub(r"\A[^*?\[{]*", "", path).count("/")
    )
    hash_inputs = [rel_path, F.min(F.get("records", 0))] if reused_names else [rel_path]
    stable_id = F.shiftrightunsigned(F.xxhash64(*hash_inputs), 2)
    ids_by_path = chunks.groupBy("path").agg(stable_id.alias("id"))
    df = _extract_form_rows(skew_aware_join(chunks, ids_by_path, "path"), "id", layout)
    return df.withColumn(layout.row_id, F.col("id") + F.col("row_num")).select(
        *layout.types
    )


def read_form_sheets(
    spark: SparkSession, path: str, layout: Layout, site: Site
) -> DataFrame:
    """Read the sheets at ``path`` into chunks and validate that each has the layout's headers."""
    if not layout.headers:
        raise ValueError(f"{layout.name} cannot be read from a spreadsheet: {path}")
    chunks = read_sheets(spark, path, site)
    require_headers(chunks, sheets.missing_headers(layout.headers.values()))
    return chunks


def _extract_form_rows(
    chunks: DataFrame, campaign_id_col: str, layout: Layout
) -> DataFrame:
    df = extract_typed_rows(chunks, [campaign_id_col], layout, with_times=True)
    return df.withColumn("campaign_id", F.col(campaign_id_col))


def read_file_stream(
    spark: SparkSession, path: str, layout: Layout, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files, or a single Parquet file, as a stream."""
    reader = spark.readStream.schema(layout.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if FileSystem(spark, path).is_file(path):
        # The file source requires a directory or glob, so build a glob matching only this file.
        directory, file_name = posixpath.split(path)
        path = posixpath.join(directory, f"{{{file_name}}}")
    return reader.parquet(path)


def is_sheet_path(path: str) -> bool:
    """Return whether ``path`` refers to spreadsheets rather than a Parquet or JSON table."""
    return _get_suffix(path) not in _TABLE_SUFFIXES


def read_sheets(spark: SparkSession, path: str, site: Site = Site()) -> DataFrame:
    """Decode the sheets at ``path`` into chunks.

    An unknown suffix falls back to the sibling '.csv' file. A wildcard suffix, as in
    'uploads/*.*', matches both CSV files and workbooks.
    """
    suffix = _get_suffix(path)
    if suffix == sheets.LEGACY_SUFFIX:
        raise ValueError(
            f"{path} is in the old binary format; save it as .xlsx or .csv"
        )
    if suffix not in sheets.SHEET_SUFFIXES and "*" not in suffix:
        path = posixpath.splitext(path)[0] + ".csv"
    chunks = decode_files(spark, path, with_times=True)
    platform = F.lit(site.platform)
    default_platform = F.lit(Site.platform)
    normalized = F.transform(
        "headers", lambda header: F.replace(header, platform, default_platform)
    )
    chunks = materialize(chunks.withColumn("headers", normalized))
    if chunks.isEmpty():
        raise ValueError(f"cannot read {path}: it is empty or holds no spreadsheet")
    return chunks


def require_headers(chunks: DataFrame, missing_headers: Column) -> None:
    """Raise an error for the first file that is unreadable or has any ``missing_headers``."""
    checks = chunks.select(
        "file_id", "file_name", "read_error", missing_headers.alias("missing")
    )
    failure = (
        checks.where("read_error IS NOT NULL OR size(missing) > 0")
        .orderBy("file_id")
        .first()
    )
    if failure and failure.read_error:
        raise ValueError(f"cannot read {failure.file_name}: {failure.read_error}")
    if failure:
        raise MissingColumnsError(failure.file_name, failure.missing)


def extract_typed_rows(
    chunks: DataFrame,
    passthrough_cols: Sequence[str],
    layout: Layout,
    with_times: bool = False,
) -> DataFrame:
    """Extract sheet rows with the layout's column names and types. Unparseable cells become null.

    With ``with_times``, date cells may also include a time of day.
    """

    def parse_date(col: str) -> Column:
        return F.coalesce(
            iso_date(col), F.when(F.lit(with_times), F.to_date(api_time(col)))
        )

    parsers_by_type = {
        "bigint": plain_integer,
        "double": plain_decimal,
        "date": parse_date,
    }
    parsers = {
        column: parsers_by_type.get(layout.types[column]) for column in layout.headers
    }
    return sheets.extract_sheet_rows(
        chunks, passthrough_cols, layout.headers
    ).withColumns(
        {column: parser(column) for column, parser in parsers.items() if parser}
    )


def decode_files(
    spark: SparkSession,
    path: str,
    only: Sequence[str] | None = None,
    with_times: bool = False,
) -> DataFrame:
    """Decode all sheets at ``path`` into chunks with each file's path, name and id in path order.

    Each file is decoded by one task, except for large CSV files, which are read in parallel. This
    only affects how the records are split into chunks.
    """
    max_bytes = int(spark.conf.get(MAX_CSV_BYTES_SETTING, str(MAX_CSV_BYTES)))

    def is_large_csv(name_col: str, size_col: str) -> Column:
        return sheets.file_suffix(name_col).isin(*sheets.CSV_SUFFIXES) & (
            F.col(size_col) > max_bytes
        )

    def decode(files: DataFrame) -> DataFrame:
        chunks = sheets.decode_sheets(
            files.drop("length"), only=only, with_times=with_times
        )
        return chunks.drop("file_name")

    file_listing = materialize(sheets.list_files(spark, path))
    chunk_dfs = [
        decode(
            sheets.read_binary_files(spark, path).where(F.col("length") <= max_bytes)
        )
    ]
    if not file_listing.where(F.col("length") > max_bytes).isEmpty():
        workbooks = sheets.read_binary_files(spark, path, sheets.WORKBOOK_GLOB)
        lines = spark.read.text(path, lineSep="\n")
        chunk_dfs += [
            decode(workbooks.where(F.col("length") > max_bytes)),
            read_large_csvs(
                lines.where(is_large_csv("_metadata.file_name", "_metadata.file_size"))
            ),
        ]
    return skew_aware_join(
        concat_batches(*chunk_dfs), file_listing.drop("length"), "path"
    )


def _get_suffix(path: str) -> str:
    return posixpath.splitext(path.rstrip("/"))[1].lower()
