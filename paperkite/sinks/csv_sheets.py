"""Spreadsheet-compatible CSV: UTF-8 with a byte order mark (BOM) and a header in every file.

Records are serialized in the JVM according to RFC 4180. The BOM is written at the very start of
each file, before any opening quote, so it is valid even if the first header is quoted.
"""

import csv
import fnmatch
import io
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.filesystem import FileSystem
from paperkite.operators.columns import column_named
from paperkite.sinks import task_files
from paperkite.sinks.text_files import save_and_count, to_json_text
from paperkite.sources.csv_files import BYTE_ORDER_MARK

_SPLIT_COLUMN = "delivered_file"


def write_csv(df: DataFrame, folder: str, *, bom: bool = True) -> int:
    """Write one file per non-empty partition to a new folder and return the row count.

    Sort order is preserved across files. An empty DataFrame produces one header-only file.
    """
    headers = {f"column_{index}": header for index, header in enumerate(df.columns)}
    assigned_df = task_files.assign_files_by_partition(df.toDF(*headers), ".csv")
    row_count = write_assigned_csv(assigned_df, folder, headers, bom=bom)
    if not row_count:
        single_row_df = task_files.assign_files_by_partition(
            df.sparkSession.range(0, 1, 1, 1), ".csv"
        )
        _write_lines(single_row_df, F.lit(_format_header_line(df.columns, bom)), folder)
    return row_count


def write_assigned_csv(
    assigned_df: DataFrame, folder: str, headers: Mapping[str, str], *, bom: bool = True
) -> int:
    """Write the ``headers`` columns to a new folder, using the files assigned by ``task_files``.

    Strings are written unchanged, nulls as empty cells, and arrays and structs as JSON.
    """
    fs = FileSystem(assigned_df.sparkSession, folder)
    if fs.exists(folder):
        raise FileExistsError(folder)
    fs.make_folder(folder)
    header = F.when(
        F.col("_row") == task_files.FIRST_DATA_ROW,
        _format_header_line([*headers.values()], bom),
    )
    dtypes = dict(assigned_df.dtypes)
    record = _format_record(
        [_format_cell(column_named(name), dtypes[name]) for name in headers]
    )
    return _write_lines(assigned_df, F.concat_ws("\n", header, record), folder)


def _format_header_line(headers: Sequence[str], bom: bool) -> str:
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerow(headers)
    return BYTE_ORDER_MARK * bom + buffer.getvalue().removesuffix("\r\n")


def _format_cell(value: Column, dtype: str) -> Column:
    if dtype == "timestamp_ntz":
        return F.substring_index(value.cast("string"), ".", 1)
    return (
        to_json_text(value)
        if dtype.startswith(("array", "map", "struct"))
        else value.cast("string")
    )


def _format_record(cells: list[Column]) -> Column:
    # Quote empty values in single-column output, since a blank line is not parsed as a record.
    quote_pattern, null_value = (
        (r'[",\r\n]|\A\z', '""') if len(cells) == 1 else (r'[",\r\n]', "")
    )

    def quote_if_needed(text: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike(quote_pattern), quoted).otherwise(text)

    return F.array_join(F.transform(F.array(*cells), quote_if_needed), ",", null_value)


def _write_lines(assigned_df: DataFrame, line: Column, folder: str) -> int:
    fs = FileSystem(assigned_df.sparkSession, folder)
    if task_files.is_accessible_from_tasks(fs.qualified(folder)):
        return task_files.write_files(assigned_df, line, folder, _write_csv_stream)
    # Fall back to Spark's writer on file systems that only Spark can access. It produces the same
    # files but cannot name them, so this is the only case where the driver renames each file.
    lines_df = assigned_df.select(
        line.alias("line"), F.col("_file").alias(_SPLIT_COLUMN)
    )
    with fs.work_folder(folder) as staging_folder:
        options = {"maxRecordsPerFile": 0, "compression": "none"}
        row_count = save_and_count(
            lines_df,
            lambda writer: writer.save(
                staging_folder, "text", None, _SPLIT_COLUMN, **options
            ),
        )
        for partition in fnmatch.filter(fs.names(staging_folder), f"{_SPLIT_COLUMN}=*"):
            (part_file,) = fnmatch.filter(
                fs.names(f"{staging_folder}/{partition}"), "part-*"
            )
            fs.rename(
                f"{staging_folder}/{partition}/{part_file}",
                f"{folder}/{unquote(partition.partition('=')[2])}",
            )
    return row_count


def _write_csv_stream(stream: pa.NativeFile, pieces: Iterator[pa.Array]) -> int:
    row_count = 0
    for lines in pieces:
        list_array = pa.ListArray.from_arrays([0, len(lines)], lines)
        stream.write(
            pc.binary_join(list_array, pa.scalar("\n", lines.type))[0].as_buffer()
        )
        stream.write(b"\n")
        row_count += len(lines)
    return row_count
