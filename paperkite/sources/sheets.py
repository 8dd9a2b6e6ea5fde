"""Read many spreadsheet files into a single DataFrame.

Files are distributed across executors and decoded there. The result is a table of *chunks*:
consecutive records from one file, together with the file-level metadata. Every file has a chunk 0,
even if it is unreadable, so headers can be validated and rows extracted without a join.
"""

import pickle
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from paperkite.operators.joins import repartition_for_parallelism
from paperkite.operators.ordering import with_position
from paperkite.session import get_shuffle_partitions
from paperkite.sources import csv_files, workbook_files

CSV_SUFFIXES = (".csv",)
WORKBOOK_SUFFIXES = (".xlsx", ".xlsm")
SHEET_SUFFIXES = CSV_SUFFIXES + WORKBOOK_SUFFIXES
LEGACY_SUFFIX = ".xls"
WORKBOOK_GLOB = "*.[xX][lL][sS][xXmM]"

RECORDS_TYPE = "array<struct<row_num: int, cells: array<string>>>"

_CHUNK_RECORDS = 2_000
_CHUNK_FIELDS = f"""chunk_num int, read_error string, encoding string, headers array<string>,
    record_count bigint, data_rows bigint, records {RECORDS_TYPE}"""


def file_suffix(file_name: Column | str) -> Column:
    """Return the lowercase file extension, including the dot, or '' if there is none."""
    return F.lower(F.regexp_extract(file_name, r"\.[^.]*\z", 0))


def read_binary_files(
    spark: SparkSession, path: str, glob_filter: str = "*"
) -> DataFrame:
    """Read a file, directory or glob as rows of path, file_name, length and file_bytes.

    Spark would launch a task for every few files, however small, and each task would write a block
    for every partition of the next shuffle. Coalescing to the shuffle partition count limits that.
    """
    files = spark.read.format("binaryFile").load(path, pathGlobFilter=glob_filter)
    return files.coalesce(get_shuffle_partitions(spark)).select(
        F.col("_metadata.file_path").alias("path"),
        F.substring_index(files.path, "/", -1).alias("file_name"),
        "length",
        F.col("content").alias("file_bytes"),
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List a file, directory or glob as path, file_name, length and file_id (1-based, by path)."""
    return with_position(
        read_binary_files(spark, path).drop("file_bytes"), [], ["path"], "file_id"
    )


def decode_sheets(
    files: DataFrame,
    suffixes: Sequence[str] = SHEET_SUFFIXES,
    only: Sequence[str] | None = None,
    with_times: bool = False,
) -> DataFrame:
    """Decode the files with the given suffixes into chunks, passing their other columns through.

    Duplicate headers are suffixed with '_1', '_2' and so on. Empty cells become null, empty records
    are dropped, and an unreadable file has a ``read_error`` instead of headers and records.
    Passing the required headers as ``only`` enables column pruning for workbooks. Date cells
    include the time of day only if ``with_times`` is set. ``record_count`` is the number of records
    below a file's header, and ``data_rows`` is the number of those that are non-empty.
    """
    passthrough_schema = files.drop("file_bytes").schema
    chunk_type = DataType.fromDDL(_CHUNK_FIELDS)
    arrow_type = to_arrow_type(chunk_type)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("file_bytes")
            indexed_files = enumerate(
                zip(batch["file_name"].to_pylist(), batch["file_bytes"])
            )
            indexed_chunks = (
                (index, chunk)
                for index, (name, content) in indexed_files
                for chunk in _decode_file_chunks(
                    name, content.as_py(), only, with_times
                )
            )
            for indices, chunks in _batch_chunks(indexed_chunks):
                yield passthrough.take(indices).append_column(
                    "chunk", pa.array(chunks, arrow_type)
                )

    return (
        repartition_for_parallelism(
            files.where(file_suffix("file_name").isin(*suffixes)),
            *passthrough_schema.names,
        )
        .mapInArrow(
            decode, StructType([*passthrough_schema, StructField("chunk", chunk_type)])
        )
        .select(*passthrough_schema.names, "chunk.*")
    )


def unreadable_files(chunks: DataFrame) -> DataFrame:
    """Return the files that could not be decoded, with their read errors."""
    return chunks.where(F.isnotnull("read_error")).select(
        "file_id", "file_name", "read_error"
    )


def extract_sheet_cells(chunks: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, with its row number, column number and header."""
    records = chunks.select("file_id", "encoding", "headers", F.inline("records"))
    cells = records.select("*", F.posexplode("cells").alias("index", "cell_text"))
    return cells.where(F.isnotnull("cell_text")).select(
        "file_id",
        "row_num",
        (F.col("index") + 1).alias("col_num"),
        "encoding",
        F.get("headers", "index").alias("header"),
        "cell_text",
    )


def extract_sheet_rows(
    chunks: DataFrame, keep_columns: Sequence[str], headers: Mapping[str, Column | str]
) -> DataFrame:
    """Return one row per record: ``keep_columns``, row_num and a string column per mapped header."""
    header_names = F.array(*map(F.lit, headers.values()))
    header_indices = F.transform(
        header_names, lambda name: (F.array_position("headers", name) - 1).cast("int")
    )
    records = chunks.withColumn("places", header_indices).select(
        *keep_columns, "places", F.inline("records")
    )
    cell_exprs = [
        f"get(cells, places[{index}]) AS {column}"
        for index, column in enumerate(headers)
    ]
    return records.selectExpr(*keep_columns, "row_num", *cell_exprs)


def missing_headers(required: Sequence[str]) -> Column:
    """Return the required headers missing from a chunk's file, in the order given."""
    return F.array_except(F.lit(list(required)), "headers")


def first_present_header(candidates: Sequence[str]) -> Column:
    """Return the first candidate found in the headers of a chunk's file, or null if none is."""
    return F.get(F.array_intersect(F.lit(list(candidates)), "headers"), 0)


def _batch_chunks(
    indexed_chunks: Iterable[tuple[int, dict]],
) -> Iterator[tuple[list[int], list[dict]]]:
    """Batch file indices and chunks to about ``_CHUNK_RECORDS`` records, combining small files."""
    indices, chunks, size = [], [], 0
    for index, chunk in indexed_chunks:
        indices.append(index)
        chunks.append(chunk)
        size += 1 + len(chunk.get("records", ()))
        if size >= _CHUNK_RECORDS:
            yield indices, chunks
            indices, chunks, size = [], [], 0
    if chunks:
        yield indices, chunks


def _decode_file_chunks(
    file_name: str, content: bytes, only: Sequence[str] | None, with_times: bool
) -> Iterator[dict]:
    """Decode one file into chunks, buffering them until the file-level metadata is known at EOF.

    Buffered chunks are compressed because, as Python objects, the records would take about twenty
    times the size of their text.
    """
    encoding = None
    header = []
    compressed_chunks = []
    current_chunk = []
    record_count = 0
    try:
        if file_name.lower().endswith(CSV_SUFFIXES):
            encoding, text = csv_files.decode_text(content)
            header, records = csv_files.split_records(text)
        else:
            records = workbook_files.read_records(content, only, with_times)
        for row_num, cells in records:
            if row_num == 0:
                header = cells
                continue
            record_count += 1
            if any(cells):
                if len(current_chunk) == _CHUNK_RECORDS:
                    compressed_chunks.append(
                        zlib.compress(pickle.dumps(current_chunk), 1)
                    )
                    current_chunk = []
                current_chunk.append((row_num, cells))
    except ValueError as error:
        yield {"chunk_num": 0, "read_error": str(error), "encoding": encoding}
        return
    data_rows = len(compressed_chunks) * _CHUNK_RECORDS + len(current_chunk)
    counts = {"record_count": record_count, "data_rows": data_rows}
    file_metadata = {
        "encoding": encoding,
        "headers": deduplicate_headers(header),
        **counts,
    }
    buffered_chunks = (
        pickle.loads(zlib.decompress(compressed)) for compressed in compressed_chunks
    )
    for chunk_num, chunk_records in enumerate(chain(buffered_chunks, [current_chunk])):
        yield {
            **file_metadata,
            "chunk_num": chunk_num,
            "records": drop_empty_records(chunk_records),
        }


def drop_empty_records(records: Iterable[tuple[int, list]]) -> list[tuple[int, list]]:
    """Drop records with no content and replace the remaining empty cells with None."""
    return [
        (row_num, [cell or None for cell in cells])
        for row_num, cells in records
        if any(cells)
    ]


def deduplicate_headers(header: Sequence[str | None]) -> list[str | None]:
    """Suffix repeated header names with '_1', '_2' and so on, leaving the first unchanged."""
    name_counts: Counter = Counter()
    deduplicated = []
    for name in header:
        deduplicated.append(
            f"{name}_{name_counts[name]}"
            if name is not None and name_counts[name]
            else name
        )
        name_counts[name] += 1
    return deduplicated
