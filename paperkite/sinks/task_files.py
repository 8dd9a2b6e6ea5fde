"""Write, name and commit output files from tasks, avoiding per-file work on the driver.

Spark's writers do not support custom file names. Instead, Spark serializes each row and assigns it
to a file. A task streams each of its files to a staging path and renames it once complete, so a
failed task leaves no partial output and retries are idempotent.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.filesystem import FileSystem
from paperkite.operators.columns import with_costly_columns
from paperkite.operators.joins import repartition_for_parallelism
from paperkite.operators.ordering import Order, with_position

# Writes one file from batches of serialized rows and returns the row count.
StreamWriter = Callable[[pa.NativeFile, Iterator[pa.Array]], int]

# 1-based number of the first row after the header.
FIRST_DATA_ROW = 2

_BUFFER_BYTES = 1 << 16

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def assign_output_files(
    rows: DataFrame,
    name: str,
    order: Order,
    per: Sequence[str],
    max_rows: int,
    ending: str,
) -> DataFrame:
    """Add ``_file`` (NAME-KEY-0001 plus ``ending``) and ``_row`` (starting at 2 in each file).

    Each distinct value of the ``per`` columns gets its own file, which rolls over at ``max_rows``.
    This spreads a skewed key across tasks, at most one sheet's worth of rows per file.
    """
    file_name = F.concat_ws(
        "-",
        F.lit(name),
        *(
            F.coalesce(F.url_encode(F.col(key).cast("string")), F.lit("(none)"))
            for key in per
        ),
        F.format_string("%04d%s", F.expr(f"_index DIV {max_rows} + 1"), F.lit(ending)),
    )
    assignment_columns = {
        "_file": file_name,
        "_row": F.col("_index") % max_rows + FIRST_DATA_ROW,
    }
    assigned_df = with_position(rows, per, order, "_index", start=0).withColumns(
        assignment_columns
    )
    return repartition_for_parallelism(assigned_df, "_file").sortWithinPartitions(
        "_file", "_row"
    )


def assign_files_by_partition(rows: DataFrame, ending: str) -> DataFrame:
    """Add ``_file`` and ``_row`` without a shuffle: one file per partition, in partition order."""
    # The lower 33 bits of this ID hold the row index within the partition.
    row_number = F.monotonically_increasing_id().bitwiseAND(2**33 - 1) + FIRST_DATA_ROW
    file_name = F.format_string("part-%07d%s", F.spark_partition_id(), F.lit(ending))
    # Spark would evaluate a plain projection over a local relation before partitioning its rows.
    return with_costly_columns(rows, {"_file": file_name, "_row": row_number})


def write_files(
    assigned_df: DataFrame, text: Column, folder: str, stream_writer: StreamWriter
) -> int:
    """Write each row's ``text`` to its assigned file in ``folder`` and return the row count."""
    fs = FileSystem(assigned_df.sparkSession, folder)
    target_uri = fs.qualified(folder)
    serialized_df = assigned_df.select("_file", text.alias("_text"))
    with fs.work_folder(target_uri) as staging_uri:
        fs.make_folder(staging_uri)
        counts_df = serialized_df.mapInArrow(
            lambda batches: write_partition(
                batches, stream_writer, staging_uri, target_uri
            ),
            "rows bigint",
        )
        return counts_df.agg(F.sum("rows")).first()[0] or 0


def write_partition(
    batches: Iterator[pa.RecordBatch],
    stream_writer: StreamWriter,
    staging_uri: str,
    target_uri: str,
) -> Iterator[pa.RecordBatch]:
    """Write the files of one partition. Rows with the same ``_file`` must be contiguous."""
    fs, staging_folder = _resolve_arrow_path(staging_uri)
    _, target_folder = _resolve_arrow_path(target_uri)
    row_count = 0
    for file_name, chunks in groupby(_pieces(batches), key=itemgetter(0)):
        staging_path = f"{staging_folder}/{uuid.uuid4().hex}"
        with fs.open_output_stream(staging_path, buffer_size=_BUFFER_BYTES) as stream:
            row_count += stream_writer(stream, map(itemgetter(1), chunks))
        fs.move(staging_path, f"{target_folder}/{file_name}")
    yield pa.record_batch({"rows": [row_count]})


def is_accessible_from_tasks(folder_uri: str) -> bool:
    """Return whether PyArrow can access an existing folder URI. Spark supports more file systems."""
    try:
        fs, path = _resolve_arrow_path(folder_uri)
        return fs.get_file_info(path).type == pyarrow.fs.FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["_file"])
        run_bounds = pairwise([0, *runs.run_ends.to_pylist()])
        for file_name, (start, end) in zip(runs.values.to_pylist(), run_bounds):
            yield file_name, batch["_text"][start:end]


def _resolve_arrow_path(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
