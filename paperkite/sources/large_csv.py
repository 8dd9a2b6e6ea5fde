"""Read CSV files too large for one task in a single plan, with the same rules as small files.

Spark's CSV reader cannot split files with multiline fields. Instead, tasks split the files into
blocks of whole lines and scan each block twice: once assuming it starts at a record boundary, and
once assuming it starts inside a quoted field. One pass over a file's block summaries then selects
the correct scan. The tail of a record that spans blocks is moved to the block where the record
starts, so each block can be decoded independently. Quotes, commas and line feeds are the same
bytes in all supported encodings.
"""

from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paperkite.operators.columns import concat_batches
from paperkite.operators.joins import skew_aware_join
from paperkite.session import materialize
from paperkite.sources import csv_files, sheets

_BLOCK_KEY = ("path", "offset", "part")
_BLOCK_KEY_SCHEMA = "path string, offset long, part int"
_SCAN_RESULT_TYPE = (
    "struct<records: long, ends_inside: boolean, first_record_bytes: int>"
)
_SCANNED_BLOCK_SCHEMA = f"""{_BLOCK_KEY_SCHEMA}, content binary, size long, fits array<string>,
    fits_marked array<string>, readings array<{_SCAN_RESULT_TYPE}>"""
_BLOCK_POSITION_SCHEMA = f"""{_BLOCK_KEY_SCHEMA}, encoding string, unclosed boolean, owner long, handed_bytes int,
    number long, records_before long, lost_mark boolean, added_line_feed boolean"""
_DECODED_SCHEMA = f"""path string, number long, header array<string>, widest int, record_count long,
    records {sheets.RECORDS_TYPE}"""


def read_large_csvs(lines: DataFrame) -> DataFrame:
    """Parse a text source split on line feeds into sheet chunks, keyed by file ``path``."""
    lines_with_metadata = lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.col("_metadata.file_size").alias("size"),
        F.col("value").cast("binary").alias("line"),
    )
    blocks = materialize(
        _map_rows(lines_with_metadata, _scan_blocks, _SCANNED_BLOCK_SCHEMA)
    )
    summaries = blocks.withColumn("content", F.octet_length("content"))
    positions_schema = to_arrow_schema(StructType.fromDDL(_BLOCK_POSITION_SCHEMA))
    positions = materialize(
        summaries.groupBy("path").applyInArrow(
            lambda table: pa.Table.from_pylist(
                _places(table.to_pylist()), positions_schema
            ),
            _BLOCK_POSITION_SCHEMA,
        )
    )
    aligned_blocks = _align_to_record_boundaries(
        blocks.join(positions.where("NOT unclosed"), list(_BLOCK_KEY))
    )
    decoded = materialize(_map_rows(aligned_blocks, _decode_blocks, _DECODED_SCHEMA))
    return _add_file_metadata(
        decoded, positions.select("path", "encoding", "unclosed").distinct()
    )


def _map_rows(df: DataFrame, func, schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist([row], arrow_schema) for row in func(batches)
        )

    return df.mapInArrow(map_partition, schema)


def _scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield one block per file split in each batch, with both scan results and valid encodings."""
    for batch_index, batch in enumerate(batches):
        rows = zip(*(column.to_pylist() for column in batch.columns))
        for (path, offset, size), lines in groupby(rows, itemgetter(0, 1, 2)):
            content = b"".join(line + b"\n" for *_, line in lines)
            text = content.decode("latin-1")
            yield {
                "path": path,
                "offset": offset,
                "part": batch_index,
                "content": content,
                "size": size,
                "fits": csv_files.find_valid_encodings(content),
                "fits_marked": (
                    None
                    if offset
                    else csv_files.find_valid_encodings(BOM_UTF8 + content)
                ),
                "readings": [
                    _scan_record_boundaries("", text),
                    _scan_record_boundaries('"', text),
                ],
            }


def _scan_record_boundaries(prefix: str, text: str) -> tuple[int, bool, int]:
    """Return the complete record count, whether a quote is unclosed, and the first record's end."""
    records, ends_in_quotes = csv_files.read_records(prefix + text)
    end_lines = [end_line for end_line, _ in records]
    remainder = text.split("\n", end_lines[0])[-1] if end_lines else ""
    return len(end_lines), ends_in_quotes, len(text) - len(remainder)


def _places(blocks: list[dict]) -> list[dict]:
    """Resolve each block's position in its file and attach the file-level metadata."""
    blocks.sort(key=itemgetter(*_BLOCK_KEY))
    in_quotes, record_count, owner_index = False, 0, 0
    for index, block in enumerate(blocks):
        scan = block["readings"][in_quotes]
        block |= {
            "number": index,
            "owner": owner_index,
            "handed_bytes": scan["first_record_bytes"] if in_quotes else 0,
            "records_before": record_count + in_quotes,
        }
        owner_index = owner_index if in_quotes and not scan["records"] else index
        in_quotes = scan["ends_inside"]
        record_count = record_count + scan["records"]
    # The line reader strips a BOM and does not report a trailing newline; infer both from the size.
    size_diff = blocks[0]["size"] - sum(block["content"] for block in blocks)
    if size_diff > 0:
        blocks[0] |= {"lost_mark": True, "fits": blocks[0]["fits_marked"]}
    blocks[-1]["added_line_feed"] = size_diff % len(BOM_UTF8) != 0
    valid_encodings = (
        name for name in csv_files.ENCODINGS if all(name in x["fits"] for x in blocks)
    )
    file_metadata = {
        "encoding": next(valid_encodings, csv_files.LOSSY_ENCODING),
        "unclosed": in_quotes,
    }
    return [block | file_metadata for block in blocks]


def _align_to_record_boundaries(blocks: DataFrame) -> DataFrame:
    """Regroup block content so that every block starts and ends on a record boundary."""
    content = F.expr(
        "if(added_line_feed, substr(content, 1, length(content) - 1), content)"
    )
    carryover_bytes = F.col("handed_bytes")
    metadata = F.struct("encoding", "records_before", "lost_mark")
    fragments = blocks.select(
        "path",
        F.col("number").alias("origin"),
        F.stack(
            F.lit(2),
            *(
                F.col("owner"),
                F.substr(content, F.lit(1), carryover_bytes),
                F.lit(None),
            ),
            *(F.col("number"), F.substr(content, carryover_bytes + 1), metadata),
        ).alias("number", "piece", "facts"),
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("origin", "piece")))[
        "piece"
    ]
    return (
        fragments.where(F.octet_length("piece") > 0)
        .groupBy("path", "number")
        .agg(sorted_fragments.alias("pieces"), F.max("facts").alias("facts"))
        .select("path", "number", "pieces", "facts.*")
    )


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for block in (row for batch in batches for row in batch.to_pylist()):
        bom = BOM_UTF8 if block["lost_mark"] else b""
        text = csv_files.decode_as(b"".join([bom, *block["pieces"]]), block["encoding"])
        if block["number"] == 0:
            text = text.removeprefix(csv_files.BYTE_ORDER_MARK)
        records = [fields for _, fields in csv_files.read_records(text)[0]]
        records_by_row = dict(enumerate(records, block["records_before"]))
        yield block | {
            "header": (
                sheets.deduplicate_headers(records_by_row.pop(0))
                if 0 in records_by_row
                else None
            ),
            "widest": max(map(len, records), default=0),
            "record_count": len(records_by_row),
            "records": sheets.drop_empty_records(records_by_row.items()),
        }


def _add_file_metadata(decoded: DataFrame, files: DataFrame) -> DataFrame:
    """Return a metadata-only chunk 0 for every file, plus the data chunks of readable files."""
    file_stats = decoded.groupBy("path").agg(
        F.max("header").alias("headers"),
        F.max("widest").alias("widest"),
        F.sum("record_count").alias("record_count"),
        F.sum(F.size("records")).alias("data_rows"),
    )
    read_error = (
        F.when(F.col("unclosed"), csv_files.UNCLOSED_QUOTE)
        .when(F.isnull("headers"), csv_files.NO_HEADER)
        .when(F.col("widest") > F.size("headers"), csv_files.OVERLONG_RECORD)
    )
    validated = files.join(file_stats, "path", "left").withColumn(
        "read_error", read_error
    )
    validated = materialize(
        validated.drop("unclosed", "widest").withColumn("chunk_num", F.lit(0))
    )
    readable = validated.where(F.isnull("read_error"))
    unreadable = validated.where(F.isnotnull("read_error")).drop(
        "headers", "record_count", "data_rows"
    )
    blocks = decoded.selectExpr("path", "int(number + 1) AS chunk_num", "records")
    return concat_batches(
        readable,
        unreadable,
        skew_aware_join(blocks, readable.drop("chunk_num"), "path", "inner"),
    )
