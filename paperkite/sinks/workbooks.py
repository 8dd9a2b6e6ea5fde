"""Write a DataFrame as .xlsx workbooks.

Spark numbers the rows, assigns them to workbooks and serializes each row to XML. The Python step
only streams that XML into zip archives, directly on the target file system.
"""

import itertools
import re
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from xml.sax.saxutils import escape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    TimestampNTZType,
)

from paperkite.functions.times import hours_between, time_literal
from paperkite.operators.columns import column_named
from paperkite.operators.ordering import Order
from paperkite.sinks.task_files import assign_output_files, write_files
from paperkite.sinks.text_files import to_json_text
from paperkite.sources.workbook_files import EXCEL_EPOCH

# Excel's row limit per sheet, excluding the header row.
MAX_DATA_ROWS = 1_048_575

# A large sheet may exceed the 2 GB limit of a standard zip entry. Small sheets are written without
# ZIP64 because older programs cannot read it.
_ZIP64_THRESHOLD_BYTES = 32 * 2**20

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_SHEET_NAMESPACE = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# Static parts of a single-sheet workbook. Cell style 1 formats dates and style 2 timestamps.
_PACKAGE = {
    "[Content_Types].xml": f"""<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>
<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>
<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/>
</Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">
<Relationship Id="rId1" Type="{_RELATIONSHIPS_NAMESPACE}/officeDocument" Target="xl/workbook.xml"/>
</Relationships>""",
    "xl/workbook.xml": f"""<workbook xmlns="{_SHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">
<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets>
</workbook>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">
<Relationship Id="rId1" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="{_RELATIONSHIPS_NAMESPACE}/styles" Target="styles.xml"/>
</Relationships>""",
    "xl/styles.xml": f"""<styleSheet xmlns="{_SHEET_NAMESPACE}">
<fonts><font/></fonts><fills><fill><patternFill/></fill></fills><borders><border/></borders>
<cellStyleXfs><xf/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/>
<xf numFmtId="22" applyNumberFormat="1"/></cellXfs>
</styleSheet>""",
}

# (prefix, suffix) markup around a cell's value. The prefix follows the cell reference.
_TEXT_CELL = ('" t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>")
_NUMBER_CELL = ('"><v>', "</v></c>")
_DATE_CELL = ('" s="1"><v>', "</v></c>")
_TIME_CELL = ('" s="2"><v>', "</v></c>")
_BOOLEAN_CELL = ('" t="b"><v>', "</v></c>")

# Characters that XML cannot preserve, and underscores that would be parsed as an _xHHHH_ escape.
_CONTROL_BYTES = bytes(code for code in range(0x20) if code not in b"\t\n")
_NON_CONTROL_BYTES = bytes(range(256)).translate(None, _CONTROL_BYTES)
_NON_CHARACTER_PATTERN = re.compile(rb"\xef\xbf[\xbe\xbf]")
_ESCAPE_PREFIX_PATTERN = re.compile(rb"_(?=x[0-9A-Fa-f]{4})")


def write_workbooks(
    rows: DataFrame,
    folder: str,
    name: str,
    headers: Mapping[str, str],
    order: Order,
    *,
    per: Sequence[str] = (),
    max_rows: int = MAX_DATA_ROWS,
    ending: str = ".xlsx",
    typed: Mapping[str, str] | None = None,
) -> int:
    """Write the ``headers`` columns as workbooks and return the row count.

    Rows are split into files by :func:`assign_output_files`. Strings are written as text cells, so
    card numbers keep their leading zeros. Arrays and structs are written as JSON. ``typed`` maps a
    string column to the column with its parsed value, which is written instead when not null.
    """

    def build_cell(index: int, column: str) -> Column:
        source_columns = dict.fromkeys([(typed or {}).get(column, column), column])
        column_letters = _column_letters(index)
        schema = rows.schema
        return F.coalesce(
            *(
                _cell_xml(column_named(c), schema[c].dataType, column_letters)
                for c in source_columns
            )
        )

    cells = [build_cell(index, column) for index, column in enumerate(headers)]
    row_xml = F.concat_ws(
        "", F.format_string('<row r="%d">', "_row"), *cells, F.lit("</row>")
    )
    assigned_df = assign_output_files(rows, name, order, per, max_rows, ending)
    return write_files(
        assigned_df,
        row_xml,
        folder,
        partial(_write_workbook_stream, _header_row_xml(headers.values())),
    )


def _column_letters(index: int) -> str:
    """Convert a 0-based column index to Excel letters, e.g. 0 to 'A' and 26 to 'AA'."""
    quotient, remainder = divmod(index, 26)
    return (_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def _header_row_xml(headers: Iterable[str]) -> str:
    prefix, suffix = _TEXT_CELL
    cells = (
        f'<c r="{_column_letters(index)}1{prefix}{escape(header)}{suffix}'
        for index, header in enumerate(headers)
    )
    return f'<row r="1">{"".join(cells)}</row>'


def _cell_xml(value: Column, kind: DataType, column_letters: str) -> Column:
    """Build a cell's XML. A null value yields null, so the cell is omitted."""

    def render_cell(markup: tuple[str, str], content: Column) -> Column:
        prefix, suffix = map(F.lit, markup)
        return F.concat(
            F.lit(f'<c r="{column_letters}'), "_row", prefix, content, suffix
        )

    if isinstance(kind, BooleanType):
        return render_cell(_BOOLEAN_CELL, value.cast("int"))
    if isinstance(kind, DateType):
        return render_cell(
            _DATE_CELL, F.datediff(value, F.lit(EXCEL_EPOCH.isoformat()))
        )
    if isinstance(kind, TimestampNTZType):
        return render_cell(
            _TIME_CELL, hours_between(time_literal(EXCEL_EPOCH.isoformat()), value) / 24
        )
    if isinstance(kind, DoubleType | FloatType):
        is_finite = F.abs(value) < float("inf")
        return F.when(is_finite, render_cell(_NUMBER_CELL, value)).otherwise(
            render_cell(_TEXT_CELL, value)
        )
    if isinstance(kind, NumericType):
        return render_cell(_NUMBER_CELL, value)
    text = value.cast("string") if isinstance(kind, AtomicType) else to_json_text(value)
    for character in "&<>":
        text = F.replace(text, F.lit(character), F.lit(escape(character)))
    return render_cell(_TEXT_CELL, text)


def _write_workbook_stream(
    header_xml: str, stream: pa.NativeFile, pieces: Iterator[pa.Array]
) -> int:
    blocks = ((len(chunk), _escape_characters(_concat_utf8(chunk))) for chunk in pieces)
    buffered_blocks = []
    buffered_bytes = 0
    row_count = 0
    while buffered_bytes < _ZIP64_THRESHOLD_BYTES and (block := next(blocks, None)):
        buffered_blocks.append(block)
        buffered_bytes += len(block[1])
    use_zip64 = buffered_bytes >= _ZIP64_THRESHOLD_BYTES
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for part_name, content in _PACKAGE.items():
            archive.writestr(part_name, content)
        with archive.open(
            "xl/worksheets/sheet1.xml", "w", force_zip64=use_zip64
        ) as sheet:
            sheet.write(
                f'<worksheet xmlns="{_SHEET_NAMESPACE}"><sheetData>{header_xml}'.encode()
            )
            for block_row_count, xml in itertools.chain(buffered_blocks, blocks):
                sheet.write(xml)
                row_count += block_row_count
            sheet.write(b"</sheetData></worksheet>")
    return row_count


def _concat_utf8(texts: pa.Array) -> bytes:
    """Concatenate an Arrow string array by slicing its contiguous UTF-8 data buffer."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64 if pa.types.is_large_string(texts.type) else np.int32
    )
    return data_buffer[
        offsets[texts.offset] : offsets[texts.offset + len(texts)]
    ].to_pybytes()


def _escape_characters(xml: bytes) -> bytes:
    """Escape unsupported characters and ambiguous underscores in UTF-8 XML as _xHHHH_."""
    for pattern in (_ESCAPE_PREFIX_PATTERN, _NON_CHARACTER_PATTERN):
        xml = pattern.sub(lambda match: b"_x%04X_" % ord(match[0].decode()), xml)
    for code in set(xml.translate(None, _NON_CONTROL_BYTES)):
        xml = xml.replace(bytes([code]), b"_x%04X_" % code)
    return xml
