"""Decode the first sheet of an Office Open XML workbook. Runs on executors."""

import functools
import io
import posixpath
import re
import string
import zipfile
import zlib
from collections.abc import Callable, Collection, Iterator
from datetime import date, datetime, time, timedelta
from itertools import islice
from typing import IO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from paperkite.sources.plain_sheets import read_plain_records

Record = tuple[int, list[str | None]]

EXCEL_EPOCH = date(1899, 12, 30)
_EXCEL_EPOCH_1904 = date(1904, 1, 1)
_SECONDS_PER_DAY = 86_400

# Ids of the built-in date formats, including the East Asian ones.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 55), 57, 58}
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')
_ESCAPED_CHARACTER_PATTERN = re.compile(r"_x(?!D[89A-F])([0-9A-F]{4})_")

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
)


def split_records(
    content: bytes, only: Collection[str] | None = None, with_times: bool = False
) -> tuple[list[str | None], list[Record]]:
    """Collect the output of :func:`read_records` and return the header and the data records."""
    records = list(read_records(content, only, with_times))
    return dict(records).get(0, []), [record for record in records if record[0]]


def read_records(
    content: bytes, only: Collection[str] | None = None, with_times: bool = False
) -> Iterator[Record]:
    """Yield numbered records, with the header as record 0. Raise ValueError for an unreadable file.

    Columns that have no header, or are not listed in ``only``, are None in every record.
    Date-formatted numbers become dates or, with ``with_times``, timestamps to the nearest second.
    """

    def select_headers(cells: dict[int, Element]) -> list[str | None]:
        names = [get_cell_text(cells.get(i)) for i in range(max(cells, default=-1) + 1)]
        return [name if only is None or name in only else None for name in names]

    def parse_plain_header(row_xml: str, letters: list[str]) -> list[str | None] | None:
        cells = ElementTree.fromstring(row_xml).iter(f"{ns}c")
        by_column = dict(zip(map(_column_index, letters), cells))
        return (
            select_headers(by_column)
            if list(by_column) == list(range(len(letters)))
            else None
        )

    def parse_xml_records(sheet: IO[bytes]) -> Iterator[Record]:
        header: list[str | None] = []
        for row_num, cells in _rows(sheet, ns):
            if row_num == 1:
                values = header = select_headers(cells)
            else:
                values = [
                    name and get_cell_text(cells.get(i))
                    for i, name in enumerate(header)
                ]
            yield row_num - 1, values

    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            path, ns, get_cell_text, format_number = _open_first_sheet(
                archive, with_times
            )
            resume_at = yield from read_plain_records(
                archive.open(path),
                parse_plain_header,
                _unescape_characters,
                format_number,
            )
            if resume_at is not None:
                yield from islice(
                    parse_xml_records(archive.open(path)), resume_at, None
                )
    except _CORRUPT_FILE_ERRORS as error:
        raise ValueError(f"not a complete workbook: {error!r}") from error


def _rows(sheet: IO[bytes], ns: str) -> Iterator[tuple[int, dict[int, Element]]]:
    """Yield each row's number and its cells by 0-based column. Missing references are inferred."""
    row_tag = f"{ns}row"
    cell_tag = f"{ns}c"
    row_num = 0
    cached_column_index = functools.cache(_column_index)
    for _, row in ElementTree.iterparse(sheet):
        if row.tag == row_tag:
            row_num = int(row.get("r", row_num + 1))
            cells, column = {}, -1
            for cell in row.findall(cell_tag):
                letters = cell.get("r", "").rstrip(string.digits)
                column = cached_column_index(letters) if letters else column + 1
                cells[column] = cell
            yield row_num, cells
            row.clear()


def _open_first_sheet(
    archive: zipfile.ZipFile, with_times: bool
) -> tuple[str, str, Callable, Callable]:
    """Return the first sheet's path, the XML namespace, a cell reader and a number formatter."""
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(workbook_path))
    parts = _read_relationships(archive, workbook_path)
    ns = workbook.tag.removesuffix("workbook")

    def read_part(kind: str) -> Element:
        return (
            ElementTree.fromstring(archive.read(parts[kind]))
            if kind in parts
            else Element(kind)
        )

    shared_strings = [
        _join_text_runs(item, ns) for item in read_part("sharedStrings").iter(f"{ns}si")
    ]
    date_styles = _find_date_styles(read_part("styles"), ns)
    uses_1904_epoch = any(item.get("date1904") in ("1", "true") for item in workbook)
    epoch = _EXCEL_EPOCH_1904 if uses_1904_epoch else EXCEL_EPOCH
    value_tag = f"{ns}v"

    def format_number(number: str, style: int) -> str:
        return (
            _format_serial_date(number, epoch, with_times)
            if style in date_styles
            else number
        )

    def get_cell_text(cell: Element | None) -> str | None:
        if cell is None:
            return None
        cell_type = cell.get("t", "n")
        text = cell.findtext(value_tag)
        if cell_type == "inlineStr":
            text = "".join([_join_text_runs(item, ns) for item in cell])
        elif text and cell_type == "s":
            text = shared_strings[int(text)]
        elif text and cell_type == "n":
            text = format_number(text, int(cell.get("s", 0)))
        return text or None

    first_sheet = list(workbook.iter(f"{ns}sheet"))[0]
    rel_id = {name.rpartition("}")[2]: value for name, value in first_sheet.items()}[
        "id"
    ]
    return parts[rel_id], ns, get_cell_text, format_number


def _format_serial_date(serial: str, epoch: date, with_time: bool) -> str:
    """Format an Excel serial date. Out-of-range values, such as 20250801, are left unchanged."""
    try:
        if not with_time:
            return (epoch + timedelta(days=float(serial) // 1)).isoformat()
        seconds = (float(serial) * _SECONDS_PER_DAY + 0.5) // 1
        return (datetime.combine(epoch, time()) + timedelta(seconds=seconds)).isoformat(
            " "
        )
    except (OverflowError, ValueError):
        return serial


def _read_relationships(archive: zipfile.ZipFile, path: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both id and type."""
    directory, name = posixpath.split(path)
    parts = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(directory, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(directory, rel.attrib["Target"])
        ).lstrip("/")
        parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = target
    return parts


def _join_text_runs(item: Element, ns: str) -> str:
    """Concatenate the rich-text runs of a string item, excluding phonetic hints."""
    runs = (item, *item.findall(f"{ns}r"))
    return _unescape_characters("".join([run.findtext(f"{ns}t", "") for run in runs]))


def _unescape_characters(text: str) -> str:
    """Decode the ``_xHHHH_`` escapes used for characters that XML cannot represent."""
    return _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _find_date_styles(styles: Element, ns: str) -> set[int]:
    """Return the indices of the cell styles that use a date format."""
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind(f"{ns}numFmts/{ns}numFmt"):
        code = _FORMAT_LITERAL_PATTERN.sub(
            "", custom_format.attrib["formatCode"]
        ).lower()
        is_date_format[int(custom_format.attrib["numFmtId"])] = (
            "d" in code or "y" in code
        )
    format_ids = [
        style.get("numFmtId", 0) for style in styles.iterfind(f"{ns}cellXfs/{ns}xf")
    ]
    return {
        i
        for i, format_id in enumerate(format_ids)
        if is_date_format.get(int(format_id))
    }


def _column_index(letters: str) -> int:
    """Convert column letters to a 0-based index: 0 for 'A', 26 for 'AA'."""
    if not re.fullmatch("[A-Z]{1,3}", letters):
        raise ValueError(f"not a complete workbook: no column {letters!r}")
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1
