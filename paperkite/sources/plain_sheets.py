"""Fast path for worksheets in the simple XML that this library writes. Runs on executors.

An XML parser allocates three objects per cell, even for unused columns. Here a single regex
validates a whole row and captures the selected cells. Any unrecognized markup triggers a fallback
to the XML parser.
"""

import re
from collections.abc import Callable, Generator, Iterator
from itertools import chain
from typing import IO

_BLOCK_BYTES = 1 << 20
_ROW_END = "</row>"
_SHEET_END = "</sheetData></worksheet>"
_TEXT_PATTERN = r"[^<>\x00-\x08\x0b-\x1f\ufffe\uffff]*+"
_TEXT_CELL_TEMPLATE = ' t="inlineStr"><is><t xml:space="preserve">{}</t></is>'
_HEADER_CELL_PATTERN = re.compile(
    f'<c r="([A-Z]{{1,2}})1"{_TEXT_CELL_TEMPLATE.format(_TEXT_PATTERN)}</c>'
)
_HEADER_ROW_PATTERN = re.compile(
    f'<worksheet xmlns="[^"<&]*"><sheetData><row r="1">(?:{_HEADER_CELL_PATTERN.pattern})*{_ROW_END}'
)
_UNSUPPORTED_ENTITY_PATTERN = re.compile("&(?!amp;|lt;|gt;)")
_CAPTURED_CELL_PATTERN = f'(?:{_TEXT_CELL_TEMPLATE.format(f"({_TEXT_PATTERN})")}|(?: s="([0-9])"| t="b")?><v>([-.0-9E]*+)</v>)'
_SKIPPED_CELL_PATTERN = re.sub(r"\((?!\?)", "(?:", _CAPTURED_CELL_PATTERN)


def read_plain_records(
    sheet: IO[bytes],
    read_header: Callable[[str, list[str]], list[str | None] | None],
    unescape_text: Callable[[str], str],
    format_number: Callable[[str, int], str],
) -> Generator[tuple[int, list[str | None]], None, int | None]:
    """Yield records, with the header as record 0, until unsupported markup is reached.

    Returns None if the whole sheet was read, otherwise the number of records yielded.

    ``read_header`` receives the sheet XML through the first row and that row's column letters. It
    returns the names of the selected columns, or None to skip the fast path. ``unescape_text``
    decodes any remaining escapes in a text cell, and ``format_number`` formats a numeric cell that
    has a style.
    """
    blocks = _iter_blocks(sheet)
    first_block = next(blocks)
    header_match = _HEADER_ROW_PATTERN.match(first_block)
    column_letters = header_match and _HEADER_CELL_PATTERN.findall(header_match[0])
    header = column_letters and read_header(
        header_match[0] + _SHEET_END, column_letters
    )
    if not header:
        return 0
    yield 0, header
    cell_patterns = (
        f'(?:<c r="{column}[0-9]++"{_CAPTURED_CELL_PATTERN if name else _SKIPPED_CELL_PATTERN}</c>|)'
        for column, name in zip(column_letters, header)
    )
    match_row = re.compile(
        f'<row r="([2-9]|[1-9][0-9]++)">{"".join(cell_patterns)}{_ROW_END}'
    ).match
    selected_indices = [index for index, name in enumerate(header) if name]
    record_count = 1
    for block in chain([first_block[header_match.end() :]], blocks):
        offset = 0
        while row_match := match_row(block, offset):
            groups = iter(row_match.groups())
            cells = [None] * len(header)
            row_num = int(next(groups))
            for index, text, style, value in zip(
                selected_indices, groups, groups, groups
            ):
                if text:
                    cells[index] = (
                        unescape_text(_unescape_xml(text))
                        if "&" in text or "_x" in text
                        else text
                    )
                elif value:
                    cells[index] = format_number(value, int(style)) if style else value
            yield row_num - 1, cells
            offset = row_match.end()
            record_count = record_count + 1
        if offset < len(block):
            return (
                None
                if block[offset:] == _SHEET_END and next(blocks, None) is None
                else record_count
            )
    return record_count


def _iter_blocks(sheet: IO[bytes]) -> Iterator[str]:
    """Yield sheet XML in blocks of whole rows. On unsupported content, yield a NUL and stop."""
    remainder, done = b"", False
    while not done:
        data = sheet.read(_BLOCK_BYTES)
        content = remainder + data
        done = len(data) < _BLOCK_BYTES
        rows, end_tag, remainder = (
            (content, b"", b"") if done else content.rpartition(_ROW_END.encode())
        )
        try:
            text = (rows + end_tag).decode()
        except UnicodeDecodeError:
            text = ""
        if not text or _UNSUPPORTED_ENTITY_PATTERN.search(text):
            text, done = "\0", True
        yield text


def _unescape_xml(text: str) -> str:
    return text.replace("&lt;", "<").replace("&gt;", ">").replace("&amp;", "&")
