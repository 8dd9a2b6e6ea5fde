"""Decode and parse a single CSV file of unknown encoding. Runs on executors."""

import csv
import io
import re
from collections.abc import Iterable, Iterator
from itertools import chain

# Tried in order; the first encoding that decodes the whole file is used.
ENCODINGS = ("utf-8", "gbk", "gb18030")
LOSSY_ENCODING = "utf-8-lossy"

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Read errors, in the order they are checked.
UNCLOSED_QUOTE = "unclosed quote"
NO_HEADER = "no header"
OVERLONG_RECORD = "a record is longer than the header"

# Lone surrogates never occur in decoded text, so they are safe sentinels. One replaces a lone CR,
# which is field content here but ends a record in the csv module. The other is appended as a final
# record to detect an unclosed quote, which would absorb it into the quoted field.
_LONE_CR_PATTERN = re.compile(r"\r(?!\n)")
_CR_STAND_IN, _END_MARK = chr(0xD800), chr(0xD801)

_CHUNK_BYTES = 1 << 18


def find_valid_encodings(content: bytes) -> list[str]:
    """Return the supported encodings that decode ``content`` without errors."""
    return [encoding for encoding in ENCODINGS if _can_decode(content, encoding)]


def _pieces(content: bytes) -> Iterator[bytes]:
    """Yield chunks of whole lines. No supported encoding uses LF inside a multibyte character."""
    start = 0
    while start < len(content):
        end = content.find(b"\n", start + _CHUNK_BYTES) + 1 or len(content)
        yield content[start:end]
        start = end


def _can_decode(content: bytes, encoding: str) -> bool:
    try:
        for chunk in _pieces(content):
            chunk.decode(encoding)
    except UnicodeDecodeError:
        return False
    return True


def decode_as(content: bytes, encoding: str) -> str:
    """Decode bytes with a validated encoding or the lossy UTF-8 fallback."""
    return content.decode(
        "utf-8" if encoding == LOSSY_ENCODING else encoding, errors="replace"
    )


def decode_text(content: bytes) -> tuple[str, Iterator[str]]:
    """Return a file's detected encoding and its text in chunks of whole lines, without a BOM."""
    encoding = next(
        (name for name in ENCODINGS if _can_decode(content, name)), LOSSY_ENCODING
    )
    text_chunks = (decode_as(chunk, encoding) for chunk in _pieces(content))
    return encoding, chain(
        [next(text_chunks, "").removeprefix(BYTE_ORDER_MARK)], text_chunks
    )


def read_records(text: str) -> tuple[list[tuple[int, list[str]]], bool]:
    """Return the complete records with their end line numbers, and whether a quote is unclosed.

    A quote is special only at the start of a field. Anywhere else it is literal content, as is any
    text after the closing quote. Empty lines are skipped.
    """
    *records, (_, last_record) = _iter_records_with_sentinel([text])
    return records, last_record != [_END_MARK]


def split_records(
    text: str | Iterable[str],
) -> tuple[list[str], Iterator[tuple[int, list[str]]]]:
    """Split CSV text, given as a string or chunks of whole lines, into header and numbered records.

    Records are parsed lazily. A malformed file raises ValueError, at the latest when the iterator
    is exhausted.
    """
    records = _iter_validated_records([text] if isinstance(text, str) else text)
    return next(records), enumerate(records, start=1)


def _iter_records_with_sentinel(
    chunks: Iterable[str],
) -> Iterator[tuple[int, list[str]]]:
    """Yield each record with its end line number. The final record contains the end sentinel."""
    has_lone_crs = False

    def iter_lines() -> Iterator[str]:
        nonlocal has_lone_crs
        total_length = 0
        for chunk in chain(chunks, [f"\n{_END_MARK}"]):
            escaped, lone_cr_count = _LONE_CR_PATTERN.subn(_CR_STAND_IN, chunk)
            has_lone_crs, total_length = (
                has_lone_crs or lone_cr_count > 0,
                total_length + len(chunk),
            )
            csv.field_size_limit(max(total_length, csv.field_size_limit()))
            yield from io.StringIO(escaped)

    reader = csv.reader(iter_lines())
    for fields in filter(None, reader):
        if has_lone_crs:
            fields = [field.replace(_CR_STAND_IN, "\r") for field in fields]
        yield reader.line_num, fields


def _iter_validated_records(chunks: Iterable[str]) -> Iterator[list[str]]:
    records = (fields for _, fields in _iter_records_with_sentinel(chunks))
    header = last_record = next(records)
    has_extra_fields = False
    for fields in records:
        yield last_record
        last_record = fields
        has_extra_fields = has_extra_fields or len(fields) > len(header)
    if last_record != [_END_MARK]:
        raise ValueError(UNCLOSED_QUOTE)
    if last_record is header:
        raise ValueError(NO_HEADER)
    if has_extra_fields:
        raise ValueError(OVERLONG_RECORD)
