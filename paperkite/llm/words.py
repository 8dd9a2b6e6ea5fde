"""Vectorised tokenisation, word shingling and MinHash for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from paperkite.llm.batches import concat_ranges, run_start_mask

# Translation table that lower-cases A-Z and maps non-alphanumeric ASCII characters to spaces.
ASCII_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()

# The UTF-8 bytes of ASCII and of accented Latin letters (lead bytes C3 to C8).
_COMMON_BYTES = bytes([*range(0xC2), *range(0xC3, 0xC9)])
_SYMBOL_OR_HAN_PATTERN = r"[^\pL\pN\pM\x00-\x7F×÷]|(\p{Han})"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenised batch: a flat array of 64-bit word hashes and the word count of each text."""

    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Words":
        """Split texts on spaces and hash each word. Hashes are deterministic across processes."""
        data = b" ".join([b"", *texts, b" " * 16])
        boundaries = (
            np.flatnonzero(np.diff(np.frombuffer(data, np.uint8) != ord(" "))) + 1
        )
        starts = boundaries[::2]
        sizes = boundaries[1::2] - boundaries[::2]
        # Fast path: nearly all words fit in two uint64 values, read directly from the buffer.
        uint64_view = sliding_uint64_view(data)
        hashes = combine_hashes(
            uint64_view[starts] & _BYTE_MASKS[np.minimum(sizes, 8)],
            uint64_view[starts + 8] & _BYTE_MASKS[np.clip(sizes - 8, 0, 8)],
        )
        long_indices = np.flatnonzero(sizes > 16)
        spans = zip(starts[long_indices].tolist(), sizes[long_indices].tolist())
        hashes[long_indices] = [
            xxhash.xxh3_64_intdigest(data[start : start + size])
            for start, size in spans
        ]
        text_ends = np.cumsum([0, *(len(text) + 1 for text in texts)])
        lengths = np.diff(np.searchsorted(starts, text_ends, "right"))
        return cls(combine_hashes(hashes, sizes.astype(np.uint64)), lengths)

    @property
    def starts(self) -> np.ndarray:
        """The offset of each text's first word in ``hashes``."""
        return np.cumsum(self.lengths) - self.lengths

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of the little-endian uint64 at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def tokenize_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lower-casing A-Z."""
    return Words.of(
        [
            text.translate(_WHITESPACE_TRANSLATION)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
    )


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lower-case texts, replace punctuation with spaces and pad Han characters with spaces."""
    lowered = pc.utf8_lower(texts)
    encoded = lowered.cast(pa.binary()).to_pylist()
    # Unicode regexes are slow, so apply the pattern only to texts that may need it.
    regex_rows = [
        row for row, text in enumerate(encoded) if text.translate(None, _COMMON_BYTES)
    ]
    if regex_rows:
        replaced = pc.replace_substring_regex(
            lowered.take(regex_rows), _SYMBOL_OR_HAN_PATTERN, r" \1 "
        )
        for row, text in zip(regex_rows, replaced.cast(pa.binary()).to_pylist()):
            encoded[row] = text
    return [text.translate(ASCII_WORD_BYTES) for text in encoded]


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lower-cased alphanumeric runs in any script. Each Han character is a word."""
    return Words.of(normalize_texts(texts))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit values element-wise into order-sensitive hashes."""
    mixed = first * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    mixed *= _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def build_shingle_sets(words: Words, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``shingle_size`` words.

    A shorter text yields a single shingle, and a text without words yields none.
    """
    lengths = words.lengths
    starts = words.starts + (shingle_size - 1) * np.arange(len(lengths))
    padded = np.zeros(
        lengths.sum() + (shingle_size - 1) * (len(lengths) + 1), np.uint64
    )
    padded[concat_ranges(starts, lengths)] = words.hashes
    num_windows = len(padded) - shingle_size + 1
    shingles = padded[:num_windows]
    for offset in range(1, shingle_size):
        shingles = combine_hashes(shingles, padded[offset : offset + num_windows])
    ends = starts + np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    return [sorted_distinct(shingles[start:end]) for start, end in zip(starts, ends)]


def compute_minhash_signatures(sets: list[np.ndarray], num_hashes: int) -> np.ndarray:
    """Return a MinHash signature per set. Signature agreement estimates Jaccard similarity."""
    sizes = np.array([len(members) for members in sets])
    members = np.concatenate(sets)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    signatures = np.zeros((len(sets), num_hashes), np.uint64)
    for seed in range(num_hashes):
        hashed = combine_hashes(members, np.uint64(seed))
        signatures[sizes > 0, seed] = np.minimum.reduceat(
            hashed * _HASH_MULTIPLIER, starts
        )
    return signatures.view(np.int64)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def count_pairs(
    rows: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows, terms and counts of the distinct pairs, sorted by row and then term."""
    keys = np.sort(rows.astype(np.int64) << 32 | terms.astype(np.int64))
    run_starts = np.flatnonzero(run_start_mask(keys))
    return (
        keys[run_starts] >> 32,
        keys[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(keys)),
    )
