"""Byte-level BPE encoding and decoding using a SentencePiece model generated from token ranks.

A rank file lists byte strings, and the adjacent pair whose concatenation has the lowest rank merges
first. SentencePiece operates on characters and merges the highest-scoring pair first. To match the
two, each byte maps to a unique character, each token becomes a piece scored by its negated rank,
and normalization is disabled. No training is needed: the model protobuf is serialized directly.
"""

import base64
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperkite.llm.batches import Batches, to_list_array, map_partitions
from paperkite.llm.documents import texts_of

# Standard byte-level pre-tokenization pattern: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that became letters or digits in Unicode 17 and 18. tiktoken splits using Unicode 16,
# where they are unassigned, and token ids must be the same across implementations.
_POST_UNICODE_16_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_POST_UNICODE_16_PATTERN = (
    "[" + regex.sub(r"\s*(\w+)\s*", r"\\x{\1}", _POST_UNICODE_16_RANGES) + "]"
)
_NONCHARACTER = "\uffff"

# Map bytes to the 256 letters starting at U+0100, none of which is special to SentencePiece.
_BYTE_TO_LETTER = {byte: 0x100 + byte for byte in range(256)}
_LETTER_TO_BYTE = {letter: byte for byte, letter in _BYTE_TO_LETTER.items()}

# Field numbers and enum values from the SentencePiece model protobuf schema.
_MODEL_PIECES = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_TYPE_UNKNOWN = 2
_TRAINER_MODEL_TYPE, _MODEL_TYPE_BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5

# Scores are float32, which represents integers exactly only up to this value.
_MAX_TOKENS = 1 << 24
_CACHE_BYTES = 48 << 20
_CACHE_ENTRY_OVERHEAD = 160


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), plus a pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if max(self.ranks.values()) >= _MAX_TOKENS:
            raise ValueError(f"ranks must be below {_MAX_TOKENS}")

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a file with one base64 token and rank per line. Only the driver needs the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def sentencepiece_model(self) -> bytes:
        """Return the serialized model. The ``<unk>`` piece required by the format comes last."""
        pieces = [
            _encode_proto_field(_PIECE_TEXT, _bytes_to_piece(token).encode())
            + _encode_proto_field(_PIECE_SCORE, -float(rank))
            for token, rank in self.ranks.items()
            if token
        ]
        pieces.append(
            _encode_proto_field(_PIECE_TEXT, b"<unk>")
            + _encode_proto_field(_PIECE_TYPE, _TYPE_UNKNOWN)
        )
        disabled_flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
        normalizer_spec = _encode_proto_field(_NORMALIZER_NAME, b"identity") + b"".join(
            _encode_proto_field(flag, 0) for flag in disabled_flags
        )
        return (
            b"".join(_encode_proto_field(_MODEL_PIECES, piece) for piece in pieces)
            + _encode_proto_field(
                _MODEL_TRAINER,
                _encode_proto_field(_TRAINER_MODEL_TYPE, _MODEL_TYPE_BPE),
            )
            + _encode_proto_field(_MODEL_NORMALIZER, normalizer_spec)
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, and_decode: bool = False
) -> DataFrame:
    """Tokenize every row, returning ``doc_id`` and ``token_ids`` without a shuffle.

    Each match of the split pattern is encoded independently, and there are no special tokens. Null
    or empty texts produce no tokens, and long texts are never truncated. Null ids and duplicate
    rows pass through, other columns are ignored, and empty input returns no rows.

    ``and_decode`` also adds the ``decoded`` column from :func:`decode`, avoiding a second Python
    worker per task.
    """
    model = vocabulary.sentencepiece_model()
    pattern = vocabulary.pattern

    def encode_partition(batches: Batches) -> Iterator[dict]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        encoder = _Encoder(processor, pattern)
        tokens = _tokens_by_rank(processor)
        for batch in batches:
            token_ids = encoder(batch["text"])
            decoded = _decode_token_ids(token_ids, tokens) if and_decode else None
            yield {
                "doc_id": batch["doc_id"],
                "token_ids": token_ids,
                "decoded": decoded,
            }

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded binary" if and_decode else ""
    )
    return map_partitions(texts_of(docs), encode_partition, schema)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is null if the list is null or contains an out-of-vocabulary id. An existing
    ``decoded`` column is replaced, and all other columns are preserved.
    """
    model = vocabulary.sentencepiece_model()
    input_df = encoded_df.drop("decoded")

    def decode_partition(batches: Batches) -> Iterator[dict]:
        tokens = _tokens_by_rank(
            sentencepiece.SentencePieceProcessor(model_proto=model)
        )
        for batch in batches:
            decoded = _decode_token_ids(batch["token_ids"], tokens)
            yield {**dict(zip(batch.column_names, batch.columns)), "decoded": decoded}

    schema = input_df.withColumn("decoded", F.lit(None).cast("binary")).schema
    return map_partitions(input_df, decode_partition, schema)


def _decode_token_ids(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    pieces = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    joined = pc.binary_join(
        to_list_array(pieces, id_lists.value_lengths().fill_null(0)), b""
    )
    return pc.if_else(id_lists.is_valid(), joined, None)


def _pre_tokenize(texts: pa.Array, pattern: str) -> list[list[str]]:
    """Split each text into matches of ``pattern``, using Unicode 16 character classes."""
    splitter = regex.compile(pattern)

    def split_masked(text: str) -> list[str]:
        masked = pc.replace_substring_regex(
            text, _POST_UNICODE_16_PATTERN, _NONCHARACTER
        ).as_py()
        return [
            text[match.start() : match.end()] for match in splitter.finditer(masked)
        ]

    mask_flags = pc.match_substring_regex(texts, _POST_UNICODE_16_PATTERN).to_pylist()
    return [
        split_masked(text) if needs_mask else splitter.findall(text)
        for text, needs_mask in zip(texts.to_pylist(), mask_flags)
    ]


class _Encoder:
    """Text encoder that caches ids per pre-token and only calls SentencePiece on cache misses."""

    def __init__(
        self, processor: sentencepiece.SentencePieceProcessor, pattern: str
    ) -> None:
        self._processor = processor
        self._ranks = _piece_ranks(self._processor)
        self._pattern = pattern
        self._cache: dict[str, bytes] = {}
        self._cached_bytes = 0

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        split_texts = _pre_tokenize(texts, self._pattern)
        self._learn(set(chain.from_iterable(split_texts)))
        packed = [
            b"".join(map(self._cache.__getitem__, pre_tokens))
            for pre_tokens in split_texts
        ]
        lengths = np.array([len(ids) for ids in packed]) // self._ranks.itemsize
        return to_list_array(
            np.frombuffer(b"".join(packed), self._ranks.dtype), lengths
        )

    def _learn(self, pre_tokens: set[str]) -> None:
        if self._cached_bytes > _CACHE_BYTES:
            self._cache, self._cached_bytes = {}, 0
        uncached = list(pre_tokens.difference(self._cache))
        if not uncached:
            return
        pieces = [_bytes_to_piece(pre_token.encode()) for pre_token in uncached]
        unk_id = self._processor.unk_id()
        merged_ids = self._processor.encode(pieces, num_threads=1)
        # A pre-token in the vocabulary stays a single token, even if no merge sequence produces it.
        exact_ids = self._processor.piece_to_id(pieces)
        piece_ids = [
            ids if exact_id == unk_id else [exact_id]
            for exact_id, ids in zip(exact_ids, merged_ids)
        ]
        packed = self._ranks[
            np.fromiter(chain.from_iterable(piece_ids), np.intp)
        ].tobytes()
        ends = (
            np.cumsum([len(ids) for ids in piece_ids]) * self._ranks.itemsize
        ).tolist()
        self._cache.update(
            zip(uncached, (packed[start:end] for start, end in zip([0, *ends], ends)))
        )
        self._cached_bytes += 2 * len(packed) + _CACHE_ENTRY_OVERHEAD * len(uncached)


def _piece_ranks(processor: sentencepiece.SentencePieceProcessor) -> np.ndarray:
    return -np.array(processor.get_score(list(range(processor.unk_id())))).astype(
        np.int32
    )


def _tokens_by_rank(processor: sentencepiece.SentencePieceProcessor) -> pa.Array:
    """Return token bytes indexed by rank, with nulls for unused ranks."""
    ranks = _piece_ranks(processor).tolist()
    tokens: list[bytes | None] = [None] * (max(ranks) + 1)
    for rank, piece in zip(ranks, processor.id_to_piece(list(range(len(ranks))))):
        tokens[rank] = piece.translate(_LETTER_TO_BYTE).encode("latin-1")
    return pa.array(tokens, pa.binary())


def _bytes_to_piece(data: bytes) -> str:
    return data.decode("latin-1").translate(_BYTE_TO_LETTER)


def _encode_proto_field(field_number: int, value: int | float | bytes) -> bytes:
    """Serialize one protobuf field, inferring the wire type from the value's type."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    encoded = bytearray()
    while value > 0x7F:
        encoded.append(value & 0x7F | 0x80)
        value >>= 7
    encoded.append(value)
    return bytes(encoded)
