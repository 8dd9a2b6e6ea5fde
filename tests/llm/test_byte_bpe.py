"""Test that byte-level BPE token IDs match tiktoken and round-trip exactly."""

import hashlib
import random

import pytest
import tiktoken

from paperkite.llm import byte_bpe, queries
from tests.helpers import assert_same_rows, make_df, collect_sorted_tuples
from tests.llm.corpora import documents, make_edge_case_rows, read_stored_columns

EDGE_CASE_FRAGMENTS = [
    *"aZ9 \n\r\t'\0\x1c\x85\xa0é你▁Ā\N{GRINNING FACE}\N{COMBINING ACUTE ACCENT}\U0010ffff",
    *(
        "'s",
        "'LL",
        "  ",
        "<unk>",
        "<|endoftext|>",
        " the",
        "aaaaaaa",
        "......",
        "12345",
        "привет",
    ),
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


def build_tiktoken_encoder(vocabulary):
    kwargs = {"pat_str": vocabulary.pattern, "mergeable_ranks": vocabulary.ranks}
    return tiktoken.Encoding("test", special_tokens={}, **kwargs).encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(4)
    encode = build_tiktoken_encoder(vocabulary)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(40)))
        for _ in range(2000)
    ]
    texts += ["x" * 30_000, " " * 5_000]
    texts += ["\n".join(token.decode(errors="ignore") for token in vocabulary.ranks)]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(documents(spark, rows), vocabulary), vocabulary
    )
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert_same_rows(collect_sorted_tuples(decoded_df), expected)


def test_pretokenization_matches_tiktoken_across_code_points(spark, vocabulary):
    # "'s" is one token after a letter or digit; otherwise the apostrophe joins the preceding character.
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in code_points[n::100])
        for n in range(100)
    ]
    encoded_df = byte_bpe.encode(documents(spark, list(enumerate(texts))), vocabulary)
    encode = build_tiktoken_encoder(vocabulary)
    assert [
        n for n, ids in collect_sorted_tuples(encoded_df) if ids == encode(texts[n])
    ] == list(range(100))


def test_lower_ranks_merge_first_and_may_have_gaps(spark):
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    vocabulary = byte_bpe.Vocabulary(
        byte_ranks | {b"ab": 900, b"bc": 300, b"xyz": 1000}
    )
    encoded_df = byte_bpe.encode(
        documents(spark, [(1, "abc"), (2, "abab"), (3, "xyz")]), vocabulary
    )
    assert collect_sorted_tuples(encoded_df) == [
        (1, [97, 300]),
        (2, [900, 900]),
        (3, [1000]),
    ]


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = [
        (1, None, "x"),
        (2, [], "x"),
        (3, [0, -1], "x"),
        (4, [10**6], "x"),
        (5, [None], "x"),
    ]
    encoded_df = make_df(
        spark, "doc_id long, token_ids array<int>, decoded string", rows
    )
    actual = collect_sorted_tuples(
        byte_bpe.decode(encoded_df, vocabulary), "doc_id", "decoded"
    )
    assert actual == [(1, None), (2, b""), (3, None), (4, None), (5, None)]


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark, vocabulary):
    assert byte_bpe.decode(
        byte_bpe.encode(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.Vocabulary({b"a": 0})


def test_query_matches_tiktoken(spark, data_dir, vocabulary):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encode = build_tiktoken_encoder(vocabulary)
    expected = []
    for doc_id, text in read_stored_columns(data_dir, "documents", "doc_id", "text"):
        ids = encode(text or "")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(text or ""),
            )
        )
    assert_same_rows(
        collect_sorted_tuples(queries.check_token_round_trip(spark, data_dir)), expected
    )
