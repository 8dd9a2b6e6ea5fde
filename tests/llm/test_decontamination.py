"""Tests for decontamination on injected leaks, with reference checks for the SVD and LCS."""

import random
import re
from collections import Counter
from difflib import SequenceMatcher

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st

from paperkite.llm import latent_space, queries
from paperkite.llm.decontamination import (
    LeakSettings,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from paperkite.llm.latent_space import (
    LatentSpace,
    Passages,
    randomized_svd,
    unpack_vectors,
)
from paperkite.llm.leak_checks import (
    BenchmarkItem,
    LeakRules,
    WordOverlapFilter,
    lcs_length,
    longest_common_run_length,
)
from paperkite.llm.words import Words
from tests.helpers import make_df, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_words,
    read_stored_columns,
    generate_text,
)
from tests.llm.dense_space import capture_singular_values, make_unique_word_corpus

BENCHMARK_ITEMS = [
    generate_words(f"item {number}", 15 + 2 * number) for number in range(30)
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    rows = [(item_id, " ".join(words)) for item_id, words in enumerate(items)]
    return make_df(spark, "item_id long, text string", rows)


def embed_in_filler_text(words, seed):
    return f"{generate_text(seed, 100 + seed % 37)} {' '.join(words)} {generate_text(-seed, 90)}"


@hypothesis.settings(deadline=None)
@hypothesis.given(st.text("abc", max_size=90), st.text("abcd", max_size=90))
def test_lcs_length_matches_dynamic_programming(first, second):
    prev_row = [0] * (len(second) + 1)
    for a in first:
        row = [0]
        for j, b in enumerate(second):
            row.append(prev_row[j] + 1 if a == b else max(row[j], prev_row[j + 1]))
        prev_row = row
    assert lcs_length(first, second) == prev_row[-1]


@hypothesis.settings(deadline=None)
@hypothesis.given(st.text("abc", max_size=90), st.text("abcd", max_size=90))
def test_longest_common_run_length_matches_difflib(first, second):
    matcher = SequenceMatcher(None, first, second, autojunk=False)
    assert longest_common_run_length(first, second) == matcher.find_longest_match().size


def test_overlap_filter_rejects_most_clean_regions_without_false_negatives():
    items = [*BENCHMARK_ITEMS[::6], generate_words("long", 300)]
    rules = LeakRules()
    rng = random.Random(4)
    words = Words.of([" ".join(item).encode() for item in items])
    idf = np.log([int(word[1:]) + 1 for item in items for word in item])
    overlap_filter = WordOverlapFilter(words, idf, rules)
    confusion_matrix = Counter()
    for seed in range(1500):
        item_idx = rng.randrange(len(items))
        start = rng.randrange(len(items[item_idx]))
        excerpt = items[item_idx][start : start + rng.randrange(20)]
        region = Words.of([" ".join(generate_words(seed, 40) + excerpt).encode()])
        item_mask = words.rows == item_idx
        leaks = BenchmarkItem(
            words.hashes[item_mask].tolist(), idf[item_mask], []
        ).check(region.hashes.tolist(), rules)
        (passes,) = overlap_filter.passes(
            region.hashes, region.starts, region.lengths, np.array([item_idx])
        )
        confusion_matrix[bool(leaks), passes] += 1
    assert confusion_matrix[True, False] == 0 < confusion_matrix[True, True]
    assert confusion_matrix[False, False] > confusion_matrix[False, True]


def test_randomized_svd_recovers_low_rank_matrix(spark):
    rng = np.random.default_rng(0)
    dense = rng.standard_normal((600, 5)) @ rng.standard_normal((5, 40))
    rows = [(list(range(40)), row.tolist()) for row in dense]
    matrix_df = make_df(
        spark, "columns array<int>, weights array<float>", rows
    ).repartition(3)
    singular_values, vectors = randomized_svd(matrix_df, 40, rank=8)
    assert singular_values == pytest.approx(np.linalg.svd(dense).S[:5], rel=1e-3)
    assert dense @ vectors @ vectors.T == pytest.approx(dense, abs=1e-2)


def test_latent_space_is_fitted_on_all_documents(spark, monkeypatch):
    items, texts, expected = make_unique_word_corpus(1500)
    singular_values = capture_singular_values(monkeypatch)
    find_leaks(
        documents(spark, list(enumerate(texts))), make_benchmark_df(spark, items)
    )
    assert singular_values == pytest.approx(expected, rel=1e-3)


@pytest.mark.parametrize("group_bytes", [4 << 20, 4000])
def test_flags_copies_at_any_offset_without_false_positives(spark, group_bytes):
    rng = random.Random(2)
    edited_items = [
        [w if rng.random() > 0.1 else "changed" for w in words]
        for words in BENCHMARK_ITEMS
    ]
    rows = [
        (n, embed_in_filler_text(words, n).upper().replace(" ", ", "))
        for n, words in enumerate(BENCHMARK_ITEMS)
    ]
    rows += [
        (100 + n, embed_in_filler_text(words, 100 + n))
        for n, words in enumerate(edited_items)
    ]
    rows += [(200, f"{generate_text('far', 100_000)} {' '.join(BENCHMARK_ITEMS[0])}")]
    rows += [
        (1000 + n, generate_text(1000 + n, 300)) for n in range(200)
    ] + make_edge_case_rows()
    edge_case_items_df = make_df(
        spark, "item_id long, text string", [(90, None), (None, ""), (91, "w1 w2")]
    )
    benchmark_df = (
        make_benchmark_df(spark)
        .union(make_benchmark_df(spark))
        .union(edge_case_items_df)
    )
    settings = LeakSettings(group_bytes=group_bytes)
    result_rows = collect_dicts(
        flag_contaminated(documents(spark, rows), benchmark_df, settings)
    )
    assert len(result_rows) == len(rows)
    leaks = {
        row["doc_id"]: row["item_ids"] for row in result_rows if row["contaminated"]
    }
    assert leaks == {doc_id: [doc_id % 100] for doc_id, _ in rows[:61]}


def test_reordered_item_is_flagged_only_with_its_answer(spark):
    question = BENCHMARK_ITEMS[15][:45]
    answer = ["forty", "two"]
    reordered = question[25:] + question[10:25] + question[:10]
    rows = [
        (1, embed_in_filler_text(reordered + answer, 1)),
        (2, embed_in_filler_text(reordered, 2)),
        (3, embed_in_filler_text(answer, 3)),
        (4, embed_in_filler_text(question + answer, 4)),
        *((n, generate_text(n, 200)) for n in range(5, 100)),
    ]
    item = 7, " ".join(question), " ".join(answer)
    benchmark_df = make_df(spark, "item_id long, text string, answer string", [item])
    leaks_df = find_leaks(
        documents(spark, rows), benchmark_df, LeakSettings(run_words=25)
    )
    assert collect_sorted_tuples(leaks_df, "doc_id", "kind") == [
        (1, "paraphrase"),
        (4, "copy"),
    ]


def test_paraphrased_item_is_flagged_only_with_its_answer(spark):
    question = BENCHMARK_ITEMS[15][:45]
    answer = ["forty", "two"]
    paraphrased = [
        f"synonym{n}" if n % 5 in (1, 3) else word for n, word in enumerate(question)
    ]
    rows = [
        (1, embed_in_filler_text(paraphrased + answer, 1)),
        (2, embed_in_filler_text(paraphrased, 2)),
    ]
    rows += [(n, generate_text(n, 200)) for n in range(3, 100)]
    item = 7, " ".join(question), " ".join(answer)
    benchmark_df = make_df(spark, "item_id long, text string, answer string", [item])
    leaks_df = find_leaks(documents(spark, rows), benchmark_df)
    assert collect_sorted_tuples(leaks_df, "doc_id", "kind") == [(1, "paraphrase")]


def test_minimum_length_excerpt_recall_against_exact_ngram_matching(spark, data_root):
    def read_tokens(table, id_col):
        rows = read_stored_columns(data_root / "sf0.01", table, id_col, "text")
        return {
            row_id: re.findall(r"[^\W_]+", (text or "").lower())
            for row_id, text in rows
        }

    def build_ngrams(tokens):
        return [tuple(tokens[start : start + 13]) for start in range(len(tokens) - 12)]

    doc_tokens = read_tokens("documents", "doc_id")
    item_tokens = read_tokens("benchmark", "item_id")
    item_id_by_ngram = {
        ngram: item_id
        for item_id, tokens in item_tokens.items()
        for ngram in build_ngrams(tokens)
    }
    rng = random.Random(3)
    for tokens, ngram in zip(
        doc_tokens.values(), rng.sample(list(item_id_by_ngram), 500)
    ):
        offset = rng.randint(0, len(tokens))
        tokens[offset:offset] = ngram
    expected = {
        (n, item_id_by_ngram[x])
        for n, tokens in doc_tokens.items()
        for x in build_ngrams(tokens)
        if x in item_id_by_ngram
    }
    docs_df = documents(
        spark, [(n, " ".join(tokens)) for n, tokens in doc_tokens.items()]
    )
    benchmark_df = queries.table(spark, str(data_root / "sf0.01"), "benchmark")
    actual = set(
        collect_sorted_tuples(find_leaks(docs_df, benchmark_df), "doc_id", "item_id")
    )
    assert len(actual & expected) >= 0.95 * len(expected)
    assert len(actual - expected) <= 0.01 * len(expected)


def test_detects_item_repeated_in_a_third_of_the_corpus(spark):
    rows = [
        (n, embed_in_filler_text(BENCHMARK_ITEMS[0] if n % 3 == 0 else [], n))
        for n in range(300)
    ]
    docs_df = documents(spark, rows)
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark))
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(clean_df, "doc_id") == [
        (n,) for n in range(300) if n % 3
    ]


def test_detects_verbatim_items_and_excerpts_regardless_of_cosine_similarity(spark):
    items = [generate_words(f"short {i}", 6 + (i + 9) % 40) for i in range(100)]
    injected_item_ids = {n: 0 if n % 3 == 0 else n for n in range(1, 100)}
    rows = [
        (n, embed_in_filler_text(items[item_id][-13 * (n % 2) :], n))
        for n, item_id in injected_item_ids.items()
    ]
    docs_df = documents(spark, [*rows, (200, None), (201, "w1 w2")])
    leaks_df = find_leaks(
        docs_df, make_benchmark_df(spark, items), LeakSettings(min_cosine=0.99)
    )
    assert (
        dict(collect_sorted_tuples(leaks_df, "doc_id", "item_id")) == injected_item_ids
    )
    assert min(collect_sorted_tuples(leaks_df, "cosine")) < (0.99,)


def test_short_items_require_full_match_and_common_phrases_are_only_reported(spark):
    items = ["who painted the blue rider".split(), ["w1", "w2"], ["zanzibar", "quokka"]]
    rows = [
        (1, embed_in_filler_text(items[0], 1)),
        (2, embed_in_filler_text(items[0][::-1], 2)),
        (3, embed_in_filler_text(items[0][1:], 3)),
    ]
    rows += [
        (4, "Zanzibar, quokka!"),
        (5, "w1 w2"),
        *((n, generate_text(n, 200)) for n in range(6, 600)),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = make_benchmark_df(spark, items)
    leaks_df = find_leaks(docs_df, benchmark_df).where("item_id != 1 or doc_id = 5")
    assert collect_sorted_tuples(leaks_df, "doc_id", "kind") == [
        (1, "short"),
        (4, "short"),
        (5, "phrase"),
    ]
    assert collect_sorted_tuples(
        docs_df.subtract(drop_contaminated(docs_df, benchmark_df)), "doc_id"
    ) == [(1,), (4,)]


def test_paraphrase_recall_against_brute_force_is_independent_of_sharding(spark):
    def paraphrase(words):
        substituted = [
            f"other{n}" if rng.random() < 0.35 else word for n, word in enumerate(words)
        ]
        return [
            f"aside{n}" if n % 12 == 11 else word for n, word in enumerate(substituted)
        ]

    rng = random.Random(5)
    doc_tokens = [
        embed_in_filler_text(paraphrase(BENCHMARK_ITEMS[n % 30]) * (n < 150), n).split()
        for n in range(300)
    ]
    doc_freq = Counter(word for tokens in doc_tokens for word in set(tokens))
    expected = set()
    for item_id, words in enumerate(BENCHMARK_ITEMS):
        item = BenchmarkItem(
            words, np.log([301 / (1 + doc_freq[word]) for word in words]) + 0.25, []
        )
        for doc_id, tokens in enumerate(doc_tokens):
            regions = (
                tokens[start : start + 96 + len(words)]
                for start in range(0, len(tokens), 32)
            )
            if any(item.check(region, LeakRules()) for region in regions):
                expected.add((doc_id, item_id))
    docs_df = documents(spark, list(enumerate(map(" ".join, doc_tokens))))
    unsharded, sharded = (
        collect_sorted_tuples(
            find_leaks(docs_df, make_benchmark_df(spark), settings),
            "doc_id",
            "item_id",
            "common_share",
        )
        for settings in (LeakSettings(), LeakSettings(group_bytes=1500))
    )
    assert unsharded == sharded
    assert len({row[:2] for row in unsharded} & expected) >= 0.9 * len(expected) > 60


def test_each_passage_is_embedded_once_regardless_of_shard_count(
    spark, tmp_path, monkeypatch
):
    def packed_spy(space, passages):
        with log_path.open("a") as file:
            file.write("." * len(passages.rows))
        return original_packed(space, passages)

    log_path = tmp_path / "embedded"
    original_packed = LatentSpace.packed
    results = []
    monkeypatch.setattr(LatentSpace, "packed", packed_spy)
    # Each document has ten 16-word blocks, which yield nine passages.
    rows = [
        (n, " ".join((item + generate_words(n, 160))[:160]))
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    docs_df = documents(spark, [(-1, None), *rows, (-2, "")])
    for group_bytes in (4 << 20, 2000):
        log_path.write_text("")
        leaks_df = find_leaks(
            docs_df, make_benchmark_df(spark), LeakSettings(group_bytes=group_bytes)
        )
        results.append(collect_sorted_tuples(leaks_df, "doc_id", "item_id", "kind"))
        assert len(log_path.read_text()) == 9 * len(rows)
    assert results[0] == results[1] == [(n, n, "copy") for n in range(len(rows))]


def test_packed_vectors_have_low_quantization_error():
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((500, 128), np.float32)
    space = LatentSpace(rng.integers(500, size=latent_space.NUM_TERMS), vectors)
    passages = Passages.of(Words.of([generate_text(1, 2000).encode()]), 16)
    exact = space.fold_in(passages)
    errors = unpack_vectors(space.packed(passages).tobytes(), 128) - exact
    assert (
        np.linalg.norm(errors, axis=1) < 0.015 * np.linalg.norm(exact, axis=1)
    ).all()


def test_empty_tables(spark):
    assert flag_contaminated(documents(spark, []), make_benchmark_df(spark)).isEmpty()
    for items in ([], [[]]):
        result_df = flag_contaminated(
            documents(spark, [(1, "a text")]), make_benchmark_df(spark, items)
        )
        assert collect_sorted_tuples(result_df) == [(1, False, [], 0.0)]


def test_query_flags_all_verbatim_copies_and_only_documents_with_ngram_overlap(
    spark, data_dir
):
    def read_tokens(table, id_col):
        rows = read_stored_columns(data_dir, table, id_col, "text")
        return {
            row_id: re.findall(r"[^\W_]+", (text or "").lower())
            for row_id, text in rows
        }

    def build_ngrams(tokens):
        return {tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)}

    doc_tokens = read_tokens("documents", "doc_id")
    item_tokens = read_tokens("benchmark", "item_id").values()
    benchmark_ngrams = set().union(*map(build_ngrams, item_tokens))
    item_texts = [" ".join(tokens) for tokens in item_tokens]
    verbatim_ids = {
        n
        for n, tokens in doc_tokens.items()
        if any(x in " ".join(tokens) for x in item_texts)
    }
    result_rows = collect_dicts(queries.detect_benchmark_contamination(spark, data_dir))
    flagged_ids = {row["doc_id"] for row in result_rows if row["contaminated"]}
    assert len(result_rows) == len(doc_tokens)
    assert verbatim_ids and verbatim_ids <= flagged_ids
    assert all(
        build_ngrams(doc_tokens[doc_id]) & benchmark_ngrams for doc_id in flagged_ids
    )
