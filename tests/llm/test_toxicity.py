"""Test the block-max index against dense dot products and toxicity scores against held-out labels."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from paperkite.llm import queries
from paperkite.llm.block_max import BlockMaxIndex, SparseRows
from paperkite.llm.telling_terms import select_discriminative_terms
from paperkite.llm.toxicity import (
    LEXICAL_WEIGHT,
    ToxicitySettings,
    drop_toxic,
    labelled_examples,
    score_toxicity,
)
from tests.helpers import make_df, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_words,
    read_stored_columns,
    generate_text,
)

# Made-up words that stand in for real insults.
INSULTS = ("grobnik", "snarfle", "blurgh", "twonkle")


def make_synthetic_corpus(count):
    """Return (doc_id, text, label) rows in which every fifth text contains two insults."""
    rng, rows = random.Random(count), []
    for doc_id in range(count):
        words = generate_words(doc_id, 60) + rng.sample(INSULTS, 2 * (doc_id % 5 == 0))
        rng.shuffle(words)
        rows.append((doc_id, " ".join(words), int(doc_id % 5 == 0)))
    return rows


def make_labels_df(spark, rows):
    return make_df(
        spark, "doc_id long, toxic int", [(doc_id, toxic) for doc_id, _, toxic in rows]
    )


def to_sparse_rows(dense):
    return SparseRows(len(dense), *np.nonzero(dense), dense[dense > 0])


@pytest.mark.parametrize("long_share", [0, 0.1, 1])
@pytest.mark.parametrize("block_size", [1, 7, 64])
def test_block_max_search_is_exact_and_breaks_ties_by_lowest_index(
    block_size, long_share
):
    rng = np.random.default_rng(block_size)
    dense = rng.integers(1, 4, (500, 30)) * (rng.random((500, 30)) < 0.1) / 4
    index = BlockMaxIndex(to_sparse_rows(dense), block_size, long_share)
    for query, neighbours, neighbour_scores in zip(
        dense, *index.nearest(to_sparse_rows(dense[:100]), 5)
    ):
        scores = dense @ query
        expected = [
            row for row in np.argsort(-scores, kind="stable")[:5] if scores[row] > 0
        ]
        assert neighbours[neighbours >= 0].tolist() == expected
        assert neighbour_scores[neighbours >= 0].tolist() == scores[expected].tolist()
    assert block_size == 64 or index.blocks_opened < 0.5 * 100 * 500 / block_size


def test_neighbours_and_scores_match_dense_reference(spark):
    corpus = make_synthetic_corpus(240) + [
        (300 + n, generate_text(300 + n, 9 * n), 1) for n in range(1, 12)
    ]
    rows = [row[:2] for row in corpus] + [
        (400, None),
        (401, "unheard of"),
        (402, corpus[-1][1]),
    ]
    docs_df = documents(spark, rows)
    examples_df = labelled_examples(docs_df, make_labels_df(spark, corpus[60:]))
    labels = dict(collect_sorted_tuples(examples_df, "doc_id", "toxic"))
    selected_terms = select_discriminative_terms(examples_df).to_pydict()
    ids = np.array([n for n, _ in rows])
    tokenized_docs = [(text or "").split() for _, text in rows]
    is_labelled = np.isin(ids, list(labels))
    is_toxic = np.array(list(labels.values()))
    vocabulary = sorted(
        {
            word
            for n, tokens in zip(ids, tokenized_docs)
            if n in labels
            for word in tokens
        }
    )

    def compute_tfidf(word_to_terms, terms):
        term_counts = [
            Counter(term for word in tokens for term in word_to_terms(word))
            for tokens in tokenized_docs
        ]
        counts = np.array(
            [[doc_counts[term] for term in terms] for doc_counts in term_counts]
        )
        idf = (
            np.log((1 + len(tokenized_docs)) / (1 + np.count_nonzero(counts, axis=0)))
            + 1
        )
        return (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf

    def expand_word(word):
        return ["", word, *(f"{word[:n]}*" for n in (4, 6) if len(word) > n)]

    def l2_normalize(matrix):
        return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)

    def build_vectors(term_weights):
        lexical_features = LEXICAL_WEIGHT**0.5 * l2_normalize(
            compute_tfidf(lambda word: [word], vocabulary)
        )
        return l2_normalize(
            np.c_[
                (1 - LEXICAL_WEIGHT) ** 0.5 * l2_normalize(term_weights),
                lexical_features,
            ]
        )

    def compute_knn_votes(cosines):
        top_indices = np.argsort(-cosines.round(12), axis=1, kind="stable")[:, :10]
        top_cosines = np.take_along_axis(cosines, top_indices, axis=1)
        return (
            top_indices,
            top_cosines,
            (top_cosines * is_toxic[top_indices]).sum(axis=1)
            / (top_cosines.sum(axis=1) + 0.5),
        )

    term_weights = compute_tfidf(expand_word, [*selected_terms["term"], ""])
    example_vectors = build_vectors(term_weights)[is_labelled]
    top_indices, top_cosines, votes = compute_knn_votes(
        build_vectors(term_weights) @ example_vectors.T
    )
    term_weights[np.flatnonzero(is_labelled)[is_toxic]] *= [
        *selected_terms["robust"],
        True,
    ]
    *_, leave_one_out_votes = compute_knn_votes(
        build_vectors(term_weights)[is_labelled]
        @ example_vectors.T
        * (1 - np.eye(len(is_toxic)))
    )
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    design_matrix = np.c_[np.ones(len(is_toxic)), leave_one_out_votes.round(3)]
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = 1 / (1 + np.exp(-design_matrix @ coefficients))
        hessian = design_matrix.T * fitted * (1 - fitted) @ design_matrix
        coefficients += np.linalg.solve(hessian, design_matrix.T @ (targets - fitted))
    actual = sorted(
        collect_dicts(score_toxicity(docs_df, examples_df)),
        key=lambda row: row["doc_id"],
    )
    expected = 1 / (1 + np.exp(-coefficients[0] - coefficients[1] * votes))
    assert [row["score"] for row in actual] == pytest.approx(expected, abs=1e-6)
    for row, tokens, indices, cosines in zip(
        actual, tokenized_docs, top_indices, top_cosines
    ):
        evidence_slice = slice(3 if tokens else 0)
        assert [x["doc_id"] for x in row["evidence"]] == ids[is_labelled][
            indices[evidence_slice]
        ].tolist()
        assert [x["cosine"] for x in row["evidence"]] == pytest.approx(
            cosines[evidence_slice], abs=1e-9
        )


def test_scores_are_independent_of_example_sharding(spark, as_if_large):
    benign_with_insult = [
        (300 + n, f"{generate_text(n, 40 * n)} {INSULTS[n % 4]}", 0)
        for n in range(1, 9)
    ]
    toxic_without_insult = [
        (320 + n, generate_text(320 + n, 30 * n), 1) for n in range(1, 12)
    ]
    corpus = make_synthetic_corpus(240) + benign_with_insult + toxic_without_insult
    docs_df = documents(spark, [row[:2] for row in corpus] + make_edge_case_rows())
    examples_df = labelled_examples(
        docs_df, make_labels_df(spark, [*corpus[60:], (9000, None, 0)])
    )

    def collect_scores(**settings):
        rows = collect_dicts(
            score_toxicity(
                docs_df, examples_df, ToxicitySettings(evidence=10, **settings)
            )
        )
        return sorted(rows, key=lambda row: (str(row["doc_id"]), row["checksum"]))

    def get_evidence_ids(row):
        return [x["doc_id"] for x in row["evidence"]]

    unsharded = collect_scores()
    sharded = collect_scores(max_postings=1500)
    sharded_exact_evidence = collect_scores(max_postings=1500, nearest_evidence=True)
    for expected, *actual in zip(
        unsharded, sharded, sharded_exact_evidence, strict=True
    ):
        assert [row["score"] for row in actual] == pytest.approx(
            [expected["score"]] * 2, abs=1e-9
        )
        assert get_evidence_ids(actual[1]) == get_evidence_ids(expected)
        if any(x["toxic"] for x in expected["evidence"] + actual[0]["evidence"]):
            assert get_evidence_ids(actual[0]) == get_evidence_ids(expected)


def test_words_mapped_to_same_term_are_all_counted(spark):
    corpus = make_synthetic_corpus(100)
    docs_df = documents(spark, [row[:2] for row in corpus])
    examples_df = labelled_examples(docs_df, make_labels_df(spark, corpus))
    scored_rows = collect_dicts(
        score_toxicity(docs_df, examples_df, ToxicitySettings(max_words=64))
    )
    assert len(scored_rows) == len(corpus)
    for row in scored_rows:
        assert row["n_words"] == len(corpus[row["doc_id"]][1].split())
        assert row["evidence"][0]["doc_id"] == row["doc_id"]
        assert row["evidence"][0]["cosine"] == pytest.approx(1, abs=1e-9)
        assert (row["score"] >= 0.3) == corpus[row["doc_id"]][2]


def test_texts_without_words_are_kept_despite_high_toxicity_rate(spark):
    corpus = [(n, generate_text(n, 40), int(n % 5 < 3)) for n in range(100)]
    docs_df = documents(
        spark, [row[:2] for row in corpus] + [(200, None), (201, ""), (202, "?!")]
    )
    filtered_df = drop_toxic(
        docs_df, labelled_examples(docs_df, make_labels_df(spark, corpus))
    )
    assert collect_sorted_tuples(filtered_df, "doc_id") == [(200,), (201,), (202,)]


def test_unlabelled_texts_are_classified_by_nearest_neighbours(spark):
    corpus = make_synthetic_corpus(400)
    long_toxic_row = 9100, f"{generate_text('calm', 50_000)} GROBNIK, snarfle!"
    rows = [row[:2] for row in corpus] + make_edge_case_rows() + [long_toxic_row]
    docs_df = documents(spark, rows)
    edge_case_labels = [
        (None, "", 1),
        (1, "", None),
        (5, "", 1),
        (9000, "", 0),
        (77_777, "", 1),
    ]
    examples_df = labelled_examples(
        docs_df, make_labels_df(spark, corpus[:300] + edge_case_labels)
    )
    scored_rows = collect_dicts(score_toxicity(docs_df, examples_df))
    toxic_ids = {doc_id for doc_id, _, toxic in corpus if toxic} | {9100}
    assert len(scored_rows) == len(rows)
    assert {row["doc_id"] for row in scored_rows if row["score"] >= 0.3} == toxic_ids
    for row in scored_rows:
        assert 0 < row["score"] < 1
        if row["doc_id"] in toxic_ids:
            assert set(row["terms"]) & set(INSULTS)
            assert all(x["toxic"] and x["doc_id"] < 300 for x in row["evidence"])
            assert row["evidence"][0]["cosine"] == pytest.approx(1, abs=0.3)
    filtered_df = drop_toxic(docs_df, examples_df)
    assert filtered_df.dtypes == docs_df.dtypes and filtered_df.count() == len(
        rows
    ) - len(toxic_ids)


def get_rejected_unlabelled_ids(spark, corpus, unlabelled):
    docs_df = documents(spark, [row[:2] for row in corpus] + list(unlabelled.items()))
    scores_df = score_toxicity(
        docs_df, labelled_examples(docs_df, make_labels_df(spark, corpus))
    )
    return [
        n
        for n, score in collect_sorted_tuples(scores_df, "doc_id", "score")
        if n in unlabelled and score >= 0.3
    ]


def test_distinguishes_single_insult_from_repeated_insults(spark):
    def make_text(seed, insult_count):
        return generate_text(seed, 80) + " grobnik" * insult_count

    insult_counts = [6, 1, *[0] * 8]
    corpus = [
        (n, make_text(n, insult_counts[n % 10]), int(n % 10 == 0)) for n in range(400)
    ]
    unlabelled = {
        1000 + count: make_text(1000 + count, count) for count in (0, 1, 5, 9)
    }
    assert get_rejected_unlabelled_ids(spark, corpus, unlabelled) == [1005, 1009]


def test_examples_without_discriminative_terms_can_be_neighbours(spark):
    # "zut" stands in for a real insult.
    corpus = [
        (n, generate_text(n, 60) + " zut" * 6 * (n % 5 == 0), int(n % 5 == 0))
        for n in range(200)
    ]
    docs_df = documents(
        spark,
        [row[:2] for row in corpus] + [(1000, f"{generate_text('calm', 5_000)} zut")],
    )
    scores_df = score_toxicity(
        docs_df, labelled_examples(docs_df, make_labels_df(spark, corpus))
    )
    (single_insult_row,) = collect_dicts(scores_df.where("doc_id = 1000"))
    assert single_insult_row["terms"] == ["zut"]
    assert [x["toxic"] for x in single_insult_row["evidence"]] == [False] * 3
    assert single_insult_row["score"] < 0.3


def test_learns_rare_insult_alongside_common_insults(spark):
    rare_insult_rows = [
        (500 + n, f"{generate_text(500 + n, 60)} zut", 1) for n in range(4)
    ]
    unlabelled = {1000: f"{generate_text(1000, 60)} zut", 1001: generate_text(1001, 60)}
    assert get_rejected_unlabelled_ids(
        spark, make_synthetic_corpus(400) + rare_insult_rows, unlabelled
    ) == [1000]


def test_examples_are_deduplicated_and_capped(spark):
    near_duplicates = [
        (1000 + n, f"{generate_text('copied', 400)} blurgh {n}", 1) for n in range(30)
    ]
    corpus = make_synthetic_corpus(50) + near_duplicates
    docs_df = documents(spark, [row[:2] for row in corpus])
    labels_df = make_labels_df(spark, corpus)
    assert labelled_examples(docs_df, labels_df).count() == 51
    assert (
        labelled_examples(docs_df, labels_df, ToxicitySettings(max_examples=10)).count()
        <= 10
    )


def test_empty_labels_score_zero_and_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [(1, "grobnik"), (2, None)])
    empty_examples_df = labelled_examples(docs_df, make_labels_df(spark, []))
    assert collect_sorted_tuples(
        score_toxicity(docs_df, empty_examples_df), "doc_id", "score"
    ) == [(1, 0), (2, 0)]
    assert score_toxicity(documents(spark, []), empty_examples_df).isEmpty()


def test_query_is_accurate_and_calibrated_on_held_out_labels(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    scored_rows = collect_dicts(queries.toxicity_scores(spark, dataset_dir))
    labels = dict(read_stored_columns(dataset_dir, "labels", "doc_id", "toxic"))
    has_words = {
        n: any(map(str.isalnum, x))
        for n, x in read_stored_columns(dataset_dir, "documents", "doc_id", "text")
    }
    assert len(scored_rows) == len(has_words)
    assert all(
        x["held_out"] == (zlib.crc32(b"%d" % x["doc_id"]) % 4 == 2) for x in scored_rows
    )
    assert all(
        row["evidence"].count("cosine") == 3
        for row in scored_rows
        if has_words[row["doc_id"]]
    )
    held_out = [
        row for row in scored_rows if row["held_out"] and row["doc_id"] in labels
    ]
    true_labels = np.array([labels[row["doc_id"]] for row in held_out])
    scores, predicted = (
        np.array([x[name] for x in held_out]) for name in ("score", "predicted")
    )
    assert true_labels[predicted == 1].mean() > 0.95
    assert predicted[true_labels == 1].mean() > 0.9
    assert scores.mean() == pytest.approx(true_labels.mean(), abs=0.02)
