"""Tests for BM25 ranking against brute-force scoring of every document for every item."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from paperkite.llm import lexical_search, queries
from paperkite.llm.lexical_search import RankSettings, rank_documents
from paperkite.llm.presence_masks import TopKCollector, Shard, TermBitmaps
from tests.helpers import assert_same_rows, make_df, run_sql, collect_sorted_tuples
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def make_items_df(spark, rows):
    return make_df(spark, "item_id long, text string, term int, score int", rows)


def compute_expected_rankings(docs, items, settings):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    doc_term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    num_docs = len(doc_term_freqs)
    total_tokens = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freq = Counter(term for _, tf in doc_term_freqs for term in tf)
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id].update(tokenize(text))

    def compute_bm25(tf, query_terms):
        length_norm = (
            100
            - settings.b_percent
            + settings.b_percent * tf.total() * num_docs // total_tokens
        )
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + settings.k1_tenths * length_norm))
            for term in query_terms & tf.keys()
        )

    rankings = []
    for item_id, query_terms in terms_by_item.items():
        scores = [
            (doc_id, compute_bm25(tf, query_terms)) for doc_id, tf in doc_term_freqs
        ]
        scores.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        rankings += [
            (item_id, rank, *hit)
            for rank, hit in enumerate(scores[: settings.k], 1)
            if hit[1]
        ]
    return rankings


def make_shard(term_freqs):
    rows, terms = np.nonzero(term_freqs)
    bitmaps = TermBitmaps.of(terms, rows, term_freqs[rows, terms])
    ids = np.arange(len(term_freqs))
    assert bitmaps.holders.tolist() == [
        n for n in np.count_nonzero(term_freqs, axis=0) if n
    ]
    return Shard(bitmaps, ids, ids < 0, lambda tf, _: 1000 * tf // (tf + 2))


@pytest.mark.parametrize("size, term_count", [(1, 3), (64, 5), (700, 12), (300, 150)])
def test_shard_search_matches_brute_force(size, term_count):
    rng = np.random.default_rng(size)
    has_term = rng.random((size, term_count)) < rng.random(term_count) ** 2
    term_freqs = rng.integers(1, 4, has_term.shape) * has_term
    term_freqs[0, 0] = 1
    shard = make_shard(term_freqs)
    for k in (1, 10, 1000):
        weights = rng.integers(0, 5, term_count)
        top_k = TopKCollector(k)
        shard.search(np.arange(term_count + 2), np.r_[weights, 9, 9], top_k)
        scores = 1000 * term_freqs // (term_freqs + 2) @ weights
        expected = [
            row for row in np.argsort(-scores, kind="stable")[:k] if scores[row]
        ]
        assert top_k.ids.tolist() == expected
        assert top_k.scores.tolist() == scores[expected].tolist()


def test_prunes_masks_that_cannot_reach_top_k():
    rng = np.random.default_rng(0)
    term_probs = np.geomspace(0.9, 0.002, 20)
    term_freqs = rng.integers(1, 3, (8000, 20)) * (rng.random((8000, 20)) < term_probs)
    weights = np.floor(-1000 * np.log(term_probs)).astype(int)
    assert (
        make_shard(term_freqs).search(np.arange(20), weights, TopKCollector(10)) < 400
    )


@pytest.mark.parametrize(
    "settings",
    [
        RankSettings(),
        RankSettings(
            7, 12, 75, shard_documents=70, shard_postings=2000, block_terms=3000
        ),
    ],
)
def test_rankings_match_brute_force(spark, settings):
    rows = [
        (n, generate_text(n, 1 + n * 7 % 200)) for n in range(300)
    ] + make_edge_case_rows()
    rows += [
        (n if n % 40 else None, generate_text("hot", 30)) for n in range(700, 550, -1)
    ]
    items = [
        (n, generate_text(f"item {n}", 1 + 5 * n).upper().replace(" ", "-"))
        for n in range(20)
    ]
    items += [
        (20, generate_text("hot", 30)),
        (21, generate_text("repeated", 9)),
        (22, generate_text("long", 20_000)),
    ]
    items += [
        (23, None),
        (24, "?!"),
        (25, "unheard"),
        (None, "école ÉCOLE"),
        items[3],
        (4, "w9"),
    ]
    rankings_df = rank_documents(
        documents(spark, rows), make_items_df(spark, items), settings
    )
    assert_same_rows(
        collect_sorted_tuples(rankings_df),
        compute_expected_rankings(rows, items, settings),
    )


def test_later_waves_emit_few_hits_and_preserve_ties(spark, monkeypatch):
    def search_spy(*args):
        hits_df = original_search(*args)
        hit_counts.append(hits_df.where("item_id < 10").count())
        return hits_df

    hit_counts = []
    original_search = lexical_search._search
    monkeypatch.setattr(lexical_search, "_search", search_spy)
    rows = [(n, generate_text(n, 40)) for n in range(1_600)] + [(2_000, "unique")]
    rows += [(n, "tied everywhere") for n in range(3_000, 3_064)]
    items = [(n, generate_text(f"item {n}", 12)) for n in range(10)] + [
        (10, "unique"),
        (None, "tied"),
    ]
    settings = RankSettings(k=8, wave_growth=4)
    rankings_df = rank_documents(
        documents(spark, rows).repartition(16), make_items_df(spark, items), settings
    )
    assert_same_rows(
        collect_sorted_tuples(rankings_df),
        compute_expected_rankings(rows, items, settings),
    )
    # Wave 2 scans 3x as many documents as wave 1, so about 3k hits per item beat the k-th score.
    assert len(hit_counts) == 2 and hit_counts[1] < 4 * settings.k * 10


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, "")], [(1, "a")])]
)
def test_empty_documents_or_items_return_no_rows(spark, rows, items):
    assert rank_documents(documents(spark, rows), make_items_df(spark, items)).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, queries.BM25_RANKING_SQL).to_pylist()
    assert_same_rows(
        collect_sorted_tuples(queries.rank_documents_by_bm25(spark, data_dir)), expected
    )
