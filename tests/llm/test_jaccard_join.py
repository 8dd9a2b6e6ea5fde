"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from paperkite.llm import jaccard_join, queries
from paperkite.llm.fragment_signatures import signatures
from paperkite.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from paperkite.llm.linking import Postings
from tests.helpers import assert_same_rows, make_df, collect_sorted_tuples
from tests.llm.all_pairs import (
    RESULT,
    all_links,
    make_near_duplicate_corpus,
    compute_expected_groups,
    build_shingles,
    make_templated_corpus,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    read_stored_columns,
    generate_text,
)


@pytest.mark.parametrize(
    "size, percent, fragments", [(3, 90, 8), (5, 80, 64), (1, 50, 1)]
)
def test_groups_match_brute_force(spark, size, percent, fragments):
    rows = make_near_duplicate_corpus() + make_edge_case_rows()
    settings = JoinSettings(size, percent / 100, fragments, counters=1 << 12)
    groups_df = near_duplicate_groups(documents(spark, rows), settings)
    assert_same_rows(
        collect_sorted_tuples(groups_df, *RESULT),
        compute_expected_groups(rows, size, percent),
    )


def test_sketch_size_scales_with_corpus_up_to_limit():
    sizes = [
        jaccard_join.choose_sketch_size(text_bytes)
        for text_bytes in (0, 1 << 30, 10**14)
    ]
    assert sizes == [1 << 22, 1 << 23, 1 << 24]


@pytest.fixture
def tried(monkeypatch):
    """Record the number of candidate pairs generated by each step of the join."""

    def links_spy(context, pairs_df):
        counts.append(pairs_df.count())
        return original_links(context, pairs_df)

    counts = []
    original_links = jaccard_join._JoinContext.links
    monkeypatch.setattr(jaccard_join._JoinContext, "links", links_spy)
    return counts


@pytest.mark.parametrize("percent, bits", [(90, 8), (80, 3), (50, 1), (100, 8)])
def test_sets_at_threshold_share_a_signature(percent, bits):
    rng = np.random.default_rng(percent)
    settings = JoinSettings(threshold=percent / 100)
    for size in rng.integers(1, 1500, 300):
        union = rng.integers(1 << 64, size=size, dtype=np.uint64)
        num_unshared = size * (100 - percent) // 100
        num_right_only = rng.choice(
            [0, num_unshared // 2, rng.integers(num_unshared + 1)]
        )
        sets = union[num_right_only:], union[: size - num_unshared + num_right_only]
        left, right = (
            signatures(members, settings, bits).view(np.uint64) for members in sets
        )
        _, left_idx, right_idx = np.intersect1d(left[0], right[0], return_indices=True)
        hamming_distances = np.bitwise_count(
            left[2:, left_idx] ^ right[2:, right_idx]
        ).cumsum(axis=0)
        distance_bounds = (
            np.arange(1, len(hamming_distances) + 1)[:, None] * num_unshared
        )
        assert np.any(
            (hamming_distances[0] < bits)
            & np.all(left[1, left_idx] * hamming_distances <= distance_bounds, axis=0)
        )


# Each variable word in the template appears in `size` of the roughly 270 shingles.
@pytest.mark.parametrize(
    "size, threshold, most_differences", [(3, 0.9, 4), (5, 0.8, 6)]
)
def test_templated_texts_generate_few_candidate_pairs(
    spark, tried, size, threshold, most_differences
):
    (texts, groups), settings = make_templated_corpus(
        1_000, most_differences
    ), JoinSettings(size, threshold)
    groups_df = near_duplicate_groups(
        documents(spark, list(enumerate(texts))), settings
    )
    assert collect_sorted_tuples(groups_df, "doc_id", "component_id") == list(
        enumerate(groups)
    )
    assert len(set(groups)) < 1_000 and sum(tried) < 0.05 * 1_000 * 999 / 2


def test_finds_all_links_into_and_within_oversized_buckets(spark):
    rows = make_near_duplicate_corpus()
    settings = JoinSettings(3, 0.8, crowd_size=2, signature_bits=4)
    groups_df = near_duplicate_groups(documents(spark, rows), settings)
    assert_same_rows(
        collect_sorted_tuples(groups_df, *RESULT), compute_expected_groups(rows, 3, 80)
    )


def test_large_near_duplicate_groups_avoid_quadratic_comparisons(
    spark, monkeypatch, tried
):
    def make_two_star_pairs(postings):
        nodes = [
            node
            for (node,) in collect_sorted_tuples(
                postings.rows.select("node").distinct()
            )
        ]
        pairs = [(node, nodes[i % 2]) for i, node in enumerate(nodes[2:])]
        return make_df(spark, "node long, other_node long", pairs)

    docs_df = documents(
        spark, [(n, f"{generate_text('hot', 100)} {n}") for n in range(600)]
    )
    for initial_pairs_fn in (Postings.central_pairs, make_two_star_pairs):
        monkeypatch.setattr(Postings, "central_pairs", initial_pairs_fn)
        tried.clear()
        assert set(
            collect_sorted_tuples(near_duplicate_groups(docs_df), "component_id")
        ) == {(0,)}
        assert sum(tried) < 2 * 600


@pytest.mark.parametrize("crowd_size", [256, 8])
def test_finds_all_similar_pairs_of_distinct_sets(spark, crowd_size):
    rows = make_near_duplicate_corpus()
    settings = JoinSettings(3, 0.8, crowd_size=crowd_size)
    pairs_df, members_df = find_similar_pairs(documents(spark, rows), settings)
    set_ids = {build_shingles(text, 3): doc_id for doc_id, text in reversed(rows)}
    ids = list(set_ids.values())
    links = all_links(list(set_ids), 80)
    expected = [
        (*sorted([ids[a], ids[b]]), overlap) for (a, b), overlap in links.items()
    ]
    assert_same_rows(
        collect_sorted_tuples(pairs_df, "set_id", "other_set_id", "overlap"), expected
    )
    assert collect_sorted_tuples(members_df, "doc_id", "set_id") == [
        (n, set_ids[build_shingles(t, 3)]) for n, t in rows
    ]


def test_similarity_threshold_is_inclusive(spark):
    words = [f"Word{i}" for i in range(12)]
    rows = [
        (1, " ".join(words)),
        (2, "\t".join(words[:11]).upper()),
        (3, " ".join(words[2:])),
    ]
    groups_df = near_duplicate_groups(documents(spark, rows), JoinSettings(3, 0.9))
    assert collect_sorted_tuples(groups_df, *RESULT) == [
        (1, 10, 1),
        (2, 9, 1),
        (3, 8, 3),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(1, 200)
    rows = [
        (3, text),
        (2, f"{text} end"),
        (2, f"{text} end"),
        (None, text),
        (4, ""),
        (5, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "checksum") == [
        (n, "checksum") for n in (2, 4, 5)
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    expected = compute_expected_groups(
        read_stored_columns(data_dir, "documents", "doc_id", "text"), 3, 90
    )
    assert_same_rows(
        collect_sorted_tuples(queries.near_duplicate_components(spark, data_dir)),
        expected,
    )
