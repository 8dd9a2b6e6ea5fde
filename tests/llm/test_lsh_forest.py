"""Tests for LSH forest deduplication against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest

from paperkite.llm import linking, lsh_forest, queries
from paperkite.llm.lsh_forest import (
    ForestSettings,
    drop_near_duplicates,
    compute_min_hashes,
    near_duplicate_groups,
    find_region_pairs,
)
from tests.helpers import assert_same_rows, collect_sorted_tuples
from tests.llm.all_pairs import (
    RESULT,
    make_near_duplicate_corpus,
    compute_expected_groups,
    make_templated_corpus,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_words,
    read_stored_columns,
    generate_text,
)


def test_sets_at_threshold_collide_at_expected_rate():
    members = np.random.default_rng(0).integers(
        1 << 64, size=(2000, 100), dtype=np.uint64
    )
    settings = ForestSettings(threshold=0.85)
    num_hashes = settings.trees * settings.max_depth
    hash_matches = compute_min_hashes(
        list(members[:, :93]), num_hashes
    ) == compute_min_hashes(list(members[:, 8:]), num_hashes)
    root_matches = hash_matches.reshape(2000, settings.trees, -1)[
        :, :, : settings.min_depth
    ].all(axis=2)
    assert hash_matches.mean() == pytest.approx(0.85, abs=0.005)
    assert root_matches.mean() == pytest.approx(0.85**5, abs=0.01)
    assert (
        root_matches.any(axis=1).all()
        and hash_matches.sum(axis=1).min() >= settings.least_agreement
    )


def test_region_is_shortest_prefix_within_size_limit():
    samples = np.random.default_rng(1).choice(3, (300, 9), p=[0.7, 0.2, 0.1])
    paths = sorted(set(map(tuple, samples.tolist())))

    def find_region(path):
        prefix_counts = [
            sum(other[:depth] == path[:depth] for other in paths) for depth in range(10)
        ]
        return path[
            : next(depth for depth in range(2, 10) if prefix_counts[depth] <= 6)
        ]

    regions = list(map(find_region, paths))
    expected = {
        (a, b)
        for a, b in combinations(range(len(paths)), 2)
        if regions[a] == regions[b]
    }
    assert len(set(map(len, regions))) > 4
    assert set(zip(*find_region_pairs(np.array(paths), 2, 6))) == expected


@pytest.mark.parametrize(
    "size, percent, region_size", [(5, 85, 16), (3, 70, 2), (5, 100, 16)]
)
def test_groups_match_brute_force(spark, size, percent, region_size):
    rows = make_near_duplicate_corpus() + make_edge_case_rows()
    settings = ForestSettings(size, percent / 100, region_size=region_size)
    groups_df = near_duplicate_groups(documents(spark, rows), settings)
    assert_same_rows(
        collect_sorted_tuples(groups_df, *RESULT),
        compute_expected_groups(rows, size, percent),
    )


def test_trees_alone_find_all_links_when_no_bucket_is_oversized(spark, monkeypatch):
    monkeypatch.delattr(lsh_forest, "_rarest_shingles")
    rows = [row for row in make_near_duplicate_corpus() if "\n" not in row[1]]
    groups_df = near_duplicate_groups(documents(spark, rows))
    assert_same_rows(
        collect_sorted_tuples(groups_df, *RESULT), compute_expected_groups(rows, 5, 80)
    )


@pytest.fixture
def confirmed(monkeypatch):
    """Record the number of pairs each step verifies against their full shingle sets."""

    def with_both_spy(pairs_df, nodes_df, *columns):
        counts.append(pairs_df.count() if "shingles" in columns else 0)
        return original_with_both(pairs_df, nodes_df, *columns)

    counts, original_with_both = [], linking.with_both
    monkeypatch.setattr(linking, "with_both", with_both_spy)
    return counts


def test_templated_texts_are_grouped_with_few_exact_comparisons(spark, confirmed):
    # Each variable word in the template appears in five of 270 shingles, so up to four may differ.
    texts, groups = make_templated_corpus(1_000, most_differences=4)
    groups_df = near_duplicate_groups(
        documents(spark, list(enumerate(texts))), ForestSettings(5, 0.85)
    )
    assert collect_sorted_tuples(groups_df, "doc_id", "component_id") == list(
        enumerate(groups)
    )
    assert len(set(groups)) < 1_000 and sum(confirmed) < 0.05 * 1_000 * 999 / 2


def test_large_groups_and_shared_passages_avoid_quadratic_comparisons(spark, confirmed):
    def make_edited_text(edit_id):
        words = generate_words("original", 150)
        for position in (10 + edit_id % 40, 55 + edit_id % 37, 100 + edit_id % 41):
            words[position] = f"edit{edit_id}"
        return " ".join(words)

    # The edited texts are too dissimilar to match each other and only connect through the original.
    texts = [generate_text("original", 150), *map(make_edited_text, range(499))]
    texts += [f"{generate_text('hot', 100)} {n}" for n in range(500)]
    texts += [
        f"{generate_text('passage', 100)} own{n} {generate_text(n, 15)}"
        for n in range(500)
    ]
    groups_df = near_duplicate_groups(documents(spark, list(enumerate(texts))))
    expected = [0] * 500 + [500] * 500 + list(range(1000, 1500))
    assert collect_sorted_tuples(groups_df, "doc_id", "component_id") == list(
        enumerate(expected)
    )
    assert sum(confirmed) < 4 * len(texts)


def test_deduplicates_pair_exactly_at_threshold(spark):
    words = [f"Word{i}" for i in range(24)]
    rows = [
        (1, " ".join(words)),
        (2, "\t".join(words[:21]).upper()),
        (3, " ".join(words[4:])),
    ]
    docs_df = documents(spark, [*rows, rows[2], (4, None)])
    deduplicated_df = drop_near_duplicates(docs_df, ForestSettings(threshold=0.85))
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [(1,), (3,), (4,)]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    groups = compute_expected_groups(
        read_stored_columns(data_dir, "documents", "doc_id", "text"), 5, 85
    )
    expected = [
        (doc_id, size, component_id, doc_id == component_id)
        for doc_id, size, component_id in groups
    ]
    assert_same_rows(
        collect_sorted_tuples(queries.cluster_near_duplicates(spark, data_dir)),
        expected,
    )
