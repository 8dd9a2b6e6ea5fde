"""Test nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from paperkite.llm import queries
from paperkite.llm.dimension_scan import ColumnBlocks, Shard
from paperkite.llm.vector_search import SearchSettings, VectorIndex, nearest_neighbours
from tests.helpers import make_df, collect_sorted_tuples
from tests.llm.corpora import read_stored_columns

SCHEMA = "vec_id long, embedding array<double>, list string"


def compute_recall(results, rows, query_stride):
    """Return recall@5, asserting that scores and ranks are exact regardless of recall."""
    unit_vectors = {
        n: np.array(x) / np.linalg.norm(x)
        for n, x in rows
        if x and None not in x and any(x)
    }
    ids = np.array(list(unit_vectors))
    matrix = np.array(list(unit_vectors.values()))
    hits = []
    for query_id in ids[ids % query_stride == 0]:
        cosines = np.where(ids == query_id, -2, matrix @ unit_vectors[query_id])
        _, ranks, neighbour_ids, scores = zip(
            *(row for row in results if row[0] == query_id)
        )
        assert ranks == (1, 2, 3, 4, 5) and sorted(scores, reverse=True) == list(scores)
        assert scores == pytest.approx(
            [unit_vectors[n] @ unit_vectors[query_id] for n in neighbour_ids], abs=1e-12
        )
        hits += [n in neighbour_ids for n in ids[np.argsort(-cosines)[:5]]]
    assert len(results) == len(hits)
    return np.mean(hits)


@pytest.mark.parametrize("spread", [0.3, 100])
def test_recall_holds_for_queries_outside_tuning_sample(spark, spread):
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((20, 48))[rng.integers(0, 20, 4000)]
    rows = list(
        enumerate((centres + spread * rng.standard_normal(centres.shape)).tolist())
    )
    vectors_df = make_df(spark, SCHEMA, rows)
    settings = SearchSettings(block_columns=16, tuning_rows=100, shard_rows=300)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 10 = 0"), settings
    )
    assert compute_recall(collect_sorted_tuples(neighbours_df), rows, 10) >= 0.95


def make_clustered_vectors(count, num_clusters, dimensions):
    rng = np.random.default_rng(count)
    centres = rng.standard_normal((num_clusters, dimensions))[
        rng.integers(0, num_clusters, count)
    ]
    return centres + 0.4 * rng.standard_normal(centres.shape)


def test_clustered_queries_probe_few_shards_regardless_of_query_count(
    spark, as_if_large
):
    rows = list(enumerate(make_clustered_vectors(12_000, 60, 32).tolist()))
    vectors_df = make_df(spark, SCHEMA, rows)
    # This small sample allows only 24 centroids per round, so cells are split more than once.
    settings = SearchSettings(
        shard_rows=250, sample_values=32 * 32 * 24, task_visits=2_000
    )
    index = VectorIndex(vectors_df, settings)
    queries_df = vectors_df.where("vec_id % 40 = 0")
    shard_sizes_df = index.rows.groupBy("cell").count()
    assert sum(
        size for _, size in collect_sorted_tuples(shard_sizes_df) if size <= 250
    ) == len(rows)
    assert (
        index.visits(queries_df, index.reach).count()
        < 0.1 * queries_df.count() * shard_sizes_df.count()
    )
    results = collect_sorted_tuples(index.search(queries_df))
    assert compute_recall(results, rows, 40) >= 0.95
    assert (
        collect_sorted_tuples(index.search(queries_df.where("vec_id < 400")))
        == results[:50]
    )


def test_scan_skips_most_components_of_distant_vectors():
    vectors = make_clustered_vectors(4_000, 40, 64)
    ids = np.arange(4_000)
    shard = Shard(
        ids, vectors, ColumnBlocks.of(64, 16, 0.002, seed=1), k=5, list_rows=64
    )
    shard.search(ids[:100], vectors[:100], reach=math.inf)
    assert shard.pairs_probed == 100 * 4_000
    assert shard.components_read < 0.3 * 64 * shard.pairs_probed


def test_searches_within_same_dimension_and_splits_parallel_vectors_across_shards(
    spark,
):
    rows = [(n, [2.0**n, 0.0]) for n in range(300)] + [
        (300, [1.0] * 3),
        (301, [-2.0] * 3),
    ]
    vectors_df = make_df(spark, SCHEMA, rows)
    index = VectorIndex(vectors_df, SearchSettings(k=2, shard_rows=100))
    assert max(collect_sorted_tuples(index.rows.groupBy("cell").count(), "count")) <= (
        100,
    )
    results = collect_sorted_tuples(
        index.search(vectors_df.where("vec_id IN (1, 300)"))
    )
    assert results == [(1, 1, 0, 1.0), (1, 2, 2, 1.0), (300, 1, 301, pytest.approx(-1))]


def test_partial_distance_exceeds_threshold_at_significance_rate():
    layout = ColumnBlocks.of(64, 16, significance=0.01, seed=1)
    difference_blocks = layout.split(
        np.random.default_rng(2).standard_normal((50_000, 64))
    )
    partial_distances = np.cumsum(
        [(block**2).sum(axis=1) for block in difference_blocks], axis=0
    )
    for partial_distance, threshold in zip(
        partial_distances[:-1], layout.allowed_shares
    ):
        assert (partial_distance > threshold).mean() == pytest.approx(0.01, abs=0.003)


def test_heavily_duplicated_vector_spans_shards_and_ties_break_by_lowest_id(spark):
    random_vectors = np.random.default_rng(3).standard_normal((600, 8)).tolist()
    rows = [(n, [0.1] * 8 if n % 2 else random_vectors[n]) for n in range(600)]
    vectors_df = make_df(spark, SCHEMA, rows)
    small_shard_settings = SearchSettings(shard_rows=50)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 5"), small_shard_settings
    )
    assert collect_sorted_tuples(neighbours_df, "rank", "vec_id") == list(
        enumerate([1, 3, 7, 9, 11], 1)
    )


def test_invalid_vectors_are_ignored(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (2, [-1e-300, 0.0]),
        (2, [-1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = make_df(
        spark, SCHEMA, [*valid_rows, *enumerate(invalid_vectors, 3), (None, [1.0, 0.0])]
    )
    results = collect_sorted_tuples(
        nearest_neighbours(vectors_df, vectors_df.where("vec_id NOT IN (1, 2)"))
    )
    assert results == [(0, 1, 1, pytest.approx(math.sqrt(0.5))), (0, 2, 2, -1.0)]
    assert nearest_neighbours(vectors_df, vectors_df.limit(0)).isEmpty()
    assert nearest_neighbours(vectors_df.limit(0), vectors_df).isEmpty()


def test_query_recall(spark, data_dir):
    results = collect_sorted_tuples(queries.find_embedding_neighbours(spark, data_dir))
    assert (
        compute_recall(
            results,
            read_stored_columns(data_dir, "embeddings", "vec_id", "embedding"),
            50,
        )
        >= 0.95
    )
