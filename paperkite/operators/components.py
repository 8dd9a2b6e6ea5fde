"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). In each
iteration, every node merges into its lowest-ranked neighbour under a new random ordering. The graph
shrinks by a constant factor per iteration regardless of its shape, so even a long chain converges
in O(log n) iterations, and no step collects a node's neighbours in one task. Each iteration starts
by contracting edges locally within each partition, which keeps the iteration count low.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperkite.operators.joins import broadcast_if_small, skew_aware_join
from paperkite.session import materialize

# Maximum number of parent pointers followed in one iteration.
_MAX_HOPS = 4
# Bounds task memory regardless of partition size.
_MAX_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node in a two-column edge list.

    A component is identified by one of its nodes. Nodes with only self-loops are excluded.
    """
    edges = _deduplicate_edges(edges.toDF("left", "right"))
    merge_history: list[tuple[DataFrame, int]] = []
    while edge_count := edges.count():
        max_nodes = 2 * edge_count
        merges = _find_merge_targets(edges, max_nodes, seed=len(merge_history))
        merge_history.append((merges, max_nodes))
        mapping = broadcast_if_small(merges, max_nodes)
        edges = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "left", mapping), "right", mapping)
        )
    components = merge_history.pop()[0] if merge_history else edges
    for merges, max_nodes in reversed(merge_history):
        components = _relabel_nodes(
            merges, "target", broadcast_if_small(components, max_nodes)
        )
    return components.toDF("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    return materialize(edges.where("left != right").select(*endpoints).distinct())


def _find_merge_targets(edges: DataFrame, max_nodes: int, seed: int) -> DataFrame:
    """Map each node to the node it merges into."""
    ranks = (
        F.xxhash64(F.lit(seed), side).alias(f"{side}_rank") for side in edges.columns
    )
    parents = materialize(
        edges.select("*", *ranks)
        .mapInArrow(_find_local_merge_targets, edges.toDF("node", "target").schema)
        .groupBy("node")
        .agg(F.min_by("target", F.xxhash64(F.lit(seed), "target")).alias("target"))
    )
    merges = parents
    for _ in range(_MAX_HOPS - 1):
        merges = _relabel_nodes(
            merges, "target", broadcast_if_small(parents, max_nodes)
        )
    return materialize(merges)


def _relabel_nodes(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if it has one."""
    joined = skew_aware_join(df, merges.toDF(column, "moved_to"), column)
    return joined.withColumn(column, F.coalesce("moved_to", column)).drop("moved_to")


def _find_local_merge_targets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = (batch for batch in batches if batch.num_rows)
    while chunk := list(islice(batches, _MAX_BATCHES_PER_CHUNK)):
        yield _find_roots(chunk)


def _find_roots(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node reachable in the chunk, by hooking and pointer jumping."""
    endpoints = pa.concat_arrays(
        [batch[side] for side in (0, 1) for batch in chunk]
    ).dictionary_encode()
    node_indices = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[node_indices] = np.concatenate(
        [batch[side].to_numpy() for side in (2, 3) for batch in chunk]
    )
    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    edges = np.argsort(rank_order)[node_indices].reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return pa.record_batch({"node": nodes, "target": nodes.take(parent)})
