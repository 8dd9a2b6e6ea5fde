"""Approximate nearest-neighbour search by cosine similarity over a two-level IVF index.

The upper level clusters rows into *cells*. A cell that is too large for one task is split again
with its own centroids, so the number of cells scales with the table. The leaf cells are the
shards. The lower level splits each shard into inverted lists, which ``dimension_scan`` searches.

A query's *gap* to a centroid is its highest cosine similarity among that centroid's siblings minus
its similarity to that centroid. A query is routed along every path on which no gap exceeds the
index's *reach* (the probe threshold): to one shard from the centre of a cluster, and to many where
the data is unclustered. The reach is tuned on a sample of the rows, independently of the queries.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperkite.llm.batches import Batches, map_partitions, run_start_mask
from paperkite.llm.dimension_scan import (
    ColumnBlocks,
    Shard,
    fit_centroids,
    compute_centroid_gaps,
    limit_duplicate_vectors,
)
from paperkite.llm.words import combine_hashes
from paperkite.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    skew_aware_join,
    repartition_for_parallelism,
)
from paperkite.operators.selection import first_per_group
from paperkite.session import keeping_only_result, materialize

# Takes a cell's build-side rows and returns a handler for that cell's probe-side batches.
_HandlerFactory = Callable[[pa.RecordBatch], Callable[[pa.RecordBatch], dict]]

_SEED = 2023
_SAMPLES_PER_CENTROID = 32
_MAX_ROWS_PER_CHUNK = 512


@dataclass(frozen=True)
class SearchSettings:
    """Search accuracy settings and per-task size limits.

    The reach is tuned to cover ``target_recall`` of the true neighbours of ``tuning_rows`` sampled
    rows. A pruning test runs every ``block_columns`` dimensions and discards a true neighbour with
    probability at most ``significance``. A shard has up to ``shard_rows`` rows, in inverted lists
    of about ``list_rows``. A cell's centroids are fitted on at most about ``sample_values`` vector
    components, and each task handles about ``task_visits`` of the cell's probes.
    """

    k: int = 5
    target_recall: float = 0.98
    significance: float = 0.002
    block_columns: int = 16
    tuning_rows: int = 256
    shard_rows: int = 4096
    list_rows: int = 64
    sample_values: int = 1 << 21
    task_visits: int = 1 << 16


@keeping_only_result
def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return each query's approximate top k: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact
    cosine similarity in double precision, with ties broken by the smaller id. A query's candidates
    are the vectors of the same dimension, excluding its own id, and it returns fewer than k results
    only if there are fewer than k candidates. Duplicate ids are deduplicated, keeping the best
    score. Rows with a null id are dropped, as are vectors that are null, all zero, or contain null
    or non-finite components. Empty input returns no rows.
    """
    return VectorIndex(vectors, settings).search(queries)


class VectorIndex:
    """A reusable index of all valid rows, materialized to shared storage."""

    def __init__(
        self, vectors: DataFrame, settings: SearchSettings = SearchSettings()
    ) -> None:
        self._settings, self._levels = settings, []
        rows = _filter_valid_vectors(vectors)
        leaf_rows = []
        cells = rows.groupBy("cell").count().withColumn("inseparable", F.lit(False))
        while not (
            oversized := materialize(cells.where(f"count > {settings.shard_rows}"))
        ).isEmpty():
            centroids = materialize(_centroids(rows, oversized, settings))
            split_cells = broadcast_if_small(
                centroids.select("cell").distinct(), oversized.count()
            )
            leaf_rows.append(skew_aware_join(rows, split_cells, "cell", "anti"))
            rows = materialize(
                self._descend(centroids, rows, _make_assignment_handler(settings.k))
            )
            self._levels.append(centroids)
            parent_sizes = centroids.join(oversized, "cell").selectExpr(
                "vec_id AS cell", "count AS before"
            )
            cell_sizes = rows.groupBy("cell").count().join(parent_sizes, "cell")
            cells = cell_sizes.selectExpr(
                "cell", "count", "count > 0.9 * before AS inseparable"
            )
        self.rows = reduce(DataFrame.union, leaf_rows, rows)

    @cached_property
    def reach(self) -> float:
        """The gap threshold that achieves the target recall on a sample of the rows."""
        order = F.xxhash64("vec_id", "embedding", F.lit(_SEED))
        sample = materialize(self.rows.orderBy(order).limit(self._settings.tuning_rows))
        gaps = sorted(
            gap for (gap,) in self._nearest(sample, math.inf).select("gap").collect()
        )
        # Raise the quantile by two standard errors to allow for sampling error in small samples.
        recall = self._settings.target_recall
        quantile_index = math.ceil(
            recall * len(gaps) + 2 * math.sqrt(recall * (1 - recall) * len(gaps))
        )
        return gaps[min(quantile_index, len(gaps) - 1)] if gaps else 0.0

    def visits(self, queries: DataFrame, reach: float) -> DataFrame:
        """Return one row per query and probed ``cell``, with the ``gap`` to that cell."""
        probes = _filter_valid_vectors(queries).distinct()
        for centroids in self._levels:
            split_cells = broadcast_if_small(
                centroids.select("cell").distinct(), centroids.count()
            )
            child_probes = self._descend(
                centroids, probes, _make_routing_handler(reach)
            )
            probes = materialize(
                skew_aware_join(probes, split_cells, "cell", "anti").union(child_probes)
            )
        return probes

    def search(self, queries: DataFrame) -> DataFrame:
        """Search the index. See ``nearest_neighbours`` for the output schema and semantics."""
        queries = materialize(_filter_valid_vectors(queries))
        results = materialize(self._nearest(queries, self.reach))
        complete_ids = results.where(F.col("rank") == self._settings.k).selectExpr(
            "query_id AS vec_id"
        )
        incomplete_queries = materialize(queries.join(complete_ids, "vec_id", "anti"))
        if not incomplete_queries.isEmpty():
            complete_results = results.join(
                complete_ids.toDF("query_id"), "query_id", "semi"
            )
            results = complete_results.unionByName(
                self._nearest(incomplete_queries, math.inf)
            )
        return results.select("query_id", "rank", "vec_id", "score")

    def _nearest(self, queries: DataFrame, reach: float) -> DataFrame:
        probes = self.visits(queries, reach)
        make_handler = _make_search_handler(reach, self._settings)
        schema = "query_id long, vec_id long, score double, gap float"
        candidates = self._meet(self.rows, probes, make_handler, schema)
        deduplicated = candidates.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score"), F.min("gap").alias("gap")
        )
        order = [-F.col("score"), "vec_id"]
        return first_per_group(
            deduplicated, ["query_id"], order, self._settings.k, "rank"
        )

    def _descend(
        self, centroids: DataFrame, rows: DataFrame, make_handler: _HandlerFactory
    ) -> DataFrame:
        """Route the rows of split cells to child cells, broadcasting the centroids if they fit."""
        spark = rows.sparkSession
        schema = ", ".join(map(" ".join, rows.dtypes))
        (num_components,) = centroids.agg(F.sum(F.size("embedding"))).first()
        if not fits_broadcast(spark, num_components or 0):
            return self._meet(centroids, rows, make_handler, schema)
        centroids_bc = spark.sparkContext.broadcast(
            centroids.toArrow().sort_by("vec_id")
        )
        return map_partitions(
            rows,
            lambda batches: _process_with_broadcast(
                batches, centroids_bc.value, make_handler
            ),
            schema,
        )

    def _meet(
        self,
        build_df: DataFrame,
        probe_df: DataFrame,
        make_handler: _HandlerFactory,
        schema: str,
    ) -> DataFrame:
        """Co-partition both sides by cell and stream the probes. Hot cells are salted across tasks."""
        num_salts = F.ceil(F.count("*") / self._settings.task_visits).alias("copies")
        salt_counts = materialize(probe_df.groupBy("cell").agg(num_salts))
        salt_counts = broadcast_if_small(salt_counts, salt_counts.count())
        salt_count = F.col("copies")
        replicated_build = skew_aware_join(
            build_df, salt_counts, "cell", "inner"
        ).withColumns(
            {
                "copy": F.explode(F.sequence(F.lit(0), salt_count - 1)),
                "visiting": F.lit(False),
            }
        )
        salted_probes = skew_aware_join(
            probe_df, salt_counts, "cell", "inner"
        ).withColumns(
            {
                "copy": F.pmod(F.xxhash64("vec_id", "embedding"), salt_count),
                "visiting": F.lit(True),
            }
        )
        combined = replicated_build.unionByName(salted_probes).withColumn(
            "site", F.xxhash64("cell", "copy")
        )
        ordered = repartition_for_parallelism(combined, "site").sortWithinPartitions(
            "site", "visiting", "vec_id"
        )
        return map_partitions(
            ordered,
            lambda batches: _process_copartitioned(batches, make_handler),
            schema,
        )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Keep the valid rows and assign one root ``cell`` per vector dimension."""
    vector = F.col("embedding")
    if rows.schema["embedding"].dataType.simpleString() != "array<float>":
        vector = vector.cast("array<double>")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return rows.where(is_valid).select(
        F.size(vector).cast("long").alias("cell"),
        F.col("vec_id").cast("long"),
        vector.alias("embedding"),
        F.lit(0).cast("float").alias("gap"),
    )


def _to_matrix(rows: pa.RecordBatch) -> np.ndarray:
    return rows["embedding"].flatten().to_numpy().reshape(rows.num_rows, -1)


def _runs(batches: Batches, *keys: str) -> Iterator[tuple[tuple, Batches]]:
    """Group batches that are sorted by ``keys``, yielding (key values, batches) for each group."""

    def slice_by_key() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
            starts = np.flatnonzero(
                np.any([run_start_mask(column) for column in columns], axis=0)
            )
            for start, length in zip(starts, np.diff(starts, append=batch.num_rows)):
                yield tuple(column[start] for column in columns), batch.slice(
                    start, length
                )

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(slice_by_key(), itemgetter(0))
    )


def _process_in_chunks(
    handler: Callable[[pa.RecordBatch], dict], batches: Batches
) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _MAX_ROWS_PER_CHUNK):
            yield handler(batch.slice(start, _MAX_ROWS_PER_CHUNK))


def _process_copartitioned(
    batches: Batches, make_handler: _HandlerFactory
) -> Iterator[dict]:
    handlers = {}
    for (salted_key, is_probe), group in _runs(batches, "site", "visiting"):
        if not is_probe:
            handlers = {salted_key: make_handler(pa.concat_batches(list(group)))}
        elif salted_key in handlers:
            yield from _process_in_chunks(handlers[salted_key], group)


def _process_with_broadcast(
    batches: Batches, build_table: pa.Table, make_handler: _HandlerFactory
) -> Iterator[dict]:
    for (cell,), group in _runs((batch.sort_by("cell") for batch in batches), "cell"):
        rows = build_table.filter(pc.equal(build_table["cell"], cell))
        if rows.num_rows:
            yield from _process_in_chunks(
                make_handler(pa.concat_batches(rows.to_batches())), group
            )


def _centroids(
    rows: DataFrame, oversized: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Fit centroids for each oversized cell. A centroid's ``vec_id`` is its child cell's id."""

    def fit_partition(batches: Batches) -> Iterator[dict]:
        for (cell, num_splits, inseparable), group in _runs(
            batches, "cell", "parts", "inseparable"
        ):
            sample = _to_matrix(pa.concat_batches(list(group)))
            # Rows that clustering failed to separate are spread across identical centroids.
            fitted = fit_centroids(sample, 1 if inseparable else num_splits)
            centroids = fitted.repeat(num_splits, axis=0) if inseparable else fitted
            count = len(centroids)
            yield {
                "cell": [cell] * count,
                "vec_id": np.arange(count),
                "embedding": [*centroids],
            }

    max_splits = (
        F.lit(settings.sample_values) / F.size("embedding") / _SAMPLES_PER_CENTROID
    )
    target_splits = 2 * F.col("count") / settings.shard_rows
    num_splits = F.greatest(F.ceil(F.least(target_splits, max_splits)), F.lit(2))
    sample_bucket = F.pmod(F.xxhash64("cell", "vec_id", "embedding"), F.col("count"))
    sample = (
        skew_aware_join(
            rows, broadcast_if_small(oversized, oversized.count()), "cell", "inner"
        )
        .where(sample_bucket < _SAMPLES_PER_CENTROID * num_splits)
        .select("cell", num_splits.alias("parts"), "inseparable", "embedding")
        .distinct()
    )
    by_cell = sample.repartition("cell").sortWithinPartitions("cell")
    fitted = map_partitions(
        by_cell, fit_partition, "cell long, vec_id long, embedding array<float>"
    )
    child_cell_columns = {
        "vec_id": F.xxhash64("cell", "vec_id"),
        "gap": F.lit(0).cast("float"),
    }
    return fitted.withColumns(child_cell_columns)


def _make_assignment_handler(k: int) -> _HandlerFactory:
    """Return a handler factory that assigns rows to their nearest centroid, breaking ties by hash."""

    def make_handler(centroids: pa.RecordBatch):
        def assign(rows: pa.RecordBatch) -> dict:
            row_indices = limit_duplicate_vectors(
                rows["vec_id"].to_numpy(), _to_matrix(rows), k + 1
            )
            rows = rows.take(row_indices)
            ids, cells = (
                x["vec_id"].to_numpy().view(np.uint64) for x in (rows, centroids)
            )
            tie_breakers = combine_hashes(
                ids[:, None] ^ cells, row_indices.view(np.uint64)[:, None]
            )
            is_nearest = (
                compute_centroid_gaps(_to_matrix(centroids), _to_matrix(rows)) == 0
            )
            assigned_cells = centroids["vec_id"].take(
                ((tie_breakers | 1) * is_nearest).argmax(axis=1)
            )
            return {
                "cell": assigned_cells,
                **{name: rows[name] for name in ("vec_id", "embedding", "gap")},
            }

        return assign

    return make_handler


def _make_routing_handler(reach: float) -> _HandlerFactory:
    """Return a handler factory that routes queries to every centroid with a gap up to ``reach``."""

    def make_handler(centroids: pa.RecordBatch):
        def route(queries: pa.RecordBatch) -> dict:
            gaps = compute_centroid_gaps(_to_matrix(centroids), _to_matrix(queries))
            rows, cells = np.nonzero(gaps <= reach)
            return {
                "cell": centroids["vec_id"].take(cells),
                **{name: queries[name].take(rows) for name in ("vec_id", "embedding")},
                "gap": np.maximum(gaps[rows, cells], queries["gap"].to_numpy()[rows]),
            }

        return route

    return make_handler


def _make_search_handler(reach: float, settings: SearchSettings) -> _HandlerFactory:
    """Return a handler factory that finds each query's nearest neighbours within a shard."""
    layout_cache: dict[int, ColumnBlocks] = {}

    def make_handler(rows: pa.RecordBatch):
        vectors = _to_matrix(rows)
        if (dim := vectors.shape[1]) not in layout_cache:
            layout_cache.clear()
            width = settings.block_columns
            significance = settings.significance
            layout_cache[dim] = ColumnBlocks.of(dim, width, significance, _SEED)
        ids = rows["vec_id"].to_numpy()
        shard = Shard(ids, vectors, layout_cache[dim], settings.k, settings.list_rows)

        def search(queries: pa.RecordBatch) -> dict:
            query_indices, neighbour_ids, scores, gaps = shard.search(
                queries["vec_id"].to_numpy(), _to_matrix(queries), reach
            )
            return {
                "query_id": queries["vec_id"].take(query_indices),
                "vec_id": neighbour_ids,
                "score": scores,
                "gap": np.maximum(gaps, queries["gap"].to_numpy()[query_indices]),
            }

        return search

    return make_handler
