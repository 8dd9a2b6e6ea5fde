"""Distributed k-nearest-neighbour search of texts against any number of labelled examples.

Each example belongs to one bounded-size shard with its own block-max index. The first shard holds
examples of every kind and is broadcast to all executors. The others stay in a table, and a text is
routed to one only if the shard's maximum weights could reach the text's current k-th cosine.

Toxic shards are searched first. A text that then has only clean neighbours is resolved, since
another clean example could only replace a clean one. The vote is therefore independent of the
sharding. The worst-case cost is the number of texts that resemble toxic examples times the number
of examples that could be as near.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperkite.llm.batches import (
    Batches,
    broadcast_model,
    to_list_array,
    map_batches,
    map_partitions,
    run_start_mask,
)
from paperkite.llm.block_max import BlockMaxIndex, SparseRows, get_top_terms
from paperkite.llm.telling_terms import Bags
from paperkite.operators.joins import broadcast_if_small, repartition_for_parallelism
from paperkite.operators.ordering import ordered_groups
from paperkite.session import materialize, get_shuffle_partitions

# Example kinds, in search order. Marked examples are clean but contain a discriminative term.
_TOXIC, _MARKED, _PLAIN = range(3)
_FIRST_SHARD = -1
_BOUND_TOLERANCE = 1e-9
_WEIGHTING_CHUNK_SIZE = 256
# A cell gets this many shards' worth of query postings, to amortize sending and indexing its shard.
_SHARDS_PER_CELL = 3

_COUNTS = ("terms_counted", "counts")
_OUTLINE = ("terms_outlined", "weights")
_VECTORS_SCHEMA = (
    "terms_counted array<int>, counts array<int>, size int,"
    " terms_outlined array<int>, weights array<double>"
)
_NEIGHBOURS_SCHEMA = (
    "neighbours array<struct<doc_id: long, toxic: boolean, cosine: double>>"
)

_BatchReader = Callable[[pa.RecordBatch], tuple[SparseRows, dict]]


class ExampleSearch:
    """Searches labelled examples, split into shards of about ``max_postings`` postings each.

    ``vocabulary`` provides term ``counts`` for bags of words and their ``weighted`` unit vectors.
    Its term ids cover the discriminative (``telling``) terms first, then the catch-all term that
    matches any word, then the individual words.
    """

    def __init__(
        self, examples: DataFrame, vocabulary: Broadcast, max_postings: int
    ) -> None:
        self._vocabulary = vocabulary
        self._max_postings = max_postings
        vectors = _vectorize_examples(examples, vocabulary)
        assignments = _places(vectors, max_postings)
        shards = broadcast_if_small(
            assignments.select("example", "shard"), assignments.count()
        )
        self._examples = vectors.join(shards, "example")
        self._maxima = _compute_shard_max_weights(
            assignments, len(vocabulary.value.telling) + 2
        )

    def nearest(
        self,
        texts: DataFrame,
        k: int,
        read_batch: _BatchReader,
        schema: str,
        exhaustive: bool = False,
    ) -> DataFrame:
        """Return each text's k ``neighbours``, nearest first, breaking ties by smaller id.

        ``texts`` must have a ``left_out`` column holding null or the id of an example to exclude.
        ``read_batch`` returns a batch's term counts and the extra columns described by ``schema``.
        If all neighbours are clean, they rank ahead of every toxic example, but are guaranteed to
        be the nearest clean ones only if the search is ``exhaustive``. The result depends only on
        materialized tables.
        """
        initial = self._search_first(texts, k, read_batch, schema, exhaustive)
        unresolved = initial.where("size > 0")
        top_k = unresolved.select("row", "neighbours")
        for kind in sorted(self._maxima):
            needs_search = F.array_contains("neighbours.toxic", True) | (
                exhaustive or kind == _TOXIC
            )
            queries = top_k.where(needs_search).join(
                unresolved.select("row", "size", *_OUTLINE), "row"
            )
            routes = _route_queries(queries, self._maxima[kind], k)
            (num_probes,) = routes.agg(F.sum(F.size("shards"))).first()
            if not num_probes:
                continue
            routed = unresolved.drop("size").join(
                broadcast_if_small(routes, num_probes), "row"
            )
            hits = [
                self._search_wave(routed, kind, cell_counts, k)
                for cell_counts in self._waves(routes, kind)
            ]
            top_k = _merged([top_k, *hits], k)
        resolved = unresolved.drop("neighbours").join(top_k, "row")
        result = initial.where("size = 0").unionByName(resolved)
        return result.drop("row", "left_out", "size", *_COUNTS, *_OUTLINE)

    def _search_first(
        self,
        texts: DataFrame,
        k: int,
        read_batch: _BatchReader,
        schema: str,
        exhaustive: bool,
    ) -> DataFrame:
        """Search the first shard for every text, retaining vectors only for unresolved texts."""
        spark = texts.sparkSession
        vocabulary = self._vocabulary
        max_weights = self._maxima
        examples = self._examples.where(F.col("shard") == _FIRST_SHARD)
        examples = examples.select("doc_id", "toxic", *_COUNTS)
        first_shard = broadcast_model(
            spark, _Shard(examples.toArrow(), vocabulary.value.weighted)
        )
        # Otherwise Arrow holds on to the example vectors' memory for the lifetime of the driver.
        pa.default_memory_pool().release_unused()

        def search_batch(batch: pa.RecordBatch) -> dict:
            counts, extra_columns = read_batch(batch)
            vectors = vocabulary.value.weighted(counts)
            neighbours = first_shard.value.nearest(
                vectors, batch["left_out"], np.zeros(counts.count), k
            )
            bound_vectors = _build_bound_vectors(vectors, len(vocabulary.value.telling))
            thresholds, unresolved = _summarize_neighbours(neighbours, k)
            if _TOXIC in max_weights:
                unresolved |= _candidate_shard_mask(
                    bound_vectors, thresholds, max_weights[_TOXIC]
                ).any(axis=1)
            unresolved = (unresolved | exhaustive) & bool(max_weights)
            unresolved_vectors = (
                matrix.where(unresolved[matrix.rows])
                for matrix in (counts, bound_vectors)
            )
            results = {"left_out": batch["left_out"], "neighbours": neighbours}
            return {**extra_columns, **results, **_pack_vectors(*unresolved_vectors)}

        schema = f"{schema}, left_out long, {_NEIGHBOURS_SCHEMA}, {_VECTORS_SCHEMA}"
        try:
            hits = map_batches(texts, search_batch, schema)
            return materialize(hits.withColumn("row", F.monotonically_increasing_id()))
        finally:
            first_shard.destroy()

    def _waves(self, routes: DataFrame, kind: int) -> list[list[int]]:
        """Split the search into waves to bound the shuffle size.

        Returns, for each wave, the number of cells that each shard's queries are spread across.
        """
        cell_counts = np.zeros(len(self._maxima[kind]), int)
        probes = routes.select(F.explode("shards").alias("shard"), "size")
        for shard, postings in probes.groupBy("shard").sum("size").collect():
            cell_counts[shard] = -(-postings // (_SHARDS_PER_CELL * self._max_postings))
        shard_count = sum(map(len, self._maxima.values()))
        waves = np.cumsum(cell_counts) // (
            shard_count + get_shuffle_partitions(routes.sparkSession)
        )
        return [
            (cell_counts * (waves == wave)).tolist()
            for wave in np.unique(waves[cell_counts > 0])
        ]

    def _search_wave(
        self, routed: DataFrame, kind: int, cell_counts: list[int], k: int
    ) -> DataFrame:
        """Search one wave's shards for neighbours whose cosine is at least the query's ``floor``.

        A cell is a unit of work: one shard and a subset of the queries routed to it.
        """
        vocabulary = self._vocabulary
        num_cells = F.lit(cell_counts)[F.col("shard")]
        examples = (
            self._examples.where(F.col("kind") == kind)
            .where(F.col("shard").isin(np.flatnonzero(cell_counts).tolist()))
            .select("shard", "doc_id", "toxic", *_COUNTS)
            .withColumn("part", F.explode(F.sequence(F.lit(0), num_cells - 1)))
        )
        queries = (
            routed.select(
                F.explode("shards").alias("shard"), "row", "left_out", "floor", *_COUNTS
            )
            .where(num_cells > 0)
            .withColumn("part", F.pmod(F.hash("row"), num_cells))
        )
        combined = (
            examples.unionByName(queries, allowMissingColumns=True)
            .withColumn(
                "cell", F.col("shard").cast("long") * max(cell_counts) + F.col("part")
            )
            .withColumn("step", 2 * F.col("cell") + F.isnotnull("row").cast("long"))
        )

        def search_partition(batches: Batches) -> Iterator[dict]:
            apply_weights = vocabulary.value.weighted
            shard = None
            for step, group in groupby(_split_batches_by_step(batches), itemgetter(0)):
                step_batches = map(itemgetter(1), group)
                if step % 2 == 0:
                    del shard
                    shard = _Shard(pa.Table.from_batches(step_batches), apply_weights)
                    continue
                for batch in step_batches:
                    vectors = apply_weights(_unpack_vectors(batch, _COUNTS))
                    thresholds = batch["floor"].to_numpy()
                    neighbours = shard.nearest(
                        vectors, batch["left_out"], thresholds, k
                    )
                    yield {"row": batch["row"], "neighbours": neighbours}

        by_cell = repartition_for_parallelism(combined, "cell").sortWithinPartitions(
            "step"
        )
        hits = map_partitions(
            by_cell, search_partition, f"row long, {_NEIGHBOURS_SCHEMA}"
        )
        return materialize(hits.where(F.size("neighbours") > 0))


class _Shard:
    """A block-max index over one shard's examples, sorted by id."""

    def __init__(
        self, examples: pa.Table, apply_weights: Callable[[SparseRows], SparseRows]
    ) -> None:
        examples = examples.sort_by("doc_id")
        self._ids = examples["doc_id"].to_numpy()
        self._toxic = examples["toxic"].to_numpy()
        chunks = (
            _unpack_vectors(batch, _COUNTS)
            for batch in examples.to_batches(_WEIGHTING_CHUNK_SIZE)
        )
        weights = np.concatenate(
            [[], *(apply_weights(chunk).values for chunk in chunks)]
        )
        self._index = BlockMaxIndex(
            replace(_unpack_vectors(examples, _COUNTS), values=weights)
        )

    def nearest(
        self,
        vectors: SparseRows,
        excluded_ids: pa.Array,
        thresholds: np.ndarray,
        k: int,
    ) -> pa.ListArray:
        indices, cosines = self._index.nearest(vectors, k + 1)
        ids = np.append(self._ids, 0)[indices]
        is_excluded = ids == excluded_ids.fill_null(0).to_numpy()[:, None]
        is_excluded &= excluded_ids.is_valid().to_numpy(zero_copy_only=False)[:, None]
        keep_mask = (indices >= 0) & ~is_excluded & (cosines >= thresholds[:, None])
        keep_mask &= np.cumsum(keep_mask, axis=1) <= k
        fields = ids[keep_mask], self._toxic[indices[keep_mask]], cosines[keep_mask]
        neighbours = pa.StructArray.from_arrays(fields, ["doc_id", "toxic", "cosine"])
        return to_list_array(neighbours, keep_mask.sum(axis=1))


def _vectorize_examples(examples: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Return the vectors, kind and top first-field term of each example that contains words."""

    def vectorize_batch(batch: pa.RecordBatch) -> dict:
        catch_all_term = len(vocabulary.value.telling)
        counts = vocabulary.value.counts(Bags.of(batch["text"]))
        bound_vectors = _build_bound_vectors(
            vocabulary.value.weighted(counts), catch_all_term
        )
        top_terms, top_weights = get_top_terms(
            bound_vectors.where(bound_vectors.terms <= catch_all_term)
        )
        kinds = np.full(counts.count, _PLAIN)
        kinds[bound_vectors.rows[bound_vectors.terms < catch_all_term]] = _MARKED
        kinds[batch["toxic"].to_numpy(zero_copy_only=False)] = _TOXIC
        sort_keys = {
            "kind": kinds,
            "lead": top_terms,
            "lead_weight": top_weights.round(6),
        }
        labels = {name: batch[name] for name in ("doc_id", "toxic")}
        return {**labels, **sort_keys, **_pack_vectors(counts, bound_vectors)}

    schema = "doc_id long, toxic boolean, kind int, lead int, lead_weight double"
    vectors = map_batches(
        examples, vectorize_batch, f"{schema}, {_VECTORS_SCHEMA}"
    ).where("size > 0")
    return materialize(vectors.withColumn("example", F.monotonically_increasing_id()))


def _places(vectors: DataFrame, max_postings: int) -> DataFrame:
    """Assign each example to a shard within its kind, co-locating similar examples.

    The first shard takes the same fraction of every kind. It starts with the examples that give the
    catch-all term the most weight, as these are nearest to texts without discriminative terms.
    """
    postings_by_kind = np.zeros(_PLAIN + 1)
    for kind, postings in vectors.groupBy("kind").sum("size").collect():
        postings_by_kind[kind] = postings
    quotas = np.floor(
        postings_by_kind * min(1, max_postings / max(postings_by_kind.sum(), 1))
    )
    sort_keys = [-F.col("lead"), -F.col("lead_weight"), F.xxhash64("doc_id"), "example"]
    ordered = ordered_groups(vectors.drop(*_COUNTS), ["kind"], sort_keys).running_sum(
        "size", "end"
    )
    overflow = F.col("end") - F.lit(quotas.tolist())[F.col("kind")]
    shard = F.when(overflow > 0, F.ceil(overflow / max_postings) - 1).otherwise(
        _FIRST_SHARD
    )
    columns = "example", "kind", shard.cast("int").alias("shard"), *_OUTLINE
    return materialize(ordered.rows.select(*columns))


def _compute_shard_max_weights(
    assignments: DataFrame, num_terms: int
) -> dict[int, np.ndarray]:
    """Return the maximum bound-vector weight by shard and term for each kind with its own shards."""
    table = (
        assignments.where(F.col("shard") != _FIRST_SHARD)
        .select(
            "kind", "shard", F.inline(F.arrays_zip(*_OUTLINE)).alias("term", "weight")
        )
        .groupBy("kind", "shard", "term")
        .max("weight")
        .toArrow()
    )
    kinds, shards, terms, weights = (column.to_numpy() for column in table.columns)
    max_weights = {}
    for kind in np.unique(kinds).tolist():
        kind_mask = kinds == kind
        max_weights[kind] = np.zeros((shards[kind_mask].max() + 1, num_terms))
        max_weights[kind][shards[kind_mask], terms[kind_mask]] = weights[kind_mask]
    return max_weights


def _route_queries(queries: DataFrame, max_weights: np.ndarray, k: int) -> DataFrame:
    """Return the queries with ``shards`` to search, and their current k-th cosine as ``floor``."""

    def route_batch(batch: pa.RecordBatch) -> dict:
        thresholds, _ = _summarize_neighbours(batch["neighbours"], k)
        shard_mask = _candidate_shard_mask(
            _unpack_vectors(batch, _OUTLINE), thresholds, max_weights
        )
        shards = to_list_array(np.nonzero(shard_mask)[1], shard_mask.sum(axis=1))
        return {
            "row": batch["row"],
            "size": batch["size"],
            "floor": thresholds,
            "shards": shards,
        }

    routes = map_batches(
        queries, route_batch, "row long, size int, floor double, shards array<int>"
    )
    return materialize(routes.where(F.size("shards") > 0))


def _merged(dfs: list[DataFrame], k: int) -> DataFrame:
    """Merge each row's neighbour lists across ``dfs`` and keep the k nearest."""
    candidates = F.transform(
        F.flatten(F.collect_list("neighbours")),
        lambda hit: F.struct(
            (-hit["cosine"]).alias("distance"), hit.alias("neighbour")
        ),
    )
    nearest = F.slice(F.sort_array(candidates), 1, k)["neighbour"].alias("neighbours")
    return materialize(reduce(DataFrame.unionByName, dfs).groupBy("row").agg(nearest))


def _build_bound_vectors(vectors: SparseRows, catch_all_term: int) -> SparseRows:
    """Keep each vector's first field and collapse the second into its L2 norm.

    The first field holds the discriminative and catch-all terms, and the second holds the words.
    The dot product of two bound vectors is an upper bound on the cosine of the originals.
    """
    in_first_field = vectors.terms <= catch_all_term
    num_rows = vectors.count
    norms = np.sqrt(
        np.bincount(vectors.rows, vectors.values**2 * ~in_first_field, num_rows)
    )
    rows = np.r_[vectors.rows[in_first_field], np.arange(num_rows)]
    terms = np.r_[vectors.terms[in_first_field], np.full(num_rows, catch_all_term + 1)]
    bound_vectors = SparseRows(
        num_rows, rows, terms, np.r_[vectors.values[in_first_field], norms]
    )
    return bound_vectors.where(np.argsort(rows, kind="stable"))


def _candidate_shard_mask(
    bound_vectors: SparseRows, thresholds: np.ndarray, max_weights: np.ndarray
) -> np.ndarray:
    """Return a query-by-shard mask of the shards that could reach each query's cosine threshold."""
    min_scores = np.maximum(thresholds - _BOUND_TOLERANCE, _BOUND_TOLERANCE)
    products = (
        bound_vectors.values * shard_max[bound_vectors.terms]
        for shard_max in max_weights
    )
    return np.array(
        [
            np.bincount(bound_vectors.rows, product, bound_vectors.count) >= min_scores
            for product in products
        ]
    ).T


def _summarize_neighbours(
    neighbours: pa.ListArray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's k-th cosine (0 with fewer than k neighbours) and whether any is toxic."""
    sizes = neighbours.value_lengths().to_numpy()
    flattened = neighbours.flatten()
    thresholds = np.zeros(len(sizes))
    any_toxic = np.zeros(len(sizes), bool)
    thresholds[sizes == k] = flattened.field("cosine").to_numpy()[
        np.cumsum(sizes)[sizes == k] - 1
    ]
    is_toxic = flattened.field("toxic").to_numpy(zero_copy_only=False)
    any_toxic[np.repeat(np.arange(len(sizes)), sizes)[is_toxic]] = True
    return thresholds, any_toxic


def _split_batches_by_step(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        steps = batch["step"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(steps)).tolist(), len(steps)]
        ):
            yield steps[start], batch.slice(start, end - start)


def _pack_vectors(counts: SparseRows, bound_vectors: SparseRows) -> dict:
    columns = {"size": np.bincount(counts.rows, minlength=counts.count)}
    for column_names, vectors in ((_COUNTS, counts), (_OUTLINE, bound_vectors)):
        sizes = np.bincount(vectors.rows, minlength=vectors.count)
        columns.update(
            zip(
                column_names,
                (
                    to_list_array(vectors.terms, sizes),
                    to_list_array(vectors.values, sizes),
                ),
            )
        )
    return columns


def _unpack_vectors(
    packed: pa.RecordBatch | pa.Table, column_names: tuple[str, str]
) -> SparseRows:
    sizes = pc.list_value_length(packed[column_names[0]]).to_numpy()
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    entries = (pc.list_flatten(packed[name]).to_numpy() for name in column_names)
    return SparseRows(len(sizes), rows, *entries)
