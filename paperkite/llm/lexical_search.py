"""Exact BM25 ranking of a corpus against a table of queries, using integer scores.

The corpus is read once and never shuffled. Each task splits its documents into shards and stores
posting bitmaps for the terms that any query may use. Document frequencies are aggregated from those
shards. Queries then run against all shards in blocks of bounded size: ``presence_masks`` finds each
task's top documents, which are merged into the final ranking. Frequent terms and large groups of
duplicates therefore cause no task skew. Terms are compared by their 64-bit hashes.

Without pruning, every task would find and emit k documents per query. Shards are therefore searched
in *waves* of increasing size, each using the k-th scores from earlier waves as thresholds. In a
large corpus, nearly all tasks then prune most masks without splitting them and emit nothing.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperkite.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    map_partitions,
    create_empty_df,
    sum_arrays,
)
from paperkite.llm.documents import texts_of, sanitize_text
from paperkite.llm.presence_masks import TopKCollector, Shard, TermBitmaps
from paperkite.llm.words import ASCII_WORD_BYTES, Words, count_pairs
from paperkite.operators.joins import skew_aware_join
from paperkite.operators.selection import first_per_group
from paperkite.session import keeping_only_result, materialize

_SHARD_SCHEMA = (
    "ids array<long>, lengths array<long>, n_terms long, holders array<int>, terms array<long>,"
    " word_counts array<int>, places array<int>, words array<long>, counts array<int>"
)
_RANKING_SCHEMA = "item_id long, rank int, doc_id long, score long"
_HIT_SCHEMA = "item_id long, doc_id long, score long"

# A term is indexed if it hashes to the same filter bit as some query term. Having more distinct
# query terms than bits makes the index larger but does not affect results.
_FILTER_BITS = 1 << 22
# Number of salt buckets used to pre-merge a query's hits, since every corpus task emits some.
_MERGE_PARTS = 256


@dataclass(frozen=True)
class RankSettings:
    """Ranking size, BM25 parameters (k1 in tenths, b in percent) and memory limits.

    A shard is flushed on reaching ``shard_documents`` documents or ``shard_postings`` term-document
    pairs. Queries are broadcast in blocks of about ``block_terms`` terms, and each block scans the
    shards once. The first wave covers ``wave_growth`` corpus partitions, and each later wave
    multiplies the total searched by that factor. Neither the limits nor the waves affect results.
    """

    k: int = 50
    k1_tenths: int = 20
    b_percent: int = 50
    shard_documents: int = 8192
    shard_postings: int = 1 << 20
    block_terms: int = 1 << 19
    wave_growth: int = 128

    def __post_init__(self) -> None:
        if self.k < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(f"impossible settings: {self}")
        if self.wave_growth < 2:
            raise ValueError("waves must at least double")

    def waves(self, num_partitions: int) -> Iterator[tuple[int, int]]:
        """Yield the inclusive partition range of each wave."""
        start, end = 0, self.wave_growth
        while start < num_partitions:
            yield start, end - 1
            start, end = end, end * self.wave_growth


@keeping_only_result
def rank_documents(
    docs: DataFrame, items: DataFrame, settings: RankSettings = RankSettings()
) -> DataFrame:
    """Return each item's top k documents as ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    ``items`` has ``item_id`` and ``text`` columns. Terms are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. Texts may be any length. Given N documents with L
    terms in total, a term with document frequency df has weight
    ``floor(1000 ln((2N + 2) / (2df + 1)))``. If it occurs tf times in a document of n terms, it
    contributes its weight times ``10^9 tf div (1000 tf + k1 m)``, where
    ``m = 100 - b + b n N div L``. Each distinct term of an item counts once.

    Only positive scores are returned, so a null text or one without terms never matches on either
    side. Ties are broken by ascending ``doc_id``, nulls last. Rows of ``docs`` are not deduplicated.
    Rows of ``items`` with the same ID, including null, form one item with the union of their terms.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    item_terms = materialize(_extract_item_terms(items))
    shards = materialize(
        _build_shards(texts_of(docs), _build_term_filter(item_terms), settings)
    )
    totals = shards.agg(
        F.sum(F.size("lengths")), F.sum("n_terms"), F.max("partition") + 1
    ).first()
    corpus = _CorpusStats(*(total or 0 for total in totals), settings)
    weighted_terms = materialize(
        skew_aware_join(item_terms, _weights(shards, corpus.documents), "term", "inner")
    )
    num_blocks = math.ceil(weighted_terms.count() / settings.block_terms)
    rankings = [
        _rank_in_waves(
            shards,
            weighted_terms.where(F.pmod(F.xxhash64("item_id"), num_blocks) == block_id),
            corpus,
        )
        for block_id in range(num_blocks)
    ]
    return reduce(
        DataFrame.union, rankings, create_empty_df(docs.sparkSession, _RANKING_SCHEMA)
    )


@dataclass(frozen=True)
class _CorpusStats:
    """Counts of the corpus's non-empty documents, total terms and partitions."""

    documents: int
    terms: int
    partitions: int
    settings: RankSettings

    def impacts(
        self, lengths: list[int], term_freqs: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute a unit-weight term's BM25 score from document lengths and term frequencies."""
        k1 = self.settings.k1_tenths
        b = self.settings.b_percent
        norms = np.array(
            [100 - b + b * n * self.documents // self.terms for n in lengths]
        )
        return 10**9 * term_freqs // (1000 * term_freqs + k1 * norms[rows])


def _terms(texts: pa.Array) -> Words:
    encoded = texts.cast(pa.binary()).to_pylist()
    return Words.of([text.translate(ASCII_WORD_BYTES) for text in encoded])


def _extract_item_terms(items: DataFrame) -> DataFrame:
    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        words = _terms(batch["text"])
        return {
            "item_id": batch["item_id"].take(words.rows),
            "term": words.hashes.view(np.int64),
        }

    texts = items.select(F.col("item_id").cast("long"), sanitize_text().alias("text"))
    return map_batches(texts, tokenize_batch, "item_id long, term long").distinct()


def _build_term_filter(item_terms: DataFrame) -> np.ndarray:
    """Build a packed bitset of the hash buckets that contain a query term."""

    def mark_buckets(buckets: np.ndarray, batch: pa.RecordBatch) -> None:
        buckets[batch["term"].to_numpy() % _FILTER_BITS] = 1

    return np.packbits(
        sum_arrays(item_terms.select("term"), mark_buckets, (_FILTER_BITS,), np.uint8)
        > 0
    )


class _ShardBuilder:
    """Accumulates the documents and postings of a task's current shard."""

    def __init__(self) -> None:
        self._ids: list[pa.Array] = []
        self._lengths: list[np.ndarray] = []
        self._postings: list[tuple[np.ndarray, ...]] = []
        self.documents = self.postings = 0

    def add(self, batch: pa.RecordBatch, term_mask: np.ndarray) -> None:
        words = _terms(batch["text"])
        hashes = words.hashes.view(np.int64)
        lengths = words.lengths[words.lengths > 0]
        is_indexed = term_mask[hashes & (_FILTER_BITS - 1)]
        doc_indices = np.repeat(np.arange(len(lengths)), lengths)[is_indexed]
        encoded = pa.array(hashes[is_indexed]).dictionary_encode()
        rows, term_indices, term_freqs = count_pairs(
            doc_indices, encoded.indices.to_numpy()
        )
        self._postings.append(
            (
                encoded.dictionary.to_numpy()[term_indices],
                rows + self.documents,
                term_freqs,
            )
        )
        self._ids.append(batch["doc_id"].filter(words.lengths > 0))
        self._lengths.append(lengths)
        self.documents += len(lengths)
        self.postings += len(rows)

    def row(self) -> dict:
        bitmaps = TermBitmaps.of(*map(np.concatenate, zip(*self._postings)))
        lengths = np.concatenate(self._lengths)
        arrays = {"ids": pa.concat_arrays(self._ids), "lengths": lengths}
        arrays |= {"holders": bitmaps.holders, **vars(bitmaps)}
        columns = {
            name: to_list_array(values, np.array([len(values)]))
            for name, values in arrays.items()
        }
        return columns | {"n_terms": [lengths.sum()]}


def _build_shards(
    texts: DataFrame, term_filter: np.ndarray, settings: RankSettings
) -> DataFrame:
    """Index the non-empty documents, returning one row per shard with its ``partition`` ID."""

    def index_partition(batches: Batches) -> Iterator[dict]:
        term_mask = np.unpackbits(term_filter).view(bool)
        builder = _ShardBuilder()
        for batch in batches:
            for start in range(0, batch.num_rows, settings.shard_documents):
                builder.add(batch.slice(start, settings.shard_documents), term_mask)
                if (
                    builder.documents >= settings.shard_documents
                    or builder.postings >= settings.shard_postings
                ):
                    yield builder.row()
                    builder = _ShardBuilder()
        if builder.documents:
            yield builder.row()

    return map_partitions(texts, index_partition, _SHARD_SCHEMA).withColumn(
        "partition", F.spark_partition_id()
    )


def _weights(shards: DataFrame, num_docs: int) -> DataFrame:
    """Compute the IDF ``weight`` of each indexed ``term``, keeping only positive weights."""
    idf_ratio = F.lit(2.0 * num_docs + 2) / (2 * F.sum("holders") + 1)
    return (
        shards.select(F.inline(F.arrays_zip("terms", "holders")))
        .groupBy(F.col("terms").alias("term"))
        .agg(F.floor(1000 * F.ln(idf_ratio)).alias("weight"))
        .where("weight > 0")
    )


def _rank_in_waves(
    shards: DataFrame, block: DataFrame, corpus: _CorpusStats
) -> DataFrame:
    """Rank documents for one block of items. A later document may still tie with the k-th score."""
    term_weights = F.sort_array(F.collect_list(F.struct("term", "weight")))
    terms_by_item = block.groupBy("item_id").agg(term_weights.alias("listed"))
    ranked = create_empty_df(shards.sparkSession, _RANKING_SCHEMA)
    k = corpus.settings.k
    for wave in corpus.settings.waves(corpus.partitions):
        with_kth_score = skew_aware_join(
            terms_by_item, ranked.where(F.col("rank") == k), "item_id", nulls_match=True
        )
        min_score = F.coalesce("score", F.lit(1)).alias("least")
        items = with_kth_score.select(
            "item_id", "listed.term", "listed.weight", min_score
        )
        hits = _search(
            shards.where(F.col("partition").between(*wave)), items.toArrow(), corpus
        )
        ranked = materialize(_rank_top_k(hits.union(ranked.drop("rank")), k))
    return ranked


def _search(shards: DataFrame, block: pa.Table, corpus: _CorpusStats) -> DataFrame:
    """Return each task's top documents for a block of items, with ``least`` as the minimum score."""
    broadcast_block = shards.sparkSession.sparkContext.broadcast(block)

    def search_partition(batches: Batches) -> Iterator[dict]:
        items = broadcast_block.value
        queries = list(zip(items["term"].to_numpy(), items["weight"].to_numpy()))
        collectors = [
            TopKCollector(corpus.settings.k, min_score)
            for min_score in items["least"].to_pylist()
        ]
        for batch in batches:
            for row in range(batch.num_rows):
                shard = _load_shard(batch.slice(row, 1), corpus)
                for (terms, weights), collector in zip(queries, collectors):
                    shard.search(terms, weights, collector)
        if collectors:
            item_indices = np.repeat(
                np.arange(len(collectors)),
                [len(collector.ids) for collector in collectors],
            )
            results = zip(
                *(
                    (collector.ids, collector.nameless, collector.scores)
                    for collector in collectors
                )
            )
            ids, null_id_mask, scores = map(np.concatenate, results)
            yield {
                "item_id": items["item_id"].combine_chunks().take(item_indices),
                "doc_id": pa.array(ids, mask=null_id_mask),
                "score": scores,
            }

    try:
        return materialize(
            map_partitions(
                shards.where(F.size("terms") > 0), search_partition, _HIT_SCHEMA
            )
        )
    finally:
        broadcast_block.destroy()


def _load_shard(row: pa.RecordBatch, corpus: _CorpusStats) -> Shard:
    bitmaps = TermBitmaps(
        *(row[field.name].flatten().to_numpy() for field in fields(TermBitmaps))
    )
    ids = row["ids"].flatten()
    impact_fn = partial(corpus.impacts, row["lengths"][0].as_py())
    null_id_mask = ids.is_null().to_numpy(zero_copy_only=False)
    return Shard(bitmaps, ids.fill_null(0).to_numpy(), null_id_mask, impact_fn)


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    order = [-F.col("score"), F.isnull("doc_id"), "doc_id"]
    salted = hits.withColumn("part", F.pmod(F.xxhash64("doc_id"), _MERGE_PARTS))
    partial_top_k = first_per_group(salted, ["item_id", "part"], order, k).select(
        hits.columns
    )
    ranked = first_per_group(partial_top_k, ["item_id"], order, k, "rank")
    return ranked.select("item_id", "rank", "doc_id", "score")
