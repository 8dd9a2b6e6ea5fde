"""k-NN toxicity scoring that returns the nearest labelled examples as evidence.

Each text is a TF-IDF vector with two fields, using document frequencies from the entire corpus.
The lexical field covers the full vocabulary of the examples. Toxicity often depends on only a few
words, which topic words would outweigh in that field. The second field therefore repeats the terms
from ``select_discriminative_terms`` and adds a word-count term, without which cosine similarity
could not distinguish one toxic word from a mostly toxic text. Each field contributes a fixed share
of the vector's norm.

Every text with words is searched against block-max indexes of all examples, and its exact nearest
neighbours by cosine similarity cast a similarity-weighted vote. Platt scaling, fitted on the
leave-one-out votes of all examples, converts the vote to a probability.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.llm.batches import (
    broadcast_model,
    to_list_array,
    map_batches,
    sum_arrays,
)
from paperkite.llm.block_max import SparseRows
from paperkite.llm.documents import (
    TEXT_KEY,
    TEXT_KEY_SCHEMA,
    select_keyed_texts,
    texts_of,
    anti_join_keys,
)
from paperkite.llm.example_search import ExampleSearch
from paperkite.llm.telling_terms import Bags, select_discriminative_terms
from paperkite.llm.words import (
    count_pairs,
    compute_minhash_signatures,
    build_shingle_sets,
    sorted_distinct,
    tokenize_on_whitespace,
)
from paperkite.operators.joins import broadcast_if_small
from paperkite.session import keeping_only_result, materialize

REJECT_THRESHOLD = 0.3
# Share of the cosine similarity contributed by the full-vocabulary field.
LEXICAL_WEIGHT = 0.25

_COPY_SHINGLE_WORDS, _COPY_MIN_HASHES = 5, 4
# Added to the vote's denominator so that a few low-similarity neighbours have little effect.
_VOTE_SMOOTHING = 0.5
_VOTE_BINS = 1000


@dataclass(frozen=True)
class ToxicitySettings:
    """Search size limits. All labelled documents are used unless ``max_examples`` is set.

    Examples are indexed in shards of about ``max_postings`` postings; sharding does not affect
    scores. If all of a text's neighbours are non-toxic, its evidence is nearer than any toxic
    example, but other shards may contain nearer non-toxic ones. ``nearest_evidence`` finds those
    too, at the cost of comparing most texts with most examples. If the examples have more than
    ``max_words`` distinct words, they are hashed into that many buckets; no word is dropped.
    """

    neighbours: int = 10
    evidence: int = 3
    max_examples: int | None = None
    max_postings: int = 1_500_000
    max_words: int = 1 << 21
    nearest_evidence: bool = False


@keeping_only_result
def labelled_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``toxic`` for the labelled documents.

    Null ids and labels are ignored, and a document with several labels is toxic if any is toxic.
    Near-duplicates are deduplicated, or all their words would appear to predict their label.
    """
    doc_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.bool_or("toxic").alias("toxic"))
    )
    if settings.max_examples is not None:
        doc_labels = doc_labels.orderBy(F.xxhash64("doc_id")).limit(
            settings.max_examples
        )
    label_count = doc_labels.count()
    labelled = texts_of(docs).join(
        broadcast_if_small(doc_labels, label_count), "doc_id"
    )
    examples = materialize(
        labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )
    signatures = map_batches(
        examples, _compute_minhashes, "doc_id long, toxic boolean, hashes array<long>"
    )
    bucket_min_ids = (
        signatures.select(
            "doc_id", "toxic", F.posexplode("hashes").alias("draw", "hash")
        )
        .groupBy("toxic", "draw", "hash")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    canonical_ids = (
        bucket_min_ids.groupBy("doc_id")
        .count()
        .where(F.col("count") == _COPY_MIN_HASHES)
    )
    return examples.join(
        broadcast_if_small(canonical_ids, label_count), "doc_id", "semi"
    )


def _compute_minhashes(batch: pa.RecordBatch) -> dict:
    shingle_sets = build_shingle_sets(
        tokenize_on_whitespace(batch["text"]), _COPY_SHINGLE_WORDS
    )
    hashes = list(compute_minhash_signatures(shingle_sets, _COPY_MIN_HASHES))
    return {"doc_id": batch["doc_id"], "toxic": batch["toxic"], "hashes": hashes}


@keeping_only_result
def score_toxicity(
    docs: DataFrame,
    examples: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Return each row's key, ``n_words``, a ``score`` from 0 to 1, ``terms`` and ``evidence``.

    ``examples`` must come from ``labelled_examples``. ``terms`` lists the text's discriminative
    terms by descending weight. ``evidence`` lists its nearest examples (see ``ToxicitySettings``),
    with ties broken by the smaller id. The score uses the full text, regardless of length, and no
    other column. A null or wordless text has no neighbours and scores the same as one with only
    non-toxic neighbours. Without examples, every score is 0. Null ids and duplicate rows are
    scored, other columns are ignored, and empty input returns no rows.
    """
    texts = select_keyed_texts(docs)
    vocabulary = broadcast_model(
        docs.sparkSession, _fit_vocabulary(texts, examples, settings)
    )
    calibration_texts = examples.select(
        "text", "toxic", F.col("doc_id").alias("left_out")
    )

    def featurize(batch: pa.RecordBatch) -> tuple[SparseRows, dict]:
        model = vocabulary.value
        bags = Bags.of(batch["text"])
        counts = model.counts(bags)
        # Leave-one-out: score each example as if it were excluded from term selection and indexing.
        is_toxic = batch["toxic"].fill_null(False).to_numpy(zero_copy_only=False)
        if is_toxic.any():
            counts = counts.where(
                ~(is_toxic[counts.rows] & np.isin(counts.terms, model.frail_terms))
            )
        columns = {name: batch[name] for name in (*TEXT_KEY, "toxic")}
        return counts, {
            **columns,
            "n_words": bags.lengths,
            "terms": model.spelt(counts),
        }

    try:
        with_neighbours = ExampleSearch(
            examples, vocabulary, settings.max_postings
        ).nearest(
            texts.unionByName(calibration_texts, allowMissingColumns=True),
            settings.neighbours,
            featurize,
            f"{TEXT_KEY_SCHEMA}, toxic boolean, n_words long, terms array<string>",
            settings.nearest_evidence,
        )
    finally:
        vocabulary.destroy()
    with_votes = with_neighbours.withColumn(
        "vote", _weighted_knn_vote(F.col("neighbours"))
    )
    intercept, slope = _fit_platt_scaling(with_votes.where(F.isnotnull("toxic")))
    return with_votes.where(F.isnull("toxic")).select(
        *TEXT_KEY,
        "n_words",
        ((1 + F.tanh((intercept + slope * F.col("vote")) / 2)) / 2).alias("score"),
        "terms",
        F.slice("neighbours", 1, settings.evidence).alias("evidence"),
    )


def drop_toxic(
    docs: DataFrame,
    examples: DataFrame,
    threshold: float = REJECT_THRESHOLD,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Return the rows that score below ``threshold`` or have no words, preserving all columns."""
    scores = score_toxicity(docs, examples, settings).where("n_words > 0")
    return anti_join_keys(docs, scores.where(F.col("score") >= threshold))


@dataclass(frozen=True)
class _Vocabulary:
    """Term index: discriminative terms (``telling``), the word-count term, then sorted word hashes.

    ``frail_terms`` are the terms whose selection depends on a single example. If ``modulus`` is
    set, words whose hashes are equal modulo that value share a term.
    """

    telling: pa.Array
    frail_terms: np.ndarray
    words: np.ndarray
    modulus: int | None
    idf: np.ndarray | None = None

    @property
    def size(self) -> int:
        return len(self.telling) + 1 + len(self.words)

    def counts(self, bags: Bags) -> SparseRows:
        hashes = bags.hashes()
        word_count_term = len(self.telling)
        lengths = bags.lengths
        if self.modulus:
            hashes %= self.modulus
        hash_order = np.argsort(hashes)
        positions = np.empty(len(hashes), int)
        positions[hash_order] = np.searchsorted(self.words, hashes[hash_order])
        in_vocab = positions < len(self.words)
        in_vocab[in_vocab] = self.words[positions[in_vocab]] == hashes[in_vocab]
        lexical = bags.counts.where(in_vocab[bags.counts.terms])
        discriminative = bags.term_counts(self.telling)
        nonempty_rows = np.flatnonzero(lengths)
        rows = np.r_[discriminative.rows, nonempty_rows, lexical.rows]
        terms = np.r_[
            discriminative.terms,
            word_count_term
            + np.r_[np.zeros_like(nonempty_rows), 1 + positions[lexical.terms]],
        ]
        values = np.r_[discriminative.values, lengths[nonempty_rows], lexical.values]
        if self.modulus:
            return SparseRows(
                lexical.count, *count_pairs(rows.repeat(values), terms.repeat(values))
            )
        return SparseRows(lexical.count, rows, terms, values).where(
            np.argsort(rows, kind="stable")
        )

    def weighted(self, counts: SparseRows) -> SparseRows:
        """Return L2-normalised TF-IDF vectors. If a text has one field, it gets the full weight."""
        weights = (1 + np.log(counts.values)) * self.idf[counts.terms]
        field_ids = 2 * counts.rows + (counts.terms > len(self.telling))
        squared_norms = np.bincount(field_ids, weights**2, 2 * counts.count).reshape(
            -1, 2
        )
        shares = (squared_norms > 0) * [1 - LEXICAL_WEIGHT, LEXICAL_WEIGHT]
        scales = shares / np.where(
            squared_norms > 0, squared_norms * shares.sum(axis=1, keepdims=True), 1
        )
        weights *= np.sqrt(scales).ravel()[field_ids]
        return replace(counts, values=weights)

    def spelt(self, counts: SparseRows) -> pa.ListArray:
        tfidf = self.weighted(counts.where(counts.terms < len(self.telling)))
        terms = tfidf.terms[np.lexsort((-tfidf.values, tfidf.rows))]
        return to_list_array(
            self.telling.take(terms), np.bincount(tfidf.rows, minlength=tfidf.count)
        )


def _fit_vocabulary(
    corpus: DataFrame, examples: DataFrame, settings: ToxicitySettings
) -> _Vocabulary:
    selected_terms = select_discriminative_terms(examples)
    hashes = map_batches(
        examples, lambda x: {"word": Bags.of(x["text"]).hashes()}, "word long"
    )
    hashes = materialize(hashes.distinct())
    modulus = settings.max_words if hashes.count() > settings.max_words else None
    if modulus:
        hashes = hashes.select(F.pmod("word", F.lit(modulus)).alias("word")).distinct()
    words = sorted_distinct(hashes.toArrow()["word"].to_numpy())
    non_robust_terms = np.flatnonzero(~selected_terms["robust"].to_numpy())
    vocabulary = _Vocabulary(
        selected_terms["term"].combine_chunks(), non_robust_terms, words, modulus
    )
    return _fit_idf(vocabulary, corpus)


def _fit_idf(vocabulary: _Vocabulary, corpus: DataFrame) -> _Vocabulary:
    def accumulate_doc_freqs(doc_freqs: np.ndarray, batch: pa.RecordBatch) -> None:
        np.add.at(
            doc_freqs, vocabulary.counts(Bags.of(batch["text"])).terms, np.uint32(1)
        )
        doc_freqs[-1] += batch.num_rows

    totals = sum_arrays(
        corpus.select("text"), accumulate_doc_freqs, (vocabulary.size + 1,), np.uint32
    )
    doc_freqs = totals.astype(np.float64)
    return replace(
        vocabulary, idf=np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])) + 1
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _weighted_knn_vote(neighbours: Column) -> Column:
    def sum_similarities(subset: Column) -> Column:
        return F.aggregate(subset, F.lit(0.0), lambda acc, x: acc + x["cosine"])

    toxic_neighbours = F.filter(neighbours, lambda x: x["toxic"])
    return sum_similarities(toxic_neighbours) / (
        sum_similarities(neighbours) + _VOTE_SMOOTHING
    )


def _fit_platt_scaling(examples: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling on the examples' leave-one-out votes and return (intercept, slope)."""
    binned_votes = examples.select(
        F.rint(_VOTE_BINS * F.col("vote")).alias("bin"), "toxic"
    )
    histogram = np.array(
        binned_votes.groupBy("bin", "toxic").count().collect(), float
    ).reshape(-1, 3)
    bins, toxic, counts = histogram[np.lexsort(histogram.T)].T
    if not toxic.any():
        return -math.inf, 0.0
    positives = counts @ toxic
    negatives = counts @ (1 - toxic)
    targets = np.where(toxic, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.c_[np.ones_like(bins), bins / _VOTE_BINS]
    # Use an upper bound on the Hessian instead of exact Newton steps so the loss never increases.
    inverse_hessian_bound = np.linalg.pinv(design.T * counts / 4 @ design)
    coefficients = np.zeros(2)
    for _ in range(5000):
        coefficients += inverse_hessian_bound @ (
            design.T @ (counts * (targets - _sigmoid(design @ coefficients)))
        )
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)
