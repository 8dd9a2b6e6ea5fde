"""TF-IDF passage vectors and their truncated SVD, computed by distributed random projection.

Follows Halko, Martinsson and Tropp, "Finding structure with randomness" (2011). The passage matrix
stays in a DataFrame. One Spark job sketches its rows to build a low-dimensional basis, and a second
decomposes the matrix in that basis. The size of the collected data is independent of the passage
count. Corpus passages are added to both aggregates directly from the text and are never stored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperkite.llm.batches import concat_ranges, sum_arrays
from paperkite.llm.words import (
    Words,
    combine_hashes,
    count_pairs,
    tokenize_alphanumeric,
)

# Number of hash buckets for words. Term 0 is reserved for padding and has zero weight.
NUM_TERMS = 1 << 21
_OVERSAMPLING = 8
# IDF of a word that appears in every document.
_MIN_IDF = 0.25
# Rows processed per chunk, small enough to fit in the CPU cache.
_GATHER_ROWS = 256


def hashes_to_term_ids(hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to its term ID."""
    return (hashes % np.uint64(NUM_TERMS - 1)).astype(np.int32) + 1


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every term over the ``text`` column."""

    def add_doc_freqs(doc_freqs: np.ndarray, batch: pa.RecordBatch) -> None:
        words = tokenize_alphanumeric(batch["text"])
        _, terms, _ = count_pairs(words.rows, hashes_to_term_ids(words.hashes))
        np.add.at(doc_freqs, terms, np.uint32(1))
        doc_freqs[0] += batch.num_rows

    doc_freqs = sum_arrays(texts.select("text"), add_doc_freqs, (NUM_TERMS,), np.uint32)
    idf = np.log((1 + doc_freqs[0]) / (1 + doc_freqs)) + _MIN_IDF
    idf[0] = 0
    return idf


@dataclass(frozen=True)
class Passages:
    """Texts split into blocks of terms. A passage is two consecutive blocks, so passages overlap."""

    blocks: np.ndarray
    first_blocks: np.ndarray
    rows: np.ndarray
    first_words: np.ndarray

    @classmethod
    def of(cls, words: Words, stride: int) -> "Passages":
        block_counts = np.maximum(-(-words.lengths // stride), 2)
        block_starts = np.cumsum(block_counts) - block_counts
        blocks = np.zeros((block_counts.sum(), stride), np.int32)
        blocks.ravel()[concat_ranges(block_starts * stride, words.lengths)] = (
            hashes_to_term_ids(words.hashes)
        )
        passage_counts = (block_counts - 1) * (words.lengths > 0)
        first_blocks = concat_ranges(block_starts, passage_counts)
        rows = np.repeat(np.arange(len(passage_counts)), passage_counts)
        return cls(
            blocks, first_blocks, rows, (first_blocks - block_starts[rows]) * stride
        )

    def terms(self) -> np.ndarray:
        """Return one row of term IDs per passage."""
        return np.hstack(
            [self.blocks[self.first_blocks], self.blocks[self.first_blocks + 1]]
        )

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's term weights."""
        squares = np.square(idf[self.blocks]).sum(axis=1)
        return np.sqrt(squares[self.first_blocks] + squares[self.first_blocks + 1])

    def project(self, columns: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Sum ``vectors[columns[term]]`` over the terms of each passage."""
        block_columns = columns[self.blocks]
        sums = np.zeros((len(block_columns), vectors.shape[1]), vectors.dtype)
        for start in range(0, len(block_columns), _GATHER_ROWS):
            chunk = sums[start : start + _GATHER_ROWS]
            for indices in block_columns[start : start + _GATHER_ROWS].T:
                chunk += vectors.take(indices, axis=0)
        return sums[self.first_blocks] + sums[self.first_blocks + 1]


@dataclass(frozen=True)
class LatentSpace:
    """A mapping from terms to column indices, and the weighted vector of each column."""

    columns: np.ndarray
    vectors: np.ndarray

    def fold_in(self, passages: Passages) -> np.ndarray:
        """Project the passages' TF-IDF vectors into the latent space."""
        return passages.project(self.columns, self.vectors)

    def packed(self, passages: Passages) -> np.ndarray:
        """Project the passages and quantize the vectors to int8, with one scale per vector."""
        vectors = self.fold_in(passages)
        scales = (
            np.maximum(np.abs(vectors).max(axis=1, initial=0), 1e-20)
            / np.iinfo(np.int8).max
        )
        packed = np.empty(len(vectors), _packed_dtype(vectors.shape[1]))
        packed["scale"], packed["steps"] = scales, np.rint(vectors / scales[:, None])
        return packed


def unpack_vectors(packed: bytes | np.ndarray, rank: int) -> np.ndarray:
    """Dequantize the output of ``LatentSpace.packed`` into a matrix."""
    quantized = np.frombuffer(packed, _packed_dtype(rank))
    return quantized["steps"] * quantized["scale"][:, None]


def _packed_dtype(rank: int) -> np.dtype:
    return np.dtype([("scale", "<f4"), ("steps", np.int8, (rank,))])


@dataclass(frozen=True)
class CorpusMatrix:
    """The passages of a corpus, treated as additional rows of a matrix.

    ``texts`` has a ``text`` column and a ``seed`` that distinguishes duplicates. ``columns`` and
    ``idf`` are indexed by term, and ``weights`` by column. ``share`` caps the weight of these rows
    relative to the matrix's own rows, both per row and in total.
    """

    texts: DataFrame
    stride: int
    columns: np.ndarray
    idf: np.ndarray
    weights: np.ndarray
    share: float

    def combinations(self, size: int) -> tuple[np.ndarray, float]:
        """Return ``size`` random linear combinations of the rows, and the row count.

        Uses CountSketch (Clarkson and Woodruff, 2013): each row is added to one combination with a
        random sign. This costs no more than reading the row, and is scaled to match the variance of
        using uniform random coefficients in every combination.
        """
        stride = self.stride
        columns = self.columns
        idf = self.idf

        def add_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            passages = Passages.of(tokenize_alphanumeric(batch["text"]), stride)
            seeds = batch["seed"].to_numpy().view(np.uint64)[passages.rows]
            hashes = combine_hashes(
                seeds + passages.first_words.astype(np.uint64), seeds
            )
            signs = np.where(hashes.view(np.int64) < 0, -1, 1)
            increments = (signs / passages.norms(idf)).astype(np.float32).repeat(stride)
            buckets = (hashes % np.uint64(size)).astype(np.int64)[:, None]
            offsets = columns[passages.blocks] * size
            for block_indices in (passages.first_blocks, passages.first_blocks + 1):
                np.add.at(acc, (offsets[block_indices] + buckets).ravel(), increments)
            acc[-1] += len(seeds)

        sums = sum_arrays(
            self.texts, add_batch, (len(self.weights) * size + 1,), np.float32
        )
        scales = self.weights[:, None] * math.sqrt(size / 3)
        return sums[:-1].reshape(-1, size) * scales, float(sums[-1])

    def gram_matrix(self, basis: np.ndarray) -> np.ndarray:
        """Compute the Gram matrix (sum of outer products) of the rows projected onto ``basis``."""
        stride = self.stride
        columns = self.columns
        idf = self.idf
        vectors = np.ascontiguousarray(basis * self.weights[:, None])

        def add_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            passages = Passages.of(tokenize_alphanumeric(batch["text"]), stride)
            projected = passages.project(columns, vectors)
            projected /= passages.norms(idf)[:, None]
            acc += projected.T @ projected

        return sum_arrays(
            self.texts.select("text"), add_batch, (basis.shape[1],) * 2, np.float64
        )


def randomized_svd(
    matrix: DataFrame, width: int, rank: int, corpus: CorpusMatrix | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``rank`` singular values and right singular vectors (columns) of a sparse matrix.

    Each row has a ``columns`` array of indices below ``width`` and a ``weights`` array, with the
    same length in all rows. Indices may repeat. Power iterations are deliberately omitted: they
    would spend the whole rank on the most common topics, and search needs signal from every row.
    """
    sketch_size = min(rank + _OVERSAMPLING, width)

    def add_sketch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for seeds, used_columns, dense in _iter_dense_blocks(batch):
            hashes = combine_hashes(
                seeds[:, None].repeat(sketch_size, 1),
                np.arange(sketch_size, dtype=np.uint64),
            )
            acc[used_columns] += dense.T @ (hashes.view(np.int64) / 2.0**63).astype(
                np.float32
            )

    def add_gram_matrix(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, used_columns, dense in _iter_dense_blocks(batch):
            projected = dense @ basis[used_columns]
            acc += projected.T @ projected

    seeded_df = matrix.select(
        "columns", "weights", F.xxhash64("columns", "weights").alias("seed")
    )
    sketch = sum_arrays(seeded_df, add_sketch, (width, sketch_size), np.float32)
    if corpus:
        num_rows, (corpus_sketch, num_corpus_rows) = (
            matrix.count(),
            corpus.combinations(sketch_size),
        )
        corpus_weight = corpus.share * num_rows / max(num_corpus_rows, num_rows, 1)
        sketch += math.sqrt(corpus_weight) * corpus_sketch
    basis = np.linalg.qr(sketch).Q
    gram_matrix = sum_arrays(
        seeded_df, add_gram_matrix, (sketch_size, sketch_size), np.float64
    )
    if corpus:
        gram_matrix += corpus_weight * corpus.gram_matrix(basis)
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    top_indices = np.flatnonzero(eigenvalues > 1e-5 * eigenvalues[-1])[::-1][:rank]
    return np.sqrt(eigenvalues[top_indices]), basis @ eigenvectors[:, top_indices]


def _iter_dense_blocks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the seeds, used column indices and dense weight matrix for each chunk of rows."""
    for start in range(0, batch.num_rows, _GATHER_ROWS):
        chunk = batch.slice(start, _GATHER_ROWS)
        used_columns, col_indices = np.unique(
            chunk["columns"].flatten().to_numpy(), return_inverse=True
        )
        dense = np.zeros((chunk.num_rows, len(used_columns)), np.float32)
        row_indices = np.repeat(
            np.arange(chunk.num_rows), len(col_indices) // chunk.num_rows
        )
        np.add.at(
            dense, (row_indices, col_indices), chunk["weights"].flatten().to_numpy()
        )
        yield chunk["seed"].to_numpy().view(np.uint64), used_columns, dense
