"""Exact top-k dot products over sparse, non-negative vectors with a block-max inverted index.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011). Examples
are reordered to cluster similar ones, then split into blocks. Short posting lists are scanned in
full. Long lists, which hold most of the postings, store their maximum weight per block, giving an
upper bound on each block's score. The block with the highest bound is scored first, and the others
are skipped unless their bound reaches the current k-th best score. Queries run in batches.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from paperkite.llm.batches import concat_ranges, run_start_mask

# Round scores so that identical vectors tie regardless of floating-point summation order.
_DECIMALS = 12
_BOUND_TOLERANCE = 1e-11
_SCORES_PER_CHUNK = 1 << 20
# Long posting lists are stored densely. This caps (number of long lists) x (number of examples).
_MAX_UNPACKED_WEIGHTS = 1 << 21


@dataclass(frozen=True)
class SparseRows:
    """``count`` sparse vectors in coordinate (COO) format, with entries sorted by ``rows``."""

    count: int
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def where(self, mask: np.ndarray) -> "SparseRows":
        return SparseRows(
            self.count, self.rows[mask], self.terms[mask], self.values[mask]
        )


class BlockMaxIndex:
    """Block-max inverted index over example vectors.

    A posting list counts as long if it contains at least ``long_share`` of the examples.
    """

    def __init__(
        self, examples: SparseRows, block_size: int = 256, long_share: float = 0.02
    ):
        self._block_size = block_size
        self._block_count = examples.count // block_size + 1
        self._width = block_size * self._block_count
        doc_freqs = np.bincount(examples.terms)
        frequent_terms = np.argsort(-doc_freqs, kind="stable")[
            : _MAX_UNPACKED_WEIGHTS // self._width
        ]
        self._long_terms = frequent_terms[
            doc_freqs[frequent_terms] >= long_share * examples.count
        ]
        # The last entry is a sentinel for term ids above the largest indexed one.
        self._long_numbers = np.full(len(doc_freqs) + 1, -1, np.int32)
        self._long_numbers[self._long_terms] = np.arange(len(self._long_terms))
        self._starts = np.cumsum(np.r_[0, doc_freqs, 0], dtype=np.int32)
        self._examples = _argsort_by_top_term(
            examples.where(self._long_numbers[examples.terms] >= 0)
        )
        term_order = np.argsort(examples.terms, kind="stable")
        self._places = np.argsort(self._examples).astype(np.int32)[
            examples.rows[term_order]
        ]
        self._weights = examples.values[term_order]
        self.blocks_opened = 0

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k examples that share a term with each query.

        Each query gets one row, sorted by descending score with ties broken by lower example id.
        Rows with fewer than k matches are padded with id -1 and score 0.
        """
        top_ids = np.full((queries.count, k), -1)
        top_scores = np.zeros((queries.count, k))
        chunk_size = _SCORES_PER_CHUNK // max(self._width, len(self._long_terms)) + 1
        terms = np.minimum(queries.terms, len(self._long_numbers) - 1)
        for start in range(0, queries.count, chunk_size):
            span = slice(*np.searchsorted(queries.rows, [start, start + chunk_size]))
            count = min(chunk_size, queries.count - start)
            chunk = SparseRows(
                count, queries.rows[span] - start, terms[span], queries.values[span]
            )
            rows, example_ids, scores = self._contenders(chunk, k)
            order = np.lexsort((example_ids, -scores, rows))
            ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
            top_k = order[ranks < k]
            out_idx = (start + rows[ranks < k], ranks[ranks < k])
            top_ids[out_idx], top_scores[out_idx] = example_ids[top_k], scores[top_k]
        return top_ids, top_scores

    @cached_property
    def _long_lists(self) -> np.ndarray:
        """Dense weights of the long posting lists, indexed by (block, term, offset in block)."""
        weights = np.zeros((self._block_count, len(self._long_terms), self._block_size))
        for list_idx, term in enumerate(self._long_terms):
            postings = slice(self._starts[term], self._starts[term + 1])
            blocks, offsets = np.divmod(self._places[postings], self._block_size)
            weights[blocks, list_idx, offsets] = self._weights[postings]
        return weights

    @cached_property
    def _block_maxima(self) -> np.ndarray:
        return self._long_lists.max(axis=2).T

    def _contenders(self, queries: SparseRows, k: int) -> tuple[np.ndarray, ...]:
        """Return sorted query rows, example ids and scores of the top-k matches, including ties."""
        list_idx = self._long_numbers[queries.terms]
        is_long = list_idx >= 0
        query_weights = np.zeros((queries.count, len(self._long_terms)))
        query_weights[queries.rows[is_long], list_idx[is_long]] = queries.values[
            is_long
        ]
        scores = self._short_scores(queries.where(~is_long))
        upper_bounds = scores.max(axis=2) + query_weights @ self._block_maxima
        top_scores = np.zeros((queries.count, k))
        best_blocks = upper_bounds.argmax(axis=1)

        def score_block(block: int, rows: np.ndarray) -> None:
            if len(rows):
                block_scores = (
                    scores[rows, block] + query_weights[rows] @ self._long_lists[block]
                )
                scores[rows, block] = block_scores
                top_scores[rows] = np.partition(
                    np.hstack([top_scores[rows], block_scores]), -k
                )[:, -k:]
                upper_bounds[rows, block] = -1
                self.blocks_opened += len(rows)

        def get_thresholds() -> np.ndarray:
            return np.maximum(top_scores[:, 0] - _BOUND_TOLERANCE, _BOUND_TOLERANCE)

        for block in np.unique(best_blocks):
            score_block(block, np.flatnonzero(best_blocks == block))
        for block in np.argsort(-upper_bounds.sum(axis=0)):
            score_block(
                block, np.flatnonzero(upper_bounds[:, block] >= get_thresholds())
            )
        scores = scores.reshape(queries.count, -1)
        rows, positions = np.divmod(
            np.flatnonzero(scores >= get_thresholds()[:, None]), self._width
        )
        return rows, self._examples[positions], scores[rows, positions].round(_DECIMALS)

    def _short_scores(self, queries: SparseRows) -> np.ndarray:
        """Return partial scores from short lists, indexed by (query, block, offset in block)."""
        scores = np.zeros((queries.count, self._width))
        list_starts = self._starts[queries.terms]
        lengths = self._starts[queries.terms + 1] - list_starts
        query_starts = np.flatnonzero(run_start_mask(queries.rows)).tolist()
        for start, end in zip(query_starts, [*query_starts[1:], len(list_starts)]):
            postings = concat_ranges(list_starts[start:end], lengths[start:end])
            products = np.repeat(queries.values[start:end], lengths[start:end])
            products *= self._weights[postings]
            scores[queries.rows[start]] = np.bincount(
                self._places[postings], products, self._width
            )
        return scores.reshape(queries.count, self._block_count, self._block_size)


def get_top_terms(examples: SparseRows) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's highest-weighted term (-1 if it has none) and that term's weight."""
    weight_order = np.argsort(examples.values, kind="stable")
    top_term = np.full(examples.count, -1)
    top_weight = np.zeros(examples.count)
    top_term[examples.rows[weight_order]] = examples.terms[weight_order]
    top_weight[examples.rows[weight_order]] = examples.values[weight_order]
    return top_term, top_weight


def _argsort_by_top_term(examples: SparseRows) -> np.ndarray:
    """Return example indices sorted by top term, then by descending weight of that term."""
    top_term, top_weight = get_top_terms(examples)
    return np.lexsort((-top_weight, top_term))
