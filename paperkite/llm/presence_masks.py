"""Top-k search over one shard of documents, grouped by the query terms they contain.

Each term has a bitmap of its documents. A query partitions the shard term by term, using AND and
AND NOT, until each group corresponds to one *mask*: documents that match exactly the same terms.
A document's score is bounded by the sum of the maximum contributions of its mask's terms. Masks are
scored in descending order of this upper bound, and the search stops once the next bound is below
the k-th score. Groups that cannot reach that score even with all remaining terms are pruned.

Bitmaps are sparse: only non-zero 64-bit *words* are stored, each with its word index (``places``).
"""

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

from paperkite.llm.batches import run_start_mask

_WORD_BITS = 64
_ONE = np.uint64(1)
_LOOKUPS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class TermBitmaps:
    """Sparse bitmaps of sorted ``terms``: ``words`` at indices ``places``, and a count per set bit."""

    terms: np.ndarray
    word_counts: np.ndarray
    places: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, terms: np.ndarray, rows: np.ndarray, counts: np.ndarray
    ) -> "TermBitmaps":
        """Build bitmaps from distinct (term, row) pairs. Rows must be ascending within each term."""
        order = np.argsort(terms, kind="stable")
        terms, (word_indices, bits) = terms[order], np.divmod(rows[order], _WORD_BITS)
        word_starts = np.flatnonzero(
            run_start_mask(terms) | run_start_mask(word_indices)
        )
        words = np.bitwise_or.reduceat(_ONE << bits.astype(np.uint64), word_starts)
        unique_terms, word_counts = np.unique(terms[word_starts], return_counts=True)
        return cls(
            unique_terms,
            word_counts,
            word_indices[word_starts],
            words.view(np.int64),
            counts[order],
        )

    @property
    def first_words(self) -> np.ndarray:
        """The offset of each term's first word in ``words``."""
        return np.cumsum(self.word_counts) - self.word_counts

    @property
    def bit_counts(self) -> np.ndarray:
        """The number of set bits in each word."""
        return np.bitwise_count(self.words.view(np.uint64)).astype(np.int64)

    @property
    def holders(self) -> np.ndarray:
        """The document frequency of each term."""
        return np.add.reduceat(self.bit_counts, self.first_words)


@dataclass
class TopKCollector:
    """Tracks a query's top k documents among those with a score of ``least`` or higher.

    Ties are broken by ascending id, with null ids last.
    """

    k: int
    least: int = 1
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    nameless: np.ndarray = field(default_factory=lambda: np.empty(0, bool))

    @property
    def floor(self) -> int:
        """The minimum score a document needs to enter the current top k."""
        return int(self.scores[-1]) if len(self.scores) == self.k else self.least

    def admit(
        self, scores: np.ndarray, ids: np.ndarray, id_is_null: np.ndarray
    ) -> None:
        is_competitive = scores >= self.floor
        scores = np.concatenate([self.scores, scores[is_competitive]])
        ids = np.concatenate([self.ids, ids[is_competitive]])
        id_is_null = np.concatenate([self.nameless, id_is_null[is_competitive]])
        top_k = np.lexsort((ids, id_is_null, -scores))[: self.k]
        self.scores, self.ids, self.nameless = (
            scores[top_k],
            ids[top_k],
            id_is_null[top_k],
        )


class Shard:
    """A searchable shard of documents. ``impact_fn`` maps term counts and rows to impact scores."""

    def __init__(
        self,
        bitmaps: TermBitmaps,
        ids: np.ndarray,
        id_is_null: np.ndarray,
        impact_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> None:
        self._ids, self._nameless = ids, id_is_null
        self._terms = bitmaps.terms
        self._places = bitmaps.places
        self._words = bitmaps.words.view(np.uint64)
        self._width = -(-len(ids) // _WORD_BITS)
        self._term_edges = np.r_[bitmaps.first_words, len(self._words)]
        term_indices = np.repeat(np.arange(len(self._terms)), bitmaps.word_counts)
        self._word_keys = term_indices * self._width + self._places
        self._bits_before = np.cumsum(bitmaps.bit_counts) - bitmaps.bit_counts
        self._impacts = impact_fn(
            bitmaps.counts.astype(np.int64),
            _set_bits_to_rows(self._places, self._words),
        )
        self._peaks = np.maximum.reduceat(
            self._impacts, self._bits_before[bitmaps.first_words]
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, collector: TopKCollector
    ) -> int:
        """Add a query's top matches to ``collector`` and return the number of rows scored."""
        term_indices = np.minimum(
            np.searchsorted(self._terms, terms), len(self._terms) - 1
        )
        present = self._terms[term_indices] == terms
        term_indices = term_indices[present]
        weights = weights[present]
        bounds, word_indices, words = self._masks(
            term_indices, weights * self._peaks[term_indices], collector.floor
        )
        rows = _set_bits_to_rows(word_indices, words)
        bounds = np.repeat(bounds, np.bitwise_count(words))
        n_scored, batch_size = 0, 2 * collector.k
        while (n_candidates := np.count_nonzero(bounds >= collector.floor)) > n_scored:
            batch_size = min(
                batch_size,
                _LOOKUPS_PER_CHUNK // len(term_indices) + 1,
                n_candidates - n_scored,
            )
            batch_rows = np.sort(rows[n_scored : n_scored + batch_size])
            scores = weights @ self._impacts_in(term_indices, batch_rows)
            collector.admit(scores, self._ids[batch_rows], self._nameless[batch_rows])
            n_scored = n_scored + batch_size
            batch_size = 2 * batch_size
        return n_scored

    def _masks(
        self, term_indices: np.ndarray, term_bounds: np.ndarray, min_score: int
    ) -> tuple[np.ndarray, ...]:
        """Return the upper bounds, word indices and words of masks that can reach ``min_score``.

        Results are sorted by descending bound. Each word belongs to one mask, and the words of a
        mask stay contiguous.
        """
        word_indices = np.arange(self._width if term_bounds.sum() >= min_score else 0)
        words = np.full(len(word_indices), ~np.uint64(0))
        bounds = np.full(len(word_indices), term_bounds.sum())
        for term in np.argsort(-term_bounds):
            with_term = words & self._bitmap(term_indices[term])[word_indices]
            without_term = words & ~with_term
            reduced_bounds = bounds - term_bounds[term]
            keep_with = with_term != 0
            keep_without = (without_term != 0) & (reduced_bounds >= min_score)
            words = np.concatenate([with_term[keep_with], without_term[keep_without]])
            word_indices = np.concatenate(
                [word_indices[keep_with], word_indices[keep_without]]
            )
            bounds = np.concatenate([bounds[keep_with], reduced_bounds[keep_without]])
        order = np.argsort(-bounds, kind="stable")
        return bounds[order], word_indices[order], words[order]

    def _bitmap(self, term_index: int) -> np.ndarray:
        term_slice = slice(
            self._term_edges[term_index], self._term_edges[term_index + 1]
        )
        dense = np.zeros(self._width, np.uint64)
        dense[self._places[term_slice]] = self._words[term_slice]
        return dense

    def _impacts_in(self, term_indices: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return a term-by-row impact matrix, looking up each impact by the rank of the row's bit."""
        keys = term_indices[:, None] * self._width + rows // _WORD_BITS
        offsets = np.minimum(
            np.searchsorted(self._word_keys, keys), len(self._words) - 1
        )
        words = self._words[offsets]
        bits = _ONE << (rows % _WORD_BITS).astype(np.uint64)
        has_term = (self._word_keys[offsets] == keys) & (words & bits != 0)
        ranks = self._bits_before[offsets] + np.bitwise_count(words & (bits - _ONE))
        return self._impacts[ranks * has_term] * has_term


def _set_bits_to_rows(word_indices: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the row index of each set bit, in word order."""
    octets = np.ascontiguousarray(words, "<u8").view(np.uint8)
    nonzero_offsets = np.flatnonzero(octets)
    bits = np.flatnonzero(np.unpackbits(octets[nonzero_offsets], bitorder="little"))
    word, bit = np.divmod(nonzero_offsets[bits >> 3] * 8 + (bits & 7), _WORD_BITS)
    return word_indices[word].astype(np.int64) * _WORD_BITS + bit
