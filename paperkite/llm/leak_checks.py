"""Word-level checks for whether a region of text leaks a benchmark item."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from paperkite.llm.batches import concat_ranges, run_start_mask
from paperkite.llm.words import Words

# A match on a short item too common to be evidence. Reported, but not counted as contamination.
PHRASE = "phrase"

# If an item has no explicit answer, its ending is used instead and may be reworded like the rest.
_ENDING_SHARE, _MIN_ENDING_WORDS = 0.2, 3
_MIN_ANSWER_SHARE = 0.75
# Negative log-probability that a word in a passage directly follows another given word.
_ORDER_SIGNIFICANCE_THRESHOLD = 3.5
_MASK_BITS = 64
_FILTER_SLOTS_PER_WORD = 16
_WORDS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for classifying leaks.

    A *copy* contains ``copy_share`` of an item's words in order, and an *excerpt* contains
    ``run_words`` consecutive words. A *paraphrase* contains the answer and is either reordered
    (``paraphrase_share`` of the words in order and ``copy_share`` in any order) or reworded
    (``reworded_share`` of the words in order, including the rare ones).

    For items with fewer than ``min_item_words`` words, partial matches are indistinguishable from
    chance, so the whole item must match. The match is *short* if its probability of occurring by
    chance is below ``exp(-short_surprise)``, which holds for any five words, and a *phrase* otherwise.
    """

    copy_share: float = 0.7
    paraphrase_share: float = 0.35
    reworded_share: float = 0.5
    run_words: int = 13
    min_item_words: int = 6
    short_surprise: float = 14.0

    @property
    def least_worded(self) -> float:
        """The minimum IDF-weighted word overlap required for any leak other than an excerpt."""
        return min(self.copy_share / 2, self.reworded_share)


@dataclass(frozen=True)
class BenchmarkItem:
    """An item's words, their IDF weights, and the words of its explicit answer, if any."""

    words: list
    idf: np.ndarray
    answer: list

    def check(self, region: list, rules: LeakRules) -> dict | None:
        """Return the leak kind and match metrics for ``region``, or None if it is not a leak."""
        words = self.words
        present = bytes(map(set(region).__contains__, words))
        if len(words) < rules.min_item_words:
            if not (
                words
                and all(present)
                and longest_common_run_length(words, region) == len(words)
            ):
                return None
            surprisal = self.idf.sum() + _ORDER_SIGNIFICANCE_THRESHOLD * (
                len(words) - 1
            )
            kind = "short" if surprisal >= rules.short_surprise else PHRASE
            return _build_leak_metrics(
                kind, 1.0, len(words), self._is_answered(region, rules)
            )
        # Weight by IDF, since common words appear in any text.
        idf_overlap = self.idf.dot(np.frombuffer(present, bool)) / self.idf.sum()
        if idf_overlap < rules.least_worded and b"\1" * rules.run_words not in present:
            return None
        lcs_len = lcs_length(words, region)
        lcs_ratio = lcs_len / len(words)
        if lcs_ratio < rules.paraphrase_share and lcs_len < rules.run_words:
            return None
        has_answer = self._is_answered(region, rules)
        run_length = longest_common_run_length(words, region)
        is_reordered = idf_overlap >= rules.copy_share
        is_reworded = (
            min(lcs_ratio, idf_overlap) >= rules.reworded_share
            and lcs_len >= rules.min_item_words
        )
        conditions = {
            "copy": lcs_ratio >= rules.copy_share
            and idf_overlap >= rules.copy_share / 2,
            "excerpt": run_length >= rules.run_words,
            "paraphrase": has_answer and (is_reordered or is_reworded),
        }
        kind = next((name for name, is_met in conditions.items() if is_met), None)
        return kind and _build_leak_metrics(kind, lcs_ratio, run_length, has_answer)

    def _is_answered(self, region: list, rules: LeakRules) -> bool:
        answer, min_ratio = self.answer, _MIN_ANSWER_SHARE
        if not answer:
            suffix_length = max(
                _MIN_ENDING_WORDS, math.ceil(_ENDING_SHARE * len(self.words))
            )
            answer = self.words[-suffix_length:]
            min_ratio = rules.reworded_share
        return lcs_length(answer, region) >= min_ratio * len(answer)


class WordOverlapFilter:
    """Vectorized prefilter that rejects regions with too little word overlap to leak in any order.

    A region's bitmask has a bit set for each item position whose word the region contains.
    Positions 64 apart share a bit, which can cause false positives but never false negatives.
    """

    def __init__(self, items: Words, idf: np.ndarray, rules: LeakRules) -> None:
        self._rules, item_indices = rules, items.rows
        bit_positions = (
            concat_ranges(np.zeros_like(items.lengths), items.lengths) % _MASK_BITS
        )
        self._shares = np.zeros((len(items.lengths), _MASK_BITS), np.float32)
        np.add.at(
            self._shares,
            (item_indices, bit_positions),
            idf / np.bincount(item_indices, idf)[item_indices],
        )
        keys = items.hashes.view(np.int64) ^ item_indices
        order = np.argsort(keys)
        run_starts = np.flatnonzero(run_start_mask(keys[order]))
        self._keys = keys[order[run_starts]]
        self._masks = np.bitwise_or.reduceat(
            np.uint64(1) << bit_positions[order].astype(np.uint64), run_starts
        )
        self._filter = np.zeros(
            1 << (_FILTER_SLOTS_PER_WORD * len(run_starts)).bit_length(), bool
        )
        self._filter[self._keys & (len(self._filter) - 1)] = True

    def passes(
        self,
        word_hashes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        item_indices: np.ndarray,
    ) -> np.ndarray:
        """Return whether each range of ``word_hashes`` could leak its corresponding item."""
        chunk_size = _WORDS_PER_CHUNK // lengths.max(initial=1) + 1
        masks = np.zeros(len(item_indices), "<u8")
        for offset in range(0, len(item_indices), chunk_size):
            chunk = slice(offset, offset + chunk_size)
            keys = word_hashes.view(np.int64)[
                concat_ranges(starts[chunk], lengths[chunk])
            ]
            keys ^= np.repeat(item_indices[chunk], lengths[chunk])
            hits = np.flatnonzero(self._filter[keys & (len(self._filter) - 1)])
            key_indices = np.minimum(
                np.searchsorted(self._keys, keys[hits]), len(self._keys) - 1
            )
            region_indices = np.repeat(np.arange(len(lengths[chunk])), lengths[chunk])[
                hits
            ]
            bits = self._masks[key_indices] * (self._keys[key_indices] == keys[hits])
            np.bitwise_or.at(masks[chunk], region_indices, bits)
        present = np.unpackbits(masks.view(np.uint8), bitorder="little").reshape(
            -1, _MASK_BITS
        )
        idf_overlap = (present * self._shares[item_indices]).sum(axis=1) + 1e-4
        for _ in range(self._rules.run_words - 1):
            masks &= masks >> np.uint64(1) | masks << np.uint64(_MASK_BITS - 1)
        return (idf_overlap >= self._rules.least_worded) | (masks != 0)


def _build_leak_metrics(
    kind: str, lcs_ratio: float, run_length: int, has_answer: bool
) -> dict:
    return {
        "kind": kind,
        "common_share": lcs_ratio,
        "longest_run": run_length,
        "answer_found": has_answer,
    }


def lcs_length(first: Sequence, second: Sequence) -> int:
    """Return the longest common subsequence length, using Hyyrö's bit-parallel algorithm."""
    position_masks: dict = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for bits in filter(None, map(position_masks.get, second)):
        matched = unmatched & bits
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(first) - unmatched.bit_count()


def longest_common_run_length(first: Sequence, second: Sequence) -> int:
    """Return the length of the longest contiguous run common to both sequences."""
    codes = {word: f"<{position}>" for position, word in enumerate(first)}
    first_encoded = "".join(map(codes.get, first))
    second_codes = [codes.get(word, "?") for word in second]
    length = 0
    # The longest common run ending at a word is at most one longer than the longest so far.
    for end in range(len(second_codes)):
        length += "".join(second_codes[end - length : end + 1]) in first_encoded
    return length
