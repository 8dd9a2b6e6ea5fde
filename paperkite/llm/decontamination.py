"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Documents and items are split into overlapping TF-IDF passages, with frequencies computed over the
entire corpus. A randomized SVD of all item and corpus passages yields a latent space over the
items' vocabulary. Every document passage is projected into this space and compared with the items
by cosine similarity. Verbatim items and excerpts are candidates regardless of similarity, since a
fixed-rank space loses resolution as the number of items grows. Each candidate is then verified at
the word level, using its longest common subsequence with the item and the presence of the answer.

The whole benchmark shares one latent space, and only the item vectors are sharded. The corpus is
embedded once and never shuffled. With a single shard, vectors are searched as they are computed.
With multiple shards, they are materialized alongside the texts and take about as much space.
Vectors are quantized to one byte per dimension either way, so shard count does not affect results.
"""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperkite.llm import latent_space
from paperkite.llm.batches import (
    broadcast_model,
    to_list_array,
    map_batches,
    create_empty_df,
    concat_ranges,
    run_start_mask,
)
from paperkite.llm.documents import (
    TEXT_KEY,
    TEXT_KEY_SCHEMA,
    select_keyed_texts,
    sanitize_text,
    anti_join_keys,
)
from paperkite.llm.latent_space import (
    CorpusMatrix,
    LatentSpace,
    Passages,
    hashes_to_term_ids,
)
from paperkite.llm.leak_checks import (
    PHRASE,
    BenchmarkItem,
    LeakRules,
    WordOverlapFilter,
)
from paperkite.llm.words import Words, tokenize_alphanumeric
from paperkite.operators.joins import skew_aware_join
from paperkite.session import keeping_only_result, materialize

_LEAK_SCHEMA = (
    f"{TEXT_KEY_SCHEMA}, item_id long, kind string, cosine double, common_share double,"
    " longest_run int, answer_found boolean, first_word int"
)
_STATED_ANSWER = re.compile(r"(?is).*\b(?:answer|solution)\s*(?:is\b|:)(.+)")
# Item words are hashed into this many features, bounding model size regardless of vocabulary size.
_NUM_FEATURES = 1 << 17
# Maximum weight of the corpus relative to the items when fitting the SVD.
_CORPUS_WEIGHT = 0.1
_SCORES_PER_CHUNK = 1 << 21
_FILTER_SLOTS_PER_NGRAM = 16
_REGION_CACHE_SIZE = 1 << 12

# Chunks of (text rows, item indices, estimated word offsets of the items, cosine similarities).
_Candidates = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
# Returns the packed passage vectors for a batch.
_VectorSource = Callable[[pa.RecordBatch, Passages], bytes | np.ndarray]


@dataclass(frozen=True)
class LeakSettings(LeakRules):
    """Leak detection thresholds and search parameters.

    ``min_cosine`` is low because an excerpt covers only a small part of a passage. The latent space
    is fitted on all items and all documents. Items are broadcast one shard at a time, in shards of
    about ``group_bytes``. Shard size does not affect results.
    """

    passage_words: int = 32
    rank: int = 128
    min_cosine: float = 0.2
    group_bytes: int = 4 << 20


@keeping_only_result
def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per (document, leaked item) pair, with the leak ``kind`` and match metrics.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``. A missing answer defaults to
    the text after "answer:" or "solution:", falling back to the last fifth of the text. Words are
    lowercased alphanumeric sequences. ``first_word`` is the word offset of the checked region.
    """
    texts_df = select_keyed_texts(docs)
    answer_col = sanitize_text("answer") if "answer" in benchmark.columns else F.lit("")
    columns = (
        F.col("item_id").cast("long"),
        sanitize_text().alias("text"),
        answer_col.alias("answer"),
    )
    items_df = materialize(benchmark.select(*columns).distinct())
    (total_bytes,) = items_df.agg(
        F.sum(F.octet_length("text") + F.octet_length("answer") + 8)
    ).first()
    if not total_bytes:
        return create_empty_df(docs.sparkSession, _LEAK_SCHEMA)
    idf = latent_space.compute_idf(texts_df)
    space = _fit_latent_space(items_df, texts_df, idf, settings)
    num_shards = math.ceil(total_bytes / settings.group_bytes)
    space_bc = broadcast_model(docs.sparkSession, space)
    corpus_df, get_vectors = _prepare_embeddings(
        texts_df, space_bc, settings, store=num_shards > 1
    )

    def search_shard(shard_id: int) -> DataFrame:
        shard_df = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_id
        )
        searcher_bc = broadcast_model(
            docs.sparkSession, _ShardSearcher(shard_df.toArrow(), idf, space, settings)
        )
        try:
            leaks_df = map_batches(
                corpus_df,
                lambda batch: searcher_bc.value.leaks(batch, get_vectors),
                _LEAK_SCHEMA,
            )
            return materialize(leaks_df)
        finally:
            searcher_bc.destroy()

    try:
        return reduce(DataFrame.union, map(search_shard, range(num_shards)))
    finally:
        space_bc.destroy()


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, leaked ``item_ids`` and a ``score`` for each row.

    The score is the largest fraction of a leaked item's words found in order in the text, or 0 if
    nothing leaked. Texts and items are never truncated, and phrase-only matches do not count as
    contamination. Null and empty texts are clean, as are all texts if no item has words. Rows with
    null ids and duplicate rows are scored too, duplicate items count once, other columns are
    ignored, and empty input returns no rows.
    """
    item_ids = F.sort_array(F.collect_set("item_id"))
    max_share = F.max("common_share")
    leaks_df = find_leaks(docs, benchmark, settings).where(F.col("kind") != PHRASE)
    summary_df = leaks_df.groupBy(*TEXT_KEY).agg(
        item_ids.alias("ids"), max_share.alias("top")
    )
    return skew_aware_join(
        select_keyed_texts(docs).drop("text"), summary_df, TEXT_KEY, nulls_match=True
    ).select(
        "doc_id",
        F.col("top").isNotNull().alias("contaminated"),
        F.coalesce("ids", F.array()).alias("item_ids"),
        F.coalesce("top", F.lit(0.0)).alias("score"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop rows that leak a benchmark item, preserving all columns."""
    return anti_join_keys(
        docs, find_leaks(docs, benchmark, settings).where(F.col("kind") != PHRASE)
    )


def _split_word_hashes(words: Words) -> list[np.ndarray]:
    return np.split(words.hashes, words.starts[1:])[: len(words.lengths)]


def _prepare_embeddings(
    texts_df: DataFrame, space_bc: Broadcast, settings: LeakSettings, store: bool
) -> tuple[DataFrame, _VectorSource]:
    """Return the DataFrame to search and a function that loads or computes a batch's vectors."""
    if not store:
        return texts_df, lambda _, passages: space_bc.value.packed(passages)

    def embed_batch(batch: pa.RecordBatch) -> dict:
        passages = Passages.of(
            tokenize_alphanumeric(batch["text"]), settings.passage_words // 2
        )
        split_points = np.searchsorted(passages.rows, np.arange(1, batch.num_rows))
        vectors = [
            doc_vectors.tobytes()
            for doc_vectors in np.split(space_bc.value.packed(passages), split_points)
        ]
        return {
            "vectors": vectors,
            **{name: batch[name] for name in (*TEXT_KEY, "text")},
        }

    embedded_df = map_batches(
        texts_df, embed_batch, f"{TEXT_KEY_SCHEMA}, text string, vectors binary"
    )
    return materialize(embedded_df), lambda batch, _: b"".join(
        batch["vectors"].to_pylist()
    )


def _fit_latent_space(
    items_df: DataFrame, texts_df: DataFrame, idf: np.ndarray, settings: LeakSettings
) -> LatentSpace:
    """Fit the latent space on the passages of all items and keyed texts.

    Column 0 is reserved for terms that appear in no item.
    """

    def extract_terms(batch: pa.RecordBatch) -> dict:
        return {
            "term": np.unique(
                hashes_to_term_ids(tokenize_alphanumeric(batch["text"]).hashes)
            )
        }

    terms = (
        map_batches(items_df, extract_terms, "term int")
        .distinct()
        .toArrow()["term"]
        .to_numpy()
    )
    term_to_column = np.zeros(latent_space.NUM_TERMS, np.int32)
    term_to_column[terms] = np.unique(terms % _NUM_FEATURES, return_inverse=True)[1] + 1
    weights = np.zeros(term_to_column.max() + 1, np.float32)
    np.maximum.at(weights, term_to_column[terms], idf[terms])

    def build_matrix_rows(batch: pa.RecordBatch) -> dict:
        passages = Passages.of(
            tokenize_alphanumeric(batch["text"]), settings.passage_words // 2
        )
        term_ids = passages.terms()
        entries = weights[term_to_column[term_ids]] / np.linalg.norm(
            idf[term_ids], axis=1, keepdims=True
        )
        lengths = np.full(len(term_ids), term_ids.shape[1])
        return {
            "columns": to_list_array(term_to_column[term_ids].ravel(), lengths),
            "weights": to_list_array(entries.ravel(), lengths),
        }

    schema = "columns array<int>, weights array<float>"
    matrix_df = materialize(
        map_batches(items_df.select("text"), build_matrix_rows, schema)
    )
    # Duplicates sharing a seed would sum coherently, and enough of them would dominate the items.
    seed = F.xxhash64(F.coalesce("doc_id", F.monotonically_increasing_id()), "checksum")
    seeded_df = texts_df.select("text", seed.alias("seed"))
    stride = settings.passage_words // 2
    corpus_matrix = CorpusMatrix(
        seeded_df, stride, term_to_column, idf, weights, _CORPUS_WEIGHT
    )
    singular_values, basis = latent_space.randomized_svd(
        matrix_df, len(weights), settings.rank, corpus_matrix
    )
    # Standard LSA fold-in divides by the singular values, downweighting widely shared components.
    # Clamp them at 1: a component weaker than a single passage is noise and must not be amplified.
    return LatentSpace(
        term_to_column, basis / np.maximum(singular_values, 1) * weights[:, None]
    )


def _hash_prefix_sums(words: Words) -> np.ndarray:
    """Return prefix sums of word hashes, whose differences give keys for n-grams of any length."""
    prefix_sums = np.zeros(len(words.hashes) + 1, np.int64)
    np.cumsum(words.hashes.view(np.int64), out=prefix_sums[1:])
    return prefix_sums


class _NgramIndex:
    """Index of all n-grams of ``size`` words in the given items. Keys ignore word order."""

    def __init__(self, words: Words, items: np.ndarray, size: int) -> None:
        starts = words.starts
        counts = words.lengths[items] - size + 1
        prefix_sums = _hash_prefix_sums(words)
        positions = concat_ranges(starts[items], counts)
        items = np.repeat(items, counts)
        keys = prefix_sums[positions + size] - prefix_sums[positions]
        order = np.argsort(keys, kind="stable")
        order = order[run_start_mask(keys[order]) | run_start_mask(items[order])]
        self._size = size
        self._keys = keys[order]
        self._items = items[order]
        self._offsets = (positions - starts[items])[order]
        self._filter = np.zeros(
            1 << (_FILTER_SLOTS_PER_NGRAM * len(order)).bit_length(), bool
        )
        self._filter[self._keys & (len(self._filter) - 1)] = True

    def find(
        self, words: Words, prefix_sums: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield matches in chunks of (text rows, offsets in text, items, offsets in item)."""
        keys = prefix_sums[self._size :] - prefix_sums[: -self._size]
        starts = words.starts
        positions = np.flatnonzero(self._filter[keys & (len(self._filter) - 1)])
        keys = keys[positions]
        rows = np.searchsorted(starts, positions, "right") - 1
        positions -= starts[rows]
        match_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - match_starts
        hits = np.flatnonzero(
            (counts > 0) & (positions + self._size <= words.lengths[rows])
        )
        chunk_size = max(1, _SCORES_PER_CHUNK // counts.max(initial=1))
        for start in range(0, len(hits), chunk_size):
            chunk = hits[start : start + chunk_size]
            ngram_idx = concat_ranges(match_starts[chunk], counts[chunk])
            hit_idx = np.repeat(chunk, counts[chunk])
            yield rows[hit_idx], positions[hit_idx], self._items[
                ngram_idx
            ], self._offsets[ngram_idx]


def _find_passage_indices(
    passages: Passages, rows: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the index of each text's last passage starting at or before the given word offset."""
    start_keys = passages.rows << 32 | passages.first_words
    return np.searchsorted(start_keys, rows << 32 | positions, "right") - 1


class _ShardSearcher:
    """Searches document batches for leaks of one shard of embedded benchmark items."""

    def __init__(
        self,
        items: pa.Table,
        idf: np.ndarray,
        space: LatentSpace,
        settings: LeakSettings,
    ) -> None:
        self._settings = settings
        self._ids = items["item_id"].to_pylist()
        words = tokenize_alphanumeric(items["text"].combine_chunks())
        answers = tokenize_alphanumeric(
            pa.array(map(_extract_answer, items.to_pylist()), pa.string())
        )
        self._items = [
            BenchmarkItem(
                item_hashes.tolist(),
                idf[hashes_to_term_ids(item_hashes)],
                answer_hashes.tolist(),
            )
            for item_hashes, answer_hashes in zip(
                _split_word_hashes(words), _split_word_hashes(answers)
            )
        ]
        self._sizes = words.lengths
        self._screen = WordOverlapFilter(
            words, idf[hashes_to_term_ids(words.hashes)], settings
        )
        self._targets = Passages.of(words, settings.passage_words // 2)
        target_vectors = space.fold_in(self._targets)
        self._lengths = np.maximum(np.linalg.norm(target_vectors, axis=1), 1e-6)
        self._directions = np.ascontiguousarray(
            (target_vectors / self._lengths[:, None]).T
        )
        # Items shorter than ``run_words`` are indexed as a single n-gram.
        ngram_sizes = np.minimum(words.lengths, settings.run_words)
        self._runs = [
            _NgramIndex(words, np.flatnonzero(ngram_sizes == n), n)
            for n in np.setdiff1d(ngram_sizes, 0)
        ]

    def _candidates(self, passages: Passages, vectors: np.ndarray) -> _Candidates:
        """Yield candidates whose cosine similarity to an item passage is at least ``min_cosine``.

        A passage with a near-zero projection has an unreliable direction, so its norm is clamped to
        at least that of the item passage, which is the norm a copy would have.
        """
        min_cosine = self._settings.min_cosine
        chunk_size = max(1, _SCORES_PER_CHUNK // max(len(self._lengths), 1))
        for start in range(0, len(vectors), chunk_size):
            products = vectors[start : start + chunk_size] @ self._directions
            hits = np.flatnonzero(products >= min_cosine * self._lengths)
            passage_idx, target_idx = np.divmod(hits, products.shape[1])
            passage_idx += start
            norms = np.maximum(
                np.linalg.norm(vectors[passage_idx], axis=1), self._lengths[target_idx]
            )
            cosines = products.ravel()[hits] / norms
            passage_idx = passage_idx[cosines >= min_cosine]
            target_idx = target_idx[cosines >= min_cosine]
            item_starts = (
                passages.first_words[passage_idx]
                - self._targets.first_words[target_idx]
            )
            items = self._targets.rows[target_idx]
            yield passages.rows[passage_idx], items, item_starts, cosines[
                cosines >= min_cosine
            ]

    def _verbatim_candidates(
        self, words: Words, passages: Passages, vectors: np.ndarray
    ) -> _Candidates:
        """Yield a candidate for every region containing a verbatim excerpt or a whole item."""
        prefix_sums = _hash_prefix_sums(words)
        window = self._settings.passage_words
        for matches in chain.from_iterable(
            index.find(words, prefix_sums) for index in self._runs
        ):
            rows, positions, items, offsets = matches
            is_new_region = (
                run_start_mask(rows)
                | run_start_mask(items)
                | run_start_mask((positions - offsets) // window)
            )
            rows, positions, items, offsets = (
                values[is_new_region] for values in matches
            )
            passage_idx = _find_passage_indices(passages, rows, positions)
            target_idx = _find_passage_indices(self._targets, items, offsets)
            products = [
                vectors[i] @ self._directions[:, j]
                for i, j in zip(passage_idx, target_idx)
            ]
            norms = np.maximum(
                np.linalg.norm(vectors, axis=1)[passage_idx], self._lengths[target_idx]
            )
            yield rows, items, positions - offsets, products / norms

    def _regions(
        self, words: Words, passages: Passages, vectors: np.ndarray
    ) -> dict[tuple[int, int, int, int], float]:
        """Map each candidate region (text row, item, start, end) to its highest cosine."""
        window = self._settings.passage_words
        text_starts = words.starts
        regions = {}
        verbatim = self._verbatim_candidates(words, passages, vectors)
        for rows, items, item_starts, cosines in chain(
            self._candidates(passages, vectors), verbatim
        ):
            aligned_starts = item_starts // window * window
            starts = np.maximum(aligned_starts - window, 0)
            ends = np.minimum(
                aligned_starts + 2 * window + self._sizes[items], words.lengths[rows]
            )
            has_overlap = self._screen.passes(
                words.hashes, text_starts[rows] + starts, ends - starts, items
            )
            region_keys = map(
                tuple, np.c_[rows, items, starts, ends][has_overlap].tolist()
            )
            for region, cosine in zip(region_keys, cosines[has_overlap].tolist()):
                regions[region] = max(regions.get(region, 0), cosine)
        return regions

    def leaks(self, batch: pa.RecordBatch, get_vectors: _VectorSource) -> list[dict]:
        words = tokenize_alphanumeric(batch["text"])
        passages = Passages.of(words, self._settings.passage_words // 2)
        vectors = latent_space.unpack_vectors(
            get_vectors(batch, passages), len(self._directions)
        )
        hashes, text_starts = words.hashes, words.starts
        regions = self._regions(words, passages, vectors)
        best_leaks: dict[tuple[int, int], dict] = {}

        @lru_cache(_REGION_CACHE_SIZE)
        def check_region(item: int, region: bytes) -> dict | None:
            region_words = np.frombuffer(region, hashes.dtype).tolist()
            return self._items[item].check(region_words, self._settings)

        for (row, item, start, end), cosine in sorted(
            regions.items(), key=lambda entry: -entry[1]
        ):
            best_share = best_leaks.get((row, item), {}).get("common_share", 0)
            if best_share == 1:
                continue
            leak = check_region(
                item,
                hashes[text_starts[row] + start : text_starts[row] + end].tobytes(),
            )
            if leak and leak["common_share"] > best_share:
                text_key = {name: batch[name][row].as_py() for name in TEXT_KEY}
                match_info = {"cosine": min(cosine, 1.0), "first_word": start}
                best_leaks[row, item] = {
                    "item_id": self._ids[item],
                    **text_key,
                    **leak,
                    **match_info,
                }
        return list(best_leaks.values())


def _extract_answer(item: dict) -> str:
    match = _STATED_ANSWER.match(item["text"])
    return item["answer"] or (match[1] if match else "")
