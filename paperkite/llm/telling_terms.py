"""Select words and stems that are significantly associated with toxicity in labelled examples."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.llm.batches import map_batches
from paperkite.llm.block_max import SparseRows
from paperkite.llm.words import Words, count_pairs, normalize_texts
from paperkite.operators.joins import broadcast_if_small
from paperkite.session import materialize

_STEM_LENGTHS = (4, 6)
# A discriminative term must multiply the odds of toxicity by at least this factor.
_MIN_ODDS_RATIO = 4


@dataclass(frozen=True)
class Bags:
    """Bag-of-words representation of texts: a lowercased vocabulary and per-text word counts."""

    words: pa.Array
    counts: SparseRows

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        normalized = pa.array(normalize_texts(texts), pa.binary()).view(pa.string())
        tokens = pc.ascii_split_whitespace(normalized)
        encoded = tokens.flatten().dictionary_encode()
        pairs = count_pairs(
            tokens.value_parent_indices().to_numpy(), encoded.indices.to_numpy()
        )
        counts = SparseRows(len(texts), *pairs)
        is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
        return cls(encoded.dictionary, counts.where(is_word[counts.terms]))

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.bincount(
            self.counts.rows, self.counts.values, self.counts.count
        ).astype(int)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each entry in ``words``."""
        hashed = Words.of(
            self.words.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        )
        hashes = np.zeros(len(self.words), np.int64)
        hashes[hashed.lengths > 0] = hashed.hashes.view(np.int64)
        return hashes

    def all_terms(self) -> pa.Array:
        """Return the distinct words and their prefixes, which serve as approximate stems."""
        return pa.concat_arrays(_expand_with_stems(self.words)).drop_null().unique()

    def term_counts(self, terms: pa.Array) -> SparseRows:
        """Count the occurrences of each of the given terms in each text."""
        forms = _expand_with_stems(self.words)
        term_ids_by_form = np.array(
            [pc.index_in(form, terms).fill_null(-1).to_numpy() for form in forms]
        )
        matched = self.counts.where(
            (term_ids_by_form >= 0).any(axis=0)[self.counts.terms]
        )
        term_ids = term_ids_by_form[:, np.repeat(matched.terms, matched.values)]
        rows = np.broadcast_to(np.repeat(matched.rows, matched.values), term_ids.shape)
        return SparseRows(
            matched.count, *count_pairs(rows[term_ids >= 0], term_ids[term_ids >= 0])
        )


def select_discriminative_terms(examples: DataFrame) -> pa.Table:
    """Select terms from all examples, then again without the toxic examples those terms cover.

    The second pass is needed because the most common type of abuse raises the base rate enough to
    mask toxic terms from less represented languages.
    """
    first_pass = _select_significant_terms(examples)
    terms = first_pass["term"].combine_chunks()

    def find_matching_docs(batch: pa.RecordBatch) -> dict:
        rows = np.unique(Bags.of(batch["text"]).term_counts(terms).rows)
        return {"doc_id": batch["doc_id"].take(rows)}

    covered_ids = materialize(
        map_batches(examples.where("toxic"), find_matching_docs, "doc_id long")
    )
    covered_ids = broadcast_if_small(covered_ids, covered_ids.count())
    second_pass = _select_significant_terms(
        examples.join(covered_ids, "doc_id", "anti")
    )
    return pa.concat_tables([first_pass, second_pass.cast(first_pass.schema)])


def _expand_with_stems(words: pa.Array) -> list[pa.Array]:
    """Return the words and one array per stem length. A stem is null unless the word is longer."""
    lengths = pc.utf8_length(words)

    def build_stems(stem_length: int) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, stem_length), "*", ""
        )
        return pc.if_else(pc.greater(lengths, stem_length), stems, None)

    return [
        pc.if_else(pc.greater(lengths, 0), words, None),
        *map(build_stems, _STEM_LENGTHS),
    ]


def _select_significant_terms(examples: DataFrame) -> pa.Table:
    """Return each ``term`` significantly associated with toxicity, corrected for multiple testing.

    A term is ``robust`` if it would still be selected with one fewer toxic example.
    """

    def count_doc_frequencies(batch: pa.RecordBatch) -> dict:
        bags = Bags.of(batch["text"])
        terms = bags.all_terms()
        counts = bags.term_counts(terms)
        term_ids = counts.terms
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[counts.rows]
        return {
            "term": terms,
            "holders": np.bincount(term_ids, minlength=len(terms)),
            "toxic": np.bincount(term_ids[is_toxic], minlength=len(terms)),
        }

    doc_freq, toxic = F.col("holders"), F.col("toxic")
    term_stats = materialize(
        map_batches(
            examples, count_doc_frequencies, "term string, holders long, toxic long"
        )
        .groupBy("term")
        .agg(F.sum(doc_freq).alias("holders"), F.sum(toxic).alias("toxic"))
        .withColumn("magnitude", F.floor(F.log2(doc_freq)).cast("int"))
    )
    by_magnitude = term_stats.groupBy("magnitude").agg(
        F.count("*"), F.sum(doc_freq), F.sum(toxic)
    )
    totals = np.zeros((64, 3))
    for magnitude, *sums in by_magnitude.collect():
        totals[magnitude] = sums
    # The base rate is the toxic fraction of examples, or of their terms if toxic ones are longer.
    (example_toxic_rate,) = examples.agg(F.avg(toxic.cast("int"))).first()
    base_rate = max(
        example_toxic_rate or 0, totals[:, 2].sum() / max(totals[:, 1].sum(), 1)
    )
    base_rate = min(max(base_rate, 1e-9), 1 - 1e-9)
    num_tests = np.cumsum(totals[::-1, 0])[::-1]
    llr_threshold = F.lit(np.log(num_tests + 1).tolist())[F.col("magnitude")]

    def is_significant(toxic_freq: Column, doc_freq: Column) -> Column:
        has_high_odds = toxic_freq * (1 - base_rate) > _MIN_ODDS_RATIO * base_rate * (
            doc_freq - toxic_freq
        )
        return has_high_odds & (
            _log_likelihood_ratio(toxic_freq, doc_freq, base_rate) >= llr_threshold
        )

    return (
        term_stats.where(is_significant(toxic, doc_freq))
        .select("term", is_significant(toxic - 1, doc_freq - 1).alias("robust"))
        .toArrow()
        .sort_by("term")
    )


def _log_likelihood_ratio(
    toxic_freq: Column, doc_freq: Column, base_rate: float
) -> Column:
    """Compute the binomial log-likelihood ratio (LLR). The p-value is bounded by exp(-LLR)."""

    def llr_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    return llr_term(toxic_freq, doc_freq * base_rate) + llr_term(
        doc_freq - toxic_freq, doc_freq * (1 - base_rate)
    )
