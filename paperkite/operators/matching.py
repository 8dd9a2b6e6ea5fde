"""Non-equi text joins with exact results: edit-distance matching and substring search."""

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperkite.operators.columns import with_costly_columns
from paperkite.operators.joins import skew_aware_join
from paperkite.operators.selection import first_per_group

# Word lists up to this total number of characters are broadcast.
MAX_BROADCAST_CHARACTERS = 2_000_000

# Blocking keys: the name itself, and the name with a wildcard replacing one character or inserted
# at one position. Keys are hashed because each name generates about two keys per character.
_EDIT_KEYS_SQL = """explode(transform(
    concat(
        array(array({name})),
        transform(sequence(1, length({name})),
                  i -> array(left({name}, i - 1), substr({name}, i + 1))),
        transform(sequence(0, length({name})),
                  i -> array(left({name}, i), substr({name}, i + 1)))),
    parts -> unhex(md5(to_json(parts)))
)) AS _edit_key"""


def match_within_one_edit(
    names: DataFrame,
    name_col: str,
    candidates: DataFrame,
    candidate_col: str,
    rank_by: str,
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` candidates within edit distance 1 of each distinct non-empty name.

    Candidates are ordered by ``distance``, then by the unique column ``rank_by``; ``choice`` holds
    the rank. Two strings are within one edit if and only if they share a blocking key. A candidate
    outside a key's top ``limit`` is outranked by those inside it, so pruning each key before the
    join does not change the result.
    """
    candidate_keys = candidates.selectExpr(
        "*", _EDIT_KEYS_SQL.format(name=candidate_col)
    )
    top_candidates = first_per_group(
        candidate_keys, ["_edit_key"], [rank_by], limit, "_place"
    ).drop("_place")
    name_keys = (
        names.select(name_col)
        .distinct()
        .selectExpr("*", _EDIT_KEYS_SQL.format(name=name_col))
    )
    pairs = (
        skew_aware_join(name_keys, top_candidates, "_edit_key", "inner")
        .drop("_edit_key")
        .distinct()
    )
    scored_pairs = pairs.withColumn(
        "distance", (F.col(name_col) != F.col(candidate_col)).cast("int")
    )
    return first_per_group(
        scored_pairs, [name_col], ["distance", rank_by], limit, "choice"
    )


def find_words(
    texts: DataFrame,
    key: str,
    text_col: str,
    words: DataFrame,
    max_broadcast_characters: int = MAX_BROADCAST_CHARACTERS,
) -> DataFrame:
    """Replace ``text_col`` with a sorted ``words`` array of the words it contains as substrings.

    The ``words`` DataFrame must have a single column of non-empty strings, and ``key`` must
    uniquely identify a text. Rows with no match are dropped.
    """
    words = words.toDF("word").distinct()
    word_stats = words.agg(
        F.sum(F.length("word")).alias("characters"),
        F.collect_set(F.length("word")).alias("lengths"),
    ).first()
    if not word_stats.lengths:
        return texts.limit(0).withColumn("words", F.array(text_col)).drop(text_col)
    if word_stats.characters <= max_broadcast_characters:
        return _find_with_automaton(texts, text_col, words)
    return _find_by_join(texts, key, text_col, words, word_stats.lengths)


def _find_with_automaton(
    texts: DataFrame, text_col: str, words: DataFrame
) -> DataFrame:
    """Match all words with a broadcast Aho-Corasick automaton: one pass per text and no shuffle."""
    automaton = ahocorasick.Automaton()
    for (word,) in words.collect():
        automaton.add_word(word, word)
    automaton.make_automaton()
    broadcast_automaton = texts.sparkSession.sparkContext.broadcast(automaton)

    @F.pandas_udf("array<string>")
    def match_words(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        search = broadcast_automaton.value.iter
        for batch in batches:
            yield batch.map(
                lambda text: sorted({word for _, word in search(text or "")})
            )

    matches = with_costly_columns(texts, {"words": match_words(text_col)})
    return matches.drop(text_col).where("size(words) > 0")


def _find_by_join(
    texts: DataFrame, key: str, text_col: str, words: DataFrame, word_lengths: list[int]
) -> DataFrame:
    """Match words by joining them to each text's character n-grams, for every word length."""
    patterns = F.lit([f"(?s)(?=(.{{{length}}}))." for length in word_lengths])
    substrings = F.array_distinct(F.regexp_extract_all(text_col, F.col("pattern"), 1))
    ngrams = texts.select(key, text_col, F.explode(patterns).alias("pattern")).select(
        key, F.explode(substrings).alias("word")
    )
    matches = (
        skew_aware_join(ngrams, words, "word", "left_semi")
        .groupBy(key)
        .agg(F.sort_array(F.collect_list("word")).alias("words"))
    )
    return texts.drop(text_col).join(matches, key)
