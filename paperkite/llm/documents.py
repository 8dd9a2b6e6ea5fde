"""Helpers for selecting text from a document table and filtering its rows by key.

A document table has ``doc_id``, ``text`` and any other columns. Ids may be null or duplicated,
so rows are identified by a composite key of the id and a checksum of the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    skew_aware_join,
    probably_listed,
)

TEXT_KEY = ("doc_id", "checksum")
TEXT_KEY_SCHEMA = "doc_id long, checksum int"


def sanitize_text(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 repaired."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def _text_key_columns() -> tuple[Column, Column]:
    checksum = F.hash(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return F.col("doc_id").cast("long").alias("doc_id"), checksum.alias("checksum")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``TEXT_KEY`` and ``text``, to avoid name collisions with internal columns."""
    return docs.select(*_text_key_columns(), sanitize_text().alias("text"))


def texts_of(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``."""
    return select_keyed_texts(docs).drop("checksum")


def join_texts(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Inner join keyed texts to a narrow materialized table, shuffling few unmatched texts."""
    if fits_broadcast(keys.sparkSession, keys.count()):
        return skew_aware_join(
            texts, F.broadcast(keys), TEXT_KEY, "inner", nulls_match=True
        )
    prefiltered = probably_listed(texts, keys.select(*TEXT_KEY))
    return skew_aware_join(prefiltered, keys, TEXT_KEY, "inner", nulls_match=True)


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``TEXT_KEY`` is not in the materialized ``keys`` table.

    A small key table is broadcast to avoid shuffling the texts.
    """
    return _join_keys(docs, keys, "anti").select("row.*")


def select_one_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row for each ``TEXT_KEY`` in the materialized ``keys`` table."""
    return _join_keys(docs, keys, "semi").dropDuplicates(list(TEXT_KEY)).select("row.*")


def _join_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keyed_rows = docs.select(*_text_key_columns(), F.struct("*").alias("row"))
    distinct_keys = broadcast_if_small(keys.select(*TEXT_KEY).distinct(), keys.count())
    return skew_aware_join(keyed_rows, distinct_keys, TEXT_KEY, how, nulls_match=True)
