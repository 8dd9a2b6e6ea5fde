"""Text cleaning helpers that handle all Unicode whitespace, not just the ASCII space."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trim(text: Column | str) -> Column:
    """Strip leading and trailing whitespace."""
    whitespace = F.lit(WHITE_SPACE)
    # Few values are padded, and checking both ends costs a third as much as trimming.
    has_leading, has_trailing = (
        F.contains(whitespace, F.substring(text, pos, 1)) for pos in (1, -1)
    )
    return F.coalesce(
        F.when(has_leading | has_trailing, F.btrim(text, whitespace)), text
    )


def remove_white_space(text: Column | str) -> Column:
    """Remove all whitespace, e.g. to normalize card and phone numbers."""
    return F.regexp_replace(text, r"(?U)\s+", "")


def is_non_empty(text: Column | str) -> Column:
    """Check that the text is neither null nor empty. Never returns null."""
    return F.coalesce(F.octet_length(text) > 0, F.lit(False))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null so that counts and joins ignore them."""
    return F.nullif(text, F.lit(""))


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract the first regex match or one of its groups; null rather than '' if nothing matches.

    Casting null is free, whereas a failed cast of '' raises and catches an exception per row.
    """
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def words(text: Column | str) -> Column:
    """Split the text on ASCII spaces into distinct, non-empty tokens."""
    return F.array_distinct(F.array_remove(F.split(text, " "), ""))


def contains_any(text: Column | str, substrings: Column | str) -> Column:
    """Check whether the text contains any literal, case-sensitive substring. Never returns null."""
    return F.coalesce(
        F.exists(substrings, lambda substring: F.contains(text, substring)),
        F.lit(False),
    )


def fold_name(name: Column | str) -> Column:
    """Normalize a name for matching: apply NFKC, lowercase it and remove whitespace."""

    # Spark has no built-in Unicode normalization.
    @F.pandas_udf("string")
    def normalize_names(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKC").str.lower()

    return remove_white_space(normalize_names(name))
