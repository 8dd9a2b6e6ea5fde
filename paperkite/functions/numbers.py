"""Numeric parsing of free text and arithmetic for reports. Invalid input never raises."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from paperkite.functions.text import regexp_extract_or_null

WAN = 10_000


def keep_numeric_chars(text: Column | str) -> Column:
    """Remove all characters except ASCII digits, '.' and '-'."""
    return F.regexp_replace(text, r"[^0-9.\-]", "")


def claimed_count(text: Column | str) -> Column:
    """Parse a form count such as '1,234'; return 0 for null or non-integer input ('1.2万')."""
    return F.coalesce(plain_integer(keep_numeric_chars(text)), F.lit(0))


def plain_integer(text: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a bigint, or return null if invalid."""
    return regexp_extract_or_null(text, r"\A[+-]?[0-9]+\z").try_cast("bigint")


def plain_decimal(text: Column | str) -> Column:
    """Parse an optionally signed ASCII integer or decimal as a double, or return null if invalid.

    A direct cast would also accept 'NaN', '1e9' and '1d', which could trigger the top payout rate.
    """
    return regexp_extract_or_null(text, r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z").try_cast(
        "double"
    )


def displayed_count(text: Column | str) -> Column:
    """Parse a displayed count ('34', '10+', '1.2万') as an exact bigint; null if invalid."""
    pattern = r"\A(?:[0-9]+(?=\+?\z)|[0-9]+(?:\.[0-9]{1,4})?(?=万\+?\z))"
    multiplier = F.when(F.contains(text, F.lit("万")), WAN).otherwise(1)
    return (
        regexp_extract_or_null(text, pattern).try_cast("decimal(23,4)") * multiplier
    ).try_cast("bigint")


def round_half_even(value: Column, digits: int) -> Column:
    """Round a double's exact binary value to at most seven decimals, matching Python's ``round``.

    ``bround`` uses the shortest decimal representation, so it treats 0.00015 as a tie although the
    double is slightly smaller. Dekker's exact product gives the error term that resolves such ties.
    """
    scale = float(10**digits)
    scaled = value * scale
    split_product = value * float(2**27 + 1)
    high = split_product - (split_product - value)
    error = (high * scale - scaled) + (value - high) * scale
    correction = F.when(F.abs(scaled % 1.0) == 0.5, F.signum(error) * 0.5).otherwise(
        0.0
    )
    return F.when(
        F.abs(scaled) < float(2**53), F.rint(scaled + correction) / scale
    ).otherwise(value)


def tier(
    value: Column, tiers: Iterable[tuple[float, object]], default: object = 0
) -> Column:
    """Return the result for the highest threshold the value meets. Tiers may be in any order."""
    tier_cases = [
        F.when(value >= threshold, result)
        for threshold, result in sorted(tiers, reverse=True)
    ]
    return F.coalesce(*tier_cases, F.lit(default))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return F.when(denominator > 0, numerator / denominator)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def round_money(amount: Column | str) -> Column:
    """Round a monetary amount to two decimal places."""
    return F.round(amount, 2)
