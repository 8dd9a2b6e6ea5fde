"""Date and time parsing. Timestamps are local wall-clock times, whatever the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from paperkite.functions.text import regexp_extract_or_null

_YEAR = r"(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + r"-[0-9]{2}-[0-9]{2}"
_API_TIME = _ISO_DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
_FORM_TIME = (
    _YEAR + r"(?:(?:-[0-9]{1,2}){2}|(?:/[0-9]{1,2}){2}) [0-9]{1,2}(?::[0-9]{1,2}){1,2}"
)
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def _full_match_or_null(text: Column | str, pattern: str) -> Column:
    return regexp_extract_or_null(text, rf"\A{pattern}\z")


def form_time(text: Column | str) -> Column:
    """A time as forms export it ('2025-08-02 09:05:00', '2025/8/2 9:05'), else null."""
    matched = regexp_extract_or_null(text, rf"(?U)\A\s*({_FORM_TIME})\s*\z", group=1)
    return F.replace(matched, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz")


def api_time(text: Column | str) -> Column:
    """Parse a 'yyyy-MM-dd HH:mm:ss' timestamp, or return null if invalid."""
    return _full_match_or_null(text, _API_TIME).try_cast("timestamp_ntz")


def iso_date(text: Column | str) -> Column:
    """Parse a 'yyyy-MM-dd' date, or return null if invalid."""
    return _full_match_or_null(text, _ISO_DATE).try_cast("date")


def leading_date(text: Column | str) -> Column:
    """Parse the 'yyyy-MM-dd' date at the start of the text, or return null if there is none."""
    return regexp_extract_or_null(text, rf"\A{_ISO_DATE}").try_cast("date")


def format_month(time: Column | str) -> Column:
    """Format a date or timestamp as 'yyyy-MM'."""
    return F.date_format(F.to_date(time), "yyyy-MM")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional number of hours from ``start`` to ``end``."""
    return (end - start).cast("decimal(18,6)").cast("double") / 3600


def time_literal(text: str) -> Column:
    """Build a timestamp_ntz literal from text like '2025-10-01'. Raises ValueError if invalid."""
    return F.lit(datetime.fromisoformat(text).isoformat(" ")).cast("timestamp_ntz")


def epoch_millis_to_local_time(epoch_millis: Column, time_zone: str) -> Column:
    """Convert epoch milliseconds to local time in a time zone; null outside years 1 to 9999."""
    valid_millis = F.when(epoch_millis.between(*_EPOCH_MILLIS_RANGE), epoch_millis)
    utc_time = F.timestamp_add("MILLISECOND", valid_millis, time_literal("1970-01-01"))
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_time)


def day_start_millis(day: Column | str, time_zone: str) -> Column:
    """Return the start of a 'yyyyMMdd' day in a time zone as epoch millis; null if invalid."""
    pattern = r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z"
    date_parts = [
        F.regexp_extract(day, pattern, group).try_cast("int") for group in (1, 2, 3)
    ]
    zero = F.lit(0)
    return F.unix_millis(
        F.try_make_timestamp_ltz(*date_parts, zero, zero, zero, F.lit(time_zone))
    )
