"""Normalize free-text follower counts ('1.2万', '3W', '12000') to wan (units of 10,000)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.functions.numbers import WAN, keep_numeric_chars, round_half_even
from paperkite.functions.text import regexp_extract_or_null, trim
from paperkite.operators.ordering import with_position

# Maps issue codes to the remarks shown to staff. {raw} is a placeholder for the trimmed input.
ISSUE_REMARKS = {
    "null_value": "无法识别：空值",
    "empty": "无法识别：空字符串",
    "bad_letter": "无法识别：含非w字母({raw})",
    "no_number": "无法识别：无有效数字({raw})",
    "long_digits": "原始连续数字过长(>=9位)，请确认是否应为“个数”",
    "small_integer": "无单位且为小整数(<100)，默认按“万”，请确认",
    "very_large": "数值极大（>10万），请确认",
}

# Unitless integers at or above this value are raw follower counts; smaller ones are read as wan.
MIN_RAW_FOLLOWER_COUNT = 100
LARGE_THRESHOLD_WAN = 10

_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
_ISSUE_SEPARATOR = "; "
_UNIT_PATTERN = "[wW万]"
# Slightly above the maximum error from the strict rule's rounding to four decimals.
_AGREEMENT_TOLERANCE = 0.00006


def parse_followers(df: DataFrame, column: str = "fans") -> DataFrame:
    """Parse follower text with the strict rule, adding ``wan`` and '; '-separated ``issues``.

    A number with a unit or a decimal point is already in wan. A single comma between digits is a
    decimal point, so '1,2W' is 1.2 and '12,000' is 12. Unparseable text yields a null ``wan``.
    """
    entry, compact, number, value = map(
        F.col, ("_entry", "_compact", "_number", "_value")
    )
    without_spaces = F.replace(entry, F.lit(" "))
    with_decimal_point = F.regexp_replace(
        without_spaces, rf"\A([0-9]+),([0-9]+{_UNIT_PATTERN}?)\z", "$1.$2"
    )
    parse_error = (
        F.when(entry.isNull(), "null_value")
        .when(entry == "", "empty")
        .when(entry.rlike("[a-vx-zA-VX-Z]"), "bad_letter")
        .when(~entry.rlike("[0-9]"), "no_number")
    )
    has_unit = compact.rlike(_UNIT_PATTERN)
    is_unitless_int = ~has_unit & ~compact.contains(".")
    is_parseable = F.isnull("_unreadable")
    warnings = F.concat_ws(
        _ISSUE_SEPARATOR,
        F.when(~has_unit & entry.rlike("[0-9]{9}"), "long_digits"),
        F.when(is_unitless_int & (number < MIN_RAW_FOLLOWER_COUNT), "small_integer"),
        F.when(value > LARGE_THRESHOLD_WAN, "very_large"),
    )
    wan_value = F.when(
        is_unitless_int & (number >= MIN_RAW_FOLLOWER_COUNT), number / WAN
    ).otherwise(number)
    return (
        df.withColumn(
            "_entry", F.translate(trim(column), "０１２３４５６７８９", "0123456789")
        )
        .withColumns(
            {
                "_compact": F.replace(with_decimal_point, F.lit(",")),
                "_unreadable": parse_error,
            }
        )
        .withColumn(
            "_number",
            regexp_extract_or_null(compact, _NUMBER_PATTERN).try_cast("double"),
        )
        .withColumn("_value", F.when(is_parseable, wan_value))
        .withColumns(
            {"wan": round_half_even(value, 4), "issues": F.nvl("_unreadable", warnings)}
        )
        .drop("_entry", "_compact", "_unreadable", "_number", "_value")
    )


def lenient_wan(text: Column | str) -> Column:
    """Parse follower text with the lenient rule, which reports no issues and never returns null.

    Uses the number before '万' if present. Otherwise reads the digits in the text as a raw count
    if at least 10,000, and as wan if smaller. Text without a number yields 0.
    """
    value_with_unit = regexp_extract_or_null(
        text, rf"(?U)({_NUMBER_PATTERN})\s*万", group=1
    ).try_cast("double")
    number = keep_numeric_chars(text).try_cast("double")
    return F.coalesce(
        value_with_unit,
        F.when(number >= WAN, number / WAN).otherwise(number),
        F.lit(0.0),
    )


def format_issue_remark(issues: Column | str, raw_value: Column | str) -> Column:
    """Format issue codes as a human-readable remark, or '' if there are none."""
    remark_map = F.create_map(
        *(F.lit(part) for item in ISSUE_REMARKS.items() for part in item)
    )
    remarks = F.transform(
        F.split(issues, _ISSUE_SEPARATOR), lambda issue: remark_map[issue]
    )
    return F.replace(
        F.array_join(remarks, _ISSUE_SEPARATOR),
        F.lit("{raw}"),
        F.nvl(trim(raw_value), F.lit("")),
    )


def build_follower_report(submissions: DataFrame) -> DataFrame:
    """Report each submission's follower count in wan, parsing issues and position in its sheet."""
    entries = submissions.select(
        "submission_id", "campaign_id", F.col("fans").alias("raw_value")
    )
    numbered = with_position(entries, ["campaign_id"], ["submission_id"])
    return parse_followers(numbered, "raw_value").select(
        "submission_id",
        "campaign_id",
        "position",
        "raw_value",
        "wan",
        "issues",
        format_issue_remark("issues", "raw_value").alias("remark"),
    )


def summarize_issues(
    submissions: DataFrame, by: Sequence[str] = ("campaign_id",)
) -> DataFrame:
    """Count the follower entries that need manual review, in total and per issue."""
    issue_counts = {
        "empty_text" if issue == "empty" else issue: F.count_if(
            F.col("issues").contains(issue)
        )
        for issue in ISSUE_REMARKS
    }
    return (
        parse_followers(submissions)
        .groupBy(*by)
        .agg(
            F.count("*").alias("entries"),
            F.count_if(F.col("issues") != "").alias("with_issues"),
            F.count_if(F.isnull("wan")).alias("unrecognised"),
            *(count.alias(name) for name, count in issue_counts.items()),
        )
    )


def compare_parsing_rules(submissions: DataFrame) -> DataFrame:
    """Parse each distinct follower text with both rules and flag whether the results agree."""
    value_counts = (
        submissions.where(F.isnotnull("fans"))
        .groupBy(F.col("fans").alias("raw_value"))
        .agg(F.count("*").alias("entries"))
    )
    parsed = parse_followers(value_counts, "raw_value").withColumn(
        "simple_wan", lenient_wan("raw_value")
    )
    rules_agree = F.coalesce(
        F.abs(F.col("wan") - F.col("simple_wan")) < _AGREEMENT_TOLERANCE, F.lit(False)
    )
    return parsed.select(
        "raw_value",
        "entries",
        "simple_wan",
        F.col("wan").alias("strict_wan"),
        rules_agree.alias("agree"),
    )
