"""Example-based and property-based tests for the column functions."""

import json
import random
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paperkite.functions import json_text, numbers, text, times, urls
from tests.helpers import evaluate

CREATOR_ID = "0123456789abcdef01234567"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"

CASES = {
    text.trim: {
        f"\t{IDEOGRAPHIC_SPACE}a b\xa0\n": "a b",
        " ": "",
        None: None,
        "\x1fa": "\x1fa",
    },
    text.remove_white_space: {
        f"0000 1111{IDEOGRAPHIC_SPACE}22\n": "0000111122",
        None: None,
    },
    text.words: {"a  b a": ["a", "b"], "": [], "a\tb": ["a\tb"], None: None},
    text.fold_name: {f"Ａｎ{IDEOGRAPHIC_SPACE}A ": "ana", "①ﬁ": "1fi", None: None},
    numbers.claimed_count: {
        "1,234": 1234,
        "约30": 30,
        "1万": 1,
        "1.2万": 0,
        "12.0": 0,
        "１２": 0,
        "-5": -5,
        "3-5": 0,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": 0,
        "": 0,
        None: 0,
    },
    numbers.plain_integer: {"+7": 7, "007": 7, "7.0": None, " 7": None, "7\n": None},
    numbers.plain_decimal: {
        "0.35": 0.35,
        "-5": -5.0,
        "+5": 5.0,
        **dict.fromkeys(["NaN", "Infinity", "1d", "1e3", "5.", ".5", "5\n", "", None]),
    },
    numbers.displayed_count: {
        "34": 34,
        "10+": 10,
        "1.2万": 12_000,
        "0.0029万+": 29,
        "922337203685477.5807万": 2**63 - 1,
        "0" * 50 + "7": 7,
        **dict.fromkeys(
            ["922337203685477.5808万", "1.23456万", "1.5", "10++", "赞", "", None]
        ),
    },
    times.form_time: {
        "2025-08-02 09:05:07": datetime(2025, 8, 2, 9, 5, 7),
        f"{IDEOGRAPHIC_SPACE}2025/8/2 9:5\n": datetime(2025, 8, 2, 9, 5),
        "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30),
        **dict.fromkeys(
            ["2025-8/2 9:05", "2025-02-30 9:05", "2025-8-2 24:00", "2025-8-2 9:05:60"]
        ),
        **dict.fromkeys(
            ["2025-08-02", "2025-08-02T09:05", "0000-1-1 0:0", "45890.5", "", None]
        ),
    },
    times.api_time: {
        "2025-08-02 09:05:00": datetime(2025, 8, 2, 9, 5),
        "2025-08-02 09:05": None,
    },
    times.iso_date: {
        "2024-02-29": date(2024, 2, 29),
        "2025-02-29": None,
        "2025-2-3": None,
    },
    times.leading_date: {"2025-11-03 junk": date(2025, 11, 3), " 2025-11-03": None},
    urls.first_url: {
        f"看 https://a.test/x，好{IDEOGRAPHIC_SPACE}http://b.test": "https://a.test/x，好",
        "http:// http://b.test": "http://b.test",
        **dict.fromkeys(["HTTP://a.test", "no link", None]),
    },
    urls.last_path_segment: {
        "https://a.test/u/7//?a=1/2": "7",
        "https://a.test/u/7#top": "7#top",
        "https://?x": "https:",
    },
    urls.canonical_url: {"https://a.test/n/#x?y": "https://a.test/n"},
    urls.profile_id: {
        f"/user/profile/{CREATOR_ID}9?x": CREATOR_ID,
        "/user/profile/short": None,
    },
    urls.site_home_url: {
        "7": "https://www.example.test/user/profile/7",
        "": "",
        None: "",
    },
    json_text.undefined_as_null: {
        r'{"a":undefined,"b":"x\":undefined","c":[undefined,true,undefined]}': (
            r'{"a":null,"b":"x\":undefined","c":[null,true,null]}'
        ),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_known_values(spark, function):
    cases = CASES[function]
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def test_trim_and_remove_white_space_strip_the_same_characters(spark):
    characters = [chr(code_point) for code_point in range(1, 0x3100)]
    trimmed = evaluate(spark, text.trim, characters)
    assert trimmed == evaluate(spark, text.remove_white_space, characters)
    assert trimmed.count("") == 25


def test_tier_supports_unsorted_thresholds_and_non_monotonic_values(spark):
    def compute_reward(col):
        return numbers.tier(col, [(1, 70), (10, 40), (0, 25)])

    values = [-1.0, 0.0, 1.0, 9.9, 10.0, None]
    assert evaluate(spark, compute_reward, values, "double") == [0, 25, 70, 70, 40, 0]


def test_keywords_match_literally(spark):
    def contains_keyword(col):
        return text.contains_any(col, text.words(F.lit("2.0+  Tea")))

    assert (
        evaluate(spark, contains_keyword, ["v2.0+", "2x00", "tea", "", None])
        == [True] + [False] * 4
    )


def test_day_starts_at_local_midnight(spark):
    def to_shanghai_midnight_millis(col):
        return times.day_start_millis(col, "Asia/Shanghai")

    days = ["20250822", "20250230", "2025-08-22"]
    assert evaluate(spark, to_shanghai_midnight_millis, days) == [
        1_755_792_000_000,
        None,
        None,
    ]


def test_hours_between_and_local_time_ignore_session_time_zone_dst(spark):
    def hours_since_midnight(col):
        return times.hours_between(
            times.time_literal("2025-03-09"), times.form_time(col)
        )

    def to_shanghai_time(col):
        return times.epoch_millis_to_local_time(col, "Asia/Shanghai")

    assert evaluate(
        spark, hours_since_midnight, ["2025-03-09 02:30", "2025-03-10 00:00"]
    ) == [2.5, 24]
    assert evaluate(spark, to_shanghai_time, [1_755_792_000_000], "bigint") == [
        datetime(2025, 8, 22)
    ]


def evaluate_rounding(spark, values):
    return evaluate(
        spark, lambda col: numbers.round_half_even(col, 4), values, "double"
    )


def test_rounding_resolves_near_ties_by_exact_binary_value(spark):
    rng = random.Random(1)
    leading_digits = [rng.randrange(10 ** rng.randrange(1, 18)) for _ in range(20_000)]
    values = [float(f"{digits}5e-5") for digits in leading_digits] + [
        0.03125,
        0.09375,
        0.00005,
        -0.00015,
    ]
    assert evaluate_rounding(spark, values) == [round(value, 4) for value in values]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False), min_size=100, max_size=200))
def test_rounding_matches_python_round_for_any_double(spark, values):
    assert evaluate_rounding(spark, values) == [round(value, 4) for value in values]


def test_parse_object_accepts_only_well_formed_json_objects(spark):
    # Synthetic response bodies covering the ways a capture can be malformed.
    bodies = [
        '{"code":0}',
        ' {"other":{"code":[1]}}\n',
        '{"code":0} and more',
        '{"code":0}{"code":1}',
        '{"code":0},{"code":1}',
        '{"code":0}]}',
        '{"code":0,"data":{"list":[{"a":1},{"a":x}]}}',
        '{"code":0,"data":{"list":[',
        '{"code":0,}',
        '{"code":0,"x":NaN}',
        "{'code':0}",
        '[{"code":0}]',
        "null",
        "7",
        '""',
        "<html></html>",
        "",
    ]

    def parse_with_stdlib(body):
        try:
            value = json.loads(body, parse_constant=int)
        except ValueError:
            return None
        return {"code": value.get("code")} if isinstance(value, dict) else None

    parsed = evaluate(
        spark, lambda body: json_text.parse_object(body, "code: int"), bodies
    )
    assert dict(zip(bodies, parsed)) == {
        body: parse_with_stdlib(body) for body in bodies
    }
