"""Tests comparing JSON member extraction with Python's JSON parser on synthetic documents."""

import json
import random
from decimal import Context, Decimal

from pyspark.sql import functions as F

from paperkite.functions.json_members import cell_text, extract_array_items, members
from tests.helpers import evaluate

NUMBERS = [
    *(
        "0",
        "-0.0",
        "10",
        "100.0",
        "0.050",
        "5e-4",
        "-1.5E+21",
        "1.25e1",
        "0e5",
        "120e-1",
        "1e-400",
    ),
    *("12345678901234567.89", "9" * 60, "0." + "3" * 60, "1E0000000000002"),
]
STRINGS = [
    "",
    ":",
    "1:",
    "12.5",
    "true",
    '"',
    "\\",
    '\\":1:"',
    ",{[",
    "文😀",
    "\0\n",
    "\\uD83D",
]
JSON_TYPES_BY_FIRST_CHAR = {
    "[": "array",
    "{": "object",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": None,
}


def spelt(rng, depth, type_code=None):
    """Return a random JSON value in two forms: verbose (extra whitespace, escapes) and compact."""
    type_code = type_code or rng.choice("nsl" + "ao" * (depth > 0))
    if type_code == "s":
        text = rng.choice(STRINGS)
        return json.dumps(text), json.dumps(text, ensure_ascii=False)
    if type_code in "nl":
        return (
            rng.choice(NUMBERS if type_code == "n" else ["true", "false", "null"]),
        ) * 2
    elements = [spelt(rng, depth - 1) for _ in range(rng.randint(0, 5))]
    if type_code == "a":
        return render_json_container("[]", elements)
    return render_json_object([(spelt(rng, 0, "s"), element) for element in elements])


def render_json_container(brackets, elements):
    verbose = " ,\n".join(x for x, _ in elements)
    compact = ",".join(x for _, x in elements)
    return f" {verbose}\t".join(brackets), compact.join(brackets)


def render_json_object(pairs):
    return render_json_container(
        "{}", [(f"{k[0]} : {v[0]}", f"{k[1]}:{v[1]}") for k, v in pairs]
    )


def test_extract_array_items_preserves_tokens(spark):
    rng = random.Random(1)
    arrays = [[spelt(rng, 3, "o") for _ in range(i % 5)] for i in range(200)]
    bodies = [
        '{"n": 1.5, "data": {"list": %s}}' % render_json_container("[]", items)[0]
        for items in arrays
    ]
    actual = evaluate(
        spark,
        lambda body: extract_array_items(body, ["data", "list"]),
        [*bodies, "{}", None],
    )
    assert actual == [
        *([compact for _, compact in items] for items in arrays),
        None,
        None,
    ]


def test_members_preserves_key_order_and_keeps_last_value_per_key(spark):
    def build_expected_member(key, token):
        text = json.loads(token) if token[0] in '"n' else token
        return {
            "key": json.loads(key),
            "kind": JSON_TYPES_BY_FIRST_CHAR.get(token[0], "number"),
            "text": text,
        }

    rng = random.Random(2)
    objects = [
        [(spelt(rng, 0, "s"), spelt(rng, 2)) for _ in range(i % 9)] for i in range(300)
    ]
    actual = evaluate(
        spark, members, [render_json_object(pairs)[0] for pairs in objects]
    )
    deduplicated_objects = [
        {key[1]: value[1] for key, value in pairs} for pairs in objects
    ]
    assert actual == [
        [build_expected_member(*pair) for pair in obj.items()]
        for obj in deduplicated_objects
    ]


def test_members_parses_long_and_nested_values_and_returns_null_for_non_objects(spark):
    nested_value = "[" * 500 + "1.10" + "]" * 500
    long_value = json.dumps(['\\"' * 200_000])
    documents = [f'{{"a":{nested_value},"b":{long_value}}}', None, "", "[1]", '{"a":']
    parsed_members, *non_object_results = evaluate(spark, members, documents)
    assert [member["text"] for member in parsed_members] == [nested_value, long_value]
    assert non_object_results == [None] * 4


def test_cell_text_formats_numbers_as_exact_plain_decimals(spark):
    exact_context = Context(prec=1000)
    documents = [f'{{"n":{token}}}' for token in (*NUMBERS, "1e99999999999")]
    actual = evaluate(
        spark, lambda col: F.transform(members(col), cell_text)[0], documents
    )
    expected = [
        f"{exact_context.plus(Decimal(token).normalize(exact_context)):f}"
        for token in NUMBERS
    ]
    assert actual == [*expected, "1e99999999999"]
