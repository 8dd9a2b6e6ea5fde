"""Tests for consistent, format-preserving pseudonymization. All PII and keys here are synthetic."""

import hashlib
import ipaddress
import random
import re
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from paperkite.llm import queries
from paperkite.llm.pseudonyms import ROUNDS, feistel, pseudonymize
from tests.helpers import evaluate, get_physical_plan, collect_dicts
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    read_stored_columns,
    generate_text,
)
from tests.llm.plain_pseudonyms import iban_holds, luhn_holds, pseudonymize_text

KEY = "a key for tests"
VALID_PII_BY_KIND = {
    "card": [
        *("4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"),
        *(
            "6212345678901234569",
            "6212 3456 7890 1234 569",
            "5500\xa00000\xa00000\xa00004",
        ),
    ],
    "iban": ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"],
    "ssn": ["123-45-6789", "899-01-0001"],
    "phone": [
        *("+1 (202) 555-0143", "202-555-0143", "+44 20 7946 0958", "+12025550143"),
        *("(202) 555 0143", "13800138000", "+86 138 0013 8000"),
    ],
    "ip_address": ["192.0.2.1", "255.255.255.255"],
    "email": [
        "Jo.Doe+7@mail.example.com",
        "x@example.org",
        "иван@example.com",
        "张三@example.cn",
    ],
    "date": [
        *("1984-02-29", "02/29/1984", "29.02.1984", "February 29, 1984", "29 Feb 1984"),
        *("5 march 1984", "5 MAR 1984", "March 5 1984", "29-02-1984", "1984年3月5日"),
    ],
}
PII_NEAR_MISSES = [
    *("4111111111111112", "GB83 WEST 1234 5698 7654 32", "666-45-6789", "123-00-6789"),
    *(
        "256.0.2.1",
        "1.2.3.4.5",
        "1985-02-29",
        "13/13/2001",
        "2020-01/02",
        "Sept 31, 2001",
    ),
    *("version 2.0", "+1234", "a4111111111111111", "0.4111111111111111", "name@host"),
]


def run_pseudonymization(spark, texts, key=KEY):
    rows = collect_dicts(pseudonymize(documents(spark, list(enumerate(texts))), key))
    return {texts[row["doc_id"]]: row for row in rows}


@pytest.fixture(scope="module")
def results(spark):
    texts = [
        *(text for texts in VALID_PII_BY_KIND.values() for text in texts),
        *PII_NEAR_MISSES,
    ]
    return run_pseudonymization(
        spark, [*texts, *(f"See {text}, or ({text})." for text in texts)]
    )


def test_feistel_network_is_a_permutation_invertible_with_the_key(spark):
    def decrypt(symbols, radices):
        for round_idx in reversed(range(ROUNDS)):
            other_half = symbols[1 - round_idx % 2 :: 2]
            for position in range(round_idx % 2, len(symbols), 2):
                digest = hashlib.sha256(
                    f"{KEY}|{round_idx}|{position}|{other_half}".encode()
                )
                shift = int(digest.hexdigest()[:15], 16)
                symbols[position] = (symbols[position] - shift) % radices[position]
        return symbols

    radices = [7, 10, 3]
    domain = [list(symbols) for symbols in product(*map(range, radices))]
    ciphertexts = evaluate(
        spark, lambda col: feistel(col, F.lit(radices), KEY), domain, "array<int>"
    )
    assert sorted(ciphertexts) == domain != ciphertexts
    assert [decrypt(ciphertext, radices) for ciphertext in ciphertexts] == domain


@pytest.mark.parametrize("kind", VALID_PII_BY_KIND)
def test_valid_pii_is_replaced_consistently_in_any_context(results, kind):
    for text in VALID_PII_BY_KIND[kind]:
        pseudonym = results[text]["text"]
        assert pseudonym != text and results[text]["pseudonyms"] == [
            {"kind": kind, "value": pseudonym}
        ]
        assert (
            results[f"See {text}, or ({text})."]["text"]
            == f"See {pseudonym}, or ({pseudonym})."
        )


def test_trailing_text_does_not_prevent_detection(spark):
    adjacent_pairs = [
        ("ES91 2100 0418 4502 0005 1332", "BANK"),
        ("BE68539007547034", "4111 1111 1111 1111"),
        ("+44 20 7946 0958", "1984-02-29"),
        ("+49 (30) 1234 5678", "4111 1111 1111 1111"),
        ("+34 912 345 678", "4111 1111 1111 1111"),
    ]
    rows_by_text = run_pseudonymization(
        spark, [text for pair in adjacent_pairs for text in (*pair, " ".join(pair))]
    )
    for value, suffix in adjacent_pairs:
        pseudonym = rows_by_text[value]["text"]
        expected_suffix = rows_by_text[suffix]["text"]
        assert pseudonym != value
        assert (
            rows_by_text[f"{value} {suffix}"]["text"]
            == f"{pseudonym} {expected_suffix}"
        )


def test_detects_card_after_any_pin_and_before_any_security_code(spark, results):
    def embed_in_digit_contexts(card):
        prefixed_lines = [f"PIN {pin:04d} {card}" for pin in range(10_000)]
        return "\n".join(
            prefixed_lines + [f"{card} {code:03d}" for code in range(1_000)]
        )

    card = "4111 1111 1111 1111"
    (row,) = run_pseudonymization(spark, [embed_in_digit_contexts(card)]).values()
    assert (
        row["text"].splitlines()
        == embed_in_digit_contexts(results[card]["text"]).splitlines()
    )


def test_matches_python_reference_on_random_texts(spark):
    def generate_fragment():
        digits = "".join(
            rng.choices("0123456789", k=rng.choice([1, 2, 3, 4, 4, 4, 4, 16]))
        )
        return rng.choice([digits, digits, rng.choice(values)]) + rng.choice(separators)

    rng = random.Random(8)
    separators = [*"     --./\n", ", ", "", "是", " é ", " +", "😀"]
    values = [
        *(text for texts in VALID_PII_BY_KIND.values() for text in texts),
        *PII_NEAR_MISSES,
    ]
    texts = [
        "".join(generate_fragment() for _ in range(rng.randint(1, 40)))
        for _ in range(600)
    ]
    for text, row in run_pseudonymization(spark, texts).items():
        assert row["text"] == pseudonymize_text(text, KEY)


def test_query_raises_without_key(spark, data_root, monkeypatch):
    monkeypatch.delenv(queries.PSEUDONYM_KEY_VARIABLE, raising=False)
    with pytest.raises(ValueError, match="need a key"):
        queries.pseudonymize_documents(spark, str(data_root / "sf0.001"))


def test_replaces_emails_with_accented_characters(spark):
    expected_patterns = {
        "josé@example.org": "...é@example.org",
        "paweł@büro.example": "....ł@büro.example",
    }
    for text, row in run_pseudonymization(spark, list(expected_patterns)).items():
        assert row["text"] != text and re.fullmatch(
            expected_patterns[text], row["text"]
        )


def test_near_misses_are_unchanged(results):
    assert [results[text]["text"] for text in PII_NEAR_MISSES] == PII_NEAR_MISSES


def test_pseudonyms_preserve_format_and_pass_validation(results):
    def to_format_mask(text):
        text = re.sub("[一-龥]", "文", re.sub("[а-я]", "я", text))
        return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", text)))

    pseudonyms = {
        kind: [results[text]["text"] for text in texts]
        for kind, texts in VALID_PII_BY_KIND.items()
    }
    for kind in ("card", "iban", "ssn", "phone", "email"):
        assert list(map(to_format_mask, pseudonyms[kind])) == list(
            map(to_format_mask, VALID_PII_BY_KIND[kind])
        )
    assert all(map(luhn_holds, pseudonyms["card"]))
    assert all(map(ipaddress.ip_address, pseudonyms["ip_address"]))
    assert all(map(iban_holds, pseudonyms["iban"]))


def test_pseudonyms_are_consistent_across_formats(results):
    def get_pseudonym_digits(text):
        return re.sub(r"\D", "", results[text]["text"])

    assert get_pseudonym_digits("4111111111111111") == get_pseudonym_digits(
        "4111 1111 1111 1111"
    )
    assert (
        get_pseudonym_digits("+1 (202) 555-0143")
        == get_pseudonym_digits("+12025550143")
        == "1" + get_pseudonym_digits("202-555-0143")
    )
    assert get_pseudonym_digits("6212345678901234569") == get_pseudonym_digits(
        "6212 3456 7890 1234 569"
    )
    assert get_pseudonym_digits("+86 138 0013 8000") == "86" + get_pseudonym_digits(
        "13800138000"
    )
    date_formats = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %b %Y"]
    parsed_dates = {
        datetime.strptime(results[text]["text"], fmt)
        for text, fmt in zip(VALID_PII_BY_KIND["date"], date_formats)
    }
    assert len(parsed_dates) == 1


def test_date_pseudonyms_are_collision_free_and_key_dependent(spark, results):
    dates_text = " ".join(
        str(date(1900, 1, 1) + timedelta(n)) for n in range(0, 73_049, 24)
    )
    rows_by_text = run_pseudonymization(
        spark, [f"{dates_text} 2099-12-31", "1984-02-29"], "another key"
    )
    pseudonyms = set(
        map(
            date.fromisoformat, rows_by_text[f"{dates_text} 2099-12-31"]["text"].split()
        )
    )
    assert len(pseudonyms) == len(dates_text.split()) + 1
    assert min(pseudonyms).year >= 1900 and max(pseudonyms).year <= 2099
    assert rows_by_text["1984-02-29"]["text"] != results["1984-02-29"]["text"]


def test_preserves_edge_case_rows_and_replaces_pii_at_end_of_long_text(spark, results):
    long_text = generate_text(1, 200_000)
    docs_df = documents(spark, [*make_edge_case_rows(), (1, f"{long_text} 192.0.2.1")])
    actual_df = pseudonymize(docs_df.withColumn("pseudonyms", F.lit(1)), KEY).drop(
        "pseudonyms"
    )
    expected_df = documents(
        spark,
        [*make_edge_case_rows(), (1, f"{long_text} {results['192.0.2.1']['text']}")],
    )
    assert sorted(map(str, collect_dicts(actual_df))) == sorted(
        map(str, collect_dicts(expected_df))
    )
    assert pseudonymize(documents(spark, []), KEY).isEmpty()


def test_query_replaces_all_pii_without_python_udfs_or_shuffle(
    spark, data_dir, configure
):
    configure({queries.PSEUDONYM_KEY_SETTING: KEY})
    result_df = queries.pseudonymize_documents(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
    texts = dict(read_stored_columns(data_dir, "documents", "doc_id", "text"))
    pii_pattern = re.compile(
        r"(?i)\S+@\S+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+(?:\.\d+){3}\b|\b\d{16}\b"
    )
    for row in collect_dicts(result_df):
        text = texts[row["doc_id"]]
        pii_values = [
            x
            for x in pii_pattern.findall(text or "")
            if not x.isdigit() or luhn_holds(x)
        ]
        assert row["n_replaced"] == len(pii_values)
        assert not any(value in row["text"] for value in pii_values)
        assert pii_values or row["text"] == text
        assert row["text"] == (text and pseudonymize_text(text, KEY))
