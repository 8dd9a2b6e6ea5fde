"""Tests for license detection against known statements, a brute-force scan and reference SQL."""

import re
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paperkite.llm import queries
from paperkite.llm.licenses import RULES, Rule, Scanner, scan_licenses
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    read_stored_columns,
    generate_text,
)

BSD_PREAMBLE = """Redistribution and use in source and binary forms, with or without
modification, are permitted"""
LICENSE_STATEMENT_CASES = {
    "Released under the MIT\nLicense.": ["mit"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "under the terms of the GNU Lesser General Public License as published by the Free Software"
    " Foundation; either version 2.1 of the License, or (at your option) any later version": [
        "lgpl-2.1"
    ],
    "GNU Affero General Public License v3.0": ["agpl-3"],
    "See the GNU General Public License.": ["gpl"],
    f"{BSD_PREAMBLE} provided that the notice is kept.": ["bsd-2-clause"],
    f"{BSD_PREAMBLE}. No name may be used to endorse or promote products derived from this software.": [
        "bsd-3-clause"
    ],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "Creative Commons Attribution-ShareAlike 3.0": ["cc-by-sa"],
    "Creative Commons Attribution 4.0 International": ["cc-by"],
    "Dual: Mozilla Public License 2.0 or the ISC license": ["isc", "mpl-2"],
    "Tous droits réservés.": ["all-rights-reserved"],
    "TOUS DROITS RÉSERVÉS": ["all-rights-reserved"],
    "©2024本站版权所有": ["all-rights-reserved"],
    "Licensed under the “MIT License”.": ["mit"],
    "本项目采用MIT License。": ["mit"],
    "ＭＩＴ Li\N{SOFT HYPHEN}cense™—or the ISC license": ["isc", "mit"],
    "CC\N{NO-BREAK SPACE}BY\N{NON-BREAKING HYPHEN}SA 4.0": ["cc-by-sa"],
    "This is not released under the MIT License.": [],
    "It is GPL-compatible, and not in the public domain.": [],
    "Er kam mit dem Zug vom MIT.": [],
}
PATTERNS = [re.compile(f" (?:{rule.pattern})(?= )") for rule in RULES]


def find_all_matches(text):
    """Return (rule, word positions) for every match, without using the keyword prefilter."""
    normalized = unicodedata.normalize(
        "NFKC", re.sub("[™\N{SOFT HYPHEN}]", "", text)
    ).lower()
    tokenized = " ".join(["", *re.findall(r"[一-龥]|[^\W_一-龥]+", normalized), ""])
    return [
        (
            rule,
            set(range(*(tokenized.count(" ", 0, offset) for offset in match.span()))),
        )
        for rule, pattern in zip(RULES, PATTERNS)
        for match in pattern.finditer(tokenized)
    ]


def classify_brute_force(text):
    """Return the labels and score, resolving overlaps by comparing matches pairwise."""
    ranked = sorted(find_all_matches(text), key=lambda x: (-x[0].priority, -len(x[1])))
    selected = []
    for i, (rule, positions) in enumerate(ranked):
        is_contained = any(positions <= other for _, other in ranked[:i])
        if not is_contained and not any(positions & other for _, other in selected):
            selected.append((rule, positions))
    labelled_rules = [rule for rule, _ in selected if rule.label]
    return (
        sorted({x.label for x in labelled_rules}),
        max([0, *(x.priority for x in labelled_rules)]) / 100,
    )


def get_unsuppressed_labels(scanner, text):
    detections = scanner.scan(text.encode())["detections"]
    return sorted(
        {label for _, label, *_, suppressed in detections if label and not suppressed}
    )


@pytest.mark.parametrize("text", LICENSE_STATEMENT_CASES)
def test_known_statements(text):
    assert (
        get_unsuppressed_labels(Scanner(RULES), f"Some words. {text} More words.")
        == LICENSE_STATEMENT_CASES[text]
    )


def test_prefilter_has_no_false_negatives():
    assert len(RULES) > 250
    for text in LICENSE_STATEMENT_CASES:
        expected = {rule.name for rule, _ in find_all_matches(text)}
        assert {
            name for name, *_ in Scanner(RULES).scan(text.encode())["detections"]
        } == expected


def test_every_rule_detects_text_generated_from_its_pattern():
    scanner = Scanner(RULES)
    for rule in RULES:
        pattern = rule.pattern.replace("[^ ]+", "word").replace(r"\d", "[0-9]")

        @settings(max_examples=12, deadline=None, database=None, derandomize=True)
        @given(st.from_regex(pattern, fullmatch=True))
        def assert_rule_matches(rule_name, text):
            assert rule_name in {
                name for name, *_ in scanner.scan(text.encode())["detections"]
            }

        assert_rule_matches(rule.name)


def test_overlaps_resolve_by_containment_then_priority_length_and_order():
    def resolve_labels(*rule_specs):
        rules = [
            Rule(text, text, priority, (text[0],), text)
            for text, priority in rule_specs
        ]
        return get_unsuppressed_labels(Scanner(rules), "a b c d e")

    assert resolve_labels(("b c", 50), ("a b c", 50)) == ["a b c"]
    assert resolve_labels(("b c", 60), ("a b c", 50)) == ["b c"]
    assert resolve_labels(("a b", 50), ("b c d", 50), ("e", 10)) == ["b c d", "e"]
    assert resolve_labels(("b c", 50), ("a b", 50)) == ["b c"]


def test_handles_edge_case_rows_and_statement_at_end_of_long_text(spark):
    rows = [
        *make_edge_case_rows(),
        (1, f"{generate_text(1, 200_000)} SPDX-License-Identifier: ISC"),
    ]
    result_rows = collect_dicts(scan_licenses(documents(spark, rows)))
    assert len(result_rows) == len(rows)
    (row,) = (
        row for row in result_rows if row["score"] or row["labels"] or row["detections"]
    )
    assert (row["n_words"], row["labels"], row["score"]) == (200_004, ["isc"], 0.95)
    assert (row["detections"][0]["start"], row["detections"][0]["end"]) == (
        200_000,
        200_004,
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_base_phrases_are_counted_when_suppressed_by_longer_match(spark, tmp_path):
    text = "cc by nc, CC-BY-NC-SA; éunder the MIT license; not released under the MIT license"
    documents(spark, [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_tuples(
        queries.license_findings(spark, str(tmp_path)).drop("score")
    ) == [
        (1, 17, 3, 0, 13, "cc-by-nc,mit", "cc-by-nc,cc-by-nc-sa,mit"),
        (2, 0, 0, None, None, "", ""),
    ]


def test_unicode_normalization_preserves_word_positions_and_base_phrases(
    spark, tmp_path
):
    text = "— 本站：under the “MIT License” … cc by nc"
    docs_df = documents(spark, [(1, text)])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    findings_df = queries.license_findings(spark, str(tmp_path)).drop("score")
    assert collect_sorted_tuples(findings_df) == [
        (1, 9, 1, 6, 6, "cc-by-nc", "cc-by-nc,mit")
    ]
    detection, *_ = collect_dicts(scan_licenses(docs_df))[0]["detections"]
    assert (detection["label"], detection["start"], detection["end"]) == ("mit", 3, 5)


def test_labels_and_scores_match_brute_force(spark, data_root):
    rows = read_stored_columns(data_root / "sf0.01", "documents", "doc_id", "text")
    rows += enumerate(
        (f"{a} {b}" for a in LICENSE_STATEMENT_CASES for b in LICENSE_STATEMENT_CASES),
        1_000_000,
    )
    actual = collect_sorted_tuples(
        scan_licenses(documents(spark, rows)), "doc_id", "labels", "score"
    )
    assert_same_rows(
        actual, [(doc_id, *classify_brute_force(text or "")) for doc_id, text in rows]
    )


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, queries.BASE_PHRASE_POSITIONS_SQL)
    findings_df = queries.license_findings(spark, data_dir)
    assert_same_rows(
        collect_sorted_tuples(findings_df, *expected.column_names), expected.to_pylist()
    )
