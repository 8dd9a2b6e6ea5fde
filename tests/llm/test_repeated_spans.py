"""Test the suffix index and repeated span removal against brute-force window counts."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import pytest

from paperkite.llm import queries
from paperkite.llm import repeated_spans as spans_module
from paperkite.llm.repeated_spans import (
    index_and_deduplicate_batch,
    remove_spans,
    remove_repeated_spans,
    repeated_spans,
)
from paperkite.llm.suffix_index import IndexConfig, SuffixIndex
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
    written_plans,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    read_stored_columns,
    generate_text,
)


def compute_expected_removals(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[offset : offset + width]
        for data in texts
        for offset in range(len(data) - width + 1)
    )
    removals = []
    for (doc_id, _), data in zip(rows, texts):
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - width + 1):
            if window_counts[data[offset : offset + width]] > 1:
                duplicate_mask[offset : offset + width] = b"\1" * width
        removed_spans, retained_bytes, start = [], b"", 0
        for is_duplicate, run in groupby(duplicate_mask):
            end = start + len(list(run))
            if is_duplicate:
                removed_spans.append((start, end))
            else:
                retained_bytes += data[start:end]
            start = end
        removals.append((doc_id, len(data), removed_spans, retained_bytes))
    return removals


def collect_removals(result_df):
    return [
        (
            doc_id,
            size,
            [(span["start"], span["end"]) for span in removed_spans],
            retained_bytes,
        )
        for doc_id, size, removed_spans, retained_bytes in map(
            dict.values, collect_dicts(result_df)
        )
    ]


def make_overlapping_texts(width):
    """Build texts from substrings of a shared source, each roughly one window long."""
    rng = random.Random(width)
    source = generate_text("source", 20 * width).replace("7", "é")

    def sample_substring():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(width // 2, 2 * width)]

    texts = [
        "|".join(sample_substring() for _ in range(rng.randint(1, 5)))
        for _ in range(60)
    ]
    texts += ["a" * width, "b" * (width + 1), "cd" * width, f"x{'efg' * width}y"]
    texts += [
        f"{'h' * 3 * width}|{'h' * width}",
        f"{source[:9] * width}{source[: 2 * width]}",
    ]
    return list(enumerate(texts))


@pytest.mark.parametrize("width, batches", [(200, 3), (20, 1)])
def test_removed_spans_match_brute_force(spark, width, batches):
    rows = make_overlapping_texts(width) + make_edge_case_rows()
    result_df = remove_repeated_spans(documents(spark, rows), width, batches)
    assert_same_rows(
        collect_removals(result_df), compute_expected_removals(rows, width)
    )


def test_skewed_prefix_is_compared_across_cells(spark):
    passage = generate_text("hot", 100)
    rows = [
        (n, f"{generate_text(n, 40)}{passage[: 190 + n % 20]}{generate_text(-n, 40)}")
        for n in range(80)
    ]
    result_df = remove_repeated_spans(
        documents(spark, rows), batches=1, cell_stretches=3
    )
    assert_same_rows(collect_removals(result_df), compute_expected_removals(rows, 200))


def test_equal_size_levels_merge_and_persist_across_index_instances(spark, tmp_path):
    rows = make_overlapping_texts(60)
    config = IndexConfig(60, 16, buckets=2)
    index_path = str(tmp_path / "index")
    index = SuffixIndex(spark, index_path, config)
    level_sizes = []
    for batch in range(5):
        if batch == 3:
            index = SuffixIndex(spark, index_path, config)
        index.add(documents(spark, rows[batch::5]))
        level_sizes.append(list(index.levels().values()))
    assert level_sizes == [[1], [2], [1, 2], [4], [1, 4]]
    batches_with_level = sorted(
        path.parent.name[-1] for path in tmp_path.glob("index/*/batch-*/level")
    )
    assert batches_with_level == ["2", "3", "4", "5"]
    assert index.matches().count() == index.matches().distinct().count()
    docs_df = documents(spark, rows)
    result_df = remove_spans(docs_df, repeated_spans(docs_df, index.matches(), 60))
    assert_same_rows(collect_removals(result_df), compute_expected_removals(rows, 60))
    with pytest.raises(ValueError, match="holds something else"):
        SuffixIndex(spark, index_path, IndexConfig(61, 16, buckets=2))


def test_new_batch_does_not_shuffle_unmatched_existing_documents(
    spark, tmp_path, monkeypatch
):
    def spy_probably_listed(rows, listed):
        shuffled_ids.extend(
            collect_sorted_tuples(original_probably_listed(rows, listed), "doc_id")
        )
        return original_probably_listed(rows, listed)

    existing_rows = [
        (n, f"{generate_text(n // 2, 100)} {generate_text(1000 + n, 100)}")
        for n in range(200)
    ]
    new_rows = [
        (500, f"{generate_text(500, 50)}{existing_rows[7][1][-333:-50]}!"),
        (501, generate_text(501, 100)),
    ]
    index = SuffixIndex(spark, str(tmp_path), IndexConfig(buckets=2))
    index.add(documents(spark, existing_rows))
    shuffled_ids = []
    original_probably_listed = spans_module.probably_listed
    monkeypatch.setattr(spans_module, "probably_listed", spy_probably_listed)
    result_df = index_and_deduplicate_batch(
        index, documents(spark, new_rows), documents(spark, existing_rows)
    )
    assert_same_rows(
        collect_removals(result_df),
        compute_expected_removals(existing_rows + new_rows, 200)[-2:],
    )
    assert shuffled_ids == [(7,), (500,)]


def make_shared_passage_batches(lengths):
    """Build two batches whose nth texts share a passage of exactly ``lengths[n]`` bytes."""
    passages = [
        generate_text(f"passage {n}", 100)[:length] for n, length in enumerate(lengths)
    ]
    return [
        [
            (
                n,
                f"{generate_text(n, 60)}{delimiter}{passage}{delimiter}{generate_text(f'end {n}', 60)}",
            )
            for n, passage in enumerate(passages, first_id)
        ]
        for first_id, delimiter in ((0, "<"), (10_000, ">"))
    ]


def test_scan_distinguishes_full_matches_from_shared_prefixes(spark, tmp_path):
    lengths = [90, 120, 200] * 100
    index = SuffixIndex(spark, str(tmp_path), IndexConfig(buckets=2))
    for batch in make_shared_passage_batches(lengths):
        index.add(documents(spark, batch))
    match_counts = Counter(
        lengths[n % 10_000]
        for (n,) in set(collect_sorted_tuples(index.matches(), "doc_id"))
    )
    assert match_counts[200] == 200
    assert match_counts[90] + match_counts[120] <= 4


@pytest.mark.parametrize("width, head_bytes", [(200, 32), (61, 8), (16, 16)])
def test_matches_near_window_length_across_levels(spark, tmp_path, width, head_bytes):
    first_batch, second_batch = make_shared_passage_batches(
        [width - 1, width, width + 1] * 80
    )
    # This batch adds full-length matches for entries that previously shared only a prefix.
    copies = [(20_000 + n, text[150:-150]) for n, text in first_batch[::2]]
    index = SuffixIndex(spark, str(tmp_path), IndexConfig(width, head_bytes, buckets=2))
    for rows in (first_batch, second_batch, copies):
        index.add(documents(spark, rows))
    rows = first_batch + second_batch + copies
    docs_df = documents(spark, rows)
    result_df = remove_spans(docs_df, repeated_spans(docs_df, index.matches(), width))
    assert_same_rows(
        collect_removals(result_df), compute_expected_removals(rows, width)
    )


def test_long_single_character_run_yields_one_entry_and_one_span(spark, tmp_path):
    docs_df = documents(spark, [(1, "=" * 10_000_000)])
    index = SuffixIndex(spark, str(tmp_path), IndexConfig(buckets=2))
    index.add(docs_df)
    assert index.matches().count() == 1
    assert collect_sorted_tuples(
        repeated_spans(docs_df, index.matches(), 200), "start", "end"
    ) == [(0, 10_000_000)]


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_spans(documents(spark, []), batches=2).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    removals = compute_expected_removals(
        read_stored_columns(data_dir, "documents", "doc_id", "text"), 200
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, removed_spans, retained_bytes in removals
    ]
    assert_same_rows(
        collect_sorted_tuples(queries.remove_repeated_passages(spark, data_dir)),
        expected,
    )


def test_batch_is_scanned_against_levels_without_shuffle(spark, tmp_path):
    index = SuffixIndex(
        spark, str(tmp_path / "an index"), IndexConfig(60, 16, buckets=3)
    )
    with written_plans() as plans:
        for batch in range(2):
            index.add(documents(spark, [(batch, generate_text("twice", 50))]))
    scan_plans = [plan for plan in plans[spark] if "MapInArrow" not in plan]
    assert len(scan_plans) == 3 and not any("Exchange" in plan for plan in scan_plans)
    assert set(collect_sorted_tuples(index.matches(), "doc_id")) == {(0,), (1,)}
