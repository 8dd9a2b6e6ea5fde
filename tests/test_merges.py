"""Test that incremental merges are idempotent and independent of batch boundaries and order."""

from datetime import date
from operator import itemgetter

import pytest

from paperkite.jobs import merges
from paperkite.jobs.exports import archive_tasks
from paperkite.jobs.payouts import resettle_payouts
from paperkite.plans.orders import build_archive_index
from paperkite.sinks.store import TableStore
from paperkite.sources import layouts
from tests.builders import (
    time_at,
    make_response_body,
    make_creator_detail,
    make_page,
    make_single_page,
)
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    save,
    run_named_sql,
    read_stored_table,
    collect_sorted_tuples,
)

PAGES = (layouts.API_PAGES, "capture_id")
DETAILS = (layouts.CREATOR_DETAILS, "detail_id")

# Query name -> (merge job, inputs). Each input pairs a layout with the key it is batched by.
MERGE_CASES = {
    "current_payees": (
        merges.merge_payees,
        [(layouts.PAYEE_REGISTRATIONS, "registration_id")],
    ),
    "upsert_creator_master": (merges.merge_creators, [PAGES, DETAILS]),
    "creator_price_history": (merges.merge_price_history, [PAGES, DETAILS]),
    "upsert_order_states": (merges.merge_orders, [PAGES]),
    "upsert_heat_promotions": (merges.merge_promotions, [PAGES]),
    "archive_raw_tasks": (
        lambda *args: build_archive_index(archive_tasks(*args)),
        [PAGES],
    ),
}


@pytest.mark.parametrize("name", MERGE_CASES)
def test_overlapping_out_of_order_batches_match_full_load(
    spark, data_root, tmp_path, name
):
    job, inputs = MERGE_CASES[name]
    data_dir = data_root / "sf0.01"
    for batch, (start, end) in enumerate([(0.4, 1.0), (0.0, 0.6)]):
        paths = []
        for layout, key_column in inputs:
            rows = read_stored_table(data_dir, layout)
            keys = sorted({row[key_column] for row in rows})
            batch_keys = set(keys[int(start * len(keys)) : int(end * len(keys))])
            batch_rows = [row for row in rows if row[key_column] in batch_keys]
            paths.append(save(tmp_path / f"{layout.name}-{batch}", layout, batch_rows))
        merged_df = job(spark, *paths, str(tmp_path / "store"))
    expected = run_named_sql(data_dir, name)
    assert_same_rows(
        collect_dicts(merged_df.select(expected.column_names)), expected.to_pylist()
    )


def test_registrations_with_invalid_timestamps_are_quarantined_once_across_batches(
    spark, tmp_path
):
    for batch, account in enumerate("aba"):
        registration = {"red_id": account, "submitted_at": "yesterday"}
        input_path = save(
            tmp_path / f"forms-{batch}", layouts.PAYEE_REGISTRATIONS, [registration]
        )
        merged_df = merges.merge_payees(spark, input_path, str(tmp_path / "store"))
    assert merged_df.isEmpty()
    quarantine_df = TableStore(spark, str(tmp_path / "store")).read("quarantine")
    assert collect_sorted_tuples(quarantine_df, "red_id") == [("a",), ("b",)]


def test_late_arriving_record_splits_existing_price_version(spark, tmp_path):
    empty_pages_path = save(tmp_path / "pages", layouts.API_PAGES, [])

    def merge_prices(*observations):
        rows = [
            make_creator_detail(h, h, userId="a", picturePrice=p, videoPrice=0)
            for h, p in observations
        ]
        details_path = save(
            tmp_path / f"details-{len(rows)}", layouts.CREATOR_DETAILS, rows
        )
        history_df = merges.merge_price_history(
            spark, empty_pages_path, details_path, str(tmp_path / "store")
        )
        return collect_sorted_tuples(
            history_df,
            "version",
            "picture_price",
            "valid_from",
            "valid_to",
            "sightings",
        )

    assert merge_prices((1, 10), (3, 10)) == [(1, 10, time_at(1), None, 2)]
    assert merge_prices((2, 20)) == [
        (1, 10, time_at(1), time_at(2), 1),
        (2, 20, time_at(2), time_at(3), 1),
        (3, 10, time_at(3), None, 1),
    ]


def test_capture_is_merged_only_when_complete(spark, tmp_path):
    tasks = [{"orderVos": [{"orderId": "1"}, {"kolId": "no id"}]}]
    pages = [
        make_page("tasks", 1, page_num, make_response_body("tasks", tasks, 2))
        for page_num in (1, 2)
    ]
    store_path = str(tmp_path / "store")

    def merge_pages(page_count):
        pages_path = save(
            tmp_path / f"pages-{page_count}", layouts.API_PAGES, pages[:page_count]
        )
        return collect_sorted_tuples(
            merges.merge_orders(spark, pages_path, store_path), "order_id", "captures"
        )

    assert merge_pages(1) == []
    assert merge_pages(2) == merge_pages(3) == [("1", 1)]
    assert collect_sorted_tuples(
        TableStore(spark, store_path).read("quarantine"), "page_num"
    ) == [(1,), (2,)]


def test_promotions_preserve_fields_added_in_later_batches(spark, tmp_path):
    for hours, extra_fields in enumerate([{}, {"refund": 5}]):
        pages = [
            make_single_page(
                "heat", hours, [{"heatId": "h", **extra_fields}, {}], hours
            )
        ]
        pages_path = save(tmp_path / f"pages-{hours}", layouts.API_PAGES, pages)
        merged_df = merges.merge_promotions(spark, pages_path, str(tmp_path / "store"))
    assert collect_sorted_tuples(merged_df, "other_keys", "record") == [
        (["refund"], '{"heatId":"h","refund":5}')
    ]
    assert TableStore(spark, str(tmp_path / "store")).read("quarantine").count() == 2


def test_cost_upload_merge_is_order_independent_and_idempotent(spark, tmp_path):
    existing_row = {"account_name": "a ", "cost_date": date(2025, 8, 1), "likes": 9}
    sheet_path = save(
        tmp_path / "sheet",
        layouts.COST_SHEET,
        [existing_row, existing_row, {"account_name": "a"}],
    )
    original_bytes = (tmp_path / "sheet").read_bytes()
    header = ",".join(layouts.COST_SHEET.headers.values())
    csv_by_file_id = {
        1: f"{header}\na,,1\nb,,1\n,bad,1.5",
        2: f"{header}\na,,2\na,bad,2",
        3: "x\n1",
    }
    for batch, file_ids in enumerate([[2, 3], [1], [2, 3]]):
        files = [
            {
                "file_id": file_id,
                "sheet_kind": "costs",
                "file_name": "c.csv",
                "file_bytes": csv_by_file_id[file_id],
            }
            for file_id in file_ids
        ]
        uploads_path = save(tmp_path / f"uploads-{batch}", layouts.SHEET_FILES, files)
        merged_df = merges.merge_cost_uploads(
            spark, sheet_path, uploads_path, str(tmp_path / "store")
        )
    actual = map(
        itemgetter("account_name", "likes", "source_file_id"), collect_dicts(merged_df)
    )
    assert_same_rows(actual, [("a", 2, 2)] * 2 + [("a ", 9, None)] * 2 + [("b", 1, 1)])
    assert (tmp_path / "sheet").read_bytes() == original_bytes


def test_adjustments_are_appended_once(spark, tmp_path):
    posts = [
        {
            "nickname": "a",
            "note_url": "u",
            "submission_time": time,
            "like_number": likes,
            "fans": fans,
        }
        for time, likes, fans in [
            ("2025-9-1 0:0", "1", "5"),
            (None, "2", "1"),
            ("?", "1000", "0"),
        ]
    ]

    def resettle(post_count):
        submissions_path = save(
            tmp_path / f"posts-{post_count}", layouts.SUBMISSIONS, posts[:post_count]
        )
        ledger_df = resettle_payouts(
            spark, submissions_path, str(tmp_path / "store"), "2025-10-01"
        )
        return collect_sorted_tuples(ledger_df, "submission_id", "adjustment", "reason")

    initial_adjustments = [(1, -200, "outranked"), (2, 100, "new")]
    assert resettle(2) == initial_adjustments
    assert (
        resettle(3)
        == resettle(4)
        == sorted([*initial_adjustments, (2, -100, "outranked"), (3, 70, "new")])
    )
    assert collect_sorted_tuples(
        TableStore(spark, str(tmp_path / "store")).read("settlement"), "amount"
    ) == [(200,)]
