"""Tests that streaming results are independent of batching, arrival order and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from paperkite.queries import streams
from paperkite.sinks.store import TableStore
from paperkite.sources.layouts import API_PAGES, SHEET_FILES, SUBMISSIONS, WEB_CAPTURES
from paperkite.streaming import captures, submissions, visits
from paperkite.streaming.sinks import TriggerConfig
from tests.builders import time_at, make_response_body, make_note_link, make_page, visit
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    save,
    run_named_sql,
    read_stored_table,
    collect_sorted_tuples,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture
def source(data_root):
    return data_root / "sf0.01"


@pytest.fixture
def replay(spark, source, tmp_path):
    """Run a job on one third of its shuffled inputs, then restart it with the other two thirds."""

    def run_job(job, *layouts, **options):
        for parts in ([0], [1, 2]):
            for layout in layouts:
                rows = read_stored_table(source, layout)
                random.Random(0).shuffle(rows)
                for part in parts:
                    save(
                        tmp_path / layout.name / f"{part}.parquet",
                        layout,
                        rows[part::3],
                    )
            input_dirs = [str(tmp_path / layout.name) for layout in layouts]
            result_df = job(
                spark,
                *input_dirs,
                str(tmp_path / "store"),
                pace=ONE_FILE_PER_BATCH,
                **options,
            )
        return collect_dicts(result_df)

    return run_job


def get_expected_rows(source, name):
    return run_named_sql(source, name).to_pylist()


def test_payout_accruals(replay, source):
    roster_path = str(source / "agency_roster.parquet")
    result = replay(submissions.accrue_payouts, SUBMISSIONS, roster=roster_path)
    assert_same_rows(result, get_expected_rows(source, "stream_payout_accruals"))


def test_kpi_progress_quarantines_posts_without_timestamp(
    spark, replay, source, tmp_path
):
    result = replay(submissions.track_kpi_progress, SUBMISSIONS)
    assert_same_rows(result, get_expected_rows(source, "stream_kpi_progress"))
    null_timestamp_posts = [
        post
        for post in get_expected_rows(source, "ranked_posts")
        if post["submitted_at"] is None
    ]
    quarantined_rows = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "store/quarantine")), "submission_id"
    )
    assert_same_rows(
        quarantined_rows, [(post["submission_id"],) for post in null_timestamp_posts]
    )


def test_submission_uploads_quarantine_rejected_files(spark, replay, source, tmp_path):
    result = replay(submissions.load_submission_uploads, SHEET_FILES)
    assert_same_rows(
        result, collect_dicts(streams.stream_submission_uploads(spark, str(source)))
    )
    quarantined_rows = collect_dicts(
        TableStore(spark, str(tmp_path / "store")).read("quarantine")
    )
    rejected_ids = [row["file_id"] for row in quarantined_rows]
    assert (
        0
        < len(rejected_ids)
        == len(set(rejected_ids) - {row["file_id"] for row in result})
    )


def test_released_task_orders_match_batch_export(spark, replay, source, tmp_path):
    result = replay(captures.release_task_captures, API_PAGES)
    assert_same_rows(result, get_expected_rows(source, "stream_task_captures"))
    store = TableStore(spark, str(tmp_path / "store"))
    assert_same_rows(
        collect_dicts(store.read("orders")),
        get_expected_rows(source, "export_task_orders"),
    )
    waiting_ids = {row["capture_id"] for row in result if row["status"] == "waiting"}
    assert {
        row["capture_id"] for row in collect_dicts(store.read("held"))
    } >= waiting_ids


def test_incomplete_captures_do_not_increase_bytes_written_per_batch(
    spark, tmp_path, configure
):
    configure(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.codegen.wholeStage": "false"}
    )
    num_batches = 50
    large_payload = [
        {"title": random.Random(0).randbytes(100_000).hex(), "orderVos": [{}]}
    ]
    first_pages = [
        make_page("tasks", n, 1, make_response_body("tasks", large_payload, pages=2))
        for n in range(num_batches - 1)
    ]
    for batch_id, page in enumerate(
        [*first_pages, make_page("tasks", 3, 2, make_response_body("tasks", []))]
    ):
        os.utime(
            save(tmp_path / f"inbox/{batch_id}.parquet", API_PAGES, [page]),
            (batch_id, batch_id),
        )
    store_dir = tmp_path / "store"
    result_df = captures.release_task_captures(
        spark, str(tmp_path / "inbox"), str(store_dir), ONE_FILE_PER_BATCH
    )
    assert collect_sorted_tuples(
        result_df.where("status != 'waiting'"), "capture_id", "orders_released"
    ) == [(3, 1)]
    bytes_written = [
        sum(
            path.stat().st_size
            for path in store_dir.glob(f"v*-batch-{batch_id}/*/part-*")
        )
        for batch_id in range(num_batches)
    ]
    assert max(bytes_written) < 1.2 * bytes_written[0]
    assert len(TableStore(spark, str(store_dir)).read("heads").inputFiles()) == 8


def test_note_metrics(replay, source):
    result = replay(visits.track_note_metrics, WEB_CAPTURES)
    assert_same_rows(result, get_expected_rows(source, "stream_note_metrics"))


def test_claim_checks_salt_only_hot_links_and_use_rocksdb_state_store(
    spark, replay, source, tmp_path
):
    result = replay(
        visits.check_claims, SUBMISSIONS, WEB_CAPTURES, hot_claims=2, salts=3
    )
    assert_same_rows(result, get_expected_rows(source, "stream_claim_checks"))
    checkpoint_dir = tmp_path / "store/progress/checks"
    assert "RocksDBStateStoreProvider" in (checkpoint_dir / "offsets/0").read_text()
    hot_links = {
        url
        for (url,) in collect_sorted_tuples(
            TableStore(spark, str(tmp_path / "store")).read("hot_links"), "url"
        )
    }
    assert 0 < len(hot_links) < len({row["url"] for row in result})


def test_new_hot_link_is_salted_from_next_unused_time_slot(spark, tmp_path):
    link = make_note_link("n")
    input_dirs = [tmp_path / "submissions", tmp_path / "visits"]
    claim_hours, visit_hours = [], []
    batches = [([0, 400], [5]), ([1] * 9 + [401] * 9, [6]), ([2], [405])]
    for part, (new_claim_hours, new_visit_hours) in enumerate(batches):
        claim_rows = [
            {
                "submission_id": submission_id,
                "note_url": link,
                "submission_time": str(time_at(hours)),
            }
            for submission_id, hours in enumerate(new_claim_hours, len(claim_hours))
        ]
        visit_rows = [
            visit(link, "", hours) | {"fetch_id": hours} for hours in new_visit_hours
        ]
        save(input_dirs[0] / f"{part}.parquet", SUBMISSIONS, claim_rows)
        save(input_dirs[1] / f"{part}.parquet", WEB_CAPTURES, visit_rows)
        claim_hours, visit_hours = (
            claim_hours + new_claim_hours,
            visit_hours + new_visit_hours,
        )
        paths = map(str, [*input_dirs, tmp_path / "store"])
        checks_df = visits.check_claims(spark, *paths, hot_claims=5, salts=4)
    pairs = product(enumerate(claim_hours), visit_hours)
    expected = [
        (submission_id, visit_hour)
        for (submission_id, claim_hour), visit_hour in pairs
        if 0 <= visit_hour - claim_hour <= 72
    ]
    assert collect_sorted_tuples(checks_df, "submission_id", "fetch_id") == expected
    state_df = spark.read.load(
        f"{tmp_path}/store/progress/checks", "statestore", joinSide="left"
    )
    salt_counts_df = state_df.groupBy("value.slot").agg(F.count_distinct("value.salt"))
    assert [count > 1 for _, count in collect_sorted_tuples(salt_counts_df)] == [
        False,
        True,
    ]


def test_running_stream_salts_new_hot_link(spark, tmp_path):
    link = make_note_link("n")
    dir_names = [SUBMISSIONS.name, WEB_CAPTURES.name, "store"]
    checkpoint_dir = tmp_path / "store/progress/checks"

    def write_input_file(layout, part, rows):
        temp_path = save(tmp_path / layout.name / "_draft", layout, rows)
        os.rename(temp_path, tmp_path / layout.name / f"{part}.parquet")

    def make_claim(submission_id, hours):
        return {
            "submission_id": submission_id,
            "note_url": link,
            "submission_time": str(time_at(hours)),
        }

    def wait_for(condition):
        deadline = time.monotonic() + 300
        while not (result := condition()):
            assert not future.done(), future.result()
            assert time.monotonic() < deadline
            time.sleep(0.2)
        return result

    write_input_file(SUBMISSIONS, 0, [make_claim(0, 0), make_claim(1, 400)])
    write_input_file(WEB_CAPTURES, 0, [visit(link, "", 5) | {"fetch_id": 5}])
    paths = [str(tmp_path / name) for name in dir_names]
    options = {
        "hot_claims": 5,
        "salts": 4,
        "pace": TriggerConfig(interval="1 second"),
        "recount_seconds": 3,
    }
    with ThreadPoolExecutor() as pool:
        future = pool.submit(visits.check_claims, spark, *paths, **options)
        try:
            wait_for((checkpoint_dir / "commits/0").exists)
            (first_run_id,) = (query.runId for query in spark.streams.active)
            write_input_file(
                SUBMISSIONS,
                1,
                [make_claim(submission_id, 401) for submission_id in range(2, 6)],
            )
            (restarted_query,) = wait_for(
                lambda: [q for q in spark.streams.active if q.runId != first_run_id]
            )
            write_input_file(
                SUBMISSIONS,
                2,
                [make_claim(submission_id, 402) for submission_id in range(6, 20)],
            )
            write_input_file(
                WEB_CAPTURES, 1, [visit(link, "", 405) | {"fetch_id": 405}]
            )
            restarted_query.processAllAvailable()
        finally:
            while not future.done():
                for query in spark.streams.active:
                    query.stop()
                time.sleep(0.2)
    expected = [(0, 5), *((submission_id, 405) for submission_id in range(1, 20))]
    assert (
        collect_sorted_tuples(future.result(), "submission_id", "fetch_id") == expected
    )
    state_df = spark.read.load(str(checkpoint_dir), "statestore", joinSide="left")
    assert state_df.select("value.salt").distinct().count() > 1


@pytest.mark.parametrize("stored_before_crash", [False, True])
@pytest.mark.parametrize(
    "job, layout, name",
    [
        (captures.release_task_captures, API_PAGES, "stream_task_captures"),
        (visits.track_note_metrics, WEB_CAPTURES, "stream_note_metrics"),
    ],
)
def test_batch_is_committed_exactly_once_after_crash(
    spark, source, tmp_path, monkeypatch, job, layout, name, stored_before_crash
):
    original_commit = TableStore.commit

    def failing_commit(*args, **kwargs):
        if stored_before_crash:
            original_commit(*args, **kwargs)
        raise RuntimeError("stopped")

    job_args = spark, str(source / f"{layout.name}.parquet"), str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "commit", failing_commit)
        job(*job_args)
    assert_same_rows(collect_dicts(job(*job_args)), get_expected_rows(source, name))
    assert len(list(tmp_path.glob("v*"))) == 1


@pytest.mark.parametrize(
    "job",
    [
        submissions.accrue_payouts,
        submissions.track_kpi_progress,
        submissions.load_submission_uploads,
        captures.release_task_captures,
        visits.track_note_metrics,
        visits.raise_viral_alerts,
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    (tmp_path / "inbox").mkdir()
    assert job(spark, str(tmp_path / "inbox"), str(tmp_path / "store")).isEmpty()
