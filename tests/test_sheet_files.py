"""Tests for reading sheet files: consistency across file sizes, stable IDs and timestamps.

All names, card numbers and payments are synthetic.
"""

import codecs
import io
import random
import tracemalloc
from datetime import date, datetime
from zipfile import ZipFile

import pytest

from paperkite.jobs import merges, payouts
from paperkite.jobs.sheets import ingest_sheets
from paperkite.operators.columns import MissingColumnsError
from paperkite.sinks.store import TableStore
from paperkite.sinks.workbooks import write_workbooks
from paperkite.sources import csv_files, sheets, workbook_files
from paperkite.sources.layouts import COST_SHEET, PAYEE_REGISTRATIONS, SUBMISSIONS
from paperkite.sources.tables import MAX_CSV_BYTES_SETTING, decode_files, read_table
from tests.helpers import make_df, read_workbooks, collect_sorted_tuples, write_sheet

CSV_CASES = {
    'a,b\n5" x,2\n6" y,"3"': [['5" x', "2"], ['6" y', "3"]],
    'a,b\n"x" y,2': [["x y", "2"]],
    'a,b\r\n\r\n"1\r\n\n""2""",\r': [['1\r\n\n"2"', "\r"]],
    "a,b\n1,2,,x": csv_files.OVERLONG_RECORD,
    "a,b\n1,2,": csv_files.OVERLONG_RECORD,
    'a,b\n1,2,3\n"x""': csv_files.UNCLOSED_QUOTE,
    "\n\r\n": csv_files.NO_HEADER,
}


@pytest.mark.parametrize("text", CSV_CASES)
def test_csv_parsing_edge_cases(text):
    try:
        result = [fields for _, fields in csv_files.split_records(text)[1]]
    except ValueError as error:
        result = str(error)
    assert result == CSV_CASES[text]


def test_csv_decoding_peak_memory_is_under_twice_file_size():
    lines = (
        f'{n},"安\r\n{n}",,{",".join(map(str, range(n, n + 9)))}\n'
        for n in range(100_000)
    )
    content = (",".join("abcdefghijkl") + "\n" + "".join(lines)).encode("gbk")
    count = 0
    tracemalloc.start()
    try:
        for chunk in sheets._decode_file_chunks("long.csv", content, None, False):
            assert (chunk["encoding"], chunk["data_rows"]) == ("gbk", 100_000)
            for row_num, cells in chunk["records"]:
                assert (row_num, cells[:3]) == (
                    count + 1,
                    [str(count), f"安\r\n{count}", None],
                )
                count += 1
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert count == 100_000
    assert peak_bytes < 2 * len(content)


def test_whole_file_and_parallel_reads_match_on_random_csv(spark, tmp_path, configure):
    rng = random.Random(6)
    tokens = [
        *(x.encode() for x in 'ab,"\n\n\r'),
        b"\r\n",
        b'""',
        b',"x\ny"',
        "安".encode(),
    ]
    encoding_noise = [b"", b"", "安".encode("gbk"), "𠮷".encode("gb18030"), b"\xff"]
    contents = [text.encode() for text in CSV_CASES]
    for _ in range(300):
        body = rng.choices(
            [*tokens, rng.choice(encoding_noise)], k=rng.randrange(1, 40)
        )
        header = rng.choice([b"", b"h,h,i,j\n", codecs.BOM_UTF8 + b'"h\n",i,j,k\r\n'])
        contents.append(header + b"".join(body) or b"a")
    for index, content in enumerate(contents):
        (tmp_path / f"表 {index}%.CSV").write_bytes(content)

    def read_metadata_and_cells():
        chunks_df = decode_files(spark, str(tmp_path)).cache()
        metadata_df = chunks_df.where("chunk_num = 0").drop("records")
        return collect_sorted_tuples(
            metadata_df, *sorted(metadata_df.columns)
        ), collect_sorted_tuples(sheets.extract_sheet_cells(chunks_df))

    whole_file_result = read_metadata_and_cells()
    configure(
        {
            MAX_CSV_BYTES_SETTING: "0",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        }
    )
    assert (
        len(whole_file_result[0]) == len(contents) and len(whole_file_result[1]) > 500
    )
    assert read_metadata_and_cells() == whole_file_result


def test_task_count_for_small_files_is_capped_at_shuffle_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "3"})
    for index in range(1500):
        (tmp_path / f"{index:04d}.csv").write_text(f"a\n{index}")
    files_df = sheets.read_binary_files(spark, str(tmp_path))
    rows_df = sheets.extract_sheet_rows(
        sheets.decode_sheets(files_df), ["file_name"], {"a": "a"}
    )
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    assert collect_sorted_tuples(rows_df) == [
        (f"{index:04d}.csv", 1, str(index)) for index in range(1500)
    ]
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) == 3


def test_ingests_large_files_and_reports_unreadable_ones(spark, tmp_path, configure):
    configure({MAX_CSV_BYTES_SETTING: "0"})
    write_workbooks(spark.range(2), str(tmp_path / "in"), "book", {"id": "n"}, ["id"])
    (tmp_path / "in/good.csv").write_text("a\n1")
    (tmp_path / "in/bad.csv").write_text('a\n"1')
    report = ingest_sheets(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert report.figures == {"files": 3, "cells": 3, "unreadable_files": 1}


def test_appended_rows_and_new_sheets_cause_no_spurious_adjustments(spark, tmp_path):
    def make_post(nickname, fans, likes):
        fields = {"nickname": nickname, "fans": fans, "like_number": likes}
        return {**fields, "note_url": "u", "submission_time": "2025-08-01 00:00"}

    def resettle():
        paths = f"{tmp_path}/*.csv", f"{tmp_path}/store"
        ledger_df = payouts.resettle_payouts(spark, *paths, "2025-10-01")
        return collect_sorted_tuples(ledger_df, "nickname", "adjustment", "reason")

    write_sheet(tmp_path / "b.csv", SUBMISSIONS, [make_post("ana", 1, 1)])
    write_sheet(tmp_path / "c.csv", SUBMISSIONS, [make_post("bo", 5, 10_000)])
    assert resettle() == []
    updated_posts = [
        make_post("ana", 1, 1),
        make_post("cy", 0, 1),
        make_post("ana", 5, 2),
    ]
    write_sheet(tmp_path / "b.csv", SUBMISSIONS, updated_posts)
    write_sheet(tmp_path / "a.csv", SUBMISSIONS, [make_post("bo", 0.5, 1)])
    new_adjustments = [("ana", 200, "new"), ("bo", 50, "new"), ("cy", 20, "new")]
    assert resettle() == [("ana", -100, "outranked"), *new_adjustments]
    write_sheet(
        tmp_path / "c.csv",
        SUBMISSIONS,
        [make_post("di", 0, 1), make_post("bo", 5, 10_000)],
    )
    with pytest.raises(ValueError, match="'bo' is no longer in its sheet and row"):
        resettle()


def test_registration_ids_are_unique_across_sheets(spark, tmp_path):
    def make_registration(red_id, payee_name):
        return {
            "red_id": red_id,
            "cloud_name": payee_name,
            "submitted_at": "2025-08-01 00:00",
        }

    batches = [
        (
            "a.csv",
            [
                make_registration("1", "first"),
                make_registration("1", "tied"),
                make_registration("2", "x"),
            ],
        ),
        ("b.csv", [make_registration("3", "x")]),
        ("a.csv", [make_registration("4", "x")]),
    ]
    for file_name, registrations in [*batches, batches[0]]:
        path = write_sheet(tmp_path / file_name, PAYEE_REGISTRATIONS, registrations)
        merged_df = merges.merge_payees(spark, path, str(tmp_path / "store"))
    assert collect_sorted_tuples(merged_df, "red_id", "cloud_name") == [
        ("1", "first"),
        *((n, "x") for n in "234"),
    ]
    assert len(set(collect_sorted_tuples(merged_df, "registration_id"))) == 4


def write_payee_workbook(spark, folder, name, registrations):
    """Write a workbook from (account ID, payee name, datetime or raw string) tuples."""
    headers = PAYEE_REGISTRATIONS.headers
    schema = f"n int, time timestamp_ntz, {', '.join(f'{column} string' for column in headers)}"
    rows = [
        (
            n,
            None if isinstance(submitted_at, str) else submitted_at,
            red_id,
            "ana",
            payee,
            "",
            "007",
            "",
            str(submitted_at),
        )
        for n, (red_id, payee, submitted_at) in enumerate(registrations)
    ]
    typed_columns = {"submitted_at": "time"}
    write_workbooks(
        make_df(spark, schema, rows),
        str(folder),
        name,
        headers,
        ["n"],
        typed=typed_columns,
    )
    return str(folder)


MORNING = datetime(2025, 8, 1, 9, 5, 1)
EVENING = datetime(2025, 8, 1, 23, 59, 59)


def test_settlement_uses_latest_payee_from_workbook_with_datetime_cells(
    spark, tmp_path
):
    registrations = [("r", "Early", MORNING), ("r", "Late", EVENING)]
    payees_glob = (
        write_payee_workbook(spark, tmp_path, "payees", registrations) + "/*.xlsx"
    )
    posts_path = write_sheet(
        tmp_path / "posts.csv", SUBMISSIONS, [{"nickname": "ana", "note_url": "u"}]
    )
    report = payouts.settle_payouts(
        spark, posts_path, payees_glob, str(tmp_path / "out")
    )
    ((_, row),) = read_workbooks(f"{report.folder}/payouts").values()
    assert "Late" in row and "007" in row


def test_payee_log_is_independent_of_batching(spark, tmp_path):
    forms9_rows = [
        ("r", "Early", MORNING),
        ("r", "Tied first", EVENING),
        (None, "Untimed", "soon"),
    ]
    batches = [
        write_payee_workbook(
            spark, tmp_path / "x", "forms10", [("r", "Tied second", EVENING)]
        ),
        write_payee_workbook(spark, tmp_path / "y", "forms9", forms9_rows[:1]),
        write_payee_workbook(spark, tmp_path / "z", "forms9", forms9_rows),
    ]
    for batch in [*batches, batches[1]]:
        log_df = merges.log_payee_workbooks(spark, batch, str(tmp_path / "store"))
    assert collect_sorted_tuples(
        log_df, "file_name", "row_num", "registered_at", "status"
    ) == [
        ("forms10-0001.xlsx", 1, EVENING, "superseded"),
        ("forms9-0001.xlsx", 1, MORNING, "superseded"),
        ("forms9-0001.xlsx", 2, EVENING, "current"),
        ("forms9-0001.xlsx", 3, None, "no_time"),
    ]
    quarantine_df = TableStore(spark, str(tmp_path / "store")).read("quarantine")
    assert collect_sorted_tuples(quarantine_df, "submitted_at") == [("soon",)]
    write_workbooks(spark.range(1), str(tmp_path / "w"), "other", {"id": "n"}, ["id"])
    with pytest.raises(MissingColumnsError, match="提交时间"):
        merges.log_payee_workbooks(spark, str(tmp_path / "w"), str(tmp_path / "store"))


def test_date_cells_round_trip_and_out_of_range_dates_keep_raw_value(spark, tmp_path):
    costs_df = make_df(
        spark, COST_SHEET.schema, [(1, "ana", date(2025, 8, 1), 1, 1.0, None)]
    )
    write_workbooks(
        costs_df, str(tmp_path), "costs", COST_SHEET.headers, ["campaign_id"]
    )
    assert collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/*.xlsx", COST_SHEET)
    ) == collect_sorted_tuples(costs_df)
    buffer = io.BytesIO()
    with ZipFile(tmp_path / "costs-0001.xlsx") as source_zip, ZipFile(
        buffer, "w"
    ) as edited_zip:
        for name in source_zip.namelist():
            edited_zip.writestr(
                name, source_zip.read(name).replace(b">45870<", b">20250801<")
            )
    assert workbook_files.split_records(buffer.getvalue())[1][0][1][:2] == [
        "ana",
        "20250801",
    ]
