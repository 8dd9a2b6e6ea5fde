"""Tests for sinks: write/read round trips and atomicity when a write fails partway."""

import re
from datetime import date, datetime
from functools import partial

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from paperkite.filesystem import FileSystem
from paperkite.sinks import store as store_module
from paperkite.sinks import task_files, text_files, workbooks
from paperkite.sinks.csv_sheets import write_csv
from paperkite.sinks.delivery import deliver, format_file_timestamp
from paperkite.sinks.store import TableStore, upsert_by_keys
from tests.helpers import (
    make_df,
    local,
    read_csv,
    read_json_text,
    read_workbooks,
    collect_sorted_tuples,
)

# Synthetic strings that file formats tend to corrupt.
EDGE_CASE_STRINGS = [
    "007",
    " pad ",
    'a,"b"\\',
    "x\ny",
    "x\ry",
    "x\r\ny",
    "<&>",
    "\x01_x0041_",
    "𠮷😀",
    "#",
]


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    df = make_df(
        spark, "`文` string, n int", [(text, None) for text in EDGE_CASE_STRINGS]
    )
    assert write_csv(df, str(tmp_path / "out")) == len(EDGE_CASE_STRINGS)
    assert read_csv(tmp_path / "out") == (
        ["文", "n"],
        [[text, ""] for text in EDGE_CASE_STRINGS],
    )


def test_empty_csv_has_header(spark, tmp_path):
    empty_df = spark.range(9).groupBy("id").count().where("count > 1").orderBy("id")
    assert write_csv(empty_df, str(tmp_path / "out")) == 0
    assert read_csv(tmp_path / "out") == (["id", "count"], [])


@pytest.mark.parametrize("scheme", ["file", "only-spark-knows"])
@pytest.mark.parametrize("headers", [["a,b", "a,b"], [""], ['"x"\r\n', "文"]])
def test_every_csv_file_has_bom_regardless_of_header(
    spark, tmp_path, monkeypatch, configure, headers, scheme
):
    monkeypatch.setitem(task_files._ARROW_SCHEMES, "file", scheme)
    configure({"spark.sql.files.maxRecordsPerFile": "2"})
    ids_df = spark.range(0, 20, 1, 4).where("id >= 5")
    df = ids_df.select([F.nullif("id", F.lit(7))] * len(headers)).toDF(*headers)
    assert write_csv(df, str(tmp_path / "out")) == 15
    expected = [[str(n) if n != 7 else ""] * len(headers) for n in range(5, 20)]
    assert read_csv(tmp_path / "out") == (headers, expected)
    assert len(list(tmp_path.glob("out/*.csv"))) == 3


def test_csv_formats_non_string_types_and_rejects_existing_folder(spark, tmp_path):
    schema = "a timestamp_ntz, b date, c array<string>, d double, e boolean"
    values = datetime(2025, 3, 9, 2, 30, 0, 5), date(2025, 8, 2), ["中"], 0.5, True
    df = make_df(spark, schema, [values])
    write_csv(df, str(tmp_path / "out"), bom=False)
    (output_file,) = tmp_path.glob("out/*")
    expected_record = '2025-03-09 02:30:00,2025-08-02,"[""中""]",0.5,true'
    assert output_file.read_text("utf-8") == f"a,b,c,d,e\n{expected_record}\n"
    with pytest.raises(FileExistsError):
        write_csv(df, str(tmp_path / "out"))


def test_json_preserves_nulls_and_does_not_escape_unicode(spark, tmp_path):
    text_files.write_json(
        make_df(spark, "a string, b int", [("中😀", None)]), str(tmp_path / "out")
    )
    assert read_json_text(tmp_path / "out") == '{"a":"中😀","b":null}\n'


def test_workbooks_preserve_strings_and_split_at_max_rows(spark, tmp_path):
    rows = [
        (key, index, text)
        for key in ("a/b", None)
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ]
    shuffled_df = make_df(spark, "key string, n int, text string", rows).repartition(
        3, "text"
    )
    folder = tmp_path / "new folder" / "结果%20"
    rows_written = workbooks.write_workbooks(
        shuffled_df, str(folder), "t", {"text": "<文>"}, ["n"], per=["key"], max_rows=6
    )
    assert rows_written == len(rows)
    assert read_workbooks(folder) == {
        f"t-{key}-000{file_num}.xlsx": [["<文>"], *([text] for text in chunk)]
        for key in ("a%2Fb", "(none)")
        for file_num, chunk in ((1, EDGE_CASE_STRINGS[:6]), (2, EDGE_CASE_STRINGS[6:]))
    }


def test_large_workbook_write_is_atomic_and_idempotent_on_task_retry(tmp_path):
    row_xml = '<row><c t="inlineStr"><is><t>x</t></is></c></row>'
    batch = pa.record_batch({"_file": ["t.xlsx"] * 60_000, "_text": [row_xml] * 60_000})
    staging_dir = tmp_path / "drafts"
    target_dir = tmp_path / "target"
    staging_dir.mkdir()
    target_dir.mkdir()

    def run_task(batches):
        write_fn = partial(workbooks._write_workbook_stream, row_xml)
        return list(
            task_files.write_partition(
                batches, write_fn, f"file:{staging_dir}", f"file:{target_dir}"
            )
        )

    def yield_then_fail():
        yield batch
        raise OSError("lost")

    with pytest.raises(OSError, match="lost"):
        run_task(yield_then_fail())
    assert read_workbooks(target_dir) == {}
    assert run_task([batch]) == run_task([batch])
    assert read_workbooks(target_dir) == {"t.xlsx": [["x"]] * 60_001}


def test_workbook_cell_types_match_column_types(spark, tmp_path):
    dtypes = ["bigint", "double", "double", "boolean", "date", "array<string>"] + [
        "int"
    ] * 22
    values = [
        2**62,
        0.5,
        float("inf"),
        True,
        date(2025, 8, 22),
        ["中"],
        *[None] * 21,
        28,
    ]
    df = make_df(
        spark, ", ".join(f"c{n} {dtype}" for n, dtype in enumerate(dtypes)), [values]
    )
    workbooks.write_workbooks(
        df, str(tmp_path), "t", dict(zip(df.columns, dtypes)), ["c0"]
    )
    expected = [
        str(2**62),
        "0.5",
        "Infinity",
        "1",
        "2025-08-22",
        '["中"]',
        *[None] * 21,
        "28",
    ]
    assert read_workbooks(tmp_path) == {"t-0001.xlsx": [dtypes, expected]}


def test_rerun_writes_new_version_and_failed_run_leaves_no_output(spark, tmp_path):
    def run_delivery(row_count):
        with deliver(spark, str(tmp_path)) as delivery:
            delivery.workbooks(
                "ids", spark.range(row_count), {"id": "id"}, ["id"], per=["id"]
            )
            if row_count == 3:
                raise KeyboardInterrupt
        return delivery.report

    first_report = run_delivery(2)
    with pytest.raises(KeyboardInterrupt):
        run_delivery(3)
    assert run_delivery(0).folder is None
    assert list(read_workbooks(f"{run_delivery(1).folder}/ids")) == ["ids-0-0001.xlsx"]
    assert len(read_workbooks(f"{first_report.folder}/ids")) == 2
    assert sorted(path.name for path in tmp_path.iterdir()) == ["v000001", "v000002"]


def test_workbook_file_name_includes_timestamp(spark, tmp_path):
    with deliver(spark, str(tmp_path)) as delivery:
        delivery.workbooks(
            "ids", spark.range(1), {"id": "id"}, ["id"], stamp=format_file_timestamp()
        )
    (file_name,) = read_workbooks(f"{delivery.report.folder}/ids")
    assert re.fullmatch(r"ids-0001_\d{8}_\d{6}\.xlsx", file_name)


def test_falls_back_to_csv_when_workbooks_cannot_be_written(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(task_files._ARROW_SCHEMES, "file", "unsupported")
    with deliver(spark, str(tmp_path)) as delivery:
        delivery.workbooks("ids", spark.range(3), {"id": "号"}, [-F.col("id")])
    assert delivery.report.figures == {"ids": 3}
    assert read_csv(f"{delivery.report.folder}/ids") == (["号"], [["2"], ["1"], ["0"]])
    assert not list(tmp_path.rglob("_work-*"))


def test_fallback_csv_files_are_named_by_tasks_not_driver(spark, tmp_path, monkeypatch):
    def spy_rename(fs, source, target):
        rename_targets.append(target)
        original_rename(fs, source, target)

    rename_targets = []
    original_rename = FileSystem.rename
    monkeypatch.setattr(FileSystem, "rename", spy_rename)
    monkeypatch.setattr(workbooks, "_PACKAGE", None)
    df = spark.range(120).withColumn("key", F.col("id") % 40)
    with deliver(spark, str(tmp_path)) as delivery:
        delivery.workbooks(
            "t", df, {"id": "号,"}, ["id"], per=["key"], stamp="x", max_rows=2
        )
    assert rename_targets == [delivery.report.folder]
    file_contents = {
        path.name: path.read_text("utf-8")
        for path in local(delivery.report.folder).glob("t/*")
    }
    assert len(file_contents) == 80
    assert file_contents["t-7-0001_x.csv"] == '\ufeff"号,"\n7\n47\n'
    assert file_contents["t-7-0002_x.csv"] == '\ufeff"号,"\n87\n'


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit({"a": spark.range(1)}, label="first")
    failing_df = spark.range(1).select(
        F.raise_error("stopped").cast("bigint").alias("id")
    )
    with pytest.raises(PySparkException):
        store.commit({"a": spark.range(5), "b": failing_df})
    assert (
        collect_sorted_tuples(store.read("a")),
        store.has("b"),
        store.last_label,
    ) == ([(0,)], False, "first")


def test_version_without_commit_marker_is_ignored(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    spark.range(9).write.parquet(str(tmp_path / "v000001" / "a"))
    with pytest.raises(FileNotFoundError):
        store.read("a")
    store.commit({"a": spark.range(1)})
    assert collect_sorted_tuples(store.read("a")) == [(0,)]


def test_tiered_compaction_preserves_table_contents(spark, tmp_path, monkeypatch):
    def count_parts(table_name):
        return len({local(path).parent for path in store.read(table_name).inputFiles()})

    monkeypatch.setattr(store_module, "_PARTS_PER_TIER", 2)
    store = TableStore(spark, str(tmp_path), {"upserted": upsert_by_keys("key")})
    part_counts = []
    batches = list(enumerate(["a", None, "b", None, "a", "c", "a"]))
    for batch in batches:
        df = make_df(spark, "n int, key string", [batch])
        store.commit({"upserted": df, "growing": df}, label=str(batch[0]))
        part_counts.append((count_parts("upserted"), count_parts("growing")))
    assert part_counts == [(n, n) for n in (1, 1, 2, 1, 2, 2, 3)]
    assert collect_sorted_tuples(store.read("upserted")) == [
        (2, "b"),
        (3, None),
        (5, "c"),
        (6, "a"),
    ]
    assert collect_sorted_tuples(store.read("growing")) == batches
    assert store.last_label == "6"
