"""Tests that read exported reports back from their output files."""

import json
from decimal import Context, Decimal

import pytest

from paperkite.filesystem import FileSystem
from paperkite.jobs import exports
from paperkite.plans.orders import build_archive_index
from paperkite.queries import promotions
from paperkite.settings import CampaignBrief
from paperkite.sources import layouts
from tests.builders import (
    START_MILLIS,
    make_creator_detail,
    make_note_html,
    make_page,
    make_single_page,
    visit,
)
from tests.helpers import (
    assert_same_rows,
    read_csv,
    read_json,
    read_json_text,
    collect_dicts,
    save,
    run_named_sql,
    collect_sorted_tuples,
)

EXACT_DECIMAL_CONTEXT = Context(prec=1000)


def compute_expected_cells(json_records):
    """Return the non-empty cells of JSON records, with nested values normalized for comparison."""
    positions, cells = {}, []
    for row_num, json_record in enumerate(json_records, 1):
        record = json.loads(json_record)
        for key, value in json.loads(
            json_record, parse_float=Decimal, parse_int=Decimal
        ).items():
            position = positions.setdefault(key, len(positions) + 1)
            if isinstance(value, Decimal):
                value = f"{EXACT_DECIMAL_CONTEXT.plus(value.normalize(EXACT_DECIMAL_CONTEXT)):f}"
            elif isinstance(value, dict | list):
                value = json.dumps(
                    record[key], ensure_ascii=False, separators=(",", ":")
                )
            if value not in (None, ""):
                cells.append((row_num, position, key, str(value)))
    return cells


def test_heat_csv_contains_all_cells_of_accepted_records(spark, data_dir):
    accepted_records = run_named_sql(data_dir, "accepted_records")
    sorted_records = accepted_records.sort_by(
        [(name, "ascending") for name in ("capture_id", "page_num", "pos")]
    )
    json_records = [
        row["record"] for row in sorted_records.to_pylist() if row["endpoint"] == "heat"
    ]
    assert_same_rows(
        collect_sorted_tuples(promotions.deliver_heat_csv(spark, data_dir)),
        compute_expected_cells(json_records),
    )


@pytest.mark.parametrize("columns_per_sheet", [1000, 5])
def test_edge_case_keys_and_values_round_trip_at_any_sheet_width(
    spark, tmp_path, columns_per_sheet
):
    json_records = [
        '{"a":100.0,"A":5e-4,"b.c":12345678.5,"d`":-1.5E+21,"e,\\"":120,"退":-0.0}',
        "{}",
        '{"a":" 1.0 ","A":"x,\\"y\\"\\r\\nz\\r\\\\","b.c":true,"d`":"true","退":""," f":null}',
        '{"g":{"z":[1,null],"a":"\\u4f60😀\\\\uD83D"},"h":[],"i":false,"":"#","a":"#"}',
        "{}",
    ]
    raw_page = make_page(
        "heat",
        1,
        1,
        '{"code":0,"success":true,"data":{"list":[%s]}}' % ",".join(json_records),
    )
    path = save(tmp_path / "pages", layouts.API_PAGES, [raw_page])
    sheet_options = {"columns_per_sheet": columns_per_sheet}
    report = exports.export_heat_report(
        spark, path, str(tmp_path / "out"), **sheet_options
    )
    assert report.figures["report"] == len(json_records)
    cells_df = exports.read_heat_report_cells(spark, report, **sheet_options)
    assert_same_rows(
        collect_sorted_tuples(cells_df), compute_expected_cells(json_records)
    )


@pytest.mark.parametrize("max_csv_bytes", ["1000000", "1"])
def test_heat_export_preserves_precision_duplicate_keys_and_bom(
    spark, tmp_path, configure, max_csv_bytes
):
    configure({"spark.paperkite.maxCsvBytes": max_csv_bytes})
    json_records = [
        '{"a,b":12345678901234567.89,"a":1,"c":0.1000000000000000000000000000000000000001,"a":2}',
        '{"a":"gone","a":null,"c":1e400,"budget":-1234567890123456789012345678901234567890.50}',
    ]
    raw_page = make_page(
        "heat",
        1,
        1,
        '{"code":0,"success":true,"data":{"list":[%s]}}' % ",".join(json_records),
    )
    path = save(tmp_path / "pages", layouts.API_PAGES, [raw_page])
    report = exports.export_heat_report(spark, path, str(tmp_path / "out"))
    header, (first_row, _) = read_csv(f"{report.folder}/report")
    assert (header[:2], first_row[:2]) == (["a,b", "a"], ["12345678901234567.89", "2"])
    assert_same_rows(
        collect_sorted_tuples(exports.read_heat_report_cells(spark, report)),
        compute_expected_cells(json_records),
    )
    assert read_json_text(f"{report.folder}/records").splitlines() == [
        f'{{"capture_id":1,"page_num":1,"pos":{pos},"record":{json_record}}}'
        for pos, json_record in enumerate(json_records, 1)
    ]


def test_task_archive_preserves_precision_and_duplicate_keys(spark, tmp_path):
    task_json = '{"title":0,"x":1,"orderVos":[{"p":1,"p":1.000000000000000001}],"title":"新","x":null}'
    raw_page = make_page(
        "tasks", 1, 1, '{"code": 0, "success": 1, "data": {"list": [%s]}}' % task_json
    )
    path = save(tmp_path / "pages", layouts.API_PAGES, [raw_page])
    archive_df = exports.archive_tasks(spark, path, str(tmp_path / "archive"))
    assert collect_sorted_tuples(archive_df, "task") == [(task_json,)]
    index_df = build_archive_index(archive_df).drop(
        "capture_id", "page_num", "task_pos"
    )
    assert collect_sorted_tuples(index_df) == [
        (None, "新", 1, ["orderVos", "title", "x"], ["x"])
    ]


def test_recruitment_date_and_price_limits_are_inclusive(spark, tmp_path):
    cases = {
        "a": (0, 100.0),
        "b": (0, 0.0),
        "c": (-1, 1.0),
        "d": (0, 100.5),
        "e": (0, None),
    }
    visits, details = [], []
    for i, (name, (offset_millis, price)) in enumerate(cases.items()):
        html = make_note_html(
            name, START_MILLIS + offset_millis, description="A&amp;B", author=name * 24
        )
        visits.append(visit(name, html))
        details.append(
            make_creator_detail(
                i, 0, userId=name * 24, picturePrice=price, videoPrice=1.0
            )
        )
    job_args = (
        save(tmp_path / "visits", layouts.WEB_CAPTURES, visits),
        save(
            tmp_path / "pages", layouts.API_PAGES, [make_single_page("search", 1, [])]
        ),
        save(tmp_path / "details", layouts.CREATOR_DETAILS, details),
        str(tmp_path / "out"),
        CampaignBrief(keywords="tea A&B", publish_end="2025-10-31"),
    )
    report = exports.recruit_creators(
        spark, *job_args, "20250822", max_picture_price=100
    )
    invitations = read_json(f"{report.folder}/invitations")
    assert [
        (len(row), row["kolId"], row["expectedPublishTimeEnd"]) for row in invitations
    ] == [
        (13, "a" * 24, "2025-10-31"),
        (13, "b" * 24, "2025-10-31"),
    ]
    with pytest.raises(ValueError, match="invalid start date"):
        exports.recruit_creators(spark, *job_args, "20250231")
