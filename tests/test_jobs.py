"""End-to-end tests for the job entry points, from input files to output files and run reports."""

import json
from datetime import date

import pytest

from paperkite import cli
from paperkite.jobs import exports, pages, payouts, sheets
from paperkite.operators.columns import MissingColumnsError
from paperkite.plans.creators import CATALOGUE_HEADERS, CreatorSearchCriteria
from paperkite.plans.payouts import PAYOUT_HEADERS
from paperkite.plans.posting_audit import AUDIT_HEADERS, AuditWindow
from paperkite.settings import CampaignBrief, KpiTargets, Site
from paperkite.sources import layouts
from paperkite.sources.rosters import read_roster
from paperkite.sources.tables import MAX_CSV_BYTES_SETTING, read_table
from tests import builders
from tests.builders import (
    RATE_LIMITED_BODY,
    make_response_body,
    make_note_link,
    make_page,
    profile_link,
    make_single_page,
    visit,
)
from tests.helpers import (
    read_csv,
    read_json,
    read_json_text,
    read_workbooks,
    save,
    collect_sorted_tuples,
    write_sheet,
)

CREATOR_ID = "0123456789abcdef01234567"


def write_text(path, text):
    path.write_text(text, "utf-8")
    return str(path)


def read_single_workbook(report, name):
    (workbook,) = read_workbooks(f"{report.folder}/{name}").values()
    return workbook


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "missing" / "output")


POSTS = [
    {
        "nickname": "bo",
        "fans": "1",
        "note_url": "u1",
        "like_number": "5",
        "like_number_1": "x",
    },
    {"nickname": "安", "fans": "5", "note_url": "u2", "like_number": "1,200"},
    {"nickname": "cy", "fans": "5k"},
]
# These payment details are synthetic.
FORMS = [
    {
        "red_id": "1",
        "nickname": "安",
        "cloud_name": "An",
        "cloud_bank_number": "0012 34",
        "submitted_at": "2025/8/2 9:05",
    }
]


@pytest.fixture
def forms(tmp_path):
    return (
        write_sheet(tmp_path / "posts.csv", layouts.SUBMISSIONS, POSTS, "gbk"),
        write_sheet(
            tmp_path / "forms.CSV", layouts.PAYEE_REGISTRATIONS, FORMS, "utf-8-sig"
        ),
    )


def test_cli_writes_payout_sheet(spark, forms, tmp_path, output, capsys):
    roster_path = write_text(tmp_path / "roster.csv", "昵称,账号昵称\nbo,安\n")
    input_args = [
        "--submissions",
        forms[0],
        "--registrations",
        forms[1],
        "--roster",
        roster_path,
    ]
    options = ["--bonuses", "[[1000, 7]]", "--output", output]
    assert cli.main(["settle-payouts", *input_args, *options]) == 0
    report = json.loads(capsys.readouterr().out)
    assert report["figures"] == {
        "payouts": 2,
        "submitted_nicknames": 2,
        "registered_nicknames": 1,
        "matched_nicknames": 1,
    }
    header, *rows = read_workbooks(f"{report['folder']}/payouts")["payouts-0001.xlsx"]
    assert header == list(PAYOUT_HEADERS.values())
    checked_columns = (
        "nickname",
        "base_reward",
        "amount_of_reward",
        "like_number_1",
        "cloud_bank_number",
    )
    assert [
        [dict(zip(PAYOUT_HEADERS, row))[name] for name in checked_columns]
        for row in rows
    ] == [
        ["bo", "50", "0", "x", None],
        ["安", "200", "7", None, "001234"],
    ]


def test_cli_reports_invalid_settings(spark, forms, output, capsys):
    cli_args = [
        "--submissions",
        forms[0],
        "--registrations",
        forms[1],
        "--output",
        output,
    ]
    assert cli.main(["settle-payouts", *cli_args, "--price-mode", "generous"]) == 1
    assert "unknown price mode" in capsys.readouterr().err


def test_cli_runs_named_query(spark, data_root, output, capsys):
    options = ["--data-dir", str(data_root / "sf0.001"), "--output", output]
    assert cli.main(["run-query", "--query", "cost_rollup", *options]) == 0
    report = json.loads(capsys.readouterr().out)
    output_df = spark.read.parquet(f"{report['folder']}/cost_rollup")
    assert output_df.count() == report["figures"]["cost_rollup"] > 0


def test_skips_payout_sheet_when_no_submission_has_a_link(
    spark, forms, tmp_path, output
):
    unlinked_path = write_sheet(
        tmp_path / "unlinked.csv", layouts.SUBMISSIONS, POSTS[2:]
    )
    assert payouts.settle_payouts(spark, unlinked_path, forms[1], output).folder is None
    assert not (tmp_path / "missing").exists()


def test_read_table_infers_format_from_file_extension(spark, tmp_path):
    layout = layouts.PUBLISHED_POSTS
    write_sheet(
        tmp_path / "b.csv", layout, [{"likes": "2"}, {"likes": "x"}], platform="某书"
    )
    write_sheet(tmp_path / "a.csv", layout, [{"likes": "1"}])
    assert collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/a.data", layout), "likes"
    ) == [(1,)]
    combined_df = read_table(spark, f"{tmp_path}/*.csv", layout, Site(platform="某书"))
    assert collect_sorted_tuples(combined_df, "campaign_id", "likes") == [
        (1, 1),
        (2, None),
        (2, 2),
    ]
    jsonl_path = write_text(tmp_path / "c.jsonl", '{"campaign_id": 3, "likes": 4}')
    assert collect_sorted_tuples(
        read_table(spark, jsonl_path, layout), "campaign_id", "likes"
    ) == [(3, 4)]
    with pytest.raises(
        MissingColumnsError, match="d.csv lacks required columns: 平台名称, 发布链接"
    ):
        read_table(spark, write_text(tmp_path / "d.csv", "点赞,粉丝量"), layout)
    with pytest.raises(ValueError, match="cannot read e.csv: unclosed quote"):
        read_table(spark, write_text(tmp_path / "e.csv", '"点赞'), layout)
    with pytest.raises(ValueError, match="it is empty"):
        read_table(spark, write_text(tmp_path / "f.csv", ""), layout)
    with pytest.raises(ValueError, match="old binary format"):
        read_table(spark, f"{tmp_path}/a.xls", layout)


@pytest.fixture
def split_files(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "1",
        }
    )


@pytest.mark.parametrize("encoding", ["utf-8-sig", "gb18030"])
def test_reads_large_csv_in_parallel(spark, tmp_path, split_files, configure, encoding):
    configure({MAX_CSV_BYTES_SETTING: "1000"})
    names = ['𠮷 "a",\r\n\nb\n', " pad\\ ", None, "#"] * 75
    rows = [{"nickname": name, "comment_1": str(i)} for i, name in enumerate(names)]
    write_sheet(tmp_path / "a.csv", layouts.SUBMISSIONS, [{"nickname": "small"}])
    write_sheet(tmp_path / "b.csv", layouts.SUBMISSIONS, [{}, *rows], encoding)
    submissions_df = read_table(spark, f"{tmp_path}/*.csv", layouts.SUBMISSIONS)
    assert collect_sorted_tuples(
        submissions_df, "submission_id", "campaign_id", "nickname", "comment_1"
    ) == [
        (1, 1, "small", None),
        *((i + 2, 2, name, str(i)) for i, name in enumerate(names)),
    ]


@pytest.mark.parametrize(
    "text, fault", [('a\n"x', "unclosed quote"), ("a\n\n1,2", "longer than")]
)
def test_rejects_malformed_large_csv(spark, tmp_path, configure, text, fault):
    configure({MAX_CSV_BYTES_SETTING: "0"})
    with pytest.raises(ValueError, match=fault):
        read_table(spark, write_text(tmp_path / "a.csv", text), layouts.SUBMISSIONS)


def test_read_roster_handles_header_variants(spark, tmp_path):
    def load_roster(name, text):
        return read_roster(spark, write_text(tmp_path / f"{name}.csv", text), "own")

    long_header = layouts.ROSTER_NICKNAME_HEADERS[0]
    assert collect_sorted_tuples(
        load_roster("mixed", f"昵称,{long_header},机构\na,b,c")
    ) == [("b", "c")]
    assert collect_sorted_tuples(load_roster("own", "昵称,机构\na,c")) == [("a", "own")]
    assert collect_sorted_tuples(load_roster("empty", "昵称")) == []
    assert load_roster("unusable", "姓名\na") is None
    with pytest.raises(MissingColumnsError, match="机构"):
        load_roster("incomplete", long_header)


def test_payout_workbooks_are_split_and_listed_in_manifest(spark, forms, output):
    report = payouts.export_payout_workbooks(spark, *forms, output, max_rows=1)
    assert collect_sorted_tuples(spark.read.parquet(f"{report.folder}/manifest")) == [
        (1, 1, 1, 100, 0, "bo", "bo", None),
        (1, 2, 1, 200, 50, "安", "安", "001234"),
    ]


def test_transfer_list_quarantines_payouts_without_payee(spark, forms, output):
    report = payouts.write_transfer_list(spark, *forms, output)
    assert read_csv(f"{report.folder}/transfers")[1] == [
        ["001234", "An", "250", "1", "1", "1"]
    ]
    (quarantined,) = read_json(f"{report.folder}/quarantine")
    assert (quarantined["nickname"], quarantined["amount"], quarantined["reason"]) == (
        "bo",
        100,
        "no_payee",
    )


@pytest.fixture
def uploads(forms, tmp_path):
    posts_bytes, accounts_bytes = (
        (tmp_path / name).read_bytes() for name in ("posts.csv", "forms.CSV")
    )
    files = [
        (1, "submissions", posts_bytes),
        (1, "accounts", accounts_bytes),
        (2, "accounts", posts_bytes),
    ]
    rows = [
        {
            "campaign_id": campaign_id,
            "sheet_kind": sheet_kind,
            "file_name": "a.csv",
            "file_bytes": content,
        }
        for campaign_id, sheet_kind, content in files
    ]
    return save(tmp_path / "uploads" / "files.parquet", layouts.SHEET_FILES, rows)


def test_campaigns_with_missing_sheets_are_reported_as_unsettled(
    spark, uploads, output
):
    report = payouts.settle_uploaded_sheets(spark, uploads, output)
    assert report.figures == {
        "payouts": 2,
        "unsettled_campaigns": 1,
        "rejected_uploads": 1,
    }
    assert read_single_workbook(report, "payouts")[0] == list(PAYOUT_HEADERS.values())
    assert read_json(f"{report.folder}/unsettled_campaigns") == [
        {"campaign_id": 2, "missing_kinds": ["submissions", "accounts"]}
    ]


def test_invalid_uploads_are_quarantined(spark, uploads, output):
    report = sheets.validate_uploads(spark, uploads, output)
    quarantine_df = spark.read.parquet(f"{report.folder}/quarantine")
    assert collect_sorted_tuples(quarantine_df, "file_id", "status") == [
        (3, "missing_columns")
    ]


def test_ingestion_skips_and_reports_unreadable_files(spark, tmp_path, output):
    write_text(tmp_path / "a.xlsx", "not a workbook")
    write_text(tmp_path / "b.csv", "h\n1\n2")
    report = sheets.ingest_sheets(spark, str(tmp_path), output)
    assert report.figures == {"files": 2, "cells": 2, "unreadable_files": 1}
    assert read_json(f"{report.folder}/unreadable_files")[0]["file_name"] == "a.xlsx"


def test_follower_export_includes_human_readable_remarks(spark, tmp_path, output):
    sheet_path = write_text(
        tmp_path / "fans.csv", "粉丝量（必填）,x\n12000\n 5k\n99\n,1\n100"
    )
    report = sheets.normalize_followers(spark, sheet_path, output)
    assert report.figures == {"followers": 5, "with_issues": 3, "unrecognised": 2}
    assert read_csv(f"{report.folder}/followers") == (
        ["序号", "原始值", "统一为万(数值)", "备注"],
        [
            ["1", "12000", "1.2", ""],
            ["2", " 5k", "", "无法识别：含非w字母(5k)"],
            [
                "3",
                "99",
                "99.0",
                "无单位且为小整数(<100)，默认按“万”，请确认; 数值极大（>10万），请确认",
            ],
            ["4", "", "", "无法识别：空值"],
            ["5", "100", "0.01", ""],
        ],
    )


def test_kpi_report_and_cost_ledger(spark, tmp_path, output):
    posts_path = write_sheet(
        tmp_path / "posts.csv", layouts.PUBLISHED_POSTS, [{"likes": 100}]
    )
    report = sheets.report_kpis(spark, posts_path, output, KpiTargets(likes_100=1))
    assert read_csv(f"{report.folder}/kpis")[1][0] == [
        "1",
        "likes_100",
        "1",
        "1",
        "true",
    ]

    entries = [
        {"cost_date": "2025-08-02", "likes": 3},
        {"cost_date": "2025-08-01", "cost": 1.5},
    ]
    costs_path = write_sheet(tmp_path / "costs.csv", layouts.COST_SHEET, entries)
    assert read_single_workbook(
        sheets.write_cost_ledger(spark, costs_path, output), "ledger"
    )[1:] == [
        ["1", "1", "2025-08-01", None, "加热费用", "1.5"],
        ["2", "1", "2025-08-02", None, "点评藏", "3.0"],
    ]


TASKS = [
    {
        "title": "探店😀",
        "taskNo": None,
        "new": {"a": [0.1]},
        "orderVos": [{"orderId": "1"}, {}],
    },
    {"title": "no orders"},
]


def test_order_export(spark, tmp_path, output):
    raw_pages = [
        make_single_page("tasks", 1, TASKS),
        make_page("tasks", 2, 1, RATE_LIMITED_BODY),
    ]
    raw_pages = save(tmp_path / "p", layouts.API_PAGES, raw_pages)
    report = exports.export_task_orders(spark, raw_pages, output)
    assert report.figures == {"tasks": 2, "orders": 2, "rejected_captures": 1}
    assert [line["task"] for line in read_json(f"{report.folder}/tasks")] == TASKS
    assert "探店😀" in read_json_text(f"{report.folder}/tasks")
    header, rows = read_csv(f"{report.folder}/orders")
    assert (len(header), header[1], rows[0][:5]) == (
        18,
        "taskTitle",
        ["", "探店😀", "", "", "1"],
    )
    (rejected,) = read_json(f"{report.folder}/rejected_captures")
    assert (rejected["capture_id"], rejected["page_num"], rejected["reason"]) == (
        2,
        1,
        "refused",
    )


def test_exports_handle_empty_input(spark, tmp_path, output):
    empty_pages_path = save(tmp_path / "p", layouts.API_PAGES, [])
    header, rows = read_csv(
        f"{exports.export_task_orders(spark, empty_pages_path, output).folder}/orders"
    )
    assert (len(header), rows) == (18, [])
    assert (
        exports.export_heat_report(spark, empty_pages_path, output).figures["records"]
        == 0
    )
    assert (
        exports.build_creator_catalogue(spark, empty_pages_path, output).folder is None
    )


def test_heat_export_has_a_column_for_every_key(spark, tmp_path, output):
    records = [
        {"noteTitle": "茶😀", "spend": 1.5},
        {"退.款": {"a": 1}, "noteTitle": "茶"},
        {},
    ]
    pages_path = save(
        tmp_path / "p", layouts.API_PAGES, [make_single_page("heat", 1, records)]
    )
    report = exports.export_heat_report(spark, pages_path, output, title="茶")
    assert [
        line["record"] for line in read_json(f"{report.folder}/records")
    ] == records[:2]
    assert "茶😀" in read_json_text(f"{report.folder}/records")
    assert read_csv(f"{report.folder}/report") == (
        ["noteTitle", "spend", "退.款"],
        [["茶😀", "1.5", ""], ["茶", "", '{"a":1}']],
    )


def test_creator_exports_and_refetch_work_list(spark, tmp_path, output):
    first_page_body = make_response_body(
        "search", [{"userId": "a", "contentTags": ["茶"]}], 2
    )
    raw_pages = [
        make_page("search", 1, 1, first_page_body),
        make_page("search", 1, 2, RATE_LIMITED_BODY),
    ]
    raw_pages = save(tmp_path / "p", layouts.API_PAGES, raw_pages)
    details_path = save(
        tmp_path / "d",
        layouts.CREATOR_DETAILS,
        [builders.make_creator_detail(1, 0, userId="b")],
    )

    report = exports.build_creator_catalogue(spark, raw_pages, output)
    assert report.figures == {"creators": 1, "rejected_captures": 0, "skipped_pages": 1}
    header, row = read_single_workbook(report, "creators")
    assert (header, row[10]) == (list(CATALOGUE_HEADERS.values()), '["茶"]')

    links_path = write_text(tmp_path / "links.txt", "\n".join(map(profile_link, "bzb")))
    report = exports.lookup_creator_profiles(spark, links_path, details_path, output)
    assert [row[2] for row in read_single_workbook(report, "creators")] == [
        "userId",
        "b",
        None,
        "b",
    ]
    assert read_json(f"{report.folder}/not_found")[0]["lookup_id"] == "z"

    report = exports.shortlist_creators(
        spark, raw_pages, details_path, output, CreatorSearchCriteria("茶")
    )
    assert [row[0] for row in read_csv(f"{report.folder}/shortlist")[1]] == ["a"]
    report = exports.plan_capture_resume(spark, raw_pages, output)
    assert [line["page_num"] for line in read_json(f"{report.folder}/work_list")] == [2]


def test_invitations_are_written_with_all_thirteen_fields(spark, tmp_path, output):
    ids_path = write_text(tmp_path / "ids.txt", f" {CREATOR_ID}\n\nnot an id\n")
    campaign = {"campaign_id": 7, "brand_id": "b", "publish_start": date(2025, 8, 1)}
    campaigns_path = save(tmp_path / "c", layouts.CAMPAIGNS, [campaign])
    with pytest.raises(ValueError, match="give the campaign_id"):
        exports.build_invitations(spark, ids_path, output, campaigns_path)
    brief = CampaignBrief(brand_id="b", publish_start="2025-08-01")
    brief_report = exports.build_invitations(spark, ids_path, output, brief=brief)
    report = exports.build_invitations(
        spark, ids_path, output, campaigns_path, campaign_id=7
    )
    (invitation,) = read_json(f"{report.folder}/invitations")
    assert read_json(f"{brief_report.folder}/invitations") == [invitation]
    assert len(invitation) == 13
    assert (invitation["kolId"], invitation["brandUserId"]) == (CREATOR_ID, "b")
    assert (invitation["expectedPublishTimeStart"], invitation["inviteType"]) == (
        "2025-08-01",
        2,
    )
    assert [
        line["line_id"] for line in read_json(f"{report.folder}/lines_left_out")
    ] == [3]


@pytest.fixture
def captures(tmp_path):
    visits = [
        visit(
            make_note_link("n"),
            builders.make_note_html("n", description="tea", author=CREATOR_ID),
        ),
        visit(profile_link(CREATOR_ID), builders.make_profile_html(["n"])),
        visit(profile_link("quiet"), builders.make_profile_html()),
    ]
    return save(tmp_path / "visits", layouts.WEB_CAPTURES, visits)


def test_note_report_and_link_work_lists(spark, captures, tmp_path, output):
    links_path = write_text(
        tmp_path / "l.txt",
        f"{make_note_link('z')}\n \nno link\n看 {make_note_link('n')} !",
    )
    report = pages.report_note_metrics(
        spark, links_path, captures, output, with_authors=True
    )
    assert report.figures == {"notes": 2, "lines_without_link": 1}
    assert [(row[0], row[5]) for row in read_single_workbook(report, "notes")] == [
        ("标题", "用户名"),
        ("无法访问或解析", "N/A"),
        ("n", "ana"),
    ]
    report = pages.read_link_lists(spark, links_path, output)
    assert report.figures == {"links": 2, "lines_without_link": 1}
    report = pages.queue_link_refetch(spark, links_path, captures, output)
    assert [line["url"] for line in read_json(f"{report.folder}/work_list")] == [
        make_note_link("z")
    ]
    assert pages.parse_pages(spark, captures, output).figures == {
        "notes": 1,
        "profiles": 2,
    }


@pytest.mark.parametrize("from_table", [True, False])
def test_audit_reports_recent_notes_and_inactive_or_unusable_profiles(
    spark, captures, tmp_path, output, from_table
):
    links_path = write_text(
        tmp_path / "l.txt", "\n".join(map(profile_link, [CREATOR_ID, "quiet", "gone"]))
    )
    campaigns_path = write_text(
        tmp_path / "c.json", '{"campaign_id": 1, "keywords": "tea"}'
    )
    window = AuditWindow("20250822")
    keyword_options = (
        {"campaigns": campaigns_path, "campaign_id": 1}
        if from_table
        else {"keywords": "x tea"}
    )
    report = pages.audit_recent_notes(
        spark, links_path, captures, output, window, **keyword_options
    )
    header, row = read_single_workbook(report, "recent_notes")
    assert (header, row[0], row[-1]) == (list(AUDIT_HEADERS.values()), "ana", "1")
    assert [line["line_id"] for line in read_json(f"{report.folder}/nothing_new")] == [
        2
    ]
    assert [
        line["line_id"] for line in read_json(f"{report.folder}/unusable_profiles")
    ] == [3]
