"""Test reports on a small synthetic agency dataset against hand-calculated expected rows.

The inputs cover the ties, nulls and boundary values that the rules depend on. At the default rates,
the posts below earn: ana 100 + 50, 50 and 200; bo 20 + 300 and 0; cy 100; di 10; null nickname 0.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from paperkite.queries.catalog import QUERIES
from paperkite.settings import PayoutRules
from paperkite.sources import layouts
from tests.builders import (
    RATE_LIMITED_BODY,
    time_at,
    make_response_body,
    make_creator_detail,
    make_note_html,
    make_page,
    make_single_page,
    visit,
)
from tests.helpers import collect_dicts, save

ANA, BO, CY = "a" * 24, "b" * 24, "c" * 24


def rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


def august_date(day):
    return date(2025, 8, day)


def september_timestamp(day, time="00:00:00"):
    return f"2025-09-{day:02d} {time}"


def orders(expected_publish_date, *values):
    keys = """orderId brandId kolId state contentType contentPrice totalPrice
        createTime notePublishTime"""
    return {"expectPublishTime": expected_publish_date, "orderVos": rows(keys, *values)}


def promotions(*values):
    return rows("heatId kolId spend impressions engagements", *values)


def creator(detail_id, hours, *values):
    keys = "userId name contentTags fansNum clickMidNum picturePrice videoPrice"
    return make_creator_detail(detail_id, hours, **rows(keys, values)[0])


TABLES = [
    (
        layouts.SUBMISSIONS,
        rows(
            "campaign_id nickname fans like_number note_url submission_time",
            (1, "ana", "1", "1000", "http://n/1", "2025-07-31 23:59:59"),
            (1, " ana", "5", "1,000", "see http://n/1/?a=b", "2025/8/1 0:00"),
            (1, "bo", "0.1", "10000", "http://n/2", "2025-08-02 09:00"),
            (1, "bo", "9", "999", "http://n/3", "never"),
            (1, None, "1.2万", "5", "http://n/1#x", None),
            (2, "ana", "5", "0", "http://n/3", "2025-10-01 00:00"),
            (2, "cy", "800", None, "no link", "2025-08-09 00:00"),
            (2, "di", "0", "1", " ", None),
            (3, "ed", "5", "10000", "", "2025-08-09 00:00"),
        ),
    ),
    (
        layouts.AGENCY_ROSTER,
        rows(
            "nickname agency",
            *[("ana ", PayoutRules.agency)] * 2,
            ("ana", " other"),
            ("bo", ""),
            (None, "other"),
        ),
    ),
    (
        layouts.PAYEE_REGISTRATIONS,
        rows(
            "red_id nickname cloud_name cloud_bank_number submitted_at",
            ("r1", "ana", "Ana", "11 11", "2025-06-01 00:00"),
            ("r1", "ana", "Ana ", "1111", "2025-06-02 00:00"),
            ("r2", "bo", "Bo", "22", "2025-06-01 00:00"),
            ("r2", "ana", "Bo", "1111", "2025-06-03 00:00"),
            ("r2", "bo", None, "33", "2025-06-03 00:00"),
            (None, "ana", "Ana", "", "2025-06-01 00:00"),
            ("r3", "cy", "Cy", "44", "2025-02-30 00:00"),
        ),
    ),
    (
        layouts.RATE_CARDS,
        rows(
            "card basis threshold reward",
            ("falling", "fans", 1.0, 3),
            ("falling", "fans", 0.1, 7),
            ("falling", "likes", 1000.0, 2),
            ("likes", "likes", 0.0, 1),
            ("likes", "likes", 1000.0, 0),
        ),
    ),
    (
        layouts.CAMPAIGNS,
        rows(
            "campaign_id brand_id product_name keywords publish_start publish_end",
            (1, "b1", "tea", "tea  cup", date(2025, 9, 1), date(2025, 9, 2)),
            (2, None, None, "Tea", None, None),
            (4, "b1", "pot", None, None, None),
        ),
    ),
    (
        layouts.PUBLISHED_POSTS,
        rows(
            "campaign_id likes post_link",
            *[(1, 10_000, "http://n/1?x")] * 8,
            (1, None, "http://n/9"),
            (4, 1, "http://n/2"),
            (2, 1, None),
        ),
    ),
    (
        layouts.COST_SHEET,
        rows(
            "campaign_id account_name cost_date likes cost total_cost",
            (1, "ana", august_date(1), 10, 1.5, 9.0),
            (1, "ana ", august_date(7), None, 30.0, None),
            (1, "ana", august_date(8), 0, -0.5, 9.0),
            (2, "cy", None, None, 4.0, None),
            (9, " ", august_date(1), None, 2.0, None),
            (9, "bo", august_date(1), None, None, 1.0),
        ),
    ),
    (
        layouts.CREATOR_DETAILS,
        [
            creator(1, 0, ANA, "ana", ["food"], 999, 5, 100.0, 0.0),
            creator(2, 24, ANA, " ana", ["food", "home", "food"], 1000, 7, 200.0, 0.0),
            creator(3, 0, BO, "bo", ["food"], -1, 7, None, 50.0),
            creator(4, 0, CY, "di", ["home"], 1, None, 1.0, 1.0),
        ],
    ),
    (
        layouts.API_PAGES,
        [
            make_single_page(
                "tasks",
                1,
                [
                    orders(
                        "2025-09-10",
                        (
                            "o1",
                            "b1",
                            ANA,
                            3,
                            1,
                            50.0,
                            55.0,
                            september_timestamp(1),
                            september_timestamp(11),
                        ),
                        (
                            "o2",
                            "b1",
                            ANA,
                            None,
                            1,
                            50.0,
                            None,
                            september_timestamp(2),
                            september_timestamp(6),
                        ),
                        (
                            "o3",
                            "b1",
                            BO,
                            5,
                            2,
                            9.0,
                            9.0,
                            september_timestamp(2, "23:59:59"),
                            september_timestamp(20),
                        ),
                        (
                            "o4",
                            "b1",
                            CY,
                            4,
                            2,
                            None,
                            1.25,
                            september_timestamp(3),
                            september_timestamp(10, "12:00:00"),
                        ),
                    ),
                    orders(
                        None,
                        ("o5", "b1", ANA, 1, 1, 1.0, 1.0, "2025-08-31 23:59:59", None),
                        ("o6", None, ANA, 3, 2, 1.0, 1.0, september_timestamp(5), None),
                        (
                            "o7",
                            "b1",
                            ANA,
                            3,
                            1,
                            1.0,
                            1.0,
                            september_timestamp(31),
                            None,
                        ),
                    ),
                ],
            ),
            make_single_page(
                "heat", 2, promotions(("h1", ANA, 10.0, 100, 1), ("h2", BO, 5.0, 0, 0))
            ),
            make_single_page(
                "heat", 3, promotions(("h1", ANA, 12.5, 300, 2)), hours=23
            ),
            make_single_page(
                "heat",
                4,
                promotions(("h1", ANA, 30.0, 200, 6), ("h3", "x", None, 1, 1)),
                hours=72,
            ),
            *[
                make_page(
                    "search", 5, 1, make_response_body("search", [{}, {}], pages=3)
                )
            ]
            * 2,
            make_page("search", 5, 2, RATE_LIMITED_BODY),
            make_page("search", 5, 3, make_response_body("search", [{}])),
            make_page("search", 5, 4, make_response_body("search", [{}])),
            make_page("tasks", 6, 1, make_response_body("tasks", [{}], pages=2)),
            make_page("heat", 7, 2, make_response_body("heat", [{}])),
        ],
    ),
    (
        layouts.LINK_LINES,
        rows(
            "campaign_id list_kind line_text",
            *((1, "invite", text) for text in (ANA, f" {ANA}", BO, CY, "nobody")),
            (2, "invite", ANA),
            (4, "invite", CY),
        ),
    ),
    (
        layouts.WEB_CAPTURES,
        [
            visit(
                "http://n/1",
                make_note_html("n1", likes=10, description="Tea", author=ANA),
            ),
            visit(
                "http://s/1",
                make_note_html("n1", likes=7, description="Tea", author=ANA),
            ),
            visit(
                "http://s/1",
                make_note_html("n1", likes="1.2万", description="teacup", author=ANA),
                0.5,
            ),
            visit("http://n/1", "removed", 1),
            visit("http://n/1", "removed", 2),
            visit("http://n/1", None, 3, "timeout"),
            visit("http://n/2", "removed", 1),
            visit(
                "http://n/2",
                make_note_html("n2", likes="赞", description="a cup", author=ANA),
                1,
            ),
            visit("http://n/3", "removed", 5),
            visit("http://n/4", make_note_html("n4", likes=3, description="steam")),
        ],
    ),
]

UNREACHED_VALUES = None, None, None


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, since each is too small to saturate the cores."""
    data_dir = tmp_path_factory.mktemp("agency")
    for layout, records in TABLES:
        save(data_dir / f"{layout.name}.parquet", layout, records)

    def run_query(name):
        return collect_dicts(QUERIES[name](spark.newSession(), str(data_dir)))

    cases = (
        item
        for item in request.session.items
        if item.originalname == "test_worked_example"
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in (x.callspec.params["name"] for x in cases)
        }


def test_kpi_target_date_comes_from_post_that_reaches_target(spark, tmp_path):
    posts = rows(
        "note_url like_number submission_time",
        ("u", "10000", "2025-08-09 00:00"),
        *[("u", "10000", "2025-08-03 00:00")] * 8,
        ("u", "9999", "2025-08-01 23:59"),
        ("u", "99", "2025-08-02 00:00"),
        ("u", "10000", "untimed"),
    )
    save(tmp_path / "submissions.parquet", layouts.SUBMISSIONS, posts)
    actual = [
        row[2:] for row in QUERIES["kpi_target_dates"](spark, str(tmp_path)).collect()
    ]
    assert sorted(actual) == [
        (8, 9, 9, datetime(2025, 8, 3), 2),
        (20, 1, *UNREACHED_VALUES),
        (80, 0, *UNREACHED_VALUES),
        (400, 11, *UNREACHED_VALUES),
    ]
