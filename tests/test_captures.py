"""Tests for page acceptance in API captures and for parsing page records into rows."""

import pytest

from paperkite.plans import capture_health, creators, orders, promotions
from paperkite.sources.captures import (
    SearchPaging,
    get_accepted_pages,
    page_heads,
    extract_page_records,
)
from paperkite.sources.layouts import API_PAGES, CREATOR_DETAILS, LINK_LINES
from tests.builders import (
    RATE_LIMITED_BODY,
    time_at,
    make_response_body,
    make_creator_detail,
    make_page,
    profile_link,
    make_single_page,
)
from tests.helpers import collect_dicts, table, collect_sorted_tuples

# Each key has one character per page, starting at page 1: G = good, E = empty, R = refused,
# H = HTML, U = unsuccessful with code 0, B = no page bound, - = missing. Page 1 reports a total of
# three pages. Each value gives the expected result for the search, heat and tasks endpoints:
# either the accepted page numbers or the page that causes the capture to be rejected.
CAPTURE_CASES = {
    "GGGG": ([1, 2, 3], [1, 2, 3], [1, 2, 3]),
    "GGGH": ([1, 2, 3], [1, 2, 3], [1, 2, 3]),
    "GEG": ([1, 2, 3], [1, 2], [1, 2, 3]),
    "GE-": (3, [1, 2], 3),
    "GRG": ([1, 3], 2, 2),
    "GUG": ([1, 3], 2, [1, 2, 3]),
    "GRH": (3, 2, 2),
    "G-E": (2, 2, 2),
    "RGG": (1, 1, 1),
    "-GG": (1, 1, 1),
    "BH": ([1], [1], [1]),
}


def make_raw_pages(endpoint):
    bodies = {
        "G": make_response_body(endpoint, [{}], 3),
        "E": make_response_body(endpoint, [], 3),
        "R": RATE_LIMITED_BODY,
        "H": "<html>",
        "U": make_response_body(endpoint, [{}], 3, success=False),
        "B": make_response_body(endpoint, [{}], None),
    }
    return 2 * [
        make_page(endpoint, capture_id, page_num, bodies[page_type])
        for capture_id, page_types in enumerate(CAPTURE_CASES)
        for page_num, page_type in [
            *enumerate(page_types, 1),
            (0, "E"),
            (2**31 - 1, "H"),
        ]
        if page_type != "-"
    ]


@pytest.mark.parametrize("column, endpoint", [(0, "search"), (1, "heat"), (2, "tasks")])
def test_page_acceptance(spark, column, endpoint):
    pages_df = table(spark, API_PAGES, make_raw_pages(endpoint))
    rejected_df = capture_health.rejected_captures(page_heads(pages_df))
    outcomes = dict(collect_sorted_tuples(rejected_df, "capture_id", "page_num"))
    for capture_id, page_num in collect_sorted_tuples(
        get_accepted_pages(pages_df, endpoint), "capture_id", "page_num"
    ):
        outcomes.setdefault(capture_id, []).append(page_num)
    assert outcomes == {
        case_id: expected[column]
        for case_id, expected in enumerate(CAPTURE_CASES.values())
    }


@pytest.mark.parametrize(
    "paging, count", [(SearchPaging(41), 1), (SearchPaging(max_pages=2), 2)]
)
def test_page_size_and_max_pages_limit_accepted_search_pages(spark, paging, count):
    pages_df = table(spark, API_PAGES, make_raw_pages("search")).where("capture_id = 0")
    assert (
        get_accepted_pages(pages_df, "search", page_heads(pages_df, paging)).count()
        == count
    )


def test_lists_all_missing_and_refused_pages_of_large_capture_for_refetch(spark):
    raw_pages = [
        make_page("tasks", 1, 1, make_response_body("tasks", [], 100_000)),
        make_page("tasks", 1, 7, RATE_LIMITED_BODY),
    ]
    refetch_df = capture_health.find_pages_to_refetch(
        page_heads(table(spark, API_PAGES, raw_pages))
    )
    assert collect_sorted_tuples(
        refetch_df.groupBy("reason", "code", "msg").count()
    ) == [
        ("missing", None, None, 99_998),
        ("refused", 429, "slow down", 1),
    ]


def test_missing_keys_get_defaults_and_explicit_nulls_are_preserved(spark):
    records = [
        {},
        {"userId": None, "name": None, "contentTags": None},
        {"userId": "u", "fansNum": 7},
    ]
    catalogue_df = creators.build_catalogue(
        table(spark, API_PAGES, [make_single_page("search", 1, records)])
    )
    assert collect_sorted_tuples(
        catalogue_df,
        "pos",
        "site_home_url",
        "user_id",
        "name",
        "content_tags",
        "fans_num",
    ) == [
        (1, "", "", "", [], None),
        (2, "", None, None, None, None),
        (3, profile_link("u"), "u", "", [], 7),
    ]


def test_malformed_response_does_not_fall_back_to_older_response(spark):
    details = [
        make_creator_detail(1, 0, userId="a"),
        make_creator_detail(2, 0, userId="b"),
    ]
    details += [{"user_id": "b", "fetched_at": time_at(0), "body": '{"data":[]}'}]
    lines = [profile_link("a/?x"), profile_link("b"), profile_link("a#x"), "no link"]
    lines_df = table(
        spark,
        LINK_LINES,
        [{"list_kind": "lookup", "line_text": line} for line in lines],
    )
    resolved_df = creators.resolve_profile_links(
        lines_df, table(spark, CREATOR_DETAILS, details)
    )
    assert collect_sorted_tuples(resolved_df, "line_id", "status", "name") == [
        (1, "ok", ""),
        (2, "unusable", None),
        (3, "missing", None),
    ]


@pytest.mark.parametrize(
    "criteria, expected",
    [
        (
            {
                "keyword": "",
                "picture_price": (-1, -1),
                "gender": "",
                "content_tags": [],
            },
            "bac",
        ),
        ({"keyword": "tea  cos"}, "a"),
        ({"keyword": "Tea"}, ""),
        ({"picture_price": (None, 100)}, "ba"),
        ({"picture_price": (100, -1)}, "b"),
        ({"gender": "女", "location": "港"}, "b"),
        ({"content_tags": ["cosplay", "x"]}, "a"),
    ],
)
def test_creator_search(spark, criteria, expected):
    records = [
        {"userId": "a", "name": "tea", "contentTags": ["cosplay"], "picturePrice": 0},
        {
            "userId": "b",
            "gender": "女",
            "location": "芋港市",
            "picturePrice": 100,
            "clickMidNum": 0,
        },
        {"userId": "c", "name": None, "contentTags": ["teac", "os"]},
    ]
    catalogue_df = creators.build_catalogue(
        table(spark, API_PAGES, [make_single_page("search", 1, records)])
    )
    shortlist_df = creators.search_creators(
        catalogue_df, creators.CreatorSearchCriteria(**criteria)
    )
    assert collect_sorted_tuples(shortlist_df, "position", "user_id") == list(
        enumerate(expected, 1)
    )


def test_order_filters_are_optional(spark):
    order_records = [{"orderId": "1", "state": 0, "kolId": "k"}, {"orderId": "2"}]
    tasks = [
        {"title": "a.b", "orderVos": order_records},
        {"orderVos": [{"orderId": "3"}]},
        {},
    ]
    orders_df = orders.order_sightings(
        table(spark, API_PAGES, [make_single_page("tasks", 1, tasks)])
    )

    def get_matching_ids(**criteria):
        filtered_df = orders.filter_orders(orders_df, orders.OrderFilter(**criteria))
        return [row["order_id"] for row in collect_dicts(filtered_df)]

    assert get_matching_ids(order_id="", title="", state=None) == ["1", "2", "3"]
    assert get_matching_ids(title=".") == ["1", "2"]
    assert (
        get_matching_ids(state=0) == get_matching_ids(kol_id="k", order_id="1") == ["1"]
    )


def test_promotion_filters_include_start_and_end_dates(spark):
    start_times = [
        "2025-11-02 23:59:59",
        "2025-11-03",
        "2025-11-04 23:59:59",
        "2025-11-05",
        None,
    ]
    records = [
        {"heatStartTime": start, "noteTitle": f"t{i}"}
        for i, start in enumerate(start_times)
    ]
    pages_df = table(spark, API_PAGES, [make_single_page("heat", 1, records)])
    snapshots_df = promotions.parse_promotion_snapshots(
        extract_page_records(pages_df, "heat")
    )
    in_range_df = promotions.filter_promotions(snapshots_df, "2025-11-03", "2025-11-04")
    assert collect_sorted_tuples(in_range_df, "pos") == [(2,), (3,)]
    assert collect_sorted_tuples(
        promotions.filter_promotions(snapshots_df, title="4"), "pos"
    ) == [(5,)]


def test_ignores_type_mismatches_in_keys_of_other_endpoints(spark):
    data_by_endpoint = {
        "tasks": {"list": [{}], "total": "1", "kols": 1},
        "heat": {"list": [{"orderVos": "none"}], "total": {"spend": 5}},
        "search": {"kols": [{}], "totalPage": [1], "list": "x"},
    }
    raw_pages = [
        make_page(endpoint, 1, 1, make_response_body(endpoint, [], data=data))
        for endpoint, data in data_by_endpoint.items()
    ]
    page_metadata_df = page_heads(table(spark, API_PAGES, raw_pages))
    assert collect_sorted_tuples(page_metadata_df, "good", "records") == [(True, 1)] * 3


def test_ignores_type_mismatches_in_unused_envelope_keys(spark):
    bodies = {
        "tasks": '{"code":0,"success":1,"data":{"list":[{}]}}',
        "search": '{"code":"OK","success":true,"data":{"kols":[{}]}}',
        "heat": '{"code":7,"code":0,"success":true,"data":{"list":[]},"data":{"list":[{}]}}',
    }
    raw_pages = [make_page(endpoint, 1, 1, body) for endpoint, body in bodies.items()]
    page_metadata_df = page_heads(table(spark, API_PAGES, raw_pages))
    assert collect_sorted_tuples(page_metadata_df, "code", "good", "records") == [
        (None, True, 1),
        *[(0, True, 1)] * 2,
    ]
