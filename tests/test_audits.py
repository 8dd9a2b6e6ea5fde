"""Tests for post ownership and promotion lift, using synthetic data and hand-computed results."""

import math
from datetime import date

import pytest

from paperkite.jobs import audits
from paperkite.sources import layouts
from tests.builders import (
    START_MILLIS,
    time_at,
    make_creator_detail,
    make_note_html,
    make_note_link,
    make_profile_html,
    profile_link,
    make_single_page,
    visit,
)
from tests.helpers import read_csv, save, collect_sorted_tuples

DAY_MILLIS = 86_400_000
ANA, BO, NOBODY = "a" * 24, "b" * 24, "c" * 24


def save_tables(folder, *tables):
    return [save(folder / layout.name, layout, rows) for layout, rows in tables]


def test_ownership_uses_latest_valid_page_and_prefers_profile_over_catalogue(
    spark, tmp_path
):
    # (submitter nickname, campaign ID, author on the page, publish time as ms from START_MILLIS)
    claims = [
        ("ana", 1, ANA, 0),
        ("ana", 1, ANA, -1),
        ("ana", 1, ANA, DAY_MILLIS - 1),
        ("ana", 1, BO, DAY_MILLIS),
        ("bo", 2, BO, 99 * DAY_MILLIS),
        ("ana", 1, NOBODY, 0),
        ("unregistered", 1, ANA, 0),
    ]
    posts, visits = [], [visit(make_note_link(0), make_note_html(0, author=BO), -1)]
    for note_id, (nickname, campaign_id, author, offset_millis) in enumerate(claims):
        link = make_note_link(note_id)
        posts.append(
            {
                "nickname": nickname,
                "campaign_id": campaign_id,
                "note_url": f"see {link}",
            }
        )
        visits.append(
            visit(
                link,
                make_note_html(note_id, START_MILLIS + offset_millis, author=author),
            )
        )
    posts = [
        post | {"like_number": "1000"}
        for post in [*posts, {"nickname": "ana", "note_url": "none"}]
    ]
    visits += [
        visit(make_note_link(0), "gone", 1),
        visit(profile_link(ANA), make_profile_html()),
    ]
    accounts = [("ana", " r1\u3000"), ("bo", "r2"), ("bo", "R2")]
    payees = [
        {"nickname": name, "red_id": red_id, "submitted_at": "2025/8/2 9:05"}
        for name, red_id in accounts
    ]
    input_paths = save_tables(
        tmp_path,
        (layouts.SUBMISSIONS, [*posts, posts[0] | {"like_number": "999"}]),
        (layouts.PAYEE_REGISTRATIONS, payees),
        (
            layouts.CAMPAIGNS,
            [dict.fromkeys(["publish_start", "publish_end"], date(2025, 8, 22))],
        ),
        (layouts.WEB_CAPTURES, [*visits, visit(profile_link(ANA), "broken", 1)]),
        (
            layouts.API_PAGES,
            [make_single_page("search", 1, [{"userId": ANA, "redId": "outdated"}])],
        ),
        (layouts.CREATOR_DETAILS, [make_creator_detail(1, 0, userId=BO, redId="r2 ")]),
    )
    report = audits.verify_post_ownership(spark, *input_paths, str(tmp_path / "out"))
    checks_df = spark.read.parquet(f"{report.folder}/checks")
    assert collect_sorted_tuples(
        checks_df, "submission_id", "payee_red_id", "own_post", "in_period", "status"
    ) == [
        (1, "r1", True, True, "verified"),
        (2, "r1", True, False, "outside_period"),
        (3, "r1", True, True, "verified"),
        (4, "r1", False, False, "other_author"),
        (5, "R2", False, True, "other_author"),
        (5, "r2", True, True, "verified"),
        (6, "r1", None, True, "unverified"),
        (7, None, None, True, "unverified"),
        (8, "r1", None, None, "unverified"),
    ]
    assert [row[0] for row in read_csv(f"{report.folder}/to_review")[1]] == list(
        "245678"
    )


def test_lift_compares_growth_of_notes_promoted_between_visits(spark, tmp_path):
    # (first visit hour, first like count, last visit hour, last like count, promotion start times)
    notes = [
        (2, 10, 168, 200, [time_at(3)]),
        (0, 10, 500, 800, [time_at(400), time_at(600)]),
        (0, 10, 168, 10, []),
        (0, 5, 168, 20, []),
        (3, 1, 168, 9, []),
        (0, 1, 167, 9, []),
        (0, 0, 168, 9, []),
        (1, 1, 168, 9, [time_at(1)]),
        (0, 1, 168, 9, [time_at(168)]),
        (0, 1, 168, 9, ["soon"]),
    ]
    visits = []
    promotions = []
    published_millis = START_MILLIS + 10 * DAY_MILLIS
    for note_id, (first_hour, first_likes, last_hour, last_likes, start_times) in zip(
        "abcdefghij", notes
    ):
        visits.append(
            visit(
                note_id,
                make_note_html(note_id, published_millis, first_likes),
                first_hour,
            )
        )
        author = ANA if note_id == "a" else ""
        visits.append(
            visit(
                "short",
                make_note_html(note_id, published_millis, last_likes, author=author),
                last_hour,
            )
        )
        promotions += [
            {
                "heatId": f"{note_id}{start}",
                "noteId": note_id,
                "heatStartTime": str(start),
            }
            for start in start_times
        ]
    input_paths = save_tables(
        tmp_path,
        (layouts.WATCH_CAPTURES, visits),
        (layouts.API_PAGES, [make_single_page("heat", 1, promotions)]),
        (
            layouts.CREATOR_DETAILS,
            [make_creator_detail(1, 0, userId=ANA, fansNum=1000)],
        ),
    )
    report = audits.measure_promotion_lift(spark, *input_paths, str(tmp_path / "out"))
    _, (unknown_tier, small_tier, pooled) = read_csv(f"{report.folder}/lift")
    assert (unknown_tier, small_tier) == (
        ["-1", "1", "2", *[""] * 4],
        ["1000", "1", "0", *[""] * 4],
    )
    ci_factor = 2 ** (1.96 * math.sqrt(2))
    assert pooled[:3] == ["", "2", "2"]
    assert list(map(float, pooled[3:])) == pytest.approx(
        [20, 20 / ci_factor, 20 * ci_factor, 950]
    )
