"""Tests for payout, follower, KPI and cost rules against hand-calculated results."""

from datetime import date

import pytest

from paperkite.operators.columns import MissingColumnsError
from paperkite.plans import (
    campaigns,
    costs,
    followers,
    payees,
    payouts,
    rate_cards,
    transfers,
)
from paperkite.queries.data_folder import DataFolder
from paperkite.settings import KpiTargets, PayoutRules
from paperkite.sources import layouts
from tests.helpers import (
    assert_same_rows,
    evaluate,
    collect_dicts,
    run_named_sql,
    table,
    collect_sorted_tuples,
)

POST_COLUMNS = ("nickname", "fans", "note_url", "like_number")
POSTS = [
    dict(zip(POST_COLUMNS, post))
    for post in [
        ("ana", "5", "u1", "1,200"),
        (" ana ", "5", "u2", "10000"),
        ("bo", "0.5", "u3", "999"),
        ("bo", "0.5", "u4", "999"),
        ("cy", "0.05", " ", "1.2万"),
        ("di", "NaN", "u6", None),
        ("ed", "9", None, "50000"),
    ]
]


def make_registration(red_id, nickname, card_number, submitted_at="2025-08-01 10:00"):
    """Build a payee registration row. All card numbers in these tests are synthetic."""
    return {
        "red_id": red_id,
        "nickname": nickname,
        "cloud_bank_number": card_number,
        "submitted_at": submitted_at,
    }


def run_settlement(
    spark, posts=POSTS, registrations=(), members=("ana", "ana "), mode="both"
):
    roster_df = None
    if members is not None:
        member_rows = [
            {"nickname": name, "agency": PayoutRules.agency} for name in members
        ]
        roster_df = table(
            spark,
            layouts.AGENCY_ROSTER,
            [*member_rows, {"nickname": "bo", "agency": "x"}],
        )
    submissions_df = table(spark, layouts.SUBMISSIONS, posts)
    registrations_df = table(spark, layouts.PAYEE_REGISTRATIONS, registrations)
    return payouts.build_payout_sheet(
        submissions_df, registrations_df, roster_df, PayoutRules(mode)
    )


def test_base_reward_applies_to_top_post_and_bonus_to_all_posts(spark):
    columns = ("submission_id", "like_number", "post_rank", "is_mcn", "base_reward")
    assert collect_sorted_tuples(
        run_settlement(spark), *columns, "amount_of_reward", "remark"
    ) == [
        (1, 1200, 2, 1, 0, 50, payouts.NOT_BEST_REMARK),
        (2, 10000, 1, 1, 200, 300, ""),
        (3, 999, 1, 0, 30, 0, ""),
        (4, 999, 2, 0, 0, 0, payouts.NOT_BEST_REMARK),
        (5, 0, 1, 0, 10, 0, ""),
        (6, 0, 1, 0, 0, 0, ""),
    ]


@pytest.mark.parametrize(
    "mode, members, bases",
    [
        ("internal", ["ana"], [0, 200, 50, 0, 20, 0]),
        ("both", None, [0, 200, 50, 0, 20, 0]),
        ("external", ["ana"], [0, 100, 30, 0, 10, 0]),
        ("both", [], [0, 100, 30, 0, 10, 0]),
    ],
)
def test_price_modes_and_roster_fallbacks(spark, mode, members, bases):
    payouts_df = run_settlement(spark, members=members, mode=mode)
    assert collect_sorted_tuples(payouts_df, "submission_id", "base_reward") == list(
        enumerate(bases, 1)
    )


def test_unknown_price_mode_is_rejected():
    with pytest.raises(ValueError, match="unknown price mode"):
        PayoutRules("generous")


def test_error_lists_all_missing_columns(spark):
    submissions_df = table(spark, layouts.SUBMISSIONS, []).drop("fans", "comment_1")
    with pytest.raises(MissingColumnsError, match="fans, comment_1"):
        payouts.clean_posts(submissions_df)
    with pytest.raises(MissingColumnsError, match="submitted_at"):
        payees.current_payees(
            table(spark, layouts.PAYEE_REGISTRATIONS, []).drop("submitted_at")
        )


FORMS = [
    make_registration("1", "ana", "old", "2025/7/9 9:00"),
    make_registration("1", "ana", "0000 1111"),
    make_registration("1", "ana", "tied but later"),
    make_registration("2", "bo", "22"),
    make_registration("2 ", "bo ", "33"),
    make_registration("3", "cy", "44", "yesterday"),
    make_registration("4", None, "55"),
]


def test_uses_latest_payee_per_account_and_fans_out_on_shared_nicknames(spark):
    payouts_df = run_settlement(spark, [*POSTS, {"note_url": "u"}], FORMS)
    assert collect_sorted_tuples(payouts_df, "submission_id", "cloud_bank_number") == [
        (1, "00001111"),
        (2, "00001111"),
        *(
            (submission_id, card_number)
            for submission_id in (3, 4)
            for card_number in ("22", "33")
        ),
        *((submission_id, None) for submission_id in (5, 6, 8)),
    ]


def test_transfers_and_held_back_posts_sum_to_total_rewards(spark, data_dir):
    data = DataFolder(spark, data_dir)
    amounts_df = data.post_amounts()
    payees_df = data.payees()
    totals_df = payouts.aggregate_rewarded_posts(data.posts(), data.roster())
    result_dfs = transfers.compute_transfer_totals(
        totals_df, payees_df
    ), transfers.get_held_back_posts(amounts_df, payees_df)
    paid, held, owed = (
        df.groupBy().sum("amount").first()[0] for df in (*result_dfs, amounts_df)
    )
    assert paid + held == owed


def test_rate_cards_too_large_to_broadcast_give_same_costs(spark, data_dir):
    data = DataFolder(spark, data_dir)
    costs_df = rate_cards.rate_card_costs(
        data.posts(), data.table(layouts.RATE_CARDS), 0
    )
    assert_same_rows(
        collect_dicts(costs_df), run_named_sql(data_dir, "rate_card_costs").to_pylist()
    )


# (raw follower count, strict value, strict issues, lenient value); values are in wan (10,000s).
FOLLOWER_COUNT_CASES = [
    (None, None, "null_value", 0),
    (" ", None, "empty", 0),
    ("1.2万", 1.2, "", 1.2),
    ("3W", 3, "", 3),
    ("1,2W", 1.2, "", 12),
    ("12000", 1.2, "", 1.2),
    ("１２ ０００", 1.2, "", 0),
    ("12,000", 12, "very_large", 1.2),
    ("1,234,567", 123.4567, "very_large", 123.4567),
    ("100", 0.01, "", 100),
    ("99", 99, "small_integer; very_large", 99),
    ("10", 10, "small_integer", 10),
    ("0.00015", 0.0001, "", 0.00015),
    ("5.", 5, "", 5),
    ("-5", 5, "small_integer", -5),
    ("5k", None, "bad_letter", 5),
    ("万", None, "no_number", 0),
    ("123456789", 12345.6789, "long_digits; very_large", 12345.6789),
    ("1234 56789", 12345.6789, "very_large", 12345.6789),
]


def test_strict_and_lenient_follower_count_parsing(spark):
    raw_values, *_, expected_lenient = zip(*FOLLOWER_COUNT_CASES)
    submissions_df = table(
        spark, layouts.SUBMISSIONS, [{"fans": value} for value in raw_values]
    )
    report = collect_sorted_tuples(
        followers.build_follower_report(submissions_df),
        "position",
        "raw_value",
        "wan",
        "issues",
    )
    assert report == [(n, *case[:3]) for n, case in enumerate(FOLLOWER_COUNT_CASES, 1)]
    assert evaluate(spark, followers.lenient_wan, raw_values) == list(expected_lenient)


def test_like_buckets_are_disjoint_and_targets_are_configurable(spark):
    likes = [99, 100, 999, 1000, 9999, 10000, None]
    published_df = table(
        spark, layouts.PUBLISHED_POSTS, [{"likes": count} for count in likes]
    )
    assert collect_sorted_tuples(
        campaigns.build_kpi_report(published_df, KpiTargets(1, 3, 2, 8), by=())
    ) == [
        ("likes_100", 2, 2, True),
        ("likes_1000", 3, 2, False),
        ("likes_10000", 1, 1, True),
        ("posts", 8, 7, False),
    ]


def test_ledger_entries_and_sort_order(spark):
    rows = [
        (None, 10, 5.0, 99.0),
        (1, 0, 7.0, None),
        (2, 3, None, None),
        (3, None, None, 99.0),
    ]
    cost_rows = [
        {
            "cost_date": day and date(2025, 8, day),
            "likes": likes,
            "cost": cost,
            "total_cost": total,
        }
        for day, likes, cost, total in rows
    ]
    ledger_df = costs.build_ledger(table(spark, layouts.COST_SHEET, cost_rows))
    assert collect_sorted_tuples(ledger_df, "position", "entry_type", "amount") == [
        (1, costs.PROMOTION_FEE, 7),
        (2, costs.ENGAGEMENT, 0),
        (3, costs.ENGAGEMENT, 3),
        (4, costs.ENGAGEMENT, 10),
        (5, costs.CREATOR_FEE, 5),
    ]


def test_duplicate_ledger_entries_get_consecutive_positions(spark, as_if_large):
    ledger_df = costs.build_ledger(
        table(spark, layouts.COST_SHEET, [{"likes": 1}] * 500)
    )
    assert collect_sorted_tuples(ledger_df, "position") == list(zip(range(1, 501)))
