"""Aggregate payouts into bank transfers, and report held-back, unmatched and duplicate payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.functions.text import null_if_empty, trim
from paperkite.functions.times import form_time
from paperkite.operators.joins import skew_aware_join
from paperkite.plans.payees import current_payees


def _count_accounts_by_nickname(payees: DataFrame) -> DataFrame:
    """Count accounts per nickname, keeping the payee details with the highest registration ID."""
    payee = F.max(F.struct("registration_id", "cloud_name", "cloud_bank_number"))
    account_counts = payees.groupBy("nickname").agg(
        F.count("*").alias("accounts"), payee.alias("payee")
    )
    return account_counts.select("nickname", "accounts", "payee.*")


def _hold_reason() -> Column:
    return (
        F.when(F.isnull("accounts"), "no_payee")
        .when(F.col("accounts") > 1, "shared_nickname")
        .when(
            ~F.coalesce("cloud_bank_number", F.lit("")).rlike(r"\A[0-9]+\z"), "bad_card"
        )
    )


def compute_transfer_totals(reward_totals: DataFrame, payees: DataFrame) -> DataFrame:
    """Sum rewards per bank card, for nicknames that match exactly one account with a valid card."""
    valid_payees = _count_accounts_by_nickname(payees).where(_hold_reason().isNull())
    return (
        skew_aware_join(reward_totals, valid_payees, "nickname", "inner")
        .groupBy("cloud_bank_number")
        .agg(
            F.max_by("cloud_name", "registration_id").alias("cloud_name"),
            F.sum("amount").alias("amount"),
            F.sum("posts").alias("posts"),
            F.count_distinct("nickname").alias("nicknames"),
            F.count_distinct("campaign_id").alias("campaigns"),
        )
    )


def get_held_back_posts(post_amounts: DataFrame, payees: DataFrame) -> DataFrame:
    """Return rewarded posts excluded from the transfer list.

    The reason is one of 'no_payee', 'shared_nickname' or 'bad_card'.
    """
    rewarded_posts = post_amounts.where("amount > 0")
    return (
        skew_aware_join(rewarded_posts, _count_accounts_by_nickname(payees), "nickname")
        .withColumn("reason", _hold_reason())
        .where(F.isnotnull("reason"))
        .select("submission_id", "campaign_id", "nickname", "amount", "reason")
    )


def _sum_owed_by_nickname(earnings: DataFrame) -> DataFrame:
    return earnings.groupBy("nickname").agg(
        F.sum("amount").alias("amount_due"),
        F.sum("posts").alias("posts"),
        F.count("*").alias("campaigns"),
    )


def find_double_payments(earnings: DataFrame, payees: DataFrame) -> DataFrame:
    """Find nicknames shared by multiple accounts, whose posts the payout sheet repeats per account."""
    shared_nicknames = (
        payees.groupBy("nickname")
        .agg(
            F.count("*").alias("accounts"),
            F.count_distinct(null_if_empty("cloud_bank_number")).alias("cards"),
        )
        .where("accounts > 1")
    )
    return shared_nicknames.join(
        _sum_owed_by_nickname(earnings), "nickname"
    ).selectExpr(
        "nickname",
        "accounts",
        "cards",
        "posts",
        "amount_due",
        "amount_due * accounts AS amount_listed",
        "amount_listed - amount_due AS excess",
    )


def find_unpaid_creators(earnings: DataFrame, registrations: DataFrame) -> DataFrame:
    """Find creators who are owed money but match no current payee.

    The reason is 'superseded' if the account has since registered under another nickname,
    'bad_time' if the registration timestamp cannot be parsed, or 'never_registered' if no
    registration exists.
    """
    registered_nicknames = registrations.groupBy(
        trim("nickname").alias("nickname")
    ).agg(F.bool_or(form_time("submitted_at").isNotNull()).alias("timed"))
    has_valid_time = F.col("timed")
    reason = (
        F.when(has_valid_time, "superseded")
        .when(~has_valid_time, "bad_time")
        .otherwise("never_registered")
    )
    return (
        _sum_owed_by_nickname(earnings)
        .where("nickname != '' AND amount_due > 0")
        .join(
            current_payees(registrations).select("nickname").distinct(),
            "nickname",
            "left_anti",
        )
        .join(registered_nicknames, "nickname", "left")
        .select("nickname", reason.alias("reason"), "amount_due", "posts", "campaigns")
    )
