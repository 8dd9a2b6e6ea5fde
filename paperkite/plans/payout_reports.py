"""Payout reports: agency statements, pricing scenarios and settlement reconciliation."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperkite.functions.text import trim
from paperkite.functions.times import time_literal
from paperkite.operators.columns import concat_batches, with_costly_columns
from paperkite.operators.joins import skew_aware_join
from paperkite.plans import payouts
from paperkite.plans.followers import parse_followers
from paperkite.settings import PayoutRules


def compute_match_stats(
    posts: DataFrame, payees: DataFrame, by: Sequence[str] = ("campaign_id",)
) -> DataFrame:
    """Count submitted nicknames, registered nicknames, and matches to a payee with a non-null name.

    A null nickname counts as one distinct value on each side but never matches.
    """
    registered = payees.groupBy("nickname").agg(
        F.bool_or(F.isnotnull("cloud_name")).alias("named")
    )
    counts = (
        skew_aware_join(
            posts.select(*by, "nickname").distinct(), registered, "nickname"
        )
        .groupBy(*by)
        .agg(
            F.count("*").alias("submitted_nicknames"),
            F.count_if("named").alias("matched"),
        )
    )
    return counts.select(
        *by,
        "submitted_nicknames",
        registered.agg(F.count("*")).scalar().alias("registered_nicknames"),
        F.col("matched").alias("matched_nicknames"),
    )


def compare_price_mode_costs(
    posts: DataFrame, roster: DataFrame, rules: PayoutRules = PayoutRules()
) -> DataFrame:
    """Compute each campaign's cost in each price mode, with no roster, and with an empty roster."""
    creators = payouts.flag_agency(
        payouts.aggregate_creator_totals(posts, rules), roster, rules.agency
    )
    roster_flag = F.col("is_mcn")
    scenarios = {
        "both": ("both", roster_flag),
        "internal": ("internal", roster_flag),
        "external": ("external", roster_flag),
        "no_roster": ("both", F.lit(1)),
        "empty_roster": ("both", F.lit(0)),
    }
    costs = []
    for scenario, (mode, is_mcn) in scenarios.items():
        base_reward = payouts.base_rate(
            F.col("fans"), is_mcn, replace(rules, price_mode=mode)
        )
        costs.append(
            F.struct(
                F.lit(scenario).alias("scenario"),
                F.sum("posts").alias("posts"),
                F.sum(F.col("posts") * is_mcn).alias("agency_posts"),
                F.sum(base_reward).alias("base_total"),
                F.sum("bonus_total").alias("bonus_total"),
            )
        )
    campaigns = creators.groupBy("campaign_id").agg(F.array(*costs).alias("costs"))
    return campaigns.select("campaign_id", F.inline("costs"))


def build_agency_statements(
    posts: DataFrame, roster: DataFrame, rules: PayoutRules = PayoutRules()
) -> DataFrame:
    """Aggregate creators' post counts and earnings by agency and campaign.

    A creator counts for every agency that lists them, and for agency '' if none does.
    """
    memberships = (
        roster.select(
            trim("nickname").alias("nickname"), trim("agency").alias("agency")
        )
        .where("nickname != '' AND agency != ''")
        .distinct()
    )
    sum_columns = ("posts", "viral_posts", "base_total", "bonus_total")
    return (
        skew_aware_join(
            payouts.compute_creator_earnings(posts, roster, rules),
            memberships,
            "nickname",
        )
        .withColumnRenamed("base_reward", "base_total")
        .groupBy(F.coalesce("agency", F.lit("")).alias("agency"), "campaign_id")
        .agg(
            F.count("nickname").alias("creators"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
    )


def find_follower_corrections(
    posts: DataFrame, roster: DataFrame | None, rules: PayoutRules = PayoutRules()
) -> DataFrame:
    """Find top-ranked posts whose base reward would change if follower counts were normalised."""
    best_posts = payouts.compute_creator_earnings(posts, roster, rules).selectExpr(
        "best_submission_id AS submission_id", "is_mcn", "base_reward"
    )
    normalized_posts = parse_followers(
        posts.join(best_posts, "submission_id"), "raw_fans"
    )
    clean_reward = payouts.base_rate(F.col("wan"), F.col("is_mcn"), rules)
    return (
        with_costly_columns(normalized_posts, {"clean_reward": clean_reward})
        .where("clean_reward != base_reward")
        .selectExpr(
            "submission_id",
            *payouts.CREATOR_KEYS,
            "raw_fans",
            "wan",
            "is_mcn",
            "base_reward",
            "clean_reward",
            "clean_reward - base_reward AS difference",
            "issues != '' AS needs_review",
        )
    )


def compute_settlement(
    posts: DataFrame,
    roster: DataFrame | None,
    rules: PayoutRules,
    cutoff: str | None = None,
) -> DataFrame:
    """Compute the amount due per post, using only posts submitted before ``cutoff``, if given."""
    if cutoff:
        posts = payouts.with_submission_time(posts)
        posts = posts.where(F.col("submitted_at") < time_literal(cutoff))
    amounts = payouts.post_amounts(posts, roster, rules)
    return amounts.select("submission_id", *payouts.CREATOR_KEYS, "amount")


def compute_adjustments(
    initial_settlement: DataFrame,
    amounts_due: DataFrame,
    ledger: DataFrame | None = None,
) -> DataFrame:
    """Compute top-ups and clawbacks to reconcile a settlement and its ledger with the amounts due.

    The amount for a previously settled post can only change if the post is outranked.
    """
    payments = initial_settlement.select("submission_id", "amount")
    if ledger is not None:
        payments = concat_batches(
            payments, ledger.selectExpr("submission_id", "adjustment AS amount")
        )
    payments = payments.groupBy("submission_id").agg(F.sum("amount").alias("paid"))
    return (
        amounts_due.join(payments, "submission_id", "left")
        .selectExpr(
            "submission_id",
            *payouts.CREATOR_KEYS,
            "nvl(paid, 0) AS paid_before",
            "amount AS due_now",
            "due_now - paid_before AS adjustment",
            "if(paid IS NULL, 'new', 'outranked') AS reason",
        )
        .where("adjustment != 0")
    )
