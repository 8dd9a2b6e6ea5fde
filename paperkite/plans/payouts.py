"""Compute payouts for submitted posts.

A creator's most liked post in a campaign earns a base reward tiered by follower count, at the
agency rate for the agency's own creators. Every post, regardless of rank, earns a bonus tiered by
like count.

Only the payout sheet needs a sort, because it shows each post's rank. Everything else needs just
the best post of each creator, which :func:`compute_creator_earnings` finds by aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.functions.numbers import claimed_count, plain_decimal, tier
from paperkite.functions.text import trim
from paperkite.functions.times import form_time
from paperkite.operators.columns import (
    concat_batches,
    drop_blank,
    require_columns,
    trim_strings,
    with_costly_columns,
)
from paperkite.operators.joins import skew_aware_join
from paperkite.operators.ordering import descending, with_position
from paperkite.plans.payees import current_payees
from paperkite.session import materialize
from paperkite.settings import PayoutRules
from paperkite.sources.layouts import SUBMISSIONS

CREATOR_KEYS = ("campaign_id", "nickname")
VIRAL_LIKES = 1_000
NOT_BEST_REMARK = "稿费只结算最高点赞的一条"

# The payout sheet's columns and their display headers.
PAYOUT_HEADERS = {
    "submitter": "提交者",
    "submission_time": "提交时间",
    "nickname": "平台名称",
    "fans": "粉丝量（万）",
    "note_url": "视频链接",
    "like_number": "点赞数",
    "collect_number": "收藏数",
    "comment_number": "评论数",
    "post_rank": "稿件排名（按点赞）",
    "is_mcn": "是否机构",
    "base_reward": "基础稿费",
    "amount_of_reward": "爆款奖励",
    "remark": "备注",
    "douyin_name": "抖音名称",
    "douyin_url": "抖音链接",
    "like_number_1": "抖音点赞数",
    "collect_1": "抖音收藏数",
    "comment_1": "抖音评论数",
    "cloud_name": "云账户姓名",
    "cloud_phone": "云账户电话",
    "cloud_bank_number": "云账户银行卡号",
    "cloud_id_number": "云账户身份证号",
}
PAYOUT_ORDER = ("submission_id", "registration_id")

_CLAIMED_COUNT_COLUMNS = ("like_number", "collect_number", "comment_number")


def clean_posts(submissions: DataFrame) -> DataFrame:
    """Drop submissions without a URL, trim strings, and parse engagement and follower counts.

    Follower counts are assumed to be entered in wan (units of 10,000). The original text is kept
    as ``raw_fans``.
    """
    require_columns(submissions, SUBMISSIONS.types, "submissions")
    posts = drop_blank(submissions, "note_url").withColumn("raw_fans", F.col("fans"))
    parsed_counts = {name: claimed_count(name) for name in _CLAIMED_COUNT_COLUMNS}
    trimmed = trim_strings(posts.withColumns(parsed_counts), except_for=["raw_fans"])
    return trimmed.withColumn("fans", plain_decimal("fans"))


def with_submission_time(df: DataFrame) -> DataFrame:
    """Parse the submission time into ``submitted_at`` and drop rows where it is invalid."""
    parsed = with_costly_columns(df, {"submitted_at": form_time("submission_time")})
    return parsed.where(F.isnotnull("submitted_at"))


def get_agency_members(
    roster: DataFrame, agency: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct nicknames on an agency's roster, with ``is_member`` set to 1."""
    agency_roster = roster.where((F.col("agency") == agency) & F.isnotnull("nickname"))
    nicknames = agency_roster.select(
        *scope, trim("nickname").alias("nickname")
    ).distinct()
    return nicknames.withColumn("is_member", F.lit(1))


def flag_agency(df: DataFrame, roster: DataFrame | None, agency: str) -> DataFrame:
    """Add ``is_mcn``: 1 for the agency's creators, or for everyone if there is no roster."""
    if roster is None:
        return df.withColumn("is_mcn", F.lit(1))
    flagged = skew_aware_join(df, get_agency_members(roster, agency), "nickname")
    return flagged.withColumn("is_mcn", F.coalesce("is_member", F.lit(0))).drop(
        "is_member"
    )


def base_rate(fans: Column, is_mcn: Column, rules: PayoutRules) -> Column:
    """Return the base reward for a creator's best post under the configured price mode."""
    uses_agency_rate = {
        "both": is_mcn == 1,
        "internal": F.lit(True),
        "external": F.lit(False),
    }
    rate = F.when(uses_agency_rate[rules.price_mode], tier(fans, rules.agency_rates))
    return rate.otherwise(tier(fans, rules.outside_rates)).cast("bigint")


def like_bonus(likes: Column, rules: PayoutRules) -> Column:
    """Return the bonus for a post's like count."""
    return tier(likes, rules.bonuses).cast("bigint")


def _post_rank_order() -> list[Column | str]:
    return [descending("like_number"), "submission_id"]


def rank_posts(posts: DataFrame) -> DataFrame:
    """Add ``post_rank`` per creator and campaign, by likes descending and then submission id."""
    return with_position(posts, CREATOR_KEYS, _post_rank_order(), "post_rank")


def attach_payees(
    posts: DataFrame,
    payees: DataFrame,
    members: DataFrame | None,
    join_keys: Sequence[str],
) -> DataFrame:
    """Add payment details and ``is_member``, producing one row per post and matching account.

    Payees and members are combined first, so that the posts are joined only once.
    """
    if members is None:
        return skew_aware_join(posts, payees, join_keys).withColumn(
            "is_member", F.lit(1)
        )
    payees = materialize(payees)
    unregistered = members.join(
        payees.select(*join_keys).distinct(), list(join_keys), "left_anti"
    )
    return skew_aware_join(
        posts,
        concat_batches(skew_aware_join(payees, members, join_keys), unregistered),
        join_keys,
    )


def with_rewards(
    ranked_posts: DataFrame, is_mcn: Column, rules: PayoutRules
) -> DataFrame:
    """Add ``is_mcn``, the base reward, the bonus and the remark to ranked posts."""
    is_best = F.col("post_rank") == 1
    return ranked_posts.withColumns(
        {
            "is_mcn": is_mcn,
            "base_reward": F.when(
                is_best, base_rate(F.col("fans"), is_mcn, rules)
            ).otherwise(0),
            "amount_of_reward": like_bonus(F.col("like_number"), rules),
            "remark": F.when(is_best, "").otherwise(NOT_BEST_REMARK),
        }
    )


def build_payout_sheet(
    submissions: DataFrame,
    registrations: DataFrame,
    roster: DataFrame | None = None,
    rules: PayoutRules = PayoutRules(),
) -> DataFrame:
    """Build the payout sheet: one row per post and matching payee, with its rank and rewards."""
    members = None if roster is None else get_agency_members(roster, rules.agency)
    payees = current_payees(registrations)
    posts = attach_payees(
        rank_posts(clean_posts(submissions)), payees, members, ["nickname"]
    )
    payouts = with_rewards(posts, F.coalesce("is_member", F.lit(0)), rules)
    return payouts.select(*PAYOUT_ORDER, "campaign_id", *PAYOUT_HEADERS)


def aggregate_creator_totals(
    posts: DataFrame, rules: PayoutRules = PayoutRules(), *aggregates: Column
) -> DataFrame:
    """Aggregate counts, bonuses and the best post per campaign and nickname. Supports streaming."""
    best_post = F.min_by(
        F.struct("submission_id", "like_number", "fans"), F.struct(*_post_rank_order())
    )
    likes = F.col("like_number")
    totals = posts.groupBy(*CREATOR_KEYS).agg(
        F.count("*").alias("posts"),
        F.count_if(likes >= VIRAL_LIKES).alias("viral_posts"),
        F.sum(like_bonus(likes, rules)).alias("bonus_total"),
        best_post.alias("best"),
        *aggregates,
    )
    return totals.selectExpr(
        "* EXCEPT (best)",
        "best.submission_id AS best_submission_id",
        "best.like_number AS best_likes",
        "best.fans",
    )


def add_base_reward(
    totals: DataFrame, roster: DataFrame | None, rules: PayoutRules
) -> DataFrame:
    """Add ``is_mcn``, the base reward and the total ``amount`` to creator totals."""
    base_reward = base_rate(F.col("fans"), F.col("is_mcn"), rules)
    earnings = flag_agency(totals, roster, rules.agency).withColumn(
        "base_reward", base_reward
    )
    return earnings.withColumn("amount", F.col("base_reward") + F.col("bonus_total"))


def compute_creator_earnings(
    posts: DataFrame, roster: DataFrame | None, rules: PayoutRules = PayoutRules()
) -> DataFrame:
    """Compute earnings per creator and campaign. A post counts once even with multiple payees."""
    return add_base_reward(aggregate_creator_totals(posts, rules), roster, rules)


def aggregate_rewarded_posts(
    posts: DataFrame, roster: DataFrame | None, rules: PayoutRules = PayoutRules()
) -> DataFrame:
    """Count the ``posts`` with a positive payout and sum their ``amount`` per creator and campaign.

    Bonuses are summed over all posts, then the best post's bonus is replaced with its total
    amount. This avoids joining the aggregates back to the posts.
    """

    def clamp_non_negative(amount: Column) -> Column:
        return F.greatest(amount, F.lit(0))

    def flag_positive(amount: Column) -> Column:
        return (amount > 0).cast("bigint")

    post_bonus, best_bonus = (
        like_bonus(F.col(column), rules) for column in ("like_number", "best_likes")
    )
    aggregates = F.sum(clamp_non_negative(post_bonus)).alias("bonuses"), F.sum(
        flag_positive(post_bonus)
    ).alias("with_bonus")
    best_amount = best_bonus + F.col("base_reward")
    totals = add_base_reward(
        aggregate_creator_totals(posts, rules, *aggregates), roster, rules
    ).select(
        *CREATOR_KEYS,
        (
            F.col("bonuses")
            - clamp_non_negative(best_bonus)
            + clamp_non_negative(best_amount)
        ).alias("amount"),
        (
            F.col("with_bonus") - flag_positive(best_bonus) + flag_positive(best_amount)
        ).alias("posts"),
    )
    return totals.where("posts > 0")


def post_amounts(
    posts: DataFrame, roster: DataFrame | None, rules: PayoutRules = PayoutRules()
) -> DataFrame:
    """Add each post's ``amount``: its bonus, plus the base reward for a creator's best post."""
    base_rewards = compute_creator_earnings(posts, roster, rules).selectExpr(
        "best_submission_id AS submission_id", "base_reward"
    )
    amount = F.coalesce("base_reward", F.lit(0)) + like_bonus(
        F.col("like_number"), rules
    )
    return posts.join(base_rewards, "submission_id", "left").withColumn(
        "amount", amount
    )
