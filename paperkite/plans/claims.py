"""Validate creators' claims against captured pages and detect duplicate claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperkite.functions.numbers import claimed_count
from paperkite.functions.times import hours_between
from paperkite.functions.urls import canonical_url, first_url
from paperkite.operators.joins import skew_aware_join
from paperkite.operators.selection import latest_per_key
from paperkite.operators.timelines import join_surrounding
from paperkite.plans.notes import failing_links
from paperkite.plans.payouts import like_bonus, with_submission_time
from paperkite.session import materialize
from paperkite.settings import PayoutRules

# Maximum time between a submission and a page fetch for the fetch to count as evidence.
CHECK_WINDOW_HOURS = 72


def extract_claims(submissions: DataFrame) -> DataFrame:
    """Extract claimed likes from submissions with a URL and a timestamp. Supports streaming."""
    claims = with_submission_time(submissions).select(
        "submission_id",
        "campaign_id",
        first_url("note_url").alias("url"),
        "submitted_at",
        claimed_count("like_number").alias("claimed_likes"),
    )
    return claims.where(F.isnotnull("url"))


def compare_claims_to_captures(
    submissions: DataFrame,
    notes: DataFrame,
    rules: PayoutRules = PayoutRules(),
    window_hours: int = CHECK_WINDOW_HOURS,
) -> DataFrame:
    """Join each claim to the fetch of its page nearest in time, and compare likes and bonuses."""
    like_counts = notes.select("url", "fetched_at", "fetch_id", "likes").dropna()
    fetches = latest_per_key(like_counts, ["url", "fetched_at"], ["fetch_id"])
    joined = join_surrounding(
        extract_claims(submissions), fetches, ["url"], "submitted_at", "fetched_at"
    )
    submitted_at = F.col("submitted_at")
    time_gaps = {
        "since": hours_between(F.col("before.fetched_at"), submitted_at),
        "until": hours_between(submitted_at, F.col("after.fetched_at")),
    }
    nearest_fetch = F.expr("""CASE
               WHEN until IS NULL OR since < until THEN before
               WHEN since = until AND before.fetch_id > after.fetch_id THEN before
               ELSE after
           END""")
    captured_likes = F.col("nearest.likes")
    return (
        joined.withColumns(time_gaps)
        .where(F.least("since", "until") <= window_hours)
        .withColumn("nearest", nearest_fetch)
        .select(
            "submission_id",
            "campaign_id",
            "url",
            "nearest.fetch_id",
            "claimed_likes",
            captured_likes.alias("captured_likes"),
            like_bonus(F.col("claimed_likes"), rules).alias("claimed_bonus"),
            like_bonus(captured_likes, rules).alias("captured_bonus"),
        )
        .withColumn("overclaimed", F.col("claimed_bonus") > F.col("captured_bonus"))
    )


def find_taken_down_posts(post_payouts: DataFrame, notes: DataFrame) -> DataFrame:
    """Find rewarded posts inaccessible at the last fetch, ignoring inconclusive timeouts and errors."""
    conclusive_fetches = notes.where(F.col("status").isin("ok", "inaccessible"))
    dead_links = failing_links(conclusive_fetches, F.col("status") == "ok")
    rewarded_posts = post_payouts.where("amount > 0").withColumn(
        "url", first_url("note_url")
    )
    return skew_aware_join(rewarded_posts, dead_links, "url", "inner").select(
        "submission_id",
        "campaign_id",
        "nickname",
        "url",
        "amount",
        "last_ok_at",
        "down_since",
    )


def find_duplicate_claims(
    posts: DataFrame, rules: PayoutRules = PayoutRules()
) -> DataFrame:
    """Find URLs claimed more than once, with the first claimant and the bonus paid on duplicates."""
    claims = materialize(
        posts.select(
            "submission_id",
            "campaign_id",
            "nickname",
            canonical_url(first_url("note_url")).alias("url"),
            like_bonus(F.col("like_number"), rules).alias("bonus"),
        )
    )
    # Most URLs are claimed once. Filter them out before the expensive distinct counts.
    duplicate_urls = claims.groupBy("url").count().where("count > 1")
    return (
        skew_aware_join(claims, duplicate_urls, "url", "left_semi")
        .groupBy("url")
        .agg(
            F.count("*").alias("claims"),
            F.count_distinct("nickname").alias("nicknames"),
            F.count_distinct("campaign_id").alias("campaigns"),
            F.min("submission_id").alias("first_submission_id"),
            F.min_by("nickname", "submission_id").alias("first_nickname"),
            (F.sum("bonus") - F.min_by("bonus", "submission_id")).alias("repeat_bonus"),
        )
    )
