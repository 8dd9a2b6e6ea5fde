"""Compute campaign costs under proposed rate cards, stored as one row per tier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.functions.numbers import total
from paperkite.operators.columns import concat_batches
from paperkite.operators.joins import skew_aware_join
from paperkite.operators.ordering import with_position
from paperkite.operators.ranges import expand_range
from paperkite.operators.timelines import join_as_of
from paperkite.plans.payouts import aggregate_creator_totals

# Maximum number of tiers to broadcast. Larger rate card tables use as-of joins instead.
MAX_BROADCAST_TIERS = 10_000

_REWARD_BASES = ("fans", "likes")


def rate_card_costs(
    posts: DataFrame,
    rate_cards: DataFrame,
    max_broadcast_tiers: int = MAX_BROADCAST_TIERS,
) -> DataFrame:
    """Compute the cost of each campaign under each rate card.

    A creator's best post earns a base reward by follower count, and every post earns a bonus by
    like count. Each reward comes from the highest tier whose threshold is met. Posts that meet the
    same thresholds earn the same under every card, so they are pre-aggregated into buckets and
    only the buckets are priced.
    """
    use_broadcast = rate_cards.count() <= max_broadcast_tiers
    floor_fn = _floor_by_lookup if use_broadcast else _floor_by_join
    price_fn = _price_by_broadcast if use_broadcast else _price_by_join
    post_counts = _count_posts_by_metrics(posts)
    for basis in _REWARD_BASES:
        thresholds = (
            rate_cards.where(F.col("basis") == basis).select("threshold").distinct()
        )
        post_counts = floor_fn(post_counts, thresholds, basis)
    buckets = post_counts.groupBy("campaign_id", *_REWARD_BASES).agg(
        F.sum("posts").alias("posts")
    )
    count = F.col("posts")
    base = F.col("fans_reward")
    bonus = F.col("likes_reward")
    return (
        price_fn(buckets, rate_cards)
        .groupBy("campaign_id", "card")
        .agg(
            F.sum(count * base).alias("base_total"),
            F.sum(count * bonus).alias("bonus_total"),
            total(F.when(base + bonus > 0, count)).alias("paid_posts"),
        )
    )


def _count_posts_by_metrics(posts: DataFrame) -> DataFrame:
    """Return signed post counts by campaign, like count and, for best posts only, follower count.

    All posts are first counted with a null follower count. Each best post then adds a -1 row to
    that group and a +1 row with its follower count, which avoids joining creators back to posts.
    """
    likes = F.col("like_number").cast("double").alias("likes")
    post_counts = posts.groupBy("campaign_id", likes).agg(F.count("*").alias("posts"))
    delta_expr = "stack(2, fans, 1L, NULL, -1L) AS (fans, posts)"
    deltas = aggregate_creator_totals(posts).selectExpr(
        "campaign_id", "double(best_likes) AS likes", delta_expr
    )
    return concat_batches(post_counts, deltas)


def _floor_by_lookup(values: DataFrame, thresholds: DataFrame, basis: str) -> DataFrame:
    """Round the ``basis`` column down to the nearest threshold, or to null if none is met."""
    with_thresholds = values.withColumn(
        "all", thresholds.agg(F.collect_list("threshold")).scalar()
    )
    met_thresholds = F.filter("all", lambda threshold: threshold <= F.col(basis))
    return with_thresholds.withColumn(basis, F.array_max(met_thresholds)).drop("all")


def _floor_by_join(values: DataFrame, thresholds: DataFrame, basis: str) -> DataFrame:
    joined = join_as_of(values, thresholds, [], basis, "threshold", "tier")
    return joined.withColumn(basis, F.col("tier.threshold")).drop("tier")


def _tier_reward(tier: Column) -> Column:
    return F.coalesce(tier["reward"], F.lit(0))


def _price_by_broadcast(values: DataFrame, rate_cards: DataFrame) -> DataFrame:
    """Price each bucket against a broadcast array of all rate cards, without shuffling the buckets."""
    tiers = F.sort_array(
        F.collect_list(F.struct("threshold", "reward", "basis"))
    ).alias("tiers")
    cards = (
        rate_cards.groupBy("card")
        .agg(tiers)
        .agg(F.collect_list(F.struct("card", "tiers")))
    )

    def find_highest_tier(basis: str) -> Column:
        def meets_threshold(tier: Column) -> Column:
            return (tier["basis"] == basis) & (tier["threshold"] <= F.col(basis))

        return F.try_element_at(F.filter("tiers", meets_threshold), F.lit(-1))

    with_cards = values.select("*", F.inline(cards.scalar()))
    return with_cards.withColumns(
        {
            f"{name}_reward": _tier_reward(find_highest_tier(name))
            for name in _REWARD_BASES
        }
    )


def _price_by_join(values: DataFrame, rate_cards: DataFrame) -> DataFrame:
    """Price each bucket with as-of joins on each card's thresholds. Scales to any number of tiers."""
    cards = with_position(
        rate_cards.select("card").distinct(), [], ["card"], "card_num"
    )
    expanded = expand_range(values, F.lit(1), F.lit(cards.count()), "card_num")
    priced = skew_aware_join(expanded, cards, "card_num")
    for basis in _REWARD_BASES:
        tiers = rate_cards.where(F.col("basis") == basis)
        joined = join_as_of(priced, tiers, ["card"], basis, "threshold", "tier")
        priced = joined.withColumn(f"{basis}_reward", _tier_reward(F.col("tier"))).drop(
            "tier"
        )
    return priced
