"""Creator ratings computed by iterative score propagation on bipartite graphs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.functions.text import trim
from paperkite.operators.joins import broadcast_if_small, skew_aware_join
from paperkite.plans.orders import CANCELLED
from paperkite.session import materialize

_STEPS_PER_CHECKPOINT = 7


def _propagate_scores(
    edges: DataFrame,
    score_exprs: dict[str, Column],
    initial_score: float,
    num_steps: int,
) -> DataFrame:
    """Propagate ``score`` across a bipartite graph, alternating sides for ``num_steps`` steps.

    ``score_exprs`` maps each side's node column to the aggregate that computes a node's new score
    from its edges. All nodes on the first side start with ``initial_score``.
    """
    sides = list(score_exprs)
    node_counts = edges.agg(
        *(F.count_distinct(side).alias(side) for side in sides)
    ).first()
    scored_edges = edges.withColumn("score", F.lit(initial_score))
    for step in range(1, num_steps + 1):
        side = sides[step % 2]
        node_scores = scored_edges.groupBy(side).agg(score_exprs[side].alias("score"))
        if step % _STEPS_PER_CHECKPOINT == 0:
            node_scores = materialize(node_scores)
        scored_edges = skew_aware_join(
            edges, broadcast_if_small(node_scores, node_counts[side]), side
        )
    return node_scores


def compute_creator_pagerank(
    orders: DataFrame, iterations: int = 15, damping: float = 0.85
) -> DataFrame:
    """Compute each creator's weighted PageRank in the brand-creator booking graph.

    The graph is bipartite, so each iteration updates only the side that the final creator scores
    depend on.
    """
    valid_orders = orders.dropna(subset=["kol_id", "brand_id"])
    pair_counts = materialize(
        valid_orders.where(~F.col("state").eqNullSafe(CANCELLED))
        .groupBy("kol_id", "brand_id")
        .agg(F.count("*").alias("orders"))
    )
    creator_totals = pair_counts.groupBy("kol_id").agg(
        F.count("*").alias("brands"), F.sum("orders").alias("order_count")
    )
    brand_totals = pair_counts.groupBy("brand_id").agg(
        F.sum("orders").alias("brand_orders")
    )
    edges = materialize(
        skew_aware_join(
            skew_aware_join(pair_counts, creator_totals, "kol_id"),
            brand_totals,
            "brand_id",
        )
    )

    def build_rank_expr(out_weight_col: str) -> Column:
        return (1 - damping) + damping * F.sum(
            F.expr(f"score * orders / {out_weight_col}")
        )

    score_exprs = {
        "brand_id": build_rank_expr("order_count"),
        "kol_id": build_rank_expr("brand_orders"),
    }
    if iterations % 2 == 0:
        score_exprs = dict(reversed(score_exprs.items()))
    return creator_totals.join(
        _propagate_scores(edges, score_exprs, 1.0, iterations), "kol_id"
    )


def fit_performance_effects(
    published_posts: DataFrame, iterations: int = 10, shrinkage: float = 5
) -> DataFrame:
    """Estimate each creator's likes as a multiple of the average, controlling for campaign.

    Log likes are modelled as a creator effect plus a campaign effect, fitted by alternating
    updates. Each effect is shrunk towards 0 by the equivalent of ``shrinkage`` extra average posts,
    which limits the influence of a single outlier.
    """
    pair_stats = materialize(
        published_posts.withColumn("account_name", trim("account_name"))
        .where("likes >= 0 AND account_name != ''")
        .groupBy("account_name", "campaign_id")
        .agg(F.count("*").alias("posts"), F.sum(F.log1p("likes")).alias("log_likes"))
    )
    global_mean = pair_stats.agg(F.sum("log_likes") / F.sum("posts")).first()[0] or 0.0
    residual = F.col("log_likes") - F.col("posts") * (global_mean + F.col("score"))
    effect = F.sum(residual) / (F.sum("posts") + shrinkage)

    score_exprs = {"campaign_id": effect, "account_name": effect}
    creator_effects = _propagate_scores(
        pair_stats, score_exprs, 0.0, 2 * iterations - 1
    )
    creator_totals = pair_stats.groupBy("account_name").agg(
        F.sum("posts").alias("posts"), F.count("*").alias("campaigns")
    )
    like_factors = creator_effects.select(
        "account_name", F.exp("score").alias("like_factor")
    )
    return creator_totals.join(like_factors, "account_name")
