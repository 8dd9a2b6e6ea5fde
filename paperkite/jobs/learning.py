"""ML jobs that train on historical data, save the model, and score with the saved model.

Each job writes a 'scores' table and reports evaluation metrics on the holdout rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperkite.functions.times import time_literal
from paperkite.models import audiences, post_risks, pricing, recommendations
from paperkite.plans import creators, orders
from paperkite.plans.claims import compare_claims_to_captures
from paperkite.plans.payouts import clean_posts
from paperkite.session import materialize
from paperkite.settings import Site
from paperkite.sinks.delivery import Report, deliver
from paperkite.sources.captures import get_accepted_pages
from paperkite.sources.layouts import (
    API_PAGES,
    CREATOR_DETAILS,
    SUBMISSIONS,
    WEB_CAPTURES,
)
from paperkite.sources.tables import read_table
from paperkite.sources.web_pages import parse_note_pages


def _split_by_time(
    df: DataFrame, time_col: str, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into rows before the cutoff and rows at or after it."""
    is_before_cutoff = F.col(time_col) < time_literal(cutoff)
    df = materialize(df)
    return df.where(is_before_cutoff), df.where(~is_before_cutoff)


def _read_current_creators(
    spark: SparkSession, api_pages: str, creator_details: str
) -> DataFrame:
    pages_df = read_table(spark, api_pages, API_PAGES)
    details_df = read_table(spark, creator_details, CREATOR_DETAILS)
    return creators.current_creators(creators.creator_sightings(pages_df, details_df))


def predict_prices(
    spark: SparkSession, api_pages: str, creator_details: str, output: str, cutoff: str
) -> Report:
    """Train a picture price model on creators last seen before the cutoff and score the rest."""
    features_df = pricing.build_price_features(
        _read_current_creators(spark, api_pages, creator_details)
    )
    train_df, test_df = _split_by_time(features_df, "last_seen", cutoff)
    labeled_df = train_df.where("picture_price > 0")
    with deliver(spark, output) as delivery:
        if labeled_df.isEmpty():
            predictions_df = test_df.selectExpr(
                "user_id", "picture_price", "double(NULL) AS fair_price"
            )
        else:
            pricing.train(labeled_df, delivery.path("model"))
            predictions_df = pricing.predict_fair_prices(
                test_df, delivery.path("model")
            )
        delivery.note(
            **pricing.compute_log_price_mae(
                delivery.table("scores", predictions_df), labeled_df
            )
        )
    return delivery.report


def predict_viral_posts(
    spark: SparkSession, submissions: str, output: str, cutoff: str
) -> Report:
    """Train on posts before the cutoff and predict which later posts will reach 1,000 likes."""
    posts_df = clean_posts(read_table(spark, submissions, SUBMISSIONS))
    train_df, test_df = _split_by_time(
        post_risks.build_viral_features(posts_df), "submitted_at", cutoff
    )
    classifier = post_risks.VIRAL_CLASSIFIER
    with deliver(spark, output) as delivery:
        classifier.train(train_df, delivery.path("model"))
        predictions_df = classifier.score(
            test_df, delivery.path("model"), "probability"
        )
        scores_df = predictions_df.select(
            "submission_id", "campaign_id", "viral", "probability"
        )
        delivery.note(
            **classifier.quality(delivery.table("scores", scores_df), "probability")
        )
    return delivery.report


def detect_inflated_claims(
    spark: SparkSession,
    submissions: str,
    web_captures: str,
    output: str,
    cutoff: str,
    site: Site = Site(),
) -> Report:
    """Train on checked bonus claims before the cutoff and predict which later ones are inflated."""
    submissions_df = read_table(spark, submissions, SUBMISSIONS, site)
    notes_df = parse_note_pages(read_table(spark, web_captures, WEB_CAPTURES), site)
    claim_checks_df = compare_claims_to_captures(submissions_df, notes_df)
    features_df = post_risks.build_bonus_claim_features(
        clean_posts(submissions_df), claim_checks_df
    )
    train_df, test_df = _split_by_time(features_df, "submitted_at", cutoff)
    classifier = post_risks.OVERCLAIM_CLASSIFIER
    with deliver(spark, output) as delivery:
        classifier.train(train_df.dropna(subset="overclaimed"), delivery.path("model"))
        predictions_df = classifier.score(test_df, delivery.path("model"), "risk")
        scores_df = predictions_df.select(
            "submission_id", "like_number", "overclaimed", "risk"
        )
        delivery.note(**classifier.quality(delivery.table("scores", scores_df), "risk"))
    return delivery.report


def segment_creators(
    spark: SparkSession,
    api_pages: str,
    creator_details: str,
    output: str,
    segments: int = 6,
) -> Report:
    """Cluster creators by audience and price, and save the model for assigning new creators."""
    creators_df = _read_current_creators(spark, api_pages, creator_details)
    with deliver(spark, output) as delivery:
        assignments_df = audiences.fit_segments(
            creators_df, delivery.path("model"), segments
        )
        metrics_df = delivery.table("scores", assignments_df).agg(
            F.avg(F.col("distance") ** 2)
        )
        delivery.note(mean_squared_distance=metrics_df.first()[0])
    return delivery.report


def place_creators(
    spark: SparkSession, api_pages: str, creator_details: str, model: str, output: str
) -> Report:
    """Assign creators to segments using the 'model' directory saved by an earlier run."""
    creators_df = _read_current_creators(spark, api_pages, creator_details)
    with deliver(spark, output) as delivery:
        delivery.table("scores", audiences.assign_segments(creators_df, model))
    return delivery.report


def recommend_creators(
    spark: SparkSession,
    api_pages: str,
    creator_details: str,
    output: str,
    cutoff: str,
    count: int = 10,
) -> Report:
    """Recommend creators for each brand from orders before the cutoff and write invitation lists.

    Reports how many recommendations were booked later, alongside a most-booked-creators baseline.
    """
    pages_df = get_accepted_pages(read_table(spark, api_pages, API_PAGES), "tasks")
    orders_df = orders.with_creation_time(
        orders.get_current_orders(orders.order_sightings(pages_df))
    )
    train_df, test_df = _split_by_time(
        orders_df.select(*recommendations.PAIR_KEYS, "created_at").dropna(),
        "created_at",
        cutoff,
    )

    def build_recommendations(creators_df: DataFrame | None) -> DataFrame:
        return recommendations.with_booking_outcome(
            recommendations.recommend(train_df, creators_df, count), test_df
        )

    with deliver(spark, output) as delivery:
        creators_df = _read_current_creators(spark, api_pages, creator_details)
        scores_df = delivery.table("scores", build_recommendations(creators_df))
        invitations_df = scores_df.orderBy("brand_id", "position").select(
            "brand_id", "position", "kol_id"
        )
        delivery.csv("invitation_lists", invitations_df)
        delivery.note(
            hits=scores_df.where("booked_later").count(),
            baseline_hits=build_recommendations(None).where("booked_later").count(),
        )
    return delivery.report
