"""Build cooperation invitation records and track their conversion to orders. Nothing is sent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.functions.numbers import total
from paperkite.functions.text import contains_any, trim, words
from paperkite.functions.urls import CREATOR_ID
from paperkite.operators.joins import skew_aware_join
from paperkite.operators.ordering import descending, with_position
from paperkite.operators.records import snake_case
from paperkite.plans import orders
from paperkite.session import materialize
from paperkite.settings import CampaignBrief
from paperkite.sources.link_lists import with_brief
from paperkite.sources.web_pages import get_latest_notes

# Maps each of the 13 invitation fields to its source column or constant.
_FIELDS = {
    "kolId": "kol_id",
    "cooperateBrandName": "brand_name",
    "cooperateBrandId": "brand_id",
    "productName": "product_name",
    "inviteType": 2,
    "expectedPublishTimeStart": "publish_start",
    "expectedPublishTimeEnd": "publish_end",
    "inviteContent": "invite_content",
    "contactType": 2,
    "contactInfo": "contact_info",
    "contactInfoCiphertext": "contact_info",
    "kolType": 0,
    "brandUserId": "brand_id",
}
INVITATION_KEYS = {snake_case(key): key for key in _FIELDS}
_FIELD_EXPRS = [f"{source} AS {snake_case(key)}" for key, source in _FIELDS.items()]


def _validate_invite_lines(lines: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Join non-blank invite list lines to their campaign, adding a rejection reason if invalid."""
    invite_lines = lines.where("list_kind = 'invite'").withColumn(
        "kol_id", trim("line_text")
    )
    known_campaigns = campaigns.withColumn("campaign_known", F.lit(True))
    reason = F.when(
        ~F.col("kol_id").rlike(rf"\A{CREATOR_ID}\z"), "not_a_creator_id"
    ).when(F.isnull("campaign_known"), "unknown_campaign")
    return skew_aware_join(
        invite_lines.where("kol_id != ''"), known_campaigns, "campaign_id"
    ).withColumn("reason", reason)


def invitations(lines: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Build one invitation per listed creator ID, populated from the campaign."""
    valid_lines = _validate_invite_lines(lines, campaigns).where(F.isnull("reason"))
    return valid_lines.selectExpr("line_id", "campaign_id", *_FIELD_EXPRS)


def build_recruitment_invitations(
    notes: DataFrame,
    creators: DataFrame,
    brief: CampaignBrief,
    since_millis: Column,
    max_picture_price: float,
    max_video_price: float,
) -> DataFrame:
    """Build invitations for creators within budget whose recent notes mention a brief's keywords.

    Notes are deduplicated to their latest version. Creators are ranked by the total likes of
    their matching notes.
    """
    latest_notes = get_latest_notes(
        notes, "description", "author_id", "likes", "published_ms"
    )
    mentions_keyword = contains_any("description", words(F.lit(brief.keywords or "")))
    author_stats = (
        latest_notes.where(mentions_keyword & (F.col("published_ms") >= since_millis))
        .groupBy(F.col("author_id").alias("kol_id"))
        .agg(F.count("*").alias("notes"), total("likes").alias("likes"))
    )
    affordable_creators = creators.where(
        (F.col("picture_price") <= max_picture_price)
        & (F.col("video_price") <= max_video_price)
    )
    candidates = materialize(
        author_stats.join(
            affordable_creators.selectExpr("user_id AS kol_id", "name"), "kol_id"
        )
    )
    ranked = with_brief(
        with_position(candidates, [], [descending("likes"), "kol_id"]), brief
    )
    creator_id_expr, *other_exprs = _FIELD_EXPRS
    return ranked.selectExpr(
        creator_id_expr, "position", "name", "notes", "likes", *other_exprs
    )


def find_rejected_lines(lines: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the non-blank invite list lines that fail validation, with the rejection reason."""
    invalid_lines = _validate_invite_lines(lines, campaigns).where(
        F.isnotnull("reason")
    )
    return invalid_lines.select("line_id", "campaign_id", "line_text", "reason")


def compute_conversion(invites: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Count each campaign's invitees, those its brand booked in time, and those who then published.

    Orders are pre-aggregated to one row per brand, creator and day, which limits the join fan-out
    to one row per calendar day for each invitation.
    """
    daily_bookings = (
        orders.with_creation_time(current_orders)
        .groupBy("brand_id", "kol_id", F.to_date("created_at").alias("day"))
        .agg(
            F.bool_or(F.col("state").isin(orders.PUBLISHED, orders.SETTLED)).alias(
                "delivered"
            )
        )
    )
    invitees = invites.selectExpr(
        "campaign_id",
        "kol_id",
        "cooperate_brand_id AS brand_id",
        "expected_publish_time_start AS first_day",
        "expected_publish_time_end AS last_day",
    ).distinct()
    in_publish_window = F.expr("day BETWEEN nvl(first_day, day) AND nvl(last_day, day)")
    return (
        skew_aware_join(invitees, daily_bookings, ["brand_id", "kol_id"])
        .groupBy("campaign_id", "kol_id")
        .agg(
            F.bool_or(in_publish_window).alias("ordered"),
            F.bool_or(in_publish_window & F.col("delivered")).alias("published"),
        )
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("invited"),
            F.count_if("ordered").alias("ordered"),
            F.count_if("published").alias("published"),
        )
        .withColumn("order_rate", F.col("ordered") / F.col("invited"))
    )
