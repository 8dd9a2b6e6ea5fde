"""Jobs that audit paid posts and promotions against captured page data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperkite.models import watched_lift
from paperkite.plans import creators, ownership, payouts, promotions
from paperkite.plans.payees import current_payees
from paperkite.settings import PayoutRules, Site
from paperkite.sinks.delivery import Report, deliver
from paperkite.sources import layouts
from paperkite.sources.captures import get_accepted_pages, extract_page_records
from paperkite.sources.rosters import read_roster
from paperkite.sources.tables import read_table
from paperkite.sources.web_pages import parse_note_pages


def verify_post_ownership(
    spark: SparkSession,
    submissions: str,
    registrations: str,
    campaigns: str,
    web_captures: str,
    api_pages: str,
    creator_details: str,
    output: str,
    roster: str | None = None,
    rules: PayoutRules = PayoutRules(),
    site: Site = Site(),
) -> Report:
    """Verify each rewarded post's author and date, and flag posts for review before payout.

    The 'checks' table contains every post. The 'to_review' CSV lists unverified posts by
    descending amount.
    """
    posts_df = payouts.clean_posts(
        read_table(spark, submissions, layouts.SUBMISSIONS, site)
    )
    checks_df = ownership.post_ownership(
        payouts.post_amounts(
            posts_df, read_roster(spark, roster, rules.agency, site), rules
        ),
        current_payees(
            read_table(spark, registrations, layouts.PAYEE_REGISTRATIONS, site)
        ),
        read_table(spark, campaigns, layouts.CAMPAIGNS),
        read_table(spark, web_captures, layouts.WEB_CAPTURES),
        _read_current_creators(spark, api_pages, creator_details),
        site,
    )
    with deliver(spark, output) as delivery:
        unverified_df = delivery.table("checks", checks_df).where(
            F.col("status") != ownership.VERIFIED
        )
        delivery.csv(
            "to_review", unverified_df.orderBy(F.desc("amount"), *payouts.PAYOUT_ORDER)
        )
    return delivery.report


def measure_promotion_lift(
    spark: SparkSession,
    watch_captures: str,
    api_pages: str,
    creator_details: str,
    output: str,
    window: watched_lift.ObservationWindow = watched_lift.ObservationWindow(),
    site: Site = Site(),
) -> Report:
    """Write the promotion lift of tracked notes by follower tier, plus the underlying notes."""
    visits_df = parse_note_pages(
        read_table(spark, watch_captures, layouts.WATCH_CAPTURES), site
    )
    pages_df = get_accepted_pages(
        read_table(spark, api_pages, layouts.API_PAGES), "heat"
    )
    snapshots_df = promotions.parse_promotion_snapshots(
        extract_page_records(pages_df, "heat")
    )
    creators_df = _read_current_creators(spark, api_pages, creator_details)
    notes_df = watched_lift.build_tracked_notes(
        visits_df, promotions.current_promotions(snapshots_df), creators_df, window
    )
    with deliver(spark, output) as delivery:
        lift_by_tier_df = watched_lift.lift(delivery.table("notes", notes_df))
        delivery.csv("lift", lift_by_tier_df.orderBy(F.asc_nulls_last("fans_tier")))
    return delivery.report


def _read_current_creators(
    spark: SparkSession, api_pages: str, creator_details: str
) -> DataFrame:
    pages_df = read_table(spark, api_pages, layouts.API_PAGES)
    details_df = read_table(spark, creator_details, layouts.CREATOR_DETAILS)
    return creators.current_creators(creators.creator_sightings(pages_df, details_df))
