"""Verify that rewarded posts were published by the payee's account during the campaign period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.functions.text import null_if_empty, trim
from paperkite.functions.times import epoch_millis_to_local_time
from paperkite.functions.urls import first_url, profile_id
from paperkite.operators.joins import skew_aware_join, probably_listed
from paperkite.plans.payouts import PAYOUT_ORDER
from paperkite.session import materialize
from paperkite.settings import Site
from paperkite.sources.web_pages import (
    VISIT_ORDER,
    get_latest_visits,
    parse_note_pages,
    profile_pages,
)

VERIFIED = "verified"

# Campaign dates are in the platform's time zone.
_UTC_OFFSET = "+08:00"


def post_ownership(
    amounts: DataFrame,
    payees: DataFrame,
    campaigns: DataFrame,
    captures: DataFrame,
    creators: DataFrame,
    site: Site = Site(),
) -> DataFrame:
    """Return one row per rewarded post and payee, with its author, publish date and ``status``.

    Page data comes from the latest successful visit to the exact submitted URL. The status is the
    first match among 'other_author', 'outside_period', 'unverified' (missing page, payee, account
    id or date) and 'verified'. Campaign start and end dates are inclusive, and a null date is
    unbounded. Only the pages of rewarded posts and the profiles of their authors are parsed.
    """
    submission_columns = "submission_id", "campaign_id", "nickname", "amount"
    rewarded_posts = materialize(
        amounts.where("amount > 0").select(
            *submission_columns, first_url("note_url").alias("url")
        )
    )
    pages = materialize(
        _get_latest_valid_pages(
            probably_listed(captures, rewarded_posts.select("url")), site
        )
    )
    pages_with_authors = skew_aware_join(
        pages, _resolve_author_accounts(pages, captures, creators), "author_id"
    )
    accounts = payees.select(
        "nickname", "registration_id", _account_id().alias("payee_red_id")
    )
    periods = campaigns.select("campaign_id", "publish_start", "publish_end")
    posts = skew_aware_join(
        skew_aware_join(rewarded_posts, pages_with_authors, "url"),
        periods,
        "campaign_id",
    )
    published_on = F.col("published_on")
    in_period = published_on.between(
        F.coalesce("publish_start", published_on),
        F.coalesce("publish_end", published_on),
    )
    is_own_post = F.col("author_red_id") == F.col("payee_red_id")
    status = (
        F.when(~is_own_post, "other_author")
        .when(~in_period, "outside_period")
        .when(is_own_post & in_period, VERIFIED)
        .otherwise("unverified")
    )
    return skew_aware_join(posts, accounts, "nickname").select(
        *PAYOUT_ORDER,
        "campaign_id",
        "amount",
        "author_id",
        "author_red_id",
        "payee_red_id",
        "published_on",
        is_own_post.alias("own_post"),
        in_period.alias("in_period"),
        status.alias("status"),
    )


def _account_id() -> Column:
    return null_if_empty(trim("red_id"))


def _get_latest_valid_pages(captures: DataFrame, site: Site) -> DataFrame:
    published_on = F.to_date(
        epoch_millis_to_local_time(F.col("published_ms"), _UTC_OFFSET)
    ).alias("published_on")
    valid_pages = parse_note_pages(captures, site).where("status = 'ok'")
    return get_latest_visits(
        valid_pages.select("url", *VISIT_ORDER, "author_id", published_on)
    )


def _resolve_author_accounts(
    pages: DataFrame, captures: DataFrame, creators: DataFrame
) -> DataFrame:
    """Return the latest account id on each author's profile, falling back to the catalogue."""
    author_captures = captures.withColumn("author_id", profile_id("url"))
    profiles = profile_pages(
        probably_listed(author_captures, pages.select("author_id"))
    )
    profile_accounts = profiles.select(
        "user_id", *VISIT_ORDER, _account_id().alias("shown")
    ).dropna()
    catalogue_accounts = creators.select(
        "user_id", _account_id().alias("listed")
    ).dropna()
    accounts = get_latest_visits(profile_accounts, "user_id").join(
        catalogue_accounts, "user_id", "full"
    )
    return accounts.selectExpr(
        "user_id AS author_id", "coalesce(shown, listed) AS author_red_id"
    )
