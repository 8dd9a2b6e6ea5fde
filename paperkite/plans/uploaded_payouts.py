"""Settle each campaign's payouts from its own uploaded sheets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.operators.joins import skew_aware_join
from paperkite.plans import payouts
from paperkite.plans.payees import current_payees
from paperkite.settings import PayoutRules
from paperkite.sources import rosters
from paperkite.sources.layouts import UPLOAD_KINDS
from paperkite.sources.sheets import extract_sheet_rows
from paperkite.sources.uploads import get_latest_accepted_chunks

_CAMPAIGN_KEY = ["campaign_id"]
_REQUIRED_SHEET_KINDS = ("submissions", "accounts")


def summarize_campaign_files(checked_uploads: DataFrame) -> DataFrame:
    """Return each campaign's roster file and the required sheet kinds it is missing.

    Without a valid roster, all creators get the agency rate. With an empty roster, none do.
    """

    def is_valid_sheet(kind: str) -> Column:
        return (F.col("status") == "ok") & (F.col("sheet_kind") == kind)

    roster = F.struct(
        "file_id", rosters.find_nickname_header().alias("nickname_header")
    )
    missing_kinds = [
        F.when(~F.bool_or(is_valid_sheet(kind)), kind) for kind in _REQUIRED_SHEET_KINDS
    ]
    return (
        checked_uploads.groupBy("campaign_id")
        .agg(
            F.max(F.when(is_valid_sheet("roster"), roster)).alias("roster"),
            F.array_compact(F.array(*missing_kinds)).alias("missing_kinds"),
        )
        .selectExpr(
            "campaign_id",
            "roster.*",
            "int(roster.nickname_header IS NULL) AS default_is_mcn",
            "missing_kinds",
        )
    )


def get_roster_members(checked_uploads: DataFrame, agency: str) -> DataFrame:
    """Return one row per campaign and agency-rate nickname in its latest valid roster."""
    rows = rosters.extract_roster_rows(
        get_latest_accepted_chunks(checked_uploads, "roster"), _CAMPAIGN_KEY, agency
    )
    return payouts.get_agency_members(rows, agency, _CAMPAIGN_KEY)


def build_campaign_rosters(
    files: DataFrame, checked_uploads: DataFrame, agency: str
) -> DataFrame:
    """Build one roster row for each campaign with uploads.

    Each nickname array comes from a single file, which bounds its size.
    """
    nickname_lists = (
        get_roster_members(checked_uploads, agency)
        .groupBy("campaign_id")
        .agg(F.sort_array(F.collect_list("nickname")).alias("nicknames"))
    )
    return (
        files.select("campaign_id")
        .distinct()
        .join(summarize_campaign_files(checked_uploads), "campaign_id", "left")
        .join(nickname_lists, "campaign_id", "left")
        .selectExpr(
            "campaign_id",
            "file_id",
            "nickname_header",
            "nvl(default_is_mcn, 1) AS default_is_mcn",
            "nvl(nicknames, array()) AS nicknames",
        )
    )


def unsettled_campaigns(checked_uploads: DataFrame) -> DataFrame:
    """Find campaigns without a valid submission or account sheet, and list the missing kinds."""
    campaigns = summarize_campaign_files(checked_uploads).select(
        "campaign_id", "missing_kinds"
    )
    return campaigns.where("size(missing_kinds) > 0")


def settle_uploads(
    checked_uploads: DataFrame, rules: PayoutRules = PayoutRules()
) -> DataFrame:
    """Build each campaign's payout sheet using only its latest valid files.

    Sheet row numbers are used as submission and registration IDs.
    """
    ready_campaigns = summarize_campaign_files(checked_uploads).where(
        "size(missing_kinds) = 0"
    )
    defaults = ready_campaigns.select("campaign_id", "default_is_mcn")
    submissions = skew_aware_join(
        _get_latest_upload_rows(checked_uploads, "submissions"),
        defaults,
        _CAMPAIGN_KEY,
        "inner",
    )
    posts = payouts.attach_payees(
        payouts.rank_posts(payouts.clean_posts(submissions)),
        current_payees(
            _get_latest_upload_rows(checked_uploads, "accounts"), _CAMPAIGN_KEY
        ),
        get_roster_members(checked_uploads, rules.agency),
        payouts.CREATOR_KEYS,
    )
    settled = payouts.with_rewards(
        posts, F.coalesce("is_member", "default_is_mcn"), rules
    )
    return settled.select("campaign_id", *payouts.PAYOUT_ORDER, *payouts.PAYOUT_HEADERS)


def _get_latest_upload_rows(checked_uploads: DataFrame, kind: str) -> DataFrame:
    layout = UPLOAD_KINDS[kind]
    rows = extract_sheet_rows(
        get_latest_accepted_chunks(checked_uploads, kind), _CAMPAIGN_KEY, layout.headers
    )
    return rows.withColumnRenamed("row_num", layout.row_id)
