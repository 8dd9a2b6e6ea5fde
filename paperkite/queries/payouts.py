"""Queries for creator payouts."""

from pyspark.sql import DataFrame, SparkSession

from paperkite.jobs import payouts as jobs
from paperkite.plans import payout_reports, payouts, rate_cards
from paperkite.queries.data_folder import DataFolder
from paperkite.session import new_scratch_folder
from paperkite.sources.layouts import (
    AGENCY_ROSTER,
    PAYEE_REGISTRATIONS,
    RATE_CARDS,
    SUBMISSIONS,
)

FIRST_SETTLEMENT_CUTOFF = "2025-10-01"


def settle_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payout sheet, listing each post with its rank, rewards and payee.

    Use :func:`paperkite.jobs.payouts.settle_payouts` to export it with custom paths and price mode.
    """
    data = DataFolder(spark, data_dir)
    return payouts.build_payout_sheet(
        data.table(SUBMISSIONS), data.table(PAYEE_REGISTRATIONS), data.roster()
    )


def export_payout_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one payout workbook per campaign and return a manifest built by reading them back."""
    data = DataFolder(spark, data_dir)
    report = jobs.export_payout_workbooks(
        spark,
        submissions=data.path(SUBMISSIONS),
        registrations=data.path(PAYEE_REGISTRATIONS),
        roster=data.path(AGENCY_ROSTER),
        output=new_scratch_folder(spark, "payout-workbooks"),
    )
    return spark.read.parquet(f"{report.folder}/manifest")


def resettle_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger of top-ups and clawbacks since the first settlement."""
    data = DataFolder(spark, data_dir)
    return jobs.resettle_payouts(
        spark,
        submissions=data.path(SUBMISSIONS),
        roster=data.path(AGENCY_ROSTER),
        first_cutoff=FIRST_SETTLEMENT_CUTOFF,
        location=new_scratch_folder(spark, "settlements"),
    )


def payout_price_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of each campaign under each price mode and roster fallback."""
    data = DataFolder(spark, data_dir)
    return payout_reports.compare_price_mode_costs(data.posts(), data.roster())


def payout_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the creators matched to payment details in each campaign."""
    data = DataFolder(spark, data_dir)
    return payout_reports.compute_match_stats(data.posts(), data.payees())


def rate_card_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of each campaign under each proposed rate card."""
    data = DataFolder(spark, data_dir)
    return rate_cards.rate_card_costs(data.posts(), data.table(RATE_CARDS))


def payouts_with_clean_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find base rewards that would change if follower counts were normalized first."""
    data = DataFolder(spark, data_dir)
    return payout_reports.find_follower_corrections(data.posts(), data.roster())


def agency_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize creator posts and earnings by agency and campaign."""
    data = DataFolder(spark, data_dir)
    return payout_reports.build_agency_statements(data.posts(), data.roster())
