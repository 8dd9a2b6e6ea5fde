"""Queries for payees and bank transfers."""

from pyspark.sql import DataFrame, SparkSession

from paperkite.jobs.merges import merge_payees
from paperkite.plans import payee_identity, payees, payouts, transfers
from paperkite.queries.data_folder import DataFolder
from paperkite.session import new_scratch_folder
from paperkite.sources.layouts import PAYEE_REGISTRATIONS


def current_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each account's latest payment details and return the resulting table."""
    registrations_path = DataFolder(spark, data_dir).path(PAYEE_REGISTRATIONS)
    return merge_payees(spark, registrations_path, new_scratch_folder(spark, "payees"))


def payee_card_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registrations that change an account's bank card, for confirmation before payment."""
    return payees.detect_card_changes(
        DataFolder(spark, data_dir).table(PAYEE_REGISTRATIONS)
    )


def payee_transfer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bank transfer list: one total per card, excluding ambiguous or invalid matches.

    Use :func:`paperkite.jobs.payouts.write_transfer_list` to export it and quarantine the excluded posts.
    """
    data = DataFolder(spark, data_dir)
    reward_totals = payouts.aggregate_rewarded_posts(data.posts(), data.roster())
    return transfers.compute_transfer_totals(reward_totals, data.payees())


def held_back_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rewarded posts excluded from the transfer list, with the reason for each."""
    data = DataFolder(spark, data_dir)
    return transfers.get_held_back_posts(data.post_amounts(), data.payees())


def double_pay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nicknames shared by multiple accounts, with the excess amount on the payout sheet."""
    data = DataFolder(spark, data_dir)
    return transfers.find_double_payments(data.earnings(), data.payees())


def unpaid_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find creators who are owed money but have no current payment details, with the reason for each."""
    data = DataFolder(spark, data_dir)
    return transfers.find_unpaid_creators(
        data.earnings(), data.table(PAYEE_REGISTRATIONS)
    )


def suggest_payee_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three payees for each unmatched nickname, using fuzzy matching to catch typos."""
    data = DataFolder(spark, data_dir)
    return payee_identity.suggest_matches(data.posts(), data.payees())


def payee_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster registrations that share an account, phone number, bank card or identity number."""
    return payee_identity.cluster_identities(
        DataFolder(spark, data_dir).table(PAYEE_REGISTRATIONS)
    )
