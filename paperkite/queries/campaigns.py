"""Queries for campaign performance and costs."""

from pyspark.sql import DataFrame, SparkSession

from paperkite.plans import campaigns, costs
from paperkite.queries.data_folder import DataFolder
from paperkite.sources.layouts import CAMPAIGNS, COST_SHEET, PUBLISHED_POSTS


def campaign_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's post counts, per like band and in total, with its KPI targets.

    Use :func:`paperkite.jobs.sheets.report_kpis` for custom paths and targets.
    """
    return campaigns.build_kpi_report(
        DataFolder(spark, data_dir).table(PUBLISHED_POSTS)
    )


def kpi_target_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date on which each campaign reached each KPI target."""
    return campaigns.find_target_hit_dates(DataFolder(spark, data_dir).posts())


def tracking_sheet_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid posts missing from each campaign's tracking sheet, and unclaimed tracked posts."""
    data = DataFolder(spark, data_dir)
    return campaigns.compute_tracking_coverage(
        data.posts(), data.table(PUBLISHED_POSTS)
    )


def campaign_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each campaign's payouts, fees, results and cost per engagement."""
    data = DataFolder(spark, data_dir)
    kpis = campaigns.build_kpi_report(data.table(PUBLISHED_POSTS))
    return campaigns.summarize_spend(
        data.table(CAMPAIGNS), data.earnings(), data.table(COST_SHEET), kpis
    )


def creator_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly creator retention, with cohorts defined by the month of the first post."""
    return campaigns.build_retention_cohorts(DataFolder(spark, data_dir).posts())


def cost_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the cost sheet to a numbered ledger of engagement, creator fees and promotion fees.

    Use :func:`paperkite.jobs.sheets.write_cost_ledger` to export it as workbooks.
    """
    return costs.build_ledger(DataFolder(spark, data_dir).table(COST_SHEET))


def cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up engagement and fees by brand, campaign and month, with subtotals."""
    data = DataFolder(spark, data_dir)
    return costs.cost_rollup(data.table(COST_SHEET), data.table(CAMPAIGNS))


def account_rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's fees and engagement over a rolling seven-day window."""
    return costs.compute_rolling_spend(DataFolder(spark, data_dir).table(COST_SHEET))
