"""Build a ledger from the cost sheet, aggregate it, and upsert corrections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperkite.functions.numbers import round_money, ratio, total
from paperkite.functions.text import null_if_empty, trim
from paperkite.functions.times import format_month
from paperkite.operators.columns import concat_batches, require_columns
from paperkite.operators.joins import skew_aware_join
from paperkite.operators.ordering import nulls_last, with_position
from paperkite.session import materialize
from paperkite.sources import uploads
from paperkite.sources.layouts import COST_SHEET
from paperkite.sources.tables import extract_typed_rows

# Ledger entry types.
ENGAGEMENT = "点评藏"
CREATOR_FEE = "达人费用"
PROMOTION_FEE = "加热费用"

UNKNOWN = "unknown"

# Maps ledger entry columns to their display headers.
ENTRY_HEADERS = {
    "cost_date": "date",
    "account_name": "name",
    "entry_type": "type",
    "amount": "value",
}

_ENTRY_KEYS = ("campaign_id", "account_name", "cost_date")


def build_ledger_entries(cost_sheet: DataFrame) -> DataFrame:
    """Unpivot each cost sheet row into up to two entries: engagement gained and fee paid.

    Staff fill in ``total_cost`` only when the fee went to the creator, so all other fees are
    classified as promotion fees.
    """
    require_columns(cost_sheet, COST_SHEET.types, "cost sheet")
    fee_type = F.when(F.isnotnull("total_cost"), CREATOR_FEE).otherwise(PROMOTION_FEE)
    stacked = F.stack(
        F.lit(2), F.lit(ENGAGEMENT), F.col("likes").cast("double"), fee_type, "cost"
    )
    entries = cost_sheet.select(
        "campaign_id",
        "cost_date",
        "account_name",
        stacked.alias("entry_type", "amount"),
    )
    return entries.where(F.isnotnull("amount"))


def build_ledger(cost_sheet: DataFrame) -> DataFrame:
    """Return all ledger entries, numbered in order of date, account and type."""
    entries = build_ledger_entries(cost_sheet)
    # Add a unique tiebreaker so that long runs of identical entries can be split across partitions.
    entries_with_id = materialize(
        entries.withColumn("copy", F.monotonically_increasing_id())
    )
    sort_keys = [
        *nulls_last("cost_date", "account_name"),
        "entry_type",
        "campaign_id",
        "amount",
    ]
    return with_position(entries_with_id, [], [*sort_keys, "copy"]).select(
        "position", *entries.columns
    )


def reconcile_promotion_fees(
    cost_sheet: DataFrame, promotions: DataFrame, creators: DataFrame
) -> DataFrame:
    """Reconcile the promotion fees booked by staff against the billed spend, per account.

    Accounts are matched on trimmed name. Fees with no name or no known creator are grouped into
    a single 'unattributed' row.
    """
    account_name = null_if_empty(trim("account_name")).alias("account_name")
    booked_fees = build_ledger_entries(cost_sheet).where(
        F.col("entry_type") == PROMOTION_FEE
    )
    creator_names = creators.selectExpr("user_id AS kol_id", "name AS account_name")
    billed_spend = promotions.groupBy("kol_id").agg(
        F.count("*").alias("bills"), F.sum("spend").alias("spend")
    )
    account_totals = (
        concat_batches(
            booked_fees.select("account_name", "amount"),
            skew_aware_join(billed_spend, creator_names, "kol_id"),
        )
        .groupBy(account_name)
        .agg(
            F.count("amount").alias("entries"),
            total("bills").alias("promotions"),
            round_money(total("amount")).alias("booked"),
            round_money(total("spend")).alias("billed"),
        )
    )
    status_expr = """CASE
        WHEN account_name IS NULL THEN 'unattributed'
        WHEN entries = 0 THEN 'not_booked'
        WHEN promotions = 0 THEN 'not_billed'
        WHEN difference = 0 THEN 'matched'
        ELSE 'differs'
    END AS status"""
    difference = round_money(F.col("booked") - F.col("billed"))
    return account_totals.withColumn("difference", difference).selectExpr(
        "*", status_expr
    )


def ledger_aggregates() -> list[Column]:
    """Return unrounded engagement, creator_fees and promotion_fees aggregates for ledger entries."""

    def amount_for_type(entry_type: str) -> Column:
        return F.when(F.col("entry_type") == entry_type, F.col("amount"))

    return [
        total(amount_for_type(ENGAGEMENT).cast("bigint")).alias("engagement"),
        total(amount_for_type(CREATOR_FEE)).alias("creator_fees"),
        total(amount_for_type(PROMOTION_FEE)).alias("promotion_fees"),
    ]


def cost_rollup(cost_sheet: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Roll up engagement and fees by brand, campaign and month, with subtotals and a grand total."""
    monthly_costs = (
        build_ledger_entries(cost_sheet)
        .groupBy("campaign_id", format_month("cost_date").alias("month"))
        .agg(F.count("*").alias("entries"), *ledger_aggregates())
    )
    costs_with_brand = monthly_costs.join(
        campaigns.select("campaign_id", "brand_id"), "campaign_id", "left"
    )
    level_names = F.lit(["month", "campaign", "brand", "total"])
    return (
        costs_with_brand.fillna(UNKNOWN)
        .rollup("brand_id", "campaign_id", "month")
        .agg(
            level_names[F.bit_count(F.grouping_id())].alias("level"),
            F.sum("entries").alias("entries"),
            F.sum("engagement").alias("engagement"),
            round_money(F.sum("creator_fees")).alias("creator_fees"),
            round_money(F.sum("promotion_fees")).alias("promotion_fees"),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def compute_rolling_spend(cost_sheet: DataFrame) -> DataFrame:
    """Compute each account's daily, trailing 7-day and cumulative fees across campaigns."""
    daily_costs = (
        cost_sheet.withColumn("account_name", trim("account_name"))
        .where("account_name != '' AND cost_date IS NOT NULL")
        .groupBy("account_name", "cost_date")
        .agg(total("cost").alias("cost"), total("likes").alias("likes"))
    )
    # After aggregation, each window partition has at most one row per calendar day.
    account_window = Window.partitionBy("account_name").orderBy(
        F.unix_date("cost_date")
    )
    week_window = account_window.rangeBetween(-6, Window.currentRow)
    cumulative_window = account_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    week_cost = round_money(F.sum("cost").over(week_window))
    week_engagement = F.sum("likes").over(week_window)
    return daily_costs.select(
        "account_name",
        "cost_date",
        round_money("cost").alias("day_cost"),
        week_cost.alias("week_cost"),
        week_engagement.alias("week_engagement"),
        ratio(week_cost, week_engagement).alias("week_cost_per_engagement"),
        round_money(F.sum("cost").over(cumulative_window)).alias("cost_to_date"),
    )


def extract_uploaded_costs(validated_uploads: DataFrame) -> DataFrame:
    """Extract the non-empty rows of all accepted cost uploads, tagged with their source file ID."""
    rows = extract_typed_rows(
        uploads.get_accepted_chunks(validated_uploads, "costs"),
        ["campaign_id", "file_id"],
        COST_SHEET,
    )
    non_empty_rows = rows.dropna(how="all", subset=list(COST_SHEET.headers))
    return non_empty_rows.selectExpr(*COST_SHEET.types, "file_id AS source_file_id")


def upsert_costs(stored: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Replace the rows for each campaign, account and day with those from the latest file with that key.

    Stored rows retain their source file ID, so the upsert is idempotent and order-independent.
    """
    combined = concat_batches(
        stored.withColumn("is_stored", F.lit(True)),
        uploaded.withColumn("is_stored", F.lit(False)),
    ).withColumn("origin", F.struct("source_file_id", "is_stored"))
    latest_origins = (
        combined.where(F.isnotnull("source_file_id"))
        .groupBy(*_ENTRY_KEYS)
        .agg(F.max("origin").alias("winner"))
    )
    return (
        skew_aware_join(combined, latest_origins, _ENTRY_KEYS, nulls_match=True)
        .where("winner IS NULL OR winner = origin")
        .select(*COST_SHEET.types, "source_file_id")
    )
