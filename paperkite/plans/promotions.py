"""Parse paid promotion ("heat") exports and compute totals, daily spend and cost efficiency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperkite.functions.numbers import round_money, ratio
from paperkite.functions.times import leading_date, time_literal
from paperkite.operators.columns import where_all, with_costly_columns
from paperkite.operators.joins import skew_aware_join
from paperkite.operators.records import snake_case, struct_type, unpack_struct
from paperkite.operators.selection import latest_per_key
from paperkite.plans.creators import primary_category, fans_tier

# Names and types of the fields present in every export. Other fields vary between exports.
_FIELD_TYPES = {
    "heatId": "string",
    "noteId": "string",
    "noteTitle": "string",
    "kolId": "string",
    "heatStartTime": "string",
    "finished": "boolean",
    "budget": "double",
    "spend": "double",
    "impressions": "bigint",
    "engagements": "bigint",
}

RECORD_POSITION_COLUMNS = ("capture_id", "page_num", "pos")
PROMOTION_COLUMNS = (*map(snake_case, _FIELD_TYPES), "other_keys")


def parse_promotion_snapshots(records: DataFrame) -> DataFrame:
    """Parse each record's known fields into columns and list the remaining keys in ``other_keys``."""
    parsed = with_costly_columns(
        records, {"fields": F.from_json("record", struct_type(_FIELD_TYPES))}
    )
    other_keys = F.array_except(F.json_object_keys("record"), F.lit(list(_FIELD_TYPES)))
    flattened = parsed.selectExpr(
        *records.columns, *unpack_struct("fields", _FIELD_TYPES)
    )
    return flattened.withColumn("other_keys", F.sort_array(other_keys))


def filter_promotions(
    sightings: DataFrame,
    first_day: str | None = None,
    last_day: str | None = None,
    title: str | None = None,
) -> DataFrame:
    """Filter promotions by an inclusive start date range and a title substring."""
    start_date = leading_date("heat_start_time")
    conditions = []
    if first_day:
        conditions.append(start_date >= time_literal(first_day))
    if last_day:
        conditions.append(start_date <= time_literal(last_day))
    if title:
        conditions.append(F.col("note_title").contains(title))
    return where_all(sightings, conditions)


def current_promotions(sightings: DataFrame) -> DataFrame:
    """Return each promotion's latest snapshot. Metrics are cumulative, so they are not summed."""
    valid_snapshots = sightings.where(F.isnotnull("heat_id"))
    return latest_per_key(
        valid_snapshots, ["heat_id"], ["fetched_at", *RECORD_POSITION_COLUMNS]
    )


def compute_daily_spend(sightings: DataFrame) -> DataFrame:
    """Convert each promotion's cumulative metrics into deltas since its previous export day.

    The last snapshot of each day is used, and the first day includes all earlier activity. A
    negative delta means that the platform corrected its totals.
    """
    metric_columns = ("spend", "impressions", "engagements")
    order_columns = ("fetched_at", *RECORD_POSITION_COLUMNS)
    snapshots = sightings.select(
        "heat_id", F.to_date("fetched_at").alias("day"), *order_columns, *metric_columns
    )
    daily_snapshots = latest_per_key(
        snapshots.dropna(), ["heat_id", "day"], order_columns
    )
    # After deduplication, a promotion has at most one row per day regardless of export frequency.
    daily_window = Window.partitionBy("heat_id").orderBy("day")
    deltas = {
        name: F.col(name) - F.lag(name, default=0).over(daily_window)
        for name in metric_columns
    }
    deltas["spend"] = round_money(deltas["spend"])
    return daily_snapshots.select(
        "heat_id",
        "day",
        F.lag("day").over(daily_window).alias("previous_day"),
        *(delta.alias(name) for name, delta in deltas.items()),
    )


def compute_promotion_efficiency(
    promotions: DataFrame, creators: DataFrame
) -> DataFrame:
    """Compute CPM and cost per engagement by creator category and follower tier."""
    valid_promotions = promotions.dropna(subset=["spend", "impressions", "engagements"])
    creator_segments = creators.select("user_id", primary_category(), fans_tier())
    spend = F.col("spend")
    return (
        skew_aware_join(
            valid_promotions,
            creator_segments.toDF("kol_id", "category", "fans_tier"),
            "kol_id",
        )
        .fillna({"category": "unknown", "fans_tier": -1})
        .groupBy("category", "fans_tier")
        .agg(
            F.count("*").alias("promotions"),
            round_money(F.sum("spend")).alias("spend"),
            F.sum("impressions").alias("impressions"),
            F.sum("engagements").alias("engagements"),
        )
        .withColumns(
            {
                "cost_per_thousand": ratio(1000 * spend, F.col("impressions")),
                "cost_per_engagement": ratio(spend, F.col("engagements")),
            }
        )
    )
