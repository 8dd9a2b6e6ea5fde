"""Flatten cooperation orders from exported tasks, track their latest state, and aggregate them."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperkite.functions.json_members import members
from paperkite.functions.numbers import round_money, ratio, total
from paperkite.functions.times import api_time, iso_date, format_month
from paperkite.operators.columns import where_all, with_costly_columns
from paperkite.operators.records import snake_case, struct_type, unpack_struct
from paperkite.operators.selection import latest_per_key
from paperkite.operators.timelines import join_as_of
from paperkite.sources.captures import extract_raw_records, extract_page_records

# Field names and types of an exported task and its nested orders.
_TASK_FIELDS = {
    "taskNo": "string",
    "title": "string",
    "reportBrandUserName": "string",
    "expectPublishTime": "string",
}
_ORDER_FIELDS = {
    "orderId": "string",
    "totalPrice": "double",
    "contentPrice": "double",
    "createTime": "string",
    "notePublishTime": "string",
    "orderStatus": "int",
    "state": "int",
    "contentType": "int",
    "settlementRule": "int",
    "needAdsAudit": "boolean",
    "kolId": "string",
    "kolName": "string",
    "brandId": "string",
    "brandName": "string",
}

# The 18 order columns and their headers in the export.
ORDER_HEADERS = {
    snake_case(header): header
    for header in (
        "taskTitle" if key == "title" else key for key in _TASK_FIELDS | _ORDER_FIELDS
    )
}
TASK_POSITION_KEYS = ("capture_id", "page_num", "task_pos")
ORDER_POSITION_KEYS = (*TASK_POSITION_KEYS, "order_pos")

PUBLISHED, SETTLED, CANCELLED = 3, 4, 5
PICTURE, VIDEO = 1, 2


def extract_raw_tasks(pages: DataFrame) -> DataFrame:
    """Extract raw task JSON from accepted pages, preserving nesting, unknown keys and nulls."""
    tasks = extract_raw_records(pages, "tasks")
    return tasks.selectExpr(
        "capture_id", "page_num", "pos AS task_pos", "record AS task"
    )


def build_archive_index(archive: DataFrame) -> DataFrame:
    """Return the number, title, order count and JSON keys of each archived task."""
    fields = F.from_json(
        "task", "taskNo string, title string, orderVos array<struct<>>"
    )
    tasks = with_costly_columns(archive, {"fields": fields, "members": members("task")})
    return tasks.selectExpr(
        *TASK_POSITION_KEYS,
        "fields.taskNo AS task_no",
        "fields.title AS task_title",
        "nvl(array_size(fields.orderVos), 0) AS order_count",
        "sort_array(members.key) AS task_keys",
        "sort_array(filter(members, member -> member.kind IS NULL).key) AS null_keys",
    )


def order_sightings(pages: DataFrame) -> DataFrame:
    """Flatten accepted pages into one row per order snapshot, with task fields and fetch time."""
    task_schema = struct_type(
        {**_TASK_FIELDS, "orderVos": f"array<{struct_type(_ORDER_FIELDS)}>"}
    )
    tasks = extract_page_records(pages, "tasks", task_schema)
    orders = tasks.select("*", F.posexplode("record.orderVos").alias("index", "item"))
    return orders.selectExpr(
        "capture_id",
        "page_num",
        "pos AS task_pos",
        "index + 1 AS order_pos",
        *unpack_struct("record", _TASK_FIELDS),
        *unpack_struct("item", _ORDER_FIELDS),
        "fetched_at",
    ).withColumnRenamed("title", "task_title")


def merge_orders(states: DataFrame) -> DataFrame:
    """Merge order states from different captures, taking all order fields from the latest one."""
    return latest_per_key(
        states,
        ["order_id"],
        ["last_seen", *ORDER_POSITION_KEYS],
        first_seen=F.min("first_seen"),
        captures=F.sum("captures"),
    )


def get_current_orders(snapshots: DataFrame) -> DataFrame:
    """Return each order's latest snapshot, with first and last seen times and a capture count."""
    valid_snapshots = snapshots.where(F.isnotnull("order_id")).withColumnRenamed(
        "fetched_at", "last_seen"
    )
    return latest_per_key(
        valid_snapshots,
        ["order_id"],
        ["last_seen", *ORDER_POSITION_KEYS],
        first_seen=F.min("last_seen"),
        captures=F.count_distinct("capture_id"),
    )


def to_order_table(states: DataFrame) -> DataFrame:
    """Select the order table's columns, dropping those used only for merging."""
    detail_columns = [name for name in ORDER_HEADERS if name != "order_id"]
    return states.select(
        "order_id", *detail_columns, "first_seen", "last_seen", "captures"
    )


@dataclass(frozen=True)
class OrderFilter:
    """Order filter criteria. None and '' are ignored; the title matches as a substring."""

    order_id: str | None = None
    kol_id: str | None = None
    state: int | None = None
    settlement_rule: int | None = None
    title: str | None = None


def filter_orders(orders: DataFrame, criteria: OrderFilter) -> DataFrame:
    """Return the orders that meet all given criteria."""
    conditions = [
        F.col("task_title").contains(value) if name == "title" else F.col(name) == value
        for name, value in asdict(criteria).items()
        if value not in (None, "")
    ]
    return where_all(orders, conditions)


def with_creation_time(orders: DataFrame) -> DataFrame:
    """Parse the creation time into ``created_at`` and drop orders where it is invalid."""
    return orders.withColumn("created_at", api_time("create_time")).where(
        F.isnotnull("created_at")
    )


def summarize_brand_orders(orders: DataFrame) -> DataFrame:
    """Aggregate orders by brand and month. Creators, spend and delays exclude cancelled orders."""
    is_cancelled = F.col("state").eqNullSafe(CANCELLED)
    days_late = F.datediff(
        api_time("note_publish_time"), iso_date("expect_publish_time")
    )
    delay = F.when(~is_cancelled, days_late)
    return (
        with_creation_time(orders)
        .where(F.isnotnull("brand_id"))
        .groupBy("brand_id", format_month("created_at").alias("month"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_cancelled).alias("cancelled"),
            F.count_distinct(F.when(~is_cancelled, F.col("kol_id"))).alias("creators"),
            round_money(total(F.when(~is_cancelled, F.col("total_price")))).alias(
                "spend"
            ),
            F.count_if(delay > 0).alias("late_orders"),
            F.avg(delay).alias("mean_delay_days"),
        )
    )


def compare_to_list_prices(orders: DataFrame, price_history: DataFrame) -> DataFrame:
    """Compare each order's price with the creator's list price as of the order's creation time."""
    columns = ("order_id", "kol_id", "created_at", "content_type", "content_price")
    valid_orders = with_creation_time(orders).where(
        F.col("content_type").isin(PICTURE, VIDEO)
    )
    effective_prices = price_history.where(
        "valid_to IS NULL OR valid_to > valid_from"
    ).selectExpr(
        "user_id AS kol_id", "valid_from", "version", "picture_price", "video_price"
    )
    priced_orders = join_as_of(
        valid_orders.select(*columns),
        effective_prices,
        ["kol_id"],
        "created_at",
        "valid_from",
        "listed",
    )
    list_price = F.expr(
        f"if(content_type = {PICTURE}, listed.picture_price, listed.video_price)"
    )
    return priced_orders.select(
        *columns,
        F.col("listed.version").alias("price_version"),
        list_price.alias("list_price"),
        ratio(F.col("content_price"), list_price).alias("price_ratio"),
    )
