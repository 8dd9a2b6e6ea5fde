"""Queries for cooperation orders and invitations."""

from pyspark.sql import DataFrame, SparkSession

from paperkite.jobs.exports import archive_tasks
from paperkite.jobs.merges import merge_orders
from paperkite.plans import creators, invitations, orders
from paperkite.queries.data_folder import DataFolder
from paperkite.session import new_scratch_folder
from paperkite.sources.layouts import API_PAGES, CAMPAIGNS, LINK_LINES

SETTLED_SHOP_VISITS = orders.OrderFilter(
    state=orders.SETTLED, settlement_rule=1, title="探店"
)


def export_task_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the accepted pages of all task exports to one row per order.

    Use :func:`paperkite.jobs.exports.export_task_orders` to export the CSV and the raw tasks.
    """
    return DataFolder(spark, data_dir).order_sightings().drop("fetched_at")


def archive_raw_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive accepted tasks as nested JSON and return an index built by reading the archive back."""
    pages_path = DataFolder(spark, data_dir).path(API_PAGES)
    return orders.build_archive_index(
        archive_tasks(spark, pages_path, new_scratch_folder(spark, "task-archive"))
    )


def upsert_order_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest state of each order and return the resulting table."""
    pages_path = DataFolder(spark, data_dir).path(API_PAGES)
    return merge_orders(spark, pages_path, new_scratch_folder(spark, "orders"))


def filter_task_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter current orders to settled shop visits by state, settlement rule and title."""
    matching_orders = orders.filter_orders(
        DataFolder(spark, data_dir).orders(), SETTLED_SHOP_VISITS
    )
    return matching_orders.select(
        "order_id",
        "task_no",
        "task_title",
        "kol_id",
        "kol_name",
        "brand_id",
        "total_price",
        "note_publish_time",
        "state",
        "settlement_rule",
    )


def brand_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, spend and late deliveries by brand and month."""
    return orders.summarize_brand_orders(DataFolder(spark, data_dir).orders())


def order_price_vs_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's price with the creator's list price as of the order time."""
    data = DataFolder(spark, data_dir)
    price_history = creators.build_price_history(
        creators.extract_price_observations(data.creator_sightings())
    )
    return orders.compare_to_list_prices(data.orders(), price_history)


def build_invitations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one cooperation invitation for each listed creator.

    Use :func:`paperkite.jobs.exports.build_invitations` to export them as JSON.
    """
    data = DataFolder(spark, data_dir)
    return invitations.invitations(data.table(LINK_LINES), data.table(CAMPAIGNS))


def invitation_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's creator conversion funnel: invited, booked and published."""
    invited_creators = build_invitations(spark, data_dir)
    return invitations.compute_conversion(
        invited_creators, DataFolder(spark, data_dir).orders()
    )
