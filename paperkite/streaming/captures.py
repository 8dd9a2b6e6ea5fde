"""Streaming ingestion of paginated order exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperkite.operators.joins import skew_aware_join, probably_listed
from paperkite.plans.orders import order_sightings
from paperkite.session import materialize
from paperkite.sinks.store import TableStore, upsert_by_keys
from paperkite.sources.captures import validate_pages, page_heads
from paperkite.sources.layouts import API_PAGES
from paperkite.sources.tables import read_file_stream
from paperkite.streaming.sinks import TriggerConfig, store_sink, run_streams

_PAGE_KEY = ["capture_id", "page_num"]
_STATUS_SCHEMA = "capture_id bigint, status string, bound int, pages_arrived bigint"


def release_task_captures(
    spark: SparkSession,
    api_pages: str,
    location: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append an export's orders to the 'orders' table once all of its pages have arrived.

    Returns each capture's status: 'waiting', 'released' or 'failed'. Pending pages are buffered in
    a table rather than in streaming state, so captures of any size stay distributed across tasks.
    """
    store = TableStore(
        spark, location, {"captures": upsert_by_keys("capture_id")}, loose=["held"]
    )
    page_stream = read_file_stream(spark, api_pages, API_PAGES, pace.files_per_batch)
    task_pages = page_stream.where("endpoint = 'tasks'")
    run_streams(
        spark, pace, store_sink(task_pages, store, partial(_process_page_batch, store))
    )

    orders = store.read("orders", "capture_id bigint")
    order_counts = orders.groupBy("capture_id").agg(
        F.count("*").alias("orders_released")
    )
    captures = store.read("captures", _STATUS_SCHEMA)
    return captures.join(order_counts, "capture_id", "left").fillna(
        {"orders_released": 0}
    )


def _process_page_batch(store: TableStore, pages: DataFrame, label: str) -> None:
    """Update the status of captures with new pages, then release, drop or buffer their pages.

    A buffered page is written once. Its metadata row in 'heads' records the batch label, and that
    batch is only read again when the capture is released.
    """
    new_pages = materialize(
        store.unseen("heads", pages.dropDuplicates(_PAGE_KEY), *_PAGE_KEY)
    )
    new_metadata = page_heads(new_pages).withColumn("batch", F.lit(label))
    affected_ids = new_metadata.select("capture_id").distinct()
    candidates = probably_listed(store.read("heads", new_metadata.schema), affected_ids)
    stored_metadata = materialize(
        skew_aware_join(candidates, affected_ids, "capture_id", "left_semi")
    )
    statuses = materialize(
        _compute_capture_statuses(stored_metadata.unionByName(new_metadata))
    )

    def filter_by_status(df: DataFrame, status: str) -> DataFrame:
        return skew_aware_join(
            df, statuses.where(F.col("status") == status), "capture_id", "inner"
        )

    batches = (
        filter_by_status(stored_metadata, "released")
        .select("batch")
        .distinct()
        .collect()
    )
    buffered_pages = store.read_batches(
        "held", {row.batch for row in batches}, new_pages.schema
    )
    released_pages = filter_by_status(buffered_pages.unionByName(new_pages), "released")
    changes = {
        "heads": new_metadata,
        "captures": statuses,
        "held": filter_by_status(new_pages, "waiting").select(*new_pages.columns),
        "orders": order_sightings(
            released_pages.where("page_num BETWEEN 1 AND bound")
        ).drop("fetched_at"),
    }
    store.commit(changes, label=label)


def _compute_capture_statuses(page_metadata: DataFrame) -> DataFrame:
    status = F.expr("""CASE
               WHEN bool_or(NOT good AND (in_bound OR page_num = 1)) THEN 'failed'
               WHEN max(fatal_page) IS NOT NULL THEN 'waiting'
               ELSE 'released'
           END AS status""")
    return (
        validate_pages(page_metadata)
        .groupBy("capture_id")
        .agg(status, F.max("bound").alias("bound"), F.count("*").alias("pages_arrived"))
    )
