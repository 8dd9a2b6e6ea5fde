"""Jobs that merge a batch into a stored table and return that table.

Merges are idempotent and atomic: batches may be replayed or arrive out of order, and an
interrupted merge changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperkite.functions.times import api_time
from paperkite.operators.joins import skew_aware_join
from paperkite.plans import costs, creators, orders, payees, promotions
from paperkite.session import materialize
from paperkite.settings import Site
from paperkite.sinks.store import TableStore, upsert_by_keys
from paperkite.sources import sheets, uploads
from paperkite.sources.captures import get_accepted_pages, extract_raw_records
from paperkite.sources.layouts import (
    API_PAGES,
    COST_SHEET,
    CREATOR_DETAILS,
    PAYEE_REGISTRATIONS,
    SHEET_FILES,
)
from paperkite.sources.tables import (
    is_sheet_path,
    read_form_sheets,
    read_table_with_stable_ids,
    read_table,
)

# Spreadsheet programs handle dates before 1901 inconsistently, and forms use them to mean "no date".
_MAX_SUSPECT_YEAR = 1900


def merge_payees(
    spark: SparkSession, registrations: str, location: str, site: Site = Site()
) -> DataFrame:
    """Upsert each account's latest payment details; quarantine rows without a valid timestamp."""
    batch_df = read_table_with_stable_ids(
        spark, registrations, PAYEE_REGISTRATIONS, site, reused_names=True
    )
    store = TableStore(spark, location, {"payees": payees.latest_registrations})
    invalid_df = store.unseen(
        "quarantine",
        payees.find_invalid_time_registrations(batch_df),
        *batch_df.columns,
    )
    store.commit(
        {"payees": payees.latest_registrations(batch_df), "quarantine": invalid_df}
    )
    return payees.clean_payees(store.read("payees"))


def log_payee_workbooks(
    spark: SparkSession, workbooks: str, location: str, site: Site = Site()
) -> DataFrame:
    """Log every row from a directory of payee form workbooks and flag each account's current row.

    Rows are keyed by file name and row number, so a file can be re-ingested with appended rows.
    Rows whose timestamp is not a datetime cell are also written to the 'quarantine' table.
    """
    layout = PAYEE_REGISTRATIONS
    key_cols = ("file_name", "row_num")
    path_glob = workbooks if is_sheet_path(workbooks) else f"{workbooks}/*.[xX]*"
    chunks_df = read_form_sheets(spark, path_glob, layout, site)
    submitted_at = api_time("submitted_at")
    batch_df = sheets.extract_sheet_rows(
        chunks_df, ["file_name"], layout.headers
    ).withColumn(
        "registered_at", F.when(F.year(submitted_at) > _MAX_SUSPECT_YEAR, submitted_at)
    )
    store = TableStore(spark, location)
    new_df = materialize(store.unseen("log", batch_df, *key_cols))
    store.commit({"log": new_df, "quarantine": new_df.where(F.isnull("registered_at"))})
    return payees.with_log_status(store.read("log").drop("submitted_at"))


def merge_cost_uploads(
    spark: SparkSession, cost_sheet: str, sheet_files: str, location: str
) -> DataFrame:
    """Upsert entries from uploaded cost sheets; quarantine uploads that fail validation.

    The stored table is initialized from ``cost_sheet``, which is never modified.
    """
    store = TableStore(spark, location)
    files_df = read_table(spark, sheet_files, SHEET_FILES)
    uploads_df = materialize(uploads.check_uploads(files_df, ["costs"]))
    table_exists = store.has("costs")
    existing_df = (
        store.read("costs")
        if table_exists
        else read_table(spark, cost_sheet, COST_SHEET)
    )
    store.commit(
        {
            "quarantine": store.unseen(
                "quarantine", uploads.get_rejected_uploads(uploads_df), "file_id"
            )
        },
        replacements={
            "costs": costs.upsert_costs(
                existing_df, costs.extract_uploaded_costs(uploads_df)
            )
        },
    )
    return store.read("costs")


def _read_creator_sightings(
    spark: SparkSession, api_pages: str, creator_details: str
) -> DataFrame:
    return creators.creator_sightings(
        read_table(spark, api_pages, API_PAGES),
        read_table(spark, creator_details, CREATOR_DETAILS),
    )


def merge_creators(
    spark: SparkSession, api_pages: str, creator_details: str, location: str
) -> DataFrame:
    """Upsert the latest record per creator. Late-arriving records never overwrite newer ones."""
    store = TableStore(spark, location, {"creators": creators.current_creators})
    batch_df = _read_creator_sightings(spark, api_pages, creator_details)
    store.commit({"creators": creators.current_creators(batch_df)})
    return creators.to_creator_table(store.read("creators"))


def merge_price_history(
    spark: SparkSession, api_pages: str, creator_details: str, location: str
) -> DataFrame:
    """Maintain an effective-dated history (SCD Type 2) of each creator's list prices.

    A late-arriving record can split a stored version, so all observations are retained and the
    history is rebuilt for creators with new ones. Adding observations never reduces the number
    of versions, so upserting the rebuilt versions overwrites all of the old ones.
    """
    store = TableStore(
        spark, location, {"history": upsert_by_keys("user_id", "version")}
    )
    batch_df = creators.extract_price_observations(
        _read_creator_sightings(spark, api_pages, creator_details)
    )
    new_df = affected_df = materialize(
        store.unseen("sightings", batch_df, *creators.OBSERVATION_KEYS)
    )
    if store.has("sightings"):
        affected_ids_df = new_df.select("user_id").distinct()
        affected_df = new_df.unionByName(
            skew_aware_join(
                store.read("sightings"), affected_ids_df, "user_id", "left_semi"
            )
        )
    store.commit(
        {"sightings": new_df, "history": creators.build_price_history(affected_df)}
    )
    return store.read("history")


def merge_orders(spark: SparkSession, api_pages: str, location: str) -> DataFrame:
    """Upsert the current row for each order; quarantine orders without an ID.

    Processed capture IDs are committed with their orders, so later runs process only the remaining
    captures. These include captures that were initially rejected and have since been completed.
    """
    store = TableStore(spark, location, {"orders": orders.merge_orders})
    new_pages_df = store.unseen(
        "captures", read_table(spark, api_pages, API_PAGES), "capture_id"
    )
    snapshots_df = materialize(
        orders.order_sightings(get_accepted_pages(new_pages_df, "tasks"))
    )
    store.commit(
        {
            "orders": orders.get_current_orders(snapshots_df),
            "quarantine": snapshots_df.where(F.isnull("order_id")),
            "captures": snapshots_df.select("capture_id").distinct(),
        }
    )
    return orders.to_order_table(store.read("orders"))


def merge_promotions(spark: SparkSession, api_pages: str, location: str) -> DataFrame:
    """Upsert the latest totals for each paid promotion; quarantine records without an ID.

    Each row stores its full raw ``record``, so fields introduced in later captures are preserved.
    """
    store = TableStore(spark, location, {"promotions": promotions.current_promotions})
    new_pages_df = store.unseen(
        "captures", read_table(spark, api_pages, API_PAGES), "capture_id"
    )
    records_df = extract_raw_records(get_accepted_pages(new_pages_df, "heat"), "heat")
    snapshots_df = materialize(promotions.parse_promotion_snapshots(records_df))
    store.commit(
        {
            "promotions": promotions.current_promotions(snapshots_df),
            "quarantine": snapshots_df.where(F.isnull("heat_id")),
            "captures": snapshots_df.select("capture_id").distinct(),
        }
    )
    promotions_df = store.read("promotions")
    return promotions_df.selectExpr(
        *promotions.PROMOTION_COLUMNS, "fetched_at AS last_seen", "record"
    )
