"""Streaming jobs over incoming page visits. Late-arriving rows are never dropped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from paperkite.functions.times import hours_between, time_literal
from paperkite.operators.columns import concat_batches
from paperkite.plans.claims import CHECK_WINDOW_HOURS, extract_claims
from paperkite.session import materialize, short_lived_tables
from paperkite.settings import Site
from paperkite.sinks.store import TableStore, upsert_by_keys
from paperkite.sources.layouts import SUBMISSIONS, WEB_CAPTURES
from paperkite.sources.tables import read_file_stream, read_parquet
from paperkite.sources.web_pages import VISIT_ORDER, parse_note_pages
from paperkite.streaming.sinks import (
    TriggerConfig,
    throttle,
    parquet_sink,
    store_sink,
    run_streams,
)

# Any link excluded by this limit accounts for less than 0.1% of all claims.
_MAX_HOT_LINKS = 1_000
_LATE_HOT_LINK_SCHEMA = "url string, salts int, last_unsplit_slot bigint"


def _read_note_stream(
    spark: SparkSession, web_captures: str, site: Site, pace: TriggerConfig
) -> DataFrame:
    return parse_note_pages(
        read_file_stream(spark, web_captures, WEB_CAPTURES, pace.files_per_batch), site
    )


def track_note_metrics(
    spark: SparkSession,
    web_captures: str,
    location: str,
    site: Site = Site(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the metrics from the latest successful visit to each note link.

    Visits are ordered by event time, so failed or late visits never overwrite newer metrics.
    """
    store = TableStore(spark, location, {"links": upsert_by_keys("url")})
    order_key = F.struct(*VISIT_ORDER)
    metrics = F.expr(
        "struct(fetch_id AS good_fetch_id, fetched_at AS good_at, title, likes, collects, comments)"
    )
    links_df = (
        _read_note_stream(spark, web_captures, site, pace)
        .groupBy("url")
        .agg(
            F.count("*").alias("visits"),
            F.max_by("status", order_key).alias("last_status"),
            F.max_by(metrics, F.when(F.col("status") == "ok", order_key)).alias("good"),
        )
        .select("url", "visits", "last_status", "good.*")
    )

    def commit_batch(batch_df: DataFrame, label: str) -> None:
        store.commit({"links": batch_df}, label=label)

    run_streams(spark, pace, store_sink(links_df, store, commit_batch))
    return store.read("links", links_df.schema)


def raise_viral_alerts(
    spark: SparkSession,
    web_captures: str,
    location: str,
    thresholds: Sequence[int] = (100, 1_000, 10_000),
    salts: int = 32,
    site: Site = Site(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append an alert to the 'alerts' table the first time a note reaches each like threshold.

    Deduplication runs in two stages, first within each of ``salts`` buckets of a note's visits, so
    that a frequently visited note does not skew a single task.
    """
    dedup_keys = ["note_id", "threshold"]
    threshold_array = F.lit(list(thresholds)).cast("array<bigint>")
    alerts_df = (
        _read_note_stream(spark, web_captures, site, pace)
        .select(
            "note_id",
            F.explode(threshold_array).alias("threshold"),
            "fetch_id",
            "fetched_at",
            "likes",
        )
        .where("note_id IS NOT NULL AND likes >= threshold")
        .withColumn("salt", F.pmod(F.xxhash64("fetch_id"), salts))
        .dropDuplicates([*dedup_keys, "salt"])
        .drop("salt")
        .dropDuplicates(dedup_keys)
    )
    return _append_to_table(alerts_df, location, "alerts", pace)


def check_claims(
    spark: SparkSession,
    submissions: str,
    web_captures: str,
    location: str,
    hours: int = CHECK_WINDOW_HOURS,
    salts: int = 32,
    hot_claims: int = 10_000,
    site: Site = Site(),
    pace: TriggerConfig = TriggerConfig(),
    recount_seconds: int = 3_600,
) -> DataFrame:
    """Join each submission to the visits within ``hours`` after it and append to the 'checks' table.

    Either side may arrive first. The join key includes a time bucket as well as the link, so a
    claim is not compared with visits from other weeks. Links with at least ``hot_claims`` claims
    are also salted across ``salts`` keys, starting from the bucket after their latest visit so far.
    Only visits to those links are replicated per salt. Claims are counted at startup and then every
    ``recount_seconds``. If a link has become hot, the stream restarts from its checkpoint with that
    link salted.
    """
    store = TableStore(spark, location)

    def find_hot_links() -> DataFrame:
        counts_df = (
            extract_claims(read_parquet(spark, submissions, SUBMISSIONS))
            .groupBy("url")
            .count()
        )
        hot_df = counts_df.where(F.col("count") >= hot_claims).orderBy(
            F.desc("count"), "url"
        )
        return hot_df.limit(_MAX_HOT_LINKS).select("url", F.lit(salts).alias("salts"))

    def has_unsalted_hot_links() -> bool:
        return (
            not find_hot_links()
            .join(_read_salted_links(store), "url", "left_anti")
            .isEmpty()
        )

    while True:
        captures_df = read_parquet(spark, web_captures, WEB_CAPTURES)
        checks_df = _join_claims_to_visits(
            extract_claims(
                read_file_stream(spark, submissions, SUBMISSIONS, pace.files_per_batch)
            ),
            _read_note_stream(spark, web_captures, site, pace),
            hours,
            _update_hot_links(
                store,
                find_hot_links(),
                captures_df.withColumn("slot", _time_bucket("fetched_at", hours)),
            ),
        )
        writer = parquet_sink(checks_df, location, "checks")
        if run_streams(
            spark,
            pace,
            writer,
            outdated=throttle(recount_seconds, has_unsalted_hot_links),
        ):
            return spark.read.schema(checks_df.schema).parquet(f"{location}/checks")


def _time_bucket(time_col: str, hours: int) -> Column:
    return F.floor(hours_between(time_literal("1970-01-01"), F.col(time_col)) / hours)


def _join_claims_to_visits(
    claims_df: DataFrame, notes_df: DataFrame, hours: int, hot_links: list[Row]
) -> DataFrame:
    """Join the claim and note visit streams, salting the links in ``hot_links``."""
    salt_cases = (
        F.when(
            F.col("url").isin(urls)
            & F.coalesce(F.col("slot") > last_unsalted_bucket, F.lit(True)),
            salt_count,
        )
        for salt_count, last_unsalted_bucket, urls in hot_links
    )
    num_salts = F.coalesce(*salt_cases, F.lit(1))
    claims_df = claims_df.withColumn("slot", _time_bucket("submitted_at", hours))
    claims_df = claims_df.withColumn("salt", F.pmod(F.hash("submission_id"), num_salts))
    visit_bucket = _time_bucket("fetched_at", hours)
    visits_df = (
        notes_df.selectExpr(
            "fetch_id", "url", "fetched_at", "status", "likes AS captured_likes"
        )
        .withColumn("slot", F.explode(F.array(visit_bucket - 1, visit_bucket)))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    )
    return (
        claims_df.join(visits_df, ["url", "slot", "salt"])
        .where(
            hours_between(F.col("submitted_at"), F.col("fetched_at")).between(0, hours)
        )
        .selectExpr(
            "submission_id",
            "fetch_id",
            "url",
            "submitted_at",
            "fetched_at",
            "status",
            "claimed_likes",
            "captured_likes",
            "greatest(claimed_likes, captured_likes) - captured_likes AS shortfall",
        )
    )


def _read_salted_links(store: TableStore) -> DataFrame:
    return concat_batches(
        store.read("hot_links"), store.read("late_hot_links", _LATE_HOT_LINK_SCHEMA)
    )


def _update_hot_links(
    store: TableStore, hot_links_df: DataFrame, visits_df: DataFrame
) -> list[Row]:
    """Persist new hot links and return rows of (salt count, last unsalted bucket or null, URLs).

    The streaming state depends on these values, so the stored tables are append-only.
    """
    with short_lived_tables():
        if not store.has("hot_links"):
            store.commit({"hot_links": hot_links_df})
        elif not (
            new_links_df := materialize(
                hot_links_df.join(_read_salted_links(store), "url", "anti")
            )
        ).isEmpty():
            matched_visits_df = visits_df.join(
                F.broadcast(new_links_df), "url", "left_semi"
            )
            last_buckets_df = matched_visits_df.groupBy("url").agg(
                F.max("slot").alias("last_unsplit_slot")
            )
            store.commit(
                {"late_hot_links": new_links_df.join(last_buckets_df, "url", "left")}
            )
    grouped_links = _read_salted_links(store).groupBy("salts", "last_unsplit_slot")
    return grouped_links.agg(F.collect_list("url")).collect()


def _append_to_table(
    df: DataFrame, location: str, table_name: str, pace: TriggerConfig
) -> DataFrame:
    run_streams(df.sparkSession, pace, parquet_sink(df, location, table_name))
    return df.sparkSession.read.schema(df.schema).parquet(f"{location}/{table_name}")
