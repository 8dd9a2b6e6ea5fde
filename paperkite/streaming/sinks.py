"""Write streams to stored tables with exactly-once semantics across restarts."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from paperkite.session import short_lived_tables, with_defaults
from paperkite.sinks.store import TableStore

# Late rows are never dropped, so state grows without bound and must be kept off the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    Without an ``interval`` such as '1 minute', the query processes all available files and stops;
    the next run resumes from the checkpoint.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def store_sink(
    df: DataFrame, store: TableStore, commit: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Pass each micro-batch of new or updated rows to ``commit``, along with its commit label.

    Spark may replay the last batch after a restart. The label shows if it was already committed.
    """

    def commit_once(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if store.last_label == label:
            # The batch must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            with short_lived_tables():
                commit(batch_df, label)

    writer = df.writeStream.outputMode("update").foreachBatch(commit_once)
    return writer.option("checkpointLocation", f"{store.location}/progress/store")


def parquet_sink(df: DataFrame, location: str, table_name: str) -> DataStreamWriter:
    """Append each row exactly once to the Parquet table ``table_name`` under ``location``."""
    writer = df.writeStream.format("parquet").option("path", f"{location}/{table_name}")
    return writer.option("checkpointLocation", f"{location}/progress/{table_name}")


def throttle(seconds: float, predicate: Callable[[], bool]) -> Callable[[], bool]:
    """Throttle an expensive predicate, returning False until ``seconds`` after its last run."""
    next_check_at = time.monotonic() + seconds

    def throttled() -> bool:
        nonlocal next_check_at
        if time.monotonic() < next_check_at:
            return False
        result = predicate()
        next_check_at = time.monotonic() + seconds
        return result

    return throttled


def run_streams(
    spark: SparkSession,
    trigger_config: TriggerConfig,
    *writers: DataStreamWriter,
    outdated: Callable[[], bool] = lambda: False,
) -> bool:
    """Run streaming queries concurrently until all terminate. If one fails, stop the others.

    The queries are also stopped when ``outdated`` reports a stale plan, which is the only case that
    returns False. The caller can then start new queries from the same checkpoints.
    """
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    active_queries = []
    try:
        with with_defaults(spark, _ROCKSDB_STATE_SETTINGS):
            for writer in writers:
                active_queries.append(writer.trigger(**trigger).start())
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
            # A query that failed or was stopped during the staleness check must not be restarted.
            if (
                active_queries
                and outdated()
                and all(query.isActive for query in active_queries)
            ):
                return False
        return True
    finally:
        for query in active_queries:
            query.stop()
