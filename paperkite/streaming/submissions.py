"""Streaming jobs for submissions and uploaded submission sheets.

None of them uses a watermark: late rows still count toward payouts, so they must never be dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperkite.functions.times import form_time
from paperkite.operators.columns import drop_blank
from paperkite.plans import payouts
from paperkite.plans.campaigns import count_posts_by_like_band
from paperkite.session import materialize
from paperkite.settings import PayoutRules
from paperkite.sinks.store import TableStore, upsert_by_keys
from paperkite.sources import sheets, uploads
from paperkite.sources.layouts import SHEET_FILES, SUBMISSIONS
from paperkite.sources.rosters import read_roster
from paperkite.sources.tables import read_file_stream
from paperkite.streaming.sinks import (
    TriggerConfig,
    parquet_sink,
    store_sink,
    run_streams,
)


def accrue_payouts(
    spark: SparkSession,
    submissions: str,
    location: str,
    roster: str | None = None,
    rules: PayoutRules = PayoutRules(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update each creator's accrued earnings per campaign.

    The streaming state has one row per creator and campaign, with their counts and best post.
    """
    store = TableStore(
        spark, location, {"accruals": upsert_by_keys(*payouts.CREATOR_KEYS)}
    )
    roster_df = read_roster(spark, roster, rules.agency)
    submission_stream = read_file_stream(
        spark, submissions, SUBMISSIONS, pace.files_per_batch
    )
    totals = payouts.aggregate_creator_totals(
        payouts.clean_posts(submission_stream), rules
    )

    def compute_accruals(df: DataFrame) -> DataFrame:
        accrual_cols = (
            "posts",
            "best_submission_id",
            "best_likes",
            "base_reward",
            "bonus_total",
        )
        return payouts.add_base_reward(df, roster_df, rules).select(
            *payouts.CREATOR_KEYS, *accrual_cols
        )

    def commit(batch_df: DataFrame, label: str) -> None:
        store.commit({"accruals": compute_accruals(batch_df)}, label=label)

    run_streams(spark, pace, store_sink(totals, store, commit))
    return store.read("accruals", compute_accruals(totals).schema)


def track_kpi_progress(
    spark: SparkSession,
    submissions: str,
    location: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update each campaign's daily post counts per like band.

    Posts with an unparseable submission time have no date and go to the 'quarantine' table.
    """
    key_cols = ("campaign_id", "day")
    store = TableStore(spark, location, {"days": upsert_by_keys(*key_cols)})
    submission_stream = read_file_stream(
        spark, submissions, SUBMISSIONS, pace.files_per_batch
    )
    posts = payouts.with_submission_time(payouts.clean_posts(submission_stream))
    band_counts = count_posts_by_like_band(
        posts.withColumn("day", F.to_date("submitted_at")), "like_number", key_cols
    )
    daily_counts = band_counts.select(
        *key_cols, "posts", "likes_10000", "likes_1000", "likes_100"
    )
    quarantined = drop_blank(submission_stream, "note_url").where(
        form_time("submission_time").isNull()
    )
    run_streams(
        spark,
        pace,
        store_sink(
            daily_counts,
            store,
            lambda df, label: store.commit({"days": df}, label=label),
        ),
        parquet_sink(quarantined, store.location, "quarantine"),
    )
    return store.read("days", daily_counts.schema)


def load_submission_uploads(
    spark: SparkSession,
    sheet_files: str,
    location: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Load the raw rows of every accepted submission sheet into one table, exactly once.

    Rejected submission uploads go to the 'quarantine' table with the rejection reason.
    """
    store = TableStore(spark, location)
    upload_stream = read_file_stream(
        spark, sheet_files, SHEET_FILES, pace.files_per_batch
    )
    upload_stream = upload_stream.where("sheet_kind = 'submissions'")

    def extract_accepted_rows(validated_chunks: DataFrame) -> DataFrame:
        accepted_chunks = uploads.get_accepted_chunks(validated_chunks, "submissions")
        rows = sheets.extract_sheet_rows(
            accepted_chunks, ["file_id", "campaign_id"], SUBMISSIONS.headers
        )
        non_empty_rows = rows.dropna(how="all", subset=list(SUBMISSIONS.headers))
        return non_empty_rows.select(
            "file_id", "row_num", "campaign_id", *SUBMISSIONS.headers
        )

    def commit(files: DataFrame, label: str) -> None:
        validated_chunks = materialize(uploads.check_streamed_uploads(files))
        tables = {
            "rows": extract_accepted_rows(validated_chunks),
            "quarantine": uploads.get_rejected_uploads(validated_chunks),
        }
        store.commit(tables, label=label)

    run_streams(spark, pace, store_sink(upload_stream, store, commit))
    return store.read(
        "rows",
        extract_accepted_rows(uploads.check_streamed_uploads(upload_stream)).schema,
    )
