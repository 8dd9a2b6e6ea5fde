"""Jobs that settle payouts and export them for the finance team."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperkite.functions.numbers import total
from paperkite.operators.joins import skew_aware_join
from paperkite.plans import payout_reports, payouts, transfers, uploaded_payouts
from paperkite.plans.payees import current_payees
from paperkite.plans.payouts import PAYOUT_HEADERS, PAYOUT_ORDER
from paperkite.session import materialize
from paperkite.settings import PayoutRules, Site
from paperkite.sinks.delivery import Report, deliver
from paperkite.sinks.store import TableStore
from paperkite.sinks.workbooks import MAX_DATA_ROWS, write_workbooks
from paperkite.sources import sheets, uploads
from paperkite.sources.layouts import PAYEE_REGISTRATIONS, SHEET_FILES, SUBMISSIONS
from paperkite.sources.rosters import read_roster
from paperkite.sources.tables import (
    is_sheet_path,
    read_table_with_stable_ids,
    read_table,
)


def settle_payouts(
    spark: SparkSession,
    submissions: str,
    registrations: str,
    output: str,
    roster: str | None = None,
    rules: PayoutRules = PayoutRules(),
    site: Site = Site(),
) -> Report:
    """Write the payout sheet in submission order, and report how many nicknames matched a payee.

    Without a roster, everyone gets the agency rate. If no submission has a link, nothing is written.
    """
    submissions_df = read_table(spark, submissions, SUBMISSIONS, site)
    registrations_df = read_table(spark, registrations, PAYEE_REGISTRATIONS, site)
    roster_df = read_roster(spark, roster, rules.agency, site)
    with deliver(spark, output) as delivery:
        payouts_df = payouts.build_payout_sheet(
            submissions_df, registrations_df, roster_df, rules
        )
        delivery.workbooks("payouts", payouts_df, PAYOUT_HEADERS, PAYOUT_ORDER)
        posts_df = payouts.clean_posts(submissions_df)
        match_stats_df = payout_reports.compute_match_stats(
            posts_df, current_payees(registrations_df), by=()
        )
        delivery.note(**match_stats_df.first().asDict())
    return delivery.report


def export_payout_workbooks(
    spark: SparkSession,
    submissions: str,
    registrations: str,
    output: str,
    roster: str | None = None,
    rules: PayoutRules = PayoutRules(),
    site: Site = Site(),
    max_rows: int = MAX_DATA_ROWS,
) -> Report:
    """Write one payout workbook per campaign, plus a manifest built by reading them back.

    Nothing is published unless the workbooks' row count and totals reconcile with the payout sheet.
    """
    payouts_df = materialize(
        payouts.build_payout_sheet(
            read_table(spark, submissions, SUBMISSIONS, site),
            read_table(spark, registrations, PAYEE_REGISTRATIONS, site),
            read_roster(spark, roster, rules.agency, site),
            rules,
        )
    )
    with deliver(spark, output) as delivery:
        workbook_dir = delivery.path("payouts")
        write_options = {
            "headers": PAYOUT_HEADERS,
            "order": PAYOUT_ORDER,
            "per": ["campaign_id"],
        }
        write_workbooks(
            payouts_df, workbook_dir, "payouts", max_rows=max_rows, **write_options
        )
        manifest_df = delivery.table(
            "manifest", build_workbook_manifest(spark, workbook_dir)
        )
        expected = payouts_df.agg(
            F.count("*"), total("base_reward"), total("amount_of_reward")
        ).first()
        actual = manifest_df.agg(
            *map(total, ["data_rows", "base_total", "bonus_total"])
        ).first()
        if tuple(actual) != tuple(expected):
            raise RuntimeError(
                f"rows and rewards are {expected[:]}, but the files hold {actual[:]}"
            )
        delivery.note(payouts=expected[0])
    return delivery.report


def build_workbook_manifest(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Summarize each payout workbook in a directory: row count, totals and spot-check values."""
    required_cols = ("nickname", "base_reward", "amount_of_reward", "cloud_bank_number")
    headers = {column: PAYOUT_HEADERS[column] for column in required_cols}
    chunks_df = sheets.decode_sheets(
        sheets.read_binary_files(spark, workbook_dir), only=list(headers.values())
    )
    file_name_pattern = r"\Apayouts-(.+)-([0-9]+)\.xlsx\z"
    file_keys = {
        "campaign_id": F.regexp_extract("file_name", file_name_pattern, 1).cast(
            "bigint"
        ),
        "file_num": F.regexp_extract("file_name", file_name_pattern, 2).cast("int"),
    }
    return (
        sheets.extract_sheet_rows(
            chunks_df.where("data_rows > 0").withColumns(file_keys),
            list(file_keys),
            headers,
        )
        .groupBy(*file_keys)
        .agg(
            F.count("*").alias("data_rows"),
            F.sum(F.col("base_reward").cast("bigint")).alias("base_total"),
            F.sum(F.col("amount_of_reward").cast("bigint")).alias("bonus_total"),
            F.min_by("nickname", "row_num").alias("first_nickname"),
            F.max_by("nickname", "row_num").alias("last_nickname"),
            F.min("cloud_bank_number").alias("lowest_card"),
        )
    )


def settle_uploaded_sheets(
    spark: SparkSession,
    sheet_files: str,
    output: str,
    rules: PayoutRules = PayoutRules(),
) -> Report:
    """Write each campaign's payout sheet from its uploads, and report campaigns missing a sheet."""
    uploads_df = materialize(
        uploads.check_uploads(read_table(spark, sheet_files, SHEET_FILES))
    )
    with deliver(spark, output) as delivery:
        payouts_df = uploaded_payouts.settle_uploads(uploads_df, rules)
        delivery.workbooks(
            "payouts", payouts_df, PAYOUT_HEADERS, PAYOUT_ORDER, per=["campaign_id"]
        )
        delivery.findings(
            "unsettled_campaigns", uploaded_payouts.unsettled_campaigns(uploads_df)
        )
        delivery.findings("rejected_uploads", uploads.get_rejected_uploads(uploads_df))
    return delivery.report


def resettle_payouts(
    spark: SparkSession,
    submissions: str,
    location: str,
    first_cutoff: str,
    roster: str | None = None,
    rules: PayoutRules = PayoutRules(),
    site: Site = Site(),
) -> DataFrame:
    """Append the top-ups and clawbacks caused by later submissions to a ledger.

    The first run stores an immutable settlement of the posts before ``first_cutoff``. Each run
    appends only the adjustments not yet covered by that settlement and the ledger. Spreadsheet
    posts are keyed by sheet name and row number, so sheets may be added and rows appended. If a
    paid post has been moved or removed, the run fails to avoid a duplicate payment.
    """
    store = TableStore(spark, location)
    posts_df = payouts.clean_posts(
        read_table_with_stable_ids(spark, submissions, SUBMISSIONS, site)
    )
    roster_df = read_roster(spark, roster, rules.agency, site)
    if not store.has("settlement"):
        store.commit(
            {
                "settlement": payout_reports.compute_settlement(
                    posts_df, roster_df, rules, first_cutoff
                )
            }
        )
    initial_df = store.read("settlement")
    current_df = payout_reports.compute_settlement(posts_df, roster_df, rules)
    ledger_df = store.read("ledger") if store.has("ledger") else None
    if is_sheet_path(submissions):
        _require_paid_posts(posts_df, initial_df, ledger_df)
    store.commit(
        {
            "ledger": payout_reports.compute_adjustments(
                initial_df, current_df, ledger_df
            )
        }
    )
    return store.read("ledger")


def _require_paid_posts(
    posts_df: DataFrame, settlement_df: DataFrame, ledger_df: DataFrame | None
) -> None:
    join_keys = ["submission_id", "nickname"]
    paid_df = (
        settlement_df.select(join_keys)
        if ledger_df is None
        else settlement_df.select(join_keys).union(ledger_df.select(join_keys))
    )
    if missing_post := skew_aware_join(
        paid_df, posts_df.select(join_keys), join_keys, "left_anti", nulls_match=True
    ).first():
        raise ValueError(
            f"a settled post by {missing_post.nickname!r} is no longer in its sheet and row;"
            " sheets must keep their names, and rows their places"
        )


def write_transfer_list(
    spark: SparkSession,
    submissions: str,
    registrations: str,
    output: str,
    roster: str | None = None,
    rules: PayoutRules = PayoutRules(),
    site: Site = Site(),
) -> Report:
    """Write one bank transfer per card, and quarantine the rewarded posts that cannot be paid."""
    posts_df = payouts.clean_posts(read_table(spark, submissions, SUBMISSIONS, site))
    roster_df = read_roster(spark, roster, rules.agency, site)
    payees_df = current_payees(
        read_table(spark, registrations, PAYEE_REGISTRATIONS, site)
    )
    with deliver(spark, output) as delivery:
        totals_df = transfers.compute_transfer_totals(
            payouts.aggregate_rewarded_posts(posts_df, roster_df, rules), payees_df
        )
        delivery.csv("transfers", totals_df.orderBy("cloud_bank_number"))
        amounts_df = payouts.post_amounts(posts_df, roster_df, rules)
        delivery.findings(
            "quarantine", transfers.get_held_back_posts(amounts_df, payees_df)
        )
    return delivery.report
