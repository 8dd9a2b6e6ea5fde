"""Derive each account's current payment details from its registration history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperkite.functions.text import remove_white_space, trim
from paperkite.functions.times import form_time, hours_between, time_literal
from paperkite.operators.columns import require_columns
from paperkite.operators.ordering import Order, descending, ordered_groups
from paperkite.operators.selection import latest_per_key
from paperkite.sources.layouts import PAYEE_REGISTRATIONS

PAYMENT_DETAILS = ("cloud_name", "cloud_phone", "cloud_bank_number", "cloud_id_number")

_NAME_NUMBER_DIGITS = 20


def _registration_order() -> Order:
    return ["registered_at", descending("registration_id")]


def latest_registrations(
    registrations: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each account's latest raw registration, breaking ties by lowest registration id.

    Accounts are keyed by the raw red_id and any ``scope`` columns. Registrations with an
    unparseable time are dropped. The operation is idempotent and can be reapplied to any union of
    its results, so it also merges batches.
    """
    require_columns(registrations, PAYEE_REGISTRATIONS.types, "payee registrations")
    parsed = registrations.withColumn("registered_at", form_time("submitted_at"))
    return latest_per_key(
        parsed.dropna(subset="registered_at"), [*scope, "red_id"], _registration_order()
    )


def find_invalid_time_registrations(registrations: DataFrame) -> DataFrame:
    """Return the registrations rejected because their submission time cannot be parsed."""
    return registrations.where(form_time("submitted_at").isNull())


def clean_payees(registrations: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Trim the latest registrations' text columns and remove all whitespace from card numbers."""
    cleaned_columns = {
        name: trim(name) for name in ("red_id", "nickname", *PAYMENT_DETAILS)
    }
    cleaned_columns["cloud_bank_number"] = remove_white_space("cloud_bank_number")
    return registrations.withColumns(cleaned_columns).select(
        *scope, "registration_id", *cleaned_columns, "registered_at"
    )


def current_payees(registrations: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per account with its current payment details. Nicknames need not be unique."""
    return clean_payees(latest_registrations(registrations, scope), scope)


def with_log_status(log: DataFrame) -> DataFrame:
    """Add a ``status`` to each logged sheet row: 'current', 'superseded' or 'no_time'.

    An account's latest row is current. Ties go to the first file name in natural sort order, and
    then to the lowest row number.
    """
    padded_name = F.regexp_replace(
        "file_name", "[0-9]+", "0" * _NAME_NUMBER_DIGITS + "$0"
    )
    natural_sort_key = F.regexp_replace(
        padded_name, f"0*([0-9]{{{_NAME_NUMBER_DIGITS},}})", "$1"
    )
    age = hours_between(F.col("registered_at"), time_literal("1970-01-01"))
    row_key = F.struct("file_name", "row_num")
    latest_row_keys = (
        log.where(F.isnotnull("registered_at"))
        .groupBy("red_id")
        .agg(F.min_by(row_key, F.struct(age, natural_sort_key, row_key)).alias("place"))
    )
    current_rows = latest_row_keys.select("place.*", F.lit("current").alias("status"))
    fallback_status = F.nvl2("registered_at", F.lit("superseded"), F.lit("no_time"))
    return log.join(current_rows, ["file_name", "row_num"], "left").withColumn(
        "status", F.coalesce("status", fallback_status)
    )


def detect_card_changes(registrations: DataFrame) -> DataFrame:
    """Return the registrations whose card number differs from the account's previous one.

    Anyone can submit the form for any account, so these should be confirmed before a transfer,
    especially when the payee's name also changes.
    """
    cards = registrations.select(
        "registration_id",
        "red_id",
        form_time("submitted_at").alias("registered_at"),
        remove_white_space("cloud_bank_number").alias("card"),
        trim("cloud_name").alias("name"),
    ).where("red_id IS NOT NULL AND registered_at IS NOT NULL AND card RLIKE '[0-9]'")
    history = ordered_groups(cards, ["red_id"], _registration_order())
    changes = history.previous(F.struct("card", "name"), "old").rows.where(
        "card != old.card"
    )
    return changes.selectExpr(
        "registration_id",
        "red_id",
        "registered_at",
        "old.card AS old_card",
        "card AS new_card",
        "name IS DISTINCT FROM old.name AS name_changed",
    )
