"""Detect shipments billed twice under different receipt numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.money import is_debit_or_credit
from tallyline.operators.merging import max_row_by, priority_order
from tallyline.operators.near_keys import join_one_edit_apart
from tallyline.operators.ordering import with_previous, with_range_buckets
from tallyline.schema import BASE, OVERRIDE, RECEIPT_FIELDS, SUMMARY_KEYS
from tallyline.storage import materialize

CHARGE_KEYS = ("client_code", "client_type", "amount")


def find_duplicate_charges(receipts: DataFrame, within_days: int) -> DataFrame:
    """Find receipts with the same client, type and amount as one up to `within_days` days earlier.

    Each is paired only with its immediate predecessor, so n identical charges yield n - 1 rows.
    """
    sort_keys = [*CHARGE_KEYS, "date", "stt"]
    charges = with_range_buckets(
        receipts.filter(is_debit_or_credit() & (F.col("amount") != 0)), sort_keys
    )
    charge_key = F.struct(*CHARGE_KEYS)
    paired = with_previous(
        charges, sort_keys, F.struct(charge_key.alias("charge"), "date", "stt")
    )
    duplicates = paired.filter(
        (F.col("previous.charge") == charge_key)
        & (F.datediff("date", "previous.date") <= within_days)
    )
    return duplicates.select(
        *RECEIPT_FIELDS,
        F.col("previous.stt").alias("previous_stt"),
        F.col("previous.date").alias("previous_date"),
    )


def find_mistyped_overrides(cleaned_lines: DataFrame) -> DataFrame:
    """Pair unmatched override and base receipts by date, client and numbers one edit apart."""
    receipts = cleaned_lines.groupBy("stt").agg(
        max_row_by(priority_order("line_id")).alias("line"),
        F.min("feed").alias("lowest_feed"),
    )
    single_feed_receipts = receipts.filter(F.col("line.feed") == F.col("lowest_feed"))
    unmatched = materialize(
        single_feed_receipts.select("stt", "line.*").drop("line_id", "client_type")
    )
    overrides, base_receipts = (
        unmatched.filter(F.col("feed") == feed) for feed in (OVERRIDE, BASE)
    )
    return join_one_edit_apart(overrides, base_receipts, "stt", SUMMARY_KEYS).select(
        F.col("left.stt").alias("override_stt"),
        F.col("right.stt").alias("base_stt"),
        "left.date",
        "left.client_code",
        F.col("left.amount").alias("override_amount"),
        F.col("right.amount").alias("base_amount"),
    )
