"""Aggregation of merged receipts into billing metrics.

Inputs have one row per receipt number, so a row count is a distinct receipt count. Each function
is a single aggregation, and partial aggregation before the shuffle handles skewed clients.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.money import (
    exact_sum,
    is_debit_or_credit,
    is_credit,
    is_debit,
    truncate_amount,
)
from tallyline.schema import SUMMARY_METRICS, SUMMARY_KEYS


def exact_summary(
    receipts: DataFrame, keys: Sequence[str] = SUMMARY_KEYS, sign: Column | None = None
) -> DataFrame:
    """Compute `stt_count` and the untruncated `debit` and `credit` totals per key.

    Rows whose `sign` is -1 instead of 1 are subtracted, which turns receipts added to and removed
    from groups into metric deltas.
    """
    amount = F.col("amount")
    count = F.count("*")
    if sign is not None:
        amount = F.when(sign > 0, amount).otherwise(-amount)
        count = F.sum(sign)
    return receipts.groupBy(*keys).agg(
        count.alias("stt_count"),
        exact_sum(amount, is_debit()).alias("debit"),
        exact_sum(amount, is_credit()).alias("credit"),
    )


def truncate_totals(summary: DataFrame) -> DataFrame:
    """Truncate `debit` and `credit` toward zero. Apply this last: 0.6 + 0.6 must bill as 1."""
    return summary.withColumns(
        {name: truncate_amount(F.col(name)) for name in ("debit", "credit")}
    )


def summarize(receipts: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """Build the billing summary: receipt count (all types) and truncated totals per key."""
    return truncate_totals(exact_summary(receipts, keys))


def summary_aggregates() -> list[Column]:
    """Return aggregate expressions that sum each summary metric, keeping its column name."""
    return [F.sum(metric).alias(metric) for metric in SUMMARY_METRICS]


def summarize_debit_credit(
    receipts: DataFrame, keys: Sequence[str] = SUMMARY_KEYS
) -> DataFrame:
    """Compute debit and credit counts and totals per key, with `stt_count` as the larger count.

    Receipts of other types are excluded. For a group with both debits and credits, `stt_count` is
    lower than in `summarize`.
    """
    debit_count = F.count_if(is_debit())
    credit_count = F.count_if(is_credit())
    grouped = receipts.filter(is_debit_or_credit()).groupBy(*keys)
    return grouped.agg(
        debit_count.alias("debit_count"),
        credit_count.alias("credit_count"),
        F.greatest(debit_count, credit_count).alias("stt_count"),
        truncate_amount(exact_sum("amount", is_debit())).alias("debit"),
        truncate_amount(exact_sum("amount", is_credit())).alias("credit"),
    )


def summarize_types(
    receipts: DataFrame, keys: Sequence[str] = SUMMARY_KEYS
) -> DataFrame:
    """Compute exact `total_amount` and `stt_count` per key and client type, including unknown types."""
    return receipts.groupBy(*keys, "client_type").agg(
        exact_sum("amount").alias("total_amount"), F.count("*").alias("stt_count")
    )
