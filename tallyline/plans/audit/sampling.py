"""Deterministic sampling of receipts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.money import is_debit_or_credit
from tallyline.operators.ordering import with_running_total, with_range_buckets
from tallyline.schema import RECEIPT_FIELDS

_HASH_RANGE = 2**32


def sample_by_monetary_unit(
    receipts_df: DataFrame, start: int, interval: int
) -> DataFrame:
    """Draw a systematic sample of receipts, weighted by absolute amount.

    Absolute debit and credit amounts are accumulated in receipt number order. Sampling points fall
    at `start` and every `interval` after it. A receipt is selected if its range of the running
    total contains any of them, and `hits` counts how many.
    """
    if start <= 0 or interval <= 0:
        raise ValueError("start and interval must be positive")

    def count_points_up_to(total: Column) -> Column:
        full_intervals = F.call_function("div", total - start, F.lit(interval))
        return F.when(total >= start, full_intervals + 1).otherwise(0)

    abs_amount = F.abs("amount")
    running_total = F.col("running_total")
    bucketed_df = with_range_buckets(receipts_df.filter(is_debit_or_credit()), ["stt"])
    hits = (
        count_points_up_to(running_total)
        - count_points_up_to(running_total - abs_amount)
    ).alias("hits")
    cumulative_df = with_running_total(bucketed_df, [], ["stt"], abs_amount)
    return cumulative_df.select(*RECEIPT_FIELDS, running_total, hits).filter(
        F.col("hits") > 0
    )


def sample_by_receipt_number(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample approximately `fraction` of the receipt numbers, keeping all their rows.

    Hashing the receipt number keeps the sample consistent across tables without a shuffle.
    """
    receipt_hash = F.pmod(F.xxhash64(F.lit(seed), "stt"), F.lit(_HASH_RANGE))
    return df.filter(receipt_hash < fraction * _HASH_RANGE)
