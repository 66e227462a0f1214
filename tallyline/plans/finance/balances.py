"""Client balances over time, computed from daily summaries.

Each window partition holds one client's days or months, so its size is bounded by the date range.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.dates import truncate_to_month
from tallyline.operators.summarizing import summary_aggregates

DAYS_PER_WEEK = 7

# Aging buckets for outstanding debit, mapped to their maximum age in days. The last is unbounded.
AGING_BUCKETS = {
    "open_0_30": 30,
    "open_31_60": 60,
    "open_61_90": 90,
    "open_over_90": None,
}


def build_monthly_statements(daily_df: DataFrame) -> DataFrame:
    """Build a statement with opening and closing balances per client and month with receipts."""
    monthly_df = daily_df.groupBy(
        "client_code", truncate_to_month("date").alias("month")
    ).agg(F.count("*").alias("billed_days"), *summary_aggregates())
    net = F.col("debit") - F.col("credit")
    closing = F.sum(net).over(Window.partitionBy("client_code").orderBy("month"))
    return monthly_df.withColumns(
        {"opening_balance": closing - net, "closing_balance": closing}
    )


def compute_daily_balances(
    daily_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute each client's balance and rolling 7-day totals for every day in a date range.

    Days before a client's first receipt are omitted.
    """
    # Days before the earliest rolling window only affect the balance, so aggregate them to one row.
    billed_on = F.greatest(
        "date", F.lit(start_date - timedelta(days=DAYS_PER_WEEK))
    ).alias("billed_on")
    billed_df = (
        daily_df.filter(F.col("date") <= end_date)
        .groupBy("client_code", billed_on)
        .agg(
            F.sum(F.col("debit") - F.col("credit")).alias("net"),
            F.sum("stt_count").alias("n"),
        )
    )

    client_window = Window.partitionBy("client_code")
    gap_end = F.coalesce(
        F.lead("billed_on").over(client_window.orderBy("billed_on")) - 1,
        F.lit(end_date),
    )
    was_billed = F.col("date") == F.col("billed_on")
    gap_filled_df = (
        billed_df.withColumn("quiet_until", gap_end)
        .withColumn("date", F.explode(F.sequence("billed_on", "quiet_until")))
        .withColumns(
            {
                name: F.when(was_billed, F.col(name)).otherwise(0)
                for name in ("net", "n")
            }
        )
    )

    cumulative_window = client_window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rolling_window = client_window.orderBy("date").rowsBetween(
        1 - DAYS_PER_WEEK, Window.currentRow
    )
    return gap_filled_df.select(
        "client_code",
        "date",
        "net",
        F.sum("net").over(cumulative_window).alias("balance"),
        F.sum("net").over(rolling_window).alias("net_7d"),
        F.sum("n").over(rolling_window).alias("stt_count_7d"),
    ).filter(F.col("date") >= start_date)


def compute_aged_balances(daily_df: DataFrame, as_of: date) -> DataFrame:
    """Compute each client's `balance` as of a date, with the amount owed split by `AGING_BUCKETS`.

    Credit settles the oldest debit first (FIFO). The outstanding amount is therefore the most
    recent debit, up to the balance, so credits need not be matched to individual debits. A day's
    negative debit counts as credit, and its negative credit counts as debit on that day.
    """
    net = F.col("debit") - F.col("credit")
    age_days = F.datediff(F.lit(as_of), "date")
    charge = F.greatest("debit", F.lit(0)) - F.least("credit", F.lit(0))
    outstanding = F.greatest(F.sum(net), F.lit(0))
    bucket_cols, previous_outstanding = [], F.lit(0)
    for bucket, max_age in AGING_BUCKETS.items():
        cumulative_outstanding = outstanding
        if max_age is not None:
            cumulative_charges = F.sum(F.when(age_days <= max_age, charge).otherwise(0))
            cumulative_outstanding = F.least(outstanding, cumulative_charges)
        bucket_cols.append(
            (cumulative_outstanding - previous_outstanding).alias(bucket)
        )
        previous_outstanding = cumulative_outstanding
    by_client = daily_df.filter(F.col("date") <= as_of).groupBy("client_code")
    return by_client.agg(F.sum(net).alias("balance"), *bucket_cols)
