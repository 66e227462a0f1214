"""Totals across days and clients, summed from truncated amounts so they match the report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.dates import truncate_to_month
from tallyline.functions.money import (
    exact_sum,
    is_debit_or_credit,
    is_credit,
    is_debit,
    truncate_amount,
)
from tallyline.functions.rows import explode_rows
from tallyline.operators.summarizing import summary_aggregates
from tallyline.schema import SUMMARY_METRICS, SUMMARY_KEYS
from tallyline.storage import materialize


def compute_subtotals(daily: DataFrame) -> DataFrame:
    """Aggregate the daily summary at each `level`: ``day``, ``month``, ``client`` and ``total``."""
    level_keys = {"day": "date", "month": "month", "client": "client_code"}
    level = F.coalesce(
        *(F.when(F.grouping(key) == 0, name) for name, key in level_keys.items()),
        F.lit("total"),
    )
    grouped = daily.withColumn("month", truncate_to_month("date")).groupingSets(
        [*([key] for key in level_keys.values()), []], *level_keys.values()
    )
    totals = grouped.agg(
        level.alias("level"),
        *summary_aggregates(),
        F.count_distinct("client_code").alias("n_clients"),
    )
    period = F.coalesce("date", "month").alias("period")
    return totals.filter("n_clients > 0").select(
        "level", period, "client_code", *SUMMARY_METRICS, "n_clients"
    )


def rank_top_clients(daily: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` clients by positive total per month and side, with each one's `share`."""
    monthly = daily.groupBy(
        truncate_to_month("date").alias("month"), "client_code"
    ).agg(*summary_aggregates())
    client_totals = monthly.unpivot(
        ["month", "client_code"], ["debit", "credit"], "side", "total"
    )
    client_totals = materialize(client_totals.filter(F.col("total") > 0))
    overall_totals = client_totals.groupBy("month", "side").agg(
        F.sum("total").alias("all_clients")
    )
    # Spark applies the limit on `place` within each task, before the window's shuffle.
    rank_window = Window.partitionBy("month", "side").orderBy(
        F.desc("total"), "client_code"
    )
    ranked = client_totals.withColumn("place", F.row_number().over(rank_window))
    top_clients = ranked.filter(F.col("place") <= top_n).join(
        overall_totals, ["month", "side"]
    )
    share = (F.col("total") / F.col("all_clients")).alias("share")
    return top_clients.select("month", "side", "place", "client_code", "total", share)


def compute_debit_movement(daily: DataFrame) -> DataFrame:
    """Break down month-over-month debit change by gained, lost, grown and shrunk clients."""
    month = truncate_to_month("date")
    debit = F.col("debit")
    previous_debit = F.col("previous_debit")
    # Emit each daily debit twice: for its own month, and as the next month's previous debit.
    current_month_row = dict(month=month, previous_debit=0, debit=debit, billed=True)
    next_month_row = dict(
        month=F.add_months(month, 1), previous_debit=debit, debit=0, billed=False
    )
    client_totals = (
        daily.select("client_code", explode_rows([current_month_row, next_month_row]))
        .groupBy("month", "client_code")
        .agg(
            F.sum(previous_debit).alias("previous_debit"),
            F.sum(debit).alias("debit"),
            F.bool_or("billed").alias("billed"),
        )
    )
    category = F.when(previous_debit == 0, "gained").when(debit == 0, "lost")
    category = category.when(debit > previous_debit, "grown").otherwise("shrunk")
    monthly_totals = client_totals.groupBy("month").agg(
        F.sum(previous_debit).alias("previous_debit"),
        *(
            F.sum(F.when(category == name, debit - previous_debit).otherwise(0)).alias(
                name
            )
            for name in ("gained", "lost", "grown", "shrunk")
        ),
        F.sum(debit).alias("debit"),
        F.bool_or("billed").alias("billed"),
    )
    return monthly_totals.filter("billed").drop("billed")


def reconcile_ledger_to_report(receipts: DataFrame) -> DataFrame:
    """Split each daily ledger total into reported amounts, truncation loss and unknown types."""
    client_totals = receipts.groupBy(*SUMMARY_KEYS).agg(
        exact_sum("amount", is_debit()).alias("debit"),
        exact_sum("amount", is_credit()).alias("credit"),
        exact_sum("amount", ~is_debit_or_credit()).alias("unknown"),
        F.count_if(~is_debit_or_credit()).alias("unknown_count"),
    )
    debit = F.col("debit")
    credit = F.col("credit")
    unknown = F.col("unknown")
    return client_totals.groupBy("date").agg(
        exact_sum(debit + credit + unknown).alias("ledger_total"),
        F.sum(truncate_amount(debit)).alias("reported_debit"),
        F.sum(truncate_amount(credit)).alias("reported_credit"),
        exact_sum(debit - truncate_amount(debit)).alias("cut_debit"),
        exact_sum(credit - truncate_amount(credit)).alias("cut_credit"),
        F.sum("unknown_count").alias("unknown_count"),
        exact_sum(unknown).alias("unknown_total"),
    )
