"""Point-in-time billing history, reconstructed from the `staged_at` column of staged rows.

Rows are aggregated to one per run before any window is applied, so a window partition has at most
one row per run, however skewed the receipt numbers or clients are.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.dates import timestamp_literal
from tallyline.functions.money import truncate_amount
from tallyline.functions.rows import explode_rows
from tallyline.operators.merging import arrival_order, max_row_by, priority_order
from tallyline.operators.summarizing import exact_summary, summarize
from tallyline.schema import RECEIPT_VALUES, SUMMARY_METRICS, SUMMARY_KEYS


def build_receipt_versions(staged: DataFrame) -> DataFrame:
    """Build each receipt's SCD Type 2 billing history, with `version_no`, `valid_from` and `valid_to`."""
    receipt_window = Window.partitionBy("stt").orderBy("staged_at")
    top_priority_row = max_row_by(priority_order(*arrival_order(staged)))
    per_run = staged.groupBy("stt", "staged_at").agg(top_priority_row.alias("best"))
    effective_rows = (
        per_run.withColumn("winner", F.max("best").over(receipt_window))
        .withColumn("billed", F.struct(*(f"winner.{name}" for name in RECEIPT_VALUES)))
        .withColumn(
            "unchanged",
            F.col("billed").eqNullSafe(F.lag("billed").over(receipt_window)),
        )
    )
    return effective_rows.filter(~F.col("unchanged")).select(
        "stt",
        F.row_number().over(receipt_window).alias("version_no"),
        "billed.*",
        F.col("staged_at").alias("valid_from"),
        F.lead("staged_at").over(receipt_window).alias("valid_to"),
    )


def summarize_as_of(staged: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Compute the summary as of each of `timestamps`, in a single pass over the staged rows."""
    cutoffs = {
        f"as_of_{i}": timestamp_literal(ts)
        for i, ts in enumerate(sorted(set(timestamps)))
    }
    staged_at = F.col("staged_at")
    as_of_versions = (
        max_row_by(
            priority_order(*arrival_order(staged)), where=staged_at <= cutoff
        ).alias(name)
        for name, cutoff in cutoffs.items()
    )
    receipts = (
        staged.filter(staged_at <= timestamp_literal(max(timestamps)))
        .groupBy("stt")
        .agg(*as_of_versions)
    )
    snapshots = receipts.select(
        explode_rows(
            {"as_of": cutoff, "winner": F.col(name)} for name, cutoff in cutoffs.items()
        )
    )
    snapshots = snapshots.filter(F.col("winner").isNotNull()).select(
        "as_of", "winner.*"
    )
    return summarize(snapshots, ["as_of", *SUMMARY_KEYS])


def compute_restatements(staged: DataFrame) -> DataFrame:
    """Return every summary row that a run inserted, updated or deleted, with old and new metrics.

    This avoids recomputing each run's report. Each receipt version is added to its group once and
    retracted at most once, and a group's metrics are the running sums of these deltas.
    """
    addition = {"run_at": F.col("valid_from"), "sign": 1}
    retraction = {"run_at": F.col("valid_to"), "sign": -1}
    events = build_receipt_versions(staged).select(
        *RECEIPT_VALUES, explode_rows([addition, retraction])
    )
    events = events.filter(F.col("run_at").isNotNull())
    deltas = exact_summary(events, ["run_at", *SUMMARY_KEYS], F.col("sign"))

    group_window = Window.partitionBy(*SUMMARY_KEYS).orderBy("run_at")
    new_totals = {
        metric: F.sum(metric).over(group_window) for metric in SUMMARY_METRICS
    }
    old_totals = {metric: total - F.col(metric) for metric, total in new_totals.items()}
    reported = deltas.withColumns(
        {
            "old": _to_reported_metrics(old_totals),
            "new": _to_reported_metrics(new_totals),
        }
    )

    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    return reported.filter(~old.eqNullSafe(new)).select(
        "run_at",
        *SUMMARY_KEYS,
        action.alias("action"),
        *(old[metric].alias(f"old_{metric}") for metric in SUMMARY_METRICS),
        *(new[metric].alias(f"new_{metric}") for metric in SUMMARY_METRICS),
    )


def _to_reported_metrics(exact_totals: dict[str, Column]) -> Column:
    metrics = (
        truncate_amount(total).alias(metric) for metric, total in exact_totals.items()
    )
    return F.when(exact_totals["stt_count"] > 0, F.struct(*metrics))
