"""Incremental refreshes and backfills of stored summary tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.rows import explode_rows
from tallyline.operators.joins import prefilter_by_keys
from tallyline.operators.merging import filter_top_priority_versions
from tallyline.operators.summarizing import summary_aggregates, summarize
from tallyline.schema import SUMMARY_METRICS, SUMMARY_KEYS
from tallyline.sources.ledger import Ledger
from tallyline.sources.tables import Load, Table
from tallyline.storage import materialize


def apply_corrections(
    ledger: Ledger, summary: Table, corrections: DataFrame
) -> DataFrame:
    """Upsert cleaned lines into the ledger and refresh the summary rows for their old and new keys.

    The summary is partitioned by date, and only affected partitions are rewritten. Any refresh
    left incomplete by an earlier call is finished first. Returns the summary, with `touched`
    marking the refreshed rows.
    """
    _refresh_summary(summary, ledger)
    ledger.upsert(corrections, "line_id")
    _refresh_summary(summary, ledger)
    affected_groups = _get_affected_groups(ledger).withColumn("touched", F.lit(True))
    return (
        summary.read()
        .join(affected_groups, list(SUMMARY_KEYS), "left")
        .fillna({"touched": False})
    )


def find_stale_days(published: DataFrame, current: DataFrame) -> DataFrame:
    """Find the days on which two summaries differ, with the `n_clients` affected and net changes."""
    negated = published.withColumns(
        {metric: -F.col(metric) for metric in SUMMARY_METRICS}
    )
    deltas = (
        current.unionByName(negated).groupBy(*SUMMARY_KEYS).agg(*summary_aggregates())
    )
    nonzero_deltas = deltas.filter("stt_count != 0 or debit != 0 or credit != 0")
    return nonzero_deltas.groupBy("date").agg(
        F.count("*").alias("n_clients"),
        *(F.sum(metric).alias(f"{metric}_change") for metric in SUMMARY_METRICS),
    )


def backfill(
    summary: Table,
    staged: DataFrame,
    start_date: date,
    end_date: date,
    *arrival_cols: str,
) -> int:
    """Rebuild the summary's date partitions from `start_date` to `end_date`, inclusive.

    Other partitions are neither read nor rewritten. Returns the number of rows written.
    """
    receipts = filter_top_priority_versions(
        staged, F.col("date").between(start_date, end_date), *arrival_cols
    )
    partitions = {
        str(date.fromordinal(day))
        for day in range(start_date.toordinal(), end_date.toordinal() + 1)
    }
    return summary.replace_partitions(summarize(receipts), partitions).n_rows


def _refresh_summary(summary: Table, ledger: Ledger) -> None:
    """Refresh the summary to the ledger's version, incrementally if it is only one upsert behind."""
    load = Load("ledger", ledger.version())
    if summary.holds(load):
        return
    if not summary.holds(Load("ledger", load.number - 1)):
        summary.replace(summarize(ledger.read()), load)
        return
    join_keys = list(SUMMARY_KEYS)
    affected_groups = materialize(_get_affected_groups(ledger))
    # There is at most one value per day, so this set is safe to collect to the driver.
    partitions = set(
        affected_groups.agg(F.collect_set(F.col("date").cast("string"))).first()[0]
    )
    refreshed = summarize(prefilter_by_keys(ledger.read(), affected_groups)).join(
        affected_groups, join_keys, "left_semi"
    )
    unchanged = summary.read(partitions).join(affected_groups, join_keys, "left_anti")
    summary.replace_partitions(refreshed.unionByName(unchanged), partitions, load)


def _get_affected_groups(ledger: Ledger) -> DataFrame:
    """Return the distinct old and new summary keys of the receipts in the latest upsert."""
    new_keys = {key: F.col(key) for key in SUMMARY_KEYS}
    old_keys = {key: F.coalesce(f"displaced.{key}", key) for key in SUMMARY_KEYS}
    return ledger.latest_changes().select(explode_rows([new_keys, old_keys])).distinct()
