"""Entry points for table maintenance. Jobs modify working copies, never the data folder."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import timestamp_literal
from tallyline.operators.merging import arrival_order, winners_by_priority
from tallyline.operators.summarizing import summarize
from tallyline.plans.billing.book import Book
from tallyline.plans.upkeep.closing import close_period
from tallyline.plans.upkeep.staging import (
    compact,
    check_load_price_levels,
    roll_back_load,
)
from tallyline.plans.upkeep.summaries import (
    apply_corrections,
    backfill,
    find_stale_days,
)
from tallyline.schema import OVERRIDE, RECEIPT_FIELDS, SUMMARY_SCHEMA
from tallyline.sources.dataset import LEDGER_TABLE, STAGED_TABLES, Dataset
from tallyline.sources.ledger import Ledger
from tallyline.sources.tables import Load, Table
from tallyline.storage import resolve_work_folder


def compact_staging(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate both staging tables to the latest row per receipt and return the retained rows."""
    book = Book(spark, resolve_work_folder(spark, work_dir)).create_tables(
        Dataset(spark, data_dir)
    )
    return compact(book).select(
        "feed", *RECEIPT_FIELDS, "seq", "staged_at", "rows_removed"
    )


def detect_faulty_loads(
    spark: SparkSession, data_dir: str, *, max_factor: float = 5.0
) -> DataFrame:
    """Flag nightly loads with systematically anomalous amounts as rollback candidates."""
    return check_load_price_levels(Dataset(spark, data_dir).staged(), max_factor)


def roll_back_run(
    spark: SparkSession,
    data_dir: str,
    *,
    staged_on: date = date(2024, 3, 11),
    work_dir: str | None = None,
) -> DataFrame:
    """Roll back the overrides staged on the given day and return the affected receipts."""
    book = Book(spark, resolve_work_folder(spark, work_dir)).create_tables(
        Dataset(spark, data_dir)
    )
    return roll_back_load(book, OVERRIDE, staged_on)


def upsert_ledger(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert the staged overrides into the ledger and return each receipt with the action taken."""
    data = Dataset(spark, data_dir)
    ledger = _create_ledger_copy(data, resolve_work_folder(spark, work_dir))
    ledger.upsert(data.staged(OVERRIDE), "seq")
    return ledger.with_actions()


def close_billing_period(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_off: date = date(2024, 3, 1),
    work_dir: str | None = None,
) -> DataFrame:
    """Move receipts billed before `cut_off` from staging into the ledger without changing any bill.

    Returns the resulting rows of the ledger and both staging tables, tagged with their `source`.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_work_folder(spark, work_dir)
    book = Book(spark, folder).create_tables(data)
    ledger = _create_ledger_copy(data, folder)
    close_period(book, ledger, cut_off)
    combined = ledger.read().withColumn("source", F.lit(LEDGER_TABLE))
    for feed, staging in book.staging.items():
        staged = staging.read().withColumn("source", F.lit(STAGED_TABLES[feed]))
        combined = combined.unionByName(staged, allowMissingColumns=True)
    return combined.select("source", *RECEIPT_FIELDS, "seq", "staged_at")


def incremental_summary_refresh(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Apply the override feed to the ledger and refresh only the summary rows that it affects."""
    data = Dataset(spark, data_dir)
    folder = resolve_work_folder(spark, work_dir)
    ledger = _create_ledger_copy(data, folder)
    summary = Table(
        spark, f"{folder}/ledger-summary", SUMMARY_SCHEMA, partition_by=F.col("date")
    )
    return apply_corrections(ledger, summary.create(), data.cleaned_lines(OVERRIDE))


def stale_billing_days(
    spark: SparkSession, data_dir: str, *, published_at: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """List the days in a published summary that need a backfill due to late-arriving data.

    The published summary is built from rows staged before `published_at` and covers earlier days.
    """
    staged = Dataset(spark, data_dir).staged()
    current_summary = summarize(winners_by_priority(staged, *arrival_order(staged)))
    stale_days = find_stale_days(
        _summarize_before(staged, published_at), current_summary
    )
    return stale_days.filter(F.col("date") < published_at.date())


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2024, 2, 15),
    last: date = date(2024, 2, 29),
    published_at: datetime = datetime(2024, 3, 1),
    work_dir: str | None = None,
) -> DataFrame:
    """Backfill a date range in a published summary and return the full summary.

    If no summary is stored yet, it is first built from the rows staged before `published_at`.
    """
    staged = Dataset(spark, data_dir).staged()
    location = f"{resolve_work_folder(spark, work_dir)}/summary-by-date"
    summary = Table(
        spark, location, SUMMARY_SCHEMA, partition_by=F.col("date")
    ).create()
    summary.replace(_summarize_before(staged, published_at), Load("first-build"))
    backfill(summary, staged, first, last, *arrival_order(staged))
    return summary.read()


def _summarize_before(staged: DataFrame, published_at: datetime) -> DataFrame:
    snapshot = staged.filter(F.col("staged_at") < timestamp_literal(published_at))
    return summarize(winners_by_priority(snapshot, *arrival_order(staged)))


def _create_ledger_copy(data: Dataset, folder: str) -> Ledger:
    return Ledger(data.spark, folder, data.source_for_copy(LEDGER_TABLE))
