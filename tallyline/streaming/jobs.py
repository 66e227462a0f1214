"""Entry points that stream all available feed data from a data folder and return the result.

When rerun with the same `work_dir`, a job resumes from its checkpoint and reads only new files.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans.billing.book import Book
from tallyline.schema import BASE, FEEDS, OVERRIDE, RECEIPT_FIELDS
from tallyline.session import run_concurrently
from tallyline.sources.archive import extract_archived_file_id, restore_deliveries
from tallyline.sources.dataset import FEED_TABLES, LEDGER_TABLE, Dataset
from tallyline.storage import resolve_work_folder
from tallyline.streaming.base import stream_defaults
from tallyline.streaming.corrections import CorrectionMatcher
from tallyline.streaming.intake import VersionDeduplicator, FileStaging, LateLineRouter
from tallyline.streaming.ledger import LiveLedger, LiveSummary
from tallyline.streaming.monitoring import ClientInactivityMonitor, FeedHealthMonitor
from tallyline.streaming.sources import stream_files, stream_lines


def stream_files_to_staging(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Restore the archived deliveries to a watched folder, and stage each file exactly once."""
    folder = resolve_work_folder(spark, work_dir)
    inboxes = restore_deliveries(Dataset(spark, data_dir).archive(), f"{folder}/inbox")
    book = Book(spark, folder, feeds=inboxes)
    staging_jobs = [
        partial(
            FileStaging(book, feed, inbox, numbered=True).catch_up,
            stream_files(spark, inbox),
        )
        for feed, inbox in inboxes.items()
    ]
    with stream_defaults(spark):
        run_concurrently(spark, *staging_jobs)
    file_id = extract_archived_file_id(F.col("path")).alias("file_id")
    return book.staged().select(
        file_id, F.col("seq").alias("record_no"), "feed", *RECEIPT_FIELDS
    )


def stream_drop_resent_lines(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate resent lines, emitting each distinct receipt version once per feed."""
    job = VersionDeduplicator(
        spark, f"{resolve_work_folder(spark, work_dir)}/distinct-versions"
    )
    return job.catch_up(_stream_feed_lines(spark, data_dir))


def stream_late_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    grace_days: int = 3,
    work_dir: str | None = None,
) -> DataFrame:
    """Stage on-time lines and return those that arrived after their month closed."""
    job = LateLineRouter(Book(spark, resolve_work_folder(spark, work_dir)), grace_days)
    return job.catch_up(_stream_feed_lines(spark, data_dir))


def stream_upsert_ledger(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert incoming override lines into a copy of the ledger."""
    ledger_path = Dataset(spark, data_dir).source_for_copy(LEDGER_TABLE)
    job = LiveLedger(
        spark, f"{resolve_work_folder(spark, work_dir)}/live-ledger", ledger_path
    )
    return job.catch_up(_stream_feed_lines(spark, data_dir, OVERRIDE))


def stream_billing_summary(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Update the billing summary incrementally, retracting receipts superseded by overrides."""
    job = LiveSummary(spark, f"{resolve_work_folder(spark, work_dir)}/live-summary")
    return job.catch_up(_stream_feed_lines(spark, data_dir))


def stream_match_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    days_before: int = 7,
    days_after: int = 1,
    work_dir: str | None = None,
) -> DataFrame:
    """Match each override to its recent base line, and return the amount change and delay."""
    folder = f"{resolve_work_folder(spark, work_dir)}/corrections"
    job = CorrectionMatcher(
        spark, folder, timedelta(days_before), timedelta(days_after)
    )
    return job.catch_up(_stream_feed_lines(spark, data_dir))


def stream_feed_health(
    spark: SparkSession, data_dir: str, *, hours: int = 6, work_dir: str | None = None
) -> DataFrame:
    """Monitor each feed's volume and rejection rate over sliding windows."""
    job = FeedHealthMonitor(
        spark, f"{resolve_work_folder(spark, work_dir)}/feed-health", hours
    )
    return job.catch_up(_stream_feed_lines(spark, data_dir))


def stream_client_silences(
    spark: SparkSession, data_dir: str, *, hours: int = 72, work_dir: str | None = None
) -> DataFrame:
    """Alert when a client's receipts stop arriving, which may indicate lost deliveries."""
    job = ClientInactivityMonitor(
        spark, f"{resolve_work_folder(spark, work_dir)}/client-silences", hours
    )
    return job.catch_up(_stream_feed_lines(spark, data_dir, BASE))


def _stream_feed_lines(spark: SparkSession, data_dir: str, *feeds: int) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return stream_lines(
        spark, {feed: dataset.path(FEED_TABLES[feed]) for feed in feeds or FEEDS}
    )
