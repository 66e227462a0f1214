"""Entry points for the end-to-end billing run and its individual steps."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.csv_text import first_record
from tallyline.functions.text import null_if_missing
from tallyline.operators.cleaning import clean_lines
from tallyline.operators.columns import describe_headers
from tallyline.operators.merging import winners_by_priority, winners_by_recency
from tallyline.operators.summarizing import (
    summary_aggregates,
    summarize,
    summarize_debit_credit,
    summarize_types,
)
from tallyline.plans.billing.book import FILE_LOG_SCHEMA, Book
from tallyline.plans.billing.recency import merge_files_by_recency, write_recency_report
from tallyline.plans.billing.run import BillingRun
from tallyline.plans.billing.trace import trace_file_lineage
from tallyline.schema import AMOUNT_TYPE, BASE, FEEDS, RECEIPT_FIELDS, SUMMARY_SCHEMA
from tallyline.sources.archive import (
    extract_archived_feed,
    extract_archived_file_id,
    restore_deliveries,
)
from tallyline.sources.dataset import Dataset
from tallyline.sources.deliveries import (
    ALL_EXTRA,
    Deliveries,
    read_deliveries,
    report_rejected_files,
)
from tallyline.sources.exports import (
    read_csv,
    read_numbered_report,
    read_report,
    write_csv,
    write_report,
)
from tallyline.sources.tables import Table
from tallyline.storage import materialize, create_scratch_folder, resolve_work_folder

log = logging.getLogger(__name__)

TIMESTAMPED_FIELDS = ("stt", "billed_at", "client_code", "client_type", "amount")
LATEST_RECEIPT_SCHEMA = (
    "stt string, billed_at timestamp_ntz, client_code string, client_type string, "
    f"amount {AMOUNT_TYPE}, remark string, feed int, line_id bigint"
)


def preview_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the billing summary from the raw feeds in a single query plan, with no writes."""
    return summarize(
        winners_by_priority(Dataset(spark, data_dir).cleaned_lines(), "line_id")
    )


def billing_files_to_report(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Run billing end to end on the archived CSV files and return the sorted report."""
    feed_paths = _restore_archive(spark, data_dir)
    book = Book(spark, resolve_work_folder(spark, work_dir), feeds=feed_paths)
    BillingRun(book, skip_refused=True).run_all(feed_paths, _report_dir(book))
    return read_report(spark, _report_dir(book))


def billing_rerun_on_history(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Append the new feeds to the staging history and rebuild the full report."""
    dataset = Dataset(spark, data_dir)
    book = Book(spark, resolve_work_folder(spark, work_dir)).create_tables(
        history=dataset
    )
    sources = {feed: dataset.raw_lines(feed) for feed in FEEDS}
    BillingRun(book).run_all(sources, _report_dir(book))
    return read_report(spark, _report_dir(book))


def billing_tasks_with_restart(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Simulate an interrupted run, restart it and return its control totals.

    The run is interrupted after a feed's rows are written but before its task is marked complete,
    when a naive retry would stage them twice.
    """
    dataset = Dataset(spark, data_dir)
    book = Book(spark, resolve_work_folder(spark, work_dir))
    sources = {feed: dataset.raw_lines(feed) for feed in FEEDS}

    interrupted_run = BillingRun(book)
    interrupted_run.create_tables()
    interrupted_run.write_feed(BASE, sources[BASE])
    counts = BillingRun(book, interrupted_run.run_id).run_all(
        sources, _report_dir(book)
    )

    totals_df = (
        read_report(spark, _report_dir(book)).agg(*summary_aggregates()).fillna(0)
    )
    metrics_df = totals_df.toDF(
        "report_count", "report_debit", "report_credit"
    ).withColumns(
        {metric: F.lit(value).cast("bigint") for metric, value in counts.items()}
    )
    return metrics_df.unpivot([], metrics_df.columns, "metric", "value")


def billing_recency_report(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write the report using the recency policy.

    Each receipt's latest version is billed, and each report row uses the larger of its debit and
    credit counts.
    """
    receipts_df = winners_by_recency(
        Dataset(spark, data_dir).cleaned_lines(), "line_id"
    )
    return write_recency_report(
        receipts_df, f"{resolve_work_folder(spark, work_dir)}/recency-report"
    )


def recency_report_from_files(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write the recency policy report directly from the archived CSV files."""
    merged = merge_files_by_recency(
        spark, _restore_archive(spark, data_dir), skip_refused=True
    )
    return write_recency_report(
        merged.receipts, f"{resolve_work_folder(spark, work_dir)}/recency-report"
    )


def merge_files_with_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each receipt in the archived files, with all extra columns."""
    merged = merge_files_by_recency(
        spark, _restore_archive(spark, data_dir), skip_refused=True
    )
    file_id = extract_archived_file_id(F.col("path")).alias("file_id")
    return merged.receipts.select(*TIMESTAMPED_FIELDS, "feed", file_id, *ALL_EXTRA)


def trace_files_to_bill(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Run billing on the archived files and return each file's status and billed totals."""
    feed_paths = _restore_archive(spark, data_dir)
    book = Book(spark, resolve_work_folder(spark, work_dir), feeds=feed_paths)
    BillingRun(book, skip_refused=True).run_all(feed_paths, _report_dir(book))
    path = F.col("path")
    in_current_run = F.exists(
        F.lit([*feed_paths.values()]), lambda folder: path.startswith(folder)
    )
    lineage_df = trace_file_lineage(book).filter(in_current_run)
    return lineage_df.select(extract_archived_file_id(path).alias("file_id"), "*").drop(
        "load_no", "path"
    )


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the present, missing and extra columns of each archived file."""
    archive_df = Dataset(spark, data_dir).archive()
    header = first_record(F.col("csv_text")).alias("header")
    return describe_headers(archive_df.select("file_id", header))


def scan_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived files into raw string records, using each file's own header."""
    records_df = _read_archived_deliveries(spark, data_dir).records()
    file_id = extract_archived_file_id(F.col("path")).alias("file_id")
    return records_df.select(file_id, "record_no", *RECEIPT_FIELDS)


def read_and_clean_files(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Read and clean the archived files, keeping the `remark` column.

    The ``file-log`` table records each file's valid row count, or its missing columns if rejected.
    """
    deliveries = _read_archived_deliveries(spark, data_dir)
    records_df, get_rejections = deliveries.records_and_refusals(extra=["remark"])
    cleaned_df = materialize(clean_lines(records_df))
    report_rejected_files(rejections := get_rejections(), skip_refused=True)
    file_log = Table(
        spark, f"{resolve_work_folder(spark, work_dir)}/file-log", FILE_LOG_SCHEMA
    )
    file_log.create().replace(deliveries.report(cleaned_df, rejections))
    return cleaned_df.select(
        extract_archived_file_id(F.col("path")).alias("file_id"),
        "record_no",
        extract_archived_feed(F.col("path")).alias("feed"),
        *TIMESTAMPED_FIELDS,
        "remark",
    )


def file_intake_log(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Stage the archived files and return each file's staged row count or rejection reason."""
    feed_paths = _restore_archive(spark, data_dir)
    book = Book(spark, resolve_work_folder(spark, work_dir), feeds=feed_paths)
    run = BillingRun(book, skip_refused=True)
    run.create_tables()
    run.stage_all(feed_paths)
    file_id = extract_archived_file_id(F.col("path")).alias("file_id")
    return book.logged_files().select(
        file_id, "feed", "accepted", "missing_names", "n_kept"
    )


def clean_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop feed lines with missing values or unparseable dates, and normalise text and types."""
    cleaned_df = Dataset(spark, data_dir).cleaned_lines()
    return cleaned_df.select(
        "feed",
        "line_id",
        "stt",
        "billed_at",
        "date",
        "client_code",
        "client_type",
        "amount",
    )


def stage_feeds(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Append the cleaned feeds to the staging history and return all staged rows."""
    dataset = Dataset(spark, data_dir)
    book = Book(spark, resolve_work_folder(spark, work_dir)).create_tables(
        history=dataset
    )
    run = BillingRun(book)
    run.create_tables()
    run.stage_all({feed: dataset.raw_lines(feed) for feed in FEEDS})
    return book.staged().select("feed", *RECEIPT_FIELDS)


def merge_by_priority(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the merged table from staging, with overrides replacing base rows."""
    book = Book(spark, resolve_work_folder(spark, work_dir)).create_tables(
        Dataset(spark, data_dir)
    )
    log.info("merged %d receipts by priority", book.merge())
    return book.merged.read().select(*RECEIPT_FIELDS, "feed")


def merge_by_recency(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Store the latest version of each receipt across all raw feeds."""
    lines_df = Dataset(spark, data_dir).cleaned_lines()
    lines_df = lines_df.withColumn("remark", null_if_missing("remark"))
    latest_table = Table(
        spark, f"{resolve_work_folder(spark, work_dir)}/newest", LATEST_RECEIPT_SCHEMA
    ).create()
    write_result = latest_table.replace(
        winners_by_recency(lines_df, "line_id", extra=["remark"])
    )
    log.info("merged %d receipts by recency", write_result.n_rows)
    return latest_table.read()


def billing_summary(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the ledger's summary table: receipt count, debit and credit per day and client."""
    summary_table = Table(
        spark, f"{resolve_work_folder(spark, work_dir)}/summary", SUMMARY_SCHEMA
    ).create()
    write_result = summary_table.replace(summarize(Dataset(spark, data_dir).ledger()))
    log.info("wrote %d summary rows", write_result.n_rows)
    return summary_table.read()


def totals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ledger by day, client and type, including the types that billing ignores."""
    return summarize_types(Dataset(spark, data_dir).ledger())


def debit_credit_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the ledger into debit and credit totals and counts per day and client."""
    return summarize_debit_credit(Dataset(spark, data_dir).ledger())


def export_report(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Export the ledger's summary as the sorted CSV report, and return its numbered records."""
    report_dir = f"{resolve_work_folder(spark, work_dir)}/report"
    write_report(summarize(Dataset(spark, data_dir).ledger()), report_dir)
    return read_numbered_report(spark, report_dir)


def export_ledger_csv(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Export the ledger to CSV losslessly and read it back."""
    ledger_df = Dataset(spark, data_dir).ledger()
    output_dir = f"{resolve_work_folder(spark, work_dir)}/ledger-csv"
    write_csv(ledger_df, output_dir)
    return read_csv(spark, output_dir, ledger_df.schema.toDDL())


def _restore_archive(spark: SparkSession, data_dir: str) -> dict[int, str]:
    return restore_deliveries(
        Dataset(spark, data_dir).archive(), create_scratch_folder(spark, "inbox")
    )


def _read_archived_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    return read_deliveries(spark, list(_restore_archive(spark, data_dir).values()))


def _report_dir(book: Book) -> str:
    return f"{book.folder}/report"
