"""Entry points for the feed data quality jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyline.plans.quality import rejections, senders
from tallyline.sources.dataset import Dataset
from tallyline.sources.tables import Table
from tallyline.storage import resolve_work_folder

# Date formats that senders use by mistake. The first two match padded ISO dates.
SENDER_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyyMMdd",
    "dd/MM/yyyy",
    "MM/dd/yyyy",
)


def stage_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts and amounts by outcome: rejected, superseded, overridden or billed."""
    return rejections.compute_control_totals(Dataset(spark, data_dir).inspected_lines())


def quarantine_rejected_lines(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected lines with their raw values and reason, so that senders can fix them."""
    location = f"{resolve_work_folder(spark, work_dir)}/quarantine"
    quarantine = Table(spark, location, rejections.QUARANTINE_SCHEMA).create()
    rejected = rejections.get_rejected_lines(Dataset(spark, data_dir).inspected_lines())
    return quarantine.replace(rejected).rows


def recover_foreign_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    date_formats: Sequence[str] = SENDER_DATE_FORMATS,
) -> DataFrame:
    """Suggest a billing date for the lines that were rejected only for their date format."""
    return rejections.reparse_rejected_dates(
        Dataset(spark, data_dir).inspected_lines(), date_formats
    )


def zeroed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lines whose malformed amount was coerced to zero, and whether that zero is billed."""
    return rejections.get_zeroed_lines(Dataset(spark, data_dir).inspected_lines())


def lost_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the receipts still billed at base values because all their overrides were rejected."""
    return rejections.find_receipts_with_rejected_overrides(
        Dataset(spark, data_dir).inspected_lines()
    )


def unbilled_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the receipts that had every line rejected and do not appear in billing history."""
    dataset = Dataset(spark, data_dir)
    return rejections.find_unbilled_receipts(
        dataset.inspected_lines(), dataset.known_numbers()
    )


def delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each delivery by its rejected lines, zeroed amounts and unknown types."""
    return senders.score_deliveries(Dataset(spark, data_dir).inspected_lines())


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full or partial duplicates of earlier deliveries before they inflate staging."""
    return senders.find_duplicate_deliveries(Dataset(spark, data_dir).raw_lines())


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the five raw fields of both feeds."""
    return senders.profile_fields(Dataset(spark, data_dir).raw_lines())


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag from billing date to arrival, to decide how long to wait for late data."""
    return senders.compute_lag_distribution(Dataset(spark, data_dir).cleaned_lines())


def feed_outages(
    spark: SparkSession, data_dir: str, *, min_hours: int = 12
) -> DataFrame:
    """List the periods in which a feed delivered no lines, which may indicate data loss."""
    return senders.find_delivery_gaps(Dataset(spark, data_dir).raw_lines(), min_hours)
