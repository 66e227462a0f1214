"""Entry points for audits and disputes."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.merging import arrival_order, filter_top_priority_versions
from tallyline.plans.audit import history, overrides, sampling
from tallyline.schema import DEBIT, RECEIPT_FIELDS
from tallyline.sources.dataset import Dataset

AUDIT_TIMESTAMPS = (
    datetime(2024, 2, 15, 23),
    datetime(2024, 3, 1),
    datetime(2024, 3, 15, 12),
)


def lookup_client_receipts(
    spark: SparkSession,
    data_dir: str,
    *,
    client_code: str = "KR0000417",
    client_type: str = DEBIT,
    first: date = date(2024, 3, 1),
    last: date = date(2024, 3, 15),
) -> DataFrame:
    """Look up the current receipts for a dispute by client, type and date range."""
    dispute_filter = (
        (F.col("client_code") == client_code)
        & (F.col("client_type") == client_type)
        & F.col("date").between(first, last)
    )
    staged_df = Dataset(spark, data_dir).staged()
    return filter_top_priority_versions(
        staged_df, dispute_filter, *arrival_order(staged_df)
    ).select(*RECEIPT_FIELDS, "feed")


def override_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what each override replaced, and its effect on debit and credit."""
    return overrides.find_overridden_receipts(Dataset(spark, data_dir).staged())


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the base and override feeds by day."""
    return overrides.reconcile_feeds(Dataset(spark, data_dir).staged())


def billing_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each billed total into its base total and the moved, repriced and added amounts."""
    return overrides.bridge_totals(Dataset(spark, data_dir).staged())


def conflicting_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """List receipts with conflicting versions where arrival order is the only tiebreaker."""
    return overrides.find_conflicting_receipts(Dataset(spark, data_dir).staged())


def compare_merge_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the report rows that would change when merging by recency instead of priority."""
    return overrides.policy_differences(Dataset(spark, data_dir).cleaned_lines())


def receipt_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each receipt's billed versions and the range of runs in which each was valid."""
    return history.build_receipt_versions(Dataset(spark, data_dir).staged())


def summary_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    moments: Sequence[datetime] = AUDIT_TIMESTAMPS,
) -> DataFrame:
    """Reproduce the billing report as of each given timestamp."""
    return history.summarize_as_of(Dataset(spark, data_dir).staged(), moments)


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every report row that each run added, changed or removed."""
    return history.compute_restatements(Dataset(spark, data_dir).staged())


def monetary_unit_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    start: int = 2_500_000,
    interval: int = 5_000_000,
) -> DataFrame:
    """Draw an audit sample of the ledger, with one hit per `interval` monetary units."""
    return sampling.sample_by_monetary_unit(
        Dataset(spark, data_dir).ledger(), start, interval
    )


def sample_whole_receipts(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Draw a deterministic sample of receipts with all their staged rows, for trial runs."""
    sample_df = sampling.sample_by_receipt_number(
        Dataset(spark, data_dir).staged(), fraction, seed
    )
    return sample_df.select("feed", *RECEIPT_FIELDS, "seq", "staged_at")
