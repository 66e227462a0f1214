"""Entry points for screening receipts and accounts before they are invoiced."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.plans.screening import accounts, amounts, clipping, duplicates
from tallyline.sources.dataset import Dataset


def client_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find separately billed client codes that are likely spelling variants of one account."""
    return accounts.find_client_code_variants(Dataset(spark, data_dir).ledger())


def client_type_conflicts(
    spark: SparkSession,
    data_dir: str,
    *,
    min_receipts: int = 20,
    min_share: float = 0.9
) -> DataFrame:
    """Flag receipts whose type differs from their client's dominant type (debit or credit)."""
    ledger = Dataset(spark, data_dir).ledger()
    return accounts.find_receipts_with_atypical_type(ledger, min_receipts, min_share)


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients whose bills must be reviewed together because receipts moved between them."""
    return accounts.group_linked_accounts(Dataset(spark, data_dir).staged())


def double_billing_suspects(
    spark: SparkSession, data_dir: str, *, within_days: int = 1
) -> DataFrame:
    """Flag receipts that duplicate another's client, type and amount under a different number."""
    return duplicates.find_duplicate_charges(
        Dataset(spark, data_dir).ledger(), within_days
    )


def mistyped_receipt_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overrides whose number is one edit from the base receipt's, causing double billing."""
    return duplicates.find_mistyped_overrides(Dataset(spark, data_dir).cleaned_lines())


def amount_outliers(
    spark: SparkSession, data_dir: str, *, min_receipts: int = 20, max_mads: int = 10
) -> DataFrame:
    """Flag amounts that are outliers for their client and type, such as those in the wrong unit."""
    return amounts.find_mad_outliers(
        Dataset(spark, data_dir).ledger(), min_receipts, max_mads
    )


def clipped_amount_baseline(
    spark: SparkSession, data_dir: str, *, max_deviations: float = 3.5
) -> DataFrame:
    """Compute each client's sigma-clipped mean and standard deviation for validating new lines."""
    return clipping.compute_clipped_baselines(
        Dataset(spark, data_dir).ledger(), max_deviations
    )
