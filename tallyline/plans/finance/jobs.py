"""Entry points for statements and management reports over the ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.summarizing import summarize
from tallyline.plans.finance import balances, totals
from tallyline.sources.dataset import Dataset
from tallyline.sources.exports import read_csv, write_csv
from tallyline.storage import resolve_work_folder


def monthly_client_statements(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write each client's monthly statements as CSV partitioned by month, and read them back."""
    statements_df = balances.build_monthly_statements(_daily_summary(spark, data_dir))
    output_dir = f"{resolve_work_folder(spark, work_dir)}/statements"
    write_csv(
        statements_df.hint("rebalance", F.col("month")),
        output_dir,
        partition_by=["month"],
    )
    return read_csv(spark, output_dir, statements_df.schema.toDDL()).select(
        *statements_df.columns
    )


def daily_client_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2023, 12, 1),
    last: date = date(2024, 1, 31),
) -> DataFrame:
    """Compute each client's daily balance and rolling 7-day totals, including unbilled days."""
    return balances.compute_daily_balances(_daily_summary(spark, data_dir), first, last)


def receivables_aging(
    spark: SparkSession, data_dir: str, *, as_of: date = date(2024, 1, 31)
) -> DataFrame:
    """Bucket each client's receivables by age, with credit settling the oldest debit first."""
    return balances.compute_aged_balances(_daily_summary(spark, data_dir), as_of)


def billing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add subtotals by day, month and client, and a grand total, to the daily report."""
    return totals.compute_subtotals(_daily_summary(spark, data_dir))


def top_clients_by_month(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Rank each month's top clients by debit and by credit."""
    return totals.rank_top_clients(_daily_summary(spark, data_dir), places)


def monthly_debit_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the month-over-month change in debit by client activity."""
    return totals.compute_debit_movement(_daily_summary(spark, data_dir))


def unreported_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the amounts excluded from the report due to truncation and unknown client types."""
    return totals.reconcile_ledger_to_report(Dataset(spark, data_dir).ledger())


def _daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize(Dataset(spark, data_dir).ledger())
