"""Entry points for the models. Each job trains on and scores the data in `data_dir` in one run."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.merging import arrival_order, winners_by_priority
from tallyline.plans.learning import (
    corrections,
    forecast,
    repairs,
    segments,
    unusual_days,
)
from tallyline.schema import BASE
from tallyline.sources.dataset import Dataset


def suggest_missing_type(
    spark: SparkSession, data_dir: str, *, train_until: datetime = datetime(2024, 5, 15)
) -> DataFrame:
    """Suggest debit or credit for the lines that were rejected only for a missing type."""
    return repairs.suggest_types(
        Dataset(spark, data_dir).inspected_lines(), train_until
    )


def estimate_missing_amount(
    spark: SparkSession, data_dir: str, *, train_until: datetime = datetime(2024, 5, 15)
) -> DataFrame:
    """Estimate the amount for lines where it is missing or malformed."""
    return repairs.estimate_amounts(
        Dataset(spark, data_dir).inspected_lines(), train_until
    )


def predict_correction_risk(
    spark: SparkSession, data_dir: str, *, train_until: date = date(2024, 3, 1)
) -> DataFrame:
    """Predict which base receipts will be overridden, so that invoicing can put them on hold."""
    return corrections.score_correction_risk(
        Dataset(spark, data_dir).staged(), train_until
    )


def forecast_client_billing(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2024, 1, 18),
    n_days: int = 14
) -> DataFrame:
    """Forecast each active client's daily receipt count, debit and credit."""
    return forecast.forecast_clients(Dataset(spark, data_dir).ledger(), first, n_days)


def segment_clients(
    spark: SparkSession, data_dir: str, *, n_segments: int = 5, min_receipts: int = 10
) -> DataFrame:
    """Cluster clients by receipt volume, typical amount, debit share and weekend share."""
    return segments.cluster_clients(
        Dataset(spark, data_dir).ledger(), n_segments, min_receipts
    )


def detect_unusual_billing_days(
    spark: SparkSession, data_dir: str, *, min_score: float = 5.0
) -> DataFrame:
    """Flag report rows with an anomalous count, debit or credit before the report is published.

    The report covers both the ledger and staging, with staged rows taking precedence.
    """
    dataset = Dataset(spark, data_dir)
    ledger = dataset.ledger().withColumn("feed", F.lit(BASE - 1))
    versions = dataset.staged().unionByName(ledger, allowMissingColumns=True)
    receipts = winners_by_priority(versions, *arrival_order(versions))
    return unusual_days.find_anomalous_days(receipts, min_score)
