"""Entry points for sketch-based estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.bloom import FILTER_SCHEMA, build_filter, probe_filter
from tallyline.plans.sketches import counts, quantiles
from tallyline.sources.dataset import FEED_TABLES, LEDGER_TABLE, STAGED_TABLES, Dataset
from tallyline.sources.tables import Table
from tallyline.storage import resolve_work_folder


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct receipts and clients in staging per day, per month and overall."""
    return counts.estimate_distinct_by_period(Dataset(spark, data_dir).staged())


def approx_amount_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (1, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate monthly quantiles of the ledger's debit and credit amounts."""
    return quantiles.estimate_monthly_quantiles(
        Dataset(spark, data_dir).ledger(), percents
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find hot keys: dominant clients and placeholder numbers that merge many lines into one receipt."""
    lines = Dataset(spark, data_dir).cleaned_lines()
    return counts.find_frequent_values(lines, ["stt", "client_code"], min_share)


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many receipt numbers each pair of tables shares, to size a merge in advance."""
    dataset = Dataset(spark, data_dir)
    feeds = {table: dataset.cleaned_lines(feed) for feed, table in FEED_TABLES.items()}
    staging = {table: dataset.staged(feed) for feed, table in STAGED_TABLES.items()}
    return counts.estimate_overlaps(feeds | staging | {LEDGER_TABLE: dataset.ledger()})


def approx_already_billed(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Check the feeds' receipt numbers against a Bloom filter of all historical numbers.

    The filter has no false negatives and uses a few bytes per number. It is stored in the
    ``known-numbers`` table, so `probe_filter` can check later deliveries without rereading history.
    """
    dataset = Dataset(spark, data_dir)
    filter_table = Table(
        spark, f"{resolve_work_folder(spark, work_dir)}/known-numbers", FILTER_SCHEMA
    ).create()
    filter_table.replace(build_filter(dataset.known_numbers(), "stt"))
    receipt_numbers = (
        dataset.cleaned_lines().groupBy("stt").agg(F.count("*").alias("n_lines"))
    )
    return probe_filter(receipt_numbers, "stt", filter_table.read(), "maybe_billed")
