"""Detect amount outliers per client and type using the median absolute deviation (MAD).

Medians are exact. Groups of up to `max_collected_rows` receipts are collected into a single array.
Larger groups, such as a dominant client's, stay distributed and require several passes.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.money import is_debit_or_credit
from tallyline.functions.rows import with_pushdown_barrier
from tallyline.operators.groups import transform_by_group_size
from tallyline.operators.joins import look_up
from tallyline.operators.ordering import exact_medians
from tallyline.schema import RECEIPT_FIELDS
from tallyline.storage import materialize

GROUP_KEYS = ("client_code", "client_type")

# Maximum number of amounts collected into one array, which limits it to a few megabytes.
MAX_COLLECTED_ROWS = 500_000


def find_mad_outliers(
    receipts: DataFrame,
    min_receipts: int,
    max_mads: int,
    max_collected_rows: int = MAX_COLLECTED_ROWS,
) -> DataFrame:
    """Find receipts more than `max_mads` median absolute deviations from their group's median."""
    debits_and_credits = receipts.filter(is_debit_or_credit())
    group_stats = transform_by_group_size(
        debits_and_credits.select(*GROUP_KEYS, "amount", "stt"),
        GROUP_KEYS,
        max_collected_rows,
        small=_compute_medians_in_memory,
        large=_compute_medians_distributed,
    )
    deviation = F.col("amount") - F.col("median_amount")
    mad = F.col("mad")
    eligible_groups = materialize(
        group_stats.filter((F.col("n_rows") >= min_receipts) & (mad > 0))
    )
    outliers = look_up(debits_and_credits, eligible_groups, GROUP_KEYS).filter(
        F.abs(deviation) > mad * max_mads
    )
    return outliers.select(
        *RECEIPT_FIELDS,
        F.col("median_amount").cast("double"),
        mad.cast("double"),
        (deviation.cast("double") / mad.cast("double")).alias("score"),
    )


def _compute_medians_in_memory(amounts: DataFrame) -> DataFrame:
    def compute_median(sorted_array_col: str) -> Column:
        midpoint = (F.col("n_rows") / 2).cast("int")
        lower = F.element_at(sorted_array_col, -midpoint - 1)
        upper = F.element_at(sorted_array_col, midpoint + 1)
        return (lower + upper) * Decimal("0.5")

    abs_deviations = F.transform(
        "amounts", lambda amount: F.abs(amount - F.col("median_amount"))
    )
    return (
        amounts.groupBy(*GROUP_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            F.sort_array(F.collect_list("amount")).alias("amounts"),
        )
        .withColumn("median_amount", with_pushdown_barrier(compute_median("amounts")))
        .withColumn("distances", with_pushdown_barrier(F.sort_array(abs_deviations)))
        .select(
            *GROUP_KEYS,
            "n_rows",
            "median_amount",
            compute_median("distances").alias("mad"),
        )
    )


def _compute_medians_distributed(amounts: DataFrame) -> DataFrame:
    medians = exact_medians(amounts, GROUP_KEYS, "amount", "stt")
    medians = materialize(medians.withColumnRenamed("median", "median_amount"))
    abs_deviation = F.abs(F.col("amount") - F.col("median_amount"))
    deviations = look_up(amounts, medians, GROUP_KEYS).withColumn(
        "distance", abs_deviation
    )
    mads = exact_medians(deviations, GROUP_KEYS, "distance", "stt")
    return medians.join(
        mads.select(*GROUP_KEYS, F.col("median").alias("mad")), list(GROUP_KEYS)
    )
