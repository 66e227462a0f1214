"""Approximate amount quantiles, computed without sorting or shuffling the receipts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.dates import truncate_to_month
from tallyline.functions.money import is_debit_or_credit
from tallyline.operators.joins import look_up
from tallyline.plans.sketches.fan_in import with_merge_group
from tallyline.storage import materialize

GROUP_KEYS = ("month", "client_type")

# KLL sketch size. Gives a rank error below 0.04% of the group size with 99% confidence.
SKETCH_SIZE = 8192


def estimate_monthly_quantiles(
    receipts: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return an observed amount close to each percentile (`pct`), per month and client type.

    Spark's sketch uses doubles, which cannot represent every amount exactly. A second scan recovers
    the exact amounts matching the estimates and counts the receipts between them. Each percentile
    is then assigned the candidate amount with the nearest true rank.
    """
    amount = F.col("amount")
    estimates = F.col("estimates")
    amount_double = amount.cast("double")
    amounts = receipts.filter(is_debit_or_credit()).withColumn(
        "month", truncate_to_month("date")
    )
    group_estimates = materialize(
        _estimate_quantiles(amounts.select(*GROUP_KEYS, amount_double), percentiles)
    )

    bucket = sum(
        (estimates[n] < amount_double).cast("int") for n in range(len(percentiles))
    ).alias("band")
    candidate = F.when(F.array_contains(estimates, amount_double), amount).alias(
        "candidate"
    )
    bucket_counts = (
        look_up(amounts, group_estimates, GROUP_KEYS)
        .groupBy(*GROUP_KEYS, bucket, candidate)
        .count()
    )

    window = Window.partitionBy(*GROUP_KEYS)
    ranked = bucket_counts.withColumns(
        {
            "last": F.sum("count").over(window.orderBy("band", "candidate")),
            "stt_count": F.sum("count").over(window),
        }
    )
    target_rank = F.col("pct") * F.col("stt_count") / 100
    first_rank = F.col("last") - F.col("count") + 1
    rank_error = F.greatest(first_rank - target_rank, target_rank - F.col("last"))
    return (
        ranked.filter(F.col("candidate").isNotNull())
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .groupBy(*GROUP_KEYS, "pct", "stt_count")
        .agg(
            F.min(F.struct(rank_error, "candidate"))["candidate"].alias("approx_amount")
        )
    )


def _estimate_quantiles(amounts: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    sketch = F.kll_sketch_agg_double("amount", SKETCH_SIZE).alias("sketch")
    partial_sketches = (
        with_merge_group(amounts).groupBy(*GROUP_KEYS, "merge_group").agg(sketch)
    )
    ranks = F.lit([pct / 100 for pct in percentiles])
    estimates = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch"), ranks
    )
    return partial_sketches.groupBy(*GROUP_KEYS).agg(estimates.alias("estimates"))
