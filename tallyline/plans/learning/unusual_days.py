"""Detect report rows that deviate from their client's baseline.

Baselines use medians, so they are robust to the anomalies being detected. The count is compared
with the client's median count for that weekday. Debit and credit are compared with the expected
total for the day's receipt count, which distinguishes pricing errors from high volume.

Windows are partitioned by client over daily rows, so the date range bounds the partition size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.money import exact_sum, is_credit, is_debit, truncate_amount
from tallyline.functions.text import matching_condition_names
from tallyline.schema import SUMMARY_METRICS, SUMMARY_KEYS

# Minimum number of billed days for a client baseline and for a weekday-specific baseline.
MIN_DAYS = 10
MIN_SAME_WEEKDAYS = 4

# Relative change in a day's average price that is tolerated even for clients with no variance.
PRICE_DRIFT = 0.1

# Converts a median absolute deviation (MAD) to a standard deviation, assuming normality.
_MAD_SCALE_FACTOR = 1.4826


def find_anomalous_days(receipts: DataFrame, min_score: float) -> DataFrame:
    """Return summary rows where any metric's absolute robust z-score exceeds `min_score`.

    `unusual_figures` lists those metrics, and `score` is the largest absolute z-score.
    """
    daily = receipts.groupBy(*SUMMARY_KEYS).agg(
        F.count("*").alias("stt_count"),
        F.count_if(is_debit()).alias("n_debit"),
        F.count_if(is_credit()).alias("n_credit"),
        truncate_amount(exact_sum("amount", is_debit())).alias("debit"),
        truncate_amount(exact_sum("amount", is_credit())).alias("credit"),
    )
    scored = _score_counts(_score_side(_score_side(daily, "debit"), "credit"))
    scores = {metric: F.abs(f"{metric}_score") for metric in SUMMARY_METRICS}
    return scored.select(
        *SUMMARY_KEYS,
        *SUMMARY_METRICS,
        "expected_count",
        "expected_debit",
        "expected_credit",
        matching_condition_names(
            {metric: score > min_score for metric, score in scores.items()}
        ).alias("unusual_figures"),
        F.greatest(*scores.values()).alias("score"),
    ).filter(F.col("score") > min_score)


def _score_counts(daily: DataFrame) -> DataFrame:
    count = F.col("stt_count")
    weekday_window = Window.partitionBy("client_code", F.weekday("date"))
    has_weekday_baseline = F.count("*").over(weekday_window) >= MIN_SAME_WEEKDAYS
    expected = F.when(has_weekday_baseline, F.median(count).over(weekday_window))
    daily = daily.withColumn(
        "expected_count", expected.otherwise(_client_median(count))
    )
    # Variance-stabilizing transform: Poisson counts get roughly unit variance at any client volume.
    residual = 2 * (F.sqrt(count) - F.sqrt("expected_count"))
    stddev = _client_robust_stddev(residual)
    return daily.withColumn(
        "stt_count_score", residual / F.when(stddev < 1, 1).otherwise(stddev)
    )


def _score_side(daily: DataFrame, side: str) -> DataFrame:
    n_receipts = F.col(f"n_{side}")
    # asinh acts like a log transform but is also defined for zero and negative totals.
    price = F.asinh(F.try_divide(side, n_receipts))
    daily = daily.withColumn("usual_price", _client_median(price))
    residual = price - F.col("usual_price")
    per_receipt_stddev = _client_robust_stddev(residual * F.sqrt(n_receipts))
    stddev = F.hypot(
        F.try_divide(per_receipt_stddev, F.sqrt(n_receipts)), F.lit(PRICE_DRIFT)
    )
    return daily.withColumns(
        {
            f"expected_{side}": n_receipts * F.sinh("usual_price"),
            f"{side}_score": residual / stddev,
        }
    )


def _client_median(value: Column) -> Column:
    client_window = Window.partitionBy("client_code")
    return F.when(
        F.count(value).over(client_window) >= MIN_DAYS,
        F.median(value).over(client_window),
    )


def _client_robust_stddev(residual: Column) -> Column:
    return _MAD_SCALE_FACTOR * _client_median(F.abs(residual))
