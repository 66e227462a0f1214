"""Forecast each client's daily billing metrics.

The receipt count is the product of the client's recent level, its weekly seasonality and the
probability that it has not churned. Debit and credit are that count times the median amount per
receipt. Forecasts are robust to amounts in the wrong unit and to backlogs booked on a single day.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.summarizing import summarize
from tallyline.schema import SUMMARY_KEYS

# Number of days a client is considered active after each billed day.
ACTIVE_DAYS = 28

# Half-life of the exponential decay used to weight the full history.
HALF_LIFE_DAYS = 21

# Daily counts are capped at this multiple of the client's third-highest count. Clients with only
# a few billed days use their median count instead.
MAX_PEAK = 1.5

# Pseudo-count added to every weekday to dampen the seasonality of low-volume clients.
SEASONALITY_SMOOTHING = 4

# Assumed daily churn probability, and the maximum fraction of days on which a client is billed.
DAILY_CHURN = 0.004
MAX_BILLED_SHARE = 5 / 7


def forecast_clients(receipts: DataFrame, start_date: date, n_days: int) -> DataFrame:
    """Return forecasts and actuals for each active client for `n_days` from `start_date`.

    The model is fitted on all receipts dated strictly before `start_date`.
    """
    end_date = start_date + timedelta(days=n_days - 1)
    day = F.col("date")
    client_params = _fit_clients(
        _with_regular_count(summarize(receipts.filter(day < start_date))), start_date
    )

    count = F.col("level") * F.col("rhythm")[F.weekday(day)] * F.col("still_a_client")
    forecasts = client_params.withColumn(
        "date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
    )
    actuals = summarize(receipts.filter(day.between(start_date, end_date)))
    return forecasts.join(actuals, list(SUMMARY_KEYS), "left").select(
        "client_code",
        "date",
        count.alias("forecast_count"),
        (count * F.col("debit_each")).alias("forecast_debit"),
        (count * F.col("credit_each")).alias("forecast_credit"),
        F.coalesce("stt_count", F.lit(0)).alias("actual_count"),
        F.coalesce("debit", F.lit(0)).alias("actual_debit"),
        F.coalesce("credit", F.lit(0)).alias("actual_credit"),
    )


def _with_regular_count(daily: DataFrame) -> DataFrame:
    """Add `regular_count`, the daily receipt count with outliers capped."""
    count = F.col("stt_count")
    client_window = Window.partitionBy("client_code")
    ordered_window = client_window.orderBy(count.desc())
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    typical_peak = F.greatest(
        F.nth_value(count, 3).over(full_window), F.median(count).over(client_window)
    )
    return daily.withColumn(
        "regular_count", F.least(count, F.ceil(MAX_PEAK * typical_peak))
    )


def _fit_clients(daily: DataFrame, start_date: date) -> DataFrame:
    """Aggregate each active client's billed days into one row of forecast parameters."""
    count = F.col("regular_count")
    age = F.col("age")
    active_days = F.col("active_days")
    total_count = F.sum(count)
    inactive_days = F.min(age)
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)

    # Count only active days as observed, so an isolated old date cannot dilute a new client's rate.
    next_age = F.lag(age, 1, -1).over(Window.partitionBy("client_code").orderBy(age))
    daily = daily.withColumn("age", F.datediff(F.lit(start_date), "date") - 1)
    daily = daily.withColumn("active_days", F.least(age - next_age, F.lit(ACTIVE_DAYS)))
    observed_days = F.sum(active_days)
    weighted_days = F.sum(
        F.pow(decay, age + 1 - active_days) - F.pow(decay, age + 1)
    ) / (1 - decay)
    # Assume an unobserved period before a client's first receipt, longer for low-volume clients.
    unobserved_days = ACTIVE_DAYS / total_count + 7 / F.pow(F.count("*"), 2)
    billed_share = F.least(
        F.count("*") / (observed_days + unobserved_days), F.lit(MAX_BILLED_SHARE)
    )
    p_gap_if_retained = F.pow(1 - billed_share, inactive_days)

    def weekday_factor(weekday: int) -> Column:
        weekday_count = F.sum(F.when(F.weekday("date") == weekday, count).otherwise(0))
        factor = (weekday_count + SEASONALITY_SMOOTHING) / (
            total_count / 7 + SEASONALITY_SMOOTHING
        )
        # Shrink toward 1, since estimating seasonality takes about two weeks of history.
        return 1 + (factor - 1) * F.least(weighted_days / 14, F.lit(1))

    def weighted_median_amount(side: str) -> Column:
        weight = F.ceil(count * F.pow(decay, age))
        return F.percentile(F.col(side) / F.col("stt_count"), 0.5, weight)

    client_params = daily.groupBy("client_code").agg(
        (F.sum(count * F.pow(decay, age)) / (weighted_days + unobserved_days)).alias(
            "level"
        ),
        F.array(*map(weekday_factor, range(7))).alias("rhythm"),
        (p_gap_if_retained / (p_gap_if_retained + DAILY_CHURN * inactive_days)).alias(
            "still_a_client"
        ),
        weighted_median_amount("debit").alias("debit_each"),
        weighted_median_amount("credit").alias("credit_each"),
        inactive_days.alias("silent_days"),
    )
    return client_params.filter(F.col("silent_days") < ACTIVE_DAYS)
