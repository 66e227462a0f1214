"""Predict the probability that a base receipt will be overridden."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.money import is_debit
from tallyline.operators.joins import look_up
from tallyline.operators.merging import arrival_order, pair_feeds
from tallyline.storage import materialize

# Pseudo-count, in receipts, for smoothing a client's correction rate toward the global rate.
PRIOR_WEIGHT = 10

FEATURES = ("relative_size", "relative_debit")


def score_correction_risk(staged: DataFrame, train_until: date) -> DataFrame:
    """Return `risk` and the `overridden` label for base receipts dated on or after `train_until`.

    Fits a logistic regression on earlier receipts, with the log odds of the client's correction
    rate as an offset. Features compare a receipt's amount and debit flag with the client's means.
    """
    receipts = (
        pair_feeds(staged)
        .filter(F.col("base").isNotNull())
        .select("stt", "base.*", F.col("override").isNotNull().alias("overridden"))
        .withColumns(
            {"size": F.log(F.abs("amount")), "debit": is_debit().cast("double")}
        )
    )
    receipts = materialize(
        receipts.drop(*arrival_order(staged), "client_type", "amount")
    )
    training = receipts.filter(F.col("date") < train_until)

    n_overridden = F.count_if("overridden")
    n_receipts = F.count("*")
    n_positive, n_total = training.agg(n_overridden, n_receipts).first()
    global_rate = (n_positive + 1) / (n_total + 2)
    client_stats = training.groupBy("client_code").agg(
        (
            (n_overridden + PRIOR_WEIGHT * global_rate) / (n_receipts + PRIOR_WEIGHT)
        ).alias("rate"),
        F.avg("size").alias("usual_size"),
        F.avg("debit").alias("debit_share"),
    )
    client_stats = materialize(client_stats)

    log_odds = F.col("client_log_odds")
    if 0 < n_positive < n_total:
        log_odds += _fit_adjustment(_with_features(training, client_stats, global_rate))
    scored = _with_features(
        receipts.filter(F.col("date") >= train_until), client_stats, global_rate
    )
    return scored.select(
        "stt", "overridden", (1 / (1 + F.exp(-log_odds))).alias("risk")
    )


def _with_features(
    receipts: DataFrame, client_stats: DataFrame, global_rate: float
) -> DataFrame:
    rate = F.coalesce("rate", F.lit(global_rate))
    features = {
        "client_log_odds": F.log(rate / (1 - rate)),
        # Bound with tanh so a few wrong-unit outliers cannot pull the coefficient toward zero.
        "relative_size": F.tanh(F.col("size") - F.col("usual_size")),
        "relative_debit": F.col("debit") - F.col("debit_share"),
    }
    joined = look_up(receipts, client_stats, ["client_code"], "left")
    return joined.withColumns(features).fillna(0.0, list(FEATURES))


def _fit_adjustment(training: DataFrame) -> Column:
    """Fit the adjustment to a client's log odds and return it as a column expression."""
    # Bin receipts by rounded inputs so the solver iterates over a table of bounded size.
    bin_keys = (F.round(name, 1).alias(name) for name in ("client_log_odds", *FEATURES))
    binned = training.groupBy(*bin_keys).agg(
        F.avg(F.col("overridden").cast("double")).alias("label"),
        F.count("*").alias("weight"),
    )
    binned = materialize(binned).withColumn(
        "features", array_to_vector(F.array(*FEATURES))
    )
    model = GeneralizedLinearRegression(
        family="binomial",
        offsetCol="client_log_odds",
        weightCol="weight",
        regParam=1e-3,
        tol=1e-3,
    ).fit(binned)
    terms = (
        float(coef) * F.col(name) for coef, name in zip(model.coefficients, FEATURES)
    )
    return sum(terms, F.lit(model.intercept))
