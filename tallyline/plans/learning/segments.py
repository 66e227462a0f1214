"""Segment clients by their billing patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.money import is_debit
from tallyline.storage import materialize

FEATURES = ("log_receipts", "log_amount", "debit_share", "weekend_share")

# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-10


def cluster_clients(
    receipts: DataFrame, n_segments: int, min_receipts: int
) -> DataFrame:
    """Return the features and zero-based k-means `segment` of each client with enough receipts."""
    profiles = receipts.groupBy("client_code").agg(
        F.count("*").alias("n_receipts"),
        F.log(F.count("*")).alias("log_receipts"),
        F.avg(F.log1p(F.abs("amount"))).alias("log_amount"),
        F.avg(is_debit().cast("int")).alias("debit_share"),
        F.avg((F.weekday("date") >= 5).cast("int")).alias("weekend_share"),
    )
    profiles = materialize(
        profiles.filter(F.col("n_receipts") >= min_receipts).drop("n_receipts")
    )
    feature_stats = profiles.agg(
        *(F.struct(F.avg(f), F.stddev_pop(f)) for f in FEATURES)
    ).first()
    scaled_features = [
        _standardize(feature, mean, stddev)
        for feature, (mean, stddev) in zip(FEATURES, feature_stats)
        if stddev is not None and stddev > _MIN_STDDEV
    ]
    if not scaled_features:
        return profiles.withColumn("segment", F.lit(0))

    assembled = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    k_means = KMeans(
        k=n_segments, seed=0, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return k_means.fit(assembled).transform(assembled).drop("features")


def _standardize(feature: str, mean: float, stddev: float) -> Column:
    return (F.col(feature) - mean) / stddev
