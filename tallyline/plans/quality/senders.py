"""Quality, frequency and latency metrics for sender deliveries."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.money import is_debit_or_credit
from tallyline.functions.rows import explode_rows
from tallyline.functions.text import null_if_missing, strip
from tallyline.operators.cleaning import BAD_DATE, INCOMPLETE, is_valid_line
from tallyline.operators.joins import SAMPLE_FRACTION, look_up
from tallyline.schema import FEEDS, RECEIPT_FIELDS, RECEIPT_VALUES
from tallyline.session import compute_task_count
from tallyline.storage import materialize

DELIVERY_KEYS = ("feed", "batch_id")
CONTENT_FIELDS = (*RECEIPT_FIELDS, "feed")

# Line contents hash evenly across buckets, so a hot key shows up as a bucket larger than the mean.
# A bucket is skewed when that excess is above this fraction of the average lines per task.
_N_BUCKETS = 1024
_SKEW_THRESHOLD = 0.1

# Maximum number of values aggregated map-side. Keeps their table to a few MB for any feed size.
_MAX_COMMON_VALUES = 30_000


def score_deliveries(validated_lines: DataFrame) -> DataFrame:
    """Count each delivery's rejected lines, and valid ones with a zeroed amount or unknown type."""
    rejection = F.col("rejection")
    return validated_lines.groupBy(*DELIVERY_KEYS).agg(
        F.min("received_at").alias("received_at"),
        F.count("*").alias("n_lines"),
        F.count_if(rejection == INCOMPLETE).alias("n_incomplete"),
        F.count_if(rejection == BAD_DATE).alias("n_bad_date"),
        F.count_if(is_valid_line()).alias("n_kept"),
        F.count_if(is_valid_line() & F.col("zeroed")).alias("n_zeroed"),
        F.count_if(is_valid_line() & ~is_debit_or_credit()).alias("n_unknown_type"),
        (F.count(rejection) / F.count("*")).alias("reject_rate"),
    )


def find_duplicate_deliveries(raw_lines: DataFrame) -> DataFrame:
    """Return deliveries with `n_seen` lines that match an earlier delivery on all five fields.

    `copy_of` is the first delivery with exactly the same lines in any order. To avoid pairwise
    comparison, each distinct line is attributed to its first delivery, and exact copies are grouped
    by fingerprint.
    """
    lines = raw_lines.withColumn(
        "bucket", F.pmod(F.xxhash64(*RECEIPT_FIELDS), F.lit(_N_BUCKETS))
    )
    grouped = lines.groupingSets([DELIVERY_KEYS, ["bucket"]], *DELIVERY_KEYS, "bucket")
    totals = materialize(
        grouped.agg(F.count("*").alias("n_lines"), _fingerprint().alias("fingerprint"))
    )
    bucket_sizes = totals.filter(F.isnotnull("bucket")).select("bucket", "n_lines")
    deliveries = totals.filter(F.isnull("bucket")).drop("bucket")

    fingerprint_keys = ["feed", "n_lines", "fingerprint"]
    originals = deliveries.groupBy(*fingerprint_keys).agg(
        F.min("batch_id").alias("original"), F.count("*").alias("n_deliveries")
    )
    duplicate_groups = originals.filter(F.col("n_deliveries") > 1).drop("n_deliveries")
    copy_of = F.nullif("original", "batch_id").alias("copy_of")

    seen_counts = _count_seen_lines(lines, dict(bucket_sizes.collect()))
    # Wrap `batch_id` in a struct to make the join null-safe.
    duplicates = (
        look_up(deliveries, duplicate_groups, fingerprint_keys, "left")
        .withColumn("batch", F.struct("batch_id"))
        .join(seen_counts.hint("merge"), ["feed", "batch"])
    )
    return duplicates.select(*DELIVERY_KEYS, "n_lines", "n_seen", copy_of)


def count_values(raw_lines: DataFrame) -> DataFrame:
    """Count occurrences (`n`) of each `value` by feed and receipt `field`. Missing values are null.

    A task holds every distinct value it aggregates in memory, so only the most frequent values are
    aggregated map-side, which also avoids skew from hot keys. The rest are shuffled once by value,
    with a partition count that scales with the line count. Counts are exact on both paths.
    """
    lines = raw_lines.select("feed", *RECEIPT_FIELDS)
    n_partitions = compute_task_count(lines.sparkSession, lines.count())
    keys = ["field", "value"]
    sample = lines.sample(min(SAMPLE_FRACTION, 1 / n_partitions), seed=0).select(
        _unpivot_fields(RECEIPT_FIELDS)
    )
    repeated_values = sample.groupBy(*keys).count().filter(F.col("count") > 1)
    # Materialize so that all scans and task retries see the same set of values.
    frequent_values = materialize(
        repeated_values.orderBy(F.desc("count")).limit(_MAX_COMMON_VALUES)
    )

    def unpivot_and_filter(fields: Sequence[str], how: str) -> DataFrame:
        return look_up(
            lines.select("feed", _unpivot_fields(fields)), frequent_values, keys, how
        )

    def count_by_value(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, "feed").agg(F.count("*").alias("n"))

    counts = count_by_value(unpivot_and_filter(RECEIPT_FIELDS, "left_semi"))
    # `stt` is nearly unique. Shuffling it separately improves compression and reduces task size.
    for fields in (["stt"], RECEIPT_VALUES):
        rare_values = unpivot_and_filter(fields, "left_anti").repartition(
            n_partitions, *keys
        )
        counts = counts.unionByName(count_by_value(rare_values))
    return counts.select(
        "feed", "field", F.nullif("value", F.lit("")).alias("value"), "n"
    )


def profile_fields(raw_lines: DataFrame) -> DataFrame:
    """Profile each feed's fields: missing, padded and distinct counts, maximum length and mode."""
    value, n = F.col("value"), F.col("n")
    most_frequent = F.min(F.when(value.isNotNull(), F.struct(-n, value, n)))
    profiles = (
        count_values(raw_lines)
        .groupBy("feed", "field")
        .agg(
            F.sum(n).alias("n_lines"),
            F.sum(F.when(value.isNull(), n)).alias("n_missing"),
            F.sum(F.when(strip(value) != value, n)).alias("n_padded"),
            F.count(value).alias("n_distinct"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            most_frequent["n"].alias("top_count"),
        )
    )
    feeds = raw_lines.sparkSession.range(1).select(
        F.explode(F.lit(list(FEEDS))).alias("feed")
    )
    expected_keys = feeds.withColumn("field", F.explode(F.lit(list(RECEIPT_FIELDS))))
    count_columns = ["n_lines", "n_missing", "n_padded", "n_distinct", "top_count"]
    return expected_keys.join(profiles, ["feed", "field"], "left").fillna(
        0, count_columns
    )


def compute_lag_distribution(cleaned_lines: DataFrame) -> DataFrame:
    """Count receipt versions per feed by `lag_days` from billing date to first arrival."""
    versions = cleaned_lines.groupBy("feed", *RECEIPT_FIELDS).agg(
        F.min("received_at").alias("arrived")
    )
    lag_days = F.datediff(F.col("arrived").cast("date"), "date").alias("lag_days")
    lag_counts = versions.groupBy("feed", lag_days).agg(
        F.count("*").alias("n_versions")
    )
    # Each feed has one row per day of lag, so the date range bounds the window size.
    feed_window = Window.partitionBy("feed")
    share = F.sum("n_versions").over(feed_window.orderBy("lag_days")) / F.sum(
        "n_versions"
    ).over(feed_window)
    return lag_counts.withColumn("cumulative_share", share)


def find_delivery_gaps(raw_lines: DataFrame, min_hours: int) -> DataFrame:
    """Return each period longer than `min_hours` in which a feed delivered no lines.

    An ongoing gap has a null `resumed_at` and ends at the latest arrival across all feeds. A gap
    before a feed's first line has a null `silent_from` and starts at the earliest arrival overall.
    """
    if min_hours < 1:
        raise ValueError(
            "gaps are found between hours, so min_hours must be at least 1"
        )
    received_at = F.col("received_at")
    hourly = raw_lines.groupBy(
        "feed", received_at.cast("date"), F.hour(received_at)
    ).agg(F.min(received_at).alias("resumed_at"), F.max(received_at).alias("last_at"))
    # A sentinel row with null timestamps marks the end of each feed's history.
    sentinels = raw_lines.sparkSession.range(1).select(
        F.explode(F.lit(list(FEEDS))).alias("feed")
    )
    # Each feed has at most one row per hour, so the date range bounds the window sizes.
    feed_window = Window.partitionBy("feed").orderBy(F.asc_nulls_last("last_at"))
    global_window = Window.orderBy()
    gap_start = F.coalesce("silent_from", F.min("resumed_at").over(global_window))
    gap_end = F.coalesce("resumed_at", F.max("last_at").over(global_window))
    return (
        hourly.unionByName(sentinels, allowMissingColumns=True)
        .withColumn("silent_from", F.lag("last_at").over(feed_window))
        .withColumn("gap", gap_end - gap_start)
        .filter(F.col("gap") > timedelta(hours=min_hours))
        .selectExpr(
            "feed", "silent_from", "resumed_at", "cast(gap as bigint) as gap_seconds"
        )
    )


def _count_seen_lines(lines: DataFrame, bucket_sizes: dict[int, int]) -> DataFrame:
    """Count the lines (`n_seen`) per `feed` and `batch` that an earlier delivery already sent.

    Nearly all lines are distinct, so map-side aggregation would not help. They are shuffled once by
    content, with a partition count that scales with the line count. Only lines whose `bucket` holds
    a hot key are pre-aggregated per delivery, to avoid skewed partitions.
    """
    n_lines = sum(bucket_sizes.values())
    n_partitions = compute_task_count(lines.sparkSession, n_lines)
    max_size = n_lines / _N_BUCKETS + _SKEW_THRESHOLD * n_lines / n_partitions
    is_skewed = F.col("bucket").isin(
        [bucket for bucket, n in bucket_sizes.items() if n > max_size]
    )
    duplicates = (
        lines.filter(~is_skewed)
        .repartition(n_partitions, *RECEIPT_FIELDS)
        .withColumn(
            "first_sent", F.min("batch_id").over(Window.partitionBy(*CONTENT_FIELDS))
        )
        .filter(F.isnull("batch_id") | (F.col("batch_id") > F.col("first_sent")))
        .select(*DELIVERY_KEYS, F.lit(1).alias("n"))
    )
    # For skewed buckets, count all lines, then subtract each distinct line's first-delivery count.
    skewed_counts = (
        lines.filter(is_skewed)
        .groupBy(*CONTENT_FIELDS, "batch_id")
        .agg(F.count("*").alias("n"))
    )
    deductions = skewed_counts.groupBy(*CONTENT_FIELDS).agg(
        F.min("batch_id").alias("batch_id"), (-F.min_by("n", "batch_id")).alias("n")
    )
    duplicates = duplicates.unionByName(
        skewed_counts.unionByName(deductions).select(*duplicates.columns)
    )
    per_delivery = duplicates.groupBy("feed", F.struct("batch_id").alias("batch"))
    return per_delivery.agg(F.sum("n").alias("n_seen")).filter(F.col("n_seen") > 0)


def _unpivot_fields(fields: Sequence[str]) -> Column:
    """Unpivot to (`field`, `value`) rows. Missing values become empty strings to match in joins."""
    values = {name: F.coalesce(null_if_missing(name), F.lit("")) for name in fields}
    return explode_rows(
        {"field": name, "value": value} for name, value in values.items()
    )


def _fingerprint() -> Column:
    """Build an order-independent fingerprint aggregate that sums the lines' 128-bit hashes."""
    # xxhash64 skips nulls, so hash each field's null flag as well.
    hash_inputs = [*RECEIPT_FIELDS, *map(F.isnull, RECEIPT_FIELDS)]
    hashes = (F.xxhash64(F.lit(seed), *hash_inputs) for seed in (1, 2))
    # Sum 32-bit halves to avoid overflow for up to two billion copies of a line in one delivery.
    return F.array(
        *(F.sum(half) for h in hashes for half in (F.shiftright(h, 32), h % 2**32))
    )
