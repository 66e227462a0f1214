"""Distributed running totals, ranks and lags that avoid sorting a whole group in one task.

A plain window sends a whole group, or the whole table, through one task. Here the rows are first
split into *range buckets*: runs of consecutive rows small enough for one task. Windows run within
each bucket, and one summary row per bucket carries the state forward to later buckets.

The functions expect a bucket ID column, `stretch`, that is non-decreasing in the sort order.
`with_range_buckets` derives it from the data. A file name or block offset also works if available.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyline.session import get_shuffle_partitions

# Use more buckets than shuffle partitions so that hash partitioning distributes them evenly.
BUCKETS_PER_PARTITION = 4
SAMPLES_PER_BUCKET = 20
MIN_BUCKET_ROWS = 100


def with_range_buckets(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add the bucket ID `stretch`, splitting rows into similarly sized ranges of `order_cols`.

    Tied rows share a bucket, so `order_cols` should end with a unique column. The range bounds
    come from a sample sized by the shuffle partition count, not the data volume. They only affect
    load balancing, and are embedded in the plan as literals, so they are stable across retries.
    """
    sort_key = F.struct(*order_cols)
    bucket = F.col("stretch")
    sort_keys_df = df.select(*order_cols)
    bounds = _compute_range_bounds(sort_keys_df)
    # Binary search with one projection per step, each embedding only the bounds it can reach.
    df = df.withColumn("stretch", F.lit(0))
    step = len(bounds) + 1
    while step > 1:
        step_bounds = F.lit(f"[{','.join(bounds[step // 2 - 1 :: step])}]")
        bound = F.from_json(step_bounds, ArrayType(sort_keys_df.schema))[bucket]
        df = df.withColumn(
            "stretch", 2 * bucket + F.when(bound <= sort_key, 1).otherwise(0)
        )
        step //= 2
    return df


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value: Column
) -> DataFrame:
    """Add the `running_total` of `value` up to and including each row, and its `group_total`."""
    group_window = Window.partitionBy(*keys).orderBy("stretch")
    subtotals = df.groupBy(*keys, "stretch").agg(F.sum(value).alias("subtotal"))
    bucket_offsets = subtotals.select(
        *keys,
        "stretch",
        F.sum("subtotal")
        .over(group_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("carried"),
        F.sum("subtotal").over(Window.partitionBy(*keys)).alias("group_total"),
    )
    bucket_window = Window.partitionBy(*keys, "stretch").orderBy(*order_cols)
    local_total = F.sum(value).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.join(bucket_offsets, [*keys, "stretch"])
        .withColumn("running_total", F.coalesce("carried", F.lit(0)) + local_total)
        .drop("carried")
    )


def with_previous(df: DataFrame, order_cols: Sequence[str], value: Column) -> DataFrame:
    """Add `previous`, the last non-null `value` before each row in the global sort order.

    For a per-group lag, start `order_cols` with the group key, include the key in `value`
    and compare it afterwards.
    """
    last_value = F.max_by(value, F.when(value.isNotNull(), F.struct(*order_cols)))
    last_per_bucket = df.groupBy("stretch").agg(last_value.alias("last"))
    preceding_window = Window.orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = last_per_bucket.select(
        "stretch", F.last("last", True).over(preceding_window).alias("carried")
    )
    bucket_window = Window.partitionBy("stretch").orderBy(*order_cols)
    local_previous = F.last(value, True).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = df.join(carried, "stretch")
    return joined.withColumn("previous", F.coalesce(local_previous, "carried")).drop(
        "carried"
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Compute `n_rows` and the exact `median` of the decimal column `value_col` for each key.

    `id_col` is a unique column used as a tiebreaker, so that equal values can span several buckets.
    """
    projected = df.select(*keys, value_col, F.hash(id_col).alias("tie"))
    ranked = with_running_total(
        with_range_buckets(projected, [*keys, value_col, "tie"]),
        keys,
        [value_col],
        F.lit(1),
    )
    # Keep the middle row for an odd count, or the middle two for an even count.
    middle_rows = ranked.filter(
        F.abs(2 * F.col("running_total") - F.col("group_total") - 1) <= 1
    )
    return middle_rows.groupBy(*keys).agg(
        F.max("group_total").alias("n_rows"),
        ((F.min(value_col) + F.max(value_col)) * Decimal("0.5")).alias("median"),
    )


def _compute_range_bounds(sort_keys_df: DataFrame) -> list[str]:
    """Return sorted range bounds, as JSON, for a power-of-two number of similarly sized buckets."""
    n_rows = sort_keys_df.count()
    n_partitions = get_shuffle_partitions(sort_keys_df.sparkSession)
    max_buckets = min(n_partitions * BUCKETS_PER_PARTITION, n_rows // MIN_BUCKET_ROWS)
    if max_buckets < 2:
        return []
    n_buckets = 2 ** (max_buckets.bit_length() - 1)
    sample = sort_keys_df.sample(n_buckets * SAMPLES_PER_BUCKET / n_rows, seed=0)
    sample = sample.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("sample"))

    def get_bound(bucket: Column) -> Column:
        return F.to_json(
            F.get("sample", (bucket / n_buckets * F.size("sample")).cast("int"))
        )

    return sample.select(
        F.transform(F.sequence(F.lit(1), F.lit(n_buckets - 1)), get_bound)
    ).first()[0]
