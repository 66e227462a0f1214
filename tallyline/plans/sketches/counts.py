"""Approximate distinct counts and value frequencies."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.dates import truncate_to_month
from tallyline.functions.rows import explode_rows
from tallyline.plans.sketches.fan_in import with_merge_group

# Log2 of the sketch sizes, giving standard errors of 0.8% and 0.4% respectively.
HLL_BITS = 14
THETA_BITS = 16


def estimate_distinct_by_period(staged: DataFrame) -> DataFrame:
    """Count rows and estimate distinct receipts and clients by ``day``, ``month`` and ``total``."""
    distinct_cols = {"approx_receipts": "stt", "approx_clients": "client_code"}
    df = with_merge_group(staged.select("date", *distinct_cols.values()))
    partial_sketches = df.groupBy("date", "merge_group").agg(
        F.count("*").alias("n_rows"),
        *(
            F.hll_sketch_agg(_hash_text(key), HLL_BITS).alias(name)
            for name, key in distinct_cols.items()
        ),
    )
    daily_sketches = partial_sketches.groupBy("date").agg(
        F.sum("n_rows").alias("n_rows"),
        *(F.hll_union_agg(name).alias(name) for name in distinct_cols),
    )
    level = F.lit(["day", "month", "total"])[F.grouping("date") + F.grouping("month")]
    period_counts = (
        daily_sketches.withColumn("month", truncate_to_month("date"))
        .rollup("month", "date")
        .agg(
            level.alias("level"),
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_cols
            ),
        )
    )
    period = F.coalesce("date", "month").alias("period")
    return period_counts.filter("n_rows > 0").select(
        "level", period, "n_rows", *distinct_cols
    )


def estimate_overlaps(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate distinct receipt numbers per source pair: each source, union and intersection."""
    tagged_dfs = (
        df.select(F.lit(name).alias("source"), "stt") for name, df in sources.items()
    )
    partial_sketches = (
        with_merge_group(reduce(DataFrame.union, tagged_dfs))
        .groupBy("source", "merge_group")
        .agg(F.theta_sketch_agg(_hash_text("stt"), THETA_BITS).alias("sketch"))
    )

    def merge_source_sketches(name: str) -> Column:
        source_sketch = F.when(F.col("source") == name, F.col("sketch"))
        return F.theta_union_agg(source_sketch, THETA_BITS).alias(name)

    sketches = partial_sketches.agg(*map(merge_source_sketches, sources))
    return sketches.select(
        explode_rows(
            {
                "source_a": a,
                "source_b": b,
                "approx_a": F.theta_sketch_estimate(a),
                "approx_b": F.theta_sketch_estimate(b),
                "approx_union": F.theta_sketch_estimate(
                    F.theta_union(a, b, THETA_BITS)
                ),
                "approx_shared": F.theta_sketch_estimate(F.theta_intersection(a, b)),
            }
            for a, b in combinations(sorted(sources), 2)
        )
    )


def find_frequent_values(
    lines: DataFrame, fields: Sequence[str], min_share: float
) -> DataFrame:
    """Find the heavy hitters of each field.

    Returns every value occurring in at least `min_share` of the lines, and none below half that.
    """
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the line count.
    # That is under 0.25 * `min_share` on either side of the 0.75 * `min_share` threshold.
    max_items_tracked = F.lit(round(16 / min_share))
    k = F.lit(round(2 / min_share))
    partial_sketches = (
        with_merge_group(lines.select(*fields))
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("n_lines"),
            *(
                F.call_function("approx_top_k_accumulate", f, max_items_tracked).alias(
                    f
                )
                for f in fields
            ),
        )
    )
    sketches = partial_sketches.unpivot("n_lines", list(fields), "field", "sketch")
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_items_tracked)
    top_k = sketches.groupBy("field").agg(
        F.call_function("approx_top_k_estimate", merged_sketch, k).alias("top"),
        F.sum("n_lines").alias("total_lines"),
    )
    value_counts = top_k.select(
        "field", F.inline("top").alias("value", "approx_lines"), "total_lines"
    )
    return value_counts.filter(
        F.col("approx_lines") >= 0.75 * min_share * F.col("total_lines")
    )


def _hash_text(col_name: str) -> Column:
    # Hash first because sketches ignore empty strings, which are valid values here.
    return F.xxhash64(col_name)
