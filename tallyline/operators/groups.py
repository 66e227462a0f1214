"""Skew handling that separates groups that fit in one task from oversized groups."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.joins import look_up
from tallyline.storage import materialize

Transform = Callable[[DataFrame], DataFrame]


def transform_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    *,
    small: Transform,
    large: Transform
) -> DataFrame:
    """Apply `small` to groups of up to `max_rows` rows and `large` to the rest, then union them.

    `small` can safely collect each group into an array, which usually takes a single shuffle.
    `large` must keep its groups distributed, and may read its materialized input repeatedly.
    """
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    large_group_keys = materialize(
        group_sizes.filter(F.col("n_rows") > max_rows).select(*keys)
    )
    if large_group_keys.isEmpty():
        return small(df)
    small_groups_df = look_up(df, large_group_keys, keys, "left_anti")
    large_groups_df = materialize(look_up(df, large_group_keys, keys, "left_semi"))
    return small(small_groups_df).unionByName(large(large_groups_df))
