"""Two-stage aggregation of sketches.

Each scan task produces a sketch, so the cost of merging them all in a single task would grow with
the input. To bound that fan-in, sketches are first merged within a fixed number of groups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_MERGE_GROUPS = 256


def with_merge_group(df: DataFrame) -> DataFrame:
    """Add a `merge_group` column that is constant within each partition."""
    return df.withColumn("merge_group", F.spark_partition_id() % N_MERGE_GROUPS)
