"""Many-to-one joins for skewed data, where a single key may account for many of the rows.

The lookup table's size is measured before the join, so it should be materialized or cheap to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tallyline.operators.bloom import prefilter
from tallyline.session import get_shuffle_partitions
from tallyline.storage import materialize

# Session config key and default for the broadcast threshold, as an in-memory size in bytes.
BROADCAST_CONFIG_KEY = "spark.tallyline.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 32 * 2**20

# Only the most frequent keys in a sample are salted. Any other key has under 1% of the rows and
# is left to adaptive query execution.
N_SALTED_KEYS = 100
SAMPLE_FRACTION = 0.01

# Fixed overhead of a broadcast row, excluding variable-length data.
_BYTES_PER_ROW = 48
_BYTES_PER_COLUMN = 16


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    known_small: bool = False,
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one row per key, avoiding skew from hot keys.

    A small `lookup_df` is broadcast. Otherwise rows with hot keys are salted across all tasks by
    a hash of their columns, and only the `lookup_df` rows for those keys are replicated.

    A loop whose tables only shrink can check the size once and pass the result as `known_small`.
    """
    keys = list(keys)
    if known_small or fits_broadcast(lookup_df):
        joined = df.join(F.broadcast(lookup_df), keys, how)
    else:
        joined = salted_join(df, lookup_df, keys, how)
    return joined.select(*dict.fromkeys([*df.columns, *joined.columns]))


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the rows whose key is in `keys_df`, to speed up aggregating by that key.

    Unmatched rows are dropped map-side. Filtering is exact if `keys_df` is small enough to
    broadcast. Otherwise it uses a Bloom filter within the broadcast limit, with false positives.
    """
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    return prefilter(df, keys_df, keys_df.columns, broadcast_limit(df.sparkSession))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated in-memory size of `df` is within the broadcast limit."""
    row_bytes = _BYTES_PER_ROW + _estimate_bytes(F.struct("*"), df.schema)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_limit(
        df.sparkSession
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_CONFIG_KEY, str(MAX_BROADCAST_BYTES)))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run the salted shuffle join of `look_up`, for a `lookup_df` known to grow with `df`."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    key_counts = df.select(*keys).sample(SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    # Materialize so that both join sides and any retried task see the same hot keys.
    hot_keys = materialize(key_counts.orderBy(F.desc("count")).limit(N_SALTED_KEYS))
    salt_counts = F.broadcast(
        hot_keys.select(*keys, F.lit(n_partitions).alias("_n_salts"))
    )

    n_salts = F.coalesce("_n_salts", F.lit(1))
    hashable_cols = (name for name, data_type in df.dtypes if "map<" not in data_type)
    row_salt = F.pmod(F.xxhash64(*hashable_cols), n_salts).cast("int")
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted = (
        df.join(salt_counts, keys, "left")
        .withColumn("_salt", row_salt)
        .drop("_n_salts")
    )
    replicated = (
        lookup_df.join(salt_counts, keys, "left")
        .withColumn("_salt", all_salts)
        .drop("_n_salts")
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    fixed_bytes = F.lit(_BYTES_PER_COLUMN).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        total = F.aggregate(
            value,
            fixed_bytes,
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
        return F.coalesce(total, fixed_bytes)
    if isinstance(data_type, StringType | BinaryType):
        return F.coalesce(fixed_bytes + F.octet_length(value), fixed_bytes)
    return fixed_bytes
