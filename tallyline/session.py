"""Create a Spark session with the configuration the jobs expect."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    # A total that overflows must fail the job instead of wrapping around.
    "spark.sql.ansi.enabled": "true",
    # Adaptive query execution sizes shuffles and splits skewed join partitions at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every column doubles the time needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Most input files are small. By default, Spark would pack at most 32 of them into a task and
# launch one task per file during file listing.
SMALL_FILE_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

# Config key and default for the target row count of tasks that hold all their rows in memory.
ROWS_PER_TASK_SETTING = "spark.tallyline.rowsPerTask"
ROWS_PER_TASK = 300_000


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("tallyline").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, SMALL_FILE_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys not already set on the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses all cores and keeps rows per task bounded as `n_rows` grows."""
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_task))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
