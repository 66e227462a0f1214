"""Helpers for running Python functions over texts in Spark tasks, in slices of bounded size."""

import ctypes
import math
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.session import set_defaults
from tallyline.shipping import ship_package

# Maximum bytes of text that a task processes at once. A longer text gets its own slice.
SLICE_BYTES = 4 * 2**20

# Applied unless already set on the session. Each batch is copied several times outside the JVM
# heap, and Spark's default would allow batches many times larger than a slice.
BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

# Array aggregation: values per block, and tasks per group in the first stage.
BLOCK_VALUES = 2**13
TASKS_PER_GROUP = 256

Batches = Iterator[pa.RecordBatch]


def sanitized_text() -> Column:
    """Return `text` as all operators read it: null becomes empty, invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def apply_text_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `function` to slices of `text` and return a column with one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in _iter_slices(texts):
                yield function(texts[row_slice])
        _release_memory()

    return make_arrow_udf(spark, apply, result_type)(sanitized_text())


def make_arrow_udf(
    spark: SparkSession, function: Callable, result_type: str
) -> Callable:
    """Wrap `function`, which operates on Arrow arrays, as a Spark UDF."""
    _prepare_session(spark)
    # Spark would inline a deterministic UDF into each filter on its result and evaluate it twice.
    return F.arrow_udf(function, result_type).asNondeterministic()


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema
) -> DataFrame:
    """Apply `function` to each partition's Arrow batches and return the resulting rows."""

    def apply(batches: Batches) -> Batches:
        yield from function(batches)
        _release_memory()

    _prepare_session(rows.sparkSession)
    return rows.mapInArrow(apply, schema)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches into slices that each hold about `SLICE_BYTES` of `text`."""
    for batch in batches:
        for row_slice in _iter_slices(batch["text"]):
            yield batch[row_slice]


def sum_over_tasks(
    rows: DataFrame,
    task_fn: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Sum the arrays that `task_fn` computes from each task's rows.

    Executors aggregate the arrays by block in two stages, so the driver collects only the total.
    """

    def compute_blocks(batches: Batches) -> Batches:
        values = task_fn(batches).astype(dtype, copy=False).ravel()
        starts = range(0, len(values), BLOCK_VALUES)
        yield _blocks_to_batch(
            {start: values[start : start + BLOCK_VALUES] for start in starts}
        )

    def sum_blocks(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, block in zip(batch["start"].to_pylist(), batch["block"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(
                    block.as_buffer(), dtype
                )
        yield _blocks_to_batch(sums)

    schema = "start bigint, block binary"
    group = F.floor(F.spark_partition_id() / TASKS_PER_GROUP)
    blocks = map_batches(rows, compute_blocks, schema).withColumn("group", group)
    for keys in (["start", "group"], ["start"]):
        blocks = map_batches(blocks.repartition(*keys), sum_blocks, schema)
    total = np.zeros(math.prod(shape), dtype)
    for start, block in blocks.collect():
        total[start : start + BLOCK_VALUES] = np.frombuffer(block, dtype)
    return total.reshape(shape)


def scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``table[rows] += values`` to an even-width float32 table, accumulating repeated rows."""
    # NumPy's fast path needs flat indices. Viewing float pairs as one value halves the index count.
    pairs = table.view(np.complex64)
    flat_indices = rows[:, None] * pairs.shape[1] + np.arange(pairs.shape[1])
    np.add.at(pairs.ravel(), flat_indices.ravel(), values.view(np.complex64).ravel())


def struct_array(**fields) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.record_batch(fields).to_struct_array()


def _prepare_session(spark: SparkSession) -> None:
    ship_package(spark)
    set_defaults(spark, BATCH_DEFAULTS)


def _blocks_to_batch(blocks_by_start: dict[int, np.ndarray]) -> pa.RecordBatch:
    starts = [start for start, block in blocks_by_start.items() if block.any()]
    blocks = pa.array(
        [blocks_by_start[start].tobytes() for start in starts], pa.binary()
    )
    return pa.record_batch({"start": pa.array(starts, pa.int64()), "block": blocks})


def _iter_slices(texts: pa.Array) -> Iterator[slice]:
    sizes = pc.binary_length(texts).to_numpy()
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(texts):
        limit = ends[start] - sizes[start] + SLICE_BYTES
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield slice(start, stop)
        start = stop


def _release_memory() -> None:
    """Release freed memory to the OS at the end of a task.

    Python workers are reused across tasks. Arrow and the C allocator would otherwise each retain
    their peak allocation, so the peaks of different stages would add up.
    """
    pa.default_memory_pool().release_unused()
    if os.name == "posix" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)
