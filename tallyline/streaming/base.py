"""Shared logic for starting streaming jobs, resuming from checkpoints and storing results."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyline.session import SMALL_FILE_DEFAULTS, set_defaults
from tallyline.sources.tables import Load, Table
from tallyline.storage import short_lived_scratch

# Applied to a streaming query unless already set on the session.
STREAM_DEFAULTS = {
    **SMALL_FILE_DEFAULTS,
    # State grows without bound when there is no watermark, so keep it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions within each partition before the shuffle to reduce skew from large clients.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


class StreamJob(ABC):
    """Base class for a streaming job with its checkpoint and output tables under one `folder`.

    Restarting with the same folder resumes from the checkpoint. Spark replays the unfinished batch
    with the same `Load`, and tables skip loads they already committed, giving exactly-once writes.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: list[Table] = []

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, load: Load) -> None:
        """Write one micro-batch of the transformed stream to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`, or with `availableNow` if omitted."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._on_batch)
        )
        with stream_defaults(self.spark):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        with stream_defaults(self.spark):
            self.start(stream).awaitTermination()
        return self.result()

    def table(
        self, name: str, schema: str, partition_by: Column | None = None
    ) -> Table:
        """Register and return the named output table, creating it if it does not exist."""
        table = Table(
            self.spark, f"{self.folder}/{name}", schema, partition_by
        ).create()
        self._tables.append(table)
        return table

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        load = Load(f"stream-{query_id}", batch_id)
        if any(table.holds(load) for table in self._tables):
            # The table will skip this replayed batch, but Spark must evaluate it to update state.
            batch.write.format("noop").mode("append").save()
        with short_lived_scratch(self.spark):
            self.write_batch(batch, load)


@contextmanager
def stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `STREAM_DEFAULTS`. A query started in the block keeps its own copy."""
    applied_keys = set_defaults(spark, STREAM_DEFAULTS)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
