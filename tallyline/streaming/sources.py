"""Streaming sources for Parquet feeds and CSV deliveries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyline.operators.columns import standardize_columns
from tallyline.operators.merging import union_feeds
from tallyline.schema import BASE, OVERRIDE
from tallyline.sources.deliveries import WHOLE_FILE_BYTES, to_file_arrivals
from tallyline.storage import literal_glob, glob_entries, require_location

_ARRIVAL_SCHEMA = "line_id bigint, batch_id bigint, received_at timestamp_ntz"
_RAW_VALUES_SCHEMA = (
    "date string, client_code string, client_type string, amount string"
)
FEED_SCHEMAS = {
    BASE: f"{_ARRIVAL_SCHEMA}, number string, {_RAW_VALUES_SCHEMA}",
    OVERRIDE: f"{_ARRIVAL_SCHEMA}, stt string, {_RAW_VALUES_SCHEMA}, remark string",
}

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Process a backlog in micro-batches of this size to limit reprocessing after a restart.
BYTES_PER_BATCH = 4 * 2**30


def stream_lines(
    spark: SparkSession,
    locations: Mapping[int, str],
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream raw lines from each feed's Parquet location, adding a `feed` column."""
    streams = {}
    for feed, location in locations.items():
        require_location(spark, location)
        reader = _create_stream_reader(spark, FEED_SCHEMAS[feed], bytes_per_batch)
        pattern = literal_glob(location.rstrip("/"))
        if glob_entries(spark, f"{pattern}/*=*"):
            # Recursive file lookup would disable partition discovery.
            reader = reader.option("recursiveFileLookup", False)
        else:
            # Spark treats a plain path as a folder, whereas a glob can also match a single file.
            folder, separator, name = pattern.rpartition("/")
            pattern = f"{folder}{separator}{{{name}}}"
        streams[feed] = standardize_columns(reader.parquet(pattern))
    return union_feeds(streams)


def stream_files(
    spark: SparkSession,
    folder: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Stream the CSV files under `folder`, one row per file, as returned by `to_file_arrivals`.

    Files must appear atomically. Senders can upload under a name that starts with an underscore or
    a dot, which Spark ignores, and then rename the file.
    """
    require_location(spark, folder)
    reader = _create_stream_reader(spark, _FILE_SCHEMA, bytes_per_batch)
    return to_file_arrivals(
        reader.load(literal_glob(folder), "binaryFile"), whole_file_bytes
    )


def _create_stream_reader(
    spark: SparkSession, schema: str, bytes_per_batch: int
) -> DataStreamReader:
    # With the default `maxFileAge`, Spark ignores files over a week older than the newest one seen.
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=bytes_per_batch,
        maxFileAge="36500d",
        recursiveFileLookup=True,
    )
