"""Restore archived deliveries to CSV files so that they can be reprocessed for billing."""

import uuid
from collections.abc import Iterator

from pyarrow import RecordBatch, fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.schema import FEEDS
from tallyline.storage import to_arrow_uri, make_folder

# Added to a file ID to make it non-negative, so that file names sort in ID order.
_ID_OFFSET = str(2**63)
_NAME_PATTERN = r"/feed-(-?\d+)/(\d{20})\.csv\z"


def restore_deliveries(
    archive: DataFrame, folder: str, *, watched: bool = False
) -> dict[int, str]:
    """Write each archived delivery to a file under `folder`, and return each feed's subfolder.

    Files are written on the executors and named only by `file_id`, so task retries are idempotent.
    Set `watched` if the folder is monitored during the restore, so each file appears atomically.
    """
    spark = archive.sparkSession
    root = make_folder(spark, folder)
    uri = to_arrow_uri(root)

    def write_files(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        # Object stores need no temp file: writes are already atomic, and a rename is a copy.
        use_temp_file = watched and filesystem.type_name in ("local", "hdfs")
        temp_path = f"{base_path}/_draft-{uuid.uuid4().hex}"
        for batch in batches:
            for feed in batch["feed"].unique():
                filesystem.create_dir(f"{base_path}/feed-{feed}")
            for feed, name, content in zip(*batch.columns):
                target = f"{base_path}/feed-{feed}/{name}.csv"
                with filesystem.open_output_stream(
                    temp_path if use_temp_file else target
                ) as file:
                    file.write(content.as_py() or b"")
                if use_temp_file:
                    filesystem.move(temp_path, target)
            yield batch.select(["feed"])

    files = archive.select(
        "feed",
        F.lpad((F.col("file_id") + _offset()).cast("string"), 20, "0").alias("name"),
        F.col("csv_text").cast("binary").alias("content"),
    )
    feed_ids = (
        files.mapInArrow(write_files, "feed int").agg(F.collect_set("feed")).first()[0]
    )
    return {
        feed: make_folder(spark, f"{root}/feed-{feed}")
        for feed in sorted({*FEEDS, *feed_ids})
    }


def extract_archived_feed(path: Column) -> Column:
    """Extract the `feed` from the path of a restored delivery."""
    return F.regexp_extract(path, _NAME_PATTERN, 1).cast("int")


def extract_archived_file_id(path: Column) -> Column:
    """Extract the `file_id` from the path of a restored delivery."""
    unsigned_id = F.regexp_extract(path, _NAME_PATTERN, 2).cast("decimal(20,0)")
    return (unsigned_id - _offset()).cast("bigint")


def _offset() -> Column:
    return F.lit(_ID_OFFSET).cast("decimal(20,0)")
