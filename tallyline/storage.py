"""Shared storage utilities: scratch folders for intermediate results, and small JSON records.

All access goes through the Hadoop FileSystem API, so a path may be on any storage system that the
cluster can read and write.
"""

import fnmatch
import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Scratch folders created so far in the innermost `short_lived_scratch` block.
_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("made_in_block")


def create_scratch_folder(
    spark: SparkSession, purpose: str, *, outlive_block: bool = False
) -> str:
    """Create a scratch folder on shared storage that is deleted when the application exits.

    Inside `short_lived_scratch`, it is deleted when the block exits unless `outlive_block` is set.
    """
    name = f"tallyline-{purpose}-{uuid.uuid4().hex}"
    folder = make_folder(spark, f"{_get_shared_folder(spark)}/{name}")
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.deleteOnExit(path)
    if not outlive_block:
        _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, since a streaming job may run indefinitely."""
    created_folders: list[str] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            fs, path = _get_filesystem_and_path(spark, folder)
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


def resolve_work_folder(spark: SparkSession, work_dir: str | None) -> str:
    """Return a job's output folder: `work_dir` if given, otherwise a new scratch folder."""
    return work_dir.rstrip("/") if work_dir else create_scratch_folder(spark, "work")


def materialize(df: DataFrame, *, outlive_block: bool = False) -> DataFrame:
    """Write `df` to shared storage as Parquet and read it back, truncating its lineage.

    The result survives executor loss and is computed only once, however often it is read.
    Unlike a checkpoint it is columnar, so downstream reads benefit from column pruning.
    """
    spark = df.sparkSession
    folder = f"{create_scratch_folder(spark, 'step', outlive_block=outlive_block)}/rows"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(literal_glob(folder))


def qualify_location(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of `location`, including the file system scheme."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def to_arrow_uri(location: str) -> str:
    """Convert a fully qualified path to a PyArrow file system URI, for tasks that write files."""
    return quote(re.sub(r"^s3[an]:", "s3:", location), safe="/:@")


def literal_glob(location: str) -> str:
    """Escape brackets and other glob metacharacters so that `location` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def require_location(spark: SparkSession, location: str) -> None:
    """Raise `FileNotFoundError` if no file or folder exists at `location`."""
    if not exists(spark, location):
        raise FileNotFoundError(f"there is nothing at {location}")


def make_folder(spark: SparkSession, location: str) -> str:
    """Create a folder and any missing parents, and return its fully qualified path."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.mkdirs(path)
    return fs.makeQualified(path).toString()


def list_names(spark: SparkSession, location: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names that match `pattern`. Listing a file yields its own name."""
    fs, path = _get_filesystem_and_path(spark, location)
    entries = fs.listStatus(path) if fs.exists(path) else ()
    return sorted(
        fnmatch.filter((entry.getPath().getName() for entry in entries), pattern)
    )


def glob_entries(spark: SparkSession, pattern: str) -> dict[str, bool]:
    """Map each fully qualified path matching the glob `pattern` to whether it is a file."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return {
        entry.getPath().toString(): entry.isFile()
        for entry in fs.globStatus(path) or ()
    }


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a new location, which may be on another file system."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    keep_source = True
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_util.copy(
        *_get_filesystem_and_path(spark, source),
        *_get_filesystem_and_path(spark, target),
        not keep_source,
        hadoop_conf,
    )


def read_record(spark: SparkSession, location: str) -> dict | None:
    """Read the JSON record at `location`, or return None if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_record(spark: SparkSession, location: str, record: dict) -> None:
    """Write a JSON record atomically, failing if it already exists."""
    folder = location.rpartition("/")[0]
    fs, path = _get_filesystem_and_path(spark, location)
    temp_location = f"{folder}/_draft-{uuid.uuid4().hex}"
    write_file(spark, temp_location, json.dumps(record, indent=1).encode())
    if fs.exists(path) or not fs.rename(
        _get_filesystem_and_path(spark, temp_location)[1], path
    ):
        raise FileExistsError(f"another writer has published {location}")


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyline-"))
    return sc.getCheckpointDir()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
