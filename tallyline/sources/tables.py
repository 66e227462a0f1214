"""Parquet tables with atomic commits.

In-place writes are not safe for billing: an overwrite empties the table first, and a retried
append duplicates its rows. Instead, Spark writes each commit to a new folder, and a small JSON
manifest then lists the active folders::

    <table>/data/<id>/part-*.parquet
    <table>/versions/0000000007.json

A write that fails before its manifest is published has no effect. Files are never modified or
deleted, so a DataFrame read before a commit stays valid after it. A table supports only one writer
at a time.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Container, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.storage import (
    exists,
    list_names,
    literal_glob,
    publish_record,
    qualify_location,
    read_record,
)

_COMMIT_ID_PATTERN = r"/data/([0-9a-f]{32})/(?:part=[^/]*/)?[^/]*\z"


class Load(NamedTuple):
    """Idempotency key for a write. `number` increases monotonically within each `source`."""

    source: str
    number: int = 0


@dataclass
class WriteResult:
    """The output of one commit and the table `version` it created."""

    spark: SparkSession
    schema: StructType
    folder: str
    n_rows: int
    version: int

    @cached_property
    def rows(self) -> DataFrame:
        """The committed rows, read back from storage."""
        return _scan(self.spark, self.schema, [self.folder])


@dataclass
class _Version:
    number: int
    folders: list[str]
    # For each source, the `number`, `folder`, `n_rows` and `version` of its latest load.
    last_loads: dict[str, dict] = field(default_factory=dict)


class Table:
    """A versioned table at `location`, with columns defined by the DDL string `schema`.

    If `partition_by` is set to an expression such as the billing day, rows are stored in one folder
    per partition, and `replace_partitions` can overwrite individual partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        partition_by: Column | None = None,
    ):
        self.spark = spark
        self.location = qualify_location(spark, location)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._last_seen = 0

    def version(self) -> int:
        """Return the current version number, which each commit increments; 0 means no table."""
        # Versions are consecutive, so an exponential search finds the latest without listing files.
        step = 1
        while step:
            if exists(self.spark, self._record_location(self._last_seen + step)):
                self._last_seen += step
                step *= 2
            else:
                step //= 2
        return self._last_seen

    def create(self, starting_from: str | None = None) -> "Table":
        """Create the table if it does not exist.

        It starts empty, or as a shallow clone of the Parquet data at `starting_from`, which may be
        partitioned. Those files are referenced in place, so no data is copied.
        """
        if not self.version():
            folders = (
                [qualify_location(self.spark, starting_from)] if starting_from else []
            )
            self._publish(_Version(1, folders))
        return self

    def read(self, partitions: Container[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        return self._read(self.folders(partitions))

    def read_without(
        self, append_result: WriteResult, partitions: Container[str] | None = None
    ) -> DataFrame:
        """Read the table as `read` does, excluding the rows written by the given append."""
        folders = self.folders(partitions)
        return self._read(
            [
                folder
                for folder in folders
                if not folder.startswith(append_result.folder)
            ]
        )

    def folders(self, partitions: Container[str] | None = None) -> list[str]:
        """Return the active data folders, optionally limited to the given partitions."""
        folders = self._current().folders
        return [
            f
            for f in folders
            if partitions is None or _partition_value(f) in partitions
        ]

    def append(
        self,
        rows: DataFrame,
        load: Load | None = None,
        check: Callable[[], None] | None = None,
    ) -> WriteResult:
        """Append rows by column name. `check` runs after the write and can raise to abort it."""
        return self._change(rows, lambda folder: True, load, check=check)

    def replace(
        self, rows: DataFrame, load: Load | None = None, notes: Sequence[str] = ()
    ) -> WriteResult:
        """Overwrite the table. `notes` names extra audit columns to store with the commit."""
        return self._change(rows, lambda folder: False, load, notes)

    def replace_partitions(
        self, rows: DataFrame, partitions: Container[str], load: Load | None = None
    ) -> WriteResult:
        """Overwrite the given partitions, clearing any that have no data in `rows`."""
        return self._change(
            rows, lambda folder: _partition_value(folder) not in partitions, load
        )

    def remove(self, condition: Column) -> None:
        """Delete the rows matching `condition`, rewriting only the affected folders."""
        folders = self.folders()
        managed_folders = [folder for folder in folders if self._owns(folder)]
        external_folders = [folder for folder in folders if not self._owns(folder)]
        commit_id_col = F.regexp_extract(F.input_file_name(), _COMMIT_ID_PATTERN, 1)
        commit_ids = (
            self._read(managed_folders)
            .filter(condition)
            .select(commit_id_col)
            .distinct()
            .collect()
        )
        affected_folders = {
            folder
            for folder in managed_folders
            if any(f"/{commit_id}" in folder for (commit_id,) in commit_ids)
        }
        if not self._read(external_folders).filter(condition).isEmpty():
            affected_folders.update(external_folders)
        if affected_folders:
            remaining_df = self._read(sorted(affected_folders)).filter(
                ~condition.eqNullSafe(True)
            )
            self._change(
                remaining_df, lambda folder: folder not in affected_folders, None
            )

    def compact_partitions(self, max_folders: int) -> None:
        """Compact each partition that appends have spread over more than `max_folders` folders."""
        folder_counts = Counter(map(_partition_value, self.folders()))
        if fragmented_partitions := {
            value for value, n in folder_counts.items() if n > max_folders
        }:
            self.replace_partitions(
                self.read(fragmented_partitions), fragmented_partitions
            )

    def holds(self, load: Load) -> bool:
        """Return whether `load` has already been committed."""
        last_load = self._current().last_loads.get(load.source)
        return last_load is not None and last_load["number"] >= load.number

    def n_folders(self) -> int:
        """Return the number of active folders. Appends increase it and an overwrite resets it."""
        return len(self._current().folders)

    def retired_folders(self) -> list[str]:
        """List folders from superseded or failed writes, for the retention policy to expire.

        An in-progress write looks like a failed one, so call this only when no writer is active.
        """
        active_folders = {
            folder.rsplit("/part=", 1)[0] for folder in self._current().folders
        }
        names = list_names(self.spark, f"{self.location}/data")
        return sorted(
            {f"{self.location}/data/{name}" for name in names} - active_folders
        )

    def _change(
        self,
        rows: DataFrame,
        keep_folder: Callable[[str], bool],
        load: Load | None,
        notes: Sequence[str] = (),
        check: Callable[[], None] | None = None,
    ) -> WriteResult:
        rows = rows.to(
            StructType([*self.schema, *(rows.schema[name] for name in notes)])
        )
        version = self._current()
        last_load = version.last_loads.get(load.source) if load else None
        if last_load and last_load["number"] > load.number:
            raise ValueError(f"{self.location} already holds a load later than {load}")
        if last_load and last_load["number"] == load.number:
            committed_version = last_load.get("version", version.number)
            return WriteResult(
                self.spark,
                rows.schema,
                last_load["folder"],
                last_load["n_rows"],
                committed_version,
            )

        folder = f"{self.location}/data/{uuid.uuid4().hex}"
        n_rows = self._write(rows, folder)
        if check:
            check()
        version.number += 1
        version.folders = list(filter(keep_folder, version.folders))
        if n_rows:
            version.folders += self._leaf_folders(folder)
        commit_info = dict(folder=folder, n_rows=n_rows, version=version.number)
        if load:
            version.last_loads[load.source] = dict(number=load.number, **commit_info)
        self._publish(version)
        return WriteResult(self.spark, rows.schema, **commit_info)

    def _write(self, rows: DataFrame, folder: str) -> int:
        partition_cols = []
        if self.partition_by is not None:
            partition_cols = ["part"]
            # Unlike a repartition, a rebalance splits a skewed partition across multiple tasks.
            rows = rows.withColumn("part", self.partition_by).hint("rebalance", "part")
        observation = Observation()
        rows.observe(observation, F.count("*").alias("n_rows")).write.parquet(
            folder, partitionBy=partition_cols
        )
        return observation.get["n_rows"]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        df = _scan(
            self.spark,
            self.schema,
            [folder for folder in folders if self._owns(folder)],
        )
        if external_folders := [folder for folder in folders if not self._owns(folder)]:
            df = read_parquet(self.spark, self.schema, external_folders).union(df)
        return df

    def _owns(self, folder: str) -> bool:
        return folder.startswith(f"{self.location}/data/")

    def _leaf_folders(self, folder: str) -> list[str]:
        if self.partition_by is None:
            return [folder]
        return [f"{folder}/{name}" for name in list_names(self.spark, folder, "part=*")]

    def _current(self) -> _Version:
        number = self.version()
        if not number:
            raise FileNotFoundError(f"there is no table at {self.location}")
        return _Version(**read_record(self.spark, self._record_location(number)))

    def _publish(self, version: _Version) -> None:
        publish_record(
            self.spark, self._record_location(version.number), asdict(version)
        )

    def _record_location(self, number: int) -> str:
        return f"{self.location}/versions/{number:010d}.json"


def read_parquet(
    spark: SparkSession, schema: StructType, locations: Sequence[str]
) -> DataFrame:
    """Read the columns in `schema` from Parquet, including Hive-style partition columns."""
    return (
        spark.read.schema(schema)
        .parquet(*map(literal_glob, locations))
        .select(*schema.names)
    )


def _scan(spark: SparkSession, schema: StructType, folders: Sequence[str]) -> DataFrame:
    if not folders:
        # The optimizer recognizes this plan as empty and prunes the joins and unions that use it.
        null_cols = (
            F.lit(None).cast(column.dataType).alias(column.name) for column in schema
        )
        return spark.range(1).select(*null_cols).limit(0)
    return spark.read.schema(schema).parquet(
        *map(literal_glob, folders), recursiveFileLookup=True
    )


def _partition_value(folder: str) -> str:
    return folder.rpartition("/part=")[2]
