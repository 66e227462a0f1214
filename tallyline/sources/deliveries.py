"""Read CSV deliveries, resolving columns from each file's own header.

Column order and spelling vary from file to file. A small file is split into records by the task
that reads it, without a shuffle. Files larger than `WHOLE_FILE_BYTES` are read line by line and
distributed across tasks, as are compressed files, whose uncompressed size is unknown. Both read
paths produce the same records for the same content.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.csv_text import (
    first_record,
    split_fields,
    split_records,
    unquote,
)
from tallyline.functions.rows import with_pushdown_barrier
from tallyline.functions.text import MISSING_MARKERS, null_if_missing
from tallyline.operators.columns import MissingColumnsError, describe_headers
from tallyline.operators.joins import look_up
from tallyline.schema import RECEIPT_FIELDS
from tallyline.sources.large_csv import (
    LargeFiles,
    parse_numbered_records,
    parse_ordered_records,
    scan_lines,
)
from tallyline.sources.listing import Listing, list_files
from tallyline.storage import literal_glob, materialize

log = logging.getLogger(__name__)

WHOLE_FILE_BYTES = 16 * 2**20

# Sort keys for arrival order: file path, then position within the file.
RECORD_ORDER = ("path", "block", "record_no")

# Array columns holding a record's extra fields: the sorted names and the matching values.
ALL_EXTRA = ("extra_names", "extra_values")

# File statuses. An empty file has no records, not even a header.
READ = "read"
EMPTY = "empty"
MISSING_COLUMNS = "missing_columns"

# File extensions that Spark decompresses.
_COMPRESSED = r"(?i)\.(gz|bz2|deflate|lz4|snappy|zst|zstd)\z"


class RejectedFileError(MissingColumnsError):
    """Raised for a delivery that cannot be billed. `status` gives the reason."""

    def __init__(self, path: str, status: str, missing: Sequence[str]):
        super().__init__(
            f"{path} is empty and so" if status == EMPTY else path, missing
        )
        self.source = path
        self.status = status


@dataclass
class Deliveries:
    """A set of CSV files, created by `read_deliveries` or `arrived_deliveries`.

    Rejections are collected to the driver. That list is no longer than Spark's own file listing.
    """

    # `path` and `text` of the files that are read whole.
    texts: DataFrame
    # Large or compressed files, if any.
    large: LargeFiles | None = None
    # Returns the `path` of zero-byte files, which appear in neither `texts` nor `large`.
    zero_byte_files: Callable[[], DataFrame] | None = None

    @cached_property
    def headers(self) -> DataFrame:
        """One row per file, with its `path` and the columns added by `describe_headers`."""
        return describe_headers(
            self._with_header().drop("text").union(self._other_headers())
        )

    def refusals(self) -> list[RejectedFileError]:
        """Return an error for each file that is empty or lacks required columns, sorted by path."""
        return _as_errors(self.headers.agg(_collect_rejected_files()).first()[0])

    def require_columns(self) -> None:
        """Log all rejected files and raise the first error, if any."""
        report_rejected_files(self.refusals(), skip_refused=False)

    def records(
        self, extra: Sequence[str] = (), *, all_extra: bool = False
    ) -> DataFrame:
        """Return one row per data record from the files that have all required columns.

        The result has the `RECORD_ORDER` columns, plus the five receipt fields and the `extra`
        columns as untrimmed strings. With `all_extra`, the `ALL_EXTRA` arrays hold every other
        column in the source file. Missing fields are null; fields beyond the header are ignored.
        """
        return self._records(describe_headers(self._with_header()), extra, all_extra)

    def records_and_refusals(
        self, extra: Sequence[str] = (), *, all_extra: bool = False
    ) -> tuple[DataFrame, Callable[[], list[RejectedFileError]]]:
        """Return the `records` and a callable that lists rejected files, using a single scan.

        The callable blocks until the records have been written.
        """
        observation = Observation()
        files = describe_headers(self._with_header()).observe(
            observation, _collect_rejected_files()
        )

        def get_rejections() -> list[RejectedFileError]:
            unobserved = (
                describe_headers(self._other_headers())
                .agg(_collect_rejected_files())
                .first()[0]
            )
            return _as_errors([*observation.get["refused"], *unobserved])

        return self._records(files, extra, all_extra), get_rejections

    def report(
        self, valid_rows: DataFrame, errors: Sequence[RejectedFileError]
    ) -> DataFrame:
        """Return each file's `status`, `missing_names`, `accepted` flag and valid row count."""
        rejected_files = pa.table(
            {
                "path": pa.array([error.source for error in errors], pa.string()),
                "status": pa.array([error.status for error in errors], pa.string()),
                "missing": pa.array(
                    [error.missing for error in errors], pa.list_(pa.string())
                ),
            }
        )
        entries = valid_rows.select("path", F.lit(True).alias("is_kept"))
        paths = self.texts.select("path")
        if self.large is not None:
            paths = paths.union(self.large.headers.select("path"))
        for files in (paths, valid_rows.sparkSession.createDataFrame(rejected_files)):
            entries = entries.unionByName(files, allowMissingColumns=True)
        return entries.groupBy("path").agg(
            (F.count("status") == 0).alias("accepted"),
            F.flatten(F.collect_set("missing")).alias("missing_names"),
            F.count("is_kept").alias("n_kept"),
            F.coalesce(F.max("status"), F.lit(READ)).alias("status"),
        )

    def _records(
        self, files: DataFrame, extra: Sequence[str], all_extra: bool
    ) -> DataFrame:
        names = [*RECEIPT_FIELDS, *extra]
        exploded_records = F.posexplode(split_records(F.col("text"))).alias(
            "record_no", "record"
        )
        records = (
            _with_field_positions(files, names, all_extra)
            .select("path", "layout", F.lit(0).alias("block"), exploded_records)
            .filter(F.col("record_no") > 0)
        )
        if self.large is not None:
            layouts = _with_field_positions(
                describe_headers(self.large.headers), names, all_extra
            )
            large_records = look_up(
                self.large.records, layouts.select("path", "layout"), ["path"]
            )
            records = records.unionByName(large_records)

        raw = {
            f"value_{i}": _field_at(F.col("layout.positions")[i])
            for i in range(len(names))
        }
        values = [
            null_if_missing(f"sent.{key}").alias(name) for key, name in zip(raw, names)
        ]
        if all_extra:
            raw["extra"] = F.transform("layout.extra_positions", _field_at)
            extra_values = F.transform(
                "sent.extra", lambda v: F.when(~v.isin(*MISSING_MARKERS), v)
            )
            values += [F.col("layout.extra_names"), extra_values.alias("extra_values")]
        parsed = F.struct(*(value.alias(key) for key, value in raw.items()))
        return (
            records.withColumn("fields", split_fields(F.col("record")))
            .withColumn("sent", with_pushdown_barrier(parsed))
            .select(
                "path",
                *(F.col(name).cast("bigint") for name in RECORD_ORDER[1:]),
                *values,
            )
        )

    def _with_header(self) -> DataFrame:
        return self.texts.withColumn("header", first_record(F.col("text")))

    def _other_headers(self) -> DataFrame:
        """Return the `path` and `header` of the files that are not in `texts`."""
        files = self.zero_byte_files() if self.zero_byte_files else self.texts.limit(0)
        headers = files.select("path", F.lit("").alias("header"))
        return headers if self.large is None else headers.union(self.large.headers)


def read_deliveries(
    spark: SparkSession,
    location: str | Sequence[str],
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    *,
    numbered: bool = True,
) -> Deliveries:
    """Read the CSV files that `list_files` finds at `location`. Each is either read or rejected.

    If `numbered`, `record_no` is the 1-based index of each data record in its file. Billing only
    needs `RECORD_ORDER`, which is much cheaper to compute for large files.
    """
    listing = list_files(spark, location)
    # Spark uses filters on `_metadata` to prune files before opening them.
    name = F.col("_metadata.file_name")
    size = F.col("_metadata.file_size")
    is_large = _is_large(name, size, whole_file_bytes)
    texts = listing.with_original_paths(
        _decode_file_contents(listing.files.filter(~is_large))
    )
    return Deliveries(
        texts, _read_large_files(listing, is_large, numbered), listing.zero_byte_files
    )


def to_file_arrivals(
    files: DataFrame, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Convert a ``binaryFile`` stream to `path` and `text` columns.

    Large files are not read at this stage and have a null `text`.
    """
    is_large = _is_large(F.col("path"), F.col("length"), whole_file_bytes)
    large_files = files.filter(is_large).select("path")
    return _decode_file_contents(files.filter(~is_large)).unionByName(
        large_files, allowMissingColumns=True
    )


def arrived_deliveries(batch: DataFrame, *, numbered: bool = True) -> Deliveries:
    """Read the files in a `to_file_arrivals` micro-batch. See `read_deliveries` for `numbered`."""
    texts = batch.filter(F.isnotnull("text")).select("path", "text")
    # Only the paths of large files are collected, and the stream limits the batch size.
    large_files = batch.filter(F.isnull("text")).select("path").collect()
    if not large_files:
        return Deliveries(texts)
    listing = list_files(
        batch.sparkSession, [literal_glob(file.path) for file in large_files]
    )
    return Deliveries(texts, _read_large_files(listing, F.lit(True), numbered))


def report_rejected_files(
    errors: Sequence[RejectedFileError], skip_refused: bool
) -> None:
    """Log an error for each rejected file, and raise the first unless `skip_refused` is set."""
    for error in errors:
        log.error("%s", error)
    if errors and not skip_refused:
        raise errors[0]


def _read_large_files(
    listing: Listing, is_large: Column, numbered: bool
) -> LargeFiles | None:
    paths = listing.files.filter(is_large).select("path")
    if paths.isEmpty():
        return None
    lines = scan_lines(paths.sparkSession, listing.locations).filter(is_large)
    headers, records = (
        parse_numbered_records(lines) if numbered else parse_ordered_records(lines)
    )
    # A compressed file may decompress to zero lines. The left join keeps it so it gets rejected.
    headers = materialize(paths.join(headers, "path", "left").fillna(""))
    return LargeFiles(*map(listing.with_original_paths, (headers, records)))


def _is_large(name: Column, size: Column, whole_file_bytes: int) -> Column:
    return (size > whole_file_bytes) | name.rlike(_COMPRESSED)


def _decode_file_contents(files: DataFrame) -> DataFrame:
    return files.select("path", F.col("content").cast("string").alias("text"))


def _collect_rejected_files() -> Column:
    """Aggregate `describe_headers` rows into each rejected file's path, status and missing columns."""
    status = F.when(F.size("header_names") == 0, EMPTY).otherwise(MISSING_COLUMNS)
    rejection = F.concat(F.array("path", status), "missing_names")
    return F.collect_set(F.when(~F.col("accepted"), rejection)).alias("refused")


def _as_errors(rejected: list[list[str]]) -> list[RejectedFileError]:
    return [
        RejectedFileError(path, status, missing)
        for path, status, *missing in sorted(rejected)
    ]


def _with_field_positions(
    files: DataFrame, names: Sequence[str], all_extra: bool
) -> DataFrame:
    """Keep the accepted files from `describe_headers` and add their 1-based field positions."""

    def find_position(name: Column | str) -> Column:
        return F.array_position("header_names", name).cast("int")

    layout = [F.array(*map(find_position, names)).alias("positions")]
    if all_extra:
        extra_names = F.sort_array(F.array_distinct("extra_names"))
        layout.append(extra_names.alias("extra_names"))
        layout.append(F.transform(extra_names, find_position).alias("extra_positions"))
    # Drop rejected files with explode, because a filter would make Spark parse the header twice.
    layout_if_accepted = F.when(F.col("accepted"), F.array(F.struct(*layout)))
    return files.withColumn("layout", F.explode(layout_if_accepted))


def _field_at(position: Column) -> Column:
    return unquote(F.get("fields", position - 1))
