"""Versioned CSV exports for downstream systems.

An export is a folder of numbered versions. Each version is a folder of part files, each with a
header. The latest complete version supersedes earlier ones. Versions are never deleted, so the
previous one stays current if a write fails, and published reports remain available.
"""

from collections.abc import Sequence
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.ordering import with_running_total
from tallyline.schema import (
    REPORT_LABELS,
    SUMMARY_METRICS,
    SUMMARY_KEYS,
    SUMMARY_SCHEMA,
)
from tallyline.storage import exists, list_names, literal_glob

# Quotes are escaped by doubling, with no other escape character. Strings are not trimmed, and
# empty strings are not quoted.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

_VERSION_PREFIX = "edition-"
_VERSION_DIGITS = 8
_VERSION_GLOB = _VERSION_PREFIX + "[0-9]" * _VERSION_DIGITS

# A _SUCCESS file marks a version as complete. Enable it explicitly, as a cluster may disable it.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def write_csv(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write `df` as the next version of the export in `folder`, creating the folder if needed.

    Raises `FileExistsError` if the folder contains anything other than an earlier export, so that
    a mistyped path cannot mix CSV files into unrelated data.
    """
    names = list_names(df.sparkSession, folder, "[!._]*")
    for name in names:
        if not fnmatch(name, _VERSION_GLOB):
            raise FileExistsError(f"{folder} is not an earlier export: it holds {name}")
    next_version = int(names[-1].removeprefix(_VERSION_PREFIX)) + 1 if names else 1
    writer = df.write.options(**CSV_DIALECT, **_SUCCESS_MARKER_OPTIONS).partitionBy(
        *partition_by
    )
    writer.csv(f"{folder}/{_VERSION_PREFIX}{next_version:0{_VERSION_DIGITS}}")


def get_latest_version_dir(spark: SparkSession, folder: str) -> str:
    """Return the path of an export's latest complete version."""
    for name in reversed(list_names(spark, folder, _VERSION_GLOB)):
        if exists(spark, f"{folder}/{name}/_SUCCESS"):
            return f"{folder}/{name}"
    raise FileNotFoundError(f"there is no complete export at {folder}")


def read_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read an export using `schema`. Empty string fields are read as empty strings, not nulls."""
    return _scan(spark, folder, schema).fillna("")


def write_report(summary: DataFrame, folder: str) -> None:
    """Write a billing summary with its published column labels, sorted by date and client.

    Reading the part files in name order preserves the global sort order.
    """
    report = summary.select(*SUMMARY_KEYS, *SUMMARY_METRICS).orderBy(*SUMMARY_KEYS)
    write_csv(report.withColumnsRenamed(REPORT_LABELS), folder)


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read an exported daily report using the summary's column names."""
    return read_csv(spark, folder, SUMMARY_SCHEMA)


def read_numbered_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read a report like `read_report`, adding a 1-based `row_no` across all part files."""
    records = _scan(spark, folder, SUMMARY_SCHEMA).withColumns(
        {
            "stretch": F.col("_metadata.file_name"),
            "line": F.monotonically_increasing_id(),
        }
    )
    numbered = with_running_total(records.fillna(""), [], ["line"], F.lit(1))
    return numbered.select(
        F.col("running_total").alias("row_no"), *SUMMARY_KEYS, *SUMMARY_METRICS
    )


def _scan(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    reader = spark.read.options(**CSV_DIALECT, multiLine=True, mode="FAILFAST")
    return reader.schema(schema).csv(
        literal_glob(get_latest_version_dir(spark, folder))
    )
