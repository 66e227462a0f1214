"""Readers for the input tables in a billing data folder.

Each table is stored as ``<name>.parquet``, either a single file or a folder of files:

``base_feed``, ``override_feed``
    Raw feed lines, with their `line_id`, `batch_id` and `received_at`.
``feed_files``
    An archive of CSV deliveries, one file per row.
``staged_base``, ``staged_override``
    Cleaned rows appended by earlier runs, with their arrival order `seq` and `staged_at`.
``receipt_ledger``
    Merged receipts, one row per receipt number.

A book folder is also accepted. In that case staged rows are read from its staging tables, and the
ledger from its merged table.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyline.operators.cleaning import clean_lines, validate_lines
from tallyline.operators.columns import standardize_columns
from tallyline.operators.merging import union_feeds
from tallyline.schema import (
    BASE,
    FEEDS,
    OVERRIDE,
    RECEIPT_SCHEMA,
    STAGED_SCHEMA,
    STAGING_SCHEMA,
)
from tallyline.sources.tables import Table, read_parquet
from tallyline.storage import exists

FEED_TABLES = {BASE: "base_feed", OVERRIDE: "override_feed"}
STAGED_TABLES = {BASE: "staged_base", OVERRIDE: "staged_override"}
LEDGER_TABLE = "receipt_ledger"
ARCHIVE_TABLE = "feed_files"

# The subfolder and schema of each table in a book.
BOOK_TABLES = {
    **{
        table: (f"staging-{feed}", STAGING_SCHEMA)
        for feed, table in STAGED_TABLES.items()
    },
    LEDGER_TABLE: ("merged", RECEIPT_SCHEMA),
}

ARCHIVE_SCHEMA = "file_id bigint, feed int, file_name string, received_at timestamp_ntz, csv_text string"


class Dataset:
    """Lazy readers for the tables in `folder`. Methods that take `feeds` default to both feeds."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.folder}/{table}.parquet"

    def source_for_copy(self, table: str) -> str:
        """Return the source path for a working copy of a table.

        Raises `FileNotFoundError` for book tables, which are maintained by the book's own commands.
        """
        if table in self._book_tables:
            raise FileNotFoundError(
                f"{self.folder} is a book, and has no {table}.parquet to copy"
            )
        return self.path(table)

    def raw_lines(self, *feeds: int) -> DataFrame:
        """Read the raw feed lines, with standardized column names and a `feed` column."""
        paths = {feed: self.path(FEED_TABLES[feed]) for feed in feeds or FEEDS}
        return union_feeds(
            {
                feed: standardize_columns(self.spark.read.parquet(path))
                for feed, path in paths.items()
            }
        )

    def inspected_lines(self, *feeds: int) -> DataFrame:
        """Return all feed lines with the validation results from `validate_lines`."""
        return validate_lines(self.raw_lines(*feeds))

    def cleaned_lines(self, *feeds: int) -> DataFrame:
        """Return the valid feed lines, cleaned and cast to their target types."""
        return clean_lines(self.raw_lines(*feeds))

    def staged(self, *feeds: int) -> DataFrame:
        """Read the staged rows, with a `feed` column."""
        return union_feeds(
            {
                feed: self._read(STAGED_TABLES[feed], STAGED_SCHEMA)
                for feed in feeds or FEEDS
            }
        )

    def ledger(self) -> DataFrame:
        """Read the receipt ledger."""
        return self._read(LEDGER_TABLE, RECEIPT_SCHEMA)

    def known_numbers(self) -> DataFrame:
        """Return the receipt number (`stt`) of every ledger or staged row, including duplicates."""
        return self.ledger().select("stt").unionByName(self.staged().select("stt"))

    def archive(self) -> DataFrame:
        """Read the archived CSV deliveries."""
        return self._read(ARCHIVE_TABLE, ARCHIVE_SCHEMA)

    def _read(self, table: str, schema: str) -> DataFrame:
        if book_table := self._book_tables.get(table):
            return book_table.read()
        return read_parquet(self.spark, StructType.fromDDL(schema), [self.path(table)])

    @cached_property
    def _book_tables(self) -> dict[str, Table]:
        return {
            table: Table(self.spark, f"{self.folder}/{subfolder}", schema)
            for table, (subfolder, schema) in BOOK_TABLES.items()
            if exists(self.spark, f"{self.folder}/{subfolder}/versions")
            and not exists(self.spark, self.path(table))
        }
