"""Streaming ingestion jobs: file staging, deduplication and routing of late-arriving lines."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.cleaning import clean_lines
from tallyline.plans.billing.book import Book
from tallyline.schema import RECEIPT_FIELDS, RECEIPT_SCHEMA
from tallyline.sources.deliveries import EMPTY, arrived_deliveries
from tallyline.sources.listing import list_files
from tallyline.sources.tables import Load
from tallyline.storage import literal_glob
from tallyline.streaming.base import StreamJob


class FileStaging(StreamJob):
    """Stages each CSV file of one feed exactly once. Expects `stream_files` on `inbox` as input.

    Files that are empty or lack required columns are recorded in the book's file log without
    failing the query. If `numbered` is set, `seq` is the row's record number, even in large files.
    """

    def __init__(
        self,
        book: Book,
        feed: int,
        inbox: str,
        date_formats: Sequence[str] = (),
        *,
        numbered: bool = False,
    ):
        super().__init__(book.spark, f"{book.folder}/watch-{feed}")
        self.book = book.create_tables()
        self.feed = feed
        self.inbox = inbox
        self.date_formats = date_formats
        self.numbered = numbered

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    def write_batch(self, batch: DataFrame, load: Load) -> None:
        with _cache_batch(batch):
            deliveries = arrived_deliveries(batch, numbered=self.numbered)
            deliveries.zero_byte_files = self._new_zero_byte_files
            self.book.stage_files(self.feed, deliveries, load, self.date_formats)

    def result(self) -> DataFrame:
        return self.book.staging[self.feed].read()

    def _new_zero_byte_files(self) -> DataFrame:
        """Return zero-byte files not yet logged. They trigger a batch but add no rows to it."""
        zero_byte_df = list_files(
            self.spark, literal_glob(self.inbox)
        ).zero_byte_files()
        logged_df = (
            self.book.file_log[self.feed].read().filter(F.col("status") == EMPTY)
        )
        return zero_byte_df.join(logged_df, "path", "left_anti")


class VersionDeduplicator(StreamJob):
    """Deduplicates receipt versions per feed, emitting each in the batch where it first appears.

    Lines are first deduplicated within `N_SALTS` salt buckets, so that a heavily duplicated line
    does not skew a single task.
    """

    N_SALTS = 256

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.versions = self.table("versions", f"feed int, {RECEIPT_SCHEMA}")

    def transform(self, stream: DataFrame) -> DataFrame:
        salt = F.pmod(F.xxhash64("line_id"), F.lit(self.N_SALTS)).alias("salt")
        salted_df = clean_lines(stream).select("feed", *RECEIPT_FIELDS, salt)
        return salted_df.dropDuplicates().drop("salt").dropDuplicates()

    def write_batch(self, batch: DataFrame, load: Load) -> None:
        self.versions.append(batch, load)

    def result(self) -> DataFrame:
        return self.versions.read()


class LateLineRouter(StreamJob):
    """Routes lines that arrive after their month closes to adjustments, and the rest to staging.

    A month closes at midnight, `grace_days` after its end.
    """

    def __init__(self, book: Book, grace_days: int):
        super().__init__(book.spark, f"{book.folder}/late-lines")
        self.book = book.create_tables()
        self.grace_days = grace_days
        self.adjustments = self.table(
            "adjustments", f"feed int, line_id bigint, {RECEIPT_SCHEMA}, days_late int"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        cutoff_date = F.date_add(F.last_day("date"), 1 + self.grace_days)
        days_late = F.datediff(F.col("received_at").cast("date"), cutoff_date).alias(
            "days_late"
        )
        return clean_lines(stream).select("feed", "line_id", *RECEIPT_FIELDS, days_late)

    def write_batch(self, batch: DataFrame, load: Load) -> None:
        is_late = F.col("days_late") >= 0
        with _cache_batch(batch):
            self.adjustments.append(batch.filter(is_late), load)
            for feed in self.book.staging:
                self.book.stage_lines(
                    feed, batch.filter(~is_late & (F.col("feed") == feed)), load
                )

    def result(self) -> DataFrame:
        return self.adjustments.read()


@contextmanager
def _cache_batch(batch: DataFrame) -> Iterator[None]:
    """Cache a batch used by several writes. Lost partitions are recomputed from source files."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()
