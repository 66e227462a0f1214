"""Persistent billing state: a staging table per feed, the merged receipts and the summary."""

from collections.abc import Callable, Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.cleaning import clean_lines
from tallyline.operators.merging import union_feeds, winners_by_priority
from tallyline.operators.summarizing import summarize
from tallyline.schema import (
    ARRIVAL_ORDER_COLUMNS,
    FEEDS,
    MERGED_SCHEMA,
    STAGING_SCHEMA,
    SUMMARY_SCHEMA,
)
from tallyline.sources.dataset import STAGED_TABLES, Dataset
from tallyline.sources.deliveries import Deliveries, report_rejected_files
from tallyline.sources.exports import write_report
from tallyline.sources.tables import Load, Table, WriteResult

FILE_LOG_SCHEMA = "path string, accepted boolean, missing_names array<string>, n_kept bigint, status string"


class Book:
    """The billing tables stored under one folder.

    Staging is append-only and is the source of truth; the merged and summary tables are rebuilt
    from it. Each step is atomic and returns the number of rows it wrote.
    """

    def __init__(self, spark: SparkSession, folder: str, feeds: Iterable[int] = FEEDS):
        self.spark = spark
        self.folder = folder
        self.staging: dict[int, Table] = {}
        self.file_log: dict[int, Table] = {}
        for feed in feeds:
            self.staging[feed] = Table(
                spark, f"{folder}/staging-{feed}", STAGING_SCHEMA
            )
            log_schema = f"{FILE_LOG_SCHEMA}, load_no bigint"
            self.file_log[feed] = Table(spark, f"{folder}/file-log-{feed}", log_schema)
        self.merged = Table(spark, f"{folder}/merged", MERGED_SCHEMA)
        self.summary = Table(spark, f"{folder}/summary", SUMMARY_SCHEMA)

    def create_tables(self, history: Dataset | None = None) -> "Book":
        """Create any missing tables, seeding new staging tables from `history` if given."""
        if history:
            for feed, table in self.staging.items():
                table.create(starting_from=history.source_for_copy(STAGED_TABLES[feed]))
        for table in self.tables().values():
            table.create()
        return self

    def tables(self) -> dict[str, Table]:
        """Return all tables, keyed by SQL view name."""
        return {
            **{f"stt{feed}_raw": table for feed, table in self.staging.items()},
            **{f"stt{feed}_files": table for feed, table in self.file_log.items()},
            "stt_merged": self.merged,
            "billing_summary": self.summary,
        }

    def sql(self, query: str, parameters: list | dict | None = None) -> DataFrame:
        """Query the current state of `tables`, binding values to ``?`` or ``:name`` markers.

        The tables stay registered as temporary views in the session.
        """
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)
        return self.spark.sql(query, args=parameters)

    def staged(self) -> DataFrame:
        """Return the union of all staging tables, with a `feed` column."""
        return union_feeds({feed: table.read() for feed, table in self.staging.items()})

    def logged_files(self) -> DataFrame:
        """Return the ingestion result of each input CSV file, with a `feed` column."""
        return union_feeds(
            {feed: table.read() for feed, table in self.file_log.items()}
        )

    def stage_lines(
        self, feed: int, cleaned_df: DataFrame, load: Load | None = None
    ) -> int:
        """Append cleaned lines to a feed's staging table, using `line_id` as the arrival order."""
        arrival_cols = {
            "path": F.lit(None),
            "block": F.lit(None),
            "seq": F.col("line_id"),
        }
        return self._append(feed, cleaned_df.withColumns(arrival_cols), load).n_rows

    def stage_files(
        self,
        feed: int,
        deliveries: Deliveries,
        load: Load | None = None,
        date_formats: Sequence[str] = (),
        skip_refused: bool = True,
    ) -> int:
        """Clean CSV files and append them to a feed's staging table in path order.

        Each file's valid row count or rejection reason is written to the feed's file log. If
        `skip_refused` is false, a rejected file raises an error instead and nothing is staged.
        """
        records_df, get_rejections = deliveries.records_and_refusals()
        # After a restart the records may already be staged, in which case they are not read again.
        already_staged = load is not None and self.staging[feed].holds(load)
        get_rejections = cache(
            deliveries.refusals if already_staged else get_rejections
        )
        cleaned_df = clean_lines(records_df, date_formats).withColumnRenamed(
            "record_no", "seq"
        )
        write_result = self._append(
            feed,
            cleaned_df,
            load,
            check=lambda: report_rejected_files(get_rejections(), skip_refused),
        )
        log_df = deliveries.report(write_result.rows, get_rejections())
        self.file_log[feed].append(
            log_df.withColumn("load_no", F.lit(write_result.version - 1)), load
        )
        return write_result.n_rows

    def merge(self) -> int:
        """Overwrite the merged table with the highest-priority version of each receipt."""
        state = self.staging_state()
        return self.merged.replace(
            winners_by_priority(self.staged(), *ARRIVAL_ORDER_COLUMNS), state
        ).n_rows

    def summarize(self) -> int:
        """Rebuild the summary table from the merged table, even if the merged table is empty."""
        return self.summary.replace(summarize(self.merged.read())).n_rows

    def staging_state(self) -> Load:
        """Return a `Load` that identifies the current staging state.

        The merged table is up to date if it has committed this load.
        """
        n_commits = sum(table.version() for table in self.staging.values())
        return Load(f"feeds {sorted(self.staging)}", n_commits)

    def export(self, report_dir: str) -> None:
        """Overwrite the CSV report in `report_dir` with the summary table."""
        write_report(self.summary.read(), report_dir)

    def _append(
        self, feed: int, df: DataFrame, load: Load | None, check: Callable | None = None
    ) -> WriteResult:
        table = self.staging[feed]
        audit_cols = {
            "load_no": F.lit(table.version()),
            "staged_at": F.localtimestamp(),
        }
        return table.append(df.withColumns(audit_cols), load, check)
