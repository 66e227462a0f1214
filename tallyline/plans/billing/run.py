"""A billing run as five tasks that can be run individually and retried after an interruption.

::

    create_tables -> stage(1), stage(2) -> merge -> report

Tasks exchange data through the book's tables, so each can run as a separate Spark application
under any scheduler.
"""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from tallyline.operators.cleaning import clean_lines
from tallyline.operators.columns import standardize_columns
from tallyline.plans.billing.book import Book
from tallyline.session import run_concurrently
from tallyline.sources.deliveries import read_deliveries
from tallyline.sources.tables import Load
from tallyline.storage import publish_record, read_record

log = logging.getLogger(__name__)

Counts = dict[str, int]

# One or more paths to a feed's CSV files, or a DataFrame of its raw lines with a `line_id`.
FeedInput = str | Sequence[str] | DataFrame


class TaskNotReadyError(RuntimeError):
    """Raised when a task is started before its upstream tasks have completed."""


def new_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class BillingRun:
    """A single run against a `Book`, identified across restarts by its `run_id`.

    A completed task saves its row counts under ``<book>/runs/<run_id>/``, and rerunning it only
    returns those counts. A file that is empty or lacks required columns fails its task with nothing
    staged, unless `skip_refused` is set, in which case it is logged and skipped.
    """

    book: Book
    run_id: str = field(default_factory=new_run_id)
    skip_refused: bool = False
    date_formats: Sequence[str] = ()

    def create_tables(self) -> Counts:
        """Task: create the book's tables, preserving any existing data."""

        def execute() -> Counts:
            self.book.create_tables()
            return {}

        return self._once("create-tables", execute, after=[])

    def stage(self, feed: int, source: FeedInput) -> Counts:
        """Task: clean one feed and append it to staging."""
        return self._once(
            f"stage-{feed}",
            lambda: {f"stt{feed}_rows": self.write_feed(feed, source)},
            after=["create-tables"],
        )

    def merge(self) -> Counts:
        """Task: rebuild the merged table, once every feed is staged."""
        staging_tasks = [f"stage-{feed}" for feed in self.book.staging]
        return self._once(
            "merge", lambda: {"merged_rows": self.book.merge()}, after=staging_tasks
        )

    def report(self, report_dir: str) -> Counts:
        """Task: rebuild the summary table and export it."""

        def execute() -> Counts:
            n_rows = self.book.summarize()
            self.book.export(report_dir)
            return {"report_rows": n_rows}

        return self._once("report", execute, after=["merge"])

    def stage_all(self, sources: Mapping[int, FeedInput]) -> Counts:
        """Run the staging tasks for the given feeds concurrently."""
        results = run_concurrently(
            self.book.spark, *(partial(self.stage, *s) for s in sources.items())
        )
        return {metric: value for counts in results for metric, value in counts.items()}

    def run_all(self, sources: Mapping[int, FeedInput], report_dir: str) -> Counts:
        """Run any pending tasks and return the row counts of all tasks."""
        self.create_tables()
        return self.stage_all(sources) | self.merge() | self.report(report_dir)

    def write_feed(self, feed: int, source: FeedInput) -> int:
        """Clean and stage a feed without marking its task complete. Idempotent within a run."""
        load = Load(f"run-{self.run_id}")
        if isinstance(source, DataFrame):
            cleaned_df = clean_lines(standardize_columns(source), self.date_formats)
            return self.book.stage_lines(feed, cleaned_df, load)
        deliveries = read_deliveries(self.book.spark, source, numbered=False)
        return self.book.stage_files(
            feed, deliveries, load, self.date_formats, self.skip_refused
        )

    def _once(
        self, task_id: str, task_fn: Callable[[], Counts], after: Sequence[str]
    ) -> Counts:
        counts = self._published(task_id)
        if counts is None:
            if pending := [
                upstream for upstream in after if self._published(upstream) is None
            ]:
                raise TaskNotReadyError(
                    f"{task_id} has to wait for {', '.join(pending)}"
                )
            counts = task_fn()
            publish_record(self.book.spark, self._record_location(task_id), counts)
            log.info("run %s: %s is done %s", self.run_id, task_id, counts)
        return counts

    def _published(self, task_id: str) -> Counts | None:
        return read_record(self.book.spark, self._record_location(task_id))

    def _record_location(self, task_id: str) -> str:
        return f"{self.book.folder}/runs/{self.run_id}/{task_id}.json"
