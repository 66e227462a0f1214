"""Turn feeds of shipment receipts into billing reports."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyline.catalog import JOBS
from tallyline.operators.columns import MissingColumnsError
from tallyline.plans.billing.book import Book
from tallyline.plans.billing.recency import (
    MergedFiles,
    merge_files_by_recency,
    write_recency_report,
)
from tallyline.plans.billing.run import BillingRun, TaskNotReadyError, new_run_id
from tallyline.plans.billing.trace import trace_file_lineage
from tallyline.plans.upkeep.staging import compact, roll_back_load
from tallyline.schema import BASE, FEEDS, OVERRIDE
from tallyline.session import start_session
from tallyline.sources.exports import get_latest_version_dir
from tallyline.streaming.intake import FileStaging
from tallyline.streaming.sources import stream_files

# Errors caused by user input, reported with a message instead of a stack trace.
USER_ERRORS = (
    FileNotFoundError,
    FileExistsError,
    MissingColumnsError,
    TaskNotReadyError,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, starting a Spark session if none is provided."""
    _run_command(_build_parser(), argv, spark)


def run_job_command(
    program: str,
    jobs: Mapping[str, Callable[..., DataFrame]],
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
) -> None:
    """Run a CLI equivalent to the ``job`` subcommand for a custom set of jobs."""
    parser = ArgumentParser(
        prog=program, parents=[_master_option()], description=_job.__doc__
    )
    parser.set_defaults(command=_job)
    _add_job_subcommands(parser, jobs)
    _run_command(parser, argv, spark)


def _run_command(
    parser: ArgumentParser, argv: Sequence[str] | None, spark: SparkSession | None
) -> None:
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyline").setLevel(logging.INFO)
    try:
        options.command(spark or start_session(options.master), options)
    except USER_ERRORS as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _bill(spark: SparkSession, options: Namespace) -> None:
    """Run the full billing pipeline: stage both feeds, merge, summarise and export."""
    counts = _create_billing_run(spark, options).run_all(
        _get_feed_locations(options), options.report
    )
    print(json.dumps(counts))


def _task(spark: SparkSession, options: Namespace) -> None:
    """Execute a single task of a billing run."""
    run = _create_billing_run(spark, options)
    tasks = {
        "create-tables": run.create_tables,
        "stage": lambda: run.stage(options.feed, options.location),
        "merge": run.merge,
        "report": lambda: run.report(options.report),
    }
    print(json.dumps(tasks[options.task]()))


def _bill_by_recency(spark: SparkSession, options: Namespace) -> None:
    """Write a report from the latest version of each receipt, without using any tables."""
    receipts = _merge_input_files(spark, options).receipts
    print(
        json.dumps(
            {"report_rows": write_recency_report(receipts, options.report).count()}
        )
    )


def _merge_by_recency(spark: SparkSession, options: Namespace) -> None:
    """Output the latest version of each receipt, including all extra columns in the input files."""
    _write_or_show(_merge_input_files(spark, options).with_extra_columns(), options)


def _trace(spark: SparkSession, options: Namespace) -> None:
    """Show each staged file's rejection reason, or the receipts and amounts it adds to the bill."""
    _write_or_show(trace_file_lineage(Book(spark, options.book)), options)


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Watch a directory and stage each new CSV file exactly once."""
    job = FileStaging(
        Book(spark, options.book), options.feed, options.folder, options.date_formats
    )
    job.start(stream_files(spark, options.folder), options.every).awaitTermination()


def _current_report(spark: SparkSession, options: Namespace) -> None:
    """Print the directory of the latest complete report version."""
    print(get_latest_version_dir(spark, options.report))


def _rebuild(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the merged table, the summary and the report from staged data."""
    book = Book(spark, options.book)
    counts = {"merged_rows": book.merge(), "report_rows": book.summarize()}
    book.export(options.report)
    print(json.dumps(counts))


def _withdraw(spark: SparkSession, options: Namespace) -> None:
    """Roll back one day's load and list the affected receipts."""
    _write_or_show(
        roll_back_load(Book(spark, options.book), options.feed, options.staged_on),
        options,
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the staging tables, keeping the current row per receipt and feed."""
    print(json.dumps({"staged_rows": compact(Book(spark, options.book)).count()}))


def _retired(spark: SparkSession, options: Namespace) -> None:
    """List directories that no table references. Run only when the book has no active writers."""
    for table in Book(spark, options.book).tables().values():
        for folder in table.retired_folders():
            print(folder)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL query against a book's tables."""
    _write_or_show(
        Book(spark, options.book).sql(options.query, options.values), options
    )


def _job(spark: SparkSession, options: Namespace) -> None:
    """Run a named job on a data folder."""
    parameters = {
        name: vars(options)[name] for name in _get_job_parameters(options.job)
    }
    _write_or_show(options.job(spark, options.data, **parameters), options)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=40)


def _create_billing_run(spark: SparkSession, options: Namespace) -> BillingRun:
    book = Book(spark, options.book)
    return BillingRun(book, options.run_id, options.skip_refused, options.date_formats)


def _merge_input_files(spark: SparkSession, options: Namespace) -> MergedFiles:
    locations = _get_feed_locations(options)
    return merge_files_by_recency(
        spark, locations, options.skip_refused, options.date_formats
    )


def _get_feed_locations(options: Namespace) -> dict[int, list[str]]:
    return {BASE: options.base, OVERRIDE: options.override}


def _build_parser() -> ArgumentParser:
    book = _build_shared_option(
        "--book", required=True, help="folder of the billing tables"
    )
    base = _build_shared_option(
        "--base", nargs="+", required=True, help="CSV files, folders or globs"
    )
    override = _build_shared_option(
        "--override", nargs="+", required=True, help="the same for the overrides"
    )
    report = _build_shared_option(
        "--report", required=True, help="folder of the CSV report"
    )
    output = _output_option()
    feed = _build_shared_option(
        "feed", type=int, choices=FEEDS, help="1 for base, 2 for override"
    )
    skip = _build_shared_option(
        "--skip-refused", action="store_true", help="go on when a file is refused"
    )
    date_formats = _build_shared_option(
        "--date-formats", nargs="+", default=(), help="accept also, say, dd/MM/yyyy"
    )

    parser = ArgumentParser(
        prog="tallyline", parents=[_master_option()], description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *options: ArgumentParser
    ) -> ArgumentParser:
        description = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=options, help=description, description=description
        )
        subparser.set_defaults(command=handler)
        return subparser

    bill_parser = add_command(
        "bill", _bill, base, override, book, report, skip, date_formats
    )
    bill_parser.add_argument(
        "--run-id", default=new_run_id(), help="give it again to resume the run"
    )

    task_parser = add_command("task", _task, book)
    task_parser.add_argument(
        "--run-id", required=True, help="name that the run's tasks share"
    )
    task_parser.set_defaults(skip_refused=False, date_formats=())
    task_subparsers = task_parser.add_subparsers(dest="task", required=True)
    task_subparsers.add_parser("create-tables")
    stage_parser = task_subparsers.add_parser(
        "stage", parents=[feed, skip, date_formats]
    )
    stage_parser.add_argument("location", help="CSV file, folder or glob")
    task_subparsers.add_parser("merge")
    task_subparsers.add_parser("report", parents=[report])

    add_command(
        "bill-by-recency", _bill_by_recency, base, override, report, skip, date_formats
    )
    add_command(
        "merge-by-recency",
        _merge_by_recency,
        base,
        override,
        output,
        skip,
        date_formats,
    )
    add_command("trace", _trace, book, output)

    watch_parser = add_command("watch", _watch, book, feed, date_formats)
    watch_parser.add_argument("folder", help="where the feed's files arrive")
    watch_parser.add_argument(
        "--every", help="such as '5 minutes'; without it, stop when caught up"
    )
    add_command("rebuild", _rebuild, book, report)
    add_command("current-report", _current_report, report)

    withdraw_parser = add_command("withdraw", _withdraw, book, feed, output)
    withdraw_parser.add_argument(
        "staged_on", type=date.fromisoformat, help="the day of the faulty load"
    )
    add_command("compact", _compact, book)
    add_command("retired", _retired, book)

    sql_parser = add_command("sql", _sql, book, output)
    sql_parser.add_argument(
        "query", help="over stt1_raw, stt2_raw, stt_merged and billing_summary"
    )
    sql_parser.add_argument("values", nargs="*", help="one for each ? in the query")

    _add_job_subcommands(add_command("job", _job), JOBS)
    return parser


def _add_job_subcommands(
    parser: ArgumentParser, jobs: Mapping[str, Callable[..., DataFrame]]
) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    data = _build_shared_option(
        "--data", required=True, help="folder of the input tables, or a book"
    )
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        job_options = (
            _build_parameter_option(*parameter)
            for parameter in _get_job_parameters(job).items()
        )
        options = [data, _output_option(), *job_options]
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            name, parents=options, help=summary, description=description
        )
        subparser.set_defaults(job=job)


def _master_option() -> ArgumentParser:
    return _build_shared_option(
        "--master", help="Spark master, unless spark-submit sets it"
    )


def _output_option() -> ArgumentParser:
    return _build_shared_option(
        "--output", help="new Parquet folder; without it, show the first rows"
    )


def _build_shared_option(name: str, **kwargs) -> ArgumentParser:
    """Build a parent parser with a single option that multiple commands can share."""
    parser = ArgumentParser(add_help=False)
    parser.add_argument(name, **kwargs)
    return parser


def _get_job_parameters(job: Callable) -> dict[str, object]:
    """Return a job's keyword-only parameters and their defaults."""
    return inspect.getfullargspec(job).kwonlydefaults or {}


def _build_parameter_option(name: str, default: object) -> ArgumentParser:
    """Build the CLI option for a job parameter, inferring its type from the default value."""
    is_multi_value = isinstance(default, tuple)
    sample_value = default[0] if is_multi_value else default
    if isinstance(sample_value, date | datetime):
        converter = type(sample_value).fromisoformat
    else:
        converter = str if sample_value is None else type(sample_value)
    return _build_shared_option(
        f"--{name.replace('_', '-')}",
        type=converter,
        nargs="+" if is_multi_value else None,
        default=default,
        help=f"default: {', '.join(map(str, default)) if is_multi_value else default}",
    )
