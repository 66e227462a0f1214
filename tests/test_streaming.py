"""Streaming jobs match batch results regardless of input order, batching and restarts."""

import gzip
import shutil
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyline.catalog import JOBS
from tallyline.operators.joins import BROADCAST_CONFIG_KEY
from tallyline.plans.billing.book import Book
from tallyline.schema import RECEIPT_FIELDS
from tallyline.sources.dataset import FEED_TABLES, Dataset
from tallyline.sources.tables import Load, Table
from tallyline.streaming.corrections import CorrectionMatcher
from tallyline.streaming.intake import FileStaging
from tallyline.streaming.keyed import KeyedTable
from tallyline.streaming.ledger import LiveSummary
from tallyline.streaming.sources import stream_files, stream_lines
from tests.support import (
    assert_matches_sql,
    create_df,
    collect_sorted_rows,
    settings,
    inject_commit_failure,
)

N_BATCHES = 3

# The last table that each streaming job writes in a micro-batch.
FINAL_TABLES = {
    "stream_files_to_staging": "file-log-2",
    "stream_drop_resent_lines": "versions",
    "stream_late_lines": "staging-2",
    "stream_upsert_ledger": "ledger",
    "stream_billing_summary": "summary",
    "stream_match_corrections": "matches",
    "stream_feed_health": "windows",
    "stream_client_silences": "alerts",
}


def append_input_batch(source_dir: str, target_dir: Path, batch_index: int) -> None:
    """Append one randomly assigned batch of each streaming input table to `target_dir`."""
    for name in ("base_feed", "override_feed", "feed_files"):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        shuffled_indices = Random(3).sample(range(len(table)), len(table))
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(shuffled_indices[batch_index::N_BATCHES]),
            table_dir / f"{batch_index}.parquet",
        )
    shutil.copyfile(
        f"{source_dir}/receipt_ledger.parquet", target_dir / "receipt_ledger.parquet"
    )


@pytest.mark.parametrize("name", FINAL_TABLES)
def test_exactly_once_with_restarts_and_out_of_order_batches(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    def run_stream():
        return JOBS[name](
            spark, str(tmp_path / "data"), work_dir=str(tmp_path / "work")
        )

    append_input_batch(awkward_dir, tmp_path / "data", 0)
    run_stream()
    for batch_index, published in ((1, False), (2, True)):
        append_input_batch(awkward_dir, tmp_path / "data", batch_index)
        with monkeypatch.context() as patch:
            inject_commit_failure(patch, FINAL_TABLES[name], published=published)
            with pytest.raises(StreamingQueryException, match="stopped"):
                run_stream()
        result_df = run_stream()
    assert_matches_sql(result_df, name, awkward_dir)


def test_streaming_upserts_match_sql_with_compaction_and_broadcast_disabled(
    spark, awkward_dir, tmp_path
):
    for batch_index in range(N_BATCHES):
        append_input_batch(awkward_dir, tmp_path, batch_index)
    feed_paths = {
        feed: str(tmp_path / f"{table}.parquet") for feed, table in FEED_TABLES.items()
    }
    summary = LiveSummary(spark, str(tmp_path / "summary"))
    matcher = CorrectionMatcher(
        spark, str(tmp_path / "matcher"), timedelta(7), timedelta(1)
    )
    summary.receipts.max_appends = matcher.matches.max_appends = 1
    with settings(spark, {BROADCAST_CONFIG_KEY: "-1"}):
        for name, job in [("billing_summary", summary), ("match_corrections", matcher)]:
            result_df = job.catch_up(stream_lines(spark, feed_paths, bytes_per_batch=1))
            assert_matches_sql(result_df, f"stream_{name}", awkward_dir)
    assert (
        summary.receipts.versions.n_folders()
        == matcher.matches.versions.n_folders()
        == 1
    )


def test_on_time_lines_are_staged(spark, awkward_dir, tmp_path):
    n_late = JOBS["stream_late_lines"](
        spark, awkward_dir, work_dir=str(tmp_path)
    ).count()
    n_staged = Book(spark, str(tmp_path)).staged().count()
    assert n_late > 0 and n_staged > 0
    assert n_late + n_staged == Dataset(spark, awkward_dir).cleaned_lines().count()


def test_file_stream_logs_rejected_files_and_continues(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    book = Book(spark, str(tmp_path / "book"))
    job = FileStaging(book, 1, str(inbox))
    original_conf = spark.conf.getAll
    query = job.start(stream_files(spark, str(inbox)), every="100 milliseconds")
    # Synthetic input files.
    files = {
        "poor {1}.csv": "number,client_code,client_type\nR1,K,C\n",
        "zero.csv": "",
        "good [2] 100%.csv": "number,date,client_code,amount,client_type\nR2,2025-01-01,K,5,C\n",
    }
    try:
        for name, text in files.items():
            (inbox / "_upload").write_text(text)
            (inbox / "_upload").rename(inbox / name)
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result().select("stt", "amount")) == [("R2", 5)]
    assert collect_sorted_rows(book.file_log[1].read().drop("path", "load_no")) == [
        (False, ["date", "amount"], 0, "missing_columns"),
        (False, list(RECEIPT_FIELDS), 0, "empty"),
        (True, [], 1, "read"),
    ]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("numbered", [False, True])
def test_stages_mix_of_small_large_and_compressed_files(spark, tmp_path, numbered):
    inbox = tmp_path / "inbox [june]"
    inbox.mkdir()
    header = "stt,date,client_code,client_type,amount\n"
    line = "R1,2025-01-01,K,C,5\n"
    (inbox / "a small.csv").write_text(header + line)
    (inbox / "b+large 100%.csv").write_text(header + line * 30)
    (inbox / "c.csv.gz").write_bytes(gzip.compress((header + line * 2).encode()))
    (inbox / "d blank.csv").write_text("\n" * 500)
    book = Book(spark, str(tmp_path / "book"))
    job = FileStaging(book, 2, str(inbox), numbered=numbered)
    job.catch_up(stream_files(spark, str(inbox), whole_file_bytes=200))
    log_rows = book.file_log[2].read().collect()
    assert {
        row.path.rpartition("/")[2]: (row.accepted, row.n_kept) for row in log_rows
    } == {
        "a small.csv": (True, 1),
        "b+large 100%.csv": (True, 30),
        "c.csv.gz": (True, 2),
        "d blank.csv": (False, 0),
    }


def test_matcher_prunes_partitions_outside_match_window(spark, tmp_path):
    matcher = CorrectionMatcher(spark, str(tmp_path), timedelta(7), timedelta(1))

    def write_line(line_id: int, feed: int, day: int) -> None:
        row = {
            "line_id": line_id,
            "stt": "R",
            "received_at": datetime(2024, 4, day),
            "feed": feed,
        }
        matcher.write_batch(
            create_df(spark, [row], matcher.lines.schema.toDDL()), Load("test", line_id)
        )

    write_line(0, feed=1, day=1)
    # Corrupt the file so that any attempt to read it fails.
    next(tmp_path.glob("lines/data/*/part=2024-04-01/*.parquet")).write_text(
        "unreadable"
    )
    write_line(1, feed=1, day=13)
    write_line(2, feed=2, day=20)
    assert collect_sorted_rows(matcher.result().select("line_id", "base_line_id")) == [
        (2, 1)
    ]


def test_missing_feed_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_lines(spark, {1: str(tmp_path / "absent")})


def test_compaction_keeps_current_row_per_key(spark, tmp_path):
    schema = "key string, rank int, note string"
    versions = Table(spark, str(tmp_path), schema).create()
    keyed_table = KeyedTable(versions, ["key"], ["rank"], max_appends=2)
    batches = [
        [("a", 2, "best")],
        [("a", 1, "late"), ("b", 1, "old")],
        [("b", 5, "new")],
    ]
    for batch_id, batch in enumerate(batches):
        keyed_table.upsert(create_df(spark, batch, schema), Load("test", batch_id))
        keyed_table.compact_if_due()
    assert collect_sorted_rows(keyed_table.versions.read()) == [
        ("a", 2, "best"),
        ("b", 5, "new"),
    ]
