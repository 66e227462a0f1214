"""Effects of maintenance jobs on stored tables, including interrupted runs and reruns."""

from datetime import date, datetime

import pytest

from tallyline.catalog import JOBS
from tallyline.operators.merging import winners_by_priority
from tallyline.operators.summarizing import summarize
from tallyline.plans.billing.book import Book
from tallyline.plans.billing.jobs import billing_rerun_on_history
from tallyline.plans.upkeep import jobs
from tallyline.schema import RECEIPT_FIELDS
from tallyline.sources.dataset import Dataset
from tallyline.sources.ledger import Ledger
from tests.support import (
    NO_BROADCAST_SETTINGS,
    TABLE_SCHEMAS,
    assert_matches_sql,
    create_df,
    make_raw_line,
    make_receipt,
    collect_sorted_rows,
    settings,
    inject_commit_failure,
    write_tables,
)


def test_compaction_preserves_merge_result_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    compacted_df = jobs.compact_staging(spark, awkward_dir, work_dir=str(tmp_path))
    book = Book(spark, str(tmp_path))
    assert (
        book.staged().count()
        == compacted_df.count()
        < Dataset(spark, awkward_dir).staged().count()
    )
    book.merge()
    assert_matches_sql(
        book.merged.read().drop("load_no", "path"), "merge_by_priority", awkward_dir
    )
    rerun_df = jobs.compact_staging(spark, awkward_dir, work_dir=str(tmp_path))
    assert rerun_df.filter("rows_removed > 0").isEmpty()


@pytest.mark.parametrize("merged_before", [False, True])
def test_rollback_updates_staging_and_summary(
    spark, awkward_dir, tmp_path, monkeypatch, merged_before
):
    if merged_before:
        JOBS["merge_by_priority"](spark, awkward_dir, work_dir=str(tmp_path))
        monkeypatch.delattr(Book, "merge")
    assert not jobs.roll_back_run(spark, awkward_dir, work_dir=str(tmp_path)).isEmpty()
    staged_df = Dataset(spark, awkward_dir).staged()
    remaining_df = staged_df.filter("feed = 1 or date(staged_at) != '2024-03-11'")
    book = Book(spark, str(tmp_path))
    assert collect_sorted_rows(
        book.staged().select(*staged_df.columns)
    ) == collect_sorted_rows(remaining_df)
    assert collect_sorted_rows(book.summary.read()) == collect_sorted_rows(
        summarize(winners_by_priority(remaining_df, "seq"))
    )


def test_backfill_rewrites_only_target_dates_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    first_run_df = jobs.backfill_date_range(spark, awkward_dir, work_dir=str(tmp_path))
    rerun_df = jobs.backfill_date_range(spark, awkward_dir, work_dir=str(tmp_path))
    assert_matches_sql(rerun_df, "backfill_date_range", awkward_dir)
    rewritten_df = spark.read.parquet(
        *set(rerun_df.inputFiles()) - set(first_run_df.inputFiles())
    )
    assert {str(row.date) for row in rewritten_df.collect()} == {
        "2024-02-15",
        "2024-02-29",
    }


def test_billing_rerun_on_history_is_idempotent(spark, awkward_dir, tmp_path):
    billing_rerun_on_history(spark, awkward_dir, work_dir=str(tmp_path))
    rerun_df = billing_rerun_on_history(spark, awkward_dir, work_dir=str(tmp_path))
    assert_matches_sql(rerun_df, "billing_rerun_on_history", awkward_dir)


@pytest.mark.parametrize(
    ("table", "published"), [("ledger-corrections", True), ("ledger-summary", False)]
)
def test_interrupted_refresh_matches_full_rebuild_after_retry(
    spark, tmp_path, monkeypatch, table, published
):
    ledger = [
        make_receipt("R1", "2024-01-05", "A", "C", 100),
        make_receipt("R2", "2024-01-09", "A", "V", 5),
    ]
    correction = make_raw_line(
        1, datetime(2024, 2, 1), "R1", "2024-01-06", "B", "C", "70"
    )

    def refresh(name: str, *lines: dict):
        data_dir = write_tables(
            tmp_path / name, receipt_ledger=ledger, override_feed=list(lines)
        )
        return jobs.incremental_summary_refresh(
            spark, data_dir, work_dir=str(tmp_path / "work")
        )

    (unchanged_file,) = (
        file for file in refresh("start").inputFiles() if "2024-01-09" in file
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch, table, published=published)
        refresh("stopped", correction)
    summary_df = refresh("again", correction)
    assert collect_sorted_rows(summary_df) == [
        (date(2024, 1, 6), "B", 1, 70, 0, True),
        (date(2024, 1, 9), "A", 1, 0, 5, False),
    ]
    assert unchanged_file in summary_df.inputFiles()


@pytest.mark.parametrize("broadcasts", [{}, NO_BROADCAST_SETTINGS])
def test_corrections_are_merged_on_read_until_too_large_to_broadcast(
    spark, tmp_path, broadcasts
):
    ledger = Ledger(spark, str(tmp_path))
    with settings(spark, broadcasts):
        for amounts in ({"R1": 1, "R2": 2}, {"R2": 3, "R3": 4}):
            rows = [
                make_receipt(stt, "2024-01-05", "K", "C", amount)
                for stt, amount in amounts.items()
            ]
            ledger.upsert(create_df(spark, rows))
    actual = collect_sorted_rows(
        ledger.with_actions().select("stt", "amount", "action")
    )
    assert actual == [("R1", 1, "kept"), ("R2", 3, "replaced"), ("R3", 4, "inserted")]
    assert ledger.settled.read().count() == (2 if broadcasts else 0)


def test_interrupted_period_close_preserves_current_receipts(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def close_period():
        return jobs.close_billing_period(spark, awkward_dir, work_dir=str(tmp_path))

    def get_current_receipts(staged_df, ledger_df) -> list[tuple]:
        versions_df = staged_df.unionByName(ledger_df, allowMissingColumns=True)
        return collect_sorted_rows(
            winners_by_priority(versions_df, "seq").select(*RECEIPT_FIELDS)
        )

    dataset = Dataset(spark, awkward_dir)
    expected = get_current_receipts(dataset.staged(), dataset.ledger())
    for table in ("ledger-corrections", "staging-1", "staging-2"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            inject_commit_failure(patch, table, published=True)
            close_period()
        book = Book(spark, str(tmp_path))
        ledger = Ledger(spark, str(tmp_path))
        assert get_current_receipts(book.staged(), ledger.read()) == expected
    assert_matches_sql(close_period(), "close_billing_period", awkward_dir)


@pytest.fixture(scope="module")
def partitioned_dir(spark, awkward_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("partitioned")
    for name in set(TABLE_SCHEMAS) - {"feed_files"}:
        df = spark.read.parquet(f"{awkward_dir}/{name}.parquet")
        partition_col = "batch_id" if name.endswith("_feed") else "date"
        df.write.partitionBy(partition_col).parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "name",
    [
        "billing_rerun_on_history",
        "close_billing_period",
        "compact_staging",
        "export_ledger_csv",
        "incremental_summary_refresh",
        "merge_by_priority",
        "roll_back_run",
        "stage_feeds",
        "stream_upsert_ledger",
        "upsert_ledger",
    ],
)
def test_input_partitioning_does_not_affect_results(
    spark, awkward_dir, partitioned_dir, name
):
    assert_matches_sql(JOBS[name](spark, partitioned_dir), name, awkward_dir)
