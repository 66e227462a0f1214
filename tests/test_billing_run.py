"""End-to-end tests for billing runs from CSV input to report, including restarts and the CLI."""

import json

import pytest

from tallyline.catalog import JOBS
from tallyline.cli import main
from tallyline.operators.columns import MissingColumnsError
from tallyline.plans.billing.book import Book
from tallyline.plans.billing.recency import merge_files_by_recency
from tallyline.plans.billing.run import BillingRun, TaskNotReadyError
from tallyline.plans.billing.trace import trace_file_lineage
from tallyline.schema import RECEIPT_FIELDS
from tests.support import read_csv_lines, collect_sorted_rows

# Synthetic feed files.
BASE_CSV = """\ufeff Number ,Date,Client Code,Amount,Client Type,Depot
S-10,2026-05-04,ACME,700,C,north
S-11,2026-05-04,ACME,40,V,north
S-12,2026-05-06,BOLT,85,C,south
S-13,2026-05-06,BOLT,15,C,south
"""
OVERRIDE_CSV = """stt,date,client_code,client_type,amount
S-11,2026-05-04,ACME,v,65
S-12,2026-05-05,ACME,C,90
S-13,2026-05-06,BOLT,,999
S-14,2026-05-06,BOLT,V,30
"""
REPORT = [
    "date,client_code,STT Count,Debit,Credit",
    "2026-05-04,ACME,2,700,65",
    "2026-05-05,ACME,1,90,0",
    "2026-05-06,BOLT,2,15,30",
]
EXPECTED_COUNTS = {"stt1_rows": 4, "stt2_rows": 3, "merged_rows": 5, "report_rows": 3}


@pytest.fixture
def feeds(tmp_path):
    files = {1: tmp_path / "base feed.csv", 2: tmp_path / "override+feed.csv"}
    files[1].write_text(BASE_CSV, encoding="utf-8")
    files[2].write_text(OVERRIDE_CSV, encoding="utf-8")
    return {feed: str(file) for feed, file in files.items()}


@pytest.fixture
def book(spark, tmp_path):
    return Book(spark, str(tmp_path / "book"))


@pytest.fixture
def report(tmp_path):
    return tmp_path / "report"


def test_second_run_appends_to_staging_and_wins_ties(book, feeds, report, tmp_path):
    assert BillingRun(book, "monday").run_all(feeds, str(report)) == EXPECTED_COUNTS
    assert read_csv_lines(report) == REPORT

    resent_file = tmp_path / "a resent.csv"
    resent_file.write_text(
        "stt,date,client_code,client_type,amount\nS-13,2026-05-06,BOLT,C,14\n"
    )
    BillingRun(book, "tuesday").run_all(feeds | {1: str(resent_file)}, str(report))
    assert book.staged().count() == 4 + 3 + 1 + 3
    assert read_csv_lines(report) == [*REPORT[:-1], "2026-05-06,BOLT,2,14,30"]


def test_restart_skips_completed_tasks_and_stages_idempotently(book, feeds, report):
    interrupted_run = BillingRun(book, "monday")
    interrupted_run.create_tables()
    interrupted_run.stage(2, feeds[2])
    interrupted_run.write_feed(1, feeds[1])
    with pytest.raises(TaskNotReadyError, match="stage-1"):
        interrupted_run.merge()

    feeds_with_missing_file = feeds | {2: "absent.csv"}
    assert (
        BillingRun(book, "monday").run_all(feeds_with_missing_file, str(report))
        == EXPECTED_COUNTS
    )
    assert book.staged().count() == 7
    assert read_csv_lines(report) == REPORT


def test_rejected_file_fails_run_unless_skipping_is_enabled(book, feeds, tmp_path):
    (tmp_path / "base poor.csv").write_text("number;date\n")
    input_glob = str(tmp_path / "base*.csv")
    run = BillingRun(book, "monday")
    run.create_tables()
    with pytest.raises(
        MissingColumnsError, match="stt, date, client_code, client_type, amount"
    ):
        run.stage(1, input_glob)
    assert book.staged().isEmpty()

    assert BillingRun(book, "monday", skip_refused=True).stage(1, input_glob) == {
        "stt1_rows": 4
    }
    log_df = (
        book.file_log[1].read().selectExpr("accepted", "size(missing_names)", "n_kept")
    )
    assert collect_sorted_rows(log_df) == [(False, 5, 0), (True, 0, 4)]


def test_empty_file_fails_run_and_hidden_file_is_loaded(book, feeds, report, tmp_path):
    (tmp_path / "zero.csv").touch()
    with pytest.raises(MissingColumnsError, match="zero.csv is empty"):
        BillingRun(book, "monday").run_all(
            feeds | {2: str(tmp_path / "zero.csv")}, str(report)
        )
    with pytest.raises(MissingColumnsError, match="zero.csv is empty"):
        merge_files_by_recency(book.spark, feeds | {2: str(tmp_path / "zero.csv")})
    assert not report.exists()

    (tmp_path / "_fix.csv").write_text(OVERRIDE_CSV)
    BillingRun(book, "monday").run_all(
        feeds | {2: str(tmp_path / "_fix.csv")}, str(report)
    )
    assert read_csv_lines(report) == REPORT


def test_file_lineage_is_tracked_across_runs(book, feeds, report, tmp_path, caplog):
    extra_files = {
        "zero": "",
        "poor": "stt\n",
        "bare": OVERRIDE_CSV.split()[0],
        "resent": OVERRIDE_CSV,
    }
    for name, text in extra_files.items():
        (tmp_path / name).write_text(text)
    BillingRun(book).run_all(feeds, str(report))
    second_run_feeds = {1: [], 2: [str(tmp_path / name) for name in extra_files]}
    BillingRun(book, skip_refused=True).run_all(second_run_feeds, str(report))
    assert {
        row.path.rpartition("/")[2]: row[3:]
        for row in trace_file_lineage(book).collect()
    } == {
        "base feed.csv": ("read", 2, 2, 715, 0),
        "override+feed.csv": ("read", 0, 3, 0, 0),
        "resent": ("read", 3, 0, 90, 95),
        "bare": ("read", 0, 0, 0, 0),
        "poor": ("missing_columns", 0, 0, 0, 0),
        "zero": ("empty", 0, 0, 0, 0),
    }
    assert (
        "zero is empty" in caplog.text and "poor lacks required columns" in caplog.text
    )


def test_merging_files_by_recency_keeps_all_extra_columns(spark, feeds, tmp_path):
    text = "stt,date,client_code,client_type,amount,Feed,,a.b,A.B\nS-11,2026-05-04,K,V,1,x, y,NA,z"
    (tmp_path / "odd.csv").write_text(text)
    merged = merge_files_by_recency(spark, feeds | {2: str(tmp_path / "odd.csv")})
    wide_df = merged.with_extra_columns()
    assert collect_sorted_rows(
        wide_df.select("stt", "feed", "depot", "extra feed", "extra ", "`a.b`")
    )[:2] == [
        ("S-10", 1, "north", None, None, None),
        ("S-11", 2, None, "x", " y", None),
    ]


def test_audit_jobs_match_billing_results(spark, book, report, tmp_path):
    # In the second load, R1 has the same date but appears earlier in its file.
    loads = {
        "first": "R0,2026-05-04,K,C,1\nR1,2026-05-04,K,C,10",
        "second": "R1,2026-05-04,K,C,20",
    }
    for name, lines in loads.items():
        (tmp_path / name).write_text(f"{','.join(RECEIPT_FIELDS)}\n{lines}")
        BillingRun(book).run_all(
            dict.fromkeys([1, 2], str(tmp_path / name)), str(report)
        )

    def run_audit(job_name: str):
        return JOBS[job_name](spark, book.folder)

    current_df = (
        run_audit("receipt_history").filter("valid_to is null").select(*RECEIPT_FIELDS)
    )
    assert collect_sorted_rows(current_df) == collect_sorted_rows(
        book.merged.read().select(*RECEIPT_FIELDS)
    )
    assert collect_sorted_rows(
        run_audit("override_audit").select("old_amount", "new_amount")
    ) == [(1, 1), (20, 20)]
    assert collect_sorted_rows(
        run_audit("conflicting_ties").select("chosen_amount")
    ) == [(20,), (20,)]
    assert collect_sorted_rows(run_audit("totals_by_type").select("total_amount")) == [
        (21,)
    ]


def test_cli_supports_both_billing_policies(spark, book, feeds, report, capsys):
    file_args = ["--base", feeds[1], "--override", feeds[2], "--report", str(report)]
    main(["bill", "--book", book.folder, *file_args], spark)
    assert json.loads(capsys.readouterr().out) == EXPECTED_COUNTS
    assert read_csv_lines(report) == REPORT

    main(["bill-by-recency", *file_args], spark)
    assert read_csv_lines(report)[1:] == [
        "2026-05-04 00:00:00,ACME,1,700,65",
        "2026-05-06 00:00:00,BOLT,2,100,30",
    ]


def test_cli_runs_individual_tasks(spark, book, feeds, report, capsys):
    task_args = ["task", "--book", book.folder, "--run-id", "monday"]
    main([*task_args, "create-tables"], spark)
    main([*task_args, "stage", "2", feeds[2]], spark)
    with pytest.raises(SystemExit):
        main([*task_args, "merge"], spark)
    assert "merge has to wait for stage-1" in capsys.readouterr().err
    main([*task_args, "stage", "1", feeds[1]], spark)
    main([*task_args, "merge"], spark)
    main([*task_args, "report", "--report", str(report)], spark)
    assert read_csv_lines(report) == REPORT


def test_book_sql_binds_parameters_as_literals(book, feeds, report):
    BillingRun(book).run_all(feeds, str(report))
    credit_sql = (
        "SELECT sum(amount) FROM stt_merged WHERE client_code = ? AND client_type = ?"
    )
    assert collect_sorted_rows(book.sql(credit_sql, ["ACME", "V"])) == [(65,)]
    # Simulate a SQL injection attempt.
    assert collect_sorted_rows(book.sql(credit_sql, ["x' OR 'a' = 'a", "V"])) == [
        (None,)
    ]
    receipt_count_sql = "SELECT stt_count FROM billing_summary WHERE date = :day"
    assert collect_sorted_rows(book.sql(receipt_count_sql, {"day": "2026-05-06"})) == [
        (2,)
    ]


def test_cli_runs_maintenance_commands(spark, book, feeds, report, tmp_path, capsys):
    def run_cli(command, *args):
        main([command, "--book", book.folder, *args], spark)
        return capsys.readouterr().out

    for feed, text in {"1": BASE_CSV, "2": OVERRIDE_CSV}.items():
        (tmp_path / feed).mkdir()
        for name in ("sent.csv", "sent again.csv"):
            (tmp_path / feed / name).write_text(text, encoding="utf-8")
        run_cli("watch", feed, str(tmp_path / feed))
    assert json.loads(run_cli("compact")) == {"staged_rows": 7}
    assert len(run_cli("retired").splitlines()) == 2
    run_cli("rebuild", "--report", str(report))
    assert read_csv_lines(report) == REPORT
    assert "S-14" in run_cli(
        "sql", "SELECT stt FROM stt2_raw WHERE client_code = ?", "BOLT"
    )

    staging_date = book.staging[2].read().first().staged_at.date()
    assert "restored" in run_cli("withdraw", "2", str(staging_date))
    assert {row.feed for row in book.merged.read().collect()} == {1}


def test_cli_passes_parameters_to_job(spark, small_dir, tmp_path):
    output_dir = str(tmp_path / "balances")
    date_range_args = ["--first", "2024-01-30", "--last", "2024-01-31"]
    main(
        [
            "job",
            "daily_client_balance",
            "--data",
            small_dir,
            "--output",
            output_dir,
            *date_range_args,
        ],
        spark,
    )
    dates = {str(row.date) for row in spark.read.parquet(output_dir).collect()}
    assert dates == {"2024-01-30", "2024-01-31"}
