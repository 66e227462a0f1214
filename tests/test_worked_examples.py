"""Edge-case tests for jobs, using small synthetic inputs and hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyline.catalog import JOBS
from tests.support import (
    assert_same_rows,
    make_raw_line,
    make_receipt,
    collect_sorted_rows,
    write_tables,
)

START = datetime(2024, 4, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables and return its sorted rows, optionally selecting columns."""

    def run_job(name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        result_df = JOBS[name](spark, write_tables(tmp_path / name, **tables))
        return collect_sorted_rows(result_df.select(*columns or result_df.columns))

    return run_job


def ledger(*rows: tuple) -> list[dict]:
    """Build receipts numbered R00, R01, ... from (date, client, type, amount) tuples."""
    return [make_receipt(f"R{n:02}", *row) for n, row in enumerate(rows)]


def staged(*rows: tuple) -> list[dict]:
    """Build staged rows in arrival order from a staging date and the five receipt fields."""
    return [
        make_receipt(*fields, seq=n, staged_at=datetime.fromisoformat(f"{day} 23:00"))
        for n, (day, *fields) in enumerate(rows)
    ]


def feed(*rows: tuple) -> list[dict]:
    """Build raw lines in arrival order, one hour apart."""
    return [make_raw_line(n, hours(n), *fields) for n, fields in enumerate(rows)]


def hours(n: float) -> datetime:
    return START + timedelta(hours=n)


def test_credit_settles_oldest_debit_before_same_day_debit(run):
    receipts = ledger(
        ("2023-10-01", "same day", "C", 100),
        ("2024-01-30", "same day", "C", 100),
        ("2024-01-30", "same day", "V", 100),
        ("2024-01-01", "edges", "C", 1),
        ("2023-12-31", "edges", "C", 20),
        ("2023-11-02", "edges", "C", 300),
        ("2023-11-01", "edges", "C", 4000),
        ("2024-02-01", "edges", "V", 9999),
        ("2023-09-01", "reversals", "C", 50),
        ("2023-12-15", "reversals", "C", -20),
        ("2024-01-31", "reversals", "V", -7),
        ("2024-01-02", "prepaid", "V", 5),
    )
    assert run("receivables_aging", receipt_ledger=receipts) == [
        ("edges", 4321, 1, 20, 300, 4000),
        ("prepaid", -5, 0, 0, 0, 0),
        ("reversals", 37, 7, 0, 0, 30),
        ("same day", 100, 100, 0, 0, 0),
    ]


def test_outages_include_late_start_and_ongoing_outage(run):
    base_lines = [make_raw_line(n, hours(12 * n)) for n in range(21)]
    override_lines = [
        make_raw_line(n, hours(offset)) for n, offset in enumerate([13, 25, 37.5])
    ]
    assert run("feed_outages", base_feed=base_lines, override_feed=override_lines) == [
        (2, None, hours(13), 13 * 3600),
        (2, hours(25), hours(37.5), 12.5 * 3600),
        (2, hours(37.5), None, 202.5 * 3600),
    ]


def test_empty_feed_is_reported_as_single_outage(run):
    assert run("feed_outages", base_feed=feed(*[()] * 14)) == [
        (2, None, None, 13 * 3600)
    ]


def test_usual_type_share_and_count_thresholds_are_inclusive(run):
    types_by_client = {
        "on the edge": "C" * 18 + "VX",
        "mixed": "C" * 17 + "VVV",
        "few": "C" * 18 + "V",
    }
    receipts = ledger(
        *(
            ("2024-01-01", c, kind, 1)
            for c, kinds in types_by_client.items()
            for kind in kinds
        )
    )
    columns = "client_code", "client_type", "usual_type", "usual_share"
    assert run("client_type_conflicts", *columns, receipt_ledger=receipts) == [
        ("on the edge", "V", "C", 0.9),
        ("on the edge", "X", "C", 0.9),
    ]


def test_amount_exactly_ten_mads_from_median_is_not_an_outlier(run):
    amounts = [*[98] * 8, *[102] * 8, 80, 120, 79, "120.5"]
    receipts = ledger(*(("2024-01-01", "K", "C", amount) for amount in amounts))
    columns = "amount", "median_amount", "mad", "score"
    actual = run("amount_outliers", *columns, receipt_ledger=receipts)
    assert actual == [(Decimal("120.5"), 100, 2, 10.25), (79, 100, 2, -10.5)]


def test_double_billing_uses_one_day_lookback(run):
    days = ["2024-01-01", "2024-01-01", "2024-01-02", "2024-01-04"]
    receipts = ledger(
        *((day, "K", "C", 5) for day in days),
        ("2024-01-04", "K", "V", 5),
        *[("2024-01-01", "K", "C", 0), ("2024-01-01", "K", "X", 5)] * 2,
    )
    actual = run(
        "double_billing_suspects", "stt", "previous_stt", receipt_ledger=receipts
    )
    assert actual == [("R01", "R00"), ("R02", "R01")]


def test_most_frequent_variant_is_canonical_client_code(run):
    codes = ["kr-01", "kr-01", "KR01", "KR1", "ab", "A B", "-", "é"]
    receipts = ledger(*(("2024-01-01", code, "C", 1) for code in codes))
    assert run("client_code_variants", receipt_ledger=receipts) == [
        ("A B", "AB", "A B", 1),
        ("KR01", "KR01", "kr-01", 1),
        ("ab", "AB", "A B", 1),
        ("kr-01", "KR01", "kr-01", 2),
    ]


def test_fractions_and_unknown_types_are_totalled_but_not_reported(run):
    amounts = [("C", "0.75"), ("C", "0.75"), ("V", "-2.5"), ("X", 9)]
    receipts = ledger(*(("2024-01-01", "K", *fields) for fields in amounts))
    day = date(2024, 1, 1)
    assert run("totals_by_type", receipt_ledger=receipts) == [
        (day, "K", "C", 1.5, 2),
        (day, "K", "V", -2.5, 1),
        (day, "K", "X", 9, 1),
    ]
    assert run("unreported_money", receipt_ledger=receipts) == [
        (day, 8, 1, -2, 0.5, -0.5, 1, 9)
    ]


def test_all_clients_count_as_new_after_empty_month(run):
    debits = {
        "09": {"A": 10, "B": 20, "C": 30},
        "10": {"A": 15, "B": 12, "D": 1},
        "12": {"A": 7},
    }
    receipts = ledger(
        *(
            (f"2023-{m}-15", c, "C", amount)
            for m in debits
            for c, amount in debits[m].items()
        )
    )
    expected = [
        (date(2023, 9, 1), 0, 60, 0, 0, 0, 60),
        (date(2023, 10, 1), 60, 1, -30, 5, -8, 28),
        (date(2023, 12, 1), 0, 7, 0, 0, 0, 7),
    ]
    assert_same_rows(run("monthly_debit_movement", receipt_ledger=receipts), expected)


def test_trailing_week_includes_days_before_period_start(run):
    receipts = ledger(("2023-11-24", "K", "C", 100), ("2023-11-25", "K", "V", 30))
    balances = {
        row[1]: row[2:] for row in run("daily_client_balance", receipt_ledger=receipts)
    }
    assert len(balances) == 62
    assert (balances[date(2023, 12, 1)], balances[date(2023, 12, 2)]) == (
        (0, 70, -30, 1),
        (0, 70, 0, 0),
    )


def test_top_client_shares_are_relative_to_all_clients(run):
    receipts = ledger(*(("2024-01-01", client, "C", 5) for client in "LKJIHGFEDCBA"))
    actual = run(
        "top_clients_by_month", "client_code", "place", "share", receipt_ledger=receipts
    )
    assert_same_rows(
        actual, [(client, rank, 1 / 12) for rank, client in enumerate("ABCDEFGHIJ", 1)]
    )


def test_faulty_load_detection_uses_typical_amount_and_ignores_single_outlier(run):
    loads = {
        1: [10, 10],
        2: [5, 20, 0],
        3: [10] * 9 + [10**6],
        4: [1000, -1000],
        5: [10],
    }
    rows = [
        (f"2024-03-0{day}", "R", "2024-03-01", "K", "C", amount)
        for day in loads
        for amount in loads[day]
    ]
    actual = run(
        "detect_faulty_loads", "staged_on", "suspect", staged_override=staged(*rows)
    )
    assert actual == [(date(2024, 3, day), day == 4) for day in loads]


def test_late_override_of_receipt_date_appears_in_all_audits(run):
    tables = {
        "staged_base": staged(
            ("2024-02-10", "moved", "2024-02-01", "K", "C", 10),
            ("2024-02-10", "confirmed", "2024-02-03", "K", "C", 5),
        ),
        "staged_override": staged(
            ("2024-03-01", "moved", "2024-02-02", "K", "C", 12),
            ("2024-03-01", "confirmed", "2024-02-03", "K", "C", 5),
        ),
    }
    feb_1, feb_2, feb_3 = (date(2024, 2, day) for day in (1, 2, 3))
    assert run("stale_billing_days", **tables) == [
        (feb_1, 1, -1, -10, 0),
        (feb_2, 1, 1, 12, 0),
    ]
    assert run("billing_bridge", **tables) == [
        (feb_1, "K", "C", 10, 10, 0, 0, 0, 0),
        (feb_2, "K", "C", 0, 0, 12, 0, 0, 12),
        (feb_3, "K", "C", 5, 0, 0, 0, 0, 5),
    ]
    assert run("feed_reconciliation", **tables) == [
        (feb_2, 0, 0, 0, 1, 0),
        (feb_3, 0, 0, 1, 0, 0),
    ]
    assert run(
        "report_restatements", "date", "action", "old_debit", "new_debit", **tables
    ) == [
        (feb_1, "deleted", 10, None),
        (feb_1, "inserted", None, 10),
        (feb_2, "inserted", None, 12),
        (feb_3, "inserted", None, 5),
    ]


def test_rejected_and_zeroed_lines_are_accounted_for(run):
    day = "2024-04-01"
    tables = {
        "base_feed": feed(
            ("A", day, "K", "C", "1"),
            ("A", day, "K", "C", "2"),
            ("B", day, "K", "C", "30"),
            ("C", "2024-02-30", "K", "C", "4"),
        ),
        "override_feed": feed(
            (" A ", day, "K", None, "5"),
            ("B", day, "K", "C", "12d"),
            ("C", day, "NA", "C", "6"),
        ),
    }
    assert [row for row in run("stage_control_totals", **tables) if row[2]] == [
        (1, "bad_date", 1, None),
        (1, "billed", 1, 2),
        (1, "overridden", 1, 30),
        (1, "superseded", 1, 1),
        (2, "billed", 1, 0),
        (2, "incomplete", 2, None),
    ]
    assert run("lost_corrections", **tables) == [
        ("A", 1, 0, "5", START.date(), "K", "C", 2)
    ]
    assert run("unbilled_receipts", **tables) == [("C", 1, 1, hours(2), hours(3))]
    assert run("zeroed_amounts", **tables) == [(2, 1, "B", "K", "12d", True, 30)]


def test_duplicate_delivery_requires_same_lines_with_same_counts(run):
    deliveries = {1: "AAB", 2: "BAA", 3: "AB", 4: "CC", 5: "AD"}
    records = [
        (batch_id, stt) for batch_id, numbers in deliveries.items() for stt in numbers
    ]
    lines = [
        make_raw_line(n, START, stt, batch_id=batch_id)
        for n, (batch_id, stt) in enumerate(records)
    ]
    expected = [(1, 2, 3, 3, 1), (1, 3, 2, 2, None), (1, 5, 2, 1, None)]
    assert run("resent_deliveries", base_feed=lines) == expected


@pytest.mark.parametrize("n_others", [0, 5000])
def test_duplicate_detection_handles_null_and_empty_fields_at_any_frequency(
    run, n_others
):
    all_null = (None,)
    empty_stt = ("",)
    stt_only = ("A", None)
    date_only = (None, "A")
    deliveries = {
        1: [all_null, all_null, all_null, stt_only],
        2: [stt_only, all_null, all_null, all_null],
        3: [empty_stt, empty_stt, empty_stt, stt_only],
        4: [all_null, all_null, all_null, date_only],
        5: [all_null, stt_only, stt_only, stt_only],
        6: [(f"R{n}",) for n in range(n_others)],
        None: [date_only, all_null, all_null, all_null],
    }
    lines = [
        make_raw_line(0, START, *fields, batch_id=b)
        for b, rows in deliveries.items()
        for fields in rows
    ]
    assert run("resent_deliveries", base_feed=lines, override_feed=lines[4:8]) == [
        (1, 2, 4, 4, 1),
        (1, 3, 4, 1, None),
        (1, 4, 4, 3, None),
        (1, 5, 4, 4, None),
        (1, None, 4, 4, 4),
    ]


@pytest.mark.parametrize("n", [1, 1000])
def test_profile_handles_edge_case_values_at_any_frequency(run, n):
    # Synthetic rows: each kind of missing value, padding, a tie, and a value shared across fields.
    rows = [
        ("C", None, "", "C", " "),
        ("c", "N/A", "C ", "C", None),
        (None, "", "C", "NULL", " "),
    ]
    tables = {"base_feed": feed(*rows) * n, "override_feed": feed(rows[0])}
    assert run("feed_column_profile", **tables) == [
        (1, "amount", 3 * n, n, 2 * n, 1, 1, " ", 2 * n),
        (1, "client_code", 3 * n, n, n, 2, 2, "C", n),
        (1, "client_type", 3 * n, n, 0, 1, 1, "C", 2 * n),
        (1, "date", 3 * n, 3 * n, 0, 0, None, None, 0),
        (1, "stt", 3 * n, n, 0, 2, 1, "C", n),
        (2, "amount", 1, 0, 1, 1, 1, " ", 1),
        (2, "client_code", 1, 1, 0, 0, None, None, 0),
        (2, "client_type", 1, 0, 0, 1, 1, "C", 1),
        (2, "date", 1, 1, 0, 0, None, None, 0),
        (2, "stt", 1, 0, 0, 1, 1, "C", 1),
    ]


def test_arrival_lag_uses_first_arrival_of_duplicate_version(run):
    arrivals = [("A", 23), ("A", 100), ("B", 24), ("C", -1), ("D", 0)]
    values = "2024-04-01", "K", "C", "1"
    lines = [
        make_raw_line(n, hours(offset), stt, *values)
        for n, (stt, offset) in enumerate(arrivals)
    ]
    assert run("arrival_lag", base_feed=lines) == [
        (1, -1, 1, 0.25),
        (1, 0, 2, 0.75),
        (1, 1, 1, 1),
    ]
