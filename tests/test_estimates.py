"""Tests that validate approximate aggregations and samples against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations
from math import sqrt

import pytest

from tallyline.catalog import expected_sql
from tallyline.operators.bloom import FILTER_SCHEMA, probe_filter
from tallyline.plans.audit.jobs import sample_whole_receipts
from tallyline.plans.sketches import jobs
from tallyline.plans.sketches.quantiles import estimate_monthly_quantiles
from tallyline.sources.dataset import Dataset
from tallyline.sources.tables import Table
from tests.support import (
    assert_same_rows,
    query,
    make_receipt,
    collect_sorted_rows,
    write_tables,
)

parametrize_data_dirs = pytest.mark.parametrize(
    "data_dir", ["medium", "awkward", "empty"], indirect=True
)

KEPT_LINES_SQL = f"({expected_sql('kept_lines')})"
STAGED_ROWS_SUBQUERY = f"({expected_sql('staged_rows')})"


def fetch_stt_values(data_dir: str, relation: str) -> list[str]:
    return [stt for (stt,) in query(data_dir, f"SELECT stt FROM {relation}").fetchall()]


@parametrize_data_dirs
def test_distinct_counts_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for day, *values in query(
        data_dir, f"SELECT date, stt, client_code FROM {STAGED_ROWS_SUBQUERY}"
    ).fetchall():
        for key in (("day", day), ("month", day.replace(day=1)), ("total", None)):
            groups[key].append(values)
    result = collect_sorted_rows(jobs.approx_distinct_counts(spark, data_dir))
    assert Counter(row[:2] for row in result) == Counter(list(groups))
    for level, period, n_rows, *estimates in result:
        assert n_rows == len(groups[level, period])
        for estimate, values in zip(estimates, zip(*groups[level, period])):
            assert estimate >= 1
            assert abs(estimate - len(set(values))) <= max(2, 0.05 * len(set(values)))


def assert_quantiles_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    debit_credit_sql = "SELECT date, client_type, amount FROM receipt_ledger WHERE client_type IN ('C', 'V')"
    for day, client_type, amount in query(
        data_dir, f"{debit_credit_sql} ORDER BY amount"
    ).fetchall():
        groups[day.replace(day=1), client_type].append(amount)
    result = sorted(collect_sorted_rows(jobs.approx_amount_quantiles(spark, data_dir)))
    percentiles = (1, 25, 50, 75, 95, 99)
    assert [row[:3] for row in result] == [
        (*key, p) for key in sorted(groups) for p in percentiles
    ]
    assert result == sorted(result, key=lambda row: (*row[:2], row[-1]))
    for month, client_type, pct, n, estimate in result:
        amounts = groups[month, client_type]
        min_rank = bisect_left(amounts, estimate) + 1
        max_rank = bisect_right(amounts, estimate)
        assert n == len(amounts) and min_rank <= max_rank
        assert min_rank - 1 - n / 1000 <= pct * n / 100 <= max_rank + 1 + n / 1000


@parametrize_data_dirs
def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    assert_quantiles_within_rank_tolerance(spark, data_dir)


def test_quantiles_stay_accurate_when_many_full_sketches_are_merged(spark):
    n = 3_000_017
    receipts_df = spark.range(0, n, 1, 24).selectExpr(
        "date'2025-01-01' date", "'C' client_type", f"decimal(id * 7919 % {n}) amount"
    )
    for row in estimate_monthly_quantiles(receipts_df, range(1, 100, 7)).collect():
        assert abs(row.approx_amount - row.pct * n // 100) <= n / 1000


def test_quantiles_handle_large_groups_and_amounts_beyond_double_precision(
    spark, tmp_path
):
    ledger = [
        make_receipt(f"R{n}", "2025-01-01", "K", "C", n * 7919 % 50_021)
        for n in range(60_000)
    ]
    for n in range(200):
        ledger.append(
            make_receipt(f"F{n}", "2025-01-01", "K", "V", 10**20 + Decimal(n) / 10**6)
        )
    assert_quantiles_within_rank_tolerance(
        spark, write_tables(tmp_path, receipt_ledger=ledger)
    )


@parametrize_data_dirs
def test_heavy_hitters_include_frequent_values_and_exclude_rare_values(spark, data_dir):
    lines = query(data_dir, f"SELECT stt, client_code FROM {KEPT_LINES_SQL}").fetchall()
    exact_counts = Counter(
        pair for line in lines for pair in zip(("stt", "client_code"), line)
    )
    result = collect_sorted_rows(jobs.approx_heavy_keys(spark, data_dir))
    heavy_hitters = {row[:2] for row in result}
    assert len(heavy_hitters) == len(result)
    assert heavy_hitters >= {
        pair for pair, n in exact_counts.items() if n >= 0.002 * len(lines)
    }
    for field, value, estimate, total in result:
        assert total == len(lines)
        assert (
            abs(estimate - exact_counts[field, value])
            <= 0.001 * total
            <= exact_counts[field, value]
        )


@parametrize_data_dirs
def test_overlaps_are_within_three_percent(spark, data_dir):
    relations = {
        name: name for name in ("receipt_ledger", "staged_base", "staged_override")
    }
    relations |= {
        "base_feed": f"{KEPT_LINES_SQL} WHERE feed = 1",
        "override_feed": f"{KEPT_LINES_SQL} WHERE feed = 2",
    }
    keys_by_source = {
        name: set(fetch_stt_values(data_dir, relation))
        for name, relation in relations.items()
    }
    result = collect_sorted_rows(jobs.approx_source_overlap(spark, data_dir))
    assert [row[:2] for row in result] == list(combinations(sorted(keys_by_source), 2))
    for source_a, source_b, *estimates in result:
        a = keys_by_source[source_a]
        b = keys_by_source[source_b]
        for estimate, exact, scale in zip(
            estimates, (a, b, a | b, a & b), (a, b, a | b, a | b)
        ):
            assert estimate >= 0 and abs(estimate - len(exact)) <= max(
                2, 0.03 * len(scale)
            )


@parametrize_data_dirs
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, tmp_path
):
    known_keys = {
        *fetch_stt_values(data_dir, STAGED_ROWS_SUBQUERY),
        *fetch_stt_values(data_dir, "receipt_ledger"),
    }
    result = collect_sorted_rows(
        jobs.approx_already_billed(spark, data_dir, work_dir=str(tmp_path))
    )
    assert_same_rows(
        (row[:2] for row in result),
        Counter(fetch_stt_values(data_dir, KEPT_LINES_SQL)).items(),
    )
    assert all(flagged for stt, _, flagged in result if stt in known_keys)
    new_key_flags = [flagged for stt, _, flagged in result if stt not in known_keys]
    assert sum(new_key_flags) <= 0.01 * len(new_key_flags) + 5

    bloom_filter_df = Table(
        spark, str(tmp_path / "known-numbers"), FILTER_SCHEMA
    ).read()
    probed_df = probe_filter(
        Dataset(spark, data_dir).known_numbers(), "stt", bloom_filter_df, "found"
    )
    assert probed_df.filter("not found").isEmpty()


@parametrize_data_dirs
def test_sample_contains_complete_receipts_and_about_ten_percent_per_day(
    spark, data_dir
):
    staged_rows = query(data_dir, f"SELECT * FROM {STAGED_ROWS_SUBQUERY}").fetchall()
    sample = collect_sorted_rows(sample_whole_receipts(spark, data_dir))
    sampled_keys = {row[1] for row in sample}
    assert_same_rows(sample, (row for row in staged_rows if row[1] in sampled_keys))
    groups = defaultdict(set)
    for _, stt, day, *_ in staged_rows:
        groups[day].add(stt)
        groups["all"].add(stt)
    for group in groups.values():
        assert (
            abs(len(group & sampled_keys) - len(group) / 10)
            <= 1.5 * sqrt(len(group)) + 5
        )
