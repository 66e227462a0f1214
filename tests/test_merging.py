"""Tests for both merge policies and both count rules against hand-computed results."""

import random
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyline.operators.cleaning import clean_lines
from tallyline.operators.merging import (
    union_feeds,
    upsert,
    winners_by_priority,
    winners_by_recency,
    filter_top_priority_versions,
)
from tallyline.operators.summarizing import summarize, summarize_debit_credit
from tallyline.plans.audit.overrides import policy_differences
from tallyline.schema import (
    RAW_SCHEMA,
    RECEIPT_FIELDS,
    RECEIPT_SCHEMA,
    SUMMARY_METRICS,
    SUMMARY_KEYS,
)
from tests.support import create_df, make_receipt, collect_sorted_rows, settings

VERSIONS = [
    (1, "R1", "2025-01-02", "K1", "C", 100),
    (1, "R2", "2025-01-03", "K2", "C", 20),
    (1, "R2", "2025-01-01", "K2", "C", 10),
    (1, "R3", "2025-01-01", "K3", "C", 0.6),
    (1, "R4", "2025-01-01", "K3", "C", 0.6),
    (1, "R5", "2025-01-01", "K3", "V", -1.9),
    (1, "R6", "2025-01-01", "K4", "X", 50),
    (1, "R7", "2025-01-01", "K5", "C", 2),
    (1, "R7", "2025-01-01", "K5", "C", 1),
    (2, "R1", "2025-01-01", "K9", "V", 70),
]
FIRST, SECOND, THIRD = (date(2025, 1, day) for day in (1, 2, 3))


@pytest.fixture
def versions(spark):
    rows = [
        make_receipt(*row, feed=feed, seq=seq)
        for seq, (feed, *row) in enumerate(VERSIONS)
    ]
    staged_df = create_df(spark, rows, f"{RECEIPT_SCHEMA}, feed int, seq bigint")
    return staged_df.withColumn("billed_at", F.col("date").cast("timestamp_ntz"))


def test_priority_policy_prefers_older_override_and_counts_all_types(versions):
    assert collect_sorted_rows(summarize(winners_by_priority(versions, "seq"))) == [
        (FIRST, "K3", 3, 1, -1),
        (FIRST, "K4", 1, 0, 0),
        (FIRST, "K5", 1, 1, 0),
        (FIRST, "K9", 1, 0, 70),
        (THIRD, "K2", 1, 20, 0),
    ]


def test_recency_policy_prefers_newer_base_row_and_uses_max_of_debit_and_credit_counts(
    versions,
):
    summary_df = summarize_debit_credit(winners_by_recency(versions, "seq"))
    assert collect_sorted_rows(summary_df.select(*SUMMARY_KEYS, *SUMMARY_METRICS)) == [
        (FIRST, "K3", 2, 1, -1),
        (FIRST, "K5", 1, 1, 0),
        (SECOND, "K1", 1, 100, 0),
        (THIRD, "K2", 1, 20, 0),
    ]


def test_priority_merge_is_unaffected_by_duplicates_and_repartitioning(versions):
    shuffled_df = versions.union(versions).repartition(5)
    expected = collect_sorted_rows(winners_by_priority(versions, "seq"))
    assert collect_sorted_rows(winners_by_priority(shuffled_df, "seq")) == expected


def test_filter_does_not_return_superseded_rows(versions):
    assert filter_top_priority_versions(
        versions, F.col("client_code") == "K1", "seq"
    ).isEmpty()
    assert (
        filter_top_priority_versions(versions, F.col("client_code") == "K9", "seq")
        .first()
        .amount
        == 70
    )


def test_unions_feeds_by_column_name(spark):
    feeds = {1: spark.sql("select 1 a, 2 b"), 3: spark.sql("select 4 c, 5 b")}
    union_df = union_feeds(feeds).select("feed", "a", "b", "c")
    assert collect_sorted_rows(union_df) == [(1, 1, 2, None), (3, None, 5, 4)]


def test_upsert_is_idempotent(spark, versions):
    existing_rows = [
        make_receipt("R0", "2025-01-09", "K1", "C", 1),
        make_receipt("R2", "2025-01-09", "K1", "C", 1),
    ]
    first_df = upsert(create_df(spark, existing_rows), versions, "seq")
    actions = {row.stt: (row.action, row.date) for row in first_df.collect()}
    assert actions["R0"] == ("kept", date(2025, 1, 9))
    assert actions["R2"] == ("replaced", THIRD)
    assert actions["R3"] == ("inserted", FIRST)
    second_df = upsert(first_df, versions, "seq")
    assert collect_sorted_rows(
        second_df.select(*RECEIPT_FIELDS)
    ) == collect_sorted_rows(first_df.select(*RECEIPT_FIELDS))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_summarize_raises_on_bigint_overflow(spark, ansi):
    receipts = [
        make_receipt(stt, "2025-01-01", "K", "C", 2**62) for stt in ("R1", "R2")
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(SparkRuntimeException, match="does not fit"):
            summarize(create_df(spark, receipts)).collect()


def test_policy_differences_match_diff_of_separate_merges(spark):
    # Synthetic lines with frequent ties: duplicate and null IDs, times of day, and unknown feeds.
    column_values = [
        [1, 1, 1, 2, 2, 3, None],
        [1, 2, 3, None],
        [None, " ", *(f"R{n}" for n in range(600))],
        [
            f"2025-01-0{day}{time}"
            for day in "123"
            for time in ("", "", " 00:00:00", " 09:30:00")
        ]
        + ["2025-01-03 23:59:59", "never"],
        [None, *(f"K{n}" for n in range(100))],
        ["C", "V", "X"],
        ["0.6", "-1.9", "70", "garbled"],
    ]
    random_choice = random.Random(1).choice
    raw_rows = [tuple(map(random_choice, column_values)) for _ in range(2000)]
    lines_df = clean_lines(
        create_df(
            spark, raw_rows + raw_rows[:100], f"feed int, line_id bigint, {RAW_SCHEMA}"
        )
    )
    priority_summary, recency_summary = (
        {
            row[:2]: row[2:]
            for row in collect_sorted_rows(summarize(merge(lines_df, "line_id")))
        }
        for merge in (winners_by_priority, winners_by_recency)
    )
    zero_metrics = (0, 0, 0)
    expected = [
        (
            *key,
            *priority_summary.get(key, zero_metrics),
            *recency_summary.get(key, zero_metrics),
        )
        for key in priority_summary | recency_summary
        if priority_summary.get(key) != recency_summary.get(key)
    ]
    assert 0 < len(expected) < len(priority_summary | recency_summary)
    assert sorted(collect_sorted_rows(policy_differences(lines_df))) == sorted(expected)
