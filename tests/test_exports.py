"""Tests for CSV export formatting, sort order and overwrite behavior."""

import csv
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyline.cli import main
from tallyline.plans.billing.jobs import billing_recency_report, export_report
from tallyline.plans.finance.jobs import monthly_client_statements
from tallyline.schema import SUMMARY_SCHEMA
from tallyline.sources.exports import read_csv, read_report, write_csv, write_report
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_lines,
    create_df,
    find_latest_export_dir,
    collect_sorted_rows,
    settings,
)

REPORT_HEADER = "date,client_code,STT Count,Debit,Credit"
DAY = date(2025, 1, 2)


def test_report_has_header_labels_code_point_order_and_minimal_quoting(spark, tmp_path):
    codes = ["k", "K📦", "K＊", 'K "1"', "K, 2", " K ", "", "NA"]
    summary_df = create_df(
        spark, [(DAY, code, 1, 20, -3) for code in codes], SUMMARY_SCHEMA
    )
    write_report(summary_df, str(tmp_path / "new" / "report"))
    expected_codes = ["", " K ", '"K ""1"""', '"K, 2"', "K＊", "K📦", "NA", "k"]
    assert read_csv_lines(tmp_path / "new" / "report") == [
        REPORT_HEADER,
        *(f"2025-01-02,{code},1,20,-3" for code in expected_codes),
    ]


def test_special_characters_round_trip_through_csv(spark, tmp_path):
    # Synthetic data: every string of up to three of these characters.
    chars = ["a", ",", '"', "\n", "\r", " ", "\\", "#", "\ufeff", "\x00"]
    texts = [
        "".join(combo) for length in range(4) for combo in product(chars, repeat=length)
    ]
    rows = [(text, text) for text in texts]
    schema = "first string, last string"
    output_dir = tmp_path / "export [1]"
    write_csv(create_df(spark, rows, schema), str(output_dir))
    assert_same_rows(
        collect_sorted_rows(read_csv(spark, str(output_dir), schema)), rows
    )

    records = []
    for part_file in find_latest_export_dir(output_dir).glob("*.csv"):
        with part_file.open(encoding="utf-8", newline="") as file:
            records += list(csv.reader(file))[1:]
    assert_same_rows(map(tuple, records), rows)


def test_empty_summary_replaces_report_with_header_only(spark, tmp_path):
    summary_df = create_df(spark, [(DAY, "K", 1, 2, 3)], SUMMARY_SCHEMA)
    write_report(summary_df, str(tmp_path))
    write_report(summary_df.limit(0), str(tmp_path))
    assert read_csv_lines(tmp_path) == [REPORT_HEADER]


def test_failed_export_keeps_previous_report_current(spark, tmp_path, capsys):
    summary_df = create_df(spark, [(DAY, "K", 1, 2, 3)], SUMMARY_SCHEMA)
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_report(spark, output_dir)
    write_report(summary_df, output_dir)
    original_files = {
        path: path.read_bytes() for path in find_latest_export_dir(tmp_path).iterdir()
    }

    with pytest.raises(Exception, match="stopped"):
        write_csv(
            summary_df.withColumn("debit", F.raise_error("stopped").cast("bigint")),
            output_dir,
        )
    assert collect_sorted_rows(read_report(spark, output_dir)) == [(DAY, "K", 1, 2, 3)]

    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        write_report(
            create_df(spark, [(DAY, "L", 4, 5, 6)], SUMMARY_SCHEMA), output_dir
        )
    assert collect_sorted_rows(read_report(spark, output_dir)) == [(DAY, "L", 4, 5, 6)]
    assert {path: path.read_bytes() for path in original_files} == original_files
    capsys.readouterr()
    main(["current-report", "--report", output_dir], spark)
    assert capsys.readouterr().out == f"{find_latest_export_dir(tmp_path)}\n"


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    existing_file = tmp_path / "june.csv"
    existing_file.write_text("a delivery")
    for output_path in (tmp_path, existing_file):
        with pytest.raises(FileExistsError, match="june.csv"):
            write_report(
                create_df(spark, [(DAY, "K", 1, 2, 3)], SUMMARY_SCHEMA),
                str(output_path),
            )
    assert existing_file.read_text() == "a delivery"


def test_export_does_not_overwrite_unrelated_partitioned_data(spark, tmp_path):
    summary_df = create_df(spark, [(DAY, "K", 1, 2, 3)], SUMMARY_SCHEMA)
    table_dir = str(tmp_path / "table")
    summary_df.write.parquet(table_dir, partitionBy="date")
    with pytest.raises(FileExistsError, match="date=2025-01-02"):
        write_csv(summary_df, table_dir, partition_by=["date"])
    assert spark.read.parquet(table_dir).count() == 1


def test_report_preserves_sort_order_and_row_numbers_across_part_files(
    spark, small_dir, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = export_report(spark, small_dir, work_dir=str(tmp_path))
        assert_matches_sql(numbered_df, "export_report", small_dir)
    assert len(list(find_latest_export_dir(tmp_path / "report").glob("*.csv"))) > 1
    keys = [
        fields[:2] for fields in csv.reader(read_csv_lines(tmp_path / "report")[1:])
    ]
    assert keys == sorted(keys)


def test_recency_report_preserves_time_of_day(spark, small_dir, tmp_path):
    billing_recency_report(spark, small_dir, work_dir=str(tmp_path))
    header, *lines = read_csv_lines(tmp_path / "recency-report")
    keys = [fields[:2] for fields in csv.reader(lines)]
    assert header == REPORT_HEADER and keys == sorted(keys)
    assert any(not timestamp.endswith(" 00:00:00") for timestamp, _ in keys)


def test_statements_are_partitioned_by_month_and_replace_previous_export(
    spark, small_dir, awkward_dir, tmp_path
):
    monthly_client_statements(spark, small_dir, work_dir=str(tmp_path))
    statements_df = monthly_client_statements(
        spark, awkward_dir, work_dir=str(tmp_path)
    )
    partitions = {
        path.name
        for path in find_latest_export_dir(tmp_path / "statements").glob("month=*")
    }
    assert partitions == {f"month={row.month}" for row in statements_df.collect()}
    assert_matches_sql(statements_df, "monthly_client_statements", awkward_dir)
