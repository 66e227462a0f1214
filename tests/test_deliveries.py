"""Tests for CSV ingestion against Python's csv module, using synthetic malformed files."""

import csv
import gzip
import io
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyline.functions.text import MISSING_MARKERS
from tallyline.operators.columns import MissingColumnsError
from tallyline.schema import RECEIPT_FIELDS
from tallyline.sources import large_csv
from tallyline.sources.deliveries import RECORD_ORDER, WHOLE_FILE_BYTES, read_deliveries
from tests.awkward import HEADERS, generate_edge_case_csv
from tests.support import assert_same_rows, collect_sorted_rows, settings

HEADER = "stt,date,client_code,client_type,amount,remark\n"

# Treat every file as large and split it into blocks smaller than many of its records.
FORCE_BLOCK_READS = 0
TINY_BLOCK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "150",
    "spark.sql.files.openCostInBytes": "0",
}


def read_with_csv_module(file_name: str, text: str) -> list[tuple]:
    """Parse a file's text with the csv module and return the expected records."""
    lines = io.StringIO(text.removeprefix("\ufeff"), newline="\n").readlines()
    reader = csv.reader(lines)
    non_blank_rows = [
        fields for fields in reader if lines[reader.line_num - 1].strip(" \t\r\n")
    ]
    header, *records = non_blank_rows or [[]]
    columns = [column.strip().lower().replace(" ", "_") for column in header]
    columns = [
        "stt" if column == "number" and "stt" not in columns else column
        for column in columns
    ]
    if not set(RECEIPT_FIELDS) <= set(columns):
        return []
    rows = []
    for record_no, fields in enumerate(records, start=1):
        values_by_column = dict(reversed(list(zip(columns, fields))))
        values = (
            values_by_column.get(column, "") for column in (*RECEIPT_FIELDS, "remark")
        )
        rows.append(
            (
                file_name,
                record_no,
                *(None if v in MISSING_MARKERS else v for v in values),
            )
        )
    return rows


def read_with_spark(spark, path, whole_file_bytes=WHOLE_FILE_BYTES) -> list[tuple]:
    """Read records with Spark, replacing each source path with its file name."""
    with settings(spark, TINY_BLOCK_SETTINGS):
        deliveries = read_deliveries(spark, str(path), whole_file_bytes)
    records_df = deliveries.records(extra=["remark"]).filter("block = 0").drop("block")
    return collect_sorted_rows(
        records_df.withColumn("path", F.substring_index("path", "/", -1))
    )


@pytest.mark.parametrize(
    "whole_file_bytes", [WHOLE_FILE_BYTES, 1500, FORCE_BLOCK_READS]
)
def test_whole_file_and_block_reads_use_per_file_headers(
    spark, tmp_path, whole_file_bytes
):
    rng, expected = Random(5), []
    for file_index, header in enumerate(HEADERS * 2):
        text = generate_edge_case_csv(rng, header, rng.randrange(5, 40))
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())
        expected += read_with_csv_module(f"{file_index}.csv", text)
    assert len(expected) > 100
    assert_same_rows(read_with_spark(spark, tmp_path, whole_file_bytes), expected)


@pytest.mark.parametrize("remark", ['"one, ""line"""', '"two\nlines"'])
def test_unnumbered_reads_of_large_files_preserve_record_order(spark, tmp_path, remark):
    lines = [
        f"R{n % 7},2025-01-01,K,C,{n},{remark if n % 5 else ''}" for n in range(80)
    ]
    files = {
        "a+b c.csv": "\ufeff \r\n" + HEADER + "\r\n\t\n".join(lines),
        "blank.csv": "\n" * 400,
        "other.csv": "Amount,Date,Client Code,Client Type,Number\n"
        + "\n".join(lines)
        + "\n",
        "refused.csv": "\n".join([*lines, HEADER, *lines]),
        "small.csv": HEADER + lines[1],
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    with settings(spark, TINY_BLOCK_SETTINGS):
        deliveries = read_deliveries(
            spark, str(tmp_path), whole_file_bytes=300, numbered=False
        )
        records_df = (
            deliveries.records(extra=["remark"])
            .orderBy(*RECORD_ORDER)
            .drop(*RECORD_ORDER)
        )
        expected = [
            row[2:] for file in files.items() for row in read_with_csv_module(*file)
        ]
        assert [tuple(row) for row in records_df.collect()] == expected
        header_checks = deliveries.headers.orderBy("path").collect()
        assert [file.accepted for file in header_checks] == [
            True,
            False,
            True,
            False,
            True,
        ]


@pytest.mark.parametrize("whole_file_bytes", [WHOLE_FILE_BYTES, FORCE_BLOCK_READS])
def test_parses_unescaped_quotes_and_long_quoted_fields(
    spark, tmp_path, whole_file_bytes
):
    embedded_csv = 'R9,2025-01-01,K,C,9,""x""\n\n' * 30
    text = HEADER + 'R1,2025-01-01,K,C,1,5" nails\n'
    text += f'R2,2025-01-01,"K\n",C,2,"{embedded_csv}"\n'
    text += (
        'R3,2025-01-01,K,C,3,"' + 'a""' * 20_000 + '"\nR4,2025-01-01,K,C,4,ends in \\\n'
    )
    (tmp_path / "a.csv").write_text(text)
    expected = read_with_csv_module("a.csv", text)
    assert [row[2] for row in expected] == ["R1", "R2", "R3", "R4"]
    assert_same_rows(read_with_spark(spark, tmp_path, whole_file_bytes), expected)


@pytest.mark.parametrize("whole_file_bytes", [WHOLE_FILE_BYTES, FORCE_BLOCK_READS])
def test_unclosed_quote_does_not_consume_later_records(
    spark, tmp_path, whole_file_bytes
):
    later_lines = "".join(f"R{n},2025-01-01,K,C,2,\n\n" for n in range(2, 30))
    (tmp_path / "a.csv").write_text(
        HEADER + 'R1,2025-01-01,K,C,1,"open\n' + later_lines
    )
    (tmp_path / "b.csv").write_text(HEADER + 'S1,2025-01-01,K,C,1,"two\nlines"\n')
    records = (row[:3] for row in read_with_spark(spark, tmp_path, whole_file_bytes))
    assert_same_rows(
        records, [*(("a.csv", n, f"R{n}") for n in range(1, 30)), ("b.csv", 1, "S1")]
    )


@pytest.mark.parametrize("numbered", [True, False])
def test_whole_file_block_and_gzip_reads_return_same_records(
    spark, tmp_path, monkeypatch, numbered
):
    header = "stt,remark,date,client_code,client_type,amount\n"
    suffix = ",2024-01-01,K,C,10\n"
    texts = [
        f'{header}R1,"two\nlines"{suffix}R2,{suffix}R3,"oops{suffix}R4,""{suffix}',
        f'{header}"R\n1","oops{suffix}\nR2,{suffix}',
        f"{header}R1,{suffix}{header}R2,{suffix}",
        '"am"ount,stt,date,client_code,client_type\n' * 2 + "client,amount\n",
        f"\ufeff\n{header}R1,{suffix}",
    ]
    rng = Random(9)
    tokens = ['"', '""', ",", "\n", "\r\n", " ", "text", "x" * 30]
    texts += [
        header + "".join(rng.choices(tokens, k=rng.randrange(90))) for _ in range(40)
    ]
    for extension, encoder in {"csv": bytes, "gz": gzip.compress}.items():
        (tmp_path / extension).mkdir()
        for n, text in enumerate(texts):
            (tmp_path / extension / f"{n:02}.{extension}").write_bytes(
                encoder(text.encode())
            )

    def read_records(extension: str, whole_file_bytes: int) -> list[tuple]:
        with settings(
            spark, TINY_BLOCK_SETTINGS if whole_file_bytes == FORCE_BLOCK_READS else {}
        ):
            input_dir = str(tmp_path / extension)
            deliveries = read_deliveries(
                spark, input_dir, whole_file_bytes, numbered=numbered
            )
            records = sorted(deliveries.records(extra=["remark"]).collect())
        return [(row.path.rpartition("/")[2][:2], *row[3:]) for row in records]

    monkeypatch.setattr(large_csv, "LINES_PER_BLOCK", 4)
    whole_file_rows = read_records("csv", WHOLE_FILE_BYTES)
    receipt_numbers = [row[1] for row in whole_file_rows]
    assert receipt_numbers[:9] == [
        "R1",
        "R2",
        "R3",
        "R4",
        "R\n1",
        "R2",
        "R1",
        "stt",
        "R2",
    ]
    assert read_records("csv", FORCE_BLOCK_READS) == whole_file_rows
    assert read_records("gz", WHOLE_FILE_BYTES) == whole_file_rows


@pytest.mark.parametrize("whole_file_bytes", [WHOLE_FILE_BYTES, FORCE_BLOCK_READS])
def test_explicitly_listed_files_are_read_or_rejected(
    spark, tmp_path, whole_file_bytes
):
    inbox = tmp_path / "_in box"
    inbox.mkdir()
    for name in ("_fix.csv", ".dot.csv", "plain.csv", "_draft.csv"):
        (inbox / name).write_text(f"{HEADER}{name},d,K,C,1,\n")
    (inbox / "_packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}_packed.csv.gz\n".encode())
    )
    for name in ("zero 100%+.csv", "_zero.csv"):
        (inbox / name).touch()
    (inbox / "nothing.csv.gz").write_bytes(gzip.compress(b""))
    names = ["", "_fix.csv", ".dot.csv", "_packed.csv.gz", "_zero.csv"]
    deliveries = read_deliveries(
        spark, [str(inbox / name) for name in names], whole_file_bytes
    )

    stt_by_path = {row.path: row.stt for row in deliveries.records().collect()}
    assert stt_by_path == {
        f"file:{inbox}/{name}": name for name in [*names[1:4], "plain.csv"]
    }
    assert [
        (rejection.source, rejection.status) for rejection in deliveries.refusals()
    ] == [
        (f"file:{inbox}/_zero.csv", "empty"),
        (f"file:{inbox}/nothing.csv.gz", "empty"),
        (f"file:{inbox}/zero 100%+.csv", "empty"),
    ]
    with pytest.raises(FileNotFoundError, match="_absent.csv"):
        read_deliveries(spark, [str(inbox), str(inbox / "_absent.csv")])


def test_reads_compressed_files_and_subdirectories(spark, tmp_path):
    (tmp_path / "june").mkdir()
    (tmp_path / "june" / "a.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}007,d,K,C,1,\n".encode())
    )
    assert read_with_spark(spark, tmp_path) == [
        ("a.csv.gz", 1, "007", "d", "K", "C", "1", None)
    ]


def test_missing_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_deliveries(spark, str(tmp_path / "absent.csv"))


def test_validation_error_lists_file_and_all_missing_columns(spark, tmp_path):
    (tmp_path / "good.csv").write_text(HEADER)
    read_deliveries(spark, str(tmp_path)).require_columns()
    (tmp_path / "poor.csv").write_text("number,client_code,client_type\nR1,K,C\n")
    with pytest.raises(
        MissingColumnsError, match="poor.csv lacks required columns: date, amount"
    ):
        read_deliveries(spark, str(tmp_path)).require_columns()
