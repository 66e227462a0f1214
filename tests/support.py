"""Test helpers for building inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyline.catalog import expected_sql
from tallyline.operators.joins import BROADCAST_CONFIG_KEY
from tallyline.schema import RECEIPT_FIELDS, RECEIPT_SCHEMA
from tallyline.sources import tables

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_CONFIG_KEY: "-1",
}

_TEXT = pa.string()
_NUMBER = pa.int64()
_MOMENT = pa.timestamp("us")
_ARRIVAL_TYPES = {"line_id": _NUMBER, "batch_id": _NUMBER, "received_at": _MOMENT}
_RECEIPT_TYPES = dict(
    zip(RECEIPT_FIELDS, [_TEXT, pa.date32(), _TEXT, _TEXT, pa.decimal128(28, 6)])
)
_STAGED_TYPES = _RECEIPT_TYPES | {"seq": _NUMBER, "staged_at": _MOMENT}
_BASE_FIELDS = ["number", "date", "client_code", "amount", "client_type"]

TABLE_SCHEMAS = {
    "base_feed": _ARRIVAL_TYPES | dict.fromkeys(_BASE_FIELDS, _TEXT),
    "override_feed": _ARRIVAL_TYPES | dict.fromkeys([*RECEIPT_FIELDS, "remark"], _TEXT),
    "feed_files": {
        "file_id": _NUMBER,
        "feed": pa.int32(),
        "file_name": _TEXT,
        "received_at": _MOMENT,
        "csv_text": _TEXT,
    },
    "staged_base": _STAGED_TYPES,
    "staged_override": _STAGED_TYPES,
    "receipt_ledger": _RECEIPT_TYPES,
}


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write each table to `folder` as Parquet. Tables not given in `rows` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, column_types in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(rows.get(name, []), pa.schema(column_types))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_receipt(
    stt: str, iso_date: str, client_code: str, client_type: str, amount, **extra_fields
) -> dict:
    """Build a typed receipt row."""
    values = (
        stt,
        date.fromisoformat(iso_date),
        client_code,
        client_type,
        Decimal(str(amount)),
    )
    return dict(zip(RECEIPT_FIELDS, values)) | extra_fields


def make_raw_line(
    line_id: int, received_at: datetime, *fields: str | None, batch_id: int = 1
) -> dict:
    """Build a raw line for either feed from up to five values in `RECEIPT_FIELDS` order."""
    raw_fields = dict(zip(RECEIPT_FIELDS, fields))
    metadata = {"line_id": line_id, "batch_id": batch_id, "received_at": received_at}
    return metadata | raw_fields | {"number": raw_fields.get("stt")}


def create_df(
    spark: SparkSession, rows: Iterable, schema: str = RECEIPT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    table = pa.table(
        {name: [row.get(name) for row in records] for name in struct_type.names}
    )
    return spark.createDataFrame(table, struct_type)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples and sort them for order-independent comparison."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by the repr of their non-float values to tolerate nulls and floating-point noise."""
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def query(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the tables in `data_dir`."""
    connection = duckdb.connect(config={"memory_limit": "4GB"})
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a small relative tolerance for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(map(_values_match, got, wanted)), (
            got,
            wanted,
        )
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that `df` has the same columns and rows as the reference query run on `data_dir`."""
    expected = query(data_dir, expected_sql(query_name))
    assert df.columns == expected.columns, (df.columns, expected.columns)
    assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def find_latest_export_dir(folder: Path) -> Path:
    """Find the latest complete export version by its `_SUCCESS` marker, as a non-Spark reader would."""
    return max(folder.glob("edition-*/_SUCCESS")).parent


def read_csv_lines(folder: Path) -> list[str]:
    """Return the latest export's header followed by its data lines, in file name order."""
    files = sorted(find_latest_export_dir(folder).glob("*.csv"))
    parts = [part.read_text(encoding="utf-8").splitlines() for part in files]
    assert len({part[0] for part in parts}) == 1
    return [parts[0][0], *(line for part in parts for line in part[1:])]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def inject_commit_failure(monkeypatch, table: str, *, published: bool) -> None:
    """Make commits to `table` fail just before publishing, or just after if `published` is true."""
    original_publish = tables.publish_record

    def publish_with_failure(spark, location, record):
        should_fail = f"/{table}/versions/" in location
        if published or not should_fail:
            original_publish(spark, location, record)
        if should_fail:
            raise InterruptedError("stopped by the test")

    monkeypatch.setattr(tables, "publish_record", publish_with_failure)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted
