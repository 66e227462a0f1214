"""Tests for column name standardization and cleaning rules. The malformed values are synthetic."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import product

import pytest

from tallyline.functions.text import MISSING_MARKERS
from tallyline.operators.cleaning import clean_lines, validate_lines, is_missing_only
from tallyline.operators.columns import MissingColumnsError, standardize_columns
from tallyline.schema import RAW_SCHEMA, RECEIPT_FIELDS
from tests.support import create_df

VALID_LINE = dict(zip(RECEIPT_FIELDS, ["R1", "2025-03-04", "K1", "C", "10"]))


def inspect_field_values(spark, field, values, date_formats=()):
    """Validate copies of `VALID_LINE` with `field` set to each of `values` and collect the results."""
    lines_df = create_df(
        spark, [VALID_LINE | {field: value} for value in values], RAW_SCHEMA
    )
    return validate_lines(lines_df, date_formats).collect()


def test_normalizes_headers_and_renames_number_to_stt(spark):
    raw_df = spark.sql("select 'a', 'b', 'c', 'd', 'e', 'f'")
    raw_df = raw_df.toDF(
        " Number ", "DATE", "Client Code", "Amount\t", "Client Type", "Depot No."
    )
    standardized_df = standardize_columns(raw_df)
    assert standardized_df.columns == [
        "stt",
        "date",
        "client_code",
        "amount",
        "client_type",
        "depot_no.",
    ]
    assert tuple(standardized_df.first()) == tuple("abcdef")


def test_preserves_number_when_stt_exists_and_keeps_first_duplicate_column(spark):
    raw_df = spark.sql("select 1, 2, 3, 4, 5, 6, 7")
    row = standardize_columns(raw_df.toDF("number", *RECEIPT_FIELDS, "Amount")).first()
    assert (row.number, row.stt, row.amount, len(row)) == (1, 2, 6, 6)


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="date, amount") as exc_info:
        standardize_columns(spark.sql("select 1 stt, 2 client_code, 3 client_type"))
    assert exc_info.value.missing == ["date", "amount"]


@pytest.mark.parametrize("field", RECEIPT_FIELDS)
def test_any_missing_field_makes_a_line_incomplete(spark, field):
    lines = inspect_field_values(spark, field, [None, *MISSING_MARKERS])
    assert {line.rejection for line in lines} == {"incomplete"}


def test_missing_markers_are_matched_case_sensitively_before_trimming(spark):
    lines = inspect_field_values(
        spark, "stt", [" NA", "na", "  ", "\t007\u3000", "\u200b7"]
    )
    assert [line.stt for line in lines] == ["NA", "na", "", "007", "\u200b7"]
    assert {line.rejection for line in lines} == {None}


def test_uppercases_client_type_and_preserves_client_code_case(spark):
    lines = inspect_field_values(spark, "client_type", ["\tc  ", "v\xa0", "customer"])
    assert [line.client_type for line in lines] == ["C", "V", "CUSTOMER"]
    assert inspect_field_values(spark, "client_code", [" k1 "])[0].client_code == "k1"


def test_dates_must_be_valid_and_iso_formatted(spark):
    valid_dates = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "1678-01-01": datetime(1678, 1, 1),
        "2261-12-31 23:59:59": datetime(2261, 12, 31, 23, 59, 59),
    }
    lines = inspect_field_values(spark, "date", valid_dates)
    assert [(line.billed_at, line.date, line.rejection) for line in lines] == [
        (timestamp, timestamp.date(), None) for timestamp in valid_dates.values()
    ]
    invalid_dates = [
        "2023-02-29",
        "2024-1-5",
        "2024-01-05 ",
        "2024-01-05\n",
        "2024-01-05 junk",
        "1677-12-31",
    ]
    invalid_dates += [
        "2262-01-01",
        "2024-01-05T10:00:00",
        "2024-01-05 24:00:00",
        "05/01/2024",
        "today",
    ]
    assert {
        line.rejection for line in inspect_field_values(spark, "date", invalid_dates)
    } == {"bad_date"}


def test_accepts_additional_date_formats(spark):
    raw_dates = ["05/01/2024", "10.03.2024 02:30", "2024-01-06"]
    raw_dates += ["31/02/2024", "05/01/2024 x", "5/1/2024"]
    lines = inspect_field_values(
        spark, "date", raw_dates, ["dd/MM/yyyy", "dd.MM.yyyy HH:mm"]
    )
    timestamps = [
        datetime(2024, 1, 5),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 1, 6),
    ]
    assert [line.billed_at for line in lines] == [*timestamps, None, None, None]


def test_valid_amounts_are_rounded_to_six_decimal_places(spark):
    expected = {
        "1.25e4": "12500",
        " +.5\t": "0.5",
        "5.": "5",
        "0.0000005": "0.000001",
        "0e99": "0",
    }
    expected |= {"-0.0000005": "-0.000001", "1e-999999999": "0", "9" * 22: "9" * 22}
    expected |= {"0" * 60 + "7": "7", "1." + "0" * 60 + "9": "1", "5e-7": "0.000001"}
    lines = inspect_field_values(spark, "amount", expected)
    assert [line.amount for line in lines] == [
        Decimal(text) for text in expected.values()
    ]
    assert not any(line.zeroed for line in lines)


def test_unparseable_amounts_default_to_zero_without_rejection(spark):
    raw_amounts = ["1,000", "12d", "inf", "1e22", "1e99999999999", "(5)"]
    raw_amounts += ["\xa05", "１２", " ", "1_0", "0x1F"]
    lines = inspect_field_values(spark, "amount", raw_amounts)
    assert {(line.amount, line.zeroed, line.rejection) for line in lines} == {
        (0, True, None)
    }


def test_amount_parsing_matches_python_decimal(spark):
    def parse_expected_amount(text: str) -> Decimal | None:
        if not any(character.isdigit() for character in text.lower().partition("e")[0]):
            return None
        if Decimal(text).copy_abs() >= 10**22:
            return None
        return Decimal(text).quantize(Decimal("1e-6"), ROUND_HALF_UP, Context(prec=40))

    integer_parts = ["", "0", "7", "0012", "8" * 21, "8" * 22, "8" * 23, "31" * 25]
    fractions = [
        "",
        ".",
        ".5",
        ".0000005",
        ".4999994999",
        "." + "0" * 45 + "15",
        "." + "27" * 25,
    ]
    exponents = [
        "",
        "e0",
        "E1",
        "e-1",
        "e21",
        "e22",
        "e-7",
        "e-30",
        "e46",
        "e-56",
        "e400",
    ]
    exponents += ["e+" + "0" * 15 + "2", "e3000000000", "e-3000000000", "e" + "9" * 12]
    raw_amounts = [
        "".join(parts)
        for parts in product(["", "+", "-"], integer_parts, fractions, exponents)
    ]
    lines = inspect_field_values(spark, "amount", raw_amounts)
    parsed_amounts = {
        text: None if line.zeroed else line.amount
        for text, line in zip(raw_amounts, lines)
    }
    assert parsed_amounts == {text: parse_expected_amount(text) for text in raw_amounts}


def test_date_parsing_matches_python_datetime(spark):
    def parse_expected_date(text: str) -> datetime | None:
        try:
            timestamp = datetime.strptime(
                text, "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
            )
        except ValueError:
            return None
        return timestamp if 1678 <= timestamp.year <= 2261 else None

    years = ["0000", "1677", "1678", "1900", "2000", "2023", "2024", "2261", "2262"]
    month_days = [
        f"-{month:02}-{day:02}"
        for month in range(14)
        for day in (0, 1, 28, 29, 30, 31, 32)
    ]
    times = ["", " 00:00:00", " 23:59:59", " 24:00:00", " 12:60:00", " 12:00:62"]
    raw_dates = ["".join(parts) for parts in product(years, month_days, times)]
    assert [
        line.billed_at for line in inspect_field_values(spark, "date", raw_dates)
    ] == list(map(parse_expected_date, raw_dates))


def test_typed_input_and_extra_columns_pass_through_cleaning(spark):
    typed_df = spark.sql(
        "select 7 stt, date'2025-01-02' date, 'K' client_code, 'c' client_type, 2.5 amount, 1 depot"
    )
    line = clean_lines(typed_df).first()
    assert (line.stt, line.date, line.amount, line.depot) == (
        "7",
        date(2025, 1, 2),
        2.5,
        1,
    )


def test_is_missing_only_requires_all_other_fields_to_be_valid(spark):
    overrides = [{}, {"stt": None}, {"date": "junk"}, {"amount": "5"}]
    lines_df = create_df(
        spark,
        [VALID_LINE | {"amount": None} | override for override in overrides],
        RAW_SCHEMA,
    )
    results = validate_lines(lines_df).select(is_missing_only("amount")).collect()
    assert [row[0] for row in results] == [True, False, False, False]
