"""Row-level cleaning of raw feed lines. It needs no shuffle and supports batch and streaming.

Rule order matters. Missing fields are detected before trimming, so a line with an empty amount is
rejected, whereas an unparseable amount is billed as 0 and a receipt number of only spaces becomes
an empty string.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.dates import parse_timestamp
from tallyline.functions.money import parse_amount
from tallyline.functions.rows import with_pushdown_barrier
from tallyline.functions.text import is_missing, matching_condition_names, strip
from tallyline.schema import AMOUNT_TYPE, CREDIT, DEBIT, RAW_SCHEMA, RECEIPT_FIELDS

INCOMPLETE = "incomplete"
BAD_DATE = "bad_date"


def validate_lines(lines: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Clean and cast the five receipt fields of every line, and add the validation result.

    Other columns pass through. The added columns are:

    - `raw`: a struct of the five fields as received;
    - `billed_at`: the date field parsed as a timestamp, of which `date` is the date part;
    - `rejection`: `INCOMPLETE`, `BAD_DATE`, or null for a valid line;
    - `zeroed`: whether the amount was unparseable and defaulted to 0.

    `date_formats` lists patterns accepted in addition to the ISO formats.
    """
    raw_fields = F.struct(*RECEIPT_FIELDS).cast(f"struct<{RAW_SCHEMA}>")
    raw_type = F.col("raw.client_type")
    parsed = (
        lines.withColumn("raw", raw_fields)
        .withColumn(
            "billed_at",
            with_pushdown_barrier(parse_timestamp(F.col("raw.date"), date_formats)),
        )
        .withColumns(
            {
                "stt": strip("raw.stt"),
                "client_code": strip("raw.client_code"),
                # Nearly all types are already clean, and checking is far cheaper than normalizing.
                "client_type": F.when(raw_type.isin(DEBIT, CREDIT), raw_type).otherwise(
                    F.upper(strip(raw_type))
                ),
                "amount": parse_amount(F.col("raw.amount")),
            }
        )
    )
    is_incomplete = reduce(or_, (is_missing(f"raw.{name}") for name in RECEIPT_FIELDS))
    has_bad_date = F.isnull("billed_at")
    return parsed.withColumns(
        {
            "date": F.col("billed_at").cast("date"),
            "amount": F.coalesce("amount", F.lit(0).cast(AMOUNT_TYPE)),
            "rejection": F.when(is_incomplete, INCOMPLETE).when(has_bad_date, BAD_DATE),
            "zeroed": F.isnull("amount"),
        }
    )


def clean_lines(lines: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Return the valid lines, cleaned and cast, with `billed_at` and any pass-through columns."""
    return (
        validate_lines(lines, date_formats)
        .filter(is_valid_line())
        .drop("raw", "rejection", "zeroed")
    )


def is_valid_line() -> Column:
    """Return true for lines that passed `validate_lines`."""
    return F.isnull("rejection")


def missing_fields() -> Column:
    """Return an array of the missing field names for a line from `validate_lines`."""
    return matching_condition_names(
        {name: is_missing(f"raw.{name}") for name in RECEIPT_FIELDS}
    )


def is_missing_only(field: str) -> Column:
    """Return true for lines that `validate_lines` rejected only because `field` is missing."""
    others_missing = (
        is_missing(f"raw.{name}") for name in RECEIPT_FIELDS if name != field
    )
    return (
        is_missing(f"raw.{field}")
        & ~reduce(or_, others_missing)
        & F.isnotnull("billed_at")
    )
