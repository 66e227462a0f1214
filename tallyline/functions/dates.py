"""Billing date expressions. Timestamps use TIMESTAMP_NTZ and ignore the session time zone."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid year range for billing dates (inclusive).
FIRST_YEAR = 1678
LAST_YEAR = 2261

# Matches only yyyy-MM-dd or yyyy-MM-dd HH:mm:ss. A cast alone is too permissive.
ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"


def timestamp_literal(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_timestamp(text: Column, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse `text` as a timestamp, returning null if it is invalid or its year is out of range.

    Both ISO formats are always accepted, and date-only values default to midnight.
    `fallback_formats` are Spark datetime patterns, such as ``dd/MM/yyyy``, tried next in order.
    """
    in_range = (text >= str(FIRST_YEAR)) & (text < str(LAST_YEAR + 1))
    iso_timestamp = F.when(
        in_range & text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )
    return F.coalesce(
        iso_timestamp,
        *(parse_timestamp_with_format(text, pattern) for pattern in fallback_formats),
    )


def parse_timestamp_with_format(text: Column, pattern: str) -> Column:
    """Parse `text` with a Spark datetime pattern, returning null if invalid or out of range."""
    # Parse at a fixed offset, because the time may fall in a DST gap in the session time zone.
    instant = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    parsed = F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_literal(datetime(1970, 1, 1))
    )
    return F.when(F.year(parsed).between(FIRST_YEAR, LAST_YEAR), parsed)


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")
