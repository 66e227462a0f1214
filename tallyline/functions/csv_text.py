"""Column expressions for parsing CSV text.

Spark's CSV source applies one column order to all files in a scan, so files with different headers
would have values assigned to the wrong columns. These expressions allow each row to be parsed
using the header of its own file.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quoting starts only at the beginning of a field. Inside it, a doubled quote is an escaped quote.
# An unterminated quote is treated as literal text, so it cannot consume the rest of the file.
# Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}")?+[^,\n]*+'
_BLANK_LINE = r"[ \t]*+\r?+(?:\n|\z)"
_RECORD = rf"\G(?:{_BLANK_LINE})*+(?!\z)({_FIELD}(?:,{_FIELD})*+)\n?+"

# A line ends inside a quoted field if it cannot be fully matched as a sequence of closed fields.
_CLOSED_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+'
_CLOSED_LINE = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
_CLOSING_LINE = rf'\A{_INSIDE_QUOTES}"[^,]*+(?:,{_CLOSED_FIELD})*+\z'

_BYTE_ORDER_MARK = "\ufeff"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add to UTF-8 files."""
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def split_records(text: Column) -> Column:
    """Split a file into an array of records, skipping blank lines and keeping quoted newlines."""
    return F.regexp_extract_all(strip_byte_order_mark(text), F.lit(_RECORD), 1)


def first_record(text: Column) -> Column:
    """Return the first record of a file, or an empty string if there is none."""
    return F.regexp_extract(strip_byte_order_mark(text), _RECORD, 1)


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, preserving their quotes."""
    line = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and unescape doubled quotes in a field from `split_fields`."""
    unquoted = F.regexp_replace(field, rf'\A"({_INSIDE_QUOTES})"', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def is_blank_line(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return (line < "!") & line.rlike(rf"\A{_BLANK_LINE}")


def ends_inside_quotes(line: Column, *, starts_inside: bool) -> Column:
    """Check whether a line ends inside a quoted field, given whether it starts inside one."""
    is_closed = line.rlike(_CLOSING_LINE if starts_inside else _CLOSED_LINE)
    return F.when(line.contains('"'), ~is_closed).otherwise(starts_inside)


def can_close_quotes(line: Column) -> Column:
    """Check whether a line would close a quoted field continued from the previous line."""
    return line.contains('"') & line.rlike(rf'\A{_INSIDE_QUOTES}"')
