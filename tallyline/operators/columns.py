"""Normalization of source column names and detection of missing columns.

Names are trimmed and lowercased, and spaces are replaced with underscores. An alias such as
``number`` is renamed to its standard field only if no column already has that name. For duplicate
names, the first column is used. `standardize_columns` applies these rules to a DataFrame's columns,
and `describe_headers` applies them to headers stored as data, one per CSV file.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.csv_text import split_fields, unquote
from tallyline.functions.text import WHITESPACE, strip
from tallyline.schema import FIELD_ALIASES, RECEIPT_FIELDS


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns required for billing. `missing` lists all of them."""

    def __init__(self, source: str, missing: Sequence[str]):
        super().__init__(f"{source} lacks required columns: {', '.join(missing)}")
        self.source = source
        self.missing = list(missing)


def standardize_columns(
    lines: DataFrame,
    required: Sequence[str] = RECEIPT_FIELDS,
    aliases: Mapping[str, str] = FIELD_ALIASES,
) -> DataFrame:
    """Standardize column names, keeping extra columns. Raise if a required column is missing."""
    names = [name.strip(WHITESPACE).lower().replace(" ", "_") for name in lines.columns]
    applicable_aliases = {
        alias: field for alias, field in aliases.items() if field not in names
    }
    names = [applicable_aliases.get(name, name) for name in names]
    if missing := [field for field in required if field not in names]:
        raise MissingColumnsError("the feed", missing)
    # Standardized names contain no spaces, so the placeholder for duplicates cannot collide.
    output_names = [
        "repeated name" if name in names[:i] else name for i, name in enumerate(names)
    ]
    return lines.toDF(*output_names).drop("repeated name")


def describe_headers(files: DataFrame) -> DataFrame:
    """Parse and validate `header`, which holds a file's first record or an empty string.

    It is replaced by the arrays `header_names`, `missing_names` and `extra_names`, and by
    `accepted`, which is true when no required column is missing.
    """
    header = F.col("header")
    names = F.col("header_names")
    fields = F.when(header != "", split_fields(header)).otherwise(F.array())
    files = files.withColumn(
        "header_names", F.transform(fields, _normalize_column_name)
    ).drop("header")
    for alias, field in FIELD_ALIASES.items():
        files = files.withColumn("header_names", _apply_alias(names, alias, field))
    return files.withColumns(
        {
            "missing_names": F.array_except(F.lit(list(RECEIPT_FIELDS)), names),
            "extra_names": F.filter(names, lambda name: ~name.isin(*RECEIPT_FIELDS)),
        }
    ).withColumn("accepted", F.size("missing_names") == 0)


def _normalize_column_name(field: Column) -> Column:
    return F.replace(F.lower(strip(unquote(field))), F.lit(" "), F.lit("_"))


def _apply_alias(names: Column, alias: str, field: str) -> Column:
    renamed = F.transform(
        names, lambda name: F.when(name == alias, field).otherwise(name)
    )
    return F.when(F.array_contains(names, field), names).otherwise(renamed)
