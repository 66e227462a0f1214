"""Column expressions for detecting missing values and trimming whitespace in raw text fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that spreadsheets and export tools write for missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def is_missing(column: str) -> Column:
    """Check for null, an empty string or a missing-value marker (case-sensitive, untrimmed)."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return F.expr(f"{column} IS NULL OR {column} IN ({markers})")


def null_if_missing(column: str) -> Column:
    """Replace missing values with null, leaving other values unchanged."""
    return F.when(~is_missing(column), F.col(column))


def strip(text: Column | str) -> Column:
    """Remove surrounding whitespace, including tabs and non-breaking spaces that `trim` ignores."""
    text = F.col(text) if isinstance(text, str) else text
    # Fast path: most values start and end with visible ASCII, and checking is cheaper than trimming.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the names of matching conditions in input order, or an empty array if none match."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
