"""Column expressions for parsing amounts, classifying debits and credits, and truncating totals.

Amounts are always decimals. A floating-point sum depends on task completion order, and truncation
can turn that rounding error into a difference of a whole currency unit on an invoice.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.schema import AMOUNT_TYPE, CREDIT, DEBIT, TOTAL_TYPE

# ASCII decimal numbers in plain and scientific notation, optionally padded with ASCII whitespace.
_MANTISSA = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)"
PLAIN_NUMBER = _MANTISSA + r"\s*+\z"
SCIENTIFIC_NUMBER = _MANTISSA + r"[eE][+-]?+\d++\s*+\z"


def parse_amount(text: Column) -> Column:
    """Parse a decimal rounded to six places. Return null if invalid or its magnitude is >= 1e22."""
    decimal_amount = text.try_cast(AMOUNT_TYPE)
    # The decimal cast would expand 1e-999999999 to a billion digits before rounding.
    rounds_to_zero = F.abs(text.try_cast("double")) < 1e-7
    scientific_amount = F.when(rounds_to_zero, F.lit(0).cast(AMOUNT_TYPE)).otherwise(
        decimal_amount
    )
    return F.when(text.rlike(PLAIN_NUMBER), decimal_amount).when(
        text.rlike(SCIENTIFIC_NUMBER), scientific_amount
    )


def is_debit() -> Column:
    """Check whether a row's `client_type` is billed as a debit."""
    return F.col("client_type") == DEBIT


def is_credit() -> Column:
    """Check whether a row's `client_type` is billed as a credit."""
    return F.col("client_type") == CREDIT


def is_debit_or_credit() -> Column:
    """Check whether a row is a debit or credit. Other types are counted but not summed."""
    return F.col("client_type").isin(DEBIT, CREDIT)


def exact_sum(amount: Column | str, condition: Column | None = None) -> Column:
    """Return the exact sum of `amount` over rows matching `condition`, or 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    filtered_amount = amount if condition is None else F.when(condition, amount)
    return F.coalesce(F.sum(filtered_amount), F.lit(0)).cast(TOTAL_TYPE)


def truncate_amount(total: Column) -> Column:
    """Truncate a total toward zero, failing the job on BIGINT overflow."""
    overflow_error = F.raise_error(F.lit("a billing total does not fit a BIGINT"))
    return F.coalesce(
        total.try_cast("bigint"), F.when(total.isNotNull(), overflow_error)
    )
