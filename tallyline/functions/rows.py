"""Generator expressions, which Spark evaluates in a separate plan node."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator for `select` that emits one row per mapping of column name to value.

    Unlike a union of several selects, this scans the input only once.
    """
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    )
    return F.inline(F.array(*structs))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap `expr` so it is evaluated once per row, even if downstream filters reference it.

    Predicate pushdown moves a filter below a projection by inlining the projected expression at
    every reference. Spark does not inline generator output.
    """
    return F.explode(F.array(expr))
