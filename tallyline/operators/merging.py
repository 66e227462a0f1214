"""Deduplication and upserts that select one version of each receipt.

Deduplication uses aggregations rather than ranking windows, so each task shuffles at most one row
per receipt number. Even a placeholder number that appears on a third of all lines causes no skew.

Filter on date, client or type only after merging. An override can change all three, so filtering
earlier would bring back the superseded row.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.joins import fits_broadcast, prefilter_by_keys
from tallyline.schema import (
    ARRIVAL_ORDER_COLUMNS,
    BASE,
    OVERRIDE,
    RECEIPT_FIELDS,
    RECEIPT_VALUES,
)
from tallyline.storage import materialize

# The action an upsert applies to a receipt.
KEPT = "kept"
REPLACED = "replaced"
INSERTED = "inserted"


def union_feeds(feeds: Mapping[int, DataFrame]) -> DataFrame:
    """Union the feeds, tagging rows with their `feed` number. Missing columns are set to null."""
    tagged = (rows.withColumn("feed", F.lit(feed)) for feed, rows in feeds.items())
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)


def ranking_struct(
    order_cols: Sequence[str], value_cols: Sequence[str] = RECEIPT_VALUES
) -> Column:
    """Build a struct of `order_cols` and `value_cols` that sorts by `order_cols` first."""
    return F.struct(
        *(
            F.col(_quote_identifier(name))
            for name in dict.fromkeys([*order_cols, *value_cols])
        )
    )


def max_row_by(
    order_cols: Sequence[str],
    value_cols: Sequence[str] = RECEIPT_VALUES,
    where: Column | None = None,
) -> Column:
    """Build an aggregate that returns the maximum `ranking_struct` by `order_cols`.

    Only rows matching `where` are considered, and the result is null if there are none. Ties are
    broken by `value_cols`, so the result is deterministic across task retries.
    """
    row = ranking_struct(order_cols, value_cols)
    return F.max(row if where is None else F.when(where, row))


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str] = RECEIPT_VALUES,
) -> DataFrame:
    """Return the highest row by `order_cols` for each key, with its order and value columns."""
    latest = rows.groupBy(*keys).agg(max_row_by(order_cols, value_cols).alias("best"))
    return latest.select(*keys, "best.*")


def arrival_order(staged: DataFrame) -> tuple[str, ...]:
    """Return the arrival order columns of staged rows: those of a book, or just `seq`."""
    return tuple(name for name in ARRIVAL_ORDER_COLUMNS if name in staged.columns)


def priority_order(*arrival: str) -> tuple[str, ...]:
    """Return the default ranking: higher feed, then later billing date, then later arrival."""
    return ("feed", "date", *arrival)


def recency_order(*arrival: str) -> tuple[str, ...]:
    """Return the alternative ranking: later billing time, then higher feed, then later arrival."""
    return ("billed_at", "feed", *arrival)


def winners_by_priority(rows: DataFrame, *arrival: str) -> DataFrame:
    """Deduplicate receipts by priority: an override replaces the base row even with an older date.

    `arrival` names the columns that define the arrival order within a feed.
    """
    return latest_per_key(rows, ["stt"], priority_order(*arrival))


def winners_by_recency(
    rows: DataFrame, *arrival: str, extra: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row for each receipt across all feeds, including its `extra` columns."""
    return latest_per_key(
        rows, ["stt"], recency_order(*arrival), [*RECEIPT_VALUES, *extra]
    )


def get_receipt_versions(rows: DataFrame, condition: Column) -> DataFrame:
    """Return all versions of receipts with a row matching `condition`, and possibly of others."""
    return prefilter_by_keys(
        rows, materialize(rows.filter(condition).select("stt").distinct())
    )


def filter_top_priority_versions(
    rows: DataFrame, condition: Column, *arrival: str
) -> DataFrame:
    """Return the top-priority versions matching `condition`, merging only candidate receipts."""
    return winners_by_priority(get_receipt_versions(rows, condition), *arrival).filter(
        condition
    )


def pair_feeds(staged: DataFrame) -> DataFrame:
    """Return each feed's current row per `stt`, as the nullable structs `base` and `override`.

    This is equivalent to a full outer join of the two deduplicated feeds, in a single shuffle.
    """
    order_cols = ["date", *arrival_order(staged)]
    return staged.groupBy("stt").agg(
        max_row_by(order_cols, where=F.col("feed") == BASE).alias("base"),
        max_row_by(order_cols, where=F.col("feed") == OVERRIDE).alias("override"),
    )


def upsert(receipts: DataFrame, corrections: DataFrame, *arrival: str) -> DataFrame:
    """Upsert each receipt's latest correction, replacing the whole row or inserting a new one.

    The schema matches that of `classify_corrections`, but `action` may also be `KEPT`.
    """
    latest = latest_corrections(corrections, *arrival)
    unchanged = get_unchanged_receipts(receipts, latest).select(
        *RECEIPT_FIELDS, F.lit(KEPT).alias("action")
    )
    changes = materialize(classify_corrections(receipts, latest))
    return unchanged.unionByName(changes, allowMissingColumns=True)


def latest_corrections(corrections: DataFrame, *arrival: str) -> DataFrame:
    """Materialize the latest correction for each receipt, by date and then by arrival order."""
    latest = latest_per_key(corrections, ["stt"], ["date", *arrival])
    return materialize(latest.select(*RECEIPT_FIELDS))


def classify_corrections(receipts: DataFrame, latest: DataFrame) -> DataFrame:
    """Label each row from `latest_corrections` with its upsert action on `receipts`.

    `action` is `REPLACED` or `INSERTED`, and `displaced` is a struct of a replaced receipt's
    previous values. Receipts without a correction are scanned but not shuffled.
    """
    candidates = prefilter_by_keys(receipts, latest.select("stt"))
    existing = candidates.select("stt", F.struct(*RECEIPT_VALUES).alias("displaced"))
    action = F.when(F.isnull("displaced"), INSERTED).otherwise(REPLACED).alias("action")
    return latest.join(existing, "stt", "left").select(
        *RECEIPT_FIELDS, action, "displaced"
    )


def get_unchanged_receipts(receipts: DataFrame, changed: DataFrame) -> DataFrame:
    """Return the receipts whose number is not in the materialized DataFrame `changed`.

    `receipts` is shuffled only if there are too many changed keys to broadcast.
    """
    changed_keys = changed.select("stt")
    join_hint = "broadcast" if fits_broadcast(changed_keys) else "merge"
    return receipts.join(changed_keys.hint(join_hint), "stt", "left_anti")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
