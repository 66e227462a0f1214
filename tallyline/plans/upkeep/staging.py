"""Compact staging tables, and detect and roll back faulty loads."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.merging import (
    max_row_by,
    get_unchanged_receipts,
    priority_order,
    union_feeds,
    get_receipt_versions,
)
from tallyline.plans.billing.book import Book
from tallyline.schema import ARRIVAL_ORDER_COLUMNS, RECEIPT_VALUES
from tallyline.session import run_concurrently
from tallyline.sources.tables import Table
from tallyline.storage import materialize


def compact(book: Book) -> DataFrame:
    """Deduplicate each feed's staging table, keeping only the latest version of each receipt.

    Merge results are unchanged, but a rollback can no longer restore the removed versions.
    Returns the retained rows with their `feed` and a per-receipt `rows_removed` count.
    """
    compacted_dfs = run_concurrently(
        book.spark, *(partial(_compact_table, t) for t in book.staging.values())
    )
    return union_feeds(dict(zip(book.staging, compacted_dfs)))


def check_load_price_levels(staged: DataFrame, max_factor: float) -> DataFrame:
    """Compare the `typical_amount` per feed and staging date with the feed's `usual_amount`.

    A load is `suspect` if they differ by more than a factor of `max_factor`. `typical_amount` is
    the geometric mean of the non-zero absolute amounts, which is robust to a few very large
    receipts. `usual_amount` is its median across all days.
    """
    load_stats = staged.groupBy(
        "feed", F.col("staged_at").cast("date").alias("staged_on")
    ).agg(
        F.count("*").alias("n_rows"),
        F.exp(F.avg(F.log(F.abs("amount")))).alias("typical_amount"),
    )
    # Each window partition has only one row per day, so it stays small.
    feed_median = F.median("typical_amount").over(Window.partitionBy("feed"))
    is_in_range = (F.col("typical_amount") / F.col("usual_amount")).between(
        1 / max_factor, max_factor
    )
    return load_stats.withColumn("usual_amount", feed_median).withColumn(
        "suspect", is_in_range.eqNullSafe(False)
    )


def roll_back_load(book: Book, feed: int, staged_on: date) -> DataFrame:
    """Delete the rows a feed staged on the given day, and update the merged and summary tables.

    Returns the changes from `compute_rollback_effects`. If the merged table was up to date, they
    are applied incrementally. Otherwise, for example after an interrupted run, it is rebuilt.
    """
    is_rolled_back = F.col("staged_at").cast("date") == staged_on
    was_up_to_date = book.merged.holds(book.staging_state())
    effects = compute_rollback_effects(
        book.staged(), is_rolled_back & (F.col("feed") == feed), *ARRIVAL_ORDER_COLUMNS
    )
    effects = materialize(effects)
    book.staging[feed].remove(is_rolled_back)
    if was_up_to_date:
        restored = effects.filter(F.col("action") == "restored").select(
            *book.merged.schema.names
        )
        receipts = get_unchanged_receipts(book.merged.read(), effects).unionByName(
            restored
        )
        book.merged.replace(receipts, book.staging_state())
    else:
        book.merge()
    book.summarize()
    return effects.drop("feed", *ARRIVAL_ORDER_COLUMNS)


def compute_rollback_effects(
    staged: DataFrame, is_rolled_back: Column, *arrival_cols: str
) -> DataFrame:
    """Return one row per receipt whose top-priority version is rolled back, with its replacement.

    `action` is ``restored``, or ``removed`` if no other version of the receipt remains.
    """
    sort_keys = priority_order(*arrival_cols)
    versions = get_receipt_versions(staged, is_rolled_back).withColumn(
        "withdrawn", is_rolled_back
    )
    receipts = versions.groupBy("stt").agg(
        max_row_by(sort_keys, ["amount", "withdrawn"]).alias("before"),
        max_row_by(sort_keys, where=~F.col("withdrawn")).alias("after"),
    )
    return receipts.filter(F.col("before.withdrawn")).select(
        "stt",
        F.when(F.col("after").isNull(), "removed")
        .otherwise("restored")
        .alias("action"),
        F.col("before.amount").alias("withdrawn_amount"),
        "after.*",
    )


def _compact_table(table: Table) -> DataFrame:
    latest_version = max_row_by(
        ["date", *ARRIVAL_ORDER_COLUMNS], [*RECEIPT_VALUES, "staged_at"]
    ).alias("current")
    receipts = (
        table.read()
        .groupBy("stt")
        .agg(latest_version, (F.count("*") - 1).alias("rows_removed"))
    )
    deduplicated = receipts.select("stt", "current.*", "rows_removed")
    return table.replace(deduplicated, notes=["rows_removed"]).rows
