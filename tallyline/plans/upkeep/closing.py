"""Close a billing period by moving its receipts from staging into the ledger."""

from datetime import date

from pyspark.sql import functions as F

from tallyline.operators.joins import look_up
from tallyline.operators.merging import filter_top_priority_versions
from tallyline.plans.billing.book import Book
from tallyline.schema import ARRIVAL_ORDER_COLUMNS, RECEIPT_FIELDS
from tallyline.sources.ledger import Ledger
from tallyline.storage import materialize


def close_period(book: Book, ledger: Ledger, cut_off: date) -> None:
    """Move each staged receipt whose top-priority version is dated before `cut_off` to the ledger.

    All staged versions of the receipt are deleted, regardless of date. Tables are updated from
    lowest to highest priority, so the top-priority version is always deleted last. An interrupted
    run therefore changes no bill, and a retry completes the move.
    """
    closed_receipts = filter_top_priority_versions(
        book.staged(), F.col("date") < cut_off, *ARRIVAL_ORDER_COLUMNS
    )
    closed_receipts = materialize(closed_receipts.select(*RECEIPT_FIELDS))
    if closed_receipts.isEmpty():
        return
    ledger.upsert(closed_receipts)
    for _, staging in sorted(book.staging.items()):
        staging.replace(
            look_up(staging.read(), closed_receipts.select("stt"), ["stt"], "left_anti")
        )
