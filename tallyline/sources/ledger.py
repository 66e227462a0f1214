"""A merge-on-read receipt ledger that applies corrections without a full rewrite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.joins import fits_broadcast
from tallyline.operators.merging import (
    KEPT,
    classify_corrections,
    latest_corrections,
    get_unchanged_receipts,
)
from tallyline.schema import RECEIPT_FIELDS, RECEIPT_SCHEMA, VALUES_SCHEMA
from tallyline.sources.tables import Table

CORRECTED_SCHEMA = f"{RECEIPT_SCHEMA}, action string, displaced struct<{VALUES_SCHEMA}>"


class Ledger:
    """One row per receipt number, where `corrected` rows override the `settled` base table.

    An upsert rewrites only the small corrections table, in a single commit. Once that table is too
    large to broadcast, the next upsert first compacts it into the base table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, starting_from: str | None = None
    ):
        self.settled = Table(spark, f"{folder}/ledger", RECEIPT_SCHEMA).create(
            starting_from
        )
        self.corrected = Table(
            spark, f"{folder}/ledger-corrections", CORRECTED_SCHEMA
        ).create()

    def version(self) -> int:
        """Return the ledger version, which increments by one with each upsert."""
        return self.corrected.version()

    def read(self) -> DataFrame:
        """Return the current receipts."""
        return self.with_actions().select(*RECEIPT_FIELDS)

    def with_actions(self) -> DataFrame:
        """Return the current receipts with the `action` that the latest upsert applied to each."""
        base_rows = self.settled.read().withColumn("action", F.lit(KEPT))
        if not self.corrected.n_folders():
            return base_rows
        corrections = self.corrected.read().drop("displaced")
        return get_unchanged_receipts(base_rows, corrections).unionByName(corrections)

    def latest_changes(self) -> DataFrame:
        """Return the `classify_corrections` output of the latest upsert."""
        return self.corrected.read().filter(F.col("action") != KEPT)

    def upsert(self, corrections: DataFrame, *order_by: str) -> None:
        """Upsert the latest correction for each receipt, replacing the entire row on a match."""
        latest = latest_corrections(corrections, *order_by)
        receipts = self.read()
        prior_changes = self.corrected.read()
        if self.corrected.n_folders():
            if fits_broadcast(prior_changes.select("stt")):
                prior_changes = get_unchanged_receipts(prior_changes, latest)
            else:
                # Compaction is safe: until the commit below, the corrections only repeat base rows.
                receipts = self.settled.replace(receipts).rows
                prior_changes = prior_changes.limit(0)
        retained = prior_changes.select(*RECEIPT_FIELDS, F.lit(KEPT).alias("action"))
        changes = classify_corrections(receipts, latest)
        self.corrected.replace(changes.unionByName(retained, allowMissingColumns=True))
