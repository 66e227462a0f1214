"""Streaming jobs that incrementally update the receipt ledger and the billing summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import truncate_to_month
from tallyline.functions.rows import explode_rows
from tallyline.operators.cleaning import clean_lines
from tallyline.operators.joins import prefilter_by_keys
from tallyline.operators.merging import max_row_by, priority_order, ranking_struct
from tallyline.operators.summarizing import (
    summary_aggregates,
    exact_summary,
    truncate_totals,
)
from tallyline.schema import RECEIPT_FIELDS, RECEIPT_SCHEMA, SUMMARY_KEYS, TOTAL_TYPE
from tallyline.sources.tables import Load, Table
from tallyline.storage import materialize
from tallyline.streaming.base import StreamJob
from tallyline.streaming.keyed import KeyedTable

LINE_SCHEMA = f"{RECEIPT_SCHEMA}, feed int, line_id bigint"
EXACT_SUMMARY_SCHEMA = f"date date, client_code string, stt_count bigint, debit {TOTAL_TYPE}, credit {TOTAL_TYPE}"
RANKING = priority_order("line_id")


class LiveLedger(StreamJob):
    """Upserts incoming lines into a copy of the ledger at `ledger_path`.

    The original rows have a null `feed`, so any incoming line takes precedence regardless of date.
    """

    def __init__(self, spark: SparkSession, folder: str, ledger_path: str):
        super().__init__(spark, folder)
        ledger_copy = Table(spark, f"{folder}/ledger", LINE_SCHEMA).create(
            starting_from=ledger_path
        )
        self.ledger = KeyedTable(ledger_copy, ["stt"], RANKING)

    def transform(self, stream: DataFrame) -> DataFrame:
        return clean_lines(stream).select(*RECEIPT_FIELDS, "feed", "line_id")

    def write_batch(self, batch: DataFrame, load: Load) -> None:
        self.ledger.upsert(batch, load)
        self.ledger.compact_if_due()

    def result(self) -> DataFrame:
        return self.ledger.read().select(*RECEIPT_FIELDS, "line_id")


class LiveSummary(StreamJob):
    """Maintains the billing summary incrementally, matching a batch run over all lines so far.

    When a line becomes its receipt's current version, it is added to its group and the superseded
    line is retracted from its own group. Only the affected month partitions are rewritten. Sums are
    stored at full precision, because deltas cannot be applied accurately to truncated totals.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.receipts = KeyedTable(
            self.table("receipts", LINE_SCHEMA), ["stt"], RANKING
        )
        self.summary = self.table(
            "summary", EXACT_SUMMARY_SCHEMA, partition_by=truncate_to_month("date")
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return clean_lines(stream).select(*RECEIPT_FIELDS, "feed", "line_id")

    def write_batch(self, batch: DataFrame, load: Load) -> None:
        upsert_result = self.receipts.upsert(batch, load)
        existing_df = self.receipts.versions.read_without(upsert_result)
        deltas_df = materialize(compute_summary_deltas(upsert_result.rows, existing_df))

        # Cleaning limits dates to a range of under 600 years, so this set is safe to collect.
        affected_months = set(
            deltas_df.agg(
                F.collect_set(truncate_to_month("date").cast("string"))
            ).first()[0]
        )
        grouped = (
            self.summary.read(affected_months)
            .unionByName(deltas_df)
            .groupBy(*SUMMARY_KEYS)
        )
        summary_df = grouped.agg(*summary_aggregates()).filter(F.col("stt_count") > 0)
        self.summary.replace_partitions(summary_df, affected_months, load)
        self.receipts.compact_if_due()

    def result(self) -> DataFrame:
        return truncate_totals(self.summary.read())


def compute_summary_deltas(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the deltas that `incoming_df` adds to the exact summary of `existing_df`.

    `incoming_df` must have one line per receipt.
    """
    candidates_df = prefilter_by_keys(existing_df, incoming_df.select("stt"))
    current_df = candidates_df.groupBy("stt").agg(max_row_by(RANKING).alias("old"))
    joined_df = incoming_df.select("stt", ranking_struct(RANKING).alias("new")).join(
        current_df, "stt", "left"
    )
    old, new = F.col("old"), F.col("new")
    changes_df = joined_df.filter(old.isNull() | (new > old)).select(
        explode_rows([{"line": new, "sign": 1}, {"line": old, "sign": -1}])
    )
    changes_df = changes_df.filter(F.col("line").isNotNull()).select("line.*", "sign")
    return exact_summary(changes_df, sign=F.col("sign"))
