"""Recency-based billing, an alternative policy that needs no stored tables.

Each receipt's latest version is used regardless of feed, the time of day is preserved, and each
report row uses the larger of its debit and credit receipt counts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.cleaning import clean_lines
from tallyline.operators.merging import union_feeds, winners_by_recency
from tallyline.operators.summarizing import summarize_debit_credit
from tallyline.sources.deliveries import (
    ALL_EXTRA,
    RECORD_ORDER,
    Deliveries,
    read_deliveries,
    report_rejected_files,
)
from tallyline.sources.exports import read_csv, write_report
from tallyline.storage import materialize

RECENCY_REPORT_SCHEMA = "billed_at timestamp_ntz, client_code string, stt_count bigint, debit bigint, credit bigint"


@dataclass(frozen=True)
class MergedFiles:
    """The latest `receipts` across the feeds' `deliveries`, with extra fields in `ALL_EXTRA`."""

    deliveries: Mapping[int, Deliveries]
    receipts: DataFrame

    def with_extra_columns(self) -> DataFrame:
        """Return the receipts with one column per extra field found in any accepted file.

        The value is null if the receipt's source file lacks that column. Names that are empty or
        collide with an existing column, such as ``feed``, are prefixed with ``extra ``.
        """
        headers_df = union_feeds(
            {feed: files.headers for feed, files in self.deliveries.items()}
        )
        name_rows = (
            headers_df.filter("accepted")
            .select(F.explode("extra_names"))
            .distinct()
            .collect()
        )
        core_cols = self.receipts.drop(*ALL_EXTRA).columns
        extra_map = F.map_from_arrays(*ALL_EXTRA)
        aliases = {
            n: f"extra {n}" if n in ("", *core_cols) else n
            for (n,) in sorted(name_rows)
        }
        extra_cols = (
            F.try_element_at(extra_map, F.lit(n)).alias(alias)
            for n, alias in aliases.items()
        )
        return self.receipts.select(*core_cols, *extra_cols)


def merge_files_by_recency(
    spark: SparkSession,
    feed_paths: Mapping[int, str | Sequence[str]],
    skip_refused: bool = False,
    date_formats: Sequence[str] = (),
) -> MergedFiles:
    """Deduplicate the feeds' CSV records to each receipt's latest version, keeping all columns."""
    deliveries = {}
    records_by_feed = {}
    rejection_getters = {}
    for feed, paths in feed_paths.items():
        deliveries[feed] = read_deliveries(spark, paths, numbered=False)
        records_by_feed[feed], rejection_getters[feed] = deliveries[
            feed
        ].records_and_refusals(all_extra=True)
    cleaned_df = clean_lines(union_feeds(records_by_feed), date_formats)
    receipts_df = materialize(
        winners_by_recency(cleaned_df, *RECORD_ORDER, extra=ALL_EXTRA)
    )
    for get_rejections in rejection_getters.values():
        report_rejected_files(get_rejections(), skip_refused)
    return MergedFiles(deliveries, receipts_df)


def write_recency_report(receipts_df: DataFrame, report_dir: str) -> DataFrame:
    """Write the report grouped by billing timestamp and client, and read it back."""
    summary_df = summarize_debit_credit(receipts_df, ["billed_at", "client_code"])
    write_report(summary_df.withColumnRenamed("billed_at", "date"), report_dir)
    return read_csv(receipts_df.sparkSession, report_dir, RECENCY_REPORT_SCHEMA)
