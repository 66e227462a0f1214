"""Match each override line to the base line that it corrects."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.cleaning import clean_lines
from tallyline.operators.joins import prefilter_by_keys
from tallyline.operators.ordering import with_previous, with_range_buckets
from tallyline.schema import AMOUNT_TYPE, BASE, TOTAL_TYPE
from tallyline.sources.tables import Load
from tallyline.storage import materialize
from tallyline.streaming.base import StreamJob
from tallyline.streaming.keyed import KeyedTable

LINE_SCHEMA = (
    f"line_id bigint, stt string, received_at timestamp_ntz, amount {AMOUNT_TYPE}"
)
MATCH_SCHEMA = f"{LINE_SCHEMA}, base_line_id bigint, base_received_at timestamp_ntz, base_amount {AMOUNT_TYPE}"


class CorrectionMatcher(StreamJob):
    """Matches each override to the latest base line received within a time window around it.

    The window looks back by `before` and ahead by `after`. An override is emitted immediately, even
    if unmatched, and its match is updated if a better base line arrives later. A stream-stream join
    would delay unmatched lines until the watermark passed, and would produce a Cartesian product
    of the lines that share a placeholder receipt number.
    """

    def __init__(
        self, spark: SparkSession, folder: str, before: timedelta, after: timedelta
    ):
        super().__init__(spark, folder)
        self.before = before
        self.after = after
        # Partition by arrival date so that each batch scans only the days in its match window.
        self.lines = self.table(
            "lines", f"{LINE_SCHEMA}, feed int", partition_by=_arrival_date()
        )
        self.matches = KeyedTable(
            self.table("matches", MATCH_SCHEMA),
            ["line_id"],
            ["base_received_at", "base_line_id"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return clean_lines(stream).select(
            "line_id", "stt", "received_at", "amount", "feed"
        )

    def write_batch(self, batch: DataFrame, load: Load) -> None:
        append_result = self.lines.append(batch, load)
        if not append_result.n_rows:
            return
        lines_df = append_result.rows.withColumn("is_new", F.lit(True))
        existing_df = self.lines.read_without(
            append_result, self._days_within_reach(append_result.rows)
        )
        if not existing_df.isEmpty():
            keys_df = materialize(append_result.rows.select("stt").distinct())
            existing_df = materialize(prefilter_by_keys(existing_df, keys_df))
            lines_df = lines_df.unionByName(
                existing_df.withColumn("is_new", F.lit(False))
            )
        matches_df = match_overrides(lines_df, self.before, self.after)
        self.matches.versions.append(matches_df.filter("is_new or base_is_new"), load)
        self.matches.compact_if_due()
        self.lines.compact_partitions(self.matches.max_appends)

    def result(self) -> DataFrame:
        delay = F.col("received_at") - F.col("base_received_at")
        return self.matches.read().select(
            "line_id",
            "stt",
            "amount",
            "base_line_id",
            (F.col("amount") - F.col("base_amount"))
            .cast(TOTAL_TYPE)
            .alias("amount_change"),
            delay.cast("bigint").alias("delay_seconds"),
        )

    def _days_within_reach(self, incoming_df: DataFrame) -> set[str]:
        """Return the date partitions that could contain a match for a line in `incoming_df`."""
        window_days = math.ceil(max(self.before, self.after) / timedelta(days=1))
        day = F.col("day")
        arrival_days_df = incoming_df.select(_arrival_date().alias("day")).distinct()
        candidate_days_df = arrival_days_df.select(
            F.explode(F.sequence(day - window_days, day + window_days)).alias("day")
        )
        return set(candidate_days_df.agg(F.collect_set(day.cast("string"))).first()[0])


def match_overrides(
    lines_df: DataFrame, before: timedelta, after: timedelta
) -> DataFrame:
    """Return each override with its base line's columns, prefixed ``base_`` and null if unmatched.

    This is a sort-based as-of join. Each override is sorted among the base lines with its receipt
    number at the upper bound of its time window, so only the preceding base line can match.
    """
    is_base = F.col("feed") == BASE
    received_at = F.col("received_at")
    base_line = F.col("previous")
    timeline_df = lines_df.withColumn(
        "place", F.when(is_base, received_at).otherwise(received_at + after)
    )
    sort_cols = ["stt", "place", "feed", "line_id"]
    line_struct = F.struct(*lines_df.columns)
    paired_df = with_previous(
        with_range_buckets(timeline_df, sort_cols),
        sort_cols,
        F.when(is_base, line_struct),
    )
    is_match = (base_line["stt"] == F.col("stt")) & (
        base_line["received_at"] >= received_at - before
    )
    return paired_df.filter(~is_base).select(
        *lines_df.columns,
        *(F.when(is_match, base_line[c]).alias(f"base_{c}") for c in lines_df.columns),
    )


def _arrival_date() -> Column:
    return F.col("received_at").cast("date")
