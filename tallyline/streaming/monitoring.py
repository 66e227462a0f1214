"""Streaming jobs that monitor feed health and client activity.

Their state is one row per feed and hour, or per client and activity session. That is small enough
to rewrite in full on each batch, so late data can update any window or retract any alert.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.operators.cleaning import clean_lines, validate_lines, is_valid_line
from tallyline.sources.tables import Load
from tallyline.streaming.base import StreamJob

HEALTH_SCHEMA = (
    "feed int, window_start timestamp_ntz, n_lines bigint, n_rejected bigint, n_zeroed bigint, "
    "reject_rate double"
)
ACTIVITY_SESSION_SCHEMA = (
    "client_code string, first_at timestamp_ntz, last_at timestamp_ntz, n_lines bigint"
)
INACTIVITY_SCHEMA = "client_code string, silent_from timestamp_ntz, resumed_at timestamp_ntz, lines_before bigint"


class FeedHealthMonitor(StreamJob):
    """Tracks each feed's volume and rejection rate over windows of `hours` that slide hourly."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, hours: int):
        super().__init__(spark, folder)
        self.hours = hours
        self.windows = self.table("windows", HEALTH_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        # Pre-aggregate by hour so that only hourly totals, not lines, expand into sliding windows.
        hourly_groups = validate_lines(stream).groupBy(
            "feed", F.window("received_at", "1 hour")
        )
        return hourly_groups.agg(
            F.count("*").alias("n_lines"),
            F.count_if(~is_valid_line()).alias("n_rejected"),
            F.count_if(is_valid_line() & F.col("zeroed")).alias("n_zeroed"),
        )

    def write_batch(self, batch: DataFrame, load: Load) -> None:
        hourly_df = batch.withColumn("hour", F.col("window.start")).drop("window")
        windows_df = hourly_df.groupBy(
            "feed", F.window("hour", f"{self.hours} hours", "1 hour")
        ).agg(
            *(
                F.sum(metric).alias(metric)
                for metric in ("n_lines", "n_rejected", "n_zeroed")
            )
        )
        reject_rate = F.col("n_rejected") / F.col("n_lines")
        derived_cols = {
            "window_start": F.col("window.start"),
            "reject_rate": reject_rate,
        }
        self.windows.replace(windows_df.withColumns(derived_cols), load)

    def result(self) -> DataFrame:
        return self.windows.read()


class ClientInactivityMonitor(StreamJob):
    """Emits an alert for each period longer than `hours` in which a client sent no valid lines.

    `resumed_at` is null while the client remains inactive. The latest arrival across all clients is
    used as the current time.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, hours: int):
        super().__init__(spark, folder)
        self.hours = hours
        self.spells = self.table("spells", ACTIVITY_SESSION_SCHEMA)
        self.alerts = self.table("alerts", INACTIVITY_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        session_window = F.session_window("received_at", f"{self.hours} hours")
        session_groups = clean_lines(stream).groupBy("client_code", session_window)
        return session_groups.agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.count("*").alias("n_lines"),
        )

    def write_batch(self, batch: DataFrame, load: Load) -> None:
        sessions_df = self.spells.replace(batch, load).rows
        latest_arrival = sessions_df.agg(F.max("last_at")).scalar()
        client_window = Window.partitionBy("client_code").orderBy("first_at")
        gaps_df = sessions_df.select(
            "client_code",
            F.col("last_at").alias("silent_from"),
            F.lead("first_at").over(client_window).alias("resumed_at"),
            F.sum("n_lines").over(client_window).alias("lines_before"),
        )
        gap_duration = F.coalesce("resumed_at", latest_arrival) - F.col("silent_from")
        self.alerts.replace(
            gaps_df.filter(gap_duration > timedelta(hours=self.hours)), load
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
