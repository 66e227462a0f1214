"""Reports on lines that cleaning rejects or coerces to zero. Inputs come from `validate_lines`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.dates import parse_timestamp_with_format
from tallyline.functions.money import exact_sum
from tallyline.functions.rows import with_pushdown_barrier, explode_rows
from tallyline.functions.text import is_missing, strip
from tallyline.operators.cleaning import (
    BAD_DATE,
    INCOMPLETE,
    is_valid_line,
    missing_fields,
)
from tallyline.operators.joins import look_up, prefilter_by_keys
from tallyline.operators.merging import max_row_by, priority_order
from tallyline.schema import (
    BASE,
    FEEDS,
    OVERRIDE,
    RAW_SCHEMA,
    RECEIPT_FIELDS,
    RECEIPT_VALUES,
)
from tallyline.storage import materialize

QUARANTINE_SCHEMA = f"feed int, line_id bigint, reason string, missing_fields array<string>, {RAW_SCHEMA}"


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return rejected lines with their `reason`, `missing_fields` and five raw fields."""
    return lines.filter(~is_valid_line()).select(
        "feed",
        "line_id",
        F.col("rejection").alias("reason"),
        missing_fields().alias("missing_fields"),
        "raw.*",
    )


def reparse_rejected_dates(lines: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Return cleaned, typed lines rejected only for a date that matches one of `date_formats`.

    A date such as 04/05/2024 is flagged `ambiguous` and resolved to the date closest to arrival.
    """
    raw_date = F.col("raw.date")
    parsed_dates = (
        parse_timestamp_with_format(strip(raw_date), pattern).cast("date")
        for pattern in date_formats
    )

    def distance_sort_key(day: Column) -> Column:
        distance = F.abs(F.datediff(F.col("received_at").cast("date"), day))
        return F.struct(distance.alias("distance"), day.alias("day"))

    return (
        lines.filter(F.col("rejection") == BAD_DATE)
        .withColumn(
            "days",
            with_pushdown_barrier(
                F.array_distinct(F.array_compact(F.array(*parsed_dates)))
            ),
        )
        .filter(F.size("days") > 0)
        .withColumn("date", F.array_min(F.transform("days", distance_sort_key))["day"])
        .withColumns({"raw_date": raw_date, "ambiguous": F.size("days") > 1})
        .select("feed", "line_id", *RECEIPT_FIELDS, "raw_date", "ambiguous")
    )


def get_zeroed_lines(lines: DataFrame) -> DataFrame:
    """Return valid lines whose unparseable amount was coerced to zero.

    `billed` indicates whether the receipt is billed from this line. `fallback_amount` comes from
    the receipt's highest-priority line with a parseable amount.
    """
    order = priority_order("line_id")
    valid_lines = lines.filter(is_valid_line())
    raw_amount = F.col("raw.amount").alias("raw_amount")
    zeroed = valid_lines.filter("zeroed").select(
        "feed", "line_id", "stt", "client_code", raw_amount
    )
    zeroed = materialize(zeroed)

    receipt_keys = zeroed.select("stt").distinct()
    candidate_lines = prefilter_by_keys(valid_lines, receipt_keys)
    receipts = candidate_lines.groupBy("stt").agg(
        max_row_by(order, []).alias("winner"),
        max_row_by(order, ["amount"], where=~F.col("zeroed"))["amount"].alias(
            "fallback_amount"
        ),
    )
    receipts = materialize(receipts.join(receipt_keys, "stt", "left_semi"))
    is_billed = (F.col("winner.feed") == F.col("feed")) & (
        F.col("winner.line_id") == F.col("line_id")
    )
    return look_up(zeroed, receipts, ["stt"]).select(
        *zeroed.columns, is_billed.alias("billed"), "fallback_amount"
    )


def find_receipts_with_rejected_overrides(lines: DataFrame) -> DataFrame:
    """Return receipts billed at their base values because all their overrides were rejected."""
    is_override = F.col("feed") == OVERRIDE
    is_rejected_override = is_override & ~is_valid_line()
    keyed_lines = lines.filter(_has_receipt_number()).withColumn(
        "offered_amount", F.col("raw.amount")
    )
    receipts = keyed_lines.groupBy("stt").agg(
        F.count_if(is_rejected_override).alias("dropped_lines"),
        F.bool_or(is_override & is_valid_line()).alias("corrected"),
        max_row_by(["line_id"], ["offered_amount"], where=is_rejected_override).alias(
            "last"
        ),
        max_row_by(["date", "line_id"], where=~is_override & is_valid_line()).alias(
            "base"
        ),
    )
    is_uncorrected = (
        F.col("last").isNotNull() & ~F.col("corrected") & F.col("base").isNotNull()
    )
    return receipts.filter(is_uncorrected).select(
        "stt",
        "dropped_lines",
        F.col("last.line_id").alias("last_line_id"),
        "last.offered_amount",
        *(f"base.{name}" for name in RECEIPT_VALUES),
    )


def find_unbilled_receipts(lines: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Return receipts whose lines were all rejected and whose `stt` is not in `known_keys`."""
    receipts = (
        lines.filter(_has_receipt_number())
        .groupBy("stt")
        .agg(
            F.count_if(F.col("feed") == BASE).alias("base_lines"),
            F.count_if(F.col("feed") == OVERRIDE).alias("override_lines"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.bool_or(is_valid_line()).alias("kept"),
        )
    )
    rejected = materialize(receipts.filter(~F.col("kept")).drop("kept"))
    # An anti join cannot broadcast its left side, so prefilter the history by the rejected keys.
    candidate_keys = prefilter_by_keys(known_keys, rejected.select("stt")).distinct()
    return rejected.join(candidate_keys, "stt", "left_anti")


def compute_control_totals(lines: DataFrame) -> DataFrame:
    """Compute line counts and total amounts per feed and outcome, always returning all ten rows.

    Each line has exactly one outcome: rejected as ``incomplete`` or ``bad_date``, ``superseded``
    within its feed, ``overridden`` by the other feed, or ``billed``.
    """
    # Group valid lines by receipt and rejected lines by reason to compute all outcomes in one pass.
    feed_aggregates = []
    for feed in FEEDS:
        in_feed = F.col("feed") == feed
        feed_aggregates += [
            F.count_if(in_feed).alias(f"lines_{feed}"),
            exact_sum("amount", in_feed).alias(f"total_{feed}"),
            max_row_by(["date", "line_id"], ["amount"], in_feed)["amount"].alias(
                f"best_{feed}"
            ),
        ]
    group_totals = lines.groupBy(
        "rejection", F.when(is_valid_line(), F.col("stt"))
    ).agg(*feed_aggregates)
    return group_totals.agg(
        explode_rows(row for feed in FEEDS for row in _build_outcome_aggregates(feed))
    )


def _build_outcome_aggregates(feed: int) -> list[dict]:
    """Build a feed's five outcome rows as aggregates over the `compute_control_totals` groups."""
    line_count, total_amount, latest_amount = (
        F.col(f"{name}_{feed}") for name in ("lines", "total", "best")
    )
    has_valid_lines = is_valid_line() & (line_count > 0)
    is_overridden = F.lit(feed == BASE) & (F.col(f"lines_{OVERRIDE}") > 0)

    def build_row(
        name: str, where: Column, n_lines: Column, amount: Column | None = None
    ) -> dict:
        return {
            "feed": feed,
            "outcome": name,
            "n_lines": F.coalesce(F.sum(F.when(where, n_lines)), F.lit(0)),
            "total_amount": None if amount is None else exact_sum(amount, where),
        }

    return [
        build_row(INCOMPLETE, F.col("rejection") == INCOMPLETE, line_count),
        build_row(BAD_DATE, F.col("rejection") == BAD_DATE, line_count),
        build_row(
            "superseded", has_valid_lines, line_count - 1, total_amount - latest_amount
        ),
        build_row(
            "overridden", has_valid_lines & is_overridden, F.lit(1), latest_amount
        ),
        build_row("billed", has_valid_lines & ~is_overridden, F.lit(1), latest_amount),
    ]


def _has_receipt_number() -> Column:
    return ~is_missing("raw.stt")
