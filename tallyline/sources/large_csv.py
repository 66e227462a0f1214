"""Parse CSV files that are too large for a single task.

Files are read line by line, in blocks. Usually each line is one record, so the lines need not be
shuffled or materialized. When quoted fields contain line breaks, a task cannot tell whether its
block starts inside one, or whether a field it leaves open is closed later. Each task therefore
numbers its records for every possible start state. One summary row per block is then used to
resolve the actual state and the number of preceding records.
"""

from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyline.functions.csv_text import (
    can_close_quotes,
    ends_inside_quotes,
    is_blank_line,
)
from tallyline.operators.joins import look_up
from tallyline.session import get_shuffle_partitions
from tallyline.sources.listing import uri_to_path
from tallyline.storage import materialize

# A compressed file must be read by one task, but is redistributed in blocks of this many lines.
LINES_PER_BLOCK = 2**20

# All combinations of (block starts inside quotes, a later block can close quotes).
_BLOCK_START_STATES = list(product([False, True], repeat=2))

# Keywords from the required column names. Data lines rarely contain all of them.
_HEADER_PATTERN = r"(?i)\A(?=.*amount)(?=.*client)"


class LargeFiles(NamedTuple):
    """Headers and records parsed from large CSV files."""

    # `path` and `header`, one row per file.
    headers: DataFrame
    # `path`, `block`, `record_no` and `record`, one row per data record.
    records: DataFrame


def scan_lines(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """Read the files at `location` as lines, keeping carriage returns, which may be inside quotes."""
    return spark.read.text(location, lineSep="\n", recursiveFileLookup=True)


def parse_ordered_records(raw_lines: DataFrame) -> LargeFiles:
    """Parse `scan_lines` output into records whose file order is given by (`block`, `record_no`).

    A file is `plain` if each line is one record and only its header matches `_HEADER_PATTERN`, so
    the header can be filtered out by value. Other files fall back to `parse_numbered_records`.
    """
    first_line = F.min(F.when(~F.col("blank"), F.struct("block", "line", "text")))
    header = F.coalesce(first_line["text"], F.lit(""))
    # Including `collect_set` in the aggregation lets Spark find the first line without a sort.
    has_line_breaks = F.array_contains(F.collect_set("open_if_outside"), True)
    has_one_header = header.rlike(_HEADER_PATTERN) & (
        F.count_if(F.col("text").rlike(_HEADER_PATTERN)) == 1
    )
    is_plain = (has_one_header & ~has_line_breaks).alias("plain")
    files = (
        _with_quote_state(raw_lines)
        .groupBy("uri")
        .agg(header.alias("header"), is_plain)
    )
    files = materialize(files.select("*", uri_to_path(F.col("uri"))))

    # Spark only prunes files identified by literals in the plan. The driver already holds all paths.
    fallback_hashes = (
        files.filter("not plain").agg(F.collect_set(F.xxhash64("uri"))).first()[0]
    )
    predicate = f"xxhash64(_metadata.file_path) in ({', '.join(f'{h}L' for h in fallback_hashes)})"
    needs_fallback = F.expr(predicate) if fallback_hashes else F.lit(False)

    lines = look_up(
        _with_quote_state(raw_lines.filter(~needs_fallback)),
        files.filter("plain"),
        ["uri"],
    )
    data_lines = lines.filter("not blank and text != header")
    plain_files = LargeFiles(
        files.filter("plain").select("path", "header"),
        data_lines.selectExpr("path", "block", "line as record_no", "text as record"),
    )
    if not fallback_hashes:
        return plain_files
    return LargeFiles(
        *map(
            DataFrame.unionByName,
            plain_files,
            parse_numbered_records(raw_lines.filter(needs_fallback)),
        )
    )


def parse_numbered_records(raw_lines: DataFrame) -> LargeFiles:
    """Parse `scan_lines` output into records with a 1-based `record_no` per file and `block` 0."""
    lines = materialize(_with_block_positions(_with_quote_state(raw_lines)))
    blocks = materialize(_resolve_block_starts(lines))
    position = F.col("places")[F.col("case")]
    numbered = lines.join(blocks, ["uri", "block"]).withColumns(
        {
            "record_no": F.col("records_before") + position["records_before"],
            "alone": position["alone"],
        }
    )
    single_line = numbered.filter(F.col("alone") & ~F.col("blank")).withColumnRenamed(
        "text", "record"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line", "text")))
    multiline = (
        numbered.filter(~F.col("alone"))
        .groupBy("path", "record_no")
        .agg(F.array_join(sorted_lines["text"], "\n").alias("record"))
    )
    records = single_line.select("path", "record_no", "record").unionByName(multiline)

    first_records = records.filter("record_no = 0").select(
        "path", F.col("record").alias("header")
    )
    headers = (
        blocks.select("path").distinct().join(first_records, "path", "left").fillna("")
    )
    data_records = records.filter("record_no > 0").withColumn("block", F.lit(0))
    return LargeFiles(materialize(headers), data_records)


def _with_quote_state(raw_lines: DataFrame) -> DataFrame:
    """Flag whether each line ends inside a quoted field when it starts outside or inside one."""
    text = F.col("value")
    return raw_lines.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        text.alias("text"),
        is_blank_line(text).alias("blank"),
        ends_inside_quotes(text, starts_inside=False).alias("open_if_outside"),
        ends_inside_quotes(text, starts_inside=True).alias("open_if_inside"),
        can_close_quotes(text).alias("can_close"),
    )


def _with_block_positions(lines: DataFrame) -> DataFrame:
    """Add `places`: the line's record position in its block for each of `_BLOCK_START_STATES`."""
    chunk_id = F.expr(f"line div {LINES_PER_BLOCK}")
    # The lower 33 bits of `monotonically_increasing_id` are the row index within the partition.
    task_id = F.spark_partition_id() + F.expr(
        f"int(line % {2**33} div {LINES_PER_BLOCK})"
    )
    lines = lines.withColumns(
        {"block": F.struct("block", chunk_id.alias("run")), "task": task_id}
    )
    # Partition by ID to keep blocks as balanced as in the scan. Hash partitioning would add skew.
    lines = lines.repartitionById(get_shuffle_partitions(lines.sparkSession), "task")
    window = Window.partitionBy("task", "uri", "block").orderBy("line")

    def compute_position(starts_inside: bool, closable_later: bool) -> Column:
        in_quotes = F.col("open_if_inside" if starts_inside else "open_if_outside")
        in_quotes &= F.col("closable_later") | closable_later
        ends_record = ~in_quotes & ~F.col("blank")
        n_before = F.count_if(ends_record).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_continuation = F.lag(in_quotes, 1, starts_inside).over(window)
        return F.struct(
            ends_record.alias("ends_record"),
            n_before.alias("records_before"),
            (~in_quotes & ~is_continuation).alias("alone"),
        )

    positions = F.array(*(compute_position(*state) for state in _BLOCK_START_STATES))
    return _accumulate_quote_state(lines, window).withColumn("places", positions)


def _resolve_block_starts(lines: DataFrame) -> DataFrame:
    """Resolve each block's start state (`case`) and the number of preceding records in its file."""
    record_counts = (
        F.count_if(F.col("places")[i]["ends_record"])
        for i in range(len(_BLOCK_START_STATES))
    )
    blocks = lines.groupBy("uri", "block").agg(
        F.max_by("open_if_outside", "line").alias("open_if_outside"),
        F.max_by("open_if_inside", "line").alias("open_if_inside"),
        F.bool_or("can_close").alias("can_close"),
        F.array(*record_counts).alias("n_ended"),
    )
    file_window = Window.partitionBy("uri").orderBy("block")
    closable_later = F.col("closable_later")
    prev_ends_inside = F.lag("open_if_outside", 1, False).over(file_window)
    starts_inside = prev_ends_inside & (F.col("can_close") | closable_later)
    state_index = 2 * starts_inside.cast("int") + closable_later.cast("int")
    record_count = F.col("n_ended")[F.col("case")]
    return (
        _accumulate_quote_state(blocks, file_window)
        .withColumn("case", state_index)
        .withColumn(
            "records_before", F.sum(record_count).over(file_window) - record_count
        )
        .select("uri", "block", uri_to_path(F.col("uri")), "case", "records_before")
    )


def _accumulate_quote_state(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Recompute both `open_if_` columns relative to the start of the window instead of the row.

    Each row preserves, toggles or overwrites the quote state. The state after a row is therefore
    the last overwritten value (or the initial state) with all subsequent toggles applied.

    Also adds `closable_later`: whether any later row in the window can close quotes.
    """
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n_closing = F.count_if("can_close")
    if_outside = F.col("open_if_outside")
    if_inside = F.col("open_if_inside")
    rows = rows.withColumn(
        "flipped", F.count_if(if_outside & ~if_inside).over(cumulative) % 2 == 1
    )
    flipped = F.col("flipped")
    last_set = F.last(
        F.when(if_outside == if_inside, if_outside != flipped), True
    ).over(cumulative)
    return rows.withColumns(
        {
            "open_if_outside": F.coalesce(last_set, F.lit(False)) != flipped,
            "open_if_inside": F.coalesce(last_set, F.lit(True)) != flipped,
            "closable_later": n_closing.over(cumulative) < n_closing.over(unbounded),
        }
    ).drop("flipped")
