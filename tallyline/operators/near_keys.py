"""Fuzzy join on strings at edit distance 1, without pairwise comparison within a group.

Strings one edit apart become equal after deleting at most one character from each, so rows are
joined on these *deletion variants*. A string has one variant per character and few of them match,
so the rest are pruned before the shuffle. There are two strategies, and neither loses a match.

A group of rows with equal keys usually fits in one task. It is shuffled once, and the task keeps
the variants found on both sides. A large group stays distributed instead. One edit affects only
one quarter of a string and leaves its *frame*, the prefix and suffix around that quarter, intact.
The frame serves as a blocking key: variants are generated only for frames found on both sides.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.joins import look_up, prefilter_by_keys
from tallyline.operators.variants import shared_variants
from tallyline.session import compute_task_count
from tallyline.shipping import ship_package
from tallyline.storage import materialize

# Groups with more bytes of text than this are too large for a single task.
MAX_GROUP_BYTES = 2**21

_SIDES = ("left", "right")
_PARTS = 4

# String positions are 1-based, so deleting at this position is a no-op.
_NO_DELETION = 0


def join_one_edit_apart(
    left: DataFrame,
    right: DataFrame,
    text_col: str,
    keys: Sequence[str],
    max_group_bytes: int = MAX_GROUP_BYTES,
) -> DataFrame:
    """Return all pairs with equal `keys` whose `text_col` values are at Levenshtein distance 1.

    Matched rows are returned as the structs `left` and `right`. Each input is read several times.
    """
    left_df, right_df = (
        df.select(F.struct("*").alias(side)) for side, df in zip(_SIDES, (left, right))
    )
    combined = left_df.unionByName(right_df, allowMissingColumns=True).withColumn(
        "group", _group_hash(keys)
    )
    combined = combined.filter(_coalesce_field(text_col).isNotNull())

    # The Arrow path assumes valid UTF-8, so groups with invalid strings also use the native path.
    fits_in_task = (
        F.sum(F.octet_length(_coalesce_field(text_col)) + 1) <= max_group_bytes
    )
    fits_in_task &= F.bool_and(F.is_valid_utf8(_coalesce_field(text_col)))
    large_group_keys = materialize(
        combined.groupBy("group").agg(fits_in_task.alias("fits")).filter("NOT fits")
    )
    large_group_keys = large_group_keys.select("group")
    if large_group_keys.isEmpty():
        candidates = _match_small_groups(combined, text_col, keys)
    else:
        small_df = look_up(combined, large_group_keys, ["group"], "left_anti")
        large_df = materialize(
            look_up(combined, large_group_keys, ["group"], "left_semi").drop("group")
        )
        candidates = _match_small_groups(small_df, text_col, keys).union(
            _match_large_groups(large_df, text_col, keys)
        )

    # Verify the candidates: hashes can collide, and strings two edits apart can share a variant.
    left_row = F.col("left")
    right_row = F.col("right")
    keys_match = F.struct(*(left_row[key] for key in keys)) == F.struct(
        *(right_row[key] for key in keys)
    )
    is_one_edit_apart = F.levenshtein(left_row[text_col], right_row[text_col], 1) == 1
    return candidates.filter(keys_match & is_one_edit_apart).distinct()


def _match_small_groups(df: DataFrame, text_col: str, keys: Sequence[str]) -> DataFrame:
    """Find candidate pairs that share a deletion variant, for groups that fit in one task."""
    spark = df.sparkSession
    ship_package(spark)
    # Hashes do not compress, so drop the group hash and recompute it after the shuffle.
    partitioned = df.drop("group").repartition(
        compute_task_count(spark, df.count()), _group_hash(keys)
    )
    sorted_df = partitioned.withColumn("group", _group_hash(keys)).sortWithinPartitions(
        "group"
    )
    schema = df.select(*_SIDES, F.col("group").alias("variant")).schema
    variants = sorted_df.withColumn("text", _coalesce_field(text_col)).mapInArrow(
        shared_variants, schema
    )
    variants = materialize(variants)
    return _join_on_variant(
        *(variants.filter(F.isnotnull(side)).select(side, "variant") for side in _SIDES)
    )


def _match_large_groups(df: DataFrame, text_col: str, keys: Sequence[str]) -> DataFrame:
    """Find candidate pairs that share a frame and a deletion variant, for groups of any size."""
    frames_by_side = {
        side: _with_frames(
            df.filter(F.isnotnull(side)).select(f"{side}.*"), text_col, keys
        )
        for side in _SIDES
    }
    left_frames, right_frames = (
        frames_df.select("frame").distinct() for frames_df in frames_by_side.values()
    )
    # Spark's size estimates ignore the rows an explode adds, so prevent a broadcast join.
    shared_frames = materialize(left_frames.join(right_frames.hint("merge"), "frame"))
    left_variants, right_variants = (
        _with_deletions(prefilter_by_keys(frames_df, shared_frames), text_col).toDF(
            side, "variant"
        )
        for side, frames_df in frames_by_side.items()
    )
    return _join_on_variant(left_variants, right_variants)


def _join_on_variant(left_variants: DataFrame, right_variants: DataFrame) -> DataFrame:
    return left_variants.join(right_variants.hint("merge"), "variant").select(*_SIDES)


def _coalesce_field(name: str) -> Column:
    """Return the field from whichever of the `left` and `right` structs is non-null."""
    return F.coalesce(*(F.col(side)[name] for side in _SIDES))


def _group_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.struct(*map(_coalesce_field, keys)))


def _with_frames(df: DataFrame, text_col: str, keys: Sequence[str]) -> DataFrame:
    """Emit each `row` once per `frame`, a hash of its keys and a prefix and suffix of its text."""
    text = F.col(text_col)
    width = F.col("width")
    part = F.col("part")
    # The part width depends on the shorter string of a pair, which may be this one or its match.
    widths = F.array_distinct(
        F.array(_width(F.length(text)), _width(F.length(text) - 1))
    )
    affixes = [F.left(text, F.col("n_front")), F.right(text, F.col("n_back"))]
    return (
        df.withColumn("row", F.struct(*df.columns))
        .withColumn("width", F.explode(widths))
        .withColumn("part", F.explode(F.lit(list(range(_PARTS)))))
        .withColumns({"n_front": part * width, "n_back": (_PARTS - 1 - part) * width})
        .select(
            "row", "n_front", "n_back", F.xxhash64(*keys, part, *affixes).alias("frame")
        )
    )


def _with_deletions(frames_df: DataFrame, text_col: str) -> DataFrame:
    """Emit each `row` once per `variant`, deleting at most one character inside the frame."""
    text = F.col("row")[text_col]
    infix = F.col("inside")
    position = F.col("cut")
    infix_length = F.length(text) - F.col("n_front") - F.col("n_back")
    # Deletions within a run of equal characters give the same string, so generate only the last.
    is_run_end = F.substring(infix, position, 1) != F.substring(infix, position + 1, 1)
    variant = F.concat(F.left(infix, position - 1), F.substr(infix, position + 1))
    return (
        frames_df.withColumn(
            "inside", F.substr(text, F.col("n_front") + 1, infix_length)
        )
        .withColumn("cut", F.explode(F.sequence(F.lit(_NO_DELETION), F.length(infix))))
        .filter((position == _NO_DELETION) | is_run_end)
        .select("row", F.xxhash64("frame", variant).alias("variant"))
    )


def _width(length: Column) -> Column:
    return (length / _PARTS).cast("int")
