"""Impute the missing type or amount of a feed line. Inputs come from `validate_lines`.

Both models use hierarchical smoothing: they start from the global training mean and refine it level
by level, down to earlier lines of the same receipt. Each level is weighted by its line count, so a
rare or unseen client falls back to the previous level's estimate.

Lines received before `train_until` are used for training. Complete lines received later get the
`role` ``test``, so that accuracy can be measured on held-out data. Lines that need imputation get
the role ``repair``.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.dates import timestamp_literal
from tallyline.functions.money import is_debit_or_credit, is_debit
from tallyline.operators.cleaning import is_valid_line, is_missing_only
from tallyline.operators.joins import look_up
from tallyline.schema import CREDIT, DEBIT
from tallyline.storage import materialize

# Maps each level's grouping keys to the prior weight, in lines, of the previous level's estimate.
Levels = Mapping[tuple[str, ...], float]
TYPE_LEVELS: Levels = {("client_code",): 0.5, ("client_code", "stt"): 0.25}
AMOUNT_LEVELS: Levels = {
    ("client_type",): 50,
    ("client_code",): 0.25,
    ("client_code", "stt"): 0.25,
}


def suggest_types(lines: DataFrame, train_until: datetime) -> DataFrame:
    """Return the debit probability `p_debit` and `suggested_type` for each test or repair line."""
    label = F.when(is_valid_line() & is_debit_or_credit(), is_debit().cast("double"))
    examples = _build_examples(
        lines, label, is_missing_only("client_type"), train_until, TYPE_LEVELS
    )
    # Floor the prior at 0.5 so that credit is never suggested for an unseen client.
    scored = _apply_hierarchical_smoothing(
        examples, max(_training_mean(examples), 0.5), TYPE_LEVELS
    )
    p_debit = F.col("estimate")
    suggested_type = (
        F.when(p_debit >= 0.5, DEBIT).otherwise(CREDIT).alias("suggested_type")
    )
    return scored.select(
        "feed", "line_id", "role", p_debit.alias("p_debit"), suggested_type
    )


def estimate_amounts(lines: DataFrame, train_until: datetime) -> DataFrame:
    """Return an amount `estimate` for each test or repair line, averaging in log space."""
    label = F.when(is_valid_line() & (F.col("amount") > 0), F.log("amount"))
    needs_repair = is_missing_only("amount") | (is_valid_line() & F.col("zeroed"))
    examples = _build_examples(lines, label, needs_repair, train_until, AMOUNT_LEVELS)
    scored = _apply_hierarchical_smoothing(
        examples, _training_mean(examples), AMOUNT_LEVELS
    )
    return scored.select("feed", "line_id", "role", F.exp("estimate").alias("estimate"))


def _build_examples(
    lines: DataFrame,
    label: Column,
    needs_repair: Column,
    train_until: datetime,
    levels: Levels,
) -> DataFrame:
    """Assign each line's `role`, keeping labels only on training lines to prevent leakage."""
    is_before_cutoff = F.col("received_at") < timestamp_literal(train_until)
    split = F.when(is_before_cutoff, "train").otherwise("test")
    examples = lines.select(
        "feed",
        "line_id",
        *sorted({key for keys in levels for key in keys}),
        F.when(label.isNotNull(), split).when(needs_repair, "repair").alias("role"),
        F.when(is_before_cutoff, label).alias("label"),
    )
    return materialize(examples)


def _training_mean(examples: DataFrame) -> float:
    return examples.agg(F.avg("label")).first()[0] or 0.0


def _apply_hierarchical_smoothing(
    examples: DataFrame, prior: float, levels: Levels
) -> DataFrame:
    training = examples.filter(F.col("role") == "train")
    scored = examples.filter(F.col("role") != "train").withColumn(
        "estimate", F.lit(prior)
    )
    for keys, prior_weight in levels.items():
        group_stats = training.groupBy(*keys).agg(
            F.sum("label").alias("sum"), F.count("*").alias("n")
        )
        smoothed = (F.col("sum") + prior_weight * F.col("estimate")) / (
            F.col("n") + prior_weight
        )
        scored = look_up(scored, materialize(group_stats), keys, "left")
        scored = scored.withColumn("estimate", F.coalesce(smoothed, "estimate")).drop(
            "sum", "n"
        )
    return scored
