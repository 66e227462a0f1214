"""Rule-based quality filtering backed by a metrics table.

Texts are scanned once. The metrics table stores each document's metrics and one bit per failed
rule. A policy is a bitmask over those bits, so evaluating another policy or measuring a rule's
impact reads only a few bytes per document and no text.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.rows import explode_rows
from tallyline.llm.documents import with_struct_fields
from tallyline.llm.tasks import apply_text_udf, struct_array
from tallyline.storage import literal_glob, create_scratch_folder

# Words are separated by ASCII whitespace. A phrase is an n-gram of PHRASE_WORDS words.
WHITESPACE = b" \t\n\v\f\r"
PHRASE_WORDS = 5

# Symbols that are rare in prose, list item prefixes, and suffixes of truncated lines (teasers).
SYMBOLS = b"#*$%&|<>"
BULLETS = tuple(mark.encode() for mark in ("- ", "* ", "•", "‣", "◦"))
ELLIPSES = tuple(mark.encode() for mark in ("...", "…"))

_NON_LETTERS = bytes(
    n for n in range(128) if not chr(n).isalpha() and n not in WHITESPACE
)
_CONTROLS = bytes(n for n in range(32) if n not in WHITESPACE)


class TextMetrics(NamedTuple):
    """Per-text metrics that the rules evaluate. Line counts exclude blank lines."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_letter_words: int
    n_capital_words: int
    n_bullet_lines: int
    n_ellipsis_lines: int
    n_broken_chars: int


class Rule(NamedTuple):
    """A quality rule, defined by a SQL predicate on the metrics that matches failing documents."""

    bit: int
    name: str
    fails_if: str


# Persisted metrics tables depend on these bit positions. Assign a new bit when changing a rule.
RULES = (
    Rule(0, "too_short", "n_words < 10"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 25 * n_words"),
    Rule(3, "few_letter_words", "100 * n_letter_words < 60 * n_words"),
    Rule(4, "shouting", "100 * n_capital_words > 50 * n_words"),
    Rule(5, "odd_word_length", "word_chars not between 2 * n_words and 15 * n_words"),
    Rule(6, "broken_encoding", "100 * n_broken_chars > word_chars"),
    Rule(7, "mostly_bullets", "n_lines > 2 and 100 * n_bullet_lines > 90 * n_lines"),
    Rule(8, "many_teasers", "n_lines > 2 and 100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(9, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(10, "brief", "n_words < 50"),
)


@dataclass(frozen=True)
class Policy:
    """Keep documents that fail no `required` rules and at most `tolerance` `advisory` rules."""

    version: str
    required: tuple[str, ...]
    advisory: tuple[str, ...] = ()
    tolerance: int = 0
    rules: Sequence[Rule] = RULES

    def keeps(self, failure_bits: Column) -> Column:
        """Return a boolean column that is true for documents that pass this policy."""
        n_advisory_failures = F.bit_count(
            failure_bits.bitwiseAND(self._mask(self.advisory))
        )
        required_failures = failure_bits.bitwiseAND(self._mask(self.required))
        return (required_failures == 0) & (n_advisory_failures <= self.tolerance)

    def _mask(self, names: Iterable[str]) -> int:
        bits = {rule.name: rule.bit for rule in self.rules}
        return sum(1 << bits[name] for name in set(names))


MINIMAL = Policy("minimal-1", ("too_short", "repeated_phrases"))
STANDARD = Policy(
    "standard-1",
    (
        *MINIMAL.required,
        "many_symbols",
        "few_letter_words",
        "shouting",
        "broken_encoding",
    ),
    advisory=("odd_word_length", "mostly_bullets", "many_teasers", "repeated_lines"),
    tolerance=1,
)
STRICT = Policy("strict-1", (*STANDARD.required, *STANDARD.advisory, "brief"))


def build_metrics_table(
    docs: DataFrame, rules: Sequence[Rule] = RULES, output: str | None = None
) -> DataFrame:
    """Write and return `docs` with `text` replaced by the `TextMetrics` and `failure_bits` columns.

    `output` must be a new folder and defaults to a scratch folder. Metrics cover the full text and
    are all zero for null or empty texts. Rows are processed independently, including duplicates
    and rows with other nulls. New columns overwrite existing columns of the same name, and empty
    input produces empty output.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")

    def compute_metrics(texts: pa.Array) -> pa.Array:
        values = np.array(
            [compute_text_metrics(text) for text in texts.to_pylist()], np.int64
        )
        return struct_array(**dict(zip(TextMetrics._fields, values.T)))

    spark = docs.sparkSession
    schema = ", ".join(f"{name} bigint" for name in TextMetrics._fields)
    failures = (
        F.shiftleft(F.expr(rule.fails_if).cast("bigint"), rule.bit) for rule in rules
    )
    metrics = with_struct_fields(
        docs, apply_text_udf(spark, compute_metrics, schema)
    ).drop("text")
    metrics = metrics.withColumn("failure_bits", sum(failures, F.lit(0).cast("bigint")))
    output = output or f"{create_scratch_folder(spark, 'quality')}/ledger"
    metrics.write.parquet(output)
    return spark.read.schema(metrics.schema).parquet(literal_glob(output))


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add a `kept` flag and a `policy` column with the version of the policy applied."""
    return metrics.withColumns(
        {"kept": policy.keeps(F.col("failure_bits")), "policy": F.lit(policy.version)}
    )


def rule_ablations(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Count failing documents per `rule`, and the documents and words recovered by disabling it.

    `always_with` is a bitmask of the other rules that all those failing documents also fail, which
    identifies redundant rules. An empty metrics table produces empty output.
    """
    bits, mask = F.col("failure_bits"), F.col("mask")
    other_bits = bits.bitwiseAND(F.bitwise_not(mask))
    failed = bits.bitwiseAND(mask) != 0
    regained = policy.keeps(other_bits) & ~policy.keeps(bits)
    rule_rows = explode_rows(
        {"rule": rule.name, "mask": 1 << rule.bit} for rule in policy.rules
    )
    return (
        _count_failure_patterns(metrics)
        .select("*", rule_rows)
        .groupBy("rule")
        .agg(
            _sum_if(failed, "n_docs").alias("docs_failed"),
            _sum_if(regained, "n_docs").alias("docs_regained"),
            _sum_if(regained, "n_words").alias("words_regained"),
            F.bit_and(F.when(failed, other_bits)).alias("always_with"),
        )
    )


def compare_policies(metrics: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count documents and words for each combination of `kept_before` and `kept_after`."""
    bits = F.col("failure_bits")
    return (
        _count_failure_patterns(metrics)
        .groupBy(
            old.keeps(bits).alias("kept_before"), new.keeps(bits).alias("kept_after")
        )
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_words").alias("n_words"))
    )


def compute_text_metrics(text: str) -> TextMetrics:
    """Compute the metrics for one text. Non-ASCII characters count as uncased letters."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]

    def count_chars(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    return TextMetrics(
        n_words=len(words),
        word_chars=len(text) - count_chars(WHITESPACE),
        n_symbols=count_chars(SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_phrase_words(words),
        n_lines=len(lines),
        n_letter_words=len(data.translate(None, _NON_LETTERS).split()),
        n_capital_words=sum(map(bytes.isupper, words)),
        n_bullet_lines=sum(line.lstrip().startswith(BULLETS) for line in lines),
        n_ellipsis_lines=sum(line.rstrip().endswith(ELLIPSES) for line in lines),
        n_broken_chars=count_chars(_CONTROLS) + text.count("\N{REPLACEMENT CHARACTER}"),
    )


def _count_repeated_phrase_words(words: list[bytes]) -> int:
    phrases = zip(*(islice(words, n, None) for n in range(PHRASE_WORDS)))
    first_seen: dict[tuple, int] = {}
    first_indices = list(map(first_seen.setdefault, phrases, range(len(words))))
    if len(first_seen) == len(first_indices):
        return 0
    is_repeated = np.bincount(first_indices)[first_indices] > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(PHRASE_WORDS, bool)))


def _count_failure_patterns(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("failure_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )


def _sum_if(condition: Column, col_name: str) -> Column:
    return F.sum(F.when(condition, F.col(col_name)).otherwise(0))
