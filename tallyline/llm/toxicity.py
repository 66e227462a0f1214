"""Toxicity scoring based on clauses matched by the abuse grammar.

The grammar supports English without training. Fitting on labelled documents learns additional
insults in any language and calibrates how much matched weight makes a document toxic.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.abuse_grammar import (
    STEM_LENGTHS,
    Lexicon,
    build_clause_grammar,
    tokenize,
    score_clauses,
)
from tallyline.llm.documents import with_struct_fields
from tallyline.llm.tasks import (
    Batches,
    slice_batches,
    map_batches,
    apply_text_udf,
    struct_array,
    sanitized_text,
)
from tallyline.storage import materialize

THRESHOLD = 0.5

# Priors: the probability that a word is an insult, and the fraction of an insult's occurrences
# that are in toxic documents.
INSULT_PRIOR = 3e-4
INSULT_PURITY = 0.98

# Minimum fraction of toxic occurrences for a learned entry, and minimum distinct words per stem.
MIN_PRECISION = 0.8
MIN_WORDS_PER_STEM = 3
MAX_ENTRY_CHARS = 40

# Strength of the L2 regularization toward the default coefficients.
SHRINKAGE = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Insults that extend the seed lexicon, and logistic regression `coefficients`.

    The features are an intercept, the matched weight, and the matched weight per ten clauses; the
    last two are log-transformed. With the defaults, one targeted insult is enough to flag a page as
    toxic, and one untargeted insult is enough to flag a paragraph.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    coefficients: tuple[float, float, float] = (-4.0, 3.0, 2.0)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, and `predicted`, which is 1 if the score is at least 0.5.

    Also adds `n_clauses`, `n_matched`, `total_weight` and `worst_weight` to explain the score. The
    score depends only on `text`, which is never truncated, so duplicate rows get the same score and
    nulls in other columns have no effect. Null or empty text is scored as having no matches.
    Existing columns with the same names are overwritten. Empty input returns an empty DataFrame.
    """
    return with_struct_fields(docs, _predict_toxicity(docs, model))


def drop_toxic(docs: DataFrame, model: ToxicityModel = ToxicityModel()) -> DataFrame:
    """Filter out rows that `score_toxicity` predicts to be toxic, leaving all columns unchanged."""
    return docs.filter(_predict_toxicity(docs, model).predicted == 0)


def fit_toxicity(train_df: DataFrame, max_insults: int = 50_000) -> ToxicityModel:
    """Fit a model on `text` and `toxic` (0 or 1), using every row with a non-null label.

    The lexicon keeps the top `max_insults` entries by log odds. Returns the default model unless
    both classes are present.
    """
    train_df = train_df.filter(F.col("toxic").isNotNull())
    train_df = train_df.select(sanitized_text(), F.col("toxic").cast("boolean"))
    occurrences = map_batches(
        train_df, _count_word_occurrences, "word string, context bigint, n bigint"
    )
    word_counts = materialize(
        occurrences.groupBy("word").agg(
            F.count_distinct("context").alias("toxic"),
            F.sum(F.when(F.isnull("context"), F.col("n")).otherwise(0)).alias("clean"),
            F.sum("n").alias("n"),
        )
    )
    n_clean, n_total = word_counts.agg(F.sum("clean"), F.sum("n")).first()
    if not n_clean or n_clean == n_total:
        return ToxicityModel()
    insults = _learn_insult_weights(word_counts, 1 - n_clean / n_total, max_insults)
    return ToxicityModel(insults, _calibrate(train_df, ToxicityModel(insults)))


def _predict_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    lexicon = Lexicon(model.insults)
    grammar = build_clause_grammar()
    coefficients = model.coefficients

    def predict_batch(texts: pa.Array) -> pa.Array:
        stats = score_clauses(texts, lexicon, grammar)
        score = _logistic(
            _build_features(stats["total_weight"], stats["n_clauses"]) @ coefficients
        )
        return struct_array(
            score=score, predicted=(score >= THRESHOLD).astype(np.int32), **stats
        )

    return apply_text_udf(
        docs.sparkSession,
        predict_batch,
        "score double, predicted int, n_clauses bigint, n_matched bigint,"
        " total_weight double, worst_weight double",
    )


def _count_word_occurrences(batches: Batches) -> Batches:
    """Yield word counts, with a context hash for each word's first occurrence in each toxic text.

    The context is the two adjacent words. Counting distinct contexts prevents rare words in heavily
    duplicated toxic texts, and frequent words in long ones, from being mistaken for insults.
    """
    for batch in slice_batches(batches):
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        clean_words = tokenize(batch["text"].filter(~is_toxic))
        null_context = pa.nulls(len(clean_words.distinct), pa.int64())
        yield pa.record_batch(
            {
                "word": clean_words.distinct,
                "context": null_context,
                "n": np.bincount(clean_words.codes),
            }
        )

        words = tokenize(batch["text"].filter(is_toxic))
        doc_word_keys = words.owners() * len(words.distinct) + words.codes
        _, first_idx, counts = np.unique(
            doc_word_keys, return_index=True, return_counts=True
        )
        # Pad each text with a zero on both sides.
        hashes = np.insert(words.hashes()[words.codes], words.offsets, 0)
        padded_idx = first_idx + words.owners()[first_idx] + 1
        context = 31 * hashes[padded_idx - 1] + hashes[padded_idx + 1]
        yield pa.record_batch(
            {
                "word": words.distinct.take(words.codes[first_idx]),
                "context": context,
                "n": counts,
            }
        )


def _learn_insult_weights(
    word_counts: DataFrame, toxic_rate: float, limit: int
) -> dict[str, float]:
    """Return words and stems with positive log odds of being insults, weighted by precision."""
    word = F.col("word")
    n_toxic = F.col("toxic")
    n_clean = F.col("clean")
    stem_exprs = (
        F.when(F.length(word) >= length, F.concat(word.substr(1, length), F.lit("*")))
        for length in STEM_LENGTHS
    )
    stem_counts = (
        word_counts.select(
            F.explode(F.array_compact(F.array(*stem_exprs))).alias("word"),
            n_toxic,
            n_clean,
        )
        .groupBy(word)
        .agg(
            F.sum(n_toxic).alias("toxic"),
            F.sum(n_clean).alias("clean"),
            F.count_if(n_toxic > 0).alias("n_words"),
        )
        .filter(F.col("n_words") >= MIN_WORDS_PER_STEM)
    )
    log_odds = (
        math.log(INSULT_PRIOR)
        + n_toxic * math.log(INSULT_PURITY / toxic_rate)
        + n_clean * math.log((1 - INSULT_PURITY) / (1 - toxic_rate))
    )
    candidates = (
        word_counts.filter(F.length(word) <= MAX_ENTRY_CHARS)
        .unionByName(stem_counts, allowMissingColumns=True)
        .filter((log_odds > 0) & (n_toxic >= MIN_PRECISION * (n_toxic + n_clean)))
    )
    top_entries = candidates.orderBy(log_odds.desc(), word).limit(limit)
    return dict(top_entries.select(word, n_toxic / (n_toxic + n_clean + 1)).collect())


def _calibrate(train_df: DataFrame, model: ToxicityModel) -> tuple[float, float, float]:
    """Fit a logistic regression on a histogram of all labelled documents, using Newton's method."""

    def log_bin(col_name: str) -> Column:
        return F.expm1(F.round(F.log1p(col_name), 1))

    histogram = (
        score_toxicity(train_df, model)
        .groupBy(log_bin("total_weight"), log_bin("n_clauses"))
        .agg(F.count("*"), F.count_if("toxic"))
    )
    weight, n_clauses, n_docs, n_toxic = np.array(sorted(histogram.collect()), float).T
    features = _build_features(weight, n_clauses)
    prior = np.array(model.coefficients)
    coefficients = prior.copy()
    for _ in range(100):
        probs = _logistic(features @ coefficients)
        gradient = features.T @ (n_docs * probs - n_toxic) + SHRINKAGE * (
            coefficients - prior
        )
        hessian = (
            features.T * n_docs * probs * (1 - probs)
        ) @ features + SHRINKAGE * np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.linalg.norm(step))
    return tuple(coefficients.tolist())


def _build_features(weight: np.ndarray, n_clauses: np.ndarray) -> np.ndarray:
    density = 10 * weight / np.maximum(n_clauses, 1)
    return np.column_stack([np.ones(len(weight)), np.log1p(weight), np.log1p(density)])


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
