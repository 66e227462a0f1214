"""Score documents with a language model trained on the corpus.

Text is split on ASCII whitespace, A to Z are lowercased, and one end token is appended per text.
Tokens are identified by 64-bit hashes. The most frequent each get a dedicated slot in the
maximum-entropy model. The rest are hashed by prefix into shared slots and split a slot's probability
in proportion to their smoothed counts, so the vocabulary is open and grows with the corpus.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): each task takes gradient
steps on its own partition, and the updates are averaged before the next shard of texts is read.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.documents import unpack_row
from tallyline.llm.maxent import MaxEnt
from tallyline.llm.tasks import (
    Batches,
    slice_batches,
    map_batches,
    apply_text_udf,
    struct_array,
    sum_over_tasks,
    sanitized_text,
)
from tallyline.llm.words import Words
from tallyline.operators.joins import look_up
from tallyline.storage import materialize

# Additive smoothing applied to every count, including the zero count of an unknown token.
SMOOTHING = 0.1

# Approximate number of tokens a training task processes per model weight it returns.
TOKENS_PER_WEIGHT = 1.25

# Uppercase, so it cannot collide with a lowercased word.
_END_TOKEN = "END"


@dataclass(frozen=True)
class VocabularySlots:
    """A mapping from tokens to `side` classes of `side` slots each.

    `own` holds the sorted tokens with dedicated slots, which come first and fill at most half.
    """

    side: int
    own: np.ndarray

    def of(self, tokens: np.ndarray, prefix_slots: np.ndarray) -> np.ndarray:
        """Return each token's dedicated slot, falling back to its shared prefix slot."""
        indices, found = _search_sorted(self.own, tokens)
        return np.where(found, indices, self.side**2 // 2 + prefix_slots)


@dataclass(frozen=True)
class LanguageModel:
    """Materialized `counts` of all training tokens, and a maximum-entropy model over their slots.

    `mass` is the smoothed count of each slot. Each shared slot includes one unknown token.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    slots: VocabularySlots
    mass: np.ndarray
    maxent: MaxEnt


def train_language_model(
    docs: DataFrame, n_classes: int = 32, hash_bits: int = 14, n_rounds: int = 3
) -> LanguageModel:
    """Train for one epoch on `text`. Null texts are treated as empty, and duplicates are included.

    The model has `n_classes` classes of `n_classes` slots each, and ``2**hash_bits`` weight rows
    per feature type. The weights vary slightly with the input partitioning. Empty input produces a
    model with an empty vocabulary.
    """
    if n_classes < 2 or n_classes % 2:
        raise ValueError("the number of classes must be even")
    texts = docs.select(sanitized_text())

    def count_batch_tokens(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            words = _tokenize(batch["text"])
            prefix_slots = _prefix_slots(words.distinct, n_classes)
            batch_counts = np.bincount(words.codes)
            yield pa.record_batch(
                {"token": words.hashes(), "beginning": prefix_slots, "n": batch_counts}
            )

    counts = map_batches(
        texts, count_batch_tokens, "token bigint, beginning bigint, n bigint"
    )
    counts = materialize(
        counts.groupBy("token", "beginning").agg(F.sum("n").alias("n"))
    )
    model = _build_unigram_model(counts, n_classes, hash_bits)

    tokens_per_task = TOKENS_PER_WEIGHT * model.maxent.weights.size
    n_tasks = math.ceil(model.n_tokens / n_rounds / tokens_per_task)
    for shard_idx in range(n_rounds if n_tasks else 0):
        shard = docs.filter(F.pmod(F.xxhash64("text"), F.lit(n_rounds)) == shard_idx)
        model = replace(
            model, maxent=_train_and_average(shard, n_tasks, model.slots, model.maxent)
        )
    return model


def score_texts(
    docs: DataFrame, model: LanguageModel, max_broadcast_tokens: int = 2**20
) -> DataFrame:
    """Add `score`, the log10 probability of each row's full text, and drop the `text` column.

    `base_score` is the same score under the smoothed unigram baseline. `n_tokens` is the number of
    tokens in the text, `n_known` is how many of them were seen in training, and `train_tokens` is
    the total number of training tokens. Counts for up to `max_broadcast_tokens` frequent tokens are
    broadcast and the rest are joined; this limit does not affect the results.

    Null or empty text is scored as just the end token. Rows are scored independently, including
    duplicates and rows with nulls in other columns. Existing columns with the same names are
    overwritten. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    min_count = _min_count_threshold(model.counts, max_broadcast_tokens)
    common_counts = (
        model.counts.filter(F.col("n") >= min_count)
        .select("token", "n")
        .toArrow()
        .sort_by("token")
    )
    tokens = common_counts["token"].to_numpy()
    counts = np.append(common_counts["n"].to_numpy(), 0)
    scorer_bc = spark.sparkContext.broadcast(
        _Scorer(tokens, counts, model.slots, model.mass, model.maxent)
    )
    partial_scores = apply_text_udf(
        spark, lambda texts: scorer_bc.value.score(texts), _Scorer.RESULT
    )
    row_without_text = F.struct("*").withField("text", F.lit(""))
    scored = docs.select(row_without_text.alias("row"), partial_scores.alias("partly"))
    # Materialize so that the generated row ids stay stable.
    scored = materialize(
        scored.select(
            "row", "partly.*", F.monotonically_increasing_id().alias("number")
        )
    )
    scorer_bc.destroy()

    # Correct the scores for rare tokens, which the first pass treated as unknown.
    rare_counts = model.counts.filter(F.col("n") < min_count).select("token", "n")
    rare_occurrences = scored.select("number", F.explode("rare").alias("token"))
    corrections = (
        look_up(rare_occurrences, rare_counts, ["token"])
        .groupBy("number")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(1 + F.col("n") / SMOOTHING)).alias("gain"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("gain", F.lit(0.0))
    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    scored = scored.withColumn("n_common", F.col("n_tokens") - F.size("rare"))
    results = scored.join(corrections, "number", "left").select(
        "row",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_per_count")).alias("score"),
    )
    return unpack_row(results).drop("text")


@dataclass(frozen=True)
class _Scorer:
    """Broadcast state for scoring: the sorted frequent `tokens`, their `counts`, and the model."""

    RESULT = (
        "n_tokens bigint, log_counts double, log_per_count double, rare array<bigint>"
    )

    tokens: np.ndarray
    counts: np.ndarray
    slots: VocabularySlots
    mass: np.ndarray
    maxent: MaxEnt

    def score(self, texts: pa.Array) -> pa.Array:
        """Compute partial scores per text, with P(token) = smoothed count * P(slot) / slot mass."""
        words = _tokenize(texts)
        tokens = words.hashes()
        slots = self.slots.of(tokens, _prefix_slots(words.distinct, self.slots.side))[
            words.codes
        ]
        indices, found = _search_sorted(self.tokens, tokens)
        log_counts = np.log10(self.counts[indices] * found + SMOOTHING)[words.codes]
        log_prob_per_count = self.maxent.log_probabilities(
            slots, words.offsets
        ) - np.log(self.mass[slots])
        rare_positions = np.flatnonzero(~found[words.codes])
        rare_offsets = np.searchsorted(rare_positions, words.offsets).astype(np.int32)
        return struct_array(
            n_tokens=words.lengths,
            log_counts=words.totals(log_counts),
            log_per_count=words.totals(log_prob_per_count) / math.log(10),
            rare=pa.ListArray.from_arrays(
                rare_offsets, tokens[words.codes[rare_positions]]
            ),
        )


def _build_unigram_model(
    counts: DataFrame, n_classes: int, hash_bits: int
) -> LanguageModel:
    n_dedicated = n_classes**2 // 2
    top_tokens = sorted(
        counts.orderBy(F.desc("n"), "token").limit(n_dedicated).collect()
    )
    prefix_totals = counts.groupBy("beginning").agg(F.sum("n"), F.count("*")).collect()
    mass = np.repeat([0.0, SMOOTHING], n_dedicated)
    for prefix_slot, n, n_distinct in prefix_totals:
        mass[n_dedicated + prefix_slot] += n + SMOOTHING * n_distinct
    for slot, (_, prefix_slot, n) in enumerate(top_tokens):
        mass[slot] = n + SMOOTHING
        mass[n_dedicated + prefix_slot] -= mass[slot]
    return LanguageModel(
        counts,
        n_tokens=sum(row[1] for row in prefix_totals),
        n_distinct=sum(row[2] for row in prefix_totals),
        slots=VocabularySlots(
            n_classes, np.array([row.token for row in top_tokens], np.int64)
        ),
        mass=mass,
        maxent=MaxEnt.unigram(mass.reshape(n_classes, n_classes), hash_bits),
    )


def _train_and_average(
    docs: DataFrame, n_tasks: int, slots: VocabularySlots, model: MaxEnt
) -> MaxEnt:
    """Train a copy of `model` per task and average each weight row's updates, weighted by usage."""
    texts = docs.select(sanitized_text()).coalesce(n_tasks)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def train_partition(batches: Batches) -> np.ndarray:
        initial_model = model_bc.value
        local_model = model_bc.value.copy()
        for batch in slice_batches(batches):
            words = _tokenize(batch["text"])
            token_slots = slots.of(
                words.hashes(), _prefix_slots(words.distinct, slots.side)
            )
            local_model.learn(token_slots[words.codes], words.offsets)
        usage_counts = (local_model.uses - initial_model.uses)[:, None]
        return np.hstack(
            [(local_model.weights - initial_model.weights) * usage_counts, usage_counts]
        )

    sums = sum_over_tasks(
        texts, train_partition, (len(model.weights), slots.side + 1), np.float32
    )
    model_bc.destroy()
    weighted_deltas = sums[:, :-1]
    usage_counts = sums[:, -1]
    weights = model.weights + weighted_deltas / np.maximum(usage_counts, 1)[:, None]
    return replace(model, weights=weights, uses=model.uses + usage_counts / n_tasks)


def _min_count_threshold(counts: DataFrame, max_tokens: int) -> int:
    """Return the smallest power-of-two count threshold that at most `max_tokens` tokens reach."""
    histogram = counts.groupBy(F.length(F.bin("n"))).count().collect()
    n_tokens = 0
    for n_bits, bucket_size in sorted(histogram, reverse=True):
        n_tokens += bucket_size
        if n_tokens > max_tokens:
            return 2**n_bits
    return 1


def _tokenize(texts: pa.Array) -> Words:
    return Words.split(
        pc.binary_join_element_wise(pc.ascii_lower(texts), _END_TOKEN, " ")
    )


def _prefix_slots(words: pa.Array, n_classes: int) -> np.ndarray:
    """Hash words to shared slots: two leading characters select the class, and four the member."""
    prefixes4 = Words.split(pc.utf8_slice_codeunits(words, 0, 4))
    prefixes2 = Words.split(pc.utf8_slice_codeunits(prefixes4.distinct, 0, 2))
    classes = (prefixes2.hashes() % (n_classes // 2))[prefixes2.codes]
    return (classes * n_classes + prefixes4.hashes() % n_classes)[prefixes4.codes]


def _search_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's insertion index in `sorted_keys` and a mask of the values found."""
    # Searching in ascending order improves CPU cache locality on large arrays.
    sort_order = values.argsort()
    indices = np.empty(len(values), np.int64)
    indices[sort_order] = np.searchsorted(sorted_keys, values[sort_order])
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == values[found]
    return indices, found
