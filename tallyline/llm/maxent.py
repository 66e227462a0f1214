"""A maximum-entropy model of the next token, with hashed features and a class-factored softmax.

See Goodman, "Classes for Fast Maximum Entropy Training" (2001), and Mikolov et al., "Strategies for
Training Large Scale Neural Network Language Models" (2011). Tokens are integer indices, called
*slots*, into a square matrix with one row per class:

    P(slot | history) = P(class | history) · P(slot | class, history)

Each factor is a softmax over one axis of the matrix. Its logits are the unigram log probabilities
plus one weight row per feature, selected by hashing, so each token accesses only a few rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np

# Lags of the context tokens in each feature: bigram, trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

BATCH_TOKENS = 2048

# A row's step size starts at LEARNING_RATE and decays with the square root of its usage count
# beyond STEADY_USES. BATCH_STEP caps its total per batch so frequent features do not overshoot.
LEARNING_RATE = 0.2
STEADY_USES = 30
BATCH_STEP = 2.0

# Scoring clips weights to this magnitude so that the product of their exponentials neither
# overflows nor underflows in single precision.
_MAX_WEIGHT = 60 / len(FEATURES)

# Rows are updated in chunks of this size to stay in the CPU cache. Chunks are also split at each
# of these usage counts to reduce the padding needed to sum their gradients.
_ROW_BATCH_SIZE = 1024
_USAGE_BUCKET_BOUNDS = (2, 3, 5, 9, 25, 100, 400)

_FLOATS_PER_CACHE_LINE = 16

# 2**64 divided by the golden ratio, the multiplier of Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MaxEnt:
    """A model with fixed unigram logits, trainable `weights` and per-row usage counts (`uses`)."""

    class_logits: np.ndarray
    slot_logits: np.ndarray
    weights: np.ndarray
    uses: np.ndarray
    hash_bits: int

    @classmethod
    def unigram(cls, mass: np.ndarray, hash_bits: int) -> "MaxEnt":
        """Create an untrained model with probabilities proportional to the square matrix `mass`."""
        logits = np.log(np.maximum(mass / mass.sum(), 1e-30)).astype(np.float32)
        weights = np.zeros((len(FEATURES) << hash_bits, len(mass)), np.float32)
        usage_counts = np.zeros(len(weights), np.float32)
        return cls(
            np.logaddexp.reduce(logits, axis=1),
            logits,
            weights,
            usage_counts,
            hash_bits,
        )

    def copy(self) -> "MaxEnt":
        """Return a copy that can be trained without modifying this model."""
        return replace(self, weights=_aligned_copy(self.weights), uses=self.uses.copy())

    def log_probabilities(self, slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each token in the texts starting at `offsets`."""
        histories = _build_histories(slots, offsets)
        probs = np.ones(len(slots))
        unigram_probs = np.exp(self._unigram_logits)
        for start in range(0, len(slots), BATCH_TOKENS):
            batch = slice(start, start + BATCH_TOKENS)
            for rows, prior_rows, targets in self._factors(
                histories[:, batch], slots[batch]
            ):
                scores = _take(unigram_probs, prior_rows)
                for feature_rows in rows:
                    scores *= _take_with_prefetch(self._exponentials, feature_rows)
                probs[batch] *= _take(scores.ravel(), targets) / _row_sums(
                    scores
                ).astype(float)
        return np.log(probs, out=probs)

    def learn(self, slots: np.ndarray, offsets: np.ndarray) -> None:
        """Train in place for one epoch of mini-batch gradient descent."""
        vars(self).pop("_exponentials", None)
        histories = _build_histories(slots, offsets)
        n_batches = -(-len(slots) // BATCH_TOKENS)
        for batch_idx in range(n_batches):
            # Stride each batch across all texts so that the last text does not dominate.
            batch = (
                histories[:, batch_idx::n_batches],
                slots[batch_idx::n_batches].copy(),
            )
            for rows, prior_rows, targets in self._factors(*batch):
                logits = _take(self._unigram_logits, prior_rows)
                for feature_rows in rows:
                    logits += _take_with_prefetch(self.weights, feature_rows)
                gradient = _approx_exp(logits)
                gradient *= (1 / _row_sums(gradient))[:, None]
                gradient.ravel()[targets] -= 1
                self._step(_RowUses.of(rows), gradient)

    def _step(self, usage: "_RowUses", gradient: np.ndarray) -> None:
        """Apply a descent step to each used weight row, using the summed gradient of its tokens."""
        batch_counts = usage.counts.astype(np.float32)
        total_counts = _take(self.uses, usage.rows) + batch_counts
        self.uses.put(usage.rows, total_counts)
        inverse_rates = np.sqrt(1 + total_counts / STEADY_USES) / LEARNING_RATE
        steps = -1 / np.maximum(inverse_rates, batch_counts / BATCH_STEP)
        row_view = self.weights.view(f"V{self.weights.strides[0]}")
        for chunk, updated in usage.sums(gradient):
            updated *= steps[chunk, None]
            updated += _take_with_prefetch(self.weights, usage.rows[chunk])
            row_view.put(usage.rows[chunk], updated.view(row_view.dtype))

    def _factors(self, histories: np.ndarray, slots: np.ndarray) -> list[tuple]:
        """Return the weight rows, unigram logit rows and flat target indices for each softmax."""
        n_classes = len(self.class_logits)
        features = _hash_features(histories)
        classes = slots // n_classes
        offsets = np.arange(0, len(slots) * n_classes, n_classes)
        class_features = _combine_hashes(features, classes.astype(np.uint64))
        return [
            (self._rows(features), np.full(len(slots), n_classes), offsets + classes),
            (
                self._rows(class_features),
                classes,
                offsets + slots - classes * n_classes,
            ),
        ]

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to one row range per feature type, so sparse and dense types never collide."""
        offsets = np.arange(len(FEATURES))[:, None] << self.hash_bits
        return (hashes >> np.uint64(64 - self.hash_bits)).view(np.int64) + offsets

    @cached_property
    def _unigram_logits(self) -> np.ndarray:
        """One row of within-class logits per class, followed by a row of class logits."""
        return np.vstack(
            [self.slot_logits - self.class_logits[:, None], self.class_logits]
        )

    @cached_property
    def _exponentials(self) -> np.ndarray:
        """Exponentiated weights, cached to avoid per-token exponentials during scoring."""
        return _aligned_copy(np.exp(self.weights.clip(-_MAX_WEIGHT, _MAX_WEIGHT)))


@dataclass(frozen=True)
class _RowUses:
    """An inverted index from a batch's distinct weight `rows`, least used first, to their tokens.

    `firsts` and `counts` give the offset and length of each row's slice of `tokens`.
    """

    rows: np.ndarray
    counts: np.ndarray
    firsts: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "_RowUses":
        """Group tokens by the weight row that each of their features maps to."""
        # Feature types have ascending row ranges, and small integer dtypes sort in linear time.
        tokens = rows.astype(np.min_scalar_type(rows[-1].max())).argsort(kind="stable")
        sorted_rows = np.concatenate(list(map(_take, rows, tokens)))
        bounds = np.flatnonzero(
            np.concatenate([[True], sorted_rows[1:] != sorted_rows[:-1], [True]])
        )
        counts = (bounds[1:] - bounds[:-1]).astype(np.min_scalar_type(BATCH_TOKENS))
        shared = np.flatnonzero(counts > 1)
        shared = _take(shared, _take(counts, shared).argsort(kind="stable"))
        order = np.concatenate([np.flatnonzero(counts == 1), shared])
        offsets = _take(bounds, order)
        return cls(
            _take(sorted_rows, offsets), _take(counts, order), offsets, tokens.ravel()
        )

    def sums(self, values: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of `rows`, each with the per-row sums of the tokens' `values`."""
        padded = np.concatenate([values, np.zeros_like(values[:1])])
        n_rows = len(self.rows)
        bounds = self.counts.searchsorted(
            np.array(_USAGE_BUCKET_BOUNDS, self.counts.dtype)
        ).tolist()
        for start, stop in pairwise(
            sorted({*range(0, n_rows, _ROW_BATCH_SIZE), *bounds, n_rows})
        ):
            chunk = slice(start, stop)
            max_count = int(self.counts[stop - 1])
            if max_count == 1:
                yield chunk, _take(padded, _take(self.tokens, self.firsts[chunk]))
                continue
            ranks = np.arange(max_count)[:, None]
            tokens = _take(self.tokens, self.firsts[chunk] + ranks)
            np.putmask(tokens, ranks >= self.counts[chunk], len(values))
            yield chunk, _take(padded, tokens).sum(axis=0)


def _take(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return ``table[places]`` using NumPy's fast path. Out-of-range indices are clipped."""
    return table.take(places, 0, None, "clip")


def _take_with_prefetch(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Gather rows from a table larger than the CPU cache, prefetching to overlap memory loads."""
    flat = table.ravel()
    offsets = rows * table.shape[1]
    for line_offset in range(0, table.shape[1], _FLOATS_PER_CACHE_LINE):
        _take(flat[line_offset:], offsets)
    return _take(table, rows)


def _aligned_copy(table: np.ndarray) -> np.ndarray:
    """Return a copy aligned so that each row spans as few cache lines as possible."""
    buffer = np.empty(table.size + table.shape[1], table.dtype)
    start = -buffer.ctypes.data % table.strides[0] // table.itemsize
    aligned = buffer[start : start + table.size].reshape(table.shape)
    aligned[:] = table
    return aligned


def _approx_exp(values: np.ndarray) -> np.ndarray:
    """Approximate exp to within 3% by float bit manipulation (Schraudolph, 1999).

    Overwrites `values`. The error is far below gradient noise, and scoring never uses this.
    """
    values.clip(-50, 30, out=values)
    values *= np.float32(2**23 / np.log(2))
    values += np.float32(2**23 * (127 - 0.0437))
    return values.astype(np.int32).view(np.float32)


def _row_sums(values: np.ndarray) -> np.ndarray:
    return values @ np.ones(values.shape[1], np.float32)


def _build_histories(slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build contexts: row ``n`` holds 1 + the slot at lag ``n + 1``, or 0 before a text starts."""
    histories = np.zeros((max(map(max, FEATURES)), len(slots)), np.uint32)
    prev_row = slots + 1
    starts = offsets[offsets < len(slots)]
    for row in histories:
        row[1:] = prev_row[:-1]
        row[starts] = 0
        prev_row = row
    return histories


def _hash_features(histories: np.ndarray) -> np.ndarray:
    """Hash each feature of each token."""
    histories = histories.astype(np.uint64, order="C")
    token_hashes = (histories + np.uint64(1)) * _HASH_MULTIPLIER
    hashes = _take(token_hashes, [first_lag - 1 for first_lag, *_ in FEATURES])
    for feature_idx, (_, *other_lags) in enumerate(FEATURES):
        for lag in other_lags:
            hashes[feature_idx] = _combine_hashes(
                hashes[feature_idx], histories[lag - 1]
            )
    return hashes


def _combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (
        (hashes ^ (hashes >> np.uint64(29))) + (values + np.uint64(1))
    ) * _HASH_MULTIPLIER
