"""Latent semantic analysis of short passages (Deerwester et al., 1990).

Texts are split into overlapping passages, each represented as an L2-normalized TF-IDF vector of
hashed terms with binary term frequency. The top right singular vectors of the passage matrix are
computed by randomized subspace iteration (Halko, Martinsson and Tropp, 2011), with one Spark job per
multiplication by that matrix. The matrix contains all passages and is materialized once per fit.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tallyline.llm.tasks import (
    Batches,
    scatter_add_rows,
    slice_batches,
    map_batches,
    sum_over_tasks,
    sanitized_text,
)
from tallyline.llm.words import hash_normalized_words
from tallyline.storage import materialize, short_lived_scratch

# Passages are sliding windows that start every STRIDE words and overlap by half.
STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

# Number of term hash buckets. Term 0 is reserved for padding.
N_TERMS = 2**20

OVERSAMPLING = 16
POWER_ITERATIONS = 2

# Target passages per task. Each task emits a full-size product matrix however small its input is.
_PASSAGES_PER_TASK = 1_000_000
_PASSAGES_PER_PRODUCT = 10_000

# Number of vectors summed at a time, sized to fit in the CPU cache.
_VECTOR_BATCH_SIZE = 512


@dataclass(frozen=True)
class Passages:
    """A batch of passages, each with a text index (`owners`), start offset and distinct `terms`."""

    owners: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    word_hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Passages":
        """Split texts into passages of lowercase words with punctuation removed."""
        hashes, offsets = hash_normalized_words(texts)
        lengths = np.diff(offsets)
        counts = np.maximum((lengths - 1) // STRIDE, lengths > 0)
        text_indices = np.repeat(np.arange(len(texts)), counts)
        starts = (
            np.arange(len(text_indices)) - (np.cumsum(counts) - counts)[text_indices]
        ) * STRIDE

        # Pad short passages by repeating the last word, then zero out duplicate terms.
        window_starts = offsets[text_indices] + starts
        text_ends = offsets[text_indices + 1]
        padded_terms = np.pad(to_term_ids(hashes), (0, PASSAGE_WORDS))
        terms = sliding_window_view(padded_terms, PASSAGE_WORDS)[window_starts]
        short_rows = np.flatnonzero(window_starts + PASSAGE_WORDS > text_ends)
        positions = np.minimum(
            window_starts[short_rows, None] + np.arange(PASSAGE_WORDS),
            text_ends[short_rows, None] - 1,
        )
        terms[short_rows] = padded_terms[positions]
        terms.sort(axis=1)
        terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
        return cls(text_indices, starts, terms, hashes, offsets)

    def words(self, text_idx: int) -> np.ndarray:
        """Return the word hashes of the text at `text_idx`."""
        return self.word_hashes[self.offsets[text_idx] : self.offsets[text_idx + 1]]


@dataclass(frozen=True)
class LatentSpace:
    """An LSA model with each term's `idf` and `basis` row. Excluded terms map to all-zero row 0."""

    idf: np.ndarray
    rows: np.ndarray
    basis: np.ndarray

    def weights(self, terms: np.ndarray) -> np.ndarray:
        """Return the L2-normalized TF-IDF term weights of each passage."""
        weights = self.idf[terms]
        return weights / np.linalg.norm(weights, axis=1, keepdims=True)

    def project(self, terms: np.ndarray) -> np.ndarray:
        """Project passages into the latent space. Each norm shows how much the space captures."""
        rows = self.rows[terms]
        weights = self.weights(terms)[:, None, :]
        projected = np.empty((len(terms), 1, self.basis.shape[1]), np.float32)
        # Process passages in small batches so that their term vectors fit in the CPU cache.
        for start in range(0, len(terms), 32):
            batch = slice(start, start + 32)
            np.matmul(
                weights[batch],
                self.basis.take(rows[batch], axis=0),
                out=projected[batch],
            )
        return projected[:, 0]


def to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to nonzero term ids."""
    return (word_hashes % (N_TERMS - 1) + 1).astype(np.int32)


def passage_frequencies(docs: DataFrame) -> np.ndarray:
    """Count the corpus passages containing each term. Index 0 holds the total passage count."""

    def count_terms(batches: Batches) -> np.ndarray:
        counts = np.zeros(N_TERMS, np.int64)
        n_passages = 0
        for batch in slice_batches(batches):
            terms = Passages.of(batch["text"]).terms
            counts += np.bincount(terms.ravel(), minlength=N_TERMS)
            n_passages += len(terms)
        counts[0] = n_passages
        return counts

    return sum_over_tasks(
        docs.select(sanitized_text()), count_terms, (N_TERMS,), np.int64
    )


def fit_latent_space(
    texts: DataFrame, frequencies: np.ndarray, terms: np.ndarray, rank: int
) -> LatentSpace:
    """Fit a `rank`-dimensional space over `terms` by truncated SVD of the passages in `texts`.

    Each row has a `text` and a `weight`, which is the sample weight of its passages.
    """
    idf = np.log((frequencies[0] + 2) / (frequencies + 1)).astype(np.float32)
    idf[0] = 0
    terms = np.setdiff1d(terms, [0])
    term_to_row = np.zeros(N_TERMS, np.int32)
    term_to_row[terms] = np.arange(1, len(terms) + 1)

    n_vectors = rank + rank % 2 + OVERSAMPLING
    product = np.random.default_rng(0).standard_normal(
        (max(len(terms), n_vectors) + 1, n_vectors)
    )
    with short_lived_scratch(texts.sparkSession):
        matrix = _build_passage_matrix(
            texts, idf, term_to_row.astype(_index_dtype(product))
        )
        scale = np.zeros((len(product), 1), np.float32)
        scale[term_to_row[terms], 0] = idf[terms]
        for _ in range(POWER_ITERATIONS + 1):
            basis = np.zeros(product.shape, np.float32)
            basis[1:] = np.linalg.qr(product[1:]).Q
            product = scale * _gram_product(matrix, scale * basis)
    # The eigenvectors of this small matrix rotate the basis onto the singular vectors.
    _, rotation = np.linalg.eigh(basis.T @ product)
    return LatentSpace(idf, term_to_row, basis @ rotation[:, : -rank - 1 : -1])


def _build_passage_matrix(
    texts: DataFrame, idf: np.ndarray, term_to_row: np.ndarray
) -> DataFrame:
    """Materialize each passage's basis `rows` and its `weight`, adjusted for L2 normalization.

    Row indices are packed into a binary column, which Spark transfers much faster than an array.
    """
    lookups_bc = texts.sparkSession.sparkContext.broadcast((idf, term_to_row))

    def encode_passages(batches: Batches) -> Batches:
        idf, term_to_row = lookups_bc.value
        for batch in slice_batches(batches):
            passages = Passages.of(batch["text"])
            weight = batch["weight"].to_numpy().astype(np.float32)[passages.owners]
            weight /= np.square(idf.take(passages.terms)).sum(axis=1)
            indices = term_to_row.take(passages.terms)
            offsets = (
                np.append(0, np.count_nonzero(indices, axis=1).cumsum())
                * term_to_row.itemsize
            )
            buffers = map(
                pa.py_buffer,
                [offsets.astype(np.int32), np.extract(indices > 0, indices)],
            )
            packed = pa.Array.from_buffers(pa.binary(), len(indices), [None, *buffers])
            yield pa.record_batch({"rows": packed, "weight": weight})

    matrix = materialize(
        map_batches(texts, encode_passages, "rows binary, weight float")
    )
    lookups_bc.destroy()
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    return matrix.coalesce(
        n_cores * (matrix.count() // (n_cores * _PASSAGES_PER_TASK) + 1)
    )


def _gram_product(matrix: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """Compute ``B.T @ W @ B @ vectors`` for binary passage-term matrix B and passage weights W."""
    vectors_bc = matrix.sparkSession.sparkContext.broadcast(vectors)

    def multiply_partition(batches: Batches) -> np.ndarray:
        vectors = vectors_bc.value
        product = np.zeros_like(vectors)
        for batch in batches:
            for start in range(0, len(batch), _PASSAGES_PER_PRODUCT):
                _accumulate_product(
                    product, batch[start : start + _PASSAGES_PER_PRODUCT], vectors
                )
        return product

    product = sum_over_tasks(matrix, multiply_partition, vectors.shape, np.float32)
    vectors_bc.destroy()
    return product


def _accumulate_product(
    product: np.ndarray, passages: pa.RecordBatch, vectors: np.ndarray
) -> None:
    packed_rows = pc.binary_join(
        pa.ListArray.from_arrays([0, len(passages)], passages["rows"]), b""
    )
    rows = np.frombuffer(packed_rows[0].as_py(), _index_dtype(vectors))
    n_terms = pc.binary_length(passages["rows"]).to_numpy() // rows.itemsize
    projected = _segment_sums(vectors, rows, n_terms)
    projected *= passages["weight"].to_numpy()[:, None]

    passage_indices = np.repeat(np.arange(len(passages)), n_terms).take(
        np.argsort(rows, kind="stable")
    )
    n_passages = np.bincount(rows)
    active_rows = np.flatnonzero(n_passages)
    scatter_add_rows(
        product,
        active_rows,
        _segment_sums(projected, passage_indices, n_passages[active_rows]),
    )


def _index_dtype(vectors: np.ndarray) -> np.dtype:
    """Return the smallest dtype that indexes `vectors`. NumPy sorts narrow ints in linear time."""
    return np.min_scalar_type(len(vectors))


def _segment_sums(
    vectors: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum ``vectors[indices]`` over consecutive segments of the given `lengths`."""
    sums = np.zeros((len(lengths), vectors.shape[1]), vectors.dtype)
    starts = np.cumsum(lengths) - lengths
    # Group segments of equal length so they can be summed in one matrix multiplication.
    for length in np.unique(lengths[lengths > 0]).tolist():
        segments = np.flatnonzero(lengths == length)
        ones = np.ones(length, vectors.dtype)
        segment_rows = indices.take(starts[segments, None] + np.arange(length))
        batch_size = max(1, _VECTOR_BATCH_SIZE // length)
        for start in range(0, len(segments), batch_size):
            batch = slice(start, start + batch_size)
            sums[segments[batch]] = ones @ vectors.take(segment_rows[batch], axis=0)
    return sums
