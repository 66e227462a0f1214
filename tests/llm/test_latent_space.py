"""Tests for passage splitting and the randomised SVD, using an exact SVD as the reference."""

from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyline.llm.latent_space import Passages, fit_latent_space, passage_frequencies
from tests.llm.corpus import create_documents_df


def test_passages_cover_every_word():
    texts = [" ".join(f"w{n}" for n in range(length)) for length in (0, 1, 32, 33, 70)]
    passages = Passages.of(pa.array(texts))
    n_terms = np.count_nonzero(passages.terms, axis=1)
    assert passages.owners.tolist() == [1, 2, 3, 3, 4, 4, 4, 4]
    assert passages.starts.tolist() == [0, 0, 0, 16, 0, 16, 32, 48]
    assert n_terms.tolist() == [1, 32, 32, 17, 32, 32, 32, 22]


def test_word_hashes_use_every_letter_and_ignore_case_and_punctuation():
    vocabulary = [
        f"{'a' * n}{letter}{'a' * m}"
        for n in range(20)
        for m in range(20)
        for letter in "bé"
    ]
    texts = [
        " ".join(vocabulary),
        "",
        "?!",
        "«" + ",\t".join(vocabulary).upper(),
        vocabulary[5],
    ]
    passages = Passages.of(pa.array(texts))
    words = [passages.words(n).tolist() for n in range(len(texts))]
    assert len(set(words[0])) == len(words[0]) == len(vocabulary)
    assert words[1:] == [[], [], words[0], [words[0][5]]]


def test_latent_space_recovers_leading_singular_values(spark):
    rng = Random(1)
    topics = [[f"t{topic}w{n}" for n in range(25)] for topic in range(7)]
    texts = [" ".join(rng.choices(rng.choice(topics), k=60)) for _ in range(200)]
    docs_df = create_documents_df(spark, list(enumerate(texts))).withColumn(
        "weight", F.lit(1.0)
    )
    terms = Passages.of(pa.array(texts)).terms
    frequencies = passage_frequencies(docs_df)
    assert (frequencies[0], frequencies[1:].sum()) == (
        len(terms),
        np.count_nonzero(terms),
    )

    space = fit_latent_space(docs_df, frequencies, np.unique(terms), rank=7)
    matrix = np.zeros((len(terms), len(space.basis)))
    np.put_along_axis(matrix, space.rows[terms], space.weights(terms), axis=1)
    exact = np.linalg.svd(matrix, compute_uv=False)[:7]
    np.testing.assert_allclose(
        np.linalg.norm(space.project(terms), axis=0), exact, rtol=1e-3
    )
    np.testing.assert_allclose(space.basis.T @ space.basis, np.eye(7), atol=1e-4)
