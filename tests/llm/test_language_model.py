"""Tests for the language model: exact counts, normalised probabilities and held-out gains."""

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from tallyline.llm.jobs import language_model_scores, read_table
from tallyline.llm.language_model import score_texts, train_language_model
from tallyline.llm.maxent import MaxEnt, _approx_exp, _RowUses
from tests.llm.corpus import (
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    texts = [
        f"{generate_prose(rng, 2)} red fish blue whale {generate_prose(rng, 2)}"
        for _ in range(300)
    ]
    return train_language_model(
        create_documents_df(spark, [*enumerate(texts), (None, None)]), hash_bits=10
    )


def test_probabilities_sum_to_one_and_use_skip_gram_context():
    rng, grid_size = np.random.default_rng(1), 4
    pairs = rng.integers(grid_size**2, size=(30_000, 2))
    # In each text the third token repeats the first.
    texts = np.column_stack([pairs, pairs[:, 0]])
    maxent = MaxEnt.unigram(np.ones((grid_size, grid_size)), hash_bits=12)
    maxent.learn(texts.ravel(), np.arange(0, texts.size + 1, 3))
    queries = np.array([[5, 9, last] for last in range(grid_size**2)])
    log_probs = maxent.log_probabilities(
        queries.ravel(), np.arange(0, queries.size + 1, 3)
    )
    probs = np.exp(log_probs[2::3])
    assert probs.sum() == pytest.approx(1, abs=1e-5)
    assert probs[5] > 0.8


def test_word_order_affects_score(spark, model):
    docs_df = create_documents_df(
        spark, [(1, "red fish blue whale the"), (2, "whale blue fish red the")]
    )
    original, reordered = sorted(score_texts(docs_df, model).collect())
    assert original.base_score == pytest.approx(reordered.base_score)
    assert original.score > reordered.score + 2


def test_joined_and_broadcast_counts_give_the_same_scores(spark, no_broadcasts, model):
    docs_df = create_documents_df(
        spark, [(n, generate_prose(Random(n), 9)) for n in range(30)]
    )
    assert_same_rows(
        collect_sorted_rows(score_texts(docs_df, model, 20)),
        collect_sorted_rows(score_texts(docs_df, model)),
    )


def test_scores_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, " "),
        (3, "RED Ré END"),
        (3, "RED Ré END"),
        (None, "red " * 1_100_000),
    ]
    scored_df = score_texts(
        with_conflicting_columns(create_documents_df(spark, rows), "score"), model
    )
    actual = collect_sorted_rows(
        scored_df.select("doc_id", "n_tokens", "n_known", "number", "score")
    )
    expected_counts = [
        (1, 1, 1),
        (2, 1, 1),
        (3, 4, 2),
        (3, 4, 2),
        (None, 1_100_001, 1_100_001),
    ]
    assert [row[:4] for row in actual] == [
        (*counts, "extra") for counts in expected_counts
    ]
    scores = [row[4] for row in actual]
    assert scores[0:4:2] == pytest.approx(scores[1:4:2])
    assert all(-math.inf < score < 0 for score in scores)


def test_handles_empty_tables(spark, model):
    assert score_texts(create_documents_df(spark, []), model).isEmpty()
    untrained = train_language_model(create_documents_df(spark, []))
    (row,) = score_texts(create_documents_df(spark, [(1, "a b")]), untrained).collect()
    assert (row.n_known, row.train_tokens, row.base_score) == (
        0,
        0,
        0,
    ) and row.score < 0


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_texts(
    spark, small_dir
):
    texts = {
        row.doc_id: row.text
        for row in read_table(spark, small_dir, "documents").collect()
    }
    train_ids = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10}
    counts = Counter(token for doc_id in train_ids for token in tokens(texts[doc_id]))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    rows = language_model_scores(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        token_counts = [counts[token] for token in tokens(texts[row.doc_id])]
        assert row[1:5] == (
            row.doc_id not in train_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 0.1) / smoothed_total) for n in token_counts)
        )
    held_out = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain > 0.05 * sum(row.n_tokens for row in held_out)


@pytest.mark.parametrize("n_tokens", [1, 7, 2048])
def test_accumulates_token_gradients_per_row(n_tokens):
    rng = np.random.default_rng(1)
    rows = rng.zipf([[1.05], [1.3], [2], [30]], (4, n_tokens)) % 2**15
    rows += np.arange(4)[:, None] * 2**15
    gradient = rng.integers(-9, 9, (n_tokens, 6)).astype(np.float32)
    expected, actual = np.zeros((2, 2**17, 6), np.float32)
    np.add.at(expected, rows, np.broadcast_to(gradient, (4, *gradient.shape)))
    row_uses = _RowUses.of(rows)
    for chunk, sums in row_uses.sums(gradient):
        actual[row_uses.rows[chunk]] = sums
    assert (actual == expected).all()
    assert (np.bincount(rows.ravel())[row_uses.rows] == row_uses.counts).all()


def test_approx_exp_is_within_three_percent():
    values = np.linspace(-50, 30, 100_000, dtype=np.float32)
    assert np.abs(_approx_exp(values.copy()) / np.exp(values) - 1).max() < 0.031
