"""Tests for the helpers shared by all corpus operators."""

import numpy as np
import pyarrow as pa

from tallyline.llm import tasks
from tallyline.llm.words import Words


def test_words_are_split_on_ascii_whitespace_only():
    texts = ["skipped", "", " a\vb\x1cc  a ", " \n", "é\xa0x\fy", ""]
    words = Words.split(pa.array(texts)[1:])
    tokens = words.distinct.take(words.codes).to_pylist()
    tokens_per_text = [
        tokens[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ]
    assert tokens_per_text == [[], ["a", "b\x1cc", "a"], [], ["é\xa0x", "y"], []]


def test_slice_batches_limits_slice_size_and_preserves_all_text(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 10)
    batch = pa.record_batch({"text": ["abcd", "", "efghij", "k", "x" * 50, "", "l"]})
    slices = [part["text"].to_pylist() for part in tasks.slice_batches([batch])]
    assert slices == [["abcd", "", "efghij"], ["k"], ["x" * 50], ["", "l"]]


def test_arrays_are_summed_over_all_tasks(spark, monkeypatch):
    monkeypatch.setattr(tasks, "TASKS_PER_GROUP", 2)
    size = 2 * tasks.BLOCK_VALUES + 5

    def count_ids(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() % size, minlength=size)
            for batch in batches
        )

    total = tasks.sum_over_tasks(
        spark.range(0, 40_000, 1, 5), count_ids, (size,), np.int64
    )
    assert total.tolist() == np.bincount(np.arange(40_000) % size).tolist()


def test_scatter_add_accumulates_duplicate_indices():
    matrix = np.zeros((3, 4), np.float32)
    tasks.scatter_add_rows(
        matrix, np.array([2, 0, 2]), np.arange(12, dtype=np.float32).reshape(3, 4)
    )
    assert matrix.tolist() == [[4, 5, 6, 7], [0, 0, 0, 0], [8, 10, 12, 14]]
