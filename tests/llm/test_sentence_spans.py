"""Tests for sentence span deduplication, using a brute-force reference."""

from itertools import count
from random import Random

import pytest

from tallyline.llm.sentence_spans import (
    SLACK_WORDS,
    SpanSize,
    remove_repeated_spans,
    sentence_bounds,
)
from tests.llm.corpus import (
    create_documents_df,
    generate_prose,
    sentences,
    with_conflicting_columns,
    words,
)
from tests.support import sort_rows, collect_sorted_rows


def reference_deduplicate_spans(texts: list[list[str]], size: SpanSize) -> list[str]:
    seen, results = set(), []
    for doc_sentences in texts:
        duplicate_indices = set()
        for start in range(len(doc_sentences)):
            for stop in range(start + 1, len(doc_sentences) + 1):
                span_words = tuple("".join(doc_sentences[start:stop]).lower().split())
                is_span = (
                    stop - start >= size.sentences and len(span_words) >= size.words
                )
                if span_words in seen and (
                    is_span or len(span_words) >= size.ample_words
                ):
                    duplicate_indices.update(range(start, stop))
                seen.add(span_words)
        results.append(
            "".join(
                sentence
                for n, sentence in enumerate(doc_sentences)
                if n not in duplicate_indices
            )
        )
    return results


def test_splits_sentences_on_terminal_punctuation_and_newlines():
    text = '  Pi is 3.14. "Really?!" Yes\n\nsee example.org, 好。完'
    bounds = sentence_bounds(text)
    parts = [text[start:stop] for start, stop in zip(bounds, bounds[1:])]
    assert parts == [
        "Pi is 3.14. ",
        '"Really?!" ',
        "Yes\n\n",
        "see example.org, 好。",
        "完",
    ]


@pytest.mark.parametrize(
    "size", [SpanSize(), SpanSize(sentences=2, words=1, ample_words=1000)]
)
def test_span_deduplication_matches_reference(spark, no_broadcasts, size):
    rng = Random(4)
    pool, texts = sentences(rng, 60), []
    for _ in range(60):
        doc_sentences = []
        for _ in range(rng.randrange(5)):
            start = rng.randrange(len(pool))
            doc_sentences += pool[start : start + rng.randrange(7)] + sentences(rng, 1)
        mixed_case = (
            rng.choice([str, str.upper])(sentence) for sentence in doc_sentences
        )
        texts.append(
            [sentence + rng.choice([" ", "\n", " \t "]) for sentence in mixed_case]
        )
    docs_df = create_documents_df(spark, list(enumerate(map("".join, texts))))
    expected = reference_deduplicate_spans(texts, size)
    assert (
        sum(
            deduplicated != "".join(doc_sentences)
            for deduplicated, doc_sentences in zip(expected, texts)
        )
        > 15
    )
    result_df = remove_repeated_spans(docs_df, size).drop("removed")
    assert collect_sorted_rows(result_df) == sort_rows(enumerate(expected))


def test_handles_edge_case_rows_and_heavily_duplicated_passage(spark):
    rng = Random(5)
    passage = generate_prose(rng, 8)
    long_text = generate_prose(rng, 30_000)
    rows = [(0, None), (1, ""), (2, " \n"), (3, passage), (3, passage), (None, passage)]
    rows += [
        (4, f"{long_text} {passage}"),
        *((n, f"Note {n}.\n{passage}") for n in range(5, 400)),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows), "removed")
    result_df = remove_repeated_spans(docs_df)
    assert result_df.columns == docs_df.columns
    expected = [*rows[:5], (None, ""), (4, long_text + " ")]
    expected += [(n, f"Note {n}.\n") for n in range(5, 400)]
    assert collect_sorted_rows(result_df.select("doc_id", "text")) == sort_rows(
        expected
    )
    assert collect_sorted_rows(
        result_df.filter("doc_id in (0, 5)").select("doc_id", "removed")
    ) == [
        (0, []),
        (5, [{"start": 8, "stop": 8 + len(passage)}]),
    ]


def test_detects_duplicate_passage_in_unpunctuated_text(spark):
    rng = Random(6)
    passage = [f"p{n}" for n in range(100)]
    first, second = ([*words(rng, 37), *passage, *words(rng, 23)] for _ in range(2))
    docs_df = create_documents_df(spark, [(1, " ".join(first)), (2, " ".join(second))])
    unchanged, trimmed = (
        text.split()
        for _, text in collect_sorted_rows(
            remove_repeated_spans(docs_df).drop("removed")
        )
    )
    assert unchanged == first
    assert (trimmed[:37], trimmed[-23:]) == (second[:37], second[-23:]) and len(
        trimmed
    ) < 90


def test_detects_duplicate_passages_over_fifty_words_at_any_offset(spark):
    rng, counter = Random(7), count()

    def generate_unique_text(n: int, boundary_prob: float) -> str:
        separators = [" ", ". ", "\n", "。"]
        weights = [3 * (1 - boundary_prob), *[boundary_prob] * 3]
        suffixes = rng.choices(separators, weights, k=n)
        return "".join(
            f"{word}{next(counter)}{suffix}"
            for word, suffix in zip(words(rng, n), suffixes)
        )

    texts, injected_spans = [], []
    for boundary_prob in [0, 0.02, 0.05, 0.1, 0.3] * 200:
        passage = generate_unique_text(51, boundary_prob).rstrip()
        for _ in range(2):
            head, tail = (
                generate_unique_text(rng.randrange(40), boundary_prob) for _ in range(2)
            )
            texts.append(f"{head}{passage} {tail}")
            injected_spans.append((len(head), len(head) + len(passage) + 1))

    result = remove_repeated_spans(
        create_documents_df(spark, list(enumerate(texts)))
    ).collect()
    assert {row.doc_id for row in result if row.removed} == set(range(1, len(texts), 2))
    for doc_id, _, removed in result:
        start, stop = injected_spans[doc_id]
        assert all(start <= span.start and span.stop <= stop for span in removed)


@pytest.mark.parametrize("refrain", ["and ", "de ", "buy now ", "one two three "])
def test_deduplicates_passage_of_repeated_short_phrase(spark, refrain):
    rows = [(n, f"Head{n} {refrain * 60}tail{n}") for n in (1, 2)]
    _, second_row = collect_sorted_rows(
        remove_repeated_spans(create_documents_df(spark, rows)).drop("removed")
    )
    first, *rest, last = second_row[1].split()
    assert (first, last) == ("Head2", "tail2") and len(rest) <= 2 * SLACK_WORDS


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).isEmpty()
