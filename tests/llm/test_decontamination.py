"""Tests for benchmark leak detection, using injected leaks and a brute-force reference."""

import re
from random import Random

import pytest

from tallyline.llm.decontamination import (
    BenchmarkItem,
    SearchConfig,
    drop_contaminated,
    find_leaks,
)
from tallyline.llm.jobs import benchmark_leaks, read_table
from tests.llm.corpus import (
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.llm.spaces import (
    assert_fitted_on_all,
    generate_short_texts,
    capture_fitted_spaces,
)
from tests.support import create_df, sort_rows, collect_sorted_rows

ITEM_SCHEMA = "item_id bigint, text string, answer string"


def longest_common_subsequence(left: list, right: list) -> int:
    lengths = [0] * (len(right) + 1)
    for left_word in left:
        previous, lengths = lengths, [0]
        for n, right_word in enumerate(right):
            lengths.append(
                previous[n] + 1
                if left_word == right_word
                else max(previous[n + 1], lengths[n])
            )
    return lengths[-1]


def replace_random_words(rng: Random, item: list[str], fraction: float) -> list[str]:
    positions = set(rng.sample(range(len(item)), int(fraction * len(item))))
    return [
        f"new{rng.randrange(999)}" if n in positions else w for n, w in enumerate(item)
    ]


def embed_in_prose(rng: Random, passage: list[str]) -> str:
    return " ".join([*words(rng, rng.randrange(200)), *passage, *words(rng, 100)])


def collect_leaked_pairs(leaks_df) -> set[tuple]:
    return {
        (row.doc_id, leak.item_id) for row in leaks_df.collect() for leak in row.leaks
    }


def test_bit_vector_lcs_matches_dynamic_programming():
    rng = Random(1)
    for _ in range(300):
        left, right = (rng.choices(range(5), k=rng.randrange(90)) for _ in range(2))
        actual = BenchmarkItem(0, left, [], {}).common_subsequence(right)
        assert actual == longest_common_subsequence(left, right)


@pytest.mark.parametrize(
    ("n_items", "search"),
    [(60, SearchConfig(block_bytes=10_000)), (600, SearchConfig())],
)
def test_detects_reworded_items_without_false_positives(spark, n_items, search):
    rng = Random(2)
    items = [words(rng, rng.randint(12, 90)) for _ in range(n_items)]
    texts = [
        embed_in_prose(rng, replace_random_words(rng, items[n % 60], n // 60 / 4))
        for n in range(120)
    ]
    texts += [generate_prose(rng, 30) for _ in range(200)]
    texts += [
        embed_in_prose(rng, sorted(item)) for item in items[:60] if len(item) > 30
    ]
    benchmark_df = create_df(
        spark, [(n, " ".join(item)) for n, item in enumerate(items)], ITEM_SCHEMA
    )
    pairs = collect_leaked_pairs(
        find_leaks(
            create_documents_df(spark, list(enumerate(texts))), benchmark_df, search
        )
    )
    assert {(n, n) for n in range(60)} <= pairs <= {(n, n % 60) for n in range(120)}
    assert len(pairs) >= 60 + 57


def test_fits_latent_space_on_all_passages_of_large_corpus(spark, monkeypatch):
    item, texts = generate_short_texts()
    spaces = capture_fitted_spaces(monkeypatch)
    leaks_df = find_leaks(
        create_documents_df(spark, list(enumerate(texts))),
        create_df(spark, [(7, item)], ITEM_SCHEMA),
    )
    assert collect_leaked_pairs(leaks_df) == {(0, 7)}
    assert_fitted_on_all(*spaces, item, texts)


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    rng = Random(3)
    question, essay = words(rng, 40), words(rng, 400)
    paraphrase = [word if n % 5 < 3 else "other" for n, word in enumerate(question)]
    passages = [
        [*paraphrase, "Forty-two", "Quills!"],
        paraphrase,
        ["forty two quills"],
        essay[100:130],
    ]
    texts = [embed_in_prose(rng, passage) for passage in [*passages, *[[]] * 30]]
    items = [(7, " ".join(question), "forty two quills"), (8, " ".join(essay), None)]
    leaks_df = find_leaks(
        create_documents_df(spark, list(enumerate(texts))),
        create_df(spark, items, ITEM_SCHEMA),
    )
    assert collect_leaked_pairs(leaks_df) == {(0, 7), (3, 8)}


def test_handles_edge_case_documents_and_items(spark, no_broadcasts):
    rng = Random(4)
    item = " ".join(words(rng, 30))
    clean_text = generate_prose(rng, 5)
    rows = [
        (1, None),
        (2, ""),
        (3, item),
        (3, item),
        (3, clean_text),
        (None, item.upper()),
    ]
    rows.append((4, f"{generate_prose(rng, 70_000)} {item}"))
    items = [
        (9, item),
        (9, item),
        (5, item),
        (1, None),
        (2, ""),
        (3, "the of"),
        (None, "?"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows), "leaks")
    leaks_df = find_leaks(docs_df, create_df(spark, items, ITEM_SCHEMA)).select(
        "doc_id", "leaks.item_id"
    )
    item_ids = [5, 9]
    expected = [
        (1, []),
        (2, []),
        (3, item_ids),
        (3, item_ids),
        (3, []),
        (None, item_ids),
        (4, item_ids),
    ]
    assert collect_sorted_rows(leaks_df) == sort_rows(expected)


def test_empty_tables_produce_no_leaks(spark):
    docs_df = create_documents_df(spark, [(1, "one two three four five six seven")])
    assert drop_contaminated(docs_df, create_df(spark, [], ITEM_SCHEMA)).count() == 1
    assert (
        drop_contaminated(docs_df, create_df(spark, [(1, None)], ITEM_SCHEMA)).count()
        == 1
    )
    assert find_leaks(
        create_documents_df(spark, []), docs_df.toDF("item_id", "text")
    ).isEmpty()


def test_leaks_match_brute_force_search(spark, medium_dir):
    docs, items = (
        {row[0]: " ".join(re.findall(r"\w+", row.text.lower())) for row in df.collect()}
        for df in (
            read_table(spark, medium_dir, name) for name in ("documents", "benchmark")
        )
    )
    expected = {
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    }
    assert len(expected) > 10
    assert collect_leaked_pairs(benchmark_leaks(spark, medium_dir)) == expected
