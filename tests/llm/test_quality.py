"""Tests for quality metrics, rules and policies. The low-quality texts are synthetic."""

import re
from collections import Counter
from dataclasses import replace
from random import Random

import pytest

from tallyline.llm import quality
from tallyline.llm.jobs import quality_verdicts, read_table
from tests.llm.corpus import (
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows

GOOD_TEXT = generate_prose(Random(1), 12)


def reference_quality_metrics(text: str) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    n_dup_lines = sum(line in lines[:n] for n, line in enumerate(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    texts = [
        GOOD_TEXT,
        GOOD_TEXT.upper(),
        GOOD_TEXT.replace(" ", "### "),
        GOOD_TEXT.upper().replace(" ", "$$ "),
    ]
    texts += [
        f"{GOOD_TEXT} {GOOD_TEXT}",
        "Too short.",
        GOOD_TEXT.replace(". ", "...\n"),
    ]
    return quality.build_metrics_table(
        create_documents_df(spark, list(enumerate(texts)))
    )


def test_text_metrics_match_reference():
    rng = Random(2)
    parts = [
        "a",
        "b",
        "a b ",
        " ",
        "\n",
        "\r\n",
        "\v",
        "\x1c",
        "\xa0",
        "é",
        "😀",
        "#",
        "<",
        "\0",
    ]
    for _ in range(2000):
        text = "".join(rng.choices(parts, [3, 2, 20] + [1] * 11, k=rng.randrange(30)))
        assert quality.compute_text_metrics(text)[:5] == reference_quality_metrics(text)


def test_each_failed_rule_sets_its_bit(ledger):
    failed_rules = {
        doc_id: {rule.name for rule in quality.RULES if bits >> rule.bit & 1}
        for doc_id, bits in collect_sorted_rows(ledger.select("doc_id", "failure_bits"))
    }
    assert failed_rules == {
        0: set(),
        1: {"shouting"},
        2: {"many_symbols"},
        3: {"shouting", "many_symbols"},
        4: {"repeated_phrases"},
        5: {"too_short", "brief"},
        6: {"many_teasers"},
    }


def test_policies_use_stored_failure_bits(ledger):
    def get_kept_ids(policy):
        return {
            row.doc_id
            for row in quality.apply_policy(ledger, policy).filter("kept").collect()
        }

    assert get_kept_ids(quality.MINIMAL) == {0, 1, 2, 3, 6}
    assert get_kept_ids(quality.STANDARD) == {0, 6}
    assert get_kept_ids(quality.STRICT) == {0}
    comparison_df = quality.compare_policies(
        ledger, quality.MINIMAL, quality.STANDARD
    ).drop("n_words")
    assert collect_sorted_rows(comparison_df) == [
        (False, False, 2),
        (True, False, 3),
        (True, True, 2),
    ]


def test_ablation_matches_policy_without_rule(ledger):
    policy = quality.STANDARD
    ablations = {
        row.rule: row for row in quality.rule_ablations(ledger, policy).collect()
    }
    for name in ("shouting", "many_symbols", "too_short", "many_teasers"):
        ablated_policy = replace(policy, required=tuple(set(policy.required) - {name}))
        n_kept = quality.apply_policy(ledger, ablated_policy).filter("kept").count()
        assert ablations[name].docs_regained == n_kept - 2
    assert (ablations["shouting"].docs_failed, ablations["shouting"].always_with) == (
        2,
        0,
    )
    assert (
        ablations["too_short"].words_regained,
        ablations["too_short"].always_with,
    ) == (2, 1024)


def test_computes_metrics_for_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, GOOD_TEXT),
        (3, GOOD_TEXT),
        (3, GOOD_TEXT),
        (4, "on and " * 700_000),
    ]
    metrics_df = quality.build_metrics_table(
        with_conflicting_columns(create_documents_df(spark, rows), "n_words", "kept")
    )
    expected = [(n, len((text or "").split()), text == GOOD_TEXT) for n, text in rows]
    assert collect_sorted_rows(
        quality.apply_policy(metrics_df)["doc_id", "n_words", "kept"]
    ) == sort_rows(expected)
    empty_df = quality.build_metrics_table(create_documents_df(spark, []))
    assert empty_df.isEmpty() and quality.rule_ablations(empty_df).isEmpty()


def test_verdicts_agree_with_labels(spark, medium_dir):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    rows = (
        quality_verdicts(spark, medium_dir)
        .join(docs_df, "doc_id")
        .join(labels_df, "doc_id")
        .collect()
    )
    for row in rows:
        assert row[1:6] == reference_quality_metrics(row.text)
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    label_matches = [row.kept == row.quality for row in rows if not row.base_failed]
    assert sum(label_matches) > 0.98 * len(label_matches)
