"""Tests for SimHash near-duplicate grouping, using an all-pairs reference."""

from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tallyline.llm.bk_tree import BKTree
from tallyline.llm.jobs import near_duplicates, read_table
from tallyline.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import sort_rows, collect_sorted_rows


def reference_simhash(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = (
        [tokens[n : n + 3] for n in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(hashes))


def reference_connected_components(
    fingerprints: dict[int, int], radius: int
) -> dict[int, int]:
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            fingerprints[left] ^ fingerprints[right]
        ).bit_count() <= radius and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return {doc_id: min(group) for doc_id, group in groups.items()}


def test_fingerprints_match_reference():
    for text in ["", " \n", "One", "É b", "a b c d", "A\tB\xa0c d e", "x " * 70_000]:
        assert fingerprint(text.encode(), 3) == reference_simhash(text)


def test_deserialized_bk_tree_returns_exactly_the_values_within_radius():
    rng = Random(1)
    values = list({rng.getrandbits(12) << 52 for _ in range(700)})
    tree = BKTree.from_bytes(BKTree.build(values).to_bytes())
    for query, radius in zip(values[:60], [0, 1, 2, 3] * 15):
        expected = [value for value in values if (value ^ query).bit_count() <= radius]
        assert sorted(tree.within(query, radius)) == sorted(expected)


@pytest.mark.parametrize(("radius", "tree_size"), [(2, 512), (3, 5)])
def test_groups_match_reference_connected_components(
    spark, no_broadcasts, radius, tree_size
):
    rng, texts = Random(2), []
    for _ in range(4):
        mutated_words = words(rng, 700)
        for _ in range(60):
            mutated_words[rng.randrange(len(mutated_words))] = words(rng, 1)[0]
            texts += [" ".join(mutated_words)] * rng.choice([1, 1, 3])
    rng.shuffle(texts)
    fingerprints = {n: fingerprint(text.encode(), 3) for n, text in enumerate(texts)}
    expected = reference_connected_components(fingerprints, radius)
    assert 4 < len(set(expected.values())) < len(set(fingerprints.values())) / 2
    groups_df = near_duplicate_groups(
        create_documents_df(spark, list(enumerate(texts))), 3, radius, tree_size
    )
    assert collect_sorted_rows(groups_df.select("doc_id", "component_id")) == sort_rows(
        expected.items()
    )


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text_a, text_b, text_c, long_text = (
        generate_prose(Random(n), n) for n in (5, 6, 7, 70_000)
    )
    rows = [
        (2, None),
        (1, ""),
        (3, text_a),
        (3, text_a),
        (3, text_b),
        (None, text_a),
        (0, text_b),
    ]
    rows += [
        (None, text_c),
        (None, text_c),
        (4, long_text),
        *((n, text_a) for n in range(5, 300)),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(0, text_b), (1, ""), (3, text_a), (4, long_text), (None, text_c)]
    assert collect_sorted_rows(deduplicated_df.drop(*docs_df.columns[2:-1])) == [
        (*row, [("k", 1)]) for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_job_returns_fingerprints_and_component_ids(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").collect()
    fingerprints = {row.doc_id: reference_simhash(row.text) for row in docs}
    expected = [
        (n, f"{fingerprints[n]:016x}", component_id)
        for n, component_id in reference_connected_components(fingerprints, 2).items()
    ]
    assert collect_sorted_rows(near_duplicates(spark, small_dir)) == sort_rows(expected)
