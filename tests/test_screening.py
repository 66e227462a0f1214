"""Compare screening jobs with brute-force implementations on edge-case inputs."""

from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import product
from random import Random
from statistics import mean, pvariance

import pytest

from tallyline.catalog import JOBS
from tallyline.operators.components import connected_components
from tallyline.operators.near_keys import MAX_GROUP_BYTES, join_one_edit_apart
from tallyline.plans.screening.amounts import MAX_COLLECTED_ROWS, find_mad_outliers
from tallyline.plans.screening.clipping import compute_clipped_baselines
from tallyline.plans.screening.jobs import clipped_amount_baseline
from tallyline.sources.dataset import Dataset
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    query,
    make_receipt,
    collect_sorted_rows,
    settings,
    write_tables,
)


def compute_exact_clipped_baselines(receipts) -> list[tuple]:
    """Compute sigma-clipped baselines using exact rational arithmetic."""
    groups = defaultdict(list)
    for _, _, client, client_type, amount in receipts:
        if client_type in ("C", "V"):
            groups[client, client_type].append(Fraction(amount))
    rows = []
    for key, amounts in groups.items():
        retained, n_passes = amounts, 0
        while True:
            mean_amount, variance = mean(retained), pvariance(retained)
            inliers = [
                x for x in retained if 4 * (x - mean_amount) ** 2 <= 49 * variance
            ]
            if inliers == retained:
                break
            retained, n_passes = inliers, n_passes + 1
        n_removed = len(amounts) - len(retained)
        rows.append(
            (
                *key,
                len(retained),
                n_removed,
                n_passes,
                float(mean_amount),
                float(variance) ** 0.5,
            )
        )
    return rows


@pytest.mark.parametrize("data_dir", ["small", "empty"], indirect=True)
def test_clipped_baselines_match_exact_reference(spark, data_dir):
    expected = compute_exact_clipped_baselines(
        query(data_dir, "SELECT * FROM receipt_ledger").fetchall()
    )
    assert_same_rows(
        collect_sorted_rows(clipped_amount_baseline(spark, data_dir)), expected
    )


@pytest.mark.parametrize("max_gathered", [MAX_COLLECTED_ROWS, 55, 0])
def test_single_task_and_distributed_clipping_agree(spark, max_gathered):
    groups = {
        "single": [5],
        "all equal": [0.1] * 30,
        "exactly on the limit": [100.1] * 49 + [300.7] * 4,
        "just past the limit": [100.1] * 50 + [300.7] * 4,
        "peels one by one": [*range(-40, 40), 10**3, -(10**5), 10**7, 10**21],
        "": [0, 0, -3.5],
        "beyond doubles": [10**12] * 29 + ["1000000000000.000001"],
        "all digits": ["-" + "9" * 22 + ".999999"] * 29 + ["-" + "9" * 22 + ".999998"],
    }
    rng = Random(2)
    for n in range(60):
        base_amount = Decimal(rng.randrange(-(10**9), 10**9)).scaleb(-rng.randrange(7))
        groups[f"on the limit {n}"] = [base_amount] * 49 + [
            base_amount + rng.choice([-7, 1])
        ] * 4
    receipts = [
        make_receipt(f"{client} {n}", "2025-01-01", client, "V", amount)
        for client, amounts in groups.items()
        for n, amount in enumerate(amounts)
    ]
    result_df = compute_clipped_baselines(create_df(spark, receipts), 3.5, max_gathered)
    assert_same_rows(
        collect_sorted_rows(result_df),
        compute_exact_clipped_baselines(row.values() for row in receipts),
    )


def test_one_edit_join_matches_brute_force(spark):
    words = ["".join(letters) for n in range(6) for letters in product("a📦", repeat=n)]
    words += ["b" * 400, "b" * 401, "b" * 200 + "c" + "b" * 199, "c" + "b" * 400]

    def get_deletion_variants(word):
        return [word[:n] + word[n + 1 :] for n in range(len(word))]

    def is_one_edit(a, b):
        is_substitution = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
        return (
            is_substitution
            or a in get_deletion_variants(b)
            or b in get_deletion_variants(a)
        )

    left_df = create_df(spark, [(word, 1) for word in words], "word string, day int")
    right_df = create_df(spark, list(product(words, [1, 2])), "word string, day int")
    pairs_df = join_one_edit_apart(left_df, right_df, "word", ["day"])
    assert_same_rows(
        collect_sorted_rows(
            pairs_df.selectExpr("left.word as a", "right.word as b", "right.day")
        ),
        ((a, b, 1) for a, b in product(words, words) if is_one_edit(a, b)),
    )


@pytest.mark.parametrize("max_group_bytes", [MAX_GROUP_BYTES, 100, 0])
def test_single_task_and_distributed_one_edit_joins_agree(spark, max_group_bytes):
    words = [
        "".join(letters) for n in range(5) for letters in product("\0é📦", repeat=n)
    ]
    rows = [*product(words, [1]), *product(words[:7], [2, 3, None]), (None, 2)]

    def is_one_edit(a, b):
        suffixes = (
            (a[n + i :], b[n + j :])
            for n in range(5)
            if a[:n] == b[:n]
            for i, j in edit_offsets
        )
        return None not in (a, b) and a != b and any(x == y for x, y in suffixes)

    edit_offsets = [(0, 1), (1, 0), (1, 1)]
    words_df = create_df(spark, rows, "word string, day int")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}):
        pairs_df = join_one_edit_apart(
            words_df, words_df, "word", ["day"], max_group_bytes
        )
    assert_same_rows(
        collect_sorted_rows(
            pairs_df.selectExpr("left.word as a", "right.word as b", "right.day")
        ),
        (
            (a, b, day_a)
            for (a, day_a), (b, day_b) in product(rows, rows)
            if day_a == day_b and is_one_edit(a, b)
        ),
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    nodes = Random(2).sample(range(1000), 700)
    chain = nodes[:300]
    star = nodes[300:690]
    cycle = nodes[690:]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star[1:])]
    edges += [*zip(cycle, cycle[1:] + cycle[:1]), (cycle[1], cycle[0]), (5000, 5000)]
    result_df = connected_components(create_df(spark, edges, "a int, b int"), "a", "b")
    expected = (
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory):
    """Write a skewed ledger spanning many range buckets; a third of rows differ only in `stt`."""
    rng, ledger = Random(4), []
    for n in range(24_000):
        client = rng.choice(["hot", "hot", f"K{rng.randrange(60)}"])
        amount = (
            Decimal(rng.randrange(-50, 900)) / 8 * rng.choices([1, 100], [99, 1])[0]
        )
        random_values = (
            f"2025-01-{rng.randint(1, 9):02}",
            client,
            rng.choice("CCVX"),
            amount,
        )
        values = ("2025-01-05", "hot", "C", 40) if n % 3 == 0 else random_values
        ledger.append(make_receipt(f"{rng.choice('Ré📦＊')}{n}", *values))
    return write_tables(tmp_path_factory.mktemp("lopsided"), receipt_ledger=ledger)


@pytest.mark.parametrize(
    "name", ["double_billing_suspects", "amount_outliers", "monetary_unit_sample"]
)
def test_order_dependent_jobs_are_exact_when_group_spans_partitions(
    spark, lopsided_dir, name
):
    result_df = JOBS[name](spark, lopsided_dir)
    assert_matches_sql(result_df, name, lopsided_dir)


@pytest.mark.parametrize("max_gathered", [100, 0])
def test_outliers_match_sql_when_groups_are_too_large_to_collect(
    spark, lopsided_dir, awkward_dir, max_gathered
):
    for data_dir in (lopsided_dir, awkward_dir):
        outliers_df = find_mad_outliers(
            Dataset(spark, data_dir).ledger(), 20, 10, max_gathered
        )
        assert_matches_sql(outliers_df, "amount_outliers", data_dir)
