"""Query plan properties that determine whether a job scales on a cluster."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.catalog import JOBS
from tallyline.operators.joins import BROADCAST_CONFIG_KEY, look_up, prefilter_by_keys
from tallyline.operators.merging import upsert, winners_by_priority
from tallyline.operators.near_keys import join_one_edit_apart
from tallyline.operators.ordering import with_range_buckets
from tallyline.plans.quality.senders import (
    count_values,
    profile_fields,
    find_duplicate_deliveries,
)
from tallyline.sources.dataset import Dataset
from tallyline.sources.deliveries import read_deliveries
from tallyline.storage import materialize
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_matches_sql,
    collect_sorted_rows,
    settings,
)

# Spark's thresholds, scaled down so that a few megabytes behave like a large input.
LARGE_SCALE_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def rows_shuffled(monkeypatch, plan_of):
    """Return a function that counts a query's shuffled rows, including materialized steps."""
    materialized_dfs = []

    def track_materialize(df: DataFrame) -> DataFrame:
        materialized_dfs.append(df)
        return materialize(df)

    def count_shuffled_rows(result_df: DataFrame) -> float:
        counts = []
        for df in (*materialized_dfs, result_df):
            df.collect()
            counts += re.findall(
                r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan_of(df)
            )
        return sum(map(float, counts))

    monkeypatch.setattr(
        "tallyline.plans.quality.senders.materialize", track_materialize
    )
    return count_shuffled_rows


def count_plan_operators(plan: str) -> Counter:
    return Counter(re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE))


def get_max_partition_share(df: DataFrame, partition_col) -> float:
    sizes = [
        row["count"]
        for row in df.select(partition_col.alias("p")).groupBy("p").count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("name", "n_scans", "n_shuffles"),
    [
        ("check_file_headers", 1, 0),
        ("scan_feed_files", 1, 0),
        ("clean_feeds", 2, 0),
        ("sample_whole_receipts", 2, 0),
        ("totals_by_type", 1, 1),
        ("debit_credit_sides", 1, 1),
        ("override_audit", 2, 1),
        ("lost_corrections", 2, 1),
        ("preview_billing", 2, 2),
        ("billing_bridge", 2, 2),
        ("compare_merge_policies", 2, 2),
        ("summary_as_of", 2, 2),
    ],
)
def test_plan_scans_inputs_once_and_has_no_python_udfs(
    spark, small_dir, plan_of, name, n_scans, n_shuffles
):
    operators = count_plan_operators(plan_of(JOBS[name](spark, small_dir)))
    assert (operators["Scan"], operators["Exchange"]) == (n_scans, n_shuffles)
    assert not any(
        re.search("Python|Arrow|Pandas|Join|Cartesian", name) for name in operators
    )


def test_policy_comparison_shuffle_size_is_close_to_single_merge(
    spark, small_dir, plan_of
):
    def get_max_shuffle_bytes(df: DataFrame) -> float:
        df.collect()
        sizes = re.findall(
            r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w)", plan_of(df)
        )
        return max(float(size) * 1024 ** "BKMG".index(unit) for size, unit in sizes)

    merged_df = winners_by_priority(
        Dataset(spark, small_dir).cleaned_lines(), "line_id"
    )
    comparison_df = JOBS["compare_merge_policies"](spark, small_dir)
    assert get_max_shuffle_bytes(comparison_df) < 1.25 * get_max_shuffle_bytes(
        merged_df
    )


def test_billing_prunes_remark_column(spark, small_dir, plan_of):
    assert "remark" not in plan_of(JOBS["preview_billing"](spark, small_dir))


def test_date_range_filter_is_pushed_down(spark, small_dir, plan_of):
    plan = plan_of(JOBS["forecast_client_billing"](spark, small_dir))
    assert (
        "GreaterThanOrEqual(date,2024-01-18), LessThanOrEqual(date,2024-01-31)" in plan
    )


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 150_000, 1, 16).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 9973) as key"
    )


def test_lookup_splits_skewed_key_when_broadcast_is_disabled(spark, lopsided):
    with settings(spark, LARGE_SCALE_CONF | NO_BROADCAST_SETTINGS):
        df = lopsided.withColumn("payload", F.md5(F.col("id").cast("string")))
        joined_df = look_up(df, df.groupBy("key").count(), ["key"])
        partition_ids = (
            joined_df.withColumn("task", F.spark_partition_id()).toPandas().task
        )
    assert len(partition_ids) == 150_000
    assert partition_ids.value_counts(normalize=True).max() < 0.1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("known", ["key % 2 = 0", "key % 2 = 1"])
def test_salted_lookup_matches_plain_join(spark, lopsided, how, known):
    df = lopsided.select("key", "id").where("id < 20000")
    lookup_df = df.groupBy("key").count().where(known)
    with settings(spark, NO_BROADCAST_SETTINGS):
        salted_rows = collect_sorted_rows(look_up(df, lookup_df, ["key"], how))
    assert salted_rows == collect_sorted_rows(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("form", ["{}", "binary({})", "array(struct({}))"])
def test_broadcast_size_estimate_includes_variable_length_data(
    spark, lopsided, plan_of, form
):
    for length, expected_join in {
        1: "BroadcastHashJoin",
        4 * 2**20: "SortMergeJoin",
    }.items():
        note_expr = form.format(f"repeat(string(id), {length})")
        lookup_df = spark.range(10).selectExpr("id as key", f"{note_expr} as note")
        assert expected_join in count_plan_operators(
            plan_of(look_up(lopsided, lookup_df, ["key"]))
        )


@pytest.mark.parametrize(
    "name",
    [
        "amount_outliers",
        "backfill_date_range",
        "client_code_variants",
        "client_type_conflicts",
        "close_billing_period",
        "feed_column_profile",
        "incremental_summary_refresh",
        "linked_client_groups",
        "lookup_client_receipts",
        "mistyped_receipt_numbers",
        "resent_deliveries",
        "roll_back_run",
        "unbilled_receipts",
        "upsert_ledger",
        "zeroed_amounts",
    ],
)
def test_results_match_sql_when_broadcast_is_disabled(spark, awkward_dir, name):
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert_matches_sql(JOBS[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("n_lines", [12_000, 48_000])
def test_profile_partition_size_stays_bounded_as_input_grows(spark, plan_of, n_lines):
    lines_df = spark.range(0, n_lines, 1, 1).selectExpr(
        "id as line_id",
        "1 as feed",
        "if(id % 3 = 0, '0', string(id)) as stt",
        "'2025-01-01' as date",
        "' K' as client_code",
        "'C' as client_type",
        "'N/A' as amount",
    )
    with settings(spark, {"spark.tallyline.rowsPerTask": "1000"}):
        profile_df = profile_fields(lines_df)
        value_counts_df = count_values(lines_df)
    partition_counts = re.findall(
        r"hashpartitioning\(.*(?:portion|value)#\w+, (\d+)\)", plan_of(profile_df)
    )
    assert (
        len(partition_counts) == 2
        and min(map(int, partition_counts)) >= n_lines // 1000
    )
    partition_ids = (
        value_counts_df.select("n", F.spark_partition_id().alias("task"))
        .toPandas()
        .task
    )
    assert partition_ids.value_counts().max() < 1000
    assert [row[1:] for row in collect_sorted_rows(profile_df) if row[0] == 1] == [
        ("amount", n_lines, n_lines, 0, 0, None, None, 0),
        ("client_code", n_lines, 0, n_lines, 1, 2, " K", n_lines),
        ("client_type", n_lines, 0, 0, 1, 1, "C", n_lines),
        ("date", n_lines, 0, 0, 1, 10, "2025-01-01", n_lines),
        ("stt", n_lines, 0, 0, n_lines * 2 // 3 + 1, 5, "0", n_lines // 3),
    ]


def generate_lines(spark, n_lines: int, stt_expr: str) -> DataFrame:
    """Generate lines in batches of 1,000, varying only `stt` via a SQL expression over `id`."""
    lines_df = spark.range(0, n_lines, 1, 1).selectExpr(
        "id div 1000 as batch_id",
        f"string({stt_expr}) as stt",
        "'2025-01-01' as date",
        "'K' as client_code",
        "'C' as client_type",
        "string(null) as amount",
    )
    return materialize(lines_df).withColumn("feed", F.lit(1))


def test_duplicate_detection_shuffles_lines_once(spark, rows_shuffled):
    duplicates_df = find_duplicate_deliveries(
        generate_lines(spark, 50_000, "id % 49000")
    )
    assert collect_sorted_rows(duplicates_df) == [(1, 49, 1000, 1000, 0)]
    assert 50_000 <= rows_shuffled(duplicates_df) < 55_000


def test_skewed_duplicate_line_is_aggregated_before_shuffle(
    spark, plan_of, rows_shuffled
):
    with settings(spark, {"spark.tallyline.rowsPerTask": "1000"}):
        duplicates_df = find_duplicate_deliveries(
            generate_lines(spark, 50_000, "if(id % 2 = 0, null, id)")
        )
    partition_counts = re.findall(
        r"hashpartitioning\(stt.*, (\d+)\), REPARTITION", plan_of(duplicates_df)
    )
    assert len(partition_counts) == 1 and int(partition_counts[0]) >= 50
    assert set(collect_sorted_rows(duplicates_df)) == {
        (1, batch, 1000, 500, None) for batch in range(1, 50)
    }
    assert 25_000 <= rows_shuffled(duplicates_df) < 30_000
    assert count_plan_operators(plan_of(duplicates_df))["ReusedExchange"] == 1


def test_profile_shuffles_rare_values_once_and_preaggregates_common_values(
    spark, rows_shuffled
):
    profile_df = profile_fields(generate_lines(spark, 50_000, "if(id % 5 = 0, 0, id)"))
    assert (1, "stt", 50_000, 0, 0, 40_001, 5, "0", 10_000) in collect_sorted_rows(
        profile_df
    )
    assert 40_000 <= rows_shuffled(profile_df) < 42_000


@pytest.mark.parametrize("n_common", [1, 10])
def test_common_value_limit_does_not_affect_counts(spark, monkeypatch, n_common):
    monkeypatch.setattr("tallyline.plans.quality.senders._MAX_COMMON_VALUES", n_common)
    lines_df = generate_lines(spark, 20_000, "id % 20")
    value_counts_df = count_values(lines_df)
    assert (
        spark.read.parquet(
            *{*value_counts_df.inputFiles()} - {*lines_df.inputFiles()}
        ).count()
        == n_common
    )
    constant_fields = {
        "date": "2025-01-01",
        "client_code": "K",
        "client_type": "C",
        "amount": None,
    }
    assert Counter(collect_sorted_rows(value_counts_df)) == Counter(
        [(1, "stt", str(n), 1000) for n in range(20)]
        + [(1, field, value, 20_000) for field, value in constant_fields.items()]
    )


def test_range_buckets_split_skewed_key_and_preserve_order(lopsided):
    bucketed_df = with_range_buckets(lopsided, ["key", "id"])
    assert get_max_partition_share(bucketed_df, F.col("stretch")) < 0.1
    assert bucketed_df.orderBy("key", "id").toPandas().stretch.is_monotonic_increasing


@pytest.mark.parametrize("broadcasts", [{}, NO_BROADCAST_SETTINGS])
def test_large_file_is_parsed_in_parallel(spark, tmp_path, broadcasts):
    lines = (f"R{n},2025-01-01,K{n * 7919 % 1000},C,{n}\n" for n in range(100_000))
    (tmp_path / "all.csv").write_text(
        "stt,date,client_code,client_type,amount\n" + "".join(lines)
    )
    with settings(
        spark,
        LARGE_SCALE_CONF | broadcasts | {"spark.sql.files.maxPartitionBytes": "100k"},
    ):
        records_df = read_deliveries(
            spark, str(tmp_path), whole_file_bytes=100_000
        ).records()
        assert get_max_partition_share(records_df, F.spark_partition_id()) < 0.25
        assert records_df.where("stt = 'R' || (record_no - 1)").count() == 100_000


def test_large_file_without_multiline_records_is_not_shuffled(spark, tmp_path, plan_of):
    (tmp_path / "all.csv").write_text(
        'stt,date,client_code,client_type,amount\nR,d,"K",C,1\n'
    )
    deliveries = read_deliveries(
        spark, str(tmp_path), whole_file_bytes=0, numbered=False
    )
    assert "Exchange" not in count_plan_operators(plan_of(deliveries.records()))


def test_only_large_files_with_multiline_records_are_shuffled(spark, tmp_path):
    header = "stt,date,client_code,client_type,amount\n"
    (tmp_path / "plain.csv").write_text(header + "P,d,K,C,1\n")
    (tmp_path / "quoted.csv").write_text(header + 'Q,d,"K\nL",C,1\n')
    records_df = read_deliveries(
        spark, str(tmp_path), whole_file_bytes=0, numbered=False
    ).records()
    assert collect_sorted_rows(records_df.select("stt", "client_code")) == [
        ("P", "K"),
        ("Q", "K\nL"),
    ]
    materialized_files = [
        file for file in records_df.inputFiles() if file.endswith(".parquet")
    ]
    materialized_df = (
        spark.read.schema("text string").parquet(*materialized_files).dropna()
    )
    assert {row.text[0] for row in materialized_df.collect()} == {"s", "Q", "L"}


def test_one_edit_join_does_not_shuffle_similar_keys_once_per_character(spark, plan_of):
    # Left and right keys differ in their last two characters; only two pairs differ in just one.
    ids_df = spark.range(10_000)
    left_df, right_df = (
        ids_df.selectExpr(
            f"format_string('41KR%011d%s', id, {suffix_expr}) as stt", "1 as day"
        )
        for suffix_expr in ("'00'", "if(id < 2, '0y', 'xy')")
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        pairs_df = join_one_edit_apart(left_df, right_df, "stt", ["day"])
        actual = collect_sorted_rows(
            pairs_df.selectExpr("left.stt as a", "right.stt as b")
        )
    assert actual == [(f"41KR{n:011}00", f"41KR{n:011}0y") for n in range(2)]
    assert "Generate" not in count_plan_operators(plan_of(pairs_df))
    # Besides the four matched keys, 36 have an id with one nonzero digit, so they share a variant.
    assert spark.read.parquet(*pairs_df.inputFiles()).count() == 4 + 36


def test_small_upsert_does_not_shuffle_ledger(spark, small_dir, plan_of):
    dataset = Dataset(spark, small_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        operators = count_plan_operators(
            plan_of(upsert(dataset.ledger(), dataset.staged(2), "seq"))
        )
    assert (
        operators["BroadcastHashJoin"] == 1
        and not operators["Exchange"]
        and not operators["Sort"]
    )


def test_small_upsert_does_not_rewrite_stored_ledger(spark, small_dir, plan_of):
    ledger_df = JOBS["upsert_ledger"](spark, small_dir)
    assert any(
        file.endswith("/receipt_ledger.parquet") for file in ledger_df.inputFiles()
    )
    assert "Exchange" not in count_plan_operators(plan_of(ledger_df))


def test_prefilter_avoids_shuffle_when_keys_exceed_broadcast_limit(spark):
    df = spark.range(0, 200_000, 1, 5).withColumn("task", F.spark_partition_id())
    keys_df = spark.range(0, 200_000, 10)
    with settings(spark, NO_BROADCAST_SETTINGS | {BROADCAST_CONFIG_KEY: "40000"}):
        filtered_pdf = (
            prefilter_by_keys(df, keys_df)
            .withColumn("still", F.spark_partition_id())
            .toPandas()
        )
    assert (filtered_pdf.id % 10 == 0).sum() == 20_000 and len(filtered_pdf) < 25_000
    assert (filtered_pdf.task == filtered_pdf.still).all()
