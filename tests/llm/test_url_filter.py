"""Tests for URL rule matching against a brute-force reference. The URLs are synthetic."""

from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import functions as F

from tallyline.llm import jobs
from tallyline.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, sort_rows, collect_sorted_rows, settings

PAGE_SCHEMA = "page_id bigint, url string"


def test_longest_match_wins_among_overlapping_rules(spark):
    rng = Random(1)

    def generate_host_and_path(max_labels: int) -> tuple[str, str]:
        labels = rng.choices(["a", "ab", "a-b", "b", "é"], k=rng.randint(1, max_labels))
        return ".".join(labels), "".join(
            rng.choices(["/", "/x", "/xy"], k=rng.randrange(4))
        )

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    urls = [
        generate_host_and_path(4) if n % 3 else ("a.b.a", generate_host_and_path(1)[1])
        for n in range(4000)
    ]
    expected = []
    for n, (host, path) in enumerate(urls):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]),
            default=None,
        )
        expected.append(
            (n, best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (n, None, "unlisted")
        )
    pages_df = create_df(
        spark, [(n, f"http://{h}{p}?q") for n, (h, p) in enumerate(urls)], PAGE_SCHEMA
    )
    result_df = apply_url_rules(
        pages_df, create_df(spark, rules, RULE_SCHEMA), default="unlisted"
    )
    assert collect_sorted_rows(
        result_df.select("page_id", "rule", "verdict")
    ) == sort_rows(expected)


def test_handles_edge_case_urls_and_rules(spark):
    edge_case_rules = [(None, "/", "block"), ("IO", None, "block")]
    rules_df = create_df(spark, [*jobs.URL_RULES, *edge_case_rules], RULE_SCHEMA)
    long_path = "/en/" + "x" * 1_000_000
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/a", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.NET/en/?a#b",
            "www.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?u=http://a.io/", "example.net", "", None, "allow"),
        ("://É.io", "É.io", "", "io", "block"),
        ("http://me@a.net.:80/", "me@a.net.:80", "/", None, "allow"),
        (
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, [(None, row[0]) for row in expected], PAGE_SCHEMA), "rule"
    )
    result_df = apply_url_rules(pages_df, rules_df)
    assert collect_sorted_rows(
        result_df.select("url", "host", "path", "rule", "verdict")
    ) == sort_rows(expected)
    assert result_df.columns == [*pages_df.columns, "host", "path", "verdict"]
    bare_hosts_df = apply_url_rules(
        pages_df.where("url like '%@%'"), rules_df, bare_hosts=True
    )
    assert collect_sorted_rows(bare_hosts_df.select("host", "verdict", "key")) == [
        ("a.net", "block", "extra")
    ]
    assert apply_url_rules(create_df(spark, [], PAGE_SCHEMA), rules_df).isEmpty()
    assert (
        apply_url_rules(pages_df, create_df(spark, [], RULE_SCHEMA))
        .where("rule is null")
        .count()
        == 11
    )


def test_skewed_host_is_spread_across_partitions(spark):
    pages_df = spark.range(20_000).selectExpr("id", "'http://example.net/en/' as url")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = apply_url_rules(
            pages_df, create_df(spark, jobs.URL_RULES, RULE_SCHEMA)
        )
        result_pdf = result_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert result_pdf.rule.value_counts().to_dict() == {"example.net/en/": 20_000}
    assert result_pdf.task.value_counts(normalize=True).max() < 0.3


def test_job_matches_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/pages.parquet").create_view("pages")
    expected = connection.sql(
        Path(jobs.__file__).with_name("url_verdicts.sql").read_text()
    )
    result_df = jobs.url_verdicts(spark, medium_dir)
    assert (result_df.columns, collect_sorted_rows(result_df)) == (
        expected.columns,
        sort_rows(expected.fetchall()),
    )
