"""Tests for the corpus pipeline on documents with injected defects. The toxic text is synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyline.cli import run_job_command
from tallyline.storage import materialize
from tests.llm.corpus import (
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.spaces import (
    assert_fitted_on_all,
    generate_short_texts,
    capture_fitted_spaces,
)
from tests.support import create_df, sort_rows, collect_sorted_rows

CLEAN, PASSAGE, ITEM, *OWN = (generate_prose(Random(n), 8) for n in range(9))
LONG_TEXT = generate_prose(Random(10), 8000)

ROWS = [
    (1, CLEAN),
    (1, CLEAN),
    (2, f"{OWN[0]} You stupid idiot, I will hurt you."),
    (3, CLEAN.replace(" ", "\n")),
    (4, f"{OWN[1]} {PASSAGE}"),
    (5, f"{PASSAGE} {OWN[2]}"),
    (6, PASSAGE),
    (7, f"{OWN[3]} {ITEM} {OWN[4]}"),
    (8, None),
    (9, ""),
    (10, LONG_TEXT),
    (None, OWN[5]),
]


def write_data_folder(spark, folder, rows: list[tuple]) -> str:
    tables = {
        "documents": create_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("bigint")
        ),
        "labels": create_df(spark, [(1, None)], "doc_id bigint, toxic int"),
        "benchmark": create_df(spark, [(1, ITEM)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_removes_only_its_target_defects(spark, tmp_path):
    folder = write_data_folder(spark, tmp_path, ROWS)
    input_df = spark.read.parquet(f"{folder}/documents.parquet")
    docs_df = input_df = with_conflicting_columns(input_df, "score", "removed", "leaks")
    expected_ids = {
        "toxicity": [1, 1, 3, 4, 5, 6, 7, 8, 9, 10, None],
        "near_duplicates": [1, 4, 5, 6, 7, 8, 10, None],
        "repeated_passages": [1, 4, 5, 7, 8, 10, None],
        "decontamination": [1, 4, 5, 8, 10, None],
    }
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        assert collect_sorted_rows(docs_df.select("doc_id")) == sort_rows(
            (n,) for n in expected_ids[name]
        ), name

    texts = {n: dict(ROWS)[n] for n in expected_ids["decontamination"]} | {5: OWN[2]}
    expected = [(n, text, text and len(text), "extra") for n, text in texts.items()]
    assert collect_sorted_rows(
        docs_df.select("doc_id", "text", "n_chars", "removed")
    ) == sort_rows(expected)
    assert {row.doc_id for row in pack(spark, docs_df, folder).collect()} == set(texts)


def test_decontamination_fits_latent_space_on_all_input_documents(
    spark, tmp_path, monkeypatch
):
    item, texts = generate_short_texts()
    benchmark_df = create_df(spark, [(1, item)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    spaces = capture_fitted_spaces(monkeypatch)
    stage = dict(corpus_pipeline.STAGES)["decontamination"]
    clean_df = stage(
        spark, create_documents_df(spark, list(enumerate(texts))), str(tmp_path)
    )
    assert collect_sorted_rows(clean_df) == sort_rows(enumerate(texts[1:], 1))
    assert_fitted_on_all(*spaces, item, texts)


def test_decontamination_vocabulary_contains_only_observed_words(
    spark, tmp_path, monkeypatch
):
    benchmark_df = create_df(
        spark, [(1, "a b c d e f"), (2, "g")], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    spaces = capture_fitted_spaces(monkeypatch)
    stage = dict(corpus_pipeline.STAGES)["decontamination"]
    clean_df = stage(
        spark,
        create_documents_df(spark, [(1, "a b c d e f"), (2, "a y z")]),
        str(tmp_path),
    )
    assert collect_sorted_rows(clean_df) == [(2, "a y z")]
    assert [space.rows.max() for space in spaces] == [len("abcdefgyz")]


@pytest.mark.parametrize(("rows", "packed"), [(ROWS[:8], {1, 4, 5}), ([], set())])
def test_end_to_end_run_writes_sequences(spark, tmp_path, rows, packed):
    sequences_dir = tmp_path / "sequences"
    manifest_path = str(tmp_path / "listing")
    args = [
        "run",
        "--data",
        write_data_folder(spark, tmp_path, rows),
        "--output",
        manifest_path,
    ]
    args += ["--sequences-dir", str(sequences_dir)]
    run_job_command("pipeline", {"run": corpus_pipeline.run}, args, spark)
    chunks = spark.read.parquet(manifest_path).collect()
    assert {chunk.doc_id for chunk in chunks} == packed
    assert len(list(sequences_dir.glob("length=*"))) == len(
        {chunk.length for chunk in chunks}
    )
