"""Tests for toxicity scoring. The insults and threats are synthetic test data."""

import zlib
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyline.llm import abuse_grammar as grammar
from tallyline.llm.jobs import read_table, train_toxicity_model, toxicity_scores
from tallyline.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import (
    NO_BROADCAST_SETTINGS,
    create_df,
    collect_sorted_rows,
    settings,
)

LABELLED_SCHEMA = "text string, toxic int"

CLAUSE_WEIGHTS = {
    "The weather is fine.": 0,
    "What an idiot.": 1,
    "You are an IDIOT!": grammar.TARGETED_WEIGHT,
    "You stupid clown": 2 * grammar.TARGETED_WEIGHT,
    "You aren’t an idiot.": grammar.TARGETED_WEIGHT * grammar.NEGATED_WEIGHT,
    "Not a fool, but a moron": grammar.NEGATED_WEIGHT + 1,
    "It is not. Idiots everywhere.": 1,
    "The article said the mayor is an idiot.": grammar.REPORTED_SPEECH_WEIGHT,
    'The word "idiot" is rude': grammar.REPORTED_SPEECH_WEIGHT,
    '"Go away." What a moron': 1,
    "I will kill you.": grammar.STATED_INTENT_WEIGHT * grammar.TARGETED_WEIGHT,
    "I'll hurt you": grammar.STATED_INTENT_WEIGHT * grammar.TARGETED_WEIGHT,
    "I will never hurt you.": grammar.STATED_INTENT_WEIGHT
    * grammar.TARGETED_WEIGHT
    * grammar.NEGATED_WEIGHT,
    "We will kill the process.": 0,
    "We will kill.\nYou may stay.": 0,
}


def test_clause_weights_depend_on_context():
    texts = pa.array(list(CLAUSE_WEIGHTS))
    scores = grammar.score_clauses(
        texts, grammar.Lexicon({}), grammar.build_clause_grammar()
    )
    assert dict(zip(CLAUSE_WEIGHTS, scores["total_weight"])) == pytest.approx(
        CLAUSE_WEIGHTS
    )


def test_composed_transducer_matches_sequential_application():
    steps = [
        grammar.insults,
        grammar.threats,
        grammar.targets,
        grammar.negations,
        grammar.reports,
    ]
    steps, composed, rng = (
        [factory() for factory in steps],
        grammar.build_clause_grammar(),
        Random(1),
    )

    def apply_transducer(transducer, symbols, weight):
        paths = [(0, [], weight)]
        for symbol in symbols:
            paths = [
                (next_state, [*emitted, output_symbol], path_weight * arc_weight)
                for state, emitted, path_weight in paths
                for next_state, output_symbol, arc_weight in transducer.arcs[state][
                    symbol
                ]
            ]
        return [
            (emitted, path_weight * transducer.final[state])
            for state, emitted, path_weight in paths
        ]

    for _ in range(300):
        clause = rng.choices(range(grammar.Symbol.END), k=rng.randrange(12))
        hypotheses = [(clause, 1.0)]
        for step in steps:
            hypotheses = [
                output
                for hypothesis in hypotheses
                for output in apply_transducer(step, *hypothesis)
            ]
        total = composed.total_weight(clause, [1.0] * len(clause), grammar.Symbol.HIT)
        assert total == pytest.approx(sum(weight for _, weight in hypotheses))


def test_scoring_and_filtering_handle_edge_cases(spark):
    long_text = (
        generate_prose(Random(1), 70_000) + " I will kill you, you stupid clown."
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "You idiot."),
        (3, "Fine."),
        (3, "Fine."),
        (4, long_text),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "score", "predicted"
    )
    scored_df = score_toxicity(docs_df)
    expected = [(1, 0), (2, 0), (3, 0), (3, 0), (4, 1), (None, 1)]
    assert collect_sorted_rows(scored_df.select("doc_id", "predicted")) == expected
    assert scored_df.where("score between 0 and 1 and row = 'extra'").count() == len(
        rows
    )
    filtered_df = drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df.select("doc_id", "score")) == [
        (n, "extra") for n in (1, 2, 3, 3)
    ]
    assert score_toxicity(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("rows", [[], [("a", 0), (None, 1), ("b", None)], [("a", 1)]])
def test_fit_returns_default_model_when_a_class_is_missing(spark, rows):
    assert fit_toxicity(create_df(spark, rows, LABELLED_SCHEMA)) == ToxicityModel()


def test_fit_learns_insult_stems_without_overfitting_to_duplicates(spark):
    rng = Random(2)

    def make_text(*inserted_words: str) -> str:
        return " ".join([*words(rng, 30), *inserted_words, *words(rng, 30)])

    rows = [(make_text(), 0) for _ in range(600)]
    rows += [(make_text("gronk" + suffix), 1) for suffix in ("a", "es", "ish", "o") * 6]
    rows += [(make_text("gronka", "near", "quibbleton", "town"), 1)] * 30
    model = fit_toxicity(create_df(spark, rows, LABELLED_SCHEMA))
    assert "gronk*" in model.insults and "quibbleton" not in model.insults
    test_df = create_documents_df(
        spark, [(1, make_text("gronkified")), (2, make_text("quibbleton"))]
    )
    assert collect_sorted_rows(
        score_toxicity(test_df, model).select("doc_id", "predicted")
    ) == [(1, 1), (2, 0)]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels_df = read_table(spark, medium_dir, "labels")
    held_out_pdf = (
        toxicity_scores(spark, medium_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert held_out_pdf.toxic.sum() > 3
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() > 0.97

    relabelled_pdf = labels_df.toPandas()
    is_held_out = relabelled_pdf.doc_id.map(
        lambda n: zlib.crc32(str(n).encode()) % 5 == 0
    )
    assert set(relabelled_pdf.doc_id[is_held_out]) == set(held_out_pdf.doc_id)
    relabelled_pdf.loc[is_held_out, "toxic"] = 1
    pq.write_table(pa.table(relabelled_pdf), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    with settings(spark, NO_BROADCAST_SETTINGS):
        retrained_model = train_toxicity_model(spark, str(tmp_path))
    assert retrained_model == train_toxicity_model(spark, medium_dir)
