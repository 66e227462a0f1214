"""Tests for model holdout accuracy against simple baselines, data leakage and edge cases."""

from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyline.catalog import JOBS, expected_sql
from tallyline.plans.learning import jobs
from tallyline.plans.learning.corrections import score_correction_risk
from tallyline.plans.learning.forecast import forecast_clients
from tallyline.plans.learning.repairs import estimate_amounts, suggest_types
from tallyline.plans.learning.segments import FEATURES
from tallyline.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    create_df,
    query,
    make_receipt,
    collect_sorted_rows,
    write_tables,
)

TRAIN_UNTIL = datetime(2024, 5, 15)
MODEL_JOB_NAMES = [
    name for name, job in JOBS.items() if job.__module__ == jobs.__name__
]


def get_training_and_scored_lines(
    predictions_df, data_dir: str, valid_predicate: str, repair_predicate: str
):
    """Return the training lines and the test lines joined to their predictions.

    Also assert that the predictions cover exactly the test and repair lines.
    """
    lines = query(
        data_dir,
        f"""SELECT feed, line_id, client_code, client_type, amount::DOUBLE AS amount,
                CASE WHEN rejection IS NULL AND {valid_predicate}
                     THEN if(received_at < '{TRAIN_UNTIL}', 'train', 'test')
                     WHEN billed_at IS NOT NULL AND ({repair_predicate}) THEN 'repair' END AS role
            FROM ({expected_sql("inspected_lines")})""",
    ).df()
    expected_lines = lines[lines.role.isin(["test", "repair"])]
    scored = expected_lines.merge(
        predictions_df.toPandas(), how="outer", indicator=True, validate="1:1"
    )
    assert (scored["_merge"] == "both").all()
    return lines[lines.role == "train"], scored[scored.role == "test"]


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_suggested_types_match_or_beat_client_majority_class_baseline(
    spark, medium_dir
):
    predictions_df = jobs.suggest_missing_type(spark, medium_dir)
    train, test = get_training_and_scored_lines(
        predictions_df,
        medium_dir,
        "client_type IN ('C', 'V')",
        "missing_fields = ['client_type']",
    )
    debit_share = (train.client_type == "C").groupby(train.client_code).mean()
    baseline = np.where(test.client_code.map(debit_share).fillna(1) >= 0.5, "C", "V")
    assert test.p_debit.between(0, 1).all()
    assert ((test.p_debit >= 0.5) == (test.suggested_type == "C")).all()
    assert (test.suggested_type == test.client_type).mean() >= (
        baseline == test.client_type
    ).mean()


def test_estimated_amounts_beat_client_geometric_mean_baseline(spark, medium_dir):
    predictions_df = jobs.estimate_missing_amount(spark, medium_dir)
    repair_predicate = "missing_fields = ['amount'] OR rejection IS NULL AND zeroed"
    train, test = get_training_and_scored_lines(
        predictions_df, medium_dir, "amount > 0", repair_predicate
    )
    log_train = np.log(train.amount)
    log_actual = np.log(test.amount)
    baseline = test.client_code.map(log_train.groupby(train.client_code).mean()).fillna(
        log_train.mean()
    )
    assert (np.log(test.estimate) - log_actual).abs().mean() < (
        baseline - log_actual
    ).abs().mean()


def test_correction_risk_auc_beats_client_override_rate_baseline(spark, medium_dir):
    receipts = query(
        medium_dir,
        f"""SELECT stt, client_code, date < '2024-03-01' AS early,
                stt IN (SELECT stt FROM staged_override) AS overridden
            FROM ({expected_sql("current_rows")}) WHERE feed = 1""",
    ).df()
    train = receipts[receipts.early]
    predictions = jobs.predict_correction_risk(spark, medium_dir).toPandas()
    test = receipts[~receipts.early].merge(predictions, validate="1:1")
    assert len(test) == len(predictions) == (~receipts.early).sum()
    override_rates = train.groupby("client_code").overridden.mean()
    baseline = test.client_code.map(override_rates).fillna(train.overridden.mean())
    assert test.risk.between(0, 1).all()
    labels = test.overridden
    assert compute_roc_auc(labels, test.risk) > compute_roc_auc(labels, baseline)


def test_forecasts_beat_weekly_seasonal_naive_baseline(spark, medium_dir):
    summary = query(medium_dir, expected_sql("billing_summary")).fetchall()
    daily_metrics = {row[:2]: row[2:] for row in summary}
    start_date = date(2024, 1, 18)
    active_clients = {
        client
        for day, client in daily_metrics
        if start_date - timedelta(28) <= day < start_date
    }
    rows = collect_sorted_rows(jobs.forecast_client_billing(spark, medium_dir))
    assert_same_rows(
        (row[:2] for row in rows),
        ((c, start_date + timedelta(n)) for c in active_clients for n in range(14)),
    )

    def get_lagged_metrics(lag_fn):
        return np.array(
            [
                daily_metrics.get((day - lag_fn(day), c), (0, 0, 0))
                for c, day, *_ in rows
            ]
        )

    def compute_errors(predicted):
        count_errors = (np.log1p(predicted[:, 0]) - np.log1p(actual[:, 0])) ** 2
        return np.array(
            [count_errors.sum(), *np.abs(predicted - actual)[:, 1:].sum(axis=0)]
        )

    actual = get_lagged_metrics(lambda day: timedelta(0))
    baseline = get_lagged_metrics(
        lambda day: timedelta(weeks=(day - start_date).days // 7 + 1)
    )
    assert (np.array([row[5:] for row in rows]) == actual).all()
    assert (
        compute_errors(np.array([row[2:5] for row in rows])) < compute_errors(baseline)
    ).all()


def test_forecast_is_robust_to_single_day_backlog_spike(spark):
    start_date = date(2025, 4, 1)
    days = [str(start_date - timedelta(n)) for n in range(1, 85)]
    ledger = [
        make_receipt(f"{day} {n}", day, "K", "C", 100)
        for day in days
        for n in range(10)
    ]
    ledger += [make_receipt(f"backlog {n}", days[9], "K", "V", 7) for n in range(2000)]
    for row in forecast_clients(create_df(spark, ledger), start_date, 7).collect():
        metrics = (row.forecast_count, row.forecast_debit, row.forecast_credit)
        assert metrics == pytest.approx((10, 1000, 0), rel=0.1)


def test_new_client_forecast_tracks_initial_volume_despite_outlier_date(spark):
    days = ("2025-03-30", "2025-03-31")
    ledger = [
        make_receipt(f"{c}{d}{n}", d, c, "C", 1)
        for c in "AB"
        for d in days
        for n in range(1000)
    ]
    ledger.append(make_receipt("stray", "1970-01-01", "B", "C", 1))
    forecasts = forecast_clients(
        create_df(spark, ledger), date(2025, 4, 1), 7
    ).toPandas()
    assert forecasts.forecast_count.between(400, 1200).all()


def test_old_receipts_contribute_to_forecast(spark):
    start_date = date(2025, 4, 1)
    recent = [
        make_receipt(f"{n}", str(start_date - timedelta(n)), "K", "C", 1)
        for n in range(1, 80)
    ]
    old = [
        make_receipt(f"old {n}", str(start_date - timedelta(90 + n % 9)), "K", "C", 1)
        for n in range(900)
    ]
    total_without_old, total_with_old = (
        forecast_clients(create_df(spark, ledger), start_date, 7)
        .toPandas()
        .forecast_count.sum()
        for ledger in (recent, recent + old)
    )
    assert total_with_old > 1.5 * total_without_old


def test_segments_are_compact_and_assign_clients_to_nearest_centroid(spark, medium_dir):
    segments_df = jobs.segment_clients(spark, medium_dir)
    features_sql = """
        SELECT client_code, ln(count(*)), avg(ln(1 + abs(amount))), avg((client_type = 'C')::INT),
            avg((isodow(date) > 5)::INT)
        FROM receipt_ledger GROUP BY client_code HAVING count(*) >= 10"""
    assert_same_rows(
        collect_sorted_rows(segments_df.drop("segment")),
        query(medium_dir, features_sql).fetchall(),
    )

    clients = segments_df.toPandas()
    points, segments = clients[list(FEATURES)].to_numpy(), clients.segment.to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.6 * (points**2).sum()


def test_flags_only_days_with_injected_anomalies(spark, tmp_path):
    rng, ledger = Random(6), []
    # Synthetic anomalies: a Sunday spike, a Wednesday drop, and an amount in the wrong unit.
    anomalous_counts = {date(2025, 2, 2): 60, date(2025, 2, 12): 2}
    for day in (date(2025, 1, 1) + timedelta(n) for n in range(90)):
        normal_count = rng.randint(3, 6) if day.weekday() == 6 else rng.randint(50, 70)
        for n in range(anomalous_counts.get(day, normal_count)):
            amount = rng.randint(800, 1200)
            ledger.append(
                make_receipt(f"{day} {n}", str(day), "K", "CCV"[n % 3], amount)
            )
    ledger.append(make_receipt("only one", "2025-01-05", "newcomer", "C", 10**9))
    wrong_unit_row = make_receipt(
        "2025-03-03 2", "2025-03-03", "K", "V", 100_000, seq=1, staged_at=TRAIN_UNTIL
    )
    data_dir = write_tables(
        tmp_path, receipt_ledger=ledger, staged_override=[wrong_unit_row]
    )

    flagged = jobs.detect_unusual_billing_days(spark, data_dir).collect()
    assert {str(row.date): row.unusual_figures for row in flagged} == {
        "2025-02-02": ["stt_count"],
        "2025-02-12": ["stt_count"],
        "2025-03-03": ["credit"],
    }


@pytest.mark.parametrize(
    ("model", "field", "changed"),
    [
        (suggest_types, "client_type", "translate(client_type, 'CV', 'VC')"),
        (estimate_amounts, "amount", "amount * 9"),
    ],
)
def test_holdout_labels_do_not_leak_into_imputed_values(
    spark, awkward_dir, model, field, changed
):
    cutoff = datetime(2024, 3, 20)
    lines_df = Dataset(spark, awkward_dir).inspected_lines()
    perturbed_df = lines_df.withColumn(
        field, F.expr(f"if(received_at < '{cutoff}', {field}, {changed})")
    )
    assert_same_rows(
        collect_sorted_rows(model(perturbed_df, cutoff)),
        collect_sorted_rows(model(lines_df, cutoff)),
    )


def test_overrides_of_scored_receipts_do_not_leak_into_risk_scores(spark, small_dir):
    staged_df = Dataset(spark, small_dir).staged()
    risks = collect_sorted_rows(
        score_correction_risk(staged_df, date(2024, 3, 1)).select("stt", "risk")
    )
    filtered_df = staged_df.where(
        (F.col("feed") == 1) | ~F.col("stt").isin([stt for stt, _ in risks])
    )
    filtered_risks = collect_sorted_rows(
        score_correction_risk(filtered_df, date(2024, 3, 1)).select("stt", "risk")
    )
    assert_same_rows(filtered_risks, risks)


def test_future_receipts_do_not_leak_into_forecasts(spark, small_dir):
    ledger_df = Dataset(spark, small_dir).ledger()
    start_date = date(2024, 1, 18)
    full_ledger_forecasts, history_only_forecasts = (
        [
            row[:5]
            for row in collect_sorted_rows(
                forecast_clients(receipts_df, start_date, 14)
            )
        ]
        for receipts_df in (ledger_df, ledger_df.where(F.col("date") < start_date))
    )
    assert_same_rows(full_ledger_forecasts, history_only_forecasts)


@pytest.mark.parametrize("name", MODEL_JOB_NAMES)
@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_models_return_finite_values_on_edge_case_data(spark, name, data_dir):
    result = (
        JOBS[name](spark, data_dir).drop("expected_debit", "expected_credit").toPandas()
    )
    assert not result.isna().any(axis=None)
    assert np.isfinite(result.select_dtypes("number")).all(axis=None)
