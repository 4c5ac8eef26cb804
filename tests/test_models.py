"""Evaluate the models on holdout data and check for data leakage."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from ledgersift.plans import models, sql_parts
from ledgersift.session import configured
from tests.support import (
    LARGE_DATA_CONF,
    after,
    assert_results_equal,
    get_physical_plan,
    run_duckdb_query,
    make_txn,
    values,
)

KEY = ["transaction_id", "received_at"]
HOLDOUT_FILTER = "received_at >= DATE '2024-01-01'"
CUTOFF = datetime(2024, 1, 1)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = (labels == 1).sum()
    n_negative = (labels == 0).sum()
    return (scores.rank()[labels == 1].mean() - (n_positive + 1) / 2) / n_negative


def join_labels_and_rule_scores(predictions, data_dir):
    columns = "transaction_id, received_at, is_fraud AS label, prior_score"
    labels_pdf = run_duckdb_query(
        data_dir, f"SELECT DISTINCT {columns} FROM {sql_parts.SCORED}"
    ).to_pandas()
    return predictions.to_pandas().merge(
        labels_pdf[labels_pdf["label"].isin([0, 1])], on=KEY
    )


def test_fraud_model_outperforms_rule_score_and_is_calibrated(
    spark, sample_dir, tmp_path
):
    predictions = models.fraud_probability_model(
        spark, sample_dir, str(tmp_path)
    ).toArrow()
    assert (tmp_path / "fraud_model" / "metadata").is_dir()
    labeled_pdf = join_labels_and_rule_scores(predictions, sample_dir)
    baseline_auc = compute_roc_auc(labeled_pdf["prior_score"], labeled_pdf["label"])
    assert (
        compute_roc_auc(labeled_pdf["fraud_probability"], labeled_pdf["label"])
        > baseline_auc + 0.03
    )
    assert (
        0.5 < labeled_pdf["fraud_probability"].mean() / labeled_pdf["label"].mean() < 2
    )


def test_fraud_scores_ignore_future_rows_and_holdout_labels(spark, odd_dir, folder_of):
    def get_scores_by_key(data_dir):
        rows = values(
            models.fraud_probability_model(spark, data_dir), *KEY, "fraud_probability"
        )
        assert len({row[:2] for row in rows}) == len(rows)
        return {row[:2]: row[2] for row in rows}

    full_scores = get_scores_by_key(odd_dir)
    assert full_scores.keys() == set(
        values(
            run_duckdb_query(odd_dir, f"FROM bank_txns WHERE {HOLDOUT_FILTER}"), *KEY
        )
    )
    assert all(0 <= probability <= 1 for probability in full_scores.values())
    relabel_sql = f"SELECT * REPLACE (if({HOLDOUT_FILTER}, 1, is_fraud) AS is_fraud) FROM bank_txns"
    subset = run_duckdb_query(
        odd_dir, f"{relabel_sql} WHERE received_at < DATE '2024-03-01'"
    )
    subset_scores = get_scores_by_key(folder_of(subset.to_pylist()))
    assert subset_scores and subset_scores == pytest.approx(
        {key: full_scores[key] for key in subset_scores}, abs=1e-6
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_fitted_weights_minimize_loss(spark, request, data):
    data_dir = request.getfixturevalue(data)
    terms, n_rows, odds_ratios = zip(*values(models.risk_weight_fit(spark, data_dir)))
    features_sql = (
        f"SELECT *, true AS intercept, spike_flag AS spike FROM {sql_parts.SCORED}"
    )
    labeled_pdf = run_duckdb_query(
        data_dir, f"FROM ({features_sql}) WHERE is_fraud IN (0, 1)"
    ).to_pandas()
    design_matrix = labeled_pdf[list(terms)].to_numpy(float)
    weights = np.log(odds_ratios)
    residuals = 1 / (1 + np.exp(-design_matrix @ weights)) - labeled_pdf[
        "is_fraud"
    ].to_numpy(float)
    gradient = design_matrix.T @ residuals + weights * (np.array(terms) != "intercept")
    assert len(terms) == 6 and list(n_rows) == list(design_matrix.sum(axis=0))
    assert np.abs(gradient).max() < 1e-6


def test_weight_fit_requires_both_classes(spark, folder_of):
    assert models.risk_weight_fit(
        spark, folder_of([make_txn(1), make_txn(2, is_fraud=2)])
    ).isEmpty()


def test_segmentation_converges_to_compact_clusters(spark, sample_dir):
    customers_pdf = models.customer_segments(spark, sample_dir).toArrow().to_pandas()
    features = customers_pdf[
        ["n_rows", "avg_amount", "avg_credit_score", "unique_merchants"]
    ].astype(float)
    features[["n_rows", "avg_amount"]] = np.log(features[["n_rows", "avg_amount"]])
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    assignments = customers_pdf["segment"]
    assert set(assignments) == set(range(5))
    centroids = np.array(
        [points[assignments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == assignments).mean() >= 0.95
    assert ((points - centroids[assignments]) ** 2).sum() <= (points**2).sum() / 2


def test_identical_customers_share_a_segment(spark, folder_of):
    rows = [make_txn(k, customer_id=k, merchant_category=None) for k in range(3)] + [
        make_txn(9, -5)
    ]
    actual = values(
        models.customer_segments(spark, folder_of(rows)).drop("customer_id")
    )
    assert actual == [(1, 100.0, 700.0, 0, 0)] * 3


def test_each_anomaly_type_ranks_highest_on_its_score_component(spark, folder_of):
    rng = Random(0)
    normal_rows = [
        make_txn(
            k,
            10 ** (1 + k % 4) + rng.randrange(5),
            after(hours=6 * k),
            customer_id=k % 4,
        )
        for k in range(200)
    ]
    anomalies = {
        "amount_surprise": make_txn(901, 10_000, after(days=60), customer_id=0),
        "habit_surprise": make_txn(
            902, 100, after(days=60), customer_id=1, state="Far", device_id=9
        ),
        "pace_surprise": make_txn(903, 1000, after(hours=12, seconds=5), customer_id=2),
    }
    scores = models.transaction_anomaly_scores(
        spark, folder_of([*normal_rows, *anomalies.values()])
    ).toArrow()
    for score_column, row in anomalies.items():
        assert (
            values(scores, score_column, "transaction_id")[-1][1]
            == row["transaction_id"]
        )
    top_scores = values(scores, "anomaly_score", "transaction_id")[-3:]
    assert {txn_id for _, txn_id in top_scores} == {901, 902, 903}


def test_anomaly_scores_detect_fraud_without_labels(spark, sample_dir):
    scores = models.transaction_anomaly_scores(spark, sample_dir).toArrow()
    labeled_pdf = join_labels_and_rule_scores(scores, sample_dir)
    assert compute_roc_auc(labeled_pdf["anomaly_score"], labeled_pdf["label"]) > 0.65


def test_every_edge_case_record_gets_one_finite_anomaly_score(
    spark, odd_dir, as_if_huge
):
    scores = models.transaction_anomaly_scores(spark, odd_dir).toArrow()
    assert values(scores, *KEY) == values(
        run_duckdb_query(odd_dir, "SELECT DISTINCT * FROM bank_txns"), *KEY
    )
    assert all(
        math.isfinite(score) and score >= 0 for score in values(scores, "anomaly_score")
    )


def test_forecast_is_no_worse_than_weekday_mean_baseline(spark, sample_dir):
    successful_txns = run_duckdb_query(
        sample_dir, f"FROM bank_txns WHERE {sql_parts.SUCCESS}"
    )
    counts = Counter(values(successful_txns, "channel", "transaction_date"))
    recent_days = [date(2024, 2, 29) - timedelta(offset) for offset in range(28)]
    forecast_error = baseline_error = 0
    for channel, day, actual, forecast in values(
        models.daily_volume_forecast(spark, sample_dir)
    ):
        assert actual == counts[channel, day] and forecast >= 0
        baseline = (
            sum(
                counts[channel, past_day]
                for past_day in recent_days
                if past_day.weekday() == day.weekday()
            )
            / 4
        )
        forecast_error = forecast_error + abs(forecast - actual)
        baseline_error = baseline_error + abs(baseline - actual)
    assert 0 < forecast_error <= baseline_error


def test_forecast_captures_weekly_seasonality_without_leakage(spark, folder_of):
    monday_rows = [
        make_txn(k, at=datetime(2024, 2, 26) - timedelta(weeks=k)) for k in range(60)
    ]
    holdout_rows = [
        make_txn(100 + k, at=datetime(2024, 3, 5), channel=c)
        for k, c in enumerate(["Web", "New"])
    ]
    result = values(
        models.daily_volume_forecast(spark, folder_of(monday_rows + holdout_rows))
    )
    days = [date(2024, 3, day_of_month) for day_of_month in range(1, 32)]
    assert result == [
        ("Web", day, int(day.day == 5), float(day.weekday() == 0)) for day in days
    ]


def test_category_prediction_outperforms_majority_class_baseline(spark, sample_dir):
    predictions = models.merchant_category_prediction(spark, sample_dir).toArrow()
    holdout_sql = f"SELECT DISTINCT * FROM bank_txns WHERE {HOLDOUT_FILTER} AND narration IS NOT NULL"
    assert values(predictions, *KEY) == values(
        run_duckdb_query(sample_dir, holdout_sql), *KEY
    )
    labeled_pdf = predictions.to_pandas().dropna(subset="known_category")
    baseline_accuracy = labeled_pdf["known_category"].value_counts(normalize=True).max()
    assert (
        labeled_pdf["known_category"] == labeled_pdf["predicted_category"]
    ).mean() > baseline_accuracy + 0.25


def test_skew_join_on_frequent_words_preserves_predictions(spark, small_dir):
    baseline_df = models.merchant_category_prediction(spark, small_dir)
    with configured(spark, LARGE_DATA_CONF):
        skew_join_df = models.merchant_category_prediction(spark, small_dir)
        assert "LeftAnti" in get_physical_plan(skew_join_df)
        assert_results_equal(skew_join_df, baseline_df)


def test_edge_case_narrations_get_a_category_seen_in_training(spark, folder_of):
    training_examples = (
        [("bread", "Food")] * 3 + [("бензин", " fuel ")] * 2 + [("rent", None)]
    )
    expected = {"": "FOOD", "rent": "FOOD", "x " * 10_000 + "Бензин": "FUEL"}
    rows = [
        make_txn(
            k, at=CUTOFF - timedelta(1), narration=text, merchant_category=category
        )
        for k, (text, category) in enumerate(training_examples)
    ]
    rows += [
        make_txn(10 + k, at=CUTOFF, narration=text) for k, text in enumerate(expected)
    ]
    predictions_df = models.merchant_category_prediction(spark, folder_of(rows))
    assert [row[-1] for row in values(predictions_df)] == list(expected.values())
