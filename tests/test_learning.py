"""Tests for splits, classifiers and metrics against NumPy and on held-out synthetic ledger rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import compute_roc_auc, make_ledger_df, rows_of
from tradeassay.learning import queries
from tradeassay.learning.segments import evaluate_segments, evaluate_view
from tradeassay.learning.serving import FraudModel
from tradeassay.operators.staging import materialize
from tradeassay.plans import queries as jobs
from tradeassay.plans.scoring import store_scored_ledger
from tradeassay.plans.training import run_training
from tradeassay.scoring.pricing import with_price_score
from tradeassay.sources.inputs import Inputs
from tradeassay.streaming.queries import stream_model_scoring


@pytest.fixture(scope="module")
def ledger(spark):
    """Build a ledger in which every eighth trade is fraudulent and overpriced.

    Some rows have a null total value, payment method or label.
    """
    rng = np.random.default_rng(10)

    def make_trade(index: int) -> dict:
        is_fraud = index % 8 == 0
        return {
            "commodity": "Rare" if index < 20 else rng.choice(["Gold", "Gold", "Tin"]),
            "unit_price_usd": rng.normal(140 if is_fraud else 100, 8),
            "total_value_usd": rng.choice([None, -5.0, *rng.lognormal(10, 1, 8)]),
            "payment_method": rng.choice([None, "Wire"]),
            "is_fraud": 1 if is_fraud else rng.choice([0, 0, None]),
        }

    return materialize(make_ledger_df(spark, map(make_trade, range(803))))


def balanced_weights(labels: np.ndarray) -> np.ndarray:
    return len(labels) / 2 / np.bincount(labels)[labels]


def gradient_descent_fit(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit class-balanced, L2-regularised logistic regression; return intercept and coefficients."""
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    sample_weights = balanced_weights(labels)
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(20_000):
        errors = sample_weights * (
            1 / (1 + np.exp(-design_matrix @ coefficients)) - labels
        )
        coefficients -= (design_matrix.T @ errors + [0, *coefficients[1:]]) / len(
            labels
        )
    return coefficients


def test_model_fit_on_empty_data_is_saved_and_predicts_no_fraud(spark, ledger, store):
    FraudModel.fit(ledger.limit(0)).save(store)
    model = FraudModel.load(store)
    assert set(rows_of(model.predict(ledger), "probability", "prediction")) == {(0, 0)}
    assert set(rows_of(model.forest.explain(spark), "importance")) == {(0,)}


@pytest.mark.parametrize(
    "prepare", [with_price_score, lambda df: df], ids=["scored", "raw"]
)
def test_segments_with_sufficient_data_are_evaluated_on_20_percent_holdout(
    ledger, prepare
):
    metrics_by_commodity = {
        row.commodity: row for row in evaluate_segments(prepare(ledger)).collect()
    }
    assert tuple(metrics_by_commodity.pop("Rare")) == (
        "Rare",
        20,
        3,
        "insufficient",
        0,
        0,
        0,
        0,
        0,
        0,
    )
    assert set(metrics_by_commodity) == {"Gold", "Tin"}
    for row in metrics_by_commodity.values():
        assert row.n_test == round(row.n_fraud / 5) + round(
            (row.n_txns - row.n_fraud) / 5
        )
        assert row.status == "trained" and row.roc_auc > 95 and row.accuracy > 90


def test_view_is_evaluated_as_single_segment(ledger):
    (row,) = evaluate_view(with_price_score(ledger)).collect()
    assert row[:4] == (803, 101, "trained", 160) and row.roc_auc > 95


def test_reloaded_model_predicts_same_probabilities(spark, ledger, store):
    unseen_trades = (
        {"commodity": "Unseen", "unit_price_usd": price}
        for price in (150.0, 100.0, None)
    )
    unseen_df = make_ledger_df(spark, unseen_trades)
    model = FraudModel.fit(ledger)
    assert not FraudModel.is_saved(store)
    model.save(store)
    original_predictions, reloaded_predictions = (
        rows_of(
            fraud_model.predict(unseen_df),
            "transaction_id",
            "probability",
            "prediction",
        )
        for fraud_model in (model, FraudModel.load(store))
    )
    assert reloaded_predictions == original_predictions
    assert [prediction for *_, prediction in reloaded_predictions] == [1, 0, 0]


@pytest.mark.parametrize("query", [jobs.saved_model_scoring, stream_model_scoring])
def test_saved_model_detects_fraud_in_new_sample_transactions(spark, data_root, query):
    inputs = Inputs(spark, data_root / "sf0.01")
    new_predictions_df = query(spark, inputs.folder).join(
        inputs["ledger"], "transaction_id", "left_anti"
    )
    assert compute_roc_auc(new_predictions_df.toPandas()) >= 0.8


def test_scores_predict_fraud_in_large_sample_commodity_segments(spark, data_root):
    inputs = Inputs(spark, data_root / "sf0.1")
    price_counts_df = (
        inputs["ledger"]
        .groupBy("commodity")
        .agg(F.count_distinct("unit_price_usd").alias("n"))
    )
    segments_df = queries.filtered_model_metrics(spark, inputs.folder).join(
        price_counts_df, "commodity"
    )
    auc_rows = rows_of(segments_df.where("n_fraud >= 500 AND n > 1"), "roc_auc")
    assert auc_rows and min(auc_rows) >= (85,)
