"""ML jobs: train and evaluate both classifiers, save a model, and run batch inference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay.learning import metrics
from tradeassay.learning.classifiers import CLASSIFIERS, FOREST_ROWS
from tradeassay.learning.features import FeatureBuilder
from tradeassay.learning.serving import FraudModel
from tradeassay.learning.splits import FOLDS, TEST_FOLD, Folds, class_balance, labels_of
from tradeassay.learning.validation import fold_scores, held_out_predictions, run_trials
from tradeassay.operators.lookup import split_by_bloom_filter
from tradeassay.operators.staging import run_concurrently
from tradeassay.plans.loading import validate_deliveries
from tradeassay.plans.scoring import get_current_ledger, get_scored_or_raw_ledger
from tradeassay.reports.distributions import DistanceBins, build_distance_histogram
from tradeassay.reports.scatter import get_scatter_columns
from tradeassay.scoring.outliers import (
    WIDE_FEATURES,
    OutlierModel,
    with_derived_features,
)
from tradeassay.sinks.store import Store
from tradeassay.sources.deliveries import get_delivered_transactions, get_valid_lines
from tradeassay.sources.inputs import Inputs

WIDE_PRICE_AXIS_LIMIT_PCT = 200


def run_training(
    inputs: Inputs,
    store: Store,
    cross_validate: bool = True,
    forest_rows: int = FOREST_ROWS,
) -> dict[str, DataFrame]:
    """Train both classifiers on the same split and store their metrics and explanations.

    A scored ledger provides fifteen features and a raw ledger nine. Cross-validation trains each
    classifier four more times; without it ``cv_f1`` is omitted. Each random forest is trained on
    about ``forest_rows`` rows, or on all training rows if 0; every row is scored either way.
    """
    ledger = get_scored_or_raw_ledger(inputs, store)
    feature_builder, folds = run_concurrently(
        store.spark, lambda: FeatureBuilder(ledger), lambda: Folds(labels_of(ledger))
    )
    examples = store.table("training_examples").replace(
        feature_builder.examples(ledger, folds)
    )

    trials = run_trials(
        examples, range(FOLDS) if cross_validate else [TEST_FOLD], forest_rows
    )
    test_trials = {name: trials[name, TEST_FOLD] for name in CLASSIFIERS}
    logistic = test_trials["logistic"].model
    forest = test_trials["forest"].model
    test_predictions = held_out_predictions(test_trials.values())
    confusion_counts = metrics.confusion_counts(test_predictions, ["model"])
    builders = {
        "class_balance": lambda: class_balance(ledger),
        "confusion_matrices": lambda: confusion_counts,
        "class_reports": lambda: metrics.class_report(confusion_counts, ["model"]),
        "roc_points": lambda: metrics.roc_points(test_predictions, ["model"]),
        "logistic_coefficients": lambda: logistic.explain(store.spark),
        "forest_importances": lambda: forest.explain(store.spark),
        "fraud_probabilities": lambda: forest.predict(examples).select(
            "transaction_id", "label", "split", "probability", "prediction"
        ),
    }
    if cross_validate:
        builders["cross_validation"] = lambda: fold_scores(trials.values())
    reports = store.replace_tables(builders) | _store_outliers(
        ledger, feature_builder.outliers, store
    )
    summary = store.table("model_metrics").replace(
        _build_model_metrics(examples, reports)
    )
    return {**reports, "model_metrics": summary}


def run_outlier_report(inputs: Inputs, store: Store) -> dict[str, DataFrame]:
    """Store the six-feature outlier histogram, scatter and count without training classifiers."""
    ledger = get_current_ledger(inputs, store)
    model = OutlierModel.fit(with_derived_features(ledger), WIDE_FEATURES)
    return _store_outliers(ledger, model, store)


def _store_outliers(
    ledger: DataFrame, model: OutlierModel, store: Store
) -> dict[str, DataFrame]:
    scored = model.score(with_derived_features(ledger))
    bins = DistanceBins.over(scored)
    columns = (
        "transaction_id",
        "distance",
        "is_outlier",
        bins.bin_no().alias("bin_no"),
    )
    points = scored.select(
        *columns, *get_scatter_columns(WIDE_PRICE_AXIS_LIMIT_PCT, missing_value=0.0)
    )
    points = store.table("training_scatter").replace(points)
    n_txns = F.count("*")
    n_outliers = F.count_if("is_outlier")
    counts = points.agg(
        n_txns.alias("n_txns"),
        n_outliers.alias("n_outliers"),
        F.try_divide(100 * n_outliers, n_txns).alias("outlier_pct"),
        F.lit(model.threshold).alias("threshold"),
    )
    builders = {
        "training_histogram": lambda: build_distance_histogram(points),
        "outlier_count": lambda: counts,
    }
    return {"training_scatter": points, **store.replace_tables(builders)}


def _build_model_metrics(
    examples: DataFrame, reports: dict[str, DataFrame]
) -> DataFrame:
    n_train = examples.filter("split = 'train'").agg(F.count("*")).scalar()
    confusion_counts = reports["confusion_matrices"]
    with_split_sizes = confusion_counts.select(
        "model",
        n_train.alias("n_train"),
        F.expr("tp + fp + tn + fn AS n_test"),
        *confusion_counts.drop("model").columns,
    )
    auc_scores = metrics.roc_auc(reports["roc_points"], ["model"])
    summary = metrics.with_measures(with_split_sizes).join(auc_scores, "model")
    if "cross_validation" in reports:
        cv_scores = (
            reports["cross_validation"]
            .groupBy("model")
            .agg(F.max("mean_f1").alias("cv_f1"))
        )
        return summary.join(cv_scores, "model")
    return summary


def run_model_saving(inputs: Inputs, store: Store) -> dict[str, DataFrame]:
    """Train the nine-feature forest on the full ledger and save it with its category codes."""
    model = FraudModel.fit(get_current_ledger(inputs, store))
    model.save(store)
    return {"category_codes": model.codes.table}


def run_prediction(
    inputs: Inputs, store: Store, csv_path: str | None = None
) -> dict[str, DataFrame]:
    """Store the saved model's predictions for delivered transactions not yet in the ledger."""
    model, validated_lines = run_concurrently(
        store.spark,
        lambda: FraudModel.load(store),
        lambda: validate_deliveries(inputs, csv_path),
    )
    # Few existing ids are redelivered, so prefilter the ledger to reduce the shuffle and sort.
    candidates, _ = split_by_bloom_filter(
        get_current_ledger(inputs, store),
        get_valid_lines(validated_lines),
        "transaction_id",
    )
    new_txns = get_delivered_transactions(validated_lines).join(
        candidates, "transaction_id", "left_anti"
    )
    predictions = model.predict(new_txns).select(
        "transaction_id", "label", "probability", "prediction"
    )
    return store.replace_tables({"predictions": lambda: predictions})
