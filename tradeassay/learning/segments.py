"""Evaluate how well the risk scores predict fraud within each segment of the ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay.functions.numeric import population_std
from tradeassay.functions.risk import fraud_label
from tradeassay.learning import metrics
from tradeassay.learning.classifiers import with_prediction
from tradeassay.learning.features import CATEGORIES, CategoryCodes
from tradeassay.learning.regressions import fit_per_segment, margin
from tradeassay.learning.splits import Folds
from tradeassay.operators.lookup import Lookup
from tradeassay.operators.staging import run_concurrently, materialize
from tradeassay.policy import SCORES
from tradeassay.scoring.outliers import CORE_FEATURES

MIN_CLASS_ROWS = 5


def evaluate_segments(view: DataFrame, segment_col: str = "commodity") -> DataFrame:
    """Fit a logistic regression per segment and return its metrics on a 20% holdout, in percent.

    A view without score columns falls back to category and amount features. A segment with fewer
    than five rows of either class is marked ``insufficient`` and its metrics are set to zero.
    """
    features = [name for name in SCORES if name in view.columns]
    if not features:
        view = CategoryCodes.fit(view).encode(view)
        features = [*(f"enc_{name}" for name in CATEGORIES), *CORE_FEATURES]
    labelled = view.select(
        "transaction_id", segment_col, fraud_label().alias("label"), *features
    )
    labelled = materialize(labelled.fillna(0))
    folds, segment_counts = run_concurrently(
        view.sparkSession,
        lambda: Folds(labelled, [segment_col, "label"]),
        lambda: materialize(_count_segment_rows(labelled, segment_col)),
    )

    trainable_segments = segment_counts.filter("status = 'trained'").select(segment_col)
    scaled = _standardise_features(
        folds.assign(labelled), trainable_segments, segment_col, features
    )
    coefficients = fit_per_segment(
        scaled.filter("split = 'train'"), segment_col, features
    )
    test_set = Lookup(coefficients, [segment_col]).attach(
        scaled.filter("split = 'test'")
    )
    scored = with_prediction(test_set, 1 / (1 + F.exp(-margin(features))))
    predictions = materialize(
        scored.select(segment_col, "label", "probability", "prediction")
    )

    segment_metrics = metrics.with_measures(
        metrics.confusion_counts(predictions, [segment_col])
    )
    auc_scores = metrics.roc_auc(
        metrics.roc_points(predictions, [segment_col]), [segment_col]
    )
    metric_cols = ("accuracy", *metrics.MEASURES, "roc_auc")
    return (
        segment_counts.join(
            segment_metrics.join(auc_scores, segment_col), segment_col, "left"
        )
        .selectExpr(
            *segment_counts.columns,
            "tp + fp + tn + fn AS n_test",
            *(f"round(100 * `{name}`, 2) AS `{name}`" for name in metric_cols),
        )
        .fillna(0)
    )


def evaluate_view(view: DataFrame) -> DataFrame:
    """Return the ``evaluate_segments`` metrics for a single regression on the entire view."""
    return evaluate_segments(view.withColumn("whole", F.lit(True)), "whole").drop(
        "whole"
    )


def _count_segment_rows(labelled: DataFrame, segment_col: str) -> DataFrame:
    counts = labelled.groupBy(segment_col).agg(
        F.count("*").alias("n_txns"), F.count_if(F.col("label") == 1).alias("n_fraud")
    )
    is_trainable = F.expr("least(n_fraud, n_txns - n_fraud)") >= MIN_CLASS_ROWS
    return counts.withColumn(
        "status", F.when(is_trainable, "trained").otherwise("insufficient")
    )


def _standardise_features(
    examples: DataFrame,
    trainable_segments: DataFrame,
    segment_col: str,
    features: Sequence[str],
) -> DataFrame:
    """Standardise features and add balanced class weights for the trainable segments.

    Statistics are computed from each segment's training split only.
    """
    by_segment = examples.filter("split = 'train'").groupBy(segment_col)
    train_stats = by_segment.agg(
        F.count("*").alias("n_rows"),
        F.sum("label").alias("n_fraud"),
        *(F.avg(name).alias(f"mean_{name}") for name in features),
        *(population_std(name).alias(f"std_{name}") for name in features),
    )
    lookup = Lookup.staged(
        train_stats.join(trainable_segments, segment_col), [segment_col]
    )
    return lookup.attach(examples, "inner").selectExpr(
        "transaction_id",
        segment_col,
        "split",
        "label",
        "n_rows",
        "n_rows / 2 / if(label = 1, n_fraud, n_rows - n_fraud) AS weight",
        *(
            f"coalesce(try_divide({x} - mean_{x}, std_{x}), 0D) AS {x}"
            for x in features
        ),
    )
