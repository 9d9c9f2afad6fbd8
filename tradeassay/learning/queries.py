"""Ready-made queries over an input folder: features, classifiers and their evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeassay.functions.risk import fraud_label
from tradeassay.learning import segments
from tradeassay.operators.staging import run_concurrently, materialize
from tradeassay.policy import ALERT_TIERS, COMPOSITE
from tradeassay.reports.filters import Filters
from tradeassay.scoring.composite import ScoringResult
from tradeassay.scoring.queries import scored_ledger
from tradeassay.sources.enrichment import Enrichment
from tradeassay.sources.inputs import Inputs


def filtered_model_metrics(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Evaluate how well the six risk scores predict fraud per commodity in a filtered view."""
    return segments.evaluate_segments(filters.apply(scored_ledger(spark, data_dir)))


def view_model_metrics(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> DataFrame:
    """Evaluate how well the six risk scores predict fraud across an entire filtered view."""
    return segments.evaluate_view(filters.apply(scored_ledger(spark, data_dir)))


def _compute_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all scores except the outlier score.

    The feature pipeline gets that score from its own, wider outlier model.
    """
    inputs = Inputs(spark, data_dir)
    return ScoringResult.of(
        inputs["ledger"], Enrichment.read(inputs), with_outliers=False
    ).rows
