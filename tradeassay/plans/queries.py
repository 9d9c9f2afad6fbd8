"""Predefined queries over an input folder. Each runs a full job against a scratch store."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tradeassay.operators.staging import run_concurrently
from tradeassay.plans import (
    corrections,
    loading,
    outside_checks,
    risk_table,
    scoring,
    training,
)
from tradeassay.plans.alerts import run_alerts
from tradeassay.plans.bi_export import run_bi_export
from tradeassay.plans.dashboard import run_dashboard, store_heatmap
from tradeassay.plans.monitoring import FINDINGS_TABLE, run_monitoring
from tradeassay.reports.filters import Filters
from tradeassay.reports.panels import build_summary_cube
from tradeassay.reports.queries import FEATURED_COMMODITIES
from tradeassay.scoring.queries import price_delta_score, scored_ledger
from tradeassay.sinks.store import Store
from tradeassay.sources import deliveries
from tradeassay.sources.inputs import Inputs

# SQL expressions for the digest columns of each alert report: subject, label and figure.
ALERT_DIGEST = {
    "tbml_vendor_tiers": ("vendor_id", "tbml_risk_tier", "total_volume_usd"),
    "structuring_alerts": ("transaction_id", "vendor_id", "near_ctr_count"),
    "country_risk_summary": ("vendor_country", "NULL", "total_txns"),
    "commodity_price_anomalies": ("transaction_id", "commodity", "z_score"),
}

# SQL expressions for the digest columns of each dashboard panel: label, sublabel and figure.
PANEL_DIGEST = {
    "risk_heatmap": ("vendor_country", "commodity", "mean_composite"),
    "benford_digit_table": ("digit", "''", "observed_pct"),
    "outlier_scatter": ("point_class", "''", "count"),
    "monthly_risk_trend": ("month", "''", "txn_count"),
    "fraud_type_breakdown": ("fraud_type", "''", "n_txns"),
    "country_risk_bands": ("vendor_country", "''", "mean_composite"),
    "top_risk_vendors": ("vendor_id", "vendor_country", "composite_risk_score"),
}

DEFAULT_FILTERS = Filters(
    commodities=FEATURED_COMMODITIES, tiers=("MEDIUM", "HIGH", "CRITICAL")
)


def ledger_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered lines, register the tables as SQL views, and return the transactions."""
    inputs, store = _create_workspace(spark, data_dir)
    tables = loading.run_load(inputs, store)
    store.register_views()
    return tables["transactions"]


def ledger_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered lines that fail validation, with their rejection reasons."""
    inputs, store = _create_workspace(spark, data_dir)
    return loading.quarantine_rejects(loading.validate_deliveries(inputs), store)[
        "quarantine"
    ]


def delivery_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the skipped, valid and rejected lines in each delivered file."""
    return deliveries.file_counts(loading.validate_deliveries(Inputs(spark, data_dir)))


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered new and corrected transactions and return the resulting ledger."""
    return corrections.run_merge(*_create_workspace(spark, data_dir))["transactions"]


def vendor_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's vendor table after an incremental refresh from the deliveries."""
    inputs, store = _create_workspace(spark, data_dir)
    corrections.bootstrap_from_ledger(inputs, store, with_vendors=True)
    return corrections.run_merge(inputs, store)["vendors"]


def rescore_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing transactions whose tier changes once the deliveries are merged."""
    return corrections.run_rescore(*_create_workspace(spark, data_dir))["tier_changes"]


def alerts_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detection job and return a digest of every row of its four alert files."""
    reports = run_alerts(*_create_workspace(spark, data_dir))
    return _digest(reports, ALERT_DIGEST).toDF("report", "subject", "label", "figure")


def score_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job and return the stored ledger with its scores and tiers."""
    return scoring.run_scoring(*_create_workspace(spark, data_dir))[
        scoring.SCORED_TABLE
    ]


def risk_scores_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish price-only scores while full scoring runs, then overwrite them with its result."""
    store = Store.scratch(spark)

    def publish_price_scores() -> None:
        risk_table.create_risk_table(store)
        risk_table.publish_scores(
            price_delta_score(spark, data_dir).drop("price_dev_pct"), store
        )

    _, scored = run_concurrently(
        spark, publish_price_scores, lambda: scored_ledger(spark, data_dir)
    )
    return risk_table.publish_scores(scored, store)


def trade_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ledger totals with official imports, per country and HS chapter."""
    exports = outside_checks.run_trade_reconciliation(
        *_create_workspace(spark, data_dir)
    )
    return exports["trade_reconciliation"]


def country_indicator_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five indicator risks and their composite per country."""
    return outside_checks.run_country_risk(*_create_workspace(spark, data_dir))[
        "country_indicator_risk"
    ]


def spot_price_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ledger's benchmark prices with the latest market prices."""
    tables = outside_checks.run_price_validation(*_create_workspace(spark, data_dir))
    return tables["spot_price_validation"]


def fraud_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the ledger, run the training job, and return both classifiers' metrics."""
    inputs, store = _create_workspace(spark, data_dir)
    scoring.store_scored_ledger(inputs, store)
    return training.run_training(inputs, store)["model_metrics"]


def training_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's six-feature distance, histogram bin and scatter coordinates."""
    return training.run_outlier_report(*_create_workspace(spark, data_dir))[
        "training_scatter"
    ]


def medium_periodic_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the MEDIUM transactions for review, and return their monthly trend per vendor."""
    return scoring.run_review(*_create_workspace(spark, data_dir))[
        "medium_periodic_review"
    ]


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a fraud model, reload it, and score the newly delivered transactions."""
    inputs, store = _create_workspace(spark, data_dir)
    training.run_model_saving(inputs, store)
    return training.run_prediction(inputs, store)["predictions"]


def dashboard_refresh(
    spark: SparkSession, data_dir: str, filters: Filters = DEFAULT_FILTERS
) -> DataFrame:
    """Score the ledger, refresh the dashboard, and return a digest of seven panels."""
    inputs, store = _create_workspace(spark, data_dir)
    scoring.store_scored_ledger(inputs, store)
    panels = run_dashboard(inputs, store, filters)
    panels["outlier_scatter"] = panels["outlier_scatter"].groupBy("point_class").count()
    return _digest(panels, PANEL_DIGEST).toDF("panel", "label", "sublabel", "figure")


def risk_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean composite risk per country and commodity, stored in long and pivoted form."""
    cube = build_summary_cube(scored_ledger(spark, data_dir))
    return store_heatmap(cube, Store.scratch(spark))["risk_heatmap"]


def bi_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four BI datasets and return their control totals."""
    return run_bi_export(*_create_workspace(spark, data_dir))["control_totals"]


def full_monitoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage on the deliveries and return all findings per transaction."""
    return run_monitoring(*_create_workspace(spark, data_dir))[FINDINGS_TABLE]


def _create_workspace(spark: SparkSession, data_dir: str) -> tuple[Inputs, Store]:
    return Inputs(spark, data_dir), Store.scratch(spark)


def _digest(
    tables: Mapping[str, DataFrame], projections: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Project tables to a common schema (table name, two strings, a double) and union them."""
    projected = (
        tables[name].selectExpr(
            f"'{name}'",
            f"string({first_expr}) AS a",
            f"string({second_expr}) AS b",
            f"double({value_expr})",
        )
        for name, (first_expr, second_expr, value_expr) in projections.items()
    )
    return reduce(DataFrame.union, projected)
