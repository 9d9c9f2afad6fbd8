"""Refresh the dashboard datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradeassay.learning.segments import evaluate_segments, evaluate_view
from tradeassay.operators.staging import run_concurrently, materialize
from tradeassay.plans.scoring import get_scored_or_raw_ledger, load_outlier_model
from tradeassay.reports import panels
from tradeassay.reports.distributions import score_histograms
from tradeassay.reports.filters import Filters, get_filter_options
from tradeassay.reports.scatter import build_scatter_points
from tradeassay.scoring.composite import complete_scores
from tradeassay.sinks.store import Store
from tradeassay.sources.inputs import Inputs


def run_dashboard(
    inputs: Inputs,
    store: Store,
    filters: Filters = Filters(),
    with_models: bool = False,
) -> dict[str, DataFrame]:
    """Store every panel for the given filters, plus unfiltered snapshots of three panels.

    Scores are based on the full ledger; outlier distances are computed within the filtered view.
    The model panels fit regressions to the view and to each of its commodities, so they are only
    refreshed when ``with_models`` is set.
    """
    full_ledger = complete_scores(get_scored_or_raw_ledger(inputs, store))
    filtered = filters.apply(full_ledger)
    model = load_outlier_model(store)
    row_level_builders = {
        "benford_digit_table": lambda: panels.compute_digit_distribution(filtered),
        "outlier_scatter": lambda: build_scatter_points(
            filtered, model if filtered is full_ledger else None
        ),
        "score_histograms": lambda: score_histograms(filtered),
        "fraud_type_breakdown": lambda: panels.count_fraud_types(filtered),
        "top_risk_vendors": lambda: panels.get_top_vendors(filtered),
        "snapshot_digit_table": lambda: panels.compute_digit_distribution(full_ledger),
        "snapshot_scatter": lambda: build_scatter_points(full_ledger, model),
    }
    if with_models:
        row_level_builders["view_model_metrics"] = lambda: evaluate_view(filtered)
        row_level_builders["filtered_model_metrics"] = lambda: evaluate_segments(
            filtered
        )
    aggregate_panels, row_level_panels = run_concurrently(
        store.spark,
        lambda: _store_aggregate_panels(
            materialize(panels.build_summary_cube(full_ledger)), filters, store
        ),
        lambda: store.replace_tables(row_level_builders),
    )
    return aggregate_panels | row_level_panels


def store_heatmap(cube: DataFrame, store: Store) -> dict[str, DataFrame]:
    """Store the heatmap of a summary ``cube`` in long format, and pivoted with column headers."""
    heatmap = store.table("risk_heatmap").replace(panels.risk_heatmap(cube))
    columns = store.table("risk_heatmap_columns").replace(
        panels.get_heatmap_columns(heatmap)
    )
    matrix = store.table("risk_heatmap_matrix").replace(
        panels.pivot_heatmap(heatmap, columns)
    )
    return {
        "risk_heatmap": heatmap,
        "risk_heatmap_columns": columns,
        "risk_heatmap_matrix": matrix,
    }


def _store_aggregate_panels(
    cube: DataFrame, filters: Filters, store: Store
) -> dict[str, DataFrame]:
    filtered = filters.apply(cube)
    builders = {
        "dashboard_kpis": lambda: panels.compute_kpis(cube),
        "filter_values": lambda: get_filter_options(cube),
        "monthly_risk_trend": lambda: panels.compute_monthly_trend(filtered),
        "country_risk_bands": lambda: panels.compute_country_bands(filtered),
        "snapshot_heatmap": lambda: panels.risk_heatmap(cube),
    }
    tables, heatmaps = run_concurrently(
        store.spark,
        lambda: store.replace_tables(builders),
        lambda: store_heatmap(filtered, store),
    )
    return tables | heatmaps
