"""Predefined queries over an input directory, one per report dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeassay.reports import (
    distributions,
    filters,
    follow_up,
    panels,
    run_summary,
    scatter,
    sketches,
)
from tradeassay.scoring.composite import with_all_scores
from tradeassay.scoring.outliers import with_outlier_score
from tradeassay.scoring.queries import scored_ledger
from tradeassay.sinks.store import Store
from tradeassay.sources.enrichment import Enrichment
from tradeassay.sources.inputs import Inputs

# The dashboard's default commodity selection.
FEATURED_COMMODITIES = ("Gold_Bullion", "Copper_Cathode")


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs of the scored ledger."""
    return panels.compute_kpis(_load_summary_cube(spark, data_dir))


def benford_digit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the leading digits of all invoice values with Benford's law."""
    return panels.compute_digit_distribution(Inputs(spark, data_dir)["ledger"])


def monthly_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and mean composite risk by month."""
    return panels.compute_monthly_trend(_load_summary_cube(spark, data_dir))


def fraud_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled fraud cases by type."""
    return panels.count_fraud_types(Inputs(spark, data_dir)["ledger"])


def country_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean composite and geopolitical risk per country, with a severity band."""
    return panels.compute_country_bands(_load_summary_cube(spark, data_dir))


def top_risk_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 vendors with the highest mean composite risk."""
    return panels.get_top_vendors(scored_ledger(spark, data_dir))


def outlier_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter points for the featured commodities, detecting outliers within that subset."""
    featured_filter = filters.Filters(commodities=FEATURED_COMMODITIES)
    return scatter.build_scatter_points(
        featured_filter.apply(Inputs(spark, data_dir)["ledger"])
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the outlier scatter for plotting, stratified to keep rare classes visible."""
    return scatter.sample_points(outlier_scatter(spark, data_dir))


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histogram and mean of each risk score."""
    return distributions.score_histograms(scored_ledger(spark, data_dir))


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each risk score, including exact quartiles."""
    return distributions.score_summary(scored_ledger(spark, data_dir))


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histogram of outlier distances."""
    return distributions.build_distance_histogram(
        with_outlier_score(Inputs(spark, data_dir)["ledger"])
    )


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per risk tier."""
    return run_summary.tier_distribution(scored_ledger(spark, data_dir))


def top_risk_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-risk transactions."""
    return run_summary.get_top_transactions(scored_ledger(spark, data_dir))


def scoring_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control totals of a scoring run."""
    inputs = Inputs(spark, data_dir)
    enrichment = Enrichment.read(inputs)
    return run_summary.compute_control_totals(
        with_all_scores(inputs["ledger"], enrichment), enrichment.tokens
    )


def alert_review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CRITICAL and HIGH transactions with their required action and review status."""
    inputs = Inputs(spark, data_dir)
    scored_df = with_all_scores(inputs["ledger"], Enrichment.read(inputs))
    return follow_up.build_review_backlog(scored_df, inputs["fraud_reviews"])


def unscored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that default to LOW due to a missing score, with a partial composite."""
    return follow_up.unscored_transactions(scored_ledger(spark, data_dir))


def fraud_type_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score's detection rate per labelled fraud type."""
    return follow_up.compute_score_coverage(scored_ledger(spark, data_dir))


def filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the dashboard's three filters."""
    return filters.get_filter_options(scored_ledger(spark, data_dir))


def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return KPIs for every single-value selection of country, commodity and tier."""
    totals_df = filters.filter_totals(scored_ledger(spark, data_dir))
    return Store.scratch(spark).table("filter_totals").replace(totals_df)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of each risk score."""
    return sketches.estimate_score_quantiles(scored_ledger(spark, data_dir))


def approx_distinct_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vendors per country and month, with totals from the stored sketches."""
    sketches_df = sketches.vendor_sketches(Inputs(spark, data_dir)["ledger"])
    stored_df = Store.scratch(spark).table("vendor_sketches").replace(sketches_df)
    return sketches.estimate_distinct_vendors(stored_df)


def approx_heavy_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendors that account for a large share of a commodity's transactions."""
    return sketches.find_heavy_hitter_vendors(Inputs(spark, data_dir)["ledger"])


def _load_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.build_summary_cube(scored_ledger(spark, data_dir))
