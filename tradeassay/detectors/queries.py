"""Built-in queries that run each detector against an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeassay.detectors import (
    activity,
    case_file,
    countries,
    invoices,
    market,
    prices,
    structuring,
    vendors,
)
from tradeassay.scoring.queries import scored_ledger
from tradeassay.sinks.store import Store
from tradeassay.sources.enrichment import read_trade_flows
from tradeassay.sources.inputs import Inputs
from tradeassay.sources.spot_prices import get_daily_closes


def vendor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the vendor table: counts, values and a sanctions flag."""
    inputs = Inputs(spark, data_dir)
    rollup_df = vendors.build_vendor_rollup(
        inputs["ledger"], inputs["sanctioned_places"]
    )
    return Store.scratch(spark).table("vendors").replace(rollup_df)


def tbml_vendor_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vendor a trade-based money laundering risk tier."""
    inputs = Inputs(spark, data_dir)
    return vendors.assign_laundering_tiers(
        inputs["ledger"], inputs["sanctioned_places"]
    )


def vendor_corridor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors against peers with the same country and commodity."""
    return vendors.rank_vendors_by_corridor(Inputs(spark, data_dir)["ledger"])


def structuring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vendor's repeated payments just under the reporting threshold."""
    return structuring.structuring_alerts(Inputs(spark, data_dir)["ledger"])


def structuring_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of near-threshold payments that suggest a larger payment was split."""
    return structuring.structuring_bursts(Inputs(spark, data_dir)["ledger"])


def country_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise volume, vendors, fraud and price deviation per country."""
    return countries.summarise_countries(Inputs(spark, data_dir)["ledger"])


def vendor_trade_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's share of its country's official trade and flag implausible shares."""
    inputs = Inputs(spark, data_dir)
    trade_flows = read_trade_flows(inputs)
    return countries.compute_vendor_trade_shares(
        inputs["ledger"], inputs["commodities"], trade_flows
    )


def commodity_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices priced over two standard deviations from their commodity's mean."""
    return prices.detect_price_anomalies(Inputs(spark, data_dir)["ledger"])


def price_anomalies_unmasked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mispriced invoices, including those masked by more extreme outliers."""
    return prices.detect_anomalies_iteratively(Inputs(spark, data_dir)["ledger"])


def vendor_activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 spikes in daily vendor transaction counts."""
    return activity.detect_activity_spikes(Inputs(spark, data_dir)["ledger"])


def vendor_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's rolling seven-day transaction count and volume."""
    return activity.compute_rolling_weekly_activity(Inputs(spark, data_dir)["ledger"])


def ghost_shipment_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipment volume outliers for each vendor and commodity."""
    return activity.detect_ghost_shipments(Inputs(spark, data_dir)["ledger"])


def multiple_invoicing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find goods invoiced more than once, by one or more vendors."""
    return invoices.multiple_invoicing(Inputs(spark, data_dir)["ledger"])


def invoice_vs_market_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each invoice and its benchmark with the market close as of the trade date."""
    inputs = Inputs(spark, data_dir)
    daily_closes = get_daily_closes(inputs["spot_quotes"])
    return market.compare_invoices_to_market(
        inputs["ledger"], daily_closes, inputs["commodities"]
    )


def vendor_case_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine detector findings for each vendor that needs review."""
    inputs = Inputs(spark, data_dir)
    scored_df = scored_ledger(spark, data_dir)
    return case_file.vendor_case_file(
        inputs["ledger"], scored_df, inputs["sanctioned_places"]
    )
