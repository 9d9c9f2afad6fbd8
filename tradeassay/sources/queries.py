"""Predefined queries that return cleaned external data from an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeassay.sources import enrichment, labels, spot_prices, trade_flows
from tradeassay.sources.inputs import Inputs


def sanction_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sanctioned jurisdictions from the built-in list and the published list's remarks."""
    return enrichment.read_tokens(Inputs(spark, data_dir))


def indicator_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known value of each indicator for each country."""
    return enrichment.read_indicators(Inputs(spark, data_dir))


def trade_flow_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return official imports per country and HS chapter, with nulls for unreported values."""
    return enrichment.read_trade_flows(Inputs(spark, data_dir))


def trade_flow_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot official imports to one row per country and one column per metal HS chapter."""
    return trade_flows.build_flow_matrix(trade_flow_grid(spark, data_dir))


def spot_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commodity's latest market price in the ledger's unit."""
    inputs = Inputs(spark, data_dir)
    return spot_prices.get_latest_prices(inputs["spot_quotes"], inputs["commodities"])


def spot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one year of daily closing prices for the four main metals, aligned by date."""
    inputs = Inputs(spark, data_dir)
    return spot_prices.get_price_history(inputs["spot_quotes"], inputs["commodities"])


def label_reattach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's fraud label, filling nulls from investigator reviews."""
    inputs = Inputs(spark, data_dir)
    return labels.fill_labels(inputs["ledger"], inputs["fraud_reviews"])
