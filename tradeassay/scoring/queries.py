"""Predefined queries over an input folder that return risk scores and supporting metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeassay.functions.risk import price_deviation_pct
from tradeassay.functions.text import normalise_place
from tradeassay.policy import COMPOSITE
from tradeassay.scoring import (
    composite,
    countries,
    outliers,
    pricing,
    screening,
    vendors,
)
from tradeassay.sources.enrichment import (
    Enrichment,
    read_indicators,
    read_tokens,
    read_trade_flows,
)
from tradeassay.sources.inputs import Inputs

_OUTLIER_COLUMNS = (
    "transaction_id",
    "distance",
    "mahalanobis_risk_score",
    "is_outlier",
)


def scored_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger with all scores and the risk tier, without writing any output tables."""
    inputs = Inputs(spark, data_dir)
    return composite.scored_ledger(inputs["ledger"], Enrichment.read(inputs))


def sanctions_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's normalised vendor country and sanctions score."""
    inputs = Inputs(spark, data_dir)
    return screening.with_sanctions_score(inputs["ledger"], read_tokens(inputs)).select(
        "transaction_id",
        normalise_place("vendor_country").alias("country_norm"),
        "ofac_risk_score",
    )


def sanctions_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendors whose past transactions are newly flagged by the published sanctions list."""
    inputs = Inputs(spark, data_dir)
    return screening.find_newly_flagged_vendors(inputs["ledger"], read_tokens(inputs))


def price_delta_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's deviation from its benchmark price and the resulting score."""
    return pricing.with_price_score(Inputs(spark, data_dir)["ledger"]).select(
        "transaction_id",
        price_deviation_pct().alias("price_dev_pct"),
        "price_delta_risk_score",
    )


def smurfing_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's payment statistics and smurfing (payment structuring) score."""
    return vendors.compute_smurfing_scores(Inputs(spark, data_dir)["ledger"])


def benford_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vendor's deviation from Benford's law."""
    return vendors.compute_benford_scores(Inputs(spark, data_dir)["ledger"])


def geopolitical_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each known country's risk based on logistics, wealth and trade share."""
    inputs = Inputs(spark, data_dir)
    return countries.compute_geopolitical_scores(
        inputs["ledger"],
        inputs["countries"],
        read_indicators(inputs),
        read_trade_flows(inputs),
    )


def mahalanobis_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction by its Mahalanobis distance over volume, price and value."""
    return outliers.with_outlier_score(Inputs(spark, data_dir)["ledger"]).select(
        *_OUTLIER_COLUMNS
    )


def mahalanobis_six_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Mahalanobis scores with price deviation, log value and log volume as extra features."""
    features_df = outliers.with_derived_features(Inputs(spark, data_dir)["ledger"])
    return outliers.with_outlier_score(features_df, outliers.WIDE_FEATURES).select(
        *_OUTLIER_COLUMNS
    )


def composite_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the composite and tier from the three scores that need no indicator or trade data."""
    inputs = Inputs(spark, data_dir)
    screened = screening.with_sanctions_score(inputs["ledger"], read_tokens(inputs))
    scored = composite.complete_scores(pricing.with_price_score(screened))
    return scored.select("transaction_id", "n_scores", COMPOSITE, "risk_tier")
