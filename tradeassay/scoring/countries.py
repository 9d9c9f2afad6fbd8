"""Country risk, from development indicators and the ledger's share of official trade."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeassay.functions.numeric import (
    clamp_lower,
    clamp,
    mean_non_null,
    round_mean,
    round_score,
)
from tradeassay.functions.risk import severity_band
from tradeassay.scoring.screening import PROXY_MARKER


@dataclass(frozen=True)
class IndicatorScale:
    """An indicator's value range and risk direction."""

    low: float
    high: float
    high_is_risky: bool = False
    logarithmic: bool = False

    def risk(self, value: Column) -> Column:
        """Normalize ``value`` to a risk score clamped between 0 (safest) and 100 (riskiest)."""
        if self.logarithmic:
            normalized = clamp(F.log10(clamp_lower(value, 1)) / math.log10(self.high))
        else:
            normalized = clamp((value - self.low) / (self.high - self.low))
        return 100 * (normalized if self.high_is_risky else 1 - normalized)


# Logistics index, GDP per capita in USD, government effectiveness, control of corruption,
# and inflation in percent.
INDICATOR_SCALES = {
    "lpi": IndicatorScale(1, 5),
    "gdp": IndicatorScale(0, 80_000, logarithmic=True),
    "governance": IndicatorScale(-2.5, 2.5),
    "corruption": IndicatorScale(-2.5, 2.5),
    "inflation": IndicatorScale(0, 50, high_is_risky=True),
}
HIGH_COUNTRY_RISK, MEDIUM_COUNTRY_RISK = 50, 30

# Maximum points per geopolitical score component, and the fraction used when data is missing.
LOGISTICS_POINTS = 40
WEALTH_POINTS = 40
TRADE_POINTS = 20
NEUTRAL_RISK = 0.5


def compute_indicator_risks(
    countries_df: DataFrame, indicators_df: DataFrame
) -> DataFrame:
    """Return indicator values, 0-100 risks, mean risk and band per country with an ISO code."""
    columns = []
    for code, scale in INDICATOR_SCALES.items():
        columns.append(F.round(code, 4).alias(code))
        columns.append(F.round(scale.risk(F.col(code)), 2).alias(f"{code}_risk"))
    mean_risk = mean_non_null([f"{code}_risk" for code in INDICATOR_SCALES])
    band = severity_band(
        F.col("composite_risk"), HIGH_COUNTRY_RISK, MEDIUM_COUNTRY_RISK
    )
    return (
        countries_df.filter("iso2 IS NOT NULL")
        .join(_pivot_indicators(indicators_df, INDICATOR_SCALES), "iso2", "left")
        .select("country", "iso2", *columns)
        .withColumn("composite_risk", F.coalesce(round_mean(mean_risk), F.lit(0.0)))
        .withColumn("band", band)
    )


def compute_geopolitical_scores(
    ledger_df: DataFrame,
    countries_df: DataFrame,
    indicators_df: DataFrame,
    trade_flows_df: DataFrame,
) -> DataFrame:
    """Score known countries on weak logistics, low wealth and high ledger share of official trade.

    Components with missing data default to ``NEUTRAL_RISK``. Proxy jurisdictions always score 100.
    """
    invoiced_df = ledger_df.groupBy(F.col("vendor_country").alias("country")).agg(
        F.sum("total_value_usd").alias("invoiced")
    )
    reported_df = trade_flows_df.groupBy("country").agg(
        F.sum("trade_value_usd").alias("reported")
    )
    features_df = (
        countries_df.join(
            _pivot_indicators(indicators_df, ["lpi", "gdp"]), "iso2", "left"
        )
        .join(invoiced_df, "country", "left")
        .join(reported_df, "country", "left")
        .withColumn("ledger_total_usd", F.coalesce("invoiced", F.lit(0.0)))
        .withColumn(
            "official_total_usd", F.when(F.col("reported") > 0, F.col("reported"))
        )
    )

    gdp = F.col("gdp")
    ledger_total = F.col("ledger_total_usd")
    official_total = F.col("official_total_usd")
    lpi_scale = INDICATOR_SCALES["lpi"]
    gdp_scale = INDICATOR_SCALES["gdp"]
    logistics_risk = (lpi_scale.high - F.col("lpi")) / (lpi_scale.high - lpi_scale.low)
    wealth_risk = F.when(gdp > 0, 1 - F.log10(gdp + 1) / math.log10(gdp_scale.high))
    trade_risk = F.when(
        ledger_total > 0, F.log10(ledger_total / official_total + 0.01) / 2 + 0.5
    )
    weighted_sum = (
        LOGISTICS_POINTS * _clamp_or_neutral(logistics_risk)
        + WEALTH_POINTS * _clamp_or_neutral(wealth_risk)
        + TRADE_POINTS * _clamp_or_neutral(trade_risk)
    )
    is_proxy = F.col("iso2").isNull() | F.lower("country").contains(PROXY_MARKER)
    score = F.when(is_proxy, 100.0).otherwise(round_score(weighted_sum))
    return features_df.select(
        "country",
        "lpi",
        gdp,
        ledger_total,
        official_total,
        score.alias("geopolitical_risk_score"),
    )


def _clamp_or_neutral(risk: Column) -> Column:
    return F.coalesce(clamp(risk), F.lit(NEUTRAL_RISK))


def _pivot_indicators(indicators_df: DataFrame, codes: Iterable[str]) -> DataFrame:
    """Pivot to one row per ``iso2`` with one column per indicator code."""
    code_col = F.col("indicator_code")
    value_col = F.col("indicator_value")
    pivot_exprs = (
        F.max(F.when(code_col == code, value_col)).alias(code) for code in codes
    )
    return indicators_df.filter(code_col.isin(*codes)).groupBy("iso2").agg(*pivot_exprs)
