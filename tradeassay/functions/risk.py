"""Row-level risk rules: price deviations, threshold proximity, leading digits, tiers and flags."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeassay import policy

# Probability of each leading digit under Benford's law.
BENFORD_PROBABILITIES = {digit: math.log10(1 + 1 / digit) for digit in range(1, 10)}

# Half a unit in the eleventh significant digit of a number between 1 and 10.
_DIGIT_ROUNDING_EPSILON = 5e-11


def deviation_pct(price_col: str, benchmark_col: str) -> Column:
    """Return the absolute deviation as a percentage of the benchmark.

    The result is null if the benchmark is zero or either input is null.
    """
    return (
        F.try_divide(F.abs(F.col(price_col) - F.col(benchmark_col)), benchmark_col)
        * 100
    )


def price_deviation_pct() -> Column:
    """Return the percentage deviation of a transaction's invoice price from its spot price."""
    return deviation_pct("unit_price_usd", "market_spot_price")


def is_near_threshold() -> Column:
    """Return whether a payment is just below the reporting threshold; null if its value is null."""
    value = F.col("total_value_usd")
    return (value >= policy.NEAR_THRESHOLD_FLOOR_USD) & (
        value < policy.REPORTING_THRESHOLD_USD
    )


def fraud_label() -> Column:
    """Return 1 for labelled fraud and 0 for legitimate or unlabelled transactions."""
    return F.coalesce("is_fraud", F.lit(0))


def leading_digit(amount: Column | str) -> Column:
    """Return the first non-zero digit of an amount rounded to 11 significant digits.

    The result is null unless the amount is positive.
    """
    mantissa = F.pow(F.lit(10.0), F.pmod(F.log10(amount), F.lit(1.0)))
    digit = (mantissa + _DIGIT_ROUNDING_EPSILON).try_cast("int")
    # A mantissa that rounds up to 10 has leading digit 1.
    return (digit - 1) % 9 + 1


def risk_tier(score_col: str = policy.COMPOSITE) -> Column:
    """Map the composite score to CRITICAL, HIGH, MEDIUM or LOW; null maps to LOW."""
    score = F.col(score_col)
    tier_cases = [
        F.when(score >= min_score, tier)
        for tier, min_score in policy.TIER_FLOORS.items()
    ]
    return F.coalesce(*tier_cases, F.lit("LOW"))


def severity_band(
    value: Column, high_threshold: float, medium_threshold: float
) -> Column:
    """Map a value to HIGH, MEDIUM or LOW for colour-coding reports; null maps to LOW."""
    return (
        F.when(value > high_threshold, "HIGH")
        .when(value > medium_threshold, "MEDIUM")
        .otherwise("LOW")
    )


def trade_share_flag(share_col: str) -> Column:
    """Return HIGH for an implausible share of official trade, NO_DATA for null, otherwise OK."""
    share = F.col(share_col)
    return (
        F.when(share.isNull(), "NO_DATA")
        .when(share > policy.PLAUSIBLE_TRADE_SHARE, "HIGH")
        .otherwise("OK")
    )


def drift_flag(deviation: Column, tolerance_pct: float) -> Column:
    """Return DRIFT if the deviation from the market exceeds the tolerance, otherwise OK."""
    return F.when(deviation > tolerance_pct, "DRIFT").otherwise("OK")
