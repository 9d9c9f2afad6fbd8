"""Vendor-level risk scores: smurfing (payment structuring) and deviation from Benford's law."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeassay.functions.numeric import clamp_upper, clamp, round_score
from tradeassay.functions.risk import (
    BENFORD_PROBABILITIES,
    is_near_threshold,
    leading_digit,
)
from tradeassay.operators.staging import materialize
from tradeassay.policy import REPORTING_THRESHOLD_USD

# Smurfing: component weights, and the values at which frequency and proximity reach 100.
FREQUENCY_WEIGHT = 0.5
PROXIMITY_WEIGHT = 0.3
SMALLNESS_WEIGHT = 0.2
FREQUENCY_Z_CAP = 3
NEAR_FRACTION_CAP = 0.2
_SPREAD_FLOOR = 1e-9

# Benford: the mean absolute deviation that scores 100, and the default score for small samples.
BENFORD_MAD_CAP = 0.15
MIN_DIGITS = 5
DEFAULT_BENFORD_SCORE = 50.0


def compute_smurfing_scores(ledger: DataFrame) -> DataFrame:
    """Score each vendor on high frequency, amounts just under the threshold and low mean value."""
    return _with_smurfing_score(
        materialize(ledger.groupBy("vendor_id").agg(*_payment_aggregates()))
    )


def compute_benford_scores(ledger: DataFrame) -> DataFrame:
    """Score how far the leading digits of each vendor's invoice values deviate from Benford's law."""
    return _with_benford_score(
        _with_leading_digit(ledger).groupBy("vendor_id").agg(*_benford_aggregates())
    )


def compute_vendor_scores(ledger: DataFrame) -> DataFrame:
    """Compute each vendor's smurfing and Benford scores in a single pass over the ledger."""
    vendor_stats = (
        _with_leading_digit(ledger)
        .groupBy("vendor_id")
        .agg(*_payment_aggregates(), *_benford_aggregates())
    )
    return _with_benford_score(_with_smurfing_score(materialize(vendor_stats))).select(
        "vendor_id", "smurfing_risk_score", "benfords_law_risk_score"
    )


def _payment_aggregates() -> list[Column]:
    n_txns = F.count("*")
    days_active = F.datediff(F.max("txn_date"), F.min("txn_date")) + 1
    return [
        n_txns.alias("n_txns"),
        (n_txns / days_active).alias("txn_rate"),
        (F.count_if(is_near_threshold()) / n_txns).alias("near_fraction"),
        F.avg("total_value_usd").alias("avg_value_usd"),
    ]


def _with_smurfing_score(vendor_stats: DataFrame) -> DataFrame:
    mean_rate, stddev_rate = vendor_stats.agg(
        F.avg("txn_rate"), F.stddev_samp("txn_rate")
    ).first()
    if stddev_rate is None:
        frequency = F.lit(0.0)
    else:
        z_score = (F.col("txn_rate") - mean_rate) / (stddev_rate + _SPREAD_FLOOR)
        frequency = clamp(z_score / FREQUENCY_Z_CAP * 100, 0, 100)
    proximity = clamp_upper(F.col("near_fraction") * (100 / NEAR_FRACTION_CAP), 100)
    avg_value = F.col("avg_value_usd")
    log_ratio = clamp_upper(
        F.log10(avg_value + 1) / math.log10(REPORTING_THRESHOLD_USD + 1), 1
    )
    smallness = F.when(avg_value > 0, 100 * (1 - log_ratio)).otherwise(100.0)
    score = (
        FREQUENCY_WEIGHT * frequency
        + PROXIMITY_WEIGHT * proximity
        + SMALLNESS_WEIGHT * smallness
    )
    return vendor_stats.withColumn("smurfing_risk_score", round_score(score))


def _with_leading_digit(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("digit", leading_digit("total_value_usd"))


def _benford_aggregates() -> list[Column]:
    total_deviation_sql = " + ".join(
        f"abs(try_divide(count_if(digit = {digit}), count(digit)) - {probability!r}D)"
        for digit, probability in BENFORD_PROBABILITIES.items()
    )
    n_digits = F.count("digit")
    mad = F.when(
        n_digits >= MIN_DIGITS, F.expr(total_deviation_sql) / len(BENFORD_PROBABILITIES)
    )
    return [n_digits.alias("n_digits"), mad.alias("mad")]


def _with_benford_score(vendor_stats: DataFrame) -> DataFrame:
    mad_score = round_score(clamp_upper(F.col("mad") / BENFORD_MAD_CAP * 100, 100))
    score = F.coalesce(mad_score, F.lit(DEFAULT_BENFORD_SCORE))
    return vendor_stats.withColumn("benfords_law_risk_score", score)
