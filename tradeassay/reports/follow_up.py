"""Follow-up reports on scored transactions: review queues and fraud detection coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeassay.functions.numeric import sum_columns, total
from tradeassay.functions.risk import risk_tier
from tradeassay.functions.text import month_label
from tradeassay.operators.lookup import Lookup
from tradeassay.operators.staging import materialize
from tradeassay.policy import (
    ALERT_TIERS,
    ALL_SCORES,
    COMPOSITE,
    SCORE_WEIGHTS,
    TIER_ACTIONS,
    TIER_FLOORS,
)

# An alert is due for review this many hours after its transaction was booked.
REVIEW_DEADLINE_HOURS = 24

_MICROS_PER_HOUR = 3600 * 10**6


def build_review_backlog(scored_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Return each CRITICAL and HIGH transaction with its required action and review status.

    The earliest review with a verdict at or after booking sets the status to ON_TIME or LATE.
    Without one, the status is OPEN. ``scored_df`` must include ``booked_at``.
    """
    actions = (
        F.when(F.col("risk_tier") == tier, TIER_ACTIONS[tier]) for tier in ALERT_TIERS
    )
    alerts_df = scored_df.filter(F.col("risk_tier").isin(*ALERT_TIERS)).select(
        "transaction_id",
        "vendor_id",
        COMPOSITE,
        "risk_tier",
        F.coalesce(*actions).alias("action"),
        "booked_at",
    )
    alerts_df = materialize(alerts_df)
    verdicts_df = reviews_df.filter("is_fraud IS NOT NULL")
    hours_to_review = (
        F.unix_micros("reviewed_at") - F.unix_micros("booked_at")
    ) / _MICROS_PER_HOUR
    review_latency_df = (
        Lookup(alerts_df.select("transaction_id", "booked_at"), ["transaction_id"])
        .attach(
            verdicts_df.select("transaction_id", "reviewed_at").distinct(),
            "inner",
            "reviewed_at",
        )
        .filter("reviewed_at >= booked_at")
        .groupBy("transaction_id")
        .agg(F.min(hours_to_review).alias("hours_to_review"))
    )
    status = (
        F.when(F.isnull("hours_to_review"), "OPEN")
        .when(F.col("hours_to_review") <= REVIEW_DEADLINE_HOURS, "ON_TIME")
        .otherwise("LATE")
    )
    return alerts_df.join(review_latency_df, "transaction_id", "left").withColumn(
        "status", status
    )


def unscored_transactions(scored_df: DataFrame) -> DataFrame:
    """Return rows that default to LOW due to a missing score, with reasons and a partial score.

    ``partial_composite`` treats missing scores as 0, so it is a lower bound on the true composite.
    """
    reason_conditions = {
        "missing_unit_price": "unit_price_usd IS NULL",
        "missing_spot_price": "market_spot_price IS NULL",
        "zero_spot_price": "market_spot_price = 0",
        "unknown_country": "geopolitical_risk_score IS NULL",
    }
    reasons = F.concat_ws(
        ",", *(F.when(F.expr(sql), name) for name, sql in reason_conditions.items())
    )
    partial_composite = sum_columns(
        weight * F.coalesce(name, F.lit(0.0)) for name, weight in SCORE_WEIGHTS.items()
    )
    unscored_df = scored_df.filter(F.isnull(COMPOSITE)).select(
        "transaction_id",
        "vendor_id",
        "vendor_country",
        reasons.alias("reasons"),
        "ofac_risk_score",
        partial_composite.alias("partial_composite"),
    )
    return unscored_df.withColumn("partial_tier", risk_tier("partial_composite"))


def build_review_list(scored_df: DataFrame) -> DataFrame:
    """Return every MEDIUM transaction with its scores and review month."""
    return scored_df.filter("risk_tier = 'MEDIUM'").select(
        month_label("txn_date").alias("month"),
        "vendor_id",
        "transaction_id",
        "total_value_usd",
        *ALL_SCORES,
    )


def compute_review_trends(scored_df: DataFrame) -> DataFrame:
    """Aggregate MEDIUM transactions by vendor and month, with prior-month count and streak length.

    Each window partition holds one row per month, regardless of the vendor's transaction count.
    """
    is_medium = F.col("risk_tier") == "MEDIUM"
    monthly_df = scored_df.groupBy(
        "vendor_id", F.trunc("txn_date", "month").alias("month")
    ).agg(
        F.count("*").alias("n_txns"),
        F.count_if(is_medium).alias("n_medium"),
        total(F.when(is_medium, F.col("total_value_usd"))).alias("medium_value_usd"),
        F.avg(F.when(is_medium, F.col(COMPOSITE))).alias("mean_composite"),
    )
    window = Window.partitionBy("vendor_id").orderBy("month")
    is_consecutive = F.lag("month").over(window) == F.add_months("month", -1)
    streak_start = F.max(F.when(F.col("prev_n_medium") == 0, F.col("month"))).over(
        window
    )
    return (
        monthly_df.filter("n_medium > 0")
        .withColumn(
            "prev_n_medium",
            F.when(is_consecutive, F.lag("n_medium").over(window)).otherwise(0),
        )
        .withColumn(
            "streak_months", F.months_between("month", streak_start).cast("int") + 1
        )
        .withColumn("month", month_label("month"))
    )


def compute_score_coverage(scored_df: DataFrame) -> DataFrame:
    """Count labelled fraud cases that reach the HIGH threshold, per fraud type and score.

    Shows which scores detect each fraud type and which types the composite misses.
    A null score counts as undetected.
    """
    fraud_df = scored_df.filter("is_fraud = 1 AND fraud_type IS NOT NULL")
    n_txns = F.count("*")
    n_caught = F.count_if(F.col("score") >= TIER_FLOORS["HIGH"])
    return (
        fraud_df.unpivot("fraud_type", list(ALL_SCORES), "score_name", "score")
        .groupBy("fraud_type", "score_name")
        .agg(
            n_txns.alias("n_txns"),
            n_caught.alias("n_caught"),
            (100 * n_caught / n_txns).alias("caught_pct"),
            F.avg("score").alias("mean_score"),
        )
    )
