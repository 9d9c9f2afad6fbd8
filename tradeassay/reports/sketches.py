"""Approximate aggregations using fixed-size sketches, where exact results are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay.functions.text import month_label
from tradeassay.policy import ALL_SCORES

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 2**14 HyperLogLog registers give a standard error of 0.8%.
VENDOR_SKETCH_BITS = 14
# Tracking this many vendors keeps the frequent-items sketch error under 0.2% of its row count.
TRACKED_VENDORS = 2_000
# Heavy-hitter threshold, midway between a 1% share (always reported) and 0.5% (never reported).
HEAVY_SHARE = 0.0075


def estimate_score_quantiles(
    scored_df: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of every score in a single pass. Each estimate is an observed value."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summaries = (
        F.struct(
            F.lit(name).alias("score_name"),
            F.count(name).alias("n_values"),
            F.percentile_approx(name, quantiles, QUANTILE_ACCURACY).alias("estimates"),
        )
        for name in ALL_SCORES
    )
    return (
        scored_df.agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("position", "pct"))
        .selectExpr(
            "score_name", "pct", "n_values", "get(estimates, position) AS estimate"
        )
    )


def vendor_sketches(ledger_df: DataFrame) -> DataFrame:
    """Return the row count and a mergeable HyperLogLog vendor sketch per country and month."""
    # IDs are hashed because the sketch would ignore an empty string.
    sketch = F.hll_sketch_agg(F.xxhash64("vendor_id"), VENDOR_SKETCH_BITS)
    return (
        ledger_df.groupBy("vendor_country", F.trunc("txn_date", "month").alias("month"))
        .agg(F.count("*").alias("n_txns"), sketch.alias("vendor_sketch"))
        .withColumn("month", month_label("month"))
    )


def estimate_distinct_vendors(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct vendors per country and month, plus totals, where null means "all"."""
    return sketches_df.cube("vendor_country", "month").agg(
        F.sum("n_txns").alias("n_txns"),
        F.hll_sketch_estimate(F.hll_union_agg("vendor_sketch")).alias("approx_vendors"),
    )


def find_heavy_hitter_vendors(ledger_df: DataFrame) -> DataFrame:
    """Find vendors with about 1% or more of a commodity's rows without shuffling the long tail."""
    top_k = int(2 / HEAVY_SHARE)
    top_k_df = ledger_df.groupBy("commodity").agg(
        F.count("*").alias("commodity_txns"),
        F.expr(f"approx_top_k(vendor_id, {top_k}, {TRACKED_VENDORS}) AS busiest"),
    )
    top_vendors = F.inline("busiest").alias("vendor_id", "approx_txns")
    return (
        top_k_df.select("commodity", "commodity_txns", top_vendors)
        .filter(F.col("approx_txns") >= HEAVY_SHARE * F.col("commodity_txns"))
        .select("commodity", "vendor_id", "commodity_txns", "approx_txns")
    )
