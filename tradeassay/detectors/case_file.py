"""Combine detector findings into one row per vendor that needs review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay.detectors.activity import detect_ghost_shipments
from tradeassay.detectors.prices import detect_price_anomalies
from tradeassay.detectors.structuring import MIN_PAYMENTS
from tradeassay.detectors.vendors import assign_laundering_tiers
from tradeassay.operators.staging import run_concurrently
from tradeassay.policy import COMPOSITE


def vendor_case_file(
    ledger: DataFrame, scored_df: DataFrame, sanctioned_places: DataFrame
) -> DataFrame:
    """Summarise vendors with a HIGH or MEDIUM laundering tier or a CRITICAL or HIGH transaction.

    Findings are aggregated to one row per vendor before joining to avoid join skew.
    """
    price_anomalies_df, volume_anomalies_df = run_concurrently(
        ledger.sparkSession,
        lambda: detect_price_anomalies(ledger),
        lambda: detect_ghost_shipments(ledger),
    )
    risk_summary_df = scored_df.groupBy("vendor_id").agg(
        F.count_if(F.col("risk_tier") == "CRITICAL").alias("n_critical"),
        F.count_if(F.col("risk_tier") == "HIGH").alias("n_high"),
        F.count_if(F.isnull(COMPOSITE)).alias("n_unscored"),
        F.max(COMPOSITE).alias("max_composite"),
    )
    n_near_threshold = F.col("near_ctr_txns")
    n_structuring = (
        F.when(n_near_threshold >= MIN_PAYMENTS, n_near_threshold)
        .otherwise(0)
        .alias("n_structuring")
    )
    return (
        assign_laundering_tiers(ledger, sanctioned_places)
        .select("vendor_id", "n_txns", "tbml_risk_tier", n_structuring)
        .join(
            _count_per_vendor(price_anomalies_df, "n_price_anomalies"),
            "vendor_id",
            "left",
        )
        .join(
            _count_per_vendor(volume_anomalies_df, "n_volume_anomalies"),
            "vendor_id",
            "left",
        )
        .fillna(0, ["n_price_anomalies", "n_volume_anomalies"])
        .join(risk_summary_df, "vendor_id")
        .filter("tbml_risk_tier IN ('HIGH', 'MEDIUM') OR n_critical + n_high > 0")
    )


def _count_per_vendor(findings: DataFrame, count_col: str) -> DataFrame:
    return findings.groupBy("vendor_id").agg(F.count("*").alias(count_col))
