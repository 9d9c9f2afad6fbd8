"""Daily vendor activity metrics and shipment volume outlier detection.

Window functions run over daily aggregates, so each vendor's partition has at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeassay.functions.numeric import round_mean
from tradeassay.operators.zscores import find_z_score_outliers

SPIKE_RATIO = 3
VOLUME_Z_THRESHOLD = 2


def detect_activity_spikes(ledger: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top vendor-days with over three times the vendor's mean daily trade count."""
    vendor_window = Window.partitionBy("vendor_id")
    # Divide exact integers once, so equal ratios tie and a ratio of exactly 3 is not flagged.
    txn_ratio = (
        F.col("daily_txns")
        * F.count("*").over(vendor_window)
        / F.sum("daily_txns").over(vendor_window)
    )
    metrics = {
        "mean_daily_txns": F.avg("daily_txns").over(vendor_window),
        "mean_daily_vol_usd": F.avg("daily_volume_usd").over(vendor_window),
        "txn_ratio": txn_ratio,
    }
    return (
        _aggregate_by_vendor_day(ledger)
        .withColumns(metrics)
        .filter(F.col("txn_ratio") > SPIKE_RATIO)
        .orderBy(F.desc("txn_ratio"), "vendor_id", "txn_date")
        .limit(top_n)
        .withColumns(
            {name: round_mean(F.col(name)) for name in ("daily_volume_usd", *metrics)}
        )
    )


def compute_rolling_weekly_activity(
    ledger: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compute the trailing week's transaction count and volume per vendor and active day."""
    rolling_window = (
        Window.partitionBy("vendor_id")
        .orderBy("day_no")
        .rangeBetween(1 - window_days, 0)
    )
    return (
        _aggregate_by_vendor_day(ledger)
        .withColumn("day_no", F.unix_date("txn_date"))
        .select(
            "vendor_id",
            "txn_date",
            "daily_txns",
            F.sum("daily_txns").over(rolling_window).alias("week_txns"),
            F.sum("daily_volume_usd").over(rolling_window).alias("week_volume_usd"),
        )
    )


def detect_ghost_shipments(
    ledger: DataFrame, z_threshold: float = VOLUME_Z_THRESHOLD
) -> DataFrame:
    """Return shipments whose volume is a z-score outlier for their vendor and commodity."""
    return find_z_score_outliers(
        ledger, ["vendor_id", "commodity"], "volume_mt", z_threshold
    ).selectExpr(
        "transaction_id",
        "vendor_id",
        "commodity",
        "volume_mt",
        "group_rows AS group_txns",
        "group_mean AS mean_volume_mt",
        "group_std AS std_volume_mt",
        "z_score",
    )


def _aggregate_by_vendor_day(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("vendor_id", "txn_date").agg(
        F.count("*").alias("daily_txns"),
        F.sum("total_value_usd").alias("daily_volume_usd"),
    )
