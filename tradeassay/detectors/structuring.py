"""Detect structuring, where payments are kept just under the reporting threshold.

Window functions run over daily aggregates, so each vendor's partition has at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeassay.functions.risk import is_near_threshold
from tradeassay.operators.lookup import Lookup
from tradeassay.operators.running import with_row_numbers
from tradeassay.operators.staging import run_concurrently
from tradeassay.policy import REPORTING_THRESHOLD_USD

# Minimum near-threshold payments needed to flag a vendor; a single one may be coincidental.
MIN_PAYMENTS = 2
MAX_BURST_GAP_DAYS = 3
DAYS_PER_WEEK = 7


def structuring_alerts(ledger: DataFrame) -> DataFrame:
    """Return near-threshold payments for vendors with at least ``MIN_PAYMENTS`` of them.

    ``sequence_no`` is the row number over all the vendor's rows, ordered by date, value and id.
    Only near-threshold rows are sorted; daily counts of the other rows supply the offset.
    """
    near_threshold_df = ledger.filter(is_near_threshold()).select(
        "transaction_id",
        "vendor_id",
        "vendor_country",
        "txn_date",
        "total_value_usd",
        "payment_method",
    )
    order_cols = ["txn_date", "total_value_usd", "transaction_id"]
    numbered_df, offset_lookup = run_concurrently(
        ledger.sparkSession,
        lambda: with_row_numbers(
            near_threshold_df, ["vendor_id"], order_cols, "near_no"
        ),
        lambda: Lookup.staged(
            _count_preceding_other_rows(ledger), ["vendor_id", "txn_date"]
        ),
    )
    return (
        offset_lookup.attach(numbered_df.filter(F.col("near_no_total") >= MIN_PAYMENTS))
        .withColumn("total_value_usd", F.round("total_value_usd", 2))
        .selectExpr(
            *near_threshold_df.columns,
            "near_no_total AS near_ctr_count",
            "near_no + others_before AS sequence_no",
        )
    )


def _count_preceding_other_rows(ledger: DataFrame) -> DataFrame:
    """Count the vendor's other rows that sort before each day's near-threshold payments."""
    n_near_threshold = F.count_if(is_near_threshold())
    daily_counts_df = ledger.groupBy("vendor_id", "txn_date").agg(
        n_near_threshold.alias("n_near"),
        (F.count("*") - n_near_threshold).alias("n_other"),
        F.count_if(F.col("total_value_usd") >= REPORTING_THRESHOLD_USD).alias(
            "n_above"
        ),
    )
    running_count = F.sum("n_other").over(
        Window.partitionBy("vendor_id").orderBy("txn_date")
    )
    n_preceding = (running_count - F.col("n_above")).alias("others_before")
    return (
        daily_counts_df.select("vendor_id", "txn_date", "n_near", n_preceding)
        .filter("n_near > 0")
        .drop("n_near")
    )


def structuring_bursts(
    ledger: DataFrame, max_gap_days: int = MAX_BURST_GAP_DAYS
) -> DataFrame:
    """Sessionise each vendor's near-threshold payments into bursts that suggest a split payment."""
    daily_totals_df = (
        ledger.filter(is_near_threshold())
        .groupBy("vendor_id", "txn_date")
        .agg(F.count("*").alias("n_txns"), F.sum("total_value_usd").alias("value_usd"))
    )
    vendor_window = Window.partitionBy("vendor_id").orderBy("txn_date")
    starts_burst = (
        F.datediff("txn_date", F.lag("txn_date").over(vendor_window)) > max_gap_days
    )
    return (
        daily_totals_df.withColumn("starts_burst", starts_burst)
        .withColumn("burst_no", F.count_if("starts_burst").over(vendor_window))
        .groupBy("vendor_id", "burst_no")
        .agg(
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
            F.sum("n_txns").alias("n_txns"),
            F.sum("value_usd").alias("burst_value_usd"),
        )
        .filter(F.col("n_txns") >= MIN_PAYMENTS)
        .drop("burst_no")
    )


def structuring_windows(
    ledger: DataFrame, window_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Return the sliding windows in which a vendor made multiple near-threshold payments.

    Windows use calendar dates, so they are time zone independent. ``ledger`` may be a stream.
    """
    window_starts = F.array(
        *(F.date_sub("txn_date", offset) for offset in range(window_days))
    )
    return (
        ledger.filter(is_near_threshold())
        .withColumn("window_start", F.explode(window_starts))
        .groupBy("vendor_id", "window_start")
        .agg(
            F.date_add("window_start", window_days - 1).alias("window_end"),
            F.count("*").alias("near_ctr_txns"),
            F.sum("total_value_usd").alias("window_value_usd"),
        )
        .filter(F.col("near_ctr_txns") >= MIN_PAYMENTS)
    )
