"""Vendor-level ledger aggregations: totals, laundering risk tiers and peer rankings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeassay.functions.numeric import total
from tradeassay.functions.risk import is_near_threshold, price_deviation_pct
from tradeassay.functions.text import normalise_place
from tradeassay.operators.lookup import Lookup, fits_broadcast
from tradeassay.operators.running import with_row_numbers

VENDOR_KEY = ["vendor_id", "vendor_country"]

# Laundering tiers in descending order of risk, and the thresholds for MEDIUM and LOW.
LAUNDERING_TIERS = ("HIGH", "MEDIUM", "LOW", "CLEAN")
MEDIUM_DEVIATION_PCT = 20
MEDIUM_NEAR_THRESHOLD_TXNS = 3
LOW_DEVIATION_PCT = 5


def build_vendor_rollup(ledger: DataFrame, sanctioned_places: DataFrame) -> DataFrame:
    """Aggregate count, total and mean value per vendor and country, and add a sanctions flag.

    Countries must fully match a short-list entry, ignoring case and padding but not hyphens.
    """
    totals_df = ledger.groupBy(*VENDOR_KEY).agg(
        F.count("*").alias("total_txns"),
        total("total_value_usd").alias("total_value_usd"),
        F.avg("total_value_usd").alias("avg_value_usd"),
    )
    return _with_sanctions_flag(
        totals_df,
        sanctioned_places,
        lambda col_name: normalise_place(col_name, " "),
        "vendor_id",
    )


def assign_laundering_tiers(
    ledger: DataFrame, sanctioned_places: DataFrame
) -> DataFrame:
    """Assign vendor risk tiers based on sanctions, then mispricing and near-threshold payments.

    A country counts as sanctioned only if it exactly matches a short-list entry. The ledger is
    aggregated only once, so it may be a streaming DataFrame.
    """
    flagged_df = _with_sanctions_flag(
        ledger, sanctioned_places, F.col, "transaction_id"
    )
    vendor_stats_df = flagged_df.groupBy("vendor_id").agg(
        F.count("*").alias("n_txns"),
        F.sum("total_value_usd").alias("total_volume_usd"),
        F.avg(price_deviation_pct()).alias("avg_price_dev_pct"),
        F.round(F.max(price_deviation_pct()), 2).alias("max_price_dev_pct"),
        F.max("is_sanctioned").alias("any_sanctioned"),
        F.count_if(is_near_threshold()).alias("near_ctr_txns"),
    )
    deviation = F.col("avg_price_dev_pct")
    is_structuring = F.col("near_ctr_txns") >= MEDIUM_NEAR_THRESHOLD_TXNS
    tier = (
        F.when(F.col("any_sanctioned") == 1, "HIGH")
        .when((deviation > MEDIUM_DEVIATION_PCT) | is_structuring, "MEDIUM")
        .when(deviation > LOW_DEVIATION_PCT, "LOW")
        .otherwise("CLEAN")
    )
    return vendor_stats_df.withColumns(
        {"tbml_risk_tier": tier, "avg_price_dev_pct": F.round(deviation, 2)}
    )


def tier_sort_key() -> Column:
    """Return a sort key that orders laundering tiers from highest to lowest risk."""
    return F.array_position(F.lit(list(LAUNDERING_TIERS)), F.col("tbml_risk_tier"))


def rank_vendors_by_corridor(ledger: DataFrame) -> DataFrame:
    """Rank vendors within each country and commodity by mispricing, then by volume."""
    corridor_cols = ["vendor_country", "commodity"]
    vendor_stats_df = ledger.groupBy(*corridor_cols, "vendor_id").agg(
        F.count("*").alias("n_txns"),
        F.round(F.avg(price_deviation_pct()), 2).alias("avg_price_dev_pct"),
        F.round(F.sum("total_value_usd"), 2).alias("total_volume_usd"),
    )
    order_cols = [F.desc("avg_price_dev_pct"), F.desc("total_volume_usd"), "vendor_id"]
    ranked_df = with_row_numbers(
        vendor_stats_df, corridor_cols, order_cols, "peer_rank"
    )
    return ranked_df.withColumnRenamed("peer_rank_total", "n_peers")


def _with_sanctions_flag(
    df: DataFrame,
    sanctioned_places: DataFrame,
    join_key_fn: Callable[[str], Column],
    salt_col: str,
) -> DataFrame:
    """Add ``is_sanctioned``: 1 if the vendor country matches the short list on ``join_key_fn``."""
    short_list_df = sanctioned_places.filter("short_list").select(
        join_key_fn("place").alias("place"), "short_list"
    )
    return (
        Lookup(
            short_list_df.distinct(),
            ["place"],
            known_to_fit=fits_broadcast(short_list_df),
        )
        .attach(
            df.withColumn("place", join_key_fn("vendor_country")), spread_by=salt_col
        )
        .select(
            *df.columns, F.isnotnull("short_list").cast("int").alias("is_sanctioned")
        )
    )
