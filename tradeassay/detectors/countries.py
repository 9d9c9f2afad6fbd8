"""Country-level ledger summaries and reconciliation against official trade statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay.functions.numeric import round_mean, total
from tradeassay.functions.risk import price_deviation_pct, trade_share_flag
from tradeassay.operators.lookup import Lookup
from tradeassay.operators.running import with_running_totals
from tradeassay.operators.staging import materialize


def summarise_countries(ledger: DataFrame) -> DataFrame:
    """Aggregate volume, vendors, fraud and mispricing per country, with cumulative volume."""
    n_txns, n_fraud = F.count("*"), F.sum("is_fraud")
    country_stats_df = materialize(
        ledger.groupBy("vendor_country").agg(
            n_txns.alias("total_txns"),
            F.count_distinct("vendor_id").alias("unique_vendors"),
            F.round(F.sum("total_value_usd") / 1e6, 3).alias("total_volume_musd"),
            round_mean(F.avg("total_value_usd")).alias("avg_txn_usd"),
            F.round(F.max("total_value_usd"), 2).alias("max_txn_usd"),
            n_fraud.alias("fraud_txns"),
            F.round(100 * n_fraud / n_txns, 2).alias("fraud_rate_pct"),
            F.round(F.avg(price_deviation_pct()), 2).alias("avg_price_dev_pct"),
        )
    )
    # Group by volume so that tied countries get the same running total.
    volume_groups_df = country_stats_df.groupBy(
        F.col("total_volume_musd").alias("volume")
    ).agg(F.sum("total_volume_musd").alias("step"))
    running_totals_df = with_running_totals(
        volume_groups_df, [], [F.desc_nulls_last("volume")], {"so_far": F.col("step")}
    )
    return country_stats_df.join(
        running_totals_df, F.expr("total_volume_musd <=> volume")
    ).select(
        *country_stats_df.columns, F.round("so_far", 3).alias("cumulative_volume_musd")
    )


def reconcile_trade(
    ledger: DataFrame, commodities: DataFrame, trade_flows: DataFrame
) -> DataFrame:
    """Compute the ledger's share of official trade per country and HS chapter."""
    ledger_totals_df = _sum_by_hs_chapter(ledger, commodities, ["vendor_country"])
    return (
        ledger_totals_df.join(
            _select_official_totals(trade_flows),
            ["vendor_country", "hs_chapter"],
            "left",
        )
        .selectExpr(
            "vendor_country AS country",
            "hs_chapter",
            "invoiced_usd AS ledger_total_usd",
            "official_total_usd",
            "round(try_divide(invoiced_usd, official_total_usd), 6) AS ratio",
        )
        .withColumn("tbml_flag", trade_share_flag("ratio"))
    )


def compute_vendor_trade_shares(
    ledger: DataFrame, commodities: DataFrame, trade_flows: DataFrame
) -> DataFrame:
    """Compute each vendor's share of its country's official trade per HS chapter."""
    official_lookup = Lookup.staged(
        _select_official_totals(trade_flows), ["vendor_country", "hs_chapter"]
    )
    vendor_totals_df = _sum_by_hs_chapter(
        ledger, commodities, ["vendor_id", "vendor_country"]
    )
    return (
        official_lookup.attach(vendor_totals_df, spread_by="vendor_id")
        .selectExpr(
            "vendor_id",
            "vendor_country",
            "hs_chapter",
            "invoiced_usd AS vendor_total_usd",
            "official_total_usd",
            "try_divide(invoiced_usd, official_total_usd) AS trade_share",
        )
        .withColumn("flag", trade_share_flag("trade_share"))
    )


def _sum_by_hs_chapter(
    ledger: DataFrame, commodities: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    hs_chapters_df = commodities.filter("hs_chapter IS NOT NULL").select(
        "commodity", "hs_chapter"
    )
    classified_df = Lookup(hs_chapters_df, ["commodity"]).attach(ledger, "inner")
    return classified_df.groupBy(*group_cols, "hs_chapter").agg(
        total("total_value_usd").alias("invoiced_usd")
    )


def _select_official_totals(trade_flows: DataFrame) -> DataFrame:
    return trade_flows.selectExpr(
        "country AS vendor_country",
        "hs_chapter",
        "trade_value_usd AS official_total_usd",
    )
