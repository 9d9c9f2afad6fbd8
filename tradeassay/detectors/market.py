"""Validate ledger prices against market data, since a falsified benchmark can mask mispricing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeassay.functions.risk import deviation_pct, drift_flag
from tradeassay.operators.lookup import Lookup
from tradeassay.policy import DRIFT_TOLERANCE_PCT


def compute_mean_benchmarks(ledger: DataFrame) -> DataFrame:
    """Compute the ledger's mean benchmark price for each commodity."""
    return ledger.groupBy("commodity").agg(
        F.avg("market_spot_price").alias("ledger_avg_price")
    )


def validate_benchmarks(
    ledger: DataFrame,
    latest_prices: DataFrame,
    tolerance_pct: float = DRIFT_TOLERANCE_PCT,
) -> DataFrame:
    """Flag commodities whose mean benchmark has drifted from the latest market price."""
    spot_prices_df = latest_prices.selectExpr(
        "commodity", "spot_price AS current_spot"
    ).dropna()
    deviation = deviation_pct("ledger_avg_price", "current_spot")
    return spot_prices_df.join(compute_mean_benchmarks(ledger), "commodity").select(
        "commodity",
        F.round("ledger_avg_price", 4).alias("ledger_avg_price"),
        "current_spot",
        F.round(deviation, 2).alias("deviation_pct"),
        drift_flag(deviation, tolerance_pct).alias("flag"),
    )


def flag_daily_drift(
    daily_closes: DataFrame,
    commodities: DataFrame,
    benchmarks: DataFrame,
    tolerance_pct: float = DRIFT_TOLERANCE_PCT,
) -> DataFrame:
    """Flag days when a commodity's mean benchmark deviates from its close beyond the tolerance."""
    deviation = deviation_pct("ledger_avg_price", "market_close")
    return (
        _get_market_closes(daily_closes, commodities)
        .join(benchmarks.dropna(), "commodity")
        .withColumns(
            {"deviation_pct": deviation, "flag": drift_flag(deviation, tolerance_pct)}
        )
    )


def compare_invoices_to_market(
    ledger: DataFrame, daily_closes: DataFrame, commodities: DataFrame
) -> DataFrame:
    """Compare each invoice and its benchmark with the last close on or before the trade date.

    The as-of price is resolved once per commodity and date, then equi-joined to the ledger.
    """
    trade_dates_df = ledger.selectExpr(
        "commodity", "txn_date", "true AS traded"
    ).distinct()
    quotes_df = _get_market_closes(daily_closes, commodities).withColumn(
        "txn_date", F.col("price_date")
    )
    # Sort quotes before trades on the same date so the forward fill includes that day's close.
    as_of_window = Window.partitionBy("commodity").orderBy(
        "txn_date", F.asc_nulls_first("traded")
    )
    forward_fill_cols = {
        name: F.last(name, ignorenulls=True).over(as_of_window)
        for name in ("price_date", "market_close")
    }
    as_of_prices_df = (
        trade_dates_df.unionByName(quotes_df, allowMissingColumns=True)
        .withColumns(forward_fill_cols)
        .dropna(subset=["traded", "market_close"])
    )
    priced_df = Lookup.staged(as_of_prices_df, ["commodity", "txn_date"]).attach(ledger)
    return priced_df.select(
        "transaction_id",
        "price_date",
        "market_close",
        deviation_pct("unit_price_usd", "market_close").alias("invoice_dev_pct"),
        deviation_pct("market_spot_price", "market_close").alias("benchmark_dev_pct"),
    )


def _get_market_closes(daily_closes: DataFrame, commodities: DataFrame) -> DataFrame:
    return daily_closes.join(commodities, "ticker").selectExpr(
        "commodity", "price_date", "close_price * factor AS market_close"
    )
