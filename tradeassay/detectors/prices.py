"""Detect invoice price outliers within each commodity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradeassay.operators.clipping import find_clipped_rows
from tradeassay.operators.zscores import find_z_score_outliers

PRICE_Z_THRESHOLD = 2
ITERATIVE_Z_THRESHOLD = 3


def detect_price_anomalies(
    ledger: DataFrame, z_threshold: float = PRICE_Z_THRESHOLD
) -> DataFrame:
    """Return invoices priced over ``z_threshold`` standard deviations from the commodity mean."""
    return find_z_score_outliers(
        ledger, ["commodity"], "unit_price_usd", z_threshold
    ).selectExpr(
        "transaction_id",
        "txn_date",
        "vendor_id",
        "vendor_country",
        "commodity",
        "round(unit_price_usd, 4) AS unit_price_usd",
        "round(market_spot_price, 4) AS market_spot_price",
        "round(group_mean, 4) AS commodity_mean_price",
        "round(group_std, 4) AS commodity_std_price",
        "round(z_score, 4) AS z_score",
        "is_fraud",
    )


def detect_anomalies_iteratively(
    ledger: DataFrame, z_threshold: float = ITERATIVE_Z_THRESHOLD
) -> DataFrame:
    """Find price outliers per commodity by sigma clipping until no outliers remain.

    Extreme prices inflate the standard deviation, masking smaller outliers in a single pass.
    """
    prices_df = ledger.select("transaction_id", "commodity", "unit_price_usd")
    return find_clipped_rows(prices_df, "commodity", "unit_price_usd", z_threshold)
