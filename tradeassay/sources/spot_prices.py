"""Derive market prices from polled quotes that may be duplicated, conflicting or late."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay.operators.latest import latest_per_key

MAIN_METALS = ("Gold_Bullion", "Silver_Ingot", "Copper_Cathode", "Aluminum_Ingot")

_POLL_ORDER = ("fetched_at", "quote_id")


def get_daily_closes(quotes: DataFrame) -> DataFrame:
    """Return the last fetched non-null ``close_price`` per ``ticker`` and ``price_date``."""
    return _get_latest_closes(quotes, ["ticker", "price_date"])


def get_latest_prices(quotes: DataFrame, commodities: DataFrame) -> DataFrame:
    """Return each commodity's latest closing price in its price unit, or null if unavailable."""
    return commodities.join(
        _get_latest_closes(quotes, ["ticker"]), "ticker", "left"
    ).select(
        "commodity",
        "price_unit",
        "price_date",
        F.round(F.col("close_price") * F.col("factor"), 4).alias("spot_price"),
    )


def get_price_history(
    quotes: DataFrame,
    commodities: DataFrame,
    commodity_names: Sequence[str] = MAIN_METALS,
    months: int = 12,
) -> DataFrame:
    """Pivot the last ``months`` of quoted closes to one row per day and one column per commodity.

    A date is included if any selected commodity has a quote for it. Missing prices remain null.
    """
    tickers = commodities.filter(F.col("commodity").isin(*commodity_names)).select(
        "commodity", "ticker"
    )
    order_key = F.when(F.col("close_price").isNotNull(), F.struct(*_POLL_ORDER))
    daily_closes = (
        quotes.groupBy("ticker", "price_date")
        .agg(F.max_by("close_price", order_key).alias("close_price"))
        .join(tickers, "ticker")
    )
    price_columns = (
        F.max(F.when(F.col("commodity") == name, F.col("close_price"))).alias(
            name.lower()
        )
        for name in commodity_names
    )
    cutoff_date = daily_closes.agg(F.add_months(F.max("price_date"), -months)).scalar()
    return (
        daily_closes.groupBy("price_date")
        .agg(*price_columns)
        .filter(F.col("price_date") > cutoff_date)
    )


def _get_latest_closes(quotes: DataFrame, keys: Sequence[str]) -> DataFrame:
    priced_quotes = quotes.filter("close_price IS NOT NULL").select(
        "ticker", "price_date", "close_price", *_POLL_ORDER
    )
    return latest_per_key(priced_quotes, keys, ["price_date", *_POLL_ORDER]).drop(
        *_POLL_ORDER
    )
