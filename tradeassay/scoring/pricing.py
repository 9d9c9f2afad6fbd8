"""Score over- and under-invoicing by the deviation of invoice prices from their benchmarks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tradeassay.functions.numeric import clamp_upper, round_score
from tradeassay.functions.risk import price_deviation_pct


def price_delta_score() -> Column:
    """Return the percentage price deviation, capped at 100. A null price gives null, not 100."""
    return round_score(clamp_upper(price_deviation_pct(), 100))


def with_price_score(rows: DataFrame) -> DataFrame:
    """Add ``price_delta_risk_score``."""
    return rows.withColumn("price_delta_risk_score", price_delta_score())
