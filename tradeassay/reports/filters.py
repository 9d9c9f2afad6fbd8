"""The dashboard's country, commodity and tier filters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay.functions.numeric import total
from tradeassay.operators.running import with_row_numbers
from tradeassay.policy import COMPOSITE

FILTER_COLUMNS = ["vendor_country", "commodity", "risk_tier"]


@dataclass(frozen=True)
class Filters:
    """Values to keep, matched exactly. An empty list disables that filter."""

    countries: Sequence[str] = ()
    commodities: Sequence[str] = ()
    tiers: Sequence[str] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the rows that match all three filters."""
        for column, selected in zip(
            FILTER_COLUMNS, (self.countries, self.commodities, self.tiers)
        ):
            if selected:
                df = df.filter(F.col(column).isin(*selected))
        return df


def get_filter_options(scored_df: DataFrame) -> DataFrame:
    """Return the distinct values for each filter, numbered in code point order."""
    options_df = scored_df.unpivot(
        [], FILTER_COLUMNS, "filter_name", "filter_value"
    ).distinct()
    numbered_df = with_row_numbers(
        options_df, ["filter_name"], ["filter_value"], "sort_no"
    )
    return numbered_df.select(*options_df.columns, F.col("sort_no").cast("int"))


def filter_totals(scored_df: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of single filter values, where null means "all".

    Pre-aggregates by filter columns and vendor, because the cube expands each row eightfold.
    """
    vendor_totals_df = scored_df.groupBy(*FILTER_COLUMNS, "vendor_id").agg(
        F.count("*").alias("n_txns"),
        F.count_if(F.col("is_fraud") == 1).alias("n_fraud"),
        F.sum("total_value_usd").alias("value_usd"),
        F.sum(COMPOSITE).alias("composite_sum"),
        F.count(COMPOSITE).alias("n_scored"),
    )
    return vendor_totals_df.cube(*FILTER_COLUMNS).agg(
        F.sum("n_txns").alias("n_txns"),
        F.count_distinct("vendor_id").alias("n_vendors"),
        F.sum("n_fraud").alias("n_fraud"),
        total("value_usd").alias("total_value_usd"),
        F.try_divide(F.sum("composite_sum"), F.sum("n_scored")).alias("avg_composite"),
    )
