"""Parse official trade values from the raw JSON responses of a trade statistics API."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeassay.functions.numeric import total
from tradeassay.operators.latest import latest_per_key
from tradeassay.sources.answers import parse_responses

FLOW_NAMES = {"M": "Import", "X": "Export"}
# Harmonized System (HS) chapters for precious metals, copper and aluminium.
METAL_CHAPTERS = ("71", "74", "76")


@dataclass(frozen=True)
class TradeScope:
    """The reporting country (M49 code), year and flow direction to filter trade data by."""

    reporter_code: int = 842
    trade_year: int = 2023
    flow_code: str = "M"


def build_flow_grid(
    responses: DataFrame,
    countries: DataFrame,
    commodities: DataFrame,
    scope: TradeScope = TradeScope(),
) -> DataFrame:
    """Return one row per partner country and HS chapter, with nulls for unreported values."""
    # The Harmonized System has under a hundred chapters, so they fit in one array.
    chapters = (
        commodities.filter("hs_chapter IS NOT NULL")
        .groupBy("hs_chapter")
        .agg(F.min("hs_description").alias("hs_description"))
        .agg(F.collect_list(F.struct("hs_chapter", "hs_description")))
    )
    country_chapters = (
        countries.filter("m49_code IS NOT NULL")
        .withColumn("chapters", chapters.scalar())
        .select("country", "m49_code", F.inline("chapters"))
    )
    reported_values = _sum_reported_values(responses, scope)
    return country_chapters.join(
        reported_values, ["m49_code", "hs_chapter"], "left"
    ).select(
        *country_chapters.columns,
        "trade_value_usd",
        F.lit(FLOW_NAMES[scope.flow_code]).alias("flow"),
        F.lit(scope.trade_year).alias("trade_year"),
    )


def build_flow_matrix(
    grid: DataFrame, chapters: Sequence[str] = METAL_CHAPTERS
) -> DataFrame:
    """Pivot to one row per country and one whole-dollar column per chapter, with 0 for nulls."""

    def sum_chapter_usd(chapter: str) -> Column:
        return F.bround(
            total(F.when(F.col("hs_chapter") == chapter, F.col("trade_value_usd")))
        )

    return grid.groupBy("country").agg(
        *(sum_chapter_usd(code).alias(f"hs_{code}") for code in chapters)
    )


def _sum_reported_values(responses: DataFrame, scope: TradeScope) -> DataFrame:
    """Sum the values within the latest valid response per request, never across responses."""
    in_scope = (
        (F.col("reporter_code") == scope.reporter_code)
        & (F.col("trade_year") == scope.trade_year)
        & (F.col("flow_code") == scope.flow_code)
    )
    records = F.try_variant_get(
        "document", "$.data", "array<struct<primaryValue: variant>>"
    )
    total_value = F.aggregate(
        "records", F.lit(0.0), lambda acc, record: acc + _parse_amount(record)
    )
    response_totals = (
        parse_responses(responses.filter(in_scope))
        # Exploding a one-element array blocks filter pushdown, which would re-parse the payload.
        .withColumn("records", F.explode(F.array(records)))
        .select(
            F.col("partner_code").alias("m49_code"),
            "hs_chapter",
            F.when(F.array_size("records") > 0, total_value).alias("trade_value_usd"),
            "fetched_at",
            "response_id",
        )
        .filter("trade_value_usd IS NOT NULL")
    )
    order_by = ["fetched_at", "response_id"]
    return latest_per_key(response_totals, ["m49_code", "hs_chapter"], order_by).drop(
        *order_by
    )


def _parse_amount(record: Column) -> Column:
    """Parse a record's value: 0 if missing, or null if non-numeric, which makes the sum null."""
    value = record["primaryValue"]
    value_type = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return F.when(record.isNotNull() & (value_type == "VOID"), 0.0).when(
        value_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), value.try_cast("double")
    )
