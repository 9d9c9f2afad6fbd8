"""Dashboard panels that aggregate a ledger or a filtered view of one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeassay.functions.numeric import round_mean, total
from tradeassay.functions.risk import (
    BENFORD_PROBABILITIES,
    leading_digit,
    risk_tier,
    severity_band,
)
from tradeassay.functions.text import month_label
from tradeassay.operators.lookup import Lookup
from tradeassay.operators.running import with_row_numbers
from tradeassay.policy import ALL_SCORES, COMPOSITE

# Flag a digit whose share deviates from Benford's law by more than this many percentage points.
DIGIT_GAP_LIMIT = 2
HIGH_MEAN_RISK, MEDIUM_MEAN_RISK = 50, 25
# Number of commodities per page of the heatmap matrix.
MATRIX_COLUMNS = 50


def build_summary_cube(scored_df: DataFrame) -> DataFrame:
    """Pre-aggregate counts and sums by country, commodity, tier and month for panels to roll up.

    Dashboard filters apply to the cube the same way as to the transaction rows.
    """
    col_name = "geopolitical_risk_score"
    geopolitical = (
        F.col(col_name) if col_name in scored_df.columns else F.lit(None).cast("double")
    )
    month = F.trunc("txn_date", "month").alias("month")
    return scored_df.groupBy("vendor_country", "commodity", "risk_tier", month).agg(
        F.count("*").alias("n_txns"),
        F.sum("total_value_usd").alias("value_usd"),
        F.count_if(F.col("is_fraud") == 1).alias("n_fraud"),
        F.count("is_fraud").alias("n_labelled"),
        F.sum(COMPOSITE).alias("composite_sum"),
        F.count(COMPOSITE).alias("composite_count"),
        F.sum(geopolitical).alias("geopolitical_sum"),
        F.count(geopolitical).alias("geopolitical_count"),
    )


def compute_kpis(cube_df: DataFrame) -> DataFrame:
    """Return one row: count, value, fraud among labelled rows, critical count and mean risk."""
    n_fraud = _count("n_fraud")
    return cube_df.agg(
        _count("n_txns").alias("n_txns"),
        F.round(total("value_usd") / 1e9, 2).alias("total_volume_busd"),
        n_fraud.alias("n_fraud"),
        F.round(F.try_divide(100 * n_fraud, F.sum("n_labelled")), 1).alias(
            "fraud_rate_pct"
        ),
        _count(F.expr("if(risk_tier = 'CRITICAL', n_txns, 0)")).alias("n_critical"),
        F.round(_pooled_mean("composite"), 1).alias("avg_composite"),
    )


def risk_heatmap(cube_df: DataFrame) -> DataFrame:
    """Return the row count and mean composite for each observed country and commodity pair."""
    return cube_df.groupBy("vendor_country", "commodity").agg(
        _count("n_txns").alias("n_txns"),
        round_mean(_pooled_mean("composite")).alias("mean_composite"),
    )


def get_heatmap_columns(
    heatmap_df: DataFrame, width: int = MATRIX_COLUMNS
) -> DataFrame:
    """Assign each commodity a matrix ``page`` and ``column_no``, in code point order."""
    commodities_df = heatmap_df.select("commodity", F.lit(0).alias("all")).distinct()
    return with_row_numbers(
        commodities_df, ["all"], ["commodity"], "number"
    ).selectExpr(
        f"(number - 1) DIV {width} + 1 AS page",
        f"int((number - 1) % {width}) + 1 AS column_no",
        "commodity",
    )


def pivot_heatmap(
    heatmap_df: DataFrame, headers_df: DataFrame, width: int = MATRIX_COLUMNS
) -> DataFrame:
    """Pivot the heatmap to one row per page and country and one column per commodity on the page.

    Commodities are free text with unbounded cardinality, so ``headers_df`` stores their names.
    """
    pivot_exprs = (
        F.expr(
            f"max(mean_composite) FILTER (WHERE column_no = {column_no}) AS column_{column_no}"
        )
        for column_no in range(1, width + 1)
    )
    joined_df = Lookup(headers_df, ["commodity"]).attach(
        heatmap_df, spread_by="vendor_country"
    )
    return joined_df.groupBy("page", "vendor_country").agg(*pivot_exprs)


def compute_digit_distribution(ledger_df: DataFrame) -> DataFrame:
    """Compare the observed and expected share of each leading digit of the invoice values."""
    digit_structs = ", ".join(
        f"struct({digit} AS digit, count_if(lead = {digit}) AS n_txns, {probability!r}D AS share)"
        for digit, probability in BENFORD_PROBABILITIES.items()
    )
    digits_df = (
        ledger_df.select(leading_digit("total_value_usd").alias("lead"))
        .selectExpr("count(lead) AS n_digits", f"array({digit_structs}) AS cells")
        .select("n_digits", F.inline("cells"))
    )
    observed = F.try_divide(100 * F.col("n_txns"), "n_digits")
    expected = 100 * F.col("share")
    deviation = F.abs(observed - expected)
    return digits_df.select(
        "digit",
        "n_txns",
        F.round(observed, 3).alias("observed_pct"),
        F.round(expected, 3).alias("expected_pct"),
        F.round(deviation, 3).alias("deviation"),
        F.coalesce(deviation > DIGIT_GAP_LIMIT, F.lit(False)).alias("flagged"),
    )


def compute_monthly_trend(cube_df: DataFrame) -> DataFrame:
    """Return the row count and mean composite per transaction month."""
    monthly_df = cube_df.groupBy("month").agg(
        _count("n_txns").alias("txn_count"),
        round_mean(_pooled_mean("composite")).alias("avg_risk"),
    )
    return monthly_df.withColumn("month", month_label("month"))


def count_fraud_types(ledger_df: DataFrame) -> DataFrame:
    """Return the count and share of each fraud type among fraud rows with a non-null type."""
    counts_df = (
        ledger_df.filter("is_fraud = 1 AND fraud_type IS NOT NULL")
        .groupBy("fraud_type")
        .agg(F.count("*").alias("n_txns"))
    )
    total_count = counts_df.agg(F.sum("n_txns")).scalar()
    return counts_df.withColumn("share_pct", 100 * F.col("n_txns") / total_count)


def compute_country_bands(cube_df: DataFrame) -> DataFrame:
    """Return the mean composite and geopolitical risk per country, with a severity band."""
    return cube_df.groupBy("vendor_country").agg(
        round_mean(_pooled_mean("composite")).alias("mean_composite"),
        _pooled_mean("geopolitical").alias("mean_geopolitical"),
        severity_band(
            _pooled_mean("composite"), HIGH_MEAN_RISK, MEDIUM_MEAN_RISK
        ).alias("band"),
    )


def get_top_vendors(scored_df: DataFrame, top: int = 50) -> DataFrame:
    """Return the vendors with the highest mean composite, with the mean of each available score."""
    vendors_df = scored_df.groupBy("vendor_id", "vendor_country").agg(
        F.count("*").alias("txn_count"),
        F.round(total("total_value_usd")).alias("total_value_usd"),
        *(
            round_mean(F.avg(name)).alias(name)
            for name in ALL_SCORES
            if name in scored_df.columns
        ),
    )
    top_df = vendors_df.orderBy(F.desc(COMPOSITE), "vendor_id", "vendor_country").limit(
        top
    )
    return top_df.withColumn("risk_tier", risk_tier())


def _count(count_col: Column | str) -> Column:
    return F.coalesce(F.sum(count_col), F.lit(0))


def _pooled_mean(prefix: str) -> Column:
    return F.try_divide(F.sum(f"{prefix}_sum"), F.sum(f"{prefix}_count"))
