"""Summary reports for a scoring run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeassay.policy import ALL_SCORES, COMPOSITE


def tier_distribution(scored_df: DataFrame) -> DataFrame:
    """Return each tier's row count, share and number of rows with a null composite."""
    tiers_df = scored_df.groupBy("risk_tier").agg(
        F.count("*").alias("n_txns"),
        F.count_if(F.isnull(COMPOSITE)).alias("n_unscored"),
    )
    # The unpartitioned window is safe because it spans at most four rows.
    share_pct = 100 * F.col("n_txns") / F.sum("n_txns").over(Window.partitionBy())
    return tiers_df.select(
        "risk_tier", "n_txns", F.bround(share_pct, 1).alias("share_pct"), "n_unscored"
    )


def get_top_transactions(scored_df: DataFrame, top: int = 10) -> DataFrame:
    """Return the highest-risk transactions with their rank and scores."""
    sort_cols = [F.desc(COMPOSITE), "transaction_id"]
    return (
        scored_df.orderBy(*sort_cols)
        .limit(top)
        .dropna(subset=[COMPOSITE])
        .select(
            F.row_number().over(Window.orderBy(*sort_cols)).alias("risk_rank"),
            "transaction_id",
            "txn_date",
            "vendor_id",
            "vendor_country",
            "fraud_type",
            *ALL_SCORES,
            "risk_tier",
        )
    )


def compute_control_totals(scored_df: DataFrame, tokens_df: DataFrame) -> DataFrame:
    """Return one row of counts for validating a run. ``scored_df`` must include ``is_outlier``."""
    n_txns = F.count("*")
    n_sanctioned = F.count_if(F.col("ofac_risk_score") == 100)
    n_outliers = F.count_if("is_outlier")
    return scored_df.agg(
        n_txns.alias("n_txns"),
        F.count_distinct("vendor_id").alias("n_vendors"),
        tokens_df.agg(F.count("*")).scalar().alias("n_tokens"),
        n_sanctioned.alias("n_sanctioned"),
        F.bround(F.try_divide(100 * n_sanctioned, n_txns), 1).alias("sanctioned_pct"),
        n_outliers.alias("n_outliers"),
        F.bround(F.try_divide(100 * n_outliers, n_txns), 2).alias("outlier_pct"),
        F.count_if(F.isnull(COMPOSITE)).alias("n_unscored"),
    )
