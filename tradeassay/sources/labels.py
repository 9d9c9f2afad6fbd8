"""Join separately stored fraud labels to their transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay.operators.latest import latest_per_key

LABEL_COLUMNS = ("is_fraud", "fraud_type")


def fill_labels(ledger: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each transaction's label, falling back to its latest review verdict, then to 0.

    Only unlabelled transactions are shuffled for the join with the reviews.
    """
    decided_reviews = reviews.filter("is_fraud IS NOT NULL")
    verdicts = latest_per_key(
        decided_reviews, ["transaction_id"], ["reviewed_at", "review_id"]
    ).selectExpr("transaction_id", "is_fraud AS verdict", "fraud_type AS verdict_type")
    labels = ledger.select("transaction_id", *LABEL_COLUMNS)
    has_verdict = F.col("verdict").isNotNull()
    fraud_type = F.when(has_verdict, F.col("verdict_type")).otherwise(
        F.col("fraud_type")
    )
    filled_labels = (
        labels.filter("is_fraud IS NULL")
        .join(verdicts, "transaction_id", "left")
        .select(
            "transaction_id",
            F.coalesce("verdict", F.lit(0)).alias("is_fraud"),
            fraud_type.alias("fraud_type"),
            F.when(has_verdict, "review").otherwise("default").alias("label_source"),
        )
    )
    existing_labels = labels.filter("is_fraud IS NOT NULL").withColumn(
        "label_source", F.lit("ledger")
    )
    return existing_labels.unionByName(filled_labels)


def get_missing_label_columns(df: DataFrame) -> list[str]:
    """Return the label columns missing from ``df``."""
    return [name for name in LABEL_COLUMNS if name not in df.columns]


def restore_label_columns(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add missing label columns to ``df`` by joining the ledger on ``transaction_id``."""
    missing_columns = get_missing_label_columns(df)
    if not missing_columns:
        return df
    return df.join(
        ledger.select("transaction_id", *missing_columns), "transaction_id", "left"
    )
