"""Detect multiple invoicing, where the same goods are billed more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay.operators.lookup import Lookup

# Invoices that match on these columns are treated as billing the same goods.
GOODS_KEY = ["txn_date", "commodity", "volume_mt", "total_value_usd"]


def find_duplicate_candidates(ledger: DataFrame) -> DataFrame:
    """Return positive-value invoices whose ``GOODS_KEY`` hash occurs more than once.

    Most goods are billed once, so counting 8-byte hashes filters them out before full rows are
    grouped. Callers group by ``GOODS_KEY`` to remove rare false positives from hash collisions.
    """
    hashed_df = ledger.filter("total_value_usd > 0").withColumn(
        "fingerprint", F.xxhash64(*GOODS_KEY)
    )
    duplicate_hashes_df = (
        hashed_df.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    return (
        Lookup.staged(duplicate_hashes_df, ["fingerprint"])
        .attach(hashed_df, "inner")
        .drop("fingerprint")
    )


def multiple_invoicing(ledger: DataFrame) -> DataFrame:
    """Return goods invoiced more than once, with the earliest booking and excess billed value."""
    vendor_counts_df = (
        find_duplicate_candidates(ledger)
        .groupBy(*GOODS_KEY, "vendor_id")
        .agg(
            F.count("*").alias("n_invoices"),
            F.min(F.struct("booked_at", "transaction_id")).alias("first_booking"),
        )
    )
    return (
        vendor_counts_df.groupBy(*GOODS_KEY)
        .agg(
            F.sum("n_invoices").alias("n_invoices"),
            F.count("*").alias("n_vendors"),
            F.min("first_booking")["transaction_id"].alias("first_transaction_id"),
        )
        .filter("n_invoices > 1")
        .selectExpr("*", "(n_invoices - 1) * total_value_usd AS excess_value_usd")
    )
