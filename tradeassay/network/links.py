"""Exact neighbor counts for vendors that share goods, without enumerating vendor pairs.

Vendors are indexed so that a set of them can be stored as a sparse bitmap of non-zero 64-bit
words. A vendor's neighbors are the union of its goods' bitmaps. Vendors with the same popular
goods share a signature (``kind``), and those large bitmaps are unioned once per signature.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay.operators.lookup import Lookup
from tradeassay.operators.running import with_row_numbers
from tradeassay.operators.staging import materialize

# Goods are popular if their vendor count exceeds both this and sqrt(total memberships).
MIN_POPULAR_GOODS_VENDORS = 16


def count_links(memberships: DataFrame) -> DataFrame:
    """Compute ``n_links``, the exact number of other vendors each vendor shares goods with."""
    n_memberships, max_vendors = memberships.agg(
        F.count("*"), F.max("n_vendors")
    ).first()
    threshold = max(MIN_POPULAR_GOODS_VENDORS, math.isqrt(n_memberships))
    bitmaps = Lookup.staged(_build_vendor_bitmaps(memberships), ["goods_id"])

    def union_bitmaps(df: DataFrame, group_col: str) -> DataFrame:
        words = bitmaps.attach(
            df.select(group_col, "goods_id"), "inner", spread_by=group_col
        )
        return words.groupBy(group_col, "word").agg(F.bit_or("bits").alias("bits"))

    regular_bitmaps = union_bitmaps(
        memberships.filter(F.col("n_vendors") <= threshold), "vendor_id"
    )
    partial_counts = regular_bitmaps.selectExpr(
        "vendor_id", "bit_count(bits) AS n_reached"
    )
    if (max_vendors or 0) > threshold:
        popular_memberships = memberships.filter(F.col("n_vendors") > threshold)
        signatures = Lookup.staged(
            _compute_membership_signatures(popular_memberships), ["vendor_id"]
        )
        representatives = signatures.table.groupBy("kind").agg(
            F.min("vendor_id").alias("vendor_id")
        )
        signature_goods = Lookup.staged(representatives, ["vendor_id"]).attach(
            popular_memberships, "inner", "goods_id"
        )
        partial_counts = _count_links_with_popular_goods(
            regular_bitmaps,
            signatures,
            materialize(union_bitmaps(signature_goods, "kind")),
        )
    # Subtract one to exclude the vendor itself.
    return partial_counts.groupBy("vendor_id").agg(
        (F.sum("n_reached") - 1).alias("n_links")
    )


def _build_vendor_bitmaps(memberships: DataFrame) -> DataFrame:
    """Build a bitmap per ``goods_id``, indexing vendors by most popular goods for compactness."""
    top_goods = F.max(F.struct("n_vendors", "goods_id")).alias("largest")
    vendors = memberships.groupBy("vendor_id").agg(
        top_goods, F.lit(0).alias("everyone")
    )
    indexed = with_row_numbers(
        vendors, ["everyone"], ["largest", "vendor_id"], "number"
    )
    return (
        Lookup.staged(indexed.select("vendor_id", "number"), ["vendor_id"])
        .attach(memberships, spread_by="goods_id")
        .groupBy("goods_id", F.expr("number DIV 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(number % 64))) AS bits"))
    )


def _compute_membership_signatures(popular_memberships: DataFrame) -> DataFrame:
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "goods_id")) for seed in (0, 1))
    return popular_memberships.groupBy("vendor_id").agg(
        F.concat_ws(":", *hashes).alias("kind")
    )


def _count_links_with_popular_goods(
    regular_bitmaps: DataFrame, signatures: Lookup, popular_bitmaps: DataFrame
) -> DataFrame:
    """Return partial counts of vendors linked via popular goods and only via other goods."""
    cardinalities = popular_bitmaps.groupBy("kind").agg(
        F.sum(F.bit_count("bits")).alias("n_reached")
    )
    popular_counts = Lookup.staged(cardinalities, ["kind"]).attach(
        signatures.table, spread_by="vendor_id"
    )
    popular_lookup = Lookup(
        popular_bitmaps.withColumnRenamed("bits", "covered"), ["kind", "word"]
    )
    return (
        popular_lookup.attach(
            signatures.attach(materialize(regular_bitmaps), spread_by="word"),
            spread_by="vendor_id",
        )
        .selectExpr("vendor_id", "bit_count(bits & ~coalesce(covered, 0)) AS n_reached")
        .unionByName(popular_counts.drop("kind"))
    )
