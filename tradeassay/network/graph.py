"""Graph of vendors linked, directly or transitively, by invoicing the same goods.

The graph is stored as bipartite vendor-goods memberships, which grow linearly with the ledger.
Explicit vendor pairs would grow quadratically.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay.detectors.invoices import GOODS_KEY, find_duplicate_candidates
from tradeassay.operators.components import connected_components
from tradeassay.operators.lookup import Lookup
from tradeassay.operators.staging import materialize


@dataclass(frozen=True)
class VendorGraph:
    """A ledger's linked vendors, materialized once for ring, exposure and community analysis.

    ``memberships`` has one row per ``vendor_id`` and shared ``goods_id``, with the goods' vendor
    count (``n_vendors``) and smallest vendor id (``first_vendor``). ``vendors`` has one row per
    ``vendor_id``, with its ``ring_id`` (the smallest vendor id in the ring) and ``ring_size``.
    """

    memberships: DataFrame
    vendors: DataFrame

    @classmethod
    def of(cls, ledger: DataFrame) -> VendorGraph:
        """Build the graph from the ledger's shared goods and the rings they form."""
        memberships = _find_shared_goods(ledger)
        return cls(memberships, _find_ring_members(memberships))

    def memberships_with_rings(self) -> DataFrame:
        """Return the memberships joined with each vendor's ``ring_id``."""
        ring_lookup = Lookup(self.vendors.select("vendor_id", "ring_id"), ["vendor_id"])
        return ring_lookup.attach(self.memberships, spread_by="goods_id")


def with_fraud_counts(vendors: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``n_fraud``, each vendor's number of transactions labelled as fraud."""
    counts = (
        ledger.filter("is_fraud = 1")
        .groupBy("vendor_id")
        .agg(F.count("*").alias("n_fraud"))
    )
    return vendors.join(counts, "vendor_id", "left").fillna(0, ["n_fraud"])


def _find_shared_goods(ledger: DataFrame) -> DataFrame:
    vendor_goods = materialize(
        find_duplicate_candidates(ledger).select(*GOODS_KEY, "vendor_id").distinct()
    )
    shared_goods = (
        vendor_goods.groupBy(*GOODS_KEY)
        .agg(F.count("*").alias("n_vendors"), F.min("vendor_id").alias("first_vendor"))
        .filter("n_vendors > 1")
        .withColumn("goods_id", F.monotonically_increasing_id())
    )
    memberships = Lookup.staged(shared_goods, GOODS_KEY).attach(
        vendor_goods, "inner", "vendor_id"
    )
    return materialize(memberships.drop(*GOODS_KEY))


def _find_ring_members(memberships: DataFrame) -> DataFrame:
    # Linking each vendor to its goods' first vendor gives the same components as all pairs.
    star_edges = memberships.selectExpr("first_vendor AS a", "vendor_id AS b").filter(
        "a != b"
    )
    members = connected_components(star_edges).toDF("vendor_id", "component")
    rings = members.groupBy("component").agg(
        F.min("vendor_id").alias("ring_id"), F.count("*").alias("ring_size")
    )
    ring_members = Lookup.staged(rings, ["component"]).attach(
        members, spread_by="vendor_id"
    )
    return materialize(ring_members.drop("component"))
