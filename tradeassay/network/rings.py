"""Vendor rings: connected components of the shared-invoice graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay.network.graph import VendorGraph, with_fraud_counts
from tradeassay.network.links import count_links
from tradeassay.operators.lookup import Lookup


def vendor_rings(graph: VendorGraph, ledger: DataFrame) -> DataFrame:
    """Return each linked vendor's direct link count and its ring's id, size and fraud count."""
    by_ring = with_fraud_counts(graph.vendors, ledger).groupBy("ring_id")
    fraud_lookup = Lookup.staged(
        by_ring.agg(F.sum("n_fraud").alias("ring_fraud_txns")), ["ring_id"]
    )
    linked_vendors = graph.vendors.join(count_links(graph.memberships), "vendor_id")
    return fraud_lookup.attach(linked_vendors, spread_by="vendor_id").select(
        "vendor_id", "ring_id", "ring_size", "n_links", "ring_fraud_txns"
    )
