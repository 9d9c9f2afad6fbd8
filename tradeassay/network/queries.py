"""Predefined vendor network queries over an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeassay.network import communities, exposure, rings
from tradeassay.network.graph import VendorGraph
from tradeassay.operators.staging import run_concurrently
from tradeassay.sources.enrichment import read_tokens
from tradeassay.sources.inputs import Inputs


def vendor_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of vendors connected by invoicing the same goods."""
    ledger = Inputs(spark, data_dir)["ledger"]
    return rings.vendor_rings(VendorGraph.of(ledger), ledger)


def sanction_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's hop distance, via shared invoices, to the nearest sanctioned vendor."""
    inputs = Inputs(spark, data_dir)
    graph, sources = run_concurrently(
        spark,
        lambda: VendorGraph.of(inputs["ledger"]),
        lambda: exposure.find_sanctioned_vendors(inputs["ledger"], read_tokens(inputs)),
    )
    return exposure.compute_sanction_exposure(graph, sources)


def vendor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rings into densely connected communities, separating out high-degree hubs."""
    ledger = Inputs(spark, data_dir)["ledger"]
    return communities.vendor_communities(VendorGraph.of(ledger), ledger)
