"""Investigation job: run the detectors not covered by the four daily alert reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradeassay.detectors import (
    activity,
    case_file,
    countries,
    invoices,
    market,
    prices,
    vendors,
)
from tradeassay.detectors.structuring import structuring_bursts
from tradeassay.network.communities import vendor_communities
from tradeassay.network.exposure import (
    compute_sanction_exposure,
    find_sanctioned_vendors,
)
from tradeassay.network.graph import VendorGraph
from tradeassay.network.rings import vendor_rings
from tradeassay.plans.scoring import get_current_ledger
from tradeassay.scoring.composite import scored_ledger
from tradeassay.scoring.screening import find_newly_flagged_vendors
from tradeassay.sinks.store import Store
from tradeassay.sources.enrichment import Enrichment
from tradeassay.sources.inputs import Inputs
from tradeassay.sources.spot_prices import get_daily_closes


def run_investigation(inputs: Inputs, store: Store) -> dict[str, DataFrame]:
    """Store the vendor case file, the vendor network and the additional detectors' findings."""
    ledger = get_current_ledger(inputs, store)
    commodities = inputs["commodities"]
    enrichment = Enrichment.read(inputs).stored_in(store)
    graph = VendorGraph.of(ledger)
    builders = {
        "vendor_case_file": lambda: case_file.vendor_case_file(
            ledger, scored_ledger(ledger, enrichment), inputs["sanctioned_places"]
        ),
        "vendor_corridor_ranking": lambda: vendors.rank_vendors_by_corridor(ledger),
        "vendor_activity_spikes": lambda: activity.detect_activity_spikes(ledger),
        "vendor_rolling_week": lambda: activity.compute_rolling_weekly_activity(ledger),
        "vendor_trade_share": lambda: countries.compute_vendor_trade_shares(
            ledger, commodities, enrichment.trade_flows
        ),
        "ghost_shipment_volumes": lambda: activity.detect_ghost_shipments(ledger),
        "structuring_bursts": lambda: structuring_bursts(ledger),
        "multiple_invoicing": lambda: invoices.multiple_invoicing(ledger),
        "price_anomalies_unmasked": lambda: prices.detect_anomalies_iteratively(ledger),
        "sanctions_lookback": lambda: find_newly_flagged_vendors(
            ledger, enrichment.tokens
        ),
        "sanction_exposure_hops": lambda: compute_sanction_exposure(
            graph, find_sanctioned_vendors(ledger, enrichment.tokens)
        ),
        "vendor_rings": lambda: vendor_rings(graph, ledger),
        "vendor_communities": lambda: vendor_communities(graph, ledger),
    }
    if "spot_quotes" in inputs:
        builders["invoice_vs_market_close"] = lambda: market.compare_invoices_to_market(
            ledger, get_daily_closes(inputs["spot_quotes"]), commodities
        )
    return store.replace_tables(builders)
