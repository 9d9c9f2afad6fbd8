"""Jobs that publish external reference data and validate the ledger against it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay.detectors.countries import reconcile_trade
from tradeassay.detectors.market import validate_benchmarks
from tradeassay.documents.cross_check import cross_check
from tradeassay.documents.extraction import extract_facts
from tradeassay.documents.parties import screen_parties
from tradeassay.plans.scoring import get_current_ledger
from tradeassay.policy import DRIFT_TOLERANCE_PCT
from tradeassay.scoring.countries import compute_indicator_risks
from tradeassay.sinks.store import Store
from tradeassay.sources.enrichment import read_indicators, read_trade_flows
from tradeassay.sources.inputs import Inputs
from tradeassay.sources.spot_prices import get_latest_prices, get_price_history
from tradeassay.sources.trade_flows import TradeScope, build_flow_matrix

RECENT_DAYS = 5


def run_trade_reconciliation(
    inputs: Inputs, store: Store, scope: TradeScope = TradeScope()
) -> dict[str, DataFrame]:
    """Export the official trade flows and, if a ledger is available, its share of them."""
    flows = store.export("trade_flow_grid").replace(read_trade_flows(inputs, scope))
    builders = {"trade_flow_pivot": lambda: build_flow_matrix(flows)}
    if "ledger" in inputs:
        shares = reconcile_trade(inputs["ledger"], inputs["commodities"], flows)
        sort_order = [F.desc_nulls_last("ratio"), "country", "hs_chapter"]
        builders["trade_reconciliation"] = lambda: shares.orderBy(*sort_order)
    return {"trade_flow_grid": flows, **store.replace_exports(builders)}


def run_country_risk(inputs: Inputs, store: Store) -> dict[str, DataFrame]:
    """Export each country's five indicator risks and their composite, lowest risk first."""
    risks = compute_indicator_risks(inputs["countries"], read_indicators(inputs))
    ranked = risks.orderBy("composite_risk", "country")
    return store.replace_exports({"country_indicator_risk": lambda: ranked})


def run_price_validation(
    inputs: Inputs, store: Store, tolerance_pct: float = DRIFT_TOLERANCE_PCT
) -> dict[str, DataFrame]:
    """Store latest and historical spot prices, plus benchmark drift if a ledger is available."""
    quotes = inputs["spot_quotes"]
    commodities = inputs["commodities"]
    prices = store.replace_tables(
        {
            "spot_latest": lambda: get_latest_prices(quotes, commodities),
            "spot_history": lambda: get_price_history(quotes, commodities),
        }
    )
    recent_prices = (
        prices["spot_history"].orderBy(F.desc("price_date")).limit(RECENT_DAYS)
    )
    builders = {"spot_recent_days": lambda: recent_prices.orderBy("price_date")}
    if "ledger" in inputs:
        builders["spot_price_validation"] = lambda: validate_benchmarks(
            inputs["ledger"], prices["spot_latest"], tolerance_pct
        )
    return {**prices, **store.replace_tables(builders)}


def run_document_check(inputs: Inputs, store: Store) -> dict[str, DataFrame]:
    """Store facts from trade documents, check them against the ledger, and screen the parties."""
    documents = inputs["trade_documents"]
    facts = store.table("document_facts").replace(extract_facts(documents))
    findings = store.replace_tables(
        {
            "document_findings": lambda: cross_check(
                facts, get_current_ledger(inputs, store)
            ),
            "sanctioned_parties": lambda: screen_parties(
                documents, inputs["sanction_lines"]
            ),
        }
    )
    return {"document_facts": facts, **findings}
