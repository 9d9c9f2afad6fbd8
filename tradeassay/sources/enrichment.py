"""Reference data used to enrich the ledger for scoring."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tradeassay.sinks.store import Store
from tradeassay.sources.indicators import get_latest_indicators
from tradeassay.sources.inputs import Inputs
from tradeassay.sources.sanctions import sanction_tokens
from tradeassay.sources.trade_flows import TradeScope, build_flow_grid


def read_tokens(inputs: Inputs) -> DataFrame:
    """Read the sanction tokens, returning only the built-in ones if there is no published list."""
    return sanction_tokens(inputs["sanctioned_places"], inputs["sanction_lines"])


def read_indicators(inputs: Inputs) -> DataFrame:
    """Read the latest country indicators. The result is empty if there are no API responses."""
    return get_latest_indicators(inputs["indicator_responses"])


def read_trade_flows(inputs: Inputs, scope: TradeScope = TradeScope()) -> DataFrame:
    """Read the official trade flow grid. All values are missing if there are no API responses."""
    return build_flow_grid(
        inputs["trade_responses"], inputs["countries"], inputs["commodities"], scope
    )


@dataclass(frozen=True)
class Enrichment:
    """Reference tables: countries, sanction tokens, latest indicators and official trade flows."""

    countries: DataFrame
    tokens: DataFrame
    indicators: DataFrame
    trade_flows: DataFrame

    @classmethod
    def read(cls, inputs: Inputs) -> Enrichment:
        """Build the reference tables from the landed API responses and lists in an input folder."""
        return cls(
            inputs["countries"],
            read_tokens(inputs),
            read_indicators(inputs),
            read_trade_flows(inputs),
        )

    def stored_in(self, store: Store) -> Enrichment:
        """Write the tables to ``store`` and reload them, so API responses are parsed only once."""
        store.replace_tables(
            {
                "countries": lambda: self.countries,
                "sanction_tokens": lambda: self.tokens,
                "indicators": lambda: self.indicators,
                "trade_flows": lambda: self.trade_flows,
            }
        )
        return self.load(store)

    @classmethod
    def load(cls, store: Store) -> Enrichment:
        """Load the latest reference tables from ``store``."""
        table_names = ("countries", "sanction_tokens", "indicators", "trade_flows")
        return cls(*(store.table(name).read() for name in table_names))
