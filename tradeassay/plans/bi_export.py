"""Export the scored ledger and three alert reports as CSV files for a BI tool."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay.functions.numeric import total
from tradeassay.plans.alerts import get_alert_report_builders
from tradeassay.plans.scoring import get_current_scored_ledger
from tradeassay.policy import COMPOSITE
from tradeassay.schemas import SCORED_LEDGER, conform_to_schema
from tradeassay.sinks.store import Store
from tradeassay.sources.inputs import Inputs

# Maps each exported dataset to its key column and the column summed for its control total.
DATASETS = {
    "score_ledger": ("transaction_id", COMPOSITE),
    "tbml_vendor_tiers": ("vendor_id", "total_volume_usd"),
    "country_risk_summary": ("vendor_country", "total_txns"),
    "commodity_price_anomalies": ("transaction_id", "z_score"),
}


def run_bi_export(inputs: Inputs, store: Store) -> dict[str, DataFrame]:
    """Export the four datasets, scoring first if needed, and write their control totals.

    Totals are computed by reading back the exported files, so consumers can reconcile their loads.
    """
    scored = conform_to_schema(get_current_scored_ledger(inputs, store), SCORED_LEDGER)
    builders = {
        "score_ledger": lambda: scored,
        **get_alert_report_builders(scored, inputs["sanctioned_places"]),
    }
    exports = store.replace_exports({name: builders[name] for name in DATASETS})
    totals = reduce(
        DataFrame.union,
        (_compute_control_totals(name, df) for name, df in exports.items()),
    )
    return {**exports, "control_totals": store.table("control_totals").replace(totals)}


def _compute_control_totals(name: str, df: DataFrame) -> DataFrame:
    key_col, control_col = DATASETS[name]
    return df.agg(
        F.lit(name).alias("dataset"),
        F.count("*").alias("n_rows"),
        F.lit(len(df.columns)).alias("n_columns"),
        F.count_distinct(key_col).alias("n_keys"),
        total(F.col(control_col).cast("double")).alias("control_total"),
        F.count_if(F.isnull(control_col)).alias("n_null"),
    )
