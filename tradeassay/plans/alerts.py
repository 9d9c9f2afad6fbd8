"""Detection job: load raw records and export four alert reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay.detectors.countries import summarise_countries
from tradeassay.detectors.prices import detect_price_anomalies
from tradeassay.detectors.structuring import structuring_alerts
from tradeassay.detectors.vendors import assign_laundering_tiers, tier_sort_key
from tradeassay.plans.loading import run_load
from tradeassay.sinks.store import Builders, Store
from tradeassay.sources.inputs import Inputs

LARGEST_OUTLIERS = 5


def get_alert_report_builders(
    ledger: DataFrame, sanctioned_places: DataFrame
) -> Builders:
    """Return a builder for each alert report, with rows sorted for investigator review."""
    return {
        "tbml_vendor_tiers": lambda: assign_laundering_tiers(
            ledger, sanctioned_places
        ).orderBy(tier_sort_key(), F.desc("total_volume_usd"), "vendor_id"),
        "structuring_alerts": lambda: structuring_alerts(ledger).orderBy(
            "vendor_id", "txn_date", "sequence_no"
        ),
        "country_risk_summary": lambda: summarise_countries(ledger).orderBy(
            F.desc("total_volume_musd"), "vendor_country"
        ),
        "commodity_price_anomalies": lambda: detect_price_anomalies(ledger).orderBy(
            F.desc("z_score"), "transaction_id"
        ),
    }


def export_alerts(
    ledger: DataFrame, sanctioned_places: DataFrame, store: Store
) -> dict[str, DataFrame]:
    """Export the four alert reports as CSV and write their summary tables."""
    reports = store.replace_exports(
        get_alert_report_builders(ledger, sanctioned_places)
    )
    anomalies = reports["commodity_price_anomalies"]
    counts = reports["tbml_vendor_tiers"].agg(
        F.count("*").alias("n_vendors"),
        F.expr("count_if(tbml_risk_tier = 'HIGH') AS n_high_vendors"),
        F.expr("count_if(tbml_risk_tier = 'MEDIUM') AS n_medium_vendors"),
        reports["structuring_alerts"]
        .agg(F.count("*"))
        .scalar()
        .alias("n_structuring_alerts"),
        anomalies.agg(F.count("*")).scalar().alias("n_price_anomalies"),
    )
    top_outliers = (
        anomalies.select("transaction_id", "commodity", "unit_price_usd", "z_score")
        .orderBy(F.desc("z_score"), "transaction_id")
        .limit(LARGEST_OUTLIERS)
    )
    summaries = {
        "alert_counts": lambda: counts,
        "largest_price_outliers": lambda: top_outliers,
    }
    return {**reports, **store.replace_tables(summaries)}


def run_alerts(
    inputs: Inputs, store: Store, csv_path: str | None = None
) -> dict[str, DataFrame]:
    """Load the raw records, then export alerts for the loaded transactions."""
    loaded = run_load(inputs, store, csv_path)
    return {
        **loaded,
        **export_alerts(loaded["transactions"], inputs["sanctioned_places"], store),
    }
