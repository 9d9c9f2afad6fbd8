"""Load delivered CSV lines into the transaction and vendor tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradeassay.detectors.vendors import build_vendor_rollup
from tradeassay.operators.staging import run_concurrently, materialize
from tradeassay.plans.risk_table import RISK_TABLE, create_risk_table
from tradeassay.sinks.store import Store
from tradeassay.sources import deliveries
from tradeassay.sources.inputs import Inputs


def validate_deliveries(inputs: Inputs, csv_path: str | None = None) -> DataFrame:
    """Validate lines from ``csv_path`` or the input folder, materialized to avoid reparsing."""
    spark = inputs.spark
    lines = (
        deliveries.read_csv_lines(spark, csv_path)
        if csv_path
        else inputs["ledger_lines"]
    )
    return materialize(deliveries.check_lines(lines))


def quarantine_rejects(
    validated_lines: DataFrame, store: Store
) -> dict[str, DataFrame]:
    """Store the rejected lines with their rejection reasons, and the line counts per file."""
    return store.replace_tables(
        {
            "quarantine": lambda: deliveries.get_rejected_lines(validated_lines),
            "file_counts": lambda: deliveries.file_counts(validated_lines),
        }
    )


def run_load(
    inputs: Inputs, store: Store, csv_path: str | None = None
) -> dict[str, DataFrame]:
    """Rebuild ``transactions`` and ``vendors``, reset ``risk_scores``, and quarantine rejects."""
    validated_lines = validate_deliveries(inputs, csv_path)

    def rebuild_tables() -> dict[str, DataFrame]:
        transactions = store.table("transactions").replace(
            deliveries.get_delivered_transactions(validated_lines)
        )
        vendors = store.table("vendors").replace(
            build_vendor_rollup(transactions, inputs["sanctioned_places"])
        )
        return {"transactions": transactions, "vendors": vendors}

    tables, quarantine_tables, empty_scores = run_concurrently(
        store.spark,
        rebuild_tables,
        lambda: quarantine_rejects(validated_lines, store),
        lambda: create_risk_table(store),
    )
    return {**tables, RISK_TABLE: empty_scores, **quarantine_tables}
