"""End-to-end job tests covering stored outputs, idempotent reruns and crash recovery."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.awkward import BAD_LINES, generate_edge_case_tables, csv_line
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    connect_duckdb,
    make_timestamp,
    append_input_tables,
    rows_of,
    stop_at,
    make_trades,
)
from tradeassay.crosscheck import load_crosscheck_sql
from tradeassay.plans import (
    alerts,
    bi_export,
    corrections,
    dashboard,
    investigation,
    loading,
    monitoring,
    outside_checks,
    risk_table,
    scoring,
    training,
)
from tradeassay.policy import COMPOSITE
from tradeassay.reports.filters import Filters
from tradeassay.schemas import (
    RISK_SCORES,
    SCORED_LEDGER,
    TRANSACTIONS,
    conform_to_schema,
)
from tradeassay.sources.inputs import Inputs


@pytest.fixture
def inputs(spark, awkward_folder) -> Inputs:
    return Inputs(spark, awkward_folder)


def read_export(store, name: str) -> list[dict]:
    """Read an export's CSV files in filename order, as an external tool would."""
    rows = []
    for path in sorted(Path(store.export(name).current_path()).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_loaded_csv_files_can_be_queried_in_sql(spark, inputs, store, tmp_path):
    path = tmp_path / "delivery.csv"
    path.write_text(
        "\n".join([*map(csv_line, make_trades([{}, {"vendor_country": "Oz"}])), "torn"])
    )
    loading.run_load(inputs, store, str(path))
    store.register_views()
    flagged_df = spark.sql("""SELECT transaction_id, is_sanctioned, risk_tier
           FROM transactions JOIN vendors USING (vendor_id, vendor_country)
           LEFT JOIN risk_scores USING (transaction_id)""")
    assert rows_of(flagged_df) == [("T00000", 0, None), ("T00001", 1, None)]
    assert rows_of(spark.table("quarantine")) == [
        (3, "delivery.csv", "bad_shape", "torn")
    ]


def test_alert_exports_are_sorted_and_overwritten_on_rerun(inputs, store):
    first_run_rows = rows_of(alerts.run_alerts(inputs, store)["structuring_alerts"])
    results = alerts.run_alerts(inputs, store)
    assert rows_of(results["structuring_alerts"]) == first_run_rows

    severity_rank = ["HIGH", "MEDIUM", "LOW", "CLEAN"].index
    sort_keys = {
        "tbml_vendor_tiers": lambda row: (
            severity_rank(row["tbml_risk_tier"]),
            -float(row["total_volume_usd"] or "-inf"),
        ),
        "structuring_alerts": lambda row: (row["vendor_id"], row["txn_date"]),
        "country_risk_summary": lambda row: -float(row["total_volume_musd"] or "-inf"),
        "commodity_price_anomalies": lambda row: -float(row["z_score"]),
    }
    exports = {name: read_export(store, name) for name in sort_keys}
    for name, sort_key in sort_keys.items():
        assert exports[name] and exports[name] == sorted(exports[name], key=sort_key)

    tiers = [row["tbml_risk_tier"] for row in exports["tbml_vendor_tiers"]]
    anomalies = [
        (row["transaction_id"],) for row in exports["commodity_price_anomalies"]
    ]
    assert rows_of(results["alert_counts"]) == [
        (
            len(tiers),
            tiers.count("HIGH"),
            tiers.count("MEDIUM"),
            len(first_run_rows),
            len(anomalies),
        )
    ]
    assert rows_of(results["largest_price_outliers"], "transaction_id") == sorted(
        anomalies[:5]
    )


def test_publish_scores_null_fills_missing_columns_and_rejects_duplicate_ids(
    spark, store
):
    upload_df = spark.range(1).selectExpr(
        "'T1' AS transaction_id", "7 AS ofac_risk_score", "id"
    )
    expected = [("T1", 7.0, *[None] * 7)]
    assert (
        rows_of(risk_table.publish_scores(upload_df, store), *RISK_SCORES.names)
        == expected
    )

    with pytest.raises(ValueError, match="T1"):
        risk_table.publish_scores(
            upload_df.union(upload_df).withColumn(COMPOSITE, F.lit(80)), store
        )
    assert rows_of(store.table(risk_table.RISK_TABLE).read()) == expected


def test_unscored_ledger_fails_export_schema_validation(inputs):
    with pytest.raises(ValueError, match="risk_tier"):
        conform_to_schema(inputs["ledger"], SCORED_LEDGER)


@pytest.mark.parametrize("table", ["vendors", "transactions"])
def test_merge_recovers_from_crash_and_is_idempotent(
    inputs, store, awkward_folder, table
):
    corrections.bootstrap_from_ledger(inputs, store, with_vendors=True)
    original_rows = rows_of(store.table("transactions").read())
    with stop_at(f"/tables/{table}/"), pytest.raises(SimulatedCrash):
        corrections.run_merge(inputs, store)
    assert rows_of(store.table("transactions").read()) == original_rows

    resumed_run = corrections.run_merge(inputs, store)
    rerun = corrections.run_merge(inputs, store)
    assert_matches_sql(
        resumed_run["transactions"], connect_duckdb(awkward_folder), "ledger_upsert"
    )
    assert_matches_sql(
        rerun["vendors"], connect_duckdb(awkward_folder), "vendor_rollup_refresh"
    )
    resumed_df, rerun_df = (
        run["transactions"].drop("merge_action") for run in (resumed_run, rerun)
    )
    assert rows_of(rerun_df) == rows_of(resumed_df)


def test_merge_writes_only_changed_rows(inputs, store, tmp_path):
    corrections.bootstrap_from_ledger(inputs, store)
    table = store.table("transactions")
    path = tmp_path / "one line.csv"
    base_files = set(table.read().inputFiles())
    path.write_text(csv_line(make_trades([{"vendor_id": "corrected"}])[0]))
    corrections.run_merge(inputs, store, str(path))
    assert rows_of(store.spark.read.parquet(table.current_path()), "vendor_id") == [
        ("corrected",)
    ]
    assert base_files < set(table.read().inputFiles())
    assert table.read().schema == TRANSACTIONS and table.read().count() == 600


def test_downstream_jobs_read_merged_rows(inputs, store):
    scoring.store_scored_ledger(inputs, store)
    n_merged = corrections.run_merge(inputs, store)["transactions"].count()
    assert (
        bi_export.run_bi_export(inputs, store)["score_ledger"].count() == n_merged > 600
    )
    assert (
        dashboard.run_dashboard(inputs, store)["dashboard_kpis"].head().n_txns
        == n_merged
    )
    assert (
        training.run_training(inputs, store, False)["fraud_probabilities"].count()
        == n_merged
    )
    assert store.table(scoring.SCORED_TABLE).current_path().endswith("v000002")


def test_ledger_is_rescored_after_rows_are_appended(spark, store, tmp_path):
    scoring.store_scored_ledger(
        Inputs(spark, append_input_tables(tmp_path, **generate_edge_case_tables())),
        store,
    )
    updated_inputs = Inputs(
        spark,
        append_input_tables(tmp_path, ledger=make_trades([{"transaction_id": "new"}])),
    )
    results = scoring.run_review(updated_inputs, store)
    scored_df = store.table(scoring.SCORED_TABLE).read()
    assert scored_df.count() == 601
    medium_risk_ids = rows_of(
        scored_df.filter("risk_tier = 'MEDIUM'"), "transaction_id"
    )
    assert rows_of(results["medium_review_list"], "transaction_id") == medium_risk_ids


def test_rescore_reports_same_changes_after_crash_and_rerun(
    inputs, store, awkward_folder
):
    with stop_at(f"/tables/{risk_table.RISK_TABLE}/"), pytest.raises(SimulatedCrash):
        corrections.run_rescore(inputs, store)
    for _ in range(2):
        changes_df = corrections.run_rescore(inputs, store)["tier_changes"]
        assert_matches_sql(
            changes_df, connect_duckdb(awkward_folder), "rescore_after_corrections"
        )
    assert not changes_df.filter("was_corrected").isEmpty()


def test_correction_to_sanctioned_country_changes_tier_of_corrected_row_only(
    spark, store, tmp_path
):
    trades = make_trades([{}, {}])
    lines = [csv_line({**trades[0], "vendor_country": "Oz"}), csv_line(trades[1])]
    folder = append_input_tables(
        tmp_path,
        ledger=trades,
        ledger_lines=[
            (n, "a.csv", make_timestamp(0), line) for n, line in enumerate(lines)
        ],
        countries=[("Aldoria", "AL", 1), ("Oz", "OZ", 2)],
        commodities=[],
        sanctioned_places=[("Oz", True)],
    )
    # Baseline: 0.15 * 50 (neutral country) + 0.10 * 50 (too few digits). Sanction adds 0.30 * 100.
    changes_df = corrections.run_rescore(Inputs(spark, folder), store)["tier_changes"]
    assert rows_of(changes_df) == [("T00000", 12.5, 42.5, "LOW", "MEDIUM", True)]


def test_delivery_with_only_malformed_lines_produces_no_findings(
    spark, store, tmp_path
):
    lines = [
        (line_id, "bad.csv", make_timestamp(0), text)
        for line_id, text in enumerate(BAD_LINES)
    ]
    inputs = Inputs(
        spark,
        append_input_tables(
            tmp_path, **{**generate_edge_case_tables(), "ledger_lines": lines}
        ),
    )
    assert monitoring.run_monitoring(inputs, store)[monitoring.FINDINGS_TABLE].isEmpty()


def test_external_sources_are_published_without_a_ledger(spark, store, tmp_path):
    tables = {
        name: rows
        for name, rows in generate_edge_case_tables().items()
        if name != "ledger"
    }
    inputs = Inputs(spark, append_input_tables(tmp_path, **tables))
    flow_results = outside_checks.run_trade_reconciliation(inputs, store)
    assert set(flow_results) == {"trade_flow_grid", "trade_flow_pivot"}
    assert len(read_export(store, "trade_flow_grid")) == 9 * 3

    price_results = outside_checks.run_price_validation(inputs, store)
    assert set(price_results) == {"spot_latest", "spot_history", "spot_recent_days"}
    assert (
        rows_of(price_results["spot_recent_days"])
        == rows_of(price_results["spot_history"])[-5:]
    )


def test_dashboard_handles_raw_ledger_with_filter_matching_no_rows(inputs, store):
    panels = dashboard.run_dashboard(
        inputs, store, Filters(countries=["Nowhere"]), True
    )
    assert panels["snapshot_scatter"].count() == inputs["ledger"].count()
    assert panels["dashboard_kpis"].head().avg_composite > 0
    assert rows_of(panels["benford_digit_table"], "observed_pct") == [(None,)] * 9
    for name in (
        "risk_heatmap",
        "outlier_scatter",
        "top_risk_vendors",
        "filtered_model_metrics",
    ):
        assert panels[name].isEmpty()


def test_restores_labels_missing_from_scored_ledger(inputs, store):
    columns = ("transaction_id", "is_fraud", "fraud_type")
    store.table(scoring.SCORED_TABLE).replace(inputs["ledger"].drop(*columns[1:]))
    restored_df = scoring.get_scored_or_raw_ledger(inputs, store)
    assert rows_of(restored_df, *columns) == rows_of(inputs["ledger"], *columns)


def test_saved_model_scores_only_new_transactions(inputs, store, awkward_folder):
    training.run_model_saving(inputs, store)
    predictions_df = training.run_prediction(inputs, store)["predictions"]
    merged = connect_duckdb(awkward_folder).sql(load_crosscheck_sql("ledger_upsert"))
    inserted_ids = merged.filter("merge_action = 'inserted'").select("transaction_id")
    assert rows_of(predictions_df.dropna(), "transaction_id") == sorted(
        inserted_ids.fetchall()
    )


def test_investigation_stores_detector_findings(inputs, store, awkward_folder):
    findings = investigation.run_investigation(inputs, store)
    communities_df = findings.pop("vendor_communities")
    ring_columns = ("vendor_id", "ring_id")
    assert rows_of(communities_df, *ring_columns) == rows_of(
        findings["vendor_rings"], *ring_columns
    )
    for name, stored_df in findings.items():
        assert_matches_sql(stored_df, connect_duckdb(awkward_folder), name)


def test_monitoring_resumes_without_rerunning_completed_stages(
    inputs, store, awkward_folder
):
    for crash_path in ("/exports/structuring_alerts/", "/tables/findings/"):
        with stop_at(crash_path), pytest.raises(SimulatedCrash):
            monitoring.run_monitoring(inputs, store)
    findings_df = monitoring.run_monitoring(inputs, store)[monitoring.FINDINGS_TABLE]

    for name in ("transactions", scoring.SCORED_TABLE, "model_metrics"):
        assert store.table(name).current_path().endswith("v000001")
    assert findings_df.filter("fraud_probability IS NULL").isEmpty()
    rule_based_df = findings_df.drop("fraud_probability")
    assert_matches_sql(
        rule_based_df, connect_duckdb(awkward_folder), "rule_based_findings"
    )
