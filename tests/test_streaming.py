"""Tests that streaming jobs match batch results after incremental input and a mid-batch failure."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    make_timestamp,
    append_input_tables,
    rows_of,
    stop_at,
    make_trades,
)
from tradeassay.learning.serving import FraudModel
from tradeassay.plans.loading import validate_deliveries
from tradeassay.session import session_settings
from tradeassay.sources.deliveries import get_valid_lines
from tradeassay.sources.inputs import Inputs
from tradeassay.streaming.jobs import run_stream

NON_UTC_CONF = {"spark.sql.session.timeZone": "America/Los_Angeles"}


@pytest.fixture
def interrupted(spark, store, tmp_path):
    """Return a job runner that processes half the input, fails a write on the rest and restarts."""

    def run(job: str, streams: list[str], failing_table: str):
        tables = generate_edge_case_tables()
        rng = random.Random(13)
        shuffled = {
            name: rng.sample(tables[name], len(tables[name])) for name in streams
        }
        append_input_tables(
            tmp_path,
            **{**tables, **{name: rows[::2] for name, rows in shuffled.items()}},
        )
        inputs = Inputs(spark, tmp_path)
        with session_settings(spark, NON_UTC_CONF):
            run_stream(inputs, store, job)
            append_input_tables(
                tmp_path, **{name: rows[1::2] for name, rows in shuffled.items()}
            )
            with stop_at(f"/live/{failing_table}/"), pytest.raises(
                StreamingQueryException
            ):
                run_stream(inputs, store, job)
            return run_stream(inputs, store, job)[job]

    return run


@pytest.mark.parametrize(
    "job, streams, table, statement",
    [
        (
            "structuring",
            ["ledger"],
            "structuring_windows",
            "stream_structuring_windows",
        ),
        ("tiers", ["ledger"], "vendor_tiers", "stream_vendor_tiers"),
        ("drift", ["spot_quotes"], "spot_drift", "stream_spot_drift"),
        (
            "reviews",
            ["ledger", "fraud_reviews"],
            "review_matches",
            "stream_review_match",
        ),
    ],
)
def test_monitors_match_sql_after_restart(
    interrupted, tmp_path, job, streams, table, statement
):
    assert_matches_sql(
        interrupted(job, streams, table), connect_duckdb(tmp_path), statement
    )


def test_late_bookings_are_counted_and_recorded_exactly_once(
    interrupted, store, tmp_path
):
    totals = interrupted("totals", ["ledger"], "late_bookings")
    assert_matches_sql(totals, connect_duckdb(tmp_path), "stream_daily_totals")
    late_ids = rows_of(store.live_table("late_bookings").read(), "transaction_id")
    assert (
        len(late_ids)
        == len(set(late_ids))
        == totals.selectExpr("sum(n_late)").head()[0]
        > 0
    )


def test_ingest_upserts_and_quarantines_each_line_once(interrupted, store, tmp_path):
    transactions = interrupted("ingest", ["ledger_lines"], "transactions")
    assert_matches_sql(transactions, connect_duckdb(tmp_path), "stream_ledger_ingest")
    quarantine = store.live_table("transactions_quarantine").read()
    assert_matches_sql(quarantine, connect_duckdb(tmp_path), "ledger_csv_rejects")


def test_scoring_reuses_baselines_and_emits_alerts_exactly_once(
    interrupted, store, tmp_path
):
    scores = interrupted("score", ["ledger_lines"], "line_alerts")
    assert_matches_sql(scores, connect_duckdb(tmp_path), "stream_transaction_scoring")
    alerts = rows_of(store.live_table("line_alerts").read())
    assert alerts and alerts == rows_of(
        scores.filter("risk_tier IN ('CRITICAL', 'HIGH')")
    )
    assert store.table("baseline_vendors").current_path().endswith("v000001")


def test_streaming_predictions_match_batch_inference(
    spark, interrupted, store, tmp_path
):
    predictions = interrupted(
        "classify", ["ledger_lines"], "line_predictions_quarantine"
    )
    lines = get_valid_lines(validate_deliveries(Inputs(spark, tmp_path))).distinct()
    batch_predictions = FraudModel.load(store).predict(lines)
    assert rows_of(predictions) == rows_of(batch_predictions, *predictions.columns)
    assert store.table("fraud_model").current_path().endswith("v000001")


def test_review_join_handles_late_data_on_either_side_without_state_store(
    spark, store, tmp_path
):
    old, late, recent = make_trades(
        {"booked_at": make_timestamp(hours)} for hours in (0, 0, 50_000)
    )
    reviews = [
        (n, f"T0000{n}", 1, None, make_timestamp(offset))
        for n, offset in enumerate((720, 1, 50_000))
    ]
    for ledger_batch, review_batch in [
        ([old, recent], reviews[1:]),
        ([], reviews),
        ([late], []),
    ]:
        inputs = Inputs(
            spark,
            append_input_tables(
                tmp_path, ledger=ledger_batch, fraud_reviews=review_batch
            ),
        )
        matches = run_stream(inputs, store, "reviews")["reviews"]
    assert rows_of(matches, "review_id", "wait_seconds") == [
        (0, 720 * 3600),
        (1, 3600),
        (2, 0),
    ]
    assert not Path(store.progress_folder("review_matches"), "state").exists()
