"""Predefined queries that replay an input directory through a streaming job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeassay.sinks.store import Store
from tradeassay.sources.inputs import Inputs
from tradeassay.streaming import deliveries, monitors
from tradeassay.streaming.feeds import replay_table_as_stream
from tradeassay.streaming.reviews import start_review_matching_stream


def stream_ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction table from the stream of ledger lines."""
    lines = replay_table_as_stream(Inputs(spark, data_dir), "ledger_lines")
    return deliveries.start_ingest_stream(lines, Store.scratch(spark)).finish()


def stream_transaction_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming line against a snapshot of the ledger baselines."""
    inputs = Inputs(spark, data_dir)
    lines = replay_table_as_stream(inputs, "ledger_lines")
    return deliveries.start_scoring_stream(lines, inputs, Store.scratch(spark)).finish()


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming line with a saved model trained on the ledger."""
    inputs = Inputs(spark, data_dir)
    lines = replay_table_as_stream(inputs, "ledger_lines")
    return deliveries.start_classification_stream(
        lines, inputs, Store.scratch(spark)
    ).finish()


def stream_structuring_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-week sliding windows in which a vendor made several near-threshold payments."""
    ledger = replay_table_as_stream(Inputs(spark, data_dir), "ledger")
    return monitors.start_structuring_monitor(ledger, Store.scratch(spark)).finish()


def stream_vendor_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's laundering tier incrementally as transactions arrive."""
    inputs = Inputs(spark, data_dir)
    ledger = replay_table_as_stream(inputs, "ledger")
    return monitors.start_vendor_tier_monitor(
        ledger, inputs, Store.scratch(spark)
    ).finish()


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals per commodity, counting late bookings separately."""
    ledger = replay_table_as_stream(Inputs(spark, data_dir), "ledger")
    return monitors.start_daily_totals_monitor(ledger, Store.scratch(spark)).finish()


def stream_spot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which incoming quotes drift from the ledger's benchmark prices."""
    inputs = Inputs(spark, data_dir)
    quotes = replay_table_as_stream(inputs, "spot_quotes")
    return monitors.start_spot_drift_monitor(
        quotes, inputs, Store.scratch(spark)
    ).finish()


def stream_review_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming transactions to investigators' review verdicts."""
    inputs = Inputs(spark, data_dir)
    ledger = replay_table_as_stream(inputs, "ledger")
    reviews = replay_table_as_stream(inputs, "fraud_reviews")
    return start_review_matching_stream(ledger, reviews, Store.scratch(spark)).finish()
