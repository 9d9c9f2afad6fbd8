"""Run streaming jobs by name against the input tables' landing directories."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradeassay.sinks.store import Store
from tradeassay.sources.inputs import Inputs
from tradeassay.streaming import deliveries, monitors, reviews
from tradeassay.streaming.feeds import read_input_stream

STREAM_JOBS = (
    "ingest",
    "score",
    "classify",
    "structuring",
    "tiers",
    "totals",
    "drift",
    "reviews",
)


def run_stream(
    inputs: Inputs,
    store: Store,
    name: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> dict[str, DataFrame]:
    """Run the named streaming job on the Parquet files that have arrived since its last run."""

    def read_stream(table: str) -> DataFrame:
        return read_input_stream(inputs, table, files_per_batch)

    match name:
        case "ingest":
            job = deliveries.start_ingest_stream(
                read_stream("ledger_lines"), store, every
            )
        case "score":
            job = deliveries.start_scoring_stream(
                read_stream("ledger_lines"), inputs, store, every
            )
        case "classify":
            job = deliveries.start_classification_stream(
                read_stream("ledger_lines"), inputs, store, every
            )
        case "structuring":
            job = monitors.start_structuring_monitor(
                read_stream("ledger"), store, every
            )
        case "tiers":
            job = monitors.start_vendor_tier_monitor(
                read_stream("ledger"), inputs, store, every
            )
        case "totals":
            job = monitors.start_daily_totals_monitor(
                read_stream("ledger"), store, every
            )
        case "drift":
            job = monitors.start_spot_drift_monitor(
                read_stream("spot_quotes"), inputs, store, every
            )
        case "reviews":
            job = reviews.start_review_matching_stream(
                read_stream("ledger"), read_stream("fraud_reviews"), store, every
            )
        case _:
            raise ValueError(
                f"no streaming job {name!r}; choose from {', '.join(STREAM_JOBS)}"
            )
    return {name: job.finish()}
