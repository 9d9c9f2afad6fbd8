"""Streaming jobs that ingest, score and classify incoming CSV lines.

These jobs are stateless. A line may be redelivered at any time and any number of times, so each
micro-batch is deduplicated, and the keyed output tables handle duplicates across batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeassay.learning.serving import FraudModel
from tradeassay.operators.latest import latest_per_key
from tradeassay.operators.staging import run_concurrently, materialize, scratch_scope
from tradeassay.policy import ALERT_TIERS, ALL_SCORES
from tradeassay.scoring.composite import Baselines
from tradeassay.scoring.screening import with_sanctions_score
from tradeassay.sinks.store import Store
from tradeassay.sources import deliveries
from tradeassay.sources.enrichment import Enrichment
from tradeassay.sources.inputs import Inputs
from tradeassay.streaming.runner import StreamingJob, start

_LINE_KEY = ["line_id"]


def start_ingest_stream(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingJob:
    """Upsert each transaction's latest valid version. Late older versions never overwrite it."""
    keys = ["transaction_id"]
    order_by = deliveries.VERSION_ORDER
    table = store.live_table("transactions", keys, order_by)

    def upsert_batch(valid_df: DataFrame, batch_id: int) -> None:
        table.write(latest_per_key(valid_df, keys, order_by), batch_id)

    return StreamingJob(
        table,
        [_start_validated_stream(lines, store, "transactions", upsert_batch, every)],
    )


def start_scoring_stream(
    lines: DataFrame, inputs: Inputs, store: Store, every: str | None = None
) -> StreamingJob:
    """Score each valid line and copy CRITICAL and HIGH results to ``line_alerts``.

    The ledger baselines and sanction tokens are snapshotted on the first run, so a line's score
    is independent of other lines and of its arrival time.
    """
    token_snapshot = store.table("baseline_tokens")
    if not Baselines.is_saved(store):
        enrichment = Enrichment.read(inputs)
        _, fitted_baselines = run_concurrently(
            store.spark,
            lambda: token_snapshot.replace(enrichment.tokens),
            lambda: Baselines.fit(inputs["ledger"], enrichment),
        )
        fitted_baselines.save(store)
    baselines = Baselines.load(store)
    tokens = token_snapshot.read()
    scores = store.live_table("line_scores", _LINE_KEY)
    alerts = store.live_table("line_alerts", _LINE_KEY)

    def score_batch(valid_df: DataFrame, batch_id: int) -> None:
        scored_df = baselines.score(
            with_sanctions_score(valid_df, tokens, "line_id"), "line_id"
        )
        output_df = scored_df.select(
            "line_id", "transaction_id", *ALL_SCORES, "risk_tier"
        )
        written_df = scores.write(output_df, batch_id)
        alerts.write(written_df.filter(F.col("risk_tier").isin(*ALERT_TIERS)), batch_id)

    return StreamingJob(
        scores,
        [_start_validated_stream(lines, store, "line_scores", score_batch, every)],
    )


def start_classification_stream(
    lines: DataFrame, inputs: Inputs, store: Store, every: str | None = None
) -> StreamingJob:
    """Classify each valid line with the store's saved model, training one only if none exists."""
    if not FraudModel.is_saved(store):
        FraudModel.fit(inputs["ledger"]).save(store)
    model = FraudModel.load(store)
    table = store.live_table("line_predictions", _LINE_KEY)

    def classify_batch(valid_df: DataFrame, batch_id: int) -> None:
        columns = ("line_id", "transaction_id", "label", "probability", "prediction")
        table.write(model.predict(valid_df, "line_id").select(*columns), batch_id)

    return StreamingJob(
        table,
        [
            _start_validated_stream(
                lines, store, "line_predictions", classify_batch, every
            )
        ],
    )


def _start_validated_stream(
    lines: DataFrame,
    store: Store,
    name: str,
    batch_handler: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes valid lines to ``batch_handler`` and quarantines invalid ones."""
    quarantine = store.live_table(f"{name}_quarantine", _LINE_KEY)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            validated_df = materialize(
                deliveries.check_lines(batch_df.distinct()), store.spark
            )
            run_concurrently(
                store.spark,
                lambda: batch_handler(
                    deliveries.get_valid_lines(validated_df), batch_id
                ),
                lambda: quarantine.write(
                    deliveries.get_rejected_lines(validated_df), batch_id
                ),
            )

    return start(lines, store, name, route_batch, every=every)
