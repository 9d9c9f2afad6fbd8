"""End-to-end pipeline from delivered lines to findings, run in resumable stages.

Each stage reads only the inputs and the outputs of earlier stages, and writes a completion
marker once all its tables are published. When restarted on the same store, a run skips completed
stages and reruns the rest. Runs that share a store are identified by their ``run_id``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay import storage
from tradeassay.operators.lookup import Lookup
from tradeassay.operators.staging import run_concurrently
from tradeassay.plans.alerts import export_alerts
from tradeassay.plans.dashboard import run_dashboard
from tradeassay.plans.loading import run_load
from tradeassay.plans.risk_table import publish_scores
from tradeassay.plans.scoring import SCORED_TABLE, run_scoring
from tradeassay.plans.training import run_training
from tradeassay.policy import COMPOSITE
from tradeassay.sinks.store import Store
from tradeassay.sources.enrichment import Enrichment
from tradeassay.sources.inputs import Inputs

log = logging.getLogger(__name__)

FINDINGS_TABLE = "findings"

# Maps each alert report to the flag column set for transactions that appear in it.
_FLAG_COLUMNS = {
    "structuring_alerts": "structuring_alert",
    "commodity_price_anomalies": "price_anomaly",
}


def _enrich(inputs: Inputs, store: Store) -> None:
    Enrichment.read(inputs).stored_in(store)


def _score(inputs: Inputs, store: Store) -> None:
    publish_scores(
        run_scoring(inputs, store, Enrichment.load(store))[SCORED_TABLE], store
    )


def _alert(inputs: Inputs, store: Store) -> None:
    export_alerts(
        store.table("transactions").read(), inputs["sanctioned_places"], store
    )


def _consolidate_findings(_: Inputs, store: Store) -> None:
    """Join the stage results and store them as one row per transaction."""
    tiers = (
        store.export("tbml_vendor_tiers").read().select("vendor_id", "tbml_risk_tier")
    )
    findings = (
        Lookup(tiers, ["vendor_id"])
        .attach(store.table(SCORED_TABLE).read())
        .select("transaction_id", "vendor_id", COMPOSITE, "risk_tier", "tbml_risk_tier")
    )
    for report, flag_column in _FLAG_COLUMNS.items():
        flagged = (
            store.export(report)
            .read()
            .select("transaction_id", F.lit(True).alias(flag_column))
        )
        findings = findings.join(flagged, "transaction_id", "left")
    predictions = store.table("fraud_probabilities").read()
    probabilities = predictions.selectExpr(
        "transaction_id", "probability AS fraud_probability"
    )
    store.table(FINDINGS_TABLE).replace(
        findings.fillna(False).join(probabilities, "transaction_id")
    )


# Stages within a group depend only on earlier groups and run concurrently.
STAGE_GROUPS = (
    {"load": run_load, "enrich": _enrich},
    {"score": _score, "alert": _alert},
    {"train": partial(run_training, cross_validate=False), "dashboard": run_dashboard},
    {"gather": _consolidate_findings},
)


def run_monitoring(
    inputs: Inputs, store: Store, run_id: str = "run"
) -> dict[str, DataFrame]:
    """Run or resume all stages; return the findings per transaction and the model metrics."""
    marker_dir = store.progress_folder(f"monitoring-{run_id}")

    def run_stage(name: str, stage: Callable[[Inputs, Store], object]) -> None:
        if storage.exists(store.spark, f"{marker_dir}/{name}.done"):
            log.info("stage %s of %s is already done", name, run_id)
            return
        stage(inputs, store)
        storage.write_text(store.spark, f"{marker_dir}/{name}.done", "")

    for group in STAGE_GROUPS:
        run_concurrently(
            store.spark, *(partial(run_stage, *stage) for stage in group.items())
        )
    return {
        name: store.table(name).read() for name in (FINDINGS_TABLE, "model_metrics")
    }
