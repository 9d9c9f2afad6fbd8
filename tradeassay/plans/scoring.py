"""The scoring job, and helpers for reading its output in downstream jobs."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame

from tradeassay.operators.spreading import repartition_if_small
from tradeassay.operators.staging import materialize
from tradeassay.reports import follow_up
from tradeassay.reports.distributions import score_summary
from tradeassay.reports.run_summary import tier_distribution, get_top_transactions
from tradeassay.schemas import SCORED_LEDGER
from tradeassay.scoring.composite import ScoringResult
from tradeassay.scoring.outliers import OutlierModel
from tradeassay.sinks.store import Store
from tradeassay.sources.enrichment import Enrichment
from tradeassay.sources.inputs import Inputs
from tradeassay.sources.labels import get_missing_label_columns, restore_label_columns

SCORED_TABLE = "scored_ledger"


def get_current_ledger(inputs: Inputs, store: Store) -> DataFrame:
    """Return the transaction table if a load or merge has created it, else the input ledger."""
    transactions = store.table("transactions")
    return transactions.read() if transactions.exists() else inputs["ledger"]


def store_scored_ledger(
    inputs: Inputs, store: Store, outside: Enrichment | None = None
) -> DataFrame:
    """Score the current ledger and overwrite the scored table, recording the ledger version."""
    version = _get_ledger_version(inputs, store)
    ledger = get_current_ledger(inputs, store)
    if store.table("transactions").is_amended():
        # Scoring makes several passes; materialize to avoid rejoining the amendments on each.
        ledger = materialize(ledger)
    result = ScoringResult.of(ledger, outside or Enrichment.read(inputs))
    scored = repartition_if_small(
        result.rows.select(*SCORED_LEDGER.names), result.n_rows
    )
    metadata = {"ledger_version": version, "outlier_model": asdict(result.outliers)}
    return store.table(SCORED_TABLE).replace(scored, metadata)


def run_scoring(
    inputs: Inputs, store: Store, outside: Enrichment | None = None
) -> dict[str, DataFrame]:
    """Store the scored ledger, its score statistics, tier counts and ten highest-risk rows."""
    scored = store_scored_ledger(inputs, store, outside)
    reports = store.replace_tables(
        {
            "score_summary": lambda: score_summary(scored),
            "tier_distribution": lambda: tier_distribution(scored),
            "top_risk_transactions": lambda: get_top_transactions(scored),
        }
    )
    return {SCORED_TABLE: scored, **reports}


def run_review(inputs: Inputs, store: Store) -> dict[str, DataFrame]:
    """Store MEDIUM and incompletely scored transactions, which need review but raise no alert."""
    scored = get_current_scored_ledger(inputs, store)
    return store.replace_tables(
        {
            "unscored_transactions": lambda: follow_up.unscored_transactions(scored),
            "medium_review_list": lambda: follow_up.build_review_list(scored),
            "medium_periodic_review": lambda: follow_up.compute_review_trends(scored),
        }
    )


def get_current_scored_ledger(inputs: Inputs, store: Store) -> DataFrame:
    """Return the scored ledger, computing it first if it is missing or stale."""
    if not store.table(SCORED_TABLE).exists():
        return store_scored_ledger(inputs, store)
    return get_scored_or_raw_ledger(inputs, store)


def get_scored_or_raw_ledger(inputs: Inputs, store: Store) -> DataFrame:
    """Return the scored ledger with label columns restored, or the raw ledger if none is stored.

    The ledger is rescored if it has changed since it was last scored. A scored ledger that was
    produced externally, or whose source ledger is unavailable, is used without rescoring.
    """
    table = store.table(SCORED_TABLE)
    if not table.exists():
        return get_current_ledger(inputs, store)
    scored_version = table.notes().get("ledger_version")
    current_version = _get_ledger_version(inputs, store)
    if scored_version and current_version and scored_version != current_version:
        return store_scored_ledger(inputs, store)
    scored = table.read()
    if get_missing_label_columns(scored):
        return restore_label_columns(scored, get_current_ledger(inputs, store))
    return scored


def load_outlier_model(store: Store) -> OutlierModel | None:
    """Load the outlier model from the scored ledger's metadata, if present."""
    model_params = store.table(SCORED_TABLE).notes().get("outlier_model")
    return model_params and OutlierModel(**model_params)


def _get_ledger_version(inputs: Inputs, store: Store) -> str | None:
    return store.table("transactions").current_path() or inputs.version("ledger")
