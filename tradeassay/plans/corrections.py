"""Upsert delivered new and corrected transactions into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay.detectors.vendors import VENDOR_KEY, build_vendor_rollup
from tradeassay.operators.lookup import (
    Lookup,
    join_with_prefilter,
    split_by_bloom_filter,
)
from tradeassay.operators.staging import run_concurrently, materialize
from tradeassay.plans.loading import validate_deliveries, quarantine_rejects
from tradeassay.plans.risk_table import RISK_TABLE, publish_scores
from tradeassay.plans.scoring import store_scored_ledger
from tradeassay.policy import COMPOSITE
from tradeassay.schemas import TRANSACTIONS
from tradeassay.scoring.composite import scored_ledger
from tradeassay.sinks.store import Store
from tradeassay.sources.deliveries import get_delivered_transactions
from tradeassay.sources.enrichment import Enrichment
from tradeassay.sources.inputs import Inputs

_KEY, *_VALUES = TRANSACTIONS.names


def classify_changes(existing: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return each delivered row with its previous values in ``old`` and its ``merge_action``.

    The action is inserted, updated or unchanged. Existing rows are prefiltered with a Bloom
    filter on the delivered ids to reduce the shuffle.
    """
    incoming = materialize(delivered.select(_KEY, F.struct(*_VALUES).alias("new")))
    candidates, _ = split_by_bloom_filter(existing, incoming, _KEY)
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.col("old").eqNullSafe(F.col("new")), "unchanged")
        .otherwise("updated")
    )
    joined = incoming.join(
        candidates.select(_KEY, F.struct(*_VALUES).alias("old")), _KEY, "left"
    )
    return joined.select(_KEY, "new.*", "old", action.alias("merge_action"))


def refresh_vendors(
    vendors: DataFrame,
    changes: DataFrame,
    merged: DataFrame,
    sanctioned_places: DataFrame,
) -> DataFrame:
    """Recompute the rollup for vendors whose transactions are affected by ``changes``.

    Unlike applying deltas, recomputing is idempotent and does not accumulate rounding error.
    """
    old_rows = changes.filter("old IS NOT NULL").select("old.*")
    affected_keys = materialize(
        changes.select(*VENDOR_KEY).union(old_rows.select(*VENDOR_KEY)).distinct()
    )
    affected_txns, _ = Lookup(affected_keys, VENDOR_KEY).split(merged)
    recomputed = build_vendor_rollup(affected_txns, sanctioned_places).join(
        affected_keys, VENDOR_KEY
    )
    return vendors.join(affected_keys, VENDOR_KEY, "left_anti").unionByName(recomputed)


def bootstrap_from_ledger(
    inputs: Inputs, store: Store, with_vendors: bool = False
) -> None:
    """Initialize ``transactions``, and optionally ``vendors``, if they do not exist yet."""
    transactions = store.table("transactions")
    vendors = store.table("vendors")
    if not transactions.exists():
        transactions.replace(inputs["ledger"].select(*TRANSACTIONS.names))
    if with_vendors and not vendors.exists():
        vendors.replace(
            build_vendor_rollup(transactions.read(), inputs["sanctioned_places"])
        )


def run_merge(
    inputs: Inputs, store: Store, csv_path: str | None = None
) -> dict[str, DataFrame]:
    """Upsert the deliveries into ``transactions``, and refresh ``vendors`` if it exists.

    Only new and changed transactions are written; if there are none, neither table is rewritten.
    Vendors are committed first, so a run interrupted between the two commits still reads the old
    transactions on restart and detects the same changes. The returned transactions include this
    run's ``merge_action``, which is "kept" for rows that were not in the deliveries.
    """
    _, validated_lines = run_concurrently(
        store.spark,
        lambda: bootstrap_from_ledger(inputs, store),
        lambda: validate_deliveries(inputs, csv_path),
    )
    transactions = store.table("transactions")
    vendors = store.table("vendors")

    def upsert_transactions() -> DataFrame:
        classified = classify_changes(
            transactions.read(), get_delivered_transactions(validated_lines)
        )
        classified = materialize(classified)
        changes = classified.filter("merge_action != 'unchanged'")
        if not changes.isEmpty():
            with transactions.amending(changes.select(_KEY, *_VALUES), _KEY) as merged:
                if vendors.exists():
                    sanctioned_places = inputs["sanctioned_places"]
                    vendors.replace(
                        refresh_vendors(
                            vendors.read(), changes, merged, sanctioned_places
                        )
                    )
        actions = classified.select(_KEY, "merge_action")
        return join_with_prefilter(transactions.read(), actions, _KEY, "left").fillna(
            "kept", ["merge_action"]
        )

    merged, tables = run_concurrently(
        store.spark,
        upsert_transactions,
        lambda: quarantine_rejects(validated_lines, store),
    )
    if vendors.exists():
        tables["vendors"] = vendors.read()
    return {"transactions": merged, **tables}


def run_rescore(
    inputs: Inputs, store: Store, csv_path: str | None = None
) -> dict[str, DataFrame]:
    """Merge the deliveries, publish new scores, and list the existing rows whose tier changed.

    Corrections shift the baselines, so unmodified transactions can change tier too. Old scores
    are computed from the state before the last merge that changed data, which the table itself
    records. A rerun, or a run resumed after its merge, therefore lists the same rows.
    """
    tables, enrichment = run_concurrently(
        store.spark,
        lambda: run_merge(inputs, store, csv_path),
        lambda: Enrichment.read(inputs).stored_in(store),
    )
    previous_ledger, upserted = store.table("transactions").last_amendment()
    old_scores, new_scores = run_concurrently(
        store.spark,
        lambda: materialize(
            scored_ledger(previous_ledger, enrichment).select(
                _KEY, COMPOSITE, "risk_tier"
            )
        ),
        lambda: publish_scores(store_scored_ledger(inputs, store, enrichment), store),
    )
    changes = (
        _find_tier_changes(old_scores, new_scores)
        .join(upserted.select(_KEY, F.lit(True).alias("was_corrected")), _KEY, "left")
        .fillna(False)
        .select(
            _KEY,
            "old_composite",
            "new_composite",
            "old_tier",
            "new_tier",
            "was_corrected",
        )
    )
    return {
        **tables,
        RISK_TABLE: new_scores,
        "tier_changes": store.table("tier_changes").replace(changes),
    }


def _find_tier_changes(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Return both runs' scores where the tier changed. Rows LOW in both can skip the join."""
    elevated = old_scores.select(_KEY, "risk_tier").union(
        new_scores.select(_KEY, "risk_tier")
    )
    elevated = elevated.filter("risk_tier != 'LOW'")
    old_candidates, _ = split_by_bloom_filter(
        _select_score_and_tier(old_scores, "old"), elevated, _KEY
    )
    new_candidates, _ = split_by_bloom_filter(
        _select_score_and_tier(new_scores, "new"), elevated, _KEY
    )
    return old_candidates.join(new_candidates, _KEY).filter("old_tier != new_tier")


def _select_score_and_tier(scored: DataFrame, prefix: str) -> DataFrame:
    return scored.selectExpr(
        _KEY, f"{COMPOSITE} AS {prefix}_composite", f"risk_tier AS {prefix}_tier"
    )
