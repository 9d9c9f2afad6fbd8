"""The risk score table, where scoring results are published for downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay.functions.risk import risk_tier
from tradeassay.policy import ALL_SCORES, COMPOSITE
from tradeassay.schemas import RISK_SCORES, conform_to_schema
from tradeassay.sinks.store import Store
from tradeassay.sources.inputs import create_empty_df

RISK_TABLE = "risk_scores"


def create_risk_table(store: Store) -> DataFrame:
    """Create or replace the risk table as an empty table with its nine-column schema."""
    return store.table(RISK_TABLE).replace(create_empty_df(store.spark, RISK_SCORES))


def publish_scores(scores: DataFrame, store: Store) -> DataFrame:
    """Overwrite the table with ``scores``, filling missing score columns with nulls.

    The tier is derived from the composite. Input with a missing or duplicate ``transaction_id``
    is rejected, leaving the table unchanged.
    """
    score_columns = (
        (F.col(name) if name in scores.columns else F.lit(None))
        .cast("double")
        .alias(name)
        for name in ALL_SCORES
    )
    tier = risk_tier() if COMPOSITE in scores.columns else F.lit(None).cast("string")
    conformed = conform_to_schema(
        scores.select("transaction_id", *score_columns, tier.alias("risk_tier")),
        RISK_SCORES,
    )
    with store.table(RISK_TABLE).replacing(conformed) as stored:
        counts = stored.groupBy("transaction_id").count()
        if invalid_row := counts.filter("count > 1 OR transaction_id IS NULL").first():
            raise ValueError(
                f"transaction_id {invalid_row.transaction_id!r} does not identify one row"
            )
    return stored
