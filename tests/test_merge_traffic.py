"""Tests that merges avoid shuffling unaffected rows when there are too many keys to broadcast.

All rows are synthetic.
"""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from tests.awkward import csv_line
from tests.support import make_timestamp, append_input_tables, rows_of, make_trades
from tradeassay.learning.serving import FraudModel
from tradeassay.operators.lookup import fits_broadcast, join_with_prefilter
from tradeassay.operators.staging import materialize
from tradeassay.plans import corrections, training
from tradeassay.policy import COMPOSITE
from tradeassay.session import BROADCAST_BYTES, session_settings
from tradeassay.sources.inputs import Inputs

SMALL_BROADCAST_CONF = {
    BROADCAST_BYTES: "2000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(autouse=True)
def small_broadcasts(spark):
    with session_settings(spark, SMALL_BROADCAST_CONF):
        yield


@pytest.fixture
def merged(spark, store, tmp_path) -> DataFrame:
    """Return the result of merging 50 updates and 50 inserts into 3,000 existing transactions."""
    rows = make_trades([{}] * 3050)
    csv_lines = (csv_line({**row, "vendor_id": "V2"}) for row in rows[2950:])
    lines = [
        (line_id, "a.csv", make_timestamp(0), text)
        for line_id, text in enumerate(csv_lines)
    ]
    inputs = Inputs(
        spark,
        append_input_tables(tmp_path / "in", ledger=rows[:3000], ledger_lines=lines),
    )
    return corrections.run_merge(inputs, store)["transactions"]


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the total shuffle records written by a DataFrame that has already been collected."""
    stack = [collected_df._jdf.queryExecution().executedPlan()]
    n_rows = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            n_rows += node.metrics().apply("shuffleRecordsWritten").value()
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return n_rows


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_prefiltered_join_matches_plain_join_on_null_and_duplicate_keys(spark, how):
    facts_df = spark.range(2000).selectExpr("string(nullif(id % 900, 0)) AS key", "id")
    lookup_df = spark.range(400).selectExpr(
        "string(nullif(id % 300, 0) * 5) AS key", "id AS figure"
    )
    assert not fits_broadcast(lookup_df)
    assert rows_of(join_with_prefilter(facts_df, lookup_df, "key", how)) == rows_of(
        facts_df.join(lookup_df, "key", how)
    )


def test_reading_upserted_table_shuffles_few_rows(merged, store):
    stored_df = store.table("transactions").read()
    assert [row[2] for row in rows_of(stored_df)] == ["V1"] * 2950 + ["V2"] * 100
    assert count_shuffled_rows(stored_df) < 600


def test_tier_comparison_does_not_shuffle_unchanged_low_risk_rows(spark):
    old_df, new_df = (
        materialize(
            spark.range(3000).selectExpr(
                "id AS transaction_id",
                f"0D AS {COMPOSITE}",
                f"if(id IN {high_risk_ids}, 'HIGH', 'LOW') AS risk_tier",
            )
        )
        for high_risk_ids in ((1, 2), (2, 3))
    )
    changes_df = corrections._find_tier_changes(old_df, new_df)
    assert rows_of(changes_df) == [(1, 0, "HIGH", 0, "LOW"), (3, 0, "LOW", 0, "HIGH")]
    assert count_shuffled_rows(changes_df) < 100


def test_assigning_merge_action_does_not_shuffle_unchanged_rows(merged):
    actions = [row[-1] for row in rows_of(merged)]
    assert actions == ["kept"] * 2950 + ["updated"] * 50 + ["inserted"] * 50
    assert count_shuffled_rows(merged) < 1200


def test_finding_new_transactions_does_not_shuffle_existing_ids(
    spark, store, tmp_path, monkeypatch
):
    rows = make_trades([{}] * 3050)
    lines = [
        (line_id, "a.csv", make_timestamp(0), csv_line(row))
        for line_id, row in enumerate(rows[2950:])
    ]
    inputs = Inputs(
        spark,
        append_input_tables(tmp_path / "in", ledger=rows[:3000], ledger_lines=lines),
    )
    FraudModel.fit(inputs["ledger"].limit(0)).save(store)
    original_predict = FraudModel.predict
    captured_dfs = []
    monkeypatch.setattr(
        FraudModel,
        "predict",
        lambda model, df: captured_dfs.append(df) or original_predict(model, df),
    )
    predictions_df = training.run_prediction(inputs, store)["predictions"]
    new_ids = [row["transaction_id"] for row in rows[3000:]]
    assert [row[0] for row in rows_of(predictions_df)] == new_ids
    assert [row[0] for row in rows_of(captured_dfs[0])] == new_ids
    assert count_shuffled_rows(captured_dfs[0]) < 600
