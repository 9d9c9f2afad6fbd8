"""Cross-check every query that has reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from functools import cache

import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    append_input_tables,
    get_physical_plan,
)
from tradeassay.catalog import get_builtin_queries
from tradeassay.crosscheck import has_crosscheck
from tradeassay.operators.staging import materialize
from tradeassay.scoring.queries import scored_ledger

QUERIES = {
    name: query for name, query in get_builtin_queries().items() if has_crosscheck(name)
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return append_input_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(generate_edge_case_tables(), []),
    )


@pytest.fixture(scope="module", autouse=True)
def score_each_folder_once():
    """Cache scores per folder for reuse across reports. The scoring job is still tested in full."""
    cached_scored_ledger = cache(
        lambda spark, folder: materialize(scored_ledger(spark, folder))
    )
    with pytest.MonkeyPatch.context() as patch:
        for package in ("detectors", "reports", "learning", "plans"):
            patch.setattr(
                f"tradeassay.{package}.queries.scored_ledger", cached_scored_ledger
            )
        yield


@pytest.fixture
def every_write_is_scalable(monkeypatch):
    """Check plans at write time too, since the plan of a stored result is only a file scan."""

    def with_plan_check(write):
        def check_and_write(writer, *args, **kwargs):
            assert_scalable(writer._df)
            return write(writer, *args, **kwargs)

        return check_and_write

    for name in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_check(getattr(DataFrameWriter, name))
        )


def assert_scalable(df):
    plan = get_physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def assert_query_matches_sql(spark, folder, name):
    result_df = QUERIES[name](spark, str(folder))
    assert_matches_sql(result_df, connect_duckdb(folder), name)
    assert_scalable(result_df)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_tables(spark, data_root, name):
    assert_query_matches_sql(spark, data_root / "sf0.001", name)


@pytest.mark.usefixtures("every_write_is_scalable")
@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_case_tables_without_broadcasts(
    spark, awkward_folder, tiny_limits, name
):
    assert_query_matches_sql(spark, awkward_folder, name)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_folder, name):
    assert_query_matches_sql(spark, empty_folder, name)
