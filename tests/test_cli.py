"""Test that the CLI forwards its options to the jobs."""

from __future__ import annotations

import pytest

from tests.support import rows_of
from tradeassay.catalog import get_builtin_queries
from tradeassay.cli import main


@pytest.fixture
def run(awkward_folder, store):
    return lambda job, *options: main(
        [job, str(awkward_folder), store.folder, *options]
    )


def test_tolerance_option_controls_price_drift_flags(run, store):
    def run_and_get_flags(tolerance: str) -> set[tuple]:
        run("prices", "--tolerance-pct", tolerance, "--rows", "0")
        return set(rows_of(store.table("spot_price_validation").read(), "flag"))

    assert ("DRIFT",) in run_and_get_flags("5")
    assert run_and_get_flags("1000") == {("OK",)}


def test_year_and_flow_options_filter_trade_data(run, store):
    run("trade", "--year", "2022", "--flow", "X", "--rows", "0")
    grid_df = store.export("trade_flow_grid").read()
    assert set(rows_of(grid_df, "flow", "trade_year")) == {("Export", 2022)}


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(get_builtin_queries()) <= set(capsys.readouterr().out.split())
