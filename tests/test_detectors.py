"""Test the detectors on boundary cases with hand-computed expected results."""

from __future__ import annotations

import pytest

from tests.support import (
    day,
    make_input_df,
    make_timestamp,
    make_ledger_df,
    get_physical_plan,
    rows_of,
)
from tradeassay.detectors import (
    activity,
    countries,
    invoices,
    market,
    prices,
    structuring,
    vendors,
)
from tradeassay.sources.inputs import Inputs


@pytest.fixture
def places(spark):
    return make_input_df(
        spark, "sanctioned_places", [("North Dask", True), ("Oz", False)]
    )


def make_payments_df(spark, *days_and_values):
    rows = (
        {"txn_date": day(n), "total_value_usd": value} for n, value in days_and_values
    )
    return make_ledger_df(spark, rows)


def test_assigns_laundering_tiers(spark, places):
    cases = {
        "exact name": ([{"vendor_country": "North Dask"}, {}], "HIGH"),
        "other spelling": (
            [{"vendor_country": "north dask"}, {"vendor_country": "Oz"}],
            "CLEAN",
        ),
        "just over 20": ([{"unit_price_usd": 120.001}], "MEDIUM"),
        "just 20": ([{"unit_price_usd": 120.0}], "LOW"),
        "three near": ([{"total_value_usd": 7500.0}] * 3, "MEDIUM"),
        "two near": (
            [{"total_value_usd": 9999.99}] * 2 + [{"total_value_usd": 1e4}],
            "CLEAN",
        ),
        "no price": ([{"market_spot_price": 0.0}], "CLEAN"),
    }
    rows = (
        {"vendor_id": name, **row}
        for name, (vendor_rows, _) in cases.items()
        for row in vendor_rows
    )
    tiers_df = vendors.assign_laundering_tiers(make_ledger_df(spark, rows), places)
    expected = {name: tier for name, (_, tier) in cases.items()}
    assert dict(rows_of(tiers_df, "vendor_id", "tbml_risk_tier")) == expected


def test_vendor_rollup_ignores_case_and_padding_but_not_hyphens(spark, places):
    expected = {
        " NORTH DASK\xa0": 1,
        "north_dask": 1,
        "North-Dask": 0,
        "Far North Dask": 0,
    }
    ledger_df = make_ledger_df(spark, ({"vendor_country": name} for name in expected))
    rollup_df = vendors.build_vendor_rollup(ledger_df, places)
    assert dict(rows_of(rollup_df, "vendor_country", "is_sanctioned")) == expected


def test_handles_large_sanctions_list(spark, any_limits):
    places_df = make_input_df(
        spark, "sanctioned_places", ((f"Place {n}", True) for n in range(1001))
    )
    rows = (
        {"vendor_id": f"V{n}", "vendor_country": f"Place {n}"}
        for n in [0] * 50 + [1000, 1001]
    )
    ledger_df = make_ledger_df(spark, rows)
    expected = [("V0", 1), ("V1000", 1), ("V1001", 0)]
    assert (
        rows_of(
            vendors.build_vendor_rollup(ledger_df, places_df),
            "vendor_id",
            "is_sanctioned",
        )
        == expected
    )
    tiers_df = vendors.assign_laundering_tiers(ledger_df, places_df)
    assert rows_of(tiers_df, "vendor_id", "any_sanctioned") == expected


def test_structuring_alert_sequence_counts_all_vendor_transactions(spark, any_limits):
    ledger_df = make_payments_df(
        spark,
        (1, 9000.0),
        (1, 8000.0),
        (1, None),
        (1, 1e4),
        (0, 1e6),
        (2, 8000.0),
        (2, 8000.0),
    )
    alerts_df = structuring.structuring_alerts(ledger_df)
    assert rows_of(alerts_df, "sequence_no", "transaction_id", "near_ctr_count") == [
        (3, "T00001", 4),
        (4, "T00000", 4),
        (6, "T00005", 4),
        (7, "T00006", 4),
    ]


def test_structuring_burst_ends_at_four_day_gap(spark):
    ledger_df = make_payments_df(
        spark, *((n, 8e3) for n in (0, 3, 6, 10, 20, 20)), (8, 1.0)
    )
    assert rows_of(structuring.structuring_bursts(ledger_df)) == [
        ("V1", day(0), day(6), 3, 24e3),
        ("V1", day(20), day(20), 2, 16e3),
    ]


def test_rolling_window_spans_seven_calendar_days(spark):
    weekly_df = activity.compute_rolling_weekly_activity(
        make_payments_df(spark, (0, 1.0), (6, 2.0), (7, 4.0), (30, None))
    )
    assert rows_of(weekly_df, "txn_date", "week_txns", "week_volume_usd") == [
        (day(0), 1, 1.0),
        (day(6), 2, 3.0),
        (day(7), 2, 6.0),
        (day(30), 1, None),
    ]


@pytest.mark.parametrize("busiest, expected", [(9, []), (10, [(day(0), 3.08)])])
def test_spike_must_exceed_three_times_daily_average(spark, busiest, expected):
    ledger_df = make_payments_df(
        spark, *[(0, 1.0)] * busiest, (1, 1.0), (2, 1.0), (9, 1.0)
    )
    assert (
        rows_of(activity.detect_activity_spikes(ledger_df), "txn_date", "txn_ratio")
        == expected
    )


def test_z_score_of_exactly_two_is_not_anomalous(spark):
    groups = {
        "on the limit": [0.1] * 4 + [0.7],
        "beyond": [0.1] * 5 + [0.7],
        "flat": [0.1] * 9,
    }
    rows = (
        {"commodity": name, "unit_price_usd": x}
        for name, unit_prices in groups.items()
        for x in unit_prices
    )
    anomalies_df = prices.detect_price_anomalies(make_ledger_df(spark, rows))
    assert rows_of(anomalies_df, "commodity", "z_score") == [("beyond", 2.2361)]


def test_countries_with_equal_volume_share_running_total(spark):
    volumes = {"A": 5e6, "B": 2e6, "C": 2e6, "D": None}
    rows = (
        {"vendor_country": name, "total_value_usd": x} for name, x in volumes.items()
    )
    summary_df = countries.summarise_countries(make_ledger_df(spark, rows))
    running_totals = dict(
        rows_of(summary_df, "vendor_country", "cumulative_volume_musd")
    )
    assert running_totals == {"A": 5.0, "B": 9.0, "C": 9.0, "D": 9.0}


def test_multiple_invoicing_reports_earliest_booking(spark, any_limits):
    duplicate_rows = [{}, {"vendor_id": "V2", "booked_at": make_timestamp(0)}, {}]
    unflagged_rows = [{"commodity": "gold_bullion"}, *[{"total_value_usd": 0.0}] * 2]
    result_df = invoices.multiple_invoicing(
        make_ledger_df(spark, duplicate_rows + unflagged_rows)
    ).drop(*invoices.GOODS_KEY)
    assert rows_of(result_df) == [(3, 2, "T00001", 100_000.0)]


def test_invoice_joins_latest_close_as_of_transaction_date(spark):
    close_prices_df = spark.createDataFrame(
        [("AU", day(2), 25.0), ("AU", day(9), 40.0)],
        "ticker string, price_date date, close_price double",
    )
    commodities_df = make_input_df(
        spark, "commodities", [("Gold_Bullion", "71", None, "AU", "USD/oz", 2.0)]
    )
    comparison_df = market.compare_invoices_to_market(
        make_payments_df(spark, (1, 1.0), (2, 1.0), (8, 1.0), (300, 1.0)),
        close_prices_df,
        commodities_df,
    )
    assert rows_of(
        comparison_df, "transaction_id", "price_date", "invoice_dev_pct"
    ) == [
        ("T00000", None, None),
        ("T00001", day(2), 100.0),
        ("T00002", day(2), 100.0),
        ("T00003", day(9), 25.0),
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_folder):
    plan = get_physical_plan(
        structuring.structuring_bursts(Inputs(spark, awkward_folder)["ledger"])
    )
    assert "GreaterThanOrEqual(total_value_usd,7500.0)" in plan
    assert (
        "ReadSchema: struct<txn_date:date,vendor_id:string,total_value_usd:double>"
        in plan
    )
