"""Tests for the reports against hand-computed results for six synthetic scored transactions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    day,
    make_input_df,
    make_timestamp,
    append_input_tables,
    make_ledger_df,
    rows_of,
)
from tradeassay.detectors.case_file import vendor_case_file
from tradeassay.detectors.countries import compute_vendor_trade_shares
from tradeassay.detectors.vendors import rank_vendors_by_corridor
from tradeassay.functions.risk import risk_tier
from tradeassay.operators.staging import materialize
from tradeassay.plans.bi_export import run_bi_export
from tradeassay.plans.scoring import SCORED_TABLE
from tradeassay.policy import COMPOSITE, SCORES
from tradeassay.reports import distributions, filters, follow_up, panels, run_summary
from tradeassay.scoring.screening import find_newly_flagged_vendors
from tradeassay.sources.inputs import Inputs

TRADE_COLUMNS = (
    "vendor_id vendor_country commodity txn_date total_value_usd unit_price_usd is_fraud fraud_type"
).split()
TRADES = [
    ("A", "Oz", "Gold", day(-10), 2e9, 130.0, 1, "Ghost"),
    ("A", "Oz", "Gold", day(5), 1e9, 100.0, 0, None),
    ("B", "Oz", "Gold", day(6), None, 150.0, 1, "Ghost"),
    ("B", "Oz", "Tin", day(40), 3e8, 100.0, 1, "Split"),
    ("C", "Ria", "Tin", day(41), 2e8, 100.0, 0, "Split"),
    ("D", "oz ", "Tin", day(42), 1e7, None, None, None),
]
# Fields: sanctions score, value shared by the other scores, composite score, risk tier.
RISK_SCORE_ROWS = [
    (100.0, 70.0, 79.0, "CRITICAL"),
    (100.0, 30.0, 51.0, "HIGH"),
    (100.0, 10.0, 37.0, "MEDIUM"),
    (100.0, 0.0, 30.0, "MEDIUM"),
    (0.0, 20.0, 14.0, "LOW"),
    (100.0, 20.0, None, "LOW"),
]


@pytest.fixture(scope="module")
def scored(spark):
    risk_df = spark.createDataFrame(
        [
            (f"T{index:05d}", *score_row)
            for index, score_row in enumerate(RISK_SCORE_ROWS)
        ],
        ["transaction_id", SCORES[0], "others", COMPOSITE, "risk_tier"],
    )
    rows = (
        {**dict(zip(TRADE_COLUMNS, row)), "booked_at": make_timestamp(0)}
        for row in TRADES
    )
    ledger = make_ledger_df(spark, rows)
    scores = dict.fromkeys(SCORES[1:], F.col("others"))
    for name in ("price_delta_risk_score", "geopolitical_risk_score"):
        scores[name] = F.expr("if(vendor_id = 'D', NULL, others)")
    scores["is_outlier"] = F.expr("others > 50")
    return materialize(ledger.join(risk_df, "transaction_id").withColumns(scores))


@pytest.fixture(scope="module")
def tokens(spark):
    return spark.createDataFrame(
        [("oz", False), ("ria", True)], "token string, built_in boolean"
    )


def test_kpis_monthly_trend_heatmap_and_country_bands(scored):
    cube = panels.build_summary_cube(scored)
    assert rows_of(panels.compute_kpis(cube)) == [(6, 3.51, 3, 60.0, 1, 42.2)]
    trend = rows_of(panels.compute_monthly_trend(cube))
    assert trend == [("2022-12", 1, 79), ("2023-01", 2, 44), ("2023-02", 3, 22)]
    assert rows_of(panels.risk_heatmap(cube)) == [
        ("Oz", "Gold", 3, 55.67),
        ("Oz", "Tin", 1, 30),
        ("Ria", "Tin", 1, 14),
        ("oz ", "Tin", 1, None),
    ]
    assert rows_of(panels.compute_country_bands(cube)) == [
        ("Oz", 49.25, 27.5, "MEDIUM"),
        ("Ria", 14, 20, "LOW"),
        ("oz ", None, None, "LOW"),
    ]


def test_top_vendors_and_transactions_by_risk(scored):
    vendors = panels.get_top_vendors(scored, top=2)
    columns = "vendor_id", "txn_count", "total_value_usd", COMPOSITE, "risk_tier"
    assert rows_of(vendors, *columns) == [
        ("A", 2, 3e9, 65, "HIGH"),
        ("B", 2, 3e8, 33.5, "MEDIUM"),
    ]
    ranked = rows_of(
        run_summary.get_top_transactions(scored), "risk_rank", "transaction_id"
    )
    assert ranked == [(index + 1, f"T0000{index}") for index in range(5)]


def test_score_summary_and_histogram(scored):
    is_composite = F.col("score_name") == COMPOSITE
    # The squared deviations from the mean (42.2) sum to 2402.8.
    assert rows_of(distributions.score_summary(scored).filter(is_composite)) == [
        (COMPOSITE, 5, 42.2, 24.51, 14, 30, 37, 51, 79)
    ]
    histogram = distributions.score_histograms(scored, bins=5).filter(is_composite)
    counts = enumerate([1, 2, 1, 1, 0])
    assert rows_of(histogram) == [
        (COMPOSITE, i + 1, 20 * i, count, 42.2) for i, count in counts
    ]


def test_tier_distribution_and_control_totals(scored, tokens):
    assert rows_of(run_summary.tier_distribution(scored)) == [
        ("CRITICAL", 1, 16.7, 0),
        ("HIGH", 1, 16.7, 0),
        ("LOW", 2, 33.3, 1),
        ("MEDIUM", 2, 33.3, 0),
    ]
    assert rows_of(run_summary.compute_control_totals(scored, tokens)) == [
        (6, 4, 2, 5, 83.3, 1, 16.67, 1)
    ]


def test_filter_options_and_totals(scored):
    countries = filters.get_filter_options(scored).filter(
        "filter_name = 'vendor_country'"
    )
    assert rows_of(countries, "sort_no", "filter_value") == [
        (1, "Oz"),
        (2, "Ria"),
        (3, "oz "),
    ]
    totals = {row[:3]: row[3:] for row in rows_of(filters.filter_totals(scored))}
    assert totals[None, None, None] == (6, 4, 3, 3.51e9, 42.2)
    assert totals["Oz", None, "MEDIUM"] == (2, 1, 2, 3e8, 33.5)
    assert totals[None, "Tin", "LOW"] == (2, 2, 0, 2.1e8, 14)
    assert totals["Oz", "Gold", "MEDIUM"] == (1, 1, 1, 0, 37)


def test_fraud_type_counts_and_score_coverage(scored):
    assert rows_of(panels.count_fraud_types(scored)) == [
        ("Ghost", 2, 200 / 3),
        ("Split", 1, 100 / 3),
    ]
    coverage = {
        row[:2]: row[2:] for row in rows_of(follow_up.compute_score_coverage(scored))
    }
    assert len(coverage) == 14 and coverage["Ghost", COMPOSITE] == (2, 1, 50, 58)
    assert coverage["Split", COMPOSITE] == (1, 0, 0, 30)
    assert coverage["Split", "ofac_risk_score"] == (1, 1, 100, 100)


def test_alert_sla_status_uses_first_labeled_review_since_booking(spark, scored):
    def get_statuses(*reviews) -> list[tuple]:
        rows = [
            (n, "T00000", label, None, make_timestamp(hours))
            for n, (label, hours) in enumerate(reviews)
        ]
        backlog = follow_up.build_review_backlog(
            scored, make_input_df(spark, "fraud_reviews", rows)
        )
        return rows_of(backlog, "action", "hours_to_review", "status")

    unreviewed = ("manual review", None, "OPEN")
    assert get_statuses((1, 24), (0, 30)) == [
        ("freeze and escalate", 24, "ON_TIME"),
        unreviewed,
    ]
    late = get_statuses((1, -1), (None, 2), (0, 30))
    assert late == [("freeze and escalate", 30, "LATE"), unreviewed]


def test_reports_sanctioned_transaction_rated_low_due_to_missing_scores(scored):
    assert rows_of(follow_up.unscored_transactions(scored)) == [
        ("T00005", "D", "oz ", "missing_unit_price,unknown_country", 100, 37, "MEDIUM")
    ]


def test_medium_risk_streaks_span_year_boundary_and_reset_after_gap(spark):
    daily_scores = [
        (-20, 30.0),
        (-10, 40.0),
        (5, 25.0),
        (6, None),
        (40, 10.0),
        (70, 26.0),
    ]
    rows = [("A", day(offset), 5.0, score) for offset, score in daily_scores]
    scored = spark.createDataFrame(
        rows, ["vendor_id", "txn_date", "total_value_usd", COMPOSITE]
    )
    scored = scored.withColumn("risk_tier", risk_tier())
    assert rows_of(follow_up.compute_review_trends(scored)) == [
        ("A", "2022-12", 2, 2, 10, 35, 0, 1),
        ("A", "2023-01", 2, 1, 5, 25, 2, 2),
        ("A", "2023-03", 1, 1, 5, 26, 0, 1),
    ]


def test_vendor_corridor_ranks_and_trade_shares(spark, scored):
    gold = (
        rank_vendors_by_corridor(scored)
        .filter("commodity = 'Gold'")
        .drop("vendor_country", "commodity")
    )
    assert rows_of(gold) == [("A", 2, 15, 3e9, 2, 2), ("B", 1, 50, None, 1, 2)]

    hs_chapters = make_input_df(spark, "commodities", [("Gold", "71"), ("Tin", "80")])
    flows = spark.createDataFrame(
        [("Oz", "71", 1e10), ("Oz", "80", 6e9)],
        ["country", "hs_chapter", "trade_value_usd"],
    )
    shares = compute_vendor_trade_shares(
        scored.filter("vendor_id != 'D'"), hs_chapters, flows
    )
    assert rows_of(shares, "vendor_id", "hs_chapter", "trade_share", "flag") == [
        ("A", "71", 0.3, "HIGH"),
        ("B", "71", 0, "OK"),
        ("B", "80", 0.05, "OK"),
        ("C", "80", None, "NO_DATA"),
    ]


def test_vendor_case_file_and_sanctions_lookback(spark, scored, tokens):
    places = make_input_df(spark, "sanctioned_places", [("oz ", True)])
    assert rows_of(vendor_case_file(scored, scored, places)) == [
        ("A", 2, "LOW", 0, 0, 0, 1, 1, 0, 79),
        ("B", 2, "MEDIUM", 0, 0, 0, 0, 0, 0, 37),
        ("D", 1, "HIGH", 0, 0, 0, 0, 0, 1, None),
    ]
    assert rows_of(find_newly_flagged_vendors(scored, tokens)) == [
        ("A", "oz", "oz", 2, 3e9, day(-10), day(5)),
        ("B", "oz", "oz", 2, 3e8, day(6), day(40)),
        ("D", "oz", "oz", 1, 1e7, day(42), day(42)),
    ]


def test_bi_export_control_totals(spark, scored, store, tmp_path):
    store.table(SCORED_TABLE).replace(scored)
    totals = run_bi_export(
        Inputs(spark, append_input_tables(tmp_path, sanctioned_places=[])), store
    )
    assert rows_of(totals["control_totals"].drop("n_columns")) == [
        ("commodity_price_anomalies", 0, 0, 0, 0),
        ("country_risk_summary", 3, 3, 6, 0),
        ("score_ledger", 6, 6, 211, 1),
        ("tbml_vendor_tiers", 4, 4, 3.51e9, 0),
    ]
