"""Tests for the risk scores against hand-computed, NumPy and brute-force results."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    day,
    make_input_df,
    append_input_tables,
    make_ledger_df,
    rows_of,
    make_trades,
)
from tradeassay.policy import ALL_SCORES, COMPOSITE
from tradeassay.scoring import composite, countries, outliers, queries, vendors
from tradeassay.scoring.pricing import with_price_score
from tradeassay.scoring.screening import with_sanctions_score
from tradeassay.sources.enrichment import Enrichment
from tradeassay.sources.inputs import Inputs


def collect_ordered_values(df, column: str) -> list:
    return [value for _, value in rows_of(df, "transaction_id", column)]


def spark_distances(spark, points) -> list[float]:
    ledger = make_ledger_df(
        spark, (dict(zip(outliers.CORE_FEATURES, point)) for point in points)
    )
    return collect_ordered_values(outliers.with_outlier_score(ledger), "distance")


def numpy_distances(points: np.ndarray) -> np.ndarray:
    imputed = np.where(np.isnan(points), np.nanmedian(points, axis=0), points)
    centred = imputed - imputed.mean(axis=0)
    return np.sqrt((centred @ np.linalg.inv(np.cov(imputed.T)) * centred).sum(axis=1))


def test_price_score_is_symmetric_capped_and_null_without_benchmark(spark):
    prices = [(120.0, 100.0), (80.0, 100.0), (900.0, 100.0), (5.0, 0.0), (None, 100.0)]
    ledger = make_ledger_df(
        spark, ({"unit_price_usd": u, "market_spot_price": s} for u, s in prices)
    )
    assert collect_ordered_values(
        with_price_score(ledger), "price_delta_risk_score"
    ) == [20, 20, 100, None, None]


def test_sanctions_screening_matches_brute_force(spark, any_limits):
    rng = random.Random(6)

    def random_word(max_length: int) -> str:
        return "".join(
            rng.choices("ab_%\U0001f6a2", [6, 6, 1, 1, 1], k=rng.randint(1, max_length))
        )

    tokens = {random_word(9) for _ in range(25)}
    names = [random_word(14) for _ in range(300)] + [
        "unsanctioned",
        "z" * 5000 + max(tokens, key=len),
    ]
    expected = [
        name in tokens
        or "sanctioned" in name
        or any(t in name for t in tokens if len(t) > 4)
        for name in names
    ]
    screened = with_sanctions_score(
        make_ledger_df(
            spark, ({"vendor_country": f" {name.upper()}\t"} for name in names)
        ),
        spark.createDataFrame(
            [(t, True) for t in tokens], "token string, built_in boolean"
        ),
    )
    assert 20 < sum(expected) < 280
    assert collect_ordered_values(screened, "ofac_risk_score") == [
        100.0 * hit for hit in expected
    ]


def test_smurfing_score_has_no_frequency_component_for_single_vendor(spark):
    values = [7500.0, 10_000.0, None, *[0.0] * 7]
    rows = (
        {"total_value_usd": value, "txn_date": day(n)} for n, value in enumerate(values)
    )
    low_value_score = 100 * (1 - math.log10(17_500 / 9 + 1) / math.log10(10_001))
    assert rows_of(vendors.compute_smurfing_scores(make_ledger_df(spark, rows))) == [
        ("V1", 10, 1.0, 0.1, 17_500 / 9, round(0.3 * 50 + 0.2 * low_value_score, 4))
    ]


def test_benford_score_requires_five_positive_amounts(spark):
    values = {"few": [9.0] * 4 + [0.0, -9.0, None], "nines": [9.0] * 5, "none": [None]}
    rows = (
        {"vendor_id": v, "total_value_usd": x}
        for v, amounts in values.items()
        for x in amounts
    )
    scores = vendors.compute_benford_scores(make_ledger_df(spark, rows)).drop("mad")
    assert rows_of(scores) == [("few", 4, 50.0), ("nines", 5, 100.0), ("none", 0, 50.0)]


def test_indicator_risks_are_clamped_and_ignore_missing_values(spark):
    countries_df = make_input_df(
        spark, "countries", [("Aldoria", "AL", 1), ("Oz", "OZ", 2), ("Proxy", None, 3)]
    )
    indicators = spark.createDataFrame(
        [("lpi", "AL", 4.0), ("gdp", "AL", 1e6), ("inflation", "AL", 400.0)],
        "indicator_code string, iso2 string, indicator_value double",
    )
    columns = (
        "country",
        "lpi_risk",
        "gdp_risk",
        "inflation_risk",
        "composite_risk",
        "band",
    )
    assert rows_of(
        countries.compute_indicator_risks(countries_df, indicators), *columns
    ) == [
        ("Aldoria", 25.0, 0.0, 100.0, 41.67, "MEDIUM"),
        ("Oz", None, None, None, 0.0, "LOW"),
    ]


def test_mahalanobis_distances_match_numpy_and_are_scale_invariant(spark):
    rng = np.random.default_rng(7)
    points = rng.lognormal(size=(200, 3)) @ rng.normal(size=(3, 3))
    points[rng.random(points.shape) < 0.1] = np.nan
    for scaled in (points, points * [1e-9, 1, 1e12] + [0, 1e6, 0]):
        actual = spark_distances(spark, np.where(np.isnan(scaled), None, scaled))
        assert actual == pytest.approx(numpy_distances(points), rel=1e-7)


@pytest.mark.parametrize(
    "third", [lambda a, b: 0.1, lambda a, b: None, lambda a, b: 3 * a - b]
)
def test_distances_ignore_constant_null_or_collinear_feature(spark, third):
    points = np.random.default_rng(8).normal(size=(50, 2))
    actual = spark_distances(spark, [(a, b, third(a, b)) for a, b in points])
    assert actual == pytest.approx(numpy_distances(points))


def test_scoring_succeeds_without_external_sources(spark, tmp_path):
    input_dir = append_input_tables(
        tmp_path,
        ledger=make_trades([{}, {"vendor_country": "Oz"}, {"vendor_country": "OZ"}]),
        countries=[("Aldoria", "AL", 1), ("Oz", None, None)],
        commodities=[],
        sanctioned_places=[("Oz", True)],
    )
    scored = queries.scored_ledger(spark, input_dir)
    assert rows_of(scored, "transaction_id", *ALL_SCORES, "risk_tier") == [
        ("T00000", 0, 0, 0, 50, 50, 0, 12.5, "LOW"),
        ("T00001", 100, 0, 0, 50, 100, 0, 50, "HIGH"),
        ("T00002", 100, 0, 0, 50, None, 0, None, "LOW"),
    ]


def test_scores_ignore_labels_and_row_order(spark, awkward_folder):
    inputs = Inputs(spark, awkward_folder)
    shuffled = inputs["ledger"].withColumn("is_fraud", F.lit(1)).repartition(5)
    before, after = (
        rows_of(composite.scored_ledger(df, Enrichment.read(inputs)).drop("is_fraud"))
        for df in (inputs["ledger"], shuffled)
    )
    assert before == after


def test_fallback_averages_available_scores_and_keeps_existing_composite_and_tier(
    spark,
):
    partially_scored = make_ledger_df(spark, [{}]).selectExpr(
        "*", "90D AS smurfing_risk_score", "double(NULL) AS ofac_risk_score"
    )

    def get_risk_result(df) -> tuple:
        return (
            composite.complete_scores(df)
            .select("n_scores", COMPOSITE, "risk_tier")
            .head()
        )

    assert get_risk_result(partially_scored) == (2, 45.0, "MEDIUM")
    assert get_risk_result(partially_scored.withColumn(COMPOSITE, F.lit(80.0))) == (
        2,
        80.0,
        "CRITICAL",
    )
    assert get_risk_result(partially_scored.withColumn("risk_tier", F.lit("HIGH"))) == (
        2,
        45.0,
        "HIGH",
    )
