"""Tests for column expressions on edge cases that a naive cast, clamp or trim gets wrong."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tradeassay.functions import numeric, risk, text

X = "x"


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on column ``x`` as an input-to-result dict."""

    def evaluate_expression(expression, type_name, values):
        df = spark.createDataFrame([(value,) for value in values], f"{X} {type_name}")
        return dict(df.select(X, expression).collect())

    return evaluate_expression


def test_leading_digit_matches_scientific_notation(evaluate):
    rng = random.Random(1)
    amounts = [rng.lognormvariate(0, 40) for _ in range(2000)]
    amounts += [
        float(f"{digit}e{power}") for digit in range(1, 10) for power in range(-30, 31)
    ]
    amounts += [9999999.99999999, 9999999.99, 1999.99999999999, 0.045, 1.7e308]
    expected = {amount: int(f"{amount:.10e}"[0]) for amount in amounts}
    expected |= {0.0: None, -5.0: None, None: None}
    assert evaluate(risk.leading_digit(X), "double", expected) == expected


def test_risk_tier_lower_bounds_are_inclusive(evaluate):
    expected = {
        None: "LOW",
        24.9999: "LOW",
        25.0: "MEDIUM",
        50.0: "HIGH",
        75.0: "CRITICAL",
    }
    assert evaluate(risk.risk_tier(X), "double", expected) == expected


def test_severity_band_lower_bounds_are_exclusive(evaluate):
    expected = {None: "LOW", 30.0: "LOW", 50.0: "MEDIUM", 50.01: "HIGH"}
    assert (
        evaluate(risk.severity_band(F.col(X), 50, 30), "double", expected) == expected
    )


def test_clamp_functions_preserve_nulls(evaluate):
    values = [None, -1.0, 0.5, 2.0]
    clamped = F.array(
        numeric.clamp_upper(F.col(X), 1),
        numeric.clamp_lower(F.col(X), 0),
        numeric.clamp(F.col(X)),
    )
    assert evaluate(clamped, "double", values) == {
        None: [None, None, None],
        -1.0: [-1.0, 0.0, 0.0],
        0.5: [0.5, 0.5, 0.5],
        2.0: [1.0, 2.0, 1.0],
    }


def test_round_mean_rounds_half_away_from_zero_despite_float_error(evaluate):
    expected = {1.0049999999999997: 1.01, -1.0049999999999997: -1.01, 1.0049999: 1.0}
    assert evaluate(numeric.round_mean(F.col(X)), "double", expected) == expected


def test_parse_decimal_accepts_only_finite_decimals(evaluate):
    expected = {"1": 1.0, "-1.5": -1.5, "+.5": 0.5, "5.": 5.0, "1E-2": 0.01}
    expected |= dict.fromkeys(
        [" 1", "1\n", "1d", "0x1p3", "NaN", "Infinity", "1e999", "1,0", "."]
    )
    assert evaluate(numeric.parse_decimal(F.col(X)), "string", expected) == expected


def test_parse_iso_date_accepts_only_valid_iso_dates(evaluate):
    expected = {"2024-02-29": dt.date(2024, 2, 29)}
    expected |= dict.fromkeys(
        ["2023-02-29", "2023-1-5", "2023-01-05 ", "2023-01-05T00", "2023"]
    )
    assert evaluate(text.parse_iso_date(F.col(X)), "string", expected) == expected


def test_normalise_place_trims_and_lowercases_but_preserves_accents(evaluate):
    expected = {
        "\t North-DASK\xa0": "north_dask",
        "ÉLAN  Bay": "élan__bay",
        " ": "",
        None: None,
    }
    assert evaluate(text.normalise_place(X), "string", expected) == expected
