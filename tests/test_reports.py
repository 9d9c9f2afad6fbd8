"""Tests for reports with no SQL equivalent: sketch error bounds, sampling and the heatmap pivot."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import rows_of
from tradeassay.policy import ALL_SCORES
from tradeassay.reports import distributions, panels, scatter, sketches


@pytest.fixture(scope="module")
def ledger(spark):
    """Return a ledger with many rare vendors, some with ~1% of rows each, and one with a third."""
    return spark.range(120_000, numPartitions=6).selectExpr(
        """CASE WHEN id % 3 = 0 THEN ''
                WHEN id % 3 = 1 THEN 'mid' || floor(sqrt(pmod(hash(id), 1600)))
                ELSE 'rare' || pmod(hash(id), 30000) END AS vendor_id""",
        "'country' || floor(log2(1 + pmod(hash(id, 1), 5000))) AS vendor_country",
        "if(id < 3, 'Tin', if(id % 5 = 0, 'Gold', 'Copper')) AS commodity",
        "date_add(DATE '2023-01-01', int(id / 1000)) AS txn_date",
    )


def test_distinct_vendor_estimates_and_rollups_are_within_tolerance(ledger):
    with_month = ledger.withColumn("month", F.date_format("txn_date", "yyyy-MM"))
    exact = with_month.cube("vendor_country", "month").agg(
        F.count("*"), F.count_distinct("vendor_id")
    )
    estimates = rows_of(
        sketches.estimate_distinct_vendors(sketches.vendor_sketches(ledger))
    )
    for (*cell, estimate), (*exact_cell, count) in zip(
        estimates, rows_of(exact), strict=True
    ):
        assert cell == exact_cell
        assert abs(estimate - count) <= max(0.05 * count, 2)


def test_heavy_hitters_include_all_frequent_vendors_and_exclude_rare_vendors(ledger):
    counts = Counter(rows_of(ledger, "commodity", "vendor_id"))
    sizes = Counter(commodity for commodity, _ in counts.elements())
    actual = {
        (c, v): stats
        for c, v, *stats in rows_of(sketches.find_heavy_hitter_vendors(ledger))
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * sizes[key[0]]
    } <= set(actual)
    for key, (size, estimate) in actual.items():
        assert size == sizes[key[0]]
        assert counts[key] >= 0.005 * size >= abs(estimate - counts[key])


def test_quantile_estimates_are_observed_values_within_rank_error(spark):
    score_exprs = [
        "if(id % 9 = 0, 100D, 0D)",
        "double(NULL)",
        "if(id % 2 = 0, id / 400, NULL)",
    ]
    score_exprs += [f"100 * pow(rand({power}), {power})" for power in range(1, 5)]
    scored = spark.range(40_000).selectExpr(*score_exprs).toDF(*ALL_SCORES)
    scores_pdf = scored.toPandas()
    estimates = rows_of(sketches.estimate_score_quantiles(scored))
    assert len(estimates) == 35
    for name, pct, n_values, estimate in estimates:
        values = scores_pdf[name].dropna().to_numpy()
        assert n_values == len(values)
        if not n_values:
            assert estimate is None
            continue
        assert estimate in values
        assert (values < estimate).mean() <= pct / 100 + 0.001
        assert (values <= estimate).mean() >= pct / 100 - 0.001


def test_scatter_sample_is_uniform_deterministic_and_keeps_rare_classes(spark):
    points = spark.range(30_000).selectExpr(
        "string(id) AS transaction_id",
        "if(id % 1000 = 0, 'fraud', 'normal') AS point_class",
        "id / 30000 AS log_value",
        "0D AS price_dev_capped",
    )
    sample = rows_of(scatter.sample_points(points))
    assert sample == rows_of(scatter.sample_points(points.repartition(3)))
    assert sample != rows_of(scatter.sample_points(points, seed=1))
    weights = Counter((row[1], row[4]) for row in sample)
    assert weights == {("fraud", 1.0): 30, ("normal", 29_970 / 2000): 2000}
    sampled_values = np.sort([row[2] for row in sample if row[1] == "normal"])
    assert np.abs(sampled_values - np.linspace(0, 1, len(sampled_values))).max() < 0.05


def test_heatmap_pivot_handles_case_variants_and_special_characters(spark):
    cells = [
        ("A", "Tin", 1.0),
        ("A", "tin", 2.0),
        ("B", "Ore `A.1`", 3.0),
        ("B", "Tin", None),
    ]
    heatmap = spark.createDataFrame(
        cells, "vendor_country string, commodity string, mean_composite double"
    )
    columns = panels.get_heatmap_columns(heatmap, width=2)
    assert rows_of(columns) == [(1, 1, "Ore `A.1`"), (1, 2, "Tin"), (2, 1, "tin")]
    matrix = panels.pivot_heatmap(heatmap, columns, width=2)
    assert rows_of(matrix) == [
        (1, "A", None, 1.0),
        (1, "B", 3.0, None),
        (2, "A", 2.0, None),
    ]


def test_heatmap_pivot_preserves_all_cells_at_high_cardinality(spark):
    heatmap = spark.range(10_001).selectExpr(
        "string(id % 7) AS vendor_country",
        "string(id) AS commodity",
        "id / 2 AS mean_composite",
    )
    columns = panels.get_heatmap_columns(heatmap)
    matrix = panels.pivot_heatmap(heatmap, columns)
    cells = matrix.unpivot(
        ["page", "vendor_country"], None, "name", "mean_composite"
    ).dropna()
    joined = cells.join(
        columns.selectExpr("*", "'column_' || column_no AS name"), ["page", "name"]
    )
    assert rows_of(joined, *heatmap.columns) == rows_of(heatmap)


def test_histogram_range_is_widened_when_all_distances_are_equal(spark):
    distances = spark.range(3).selectExpr("2D AS distance", "id = 0 AS is_outlier")
    assert rows_of(distributions.build_distance_histogram(distances, bins=2)) == [
        (1, 1.5, 2.0, 0, 0),
        (2, 2.0, 2.5, 3, 1),
    ]
