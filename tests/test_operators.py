"""Tests for the generic operators: correctness against brute force and handling of data skew."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import find_connected_components, get_physical_plan, rows_of
from tradeassay.operators import staging
from tradeassay.operators.clipping import find_clipped_rows
from tradeassay.operators.components import connected_components
from tradeassay.operators.latest import latest_per_key
from tradeassay.operators.lookup import Lookup
from tradeassay.operators.medians import compute_exact_medians
from tradeassay.operators.running import with_running_totals
from tradeassay.operators.spreading import repartition_if_small
from tradeassay.session import BROADCAST_BYTES, session_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def max_partition_share(df) -> float:
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def facts(spark):
    """Return a skewed fact table of 1,000 rows, 90% of which share one key."""
    key = "if(id % 10 = 0, string(id % 7), 'hot') AS key"
    return spark.range(1000).selectExpr("id AS transaction_id", key)


@pytest.fixture
def figures(spark):
    rows = [("hot", 1), ("3", 2), ("unused", 3)]
    return spark.createDataFrame(rows, "key string, figure int")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_matches_plain_join(facts, figures, any_limits, how):
    joined = Lookup(figures, ["key"]).attach(facts, how)
    columns = ("transaction_id", "key", "figure")
    assert rows_of(joined, *columns) == rows_of(
        facts.join(figures, "key", how), *columns
    )


@pytest.mark.parametrize("known", ["true", "key != 'hot'"])
def test_lookup_avoids_skew_on_matched_or_unmatched_key(
    spark, facts, figures, tiny_limits, known
):
    with session_settings(spark, NO_COALESCE_CONF):
        assert (
            max_partition_share(Lookup(figures.filter(known), ["key"]).attach(facts))
            < 0.3
        )


def test_lookup_split_preserves_rows_and_has_no_false_negatives(
    facts, figures, any_limits
):
    candidates, unmatched = Lookup(figures, ["key"]).split(facts)
    assert rows_of(candidates.unionByName(unmatched), *facts.columns) == rows_of(facts)
    assert unmatched.join(figures, "key").isEmpty()
    assert "hashpartitioning" not in get_physical_plan(candidates) + get_physical_plan(
        unmatched
    )


def test_lookup_accounts_for_string_size_before_broadcasting(spark, facts, figures):
    wide_df = figures.withColumn("note", F.repeat(F.lit("x"), 1000))
    with session_settings(spark, {BROADCAST_BYTES: "1000"}):
        assert "SortMergeJoin" not in get_physical_plan(
            Lookup(figures, ["key"]).attach(facts)
        )
        assert "SortMergeJoin" in get_physical_plan(
            Lookup(wide_df, ["key"]).attach(facts)
        )


def test_running_totals_match_sequential_sum(spark, any_limits):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaaabcd"), position, rng.randrange(-5, 9))
        for position in range(300)
    ]
    df = spark.createDataFrame(rows, "key string, place int, amount int")
    result = with_running_totals(
        df, ["key"], [F.desc("place")], {"so_far": F.col("amount")}
    )

    expected = []
    for key in "abcd":
        group_rows = [row for row in reversed(rows) if row[0] == key]
        sums = list(accumulate(amount for *_, amount in group_rows))
        expected += [
            (*row, running_sum, sums[-1]) for row, running_sum in zip(group_rows, sums)
        ]
    assert rows_of(result) == sorted(expected)


def test_running_totals_split_skewed_group_across_partitions(spark, facts, tiny_limits):
    with session_settings(spark, NO_COALESCE_CONF):
        numbered = with_running_totals(
            facts, ["key"], ["transaction_id"], {"place": F.lit(1)}
        )
        assert max_partition_share(numbered) < 0.3


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.floats(-1e300, 1e300) | st.sampled_from([0.0, 1.0]), max_size=30
    )
)
def test_median_of_arbitrary_doubles(spark, values):
    non_null = [value for value in values if value is not None]
    df = spark.createDataFrame([(value,) for value in values], "x double")
    assert compute_exact_medians(df, ["x"]) == {
        "x": statistics.median(non_null) if non_null else None
    }


def test_medians_of_tightly_clustered_values(spark):
    rng = random.Random(3)
    rows = [(1 + rng.random() * 1e-12, rng.gauss(0, 1), 7.0, None) for _ in range(2000)]
    rows.append((1.01, None, 7.0, None))
    df = spark.createDataFrame(
        rows, "tight double, wide double, flat double, blank double"
    )
    assert compute_exact_medians(df, df.columns) == {
        "tight": statistics.median(row[0] for row in rows),
        "wide": statistics.median(row[1] for row in rows[:-1]),
        "flat": 7.0,
        "blank": None,
    }


def test_connected_components_of_chain_star_and_random_graphs(spark, any_limits):
    rng = random.Random(4)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(200)]
    edges += [("hub", f"spoke{n}") for n in range(150)]
    edges += [(f"é{rng.randrange(120)}", f"é{rng.randrange(120)}") for _ in range(70)]
    components = connected_components(
        spark.createDataFrame(edges * 2, "a string, b string")
    )
    members = components.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in members) == sorted(
        map(sorted, find_connected_components(edges))
    )


def test_sigma_clipping_matches_iterative_outlier_removal(spark, any_limits):
    rng = random.Random(5)
    groups = {
        "tailed": [rng.lognormvariate(0, 1.5) for _ in range(400)],
        "masked": [rng.gauss(100, 1) for _ in range(60)] + [110.0, 110.0, 1e15, -1e15],
        "flat": [0.1] * 30 + [9.0],
        "lone": [1.0],
    }
    expected = []
    for name, remaining in groups.items():
        for iteration in range(1, len(remaining)):
            mean, threshold = statistics.fmean(remaining), 3 * statistics.pstdev(
                remaining
            )
            stats = (iteration, pytest.approx(threshold / 3, rel=1e-9))
            expected += [
                (name, x, *stats) for x in remaining if abs(x - mean) > threshold > 0
            ]
            remaining = [x for x in remaining if not abs(x - mean) > threshold > 0]

    rows = [(name, x) for name, values in groups.items() for x in [*values, None]]
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    df = spark.createDataFrame(
        indexed_rows, "transaction_id int, name string, x double"
    )
    clipped = find_clipped_rows(df, "name", "x", 3)
    assert rows_of(clipped, "name", "x", "round_no", "round_std") == sorted(expected)


def test_latest_per_key_keeps_entire_row(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        *[("b", 1, 1, "copy")] * 2,
    ]
    df = spark.createDataFrame(rows, "key string, day int, serial int, note string")
    latest = latest_per_key(df, ["key"], ["day", "serial"])
    assert rows_of(latest) == [("a", 2, 2, None), ("b", 1, 1, "copy")]


def test_only_small_tables_are_repartitioned(facts):
    assert repartition_if_small(facts, 10) is facts
    assert repartition_if_small(facts, 10**9) is facts
    assert "Exchange" in get_physical_plan(repartition_if_small(facts, 50_000))


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark, facts):
    def materialize_to_path(df) -> Path:
        return Path(urlparse(staging.materialize(df).inputFiles()[0]).path)

    unscoped_file = materialize_to_path(facts)
    with staging.scratch_scope(spark):
        (scoped_file,) = staging.run_concurrently(
            spark, lambda: materialize_to_path(facts)
        )
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    checkpoint_dir = (
        spark.conf.get(staging.CHECKPOINT_DIR, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scoped_file.is_relative_to(urlparse(checkpoint_dir).path)


def test_scratch_scope_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(
        RuntimeError, match=staging.CHECKPOINT_DIR
    ), staging.scratch_scope(spark):
        pass
