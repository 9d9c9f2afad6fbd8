"""Shortest hop distance, via shared invoices, from each vendor to a sanctioned vendor.

Paths never cross rings (connected components), so small rings are searched in a single step,
many per task. Larger rings use a distributed breadth-first search (BFS), one hop per iteration.
Each hop materializes only the goods it visits and the vendors it reaches. Once the unvisited part
of a ring is small enough, a single task finishes the search, regardless of path length.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay.network.graph import VendorGraph
from tradeassay.operators.lookup import Lookup
from tradeassay.operators.staging import materialize
from tradeassay.scoring.screening import with_sanctions_score
from tradeassay.session import SLICE_ROWS, get_size_limit


def find_sanctioned_vendors(ledger: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return each ``vendor_id`` with at least one trade from a sanctioned jurisdiction."""
    sanctioned = with_sanctions_score(ledger, tokens).where("ofac_risk_score = 100")
    return materialize(sanctioned.select("vendor_id").distinct())


def compute_sanction_exposure(graph: VendorGraph, sources: DataFrame) -> DataFrame:
    """Compute ``hops`` to the ``nearest_source`` for each vendor in or connected to ``sources``.

    Ties between equidistant sources are broken by the smallest id.
    """
    slice_rows = get_size_limit(sources.sparkSession, SLICE_ROWS)
    is_small = F.col("n_seats") <= slice_rows
    frontier = sources.selectExpr(
        "vendor_id", "0 AS hops", "vendor_id AS nearest_source"
    )
    memberships = materialize(
        graph.memberships_with_rings().selectExpr(
            "ring_id",
            "vendor_id",
            "goods_id",
            "n_vendors",
            "xxhash64(vendor_id, goods_id) AS seat",
        )
    )
    rings = memberships.groupBy("ring_id").agg(F.count("*").alias("n_seats"))
    results = [frontier]
    visited_goods = [memberships.select("goods_id").limit(0)]
    for hops in itertools.count(1):
        frontier_lookup = Lookup(frontier, ["vendor_id"])
        goods = materialize(
            _get_unvisited_goods(
                frontier_lookup.attach(memberships, "inner", "seat"), visited_goods[-1]
            )
        )
        next_hop_counts = goods.groupBy("ring_id").agg(
            F.sum("n_vendors").alias("n_ahead")
        )
        rings = materialize(rings.join(next_hop_counts, "ring_id"))
        small_rings = rings.where(is_small)
        large_rings = rings.where(~is_small)
        if n_memberships := small_rings.agg(F.sum("n_seats")).first()[0]:
            visited_lookup = Lookup(
                reduce(DataFrame.union, visited_goods), ["goods_id"]
            )
            unvisited = visited_lookup.attach(
                _filter_to_rings(small_rings, memberships, "seat"), "left_anti", "seat"
            )
            bfs_input = frontier_lookup.attach(unvisited, spread_by="seat")
            results.append(
                _run_partitioned_bfs(bfs_input, math.ceil(n_memberships / slice_rows))
            )
        if large_rings.isEmpty():
            break
        goods = _filter_to_rings(large_rings, goods, "goods_id")
        frontier = materialize(_expand_frontier(memberships, goods, frontier, hops))
        rings = large_rings.selectExpr("ring_id", "n_seats - n_ahead AS n_seats")
        results.append(frontier)
        visited_goods.append(materialize(goods.select("goods_id")))
    return reduce(DataFrame.unionByName, results)


def _get_unvisited_goods(
    frontier_memberships: DataFrame, previous_goods: DataFrame
) -> DataFrame:
    """Return the frontier's goods minus the previous hop's; earlier hops' goods cannot recur."""
    by_goods = frontier_memberships.groupBy("ring_id", "goods_id", "n_vendors")
    candidates = by_goods.agg(F.min("nearest_source").alias("offered"))
    return candidates.join(previous_goods, "goods_id", "left_anti")


def _filter_to_rings(rings: DataFrame, df: DataFrame, spread_by: str) -> DataFrame:
    return Lookup(rings.select("ring_id"), ["ring_id"]).attach(df, "inner", spread_by)


def _expand_frontier(
    memberships: DataFrame, goods: DataFrame, frontier: DataFrame, hops: int
) -> DataFrame:
    """Return the next frontier: vendors outside the current one that share ``goods`` with it."""
    return (
        Lookup(goods.select("goods_id", "offered"), ["goods_id"])
        .attach(memberships, "inner", "seat")
        .groupBy("vendor_id")
        .agg(F.lit(hops).alias("hops"), F.min("offered").alias("nearest_source"))
        .join(frontier, "vendor_id", "left_anti")
    )


def _run_partitioned_bfs(memberships: DataFrame, min_buckets: int) -> DataFrame:
    """Find all vendors beyond the frontier with an in-memory BFS per hash bucket of rings."""

    def run_bfs(pdf: pd.DataFrame) -> pd.DataFrame:
        goods_by_vendor = defaultdict(list)
        vendors_by_goods = defaultdict(list)
        for vendor, goods in zip(pdf.vendor_id, pdf.goods_id):
            goods_by_vendor[vendor].append(goods)
            vendors_by_goods[goods].append(vendor)
        # Seeding the queue in source order keeps it sorted by hops, then by source.
        frontier = (
            pdf.dropna().drop_duplicates("vendor_id").sort_values("nearest_source")
        )
        queue = list(
            zip(frontier.vendor_id, frontier.hops.astype(int), frontier.nearest_source)
        )
        visited = set(frontier.vendor_id)
        for vendor, hops, source in queue:
            for goods in goods_by_vendor[vendor]:
                neighbors = [
                    other
                    for other in vendors_by_goods.pop(goods, ())
                    if other not in visited
                ]
                visited.update(neighbors)
                queue.extend((other, hops + 1, source) for other in neighbors)
        return pd.DataFrame(queue[len(frontier) :])

    n_buckets = max(
        min_buckets, memberships.sparkSession.sparkContext.defaultParallelism
    )
    return (
        memberships.withColumn(
            "bundle", F.pmod(F.xxhash64("ring_id"), F.lit(n_buckets))
        )
        .select("bundle", "vendor_id", "goods_id", "hops", "nearest_source")
        .groupBy("bundle")
        .applyInPandas(run_bfs, "vendor_id string, hops int, nearest_source string")
    )
