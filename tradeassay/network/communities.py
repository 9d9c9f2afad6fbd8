"""Split vendor rings into densely connected communities.

Hubs, whose degree is far higher than that of their neighbours, are excluded first so that they
cannot connect unrelated groups. Every other vertex starts as a singleton cluster. Each cluster then
proposes a merge with the neighbour that gives the highest modularity gain: the most shared goods
beyond what is expected by chance within the ring. A merge is applied only if it raises modularity
and its target is not itself moving, so merges never chain. This repeats until no merge has a gain.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay.network.graph import VendorGraph, with_fraud_counts
from tradeassay.operators.lookup import Lookup
from tradeassay.operators.staging import run_concurrently, materialize

# A hub's minimum degree, and the minimum ratio of its degree to its neighbours' average degree.
HUB_MIN_DEGREE = 6
HUB_RATIO = 2.0

_VENDOR, _GOODS = "vendor:", "goods:"


def vendor_communities(
    graph: VendorGraph,
    ledger: DataFrame,
    hub_min_degree: int = HUB_MIN_DEGREE,
    hub_ratio: float = HUB_RATIO,
) -> DataFrame:
    """Return each linked vendor's ring and community, both identified by their smallest vendor id.

    A hub forms a singleton community. ``cohesion`` is the fraction of a community's edge weight
    that is internal, and ``community_fraud_txns`` counts its vendors' labelled fraud transactions.
    """
    edges = materialize(_build_weighted_edges(graph))
    hubs = materialize(_find_hubs(edges, hub_min_degree, hub_ratio))
    non_hub_edges = _join_node_attribute(edges, hubs).filter(
        "a_is_hub IS NULL AND b_is_hub IS NULL"
    )
    singletons = edges.selectExpr("a AS node", "a AS cluster").distinct()
    clusters = _merge_clusters(
        non_hub_edges.select(*edges.columns), materialize(singletons)
    )

    vendors = (
        graph.vendors.withColumn("node", F.concat(F.lit(_VENDOR), "vendor_id"))
        .join(clusters, "node")
        .join(hubs, "node", "left")
        .fillna(False, ["is_hub"])
    )
    by_cluster = with_fraud_counts(vendors, ledger).groupBy("cluster")
    communities = by_cluster.agg(
        F.min("vendor_id").alias("community_id"),
        F.count("*").alias("community_size"),
        F.sum("n_fraud").alias("community_fraud_txns"),
    )
    cohesion = (
        _contract_edges(edges, clusters)
        .groupBy(F.col("a").alias("cluster"))
        .agg(F.expr("sum(if(a = b, weight, 0)) / sum(weight) AS cohesion"))
    )
    community_stats = Lookup.staged(communities.join(cohesion, "cluster"), ["cluster"])
    return community_stats.attach(vendors, spread_by="vendor_id").select(
        "vendor_id",
        "ring_id",
        "community_id",
        "community_size",
        "is_hub",
        "cohesion",
        "community_fraud_txns",
    )


def _build_weighted_edges(graph: VendorGraph) -> DataFrame:
    """Return weighted edges (``a``, ``b``) in both directions, with their ``ring_id``.

    Goods with two vendors link them directly. Goods with more become a node with an edge to
    each vendor, which keeps the graph no larger than the memberships.
    """
    directed_edges = graph.memberships_with_rings().selectExpr(
        "ring_id",
        f"'{_VENDOR}' || vendor_id AS a",
        f"if(n_vendors = 2, '{_VENDOR}' || first_vendor, '{_GOODS}' || goods_id) AS b",
    )
    symmetric_edges = directed_edges.union(
        directed_edges.select("ring_id", "b", "a")
    ).filter("a != b")
    return symmetric_edges.groupBy("ring_id", "a", "b").agg(
        F.count("*").cast("double").alias("weight")
    )


def _find_hubs(edges: DataFrame, min_degree: int, ratio: float) -> DataFrame:
    degrees = Lookup.staged(edges.groupBy("b").agg(F.count("*").alias("degree")), ["b"])
    return (
        degrees.attach(edges.filter(F.col("a").startswith(_VENDOR)), spread_by="a")
        .groupBy(F.col("a").alias("node"))
        .agg(F.count("*").alias("own"), F.avg("degree").alias("usual"))
        .filter((F.col("own") >= min_degree) & (F.col("own") >= ratio * F.col("usual")))
        .select("node", F.lit(True).alias("is_hub"))
    )


def _merge_clusters(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Update the ``cluster`` of ``nodes`` until no merge raises modularity."""
    edges = materialize(edges)
    ring_weights = edges.groupBy("ring_id").agg(F.sum("weight").alias("ring_weight"))
    ring_lookup = Lookup.staged(ring_weights, ["ring_id"])
    while not (
        proposals := materialize(_find_best_neighbours(edges, ring_lookup))
    ).isEmpty():
        merges = materialize(_select_merges(proposals))
        merge_lookup = Lookup(merges.toDF("cluster", "merged_into"), ["cluster"])
        nodes_with_targets = merge_lookup.attach(nodes, spread_by="node")
        nodes, edges = run_concurrently(
            edges.sparkSession,
            partial(
                materialize,
                nodes_with_targets.selectExpr(
                    "node", "nvl(merged_into, cluster) AS cluster"
                ),
            ),
            partial(materialize, _contract_edges(edges, merges)),
        )
    return nodes


def _find_best_neighbours(edges: DataFrame, ring_lookup: Lookup) -> DataFrame:
    """For each cluster ``a``, find the neighbour ``b`` with the highest positive modularity gain.

    Ties are broken by a symmetric hash of the two endpoints, rather than by name order.
    """
    strengths = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    candidates = _join_node_attribute(edges.filter("a != b"), materialize(strengths))
    with_tiebreaker = candidates.withColumn("draw", F.expr("xxhash64(a) ^ xxhash64(b)"))
    proposal = F.struct("gain", "draw", "b", "a_strength", "ring_weight")
    return (
        ring_lookup.attach(with_tiebreaker, spread_by="draw")
        .withColumn("gain", F.expr("weight - a_strength * b_strength / ring_weight"))
        .filter("gain > 0")
        .groupBy("a")
        .agg(F.max(proposal).alias("best"))
        .select("a", "best.*")
    )


def _select_merges(proposals: DataFrame) -> DataFrame:
    """Select merges that form disjoint stars, and return the new ``cluster`` of each ``node``.

    A cluster merges only into one with more incoming proposals (or as many and a higher hash), and
    only if that target has no eligible proposal of its own. Clusters with the same target also
    merge with each other. If that could cost more modularity than they gain, only the proposal
    with the highest gain is accepted.
    """
    proposal_counts = proposals.groupBy(F.col("b").alias("node")).agg(
        F.count("*").alias("suitors")
    )
    eligible = materialize(
        _join_node_attribute(proposals, materialize(proposal_counts)).filter(
            "(nvl(a_suitors, 0), xxhash64(a), a) < (b_suitors, xxhash64(b), b)"
        )
    )
    with_stable_target = Lookup(eligible.selectExpr("a AS b"), ["b"]).attach(
        eligible, "left_anti", "a"
    )
    max_loss_sql = "(pow(sum(a_strength), 2) - sum(a_strength * a_strength)) / 2 / max(ring_weight)"
    stars = with_stable_target.groupBy("b").agg(
        F.expr(f"sum(gain) > {max_loss_sql} AS all_gain"),
        F.max_by("a", F.struct("gain", "draw")).alias("best_suitor"),
    )
    return (
        Lookup.staged(stars, ["b"])
        .attach(eligible, "inner", spread_by="a")
        .filter("all_gain OR a = best_suitor")
        .selectExpr("a AS node", "b AS cluster")
    )


def _contract_edges(edges: DataFrame, clusters: DataFrame) -> DataFrame:
    """Map both endpoints of each edge to their ``cluster`` and sum parallel edges' weights."""
    endpoints = (
        F.coalesce(f"{endpoint}_cluster", endpoint).alias(endpoint) for endpoint in "ab"
    )
    by_endpoints = _join_node_attribute(edges, clusters).groupBy("ring_id", *endpoints)
    return by_endpoints.agg(F.sum("weight").alias("weight"))


def _join_node_attribute(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join the single attribute of each ``node`` to both endpoints as ``a_NAME`` and ``b_NAME``."""
    _, attribute = nodes.columns
    for endpoint, other_endpoint in ("ab", "ba"):
        edges = Lookup(
            nodes.toDF(endpoint, f"{endpoint}_{attribute}"), [endpoint]
        ).attach(edges, spread_by=other_endpoint)
    return edges
