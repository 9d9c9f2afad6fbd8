"""Tests for rings, exposure and communities against brute-force searches over vendor pairs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from tests.support import find_connected_components, make_ledger_df, rows_of
from tradeassay.network.communities import vendor_communities
from tradeassay.network.exposure import (
    compute_sanction_exposure,
    find_sanctioned_vendors,
)
from tradeassay.network.graph import VendorGraph
from tradeassay.network.links import MIN_POPULAR_GOODS_VENDORS
from tradeassay.network.rings import vendor_rings
from tradeassay.session import SLICE_ROWS, session_settings


def make_shared_invoice_ledger(spark, groups, sanctioned_vendors=()):
    """Build a ledger where each vendor group invoices one lot of goods, all labelled as fraud."""
    rows = (
        {
            "vendor_id": vendor,
            "vendor_country": "Oz" if vendor in sanctioned_vendors else "Aldoria",
            "volume_mt": float(lot),
            "is_fraud": 1,
        }
        for lot, group in enumerate(groups)
        for vendor in group
    )
    return make_ledger_df(spark, rows)


def get_partners_by_vendor(groups) -> dict[str, set[str]]:
    partners = defaultdict(set)
    for group in groups:
        for vendor, partner in permutations(set(group), 2):
            partners[vendor].add(partner)
    return dict(partners)


@pytest.fixture(scope="module")
def tangle():
    """Return vendor groups covering several graph topologies.

    Includes overlapping large groups, small groups inside and outside them, a chain and a
    vendor that invoices the same lot twice.
    """
    rng = random.Random(9)
    vendor_ids = [f"V{i}" for i in range(130)]
    large_groups = [
        rng.sample(vendor_ids[:60], MIN_POPULAR_GOODS_VENDORS + extra)
        for extra in (0, 1, 1, 9, 20)
    ]
    small_groups = [rng.sample(vendor_ids, rng.choice([2, 2, 3])) for _ in range(45)]
    return [
        *large_groups,
        *small_groups,
        *small_groups[:5],
        *[[f"c{n}", f"c{n + 1}"] for n in range(4)],
        ["me", "me"],
    ]


def test_rings_match_brute_force_reference(spark, tangle, any_limits):
    partners = get_partners_by_vendor(tangle)
    invoice_vendors = [vendor for group in tangle for vendor in group]
    expected = [
        (
            vendor,
            min(ring),
            len(ring),
            len(partners[vendor]),
            sum(v in ring for v in invoice_vendors),
        )
        for ring in find_connected_components(
            (a, b) for a in partners for b in partners[a]
        )
        for vendor in ring
    ]
    ledger_df = make_shared_invoice_ledger(spark, tangle)
    assert rows_of(vendor_rings(VendorGraph.of(ledger_df), ledger_df)) == sorted(
        expected
    )


def test_counts_links_in_large_clique_without_enumerating_pairs(spark):
    ledger_df = make_ledger_df(spark, ({"vendor_id": f"V{i}"} for i in range(50_000)))
    rings_df = vendor_rings(VendorGraph.of(ledger_df), ledger_df).drop("vendor_id")
    assert rows_of(rings_df.groupBy(*rings_df.columns).count()) == [
        ("V0", 50_000, 49_999, 0, 50_000)
    ]


def test_link_counts_are_exact_for_overlapping_large_and_small_groups(spark):
    n_vendors = 16_000
    large_groups = [range(n_vendors // 2), range(n_vendors // 2, n_vendors)]
    large_groups += [range(start, n_vendors, 2) for start in (0, 1)]
    small_groups = [range(start, start + 20) for start in range(0, n_vendors, 20)]
    small_groups += [
        [(block[0] + 801 * step) % n_vendors for step in range(20)]
        for block in small_groups
    ]
    adjacency_masks = defaultdict(int)
    for group in large_groups + small_groups:
        mask = sum(1 << vendor for vendor in group)
        for vendor in group:
            adjacency_masks[f"V{vendor}"] |= mask
    ledger_df = make_shared_invoice_ledger(
        spark,
        ([f"V{vendor}" for vendor in group] for group in large_groups + small_groups),
    )
    link_counts = rows_of(
        vendor_rings(VendorGraph.of(ledger_df), ledger_df), "vendor_id", "n_links"
    )
    assert dict(link_counts) == {
        vendor: mask.bit_count() - 1 for vendor, mask in adjacency_masks.items()
    }


def test_exposure_matches_breadth_first_search(spark, tangle, any_limits):
    sources = {"V70", "V71", "V100", "c0", "c4", "me"}
    partners = get_partners_by_vendor(tangle)
    expected, frontier, hops = {}, {source: source for source in sources}, 0
    while frontier:
        expected |= {vendor: (hops, source) for vendor, source in frontier.items()}
        discovered = {
            partner for vendor in frontier for partner in partners.get(vendor, ())
        } - set(expected)
        frontier = {
            neighbour: min(frontier[v] for v in partners[neighbour] if v in frontier)
            for neighbour in discovered
        }
        hops += 1

    tokens_df = spark.createDataFrame([("oz", True)], "token string, built_in boolean")
    ledger_df = make_shared_invoice_ledger(spark, [*tangle, ["V100"]], sources)
    exposure_df = compute_sanction_exposure(
        VendorGraph.of(ledger_df), find_sanctioned_vendors(ledger_df, tokens_df)
    )
    assert expected["c2"] == (2, "c0")
    assert rows_of(exposure_df) == sorted(
        (vendor, *path) for vendor, path in expected.items()
    )


def test_exposure_resolves_long_chain_attached_to_large_ring_in_one_step(spark):
    clique = [f"V{n}" for n in range(900)]
    chain = ["V1", *(f"c{n}" for n in range(300))]
    graph = VendorGraph.of(
        make_shared_invoice_ledger(spark, [clique, *zip(chain, chain[1:])])
    )
    with session_settings(spark, {SLICE_ROWS: "1000"}):
        exposure_df = compute_sanction_exposure(
            graph, spark.sql("SELECT 'V0' AS vendor_id")
        )
    expected = {
        **dict.fromkeys(clique, 1),
        "V0": 0,
        **{v: n for n, v in enumerate(chain, 1)},
    }
    assert rows_of(exposure_df) == sorted(
        (vendor, hops, "V0") for vendor, hops in expected.items()
    )
    assert len(exposure_df.inputFiles()) < 30


def test_hub_and_bridge_do_not_merge_dense_communities(spark):
    cliques = {name: [f"{name}{i}" for i in range(4)] for name in "abcd"}
    clique_links = [
        pair for members in cliques.values() for pair in combinations(members, 2)
    ]
    hub_links = [("hub", member) for members in cliques.values() for member in members]
    isolated_groups = [("x0", "x1", "x2")]
    ledger_df = make_shared_invoice_ledger(
        spark, [*clique_links * 2, *hub_links, ("a0", "b0"), *isolated_groups]
    )
    communities_df = vendor_communities(VendorGraph.of(ledger_df), ledger_df)

    expected = [
        (v, "a0", members[0], 4, False) for members in cliques.values() for v in members
    ]
    expected += [
        ("hub", "a0", "hub", 1, True),
        *((v, "x0", "x0", 3, False) for v in isolated_groups[0]),
    ]
    assert rows_of(communities_df.drop("cohesion", "community_fraud_txns")) == expected
    metrics = {row.community_id: row[-2:] for row in communities_df.collect()}
    assert (metrics["c0"], metrics["hub"], metrics["x0"]) == (
        (24 / 28, 28),
        (0, 16),
        (1, 3),
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_splits_ring_of_cliques_regardless_of_vendor_id_order(spark, shuffled):
    vendor_ids = [f"V{i:03d}" for i in range(160)]
    if shuffled:
        random.Random(25).shuffle(vendor_ids)
    cliques = [vendor_ids[start : start + 4] for start in range(0, 160, 4)]
    links = [pair for clique in cliques for pair in combinations(clique, 2)]
    links += [(cliques[i - 1][-1], cliques[i][0]) for i in range(40)]
    ledger_df = make_shared_invoice_ledger(spark, links)
    communities_df = vendor_communities(VendorGraph.of(ledger_df), ledger_df)
    community_by_vendor = dict(rows_of(communities_df, "vendor_id", "community_id"))

    internal_link_fraction = sum(
        community_by_vendor[a] == community_by_vendor[b] for a, b in links
    ) / len(links)
    degree_sums = Counter(
        community_by_vendor[vendor] for link in links for vendor in link
    )
    assert (
        internal_link_fraction
        - sum((count / degree_sums.total()) ** 2 for count in degree_sums.values())
        >= 0.8
    )
    assert all(
        len({community_by_vendor[vendor] for vendor in clique}) == 1
        for clique in cliques
    )


def test_ledger_without_shared_goods_has_no_communities(spark):
    ledger_df = make_shared_invoice_ledger(spark, [["a"], ["b", "b"]])
    assert vendor_communities(VendorGraph.of(ledger_df), ledger_df).isEmpty()
