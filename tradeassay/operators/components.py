"""Connected components by iterative graph contraction.

Each task contracts every component within a bounded block of edges to a single root. Nodes assigned
different roots in different blocks create edges between those roots, forming the next, smaller
graph. Roots are chosen with a different hash key at each level, so even a long path shrinks by a
constant factor per level, and a high-degree node costs one row per block rather than per edge.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay.operators.lookup import Lookup
from tradeassay.operators.shipping import ship_library
from tradeassay.operators.staging import materialize
from tradeassay.session import SLICE_ROWS, get_size_limit


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``component``, given undirected edges in string columns ``a``, ``b``.

    The component id is an arbitrary node of that component.
    """
    levels: list[DataFrame] = []
    block_rows = get_size_limit(edges.sparkSession, SLICE_ROWS)
    while (n_edges := edges.count()) or not levels:
        # Coalesce first: edges spread thinly over many partitions would barely contract.
        n_blocks = max(1, math.ceil(n_edges / block_rows))
        coalesced = edges.select("a", "b").distinct().coalesce(n_blocks)
        by_node = _find_block_roots(coalesced, len(levels), block_rows).groupBy("node")
        roots = materialize(by_node.agg(F.collect_set("root").alias("roots")))
        levels.append(roots.selectExpr("node", "array_min(roots) AS component"))
        edges = roots.selectExpr("array_min(roots) AS a", "explode(roots) AS b").where(
            "a != b"
        )

    components = levels.pop()
    for level_df in reversed(levels):
        parent_lookup = Lookup(
            components.toDF("component", "merged_into"), ["component"]
        )
        merged = parent_lookup.attach(level_df, spread_by="node")
        components = materialize(
            merged.selectExpr("node", "coalesce(merged_into, component) AS component")
        )
    return components


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each zero-based node to the smallest node connected to it by edges ``src``, ``dst``."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _find_block_roots(edges: DataFrame, level: int, block_rows: int) -> DataFrame:
    ship_library(edges.sparkSession)

    def contract_block(block: pd.DataFrame) -> pd.DataFrame:
        endpoints, nodes = pd.factorize(np.concatenate([block.a, block.b]))
        hash_order = np.argsort(
            pd.util.hash_array(nodes, hash_key=f"{level:016d}"), kind="stable"
        )
        src, dst = np.split(np.argsort(hash_order)[endpoints], 2)
        root = find_component_roots(len(nodes), src, dst)
        return pd.DataFrame(
            {"node": nodes[hash_order], "root": nodes[hash_order[root]]}
        )

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block: list[pd.DataFrame] = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= block_rows:
                yield contract_block(pd.concat(block))
                block = []
        if block:
            yield contract_block(pd.concat(block))

    # Sort so that a retried task produces the same blocks and roots.
    sorted_edges = edges.sortWithinPartitions("a", "b")
    return sorted_edges.mapInPandas(contract_partition, "node string, root string")
