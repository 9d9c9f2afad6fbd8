"""Near-duplicate detection using SimHash and covering locality-sensitive hashing.

Assign every bit position a non-zero vector of ``radius + 1`` bits. Each non-zero vector ``v`` then
defines a mask: the positions whose vector has an odd inner product with ``v``. Any ``radius``
vectors are all orthogonal to some ``v``, so two fingerprints within the radius agree under at least
one mask and no pair is missed (Pagh, "Locality-sensitive hashing without false negatives", 2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeassay.llm.arrays import lengths_to_bounds, segment_indices
from tradeassay.llm.columns import (
    ascii_lower,
    pack_input_columns,
    input_split_salt,
    evaluate_once,
    restore_input_columns,
    shingle_hashes,
    split_words,
)
from tradeassay.llm.tasks import blocks, map_partitions, apply_in_blocks
from tradeassay.operators.components import connected_components, find_component_roots
from tradeassay.operators.lookup import Lookup
from tradeassay.operators.staging import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
# Maximum distinct fingerprints compared pairwise in one bucket. Larger buckets are split again.
BUCKET_SIZE = 512

_HASHES_PER_BLOCK = 2**15


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the strict bitwise majority of the shingle hashes.

    ASCII letters are lowercased first. Null text or text with no words has fingerprint zero.
    """
    hashes = shingle_hashes(split_words(ascii_lower("text")), shingle_words)
    hashed_df = docs.select("doc_id", evaluate_once(hashes).alias("hashes"))
    fingerprint = apply_in_blocks(
        _compute_simhash, "long", "hashes", size=_HASHES_PER_BLOCK
    )
    return hashed_df.select("doc_id", fingerprint.alias("fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the component.

    Fingerprints within Hamming distance ``radius`` are connected. Texts are read in full; null and
    empty ones have fingerprint zero and are matched normally. Duplicate rows are preserved. A row
    with a null id can connect others but never supplies a component id. Other columns are ignored.
    """
    return group_fingerprints(
        materialize(compute_fingerprints(docs, shingle_words)), radius, bucket_size
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep only the row with the smallest id in each of the ``near_duplicate_groups``.

    Exact duplicates are reduced to one row. Different texts with the same id are evaluated
    separately, with ties broken by hash. Rows with a null id cannot be identified and are all kept.
    """
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("variant"))
    keyed_df = pack_input_columns(docs, doc_id=F.when(F.isnotnull("doc_id"), doc_key))
    dedup_status = (
        near_duplicate_groups(keyed_df.select("doc_id", "carried.text"), **options)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.expr("bool_or(doc_id = component_id) AS leads"),
            F.count("*").alias("n_rows"),
        )
    )
    duplicates = Lookup.staged(
        dedup_status.filter("NOT leads OR n_rows > 1").drop("n_rows"), ["doc_id"]
    )
    keyed_df = duplicates.attach(
        keyed_df.withColumn("spread", input_split_salt()), spread_by="spread"
    )
    deduplicated_df = keyed_df.filter("leads IS NULL")
    if not duplicates.table.filter("leads").isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            keyed_df.filter("leads").dropDuplicates(["doc_id"])
        )
    return restore_input_columns(deduplicated_df)


def group_fingerprints(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id`` and ``fingerprint``.

    Fingerprints are deduplicated before the search, so any number of exact copies costs one row.
    """
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
        )
    )
    components = connected_components(
        find_spanning_edges(distinct_df, radius, bucket_size)
    ).selectExpr(
        "cast(node AS long) AS fingerprint", "cast(component AS long) AS component"
    )
    duplicates = materialize(
        distinct_df.join(components, "fingerprint", "left")
        .filter("component IS NOT NULL OR n_rows > 1")
        .selectExpr(
            "fingerprint", "first_id", "coalesce(component, fingerprint) AS component"
        )
    )
    component_ids = duplicates.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = Lookup.staged(component_ids, ["component"]).attach(
        duplicates, spread_by="fingerprint"
    )
    return (
        Lookup.staged(
            assignments.select("fingerprint", "component_id"), ["fingerprint"]
        )
        .attach(fingerprints, spread_by="doc_id")
        .selectExpr(
            "doc_id", "fingerprint", "coalesce(component_id, doc_id) AS component_id"
        )
    )


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return masks extending ``base_mask``; for any ``radius`` bits outside it, one avoids all."""
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    bit_to_vector = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    return [
        base_mask
        | sum(1 << bit for bit in free_bits if (bit_to_vector[bit] & v).bit_count() % 2)
        for v in vectors
    ]


def find_spanning_edges(
    distinct_df: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return edges ``a``, ``b`` that span each connected component of the near-duplicate graph.

    Members of an oversized bucket differ only outside its mask, so those bits are covered
    recursively. Each level leaves fewer than half of them unmasked, and the search stays exact.
    """
    if bucket_size < 2**radius:
        raise ValueError("bucket_size must be at least 2 ** radius")
    bucket_key = ["mask", "masked"]
    members = _refine_buckets(distinct_df.withColumn("mask", F.lit(0)), [0], radius)
    edges = []
    while True:
        sizes = members.groupBy(*bucket_key).count()
        oversized = Lookup.staged(
            sizes.filter(F.col("count") > bucket_size), bucket_key
        )
        members = oversized.attach(members, spread_by="fingerprint")
        buckets = (
            members.filter("count IS NULL")
            .groupBy(*bucket_key)
            .agg(F.collect_set("fingerprint").alias("members"))
            .filter("size(members) > 1")
        )
        find_edges = partial(_find_bucket_edges, radius=radius)
        edges.append(
            materialize(
                map_partitions(buckets.select("members"), find_edges, "a long, b long")
            )
        )
        masks = [
            row.mask for row in oversized.table.select("mask").distinct().collect()
        ]
        if not masks:
            return reduce(DataFrame.union, edges).selectExpr(
                "string(a) AS a", "string(b) AS b"
            )
        members = materialize(
            _refine_buckets(members.filter("count > 0"), masks, radius).distinct()
        )


def _refine_buckets(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Explode each fingerprint over the covering masks that extend its mask, one of ``masks``."""

    def to_signed_long(bits: int) -> Column:
        return F.lit((bits + 2**63) % 2**64 - 2**63).cast("long")

    covering_masks = (
        F.array(*map(to_signed_long, build_covering_masks(radius, mask % 2**64)))
        for mask in masks
    )
    refined_masks = F.map_from_arrays(
        F.array(*map(to_signed_long, masks)), F.array(*covering_masks)
    )
    exploded_df = members.select(
        "fingerprint", F.explode(refined_masks[F.col("mask")]).alias("mask")
    )
    return exploded_df.withColumn("masked", F.expr("fingerprint & mask"))


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare pairs within buckets, and emit edges to component roots instead of every match."""
    for batch in batches:
        for block in blocks(batch["members"], _HASHES_PER_BLOCK):
            buckets = batch["members"][block]
            fingerprints = buckets.flatten().to_numpy()
            bounds = lengths_to_bounds(buckets.value_lengths().to_numpy())
            ends = bounds[1:][segment_indices(bounds)]
            nodes, node_indices = np.unique(fingerprints, return_inverse=True)
            left, pairs = np.arange(len(fingerprints)), []
            for offset in range(1, np.diff(bounds).max()):
                left = left[left + offset < ends[left]]
                diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(
                    np.uint64
                )
                matches = left[np.bitwise_count(diff_bits) <= radius]
                pairs.append(node_indices[np.stack([matches, matches + offset])])
            roots = nodes[find_component_roots(len(nodes), *np.hstack(pairs))]
            yield pa.record_batch(
                {"a": nodes[roots != nodes], "b": roots[roots != nodes]}
            )


def _compute_simhash(hashes: pa.Array) -> pa.Array:
    counts = hashes.value_lengths().to_numpy()
    values = hashes.flatten().to_numpy().view(np.uint64)
    non_empty = counts > 0
    starts = lengths_to_bounds(counts)[:-1][non_empty]
    half_counts = counts[non_empty] // 2
    fingerprints = np.zeros(len(hashes), np.uint64)
    for bit in range(64):
        votes = np.add.reduceat((values >> bit) & 1, starts)
        fingerprints[non_empty] |= (votes > half_counts).astype(np.uint64) << bit
    return pa.array(fingerprints.view(np.int64))
