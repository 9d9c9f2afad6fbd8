"""Test SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm import corpus
from tests.llm.corpus import make_docs_df, generate_text
from tests.support import find_connected_components, rows_of
from tradeassay.llm import simhash


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def fingerprint(text: str | None) -> int:
    tokens = corpus.words(corpus.ascii_lower(text))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return signed(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def reference_groups(fingerprints: list[tuple], radius: int) -> list[tuple]:
    distinct = {bits for _, bits in fingerprints}
    edges = [
        (a, b)
        for a in distinct
        for b in distinct
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    group_ids = {}
    for group in find_connected_components(edges):
        ids = [
            doc_id
            for doc_id, bits in fingerprints
            if bits in group and doc_id is not None
        ]
        group_ids |= dict.fromkeys(group, min(ids, default=None))
    return corpus.sort_rows(
        (doc_id, bits, group_ids[bits]) for doc_id, bits in fingerprints
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("fixed", [0, 0xF0F0F0F0FFFF00FF, 2**64 - 16])
def test_masks_cover_all_bit_differences_within_radius(radius, fixed):
    masks = simhash.build_covering_masks(radius, fixed)
    assert all(mask & fixed == fixed != mask for mask in masks)
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    for differing_bits in map(sum, combinations(free_bits, radius)):
        assert any(not mask & differing_bits for mask in masks)


def test_near_duplicate_groups_match_brute_force(spark):
    original = generate_text(random.Random(6), 60)
    variants = [f"{original} more{i}" for i in range(8)]
    rows = corpus.make_edge_case_rows(
        [*variants, original, original.replace("ka", "KA"), "a b c d"]
    )
    actual = rows_of(
        simhash.near_duplicate_groups(
            corpus.with_conflicting_columns(make_docs_df(spark, rows))
        )
    )
    assert actual == reference_groups(
        [(doc_id, fingerprint(text)) for doc_id, text in rows], 2
    )
    assert len({bits for _, bits, group in actual if group == rows[0][0]}) > 1


@pytest.mark.parametrize("radius, bucket_size", [(2, 512), (2, 16), (3, 64)])
def test_finds_all_matches_in_oversized_buckets(
    spark, tiny_limits, radius, bucket_size
):
    rng = random.Random(7)
    centre = walk_state = rng.getrandbits(64)

    def random_bit_mask(n_bits: int) -> int:
        return sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [centre ^ random_bit_mask(rng.randint(1, 6)) for _ in range(250)]
    values += [
        walk_state := walk_state ^ random_bit_mask(radius + (step % 25 == 0))
        for step in range(100)
    ]
    fingerprints = list(enumerate(map(signed, rng.sample(values * 2, 500))))
    fingerprints_df = spark.createDataFrame(
        fingerprints, "doc_id long, fingerprint long"
    )
    groups_df = simhash.group_fingerprints(fingerprints_df, radius, bucket_size)
    assert rows_of(groups_df) == reference_groups(fingerprints, radius)


def test_keeps_one_row_per_group(spark, any_limits):
    text_a, text_b = (generate_text(random.Random(seed)) for seed in (8, 9))
    rows = [
        *((n, text_a) for n in range(5, 60)),
        (2, text_b),
        (2, text_b),
        (3, None),
        (4, ""),
        (None, text_a),
    ]
    deduped_df = simhash.drop_near_duplicates(
        corpus.with_conflicting_columns(make_docs_df(spark, rows))
    )
    assert rows_of(deduped_df, "doc_id", "text") == [
        (None, text_a),
        (2, text_b),
        (3, None),
        (5, text_a),
    ]
    corpus.assert_conflicting_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_docs_df(spark, [])).isEmpty()


def test_texts_sharing_doc_id_are_deduplicated_independently(spark, any_limits):
    rng = random.Random(28)
    text_a, text_b, text_c = (generate_text(rng) for _ in range(3))
    rows = [
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (2, text_b),
        (2, text_c),
        (2, f" {text_c}"),
        (3, text_c),
    ]
    actual = rows_of(
        simhash.drop_near_duplicates(make_docs_df(spark, rows)), "doc_id", "text"
    )
    assert sorted((doc_id, text.strip()) for doc_id, text in actual) == sorted(
        [(1, text_a), (2, text_b), (2, text_c)]
    )
