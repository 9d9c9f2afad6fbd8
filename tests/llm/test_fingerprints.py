"""Test scaled sketches against brute force, and containment estimates against exact values."""

from __future__ import annotations

import random

import pytest
import xxhash

from tests.llm import corpus
from tests.llm.corpus import make_docs_df, generate_text
from tests.support import get_physical_plan, rows_of
from tradeassay.llm.fingerprints import (
    estimate_containment,
    merge_sketches,
    downsample_sketch,
    sketch,
    with_sketches,
)


def reference_shingle_hashes(text: str | None) -> set[int]:
    tokens = corpus.words((text or "").lower())
    shingles = (
        " ".join(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    )
    return {xxhash.xxh64_intdigest(shingle.encode(), 42) >> 1 for shingle in shingles}


def reference_sketch(hashes: set[int], scale: int = 8) -> list[int]:
    return (
        sorted(value for value in hashes if value < 2**63 // scale)
        or sorted(hashes)[:1]
    )


def test_sketches_match_brute_force(spark):
    rows = corpus.make_edge_case_rows()
    sketches_df = with_sketches(
        corpus.with_conflicting_columns(make_docs_df(spark, rows))
    )
    expected_sketches = [
        (doc_id, reference_sketch(reference_shingle_hashes(text)))
        for doc_id, text in rows
    ]
    expected = [
        (*row, "".join(f"{value:016x}" for value in row[1]))
        for row in expected_sketches
    ]
    assert rows_of(sketches_df, "doc_id", "sketch", "fingerprint") == corpus.sort_rows(
        expected
    )
    corpus.assert_conflicting_columns_preserved(sketches_df)
    assert "Python" not in get_physical_plan(
        sketches_df
    ) and "Arrow" not in get_physical_plan(sketches_df)


def test_sketch_containment_merging_and_downsampling(spark):
    rng = random.Random(10)
    page = generate_text(rng, 40)
    unrelated_page = generate_text(rng, 40)
    book = f"{generate_text(rng, 2000)} {page} {generate_text(rng, 2000)}"
    mixed = f"{page} {unrelated_page}"
    texts_df = spark.createDataFrame(
        [(page, mixed, book, "", "a b")], ["page", "mixed", "book", "none", "tiny"]
    )
    sketches_df = texts_df.select(
        *(sketch(name).alias(name) for name in texts_df.columns)
    )
    pairs = [
        "page book",
        "mixed book",
        "book page",
        "none none",
        "none page",
        "tiny tiny",
        "tiny page",
    ]
    estimates = sketches_df.select(
        *(estimate_containment(*pair.split()) for pair in pairs)
    ).head()
    assert estimates[0] == 1 and tuple(estimates[3:]) == (1, 0, 1, 0)
    assert tuple(estimates[1:3]) == pytest.approx((0.5, 0.01), rel=0.3)

    merged, downsampled = sketches_df.select(
        merge_sketches("mixed", "book", "tiny"), downsample_sketch(sketches_df.book, 64)
    ).head()
    assert merged == reference_sketch(
        reference_shingle_hashes(mixed)
        | reference_shingle_hashes(book)
        | reference_shingle_hashes("a b")
    )
    assert downsampled == reference_sketch(reference_shingle_hashes(book), 64)


def test_empty_input_produces_no_sketches(spark):
    assert with_sketches(make_docs_df(spark, [])).isEmpty()
