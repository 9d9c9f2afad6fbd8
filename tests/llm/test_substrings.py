"""Test substring deduplication by window doubling against a brute-force index of all windows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.llm.corpus import make_docs_df, generate_sentence, words
from tests.support import rows_of
from tradeassay.llm import parcels, substrings
from tradeassay.llm.substrings import (
    remove_repeated_passages,
    compute_repeat_lengths,
    get_window_lengths,
)


def reference_deduplicate(rows: list[tuple], window_size: int) -> list[tuple]:
    def get_windows(text: str | None) -> list[tuple]:
        return list(zip(*(words(text)[offset:] for offset in range(window_size))))

    first_doc_ids: dict[tuple, int] = {}
    for doc_id, text in corpus.sort_rows(row for row in rows if row[0] is not None):
        for window in get_windows(text):
            first_doc_ids.setdefault(window, doc_id)
    results = []
    for doc_id, text in rows:
        repeat_flags = [
            doc_id is not None and first_doc_ids[window] < doc_id
            for window in get_windows(text)
        ]
        removed_indices = {
            i + k
            for i, is_repeat in enumerate(repeat_flags)
            if is_repeat
            for k in range(window_size)
        }
        retained_words = [
            word for i, word in enumerate(words(text)) if i not in removed_indices
        ]
        results.append((doc_id, len(words(text)), len(removed_indices), retained_words))
    return corpus.sort_rows(results)


def outcome(deduped_df) -> list[tuple]:
    rows = rows_of(deduped_df, "doc_id", "n_words", "n_removed", "text")
    return [(*fields, words(text)) for *fields, text in rows]


def test_window_lengths_double_up_to_target_size():
    assert get_window_lengths(4, 13) == [4, 8, 13]
    assert get_window_lengths(4, 50) == [4, 8, 16, 32, 50]
    assert (get_window_lengths(4, 3), get_window_lengths(4, 1)) == ([2, 3], [1])


@pytest.mark.parametrize("size, seed_words", [(13, 4), (16, 1), (1, 4)])
def test_matches_brute_force_on_small_vocabulary(spark, size, seed_words):
    rng = random.Random(size)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(120)]
    rows = list(zip(rng.sample(range(-500, 500), 120), texts))
    deduped_df = remove_repeated_passages(
        make_docs_df(spark, rows), size, seed_words, group_text_bytes=2000
    )
    assert outcome(deduped_df) == reference_deduplicate(rows, size)


def test_handles_edge_cases_and_high_frequency_passage(spark, any_limits):
    rng = random.Random(18)
    passage = generate_sentence(rng, 60)
    short_passage = generate_sentence(rng, 12)
    texts = [
        f"{n}a {passage} {n}b {short_passage} {n}c {passage if n % 2 else ''}"
        for n in range(40)
    ]
    rows = corpus.make_edge_case_rows(
        [f"{passage} {passage}", *texts, passage.upper(), "echo " * 13]
    )
    deduped_df = remove_repeated_passages(
        corpus.with_conflicting_columns(make_docs_df(spark, [*rows, (None, passage)]))
    )
    assert outcome(deduped_df) == reference_deduplicate([*rows, (None, passage)], 13)
    unchanged_rows = rows_of(
        deduped_df.filter("n_removed = 0 AND doc_id IS NOT NULL"), "doc_id", "text"
    )
    assert set(unchanged_rows) <= set(rows)
    corpus.assert_conflicting_columns_preserved(deduped_df)


@pytest.mark.parametrize("size", [1, 9])
def test_texts_sharing_doc_id_are_deduplicated_independently(spark, size):
    rng = random.Random(27)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(90)]
    rows = [(rng.randrange(-6, 6), text) for text in texts]
    rows += [rows[0], (rows[0][0], None), (None, texts[0])]
    deduped_df = remove_repeated_passages(
        make_docs_df(spark, rows), size, group_text_bytes=1000
    )
    assert corpus.sort_rows(outcome(deduped_df)) == reference_deduplicate(rows, size)


def test_preserves_line_breaks_in_retained_text(spark):
    texts = ["a b c", "x\na b c\ny", "x  a b c\ny", "a b c x a\tb\nc y", "a b c"]
    deduped_df = remove_repeated_passages(
        make_docs_df(spark, enumerate(texts)).filter("doc_id != 1"), 3
    )
    assert rows_of(deduped_df, "doc_id", "text", "removed_spans") == [
        (0, "a b c", []),
        (2, "x  \ny", [(1, 4)]),
        (3, "", [(0, 8)]),
        (4, "", [(0, 3)]),
    ]
    line_removed_df = remove_repeated_passages(
        make_docs_df(spark, enumerate(texts[:2])), 3
    )
    assert rows_of(line_removed_df, "text") == [("a b c",), ("x\ny",)]


def test_search_stops_early_when_no_candidates_remain(spark, monkeypatch):
    levels, original_settle = [], parcels.settle
    monkeypatch.setattr(
        parcels, "settle", lambda df: levels.append(df) or original_settle(df)
    )
    rows = [(n, " ".join(f"{n}w{k}" for k in range(200))) for n in range(3)]
    assert outcome(
        remove_repeated_passages(make_docs_df(spark, rows), 100)
    ) == reference_deduplicate(rows, 100)
    assert len(levels) == 2


def test_window_doubles_until_it_exceeds_longest_repeat(spark):
    def make_shared_passage(n_words: int) -> str:
        return " ".join(f"{n_words}w{k}" for k in range(n_words))

    sizes = [3, 3, 7, 7, 16, 16, 40, 40]
    lengths_df = compute_repeat_lengths(
        make_docs_df(
            spark,
            ((n, f"{n} {make_shared_passage(size)}") for n, size in enumerate(sizes)),
        )
    )
    assert rows_of(lengths_df) == [(2, 4), (3, 4), (4, 16), (5, 16), (6, 32), (7, 32)]


def test_hot_window_is_distributed_across_groups():
    ids = np.arange(2000)
    texts = pa.array(["a b c d"] * 2000)
    packed = substrings._build_seed_windows(
        4, False, parcels.ShuffleRouter(20), ids, texts, np.zeros_like(ids)
    )
    sizes = [
        parcels.unpack_records(packed.slice(i, 1)).shape[1] for i in range(len(packed))
    ]
    assert sum(sizes) == 2000 and max(sizes) < 150


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_docs_df(spark, [])).isEmpty()
