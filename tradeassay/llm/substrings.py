"""Substring deduplication by iterative window doubling.

A window can repeat only if both its halves do. All short windows are therefore filtered first; only
the repeated ones are paired into windows of twice the length, which are filtered in turn until no
candidates remain. For passage removal, the last level overlaps the two halves to reach the target
length exactly. The search can stop there, because a longer repeat covers no additional words.

A window's hash is derived from the hashes of its halves, so only the first level reads the texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeassay.llm import arrays, parcels
from tradeassay.llm.columns import (
    pack_input_columns,
    input_split_salt,
    restore_input_columns,
)
from tradeassay.llm.parcels import ShuffleRouter
from tradeassay.llm.tasks import apply_in_blocks
from tradeassay.operators.lookup import Lookup

WINDOW_WORDS = 13
SEED_WORDS = 4

# Seed hashes are truncated: seeds are by far the most numerous, and a collision only adds a
# candidate.
_SEED_HASH_BITS = 48
# Sorting a block's seeds takes over fifty times the memory of its text.
_SEED_TEXT_BYTES = 2 * 2**20
_RUNS_SCHEMA = (
    "doc_id long, variant long, run_starts array<int>, run_lengths array<int>"
)
_REMOVAL_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"


class Windows(NamedTuple):
    """Each window's source text, word offset (``place``) and hash (``name``).

    ``witness`` holds 32 extra hash bits to guard against collisions. A text is identified by its
    document id and its ``variant`` under that id.
    """

    doc: np.ndarray
    variant: np.ndarray
    place: np.ndarray
    name: np.ndarray
    witness: np.ndarray

    def kinds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group equal windows; return their group ids and each group's minimum doc id and size."""
        order = np.argsort(self.name)
        bounds = arrays.find_run_bounds(self.name[order])
        if self.witness.any() and len(self._runs(order)) > len(bounds):
            order = np.lexsort([self.witness, self.name])
            bounds = self._runs(order)
        group_ids = np.empty(len(order), np.int64)
        group_ids[order] = arrays.segment_indices(bounds)
        return (
            group_ids,
            np.minimum.reduceat(self.doc[order], bounds[:-1]),
            np.diff(bounds),
        )

    def _runs(self, order: np.ndarray) -> np.ndarray:
        return arrays.find_run_bounds(self.name[order], self.witness[order])


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    seed_words: int = SEED_WORDS,
    group_text_bytes: int = parcels.GROUP_TEXT_BYTES,
) -> DataFrame:
    """Remove from ``text`` every window of words that also occurs in a document with a smaller id.

    Adds ``n_words``, ``n_removed`` and ``removed_spans`` (zero-based word offsets, end exclusive).
    Windows are matched against the full input texts, whatever their length, and the remaining
    text keeps its layout.

    Every row is returned. A null text has no words and stays null. A repeat within one document,
    or between rows that share an id (duplicates or not), removes nothing, as neither id is smaller.
    A row with a null id is left unchanged and does not affect other rows.
    """
    lengths = get_window_lengths(seed_words, window_words)
    router = ShuffleRouter(parcels.estimate_group_count(docs, group_text_bytes))
    variant = parcels.text_variant(docs)
    *_, (_, duplicates) = _find_repeats_by_level(
        docs, variant, router, lengths, last=window_words
    )
    runs = Lookup(
        parcels.settle(router.deliver(duplicates, _runs, _RUNS_SCHEMA)),
        ["doc_id", "variant"],
    )
    packed_df = pack_input_columns(
        docs, doc_id=F.col("doc_id"), variant=variant, spread=input_split_salt()
    )
    text = F.col("carried.text")
    removal_result = apply_in_blocks(
        partial(_remove_covered_words, lengths),
        _REMOVAL_RESULT_SCHEMA,
        text,
        "run_starts",
        "run_lengths",
    )
    result_df = runs.attach(packed_df, spread_by="spread").select(
        "carried", removal_result.alias("cut")
    )
    field_names = result_df.schema["cut"].dataType.names
    return restore_input_columns(
        result_df, **{name: F.col("cut")[name] for name in field_names}
    )


def compute_repeat_lengths(docs: DataFrame, seed_words: int = SEED_WORDS) -> DataFrame:
    """Return each ``doc_id`` with a repeat, and the longest ``window_words`` at which it has one.

    The window length doubles until no candidates remain, so the result helps to choose a window
    size for passage removal. Repeats within a document and between duplicate rows are included.
    """
    router = ShuffleRouter(parcels.estimate_group_count(docs))
    variant = parcels.text_variant(docs)
    levels = _find_repeats_by_level(
        docs, variant, router, (seed_words << level for level in itertools.count())
    )
    level_dfs = (
        router.deliver(survivors, _runs, _RUNS_SCHEMA).select(
            "doc_id", F.lit(length).alias("length")
        )
        for length, survivors in levels
    )
    by_doc = reduce(DataFrame.union, level_dfs).groupBy("doc_id")
    return by_doc.agg(F.max("length").alias("window_words"))


def get_window_lengths(seed_words: int, window_words: int) -> list[int]:
    """Return the window length of each level."""
    if min(seed_words, window_words) < 1:
        raise ValueError("a window needs at least one word")
    lengths = [min(seed_words, (window_words + 1) // 2)]
    while lengths[-1] < window_words:
        lengths.append(min(2 * lengths[-1], window_words))
    return lengths


def _find_repeats_by_level(
    docs: DataFrame,
    variant: Column,
    post: ShuffleRouter,
    lengths: Iterable[int],
    last: int | None = None,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each length with its repeated windows, packed for a shuffle by document.

    At the ``last`` length, only windows that also occur in a document with a smaller id are kept.
    """
    texts = docs.select("doc_id", "text", variant.alias("variant"))
    survivors = None
    for prev_length, length in itertools.pairwise(itertools.chain([0], lengths)):
        is_last = length == last
        if survivors is None:
            build_seeds = partial(_build_seed_windows, length, is_last, post)
            windows = parcels.map_text_blocks(
                texts, build_seeds, "variant", text_bytes=_SEED_TEXT_BYTES
            )
        else:
            windows = post.deliver(
                survivors, partial(_extend_windows, length - prev_length, is_last, post)
            )
        survivors = parcels.settle(
            post.deliver(windows, partial(_filter_repeated_windows, is_last, post))
        )
        yield length, survivors
        if is_last or survivors.isEmpty():
            return


def _build_seed_windows(
    length: int,
    is_last: bool,
    post: ShuffleRouter,
    ids: np.ndarray,
    texts: pa.Array,
    variants: np.ndarray,
) -> pa.Table:
    words = arrays.WordSpans(texts)
    is_valid_start = _mark_valid_window_starts(words.bounds, length)
    hashes = _hash_seed_windows(words.hashes(), length)[is_valid_start] >> (
        0 if is_last else 64 - _SEED_HASH_BITS
    )
    text_idx = arrays.segment_indices(words.bounds)[is_valid_start]
    offsets = arrays.positions_in_segment(words.bounds)[is_valid_start]
    seeds = Windows(
        ids[text_idx],
        variants[text_idx],
        offsets,
        hashes,
        np.zeros(len(hashes), np.uint32),
    )
    return _partition_by_hash(seeds, is_last, post)


def _extend_windows(
    step: int, is_last: bool, post: ShuffleRouter, _: int, survivors: np.ndarray
) -> pa.Table:
    """Pair each repeated window with the one ``step`` words later, if that one also repeats."""
    positions, (*source_columns, hashes) = _deduplicate_and_sort_windows(survivors)
    right = np.minimum(np.searchsorted(positions, positions + step), len(positions) - 1)
    left = np.flatnonzero(positions[right] == positions + step)
    left_hashes, right_hashes = hashes.view(np.uint64)[[left, right[left]]]
    source_columns = (column[left] for column in source_columns)
    extended = Windows(
        *source_columns,
        arrays.combine_hashes(left_hashes, right_hashes),
        left_hashes.astype(np.uint32),
    )
    return _partition_by_hash(extended, is_last, post)


def _partition_by_hash(
    windows: Windows, is_last: bool, post: ShuffleRouter
) -> pa.Table:
    """Partition by window hash, using one representative per distinct window in the batch.

    The other occurrences are already known to repeat and are distributed evenly to avoid skew, so
    a passage shared by a third of the corpus adds only one record per batch to its hash partition.
    At the last level, repeats within the earliest text are left to ``_remove_covered_words``, and
    windows from other variants with the same document id are partitioned by hash too.
    """
    group_ids, min_doc_ids, counts = windows.kinds()
    is_later = windows.doc > min_doc_ids[group_ids]
    representative_idx = np.empty(len(counts), np.int64)
    representative_idx[group_ids[~is_later]] = np.flatnonzero(~is_later)
    is_representative = representative_idx[group_ids] == np.arange(len(group_ids))
    if is_last:
        is_representative |= ~is_later & (
            windows.variant != windows.variant[representative_idx[group_ids]]
        )
    is_repeat = is_later if is_last else counts[group_ids] > 1
    partition_keys = np.where(
        is_representative,
        windows.name,
        _text_partition_key(windows.doc, windows.variant),
    )
    should_emit = is_representative | is_repeat
    return post.pack(
        partition_keys[should_emit] % post.n_groups,
        (column[should_emit] for column in (*windows, is_repeat)),
    )


def _filter_repeated_windows(
    is_last: bool, post: ShuffleRouter, _: int, records: np.ndarray
) -> pa.Table:
    """Keep repeated windows and partition them by document.

    At the last level, occurrences in the document with the smallest id are dropped.
    """
    windows = Windows(*records[:-1])
    is_known_repeat = records[-1] > 0
    group_ids, min_doc_ids, counts = windows.kinds()
    is_repeat = (
        windows.doc > min_doc_ids[group_ids] if is_last else counts[group_ids] > 1
    )
    repeat_idx = np.flatnonzero(is_known_repeat | is_repeat)
    doc_ids, variants, offsets, hashes = records[
        :4, repeat_idx[np.argsort(windows.doc[repeat_idx], kind="stable")]
    ]
    partition_ids = _text_partition_key(doc_ids, variants) % post.n_groups
    return post.pack(
        partition_ids, [doc_ids, variants, offsets, hashes * (not is_last)]
    )


def _text_partition_key(doc_ids: np.ndarray, variants: np.ndarray) -> np.ndarray:
    return arrays.mix64((doc_ids ^ variants).view(np.uint64))


def _runs(_: int, survivors: np.ndarray) -> pa.Table:
    positions, (doc_ids, variants, offsets, _) = _deduplicate_and_sort_windows(
        survivors
    )
    run_bounds = arrays.find_run_bounds(positions - np.arange(len(positions)))
    start_idx = run_bounds[:-1]
    text_bounds = arrays.find_run_bounds(doc_ids[start_idx], variants[start_idx])
    return pa.table(
        {
            "doc_id": doc_ids[start_idx][text_bounds[:-1]],
            "variant": variants[start_idx][text_bounds[:-1]],
            "run_starts": arrays.to_list_array(
                offsets[start_idx].astype(np.int32), text_bounds
            ),
            "run_lengths": arrays.to_list_array(
                np.diff(run_bounds).astype(np.int32), text_bounds
            ),
        }
    )


def _remove_covered_words(
    lengths: list[int], texts: pa.Array, run_starts: pa.Array, run_lengths: pa.Array
) -> pa.Array:
    words = arrays.WordSpans(texts)
    removed_idx = np.flatnonzero(
        _mark_covered_words(words, lengths, run_starts, run_lengths)
    )
    word_text_idx = np.searchsorted(words.bounds, removed_idx, "right") - 1
    run_bounds = arrays.find_run_bounds(
        word_text_idx, removed_idx - np.arange(len(removed_idx))
    )
    span_starts = removed_idx[run_bounds[:-1]]
    span_ends = removed_idx[run_bounds[1:] - 1] + 1
    text_idx = word_text_idx[run_bounds[:-1]]
    spans = arrays.to_struct_array(
        start=span_starts - words.bounds[text_idx],
        end=span_ends - words.bounds[text_idx],
    )
    cleaned_texts = _remove_spans(words, span_starts, span_ends, text_idx)
    return arrays.to_struct_array(
        text=pc.if_else(texts.is_valid(), cleaned_texts, None),
        n_words=np.diff(words.bounds),
        n_removed=np.bincount(word_text_idx, minlength=len(texts)),
        removed_spans=arrays.to_list_array(
            spans, np.searchsorted(text_idx, np.arange(len(texts) + 1))
        ),
    )


def _mark_covered_words(
    words: arrays.WordSpans,
    lengths: list[int],
    run_starts: pa.Array,
    run_lengths: pa.Array,
) -> np.ndarray:
    """Return a mask of words covered by a flagged window or an identical one in the same text."""
    text_idx = np.repeat(
        np.arange(len(run_starts)), run_starts.value_lengths().fill_null(0)
    )
    run_bounds = arrays.lengths_to_bounds(run_lengths.flatten().to_numpy())
    start_idx = words.bounds[text_idx] + run_starts.flatten().to_numpy()
    flagged_idx = start_idx[
        arrays.segment_indices(run_bounds)
    ] + arrays.positions_in_segment(run_bounds)
    flagged_idx = flagged_idx[
        flagged_idx < words.bounds[text_idx + 1][arrays.segment_indices(run_bounds)]
    ]

    hashes = _hash_seed_windows(words.hashes(), lengths[0])
    for prev_length, length in zip(lengths, lengths[1:]):
        hashes = arrays.combine_hashes(hashes, np.roll(hashes, prev_length - length))
    hashes = arrays.combine_hashes(
        hashes, arrays.segment_indices(words.bounds).astype(np.uint64)
    )
    is_flagged = pc.is_in(hashes, pa.array(hashes[flagged_idx])).to_numpy(
        zero_copy_only=False
    )
    cumulative_starts = np.cumsum(
        is_flagged & _mark_valid_window_starts(words.bounds, lengths[-1])
    )
    return (
        cumulative_starts
        > np.concatenate([np.zeros(lengths[-1], int), cumulative_starts])[
            : len(cumulative_starts)
        ]
    )


def _remove_spans(
    words: arrays.WordSpans,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
    text_idx: np.ndarray,
) -> pa.Array:
    """Remove spans and their trailing whitespace, keeping the line break of a non-empty line."""
    byte_starts = words.starts[span_starts]
    byte_ends = words.ends[span_ends - 1]
    text_end = words.text_bounds[text_idx + 1]
    next_word_start = np.minimum(
        np.append(words.starts, len(words.data))[span_ends], text_end
    )
    starts_line = (span_starts == words.bounds[text_idx]) | (
        words.data[byte_starts - 1] == ord("\n")
    )
    ends_line = words.data[next_word_start - 1] == ord("\n")
    byte_ends = np.where(ends_line & ~starts_line, byte_ends, next_word_start)
    segment_bounds = np.concatenate(
        [[0], np.stack([byte_starts, byte_ends], axis=1).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(
        np.arange(len(segment_bounds) - 1) % 2 == 0, np.diff(segment_bounds)
    )
    n_removed_bytes = np.bincount(
        text_idx, byte_ends - byte_starts, len(words.bounds) - 1
    ).astype(np.int64)
    bounds = words.text_bounds - arrays.lengths_to_bounds(n_removed_bytes)
    return arrays.to_binary_array(words.data[keep_mask], bounds).view(pa.string())


def _mark_valid_window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of words that start a window ending within the same text."""
    return np.arange(bounds[-1]) + length <= np.repeat(bounds[1:], np.diff(bounds))


def _hash_seed_windows(word_hashes: np.ndarray, length: int) -> np.ndarray:
    window_hashes = word_hashes
    for offset in range(1, length):
        window_hashes = arrays.combine_hashes(
            window_hashes, np.roll(word_hashes, -offset)
        )
    return window_hashes


def _deduplicate_and_sort_windows(
    survivors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return position keys and deduplicated windows, sorted by text and word offset.

    A position key holds the text index in its high bits and the word offset in its low 32 bits.
    """
    doc_ids, variants, offsets, _ = survivors
    positions = np.unique(doc_ids ^ variants, return_inverse=True)[1] << 32 | offsets
    order = np.argsort(positions)
    order = order[arrays.find_run_bounds(positions[order])[:-1]]
    return positions[order], np.ascontiguousarray(survivors[:, order])
