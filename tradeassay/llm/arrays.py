"""Shared NumPy and Arrow utilities: runs, segment offsets, hashing and word tokenisation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

# Longer strings are hashed individually instead of in vectorised eight-byte steps.
_SHORT_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash an ordered pair of hashes. Bijective in either argument when the other is fixed."""
    return mix64(left * 0x9E3779B97F4A7C15 + right)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_segment(bounds: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive elements that are equal in all ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of ``values`` for each key."""
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = find_run_bounds(keys)[:-1]
    return keys[group_starts], np.add.reduceat(values[order], group_starts)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an Arrow string or binary array.

    Nulls are treated as empty values.
    """
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array as a view of ``data``, using ``bounds`` as byte offsets."""
    buffers = [None, pa.array(bounds, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, using ``bounds`` as offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sliding_uint64_view(padded: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is the little-endian uint64 starting at byte ``i``."""
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a platform-independent 64-bit hash of each byte span ``data[start:end]``."""
    lanes = sliding_uint64_view(np.concatenate([data, np.zeros(8, np.uint8)]))
    lengths = ends - starts
    hashes = mix64(lanes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_BYTES, 8):
        remaining = lengths[pending] - offset
        lane = (
            lanes[starts[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = combine_hashes(hashes[pending], lane)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh64_intdigest(data[starts[span] : ends[span]])
    return combine_hashes(hashes, lengths.astype(np.uint64))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class WordSpans:
    """Byte spans of the words in a block of texts. Null texts contain no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` covers bytes
    ``text_bounds[t]:text_bounds[t + 1]`` and words ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, is_separator=is_space):
        self.data, self.text_bounds = flatten_bytes(texts)
        is_word_byte = ~is_separator(self.data)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)
