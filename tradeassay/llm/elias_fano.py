"""Elias-Fano encoding of non-decreasing integers, with vectorised queries on the encoded data."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tradeassay.llm.arrays import lengths_to_bounds, sliding_uint64_view

_BLOCK_BITS = 512
# A value's low bits must fit in one eight-byte read starting at their first byte.
_MAX_LOW_BITS = 56


class EliasFano(NamedTuple):
    """A compressed sequence of ``n`` values below ``u``, using about ``2 + log2(u / n)`` bits each.

    ``lows`` packs each value's low bits. ``highs`` is unary-coded: a zero for every possible high
    part, followed by a one for each value with that high part. ``ones_before`` is the cumulative
    count of ones before each block. ``shape`` holds the low-bit width and the largest high part.
    """

    shape: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of non-negative integers."""
        values = np.ascontiguousarray(values, "<i8")
        if (np.diff(values, prepend=0) < 0).any():
            raise ValueError("values must be non-negative and must not decrease")
        n = len(values)
        max_value = int(values.max(initial=0))
        low_bits = min(max((max_value // max(n, 1)).bit_length() - 1, 0), _MAX_LOW_BITS)
        as_bytes = values.view(np.uint8).reshape(n, 8)
        lows = np.unpackbits(as_bytes, axis=1, count=low_bits, bitorder="little")
        highs = np.zeros(
            ((n + (max_value >> low_bits) + 3) // _BLOCK_BITS + 1, _BLOCK_BITS), bool
        )
        highs.ravel()[(values >> low_bits) + np.arange(n) + 1] = True
        return cls(
            np.array([low_bits, max_value >> low_bits]),
            np.append(np.packbits(lows, bitorder="little"), np.zeros(8, np.uint8)),
            np.packbits(highs, bitorder="little"),
            lengths_to_bounds(highs.sum(axis=1)),
        )

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices``."""
        return (self._select(1, indices) - indices - 1) << self.shape[0] | self._low(
            indices
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        low_bits, max_high = self.shape.tolist()
        high = np.minimum(targets >> low_bits, max_high + 1)
        low = targets & ((1 << low_bits) - 1)
        ranks = np.stack([high, high + 1])
        start, end = self._select(0, ranks) - ranks
        is_match = np.zeros(len(targets), bool)
        active = np.flatnonzero(start < end)
        while len(active):
            mid = (start[active] + end[active]) >> 1
            diff = self._low(mid) - low[active]
            is_below = diff < 0
            start[active[is_below]], end[active[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
            is_match[active[diff == 0]] = True
            active = active[start[active] < end[active]]
        return start, is_match

    def _low(self, indices: np.ndarray) -> np.ndarray:
        low_bits = int(self.shape[0])
        bit_offsets = indices * low_bits
        words = sliding_uint64_view(self.lows)[bit_offsets >> 3].view(np.int64)
        return words >> (bit_offsets & 7) & ((1 << low_bits) - 1)

    def _select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the ones or zeros at ``ranks``, unpacking only their blocks."""
        cumulative_counts = self.ones_before
        if not bit:
            cumulative_counts = (
                np.arange(len(cumulative_counts)) * _BLOCK_BITS - cumulative_counts
            )
        block = np.searchsorted(cumulative_counts, ranks, "right") - 1
        block_mask = np.zeros(len(cumulative_counts) - 1, bool)
        block_mask[block] = True
        bits = np.unpackbits(
            self.highs.reshape(len(block_mask), -1)[block_mask], bitorder="little"
        )
        skipped_counts = lengths_to_bounds(np.diff(cumulative_counts) * ~block_mask)
        offset_in_block = np.flatnonzero(bits == bit)[ranks - skipped_counts[block]] & (
            _BLOCK_BITS - 1
        )
        return block * _BLOCK_BITS + offset_in_block
