"""An n-gram trie with Elias-Fano encoded levels and quantised probabilities.

The layout follows Pibiri and Venturini, "Handling massive n-gram datasets efficiently", 2019.
A trigram ``prev2 prev1 word`` is the path ``prev1``, ``prev2``, ``word``, packed into one integer.
Bigrams use ``NO_WORD`` for ``prev2``, so a query's trigram and bigram share the same root.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tradeassay.llm.arrays import lengths_to_bounds, segment_indices, find_run_bounds
from tradeassay.llm.elias_fano import EliasFano

ID_BITS = 21
ID_MASK = 2**ID_BITS - 1
NO_WORD = 0

_DEPTH = 3
_N_QUANTISATION_LEVELS = 256


def pack_ngram_keys(
    prev2: np.ndarray, prev1: np.ndarray, word: np.ndarray
) -> np.ndarray:
    """Pack each trigram's trie path into a single integer key."""
    return prev1 << 2 * ID_BITS | prev2 << ID_BITS | word


def get_root_ids(keys: np.ndarray) -> np.ndarray:
    """Return each key's root, the id immediately preceding the predicted word."""
    return keys >> 2 * ID_BITS


def to_bigram_keys(keys: np.ndarray) -> np.ndarray:
    """Convert keys to bigram keys by clearing the ``prev2`` id."""
    return keys & ~(ID_MASK << ID_BITS)


class TrieLevel(NamedTuple):
    """The children of all nodes at one depth of the trie.

    The children of node ``p`` range from ``pointers[p]`` up to ``pointers[p + 1]``. Each label is
    offset by the last stored label of the previous context, which keeps the sequence monotonic.
    """

    pointers: EliasFano
    labels: EliasFano

    @classmethod
    def of(cls, bounds: np.ndarray, labels: np.ndarray) -> TrieLevel:
        """Encode ``labels``, which must be ascending within each segment of ``bounds``."""
        offsets = lengths_to_bounds(labels[bounds[1:] - 1] + 1)
        return cls(
            EliasFano.of(bounds),
            EliasFano.of(np.r_[0, offsets[segment_indices(bounds)] + labels + 1]),
        )

    def children(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Look up each parent's child index by label; return -1 if absent or the parent is -1."""
        child_indices = np.full(len(parents), -1)
        valid_indices = np.flatnonzero(parents >= 0)
        run_bounds = find_run_bounds(parents[valid_indices])
        run_parents = parents[valid_indices[run_bounds[:-1]]]
        run_indices = segment_indices(run_bounds)
        start, end = self.pointers.at(np.stack([run_parents, run_parents + 1]))
        index, is_match = self.labels.successor(
            self.labels.at(start)[run_indices] + labels[valid_indices] + 1
        )
        child_indices[valid_indices] = np.where(
            is_match & (index <= end[run_indices]), index - 1, -1
        )
        return child_indices


class QuantisedArray(NamedTuple):
    """Floats quantised to one-byte codes, each indexing the mean of one of 256 equal-width bins."""

    codes: np.ndarray
    centres: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> QuantisedArray:
        """Quantise log probabilities."""
        codes = (
            (values / values.min(initial=-1) * (_N_QUANTISATION_LEVELS - 1))
            .round()
            .astype(np.uint8)
        )
        bin_counts = np.maximum(np.bincount(codes, minlength=_N_QUANTISATION_LEVELS), 1)
        return cls(
            codes, np.bincount(codes, values, _N_QUANTISATION_LEVELS) / bin_counts
        )

    def at(self, indices: np.ndarray, fill_value: float) -> np.ndarray:
        """Return the dequantised values at ``indices``, or ``fill_value`` where the index is -1."""
        values = np.full(len(indices), fill_value)
        values[indices >= 0] = self.centres[self.codes[indices[indices >= 0]]]
        return values


class NgramTrie(NamedTuple):
    """A three-level trie with a log10 backoff per context and a log10 probability per n-gram."""

    levels: list[TrieLevel]
    backoffs: QuantisedArray
    probabilities: QuantisedArray

    @classmethod
    def of(
        cls, keys: np.ndarray, backoffs: np.ndarray, probabilities: np.ndarray
    ) -> NgramTrie:
        """Encode sorted, distinct ``keys``. ``backoffs`` has one value per distinct context."""
        levels: list[TrieLevel] = []
        for depth in reversed(range(_DEPTH)):
            bounds = find_run_bounds(keys >> ID_BITS)
            level = TrieLevel.of(bounds, keys & ID_MASK)
            if not depth:
                level = level._replace(pointers=EliasFano.of(np.array([0, len(keys)])))
            levels.insert(0, level)
            keys = keys[bounds[:-1]] >> ID_BITS
        return cls(
            levels, QuantisedArray.of(backoffs), QuantisedArray.of(probabilities)
        )

    @classmethod
    def from_arrays(cls, arrays: dict[str, np.ndarray]) -> NgramTrie:
        """Load a trie as a zero-copy view over the output of ``to_arrays``."""

        def load_component(component_cls, name: str):
            return component_cls(
                *(arrays[f"{name}.{field}"] for field in component_cls._fields)
            )

        levels = [
            TrieLevel(
                *(
                    load_component(EliasFano, f"{level_field}{depth}")
                    for level_field in TrieLevel._fields
                )
            )
            for depth in range(_DEPTH)
        ]
        return cls(
            levels,
            load_component(QuantisedArray, "backoffs"),
            load_component(QuantisedArray, "probabilities"),
        )

    def to_arrays(self) -> dict[str, np.ndarray]:
        """Return all of the trie's arrays, keyed by name."""
        components = {"backoffs": self.backoffs, "probabilities": self.probabilities}
        for depth, level in enumerate(self.levels):
            components |= {
                f"{level_field}{depth}": encoded
                for level_field, encoded in level._asdict().items()
            }
        return {
            f"{name}.{field}": array
            for name, component in components.items()
            for field, array in component._asdict().items()
        }

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up each key's log probability (NaN if absent) and context backoff (0 if absent).

        Adjacent keys share the lookup of a common prefix, so sorted input is fastest.
        """
        contexts = self._nodes(keys >> ID_BITS, _DEPTH - 1)
        ngrams = self.levels[-1].children(contexts, keys & ID_MASK)
        return self.probabilities.at(ngrams, np.nan), self.backoffs.at(contexts, 0.0)

    def log_probabilities(
        self, trigrams: np.ndarray, unigram_log_probs: np.ndarray
    ) -> np.ndarray:
        """Return each trigram's conditional log10 probability, with bigram and unigram backoff."""
        log_probs, backoff = self.find(trigrams)
        is_unseen = np.isnan(log_probs)
        bigrams, bigram_indices = np.unique(
            to_bigram_keys(trigrams[is_unseen]), return_inverse=True
        )
        bigram_log_probs, bigram_backoff = (
            values[bigram_indices] for values in self.find(bigrams)
        )
        lower_order = np.where(
            np.isnan(bigram_log_probs),
            bigram_backoff + unigram_log_probs[is_unseen],
            bigram_log_probs,
        )
        log_probs[is_unseen] = backoff[is_unseen] + lower_order
        return log_probs

    def _nodes(self, paths: np.ndarray, depth: int) -> np.ndarray:
        if not depth:
            return np.zeros(len(paths), int)
        run_bounds = find_run_bounds(paths)
        paths = paths[run_bounds[:-1]]
        parents = self._nodes(paths >> ID_BITS, depth - 1)
        return np.repeat(
            self.levels[depth - 1].children(parents, paths & ID_MASK),
            np.diff(run_bounds),
        )
