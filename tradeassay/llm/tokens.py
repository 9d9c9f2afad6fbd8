"""Tokenize blocks of text with a byte-level tokenizer, encoding each distinct word once.

Ids are stored as binary: little-endian unsigned 32-bit integers, as training loaders read them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tradeassay.llm.arrays import to_binary_array, flatten_bytes, hash_spans, is_space
from tradeassay.llm.tasks import worker_cache

ID_TYPE = np.dtype("<u4")
# Bytes of text per block. A block's distinct words are looked up together.
BLOCK_BYTES = 2 * 2**20

_MAX_VOCABULARY_BYTES = 256 * 2**20
_MEMO_BYTES = 32 * 2**20

Tool = TypeVar("Tool")


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class VocabularyResource(Generic[Tool]):
    """Broadcasts a vocabulary file, from which each worker builds and caches a resource."""

    def __init__(self, path: str, build: Callable[[bytes], Tool]):
        if os.path.getsize(path) > _MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large to be a vocabulary")
        content = Path(path).read_bytes()
        self._digest = hashlib.sha256(content).hexdigest()
        self._content = SparkSession.active().sparkContext.broadcast(content)
        self._build = build

    def get(self) -> Tool:
        """Return this worker's resource, including any state it cached in earlier tasks."""
        if worker_cache.get(self._build, ("",))[0] != self._digest:
            worker_cache[self._build] = self._digest, self._build(self._content.value)
        return worker_cache[self._build][1]


class BlockEncoder:
    """Encodes texts chunk by chunk, with a size-limited cache of encoded chunks.

    A chunk runs from the end of one word to the end of the next. The byte-level split pattern
    never matches across these boundaries, so a chunk encodes the same alone as in its text.
    """

    def __init__(self, encode_chunks: Callable[[list[bytes]], list[bytes]]):
        self._encode_stretches = encode_chunks
        # The cache is sorted by hash and ends with a sentinel that keeps searches in bounds.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._stretches = self._ids = pa.array([b""], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. A null text has no ids."""
        data, text_bounds = flatten_bytes(texts)
        is_boundary = _mark_word_ends(data)
        is_boundary[text_bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_bounds).dictionary_encode()
        ids, id_bounds = flatten_bytes(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return to_binary_array(
            ids, id_bounds[np.searchsorted(chunk_bounds, text_bounds)]
        )

    def _look_up(self, distinct_chunks: pa.Array) -> pa.Array:
        data, bounds = flatten_bytes(distinct_chunks)
        hashes = hash_spans(data, bounds[:-1], bounds[1:])
        cache_idx = np.searchsorted(self._hashes, hashes)
        is_miss = pc.not_equal(self._stretches.take(cache_idx), distinct_chunks)
        miss_idx = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        new_chunks = distinct_chunks.take(miss_idx)
        new_ids = pa.array(self._encode_stretches(new_chunks.to_pylist()), pa.binary())
        all_ids = pa.concat_arrays([self._ids, new_ids])
        cache_idx[miss_idx] = len(self._ids) + np.arange(len(miss_idx))
        # Frequent words are seen first, so a full cache is kept rather than reset.
        cache_arrays = (self._hashes, self._stretches, new_chunks, all_ids)
        if sum(array.nbytes for array in cache_arrays) <= _MEMO_BYTES:
            all_hashes = np.concatenate([self._hashes, hashes[miss_idx]])
            order = np.argsort(all_hashes, kind="stable")
            self._hashes, self._ids = all_hashes[order], all_ids.take(order)
            self._stretches = pa.concat_arrays([self._stretches, new_chunks]).take(
                order
            )
        return all_ids.take(cache_idx)


def _mark_word_ends(data: np.ndarray) -> np.ndarray:
    """Mark ASCII whitespace after non-whitespace, and ASCII non-letters after an ASCII letter."""
    is_whitespace = is_space(data)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]
    # Non-ASCII whitespace is two UTF-8 bytes starting with C2, or three starting with E1 to E3.
    is_word_end[2:-1] &= data[:-2] != 0xC2
    is_word_end[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_word_end[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return is_word_end
