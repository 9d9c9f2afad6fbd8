"""Pack tokenised documents into training sequences using bounded-space online best fit."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tradeassay.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    to_list_array,
    segment_indices,
    positions_in_segment,
    to_struct_array,
)
from tradeassay.llm.columns import pack_input_columns, restore_input_columns
from tradeassay.llm.tasks import map_partitions, apply_in_blocks
from tradeassay.llm.tokens import BLOCK_BYTES, ID_TYPE, BlockEncoder, VocabularyResource

SEQUENCE_CAPACITY = 1024
EOS_TOKEN_ID = 2
MAX_OPEN_BINS = 2048
# Documents packed per task. Unused capacity at the end of a stream is amortised over this many.
DOCUMENTS_PER_STREAM = 8192

_PIECES_SCHEMA = (
    "array<struct<piece: int, start: long, length: long, token_ids: binary>>"
)
_SPANS_PER_CALL = 512


class BestFitPacker:
    """Best-fit bin packer that keeps at most ``max_open_bins`` bins open.

    Bit ``n`` of a bitset is set when some bin has ``n`` free slots. The best fit is the lowest
    set bit at or above the item's length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, max_open_bins: int):
        self._capacity = capacity
        self._limit = max_open_bins
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._rooms = 0
        self.n_open = self.n_used = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting open bin or a new one; return the bin id and offset."""
        if not 0 <= length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit in {self._capacity}"
            )
        if candidate_bits := self._rooms >> length:
            free_slots = length + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_slots)
        else:
            free_slots, bin_id = self._capacity, self.n_used
            self.n_used += 1
        if remaining := free_slots - length:
            self._by_room[remaining].append(bin_id)
            self._rooms |= 1 << remaining
            self.n_open += 1
        if self.n_open > self._limit:
            self._take(_lowest_set_bit(self._rooms))
        return bin_id, self._capacity - free_slots

    def _take(self, free_slots: int) -> int:
        bin_id = self._by_room[free_slots].pop()
        if not self._by_room[free_slots]:
            self._rooms ^= 1 << free_slots
        self.n_open -= 1
        return bin_id


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Run ``split_into_pieces`` then ``pack_pieces``; return each piece's ids and position."""
    pieces = split_into_pieces(docs, tokenizer_file, capacity, eos_id)
    return pack_pieces(pieces, docs.count(), capacity)


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids``.

    Each text is encoded in full with a byte-level tokenizer and terminated with ``eos_id``. Only
    documents longer than ``capacity`` are split, and every piece after the first is full. Null or
    empty text yields just the EOS token. Special tokens in the text are encoded as plain text.
    Duplicate rows and rows with a null id are processed normally. Other columns are ignored.
    """
    encoder = VocabularyResource(tokenizer_file, _build_encoder)

    def encode_and_split(texts: pa.Array) -> pa.Array:
        return _split_token_ids(encoder.get().encode(texts), capacity, eos_id)

    pieces = apply_in_blocks(encode_and_split, _PIECES_SCHEMA, "text", size=BLOCK_BYTES)
    return docs.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", F.inline("pieces")
    )


def pack_pieces(
    pieces: DataFrame,
    n_documents: int,
    capacity: int = SEQUENCE_CAPACITY,
    open_bins: int = MAX_OPEN_BINS,
    stream_documents: int = DOCUMENTS_PER_STREAM,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``; pieces in a sequence are contiguous.

    Pieces are hash-partitioned into ``ceil(n_documents / stream_documents)`` streams and packed in
    a single pass. Each stream is processed in windows of about ``open_bins`` documents, longest
    piece first, so the bins opened by a window's long pieces are still open for its short ones.

    Ties are broken by hash, so a retried task produces the same sequences. A null length is
    treated as zero.
    """
    keyed_df = pack_input_columns(
        pieces,
        length=F.coalesce("length", F.lit(0)),
        arrival=F.xxhash64("doc_id", "piece"),
        content=F.xxhash64("*"),
    )
    n_streams = max(1, math.ceil(n_documents / stream_documents))
    window_id = F.pmod(
        "arrival", F.lit(max(1, math.ceil(n_documents / n_streams / open_bins)))
    )
    streams = keyed_df.repartition(n_streams, "arrival")
    streams = streams.sortWithinPartitions(
        window_id, F.desc("length"), "arrival", "content"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity, open_bins)
        partition_id = TaskContext.get().partitionId()
        for batch in batches:
            placements = np.array(
                [packer.place(n) for n in batch["length"].to_pylist()], np.int64
            )
            bin_ids, offsets = placements.reshape(-1, 2).T
            batch = batch.append_column(
                "sequence_id", pa.array(partition_id << 32 | bin_ids)
            )
            yield batch.append_column("offset", pa.array(offsets))

    schema = (
        StructType(list(streams.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed_df = map_partitions(streams, pack_partition, schema)
    return restore_input_columns(
        packed_df, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with ``token_ids`` and per-piece ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _build_encoder(content: bytes) -> BlockEncoder:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = getattr(pre_tokenizer, "use_regex", False)
    if tokenizer.normalizer or not is_byte_level or pre_tokenizer.add_prefix_space:
        raise ValueError(
            "packing needs a byte-level tokenizer that leaves the text as it is"
        )

    def encode_spans(spans: list[bytes]) -> list[bytes]:
        encoded = []
        for start in range(0, len(spans), _SPANS_PER_CALL):
            batch = spans[start : start + _SPANS_PER_CALL]
            texts = [span.decode(errors="replace") for span in batch]
            encoding = tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            bounds = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            ids = to_binary_array(
                np.array(encoding.ids, ID_TYPE), bounds * ID_TYPE.itemsize
            )
            encoded.extend(ids.to_numpy(zero_copy_only=False))
        return encoded

    return BlockEncoder(encode_spans)


def _split_token_ids(token_ids: pa.Array, capacity: int, eos_id: int) -> pa.Array:
    data, byte_bounds = flatten_bytes(token_ids)
    ids = np.insert(data.view(ID_TYPE), byte_bounds[1:] // ID_TYPE.itemsize, eos_id)
    doc_lengths = np.diff(byte_bounds) // ID_TYPE.itemsize + 1
    bounds = lengths_to_bounds((doc_lengths - 1) // capacity + 1)
    piece_index = positions_in_segment(bounds)
    first_length = ((doc_lengths - 1) % capacity + 1)[segment_indices(bounds)]
    length = np.where(piece_index == 0, first_length, capacity)
    pieces = to_struct_array(
        piece=piece_index.astype(np.int32),
        start=first_length + piece_index * capacity - length,
        length=length,
        token_ids=to_binary_array(ids, lengths_to_bounds(length) * ID_TYPE.itemsize),
    )
    return to_list_array(pieces, bounds)
