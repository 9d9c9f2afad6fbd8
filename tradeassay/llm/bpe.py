"""Byte-level BPE encoding and decoding of text columns. Neither requires a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tradeassay.llm.arrays import flatten_bytes, to_struct_array
from tradeassay.llm.columns import with_struct_fields
from tradeassay.llm.tasks import apply_in_blocks
from tradeassay.llm.tokens import BLOCK_BYTES, ID_TYPE, BlockEncoder, VocabularyResource
from tradeassay.llm.transducer import Transducer, Utf8StreamDecoder, read_ranks

# Pre-tokenisation pattern for byte-level BPE: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOKENS_PER_FEED = 1024


def encode_texts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``token_ids`` by encoding the full ``text`` with the BPE ranks in ``ranks_file``.

    The transducer encodes each ``SPLIT_PATTERN`` match independently, with no special tokens.
    Null and empty texts produce no ids. All rows are returned, including duplicates, and only the
    ``text`` column is read.
    """
    encoder = VocabularyResource(ranks_file, _build_encoder)
    ids = apply_in_blocks(
        lambda texts: encoder.get().encode(texts), "binary", "text", size=BLOCK_BYTES
    )
    return docs.withColumn("token_ids", ids)


def decode_tokens(df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column.

    Null and empty ids decode to an empty string. Unknown ids and invalid UTF-8 become U+FFFD.
    """
    decode_table = VocabularyResource(ranks_file, _build_decode_table)
    decoded = apply_in_blocks(
        lambda ids: _decode(ids, decode_table.get()), "string", "token_ids"
    )
    return df.withColumn("decoded", decoded)


def encode_and_decode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_tokens`` to use one Python worker per task, not two."""
    encoder, decode_table = (
        VocabularyResource(ranks_file, build)
        for build in (_build_encoder, _build_decode_table)
    )

    def round_trip(texts: pa.Array) -> pa.Array:
        token_ids = encoder.get().encode(texts)
        return to_struct_array(
            token_ids=token_ids, decoded=_decode(token_ids, decode_table.get())
        )

    result = apply_in_blocks(
        round_trip, "token_ids binary, decoded string", "text", size=BLOCK_BYTES
    )
    return with_struct_fields(docs, result)


def _build_encoder(content: bytes) -> BlockEncoder:
    encode = Transducer(read_ranks(content)).encode
    split = regex.compile(SPLIT_PATTERN).findall

    def encode_chunks(chunks: list[bytes]) -> list[bytes]:
        return [
            b"".join(
                [
                    encode(piece.encode())
                    for piece in split(chunk.decode(errors="replace"))
                ]
            )
            for chunk in chunks
        ]

    return BlockEncoder(encode_chunks)


def _build_decode_table(content: bytes) -> pa.Array:
    """Build a lookup table from token id to bytes, with a final entry for unknown ids."""
    tokens_by_id = {rank: token for token, rank in read_ranks(content).items()}
    replacement = "\N{REPLACEMENT CHARACTER}".encode()
    return pa.array(
        [tokens_by_id.get(rank, replacement) for rank in range(max(tokens_by_id) + 2)],
        pa.large_binary(),
    )


def _decode(token_ids: pa.Array, decode_table: pa.Array) -> pa.Array:
    packed, bounds = flatten_bytes(token_ids)
    if (bounds % ID_TYPE.itemsize).any():
        raise ValueError("token_ids must hold whole 32-bit integers")
    ids = np.minimum(packed.view(ID_TYPE), len(decode_table) - 1)
    data, token_bounds = flatten_bytes(decode_table.take(ids))
    bounds = (bounds // ID_TYPE.itemsize).tolist()
    decoder, texts = Utf8StreamDecoder(), []
    for row_start, row_end in zip(bounds, bounds[1:]):
        chunk_bounds = token_bounds[
            [*range(row_start, row_end, _TOKENS_PER_FEED), row_end]
        ]
        parts = [
            decoder.feed(data[start:end].tobytes())
            for start, end in zip(chunk_bounds, chunk_bounds[1:])
        ]
        texts.append("".join(parts) + decoder.finish())
    return pa.array(texts, pa.string())
