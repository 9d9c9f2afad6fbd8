"""Test the BPE transducer against tiktoken and verify lossless encode/decode round trips."""

from __future__ import annotations

import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import make_docs_df
from tests.support import rows_of
from tradeassay.llm import bpe, tokens
from tradeassay.llm.queries import RANKS_FILE
from tradeassay.llm.tokens import BlockEncoder, get_vocabulary_path
from tradeassay.llm.transducer import Transducer, Utf8StreamDecoder, read_ranks

EDGE_CASE_TEXT_STRATEGY = st.text(
    "ab sStl'.1é×\n\t\r\xa0\x85\u2003\u3000\u1680猫🚢\x1c`@[{", max_size=30
)


@cache
def ranks_of(name: str) -> dict[bytes, int]:
    return read_ranks(Path(get_vocabulary_path(name)).read_bytes())


def encoding(ranks: dict[bytes, int], pattern: str = bpe.SPLIT_PATTERN):
    tokenizer = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: pack_token_ids(tokenizer.encode_ordinary(text or ""))


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("abc", min_size=1, max_size=40), max_size=6),
    st.sampled_from([1, 7, 10_000]),
)
def test_transducer_matches_tiktoken_for_arbitrary_ranks(merges, texts, max_arcs):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        merge.encode() for merge in merges
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    transducer = Transducer(ranks, max_arcs)
    reference_encode = encoding(ranks, ".+")
    assert [transducer.encode(text.encode()) for text in texts] == list(
        map(reference_encode, texts)
    )


def test_transducer_emits_tokens_incrementally_with_bounded_state_count():
    transducer = Transducer(ranks_of(RANKS_FILE))
    text = "thequickbrownfox" * 300
    state, visited_states, emitted = 0, set(), b""
    for byte in text.encode():
        state, token_ids = transducer.step(state, byte)
        visited_states.add(state)
        emitted += token_ids
    expected = encoding(ranks_of(RANKS_FILE))(text)
    assert expected.startswith(emitted) and len(expected) - len(emitted) <= 4 * 4
    assert len(visited_states) < 40


@given(
    st.lists(st.lists(st.none() | EDGE_CASE_TEXT_STRATEGY, max_size=4), max_size=4),
    st.sampled_from([0, 200, 9999]),
)
def test_block_encoder_preserves_split_boundaries_for_any_cache_size(
    batches, cache_bytes
):
    def mark_boundaries(text: str | None) -> bytes:
        pieces = regex.findall(bpe.SPLIT_PATTERN, text or "")
        return "".join(f"{piece}|" for piece in pieces).encode()

    encoder = BlockEncoder(
        lambda segments: [mark_boundaries(segment.decode()) for segment in segments]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "_MEMO_BYTES", cache_bytes)
        for texts in batches:
            actual = encoder.encode(pa.array(texts, pa.string()))
            assert actual.to_pylist() == list(map(mark_boundaries, texts))


@given(
    st.lists(st.sampled_from([*"aé猫🚢".encode(), 0xC0, 0xE0, 0xED, 0xFF])),
    st.integers(1, 5),
)
def test_chunked_utf8_decoding_matches_one_shot_decoding(byte_values, chunk_size):
    data = bytes(byte_values)
    decoder = Utf8StreamDecoder()
    parts = [
        decoder.feed(data[offset : offset + chunk_size])
        for offset in range(0, len(data), chunk_size)
    ]
    assert "".join(parts) + decoder.finish() == data.decode(errors="replace")


def test_decoder_emits_character_on_final_byte():
    decoder = Utf8StreamDecoder()
    parts = [decoder.feed(bytes([byte])) for byte in "🚢é!".encode()]
    assert parts == ["", "", "", "🚢", "", "é", "!"]


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_documents_match_tiktoken_and_round_trip(spark, name):
    rows = corpus.make_edge_case_rows()
    path = get_vocabulary_path(name)
    reference_encode = encoding(ranks_of(name))
    docs_df = corpus.with_conflicting_columns(make_docs_df(spark, rows))
    expected = corpus.sort_rows(
        (doc_id, reference_encode(text), text or "") for doc_id, text in rows
    )
    two_step_df = bpe.decode_tokens(bpe.encode_texts(docs_df, path), path)
    for result_df in two_step_df, bpe.encode_and_decode(docs_df, path):
        assert rows_of(result_df, "doc_id", "token_ids", "decoded") == expected
        corpus.assert_conflicting_columns_preserved(result_df)


def test_unknown_ids_and_invalid_utf8_decode_to_replacement_character(spark):
    lead_byte_id, letter_id = (ranks_of(RANKS_FILE)[token] for token in (b"\xc3", b"a"))
    # The token IDs are intentionally corrupted.
    rows = enumerate(
        [
            None,
            pack_token_ids([letter_id, 2**32 - 1]),
            pack_token_ids([lead_byte_id]),
            pack_token_ids([letter_id]),
        ]
    )
    tokens_df = spark.createDataFrame(rows, "row int, token_ids binary").coalesce(1)
    decoded_df = bpe.decode_tokens(tokens_df, get_vocabulary_path(RANKS_FILE))
    assert rows_of(decoded_df, "row", "decoded") == [
        (0, ""),
        (1, "a�"),
        (2, "�"),
        (3, "a"),
    ]


def test_empty_input_produces_no_tokens(spark):
    assert bpe.encode_and_decode(
        make_docs_df(spark, []), get_vocabulary_path(RANKS_FILE)
    ).isEmpty()
