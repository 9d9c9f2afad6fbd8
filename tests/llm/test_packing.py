"""Test best-fit packing against a scan of all open bins, and packed pieces against the tokenizer."""

from __future__ import annotations

import random
import struct
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpus
from tests.llm.corpus import make_docs_df
from tests.support import rows_of
from tradeassay.llm import packing
from tradeassay.llm.queries import TOKENIZER_FILE
from tradeassay.llm.tokens import get_vocabulary_path


def reference_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_vocabulary_path(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    pieces = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        end_offsets = sorted(range(len(token_ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            packed_ids = struct.pack(f"<{end - start}I", *token_ids[start:end])
            pieces.append((doc_id, piece_index, start, end - start, packed_ids))
    return corpus.sort_rows(pieces)


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 6))
def test_packer_selects_best_fit_bin_and_evicts_fullest(lengths, max_open_bins):
    packer, free_capacities, used_by_bin = (
        packing.BestFitPacker(20, max_open_bins),
        [],
        defaultdict(int),
    )
    for length in lengths:
        free_capacity = min(
            (capacity for capacity in free_capacities if capacity >= length), default=20
        )
        if free_capacity < 20:
            free_capacities.remove(free_capacity)
        free_capacities = sorted(
            filter(None, [*free_capacities, free_capacity - length])
        )[-max_open_bins:]
        bin_id, offset = packer.place(length)
        assert offset == 20 - free_capacity == used_by_bin[
            bin_id
        ] and packer.n_open == len(free_capacities)
        used_by_bin[bin_id] += length


def test_rejects_oversized_piece():
    with pytest.raises(ValueError, match="does not fit"):
        packing.BestFitPacker(8, 2).place(9)


def test_every_token_is_packed_once_and_sequences_have_no_gaps(spark):
    boundary_texts = [" the" * (size - 1) for size in (63, 64, 65, 128, 129)]
    rows = corpus.make_edge_case_rows(boundary_texts)
    docs_df = corpus.with_conflicting_columns(make_docs_df(spark, rows))
    packed_df = packing.pack_documents(
        docs_df, get_vocabulary_path(TOKENIZER_FILE), capacity=64
    )
    actual = rows_of(packed_df)
    assert [piece[:5] for piece in actual] == reference_pieces(rows, 64)

    sequences = defaultdict(bytes)
    for *_, token_ids, sequence_id, offset in sorted(
        actual, key=lambda piece: piece[-2:]
    ):
        assert 4 * offset == len(sequences[sequence_id]) <= 4 * 64 - len(token_ids)
        sequences[sequence_id] += token_ids
    assembled_df = packing.assemble_sequences(packed_df)
    assert dict(rows_of(assembled_df, "sequence_id", "token_ids")) == sequences


def test_stream_packing_is_near_optimal_and_independent_of_input_order(spark):
    rng = random.Random(5)
    rows = [(doc_id, 0, rng.randint(1, 700)) for doc_id in range(6000)]
    pieces_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    result, reordered_result = (
        rows_of(packing.pack_pieces(df, 6000, open_bins=64, stream_documents=2000))
        for df in (pieces_df, pieces_df.orderBy("length").repartition(5))
    )
    assert result == reordered_result
    sequence_ids = {piece[3] for piece in result}
    assert len({sequence_id >> 32 for sequence_id in sequence_ids}) == 3
    assert len(sequence_ids) <= 1.03 * sum(row[2] for row in rows) / 1024
    corpus.assert_conflicting_columns_preserved(
        packing.pack_pieces(corpus.with_conflicting_columns(pieces_df), 1)
    )


def test_empty_input_produces_no_pieces(spark):
    assert packing.pack_documents(
        make_docs_df(spark, []), get_vocabulary_path(TOKENIZER_FILE)
    ).isEmpty()
