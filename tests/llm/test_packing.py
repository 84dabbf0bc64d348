"""Tests for sequence packing: token ID round trips and best-fit window assignment."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from cardsentry.llm import packing, queries
from cardsentry.llm.packing import OpenWindows, PackingConfig, Piece
from tests.llm.corpus import documents, make_edge_case_rows, generate_prose
from tests.support import to_multiset, read_rows, collect_tuples


def make_pieces(*lengths: int) -> list[Piece]:
    return [Piece(doc_id, n, 0, np.arange(n)) for doc_id, n in enumerate(lengths)]


def get_piece_lengths(windows) -> list[list[int]]:
    return [[len(piece.ids) for piece in window] for window in windows]


def test_pack_uses_best_fit_and_evicts_fullest_window():
    windows = OpenWindows(PackingConfig(length=10, open_windows=2, max_padding=10))
    assert get_piece_lengths(windows.pack(make_pieces(6, 7, 2, 5))) == [[7, 2]]
    assert get_piece_lengths(windows.windows) == [[6], [5]]


@settings(deadline=None, database=None)
@given(
    strategies.lists(strategies.integers(1, 70), max_size=60), strategies.integers(1, 5)
)
def test_pack_preserves_tokens_and_bounds_padding_except_in_last_window(
    lengths, open_windows
):
    windows = OpenWindows(
        PackingConfig(length=32, open_windows=open_windows, max_padding=2)
    )
    closed = []
    for piece in make_pieces(*lengths):
        closed += windows.pack([piece])
        assert len(windows.windows) <= open_windows
    closed += windows.drain()
    assert all(30 <= sum(window) <= 32 for window in get_piece_lengths(closed)[:-1])
    packed = [
        (piece.doc_id, int(n))
        for window in closed
        for piece in window
        for n in piece.ids
    ]
    assert to_multiset(packed) == to_multiset(
        (doc_id, n) for doc_id, length in enumerate(lengths) for n in range(length)
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_every_token_is_packed_exactly_once(spark, tokenizer, plain_ids, partitions):
    rows = [
        *((n, generate_prose(n, 5 + 7 * n), "a") for n in range(100)),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows).repartition(partitions)
    sequences = packing.pack_documents(
        docs, tokenizer, PackingConfig(256, open_windows=8)
    ).toArrow()
    actual = []
    for token_bytes, pieces, padding in collect_tuples(
        sequences, "token_ids", "pieces", "padding"
    ):
        ids, offset = np.frombuffer(token_bytes, "<u4").tolist(), 0
        assert padding == (0 if len(ids).bit_count() == 1 else 256 - len(ids)) >= 0
        for piece in pieces:
            assert piece["offset"] == offset
            indexed_tokens = enumerate(
                ids[offset : offset + piece["length"]], piece["start"]
            )
            actual += [
                (piece["doc_id"], piece["doc_tokens"], *entry)
                for entry in indexed_tokens
            ]
            offset += piece["length"]
        assert offset == len(ids)
    tokenized_docs = [(doc_id, [*plain_ids(text), 0]) for doc_id, text, _ in rows]
    assert to_multiset(actual) == to_multiset(
        (doc_id, len(ids), *entry)
        for doc_id, ids in tokenized_docs
        for entry in enumerate(ids)
    )
    assert len(set(sequences["sequence_id"].to_pylist())) == len(sequences)
    assert sorted(sequences["padding"].to_pylist())[-2] <= 8


def test_query_has_correct_checksums_and_high_packing_efficiency(
    spark, plain_ids, sample_dir
):
    ids = {
        row["doc_id"]: [*plain_ids(row["text"]), 0]
        for row in read_rows(sample_dir, "documents")
    }
    seq_lengths = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, sequence_id, _ in collect_tuples(
        queries.packed_pieces(spark, sample_dir)
    ):
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4")
        )
        assert doc_tokens == len(ids[doc_id])
        seq_lengths[sequence_id] += length
    assert (
        sum(seq_lengths.values())
        == sum(map(len, ids.values()))
        > 0.995 * 1024 * len(seq_lengths)
    )


def test_empty_input_returns_no_sequences(spark, tokenizer):
    assert packing.pack_documents(documents(spark, []), tokenizer).isEmpty()
