"""Online, bounded-space best-fit packing of documents into training sequences.

Each task keeps a fixed number of windows open. A document is placed in the best-fitting window,
unsplit where possible; if none has space, the fullest window is emitted to make room. Windows still
open when the tasks finish are repacked together. Only these leftovers are shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    count_if,
    crc32,
    inline,
    lit,
    octet_length,
    pmod,
    shiftright,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cardsentry.llm.batches import iter_texts
from cardsentry.llm.tokenizer import Tokenizer
from cardsentry.storage.scratch import materialize_with_metric

TOKEN_DTYPE = np.dtype("<u4")
TOKENS_PER_BATCH = 1 << 20
TOKENS_PER_MERGE = 1 << 21

PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(pa.struct([(name, pa.int64()) for name in PIECE_FIELDS])),
        "is_leftover": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    A window about to be emitted with more than ``max_padding`` free positions is first filled with
    the head of the document that did not fit. If ``max_padding`` equals ``length``, only documents
    longer than a sequence are split.
    """

    length: int = 1024
    open_windows: int = 128
    max_padding: int = 8
    separator_id: int = 0


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, index: int) -> tuple[Piece, Piece]:
        head = self._replace(ids=self.ids[:index])
        return head, self._replace(start=self.start + index, ids=self.ids[index:])


class OpenWindows:
    """Partially filled windows, sorted by ascending free space."""

    def __init__(self, config: PackingConfig):
        self.windows: list[list[Piece]] = []
        self._rooms: list[int] = []
        self._packing = config
        self._capacity = config.open_windows

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack the pieces in order, yielding windows as they close."""
        for piece in pieces:
            while len(piece.ids) > self._packing.length:
                head, piece = piece.cut(self._packing.length)
                yield [head]
            if len(self.windows) >= self._capacity and self._rooms[-1] < len(piece.ids):
                free_space, fullest = self._take(0)
                if free_space > self._packing.max_padding:
                    head, piece = piece.cut(free_space)
                    fullest.append(head)
                yield fullest
            yield from self._place(piece)

    def drain(self) -> Iterator[list[Piece]]:
        """Flush all windows by repeatedly removing the emptiest and repacking its pieces."""
        while len(self.windows) > 1:
            _, emptiest = self._take(-1)
            self._capacity = len(self.windows)
            yield from self.pack(emptiest)
        yield from self.windows

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        best_fit = bisect_left(self._rooms, len(piece.ids))
        free_space, window = (
            self._take(best_fit)
            if best_fit < len(self._rooms)
            else (self._packing.length, [])
        )
        # Copy the slice so a buffered tail does not keep an entire long document in memory.
        window.append(piece._replace(ids=piece.ids.copy()))
        free_space -= len(piece.ids)
        if free_space:
            index = bisect_left(self._rooms, free_space)
            self._rooms.insert(index, free_space)
            self.windows.insert(index, window)
        else:
            yield window

    def _take(self, index: int) -> tuple[int, list[Piece]]:
        return self._rooms.pop(index), self.windows.pop(index)


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``token_ids``, ``pieces``, ``padding``.

    ``token_ids`` are little-endian unsigned 32-bit integers. ``padding`` is the number of tokens a
    loader must add to reach ``config.length``, or zero if the token count is a power of two. A piece
    is ``length`` tokens from position ``start`` of a document with ``doc_tokens`` tokens, placed at
    ``offset`` in the sequence.

    Every document ends with the separator, so null or empty text produces only that token. Every row
    is packed, even if its id is null or duplicated. Empty input produces no sequences. Which
    documents share a sequence depends on the partitioning, so sequences are materialized before
    downstream use.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = OpenWindows(config)
        sequence_ids = _sequence_ids(2 * TaskContext.get().partitionId())
        closed = packer.pack(
            _tokenize_documents(batches, tokenizer, config.separator_id)
        )
        yield from _to_record_batches(closed, sequence_ids, config, is_leftover=False)
        yield from _to_record_batches(
            iter(packer.windows), sequence_ids, config, is_leftover=True
        )

    def merge_leftovers(group_key: tuple[pa.Scalar], leftovers: pa.Table) -> pa.Table:
        packer = OpenWindows(config)
        sequence_ids = _sequence_ids(2 * group_key[0].as_py() + 1)
        pieces = sorted(
            _unpack_pieces(leftovers.sort_by("sequence_id")), key=lambda p: -len(p.ids)
        )
        closed = iter([*packer.pack(pieces), *packer.drain()])
        return pa.Table.from_batches(
            _to_record_batches(closed, sequence_ids, config, is_leftover=False),
            SEQUENCE_SCHEMA,
        )

    schema = from_arrow_schema(SEQUENCE_SCHEMA)
    is_leftover = col("is_leftover")
    packed, leftover_count = materialize_with_metric(
        docs.select("doc_id", "text").mapInArrow(pack_partition, schema),
        count_if(is_leftover),
    )
    num_groups = max(1, math.ceil(leftover_count * config.length / TOKENS_PER_MERGE))
    merged = (
        packed.where(is_leftover)
        .groupBy(pmod(xxhash64("sequence_id"), lit(num_groups)))
        .applyInArrow(merge_leftovers, schema)
    )
    length = shiftright(octet_length("token_ids"), 2)
    padding = when(bit_count(length) == 1, 0).otherwise(config.length - length)
    return (
        packed.where(~is_leftover)
        .union(merged)
        .drop(is_leftover)
        .withColumn("padding", padding)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id``, ``token_ids`` and ``ids_crc32`` checksum."""

    def with_token_ids(piece: Column) -> Column:
        start, length = (
            piece[name].cast("int") * TOKEN_DTYPE.itemsize
            for name in ("offset", "length")
        )
        return piece.withField("token_ids", substring("token_ids", start + 1, length))

    pieces = sequences.select(
        "sequence_id", inline(transform("pieces", with_token_ids))
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _sequence_ids(prefix: int) -> Iterator[int]:
    return count(prefix << 32)


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, separator_id: int
) -> Iterator[Piece]:
    separator = np.array([separator_id], TOKEN_DTYPE)
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), iter_texts(batch["text"])):
            token_ids = np.concatenate(
                [tokenizer.encode(text), separator], dtype=TOKEN_DTYPE
            )
            yield Piece(doc_id, len(token_ids), 0, token_ids)


def _to_record_batches(
    windows: Iterator[list[Piece]],
    sequence_ids: Iterator[int],
    config: PackingConfig,
    is_leftover: bool,
) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(windows, math.ceil(TOKENS_PER_BATCH / config.length))):
        columns = (
            list(islice(sequence_ids, len(batch))),
            [b"".join(piece.ids.tobytes() for piece in window) for window in batch],
            [list(_iter_piece_metadata(window)) for window in batch],
            [is_leftover] * len(batch),
        )
        yield pa.record_batch(list(columns), SEQUENCE_SCHEMA)


def _iter_piece_metadata(window: list[Piece]) -> Iterator[tuple]:
    """Yield the ``PIECE_FIELDS`` values for each piece."""
    offset = 0
    for piece in window:
        yield piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset
        offset += len(piece.ids)


def _unpack_pieces(sequences: pa.Table) -> Iterator[Piece]:
    for sequence in sequences.to_pylist():
        token_ids = np.frombuffer(sequence["token_ids"], TOKEN_DTYPE)
        for piece in sequence["pieces"]:
            piece_token_ids = token_ids[
                piece["offset"] : piece["offset"] + piece["length"]
            ]
            yield Piece(
                piece["doc_id"], piece["doc_tokens"], piece["start"], piece_token_ids
            )
