r"""Token-level formatting of chat conversations for training.

A turn is ``<|im_start|>role\ntext<|im_end|>\n``. Role and text are encoded separately so that no
token crosses a loss mask boundary, and the markers are inserted as reserved ids that no text can
produce. Control strings in the content are also escaped, which keeps the decoded text
unambiguous.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    floor,
    inline,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cardsentry.llm.batches import to_list_array
from cardsentry.llm.columns import null_to_empty, int_div
from cardsentry.llm.frames import with_offset
from cardsentry.llm.tokenizer import Tokenizer
from cardsentry.operators.frames import union_all
from cardsentry.operators.lookup import Lookup

Turn = tuple[str, str]

SEGMENTS_PER_TURN, TEXT_SEGMENT = 5, 2
# Marker overhead per turn, so that empty turns also count towards the part size.
TURN_OVERHEAD_BYTES = 24
TURNS_PER_BUCKET = 1024
DIGESTS_PER_BATCH = 4096

DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class ChatTemplate:
    r"""Converts turns to and from token ids. The markers use the two ids after the vocabulary.

    The loss mask covers the text of ``loss_roles`` and, with ``learn_end``, their end markers.
    Escaping inserts a backslash after the first character of a marker or special token, even if
    it is already escaped: ``<|im_end|>`` becomes ``<\|im_end|>``. Newlines in roles are escaped
    as well.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        markers: tuple[str, str] = ("<|im_start|>", "<|im_end|>"),
        loss_roles: Sequence[str] = ("assistant",),
        learn_end: bool = False,
    ):
        self._tokenizer = tokenizer
        self._markers = markers
        self._learned_roles = frozenset(loss_roles)
        self._learn_end = learn_end
        control_tokens = [*markers, *sorted(tokenizer.special_tokens)]
        splits = [
            (re.escape(token[0]), re.escape(token[1:])) for token in control_tokens
        ]
        self._gap = re.compile(
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in splits)
        )
        self._filled_gap = re.compile(
            "|".join(rf"{head}\\(?=\\*{tail})" for head, tail in splits)
        )

    def escape(self, text: str) -> str:
        return self._gap.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._filled_gap.sub(lambda match: match[0][0], text)

    def assemble(self, turns: Sequence[Turn]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and loss mask for one or more turns."""
        encode = self._tokenizer.encode
        vocab_size = self._tokenizer.size
        start = [vocab_size]
        end = [vocab_size + 1]
        newline = encode("\n")
        segments = []
        for role, text in turns:
            header = self.escape(role.replace("\\", r"\\").replace("\n", r"\n")) + "\n"
            segments += [start, encode(header), encode(self.escape(text)), end, newline]
        offsets = np.cumsum([0, *map(len, segments)])
        loss_turns = np.flatnonzero([role in self._learned_roles for role, _ in turns])
        text_indices = loss_turns * SEGMENTS_PER_TURN + TEXT_SEGMENT
        mask_deltas = np.zeros(offsets[-1], np.int8)
        mask_deltas[offsets[text_indices]] += 1
        mask_deltas[offsets[text_indices + 1 + self._learn_end]] -= 1
        return np.concatenate(segments).astype(np.int32), np.cumsum(mask_deltas) > 0

    def render(self, ids: np.ndarray) -> str:
        """Decode token ids to formatted text, including markers and leaving the content escaped."""
        decode = self._tokenizer.decode
        vocab_size = self._tokenizer.size
        head, *chunks = np.split(ids, np.flatnonzero(ids >= vocab_size))
        rest = (
            self._markers[chunk[0] - vocab_size] + decode(chunk[1:]) for chunk in chunks
        )
        return decode(head) + "".join(rest)

    def parse(self, formatted: str) -> Iterator[Turn]:
        """Parse formatted text back into the original turns."""
        start, end = self._markers
        for turn in formatted.split(start)[1:]:
            header, _, text = turn.removesuffix(f"{end}\n").partition("\n")
            header = self.unescape(header)
            text = self.unescape(text)
            yield re.sub(
                r"\\(.)", lambda match: match[1].replace("n", "\n"), header
            ), text

    def learned_texts(self, ids: np.ndarray, mask: np.ndarray) -> Iterator[str]:
        """Yield the original text of each span covered by the loss mask."""
        is_text = mask & (ids < self._tokenizer.size)
        boundaries = np.flatnonzero(np.diff(is_text, prepend=False, append=False))
        for start, end in boundaries.reshape(-1, 2):
            yield self.unescape(self._tokenizer.decode(ids[start:end]))


def format_conversations(
    turns: DataFrame, template: ChatTemplate, part_bytes: int = 1 << 18
) -> DataFrame:
    """Tokenize turns into ``conv_id``, ``part``, ``input_ids``, ``loss_mask`` and ``is_long``.

    The input has ``conv_id``, ``turn``, ``role`` and ``text``. Each conversation produces one row
    with part 0, unless it exceeds ``part_bytes``. Longer ones are split into parts at turn
    boundaries so that no task has to hold one in full. Text is never truncated.

    Turns are ordered by number with nulls last, then by role and text. Duplicate rows are kept.
    Null roles and texts are treated as empty. Rows with a null ``conv_id`` form one conversation.
    """
    role = null_to_empty("role")
    text = null_to_empty("text")
    size = octet_length(role).cast("long") + octet_length(text) + TURN_OVERHEAD_BYTES
    turns = turns.select(
        col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        size.alias("size"),
        to_json(struct("conv_id")).alias("name"),
    )
    sizes = turns.groupBy("name").agg(F.sum("size").alias("size"))
    long_keys = Lookup(sizes.where(col("size") > part_bytes).select("name"), ["name"])
    short_df = long_keys.join(turns, "left_anti").withColumn(
        "part", lit(0).cast("long")
    )
    bucket = floor(col("turn") / TURNS_PER_BUCKET)
    long_df = with_offset(
        long_keys.join(turns, "left_semi"),
        "size",
        "conv_id",
        [_turn_sort_key()],
        bucket,
    )
    long_df = long_df.withColumn("part", int_div(col("offset"), part_bytes))
    short_parts = _assemble_parts(short_df, template, is_long=False)
    return short_parts.union(_assemble_parts(long_df, template, is_long=True))


def digest_conversations(df: DataFrame, template: ChatTemplate) -> DataFrame:
    r"""Decode the output of ``format_conversations`` to one row of checksums per conversation.

    ``turns_sha256`` covers ``role\ntext\n`` of all ``n_turns`` turns. ``loss_sha256`` covers the
    ``loss_chars`` code points in the loss mask. ``formatted_chars`` is the length of the rendered
    text. Only the parts of long conversations are shuffled, and they are read as a stream.
    """
    is_long = col("is_long")
    long_df = (
        df.where(is_long).repartition("conv_id").sortWithinPartitions("conv_id", "part")
    )
    digest = partial(_digest_batches, template)
    schema = from_arrow_schema(DIGEST_SCHEMA)
    return union_all(
        subset.mapInArrow(digest, schema) for subset in (df.where(~is_long), long_df)
    )


def _turn_sort_key() -> Column:
    return struct(isnull("turn"), "turn", "role", "text")


def _assemble_parts(
    turns: DataFrame, template: ChatTemplate, is_long: bool
) -> DataFrame:
    @arrow_udf("input_ids array<int>, loss_mask array<boolean>")
    def assemble(batch: pa.Array) -> pa.Array:
        turn_lists = (
            [(turn["role"], turn["text"]) for turn in part.as_py()] for part in batch
        )
        ids, masks = zip(*map(template.assemble, turn_lists))
        fields = to_list_array(ids, np.int32), to_list_array(masks, np.bool_)
        return pa.StructArray.from_arrays(fields, ["input_ids", "loss_mask"])

    parts = turns.groupBy("conv_id", "part").agg(
        collect_list(_turn_sort_key()).alias("turns")
    )
    tokens = inline(array(assemble(sort_array("turns"))))
    return parts.select("conv_id", "part", tokens, lit(is_long).alias("is_long"))


def _digest_batches(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = (
        (conv_id.as_py(), np.asarray(ids.values), np.asarray(mask.values))
        for batch in batches
        for conv_id, ids, mask in zip(
            batch["conv_id"], batch["input_ids"], batch["loss_mask"]
        )
    )
    rows = (
        (conv_id, *_digest_conversation(template, group))
        for conv_id, group in groupby(parts, itemgetter(0))
    )
    while chunk := list(islice(rows, DIGESTS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), DIGEST_SCHEMA)


def _digest_conversation(
    template: ChatTemplate, parts: Iterator[tuple]
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, ids, mask in parts:
        formatted = template.render(ids)
        formatted_chars += len(formatted)
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for text in template.learned_texts(ids, mask):
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
