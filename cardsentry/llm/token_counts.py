"""Exact token counts, updated incrementally after edits without re-encoding whole documents.

Tokens never span pre-token boundaries, so a text is split at these boundaries into leaves of a few
dozen pre-tokens, and a segment tree sums their character and token counts. An edit locates the
affected leaves using the character sums, re-encodes only those leaves, and updates their
ancestors.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    collect_list,
    floor,
    isnull,
    length,
    lit,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from cardsentry.llm.batches import iter_texts
from cardsentry.llm.columns import null_to_empty, int_div
from cardsentry.llm.frames import with_offset
from cardsentry.llm.tokenizer import Tokenizer
from cardsentry.operators.frames import union_all
from cardsentry.operators.joins import skew_join
from cardsentry.storage.scratch import materialize, materialize_with_metric

Leaf = tuple[int, int]

# Pre-token boundaries that depend only on the two adjacent characters, regardless of other context.
BOUNDARY_PATTERN = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[.,;:!?/\"、。，]")

TREE_TYPE = pa.struct(
    [("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))]
)
EDIT_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("tree", TREE_TYPE), ("encoded_chars", pa.int64())]
)


@dataclass
class SegmentTree:
    """Sums of characters and tokens. Node 1 is the root, and node n has children 2n and 2n + 1."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, leaves: list[Leaf]) -> SegmentTree:
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls([0] * 2 * capacity, [0] * 2 * capacity)
        tree._write(capacity, leaves)
        return tree

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf node containing the character at ``position``, and its start offset."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(self, first: int, last: int, leaves: list[Leaf]) -> None:
        """Replace nodes ``first`` through ``last`` with ``leaves``, rebuilding if they do not fit."""
        free_slots = last + 1 - first - len(leaves)
        if free_slots >= 0:
            self._write(first, leaves + [(0, 0)] * free_slots)
        else:
            nodes = list(zip(self.chars, self.tokens))
            spliced = nodes[len(nodes) // 2 : first] + leaves + nodes[last + 1 :]
            rebuilt = self.of([leaf for leaf in spliced if leaf[0]])
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens

    def _write(self, first: int, leaves: list[Leaf]) -> None:
        for sums, values in zip((self.chars, self.tokens), zip(*leaves)):
            low, high = first, first + len(values) - 1
            sums[low : high + 1] = values
            while low > 1:
                low, high = low // 2, high // 2
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]


@dataclass(frozen=True)
class TokenCounter:
    """Builds and updates segment trees. Smaller leaves make edits cheaper and trees larger."""

    tokenizer: Tokenizer
    leaf_chars: int = 192

    def leaves(self, text: str) -> Iterator[Leaf]:
        """Yield the character and token counts of each leaf.

        The last leaf may be longer, so that small insertions do not create new leaves.
        """
        start = 0
        while start < len(text):
            boundary = BOUNDARY_PATTERN.search(
                text, start + self.leaf_chars, len(text) - self.leaf_chars // 2
            )
            end = boundary.start() if boundary else len(text)
            yield end - start, len(self.tokenizer.encode(text[start:end]))
            start = end

    def edit(
        self, text: str, tree: SegmentTree, edits: Iterable[dict]
    ) -> tuple[str, int]:
        """Update ``tree`` in place; return the edited text and the re-encoded character count."""
        encoded_chars = 0
        for edit in edits:
            start = (
                len(text)
                if edit["start"] is None
                else min(max(edit["start"], 0), len(text))
            )
            end = min(start + max(edit["deleted"], 0), len(text))
            # Include one character of context on each side so the outer boundaries remain valid.
            first, region_start = tree.locate(max(start - 1, 0))
            last, last_start = tree.locate(max(min(end, len(text) - 1), 0))
            suffix = text[end : last_start + tree.chars[last]]
            region = text[region_start:start] + edit["inserted"] + suffix
            tree.replace(first, last, list(self.leaves(region)))
            text = text[:start] + edit["inserted"] + text[end:]
            encoded_chars += len(region)
        return text, encoded_chars


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Return ``doc_id``, ``text``, ``tree``, ``n_tokens`` and ``encoded_chars`` for each row.

    Store the result to apply edits to it later. Null texts become empty and have zero tokens.
    """

    @arrow_udf(from_arrow_type(TREE_TYPE))
    def build_tree_udf(texts: pa.Array) -> pa.Array:
        trees = (
            SegmentTree.of(list(counter.leaves(text))) for text in iter_texts(texts)
        )
        return pa.array([vars(tree) for tree in trees], TREE_TYPE)

    text = null_to_empty("text")
    with_trees = docs.select(
        "doc_id", text.alias("text"), build_tree_udf("text").alias("tree")
    )
    return with_trees.withColumns(
        {
            "n_tokens": _total_tokens(col("tree")),
            "encoded_chars": length("text").cast("long"),
        }
    )


def apply_edits(
    token_counts: DataFrame,
    edits: DataFrame,
    counter: TokenCounter,
    edits_per_pass: int = 10_000,
) -> DataFrame:
    """Apply ``edits`` to the output of ``count_tokens`` and add an ``n_tokens_before`` column.

    Each edit replaces ``deleted`` code points at ``start`` with ``inserted`` in document
    ``doc_id``. Edits are applied in ``seq`` order, nulls last, with ties broken by the other
    columns; duplicates are applied again. Ranges are clamped to the text. A null start appends, and
    other nulls delete or insert nothing. Edits with null or unknown ids are ignored, and rows that
    share an id each receive its edits. ``encoded_chars`` is the number of re-encoded characters.

    Only documents with more than ``edits_per_pass`` edits need additional passes.
    """

    @arrow_udf(from_arrow_type(EDIT_RESULT_TYPE))
    def apply_edits_udf(
        texts: pa.Array, trees: pa.Array, edit_lists: pa.Array
    ) -> pa.Array:
        def iter_results() -> Iterator[tuple]:
            for text, stored_tree, doc_edits in zip(
                iter_texts(texts), trees, edit_lists
            ):
                tree = SegmentTree(**stored_tree.as_py())
                text, encoded_chars = counter.edit(text, tree, doc_edits.as_py() or ())
                yield text, vars(tree), encoded_chars

        return pa.array(iter_results(), EDIT_RESULT_TYPE, size=len(texts))

    def apply_pass(docs: DataFrame, pass_index: int) -> DataFrame:
        return (
            skew_join(
                docs, edit_batches.where(col("pass") == pass_index), ["doc_id"], "left"
            )
            .withColumn("new", apply_edits_udf("text", "tree", "edits"))
            .withColumn(
                "encoded_chars", col("encoded_chars") + col("new.encoded_chars")
            )
            .withColumn("is_done", ~array_size("edits").eqNullSafe(edits_per_pass))
            .select(
                "doc_id",
                "new.text",
                "new.tree",
                "n_tokens_before",
                "encoded_chars",
                "is_done",
            )
        )

    edit_batches, last_pass = materialize_with_metric(
        _group_edits_by_pass(edits, edits_per_pass), F.max("pass")
    )
    initial = token_counts.select(
        "doc_id", "text", "tree", col("n_tokens").alias("n_tokens_before")
    )
    state = apply_pass(initial.withColumn("encoded_chars", lit(0)), 0)
    completed = []
    for pass_index in range(1, (last_pass or 0) + 1):
        materialized = materialize(state)
        completed.append(materialized.where("is_done"))
        state = apply_pass(materialized.where("not is_done"), pass_index)
    return (
        union_all([*completed, state])
        .drop("is_done")
        .withColumn("n_tokens", _total_tokens(col("tree")))
    )


def _total_tokens(tree: Column) -> Column:
    return tree["tokens"][1].cast("long")


def _group_edits_by_pass(edits: DataFrame, edits_per_pass: int) -> DataFrame:
    """Collect a sorted ``edits`` array for each ``doc_id`` and ``pass``."""
    change_cols = zeroifnull("deleted").alias("deleted"), null_to_empty(
        "inserted"
    ).alias("inserted")
    edit = struct(isnull("seq").alias("is_last"), "seq", "start", *change_cols)
    edit_rows = edits.select("doc_id", edit.alias("edit"), lit(1).alias("one")).dropna(
        subset="doc_id"
    )
    seq_bucket = floor(col("edit.seq") / edits_per_pass)
    return (
        with_offset(edit_rows, "one", "doc_id", ["edit"], seq_bucket)
        .groupBy("doc_id", int_div(col("offset"), edits_per_pass).alias("pass"))
        .agg(sort_array(collect_list("edit")).alias("edits"))
    )
