"""Tests that incremental token counts match a full re-tokenization of the edited text."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from cardsentry.llm import token_counts
from cardsentry.llm.token_counts import SegmentTree, TokenCounter
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    make_df_with_conflicting_columns,
)
from tests.support import to_multiset, collect_tuples

EDIT_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("doc_id", "seq", "start", "deleted")}
    | {"inserted": pa.string()}
)

fragments = strategies.lists(
    strategies.sampled_from(
        [*" \n\t'sl.,1é日。\x1c\xa0_🙂", "  ", "the", "<|endoftext|>"]
    ),
    max_size=40,
).map("".join)
places = strategies.integers(-2, 60)


def reference_apply_edits(text: str | None, edits) -> str:
    text = text or ""
    for start, deleted, inserted in edits:
        start = len(text) if start is None else max(start, 0)
        text = text[:start] + (inserted or "") + text[start + max(deleted or 0, 0) :]
    return text


@settings(deadline=None, database=None, max_examples=500)
@given(
    fragments,
    strategies.lists(strategies.tuples(places, places, fragments), max_size=6),
)
def test_segment_tree_totals_are_exact_after_arbitrary_edits(
    tokenizer, plain_ids, text, edits
):
    counter = TokenCounter(tokenizer, leaf_chars=2)
    tree = SegmentTree.of(list(counter.leaves(text)))
    assert tree.tokens[1] == len(plain_ids(text))
    for edit in edits:
        expected = reference_apply_edits(text, [edit])
        text, _ = counter.edit(text, tree, [dict(zip(EDIT_SCHEMA.names[2:], edit))])
        assert (text, tree.chars[1], tree.tokens[1]) == (
            expected,
            len(text),
            len(plain_ids(text)),
        )


@pytest.mark.parametrize("edits_per_pass", [25, 10_000])
def test_apply_edits_updates_text_and_token_counts(
    spark, tokenizer, plain_ids, edits_per_pass
):
    rng = random.Random(0)
    rows = [(1, generate_prose(1, 500), "a"), *make_edge_case_rows()]
    edits = [
        *(
            (1, n, rng.randrange(3000), rng.randrange(90), generate_prose(n, n % 50))
            for n in range(60)
        ),
        *[(9000, 1, None, None, "twice ")] * 2,
        (9003, 1, 99, -1, "nd"),
        (9003, None, -5, 4, None),
        (9004, 1, 0, 999, ""),
        (9100, 1, 10, 0, "shared"),
        (9102, 1, 400_000, 5, "deep inside"),
    ]
    unmatched_edits = [(None, 1, 0, 5, "x"), (77777, 1, 0, 5, "x")]
    counter = TokenCounter(tokenizer)
    counts_df = token_counts.count_tokens(documents(spark, rows), counter)
    edits_df = make_df_with_conflicting_columns(
        spark, EDIT_SCHEMA, edits[::-1] + unmatched_edits
    )
    result = token_counts.apply_edits(
        counts_df, edits_df, counter, edits_per_pass
    ).toArrow()

    expected = []
    for doc_id, text, _ in rows:
        edited = reference_apply_edits(
            text, [edit[2:] for edit in edits if edit[0] == doc_id]
        )
        expected.append((doc_id, edited, len(plain_ids(text)), len(plain_ids(edited))))
    assert to_multiset(
        result, "doc_id", "text", "n_tokens_before", "n_tokens"
    ) == to_multiset(expected)
    encoded_chars = dict(collect_tuples(result, "doc_id", "encoded_chars"))
    assert encoded_chars[9101] == 0 < encoded_chars[9102] < 3 * counter.leaf_chars


def test_empty_input_returns_no_rows(spark, tokenizer):
    counter = TokenCounter(tokenizer)
    counts_df = token_counts.count_tokens(documents(spark, []), counter)
    assert token_counts.apply_edits(
        counts_df, make_df_with_conflicting_columns(spark, EDIT_SCHEMA, []), counter
    ).isEmpty()
