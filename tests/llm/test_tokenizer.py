"""Tests that the fast tokenizer matches the reference library on the same tokenizer file."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings, strategies

from cardsentry.llm.tokenizer import Tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS


@settings(deadline=None, database=None, max_examples=300)
@given(text=strategies.text() | strategies.sampled_from(EDGE_CASE_TEXTS[1:]))
def test_encoding_matches_reference_and_round_trips(tokenizer, plain_ids, text):
    ids = tokenizer.encode(text)
    assert ids.tolist() == plain_ids(text)
    assert tokenizer.decode(ids) == text


@pytest.mark.parametrize("unit", [" ", "ab"])
def test_encodes_million_character_run(tokenizer, plain_ids, unit):
    text = unit * (1_200_000 // len(unit)) + "end"
    assert tokenizer.encode(text).tolist() == plain_ids(text)


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
