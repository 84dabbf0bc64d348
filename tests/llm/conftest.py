"""Shared tokenizer and sample table fixtures for the corpus pipeline tests."""

from __future__ import annotations

import os

import pytest
import tokenizers

from cardsentry.llm.tokenizer import DEFAULT_FILE, Tokenizer


@pytest.fixture(scope="session")
def tokenizer(spark):
    return Tokenizer(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that computes reference token IDs directly with `tokenizers`."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="session")
def sample_dir(folder_of):
    return folder_of("sf0.01")
