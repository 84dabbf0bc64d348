"""A byte-level BPE tokenizer, broadcast so that executors do not need the vocabulary file."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

DEFAULT_FILE = "byte_bpe_50k.json"

# The byte-level BPE pre-tokenization pattern. Merges never cross pre-token boundaries.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Tokenizer:
    """Produces the same ids as ``tokenizers`` for a JSON file, without adding special tokens.

    The file, by default the one in ``$TOKENIZER_DIR``, is read on the driver and broadcast; its
    size is independent of the data. Encoding uses ``tiktoken``, which is five times as fast.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        definition = Path(path).read_text(encoding="utf-8")
        encoding = _to_tiktoken_encoding(json.loads(definition))
        self.size = encoding.n_vocab
        self.special_tokens = encoding.special_tokens_set
        self._definition = spark.sparkContext.broadcast(definition)
        self._encoding = spark.sparkContext.broadcast(encoding)

    def encode(self, text: str) -> np.ndarray:
        """Encode the text as an array of uint32 token ids."""
        try:
            return self._encoding.value.encode_to_numpy(
                text, allowed_special=self.special_tokens, disallowed_special=()
            )
        except ValueError:
            # tiktoken's regex engine fails on a million consecutive spaces; fall back to tokenizers.
            fallback = tokenizers.Tokenizer.from_str(self._definition.value)
            return np.array(
                fallback.encode(text, add_special_tokens=False).ids, np.uint32
            )

    def decode(self, ids: np.ndarray) -> str:
        return self._encoding.value.decode(ids.tolist())


def _to_tiktoken_encoding(definition: dict) -> tiktoken.Encoding:
    if not _is_ranked_byte_bpe(definition):
        raise ValueError(
            "only plain byte-level BPE with ids in merge order is supported"
        )
    special_tokens = {
        token["content"]: token["id"] for token in definition["added_tokens"]
    }
    # Vocabularies store printable bytes as is and map the rest to code points starting at 256.
    unprintable_bytes = [*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD]
    code_point_to_byte = dict(enumerate(unprintable_bytes, 256))
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in definition["model"]["vocab"].items()
        if token not in special_tokens
    }
    return tiktoken.Encoding(
        "byte_bpe",
        pat_str=PRE_TOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _is_ranked_byte_bpe(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if definition["normalizer"] or (model["type"], pre_tokenizer.get("type")) != (
        "BPE",
        "ByteLevel",
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    is_standard = (
        pre_tokenizer.get("use_regex", True) and not pre_tokenizer["add_prefix_space"]
    )
    return is_standard and merge_ids == sorted(merge_ids)
