"""Tests for source mixing: per-source targets, block layout and output text."""

from __future__ import annotations

import re
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cardsentry.llm import mixing, queries
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_prose,
    split_words,
)
from tests.support import to_multiset, collect_tuples

ROWS = [
    *((n, generate_prose(n, 20 + n % 300), "web") for n in range(300)),
    *((400 + n, generate_prose(400 + n, 900), "books") for n in range(60)),
    (500, generate_prose(500, 45), "tiny"),
    (501, "", "blank"),
    (502, generate_prose(502, 99), "unweighted"),
    *make_edge_case_rows(),
]
WEIGHTS = {"web": 2, "books": 1, "tiny": 3, "blank": 1, "odd": 0.5, None: 1}
LAYOUT = mixing.MixLayout(block_words=64, shard_blocks=50)


@pytest.fixture(scope="module")
def mix(shuffling_spark):
    return mixing.mix_sources(documents(shuffling_spark, ROWS), WEIGHTS, layout=LAYOUT)


@pytest.fixture(scope="module")
def usage(mix):
    return mix.usage().toArrow()


@pytest.fixture(scope="module")
def pieces(mix):
    return mix.pieces.toArrow()


def test_excess_is_redistributed_until_no_source_exceeds_cap():
    sizes = {"a": 10, "b": 110, "c": 880}
    weights = {"a": 1, "b": 1, "c": 2}
    assert mixing.capped_targets(sizes, weights, 1200, 3) == {
        "a": 30,
        "b": 330,
        "c": 840,
    }
    assert mixing.capped_targets(sizes, weights, 630, 3) == {
        "a": 30,
        "b": 200,
        "c": 400,
    }
    assert mixing.capped_targets(sizes, weights, 9999, 2) == {
        "a": 20,
        "b": 220,
        "c": 1760,
    }


def test_sources_meet_targets_within_three_epochs_per_document(usage):
    assert to_multiset(usage, "doc_id", "size") == to_multiset(
        (n, len(split_words(text))) for n, text, _ in ROWS
    )
    sizes, sampled = Counter(), Counter()
    for source, size, word_count in collect_tuples(usage, "source", "size", "taken"):
        assert word_count <= 3 * size
        sizes[source] += size
        sampled[source] += word_count
    targets = dict(collect_tuples(usage, "source", "target"))
    assert (
        targets.pop("unweighted"),
        sampled.pop("unweighted"),
        sizes.pop("unweighted"),
    ) == (None, 0, 99)
    assert dict(sampled) == {
        source: round(target) for source, target in targets.items()
    }
    assert sum(targets.values()) == pytest.approx(sizes.total())
    assert targets["web"] == pytest.approx(2 * targets["books"]) == 4 * targets["odd"]
    assert (targets["tiny"], targets[None], targets["blank"]) == (135, 270, 0)
    assert sizes.items() <= dict(collect_tuples(usage, "source", "source_size")).items()


def test_no_python_runs_on_executors(mix):
    assert not re.search("Python|Arrow|RDD", get_executed_plan(mix.usage()))


def test_blocks_are_contiguous_and_shards_are_full(pieces):
    blocks = defaultdict(list)
    for shard, slot, *span in collect_tuples(
        pieces, "shard", "slot", "block_offset", "length"
    ):
        blocks[shard * LAYOUT.shard_blocks + slot].extend(range(span[0], sum(span)))
    assert sorted(blocks) == list(range(len(blocks)))
    assert all(
        sorted(offsets) == list(range(len(offsets))) for offsets in blocks.values()
    )
    length_counts = Counter(map(len, blocks.values()))
    assert max(length_counts) == LAYOUT.block_words
    assert len(blocks) - length_counts[LAYOUT.block_words] <= 3 * len(WEIGHTS)


def test_words_are_sampled_at_most_once_per_epoch(pieces):
    spans = collect_tuples(pieces, "source_no", "epoch", "offset", "start", "length")
    positions = [
        (*span[:2], span[2] + span[3] + n) for span in spans for n in range(span[4])
    ]
    assert len(positions) == len(set(positions))


def test_source_counts_per_shard_have_multinomial_variance(pieces):
    slots = set(collect_tuples(pieces, "source", "shard", "slot"))
    counts = Counter(shard for source, shard, _ in slots if source == "web")
    web_fraction = counts.total() / len(slots)
    del counts[max(counts)]
    expected = LAYOUT.shard_blocks * web_fraction * (1 - web_fraction)
    assert statistics.variance(counts.values()) == pytest.approx(expected, rel=0.5)


def test_mix_is_independent_of_row_order_and_partitioning(spark, usage):
    docs = documents(spark, ROWS[::-1]).repartition(3)
    assert to_multiset(
        mixing.mix_sources(docs, WEIGHTS, layout=LAYOUT).usage()
    ) == to_multiset(usage)


def test_mixed_corpus_contains_exactly_the_sampled_words(shuffling_spark, mix, pieces):
    docs = documents(shuffling_spark, ROWS).withColumn("n_chars", F.length("text"))
    mixed = mix.apply(docs).toArrow()
    assert mixed.column_names == docs.columns
    assert all(
        len(text) == n_chars
        for text, n_chars in collect_tuples(mixed, "text", "n_chars")
    )
    words = {
        (doc_id, len(split_words(text))): split_words(text) for doc_id, text, _ in ROWS
    }
    spans = collect_tuples(pieces, "doc_id", "size", "start", "length")
    expected = [
        (n, word)
        for n, size, start, length in spans
        for word in words[n, size][start : start + length]
    ]
    actual = [
        (n, word)
        for n, text in collect_tuples(mixed, "doc_id", "text")
        for word in split_words(text)
    ]
    assert Counter(actual) == Counter(expected)


def test_permute_index_is_bijective_and_varies_by_seed(spark):
    indices = spark.sql(
        "select size, explode(sequence(0, size - 1)) from values 1, 2, 7, 500 t(size)"
    )
    permuted_cols = (
        mixing.permute_index(col("col"), col("size"), lit(seed)) for seed in (1, 2)
    )
    rows = collect_tuples(
        indices.select("*", *permuted_cols).toDF("size", "index", "one", "other")
    )
    assert to_multiset((size, first) for size, _, first, _ in rows) == to_multiset(
        row[:2] for row in rows
    )
    assert sum(first in (index, second) for _, index, first, second in rows) < 20


def test_source_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = documents(spark, [(1, "", name) for name in ("é", None, "b", "", "B", "b")])
    assert queries.source_weights(docs) == {"": 1, "B": 2, "b": 3, "é": 1, None: 2}


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs = documents(spark, rows)
    mix = mixing.mix_sources(docs, queries.source_weights(docs))
    assert collect_tuples(mix.usage(), "taken") == [(0,)] * len(rows)
    assert mix.apply(docs).isEmpty()
