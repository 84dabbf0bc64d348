"""Tests for the toxicity classifier on held-out data and edge cases."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pytest

from cardsentry.llm import queries, toxicity
from tests.llm.corpus import (
    documents,
    labels,
    make_edge_case_rows,
    get_executed_plan,
    generate_prose,
)
from tests.support import to_multiset, read_rows, collect_tuples

# Made-up words that stand in for insults.
INSULTS = ("gruzzwump", "Fjöglyx", "dweeply")


def generate_toxic_text(seed: int, n_words: int = 150) -> str:
    rng = random.Random(seed)
    words = generate_prose(seed, n_words).split()
    for _ in range(n_words // 40):
        words.insert(rng.randrange(n_words), rng.choice(INSULTS))
    return " ".join(words)


ROWS = [
    (n, generate_prose(n, 150) if n % 4 else generate_toxic_text(n), "a")
    for n in range(300)
] + make_edge_case_rows()
LABELS = [(n, int(n % 4 == 0)) for n in range(200)]
EDGE_CASE_LABELS = [
    (None, 1),
    (1, None),
    (2, 0),
    (3, 1),
    (77777, 1),
    (9000, 0),
    (9100, 0),
    (9102, 0),
]


def train_model(spark, rows):
    return toxicity.train(
        documents(spark, rows), labels(spark, LABELS + EDGE_CASE_LABELS), 120
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark, ROWS)


def test_flags_unseen_toxic_documents_but_not_edge_cases(spark, model):
    scored = toxicity.score_documents(documents(spark, ROWS), model)
    assert "Exchange" not in get_executed_plan(scored)
    scores = collect_tuples(scored)
    assert to_multiset(row[:1] for row in scores) == to_multiset(
        row[:1] for row in ROWS
    )
    assert {doc_id for doc_id, score in scores if score >= 0.5} == set(range(0, 300, 4))
    assert (
        dict(scores)[9000]
        == dict(scores)[9001]
        == pytest.approx(1 / (1 + math.exp(-model.bias)))
    )


def test_score_is_independent_of_word_position_in_long_text(spark, model):
    length = 2 * toxicity.CHARS_PER_STEP
    offsets = (
        0,
        *range(toxicity.CHARS_PER_STEP - 8, toxicity.CHARS_PER_STEP + 1, 2),
        length,
    )
    texts = [
        " " * offset + "GRUZZWUMP" + " " * (length - offset) for offset in offsets
    ] + [" " * length]
    scores = dict(
        collect_tuples(
            toxicity.score_documents(documents(spark, enumerate(texts)), model)
        )
    )
    blank_score = scores.pop(len(offsets))
    assert list(scores.values()) == pytest.approx([scores[0]] * len(offsets), rel=1e-9)
    assert scores[0] > blank_score


def test_model_is_independent_of_row_order(shuffling_spark, model):
    retrained = train_model(shuffling_spark, ROWS[::-1])
    assert np.array_equal(retrained.buckets, model.buckets)
    assert np.array_equal(retrained.weights, model.weights)


@pytest.mark.parametrize(("count", "known"), [(0, []), (5, [(1, 0)])])
def test_no_documents_are_flagged_without_toxic_examples(spark, count, known):
    docs = documents(spark, ROWS[:count])
    scores = toxicity.score_documents(docs, toxicity.train(docs, labels(spark, known)))
    assert scores.filter("score < 0.5").count() == count


def test_query_precision_and_recall_on_held_out_labels(spark, folder_of):
    data_dir = folder_of("sf0.1")
    true_labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    rows = collect_tuples(queries.toxicity_scores(spark, data_dir))
    assert all(row[1] == (zlib.crc32(str(row[0]).encode()) % 5 == 0) for row in rows)
    confusion = to_multiset(
        (true_labels[n], predicted)
        for n, held_out, _, predicted in rows
        if held_out and n in true_labels
    )
    assert confusion[1, 1] >= 0.85 * (confusion[1, 1] + confusion[1, 0]) > 50
    assert confusion[1, 1] >= 0.95 * (confusion[1, 1] + confusion[0, 1])
