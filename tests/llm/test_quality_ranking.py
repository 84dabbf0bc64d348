"""Tests for the quality ranker: held-out accuracy and quantile-based thresholds."""

from __future__ import annotations

import pyarrow as pa
import pytest

from cardsentry.llm import quality_ranking, queries
from cardsentry.llm.quality_ranking import PASSING_SCORE, TrainingConfig
from tests.llm.corpus import documents, labels, make_edge_case_rows, generate_prose
from tests.support import to_multiset, read_rows, collect_tuples


def junk(seed: int) -> str:
    """Generate deliberately corrupted prose, using the seed to pick one of three variants."""
    words = generate_prose(seed, 60 + seed % 90).split()
    variants = (
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(sorted(words[:12] * 9)),
    )
    return variants[seed % 3]


def is_good(doc_id: int) -> bool:
    return doc_id % 5 != 0


ROWS = [
    (n, generate_prose(n, 60 + n % 90) if is_good(n) else junk(n), "a")
    for n in range(400)
]
LABELS = [(n, int(is_good(n))) for n in range(200)]
EDGE_CASE_LABELS = [(None, 0), (1, None), (2, 1), (3, 0), (4, 7), (77777, 0), (9100, 1)]


def test_rejects_unlabeled_junk_and_scores_edge_cases(spark):
    rows = ROWS + make_edge_case_rows()
    docs = documents(spark, rows)
    labels_df = labels(spark, LABELS + EDGE_CASE_LABELS)
    scores = collect_tuples(
        quality_ranking.score_documents(
            docs, labels_df, training=TrainingConfig(max_per_label=50)
        )
    )
    assert to_multiset((doc_id,) for doc_id, _ in scores) == to_multiset(
        row[:1] for row in rows
    )
    assert all(0 <= score <= 1 for _, score in scores)
    score_by_id = dict(scores)
    assert all((score_by_id[n] >= PASSING_SCORE) == is_good(n) for n in range(200, 400))
    assert score_by_id[9000] == score_by_id[9001] == score_by_id[9002]


def test_drops_requested_fraction_of_corpus(spark):
    docs = documents(spark, ROWS)
    filtered = quality_ranking.drop_low_quality(
        docs, labels(spark, LABELS), reject_share=0.5
    ).toArrow()
    assert filtered.column_names == docs.columns
    assert not to_multiset(filtered) - to_multiset(docs)
    assert len(filtered) == pytest.approx(200, abs=4)
    assert all(map(is_good, filtered["doc_id"].to_pylist()))


def test_learns_ranking_from_pairwise_preferences_alone(spark):
    pairs = {
        "better": [generate_prose(n, 90) for n in range(60)],
        "worse": [None, *map(junk, range(59))],
    }
    model = quality_ranking.fit_from_preferences(spark.createDataFrame(pa.table(pairs)))
    raw_score = model.merit(quality_ranking.text_features("text"))
    ranked = documents(spark, ROWS[200:]).orderBy(raw_score).select("doc_id")
    assert [is_good(doc_id) for (doc_id,) in collect_tuples(ranked)] == [False] * 40 + [
        True
    ] * 160


@pytest.mark.parametrize(
    ("count", "known"), [(0, LABELS), (9, []), (9, [(1, 1), (2, 1)])]
)
def test_all_documents_pass_without_negative_examples(spark, count, known):
    docs = documents(spark, ROWS[:count])
    assert quality_ranking.drop_low_quality(docs, labels(spark, known)).count() == count


def test_query_accuracy_on_held_out_labels(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")
    }
    rows = collect_tuples(queries.quality_scores(spark, sample_dir))
    assert all(predicted == (score >= 0.7) for _, _, score, predicted in rows)
    correct = [
        predicted == true_labels[n]
        for n, held_out, _, predicted in rows
        if held_out and n in true_labels
    ]
    assert sum(correct) >= 0.97 * len(correct) > 50
