"""Test the models on holdout and synthetic data, and name matching against a brute-force search."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cardsentry.analytics import anomalies, declines, segments
from cardsentry.queries import models
from cardsentry.queries.dataset import Dataset
from cardsentry.queries.sql_terms import TYPED_CTE
from cardsentry.schemas import FACT_TRANSACTIONS
from tests.support import (
    to_multiset,
    edit_distance,
    feb,
    make_df,
    read_rows,
    run_sql,
    collect_tuples,
    write_tables,
)

HOLDOUT_SQL = f"""
select trans_id, coalesce(bool_or(oper_result = 'REJECT'), false) as rejected,
    coalesce(max(amt)::double, '-infinity') as amount
from fact_transactions where trans_id is not null
group by trans_id having min(trans_date) >= timestamp '{models.HOLDOUT_START}'
"""


def compute_auc(samples: list[tuple[bool, float]]) -> float:
    """Compute the ROC AUC of (rejected, score) samples, counting ties as half."""
    positives = np.array([score for label, score in samples if label])
    negatives = np.sort([score for label, score in samples if not label])
    rank_sums = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return rank_sums.mean() / 2 / len(negatives)


@pytest.mark.parametrize("query", ["decline_risk_model"])
def test_decline_holdout_auc_is_no_worse_than_amount_baseline(query, result, data_dir):
    holdout = run_sql(data_dir, HOLDOUT_SQL)
    assert to_multiset(result, "trans_id", "rejected") == to_multiset(
        holdout, "trans_id", "rejected"
    )
    labels = result["rejected"].to_pylist()
    scores = result["score"].to_pylist()
    assert all(0 < score < 1 for score in scores)
    if min(labels.count(True), labels.count(False)) >= 30:
        baseline_auc = compute_auc(collect_tuples(holdout, "rejected", "amount"))
        assert (
            compute_auc(collect_tuples(result, "rejected", "score"))
            >= baseline_auc - 0.03
        )


@pytest.mark.parametrize("query", ["decline_risk_model"])
def test_mean_decline_score_is_near_training_and_holdout_rates(query, result, data_dir):
    training = run_sql(data_dir, HOLDOUT_SQL.replace(">=", "<"))
    if len(training) and len(result):
        low, high = sorted(
            np.mean(split["rejected"].to_numpy()) for split in (training, result)
        )
        assert low - 0.01 <= np.mean(result["score"].to_numpy()) <= high + 0.01


def test_decline_model_converges_gradually_as_training_data_grows(spark):
    # Synthetic labels: 80% of withdrawals and 10% of payments are rejected.
    rows = [
        (
            f"{oper_type}{n}",
            feb(1, "12:00:00"),
            Decimal(10 + n // 10),
            oper_type,
            "REJECT" * (n % 10 < rate),
        )
        for oper_type, rate in (("WITHDRAW", 8), ("PAYMENT", 1))
        for n in range(50)
    ]
    fact_df = make_df(
        spark, FACT_TRANSACTIONS, "trans_id trans_date amt oper_type oper_result", *rows
    )
    cases_df, score_gaps = declines.cases(fact_df), []
    counts_df = declines.aggregate_feature_counts(cases_df)
    for factor in (1, 10, 30, 100, 1000, 10**6, 10**9):
        scaled_counts_df = counts_df.withColumns(
            {name: counts_df[name] * factor for name in ("cases", "rejections")}
        )
        scored_df = declines.DeclineModel.train(scaled_counts_df).score(cases_df)
        means = dict(collect_tuples(scored_df.groupBy("WITHDRAW").avg("score")))
        assert (means[True] + means[False]) / 2 == pytest.approx(0.45, abs=0.01)
        score_gaps.append(means[True] - means[False])
    assert 0 < score_gaps[0] < 0.1
    assert all(0 <= step < 0.25 for step in np.diff(score_gaps))
    assert score_gaps[-2:] == pytest.approx([0.7, 0.7], abs=0.08)


@pytest.mark.parametrize("outcome, rate", [("SUCCESS", 0), ("REJECT", 1)])
def test_model_trained_on_single_class_predicts_that_class(
    spark, folder_of, outcome, rate
):
    fact_df = Dataset(spark, folder_of("sf0.001")).fact()
    cases_df = declines.cases(fact_df.withColumn("oper_result", lit(outcome)))
    scored_df = declines.DeclineModel.train(
        declines.aggregate_feature_counts(cases_df)
    ).score(cases_df)
    assert all(
        0 < abs(score - rate) < 0.01 for (score,) in collect_tuples(scored_df, "score")
    )


def test_reloaded_model_reproduces_scores_without_label_leakage(
    spark, folder_of, tmp_path
):
    def mask_holdout_label(row: dict) -> dict:
        return (
            row | {"oper_result": "REJECT"} if row["trans_id"] in holdout_ids else row
        )

    input_dir = folder_of("awkward")
    model_dir = str(tmp_path / "model")
    holdout_ids = set(run_sql(input_dir, HOLDOUT_SQL)["trans_id"].to_pylist())
    masked_rows = list(
        map(mask_holdout_label, read_rows(input_dir, "fact_transactions"))
    )
    masked_dir = write_tables(tmp_path / "tables", {"fact_transactions": masked_rows})
    models.decline_risk_model(spark, masked_dir, model_dir=model_dir)

    holdout_df = declines.cases(Dataset(spark, input_dir).fact()).filter(
        col("trans_id").isin(holdout_ids)
    )
    actual_df = declines.DeclineModel.load(spark, model_dir).score(holdout_df)
    expected_df = models.decline_risk_model(spark, input_dir)
    assert to_multiset(actual_df, "trans_id", "score") == to_multiset(
        expected_df, "trans_id", "score"
    )


@pytest.mark.parametrize("query", ["card_segments"])
def test_segments_are_compact_clusters_of_expected_features(query, result, data_dir):
    features_sql = """
        select rtrim(card_num, ' ') as card_num, ln(count(*)), avg(ln(1 + abs(amt)::double)),
            avg((hour(trans_date) < 6)::int), avg((oper_result is not distinct from 'REJECT')::int)
        from fact_transactions
        where card_num is not null and trans_date is not null and amt is not null
        group by 1 having count(*) >= 5
    """
    rows = sorted(collect_tuples(result))
    expected = sorted(collect_tuples(run_sql(data_dir, features_sql)))
    assert [row[:-1] for row in rows] == [pytest.approx(row) for row in expected]
    points, labels = np.array([row[1:-1] for row in rows]), np.array(
        [row[-1] for row in rows]
    )
    assert set(labels) <= set(range(5))
    if len(np.unique(points, axis=0)) >= 50:
        assert set(labels) == set(range(5))
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == labels).mean() >= 0.95
        assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()


def test_segments_are_independent_of_partitioning(spark, folder_of):
    fact_df = Dataset(spark, folder_of("sf0.001")).fact()
    expected_df = segments.segment(segments.card_behaviour(fact_df))
    actual_df = segments.segment(segments.card_behaviour(fact_df.repartition(5)))
    assert to_multiset(expected_df) == to_multiset(actual_df)


@pytest.mark.parametrize("query", ["transaction_anomaly_scores"])
def test_every_new_transaction_gets_a_finite_score(query, result, data_dir):
    new_transactions_sql = f"""
        with {TYPED_CTE}
        select trans_id, file_dt from typed anti join fact_transactions using (trans_id)
        where trans_id is not null qualify file_dt = min(file_dt) over (partition by trans_id)
    """
    assert to_multiset(result, "trans_id", "file_dt") == to_multiset(
        run_sql(data_dir, new_transactions_sql)
    )
    assert all(0 <= score < math.inf for score in result["score"].to_pylist())


def test_deviation_from_baseline_raises_only_the_matching_anomaly_score(spark):
    columns = "trans_id card_num trans_date amt terminal"
    history_rows = [
        (None, "A", feb(day, "13:00:00"), Decimal(90 + day), "home")
        for day in range(1, 21)
    ]
    new_rows = [
        ("usual", "A ", feb(26, "14:00:00"), Decimal(100), "home"),
        ("amount_surprise", "A", feb(26, "14:00:00"), Decimal(9000), "home"),
        ("hour_surprise", "A", feb(26, "03:00:00"), Decimal(100), "home"),
        ("place_surprise", "A", feb(26, "14:00:00"), Decimal(100), "away"),
        ("new card", "B", feb(26, "14:00:00"), Decimal(100), "away"),
        ("nothing known", None, None, None, None),
    ]
    cities_df = spark.sql(
        "values ('home', 'here'), ('away', 'there') as cities(terminal, city)"
    )
    baseline = anomalies.BehaviourBaseline.learn(
        make_df(spark, FACT_TRANSACTIONS, columns, *history_rows), cities_df
    )
    scored_rows = (
        baseline.score(make_df(spark, FACT_TRANSACTIONS, columns, *new_rows))
        .toArrow()
        .to_pylist()
    )
    flagged = {
        row["trans_id"]: [c for c in anomalies.ANOMALY_SCORE_COLUMNS if row[c] > 2]
        for row in scored_rows
    }
    assert flagged == {
        name: [name] if name in anomalies.ANOMALY_SCORE_COLUMNS else []
        for name, *_ in new_rows
    }


@pytest.mark.parametrize("query", ["client_name_matches"])
def test_name_matches_equal_brute_force_comparison(query, result, data_dir):
    clients_by_dob = defaultdict(list)
    matches = defaultdict(list)
    for row in read_rows(data_dir, "dim_clients"):
        if None not in map(
            row.get, ("client_id", "date_of_birth", "last_name", "first_name")
        ):
            name = f"{row['last_name']} {row['first_name']}".lower()
            clients_by_dob[row["date_of_birth"]].append(
                (row["client_id"], name, row["passport_num"])
            )
    for left, right in (
        pair for clients in clients_by_dob.values() for pair in combinations(clients, 2)
    ):
        distance = edit_distance(left[1], right[1])
        if left[0] != right[0] and distance <= 2:
            same_passport = left[2] is not None and left[2] == right[2]
            matches[tuple(sorted((left[0], right[0])))].append(
                (distance, same_passport)
            )
    assert to_multiset(result) == to_multiset(
        [
            (*ids, min(hits)[0], any(same for _, same in hits))
            for ids, hits in matches.items()
        ]
    )
