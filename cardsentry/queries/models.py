"""Models trained on the transaction history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsentry.analytics import anomalies, declines, segments
from cardsentry.functions.times import time_literal
from cardsentry.operators import facts
from cardsentry.queries.dataset import Dataset
from cardsentry.storage.scratch import materialize, new_scratch_path

# Start of the last week of data in the warehouse.
HOLDOUT_START = datetime(2024, 2, 19)


def decline_risk_model(
    spark: SparkSession,
    data_dir: str,
    holdout_start: datetime = HOLDOUT_START,
    model_dir: str = "",
) -> DataFrame:
    """Train on transactions before ``holdout_start`` and predict decline probability for the rest.

    High-scoring approvals and low-scoring declines are candidates for review. The model is saved
    to ``model_dir``, which must not already exist, or to a scratch directory by default. Reload it
    with ``DeclineModel.load`` to score later batches without retraining.
    """
    examples_df = materialize(declines.cases(Dataset(spark, data_dir).fact()))
    is_train = col("started") < time_literal(holdout_start)
    model = declines.DeclineModel.train(
        declines.aggregate_feature_counts(examples_df.filter(is_train))
    )
    model.save(spark, model_dir or new_scratch_path(spark, "decline-model"))
    return model.score(examples_df.filter(~is_train)).select(
        "trans_id", "rejected", "score"
    )


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards with at least five transactions into five behavioural segments.

    Usage, amount, night-time activity and decline features are weighted equally. A card's segment
    is a better baseline for comparison than the full card population.
    """
    return segments.segment(segments.card_behaviour(Dataset(spark, data_dir).fact()))


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new transaction by its deviation from the card's historical baseline.

    This detects misuse of a valid card, which neither fraud rule covers. The score is the sum of
    amount, hour and city components, which show what was anomalous.
    """
    data = Dataset(spark, data_dir)
    baseline = anomalies.BehaviourBaseline.learn(data.fact(), data.terminal_cities())
    incoming_df = materialize(data.typed_transactions())
    return baseline.score(facts.first_deliveries(incoming_df, data.fact()))
