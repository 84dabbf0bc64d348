"""Behavioural segmentation of cards, for setting fraud limits per segment."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    hour,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from cardsentry.functions.text import card_key
from cardsentry.schemas import REJECT
from cardsentry.session import task_count
from cardsentry.storage.scratch import materialize_with_metric

FEATURE_COLUMNS = ("log_count", "mean_log_amt", "night_share", "reject_share")
NIGHT_END_HOUR = 6

# Features with a standard deviation below this are treated as constant.
MIN_STDDEV = 1e-9


def card_behaviour(fact: DataFrame, min_transactions: int = 5) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` for each card with at least ``min_transactions`` transactions."""
    # Decimal sums are order-independent, so a rerun produces identical features.
    log_amount = log1p(F.abs("amt")).cast("decimal(14,12)")
    return (
        fact.dropna(subset=["card_num", "trans_date", "amt"])
        .groupBy(card_key())
        .agg(
            count("*").alias("uses"),
            F.sum(log_amount).cast("double").alias("mean_log_amt"),
            count_if(hour("trans_date") < NIGHT_END_HOUR).alias("night_share"),
            count_if(col("oper_result") == REJECT).alias("reject_share"),
        )
        .filter(col("uses") >= min_transactions)
        .select(
            "card_num",
            log("uses").alias("log_count"),
            *((col(name) / col("uses")).alias(name) for name in FEATURE_COLUMNS[1:]),
        )
    )


def segment(features: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Assign each card a ``segment`` using k-means on the standardised features."""
    moments = struct(*(array(avg(c), stddev_pop(c)).alias(c) for c in FEATURE_COLUMNS))
    cards, stats = materialize_with_metric(features, moments)
    if stats[0][0] is None:
        return cards.withColumn("segment", lit(0))
    scaled = array(*(_standardise(name, *stats[name]) for name in FEATURE_COLUMNS))
    # K-means initialisation depends on partitioning and row order, so make both deterministic.
    train_df = (
        cards.repartition(task_count(cards.sparkSession), "card_num")
        .sortWithinPartitions("card_num")
        .withColumn("features", array_to_vector(scaled))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(train_df)
    return model.transform(cards.withColumn("features", array_to_vector(scaled))).drop(
        "features"
    )


def _standardise(name: str, mean: float, stddev: float) -> Column:
    if stddev < MIN_STDDEV:
        return lit(0.0)
    # Round off order-dependent floating-point error so that it cannot affect the clustering.
    mean, stddev = (float(f"{value:.9g}") for value in (mean, stddev))
    return (col(name) - mean) / stddev
