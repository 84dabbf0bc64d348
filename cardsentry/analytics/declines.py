"""A model of transaction rejection probability, used to identify unexpected outcomes."""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    hour,
    lit,
    struct,
    upper,
)

from cardsentry.operators.frames import union_all
from cardsentry.schemas import AMOUNT_LIMIT, REJECT
from cardsentry.storage import paths
from cardsentry.storage.scratch import materialize_with_metric

# Payments are the reference category; each of these types gets an indicator feature.
OPERATION_TYPES = ("WITHDRAW", "DEPOSIT")

# Linear spline knots for amounts scaled by asinh, a sign-preserving log-like transform.
AMOUNT_KNOTS = (0, 5, 7, 9, 11)
STEPS_PER_UNIT = 8
# Divisor that brings scaled amounts to roughly the same range as the other features.
AMOUNT_SPREAD = 8
HOURS_PER_BAND = 6

# Prior on the amount coefficient: larger amounts are slightly more likely to be rejected.
PRIOR_AMOUNT_WEIGHT = 0.4
# Regularization towards the prior decays to its minimum as the effective sample size grows.
PRIOR_EVIDENCE, LEAST_PENALTY = 250, 0.002

WEIGHTS_FILE = "weights.json"
# Scores are bounded away from 0 and 1 by this margin.
SCORE_MARGIN = 1e-6


def cases(transactions: DataFrame) -> DataFrame:
    """Build one example per timestamped transaction ID: ``started``, features and the ``rejected`` label."""
    oper_type = upper("oper_type")
    return (
        transactions.filter(col("trans_id").isNotNull())
        .groupBy("trans_id")
        .agg(
            F.min("trans_date").alias("started"),
            F.max(col("oper_result").eqNullSafe(REJECT)).alias("rejected"),
            asinh(F.max("amt")).alias("scaled_amt"),
            floor(hour(F.min("trans_date")) / HOURS_PER_BAND).alias("band"),
            *(F.max(oper_type == name).alias(name) for name in OPERATION_TYPES),
        )
        .filter(col("started").isNotNull())
    )


def aggregate_feature_counts(history: DataFrame) -> DataFrame:
    """Count ``cases`` and ``rejections`` per feature combination, giving at most a few thousand rows.

    Training on these counts scans the history once rather than on every optimizer iteration.
    """
    binned_amt = F.round(col("scaled_amt") * STEPS_PER_UNIT) / STEPS_PER_UNIT
    return history.groupBy(
        binned_amt.alias("scaled_amt"), "band", *OPERATION_TYPES
    ).agg(count("*").alias("cases"), count_if("rejected").alias("rejections"))


def _features() -> list[Column]:
    """Build the feature columns. The first is the signed amount, with nulls imputed as its lower bound."""
    amount = col("scaled_amt")
    features = [
        coalesce(amount, lit(-math.asinh(AMOUNT_LIMIT))) / AMOUNT_SPREAD,
        *(
            greatest(F.abs(amount) - knot, lit(0.0)) / AMOUNT_SPREAD
            for knot in AMOUNT_KNOTS
        ),
        amount.isNull(),
        *(col("band") == band for band in range(24 // HOURS_PER_BAND - 1)),
        *map(col, OPERATION_TYPES),
    ]
    return [coalesce(feature.cast("double"), lit(0.0)) for feature in features]


@dataclass(frozen=True)
class DeclineModel:
    """Logistic regression on amount, time of day and operation type. Scoring never uses the label."""

    weights: list[float]
    intercept: float

    @classmethod
    def train(cls, counts: DataFrame) -> DeclineModel:
        """Fit on ``aggregate_feature_counts`` output, in a single partition for deterministic results.

        The fewer minority-class examples, the closer the model stays to ranking by amount alone.
        """
        # A pseudo-count of 0.5 per class keeps the fit finite if the history is empty or lacks a class.
        prior = counts.sparkSession.sql(
            "select 1 as cases, 0.5d as rejections, 0d as scaled_amt"
        )
        sorted_counts = (
            union_all([counts, prior])
            .repartition(1)
            .sortWithinPartitions(counts.columns)
        )
        totals = struct(F.sum("cases"), F.sum("rejections"))
        materialized, (num_cases, num_rejections) = materialize_with_metric(
            sorted_counts, totals
        )
        effective_sample_size = num_rejections * (1 - num_rejections / num_cases)
        # Normalize the sample weights: the optimizer initializes from them and diverges if they are large.
        examples = materialized.select(
            array_to_vector(array(*_features())).alias("features"),
            (PRIOR_AMOUNT_WEIGHT * _features()[0]).alias("offset"),
            (col("rejections") / col("cases")).alias("label"),
            (col("cases") / num_cases).alias("weight"),
        )
        model = GeneralizedLinearRegression(
            family="binomial",
            weightCol="weight",
            offsetCol="offset",
            regParam=LEAST_PENALTY + PRIOR_EVIDENCE / effective_sample_size,
            tol=1e-3,
        ).fit(examples)
        amount_coef, *other_coefs = model.coefficients.toArray().tolist()
        return cls([PRIOR_AMOUNT_WEIGHT + amount_coef, *other_coefs], model.intercept)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DeclineModel:
        """Load a model written by ``save``."""
        return cls(**json.loads(paths.read_text(spark, f"{folder}/{WEIGHTS_FILE}")))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a folder that does not already contain one."""
        paths.create_text_atomically(
            spark, f"{folder}/{WEIGHTS_FILE}", json.dumps(asdict(self))
        )

    def score(self, examples: DataFrame) -> DataFrame:
        """Add ``score``, the rejection probability, using column expressions rather than ML vectors."""
        terms = (
            weight * value
            for weight, value in zip(self.weights, _features(), strict=True)
        )
        probability = 1 / (1 + exp(-sum(terms, self.intercept)))
        return examples.withColumn(
            "score", SCORE_MARGIN + (1 - 2 * SCORE_MARGIN) * probability
        )
