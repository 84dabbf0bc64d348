"""A quality classifier trained on pairwise document preferences (Bradley and Terry, 1952).

A document's raw score (``merit``) is linear in its features, and it is preferred to another with
probability ``sigmoid(raw score difference)``. Pairwise preferences do not identify an intercept,
so the decision threshold is set at a quantile of the raw scores of the whole corpus.
"""

from __future__ import annotations

import math
import operator
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    asinh,
    col,
    count_if,
    exp,
    floor,
    lit,
    struct,
    zip_with,
)

from cardsentry.llm.batches import to_list_array, to_matrix, iter_texts
from cardsentry.llm.frames import bounded_sample
from cardsentry.llm.labels import clean_labels, stratified_sample
from cardsentry.llm.linear import minimize, sigmoid
from cardsentry.operators.joins import skew_join
from cardsentry.storage.scratch import materialize, materialize_with_count

# The score of a document exactly at the decision threshold.
PASSING_SCORE = 0.7

BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#*$%&|<>=+~^_\\{}[]",
    b"\n",
    bytes(range(128, 256)),
)
SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 24
FEATURE_COUNT = 2 * (len(BYTE_CLASSES) + 6) + 2

# Quantiles are computed from an exact histogram of asinh(raw score) with a few thousand bins.
BINS_PER_UNIT = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits for in-memory training, and the L2 penalty added to the mean loss."""

    max_per_label: int = 20_000
    max_pairs: int = 100_000
    penalty: float = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per feature; ``threshold`` is the minimum passing raw score."""

    weights: tuple[float, ...]
    threshold: float = 0.0

    def merit(self, features: Column) -> Column:
        terms = zip_with(
            features, lit(list(self.weights)), lambda x, weight: x * weight
        )
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    def score(self, features: Column) -> Column:
        """Map the raw score to a preference probability, ``PASSING_SCORE`` at the threshold."""
        odds_against = exp(self.threshold - self.merit(features)) * (
            1 / PASSING_SCORE - 1
        )
        return 1 / (1 + odds_against)


def text_features(text: Column | str) -> Column:
    """Extract language-agnostic character, word length and repetition features of the full text."""

    @arrow_udf("array<float>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return to_list_array(
            [_extract_features(text.encode()) for text in iter_texts(texts)], np.float32
        )

    return features_udf(text)


def fit_from_preferences(
    pairs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a model on a sample of ``pairs``, where text ``better`` is preferred to text ``worse``."""
    text_cols = ["better", "worse"]
    featurized, pair_count = materialize_with_count(
        pairs.select(*(text_features(c).alias(c) for c in text_cols))
    )
    sample = bounded_sample(
        featurized, text_cols, training.max_pairs, pair_count
    ).toArrow()
    better, worse = (to_matrix(sample[c], FEATURE_COUNT) for c in text_cols)
    return _fit_pairwise(better - worse, training.penalty)


def fit_from_labels(
    labelled: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a model on the ``features`` of random positive (``label`` 1) and negative (0) pairs."""
    sample = (
        stratified_sample(labelled, training.max_per_label).toArrow().sort_by("doc_id")
    )
    features = to_matrix(sample["features"], FEATURE_COUNT)
    labels = sample["label"].to_numpy()
    positives = features[labels == 1]
    negatives = features[labels == 0]
    n_pairs = min(training.max_pairs, len(positives) * len(negatives))
    rng = np.random.default_rng(0)
    return _fit_pairwise(
        rng.choice(positives, n_pairs) - rng.choice(negatives, n_pairs),
        training.penalty,
    )


def raw_score_quantile(
    raw_scores: DataFrame, labelled: DataFrame, quantile: float | None = None
) -> float:
    """Return the given quantile of the ``merit`` column of ``raw_scores``, as closely as ties allow.

    If ``quantile`` is None, return the threshold that misclassifies the fewest ``labelled`` rows.
    Ties are broken in favour of rejecting nothing, then by the widest score gap in the corpus.
    """
    label = col("label")
    bin_ = floor(asinh("merit") * BINS_PER_UNIT).alias("bin")
    histogram = (
        raw_scores.unionByName(labelled, allowMissingColumns=True)
        .groupBy(bin_)
        .agg(
            *(
                count_if(condition)
                for condition in (label.isNull(), label == 0, label == 1)
            )
        )
    )
    bins, *bin_counts = (
        column.to_numpy() for column in histogram.toArrow().sort_by("bin").columns
    )
    if not len(bins):
        return 0.0
    lower_edges = np.sinh(bins / BINS_PER_UNIT)
    upper_edges = np.sinh((bins + 1) / BINS_PER_UNIT)
    thresholds = np.r_[
        lower_edges[0] - 1,
        (upper_edges[:-1] + lower_edges[1:]) / 2,
        upper_edges[-1] + 1,
    ]
    cum_docs, cum_negatives, cum_positives = (
        np.r_[0, np.cumsum(counts)] for counts in bin_counts
    )
    if quantile is not None:
        return float(thresholds[np.abs(cum_docs - quantile * cum_docs[-1]).argmin()])
    gaps = np.r_[np.inf, lower_edges[1:] - upper_edges[:-1], -np.inf]
    return float(thresholds[np.lexsort((-gaps, cum_positives - cum_negatives))[0]])


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row of ``docs``; ``PASSING_SCORE`` or higher passes.

    ``labels`` has a ``doc_id`` and a ``label``, 1 for good and 0 for bad. ``reject_share`` is the
    threshold quantile; see ``raw_score_quantile`` for its default. The texts are read once.

    A score depends only on the text, so ties and duplicate rows pass or fail together. Null texts
    are scored as empty. Null, conflicting and unmatched labels are ignored. Unless both classes are
    present, all documents get the same score, and they pass unless all labels are bad.
    """
    return _with_scores(docs, [], labels, reject_share, training)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``score_documents``, preserving all columns."""
    scored = _with_scores(
        docs, [struct("*").alias("document")], labels, reject_share, training
    )
    return scored.filter(col("score") >= PASSING_SCORE).select("document.*")


def _with_scores(
    docs: DataFrame,
    passthrough_cols: Sequence[Column],
    labels: DataFrame,
    reject_share: float | None,
    training: TrainingConfig,
) -> DataFrame:
    featurized = materialize(
        docs.select(
            "doc_id", *passthrough_cols, text_features("text").alias("features")
        )
    )
    features = featurized.select("doc_id", "features")
    labelled = materialize(skew_join(features, clean_labels(labels), ["doc_id"]))
    ranker = fit_from_labels(labelled, training)
    raw_score = ranker.merit(col("features")).alias("merit")
    threshold = raw_score_quantile(
        features.select(raw_score), labelled.select(raw_score, "label"), reject_share
    )
    score = QualityModel(ranker.weights, threshold).score(col("features"))
    return featurized.withColumn("score", score).drop("features")


def _fit_pairwise(feature_diffs: np.ndarray, penalty: float) -> QualityModel:
    """Minimise the mean logistic loss on feature differences (preferred minus non-preferred)."""
    if not len(feature_diffs):
        return QualityModel((0.0,) * FEATURE_COUNT)
    scale = np.sqrt(np.square(feature_diffs, dtype=float).mean(axis=0)) + 1e-2
    scaled = feature_diffs / scale

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = scaled @ weights
        return np.logaddexp(0, -margins).mean(), -(sigmoid(-margins) @ scaled) / len(
            margins
        )

    weights = minimize(objective, np.zeros(FEATURE_COUNT), penalty) / scale
    return QualityModel(tuple(weights.tolist()))


def _extract_features(text: bytes) -> np.ndarray:
    """Return byte and word ratios, their square roots, log word count and log mean word length.

    The square roots help separate small ratios from zero.
    """
    words = text.split()
    if not words:
        return np.zeros(FEATURE_COUNT)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = text.split(b"\n")
    trigram_hashes = set(map(hash, zip(words, words[1:], words[2:])))
    byte_counts = [
        len(text) - len(text.translate(None, byte_class)) for byte_class in BYTE_CLASSES
    ]
    byte_counts.append(sum(map(len, lines)) - sum(map(len, set(lines))))
    word_counts = [
        np.count_nonzero(lengths <= SHORT_WORD_BYTES),
        np.count_nonzero(lengths >= LONG_WORD_BYTES),
        len(words) - len(set(words)),
        sum(map(operator.eq, words, words[1:])),
        max(len(words) - 2, 0) - len(trigram_hashes),
    ]
    ratios = [n / len(text) for n in byte_counts] + [
        n / len(words) for n in word_counts
    ]
    log_sizes = math.log(len(words)), math.log(lengths.sum() / len(words))
    return np.array([*ratios, *map(math.sqrt, ratios), *log_sizes])
