"""A toxicity classifier on character n-grams with naive Bayes scaling (Wang and Manning, 2012).

Features are within-word character 3- to 5-grams, hashed into buckets. Each feature value is a
log-scaled density, so one repeated word cannot dominate the score. Features are scaled by their
toxic-to-clean log-count ratio and used to fit a logistic regression.
Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast

from cardsentry.llm.batches import iter_text_slices
from cardsentry.llm.labels import clean_labels, stratified_sample
from cardsentry.llm.linear import SparseMatrix, fit_logistic, sigmoid
from cardsentry.session import task_count
from cardsentry.storage.scratch import materialize

MAX_NGRAM_LENGTH = 5
BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
CHARS_PER_STEP = 1 << 19

# Density is per 1,000 characters. The length is padded so one n-gram cannot dominate a short text.
DENSITY_CHARS, ADDED_CHARS = 1000, 200
SMOOTHING_COUNT = 4.0
# Counts are summed in fixed point so the totals do not depend on task order.
COUNT_UNIT = 1024


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over selected n-gram ``buckets``. ``weights`` include naive Bayes scaling."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Empty text uses only the bias."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            column_lookup = _build_column_lookup(self.buckets)
            margins = [
                _extract_features(chunk, column_lookup) @ self.weights
                for chunk in iter_text_slices(texts)
            ]
            return pa.array(sigmoid(np.concatenate(margins) + self.bias))

        return toxicity(text)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 8_000,
    max_features: int = 1024,
    penalty: float = 0.1,
) -> ToxicityModel:
    """Train a model on the documents that have a ``label`` in ``labels``: 1 toxic, 0 clean.

    Samples at most ``max_per_label`` documents per class and weights them to restore the class
    distribution. N-grams are counted on the executors, and only the ``max_features`` most
    discriminative buckets are fitted in memory. Null, conflicting and unmatched labels are ignored,
    and labelled documents are deduplicated by id. With no toxic examples, the model classifies
    nothing as toxic.
    """
    examples = _sample_training_examples(docs, labels, max_per_label)
    buckets, log_ratios = _select_top_buckets(examples, max_features)
    schema = (
        "doc_id long, label int, of_label long, columns array<int>, values array<float>"
    )
    table = (
        examples.mapInArrow(partial(_feature_rows, buckets), schema)
        .toArrow()
        .sort_by("doc_id")
    )
    targets = table["label"].to_numpy()
    if not targets.any():
        return ToxicityModel(
            buckets, np.zeros(len(buckets)), -float(np.log(len(table) + 2))
        )

    row_indices = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["columns"])
    )
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    features = SparseMatrix(
        row_indices, columns, values * log_ratios[columns], (len(table), len(buckets))
    )
    sample_weights = table["of_label"].to_numpy() / np.bincount(targets)[targets]
    weights, bias = fit_logistic(
        features, targets, sample_weights / sample_weights.mean(), penalty
    )
    return ToxicityModel(buckets, weights * log_ratios, bias)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` per row, including duplicates. Equal texts score equally."""
    return docs.select("doc_id", model.score("text").alias("score"))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Draw a stratified sample, broadcasting its ids so only the sampled texts are shuffled."""
    matched_labels = materialize(
        clean_labels(labels).join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = broadcast(stratified_sample(matched_labels, max_per_label))
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    deduplicated = texts.groupBy("doc_id", "label", "of_label").agg(
        F.max("text").alias("text")
    )
    return materialize(
        deduplicated.repartition(task_count(docs.sparkSession), "doc_id")
    )


def _select_top_buckets(
    examples: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top buckets by likelihood-ratio statistic, and their log-count ratios."""
    counts = (
        examples.mapInArrow(_count_ngrams, "bucket long, clean long, toxic long")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .toArrow()
        .sort_by("bucket")
    )
    observed = (
        np.array([counts["clean"].to_numpy(), counts["toxic"].to_numpy()]) / COUNT_UNIT
    )
    priors = (observed.sum(axis=1, keepdims=True) + 1) / (observed.sum() + 2)
    rates = observed / priors + SMOOTHING_COUNT
    llr_scores = (priors * rates * np.log(rates / (priors * rates).sum(axis=0))).sum(
        axis=0
    )
    top_indices = np.sort(np.argsort(-llr_scores, kind="stable")[:limit])
    return (
        counts["bucket"].to_numpy()[top_indices],
        np.log(rates[1] / rates[0])[top_indices],
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum feature values by bucket and label within one partition."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch, features in _with_features(batches, np.arange(BUCKETS)):
        increments = np.rint(features.values * COUNT_UNIT).astype(np.int64)
        np.add.at(
            counts,
            (batch["label"].to_numpy()[features.rows], features.columns),
            increments,
        )
    nonzero = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"bucket": nonzero, "clean": counts[0, nonzero], "toxic": counts[1, nonzero]}
    )


def _feature_rows(
    buckets: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, features in _with_features(batches, buckets):
        offsets = np.searchsorted(features.rows, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        columns = pa.ListArray.from_arrays(offsets, features.columns.astype(np.int32))
        values = pa.ListArray.from_arrays(offsets, features.values.astype(np.float32))
        yield batch.append_column("columns", columns).append_column("values", values)


def _with_features(
    batches: Iterator[pa.RecordBatch], buckets: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, SparseMatrix]]:
    """Yield small batch slices without the ``text`` column, each with its feature matrix."""
    column_lookup = _build_column_lookup(buckets)
    for batch in batches:
        remaining = batch.drop_columns("text")
        for texts in iter_text_slices(batch["text"]):
            yield remaining[: len(texts)], _extract_features(texts, column_lookup)
            remaining = remaining[len(texts) :]


def _build_column_lookup(buckets: np.ndarray) -> np.ndarray:
    """Map every hash bucket to its index in ``buckets``, or to -1 if it is not selected."""
    column_lookup = np.full(BUCKETS, -1, np.int32)
    column_lookup[buckets] = np.arange(len(buckets))
    return column_lookup


def _extract_features(texts: pa.Array, column_lookup: np.ndarray) -> SparseMatrix:
    flat_indices = []
    for rows, buckets in _ngrams(texts.to_pylist()):
        columns = column_lookup.take(buckets)
        selected = np.flatnonzero(columns >= 0)
        flat_indices.append(rows[selected] * BUCKETS + columns[selected])
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(unique_indices, BUCKETS)
    densities = (
        counts * DENSITY_CHARS / (pc.utf8_length(texts).to_numpy()[rows] + ADDED_CHARS)
    )
    return SparseMatrix(rows, columns, np.log1p(densities), (len(texts), BUCKETS))


def _ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash bucket of each n-gram, in chunks of bounded size.

    Case is ignored. Non-alphanumeric ASCII characters separate words and may appear only at the
    start or end of an n-gram.
    """
    padded = [f" {text.lower()} " for text in texts]
    joined = "".join(padded)
    offsets = np.cumsum([0, *map(len, padded)])
    is_separator = np.array([not chr(code).isalnum() for code in range(128)] + [False])
    for start in range(0, len(joined), CHARS_PER_STEP):
        lengths = np.diff(offsets.clip(start, start + CHARS_PER_STEP))
        text_indices = np.repeat(np.arange(len(texts)), lengths)
        count = len(text_indices)
        read_length = len(text_indices) + MAX_NGRAM_LENGTH
        codes = np.frombuffer(
            joined[start : start + read_length].ljust(read_length).encode("utf-32-le"),
            "<u4",
        )
        is_word_char = ~is_separator.take(codes, mode="clip")
        codes = np.where(is_word_char, codes, np.uint32(ord(" ")))
        hashes = (
            codes[:count] * HASH_MULTIPLIER + codes[1 : count + 1]
        ) * HASH_MULTIPLIER
        is_valid = np.ones(count, bool)
        for last_pos in range(2, MAX_NGRAM_LENGTH):
            hashes = (hashes + codes[last_pos : count + last_pos]) * HASH_MULTIPLIER
            is_valid &= is_word_char[last_pos - 1 : count + last_pos - 1]
            yield text_indices[is_valid], hashes[is_valid] >> (32 - BUCKET_BITS)
