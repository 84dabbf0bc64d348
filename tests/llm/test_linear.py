"""Tests that linear model fits recover the parameters used to generate the training data."""

from __future__ import annotations

import numpy as np
import pytest

from cardsentry.llm import linear

WEIGHTS = np.array([[2.0, 0.0, -2.0], [-1.0, 1.5, -0.5], [0.0, 0.0, 0.0]])


@pytest.fixture
def draw():
    return np.random.default_rng(0)


@pytest.fixture
def features(draw):
    dense = draw.normal(size=(20_000, 3)) * (draw.random((20_000, 3)) < 0.6)
    return linear.SparseMatrix(*dense.nonzero(), dense[dense != 0], dense.shape)


def sample_one_hot_labels(draw, logits: np.ndarray) -> np.ndarray:
    return draw.multinomial(1, np.exp(linear.log_softmax(logits))).astype(float)


def test_weighted_logistic_regression_corrects_sampling_bias(draw, features):
    labels = draw.random(features.shape[0]) < linear.sigmoid(
        features @ WEIGHTS[:, 0] - 1
    )
    sample_weights = np.where(labels, 1, 4 * (draw.random(len(labels)) < 0.25))
    weights, bias = linear.fit_logistic(
        features, labels.astype(float), sample_weights, penalty=0.1
    )
    assert [*weights, bias] == pytest.approx([2, -1, 0, -1], abs=0.15)


def test_multinomial_regression_recovers_weights(draw, features):
    weights, biases = linear.fit_softmax(
        features, sample_one_hot_labels(draw, features @ WEIGHTS), 0.1
    )
    assert weights == pytest.approx(WEIGHTS, abs=0.1)
    assert biases == pytest.approx([0, 0, 0], abs=0.1)


def test_calibration_corrects_overconfidence_and_last_class_bias(draw, features):
    logits = features @ WEIGHTS
    scale, shifts = linear.calibrate(
        2 * (logits - [0, 0, 1]), sample_one_hot_labels(draw, logits)
    )
    assert [scale, *shifts] == pytest.approx([0.5, 0, 0, 1], abs=0.05)
