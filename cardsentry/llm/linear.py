"""Deterministic training of linear models on a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

CURVATURE_PAIRS = 10
TOLERANCE = 1e-7


@dataclass(frozen=True)
class SparseMatrix:
    """Sparse matrix in coordinate (COO) format, supporting ``@`` and ``T`` like a NumPy array."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @property
    def T(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def __matmul__(self, other: np.ndarray) -> np.ndarray:
        if other.ndim == 2:
            return np.column_stack(
                [self @ column for column in np.ascontiguousarray(other.T)]
            )
        sums = np.bincount(self.rows, self.values * other[self.columns], self.shape[0])
        return sums.astype(float, copy=False)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression on 0/1 labels and return its weights and bias."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ params[1:] + params[0]
        loss = sample_weights @ (np.logaddexp(0, logits) - labels * logits)
        errors = sample_weights * (sigmoid(logits) - labels)
        return loss, np.append(errors.sum(), features.T @ errors)

    solution = minimize(objective, np.zeros(1 + features.shape[1]), penalty)
    return solution[1:], float(solution[0])


def fit_softmax(
    features: SparseMatrix, targets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a multinomial logistic regression on one-hot ``targets``; return weights and biases."""
    shape = 1 + features.shape[1], targets.shape[1]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefficients = params.reshape(shape)
        log_probs = log_softmax(features @ coefficients[1:] + coefficients[0])
        errors = np.exp(log_probs) - targets
        gradient = np.vstack([errors.sum(axis=0), features.T @ errors])
        return -(targets * log_probs).sum(), gradient.ravel()

    solution = minimize(
        objective, np.zeros(shape).ravel(), penalty, max_steps=100
    ).reshape(shape)
    return solution[1:], solution[0]


def calibrate(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a logit scale (inverse temperature) and a last-class bias shift on held-out data."""
    is_last = np.eye(targets.shape[1])[-1]
    # Smooth the labels to avoid overconfidence, as in Platt scaling.
    smoothing = 1 / (targets @ targets.sum(axis=0) + 2)[:, None]
    targets = (1 - smoothing) * targets + smoothing / targets.shape[1]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = log_softmax(params[0] * logits + params[1] * is_last)
        errors = np.exp(log_probs) - targets
        gradient = np.array([(errors * logits).sum(), errors[:, -1].sum()])
        return -(targets * log_probs).sum(), gradient

    scale, shift = minimize(objective, np.array([1.0, 0.0]), penalty=1.0)
    return scale, shift * is_last


def minimize(
    objective: Objective,
    initial_params: np.ndarray,
    penalty: float,
    max_steps: int = 400,
) -> np.ndarray:
    """Minimize an L2-regularized convex loss using L-BFGS.

    ``objective`` returns the loss and its gradient. The regularization term is ``penalty / 2``
    times the squared distance from ``initial_params``.
    """

    def regularized_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        (loss, gradient), delta = objective(params), params - initial_params
        return loss + penalty / 2 * delta @ delta, gradient + penalty * delta

    params, history = initial_params, deque(maxlen=CURVATURE_PAIRS)
    loss, gradient = regularized_loss(params)
    for _ in range(max_steps):
        step = _quasi_newton_step(gradient, history)
        if -(gradient @ step) <= TOLERANCE * max(loss, 1):
            break
        while (trial := regularized_loss(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step = step / 2
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        params, (loss, gradient) = params + step, trial
    return params


def _quasi_newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction = (
            direction
            + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
