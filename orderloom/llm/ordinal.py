"""Cumulative-link regression (McCullagh, "Regression models for ordinal data", 1980).

All grades share one weight vector and are separated by ordered thresholds:
P(grade > grades[j]) = sigmoid(weights . x - thresholds[j]). With two grades this reduces to
logistic regression.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from orderloom.llm.features import SparseMatrix

# Maps a parameter vector to (loss, gradient).
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class OrdinalModel:
    """Ordinal regression model with ascending `grades` separated by ascending `thresholds`."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, features: SparseMatrix) -> np.ndarray:
        """Predict the probability of each grade for each row."""
        return -np.diff(
            _tail_probabilities(features.times(self.weights), self.thresholds), axis=1
        )

    def tail(self, probs: np.ndarray, grade: int) -> np.ndarray:
        """Return the probability of `grade` or higher for each row of `probs`."""
        return probs[:, self.grades >= grade].sum(axis=1).clip(0, 1)


def fit_ordinal(
    features: SparseMatrix,
    labels: np.ndarray,
    width: int,
    penalty: float,
    max_iter: int = 60,
) -> OrdinalModel:
    """Fit by maximum likelihood with an L2 penalty of `penalty` / 2 * ||weights||^2."""
    grades, grade_idx, counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    if len(grades) == 1:
        return OrdinalModel(grades, np.zeros(width), np.empty(0))
    row_idx = np.arange(len(labels))

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        # Thresholds after the first are parameterised as log gaps, which keeps them ordered.
        return np.cumsum(
            np.append(params[width], np.exp(params[width + 1 :].clip(max=30)))
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:width]
        thresholds = unpack_thresholds(params)
        tails = _tail_probabilities(features.times(weights), thresholds)
        p_at_least = tails[row_idx, grade_idx]
        p_above = tails[row_idx, grade_idx + 1]
        likelihood = np.maximum(p_at_least - p_above, 1e-300)
        lower = p_at_least * (1 - p_at_least) / likelihood
        upper = p_above * (1 - p_above) / likelihood
        weight_grad = (
            features.transposed_times(upper - lower, width) + penalty * weights
        )
        threshold_grad = (
            np.bincount(grade_idx, lower)[1:] - np.bincount(grade_idx, upper)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        loss = penalty / 2 * _dot(weights, weights) - np.log(likelihood).sum()
        return loss, np.append(weight_grad, gap_grad)

    cumulative_counts = np.cumsum(counts)[:-1]
    log_odds = np.log(cumulative_counts / (len(labels) - cumulative_counts))
    initial_params = np.concatenate(
        [np.zeros(width), log_odds[:1], np.log(np.diff(log_odds))]
    )
    fitted_params = _minimise(objective, initial_params, max_iter)
    return OrdinalModel(grades, fitted_params[:width], unpack_thresholds(fitted_params))


def _tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(label >= grade) for each grade, followed by a column of zeros."""
    margins = scores[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]])
    return np.exp(-np.logaddexp(0, -margins))


def _minimise(objective: Objective, params: np.ndarray, max_iter: int) -> np.ndarray:
    """Minimise `objective` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque = deque(maxlen=10)
    for _ in range(max_iter):
        step = -_times_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * _dot(
            gradient, step
        ):
            step /= 2
        grad_diff = trial[1] - gradient
        improvement = loss - trial[0]
        params, (loss, gradient) = params + step, trial
        if improvement <= 1e-6 * loss:
            break
        if _dot(step, grad_diff) > 0:
            history.append((step, grad_diff))
    return params


def _times_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, _dot(gradient, gradient) ** 0.5)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - _dot(grad_diff, direction) / _dot(step, grad_diff)
        ) * step
    return direction


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    # Avoid `@`: it starts threads for each small product, which is slow under CPU contention.
    return np.einsum("i,i", a, b)
