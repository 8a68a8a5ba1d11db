"""Cumulative-link ordinal regression (McCullagh, 1980) on a sparse matrix of bounded size.

All grades share one linear score ``x @ w``: P(grade > k) = sigmoid(score - threshold[k]), with
increasing thresholds.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 300


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> "Sparse":
        """Return the transpose."""
        return Sparse(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_link(
    features: Sparse, grades: np.ndarray, sample_weight: np.ndarray, penalty: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with a ridge ``penalty`` for each weight.

    ``grades`` must contain each of 0, 1, ... at least once. ``sample_weight`` weights the examples.
    """
    num_features = features.shape[1]
    num_thresholds = int(grades.max())

    def unpack_parameters(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Thresholds after the first are parameterised as log increments to keep them increasing.
        increments = np.append(
            parameters[num_features], np.exp(parameters[num_features + 1 :])
        )
        return parameters[:num_features], np.cumsum(increments)

    def compute_loss_and_grad(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_parameters(parameters)
        scores = features.times(weights)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        p_at_least = sigmoid(scores - cutpoints[grades])
        p_above = sigmoid(scores - cutpoints[grades + 1])
        likelihood = np.maximum(p_at_least - p_above, 1e-12)
        lower_term, upper_term = (
            sample_weight * p * (1 - p) / likelihood for p in (p_at_least, p_above)
        )
        threshold_grad = (
            np.bincount(grades, lower_term)[1:] - np.bincount(grades, upper_term)[:-1]
        )
        increment_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        weight_grad = (
            features.transposed().times(upper_term - lower_term) + penalty * weights
        )
        loss = penalty @ weights**2 / 2 - sample_weight @ np.log(likelihood)
        return loss, np.append(weight_grad, increment_grad)

    return unpack_parameters(
        _minimise_lbfgs(compute_loss_and_grad, np.zeros(num_features + num_thresholds))
    )


def _minimise_lbfgs(objective: Callable, parameters: np.ndarray) -> np.ndarray:
    """Minimise ``objective`` using limited-memory BFGS with a backtracking line search."""
    (loss, grad), history = objective(parameters), deque(maxlen=10)
    for _ in range(_MAX_ITERATIONS):
        direction, alphas = -grad, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction *= step @ grad_delta / (grad_delta @ grad_delta)
        for step, grad_delta in history:
            direction += (
                alphas.pop() - grad_delta @ direction / (step @ grad_delta)
            ) * step

        direction /= max(1, np.abs(direction).max())
        for halvings in range(40):
            step = direction / 2**halvings
            new_loss, new_grad = objective(parameters + step)
            if new_loss <= loss + 1e-4 * (grad @ step):
                break
        if loss - new_loss <= 1e-7 * loss:
            break
        if step @ (new_grad - grad) > 0:
            history.append((step, new_grad - grad))
        parameters = parameters + step
        loss = new_loss
        grad = new_grad
    return parameters
