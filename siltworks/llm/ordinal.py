"""Cumulative-link ordinal regression on sparse binary features.

A row's score, the sum of its feature weights, is compared with ordered thresholds:
P(label > k) = sigmoid(score - threshold[k]). See McCullagh, "Regression Models for Ordinal Data" (1980).
"""

from collections import deque
from collections.abc import Callable

import numpy as np

from siltworks.functions.arrays import offsets_to_segment_ids

MAX_ITERATIONS = 300
LBFGS_HISTORY_SIZE = 10


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_ordinal(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with an L2 term of `penalty * ||weights||^2 / 2`.

    `features` and `offsets` form a ragged array of each row's feature indices. `labels` are zero-based,
    must cover at least two classes, and every class must occur.
    """
    row_ids = offsets_to_segment_ids(offsets)
    n_thresholds = labels.max()

    def unpack_thresholds(parameters: np.ndarray) -> np.ndarray:
        # Fit the gaps in log space to keep the thresholds ordered.
        return np.cumsum(
            np.append(parameters[n_features], np.exp(parameters[n_features + 1 :]))
        )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:n_features]
        cutpoints = np.concatenate([[-np.inf], unpack_thresholds(parameters), [np.inf]])
        scores = np.bincount(row_ids, weights[features], len(labels))
        lower = cutpoints[labels] - scores
        upper = cutpoints[labels + 1] - scores
        gap = np.diff(cutpoints)[labels]
        losses = (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(-np.expm1(-gap))
        )
        gap_term = np.exp(-gap) / -np.expm1(-gap)
        grad_lower = sigmoid(lower) + gap_term
        grad_upper = -sigmoid(-upper) - gap_term
        grad_weights = (
            np.bincount(features, -(grad_lower + grad_upper)[row_ids], n_features)
            + penalty * weights
        )
        grad_thresholds = (
            np.bincount(labels, grad_upper)[:-1] + np.bincount(labels, grad_lower)[1:]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.diff(cutpoints[1:-1])
        )
        return losses.sum() + penalty * weights @ weights / 2, np.append(
            grad_weights, grad_gaps
        )

    parameters = _minimise_lbfgs(loss_and_gradient, np.zeros(n_features + n_thresholds))
    return parameters[:n_features], unpack_thresholds(parameters)


def _minimise_lbfgs(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
) -> np.ndarray:
    """Minimise the loss using limited-memory BFGS with a backtracking line search."""
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = loss_and_gradient(point)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        step /= max(1, np.abs(step).max())
        while (trial := loss_and_gradient(point + step))[
            0
        ] > loss + 1e-4 * gradient @ step and step @ step > 1e-20:
            step /= 2
        if loss - trial[0] <= 1e-9 * loss:
            break
        if step @ (grad_delta := trial[1] - gradient) > 1e-12:
            history.append((step, grad_delta))
        point, (loss, gradient) = point + step, trial
    return point


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ vector / (step @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        vector = vector * (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        vector = vector + step * (
            alphas.pop() - grad_delta @ vector / (step @ grad_delta)
        )
    return vector
