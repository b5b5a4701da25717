"""Convex loss minimisation for small models."""

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 10
# Maximum change to any parameter per step, to keep the loss from overflowing during line search.
_MAX_STEP_SIZE = 10.0


def minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a convex loss that returns (value, gradient)."""
    value, gradient = loss(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    scale = 1 / max(np.linalg.norm(gradient), 1.0)
    for _ in range(steps):
        update, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ update / (step @ grad_diff))
            update = update - alphas[-1] * grad_diff
        update = update * scale
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            update = update + (alpha - grad_diff @ update / (step @ grad_diff)) * step
        update = update / max(1.0, np.abs(update).max() / _MAX_STEP_SIZE)
        while (trial := loss(params + update))[
            0
        ] > value + 1e-4 * gradient @ update + 1e-9:
            update = update / 2
        grad_diff = trial[1] - gradient
        if value - trial[0] < 1e-5 * max(value, 1.0) or update @ grad_diff <= 0:
            return params + update
        history.append((update, grad_diff))
        params, (value, gradient), scale = (
            params + update,
            trial,
            update @ grad_diff / (grad_diff @ grad_diff),
        )
    return params


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with per-weight L2 penalties and return the weights."""

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        l2_gradient = penalties * weights
        value = (
            np.logaddexp(0, log_odds).sum()
            - log_odds @ labels
            + l2_gradient @ weights / 2
        )
        return value, (sigmoid(log_odds) - labels) @ features + l2_gradient

    return minimise(loss, np.zeros(features.shape[1]), steps=100)
