"""Variational Bayes routines for topic models, vectorised across documents."""

import numpy as np

# A document has converged once the mean absolute change in its topic counts is at most this.
TOLERANCE = 1e-3
# Momentum extrapolates by up to this fraction of the last step, roughly halving the iterations.
# It ramps up slowly because early steps are large and would overshoot into another local optimum.
_MOMENTUM = 0.8
_MOMENTUM_PER_UPDATE = 0.05
_UPDATES_WITH_MOMENTUM = 1000
# Lower bound on log factors, so that the product of two factors never underflows in float32.
_MIN_LOG = -40.0
# Relative rounding error of a sum over a very large document is this times sqrt(length).
_ROUNDING = 1e-6
_SHIFT = 4


def digamma(values: np.ndarray) -> np.ndarray:
    """Approximate the derivative of the log-gamma function using its asymptotic series."""
    shifted = values + (_SHIFT - 0.5)
    inv_square = 1 / (shifted * shifted)
    result = np.log(shifted) + inv_square * (1 / 24 - 7 / 960 * inv_square)
    for step in range(_SHIFT):
        result -= 1 / (values + step)
    return result


def trigamma(values: np.ndarray) -> np.ndarray:
    """Approximate the derivative of ``digamma``."""
    inverse = 1 / (values + (_SHIFT - 0.5))
    correction = sum((values + step) ** -2.0 for step in range(_SHIFT))
    return inverse - inverse**3 / 12 + 7 / 240 * inverse**5 + correction


def dirichlet_expectation(alpha: np.ndarray, axis: int = -1) -> np.ndarray:
    """Compute E[log(theta)] for theta ~ Dirichlet(``alpha``) along ``axis``."""
    return digamma(alpha) - digamma(alpha.sum(axis, keepdims=True))


def exp_float32(log_values: np.ndarray) -> np.ndarray:
    """Exponentiate in float32, clipping the inputs below at ``_MIN_LOG``."""
    return np.exp(np.maximum(log_values, _MIN_LOG), dtype=np.float32)


def prior_newton_step(prior: np.ndarray, mean_logs: np.ndarray) -> np.ndarray:
    """Compute a Newton step for estimating the Dirichlet prior (Minka, 2000).

    The step moves towards the prior whose ``dirichlet_expectation`` equals ``mean_logs``.
    """
    gradient = mean_logs - dirichlet_expectation(prior)
    curvature = trigamma(prior)
    correction = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / trigamma(prior.sum())
    )
    return (gradient - correction) / curvature


def normalise_counts(
    factors: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Divide each count by the normaliser used to allocate it across topics.

    The normaliser is the dot product of the code's topic factors and the document's topic weights.
    """
    return counts / (factors @ weights[:, :, None])[:, :, 0]


def infer_topic_counts(
    factors: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Run the variational E-step, returning the prior plus expected count per document and topic.

    ``counts`` has one row per document. For each of its entries, ``factors`` has one per topic.
    """
    prior = prior.astype(np.float32)
    posterior = np.empty((len(counts), len(prior)))
    rows, is_active = np.arange(len(counts)), np.ones(len(counts), bool)
    gamma = prev = prior + counts.sum(axis=1, keepdims=True) / len(prior)
    tolerance = np.maximum(
        TOLERANCE, _ROUNDING * counts.shape[1] ** 0.5 * gamma.mean(axis=1)
    )
    iteration = 0
    while len(rows):
        weights = exp_float32(digamma(gamma))
        normalised = normalise_counts(factors, counts, weights)
        updated = prior + weights * (normalised[:, None] @ factors)[:, 0]
        converged = is_active & ~(
            np.abs(updated - gamma).mean(axis=1) > tolerance[rows]
        )
        posterior[rows[converged]] = updated[converged]
        is_active &= ~converged

        ramped_momentum = min(_MOMENTUM, _MOMENTUM_PER_UPDATE * iteration)
        momentum = ramped_momentum if iteration < _UPDATES_WITH_MOMENTUM else 0.0
        iteration += 1
        gamma = np.maximum(updated + momentum * (updated - prev), (updated + prior) / 2)
        prev = updated
        if 4 * np.count_nonzero(is_active) <= 3 * len(rows):
            state = (factors, counts, gamma, prev, rows, is_active)
            factors, counts, gamma, prev, rows, is_active = [
                array[is_active] for array in state
            ]
    return posterior
