"""A binary linear-chain conditional random field (CRF) over token arrays.

The score of a tag sequence is the sum of the feature weights of its positive tokens, plus a
transition weight for each adjacent positive pair. With two tags, this single weight is enough to
model all transitions. Sequences are concatenated in the arrays, and ``is_start`` marks the first
token of each.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from taxotrend.llm.optimise import minimise

_CHUNK_LENGTH = 64
_MAX_SCORE = 60.0


class Posterior(NamedTuple):
    """Per-token marginals, the expected count of adjacent positive pairs, and the log normaliser."""

    marginals: np.ndarray
    transitions: float
    log_normaliser: float


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF with ``weights`` for 64-bit ``features``. Unknown features have zero weight."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    transition: float

    def marginals(self, token_features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return each token's probability of the positive tag, given one feature row per token."""
        token_indices, feature_indices = find_feature_occurrences(
            token_features, self.features
        )
        scores = self.bias + np.bincount(
            token_indices, self.weights[feature_indices], len(is_start)
        )
        return forward_backward(scores, is_start, self.transition).marginals


def find_feature_occurrences(
    token_features: np.ndarray, known_features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token index and feature index for each occurrence of a known feature."""
    feature_indices = pc.index_in(
        pa.array(token_features.ravel()), pa.array(known_features)
    )
    positions = np.flatnonzero(
        feature_indices.is_valid().to_numpy(zero_copy_only=False)
    )
    return positions // token_features.shape[1], feature_indices.drop_null().to_numpy()


def forward_backward(
    scores: np.ndarray, is_start: np.ndarray, transition: float
) -> Posterior:
    """Compute the exact posterior over tag sequences from each token's summed feature weights."""
    odds = np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
    coupling = np.where(is_start, 0.0, np.expm1(transition))
    forward = _forward_filter(odds, coupling)
    backward = _forward_filter(odds[::-1], np.roll(coupling, -1)[::-1])[::-1]
    posterior_odds = forward * backward / odds
    marginals = posterior_odds / (1 + posterior_odds)
    prev_belief = np.roll(forward / (1 + forward), 1)
    pair_marginals = (
        marginals * (1 + coupling) * prev_belief / (1 + coupling * prev_belief)
    )
    return Posterior(
        marginals, pair_marginals[~is_start].sum(), np.log1p(forward).sum()
    )


def fit(
    token_features: np.ndarray,
    is_start: np.ndarray,
    tags: np.ndarray,
    penalty: float,
    steps: int,
) -> Tagger:
    """Fit a tagger by L2-regularised maximum likelihood, using features seen on positive tokens."""
    features = np.unique(token_features[tags])
    if len(features) == 0:
        return Tagger(features, np.zeros(0), -_MAX_SCORE, 0.0)
    token_indices, feature_indices = find_feature_occurrences(token_features, features)
    observed_transitions = np.count_nonzero(tags & np.roll(tags, 1) & ~is_start)
    penalties = np.r_[np.full(len(features), penalty), 0.0, 1.0]

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        bias, transition = parameters[-2:]
        scores = bias + np.bincount(
            token_indices, parameters[feature_indices], len(tags)
        )
        posterior = forward_backward(scores, is_start, transition)
        gold_score = (
            scores[tags].clip(max=_MAX_SCORE).sum() + transition * observed_transitions
        )
        errors = posterior.marginals - tags
        weight_gradient = np.bincount(
            feature_indices, errors[token_indices], len(features)
        )
        gradient = np.r_[
            weight_gradient, errors.sum(), posterior.transitions - observed_transitions
        ]
        l2_gradient = penalties * parameters
        return (
            posterior.log_normaliser - gold_score + l2_gradient @ parameters / 2,
            gradient + l2_gradient,
        )

    initial_parameters = np.r_[np.zeros(len(features)), np.log(tags.mean()), 0.0]
    parameters = minimise(loss_and_gradient, initial_parameters, steps)
    return Tagger(features, parameters[:-2], *parameters[-2:])


def _forward_filter(odds: np.ndarray, coupling: np.ndarray) -> np.ndarray:
    """Return each token's odds of the positive tag given the tokens up to and including it.

    The chain is split into chunks and vectorised across them. Each pass seeds every chunk with the
    previous chunk's final belief until convergence, which normally takes two passes.
    """
    padding = (0, -len(odds) % _CHUNK_LENGTH)
    chunked_odds, chunked_coupling = (
        np.pad(x, padding).reshape(-1, _CHUNK_LENGTH).T.copy() for x in (odds, coupling)
    )
    filtered = np.empty_like(chunked_odds)
    initial_belief = np.zeros(chunked_odds.shape[1])
    for _ in range(len(initial_belief)):
        belief = initial_belief
        for step in range(_CHUNK_LENGTH):
            filtered[step] = chunked_odds[step] * (1 + chunked_coupling[step] * belief)
            belief = filtered[step] / (1 + filtered[step])
        if np.array_equal(initial_belief[1:], belief[:-1]):
            break
        initial_belief = np.r_[0.0, belief[:-1]]
    return filtered.T.ravel()[: len(odds)]
