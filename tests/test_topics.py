import math

import numpy as np
import pytest

from taxotrend.functions import dirichlet
from taxotrend.models import topics
from tests.support import make_fact, validated

log_gamma = np.vectorize(math.lgamma)


def digamma(x):
    return (log_gamma(x * 1.00001) - log_gamma(x * 0.99999)) / (x * 0.00002)


def trigamma(x):
    return (digamma(x * 1.001) - digamma(x * 0.999)) / (x * 0.002)


def dirichlet_expectation(alpha):
    return digamma(alpha) - digamma(alpha.sum(axis=1, keepdims=True))


def run_reference_inference(counts, model, prior):
    """Return unnormalised topic mixtures and topic-code counts using standard variational LDA."""
    exp_elog_beta = np.exp(dirichlet_expectation(model))
    mixtures = np.ones((len(counts), len(prior)))
    for _ in range(500):
        exp_elog_theta = np.exp(dirichlet_expectation(mixtures))
        scaled_counts = counts / (exp_elog_theta @ exp_elog_beta)
        mixtures = prior + exp_elog_theta * (scaled_counts @ exp_elog_beta.T)
    return mixtures, exp_elog_beta * (exp_elog_theta.T @ scaled_counts)


def test_digamma_and_trigamma_match_numerical_derivatives_of_log_gamma():
    values = np.geomspace(0.001, 1e6, 50)
    assert dirichlet.digamma(values) == pytest.approx(digamma(values), abs=1e-5)
    assert dirichlet.trigamma(values) == pytest.approx(trigamma(values), rel=1e-5)


def test_each_training_step_counts_every_document_exactly_once(spark):
    rng, steps = np.random.default_rng(0), 4
    codes = spark.range(8).selectExpr("'A' || id AS tid")
    buckets = codes.selectExpr(
        f"pmod(xxhash64(tid), {topics.NUM_HASH_BUCKETS})", "tid"
    ).collect()
    counts = rng.poisson([[3] * 4 + [0.3] * 4, [0.3] * 4 + [3] * 4] * 15)
    facts = [
        make_fact(tid, 2 ** int(count) - 1, filename=f"d{n:02}")
        for n, row in enumerate(counts)
        for (_, tid), count in zip(sorted(buckets), row)
    ]

    model = np.random.default_rng(0).gamma(100, 0.01, (8, 2)).T
    prior = np.full(2, 0.5)
    for step in range(steps):
        mixtures, sufficient_stats = run_reference_inference(counts, model, prior)
        learning_rate = (step + 2) ** -0.51
        model = (1 - learning_rate) * model + learning_rate * (sufficient_stats + 0.5)
        gradient = (
            dirichlet_expectation(mixtures).mean(axis=0)
            - dirichlet_expectation(prior[None])[0]
        )
        prior -= learning_rate * np.linalg.solve(
            trigamma(prior.sum()) - np.diag(trigamma(prior)), gradient
        )
    mixtures, _ = run_reference_inference(counts, model, prior)

    fitted_model = topics.fit_topic_model(
        validated(spark, facts), topics=2, steps=steps
    )
    result = (
        fitted_model.mixtures.toPandas()
        .pivot(index="filename", columns="topic_id")
        .values
    )
    assert result == pytest.approx(
        mixtures / mixtures.sum(axis=1, keepdims=True), abs=0.005
    )


def test_inference_preserves_total_count_for_large_document():
    topic_weights = (
        np.random.default_rng(0).gamma(0.3, size=(1, 100_000, 20)).astype(np.float32)
    )
    counts = np.full((1, 100_000), 30, np.float32)
    result = dirichlet.infer_topic_counts(topic_weights, counts, np.full(20, 0.05))
    assert result.sum() == pytest.approx(3_000_001, rel=1e-4)
