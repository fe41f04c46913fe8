"""Test the linear models against brute-force enumeration of all label sequences."""

import itertools

import numpy as np
import pytest

from storepanel.llm.linear_models import (
    RIDGE_PENALTY,
    LinearChainCRF,
    fit_crf,
    fit_logistic,
    viterbi,
)

OFFSETS = np.array([0, 1, 1, 7, 9, 14])


def score_all_label_sequences(model, features):
    emissions = features @ model.weights
    return {
        labels: emissions @ labels
        + sum(model.transitions[pair] for pair in zip(labels, labels[1:]))
        for labels in itertools.product((0, 1), repeat=len(features))
    }


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_highest_scoring_sequence(seed):
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(14, 3))
    model = LinearChainCRF(rng.normal(size=3), 2 * rng.normal(size=(2, 2)))
    labels = viterbi(model, features, OFFSETS)
    for start, end in itertools.pairwise(OFFSETS):
        scores = score_all_label_sequences(model, features[start:end])
        assert tuple(labels[start:end]) == max(scores, key=scores.get)


def test_viterbi_breaks_ties_towards_label_one():
    model = LinearChainCRF(np.zeros(3), np.zeros((2, 2)))
    assert viterbi(model, np.ones((14, 3)), OFFSETS).all()


def test_fit_crf_maximises_penalised_likelihood():
    rng = np.random.default_rng(3)
    features = rng.normal(size=(14, 3))
    labels = rng.integers(0, 2, 14)

    def objective(parameters):
        model = LinearChainCRF(parameters[:3], parameters[3:].reshape(2, 2))
        total = -RIDGE_PENALTY * parameters @ parameters / 2
        for start, end in itertools.pairwise(OFFSETS):
            scores = score_all_label_sequences(model, features[start:end])
            total += scores[tuple(labels[start:end])] - np.logaddexp.reduce(
                list(scores.values())
            )
        return total

    model = fit_crf(features, labels, OFFSETS)
    fitted_params = np.concatenate([model.weights, model.transitions.ravel()])
    for step in np.vstack([np.eye(7), -np.eye(7)]) / 50:
        assert objective(fitted_params + step) < objective(fitted_params)


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(4)
    features = rng.normal(size=(20_000, 3))
    true_weights = np.array([2.0, -1.0, 0.0])
    labels = rng.logistic(size=20_000) < features @ true_weights
    assert fit_logistic(features, labels) == pytest.approx(true_weights, abs=0.1)
