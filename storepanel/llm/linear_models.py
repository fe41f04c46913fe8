"""Logistic regression and a binary linear-chain conditional random field (CRF).

Both models have about a dozen weights and are fitted on a bounded sample of labelled rows.
"""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from storepanel.llm.batches import concat_ranges

# L2 regularisation strength, i.e. the precision of the Gaussian prior on every weight.
RIDGE_PENALTY = 0.1


class LinearChainCRF(NamedTuple):
    """A label sequence's score is ``weights @ features`` for each label 1, plus its ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights; ``features @ weights`` is the log odds of a positive label."""

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        log_partition = np.logaddexp(0, logits)
        return log_partition.sum() - logits @ labels, features.T @ (
            np.exp(logits - log_partition) - labels
        )

    return _minimize_bfgs(loss, features.shape[1])


def fit_crf(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> LinearChainCRF:
    """Fit a CRF by maximising the likelihood of ``labels``. ``offsets`` delimits the sequences."""
    lengths = np.diff(offsets)
    step_indices = [
        offsets[:-1][lengths > step] + step for step in range(lengths.max(initial=0))
    ]
    non_initial_indices = concat_ranges(offsets[:-1] + 1, np.maximum(lengths - 1, 0))
    observed_counts = np.bincount(
        2 * labels[non_initial_indices - 1] + labels[non_initial_indices], minlength=4
    )

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        scores = features @ parameters[:-4]
        transitions = parameters[-4:]
        log_partition, marginals, expected_counts = _forward_backward(
            scores, transitions.reshape(2, 2), step_indices
        )
        gradient = np.concatenate(
            [
                features.T @ (marginals - labels),
                expected_counts.ravel() - observed_counts,
            ]
        )
        return log_partition - scores @ labels - transitions @ observed_counts, gradient

    fitted_params = _minimize_bfgs(loss, features.shape[1] + 4)
    return LinearChainCRF(fitted_params[:-4], fitted_params[-4:].reshape(2, 2))


def viterbi(
    model: LinearChainCRF, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Decode the most likely labels for the sequences delimited by ``offsets``. Ties go to label 1."""
    scores = (features * model.weights).sum(axis=1).tolist()
    (trans_00, trans_01), (trans_10, trans_11) = model.transitions.tolist()
    labels = [True] * len(scores)
    for start, end in pairwise(offsets.tolist()):
        if start == end:
            continue
        best_0 = 0.0
        best_1 = scores[start]
        backpointers = []
        for score in scores[start + 1 : end]:
            into_0 = (best_0 + trans_00, best_1 + trans_10)
            into_1 = (best_0 + trans_01, best_1 + trans_11)
            backpointers.append((into_0[1] >= into_0[0], into_1[1] >= into_1[0]))
            best_0, best_1 = max(into_0), max(into_1) + score
        labels[end - 1] = best_1 >= best_0
        for position in range(end - 1, start, -1):
            labels[position - 1] = backpointers.pop()[labels[position]]
    return np.array(labels, np.bool_)


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, step_indices: list[np.ndarray]
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run forward-backward on all sequences at once; ``step_indices[t]`` holds their ``t``-th positions.

    Returns the log partition function, the label 1 marginals and the expected transition counts.
    """
    shift = np.maximum(scores, 0)
    emission_potentials = np.exp(np.column_stack([-shift, scores - shift]))
    transition_potentials = np.exp(transitions)

    forward = np.empty_like(emission_potentials)
    scale = np.empty((len(scores), 1))
    for step, idx in enumerate(step_indices):
        unnormalized = emission_potentials[idx] * (
            forward[idx - 1] @ transition_potentials if step else 1
        )
        scale[idx] = unnormalized[:, :1] + unnormalized[:, 1:]
        forward[idx] = unnormalized / scale[idx]

    backward = np.ones_like(emission_potentials)
    expected_counts = np.zeros((2, 2))
    for idx in reversed(step_indices[1:]):
        message = emission_potentials[idx] * backward[idx] / scale[idx]
        backward[idx - 1] = message @ transition_potentials.T
        expected_counts += transition_potentials * (forward[idx - 1].T @ message)
    return (
        np.log(scale).sum() + shift.sum(),
        forward[:, 1] * backward[:, 1],
        expected_counts,
    )


def _minimize_bfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]], n_params: int
) -> np.ndarray:
    """Minimise a convex ``loss`` plus the ridge penalty with BFGS. ``loss`` returns (value, gradient)."""

    def regularized_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss(params)
        return (
            value + RIDGE_PENALTY * params @ params / 2,
            gradient + RIDGE_PENALTY * params,
        )

    params, inv_hessian = np.zeros(n_params), np.eye(n_params)
    value, gradient = regularized_loss(params)
    while gradient @ inv_hessian @ gradient > 1e-6:
        step = -inv_hessian @ gradient
        step /= max(1.0, np.abs(step).max() / 4)
        while (trial := regularized_loss(params + step))[
            0
        ] > value + 1e-4 * gradient @ step:
            step /= 2
        if trial[0] >= value:
            break
        grad_delta = trial[1] - gradient
        projection = np.eye(n_params) - np.outer(step, grad_delta) / (step @ grad_delta)
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ grad_delta
        )
        params, (value, gradient) = params + step, trial
    return params
