"""Linear model solvers for training sets that fit in memory."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# An example's feature indices and values. Dense examples use ``slice(None)`` as the indices.
Example = tuple[np.ndarray | slice, np.ndarray]

_MAX_EPOCHS = 200
_TOLERANCE = 0.05
_MAX_NEWTON_STEPS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_linear_svm(
    examples: Sequence[Example], labels: np.ndarray, num_features: int, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM on 0/1 labels using dual coordinate descent and return its weights and bias.

    Minimizes half the squared L2 norm of the weights and bias plus ``cost`` times the total hinge loss
    (Hsieh et al., 2008). Each step solves exactly for one example's dual variable. A shrinking heuristic
    skips examples at a bound until the active set converges, then rechecks all examples.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    duals = [0.0] * len(examples)
    signs = np.where(labels > 0, 1.0, -1.0).tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in examples]
    rng = np.random.default_rng(0)
    active = range(len(examples))
    for _ in range(_MAX_EPOCHS):
        max_violation, next_active = 0.0, []
        for i in rng.permutation(active).tolist():
            (indices, values), sign, dual = examples[i], signs[i], duals[i]
            gradient = sign * (float(weights[indices] @ values) + bias) - 1
            duals[i] = min(max(dual - gradient / hessian_diag[i], 0.0), cost)
            if step := sign * (duals[i] - dual):
                weights[indices] += step * values
                bias += step
                max_violation = max(max_violation, abs(gradient))
            if step or abs(gradient) < 4 * _TOLERANCE:
                next_active.append(i)
        if max_violation < _TOLERANCE and len(active) == len(examples):
            break
        active = next_active if max_violation >= _TOLERANCE else range(len(examples))
    return weights, bias


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float = 1.0,
) -> np.ndarray:
    """Fit L2-regularized logistic regression weights using Newton's method. Targets may be soft labels in [0, 1]."""
    weights = np.zeros(features.shape[1])
    ridge = penalty * np.eye(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (predicted - targets)) + penalty * weights
        )
        step = np.linalg.solve(
            (features.T * (sample_weights * predicted * (1 - predicted))) @ features
            + ridge,
            gradient,
        )
        # Scale the step so no weight changes by more than 1, to avoid overshooting to where the sigmoid saturates.
        weights -= step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-6:
            break
    return weights
