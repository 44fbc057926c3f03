"""Estimate labeler reliability from votes alone using expectation-maximization (Dawid and Skene, 1979)."""

from __future__ import annotations

import numpy as np

from cyclemart.llm.linear import sigmoid

# Estimates are smoothed toward this prior with a pseudocount of votes, and clipped to be no worse than chance.
PRIOR_RELIABILITY = 0.8
_PRIOR_PSEUDOCOUNT = 20
_RELIABILITY_RANGE = (0.5, 0.98)

_MAX_ITERATIONS = 500


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when it votes and each vote pattern's probability of being positive.

    ``votes`` has one row per pattern and one column per labeler, with values 1, -1 or 0 (abstain).
    ``counts`` holds the frequency of each pattern. Labeler errors are assumed to be independent.
    ``prior`` is the positive class rate, which cannot be inferred from votes that never disagree.
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        posteriors = sigmoid(
            np.log(prior / (1 - prior))
            + votes @ np.log(reliabilities / (1 - reliabilities))
        )
        expected_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        estimates = (expected_correct + PRIOR_RELIABILITY * _PRIOR_PSEUDOCOUNT) / (
            counts @ (votes != 0) + _PRIOR_PSEUDOCOUNT
        )
        previous = reliabilities
        reliabilities = np.clip(estimates, *_RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < 1e-7:
            break
    return reliabilities, posteriors
