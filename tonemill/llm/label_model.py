"""Estimate the accuracy of weak labelers from their agreement alone (Dawid and Skene, 1979)."""

import numpy as np

from tonemill.llm.logistic import sigmoid

# Smoothing prior: each labeler starts with this many pseudo-votes at this accuracy.
_PRIOR_PSEUDOCOUNT = 50
_PRIOR_RELIABILITY = 0.9
# Labelers are assumed to be better than chance, but never perfect.
_RELIABILITY_RANGE = (0.55, 0.95)
_MAX_ITERATIONS = 200


def log_odds(probabilities: np.ndarray) -> np.ndarray:
    """Compute the logit, the inverse of the logistic function."""
    return np.log(probabilities / (1 - probabilities))


def estimate_reliabilities(
    votes: np.ndarray, priors: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation.

    Each row of ``votes`` is a vote pattern of 1 (positive), -1 (negative) and 0 (abstain). For each
    pattern, ``counts`` gives its frequency and ``priors`` the prior probability of a positive label.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    n_votes = counts @ (votes != 0) + _PRIOR_PSEUDOCOUNT
    for _ in range(_MAX_ITERATIONS):
        posteriors = sigmoid(log_odds(priors) + votes @ log_odds(reliabilities))
        n_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        updated = np.clip(
            (n_correct + _PRIOR_PSEUDOCOUNT * _PRIOR_RELIABILITY) / n_votes,
            *_RELIABILITY_RANGE
        )
        if np.allclose(updated, reliabilities, rtol=0, atol=1e-9):
            break
        reliabilities = updated
    return reliabilities
