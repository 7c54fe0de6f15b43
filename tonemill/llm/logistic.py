"""Logistic regression on a matrix of bounded size, such as a sample or a table of counts."""

import numpy as np

_MAX_ITERATIONS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    ridge: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Minimise the weighted log loss by Newton's method. Targets may be probabilities.

    ``ridge`` is the strength of the L2 regularisation towards ``prior``. Empty input returns ``prior``.
    """
    prior = np.zeros(features.shape[1]) if prior is None else prior

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        penalty = ridge / 2 * np.sum((coefficients - prior) ** 2)
        return weights @ (np.logaddexp(0, logits) - targets * logits) + penalty

    coef = prior
    for _ in range(_MAX_ITERATIONS):
        p = sigmoid(features @ coef)
        gradient = features.T @ (weights * (p - targets)) + ridge * (coef - prior)
        hessian = (features.T * (weights * p * (1 - p))) @ features + ridge * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(coef)
        if gradient @ step <= 1e-10 * (1 + current_loss):
            break
        while loss(coef - step) > current_loss:
            step /= 2
        coef = coef - step
    return coef
