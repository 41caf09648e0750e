"""Logistic regression on a sample that fits in memory."""

import numpy as np

_MAX_STEPS = 30
_TOLERANCE = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def logits(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a fitted model's log-odds for a feature vector or each row of a feature matrix."""
    return features @ weights[:-1] + weights[-1]


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit with damped Newton steps and return the weights, followed by the intercept.

    Targets may be soft labels between 0 and 1. ``penalty`` is the L2 regularisation strength, which
    also keeps the weights finite on linearly separable data.
    """
    design = np.column_stack([features, np.ones(len(features), features.dtype)])

    def loss(weights: np.ndarray) -> float:
        scores = (design @ weights).astype(np.float64)
        return (
            np.sum(np.logaddexp(0, scores) - targets * scores)
            + penalty * weights @ weights / 2
        )

    weights = np.zeros(design.shape[1], design.dtype)
    for _ in range(_MAX_STEPS):
        probabilities = sigmoid(design @ weights)
        gradient = (probabilities - targets).astype(
            design.dtype
        ) @ design + penalty * weights
        weighted_design = design * np.sqrt(probabilities * (1 - probabilities))[:, None]
        hessian = weighted_design.T @ weighted_design + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient).astype(design.dtype)
        current_loss = loss(weights)
        while gradient @ step >= _TOLERANCE and loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if gradient @ step < _TOLERANCE:
            break
    return weights


def fit_calibration(
    scores: np.ndarray, labels: np.ndarray, penalty: float = 0.01
) -> np.ndarray:
    """Fit weights that map columns of held-out scores to calibrated log-odds (Platt, 1999).

    Targets are smoothed away from 0 and 1; classes with more examples get less smoothing.
    """
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    return fit_logistic(scores.astype(np.float64), targets, penalty)
