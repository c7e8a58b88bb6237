"""A small logistic regression, fitted on bounded samples."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30, counts: np.ndarray | None = None) -> np.ndarray:
    """Weights for the columns of ``x`` and, last, the intercept, by damped Newton steps.

    ``y`` holds probabilities, so posterior labels can be learned as they are.
    ``counts`` says how often each row occurs, once by default.
    Without rows all weights are 0.
    """
    counts = np.ones(len(x)) if counts is None else counts
    x = np.hstack([x, np.ones((len(x), 1))])
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(steps if len(x) else 0):
        p = sigmoid(x @ weights)
        slope = x.T @ (counts * (y - p)) - ridge * weights
        step = np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        weights += step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def sigmoid(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
