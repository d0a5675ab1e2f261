"""Probability calibration for classifier margins."""

from __future__ import annotations

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling and return (slope, intercept). With no examples, every probability is 0."""
    if not len(labels):
        return 0.0, -np.inf
    n_pos = labels.sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2))
    features = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = sigmoid(features @ coefficients)
        hessian = features.T * (probabilities * (1 - probabilities)) @ features
        step = np.linalg.lstsq(hessian, features.T @ (targets - probabilities))[0]
        coefficients += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return float(coefficients[0]), float(coefficients[1])
