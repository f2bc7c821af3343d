"""Calibrate raw scores to probabilities using Platt scaling (Platt 1999)."""

import numpy as np

_RIDGE = 1e-3
_NEWTON_STEPS = 50


def fit_logistic(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression and return one coefficient per score column, then the intercept.

    Labels are smoothed with one pseudo-count, which keeps the coefficients finite when the classes
    are perfectly separable or only one class is present.
    """
    num_pos = int(labels.sum())
    targets = np.where(
        labels, (num_pos + 1) / (num_pos + 2), 1 / (len(labels) - num_pos + 2)
    )
    design = np.column_stack([scores, np.ones(len(labels))])
    ridge = _RIDGE * np.eye(design.shape[1])

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            np.sum(np.logaddexp(0, margins) - targets * margins)
            + weights @ ridge @ weights / 2
        )

    coefficients = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = probability(scores, coefficients)
        gradient = design.T @ (probs - targets) + ridge @ coefficients
        step = np.linalg.solve(
            (design.T * probs * (1 - probs)) @ design + ridge, gradient
        )
        coefficients = min(
            (coefficients - step / 4**exponent for exponent in range(5)), key=loss
        )
        if np.abs(step).max() < 1e-9:
            break
    return coefficients


def probability(scores: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return the calibrated probability for each row of ``scores``."""
    return np.exp(-np.logaddexp(0, -(scores @ coefficients[:-1] + coefficients[-1])))
