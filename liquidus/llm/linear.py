"""A small weighted logistic regression over sparse rows, for bounded training samples."""

from __future__ import annotations

import numpy as np


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -40.0, 40.0)))


def fit_logistic(
    row: np.ndarray,
    col: np.ndarray,
    value: np.ndarray,
    target: np.ndarray,
    weight: np.ndarray,
    n_features: int,
    l2: float = 1e-3,
    steps: int = 120,
    intercept: float | None = None,
) -> tuple[np.ndarray, float]:
    """Coefficients and intercept that fit ``target`` (0 to 1, may be soft).

    ``row``, ``col`` and ``value`` are the non-zero entries of the design
    matrix. Accelerated gradient steps minimise the weighted mean log loss plus
    ``l2 / 2`` times the squared coefficients. The intercept is fitted too, unless
    it is given.
    """
    n = len(target)
    coef, bias = np.zeros(n_features), intercept or 0.0
    if not n or not weight.sum():
        return coef, bias
    weight = weight / weight.sum()
    # The loss bends by at most a quarter of the largest squared row.
    widest = np.bincount(row, value * value, n).max() if len(row) else 0.0
    rate = 1.0 / (0.25 * (widest + 1.0) + l2)
    ahead, ahead_bias, pace = coef, bias, 1.0
    for _ in range(steps):
        error = weight * (sigmoid(np.bincount(row, value * ahead[col], n) + ahead_bias) - target)
        new = ahead - rate * (np.bincount(col, value * error[row], n_features) + l2 * ahead)
        new_bias = ahead_bias - rate * error.sum() if intercept is None else intercept
        new_pace = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        push = (pace - 1) / new_pace
        ahead, ahead_bias = new + push * (new - coef), new_bias + push * (new_bias - bias)
        coef, bias, pace = new, new_bias, new_pace
    return coef, float(bias)
