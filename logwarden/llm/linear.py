"""Logistic regression on a bounded set of sparse examples."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(row: np.ndarray, col: np.ndarray, value: np.ndarray, y: np.ndarray, columns: int,
                 l2: float = 0.01, steps: int = 20) -> np.ndarray:
    """Weights and, last, the intercept, by Newton steps solved with conjugate gradients.

    ``row, col, value`` list the matrix entries that aren't zero; ``y`` holds 0 or 1.
    """
    n = len(y)
    row, col = np.append(row, np.arange(n)), np.append(col, np.full(n, columns))
    value = np.append(value, np.ones(n))
    penalty = np.append(np.full(columns, l2), l2 / 10)
    times = lambda w: np.bincount(row, value * w[col], n)
    back = lambda r: np.bincount(col, value * r[row], columns + 1)
    loss = lambda w: np.logaddexp(0, np.where(y > 0, -1, 1) * times(w)).sum() + (penalty * w * w).sum() / 2
    w = np.zeros(columns + 1)
    for _ in range(steps):
        p = sigmoid(times(w))
        gradient = back(p - y) + penalty * w
        curve = p * (1 - p)
        step, left = np.zeros_like(w), -gradient
        along, size = left.copy(), left @ left
        for _ in range(30):
            if size < 1e-10:
                break
            bent = back(curve * times(along)) + penalty * along
            rate = size / (along @ bent)
            step, left = step + rate * along, left - rate * bent
            size, before = left @ left, size
            along = left + size / before * along
        now, scale = loss(w), 1.0
        while scale > 1e-3 and loss(w + scale * step) > now:
            scale /= 2
        w = w + scale * step
        if now - loss(w) < 1e-6 * max(now, 1):
            break
    return w
