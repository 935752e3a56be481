"""Rates of groups of very different size, estimated together.

The true rates of all groups are taken to follow one beta distribution, whose parameters are those that make
the observed counts most likely. Each group's estimate then lies between its own rate and the mean, nearer to
the mean the fewer observations it has.
"""

from __future__ import annotations

import numpy as np

TAIL = 0.025


def fit(n: np.ndarray, k: np.ndarray) -> tuple[float, float] | None:
    """The most likely parameters for k hits among n trials per group; None where none are finite and above
    0: if no trial or every trial is a hit, if each group has all or nothing, or if the groups differ no
    more than chance would make them."""
    n, k = n.astype(float), k.astype(float)
    share = k.sum() / n.sum()
    if share in (0.0, 1.0) or np.all((k == 0) | (k == n)):
        return None
    spread = np.sum(k * (k - 1) / share + (n - k) * (n - k - 1) / (1 - share) - n * (n - 1))
    if spread <= 1e-9 * np.sum(n * n):
        return None
    logs, damping = np.log([share, 1 - share]), 1.0
    value, slope, curve = _likelihood(n, k, logs)
    for _ in range(500):
        # Newton's method on the logarithms, damped until the step is uphill.
        step = np.linalg.solve(damping * np.diag(np.abs(np.diag(curve)) + 1e-12) - curve, slope)
        ahead = _likelihood(n, k, logs + np.clip(step, -2, 2))
        if ahead[0] >= value - 1e-12 * abs(value):
            logs, damping = logs + np.clip(step, -2, 2), damping / 10
            value, slope, curve = ahead
            if np.abs(step).max() < 1e-11:
                break
        else:
            damping = max(damping, 1e-9) * 10
    a, b = np.exp(logs)
    return float(a), float(b)


def interval(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 2.5% and 97.5% quantiles of beta distributions."""
    return _quantile(a, b, TAIL), 1 - _quantile(b, a, TAIL)


def _likelihood(n: np.ndarray, k: np.ndarray, logs: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood with its first and second derivatives by the logarithms of the parameters."""
    a, b = np.exp(logs)

    def rise(start: float, steps: np.ndarray) -> np.ndarray:
        """How log-gamma and its first two derivatives differ between start + steps and start."""
        return np.sum(_gammas(start + steps) - _gammas(np.full_like(steps, start)), axis=1)

    hits, misses, trials = rise(a, k), rise(b, n - k), rise(a + b, n)
    slope = np.array([a * (hits[1] - trials[1]), b * (misses[1] - trials[1])])
    curve = np.array([[a * a * (hits[2] - trials[2]), -a * b * trials[2]],
                      [-a * b * trials[2], b * b * (misses[2] - trials[2])]]) + np.diag(slope)
    return hits[0] + misses[0] - trials[0], slope, curve


def _gammas(x: np.ndarray) -> np.ndarray:
    """Log-gamma, digamma and trigamma by their asymptotic series, after moving x above 15."""
    log = first = second = np.zeros_like(x)
    for _ in range(15):
        low = x < 15
        log = log - np.where(low, np.log(x), 0)
        first = first - np.where(low, 1 / x, 0)
        second = second + np.where(low, 1 / x ** 2, 0)
        x = np.where(low, x + 1, x)
    r = 1 / x ** 2
    log = log + (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + (
        1 / 12 - r * (1 / 360 - r * (1 / 1260 - r * (1 / 1680 - r / 1188)))) / x
    first = first + np.log(x) - 0.5 / x - r * (1 / 12 - r * (1 / 120 - r * (1 / 252 - r * (1 / 240 - r / 132))))
    second = second + 1 / x + r / 2 + r / x * (1 / 6 - r * (1 / 30 - r * (1 / 42 - r * (1 / 30 - r * 5 / 66))))
    return np.stack([log, first, second])


def _below(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of a beta distribution below x, by its continued fraction."""
    swap = x > (a + 1) / (a + b + 2)
    x, a, b = np.where(swap, 1 - x, x), np.where(swap, b, a), np.where(swap, a, b)
    front = np.exp(_gammas(a + b)[0] - _gammas(a)[0] - _gammas(b)[0] + a * np.log(x) + b * np.log1p(-x)) / a
    tiny = 1e-300
    c, d = np.ones_like(x), 1 / np.maximum(1 - (a + b) * x / (a + 1), tiny)
    total = d
    for m in range(1, 100_000):
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                     -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d, c = 1 + term * d, 1 + term / c
            d, c = 1 / np.where(np.abs(d) < tiny, tiny, d), np.where(np.abs(c) < tiny, tiny, c)
            total = total * d * c
        if np.all(np.abs(d * c - 1) < 1e-14):
            break
    return np.where(swap, 1 - front * total, front * total)


def _quantile(a: np.ndarray, b: np.ndarray, share: float) -> np.ndarray:
    """Where `share` of a beta distribution lies below: Newton's method on the logarithm, since a quantile
    may be very close to 0, with halving wherever that leaves the interval known to hold it."""
    low, high = np.full_like(a, -700.0), np.full_like(a, -1e-17)
    scale = _gammas(a)[0] + _gammas(b)[0] - _gammas(a + b)[0]
    at = np.log(a / (a + b))
    for _ in range(100):
        excess = _below(np.exp(at), a, b) - share
        low, high = np.where(excess > 0, low, at), np.where(excess > 0, at, high)
        density = np.exp(a * at + (b - 1) * np.log(-np.expm1(at)) - scale)
        ahead = at - excess / np.maximum(density, 1e-300)
        ahead = np.where((ahead > low) & (ahead < high), ahead, (low + high) / 2)
        moved, at = np.abs(ahead - at).max(), ahead
        if moved < 1e-11:
            break
    return np.exp(at)
