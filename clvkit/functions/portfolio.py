"""Discounted purchases of many customers under many parameter sets, by quadrature.

While a customer stays, the expected purchases in ``t`` days are the mean over the chance
``p`` to leave after a purchase of ``(1 - (1 + p t / (alpha + T)) ** -(r + x)) / p``, with
``p`` from a beta distribution.  A few Gauss nodes in ``p``, and a few in time in place of
all months, give the 36-month value hundreds of times faster than the exact series.
"""

from __future__ import annotations

import numpy as np

CHANCE_NODES = 20
TIME_NODES = 7


def time_nodes(horizons: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gauss nodes and weights that stand for a weighted sum over the horizons."""
    size = min(TIME_NODES, len(horizons))
    basis, diagonal, beside = [np.sqrt(weights / weights.sum())], [], []
    for _ in range(size):
        following = horizons * basis[-1]
        diagonal.append(following @ basis[-1])
        for _ in range(2):  # twice, so that rounding leaves the basis orthogonal
            for one in basis:
                following = following - (following @ one) * one
        beside.append(np.sqrt(following @ following))
        if len(basis) < size:
            basis.append(following / beside[-1])
    matrix = np.diag(diagonal) + np.diag(beside[: size - 1], 1) + np.diag(beside[: size - 1], -1)
    nodes, vectors = np.linalg.eigh(matrix)
    return nodes, weights.sum() * vectors[0] ** 2


def chance_nodes(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gauss nodes and weights of beta distributions, along a new last axis."""
    low, high = a[..., None] - 1, b[..., None] - 1
    n = np.arange(CHANCE_NODES)
    both = low + high
    with np.errstate(divide="ignore", invalid="ignore"):
        middle = (low**2 - high**2) / ((2 * n + both) * (2 * n + both + 2))
        middle[..., :1] = (low - high) / (both + 2)
        k = n[1:]
        beside = 4 * k * (k + high) * (k + low) * (k + both) / ((2 * k + both) ** 2 * (2 * k + both + 1) * (2 * k + both - 1))
        beside[..., :1] = 4 * (1 + high) * (1 + low) / ((2 + both) ** 2 * (3 + both))
    matrix = np.zeros((*a.shape, CHANCE_NODES, CHANCE_NODES))
    matrix[..., n, n] = middle
    matrix[..., k, k - 1] = matrix[..., k - 1, k] = np.sqrt(beside)
    nodes, vectors = np.linalg.eigh(matrix)
    return np.clip((nodes + 1) / 2, 1e-12, 1.0), vectors[..., 0, :] ** 2


def discounted_purchases(x, tx, T, theta: np.ndarray, horizons: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted sum over horizons of expected purchases: one row per customer, one column per set."""
    r, alpha, a, b = theta.T
    times, shares = time_nodes(horizons, weights)
    counts, place = np.unique(x, return_inverse=True)
    chance, mass = chance_nodes(np.broadcast_to(a, (len(counts), len(a))), b + counts[:, None])
    x, tx, T = x[:, None], tx[:, None], T[:, None]
    odds = np.log(a) - np.log(np.where(x > 0, b + x - 1, 1.0)) + (r + x) * np.log((alpha + T) / (alpha + tx))
    alive = np.where(x > 0, 1 / (1 + np.exp(np.minimum(odds, 700.0))), 1.0)
    total = np.zeros(alive.shape)
    for i in range(CHANCE_NODES):
        p, share = chance[place, :, i], mass[place, :, i]
        for time, weight in zip(times, shares):
            total += share * weight * -np.expm1(-(r + x) * np.log1p(p * time / (alpha + T))) / p
    return alive * total
