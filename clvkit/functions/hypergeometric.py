"""Vectorised BG/NBD purchase forecasts for Arrow-batched pandas UDFs.

A customer's 36-month value needs the expected purchases at 36 horizons, each
with its own hypergeometric series.  Customers with equally many purchases share
the coefficients of these series, so NumPy sums them together over a whole Arrow
batch.  A series runs until the next term is below 1e-17 of the sum (allowing for
the geometric tail near z = 1), so precision holds as ``z = t / (alpha + T + t)``
nears 1.
"""

from __future__ import annotations

import numpy as np


#: Values summed at once, few enough to stay in the processor's cache.
BLOCK = 4096


def _terms(A: float, B: float, C: float, z: float, tol: float, max_terms: int) -> np.ndarray:
    """The terms of the series at ``z``, up to one whose tail no longer matters."""
    floor = max(abs(A), abs(B)) + max(-C, 0.0) + 2.0
    n = 64
    while True:
        n = min(n, max_terms)
        k = np.arange(n, dtype=float)
        terms = np.cumprod(np.concatenate([[1.0], (A + k) * (B + k) / ((C + k) * (k + 1.0)) * z]))
        least = tol * min(1.0, abs(terms.sum())) * max(1.0 - z, 1e-300)
        done = np.flatnonzero((np.abs(terms[1:]) <= least) & (k + 1.0 > floor) | (terms[1:] == 0.0))
        if done.size:
            return terms[: done[0] + 2]
        if n == max_terms:
            raise ArithmeticError(f"a hypergeometric series did not end within {max_terms} terms")
        n *= 4


def hyp2f1(A: np.ndarray, B: np.ndarray, C: np.ndarray, z: np.ndarray, tol: float = 1e-17, max_terms: int = 2_000_000) -> np.ndarray:
    """Gauss hypergeometric 2F1(A, B; C; z) for 0 <= z < 1, elementwise.

    Elements with equal A, B and C differ only in the powers of z.  They are sorted by z
    and summed block by block as polynomials with the terms of the block's largest z.
    """
    A, B, C, z = np.broadcast_arrays(*(np.asarray(v, dtype=float) for v in (A, B, C, z)))
    A, B, C, z = (v.ravel() for v in (A, B, C, z))
    total = np.ones_like(z)
    order = np.lexsort((z, C, B, A))
    order = order[z[order] > 0]
    A, B, C, z = (v[order] for v in (A, B, C, z))
    other = (np.diff(A) != 0) | (np.diff(B) != 0) | (np.diff(C) != 0)
    bounds = [0, *(np.flatnonzero(other) + 1), z.size]
    for first, end in zip(bounds[:-1], bounds[1:], strict=True):
        for start in range(first, end, BLOCK):
            part = slice(start, min(start + BLOCK, end))
            largest = z[part][-1]
            terms = _terms(A[start], B[start], C[start], largest, tol, max_terms)
            powers = z[part] / largest
            sums = np.full_like(powers, terms[-1])
            for term in terms[-2::-1]:
                sums *= powers
                sums += term
            total[order[part]] = sums
    return total


def prob_alive(x, tx, T, r, alpha, a, b) -> np.ndarray:
    x = np.asarray(x, dtype=float)
    log_odds = np.log(a) - np.log(np.where(x > 0, b + x - 1.0, 1.0)) + (r + x) * (np.log(alpha + T) - np.log(alpha + tx))
    with np.errstate(over="ignore"):
        return np.where(x > 0, 1.0 / (1.0 + np.exp(log_odds)), 1.0)


def _expected(t, x, tx, T, r, alpha, a, b) -> np.ndarray:
    c = a + b + x - 1.0
    z = t / (alpha + T + t)
    one_minus_z = (alpha + T) / (alpha + T + t)
    f = hyp2f1(a + b - 1.0 - r, a - 1.0, c, z).reshape(np.shape(z))
    value = prob_alive(x, tx, T, r, alpha, a, b) * c / (a - 1.0) * (1.0 - one_minus_z ** (a - 1.0) * f)
    return np.where(t > 0, value, 0.0)


def expected_purchases(t, x, tx, T, r, alpha, a, b) -> np.ndarray:
    """Expected purchases in the next ``t`` days; arrays broadcast together."""
    t, x, tx, T, r, alpha, a, b = np.broadcast_arrays(
        *(np.asarray(v, dtype=float) for v in (t, x, tx, T, r, alpha, a, b))
    )
    singular = (a == 1.0) | ((x == 0) & (a + b == 1.0))
    out = _expected(t, x, tx, T, r, alpha, np.where(singular, a + 1e-6, a), b)
    if singular.any():
        lower = _expected(t, x, tx, T, r, alpha, a - 1e-6, b)
        out = np.where(singular, (out + lower) / 2.0, out)
    return out


def purchase_curve(horizons, x, tx, T, r, alpha, a, b) -> np.ndarray:
    """Expected purchases at each horizon: array of shape (rows, horizons).

    Rows with the same history and parameters are computed once.
    """
    h = np.asarray(horizons, dtype=float)[None, :]
    cols = np.array([np.asarray(v, dtype=float) for v in (x, tx, T, r, alpha, a, b)])
    order = np.lexsort(cols)
    cols = cols[:, order]
    new = np.concatenate([[True], (np.diff(cols) != 0).any(axis=0)])[: order.size]
    curve = np.empty((order.size, h.size))
    curve[order] = expected_purchases(h, *cols[:, new, None])[np.cumsum(new) - 1]
    return curve


def discounted_increments(curve: np.ndarray, monthly_rate: float) -> np.ndarray:
    """Sum over months i of (E_i - E_(i-1)) / (1 + rate)^i with E_0 = 0."""
    inc = np.diff(np.concatenate([np.zeros((curve.shape[0], 1)), curve], axis=1), axis=1)
    disc = (1.0 + monthly_rate) ** -np.arange(1, curve.shape[1] + 1, dtype=float)
    return inc @ disc
