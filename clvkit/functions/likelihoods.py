"""Sums of both models' log-likelihoods with their derivatives, in NumPy.

Each function takes a batch of customers, many parameter sets and the weight of each
customer under each set, and returns one row of sums per set: the weights, the
log-likelihood, its gradient and the upper triangle of its Hessian.  Terms in the
log-gamma function depend on a customer's purchase count alone, so they are evaluated
once for each count in the batch.
"""

from __future__ import annotations

import numpy as np

SHIFT = 8
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: Chances of drawing at most 0, 1, 2, ... times when as many are drawn as there are.
POISSON = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 18)]))


def gamma_family(z: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-gamma, digamma and trigamma of positive numbers, to about 1e-13."""
    low = z[..., None] + np.arange(SHIFT)
    w = z + SHIFT
    i, i2 = 1 / w, 1 / (w * w)
    log_gamma = (w - 0.5) * np.log(w) - w + 0.5 * np.log(2 * np.pi)
    log_gamma += i * (1 / 12 - i2 * (1 / 360 - i2 * (1 / 1260 - i2 * (1 / 1680 - i2 / 1188))))
    digamma = np.log(w) - i / 2 - i2 * (1 / 12 - i2 * (1 / 120 - i2 * (1 / 252 - i2 * (1 / 240 - i2 / 132))))
    trigamma = i + i2 / 2 + i * i2 * (1 / 6 - i2 * (1 / 30 - i2 * (1 / 42 - i2 * (1 / 30 - i2 * 5 / 66))))
    return log_gamma - np.log(low).sum(-1), digamma - (1 / low).sum(-1), trigamma + (1 / low**2).sum(-1)


def resample_weights(keys: np.ndarray, sets: np.ndarray) -> np.ndarray:
    """How often each customer is drawn in each resample, from hashes of both.

    Set 0 has every customer once.  The draws don't depend on order or partitions.
    """
    with np.errstate(over="ignore"):
        x = keys.astype(np.int64).view(np.uint64)[:, None] + sets.astype(np.uint64)[None, :] * GOLDEN
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        x ^= x >> np.uint64(31)
    drawn = np.searchsorted(POISSON, (x >> np.uint64(11)) * 2.0**-53, side="right")
    return np.where(sets == 0, 1.0, drawn)


def _per_count(x: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct purchase counts as a column, and the weights of their customers."""
    counts, place = np.unique(x, return_inverse=True)
    total = np.zeros((len(counts), weights.shape[1]))
    np.add.at(total, place, weights)
    return counts[:, None], total


def _triangle(rows: dict[tuple[int, int], np.ndarray], k: int, like: np.ndarray) -> list[np.ndarray]:
    return [rows.get((i, j), np.zeros_like(like)) for i in range(k) for j in range(i, k)]


def bgnbd_sums(x, tx, T, weights: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Sums for parameter sets (r, alpha, a, b); times may differ by set."""
    r, alpha, a, b = theta.T
    x = x[:, None]
    repeat = x > 0
    aT, atx, bx = alpha + T, alpha + tx, np.where(repeat, b + x - 1, 1.0)
    u = -(r + x) * np.log(aT)
    w = np.where(repeat, np.log(a) - np.log(bx) - (r + x) * np.log(atx), -np.inf)
    joint = np.logaddexp(u, w)
    rho = np.exp(w - joint)
    du = [-np.log(aT), -(r + x) / aT, 0.0, 0.0]
    dw = [-np.log(atx), -(r + x) / atx, 1 / a, -1 / bx]
    d2u = {(0, 1): -1 / aT, (1, 1): (r + x) / aT**2}
    d2w = {(0, 1): -1 / atx, (1, 1): (r + x) / atx**2, (2, 2): -1 / a**2, (3, 3): 1 / bx**2}
    total = lambda v: (weights * v).sum(axis=0)
    n = weights.sum(axis=0)
    gradient = [total((1 - rho) * du[i] + rho * dw[i]) for i in range(4)]
    hessian = {
        (i, j): total(
            rho * (1 - rho) * (dw[i] - du[i]) * (dw[j] - du[j])
            + (1 - rho) * d2u.get((i, j), 0.0)
            + rho * d2w.get((i, j), 0.0)
        )
        for i in range(4)
        for j in range(i, 4)
    }
    counts, by_count = _per_count(x[:, 0], weights)
    terms = [(1, (0,), r), (1, (3,), b), (-1, (2, 3), a + b)]
    value = total(joint) + n * r * np.log(alpha)
    gradient[0] = gradient[0] + n * np.log(alpha)
    gradient[1] = gradient[1] + n * r / alpha
    hessian[0, 1] += n / alpha
    hessian[1, 1] -= n * r / alpha**2
    for sign, names, start in terms:  # log-gamma of start + x over that of start
        with_x, alone = gamma_family(start + counts), gamma_family(start)
        value, first, second = (
            add + sign * ((by_count * many).sum(axis=0) - n * one)
            for add, many, one in zip((value, 0.0, 0.0), with_x, alone)
        )
        for i in names:
            gradient[i] = gradient[i] + first
            for j in names:
                if i <= j:
                    hessian[i, j] = hessian[i, j] + second
    return np.stack([n, value, *gradient, *_triangle(hessian, 4, n)], axis=1)


def gamma_gamma_sums(x, m, weights: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Sums for parameter sets (p, q, v) over customers with repeat orders."""
    p, q, v = theta.T
    counts, by_count = _per_count(x, weights)
    x, m = x[:, None], m[:, None]
    s, k = x * m + v, p * x + q
    ls = np.log(s)
    total = lambda value: (weights * value).sum(axis=0)
    of_count = lambda value: (by_count * value).sum(axis=0)
    n = weights.sum(axis=0)
    both, only_p, only_q = gamma_family(p * counts + q), gamma_family(p * counts), gamma_family(q)
    value = of_count(both[0] - only_p[0]) + n * (q * np.log(v) - only_q[0])
    value += total((p * x - 1) * np.log(m) + p * x * np.log(x) - k * ls)
    gradient = [
        of_count(counts * (both[1] - only_p[1])) + total(x * (np.log(m) + np.log(x) - ls)),
        of_count(both[1]) + n * (np.log(v) - only_q[1]) - total(ls),
        n * q / v - total(k / s),
    ]
    hessian = {
        (0, 0): of_count(counts**2 * (both[2] - only_p[2])),
        (0, 1): of_count(counts * both[2]),
        (0, 2): -total(x / s),
        (1, 1): of_count(both[2]) - n * only_q[2],
        (1, 2): n / v - total(1 / s),
        (2, 2): total(k / s**2) - n * q / v**2,
    }
    return np.stack([n, value, *gradient, *_triangle(hessian, 3, n)], axis=1)
