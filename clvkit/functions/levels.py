"""Lasting levels of a weekly series, found by dynamic programming over all cuts."""

from __future__ import annotations

import numpy as np

#: Sums this close to each other, relative to their size, count as equal.
EQUAL = 1e-9


def _level_costs(y: np.ndarray, least: int) -> np.ndarray:
    """Entry (i, j): squared differences of weeks i to j - 1 from their mean; infinite if too few."""
    # Whole numbers stay exact when a whole number is taken off.
    y = y - np.round(y.mean())
    total = np.concatenate([[0.0], np.cumsum(y)])
    squares = np.concatenate([[0.0], np.cumsum(y * y)])
    start, end = np.arange(len(y) + 1)[:, None], np.arange(len(y) + 1)[None, :]
    weeks = end - start
    cost = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / np.maximum(weeks, 1)
    return np.where(weeks >= least, np.maximum(cost, 0.0), np.inf)


def level_starts(y: np.ndarray, least: int, strength: float) -> list[int]:
    """First weeks of all levels but the first, such that the cost of all levels is least.

    A level is at least ``least`` weeks long.  Its cost is the squared differences from its
    mean; each cut costs ``strength * s * ln(weeks)``, where s is half the mean squared
    difference between neighbouring weeks.  Among equal costs the fewest cuts win, then
    the earliest.
    """
    n = len(y)
    if n < 2 * least:
        return []
    cut = strength * np.mean(np.diff(y) ** 2) / 2 * np.log(n)
    cost = _level_costs(y, least)
    # rest[k][i]: least cost of the weeks from i on with exactly k cuts.
    rest = [cost[:, n]]
    best = rest[0][0]
    while (len(rest) + 1) * least <= n and len(rest) * cut < best:
        rest.append(np.min(cost + rest[-1][None, :], axis=1))
        best = min(best, rest[-1][0] + (len(rest) - 1) * cut)
    allowed = best * (1 + EQUAL)
    cuts = next(k for k, costs in enumerate(rest) if costs[0] + k * cut <= allowed)
    starts, spent, at = [], cuts * cut, 0
    for left in range(cuts - 1, -1, -1):
        totals = spent + cost[at] + rest[left]
        # Rounding may lift every total just over the limit.
        after = int(np.argmax(totals <= max(allowed, totals.min())))
        spent += cost[at, after]
        starts.append(after)
        at = after
    return starts
