"""Exact and approximate quantiles without gathering a column in one task.

Spark's exact ``percentile`` aggregate buffers every value of a group in one
task, which does not survive a customer table of billions of rows.  The exact
quantiles here are found by distributed selection instead:

1. one job counts the values and asks ``percentile_approx`` for candidate values
   a few rank-error steps around each target rank;
2. one job counts, for every candidate ``c``, the values ``< c`` and ``<= c``;
   a candidate whose rank range holds the target rank is the exact order
   statistic, otherwise the two nearest candidates bracket it;
3. an open bracket repeats step 1 on the values inside it.

Several columns share each job.  The same steps run at every size, and only
candidates reach the driver.  Each
round shrinks a bracket by the sketch's accuracy, so 10^12 values need three
rounds.  Quantiles interpolate linearly between order statistics: the p quantile
sits at position ``p * (n - 1)`` counting from 0.
NULL and NaN values are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Relative rank error of one round is one over this.
ACCURACY = 10_000


def _number(col: Column) -> Column:
    v = col.cast("double")
    return F.when(~F.isnan(v), v)


def _inside(v: Column, lo: float | None, hi: float | None) -> Column:
    c = F.lit(True)
    if lo is not None:
        c = c & (v > F.lit(lo))
    if hi is not None:
        c = c & (v < F.lit(hi))
    return c


def _candidates(values: DataFrame, brackets: Mapping[tuple, Sequence[float]], accuracy: int) -> dict[str, set[float]]:
    """Per column, approximate quantiles of the values inside each of its brackets."""
    row = values.agg(
        *[
            F.percentile_approx(F.when(_inside(F.col(name), lo, hi), F.col(name)), list(probes), accuracy).alias(f"b{i}")
            for i, ((name, lo, hi), probes) in enumerate(brackets.items())
        ]
    ).first()
    found: dict[str, set[float]] = {}
    for (name, _, _), got in zip(brackets, row):
        found.setdefault(name, set()).update(got or [])
    return found


def _rank_counts(values: DataFrame, candidates: Mapping[str, set[float]]) -> dict[str, list[tuple[float, int, int]]]:
    """Per column and candidate c, in ascending order: c, how many values are < c and <= c."""
    asked = [(name, c) for name, cs in candidates.items() for c in sorted(cs)]
    aggs = []
    for i, (name, c) in enumerate(asked):
        aggs.append(F.count_if(F.col(name) < F.lit(c)).alias(f"lt{i}"))
        aggs.append(F.count_if(F.col(name) <= F.lit(c)).alias(f"le{i}"))
    row = values.agg(*aggs).first()
    counts: dict[str, list[tuple[float, int, int]]] = {}
    for i, (name, c) in enumerate(asked):
        counts.setdefault(name, []).append((c, int(row[2 * i]), int(row[2 * i + 1])))
    return counts


def _search(
    values: DataFrame, ranks: Mapping[str, Iterable[int]], sizes: Mapping[str, int], accuracy: int
) -> dict[tuple[str, int], float]:
    """Exact value at each (column, rank); every round serves all columns with two jobs."""
    found: dict[tuple[str, int], float] = {}
    # per target: open bracket (lo, hi) and the counts #(v <= lo), #(v < hi)
    state: dict[tuple[str, int], tuple[float | None, float | None, int, int]] = {
        (name, int(k)): (None, None, 0, sizes[name]) for name, ks in ranks.items() for k in ks
    }
    while still_open := [target for target in state if target not in found]:
        brackets: dict[tuple, set[float]] = {}
        for name, k in still_open:
            lo, hi, base, upper = state[name, k]
            centre = (k - base + 0.5) / (upper - base)
            brackets.setdefault((name, lo, hi), set()).update(
                min(1.0, max(0.0, centre + j / accuracy)) for j in (-3, -1, 0, 1, 3)
            )
        counts = _rank_counts(values, _candidates(values, brackets, accuracy))
        for name, k in still_open:
            lo, hi, base, upper = state[name, k]
            for c, lt, le in counts[name]:
                if lt <= k < le:
                    found[name, k] = c
                    break
                if le <= k and (lo is None or c > lo):
                    lo, base = c, le
                if lt > k and (hi is None or c < hi):
                    hi, upper = c, lt
            state[name, k] = (lo, hi, base, upper)
    return found


def order_statistics(
    df: DataFrame,
    col: str,
    ranks: Sequence[int],
    n: int | None = None,
    accuracy: int = ACCURACY,
) -> dict[int, float]:
    """Exact values at 0-based ``ranks`` of ``df[col]`` in ascending order.

    ``df`` should be checkpointed: it is read a few times.  Every round leaves out
    at least the values at the ends of a bracket, so the search always ends.
    """
    values = df.select(_number(F.col(col)).alias("v"))
    if n is None:
        n = int(values.agg(F.count("v")).first()[0])
    return {k: v for (_, k), v in _search(values, {"v": ranks}, {"v": n}, accuracy).items()}


def exact_quantiles_of(
    df: DataFrame, columns: Mapping[str, tuple[Column, Sequence[float]]], accuracy: int = ACCURACY
) -> dict[str, list[float | None]]:
    """Linearly interpolated quantiles of several columns, found by one shared search.

    ``columns`` gives each result's name, its values and the probabilities asked for;
    a column without values has None for each.
    """
    if not columns:
        return {}
    values = df.select(*[_number(c).alias(name) for name, (c, _) in columns.items()])
    sizes = values.agg(*[F.count(F.col(name)).alias(name) for name in columns]).first().asDict()
    ends = {
        name: [(h := p * (sizes[name] - 1), k := math.floor(h), min(k + 1, sizes[name] - 1)) for p in probs]
        for name, (_, probs) in columns.items()
        if sizes[name]
    }
    ranks = {name: {k for _, *pair in spots for k in pair} for name, spots in ends.items()}
    stats = _search(values, ranks, sizes, accuracy)
    return {
        name: [stats[name, lo] + (stats[name, hi] - stats[name, lo]) * (h - lo) for h, lo, hi in ends[name]]
        if name in ends
        else [None for _ in probs]
        for name, (_, probs) in columns.items()
    }


def exact_quantiles(
    df: DataFrame, col: str, probs: Sequence[float], accuracy: int = ACCURACY
) -> list[float | None]:
    """Linearly interpolated quantiles of ``df[col]`` at ``probs`` (None if empty)."""
    return exact_quantiles_of(df, {"v": (F.col(col), probs)}, accuracy)["v"]


def exact_medians(df: DataFrame, *cols: str) -> tuple[float | None, ...]:
    """Medians of several columns."""
    found = exact_quantiles_of(df, {f"v{i}": (F.col(c), [0.5]) for i, c in enumerate(cols)})
    return tuple(median for (median,) in found.values())


def exact_median(df: DataFrame, col: str) -> float | None:
    """Median; an even count takes the mean of the two middle values."""
    return exact_quantiles(df, col, [0.5])[0]


def approx_quantile_row(df: DataFrame, col: str, probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """One lazy row ``q`` (array) of approximate quantiles: rank error <= n / accuracy."""
    return df.agg(F.percentile_approx(_number(F.col(col)), list(probs), accuracy).alias("q"))
