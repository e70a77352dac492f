"""Penalised maximum-likelihood fits of the BG/NBD and Gamma-Gamma models.

Each fit is a damped Newton search over log-parameters.  One Spark aggregation per
step returns the summed log-likelihood with its analytic gradient and Hessian, so only
a few dozen numbers reach the driver and the customer table is read once per step,
never collected.  Many weightings of the customers can be fitted at once: they share
every pass over the table.  The input is checkpointed first, so lost executors re-read
a short lineage.

Objectives (means over customers, minimised):

* BG/NBD: ``-mean(l) + penalty * (r^2 + (alpha/s)^2 + a^2 + b^2)`` with times
  divided by ``s = max T`` during the fit; alpha is reported in days.
* Gamma-Gamma: ``-mean(l) + penalty * (p^2 + q^2 + v^2)`` over repeat buyers,
  money not rescaled.

The search starts from 0.1 for every parameter, modifies the Hessian to be
positive definite (absolute eigenvalues), caps steps, backtracks on the
Armijo rule and stops when the largest log-parameter gradient is below
``tol``; ``converged`` is false when it stopped before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvkit.functions import likelihoods
from clvkit.operators.params import BGNBDParams, FitResult, GammaGammaParams
from clvkit.session import cut_lineage
from clvkit.settings import DEFAULTS, ValuationSettings

# Python workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(likelihoods)

ROWS_AT_ONCE = 100_000  # customers times weightings that a task evaluates together
LOG_BOUNDS = (-30.0, 30.0)
LONGEST_STEP = 2.0


def sums_by_set(data: DataFrame, sets: np.ndarray, evaluate: Callable[[pd.DataFrame, np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up ``evaluate(customers, weights)`` over all customers, one row for each set.

    ``sets`` numbers the weightings (see ``resample_weights``).  Tasks add up their own
    customers first, and Spark the tasks.
    """
    rows_at_once = max(1, ROWS_AT_ONCE // len(sets))

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for start in range(0, len(batch), rows_at_once):
                part = batch.iloc[start : start + rows_at_once]
                found = evaluate(part, likelihoods.resample_weights(part["key"].to_numpy(), sets))
                total = found if total is None else total + found
        if total is not None:
            yield pd.DataFrame({"place": range(len(total)), "sums": list(total)})

    parts = data.mapInPandas(partial, "place int, sums array<double>")
    width = parts.select("place", F.posexplode("sums").alias("column", "value"))
    found = width.groupBy("place", "column").agg(F.sum("value").alias("value")).toPandas()
    if found.empty:
        raise ValueError("cannot fit a model on zero customers")
    return found.pivot(index="place", columns="column", values="value").to_numpy()


@dataclass
class Search:
    """Where each search ended: parameters, objective, whether at the optimum, and steps."""

    theta: np.ndarray
    objective: np.ndarray
    converged: np.ndarray
    steps: np.ndarray


def penalised(sums: np.ndarray, theta: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Objective, gradient and Hessian in log-parameters, from sums as ``likelihoods`` gives them."""
    k = theta.shape[1]
    n = sums[:, 0]
    value = -sums[:, 1] / n + penalty * (theta**2).sum(axis=1)
    gradient = theta * (-sums[:, 2 : 2 + k] / n[:, None] + 2 * penalty * theta)
    hessian = np.zeros((len(theta), k, k))
    rows, columns = np.triu_indices(k)
    hessian[:, rows, columns] = hessian[:, columns, rows] = -sums[:, 2 + k :] / n[:, None]
    hessian += 2 * penalty * np.eye(k)
    hessian = theta[:, :, None] * theta[:, None, :] * hessian + gradient[:, :, None] * np.eye(k)
    return value, gradient, hessian


def _newton_steps(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    values, vectors = np.linalg.eigh(hessian)
    values = np.abs(values)
    values = np.maximum(values, 1e-8 * np.maximum(1.0, values.max(axis=1, keepdims=True)))
    step = -np.einsum("nij,nj->ni", vectors, np.einsum("nji,nj->ni", vectors, gradient) / values)
    return step * np.minimum(1.0, LONGEST_STEP / np.maximum(np.abs(step).max(axis=1, keepdims=True), 1e-300))


def newton_minimise(
    sums: Callable[[np.ndarray, np.ndarray], np.ndarray],
    start: np.ndarray,
    penalty: float,
    max_iter: int = 100,
    tol: float = 1e-9,
) -> Search:
    """Minimise each row's objective over log-parameters, all rows side by side.

    ``sums(rows, theta)`` gives the likelihood sums of the chosen rows.
    """
    everyone = np.arange(len(start))
    phi = np.log(start)
    value, gradient, hessian = penalised(sums(everyone, start), start, penalty)
    steps, scale = np.zeros(len(start), int), np.ones(len(start))
    direction = _newton_steps(gradient, hessian)
    usable = np.isfinite(value)
    while True:
        open_rows = usable & (np.abs(gradient).max(axis=1) >= tol) & (steps < max_iter) & (scale > 2.0**-30)
        rows = np.flatnonzero(open_rows)
        if not len(rows):
            break
        slope = (gradient[rows] * direction[rows]).sum(axis=1)
        tried = np.clip(phi[rows] + scale[rows, None] * direction[rows], *LOG_BOUNDS)
        new_value, new_gradient, new_hessian = penalised(sums(rows, np.exp(tried)), np.exp(tried), penalty)
        # The last digits of the objective are noise once a search is at its optimum.
        allowed = value[rows] + 1e-4 * scale[rows] * slope + 1e-14 * np.abs(value[rows])
        better = np.isfinite(new_value) & np.isfinite(new_gradient).all(axis=1) & (new_value <= allowed)
        scale[rows[~better]] /= 2
        done = rows[better]
        # Rounding keeps some gradients from falling below the tolerance.
        stuck = (np.abs(new_gradient[better]).max(axis=1) < 1e-7) & (
            np.abs(new_gradient[better]).max(axis=1) >= 0.5 * np.abs(gradient[done]).max(axis=1)
        )
        phi[done], value[done] = tried[better], new_value[better]
        gradient[done], hessian[done] = new_gradient[better], new_hessian[better]
        direction[done] = _newton_steps(gradient[done], hessian[done])
        steps[done] += 1
        scale[done] = np.where(stuck, 0.0, 1.0)
    converged = usable & (np.abs(gradient).max(axis=1) < max(tol, 1e-6))
    return Search(np.exp(phi), value, converged, steps)


def purchase_histories(summary: DataFrame) -> DataFrame:
    """What the purchase model is fitted on: x, tx and T of every customer."""
    key = F.xxhash64("customer_id") if "customer_id" in summary.columns else F.lit(0).cast("long")
    return summary.select(
        key.alias("key"),
        F.col("frequency").cast("double").alias("x"),
        F.col("recency").cast("double").alias("tx"),
        F.col("tenure").cast("double").alias("T"),
    )


def spend_histories(repeat: DataFrame) -> DataFrame:
    """What the spend model is fitted on: x and m of every repeat buyer."""
    key = F.xxhash64("customer_id") if "customer_id" in repeat.columns else F.lit(0).cast("long")
    return repeat.where(F.col("frequency") > 0).select(
        key.alias("key"), F.col("frequency").cast("double").alias("x"), F.col("monetary").cast("double").alias("m")
    )


def _bgnbd_sums(data: DataFrame, sets: np.ndarray, scales: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    def sums(rows: np.ndarray, theta: np.ndarray) -> np.ndarray:
        scale = scales[rows]

        def evaluate(part: pd.DataFrame, weights: np.ndarray) -> np.ndarray:
            x, tx, T = (part[c].to_numpy() for c in ("x", "tx", "T"))
            return likelihoods.bgnbd_sums(x, tx[:, None] / scale, T[:, None] / scale, weights, theta)

        return sums_by_set(data, sets[rows], evaluate)

    return sums


def longest_tenures(data: DataFrame, sets: np.ndarray) -> np.ndarray:
    """The longest T among the customers of each weighting."""

    def longest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start : start + 1000]
                drawn = likelihoods.resample_weights(part["key"].to_numpy(), sets) > 0
                yield pd.DataFrame({"place": range(len(sets)), "T": (drawn * part["T"].to_numpy()[:, None]).max(axis=0)})

    found = data.mapInPandas(longest, "place int, T double").groupBy("place").agg(F.max("T").alias("T")).toPandas()
    if found.empty:
        raise ValueError("cannot fit a model on zero customers")
    return found.sort_values("place")["T"].clip(lower=1.0).to_numpy()


def search_bgnbd(data: DataFrame, sets: np.ndarray, start, penalty: float, max_iter: int = 100, tol: float = 1e-9) -> Search:
    """Fit every weighting; ``start`` and the result have alpha in days."""
    scales = longest_tenures(data, sets)
    in_days = np.stack([np.ones_like(scales), scales, np.ones_like(scales), np.ones_like(scales)], axis=1)
    first = np.full((len(sets), 4), 0.1) if start is None else start / in_days
    found = newton_minimise(_bgnbd_sums(data, sets, scales), first, penalty, max_iter, tol)
    found.theta = found.theta * in_days
    return found


def search_gamma_gamma(data: DataFrame, sets: np.ndarray, start, penalty: float, max_iter: int = 100, tol: float = 1e-9) -> Search:
    """Fit every weighting of the repeat buyers."""

    def sums(rows: np.ndarray, theta: np.ndarray) -> np.ndarray:
        return sums_by_set(
            data,
            sets[rows],
            lambda part, weights: likelihoods.gamma_gamma_sums(part["x"].to_numpy(), part["m"].to_numpy(), weights, theta),
        )

    return newton_minimise(sums, np.full((len(sets), 3), 0.1) if start is None else start, penalty, max_iter, tol)


ALL_ONCE = np.zeros(1, np.int64)  # the weighting that has every customer once


def _result(kind: type, found: Search) -> FitResult:
    return FitResult(kind(*map(float, found.theta[0])), float(found.objective[0]), bool(found.converged[0]), int(found.steps[0]))


def fit_bgnbd(
    summary: DataFrame, settings: ValuationSettings = DEFAULTS, max_iter: int = 100, tol: float = 1e-9
) -> FitResult:
    """Fit r, alpha, a, b to every summary customer (one-time buyers included)."""
    data = cut_lineage(purchase_histories(summary))
    return _result(BGNBDParams, search_bgnbd(data, ALL_ONCE, None, settings.penalty, max_iter, tol))


def fit_gamma_gamma(
    repeat: DataFrame, settings: ValuationSettings = DEFAULTS, max_iter: int = 100, tol: float = 1e-9
) -> FitResult:
    """Fit p, q, v to the repeat buyers' order counts and mean order values."""
    data = cut_lineage(spend_histories(repeat))
    return _result(GammaGammaParams, search_gamma_gamma(data, ALL_ONCE, None, settings.penalty, max_iter, tol))


def bgnbd_objective(summary: DataFrame, params: BGNBDParams, penalty: float = 0.01) -> float:
    """The BG/NBD fit objective at ``params`` (alpha in days)."""
    data = purchase_histories(summary)
    scales = longest_tenures(data, ALL_ONCE)
    theta = np.array([[params.r, params.alpha / scales[0], params.a, params.b]])
    return float(penalised(_bgnbd_sums(data, ALL_ONCE, scales)(ALL_ONCE, theta), theta, penalty)[0][0])
