"""How far to trust the fitted models: intervals from refits on resampled customers.

Every resample draws whole customers with replacement.  How often one is drawn is a
Poisson number from a hash of the customer and the resample, so all resamples share each
pass over the customers, nothing is copied, and the draws stay the same whatever the
order or partitions.  The portfolio value is that of the actual customers under each
refit.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvkit.functions import portfolio
from clvkit.operators import fitting, scoring
from clvkit.operators.params import BGNBD_NAMES, GAMMA_GAMMA_NAMES, BGNBDParams, GammaGammaParams
from clvkit.session import cut_lineage
from clvkit.settings import DEFAULTS, ValuationSettings

cloudpickle.register_pickle_by_value(portfolio)

RESAMPLES = 200
LEVEL = 0.95
PORTFOLIO = "portfolio_value"
REFIT_TOLERANCE = 1e-6  # far below what resampling changes


@dataclass
class Uncertainty:
    """``intervals``: quantity, estimate, lower, upper; ``resamples``: every refit; ``unfinished``: refits that did not converge."""

    intervals: DataFrame
    resamples: DataFrame
    unfinished: int


def portfolio_values(customers: DataFrame, bg: np.ndarray, gg: np.ndarray, settings: ValuationSettings = DEFAULTS) -> np.ndarray:
    """Total model value of all customers under each parameter set, by quadrature."""
    months = np.arange(1, settings.months + 1)
    discount = (1 + settings.annual_discount / 12) ** -months.astype(float)
    # A month's purchases are the difference of two horizons, so a horizon counts twice.
    weights = discount - np.append(discount[1:], 0.0)
    horizons = settings.month_days * months.astype(float)
    rows_at_once = max(1, fitting.ROWS_AT_ONCE // len(bg))
    p, q, v = gg.T

    def valued(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(bg))
        for batch in batches:
            for start in range(0, len(batch), rows_at_once):
                x, tx, T, m = (batch[c].to_numpy()[start : start + rows_at_once] for c in ("x", "tx", "T", "m"))
                bought = portfolio.discounted_purchases(x, tx, T, bg, horizons, weights)
                x, m = x[:, None], m[:, None]
                total += (bought * p * (v + x * m) / (p * x + q - 1)).sum(axis=0)
        yield pd.DataFrame({"place": range(len(bg)), "value": settings.margin * total})

    columns = [F.col(c).cast("double").alias(n) for c, n in (("frequency", "x"), ("recency", "tx"), ("tenure", "T"), ("monetary", "m"))]
    found = customers.select(*columns).mapInPandas(valued, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return found.toPandas().sort_values("place")["value"].to_numpy()


def value_uncertainty(
    customers: DataFrame, settings: ValuationSettings = DEFAULTS, resamples: int = RESAMPLES, level: float = LEVEL
) -> Uncertainty:
    """Fit both models once on all customers and once on each resample.

    ``customers`` is the customer summary, checkpointed: it is read many times.  Lower
    and upper bounds leave out equal shares of the refits, those that did not converge
    included.
    """
    purchases = cut_lineage(fitting.purchase_histories(customers))
    spend = cut_lineage(fitting.spend_histories(customers))
    sets = np.arange(1, resamples + 1)
    fits = []
    for search, data in ((fitting.search_bgnbd, purchases), (fitting.search_gamma_gamma, spend)):
        once = search(data, fitting.ALL_ONCE, None, settings.penalty)
        start = np.repeat(once.theta, resamples, axis=0)
        fits.append((once, search(data, sets, start, settings.penalty, tol=REFIT_TOLERANCE)))
    (bg, bg_refits), (gg, gg_refits) = fits
    converged = bg_refits.converged & gg_refits.converged
    unfinished = int((~converged).sum())
    if unfinished:
        warnings.warn(f"{unfinished} of {resamples} resample fits did not converge", RuntimeWarning, stacklevel=2)

    stored = BGNBDParams(*map(float, bg.theta[0])), GammaGammaParams(*map(float, gg.theta[0]))
    scored = scoring.with_model_scores(customers, stored[0].cols(), stored[1].cols(), settings)
    value = scored.agg(F.sum("bgnbd_clv")).first()[0]
    values = portfolio_values(
        customers, np.concatenate([bg.theta, bg_refits.theta]), np.concatenate([gg.theta, gg_refits.theta]), settings
    )
    names = [*BGNBD_NAMES, *GAMMA_GAMMA_NAMES, PORTFOLIO]
    estimates = [*bg.theta[0], *gg.theta[0], value]
    # The refits are valued by quadrature; the exact value of the estimate corrects it.
    refits = np.column_stack([bg_refits.theta, gg_refits.theta, values[1:] * (value / values[0])])
    ends = np.nanquantile(refits, [(1 - level) / 2, (1 + level) / 2], axis=0)
    spark = customers.sparkSession
    rows = [(n, *map(float, numbers)) for n, *numbers in zip(names, estimates, *ends)]
    listed = [(int(i), *map(float, row), bool(ok)) for i, row, ok in zip(sets, refits, converged)]
    return Uncertainty(
        spark.createDataFrame(rows, "quantity STRING, estimate DOUBLE, lower DOUBLE, upper DOUBLE"),
        spark.createDataFrame(listed, f"resample INT, {', '.join(f'{n} DOUBLE' for n in names)}, converged BOOLEAN"),
        unfinished,
    )
