"""Resampled fits against a plain bootstrap, and portfolio values against the exact series."""

import numpy as np
import pytest

from clvkit.functions import hypergeometric, likelihoods, portfolio
from clvkit.operators import uncertainty
from clvkit.settings import DEFAULTS


def test_quadrature_matches_the_series():
    rng = np.random.default_rng(1)
    x = np.array([0.0, 0.0, 1.0, 2.0, 7.0, 40.0, 300.0])
    T = np.array([3.0, 400.0, 90.0, 500.0, 500.0, 450.0, 500.0])
    tx = np.where(x > 0, T * rng.uniform(0.1, 1.0, len(x)), 0.0)
    theta = np.array([[0.565, 28.2, 0.154, 0.935], [0.8, 60.0, 1.0, 2.5], [0.3, 8.0, 0.5, 0.5], [2.0, 90.0, 2.4, 5.0]])
    months = np.arange(1, 37)
    discount = (1 + 0.1 / 12) ** -months.astype(float)
    got = portfolio.discounted_purchases(x, tx, T, theta, 30.0 * months, discount - np.append(discount[1:], 0.0))
    for column, (r, alpha, a, b) in zip(got.T, theta):
        curve = hypergeometric.purchase_curve(30.0 * months, x, tx, T, *(np.full(len(x), v) for v in (r, alpha, a, b)))
        assert column == pytest.approx(hypergeometric.discounted_increments(curve, 0.1 / 12), rel=2e-3)


def test_resamples_draw_customers_evenly():
    drawn = likelihoods.resample_weights(np.arange(20_000), np.arange(0, 40))
    assert (drawn[:, 0] == 1).all()
    assert drawn[:, 1:].mean(axis=0) == pytest.approx(1.0, abs=0.04)
    assert drawn[:, 1:].var() == pytest.approx(1.0, abs=0.02)
    assert abs(np.corrcoef(drawn[:, 1:].T) - np.eye(39)).max() < 0.04


def test_intervals_match_repeated_samples(spark):
    """The spread of refits is that of fits on fresh customers of the same kind."""
    rng = np.random.default_rng(3)

    def customers(n):
        x = rng.poisson(rng.gamma(1.2, 2.0, n))
        T = rng.uniform(100, 400, n).round()
        tx = np.where(x > 0, (T * rng.beta(2, 1, n)).round(), 0)
        m = rng.gamma(6.0 * np.maximum(x, 1), 1 / rng.gamma(3.0, 1 / 60.0, n)) / np.maximum(x, 1)
        return list(zip(map(str, range(n)), map(int, x), map(int, tx), map(int, T), map(float, m)))

    schema = "customer_id STRING, frequency LONG, recency LONG, tenure LONG, monetary DOUBLE"
    table = spark.createDataFrame(customers(1500), schema).repartition(3)
    found = {r["quantity"]: r for r in uncertainty.value_uncertainty(table, resamples=80).intervals.collect()}
    assert len(found) == 8 and all(r["lower"] < r["estimate"] < r["upper"] for r in found.values())
    again = uncertainty.value_uncertainty(table.orderBy("monetary"), resamples=80)
    for row in again.intervals.collect():
        assert row["lower"] == pytest.approx(found[row["quantity"]]["lower"], rel=1e-4)
    assert again.unfinished == 0
    from clvkit.operators import fitting

    fresh = [fitting.fit_bgnbd(spark.createDataFrame(customers(1500), schema), DEFAULTS).params.r for _ in range(8)]
    width = found["r"]["upper"] - found["r"]["lower"]
    assert np.std(fresh, ddof=1) * 3.92 == pytest.approx(width, rel=0.7)
