"""Model formulas, the series against published values, and the fits."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clvkit.functions import bgnbd, gamma_gamma
from clvkit.functions import hypergeometric as H
from clvkit.functions.special import digamma, log_gamma, py_digamma, py_trigamma, trigamma
from clvkit.operators import fitting
from clvkit.operators.params import BGNBDParams

# (r, alpha, a, b), (x, tx, T), t, P(alive), E(t): values agreed by a posterior simulation.
VECTORS = [
    ((0.243, 4.414, 0.793, 2.426), (2, 30.43, 38.86), 39, 0.726579, 1.226028),
    ((0.243, 4.414, 0.793, 2.426), (0, 0, 38.86), 39, 1.0, 0.195098),
    ((0.8, 60, 0.2, 0.5), (0, 0, 5), 1080, 1.0, 6.761213),
    ((0.8, 60, 0.2, 2.5), (500, 270, 272), 1080, 0.991846, 1356.226445),
    ((0.8, 60, 0.2, 2.5), (4, 100, 270), 90, 0.459930, 0.589085),
]


@pytest.mark.parametrize("case", VECTORS)
def test_numpy_series_matches_vectors(case):
    (r, al, a, b), (x, tx, T), t, pa, e = case
    assert float(H.prob_alive(x, tx, T, r, al, a, b)) == pytest.approx(pa, abs=1e-6)
    assert float(H.expected_purchases(t, x, tx, T, r, al, a, b)) == pytest.approx(e, rel=1e-6)


def test_native_series_matches_numpy(spark):
    rows = [(float(x), float(tx), float(T), float(t)) for (_, (x, tx, T), t, _, _) in VECTORS]
    df = spark.createDataFrame(rows, "x DOUBLE, tx DOUBLE, tenure DOUBLE, horizon DOUBLE")
    for (r, al, a, b), (x, tx, T), t, _, e in VECTORS:
        got = df.where((F.col("x") == x) & (F.col("tenure") == T) & (F.col("horizon") == t)).select(
            bgnbd.expected_purchases(F.col("horizon"), F.col("x"), F.col("tx"), F.col("tenure"), r, al, a, b)
        ).first()[0]
        assert got == pytest.approx(float(H.expected_purchases(t, x, tx, T, r, al, a, b)), rel=1e-9)


def test_equal_histories_are_forecast_once(monkeypatch):
    x, tx, T = np.array([[2.0, 30, 90], [0, 0, 40], [2, 30, 90], [2, 31, 90], [0, 0, 40]]).T
    params = [np.full(5, v) for v in (0.45, 12.0, 0.9, 1.7)]
    horizons = np.array([30.0, 1080.0])
    alone = [H.expected_purchases(horizons, *row, 0.45, 12.0, 0.9, 1.7) for row in zip(x, tx, T, strict=True)]
    seen, forecast = [], H.expected_purchases
    monkeypatch.setattr(H, "expected_purchases", lambda t, x, *rest: seen.append(len(x)) or forecast(t, x, *rest))
    assert H.purchase_curve(horizons, x, tx, T, *params) == pytest.approx(np.array(alone), rel=1e-13)
    assert seen == [3]


def test_forecast_laws():
    t = np.array([0.0, 1.0, 30.0, 90.0, 365.0, 1080.0])
    e = H.expected_purchases(t, 3.0, 50.0, 200.0, 0.45, 12.0, 0.9, 1.7)
    assert e[0] == 0.0
    assert np.all(np.diff(e) > 0)


def test_singular_a_equal_one_is_smooth():
    near = H.expected_purchases(90.0, 2.0, 40.0, 100.0, 0.7, 45.0, 1.0 + 1e-4, 2.0)
    at = H.expected_purchases(90.0, 2.0, 40.0, 100.0, 0.7, 45.0, 1.0, 2.0)
    assert float(at) == pytest.approx(float(near), rel=1e-3)


def test_special_functions(spark):
    zs = [1e-6, 0.3, 1.0, 2.5, 7.9, 40.0, 1e5]
    df = spark.createDataFrame([(z,) for z in zs], "z DOUBLE")
    got = df.select("z", log_gamma(F.col("z")), digamma(F.col("z")), trigamma(F.col("z"))).collect()
    for z, lg, dg, tg in got:
        assert lg == pytest.approx(math.lgamma(z), rel=1e-11, abs=1e-11)
        assert dg == pytest.approx(py_digamma(z), rel=1e-11, abs=1e-9)
        assert tg == pytest.approx(py_trigamma(z), rel=1e-11)
    h = 1e-5
    for z in (0.7, 3.0, 12.0):
        assert py_digamma(z) == pytest.approx((math.lgamma(z + h) - math.lgamma(z - h)) / (2 * h), rel=1e-7)


def _draw_customers(rng, n, r, alpha, a, b):
    """Seeded draws from the BG/NBD process: (x, tx, T) per customer."""
    lam = rng.gamma(r, 1.0 / alpha, n)
    p = rng.beta(a, b, n)
    T = rng.uniform(100, 365, n)
    rows = []
    for i in range(n):
        t, x, tx = 0.0, 0, 0.0
        while True:
            t += rng.exponential(1.0 / lam[i])
            if t > T[i]:
                break
            x, tx = x + 1, t
            if rng.random() < p[i]:
                break
        rows.append((float(x), float(tx), float(T[i])))
    return rows


def test_bgnbd_fit_recovers_parameters_and_is_stationary(spark):
    rng = np.random.default_rng(7)
    rows = _draw_customers(rng, 6000, 0.8, 30.0, 0.8, 2.5)
    df = spark.createDataFrame(rows, "frequency DOUBLE, recency DOUBLE, tenure DOUBLE").repartition(5)
    fit = fitting.fit_bgnbd(df, fitting.DEFAULTS.__class__(penalty=0.0))
    p = fit.params
    assert fit.converged
    assert p.r == pytest.approx(0.8, rel=0.2)
    assert p.alpha == pytest.approx(30.0, rel=0.2)
    assert p.a == pytest.approx(0.8, rel=0.3)
    assert p.b == pytest.approx(2.5, rel=0.3)
    again = fitting.fit_bgnbd(df.repartition(3), fitting.DEFAULTS.__class__(penalty=0.0))
    assert again.params.r == pytest.approx(p.r, rel=1e-6)
    base = fitting.bgnbd_objective(df, p, 0.0)
    for name in ("r", "alpha", "a", "b"):
        for d in (1e-3, -1e-3):
            moved = BGNBDParams(**{**p.__dict__, name: getattr(p, name) * (1 + d)})
            assert fitting.bgnbd_objective(df, moved, 0.0) >= base - 1e-12


def test_order_value_without_a_population_mean(spark):
    row = spark.range(1).select(*[gamma_gamma.expected_order_value(x, 10.0, 2.0, 1.0, 5.0) for x in (0.0, 3.0)]).first()
    assert row[0] is None and row[1] == pytest.approx(2 * 35 / 6)
