"""BG/NBD purchase model (Fader, Hardie and Lee, 2005) as column expressions.

Notation: ``x`` repeat purchases (frequency), ``tx`` recency and ``T`` tenure,
all in days; parameters ``r, alpha, a, b``.  Parameters may be literals or
columns, so one expression scores a customer under many parameter sets.

Expected purchases in the next ``t`` days use Euler's transformation of the
Gauss hypergeometric function,

    E(t) = P(alive) * c/(a-1) * [1 - (1-z)^(a-1) * 2F1(a+b-1-r, a-1; c; z)],
    z = t / (alpha + T + t),  c = a + b + x - 1,

whose series converges faster than the published form as z nears 1.  The
native form sums the series with ``aggregate`` over a per-row number of terms;
``clvkit.functions.hypergeometric`` holds the adaptive NumPy form used over
many horizons at once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from clvkit.functions.special import log_gamma


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def log_likelihood(x, tx, T, r, alpha, a, b) -> Column:
    """Per-customer BG/NBD log-likelihood."""
    x, tx, T, r, alpha, a, b = map(_c, (x, tx, T, r, alpha, a, b))
    u = -(r + x) * F.log(alpha + T)
    w = F.log(a) - F.log(b + x - F.lit(1.0)) - (r + x) * F.log(alpha + tx)
    hi = F.greatest(u, w)
    lse = F.when(x > 0, hi + F.log1p(F.exp(-F.abs(u - w)))).otherwise(u)
    return (
        log_gamma(r + x)
        - log_gamma(r)
        + r * F.log(alpha)
        + log_gamma(a + b)
        + log_gamma(b + x)
        - log_gamma(b)
        - log_gamma(a + b + x)
        + lse
    )


def prob_alive(x, tx, T, r, alpha, a, b) -> Column:
    """Probability of being active at the end of the train period; 1 when x = 0."""
    x, tx, T, r, alpha, a, b = map(_c, (x, tx, T, r, alpha, a, b))
    log_odds = F.log(a) - F.log(b + x - F.lit(1.0)) + (r + x) * (F.log(alpha + T) - F.log(alpha + tx))
    return F.when(x == 0, F.lit(1.0)).otherwise(F.lit(1.0) / (F.lit(1.0) + F.exp(log_odds)))


def series_terms(z: Column, a: Column, r: Column, x: Column, eps: float = 1e-18) -> Column:
    """Number of series terms for ``2F1(.; z)`` to converge below ``eps``.

    The terms decay like ``k^(a-r-x-2) z^k``; a margin of one half covers the
    polynomial factor for a < r + x + 2.5.
    """
    base = F.ceil(F.lit(math.log(eps)) / F.log(z))
    growth = F.greatest(a - r - x, F.lit(0.0)) * F.lit(20.0) / (-F.log(z))
    return (base * F.lit(1.5) + growth + F.lit(30)).cast("int")


def _expected(t, x, tx, T, r, alpha, a, b, palive) -> Column:
    aa = a + b - F.lit(1.0) - r
    bb = a - F.lit(1.0)
    c = a + b + x - F.lit(1.0)
    z = t / (alpha + T + t)
    one_minus_z = (alpha + T) / (alpha + T + t)
    n = series_terms(z, a, r, x)
    init = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total"))

    def step(acc, k):
        kd = k.cast("double")
        return F.struct(
            (acc["term"] * (aa + kd) * (bb + kd) / ((c + kd) * (kd + F.lit(1.0))) * z).alias("term"),
            (acc["total"] + acc["term"]).alias("total"),
        )

    hyp = F.aggregate(F.sequence(F.lit(0), n - F.lit(1)), init, step, lambda acc: acc["total"])
    value = palive * c / bb * (F.lit(1.0) - F.pow(one_minus_z, bb) * hyp)
    return F.when(t <= 0, F.lit(0.0)).otherwise(value)


def expected_purchases(t, x, tx, T, r, alpha, a, b) -> Column:
    """Expected purchases in the next ``t`` days given (x, tx, T), summed natively.

    At the removable singularities ``a = 1`` (and ``a + b = 1`` when x = 0) the
    value is the mean of the two sides at ``a -+ 1e-6``.
    """
    t, x, tx, T, r, alpha, a, b = map(_c, (t, x, tx, T, r, alpha, a, b))
    pa = prob_alive(x, tx, T, r, alpha, a, b)
    singular = (a == F.lit(1.0)) | ((x == 0) & (a + b == F.lit(1.0)))
    delta = F.lit(1e-6)
    smooth = (
        _expected(t, x, tx, T, r, alpha, a - delta, b, prob_alive(x, tx, T, r, alpha, a - delta, b))
        + _expected(t, x, tx, T, r, alpha, a + delta, b, prob_alive(x, tx, T, r, alpha, a + delta, b))
    ) / F.lit(2.0)
    return F.when(singular, smooth).otherwise(_expected(t, x, tx, T, r, alpha, a, b, pa))
