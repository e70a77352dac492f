"""Gamma-Gamma spend model (Fader and Hardie, 2013) as column expressions.

``x`` is the number of repeat purchases and ``m`` the customer's mean order
value; parameters ``p, q, v``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clvkit.functions.special import log_gamma


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def log_likelihood(x, m, p, q, v) -> Column:
    """Per-customer Gamma-Gamma log-likelihood (x > 0, m > 0)."""
    x, m, p, q, v = map(_c, (x, m, p, q, v))
    px = p * x
    return (
        log_gamma(px + q)
        - log_gamma(px)
        - log_gamma(q)
        + q * F.log(v)
        + (px - F.lit(1.0)) * F.log(m)
        + px * F.log(x)
        - (px + q) * F.log(x * m + v)
    )


def expected_order_value(x, m, p, q, v) -> Column:
    """Mean order value shrunk toward the population mean ``p v / (q - 1)``.

    Applied unchecked: with q < 1 a one-time buyer gets a negative value, and with
    q = 1, where there is no population mean, NULL.
    """
    x, m, p, q, v = map(_c, (x, m, p, q, v))
    return F.try_divide(p * (v + x * m), p * x + q - F.lit(1.0))
