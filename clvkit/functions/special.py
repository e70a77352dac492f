"""Log-gamma, digamma and trigamma as Spark column expressions.

Spark SQL has no ``lgamma``.  These expressions shift the argument up by 8
with the recurrences ``lnG(z) = lnG(z + 8) - sum ln(z + k)``,
``psi(z) = psi(z + 8) - sum 1/(z + k)`` and ``psi1(z) = psi1(z + 8) + sum
1/(z + k)^2`` and then use the asymptotic (Stirling) series, which at an
argument of at least 8 is accurate to about 1e-13.  They stay inside
whole-stage code generation, so likelihoods and their derivatives are plain
aggregations.  Arguments must be positive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHIFT = 8
_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def log_gamma(z) -> Column:
    z = _c(z)
    w = z + F.lit(float(_SHIFT))
    w2 = w * w
    series = (
        (w - F.lit(0.5)) * F.log(w)
        - w
        + F.lit(_HALF_LOG_2PI)
        + (F.lit(1.0 / 12.0) - (F.lit(1.0 / 360.0) - (F.lit(1.0 / 1260.0) - (F.lit(1.0 / 1680.0) - F.lit(1.0 / 1188.0) / w2) / w2) / w2) / w2) / w
    )
    shift = F.log(z)
    for k in range(1, _SHIFT):
        shift = shift + F.log(z + F.lit(float(k)))
    return series - shift


def digamma(z) -> Column:
    z = _c(z)
    w = z + F.lit(float(_SHIFT))
    iw2 = F.lit(1.0) / (w * w)
    series = (
        F.log(w)
        - F.lit(0.5) / w
        - iw2 * (F.lit(1.0 / 12.0) - iw2 * (F.lit(1.0 / 120.0) - iw2 * (F.lit(1.0 / 252.0) - iw2 * (F.lit(1.0 / 240.0) - iw2 * F.lit(1.0 / 132.0)))))
    )
    shift = F.lit(1.0) / z
    for k in range(1, _SHIFT):
        shift = shift + F.lit(1.0) / (z + F.lit(float(k)))
    return series - shift


def trigamma(z) -> Column:
    z = _c(z)
    w = z + F.lit(float(_SHIFT))
    iw = F.lit(1.0) / w
    iw2 = iw * iw
    series = iw + F.lit(0.5) * iw2 + iw * iw2 * (
        F.lit(1.0 / 6.0) - iw2 * (F.lit(1.0 / 30.0) - iw2 * (F.lit(1.0 / 42.0) - iw2 * (F.lit(1.0 / 30.0) - iw2 * F.lit(5.0 / 66.0))))
    )
    shift = F.lit(1.0) / (z * z)
    for k in range(1, _SHIFT):
        zk = z + F.lit(float(k))
        shift = shift + F.lit(1.0) / (zk * zk)
    return series + shift


def py_digamma(z: float) -> float:
    """Digamma of a positive float, the same series on the driver."""
    s = 0.0
    while z < _SHIFT:
        s -= 1.0 / z
        z += 1.0
    iw2 = 1.0 / (z * z)
    return s + math.log(z) - 0.5 / z - iw2 * (1 / 12 - iw2 * (1 / 120 - iw2 * (1 / 252 - iw2 * (1 / 240 - iw2 / 132))))


def py_trigamma(z: float) -> float:
    """Trigamma of a positive float, the same series on the driver."""
    s = 0.0
    while z < _SHIFT:
        s += 1.0 / (z * z)
        z += 1.0
    iw = 1.0 / z
    iw2 = iw * iw
    return s + iw + 0.5 * iw2 + iw * iw2 * (1 / 6 - iw2 * (1 / 30 - iw2 * (1 / 42 - iw2 * (1 / 30 - iw2 * 5 / 66))))
