"""Per-customer model scores: alive probability, forecasts, order value, value.

All scores are narrow projections over the customer table: no shuffle.  The
single-horizon forecast is summed natively in the JVM; the 36-horizon value and
the monthly curve go through one Arrow-batched pandas UDF that evaluates every
horizon of a whole batch at once in NumPy.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clvkit.functions import bgnbd, gamma_gamma
from clvkit.functions import hypergeometric as H
from clvkit.settings import DEFAULTS, ValuationSettings

# The UDFs ship the NumPy series code with them, so Python workers need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(H)

Params = Mapping[str, Column]


def _x() -> Column:
    return F.col("frequency").cast("double")


def _tx() -> Column:
    return F.col("recency").cast("double")


def _t() -> Column:
    return F.col("tenure").cast("double")


def prob_alive_col(bg: Params) -> Column:
    return bgnbd.prob_alive(_x(), _tx(), _t(), bg["r"], bg["alpha"], bg["a"], bg["b"])


def expected_purchases_col(bg: Params, days) -> Column:
    t = days if isinstance(days, Column) else F.lit(float(days))
    return bgnbd.expected_purchases(t.cast("double"), _x(), _tx(), _t(), bg["r"], bg["alpha"], bg["a"], bg["b"])


def expected_order_value_col(gg: Params) -> Column:
    return gamma_gamma.expected_order_value(_x(), F.col("monetary"), gg["p"], gg["q"], gg["v"])


def _horizons(settings: ValuationSettings) -> tuple[float, ...]:
    return tuple(float(settings.month_days * i) for i in range(1, settings.months + 1))


def _model_inputs(bg: Params) -> list[Column]:
    return [_x(), _tx(), _t(), bg["r"], bg["alpha"], bg["a"], bg["b"]]


def discounted_purchases_col(bg: Params, settings: ValuationSettings = DEFAULTS) -> Column:
    """Sum over months i of (E(30i) - E(30(i-1))) / (1 + d/12)^i, per customer."""
    horizons = _horizons(settings)
    rate = settings.annual_discount / 12.0

    @F.pandas_udf(T.DoubleType())
    def discounted_purchases(x: pd.Series, tx: pd.Series, t: pd.Series, r: pd.Series, alpha: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
        curve = H.purchase_curve(horizons, x.to_numpy(), tx.to_numpy(), t.to_numpy(), r.to_numpy(), alpha.to_numpy(), a.to_numpy(), b.to_numpy())
        return pd.Series(H.discounted_increments(curve, rate))

    return discounted_purchases(*_model_inputs(bg))


def purchase_curve_col(bg: Params, settings: ValuationSettings = DEFAULTS) -> Column:
    """Array of E(30 * month) for month = 1..months, per customer."""
    horizons = _horizons(settings)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def purchase_curve(x: pd.Series, tx: pd.Series, t: pd.Series, r: pd.Series, alpha: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
        curve = H.purchase_curve(horizons, x.to_numpy(), tx.to_numpy(), t.to_numpy(), r.to_numpy(), alpha.to_numpy(), a.to_numpy(), b.to_numpy())
        return pd.Series(list(np.ascontiguousarray(curve)))

    return purchase_curve(*_model_inputs(bg))


def with_model_scores(
    summary: DataFrame,
    bg: Params,
    gg: Params,
    settings: ValuationSettings = DEFAULTS,
    order_value: Column | None = None,
) -> DataFrame:
    """Add ``prob_alive, predicted_purchases, predicted_avg_value, bgnbd_clv``.

    ``order_value`` overrides the expected order value used for the value
    (the one-time-buyer fallback).
    """
    m = expected_order_value_col(gg) if order_value is None else order_value
    return (
        summary.withColumn("prob_alive", prob_alive_col(bg))
        .withColumn("predicted_purchases", expected_purchases_col(bg, settings.forecast_days))
        .withColumn("predicted_avg_value", m)
        .withColumn(
            "bgnbd_clv",
            F.lit(settings.margin) * F.col("predicted_avg_value") * discounted_purchases_col(bg, settings),
        )
    )


def purchase_forecast_curve(summary: DataFrame, bg: Params, settings: ValuationSettings = DEFAULTS) -> DataFrame:
    """One row per (customer, month): cumulative and monthly expected purchases."""
    curve = summary.select("customer_id", purchase_curve_col(bg, settings).alias("curve"))
    prev = F.concat(F.array(F.lit(0.0)), F.slice("curve", 1, settings.months - 1))
    monthly = F.zip_with("curve", prev, lambda e, p: e - p)
    return curve.select(
        "customer_id",
        F.posexplode(F.arrays_zip(F.col("curve").alias("e"), monthly.alias("m"))).alias("pos", "v"),
    ).select(
        "customer_id",
        (F.col("pos") + 1).cast("int").alias("month"),
        ((F.col("pos") + 1) * settings.month_days).cast("int").alias("horizon_days"),
        F.col("v.e").alias("expected_purchases"),
        F.col("v.m").alias("month_purchases"),
    )


def holdout_scores(validation: DataFrame, bg: Params, days=90) -> DataFrame:
    """90-day forecast beside the actual holdout count, per customer."""
    return validation.select(
        "customer_id",
        "frequency",
        "recency",
        "tenure",
        "monetary",
        "actual_future_purchases",
        expected_purchases_col(bg, days).alias("predicted_purchases"),
        F.col("actual_future_purchases").alias("actual_future_purchases_val"),
    )


def _complete(actual: Column, predicted: Column) -> Column:
    return actual.isNotNull() & predicted.isNotNull() & ~F.isnan(actual) & ~F.isnan(predicted)


def forecast_metrics_aggs(actual: Column, predicted: Column) -> list[Column]:
    """Aggregates of the forecast error over complete pairs (see ``validation_metrics``)."""
    ok = _complete(actual, predicted)
    a = F.when(ok, actual.cast("double"))
    p = F.when(ok, predicted.cast("double"))
    err = p - a
    n = F.count_if(ok)
    var_a = F.var_pop(a)
    var_p = F.var_pop(p)
    corr = F.when(
        (n >= 2) & (var_a > 0) & (var_p > 0),
        F.covar_pop(a, p) / F.sqrt(var_a * var_p),
    )
    return [
        n.cast("bigint").alias("n_pairs"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        corr.alias("correlation"),
        F.avg(a).alias("actual_mean"),
        F.avg(p).alias("pred_mean"),
    ]


def validation_metrics(scores: DataFrame) -> DataFrame:
    """MAE, RMSE, Pearson correlation and both means over complete pairs (one row)."""
    return scores.agg(*forecast_metrics_aggs(F.col("actual_future_purchases"), F.col("predicted_purchases")))


def _reference_sql():
    from clvkit.operators.summary import PREPARED_CTES_SQL

    return PREPARED_CTES_SQL


# Reference SQL (DuckDB dialect): alive probability at the baseline parameters.
PROB_ALIVE_SQL = f"""WITH {_reference_sql()},
p AS (SELECT * FROM model_params WHERE param_set = 'baseline')
SELECT customer_id,
       CASE WHEN frequency = 0 THEN 1.0
            ELSE 1.0 / (1.0 + a / (b + frequency - 1) * pow((alpha + tenure) / (alpha + recency), r + frequency))
       END AS prob_alive
FROM summary CROSS JOIN p
"""

# Reference SQL: expected order value at the baseline parameters.
EXPECTED_ORDER_VALUE_SQL = f"""WITH {_reference_sql()},
p AS (SELECT * FROM model_params WHERE param_set = 'baseline')
SELECT customer_id, p.p * (v + frequency * monetary) / (p.p * frequency + q - 1) AS predicted_avg_value
FROM summary CROSS JOIN p
"""

# Reference SQL: BG/NBD log-likelihood per stored parameter set (log-sum-exp form).
BGNBD_LOG_LIKELIHOOD_SQL = f"""WITH {_reference_sql()},
terms AS (
  SELECT param_set, r, alpha, a, b, frequency AS x,
         -(r + frequency) * ln(alpha + tenure) AS u,
         CASE WHEN frequency > 0
              THEN ln(a) - ln(b + frequency - 1) - (r + frequency) * ln(alpha + recency) END AS w
  FROM summary CROSS JOIN model_params
),
ll AS (
  SELECT param_set,
         lgamma(r + x) - lgamma(r) + r * ln(alpha) + lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x)
           + CASE WHEN w IS NULL THEN u ELSE greatest(u, w) + ln(1 + exp(-abs(u - w))) END AS l
  FROM terms
)
SELECT param_set, count(*)::BIGINT AS customers, avg(l) AS mean_loglik, sum(l) AS total_loglik
FROM ll GROUP BY param_set
"""

# Reference SQL: Gamma-Gamma log-likelihood of repeat buyers per stored set.
GAMMA_GAMMA_LOG_LIKELIHOOD_SQL = f"""WITH {_reference_sql()},
ll AS (
  SELECT param_set,
         lgamma(p * frequency + q) - lgamma(p * frequency) - lgamma(q) + q * ln(v)
           + (p * frequency - 1) * ln(monetary) + p * frequency * ln(frequency)
           - (p * frequency + q) * ln(frequency * monetary + v) AS l
  FROM summary CROSS JOIN model_params WHERE frequency > 0
)
SELECT param_set, count(*)::BIGINT AS customers, avg(l) AS mean_loglik, sum(l) AS total_loglik
FROM ll GROUP BY param_set
"""


def _forecast_ctes(days: str, source: str = "summary") -> str:
    """CTEs ``p, base, series, forecast``: baseline 90-day (or ``days``) forecasts.

    The hypergeometric series is summed by a recursive CTE until a term is
    below 1e-17 of the sum, allowing for the geometric tail.
    """
    return f"""{_reference_sql()},
p AS (SELECT * FROM model_params WHERE param_set = 'baseline'),
base AS (
  SELECT s.*, r, alpha, a, b,
         a + b - 1 - r AS sa, a - 1 AS sb, a + b + frequency - 1 AS sc,
         {days} / (alpha + tenure + {days}) AS z,
         (alpha + tenure) / (alpha + tenure + {days}) AS one_minus_z,
         CASE WHEN frequency = 0 THEN 1.0
              ELSE 1.0 / (1.0 + a / (b + frequency - 1) * pow((alpha + tenure) / (alpha + recency), r + frequency))
         END AS palive
  FROM {source} s CROSS JOIN p
),
series AS (
  SELECT customer_id, 0 AS k, 1.0::DOUBLE AS term, 1.0::DOUBLE AS total FROM base
  UNION ALL
  SELECT s.customer_id, s.k + 1,
         s.term * (b.sa + s.k) * (b.sb + s.k) / ((b.sc + s.k) * (s.k + 1)) * b.z,
         s.total + s.term * (b.sa + s.k) * (b.sb + s.k) / ((b.sc + s.k) * (s.k + 1)) * b.z
  FROM series s JOIN base b USING (customer_id)
  WHERE s.k < 200000 AND (s.k < 50 OR abs(s.term) > 1e-17 * abs(s.total) * (1 - b.z))
),
hyp AS (SELECT customer_id, arg_max(total, k) AS f FROM series GROUP BY customer_id),
forecast AS (
  SELECT base.*, palive * sc / (a - 1) * (1 - pow(one_minus_z, a - 1) * f) AS predicted_purchases
  FROM base JOIN hyp USING (customer_id)
)"""


# Reference SQL: 90-day expected purchases at the baseline parameters.
EXPECTED_PURCHASES_SQL = f"""WITH RECURSIVE {_forecast_ctes('90.0')}
SELECT customer_id, predicted_purchases FROM forecast
"""

# Reference SQL: holdout scores at the baseline parameters.
HOLDOUT_SCORES_SQL = f"""WITH RECURSIVE {_forecast_ctes('90.0', 'validation')}
SELECT customer_id, frequency, recency, tenure, monetary, actual_future_purchases, predicted_purchases,
       actual_future_purchases AS actual_future_purchases_val
FROM forecast
"""

# Reference SQL: holdout metrics at the baseline parameters.
VALIDATION_METRICS_SQL = f"""WITH RECURSIVE {_forecast_ctes('90.0', 'validation')}
SELECT count(*)::BIGINT AS n_pairs,
       avg(abs(predicted_purchases - actual_future_purchases)) AS mae,
       sqrt(avg(pow(predicted_purchases - actual_future_purchases, 2))) AS rmse,
       CASE WHEN count(*) >= 2 AND var_pop(actual_future_purchases) > 0 AND var_pop(predicted_purchases) > 0
            THEN corr(predicted_purchases, actual_future_purchases) END AS correlation,
       avg(actual_future_purchases) AS actual_mean,
       avg(predicted_purchases) AS pred_mean
FROM forecast
"""

# Reference SQL: forecast profile at the baseline parameters.
FORECAST_PROFILE_SQL = f"""WITH RECURSIVE {_forecast_ctes('90.0')}
SELECT count(*)::BIGINT AS customers, avg(predicted_purchases) AS avg_predicted_purchases,
       avg(palive) AS avg_prob_alive, count_if(palive > 0.5)::BIGINT AS likely_alive,
       count_if(palive > 0.5) / count(*) AS likely_alive_share
FROM forecast
"""


def _model_value_ctes() -> str:
    """CTEs through ``model_tiered``: baseline model value, alive probability,
    90-day forecast (the month-3 point of the curve) and exact quartile tiers."""
    return _reference_sql() + """,
p AS (SELECT * FROM model_params WHERE param_set = 'baseline'),
months AS (SELECT range AS i FROM range(1, 37)),
base AS (
  SELECT s.customer_id, i, 30.0 * i AS t, frequency, recency, tenure, monetary, r, alpha, a, b, p.p AS gp, q, v,
         a + b - 1 - r AS sa, a - 1 AS sb, a + b + frequency - 1 AS sc,
         30.0 * i / (alpha + tenure + 30.0 * i) AS z,
         (alpha + tenure) / (alpha + tenure + 30.0 * i) AS one_minus_z,
         CASE WHEN frequency = 0 THEN 1.0
              ELSE 1.0 / (1.0 + a / (b + frequency - 1) * pow((alpha + tenure) / (alpha + recency), r + frequency))
         END AS palive
  FROM summary s CROSS JOIN p CROSS JOIN months
),
series AS (
  SELECT customer_id, i, 0 AS k, 1.0::DOUBLE AS term, 1.0::DOUBLE AS total FROM base
  UNION ALL
  SELECT s.customer_id, s.i, s.k + 1,
         s.term * (b.sa + s.k) * (b.sb + s.k) / ((b.sc + s.k) * (s.k + 1)) * b.z,
         s.total + s.term * (b.sa + s.k) * (b.sb + s.k) / ((b.sc + s.k) * (s.k + 1)) * b.z
  FROM series s JOIN base b USING (customer_id, i)
  WHERE s.k < 200000 AND (s.k < 50 OR abs(s.term) > 1e-17 * abs(s.total) * (1 - b.z))
),
hyp AS (SELECT customer_id, i, arg_max(total, k) AS f FROM series GROUP BY customer_id, i),
curve AS (
  SELECT base.*, palive * sc / (a - 1) * (1 - pow(one_minus_z, a - 1) * f) AS e
  FROM base JOIN hyp USING (customer_id, i)
),
inc AS (
  SELECT *, e - coalesce(lag(e) OVER (PARTITION BY customer_id ORDER BY i), 0) AS d FROM curve
),
clv AS (
  SELECT customer_id,
         any_value(palive) AS prob_alive,
         max(CASE WHEN i = 3 THEN e END) AS predicted_purchases,
         0.4 * (any_value(gp) * (any_value(v) + any_value(frequency) * any_value(monetary))
                / (any_value(gp) * any_value(frequency) + any_value(q) - 1))
             * sum(d / pow(1 + 0.1 / 12, i)) AS bgnbd_clv
  FROM inc GROUP BY customer_id
),
model_edges AS (
  SELECT quantile_cont(bgnbd_clv, 0.25) AS q1, quantile_cont(bgnbd_clv, 0.5) AS q2,
         quantile_cont(bgnbd_clv, 0.75) AS q3
  FROM clv
),
model_tiered AS (
  SELECT c.*,
         (CASE WHEN bgnbd_clv <= q1 THEN 1 WHEN bgnbd_clv <= q2 THEN 2
               WHEN bgnbd_clv <= q3 THEN 3 ELSE 4 END)::INTEGER AS tier_rank
  FROM clv c CROSS JOIN model_edges
),
model_labelled AS (
  SELECT *, ['Low Value', 'Mid Value', 'High Value', 'Top Value'][tier_rank] AS clv_segment FROM model_tiered
)"""


# Reference SQL: 36-month discounted model value at the baseline parameters.
DISCOUNTED_CLV_SQL = f"""WITH RECURSIVE {_model_value_ctes()}
SELECT customer_id, bgnbd_clv FROM clv
"""

# Reference SQL: exact quartile tiers of the model value.
MODEL_TIERS_SQL = f"""WITH RECURSIVE {_model_value_ctes()}
SELECT customer_id, bgnbd_clv, clv_segment, tier_rank FROM model_labelled
"""

# Reference SQL: mean, total and median model value.
CLV_PROFILE_SQL = f"""WITH RECURSIVE {_model_value_ctes()}
SELECT avg(bgnbd_clv) AS avg_clv, sum(bgnbd_clv) AS total_clv, quantile_cont(bgnbd_clv, 0.5) AS median_clv FROM clv
"""

# Reference SQL: the model tier table.
MODEL_TIER_SUMMARY_SQL = f"""WITH RECURSIVE {_model_value_ctes()}
SELECT clv_segment, tier_rank, count(*)::BIGINT AS customers, avg(bgnbd_clv) AS avg_clv, sum(bgnbd_clv) AS total_clv,
       avg(prob_alive) AS avg_prob_alive, avg(predicted_purchases) AS avg_pred_purchases
FROM model_labelled GROUP BY clv_segment, tier_rank ORDER BY tier_rank
"""
