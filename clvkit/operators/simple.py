"""Historical-rate valuation and its tier summary.

``age_years = tenure / 365.25`` (not floored); ``orders_per_year = n_orders /
max(age_years, 0.1)``; ``simple_clv = monetary * orders_per_year * years *
margin`` and ``simple_clv_npv = simple_clv * k / years`` with the annuity
factor ``k = (1 - (1 + d)^-years) / d``.  The historical rate discounts
yearly, the probabilistic model monthly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvkit.settings import DEFAULTS, ValuationSettings


def simple_clv(summary: DataFrame, settings: ValuationSettings = DEFAULTS) -> DataFrame:
    """Add ``age_years, orders_per_year, simple_clv, simple_clv_npv`` to a summary."""
    age = F.col("tenure") / F.lit(settings.days_per_year)
    rate = F.col("n_orders") / F.greatest(F.col("age_years"), F.lit(settings.age_floor_years))
    value = F.col("monetary") * F.col("orders_per_year") * F.lit(float(settings.years)) * F.lit(settings.margin)
    npv = F.col("simple_clv") * F.lit(settings.annuity_factor) / F.lit(float(settings.years))
    return (
        summary.withColumn("age_years", age)
        .withColumn("orders_per_year", rate)
        .withColumn("simple_clv", value)
        .withColumn("simple_clv_npv", npv)
    )


def tier_summary(tiered: DataFrame, value_col: str, extra: dict[str, str]) -> DataFrame:
    """Per non-empty tier in tier order: customers, mean and total of ``value_col``.

    ``extra`` maps output names to columns averaged per tier.  At most four
    groups leave the aggregation, so the portfolio total is a window over them.
    """
    aggs = [
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg(value_col).alias("avg_clv"),
        F.sum(value_col).alias("total_clv"),
    ] + [F.avg(src).alias(name) for name, src in extra.items()]
    per_tier = tiered.where(F.col("tier_rank").isNotNull()).groupBy("clv_segment", "tier_rank").agg(*aggs)
    return per_tier.orderBy("tier_rank")


def simple_tier_summary(tiered: DataFrame) -> DataFrame:
    """Tier table of the simple valuation with the portfolio total on every row."""
    t = tier_summary(tiered, "simple_clv_npv", {"avg_aov": "monetary", "avg_frequency": "orders_per_year"})
    return t.withColumn("portfolio_clv", F.sum("total_clv").over(Window.partitionBy())).select(
        "clv_segment", "tier_rank", "customers", "avg_clv", "total_clv", "avg_aov", "avg_frequency", "portfolio_clv"
    ).orderBy("tier_rank")


def _reference_sql():
    from clvkit.operators.summary import PREPARED_CTES_SQL

    return PREPARED_CTES_SQL


# Reference SQL (DuckDB dialect): simple value per customer, then tiers.
SIMPLE_CTES_SQL = _reference_sql() + """,
simple0 AS (
  SELECT customer_id, n_orders, frequency, recency, tenure, monetary,
         tenure / 365.25::DOUBLE AS age_years,
         n_orders / greatest(tenure / 365.25::DOUBLE, 0.1) AS orders_per_year
  FROM summary
),
simple1 AS (
  SELECT *, monetary * orders_per_year * 3.0 * 0.4 AS simple_clv FROM simple0
),
simple_scored AS (
  SELECT *, simple_clv * ((1.0 - pow(1.1, -3.0)) / 0.1) / 3.0 AS simple_clv_npv FROM simple1
),
simple_edges AS (
  SELECT quantile_cont(simple_clv_npv, 0.25) AS q1, quantile_cont(simple_clv_npv, 0.5) AS q2,
         quantile_cont(simple_clv_npv, 0.75) AS q3
  FROM simple_scored
),
simple_tiered AS (
  SELECT s.*,
         CASE WHEN simple_clv_npv <= q1 THEN 1 WHEN simple_clv_npv <= q2 THEN 2
              WHEN simple_clv_npv <= q3 THEN 3 ELSE 4 END::INTEGER AS tier_rank
  FROM simple_scored s CROSS JOIN simple_edges
),
simple_labelled AS (
  SELECT *, ['Low Value', 'Mid Value', 'High Value', 'Top Value'][tier_rank] AS clv_segment FROM simple_tiered
)
"""

SIMPLE_CLV_SQL = f"""WITH {SIMPLE_CTES_SQL}
SELECT customer_id, n_orders, tenure, monetary, age_years, orders_per_year, simple_clv, simple_clv_npv
FROM simple_scored
"""

SIMPLE_TIERS_SQL = f"""WITH {SIMPLE_CTES_SQL}
SELECT customer_id, simple_clv_npv, clv_segment, tier_rank FROM simple_labelled
"""

SIMPLE_TIER_SUMMARY_SQL = f"""WITH {SIMPLE_CTES_SQL}
SELECT clv_segment, tier_rank, count(*)::BIGINT AS customers, avg(simple_clv_npv) AS avg_clv,
       sum(simple_clv_npv) AS total_clv, avg(monetary) AS avg_aov, avg(orders_per_year) AS avg_frequency,
       (SELECT sum(simple_clv_npv) FROM simple_scored) AS portfolio_clv
FROM simple_labelled GROUP BY clv_segment, tier_rank ORDER BY tier_rank
"""

VALUE_SIMPLE_SQL = f"""WITH {SIMPLE_CTES_SQL}
SELECT customer_id, n_orders, frequency, recency, tenure, monetary, age_years, orders_per_year,
       simple_clv, simple_clv_npv, clv_segment, tier_rank
FROM simple_labelled
"""
