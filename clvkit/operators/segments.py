"""Strategic 2x2 segments, the playbook and portfolio figures.

A customer is "high" on a model when its value is at or above that model's
median (a NULL or NaN value is low).  Both high: Champions; only the simple
value high: At Risk; only the model value high: Rising Stars; neither:
Dormant.  The medians are exact, from distributed selection.  Every report here
aggregates the customers to at most four segment rows before anything is
joined or windowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvkit.operators.quantiles import exact_medians

PREDICTION_COLUMNS = [
    "customer_id",
    "simple_clv_npv",
    "orders_per_year",
    "simple_segment",
    "age_years",
    "bgnbd_clv",
    "prob_alive",
    "predicted_purchases",
    "predicted_avg_value",
    "frequency",
    "recency",
    "tenure",
    "monetary",
    "strategic_segment",
]


def _high(value: Column, median: float | None) -> Column:
    if median is None:
        return F.lit(False)
    return F.coalesce((value >= F.lit(median)) & ~F.isnan(value), F.lit(False))


def segment_label(high_simple: Column, high_model: Column) -> Column:
    return (
        F.when(high_simple & high_model, F.lit("Champions"))
        .when(high_simple, F.lit("At Risk"))
        .when(high_model, F.lit("Rising Stars"))
        .otherwise(F.lit("Dormant"))
    )


def segment_medians(combined: DataFrame) -> tuple[float | None, float | None]:
    """Exact medians of ``simple_clv_npv`` and ``bgnbd_clv``."""
    return exact_medians(combined, "simple_clv_npv", "bgnbd_clv")


def with_strategic_segments(combined: DataFrame, medians: tuple[float | None, float | None] | None = None) -> DataFrame:
    """Add ``strategic_segment``; ``combined`` should be checkpointed first."""
    m_s, m_b = medians if medians is not None else segment_medians(combined)
    return combined.withColumn(
        "strategic_segment",
        segment_label(_high(F.col("simple_clv_npv"), m_s), _high(F.col("bgnbd_clv"), m_b)),
    )


def playbook_dim(actions: DataFrame) -> DataFrame:
    """The playbook table with typed columns."""
    return actions.select(
        "strategic_segment",
        F.col("segment_order").cast("int").alias("segment_order"),
        "action",
        "budget_priority",
    )


def segment_playbook(segmented: DataFrame, actions: DataFrame) -> DataFrame:
    """Each customer's segment with its action and budget priority."""
    return segmented.select("customer_id", "strategic_segment").join(
        playbook_dim(actions), "strategic_segment", "inner"
    ).select("customer_id", "strategic_segment", "segment_order", "action", "budget_priority")


def portfolio_comparison(predictions: DataFrame) -> DataFrame:
    """Both portfolio totals, their difference and the simple model's overestimate."""
    simple_total = F.sum("simple_clv_npv")
    model_total = F.sum("bgnbd_clv")
    return predictions.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        simple_total.alias("simple_total"),
        model_total.alias("model_total"),
    ).select(
        "customers",
        "simple_total",
        "model_total",
        (F.col("simple_total") - F.col("model_total")).alias("difference"),
        F.when(
            F.col("simple_total") != 0,
            (F.col("simple_total") - F.col("model_total")) / F.col("simple_total"),
        ).alias("overestimate"),
    )


def _per_segment(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("strategic_segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg("bgnbd_clv").alias("avg_clv"),
        F.sum("bgnbd_clv").alias("total_clv"),
        F.avg("prob_alive").alias("avg_prob_alive"),
    )


def _totals(predictions: DataFrame) -> DataFrame:
    return predictions.agg(
        F.count(F.lit(1)).cast("bigint").alias("all_customers"),
        F.sum("bgnbd_clv").alias("all_clv"),
    )


def segment_summary(predictions: DataFrame, actions: DataFrame) -> DataFrame:
    """All four segments, empty ones included, in playbook order."""
    per = _per_segment(predictions)
    tot = F.broadcast(_totals(predictions))
    rows = playbook_dim(actions).join(per, "strategic_segment", "left").crossJoin(tot)
    customers = F.coalesce(F.col("customers"), F.lit(0)).cast("bigint")
    total = F.coalesce(F.col("total_clv"), F.lit(0.0))
    return rows.select(
        "strategic_segment",
        "segment_order",
        customers.alias("customers"),
        F.when(F.col("all_customers") > 0, customers / F.col("all_customers")).otherwise(F.lit(0.0)).alias("share_of_base"),
        "avg_clv",
        total.alias("total_clv"),
        F.when(F.col("all_clv") != 0, total / F.col("all_clv")).alias("share_of_portfolio"),
        "avg_prob_alive",
        "action",
        "budget_priority",
    ).orderBy("segment_order")


def executive_summary(predictions: DataFrame, actions: DataFrame) -> DataFrame:
    """Segment summary with the portfolio comparison on every row."""
    port = portfolio_comparison(predictions).select(
        F.col("customers").alias("customers_total"), "simple_total", "model_total", "difference", "overestimate"
    )
    return segment_summary(predictions, actions).crossJoin(F.broadcast(port)).orderBy("segment_order")


def segment_counts(predictions: DataFrame) -> DataFrame:
    """Customers and share per non-empty segment, largest first."""
    per = predictions.groupBy("strategic_segment").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    tot = F.broadcast(_totals(predictions).select("all_customers"))
    return (
        per.crossJoin(tot)
        .select("strategic_segment", "customers", (F.col("customers") / F.col("all_customers")).alias("share"))
        .orderBy(F.desc("customers"), F.asc("strategic_segment"))
    )


def segment_value_share(predictions: DataFrame) -> DataFrame:
    """Model value per non-empty segment and its share of the portfolio."""
    per = predictions.groupBy("strategic_segment").agg(F.sum("bgnbd_clv").alias("total_clv"))
    tot = F.broadcast(_totals(predictions).select("all_clv"))
    return per.crossJoin(tot).select(
        "strategic_segment",
        "total_clv",
        F.when(F.col("all_clv") != 0, F.col("total_clv") / F.col("all_clv")).alias("share"),
    ).orderBy(F.desc("total_clv"))



def _segment_ctes() -> str:
    from clvkit.operators.scoring import _model_value_ctes
    from clvkit.operators.simple import SIMPLE_CTES_SQL
    from clvkit.operators.summary import PREPARED_CTES_SQL

    simple_part = SIMPLE_CTES_SQL[len(PREPARED_CTES_SQL):]
    return _model_value_ctes() + simple_part + """,
combined AS (
  SELECT s.customer_id, s.simple_clv_npv, s.orders_per_year, s.clv_segment AS simple_segment, s.age_years,
         m.bgnbd_clv, m.prob_alive, m.predicted_purchases,
         p.p * (p.v + s.frequency * s.monetary) / (p.p * s.frequency + p.q - 1) AS predicted_avg_value,
         s.frequency, s.recency, s.tenure, s.monetary
  FROM simple_labelled s JOIN model_labelled m USING (customer_id) CROSS JOIN p
),
medians AS (
  SELECT quantile_cont(simple_clv_npv, 0.5) AS ms, quantile_cont(bgnbd_clv, 0.5) AS mb FROM combined
),
predictions AS (
  SELECT c.*,
         CASE WHEN coalesce(simple_clv_npv >= ms, false) AND coalesce(bgnbd_clv >= mb, false) THEN 'Champions'
              WHEN coalesce(simple_clv_npv >= ms, false) THEN 'At Risk'
              WHEN coalesce(bgnbd_clv >= mb, false) THEN 'Rising Stars'
              ELSE 'Dormant' END AS strategic_segment,
         ms AS median_simple, mb AS median_model
  FROM combined c CROSS JOIN medians
),
per_segment AS (
  SELECT strategic_segment, count(*)::BIGINT AS customers, avg(bgnbd_clv) AS avg_clv,
         sum(bgnbd_clv) AS total_clv, avg(prob_alive) AS avg_prob_alive
  FROM predictions GROUP BY strategic_segment
),
totals AS (SELECT count(*)::BIGINT AS all_customers, sum(bgnbd_clv) AS all_clv FROM predictions),
segment_table AS (
  SELECT a.strategic_segment, a.segment_order::INTEGER AS segment_order,
         coalesce(s.customers, 0)::BIGINT AS customers,
         coalesce(s.customers, 0) / t.all_customers AS share_of_base,
         s.avg_clv, coalesce(s.total_clv, 0.0) AS total_clv,
         CASE WHEN t.all_clv <> 0 THEN coalesce(s.total_clv, 0.0) / t.all_clv END AS share_of_portfolio,
         s.avg_prob_alive, a.action, a.budget_priority
  FROM segment_actions a LEFT JOIN per_segment s USING (strategic_segment) CROSS JOIN totals t
),
portfolio AS (
  SELECT count(*)::BIGINT AS customers, sum(simple_clv_npv) AS simple_total, sum(bgnbd_clv) AS model_total,
         sum(simple_clv_npv) - sum(bgnbd_clv) AS difference,
         CASE WHEN sum(simple_clv_npv) <> 0 THEN (sum(simple_clv_npv) - sum(bgnbd_clv)) / sum(simple_clv_npv) END
           AS overestimate
  FROM predictions
)"""


PREDICTION_SELECT = ", ".join(PREDICTION_COLUMNS)

# Reference SQL (DuckDB dialect): the 14-column predictions at the baseline parameters.
PREDICTIONS_SQL = f"""WITH RECURSIVE {_segment_ctes()}
SELECT {PREDICTION_SELECT} FROM predictions
"""

# Reference SQL: both valuations side by side.
COMBINED_MODELS_SQL = f"""WITH RECURSIVE {_segment_ctes()}
SELECT {", ".join(PREDICTION_COLUMNS[:-1])} FROM combined
"""

# Reference SQL: strategic segments.
STRATEGIC_SEGMENTS_SQL = f"""WITH RECURSIVE {_segment_ctes()}
SELECT customer_id, simple_clv_npv, bgnbd_clv, strategic_segment FROM predictions
"""

# Reference SQL: portfolio comparison.
PORTFOLIO_COMPARISON_SQL = f"""WITH RECURSIVE {_segment_ctes()}
SELECT * FROM portfolio
"""

# Reference SQL: the four-segment summary with the playbook.
SEGMENT_SUMMARY_SQL = f"""WITH RECURSIVE {_segment_ctes()}
SELECT * FROM segment_table ORDER BY segment_order
"""

# Reference SQL: the executive summary table.
EXECUTIVE_SUMMARY_SQL = f"""WITH RECURSIVE {_segment_ctes()}
SELECT st.*, p.customers AS customers_total, p.simple_total, p.model_total, p.difference, p.overestimate
FROM segment_table st CROSS JOIN portfolio p ORDER BY segment_order
"""

# Reference SQL: non-empty segment counts, largest first.
SEGMENT_COUNTS_SQL = f"""WITH RECURSIVE {_segment_ctes()}
SELECT strategic_segment, customers, customers / (SELECT all_customers FROM totals) AS share
FROM per_segment ORDER BY customers DESC, strategic_segment
"""

# Reference SQL: the segment matrix points.
SEGMENT_MATRIX_POINTS_SQL = f"""WITH RECURSIVE {_segment_ctes()}
SELECT p.customer_id, p.strategic_segment, p.simple_clv_npv, p.bgnbd_clv, p.median_simple, p.median_model,
       s.customers AS segment_customers
FROM predictions p JOIN per_segment s USING (strategic_segment)
"""

# Reference SQL: the 20 highest model values.
TOP_CUSTOMERS_SQL = f"""WITH RECURSIVE {_segment_ctes()}
SELECT (row_number() OVER (ORDER BY bgnbd_clv DESC, customer_id))::INTEGER AS rank, customer_id,
       'Customer ' || customer_id AS label, bgnbd_clv, strategic_segment
FROM predictions WHERE bgnbd_clv IS NOT NULL ORDER BY bgnbd_clv DESC, customer_id LIMIT 20
"""
