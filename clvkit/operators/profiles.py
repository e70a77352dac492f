"""One-row profiles of the input, the customer base and the forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvkit.operators.cleaning import keep_line
from clvkit.settings import DEFAULTS, ValuationSettings


def _input_profile(lines: DataFrame, customers, settings: ValuationSettings) -> DataFrame:
    kept = keep_line(settings)
    ts = F.when(kept, F.col("invoice_ts"))
    return lines.agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(kept).alias("clean_lines"),
        customers(F.when(kept, F.col("customer_id"))).alias("customers"),
        F.to_date(F.min(ts)).alias("first_date"),
        F.to_date(F.max(ts)).alias("last_date"),
        F.sum(F.when(kept, F.col("quantity") * F.col("unit_price"))).alias("clean_revenue"),
    ).select(
        F.col("raw_lines").cast("bigint"),
        F.col("clean_lines").cast("bigint"),
        F.col("customers").cast("bigint"),
        "first_date",
        "last_date",
        F.col("clean_revenue").cast("double"),
    )


def dataset_profile(lines: DataFrame, settings: ValuationSettings = DEFAULTS) -> DataFrame:
    """Raw and clean line counts, exact distinct customers, date range, revenue.

    One scan: the clean rule is a conditional inside the aggregates rather than
    a second pass over a filtered copy.
    """
    return _input_profile(lines, F.count_distinct, settings)


def approx_dataset_profile(
    lines: DataFrame, settings: ValuationSettings = DEFAULTS, rsd: float = 0.005
) -> DataFrame:
    """As ``dataset_profile`` with a HyperLogLog++ distinct customer count.

    Avoids the distinct shuffle of the exact count: each task keeps a fixed-size
    sketch.  ``rsd`` 0.005 keeps the error well inside 2%.
    """
    return _input_profile(lines, lambda c: F.approx_count_distinct(c, rsd), settings)


def customer_base_profile(summary: DataFrame) -> DataFrame:
    """Size of the customer base, one-time versus repeat buyers and mean features."""
    n = F.count(F.lit(1))
    one = F.count_if(F.col("frequency") == 0)
    rep = F.count_if(F.col("frequency") > 0)
    return summary.agg(
        n.cast("bigint").alias("customers"),
        one.cast("bigint").alias("one_time_buyers"),
        rep.cast("bigint").alias("repeat_buyers"),
        F.try_divide(one, n).cast("double").alias("one_time_share"),
        F.try_divide(rep, n).cast("double").alias("repeat_share"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg("monetary").alias("avg_monetary"),
        F.avg("tenure").alias("avg_tenure"),
    )


def _reference_sql():
    from clvkit.operators.summary import PREPARED_CTES_SQL

    return PREPARED_CTES_SQL


# Reference SQL (DuckDB dialect): the input profile.
DATASET_PROFILE_SQL = f"""WITH {_reference_sql()}
SELECT (SELECT count(*) FROM invoice_lines)::BIGINT AS raw_lines,
       count(*)::BIGINT AS clean_lines,
       count(DISTINCT customer_id)::BIGINT AS customers,
       CAST(min(invoice_ts) AS DATE) AS first_date,
       CAST(max(invoice_ts) AS DATE) AS last_date,
       sum(revenue) AS clean_revenue
FROM clean
"""

# Reference SQL: the customer base profile.
CUSTOMER_BASE_PROFILE_SQL = f"""WITH {_reference_sql()}
SELECT count(*)::BIGINT AS customers,
       count_if(frequency = 0)::BIGINT AS one_time_buyers,
       count_if(frequency > 0)::BIGINT AS repeat_buyers,
       count_if(frequency = 0) / count(*) AS one_time_share,
       count_if(frequency > 0) / count(*) AS repeat_share,
       avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary, avg(tenure) AS avg_tenure
FROM summary
"""

# Reference SQL: bounds and clean lines of both periods.
SPLIT_PROFILE_SQL = f"""WITH {_reference_sql()}
SELECT 'train' AS period, min_ts AS period_start, split_ts AS period_end,
       (SELECT count(*) FROM lines WHERE period = 'train')::BIGINT AS lines
FROM split
UNION ALL
SELECT 'holdout', split_ts, end_ts, (SELECT count(*) FROM lines WHERE period = 'holdout')::BIGINT FROM split
"""
