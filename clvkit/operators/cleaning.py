"""Cleaning of invoice lines.

A line is kept when it has a customer, is not a cancellation and has a
positive quantity and price.  The purchase a cancellation cancels is not netted
off, and repeated lines stay: each occurrence is a line of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvkit.settings import DEFAULTS, ValuationSettings


def is_cancellation(invoice_no: Column, prefix: str = "C") -> Column:
    """True for an invoice number starting with ``prefix`` (case-sensitive).

    A NULL invoice number is no cancellation.
    """
    return F.coalesce(invoice_no.startswith(prefix), F.lit(False))


def positive(c: Column) -> Column:
    """``c > 0`` with NULL and NaN failing (Spark orders NaN above every number)."""
    return F.coalesce((c > 0) & ~F.isnan(c), F.lit(False))


def keep_line(settings: ValuationSettings = DEFAULTS) -> Column:
    """The cleaning predicate over typed invoice-line columns."""
    return (
        F.col("customer_id").isNotNull()
        & ~is_cancellation(F.col("invoice_no"), settings.cancellation_prefix)
        & (F.col("quantity") > 0)
        & positive(F.col("unit_price"))
    )


def clean_transactions(lines: DataFrame, settings: ValuationSettings = DEFAULTS) -> DataFrame:
    """Keep valid purchase lines and add ``revenue = quantity * unit_price``.

    Lines with a NULL time are kept here; they fall in neither period of the
    time split.
    """
    return lines.where(keep_line(settings)).select(
        "customer_id",
        "invoice_no",
        "invoice_ts",
        "quantity",
        "unit_price",
        (F.col("quantity") * F.col("unit_price")).alias("revenue"),
        "stock_code",
        "description",
        "country",
    )


def drop_reason(settings: ValuationSettings = DEFAULTS) -> Column:
    """The first cleaning rule a line fails, or ``'kept'``."""
    return (
        F.when(F.col("customer_id").isNull(), F.lit("no_customer"))
        .when(
            is_cancellation(F.col("invoice_no"), settings.cancellation_prefix),
            F.lit("cancellation"),
        )
        .when(~F.coalesce(F.col("quantity") > 0, F.lit(False)), F.lit("bad_quantity"))
        .when(~positive(F.col("unit_price")), F.lit("bad_price"))
        .otherwise(F.lit("kept"))
    )


def cleaning_report(lines: DataFrame, settings: ValuationSettings = DEFAULTS) -> DataFrame:
    """Lines removed by each cleaning rule, with their share of all lines.

    One aggregation with map-side combine; the total comes from a window over
    the at most five reason rows.
    """
    from pyspark.sql import Window

    counts = lines.groupBy(drop_reason(settings).alias("reason")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    total = F.sum("lines").over(Window.partitionBy())
    return counts.select(
        "reason",
        "lines",
        (F.col("lines") / total).cast("double").alias("share"),
    )


# Reference SQL (DuckDB dialect) over the ``invoice_lines`` table: the clean lines.
CLEAN_LINES_SQL = """
SELECT customer_id, invoice_no, invoice_ts, quantity, unit_price,
       quantity * unit_price AS revenue, stock_code, description, country
FROM invoice_lines
WHERE customer_id IS NOT NULL
  AND NOT coalesce(starts_with(invoice_no, 'C'), false)
  AND quantity > 0
  AND coalesce(unit_price > 0 AND CAST(unit_price AS VARCHAR) NOT ILIKE '%nan%', false)
"""

# Reference SQL: lines removed per cleaning rule.
CLEANING_REPORT_SQL = """
WITH r AS (
  SELECT CASE
           WHEN customer_id IS NULL THEN 'no_customer'
           WHEN coalesce(starts_with(invoice_no, 'C'), false) THEN 'cancellation'
           WHEN NOT coalesce(quantity > 0, false) THEN 'bad_quantity'
           WHEN NOT coalesce(unit_price > 0 AND CAST(unit_price AS VARCHAR) NOT ILIKE '%nan%', false) THEN 'bad_price'
           ELSE 'kept'
         END AS reason
  FROM invoice_lines
)
SELECT reason, count(*)::BIGINT AS lines, count(*) / (SELECT count(*) FROM invoice_lines)::DOUBLE AS share
FROM r GROUP BY reason
"""
