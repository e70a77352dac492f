"""The price at which a product last sold before each purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvkit.operators.cleaning import is_cancellation, keep_line, positive
from clvkit.settings import DEFAULTS, ValuationSettings


def price_history(lines: DataFrame, settings: ValuationSettings = DEFAULTS) -> DataFrame:
    """Per product and time of sale: the time before it and the highest price then.

    Sales to anyone count.  Times are ordered within a month, and months within a product,
    so that no product is gathered whole.
    """
    sold = lines.where(
        (F.col("quantity") > 0)
        & positive(F.col("unit_price"))
        & ~is_cancellation(F.col("invoice_no"), settings.cancellation_prefix)
        & F.col("invoice_ts").isNotNull()
    )
    month = F.trunc("invoice_ts", "month").alias("month")
    times = sold.groupBy("stock_code", month, "invoice_ts").agg(F.max("unit_price").alias("price"))
    sale = F.struct(F.col("invoice_ts").alias("ts"), "price")
    months = times.groupBy("stock_code", "month").agg(F.max(sale).alias("last"))
    by_month = Window.partitionBy("stock_code").orderBy("month")
    months = months.select("stock_code", "month", F.lag("last").over(by_month).alias("earlier"))
    inside = Window.partitionBy("stock_code", "month").orderBy("invoice_ts")
    before = F.coalesce("before", "earlier")
    return (
        times.withColumn("before", F.lag(sale).over(inside))
        .join(months, ["stock_code", "month"])
        .select("stock_code", "invoice_ts", before["ts"].alias("previous_ts"), before["price"].alias("previous_price"))
    )


def price_in_force(lines: DataFrame, settings: ValuationSettings = DEFAULTS) -> DataFrame:
    """Each clean line with a time beside the latest earlier price of its product.

    Every such line is a sale itself, so its time is in the ``price_history``.
    """
    dated = lines.where(keep_line(settings) & F.col("invoice_ts").isNotNull())
    return dated.join(price_history(lines, settings), ["stock_code", "invoice_ts"]).select(
        "customer_id",
        "invoice_no",
        "invoice_ts",
        "stock_code",
        "quantity",
        "unit_price",
        "previous_ts",
        "previous_price",
        (F.col("unit_price") / F.col("previous_price") - 1).alias("price_change"),
    )


# Reference SQL (DuckDB dialect): each line beside the latest earlier price.
PRICE_IN_FORCE_SQL = """
WITH sold AS (
  SELECT * FROM invoice_lines
  WHERE quantity > 0 AND unit_price > 0 AND CAST(unit_price AS VARCHAR) NOT ILIKE '%nan%'
    AND invoice_ts IS NOT NULL
    AND NOT coalesce(starts_with(invoice_no, 'C'), false)
),
prices AS (SELECT stock_code, invoice_ts AS ts, max(unit_price) AS price FROM sold GROUP BY ALL)
SELECT s.customer_id, s.invoice_no, s.invoice_ts, s.stock_code, s.quantity, s.unit_price,
       p.ts AS previous_ts, p.price AS previous_price, s.unit_price / p.price - 1 AS price_change
FROM sold s ASOF LEFT JOIN prices p ON s.stock_code = p.stock_code AND s.invoice_ts > p.ts
WHERE s.customer_id IS NOT NULL
"""
