"""Order roll-up and the per-customer recency/frequency/monetary summary.

One plan serves the train summary and the holdout counts:

1. clean lines with a time are rolled up to orders ``(customer, invoice, ts)``;
   lines without an invoice number stay as their own groups so that the split
   bounds still see their times;
2. the split bounds are a global min/max, broadcast back as one row (Catalyst
   computes it straight from the scan with map-side partial aggregation, so it
   costs one extra columnar read and no data shuffle);
3. orders are grouped per ``(customer, invoice, period)`` and then per
   customer, which yields the train statistics and the distinct holdout
   invoices in the same pass: no semi-join or left join is needed.

All aggregates are algebraic, so a customer holding a third of all lines is
combined map-side before each shuffle and never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvkit.functions.days import whole_days
from clvkit.operators.split import period_of, split_bounds
from clvkit.settings import DEFAULTS, ValuationSettings

SUMMARY_COLUMNS = [
    "customer_id",
    "first_purchase",
    "last_purchase",
    "n_orders",
    "mean_order_value",
    "frequency",
    "recency",
    "tenure",
    "monetary",
]

VALIDATION_COLUMNS = SUMMARY_COLUMNS + ["actual_future_purchases"]


def rollup_orders(clean: DataFrame) -> DataFrame:
    """Revenue of clean timed lines summed per (customer, invoice, timestamp).

    Lines with a NULL invoice number form groups of their own here; they only
    feed the split bounds and line counts and are dropped by the order-level operators.
    """
    return (
        clean.where(F.col("invoice_ts").isNotNull())
        .groupBy("customer_id", "invoice_no", "invoice_ts")
        .agg(F.sum("revenue").alias("order_value"), F.count("*").alias("lines"))
    )


def tag_periods(orders: DataFrame, settings: ValuationSettings = DEFAULTS) -> DataFrame:
    """Orders with ``split_ts`` and ``period`` from bounds over their own times."""
    bounds = split_bounds(orders, settings=settings).select("split_ts")
    return orders.crossJoin(F.broadcast(bounds)).withColumn("period", period_of())


def dated_orders(clean: DataFrame, settings: ValuationSettings = DEFAULTS) -> DataFrame:
    """Orders of all clean timed lines with ``order_value``, ``period`` and ``split_ts``."""
    return tag_periods(rollup_orders(clean), settings)


def order_rollup(clean: DataFrame, settings: ValuationSettings = DEFAULTS) -> DataFrame:
    """Train-period orders: revenue summed per (customer, invoice, timestamp)."""
    return (
        dated_orders(clean, settings)
        .where((F.col("period") == "train") & F.col("invoice_no").isNotNull())
        .select("customer_id", "invoice_no", "invoice_ts", "order_value")
    )


def customer_activity(clean: DataFrame, settings: ValuationSettings = DEFAULTS) -> DataFrame:
    """Per customer: train statistics, distinct holdout invoices and the split.

    Includes customers with no train orders (their train columns are NULL);
    ``customer_summary`` filters them out.
    """
    return activity_from_orders(rollup_orders(clean), settings)


def activity_from_orders(orders: DataFrame, settings: ValuationSettings = DEFAULTS) -> DataFrame:
    """``customer_activity`` from rolled-up orders (see ``rollup_orders``)."""
    return _activity(tag_periods(orders, settings))


def _activity(tagged: DataFrame) -> DataFrame:
    orders = tagged.where(F.col("invoice_no").isNotNull())
    per_invoice = orders.groupBy("customer_id", "invoice_no", "period").agg(
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.sum("order_value").alias("value_sum"),
        F.count(F.lit(1)).alias("order_rows"),
        F.max("split_ts").alias("split_ts"),
    )
    train = F.col("period") == "train"
    per_customer = per_invoice.groupBy("customer_id").agg(
        F.min(F.when(train, F.col("first_ts"))).alias("first_purchase"),
        F.max(F.when(train, F.col("last_ts"))).alias("last_purchase"),
        F.count_if(train).alias("n_orders"),
        F.sum(F.when(train, F.col("value_sum"))).alias("value_sum"),
        F.sum(F.when(train, F.col("order_rows"))).alias("order_rows"),
        F.count_if(~train).alias("holdout_purchases"),
        F.max("split_ts").alias("split_ts"),
    )
    mean_value = F.col("value_sum") / F.col("order_rows")
    return per_customer.select(
        "customer_id",
        "first_purchase",
        "last_purchase",
        F.col("n_orders").cast("bigint").alias("n_orders"),
        mean_value.alias("mean_order_value"),
        (F.col("n_orders") - 1).cast("bigint").alias("frequency"),
        whole_days(F.col("first_purchase"), F.col("last_purchase")).alias("recency"),
        whole_days(F.col("first_purchase"), F.col("split_ts")).alias("tenure"),
        mean_value.alias("monetary"),
        F.col("holdout_purchases").cast("bigint").alias("holdout_purchases"),
        "split_ts",
    )


def _kept(activity: DataFrame) -> DataFrame:
    return activity.where((F.col("tenure") > 0) & (F.col("monetary") > 0))


def customer_summary(clean: DataFrame, settings: ValuationSettings = DEFAULTS) -> DataFrame:
    """One row per customer with train orders, tenure > 0 and monetary > 0."""
    return _kept(customer_activity(clean, settings)).select(*SUMMARY_COLUMNS)


def validation_summary(clean: DataFrame, settings: ValuationSettings = DEFAULTS) -> DataFrame:
    """The customer summary plus ``actual_future_purchases`` (0 when none)."""
    return _kept(customer_activity(clean, settings)).select(
        *SUMMARY_COLUMNS, F.col("holdout_purchases").alias("actual_future_purchases")
    )


def validation_from_orders(orders: DataFrame, settings: ValuationSettings = DEFAULTS) -> DataFrame:
    """The validation summary from rolled-up orders (see ``rollup_orders``)."""
    return _kept(activity_from_orders(orders, settings)).select(
        *SUMMARY_COLUMNS, F.col("holdout_purchases").alias("actual_future_purchases")
    )


def holdout_purchases(clean: DataFrame, settings: ValuationSettings = DEFAULTS) -> DataFrame:
    """Distinct holdout invoices of each summary customer that has any."""
    return (
        _kept(customer_activity(clean, settings))
        .where(F.col("holdout_purchases") > 0)
        .select("customer_id", "holdout_purchases")
    )


def summary_of_train_orders(orders: DataFrame) -> DataFrame:
    """The customer summary of orders that all lie in the train period, with their ``split_ts``."""
    return _kept(_activity(orders.withColumn("period", F.lit("train")))).select(*SUMMARY_COLUMNS)


def summary_at_end(clean: DataFrame) -> DataFrame:
    """The customer summary over all clean lines, with tenure running to the last time."""
    orders = rollup_orders(clean)
    end = orders.agg(F.max("invoice_ts").alias("split_ts"))
    tagged = orders.crossJoin(F.broadcast(end)).withColumn("period", F.lit("train"))
    return _kept(_activity(tagged)).select(*SUMMARY_COLUMNS)


def repeat_buyers(summary: DataFrame) -> DataFrame:
    """Customers with at least one repeat order: the spend model's rows."""
    return summary.where(F.col("frequency") > 0).select("customer_id", "frequency", "monetary")


def _duck_whole_days(a: str, b: str) -> str:
    return f"CAST(floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0) AS BIGINT)"


# Reference SQL (DuckDB dialect): common steps from invoice lines to the
# validation summary, as a chain of CTEs.  ``clean`` is the clean lines,
# ``split`` the bounds, ``lines`` the timed lines with their period,
# ``orders`` the train orders, ``summary`` the customer summary, ``holdout``
# the holdout invoice counts and ``validation`` the validation summary.
PREPARED_CTES_SQL = f"""
clean AS (
  SELECT customer_id, invoice_no, invoice_ts, quantity, unit_price,
         quantity * unit_price AS revenue
  FROM invoice_lines
  WHERE customer_id IS NOT NULL
    AND NOT coalesce(starts_with(invoice_no, 'C'), false)
    AND quantity > 0
    AND coalesce(unit_price > 0 AND CAST(unit_price AS VARCHAR) NOT ILIKE '%nan%', false)
),
timed AS (SELECT * FROM clean WHERE invoice_ts IS NOT NULL),
bounds AS (SELECT min(invoice_ts) AS min_ts, max(invoice_ts) AS end_ts FROM timed),
split AS (
  SELECT min_ts, end_ts,
         min_ts + to_days(CAST(floor({_duck_whole_days('min_ts', 'end_ts')} * 0.75) AS INTEGER)) AS split_ts
  FROM bounds
),
lines AS (
  SELECT t.*, s.split_ts,
         CASE WHEN t.invoice_ts <= s.split_ts THEN 'train' ELSE 'holdout' END AS period
  FROM timed t CROSS JOIN split s
),
orders AS (
  SELECT customer_id, invoice_no, invoice_ts, sum(revenue) AS order_value
  FROM lines WHERE period = 'train' AND invoice_no IS NOT NULL
  GROUP BY customer_id, invoice_no, invoice_ts
),
summary0 AS (
  SELECT customer_id, min(invoice_ts) AS first_purchase, max(invoice_ts) AS last_purchase,
         count(DISTINCT invoice_no)::BIGINT AS n_orders, avg(order_value) AS mean_order_value
  FROM orders GROUP BY customer_id
),
summary AS (
  SELECT customer_id, first_purchase, last_purchase, n_orders, mean_order_value,
         n_orders - 1 AS frequency,
         {_duck_whole_days('first_purchase', 'last_purchase')} AS recency,
         {_duck_whole_days('first_purchase', 'split_ts')} AS tenure,
         mean_order_value AS monetary
  FROM summary0 CROSS JOIN split
  WHERE {_duck_whole_days('first_purchase', 'split_ts')} > 0 AND mean_order_value > 0
),
holdout AS (
  SELECT customer_id, count(DISTINCT invoice_no)::BIGINT AS holdout_purchases
  FROM lines
  WHERE period = 'holdout' AND invoice_no IS NOT NULL
    AND customer_id IN (SELECT customer_id FROM summary)
  GROUP BY customer_id
),
validation AS (
  SELECT s.*, coalesce(h.holdout_purchases, 0)::BIGINT AS actual_future_purchases
  FROM summary s LEFT JOIN holdout h USING (customer_id)
)
"""

# Reference SQL: clean lines with a time, tagged with period and split time.
TIME_SPLIT_SQL = f"""WITH {PREPARED_CTES_SQL}
SELECT customer_id, invoice_no, invoice_ts, quantity, unit_price, revenue, period, split_ts FROM lines
"""

# Reference SQL: train orders.
ORDER_ROLLUP_SQL = f"""WITH {PREPARED_CTES_SQL}
SELECT customer_id, invoice_no, invoice_ts, order_value FROM orders
"""

# Reference SQL: the customer summary.
CUSTOMER_SUMMARY_SQL = f"""WITH {PREPARED_CTES_SQL}
SELECT customer_id, first_purchase, last_purchase, n_orders, mean_order_value,
       frequency, recency, tenure, monetary FROM summary
"""

# Reference SQL: distinct holdout invoices of summary customers.
HOLDOUT_PURCHASES_SQL = f"""WITH {PREPARED_CTES_SQL}
SELECT customer_id, holdout_purchases FROM holdout
"""

# Reference SQL: the validation summary.
VALIDATION_SUMMARY_SQL = f"""WITH {PREPARED_CTES_SQL}
SELECT customer_id, first_purchase, last_purchase, n_orders, mean_order_value,
       frequency, recency, tenure, monetary, actual_future_purchases FROM validation
"""

# Reference SQL: repeat buyers.
REPEAT_BUYERS_SQL = f"""WITH {PREPARED_CTES_SQL}
SELECT customer_id, frequency, monetary FROM summary WHERE frequency > 0
"""
