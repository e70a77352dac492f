"""The customer base's model value month by month, and what changed it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvkit.functions.days import whole_days
from clvkit.operators.summary import rollup_orders


def valuation_dates(clean: DataFrame) -> DataFrame:
    """The first day of every month after the earliest clean time and not after the latest: ``as_of``."""
    first, last = F.trunc("first", "month"), F.trunc("last", "month")
    return (
        clean.agg(F.min("invoice_ts").alias("first"), F.max("invoice_ts").alias("last"))
        .where(first < last)
        .select(F.explode(F.sequence(F.add_months(first, 1), last, F.expr("interval 1 month"))).alias("as_of"))
        .select(F.col("as_of").cast("timestamp_ntz"))
    )


def monthly_summaries(clean: DataFrame) -> DataFrame:
    """The customer summary of all orders before each valuation date, with its ``as_of``.

    Orders are added up per customer and month, and months one after the other, so no order
    is read once for each date and a large account has one row a month.
    """
    month = F.trunc("invoice_ts", "month").alias("month")
    invoices = (
        rollup_orders(clean)
        .where(F.col("invoice_no").isNotNull())
        .groupBy("customer_id", "invoice_no", month)
        .agg(
            F.min("invoice_ts").alias("first_ts"),
            F.max("invoice_ts").alias("last_ts"),
            F.sum("order_value").alias("value_sum"),
            F.count(F.lit(1)).alias("order_rows"),
        )
    )
    # An invoice that runs into the next month is one order, counted in its first month.
    by_invoice = Window.partitionBy("customer_id", "invoice_no").orderBy("month")
    months = (
        invoices.withColumn("new", F.row_number().over(by_invoice) == 1)
        .groupBy("customer_id", "month")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("value_sum").alias("value_sum"),
            F.sum("order_rows").alias("order_rows"),
            F.count_if("new").alias("orders"),
        )
    )
    by_customer = Window.partitionBy("customer_id").orderBy("month")
    so_far = by_customer.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_date = valuation_dates(clean).agg(F.to_date(F.max("as_of")).alias("last_date"))
    following = F.add_months("month", 1)
    until = F.coalesce(F.lead("month").over(by_customer), F.col("last_date"))
    states = (
        months.crossJoin(F.broadcast(last_date))
        .select(
            "customer_id",
            F.min("first_ts").over(so_far).alias("first_purchase"),
            F.max("last_ts").over(so_far).alias("last_purchase"),
            F.sum("orders").over(so_far).alias("n_orders"),
            (F.sum("value_sum").over(so_far) / F.sum("order_rows").over(so_far)).alias("monetary"),
            following.alias("since"),
            until.alias("until"),
        )
        .where("since <= until")
    )
    # The state after a month holds until the month after the customer's next orders.
    dated = states.withColumn("date", F.explode(F.sequence("since", "until", F.expr("interval 1 month"))))
    return dated.withColumn("as_of", F.col("date").cast("timestamp_ntz")).select(
        "as_of",
        "customer_id",
        "first_purchase",
        "last_purchase",
        "n_orders",
        (F.col("n_orders") - 1).alias("frequency"),
        whole_days(F.col("first_purchase"), F.col("last_purchase")).alias("recency"),
        whole_days(F.col("first_purchase"), F.col("as_of")).alias("tenure"),
        "monetary",
    ).where("tenure > 0 and monetary > 0")


def portfolio_changes(values: DataFrame, dates: DataFrame) -> DataFrame:
    """Total value at each date, split into new customers, growth and decline since the date before.

    ``values`` has each customer's ``bgnbd_clv`` at each ``as_of``.  Dates without customers
    have zeros.
    """
    before = F.lag("bgnbd_clv").over(Window.partitionBy("customer_id").orderBy("as_of"))
    change = F.col("bgnbd_clv") - F.col("before")
    totals = (
        values.withColumn("before", before)
        .groupBy("as_of")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum(F.when(F.col("before").isNull(), F.col("bgnbd_clv"))).alias("new_value"),
            F.sum(F.when(change > 0, change)).alias("gained_value"),
            F.sum(F.when(change < 0, change)).alias("lost_value"),
            F.sum("bgnbd_clv").alias("closing_value"),
        )
    )
    filled = dates.join(totals, "as_of", "left").na.fill(0)
    # One row for each month of history.
    opening = F.lag("closing_value", 1, 0.0).over(Window.orderBy("as_of"))
    return filled.select(
        "as_of", "customers", opening.alias("opening_value"), "new_value", "gained_value", "lost_value", "closing_value"
    )
