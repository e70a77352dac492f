"""Orders net of the goods that were cancelled later.

A cancellation names no order, only the customer, product, price and units.  Its
units come off the customer's latest order, at or before its time, that has the
same product at the same price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvkit.operators.cleaning import is_cancellation, keep_line
from clvkit.operators.split import split_bounds
from clvkit.settings import DEFAULTS, ValuationSettings

ITEM = ["customer_id", "stock_code", "unit_price"]


def net_orders(lines: DataFrame, settings: ValuationSettings = DEFAULTS) -> DataFrame:
    """Train orders with ``order_value``, and ``net_units`` and ``net_value`` after cancellations.

    No more units come off an order's product than were bought; what is left over,
    and cancellations without a matching order, are ignored.  Repeated lines count
    each time.  Lines are summed per product before they are put in order, so one
    large account is spread over its products.
    """
    bounds = split_bounds(lines.where(keep_line(settings)), settings=settings).select("split_ts")
    train = lines.crossJoin(F.broadcast(bounds)).where(F.col("invoice_ts") <= F.col("split_ts"))
    order = F.struct("invoice_ts", "invoice_no").alias("order")
    bought = (
        train.where(keep_line(settings) & F.col("invoice_no").isNotNull())
        .groupBy(*ITEM, "invoice_ts", "invoice_no", "split_ts")
        .agg(F.sum("quantity").alias("bought"))
        .select(*ITEM, "invoice_ts", "split_ts", order, "bought", F.lit(0).cast("long").alias("cancelled"))
    )
    cancelled = (
        train.where(is_cancellation(F.col("invoice_no"), settings.cancellation_prefix) & (F.col("quantity") < 0))
        .dropna(subset=ITEM)
        .groupBy(*ITEM, "invoice_ts", "split_ts")
        .agg((-F.sum("quantity")).alias("cancelled"))
        .withColumns({"order": F.lit(None).cast(bought.schema["order"].dataType), "bought": F.lit(0).cast("long")})
    )
    # Range frames hold all rows of one time, so an order at the cancellation's own time counts.
    so_far = Window.partitionBy(*ITEM).orderBy("invoice_ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    items = (
        bought.unionByName(cancelled)
        .withColumn("order", F.coalesce("order", F.max("order").over(so_far)))
        .where(F.col("order").isNotNull())
        .groupBy(*ITEM, "order", "split_ts")
        .agg(F.sum("bought").alias("bought"), F.sum("cancelled").alias("cancelled"))
        .withColumn("kept", F.greatest(F.col("bought") - F.col("cancelled"), F.lit(0)))
    )
    return (
        items.groupBy("customer_id", "order", "split_ts")
        .agg(
            F.sum(F.col("bought") * F.col("unit_price")).alias("order_value"),
            F.sum("kept").alias("net_units"),
            F.sum(F.col("kept") * F.col("unit_price")).alias("net_value"),
        )
        .select("customer_id", "order.invoice_no", "order.invoice_ts", "split_ts", "order_value", "net_units", "net_value")
    )
