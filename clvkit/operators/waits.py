"""How long customers take to order again, counting those who have not returned yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvkit.functions.days import whole_days
from clvkit.operators.inactivity import first_order_times, purchase_times


def time_to_next_purchase(train: DataFrame, segments: DataFrame) -> DataFrame:
    """Survival curve of the wait for the next order, per strategic segment.

    ``train`` has the lines of the train period with their ``split_ts``; ``segments`` each
    customer's segment, and customers without one are left out.  Every order starts a
    wait; the last one of a customer is still open at the split.  One row for each day on
    which a wait ended: how many waits lasted at least as long (``waiting``), how many
    ended just then (``returned``), and the share of waits that outlast the day by the
    product-limit estimate (``not_returned``).
    """
    split = train.agg(F.max("split_ts").alias("split_ts"))
    times = purchase_times(first_order_times(train)).crossJoin(F.broadcast(split))
    days = whole_days(F.col("last_purchase"), F.coalesce("returned_ts", "split_ts")).cast("int")
    # Of several orders at one time, all but the last wait no day.
    waits = F.array(
        F.struct(F.lit(0).alias("day"), (F.col("orders") - 1).alias("returned"), F.lit(0).alias("open")),
        F.struct(
            days.alias("day"),
            F.col("returned_ts").isNotNull().cast("long").alias("returned"),
            F.col("returned_ts").isNull().cast("int").alias("open"),
        ),
    )
    by_day = (
        times.select("customer_id", F.explode(waits).alias("wait"))
        .join(segments.select("customer_id", "strategic_segment"), "customer_id")
        .groupBy("strategic_segment", "wait.day")
        .agg(F.sum("wait.returned").alias("returned"), F.sum("wait.open").alias("open"))
    )
    later = Window.partitionBy("strategic_segment").orderBy(F.desc("day"))
    so_far = Window.partitionBy("strategic_segment").orderBy("day")
    waiting = by_day.withColumn("waiting", F.sum(F.col("returned") + F.col("open")).over(later)).where("returned > 0")
    return waiting.select(
        "strategic_segment",
        "day",
        "waiting",
        "returned",
        F.product(1 - F.col("returned") / F.col("waiting")).over(so_far).alias("not_returned"),
    )
