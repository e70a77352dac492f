"""When a customer's silence makes it likelier than not that they have left."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvkit.functions import bgnbd
from clvkit.functions.days import add_days, whole_days
from clvkit.operators.params import BGNBDParams

ALIVE = 0.5
NEVER = 1e6  # days; later alerts are not worth a date


def first_order_times(clean: DataFrame) -> DataFrame:
    """Each order at its earliest time, and the latest time of its lines."""
    dated = clean.where(F.col("invoice_no").isNotNull() & F.col("invoice_ts").isNotNull())
    return dated.groupBy("customer_id", "invoice_no").agg(
        F.min("invoice_ts").alias("first_ts"), F.max("invoice_ts").alias("last_ts")
    )


def purchase_times(orders: DataFrame) -> DataFrame:
    """Every time at which a customer ordered, with their orders then and so far, and the next time.

    Times are numbered within a month, and months within a customer, so that an account
    with very many orders is never gathered.
    """
    times = orders.groupBy(
        "customer_id", F.trunc("first_ts", "month").alias("month"), F.col("first_ts").alias("last_purchase")
    ).agg(F.count("*").alias("orders"))
    inside = Window.partitionBy("customer_id", "month").orderBy("last_purchase")
    by_month = Window.partitionBy("customer_id").orderBy("month")
    months = times.groupBy("customer_id", "month").agg(
        F.sum("orders").alias("in_month"), F.min("last_purchase").alias("from_ts")
    )
    months = months.select(
        "customer_id",
        "month",
        (F.sum("in_month").over(by_month) - F.col("in_month")).alias("before"),
        F.lead("from_ts").over(by_month).alias("later_ts"),
        F.first("from_ts").over(by_month).alias("joined_ts"),
    )
    numbered = times.withColumns(
        {"so_far": F.sum("orders").over(inside), "next_ts": F.lead("last_purchase").over(inside)}
    )
    return numbered.join(months, ["customer_id", "month"]).select(
        "customer_id",
        "last_purchase",
        "orders",
        "joined_ts",
        (F.col("before") + F.col("so_far") - 1).cast("double").alias("x"),
        whole_days(F.col("joined_ts"), F.col("last_purchase")).cast("double").alias("tx"),
        F.coalesce("next_ts", "later_ts").alias("returned_ts"),
    )


def inactivity_alerts(orders: DataFrame, bg: BGNBDParams, alive: float = ALIVE) -> DataFrame:
    """Silences after which the alive probability fell below ``alive``.

    ``orders`` comes from ``first_order_times``.  One row for each purchase time with such
    a silence: customer_id, last_purchase, alert_ts (the first whole day after the first
    order on which the probability is lower), prob_alive then, and returned_ts, the next
    order if one came.  Alerts later than the latest line are still to come and left out.
    Customers with a single order have no alerts.
    """
    r, alpha, a, b = (F.lit(float(v)) for v in (bg.r, bg.alpha, bg.a, bg.b))
    x, tx = F.col("x"), F.col("tx")
    # The probability falls below the limit once a power of the silence passes these odds.
    odds = F.log((b + x - 1) / a * F.lit((1 - alive) / alive)) / (r + x)
    crossed = (alpha + tx) * F.exp(F.least(odds, F.lit(30.0))) - alpha
    guess = F.least(F.greatest(F.floor(crossed).cast("double"), tx + 1), F.lit(NEVER))

    def at(days):
        return bgnbd.prob_alive(x, tx, days, r, alpha, a, b)

    found = (
        purchase_times(orders)
        .where("x > 0")
        .withColumn("guess", guess)
        .withColumn("days", F.when(at(F.col("guess")) < alive, F.col("guess")).otherwise(F.col("guess") + 1))
        .withColumn("alert_ts", add_days(F.col("joined_ts"), F.col("days").cast("int")))
    )
    now = orders.agg(F.max("last_ts").alias("now"))
    open_until = F.coalesce(F.col("alert_ts") < F.col("returned_ts"), F.lit(True))
    return (
        found.crossJoin(F.broadcast(now))
        .where(open_until & (F.col("alert_ts") <= F.col("now")))
        .select("customer_id", "last_purchase", "alert_ts", at(F.col("days")).alias("prob_alive"), "returned_ts")
    )
