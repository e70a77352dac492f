"""Distinct buyers of any period, from stored daily sketches instead of invoice lines.

Each day keeps one sketch of its customers.  Sketches of several days merge into that of
the whole period, in which a customer who bought on many days counts once.  New lines
add sketches of their own; a day may have several, and lines taken in twice change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: 2^15 registers: a standard error of 0.6%, at most 32 KB a day.
LOG_REGISTERS = 15


def daily_buyers(clean: DataFrame) -> DataFrame:
    """One sketch of the customers of each day that has clean lines with a time."""
    # Customers are hashed first, since sketches leave out empty texts.
    return (
        clean.where(F.col("invoice_ts").isNotNull())
        .groupBy(F.to_date("invoice_ts").alias("day"))
        .agg(F.hll_sketch_agg(F.xxhash64("customer_id"), F.lit(LOG_REGISTERS)).alias("buyers"))
    )


def add_daily_buyers(clean: DataFrame, path: str) -> None:
    """Take new lines into the stored daily sketches without reading earlier ones."""
    daily_buyers(clean).write.mode("append").parquet(path)


def buyers_between(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct buyers from ``first`` to ``last``, both included, as one row ``buyers``."""
    merged = daily.where(F.col("day").between(F.lit(first), F.lit(last))).agg(F.hll_union_agg("buyers").alias("all"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("all"), F.lit(0)).cast("bigint").alias("buyers"))


def buyers_by_months(daily: DataFrame) -> DataFrame:
    """Distinct buyers of every run of calendar months between the first and the last day.

    Days are merged into months first; each first month then merges the later ones step by step.
    """
    month = F.trunc("day", "month").alias("month")
    sketches = daily.groupBy(month).agg(F.hll_union_agg("buyers").alias("buyers"))
    span = daily.agg(F.trunc(F.min("day"), "month").alias("first"), F.trunc(F.max("day"), "month").alias("last"))
    one_month = F.expr("interval 1 month")
    runs = (
        span.where(F.col("first").isNotNull())
        .select("last", F.explode(F.sequence("first", "last", one_month)).alias("from_month"))
        .select("from_month", F.explode(F.sequence("from_month", "last", one_month)).alias("to_month"))
    )
    so_far = Window.partitionBy("from_month").orderBy("to_month")
    merged = runs.join(sketches, F.col("to_month") == F.col("month"), "left").withColumn(
        "all", F.hll_union_agg("buyers").over(so_far)
    )
    return merged.select(
        "from_month", "to_month", F.coalesce(F.hll_sketch_estimate("all"), F.lit(0)).cast("bigint").alias("buyers")
    )
