"""Time split of clean lines into a train period and a holdout.

``min_ts`` and ``end_ts`` are the least and greatest non-null times.  With
``d`` whole elapsed days between them, the split is ``min_ts + floor(d * 0.75)``
days, keeping the time of day of ``min_ts``.  A line is train when its time is
at or before the split, holdout after it; lines without a time fall in neither.

The bounds are one global aggregate; they reach the lines as a broadcast
one-row table, so no value goes through the driver and the plan stays lazy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvkit.functions.days import add_days, whole_days
from clvkit.settings import DEFAULTS, ValuationSettings


def split_bounds(
    timed: DataFrame, ts_col: str = "invoice_ts", settings: ValuationSettings = DEFAULTS
) -> DataFrame:
    """One row ``(min_ts, split_ts, end_ts, span_days)`` over ``timed[ts_col]``.

    A global aggregate always yields exactly one row, so broadcasting it is safe.
    """
    b = timed.agg(F.min(ts_col).alias("min_ts"), F.max(ts_col).alias("end_ts"))
    span = whole_days(F.col("min_ts"), F.col("end_ts"))
    train_days = F.floor(span * F.lit(settings.train_fraction)).cast("int")
    return b.select(
        "min_ts",
        add_days(F.col("min_ts"), train_days).alias("split_ts"),
        "end_ts",
        span.alias("span_days"),
    )


def holdout_days(bounds: DataFrame) -> DataFrame:
    """Whole elapsed days from the split to the end, as one row ``horizon_days``."""
    return bounds.select(whole_days(F.col("split_ts"), F.col("end_ts")).cast("int").alias("horizon_days"))


def period_of(ts: str = "invoice_ts") -> Column:
    """'train' at or before ``split_ts``, else 'holdout'."""
    return F.when(F.col(ts) <= F.col("split_ts"), F.lit("train")).otherwise(F.lit("holdout"))


def time_split(clean: DataFrame, settings: ValuationSettings = DEFAULTS) -> DataFrame:
    """Clean lines with a time, each tagged with its period and the split time."""
    timed = clean.where(F.col("invoice_ts").isNotNull())
    bounds = split_bounds(timed, settings=settings).select("split_ts")
    return timed.crossJoin(F.broadcast(bounds)).select(
        "customer_id",
        "invoice_no",
        "invoice_ts",
        "quantity",
        "unit_price",
        "revenue",
        period_of().alias("period"),
        "split_ts",
    )


def train_lines(clean: DataFrame, settings: ValuationSettings = DEFAULTS) -> DataFrame:
    """Clean lines of the train period with all their columns."""
    timed = clean.where(F.col("invoice_ts").isNotNull())
    bounds = split_bounds(timed, settings=settings).select("split_ts")
    return timed.crossJoin(F.broadcast(bounds)).where("invoice_ts <= split_ts").drop("split_ts")


def split_profile(clean: DataFrame, settings: ValuationSettings = DEFAULTS, lines: Column | None = None) -> DataFrame:
    """Bounds and clean-line count of the train and holdout periods (two rows).

    ``lines`` tells how many lines a row stands for, if not one.
    """
    timed = clean.where(F.col("invoice_ts").isNotNull()).select(
        "invoice_ts", (F.lit(1) if lines is None else lines).alias("lines")
    )
    bounds = split_bounds(timed, settings=settings)
    counted = (
        timed.crossJoin(F.broadcast(bounds.select("split_ts")))
        .groupBy(period_of().alias("period"))
        .agg(F.sum("lines").alias("lines"))
    )
    periods = bounds.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("train").alias("period"),
                    F.col("min_ts").alias("period_start"),
                    F.col("split_ts").alias("period_end"),
                    F.lit(1).alias("ord"),
                ),
                F.struct(
                    F.lit("holdout").alias("period"),
                    F.col("split_ts").alias("period_start"),
                    F.col("end_ts").alias("period_end"),
                    F.lit(2).alias("ord"),
                ),
            )
        ).alias("p")
    ).select("p.*")
    return (
        periods.join(F.broadcast(counted), "period", "left")
        .select(
            "period",
            "period_start",
            "period_end",
            F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
            "ord",
        )
        .orderBy("ord")
        .drop("ord")
    )

