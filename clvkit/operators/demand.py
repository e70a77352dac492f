"""Dates at which a product's weekly sales move to a new lasting level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvkit.functions import levels
from clvkit.operators.cleaning import is_cancellation, positive
from clvkit.session import spread
from clvkit.settings import DEFAULTS, ValuationSettings

LEAST_WEEKS = 8
CUT_STRENGTH = 3.0

# Python workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(levels)

def _shifts_col(weeks: str, units: str, n_weeks: str) -> Column:
    """Array of (week, units_before, units_after), one for each week that starts a new level."""

    @F.pandas_udf("array<struct<week: int, units_before: double, units_after: double>>")
    def shifts(weeks: pd.Series, units: pd.Series, n_weeks: pd.Series) -> pd.Series:
        found = []
        for own_weeks, own_units, n in zip(weeks, units, n_weeks):
            y = np.zeros(n)
            y[own_weeks] = own_units
            starts = levels.level_starts(y, LEAST_WEEKS, CUT_STRENGTH)
            means = [part.mean() for part in np.split(y, starts)]
            found.append([
                {"week": week, "units_before": before, "units_after": after}
                for week, before, after in zip(starts, means, means[1:])
            ])
        return pd.Series(found, dtype=object)

    return shifts(weeks, units, n_weeks)


def weekly_units(lines: DataFrame, settings: ValuationSettings = DEFAULTS) -> DataFrame:
    """Units sold per product and week, with the first date and the number of whole weeks.

    Sales to anyone count, and repeated lines count each time.  Weeks are seven dates long
    from the earliest sale; an incomplete last week is left out.
    """
    sold = lines.where(
        (F.col("quantity") > 0)
        & positive(F.col("unit_price"))
        & ~is_cancellation(F.col("invoice_no"), settings.cancellation_prefix)
        & F.col("invoice_ts").isNotNull()
    ).select("stock_code", "quantity", F.to_date("invoice_ts").alias("day"))
    span = sold.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day")).select(
        "first_day", F.floor((F.datediff("last_day", "first_day") + 1) / 7).cast("int").alias("n_weeks")
    )
    week = F.floor(F.datediff("day", "first_day") / 7).cast("int")
    return (
        sold.crossJoin(F.broadcast(span))
        .withColumn("week", week)
        .where("week < n_weeks")
        .groupBy("stock_code", "week")
        .agg(F.sum("quantity").alias("units"), F.first("first_day").alias("first_day"), F.first("n_weeks").alias("n_weeks"))
    )


def demand_shifts(lines: DataFrame, settings: ValuationSettings = DEFAULTS) -> DataFrame:
    """One row for each shift: its date, and the mean weekly units of the levels around it.

    Only weekly sums are gathered per product, so a product has at most one value for each
    week.  Products whose sales keep one level have no row.
    """
    series = (
        weekly_units(lines, settings)
        .groupBy("stock_code")
        .agg(
            F.collect_list(F.struct("week", F.col("units").cast("double").alias("units"))).alias("sales"),
            F.first("first_day").alias("first_day"),
            F.first("n_weeks").alias("n_weeks"),
        )
    )
    return (
        spread(series)
        .select("stock_code", "first_day", F.explode(_shifts_col("sales.week", "sales.units", "n_weeks")).alias("shift"))
        .select(
            "stock_code",
            F.date_add("first_day", F.col("shift.week") * 7).alias("shift_date"),
            "shift.units_before",
            "shift.units_after",
        )
    )
