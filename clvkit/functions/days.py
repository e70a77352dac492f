"""Elapsed-time helpers for zone-less (TIMESTAMP_NTZ) times.

Day counts in the customer summary are whole elapsed 24-hour periods, rounded
down: 23:00 on one day to 01:00 on the next is 0 days.  ``datediff`` counts
calendar-date boundaries instead and would give 1.  Both helpers work on the
wall-clock fields only, so the session time zone (and its daylight-saving
shifts) never changes a count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _time_of_day_micros(ts: Column) -> Column:
    seconds = F.extract(F.lit("SECOND"), ts).cast("decimal(8,6)")
    return (
        F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(ts).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def whole_days(start: Column, end: Column) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end``, rounded down (BIGINT)."""
    dates = F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")
    short = F.when(_time_of_day_micros(end) < _time_of_day_micros(start), F.lit(1)).otherwise(F.lit(0))
    return dates - short


def add_days(ts: Column, days: Column) -> Column:
    """``ts`` plus ``days`` whole days, keeping the time of day."""
    return ts + F.make_dt_interval(days=days.cast("int"))
