"""Date arithmetic on local wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plus_days(col: Column | str, days: int | Column) -> Column:
    """Timestamp plus whole days, keeping the time of day."""
    c = F.col(col) if isinstance(col, str) else col
    n = days if isinstance(days, Column) else F.lit(days)
    return c + F.make_dt_interval(n)


def whole_days_between(later: Column, earlier: Column) -> Column:
    """Floor of the elapsed time in days, so one hour overdue is -1 (wall-clock, no zone)."""
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def month_key(col: Column | str) -> Column:
    """``yyyy-MM`` of a date or timestamp (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM")


def month_label(month: Column) -> Column:
    """'MMM yyyy' label (e.g. 'Mar 2025') of a ``yyyy-MM`` key."""
    return F.date_format(F.to_date(F.concat(month, F.lit("-01")), "yyyy-MM-dd"), "MMM yyyy")
