"""Reporting periods and the date-window filters that use them.

A window is an inclusive pair of calendar dates. Payment times are compared with
the window's dates as midnight timestamps, so the last day counts only at exactly
00:00:00, which is how the application's reports have always counted.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERIODS = (
    "week_to_date", "month_to_date", "year_to_date", "all", "custom", "day", "week",
    "month", "named_month",
)


@dataclass(frozen=True)
class DateWindow:
    """Inclusive calendar-date window ``first..last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"window starts after it ends: {self.first} > {self.last}")

    def label(self) -> str:
        """'dd MMM yyyy to dd MMM yyyy', as shown above the dashboard."""
        return f"{self.first:%d %b %Y} to {self.last:%d %b %Y}"


def resolve_period(
    period: str,
    as_of: datetime,
    start: date | None = None,
    end: date | None = None,
    month: str | None = None,
) -> DateWindow | None:
    """The window of a named period relative to ``as_of``; None means unbounded.

    Both ``start`` and ``end`` given override the period; a lone bound is ignored.
    ``named_month`` takes ``month`` as ``yyyy-MM``.
    """
    if start is not None and end is not None:
        return DateWindow(start, end)
    today = as_of.date()
    monday = today - timedelta(days=today.weekday())
    if period == "week_to_date":
        return DateWindow(monday, today)
    if period == "month_to_date":
        return DateWindow(today.replace(day=1), today)
    if period == "year_to_date":
        return DateWindow(date(today.year, 1, 1), today)
    if period in ("all", "custom"):
        return None
    if period == "day":
        return DateWindow(today, today)
    if period == "week":
        return DateWindow(monday, monday + timedelta(days=6))
    if period == "month":
        return _month_window(today.year, today.month)
    if period == "named_month":
        if month is None:
            raise ValueError("named_month needs month='yyyy-MM'")
        year, mon = (int(p) for p in month.split("-"))
        return _month_window(year, mon)
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def _month_window(year: int, month: int) -> DateWindow:
    return DateWindow(date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1]))


def ts_literal(value: datetime | date) -> Column:
    """A ``timestamp_ntz`` literal (midnight for a date), foldable and pushable to scans."""
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


# The predicates below are plain range comparisons so that, used in ``where``, they
# reach the Parquet scan as pushed filters. They are NULL for a NULL value; wrap
# them in :func:`flag` where a definite true/false column is needed.


def flag(predicate: Column) -> Column:
    """``predicate`` with NULL read as false."""
    return F.coalesce(predicate, F.lit(False))


def in_dates(col: Column | str, window: DateWindow | None) -> Column:
    """Date column inside the inclusive window (NULL for a NULL date)."""
    c = F.col(col) if isinstance(col, str) else col
    if window is None:
        return F.lit(True)
    return c.between(F.lit(window.first), F.lit(window.last))


def in_midnight_bounds(col: Column | str, window: DateWindow | None) -> Column:
    """Timestamp between the window's first and last day at 00:00:00, both inclusive."""
    c = F.col(col) if isinstance(col, str) else col
    if window is None:
        return F.lit(True)
    return c.between(ts_literal(window.first), ts_literal(window.last))


def in_whole_days(col: Column | str, window: DateWindow | None) -> Column:
    """Timestamp on any day of the window, the last day included whole."""
    c = F.col(col) if isinstance(col, str) else col
    if window is None:
        return F.lit(True)
    upper = ts_literal(window.last + timedelta(days=1))
    return (c >= ts_literal(window.first)) & (c < upper)


def filter_period(
    df: DataFrame,
    column: str,
    period: str,
    as_of: datetime,
    start: date | None = None,
    end: date | None = None,
    month: str | None = None,
) -> DataFrame:
    """Rows of ``df`` whose ``column`` lies in the named period.

    A date column is compared with the window's dates; a timestamp column with
    the window's days at midnight, so the last day counts only at 00:00:00.
    """
    window = resolve_period(period, as_of, start, end, month)
    if isinstance(df.schema[column].dataType, T.DateType):
        return df.where(in_dates(column, window))
    return df.where(in_midnight_bounds(column, window))
