"""The course report and the month (periodic) report.

Course report: per course label of the window's intake, students, billed
amount and share of billing, with three side tables (totals per institute,
monthly overview, enrolment trend of the largest courses). Month report:
all-time students and the month's collections per course, summed per
institute with the two leading courses, plus the month picker's list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from feewise.functions.periods import DateWindow
from feewise.operators import reports


@dataclass
class CourseReport:
    courses: DataFrame
    totals: DataFrame
    monthly: DataFrame
    trend: DataFrame


def course_report(
    tenants: DataFrame, students: DataFrame, payments: DataFrame, window: DateWindow | None, k: int = 4
) -> CourseReport:
    """Per-course billing with revenue shares and the report's side tables."""
    return CourseReport(
        courses=reports.revenue_share(students, window, "revenue_pct"),
        totals=reports.report_totals(tenants, students, window),
        monthly=reports.monthly_overview(students, payments, window),
        trend=reports.course_trend_matrix(students, payments, window, k),
    )


@dataclass
class PeriodicReport:
    totals: DataFrame
    courses: DataFrame
    months: DataFrame


def periodic_report(
    tenants: DataFrame, students: DataFrame, payments: DataFrame, window: DateWindow
) -> PeriodicReport:
    """The month report for ``window`` (normally one calendar month)."""
    per_course = reports.period_collections(students, payments, window)
    return PeriodicReport(
        totals=reports.period_totals(tenants.select("tenant").distinct(), per_course),
        courses=per_course,
        months=reports.available_months(students, payments),
    )
