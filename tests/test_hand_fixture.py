"""A small hand-worked case: two institutes, six students and their payments.

The rows are made up; the expected figures were worked out by hand.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from feewise.functions.periods import DateWindow
from feewise.operators import reports
from feewise.plans import jobs
from feewise.sources.schemas import ENQUIRIES, PAYMENTS, STUDENTS, TENANTS

MARCH = DateWindow(dt.date(2024, 3, 1), dt.date(2024, 3, 31))
D = Decimal

STUDENT_ROWS = [
    ("t1", 1, "E1", "PYTHON", dt.date(2024, 3, 4), "1000", "1000", "0"),
    ("t1", 2, "E2", "PYTHON", dt.date(2024, 2, 10), "2000", "800", "1200"),
    ("t1", 3, "E3", "JAVA", dt.date(2024, 3, 31), "1500", "300", "1200"),
    ("t1", 4, "E4", "TALLY", dt.date(2024, 1, 15), "500", "0", "500"),
    ("t1", 5, "E5", "JAVA", dt.date(2024, 2, 29), "3000", "900", "2100"),
    ("t2", 1, "E1", "PYTHON", None, "700", "700", "0"),
]
PAYMENT_ROWS = [
    ("t1", 1, "E1", "400", dt.datetime(2024, 3, 4, 10, 0)),
    ("t1", 2, "E1", "600", dt.datetime(2024, 3, 20, 9, 30)),
    ("t1", 3, "E2", "500", dt.datetime(2024, 2, 10, 11, 0)),
    ("t1", 4, "E2", "300", dt.datetime(2024, 3, 5, 12, 0)),
    ("t1", 5, "E3", "300", dt.datetime(2024, 3, 31, 15, 0)),
    ("t1", 6, "E5", "200", dt.datetime(2024, 3, 31, 0, 0)),
    ("t1", 7, "E5", "700", dt.datetime(2024, 4, 2, 8, 0)),
    ("t2", 1, "E1", "700", dt.datetime(2024, 3, 10, 10, 0)),
]


@pytest.fixture(scope="module")
def tables(spark):
    students = []
    for tenant, i, e, course, joined, total, fees, bal in STUDENT_ROWS:
        d = {f: None for f in STUDENTS.names}
        d.update(tenant=tenant, id=i, enroll_no=e, course=course, name="N", date_of_join=joined,
                 total_fees=D(total), fees=D(fees), balance_fees=D(bal))
        students.append(d)
    payments = [(t, i, e, D(a), f"B{i}", ts) for t, i, e, a, ts in PAYMENT_ROWS]
    tenants = [(1, "t1", "u1", None, None, None, None), (2, "t2", "u2", None, None, None, None)]
    return (spark.createDataFrame(tenants, TENANTS), spark.createDataFrame(students, STUDENTS),
            spark.createDataFrame(payments, PAYMENTS))


def _t1(df):
    return [r for r in df.collect() if r.tenant == "t1"]


def test_march_head_counts_status_and_revenue(tables):
    tenants, students, _ = tables
    assert _t1(reports.student_count(tenants, students, MARCH))[0].total_students == 2
    s = _t1(reports.payment_status_counts(tenants, students, MARCH))[0]
    assert (s.fully_paid_count, s.pending_count) == (1, 1)
    r = _t1(reports.revenue_summary(tenants, students, MARCH))[0]
    assert (r.total_revenue, r.collected_revenue, r.pending_payments) == (D("2500.00"), D("1300.00"), D("1200.00"))


def test_march_activity_counts_more_active_than_joined(tables):
    tenants, students, payments = tables
    a = _t1(reports.learner_activity(tenants, students, payments, MARCH))[0]
    assert (a.total_students, a.active_learners, a.inactive_learners) == (2, 4, -2)


def test_march_course_collections_respect_the_midnight_boundary(tables):
    _, students, payments = tables
    perf = {r.course: (r.total_students, r.collected) for r in _t1(reports.course_performance(students, payments, MARCH))}
    assert perf == {"PYTHON": (2, D("1000.00")), "JAVA": (2, D("0.00")), "TALLY": (1, D("0.00"))}
    period = {r.course: (r.total_students, r.collected) for r in _t1(reports.period_collections(students, payments, MARCH))}
    assert period == {"PYTHON": (2, D("1300.00")), "JAVA": (2, D("200.00")), "TALLY": (1, D("0.00"))}


def test_monthly_overview_and_shares(tables):
    _, students, payments = tables
    months = {r.month: (r.collected, r.enrollments) for r in _t1(reports.monthly_overview(students, payments, None))}
    assert months == {"2024-01": (D("0.00"), 1), "2024-02": (D("500.00"), 2), "2024-03": (D("1800.00"), 2),
                      "2024-04": (D("700.00"), 0)}
    shares = {r.course: r.share_pct for r in _t1(reports.revenue_share(students, None))}
    assert shares == {"JAVA": D("56.2"), "PYTHON": D("37.5"), "TALLY": D("6.2")}


@pytest.fixture(scope="module")
def folder(spark, tables, tmp_path_factory):
    path = tmp_path_factory.mktemp("platform")
    enquiries = [{**dict.fromkeys(ENQUIRIES.names), "tenant": "t1", "id": i, "name": "N", "status": status}
                 for i, status in enumerate(("Joined", "Pending", None), 1)]
    named = dict(zip(("tenants", "students", "payments"), tables, strict=True), enquiries=spark.createDataFrame(enquiries, ENQUIRIES))
    for name, table in named.items():
        table.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


@pytest.mark.parametrize("period, as_of, collected", [
    ("day", dt.datetime(2024, 3, 31, 18), "200"),
    ("day", dt.datetime(2024, 3, 20, 18), "0"),
    ("week", dt.datetime(2024, 3, 6, 18), "700"),
    ("month", dt.datetime(2024, 3, 6, 18), "1500"),
])
def test_periodic_report_covers_the_current_period(spark, folder, period, as_of, collected):
    report = jobs.periodic_report_job(spark, folder, period=period, as_of=as_of)
    assert _t1(report)[0].total_collected == D(collected)


def test_dashboard_takes_a_named_period(spark, folder):
    board = _t1(jobs.analytics_dashboard_job(spark, folder, period="month_to_date", as_of=dt.datetime(2024, 3, 31, 18)))[0]
    assert (board.total_students, board.active_learners, board.total_revenue) == (2, 4, D("2500.00"))


def test_dashboard_of_enquiries_not_joined(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    board = _t1(jobs.analytics_dashboard_job(spark, folder, out_dir=out, not_joined=True))[0]
    assert (board.total_students, board.active_learners, board.inactive_learners) == (5, 0, 0)
    assert sorted(r.id for r in spark.read.parquet(f"{out}/dashboard_open_enquiries").collect()) == [2, 3]
