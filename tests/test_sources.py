"""Typed reads, schema upgrades, consolidation and export round trips.

Names, mobiles, e-mails, usernames and payment ids in the rows built here are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feewise.plans import jobs
from feewise.sources import exports
from feewise.sources.schemas import STUDENTS, TENANTS
from feewise.sources.tables import conform_schema, consolidate_tenants, read_conformed

T0 = dt.datetime(2025, 2, 3, 4, 5, 6)


def _student(**kw):
    d = {f: None for f in STUDENTS.names}
    d.update({"tenant": "t", "course": "PYTHON", "name": "N", "created_at": T0}, **kw)
    return d


def test_csv_export_reads_back_unchanged(spark, scratch_dir):
    # Made-up names with delimiters, quotes, line breaks and surrounding spaces.
    tricky = ['Ravi, "RK" Kumar', "two\nlines", "  padded  ", "", "ऋषि"]
    rows = [_student(id=i, enroll_no=f"E{i}", name=n, mobile_number1=None if i == 0 else "9876543210")
            for i, n in enumerate(tricky)]
    students = spark.createDataFrame(rows, STUDENTS)
    path = os.path.join(scratch_dir, "students_csv")
    written = exports.export_students(students, path, course="python")
    back = exports.read_export(spark, path, exports.STUDENT_HEADERS).collect()
    assert sorted((r["Name"] or "") for r in back) == sorted(tricky)
    assert {r["Created Date"] for r in back} == {"2025-02-03"}
    assert sorted(r["Mobile Number 1"] or "" for r in back) == sorted(["", *["9876543210"] * 4])
    assert written.count() == len(tricky)
    assert os.path.isdir(os.path.join(path, "tenant=t"))
    with pytest.raises(Exception):
        exports.export_students(students, path, course="python")


def test_only_large_institutes_are_split_into_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(exports, "ROWS_PER_FILE", 30)
    # Made-up names.
    rows = [_student(tenant=t, id=i, enroll_no=f"E{i}", name=f"N{i}") for t, n in (("small", 30), ("large", 100)) for i in range(n)]
    path = os.path.join(scratch_dir, "students_csv")
    exports.export_students(spark.createDataFrame(rows, STUDENTS), path)
    files = {t: [f for f in os.listdir(os.path.join(path, f"tenant={t}")) if f.endswith(".csv")] for t in ("small", "large")}
    assert len(files["small"]) == 1 and 1 < len(files["large"]) <= 4
    back = exports.read_export(spark, path, exports.STUDENT_HEADERS).groupBy("tenant").count().collect()
    assert {r.tenant: r["count"] for r in back} == {"small": 30, "large": 100}


def test_course_report_export_has_one_file_per_tenant_and_plain_money(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "course_report")
    rows = jobs.export_course_report_job(spark, sf001, out_dir=path)
    tenants = [d for d in os.listdir(path) if d.startswith("tenant=")]
    assert len(tenants) == rows.select("tenant").distinct().count()
    for d in tenants:
        assert len([f for f in os.listdir(os.path.join(path, d)) if f.endswith(".csv")]) == 1
    back = exports.read_export(spark, path, exports.COURSE_REPORT_HEADERS)
    assert back.count() == rows.count()
    assert back.where(~F.col("Total Fees (₹)").rlike(r"^-?[0-9]+\.[0-9]{2}$")).count() == 0
    header = open(next(os.path.join(path, tenants[0], f) for f in os.listdir(os.path.join(path, tenants[0]))
                       if f.endswith(".csv")), encoding="utf-8").readline().strip()
    assert header == "Course,Total Students,Total Fees (₹),Percentage of Total Revenue (%)"
    jobs.export_course_report_job(spark, sf001, out_dir=path, replace=True)
    assert exports.read_export(spark, path, exports.COURSE_REPORT_HEADERS).count() == rows.count()


def test_old_settings_snapshot_gets_defaults_and_missing_required_columns_fail(spark, scratch_dir):
    old = spark.createDataFrame(
        [("t", 1, "u", "Trial", Decimal("0.00"), None, T0, None, T0, T0, 100)],
        "tenant string, id long, user string, membership_plan string, membership_payment decimal(10,2), "
        "logo_path string, trial_start_date timestamp_ntz, subscription_start_date timestamp_ntz, "
        "created_at timestamp_ntz, updated_at timestamp_ntz, max_students int",
    )
    path = os.path.join(scratch_dir, "settings_old")
    old.write.parquet(path)
    s = read_conformed(spark, path, "settings").first()
    assert (s.payment_status, s.email, s.next_renewal_date, s.max_students, s.logo_path) == (
        "inactive", None, None, 2147483647, None)
    with pytest.raises(ValueError, match="membership_plan"):
        conform_schema(old.drop("membership_plan"), "settings")


def test_consolidation_keeps_registered_institutes_once(spark):
    tenants = spark.createDataFrame([(1, "a", "ua", None, None, None, None), (2, "a", "ua2", None, None, None, None)],
                                    TENANTS)
    snap_a = spark.createDataFrame([(1, "E1", "PY", "N")], "id long, enroll_no string, course string, name string")
    snap_b = spark.createDataFrame([(1, "E1", "PY", "N")], "id long, enroll_no string, course string, name string")
    out = consolidate_tenants(tenants, {"a": snap_a, "gone": snap_b}, "students").collect()
    assert [(r.tenant, r.id, r.total_fees) for r in out] == [("a", 1, Decimal("0.00"))]


def test_landed_logs_drop_copies_and_a_rerun_gives_the_same_tables(spark, sf001, scratch_dir):
    a, b = os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "b")
    jobs.ingest_request_logs_job(spark, sf001, out_dir=a)
    jobs.ingest_request_logs_job(spark, sf001, out_dir=b)
    for log in ("payment_requests", "signups", "account_requests"):
        x = spark.read.parquet(os.path.join(a, log))
        y = spark.read.parquet(os.path.join(b, log))
        keys = ["seq"] if log != "payment_requests" else ["tenant", "seq"]
        assert x.count() == x.select(*keys).distinct().count()
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0
