"""Plan shape: date windows reach the Parquet scans and only needed columns are read."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from feewise.operators.matching import identify_unknown_students
from feewise.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_payment_window_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(jobs.course_performance_job(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "fee_amount" in line]
    assert scans, plan
    assert "GreaterThanOrEqual(payment_date" in scans[0] and "LessThanOrEqual(payment_date" in scans[0]
    assert "bill_number" not in scans[0]


def test_cohort_window_is_pushed_and_columns_pruned(spark, sf001):
    plan = _plan(jobs.revenue_summary_job(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "date_of_join" in line]
    assert scans, plan
    assert "GreaterThanOrEqual(date_of_join" in scans[0]
    assert "mobile_number1" not in scans[0] and "address1" not in scans[0]


def test_shortened_numbers_are_never_broadcast(spark):
    # Small tables, which Spark would broadcast if it were free to choose.
    students = spark.range(50).select(
        F.concat(F.lit("t"), F.col("id") % 2).alias("tenant"), "id", F.concat(F.lit("E"), F.col("id").cast("string")).alias("enroll_no"))
    payments = students.select("tenant", F.col("id").alias("seq"), F.concat("enroll_no", F.lit("X")).alias("enroll_no"))
    out = identify_unknown_students(payments, payments.withColumn("action", F.lit("amend")), students)
    assert re.search(r"SortMergeJoin(\([^)]*\))? \[tenant#\d+, rest#\d+\]", _plan(out))


def test_dashboard_never_aggregates_by_student_and_course(spark, sf001):
    keys = re.findall(r"Aggregate\(keys=\[([^\]]*)\]", _plan(jobs.dashboard_by_period_job(spark, sf001)))
    assert any("course#" in k for k in keys)
    assert not [k for k in keys if "course#" in k and "key#" in k]
