"""Payment posting, admissions, amendments and deletions.

Names, mobiles, e-mails, usernames and payment ids in the rows built here are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F
from feewise.plans import jobs
from feewise.sources.schemas import STUDENTS
from tests import brute


def _students(spark, rows):
    full = []
    for r in rows:
        d = {f: None for f in STUDENTS.names}
        d.update(r)
        full.append(d)
    return spark.createDataFrame(full, STUDENTS)


def test_post_payments_matches_serial_posting(spark, sf001, odd):
    for data_dir in (sf001, odd):
        got = sorted(tuple(r) for r in jobs.post_payments_job(spark, data_dir).collect())
        want = sorted(brute.post_payments(brute.rows(data_dir, "payment_requests"),
                                          brute.rows(data_dir, "students")))
        assert got == want


def test_post_payments_outputs_keep_the_ledger_invariant(spark, sf001, scratch_dir):
    jobs.post_payments_job(spark, sf001, out_dir=scratch_dir)
    students = spark.read.parquet(f"{scratch_dir}/students")
    payments = spark.read.parquet(f"{scratch_dir}/payments")
    decisions = spark.read.parquet(f"{scratch_dir}/payment_decisions")
    before = spark.read.parquet(f"{sf001}/payments.parquet")
    accepted = decisions.where(F.col("decision") == "accepted")
    assert payments.count() == before.count() + accepted.count()
    assert payments.select("tenant", "id").distinct().count() == payments.count()
    assert students.count() == spark.read.parquet(f"{sf001}/students.parquet").count()
    # A student's paid amount grows by exactly its accepted requests.
    orig = spark.read.parquet(f"{sf001}/students.parquet").select(
        "tenant", F.upper("enroll_no").alias("k"), F.coalesce("fees", F.lit(0)).alias("f0"))
    new = students.select("tenant", F.upper("enroll_no").alias("k"), F.coalesce("fees", F.lit(0)).alias("f1"))
    gained = accepted.groupBy("tenant", "key").agg(F.sum("amount").alias("a")).withColumnRenamed("key", "k")
    bad = (orig.join(new, ["tenant", "k"]).join(gained, ["tenant", "k"], "left")
           .where(F.col("f1") != F.col("f0") + F.coalesce("a", F.lit(0))))
    assert bad.count() == 0
    assert students.where(F.col("balance_fees") != F.col("total_fees") - F.col("fees")).join(
        gained, [students.tenant == gained.tenant, F.upper(students.enroll_no) == gained.k], "left_semi"
    ).count() == 0


def test_admissions_match_serial_claims(spark, sf001, odd):
    for data_dir in (sf001, odd):
        got = sorted(tuple(r) for r in jobs.admit_students_job(spark, data_dir).collect())
        want = sorted(brute.admit_students(brute.rows(data_dir, "student_requests"),
                                           brute.rows(data_dir, "students")))
        assert got == want


def test_admissions_and_deletions_keep_the_ledger_invariant(spark, sf001, scratch_dir):
    jobs.admit_students_job(spark, sf001, out_dir=f"{scratch_dir}/admit")
    students = spark.read.parquet(f"{scratch_dir}/admit/students")
    payments = spark.read.parquet(f"{scratch_dir}/admit/payments")
    decisions = spark.read.parquet(f"{scratch_dir}/admit/admission_decisions")
    old = spark.read.parquet(f"{sf001}/students.parquet")
    accepted = decisions.where(F.col("decision") == "accepted")
    assert students.count() == old.count() + accepted.count()
    assert students.select("tenant", "id").distinct().count() == students.count()
    assert students.select("tenant", F.upper("enroll_no")).distinct().count() == students.count()
    new = students.join(old.select("tenant", "id"), ["tenant", "id"], "left_anti")
    paid = payments.groupBy("tenant", F.upper("enroll_no").alias("k")).agg(F.sum("fee_amount").alias("p"))
    check = new.join(paid, [new.tenant == paid.tenant, F.upper(new.enroll_no) == paid.k], "left").where(
        F.coalesce(F.col("p"), F.lit(0)) != F.col("fees"))
    assert check.count() == 0
    assert new.where(F.col("balance_fees") != F.col("total_fees") - F.col("fees")).count() == 0
    jobs.delete_students_job(spark, sf001, out_dir=f"{scratch_dir}/delete")
    left = spark.read.parquet(f"{scratch_dir}/delete/students")
    ledger_left = spark.read.parquet(f"{scratch_dir}/delete/payments")
    gone = old.join(left.select("tenant", "id"), ["tenant", "id"], "left_anti")
    assert ledger_left.join(gone, [ledger_left.tenant == gone.tenant,
                                   F.upper(ledger_left.enroll_no) == F.upper(gone.enroll_no)], "left_semi").count() == 0
