"""The payment stream decides exactly as the batch posting, across files and restarts.

Names, mobiles, e-mails, usernames and payment ids in the rows built here are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal
from types import SimpleNamespace

from pyspark.sql import Row
from pyspark.sql import types as T
from feewise.sources.schemas import PAYMENT_REQUESTS, STUDENTS
from feewise.streaming import payments as sp


def _students(spark):
    rows = []
    for i, (total, fees) in enumerate([("100.00", "0.00"), ("500.00", "100.00")], start=1):
        d = {f: None for f in STUDENTS.names}
        d.update(tenant="t1", id=i, enroll_no=f"E{i}", course="PY", name="N",
                 total_fees=Decimal(total), fees=Decimal(fees))
        rows.append(d)
    return spark.createDataFrame(rows, STUDENTS)


def _write(spark, path, rows):
    spark.createDataFrame(rows, PAYMENT_REQUESTS).coalesce(1).write.parquet(path)
    # File sources tell new files apart by modification time; keep writes apart.
    time.sleep(1.2)


def test_a_late_request_can_turn_an_acceptance_round(spark, scratch_dir):
    t0 = dt.datetime(2025, 3, 1, 9, 0)
    requests = os.path.join(scratch_dir, "requests")
    paths = sp.PaymentStreamPaths.under(os.path.join(scratch_dir, "stream"), requests)
    _write(spark, os.path.join(requests, "f1"), [("t1", 2, t0, "E1", "B2", "80")])
    assert [r.decision for r in sp.run_backfill(spark, _students(spark), paths).collect()] == ["accepted"]
    _write(spark, os.path.join(requests, "f2"), [("t1", 1, t0, "E1", "B1", "30")])
    out = sp.run_backfill(spark, _students(spark), paths)
    assert {r.seq: r.decision for r in out.collect()} == {1: "accepted", 2: "rejected"}
    assert [r.bill_number for r in sp.current_ledger(spark, paths).collect()] == ["B1"]


class _Kept:
    """State of one slice, held in memory."""

    def __init__(self):
        self.value, self.rows = None, []

    def getValueState(self, name, schema):
        return self

    def getListState(self, name, schema):
        return SimpleNamespace(get=lambda: iter(self.rows), appendList=self.rows.extend)

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_students_of_one_slice_are_posted_apart():
    fields = T.StructType([T.StructField(c, T.StringType()) for c in sp.JUDGED])
    postings = sp.StudentPostings(fields)
    postings.init(_Kept())

    def post(*requests):
        rows = [Row(*fields.names)("t1", student, seq, 0, 100, cents, True) for student, seq, cents in requests]
        return [(r.key, r.seq, r.accepted, r.paid_cents) for r in postings.handleInputRows((0,), iter(rows), None)]

    assert post(("E1", 3, 60), ("E2", 2, 90), ("E1", 5, 30)) == [("E1", 3, True, 60), ("E1", 5, True, 90), ("E2", 2, True, 90)]
    # A late request of E1 changes nothing for E2, whose next one goes on from what is paid.
    assert post(("E2", 4, 10), ("E1", 1, 50)) == [
        ("E2", 4, True, 100), ("E1", 1, True, 50), ("E1", 3, False, 50), ("E1", 5, True, 80)]
    assert post(("E2", 4, 10), ("E1", 6, 20)) == [("E1", 6, True, 100)]
