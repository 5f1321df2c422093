"""Hand-worked cases of form checks, snapshots and exports.

Names, e-mails, user names and numbers in the rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from feewise.operators import cleaning, insights, propensity, subscriptions
from feewise.sources import exports
from feewise.sources.schemas import ACCOUNTS, ENQUIRIES, SETTINGS, STUDENTS, TENANTS
from feewise.sources.tables import read_conformed

T0 = dt.datetime(2025, 3, 1, 9, 0)


def _rows(spark, schema, *rows):
    return spark.createDataFrame([{**dict.fromkeys(schema.names), **r} for r in rows], schema)


def test_taken_names_report_only_that(spark):
    signups = spark.createDataFrame(
        [(1, T0, "no mail", "Anna1", None), (2, T0, "no mail", "ben_22", None), (3, T0, "c@d.ef", "carl", None)],
        "seq long, submitted_at timestamp_ntz, email string, username string, membership_plan string")
    accounts = _rows(spark, ACCOUNTS, {"id": 1, "username": "anna1"})
    tenants = _rows(spark, TENANTS, {"id": 1, "tenant": "db_x", "db_user": "x"})
    screened = cleaning.screen_signups(signups, accounts, tenants)
    assert {r.seq: (r.taken, r.errors, r.decision) for r in screened.collect()} == {
        1: (True, [], "rejected"), 2: (False, ["email_invalid"], "rejected"), 3: (False, [], "accepted")}
    trials = subscriptions.open_trials(signups, accounts, tenants, _rows(spark, SETTINGS))
    assert {r.seq: r.errors for r in trials.decisions.collect()} == {1: ["username_taken"], 2: ["email_invalid"], 3: []}


def test_a_payment_that_money_cannot_hold_is_rejected(spark):
    requests = spark.createDataFrame(
        [(1, T0, "settings", "t", "u", ["membership_payment"], "99999999999"), (2, T0, "settings", "t", "u", ["membership_payment"], "10")],
        "seq long, submitted_at timestamp_ntz, action string, tenant string, user string, set_columns array<string>, membership_payment string")
    assert {r.seq: r.reason for r in subscriptions.settings_decisions(requests).collect()} == {1: "invalid_payment", 2: None}


def test_snapshot_folders_of_mixed_age_keep_stored_values(spark, scratch_dir):
    path = os.path.join(scratch_dir, "students")
    new = _rows(spark, STUDENTS, {"tenant": "t", "id": 1, "enroll_no": "E1", "course": "PY", "name": "N", "fees": Decimal("70.00")})
    old = _rows(spark, STUDENTS, {"tenant": "t", "id": 2, "enroll_no": "E2", "course": "PY", "name": "N"}).drop("fees", "total_fees")
    old.coalesce(1).write.mode("append").parquet(path)
    new.coalesce(1).write.mode("append").parquet(path)
    rows = {r.id: (r.fees, r.total_fees) for r in read_conformed(spark, path, "students").collect()}
    assert rows == {1: (Decimal("70.00"), None), 2: (Decimal("0.00"), Decimal("0.00"))}


def test_replaced_exports_leave_no_old_institute(spark, scratch_dir):
    path = os.path.join(scratch_dir, "export")
    students = _rows(spark, STUDENTS, *[{"tenant": t, "id": 1, "enroll_no": "E", "course": "PY", "name": "N"} for t in ("a", "b")])
    exports.export_students(students, path)
    exports.export_students(students.where("tenant = 'a'"), path, replace=True)
    assert {r.tenant for r in exports.read_export(spark, path, exports.STUDENT_HEADERS).collect()} == {"a"}


def test_placeholder_mobiles_join_no_strangers(spark):
    rows = [{"tenant": "t", "id": i, "name": "Asha", "mobile_number1": m, "created_at": T0} for i, m in
            enumerate(("0000000000", "0000000000", "NONE", "none", " ", " ", "9000000001", "9000000001 "))]
    assert {r.id for r in insights.repeat_enquiries(_rows(spark, ENQUIRIES, *rows)).collect()} == {6, 7}


def test_only_known_outcomes_before_the_reference_time_are_learned(spark):
    rows = [("Joined", -1), ("Not Interested", -1), ("Pending", -900), (None, -900), ("Joined", 1)]
    enquiries = _rows(spark, ENQUIRIES, *[
        {"tenant": "t", "id": i, "name": "N", "status": s, "created_at": T0 + dt.timedelta(days=d)} for i, (s, d) in enumerate(rows)])
    assert {r.id: r.label for r in propensity.labelled(enquiries, T0).collect()} == {0: 1.0, 1: 0.0}
