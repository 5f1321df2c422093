"""Admissions, amendments, enquiry changes and account changes on hand-made rows.

Names, mobiles, e-mails, usernames and payment ids in the rows built here are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from feewise.operators import enquiries as enq
from feewise.operators import subscriptions as subs
from feewise.sources.schemas import (
    ACCOUNT_REQUESTS, ENQUIRIES, ENQUIRY_REQUESTS, INVOICES, PAYMENTS, SETTINGS,
    STUDENTS, TENANTS,
)
from tests import brute

T0 = dt.datetime(2025, 5, 1, 10, 0, 0)
AS_OF = dt.datetime(2026, 6, 30, 12, 0, 0)


def df(spark, schema, rows):
    full = []
    for r in rows:
        d = {f: None for f in schema.names}
        d.update(r)
        full.append(d)
    return spark.createDataFrame(full, schema)


def _student(**kw):
    base = {"tenant": "t", "course": "PY", "name": "N", "total_fees": Decimal("1000.00"),
            "fees": Decimal("800.00"), "balance_fees": Decimal("200.00"), "net_fees": Decimal("100.00")}
    return {**base, **kw}


def test_enquiry_status_edits_and_drafts(spark):
    enquiries = df(spark, ENQUIRIES, [
        {"tenant": "t", "id": 1, "name": "A", "status": "Pending", "course_interested": "PY",
         "address": "NONE", "created_at": T0},
        {"tenant": "t", "id": 2, "name": "B", "status": "Joined", "created_at": T0},
        {"tenant": "t", "id": 3, "name": "C", "status": " Joined ", "created_at": T0},
    ])
    later = T0 + dt.timedelta(hours=1)
    reqs = df(spark, ENQUIRY_REQUESTS, [
        {"tenant": "t", "seq": 1, "submitted_at": T0, "action": "status", "id": " 1 ", "status": "CALL BACK"},
        {"tenant": "t", "seq": 2, "submitted_at": later, "action": "status", "id": "1", "status": " "},
        {"tenant": "t", "seq": 3, "submitted_at": later, "action": "status", "id": "2", "status": ""},
        {"tenant": "t", "seq": 4, "submitted_at": later, "action": "status", "id": "x", "status": "Lost"},
        {"tenant": "t", "seq": 5, "submitted_at": T0, "action": "draft", "id": "1"},
        {"tenant": "t", "seq": 6, "submitted_at": T0, "action": "draft", "id": "2"},
        {"tenant": "t", "seq": 7, "submitted_at": T0, "action": "draft", "id": "3"},
        {"tenant": "t", "seq": 8, "submitted_at": T0, "action": "draft", "id": "99"},
        {"tenant": "t", "seq": 9, "submitted_at": T0, "action": "delete", "id": "3"},
        {"tenant": "t", "seq": 10, "submitted_at": T0, "action": "amend", "id": "1", "name": "aa",
         "mobile_number1": "9876543210", "course_interested": "java"},
    ])
    st = {r.id: r for r in enq.set_enquiry_status(reqs, enquiries).collect()}
    assert (st[1].status, st[1].updated_at) == (" ", later)
    assert st[2].status == "Joined" and st[3].status == " Joined "
    drafts = {r.seq: r for r in enq.draft_admissions(reqs, enquiries, AS_OF).collect()}
    assert [drafts[s].reason for s in (5, 6, 7, 8)] == [None, "already_joined", None, "unknown_enquiry"]
    assert drafts[5].enroll_no.startswith("ENR-") and len(drafts[5].enroll_no) == 20
    assert drafts[5].enroll_no != drafts[7].enroll_no
    assert (drafts[5].course, drafts[5].address1, drafts[5].date_of_join) == ("PY", "NONE", AS_OF.date())
    assert drafts[5].mobile_number1 is None and drafts[6].enroll_no is None
    remaining, removed = enq.delete_enquiries(reqs, enquiries)
    assert sorted(r.id for r in remaining.collect()) == [1, 2] and removed.count() == 1
    amended = {r.id: r for r in enq.amend_enquiries(reqs, enquiries).enquiries.collect()}
    assert (amended[1].name, amended[1].course_interested, amended[1].status, amended[1].scheme) == (
        "AA", "JAVA", "Pending", "NONE")


def test_renewals_price_terms_and_invoice_numbers(spark):
    settings = df(spark, SETTINGS, [{"tenant": "t", "id": 1, "user": "u", "membership_plan": "Trial"}])
    invoices = df(spark, INVOICES, [{"tenant": "t", "id": 3, "user": "u", "order_id": "o", "amount": Decimal("1"),
                                     "status": "success", "created_at": T0}])
    paid = dt.datetime(2024, 1, 31, 9, 0)
    reqs = df(spark, ACCOUNT_REQUESTS, [
        {"seq": 1, "submitted_at": paid, "action": "renew", "tenant": "t", "user": "u",
         "payment_id": "pay_abc123", "plan": "monthly", "order_id": "o1"},
        {"seq": 2, "submitted_at": paid, "action": "renew", "tenant": "t", "user": "ghost",
         "payment_id": "pay_xyz", "plan": "Monthly", "order_id": "o2"},
    ])
    d = {r.seq: r for r in subs.renewal_decisions(reqs, settings).collect()}
    assert (d[1].plan_type, d[1].amount, d[1].next_renewal_date, d[1].invoice_number, d[1].settings_matched) == (
        "Monthly", Decimal("699.00"), dt.datetime(2024, 3, 1, 9, 0), "INV-20240131-PAY_AB", True)
    assert (d[2].plan_type, d[2].amount, d[2].settings_matched) == ("Yearly", Decimal("7999.00"), False)
    dec = subs.renewal_decisions(reqs, settings)
    s = subs.renewed_settings(settings, dec).first()
    assert (s.membership_plan, s.payment_status, s.last_payment_date) == ("Monthly", "active", paid)
    new_inv = subs.renewal_invoices(invoices, dec).collect()
    assert sorted(r.id for r in new_inv) == [4, 5] and {r.status for r in new_inv} == {"success"}


def test_settings_changes_set_only_listed_columns(spark):
    settings = df(spark, SETTINGS, [{"tenant": "t", "id": 1, "user": "u", "email": "a@b.c", "phone": "1",
                                     "membership_plan": "Monthly", "membership_payment": Decimal("699.00")}])
    reqs = df(spark, ACCOUNT_REQUESTS, [
        {"seq": 1, "submitted_at": T0, "action": "settings", "tenant": "t", "user": "u",
         "set_columns": ["phone"], "phone": None, "email": "ignored@x.y"},
        {"seq": 2, "submitted_at": T0, "action": "settings", "tenant": "t", "user": "u",
         "set_columns": ["membership_payment"], "membership_payment": "-5"},
        {"seq": 3, "submitted_at": T0, "action": "settings", "tenant": "t", "user": "v",
         "set_columns": ["email"], "email": "v@x.y"},
    ])
    res = subs.upsert_settings(settings, reqs)
    assert [r.seq for r in res.rejected.collect()] == [2]
    out = {r.user: r for r in res.settings.collect()}
    assert (out["u"].phone, out["u"].email, out["u"].membership_payment) == (None, "a@b.c", Decimal("699.00"))
    assert (out["v"].email, out["v"].membership_plan, out["v"].payment_status, out["v"].id) == (
        "v@x.y", "Trial", "inactive", 2)


def test_registry_names_are_free_once_given_up_and_deletes_final(spark):
    tenants = df(spark, TENANTS, [
        {"id": 1, "tenant": "db_a", "db_user": "a", "membership_plan": "Trial"},
        {"id": 2, "tenant": "db_b", "db_user": "b", "membership_plan": "Trial"},
    ])
    base = {"submitted_at": T0, "db_user": "x", "membership_plan": "Yearly", "membership_payment": "7999"}
    reqs = df(spark, ACCOUNT_REQUESTS, [
        {**base, "seq": 1, "action": "registry_add", "tenant": "DB_A"},
        {**base, "seq": 2, "action": "registry_add", "tenant": "db_c"},
        {**base, "seq": 3, "action": "registry_add", "tenant": "db_c"},
        {**base, "seq": 4, "action": "registry_delete", "config_id": 2},
        {**base, "seq": 5, "action": "registry_update", "config_id": 2, "tenant": "db_b2"},
        {**base, "seq": 6, "action": "registry_add", "tenant": "db_b"},
        {**base, "seq": 7, "action": "registry_update", "config_id": 1, "tenant": "db_a", "membership_payment": "0"},
        {**base, "seq": 8, "action": "registry_update", "config_id": 1, "tenant": "db_a1"},
    ])
    d = {r.seq: r for r in subs.registry_decisions(reqs, tenants).collect()}
    assert [d[i].reason for i in range(1, 9)] == [
        "name_taken", None, "name_taken", None, "deleted", None, "invalid_payment", None]
    after = sorted((r.id, r.tenant) for r in subs.registry_after(tenants, subs.registry_decisions(reqs, tenants)).collect())
    assert after == [(1, "db_a1"), (3, "db_c"), (4, "db_b")]


def test_registry_changes_match_a_serial_pass_on_random_batches(spark):
    rng = random.Random(5)
    stored = [{"id": i, "tenant": f"db_{i}", "db_user": "u", "membership_plan": "Trial", "membership_payment": None} for i in range(12)]
    for _ in range(3):
        reqs = [{f: None for f in ACCOUNT_REQUESTS.names} | {
            "seq": seq, "submitted_at": T0, "db_user": "x", "membership_plan": "Yearly", "config_id": rng.randrange(14),
            "membership_payment": rng.choice(["5", "5", "5", "0"]), "tenant": rng.choice(["db_", "DB_"]) + str(rng.randrange(18)),
            "action": rng.choice(["registry_add", "registry_update", "registry_update", "registry_delete"])} for seq in range(60)]
        tenants = df(spark, TENANTS, stored)
        after = subs.registry_after(tenants, subs.registry_decisions(df(spark, ACCOUNT_REQUESTS, reqs), tenants))
        got = [(r.tenant, r.db_user, r.membership_plan, r.membership_payment) for r in after.collect()]
        assert sorted(got, key=repr) == sorted(brute.apply_registry_changes(reqs, stored), key=repr)


def test_membership_classes_floor_days(spark):
    rows = [
        {"tenant": "t", "id": i, "user": f"u{i}", "next_renewal_date": AS_OF + delta}
        for i, delta in enumerate([dt.timedelta(hours=-1), dt.timedelta(0),
                                   dt.timedelta(days=7, hours=23), dt.timedelta(days=8)], start=1)
    ] + [{"tenant": "t", "id": 9, "user": "trial", "updated_at": AS_OF - dt.timedelta(days=10)}]
    out = {r.user: (r.status, r.days_remaining) for r in subs.membership_status(df(spark, SETTINGS, rows), AS_OF).collect()}
    assert out == {"u1": ("expired", 0), "u2": ("expiring_soon", 0), "u3": ("expiring_soon", 7),
                   "u4": ("active", 8), "trial": ("trial", -3)}


def test_amendments_and_settings_match_row_by_row_rules(spark, sf001, odd):
    from feewise.plans import jobs

    for data_dir in (sf001, odd):
        got = sorted((tuple(r) for r in jobs.amend_students_job(spark, data_dir).collect()), key=repr)
        want = sorted(brute.amend_students(brute.rows(data_dir, "student_requests"), brute.rows(data_dir, "students")), key=repr)
        assert got == want
        got = sorted((tuple(r) for r in jobs.upsert_settings_job(spark, data_dir).collect()), key=repr)
        want = sorted(brute.upsert_settings(brute.rows(data_dir, "account_requests"), brute.rows(data_dir, "settings")), key=repr)
        assert got == want


def test_enquiry_additions_edits_and_trials_match_row_by_row_rules(spark, sf001, odd):
    from feewise.plans import jobs

    for data_dir in (sf001, odd):
        reqs = brute.rows(data_dir, "enquiry_requests")
        got = sorted((tuple(r) for r in jobs.add_enquiries_job(spark, data_dir).collect()), key=repr)
        assert got == sorted(brute.add_enquiries(reqs), key=repr)
        got = sorted((tuple(r) for r in jobs.amend_enquiries_job(spark, data_dir).collect()), key=repr)
        assert got == sorted(brute.amend_enquiries(reqs, brute.rows(data_dir, "enquiries")), key=repr)
        got = sorted(((r.seq, r.decision, list(r.errors), r.tenant, r.membership_plan, r.membership_payment,
                       r.trial_end) for r in jobs.open_trials_job(spark, data_dir).collect()), key=repr)
        want = sorted(brute.open_trials(brute.rows(data_dir, "signups"), brute.rows(data_dir, "accounts"),
                                        brute.rows(data_dir, "tenants")), key=repr)
        assert got == want


def test_added_enquiries_and_trials_get_new_ids(spark, sf001, scratch_dir):
    from feewise.plans import jobs

    jobs.add_enquiries_job(spark, sf001, out_dir=f"{scratch_dir}/enq")
    before = spark.read.parquet(f"{sf001}/enquiries.parquet")
    after = spark.read.parquet(f"{scratch_dir}/enq/enquiries")
    accepted = spark.read.parquet(f"{scratch_dir}/enq/enquiry_add_decisions").where(F.col("decision") == "accepted")
    assert after.count() == before.count() + accepted.count()
    assert after.select("tenant", "id").distinct().count() == after.count()
    jobs.open_trials_job(spark, sf001, out_dir=f"{scratch_dir}/trials")
    tenants = spark.read.parquet(f"{scratch_dir}/trials/tenants")
    assert tenants.select("id").distinct().count() == tenants.count()
    new_settings = spark.read.parquet(f"{scratch_dir}/trials/settings").where(F.col("membership_plan") == "Trial")
    assert new_settings.where((F.col("payment_status") == "active") & (F.col("max_students") == 100)).count() > 0


def test_report_options_for_cohort_counts_and_whole_last_days(spark):
    from feewise.functions.periods import DateWindow
    from feewise.operators import reports

    students = df(spark, STUDENTS, [_student(id=1, enroll_no="E1", date_of_join=dt.date(2024, 3, 4)),
                                    _student(id=2, enroll_no="E2", date_of_join=dt.date(2023, 1, 1))])
    payments = df(spark, PAYMENTS, [{"tenant": "t", "id": 1, "enroll_no": "E1", "fee_amount": Decimal("5.00"),
                                     "bill_number": "B", "payment_date": dt.datetime(2024, 3, 31, 15, 0)}])
    march = DateWindow(dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    plain = reports.course_performance(students, payments, march).first()
    assert (plain.total_students, plain.collected) == (2, Decimal("0.00"))
    both = reports.course_performance(students, payments, march, cohort_only=True, whole_end_day=True).first()
    assert (both.total_students, both.collected) == (1, Decimal("5.00"))


def test_registry_changes_match_a_serial_pass(spark, sf001, odd):
    from feewise.plans import jobs

    for data_dir in (sf001, odd):
        got = sorted((tuple(r) for r in jobs.apply_registry_changes_job(spark, data_dir).collect()), key=repr)
        want = sorted(brute.apply_registry_changes(brute.rows(data_dir, "account_requests"),
                                                   brute.rows(data_dir, "tenants")), key=repr)
        assert got == want
