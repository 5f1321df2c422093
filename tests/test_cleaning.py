"""Form cleaning and sign-up screening.

Names, mobiles, e-mails, usernames and payment ids in the rows built here are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from feewise.operators import cleaning
from feewise.plans import jobs
from feewise.sources.schemas import ACCOUNTS, ENQUIRY_REQUESTS, SIGNUPS, STUDENT_REQUESTS, TENANTS
from tests import brute

T0 = dt.datetime(2025, 5, 1, 10, 0, 0)


def _rows(schema, rows):
    out = []
    for r in rows:
        d = {f: None for f in schema.names}
        d.update(r)
        out.append(d)
    return out


def test_clean_enquiries_matches_row_by_row_rules(spark, sf001, odd):
    for data_dir in (sf001, odd):
        got = sorted(tuple(r) for r in jobs.clean_enquiries_job(spark, data_dir).collect())
        want = sorted(brute.clean_enquiries(brute.rows(data_dir, "enquiry_requests")))
        assert got == want


def test_screen_signups_matches_row_by_row_rules(spark, sf001, odd):
    for data_dir in (sf001, odd):
        got = sorted((r.seq, r.username, r.taken, list(r.errors), r.decision)
                     for r in jobs.screen_signups_job(spark, data_dir).collect())
        want = sorted(brute.screen_signups(brute.rows(data_dir, "signups"), brute.rows(data_dir, "accounts"),
                                           brute.rows(data_dir, "tenants")))
        assert got == want


def test_username_rules_report_the_first_failure(spark):
    names = ["abc", "1abc", "ab-c", "ab__c", "Admin", "Good_name1"]
    signups = spark.createDataFrame(
        [(i, T0, "a@b.co", n, "monthly") for i, n in enumerate(names, start=1)], SIGNUPS)
    accounts = spark.createDataFrame([], ACCOUNTS)
    tenants = spark.createDataFrame([], TENANTS)
    out = {r.username: r for r in cleaning.screen_signups(signups, accounts, tenants).collect()}
    assert out["abc"].errors == ["username_length"]
    assert out["1abc"].errors == ["username_first_letter"]
    assert out["ab-c"].errors == ["username_characters"]
    assert out["ab__c"].errors == ["username_underscores"]
    assert out["Admin"].errors == ["username_reserved"]
    assert out["Good_name1"].decision == "accepted"


def test_a_batch_claims_a_name_once_ignoring_case(spark):
    signups = spark.createDataFrame([
        (1, T0, "bad-email", "NewInst", None),
        (2, T0, "x@y.in", "newinst", None),
        (3, T0, "z@y.in", "NEWINST", None),
        (4, T0, "q@y.in", "Taken1", None),
    ], SIGNUPS)
    accounts = spark.createDataFrame([(1, "taken1", T0)], ACCOUNTS)
    tenants = spark.createDataFrame([], TENANTS)
    out = {r.seq: r for r in cleaning.screen_signups(signups, accounts, tenants).collect()}
    assert (out[1].taken, out[1].errors) == (False, ["email_invalid"])
    assert (out[2].taken, out[2].decision) == (False, "accepted")
    assert (out[3].taken, out[3].decision) == (True, "rejected")
    assert out[4].taken


def test_clean_admissions_checks_in_order(spark):
    base = {"tenant": "t", "submitted_at": T0, "action": "admit", "name": "ravi", "course": "python",
            "mobile_number1": " 9876543210 ", "total_fees": "1000", "net_fees": "200"}
    reqs = spark.createDataFrame(_rows(STUDENT_REQUESTS, [
        {**base, "seq": 1},
        {**base, "seq": 2, "total_fees": "1,000"},
        {**base, "seq": 3, "net_fees": "2000"},
        {**base, "seq": 4, "mobile_number1": "987654321"},
        {**base, "seq": 5, "mobile_number2": "12345"},
        {**base, "seq": 6, "date_of_join": "01/02/2025"},
        {**base, "seq": 7, "name": "  "},
        {**base, "seq": 8, "net_fees": "", "total_fees": ""},
        {**base, "seq": 8, "net_fees": "", "total_fees": ""},
        {**base, "seq": 179870646699349600},
        {**base, "seq": 10, "bill_number": "B" * 51},
    ]), STUDENT_REQUESTS)
    out = {r.seq: r for r in cleaning.clean_admissions(reqs).collect()}
    assert len(out) == 10
    # Generated numbers may be longer than a typed one could be.
    assert out[179870646699349600].decision == "accepted"
    assert len(out[179870646699349600].bill_number) > 50
    assert out[10].reason == "invalid_field"
    assert out[1].decision == "accepted" and out[1].reason is None
    assert (out[1].name, out[1].course, out[1].mobile_number1) == ("RAVI", "PYTHON", "9876543210")
    assert (out[1].fees, out[1].balance_fees) == (Decimal("200.00"), Decimal("800.00"))
    assert out[1].enroll_no == "ENR-20250501100000-1"
    assert out[1].bill_number == "BN-ENR-20250501100000-1-20250501100000"
    assert [out[i].reason for i in range(2, 8)] == [
        "invalid_amount", "net_exceeds_total", "invalid_mobile1", "invalid_mobile2",
        "invalid_field", "invalid_field"]
    assert out[2].name is None
    assert out[8].decision == "accepted" and out[8].fees == Decimal("0.00")


def test_blank_enquiry_fields_become_none(spark):
    reqs = spark.createDataFrame(_rows(ENQUIRY_REQUESTS, [
        {"tenant": "t", "seq": 1, "submitted_at": T0, "action": "add", "name": " asha\t",
         "mobile_number1": "9876543210", "mobile_number2": "  ", "course_interested": "tally",
         "reason": " "},
    ]), ENQUIRY_REQUESTS)
    r = cleaning.clean_enquiries(reqs).first()
    assert (r.name, r.mobile_number2, r.course_interested, r.reason_text, r.status) == (
        "ASHA", "NONE", "TALLY", "NONE", "Pending")


def test_clean_admissions_matches_row_by_row_rules(spark, sf001, odd):
    for data_dir in (sf001, odd):
        got = sorted(tuple(r) for r in jobs.clean_admissions_job(spark, data_dir).collect())
        want = sorted(brute.clean_admissions(brute.rows(data_dir, "student_requests")))
        assert got == want
