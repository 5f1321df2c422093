"""Requests of both logs replayed in arrival order.

Names and mobile numbers in the rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from feewise.operators import replay
from feewise.plans import jobs
from feewise.sources.schemas import ENQUIRIES, PAYMENT_REQUESTS, PAYMENTS, STUDENT_REQUESTS, STUDENTS
from tests import brute

T0 = dt.datetime(2025, 5, 1, 10)


def _rows(spark, schema, rows):
    return spark.createDataFrame([{f: None for f in schema.names} | r for r in rows], schema)


def _dicts(schema, rows):
    return [{f: None for f in schema.names} | r for r in rows]


def _form(seq, action, enroll_no, **more):
    return {"tenant": "t", "seq": seq, "submitted_at": T0 + dt.timedelta(minutes=seq), "action": action, "enroll_no": enroll_no,
            "name": "Ann", "course": "py", "mobile_number1": "9876543210", "total_fees": "100", **more}


def _payment(seq, enroll_no, amount, **more):
    return {"tenant": "t", "seq": seq, "submitted_at": T0 + dt.timedelta(minutes=seq), "enroll_no": enroll_no, "bill_number": f"b{seq}",
            "fee_amount": amount, **more}


def test_requests_see_what_earlier_ones_changed(spark):
    students = _rows(spark, STUDENTS, [{"tenant": "t", "id": 1, "enroll_no": "a1", "name": "OLD", "course": "PY", "city": "X",
                                       "total_fees": Decimal("50.00"), "fees": Decimal("50.00")}])
    payments = _rows(spark, PAYMENTS, [{"tenant": "t", "id": 7, "enroll_no": "A1", "fee_amount": Decimal("50.00"), "bill_number": "o", "payment_date": T0}])
    enquiries = _rows(spark, ENQUIRIES, [{"tenant": "t", "id": 3, "name": "ANN", "status": "Pending"}])
    requests = [
        _form(2, "amend", "A1", total_fees="80"), _form(4, "delete", " a1 "), _form(6, "admit", "A1", net_fees="10", student_id="3", city="new"),
        _form(8, "admit", "a1"), _form(9, "admit", "", net_fees="0"), _form(10, "delete", "zz"),
    ]
    paid = [_payment(1, "A1", "5"), _payment(3, "A1", "30"), _payment(5, "A1", "1"), _payment(7, "a1", "90"), _payment(11, "A1", "0.01")]
    d = replay.replay_decisions(_rows(spark, STUDENT_REQUESTS, requests), _rows(spark, PAYMENT_REQUESTS, paid), students)
    reasons = {r.seq: r.reason for r in d.collect() if r.action != "stored"}
    assert reasons == {1: "exceeds_balance", 2: None, 3: None, 4: None, 5: "unknown_student", 6: None, 7: None, 8: "enroll_no_taken",
                       9: None, 10: "unknown_student", 11: "exceeds_balance"}
    books = replay.books_after(d, students, payments, enquiries)
    left = {r.enroll_no: r for r in books.students.collect()}
    assert set(left) == {"A1", "ENR-20250501100900-9"}
    assert (left["A1"].name, left["A1"].city, left["A1"].fees, left["A1"].balance_fees) == ("ANN", "NEW", Decimal(100), Decimal(0))
    assert {left["A1"].id, left["ENR-20250501100900-9"].id} == {2, 3}
    ledger = sorted((r.id, r.enroll_no, r.fee_amount, r.payment_date) for r in books.payments.collect())
    assert ledger == [(8, "A1", Decimal(10), T0 + dt.timedelta(minutes=6)), (9, "A1", Decimal(90), T0 + dt.timedelta(minutes=7))]
    assert books.enquiries.first().status == "Joined"


def test_an_edit_keeps_what_is_paid_and_the_last_one_holds(spark):
    students = _rows(spark, STUDENTS, [{"tenant": "t", "id": 1, "enroll_no": "A", "name": "OLD", "course": "PY", "total_fees": Decimal(50), "fees": None}])
    none = _rows(spark, PAYMENTS, [])
    requests = [_form(1, "amend", "A", name="one"), _form(2, "amend", "A", name="two", total_fees="70"), _form(3, "amend", "A", name="bad", total_fees="x")]
    d = replay.replay_decisions(_rows(spark, STUDENT_REQUESTS, requests), _rows(spark, PAYMENT_REQUESTS, []), students)
    r = replay.books_after(d, students, none, _rows(spark, ENQUIRIES, [])).students.first()
    assert (r.name, r.total_fees, r.fees, r.balance_fees) == ("TWO", Decimal(70), None, Decimal(70))


def test_random_logs_match_a_serial_pass(spark):
    rng = random.Random(11)
    stored = _dicts(STUDENTS, [{"tenant": "t", "id": i, "enroll_no": f"e{i}", "name": "N", "course": "C", "total_fees": Decimal(100), "fees": Decimal(20)}
                               for i in range(5)])
    ledger = _dicts(PAYMENTS, [{"tenant": "t", "id": i, "enroll_no": f"E{i}", "fee_amount": Decimal(20), "bill_number": "b", "payment_date": T0} for i in range(7)])
    at = [T0 + dt.timedelta(minutes=rng.randrange(60)) for _ in range(400)]
    forms = _dicts(STUDENT_REQUESTS, [_form(i, rng.choice(["admit", "amend", "delete"]), f"E{rng.randrange(8)}", submitted_at=at[i],
                                           total_fees=rng.choice(["100", "150", "10", "x"]), net_fees=rng.choice(["0", "30", ""])) for i in range(150)])
    paid = _dicts(PAYMENT_REQUESTS, [_payment(i, rng.choice(["E", "e"]) + str(rng.randrange(8)), rng.choice(["10", "45.5", "0"]), submitted_at=at[150 + i])
                                     for i in range(200)])
    students, payments = spark.createDataFrame(stored, STUDENTS), spark.createDataFrame(ledger, PAYMENTS)
    d = replay.replay_decisions(spark.createDataFrame(forms + forms[::5], STUDENT_REQUESTS), spark.createDataFrame(paid, PAYMENT_REQUESTS), students)
    want, reasons = brute.replay_requests(forms, paid, stored, ledger)
    assert {(r.log - 1, r.tenant, r.seq): r.reason for r in d.collect() if r.action != "stored"} == reasons
    books = replay.books_after(d, students, payments, _rows(spark, ENQUIRIES, []))
    assert sorted(map(tuple, replay.student_balances(books.students, books.payments).collect())) == sorted(want)


def test_the_tables_match_a_serial_pass(spark, sf001, odd, scratch_dir):
    for data_dir in (sf001, odd):
        want, _ = brute.replay_requests(*(brute.rows(data_dir, t) for t in ("student_requests", "payment_requests", "students", "payments")))
        assert sorted(map(tuple, jobs.replay_requests_job(spark, data_dir).collect()), key=repr) == sorted(want, key=repr)
    written = jobs.replay_requests_job(spark, odd, f"{scratch_dir}/books")
    assert sorted(map(tuple, written.collect()), key=repr) == sorted(want, key=repr)
    assert spark.read.parquet(f"{scratch_dir}/books/enquiries").count() == len(brute.rows(odd, "enquiries"))
