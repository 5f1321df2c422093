"""All student and payment requests in the order they arrived, each seeing what earlier ones changed.

Requests affect each other only by way of the student they name, and no request changes a
student's enrolment number. So the requests of one number are replayed by themselves, next to those of
all others. What a replay decides is kept as one row for each request; the new tables follow
from those rows with plain joins and aggregates.

A deletion ends a student's time and frees the number. ``life`` counts how often that has
happened to a number: stored students and their ledger belong to life 0, and only what
happened in a number's last life is left at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewise.functions.folding import fold_in_order, from_cents, to_cents
from feewise.functions.text import key, parse_int, strip
from feewise.operators import cleaning
from feewise.operators.ledger import AMEND_FIELDS, PAID, amendment_forms, next_ids, student_accounts
from feewise.sources.schemas import PAYMENTS, STUDENTS

STORED, STUDENT_LOG, PAYMENT_LOG = 0, 1, 2
ORDER = ("submitted_at", "log", "seq")
NULL_KEY_SLICES = 1024


@dataclass
class Account:
    """The student who holds an enrolment number now, if any; amounts are in cents."""

    life: int = 0
    held: bool = False
    total: int = 0
    paid: int = 0


def judge(state: Account | None, action: str, failure: str | None, total: int | None, paid: int | None) -> tuple[Account, tuple]:
    """Apply one request: its reason if rejected, then life, totals and whether the number is held.

    ``total`` is the billed amount of an admission or amendment; ``paid`` is what is paid with it.
    """
    a = state or Account()
    life = a.life
    if action == "stored":
        a.held, a.total, a.paid = True, total, paid
    elif action == "admit":
        failure = "enroll_no_taken" if a.held else failure
        if failure is None:
            a.held, a.total, a.paid = True, total, paid
    elif action == "pay":
        failure = failure or (None if a.held else "unknown_student") or ("exceeds_balance" if a.paid + paid > a.total else None)
        a.paid += paid if failure is None else 0
    else:
        failure = failure if a.held else "unknown_student"
        if failure is None and action == "amend":
            failure = "total_below_paid" if total < a.paid else None
            a.total = total if failure is None else a.total
        elif failure is None:
            a.held, a.life = False, a.life + 1
    return a, (failure, life, a.life, a.held, a.total, a.paid)


def replay_decisions(student_requests: DataFrame, payment_requests: DataFrame, students: DataFrame) -> DataFrame:
    """One row for each distinct request of either log, and one ('stored') for each number held at the start.

    ``decision`` and ``reason`` are those of admissions, amendments, deletions and payment posting.
    ``total_after`` and ``paid_after`` are the student's values after the request, NULL where nobody holds
    the number. ``form`` holds an admission's or amendment's cleaned values. Deletions of unknown
    students are rejected ('unknown_student').
    """
    admissions = cleaning.admission_forms(student_requests)
    form = ["enroll_no", "net_fees", "total_fees", "bill_number", *AMEND_FIELDS]
    form_type = F.struct(*form)
    admitted = admissions.select(
        "tenant", "seq", "submitted_at", F.lit("admit").alias("action"), F.col("enroll_no").alias("key"),
        F.col("reason").alias("failure"), F.col("total_fees").alias("total"), F.col("net_fees").alias("paid"),
        parse_int("student_id").alias("enquiry_id"), form_type.alias("form"))
    none = F.lit(None)
    amended = amendment_forms(student_requests).withColumns({
        "enroll_no": none.cast("string"), "net_fees": none.cast("decimal(10,2)"), "bill_number": none.cast("string")}).select(
        "tenant", "seq", "submitted_at", F.lit("amend").alias("action"), "key", "failure", F.col("total_fees").alias("total"),
        form_type.cast(admitted.schema["form"].dataType).alias("form"))
    deleted = cleaning.distinct_requests(student_requests.where(F.col("action") == "delete")).select(
        "tenant", "seq", "submitted_at", "action", key(strip("enroll_no")).alias("key"))
    amount = cleaning.payment_amount()
    payments = cleaning.distinct_requests(payment_requests).select(
        "tenant", "seq", "submitted_at", F.lit("pay").alias("action"), key("enroll_no").alias("key"),
        cleaning.first_failure(cleaning.payment_request_checks(amount, F.lit(True))).alias("failure"),
        amount.alias("paid"), strip("bill_number").alias("bill_number"))
    stored = student_accounts(students).select(
        "tenant", "key", F.lit("stored").alias("action"), F.col("total"), F.col("paid0").alias("paid"), "enroll_no")
    events = None
    for log, rows in ((STUDENT_LOG, admitted), (STUDENT_LOG, amended), (STUDENT_LOG, deleted), (PAYMENT_LOG, payments), (STORED, stored)):
        rows = rows.withColumn("log", F.lit(log))
        for c in {"total", "paid"} & set(rows.columns):
            rows = rows.withColumn(c, to_cents(F.col(c)))
        events = rows if events is None else events.unionByName(rows, allowMissingColumns=True)
    # Nobody holds the NULL number, so its requests need not meet.
    events = events.withColumns({
        "stage": F.when(F.col("log") == STORED, 0).otherwise(1),
        "slice": F.when(F.col("key").isNull(), F.pmod(F.xxhash64("seq"), F.lit(NULL_KEY_SLICES))).otherwise(0)})
    out = fold_in_order(
        events, ["tenant", "key", "slice"], ["stage", *ORDER], ["action", "failure", "total", "paid"],
        "reason string, life int, life_after int, held boolean, total_cents bigint, paid_cents bigint", judge)
    return out.select(
        "tenant", "log", "seq", "submitted_at", "action", "key", "enroll_no", cleaning.decision(F.col("reason")).alias("decision"), "reason",
        F.when(F.col("action") == "pay", from_cents(F.col("paid")).try_cast("decimal(10,2)")).alias("amount"), "bill_number",
        F.when(F.col("held"), from_cents(F.col("total_cents"))).alias("total_after"),
        F.when(F.col("held"), from_cents(F.col("paid_cents"))).alias("paid_after"),
        "life", "life_after", "held", "enquiry_id", "form")


@dataclass
class Books:
    """Tables after a replay."""

    students: DataFrame
    payments: DataFrame
    enquiries: DataFrame


def books_after(decisions: DataFrame, students: DataFrame, payments: DataFrame, enquiries: DataFrame) -> Books:
    """Students, ledger and enquiries after the decisions of :func:`replay_decisions`.

    Values no accepted request touched stay as stored. New ledger rows are dated at arrival. Enquiries of
    accepted admissions are 'Joined', also if the student was deleted later.
    """
    place = F.struct("stage", *ORDER)
    d = decisions.withColumn("stage", F.when(F.col("log") == STORED, 0).otherwise(1)).where(F.col("decision") == cleaning.ACCEPTED)
    ends = d.groupBy("tenant", "key").agg(F.max_by(F.struct("life_after", "held"), place).alias("end")).select("tenant", "key", "end.*")
    # What happened in a number's last life still holds.
    d = d.join(ends.select("tenant", "key", F.col("life_after").alias("last_life")), ["tenant", "key"])
    lasting = d.where((F.col("life") == F.col("last_life")) & (F.col("action") != "delete"))
    changes = lasting.where(F.col("action") != "stored").groupBy("tenant", "key").agg(
        F.max_by(F.struct("total_after", "paid_after", "submitted_at"), place).alias("now"),
        F.max_by("form", F.when(F.col("action") == "amend", place)).alias("edit"),
        F.bool_or(F.col("action").isin("admit", "pay")).alias("paid"))

    admitted = lasting.where(F.col("action") == "admit").select(
        "tenant", "key", "seq", "submitted_at", F.col("submitted_at").alias("created_at"), F.col("submitted_at").alias("updated_at"), "form.*")
    admitted = admitted.withColumns({"fees": F.col("net_fees"), "balance_fees": F.col("total_fees") - F.col("net_fees")})
    admitted = next_ids(admitted, students).select("key", *STUDENTS.names)
    kept = students.withColumn("key", key("enroll_no")).join(ends.where((F.col("life_after") > 0)), ["tenant", "key"], "left_anti")
    both = kept.select("key", *STUDENTS.names).unionByName(admitted.select("key", *[F.col(f.name).cast(f.dataType) for f in STUDENTS]))
    both = both.join(changes, ["tenant", "key"], "left")
    edited, touched = F.col("edit").isNotNull(), F.col("now").isNotNull()
    values = {c: F.when(edited, F.col(f"edit.{c}")).otherwise(F.col(c)) for c in [*AMEND_FIELDS, "total_fees"]}
    values["fees"] = F.when(F.col("paid"), F.col("now.paid_after").cast("decimal(10,2)")).otherwise(F.col("fees"))
    values["balance_fees"] = F.when(
        touched, (F.col("now.total_after") - F.col("now.paid_after")).cast("decimal(10,2)")).otherwise(F.col("balance_fees"))
    values["updated_at"] = F.when(touched, F.col("now.submitted_at")).otherwise(F.col("updated_at"))

    names = both.select("tenant", "key", F.col("enroll_no").alias("held_no"))
    is_payment = F.col("action") == "pay"
    posted = lasting.where(is_payment | ((F.col("action") == "admit") & (F.col("form.net_fees") > 0))).join(names, ["tenant", "key"]).select(
        "tenant", "log", "seq", "submitted_at", F.col("held_no").alias("enroll_no"),
        F.when(is_payment, F.col("amount")).otherwise(F.col("form.net_fees")).alias("fee_amount"),
        F.when(is_payment, F.col("bill_number")).otherwise(F.col("form.bill_number")).alias("bill_number"),
        F.col("submitted_at").alias("payment_date"))
    old = payments.withColumn("key", key("enroll_no")).join(ends.where(F.col("life_after") > 0), ["tenant", "key"], "left_anti")
    ledger = old.select(*PAYMENTS.names).unionByName(next_ids(posted, payments, order=("log", "seq")).select(*PAYMENTS.names))

    joined = d.where(F.col("enquiry_id").isNotNull()).groupBy("tenant", F.col("enquiry_id").alias("id")).agg(F.max("submitted_at").alias("at"))
    marked = enquiries.join(joined, ["tenant", "id"], "left").withColumns({
        "status": F.when(F.col("at").isNotNull(), F.lit("Joined")).otherwise(F.col("status")),
        "updated_at": F.coalesce("at", "updated_at")}).select(*enquiries.columns)
    return Books(both.withColumns(values).select(*STUDENTS.names), ledger, marked)


def student_balances(students: DataFrame, payments: DataFrame) -> DataFrame:
    """Each student's stored totals beside the sum of their ledger rows."""
    paid = payments.groupBy("tenant", key("enroll_no").alias("key")).agg(F.sum("fee_amount").alias("ledger_total"))
    return students.withColumn("key", key("enroll_no")).join(paid, ["tenant", "key"], "left").select(
        "tenant", "enroll_no", "total_fees", "fees", "balance_fees", F.coalesce("ledger_total", F.lit(0)).cast(PAID).alias("ledger_total"))
