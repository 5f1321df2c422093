"""Validation and normalisation of raw form submissions.

Each job returns one row per request with ``decision`` ('accepted' or
'rejected') and ``reason`` (the first failing check, NULL when accepted),
instead of failing the job on bad input. Checks are ordered ``when`` chains of
built-in expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewise.functions.text import (
    blank_to_null, is_blank, is_empty, is_mobile, key, parse_decimal,
    parse_int, parse_iso_date, parse_money_or_zero, strip,
)
from feewise.sources.schemas import STUDENT_TEXT_LIMITS

ACCEPTED = "accepted"
REJECTED = "rejected"

# Words a new username may not be, compared lower-cased.
RESERVED_USERNAMES = (
    "admin", "root", "administrator", "test", "user", "guest", "system", "null", "undefined",
)
EMAIL_PATTERN = r"^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+\z"


def distinct_requests(requests: DataFrame, keys: Sequence[str] = ("tenant", "seq")) -> DataFrame:
    """One row per request: re-delivered copies (equal in ``keys``) collapse to one."""
    return requests.where(F.col("seq").isNotNull()).dropDuplicates(list(keys))


def first_failure(checks: Sequence[tuple[Column, str]]) -> Column:
    """The code of the first true check, NULL when none fails."""
    expr = None
    for failed, code in checks:
        expr = F.when(failed, F.lit(code)) if expr is None else expr.when(failed, F.lit(code))
    return expr


def decision(reason: Column) -> Column:
    return F.when(reason.isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))


def _only_accepted(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    ok = F.col("reason").isNull()
    return df.withColumns({c: F.when(ok, F.col(c)) for c in columns})


# ---------------------------------------------------------------- admissions

ADMISSION_UPPER = (
    "course", "name", "father_name", "address1", "address2", "city", "pincode",
    "qualification", "scheme", "concession",
)
ADMISSION_OPTIONAL = (
    "sex", "father_name", "mobile_number2", "address1", "address2", "city", "pincode",
    "qualification", "scheme", "concession",
)


def _fmt_time(col: str) -> Column:
    return F.date_format(F.col(col), "yyyyMMddHHmmss")


def clean_admissions(requests: DataFrame) -> DataFrame:
    """Validate and normalise admission forms (action 'admit').

    See :func:`admission_forms`; cleaned columns are NULL on rejected rows.
    """
    out = admission_forms(requests)
    keep = [c for c in out.columns if c not in ("tenant", "seq", "submitted_at", "decision", "reason", "student_id")]
    return _only_accepted(out, keep)


def admission_forms(requests: DataFrame) -> DataFrame:
    """Admission forms (action 'admit') with their cleaned values and first failing check.

    Checks in order: an amount that is not a number ('invalid_amount', blank is
    0); ``net_fees > total_fees``; mobile 1 not ten digits; mobile 2 present and
    not ten digits; then negative fees, blank name or course, a date that is not
    ``yyyy-MM-dd`` or text over its column limit ('invalid_field').

    Cleaned values: enrolment and bill numbers stripped and upper-cased (generated
    from the arrival time and ``seq`` when blank), mobiles stripped, other text
    upper-cased but not stripped, ``sex`` as given, blank optional fields NULL,
    ``fees = net_fees`` and ``balance_fees = total_fees - net_fees``.
    """
    r = distinct_requests(requests.where(F.col("action") == "admit"))
    total_ok, total = parse_money_or_zero("total_fees")
    net_ok, net = parse_money_or_zero("net_fees")
    doj_ok, doj = parse_iso_date("date_of_join")
    dob_ok, dob = parse_iso_date("date_of_birth")
    cleaned: dict[str, Column] = {}
    for c in ADMISSION_UPPER:
        cleaned[c] = F.upper(blank_to_null(c)) if c in ADMISSION_OPTIONAL else F.upper(F.col(c))
    cleaned["sex"] = blank_to_null("sex")
    cleaned["mobile_number1"] = strip("mobile_number1")
    cleaned["mobile_number2"] = blank_to_null(strip("mobile_number2"))
    stamp = _fmt_time("submitted_at")
    given_enroll = F.upper(strip("enroll_no"))
    cleaned["enroll_no"] = F.when(
        is_blank("enroll_no"), F.concat(F.lit("ENR-"), stamp, F.lit("-"), F.col("seq").cast("string"))
    ).otherwise(given_enroll)
    r = r.withColumns({
        "_total_ok": total_ok & total.isNotNull() | is_blank("total_fees"),
        "_net_ok": net_ok & net.isNotNull() | is_blank("net_fees"),
        "total_fees_v": total, "net_fees_v": net,
        "date_of_join_v": doj, "date_of_birth_v": dob, "_dates_ok": doj_ok & dob_ok,
        "age_v": parse_int("age").try_cast("int"),
        **{f"{c}_v": e for c, e in cleaned.items()},
    })
    r = r.withColumn(
        "bill_number_v",
        F.when(
            is_blank("bill_number"),
            F.concat(F.lit("BN-"), F.col("enroll_no_v"), F.lit("-"), stamp),
        ).otherwise(F.upper(strip("bill_number"))),
    )
    # Limits apply to the text the form gave, not to generated numbers.
    given = {"enroll_no": F.when(~is_blank("enroll_no"), given_enroll),
             "bill_number": F.when(~is_blank("bill_number"), F.upper(strip("bill_number")))}
    too_long = F.lit(False)
    for c, limit in STUDENT_TEXT_LIMITS.items():
        value = given.get(c, F.col(f"{c}_v"))
        too_long = too_long | F.coalesce(F.length(value) > limit, F.lit(False))
    reason = first_failure([
        (~F.col("_total_ok") | ~F.col("_net_ok"), "invalid_amount"),
        (F.col("net_fees_v") > F.col("total_fees_v"), "net_exceeds_total"),
        (~is_mobile("mobile_number1"), "invalid_mobile1"),
        (~is_blank("mobile_number2") & ~is_mobile("mobile_number2"), "invalid_mobile2"),
        ((F.col("net_fees_v") < 0) | (F.col("total_fees_v") < 0) | is_blank("name")
         | is_blank("course") | ~F.col("_dates_ok") | too_long, "invalid_field"),
    ])
    out = r.withColumn("reason", reason).withColumn("decision", decision(F.col("reason")))
    out = out.select(
        "tenant", "seq", "submitted_at", "decision", "reason",
        F.col("student_id"),
        *[F.col(f"{c}_v").alias(c) for c in (
            "enroll_no", "course", "sex", "name", "father_name", "mobile_number1",
            "mobile_number2", "address1", "address2", "city", "pincode", "qualification",
            "date_of_join", "age", "scheme", "date_of_birth", "concession",
        )],
        F.col("net_fees_v").alias("net_fees"),
        F.col("total_fees_v").alias("total_fees"),
        F.col("net_fees_v").alias("fees"),
        (F.col("total_fees_v") - F.col("net_fees_v")).cast("decimal(10,2)").alias("balance_fees"),
        F.col("bill_number_v").alias("bill_number"),
    )
    return out


def amendment_fields() -> dict[str, Column]:
    """Cleaned detail columns of a student amendment form.

    As for admissions (text upper-cased except ``sex``, mobiles stripped, blank
    optional fields NULL), except that blank ``address2`` and ``concession`` stay
    empty text. Dates that are not ``yyyy-MM-dd`` and non-numeric ages become NULL.
    """
    out: dict[str, Column] = {}
    for c in ADMISSION_UPPER:
        if c in ("address2", "concession"):
            out[c] = F.when(is_blank(c), F.lit("")).otherwise(F.upper(F.col(c)))
        elif c in ADMISSION_OPTIONAL:
            out[c] = F.upper(blank_to_null(c))
        else:
            out[c] = F.upper(F.col(c))
    out["sex"] = blank_to_null("sex")
    out["mobile_number1"] = strip("mobile_number1")
    out["mobile_number2"] = blank_to_null(strip("mobile_number2"))
    out["date_of_join"] = parse_iso_date("date_of_join")[1]
    out["date_of_birth"] = parse_iso_date("date_of_birth")[1]
    out["age"] = parse_int("age").try_cast("int")
    return out


# ---------------------------------------------------------------- enquiries

ENQUIRY_FIELDS = (
    "name", "father_name", "mobile_number1", "mobile_number2", "employment_status", "address",
    "pin_code", "sex", "qualification", "reason", "course_interested", "joining_plan",
    "source_info", "scheme",
)
ENQUIRY_UPPER = ("name", "father_name", "address", "qualification", "course_interested")
ENQUIRY_REQUIRED = ("name", "mobile_number1", "course_interested")
BLANK_ENQUIRY_FIELD = "NONE"


def enquiry_form_checks() -> Column:
    """First failing enquiry-form check (NULL when the form is valid)."""
    return first_failure([
        (~is_mobile("mobile_number1"), "invalid_mobile1"),
        (~is_blank("mobile_number2") & ~is_mobile("mobile_number2"), "invalid_mobile2"),
        (is_blank("name"), "missing_name"),
        (is_blank("course_interested"), "missing_course"),
    ])


def cleaned_enquiry_fields() -> dict[str, Column]:
    """The 14 form fields stripped, some upper-cased, blank optional ones 'NONE'."""
    out: dict[str, Column] = {}
    for c in ENQUIRY_FIELDS:
        v = strip(c)
        if c in ENQUIRY_UPPER:
            v = F.upper(v)
        if c not in ENQUIRY_REQUIRED:
            v = F.when(is_blank(c), F.lit(BLANK_ENQUIRY_FIELD)).otherwise(v)
        out[c] = v
    return out


def clean_enquiries(requests: DataFrame, actions: Sequence[str] = ("add", "amend")) -> DataFrame:
    """Validate and normalise enquiry forms; cleaned fields are NULL on rejected rows.

    Checks in order: mobile 1 not ten digits, mobile 2 present and not ten digits,
    blank name, blank interested course. Text is stripped of Unicode white space;
    name, father's name, address, qualification and course are upper-cased; blank
    optional fields become 'NONE'; status is 'Pending'.
    """
    r = distinct_requests(requests.where(F.col("action").isin(*actions)))
    # The form has its own 'reason' field, so the failing check is named apart first.
    r = r.withColumns({f"{c}_v": e for c, e in cleaned_enquiry_fields().items()})
    r = r.withColumn("failure", enquiry_form_checks())
    out = r.select(
        "tenant", "seq", "submitted_at", "action", F.col("id").alias("id_text"),
        decision(F.col("failure")).alias("decision"), F.col("failure").alias("reason"),
        *[F.col(f"{c}_v").alias(c if c != "reason" else "reason_text") for c in ENQUIRY_FIELDS],
        F.lit("Pending").alias("status"),
    )
    keep = [*(c if c != "reason" else "reason_text" for c in ENQUIRY_FIELDS), "status"]
    return _only_accepted(out, keep)


# ---------------------------------------------------------------- sign-ups


def _email_error() -> Column:
    return first_failure([
        (is_empty("email"), "email_required"),
        (~F.coalesce(F.col("email").rlike(EMAIL_PATTERN), F.lit(False)), "email_invalid"),
    ])


def _username_error() -> Column:
    u = F.col("username")
    return first_failure([
        (is_empty("username"), "username_required"),
        ((F.length(u) < 4) | (F.length(u) > 20), "username_length"),
        (~u.rlike(r"^[a-zA-Z]"), "username_first_letter"),
        (~u.rlike(r"^[a-zA-Z0-9_]+\z"), "username_characters"),
        (u.contains("__"), "username_underscores"),
        (F.lower(u).isin(*RESERVED_USERNAMES), "username_reserved"),
    ])


def signup_errors() -> Column:
    """The first failing check of each form field of a sign-up, as a list."""
    return F.array_compact(F.array(_email_error(), _username_error()))


def screen_signups(signups: DataFrame, accounts: DataFrame, tenants: DataFrame) -> DataFrame:
    """Check sign-ups against taken names and the e-mail and username rules.

    A username is taken if it equals, ignoring case, an account name, a registry
    ``db_user`` or the name of an accepted sign-up with a smaller ``seq``. Since the
    rules do not depend on letter case, the first rule-abiding sign-up of each
    lower-cased name claims it; that is one grouped minimum, not a sequential scan.
    ``errors`` lists the first failing check of each field, and is empty for a taken name.
    """
    s = distinct_requests(signups, ("seq",))
    s = s.withColumns({
        "lname": F.lower("username"),
        "errors": signup_errors(),
    })
    existing = (
        accounts.select(F.lower("username").alias("lname"))
        .unionByName(tenants.select(F.lower("db_user").alias("lname")))
        .distinct()
        .withColumn("in_tables", F.lit(True))
    )
    s = s.join(existing, "lname", "left").withColumn(
        "in_tables", F.coalesce(F.col("in_tables"), F.lit(False))
    )
    first_ok = (
        s.where(~F.col("in_tables") & (F.size("errors") == 0) & F.col("lname").isNotNull())
        .groupBy("lname")
        .agg(F.min("seq").alias("claim_seq"))
    )
    s = s.join(first_ok, "lname", "left")
    taken = F.col("in_tables") | F.coalesce(F.col("seq") > F.col("claim_seq"), F.lit(False))
    return s.select(
        "seq", "submitted_at", "email", "username", "membership_plan",
        taken.alias("taken"),
        F.when(taken, F.array().cast("array<string>")).otherwise(F.col("errors")).alias("errors"),
        F.when(taken | (F.size(F.col("errors")) > 0), F.lit(REJECTED)).otherwise(F.lit(ACCEPTED)).alias("decision"),
    )


# ---------------------------------------------------------------- payment requests


def payment_amount() -> Column:
    """Requested amount: the stripped text as a number rounded half-up to cents."""
    return parse_decimal("fee_amount", 2)


def payment_request_checks(amount: Column, known: Column) -> list[tuple[Column, str]]:
    """Checks of a payment request that need no balance, in order."""
    return [
        (amount.isNull(), "invalid_amount"),
        (amount <= 0, "non_positive_amount"),
        (is_blank("bill_number"), "missing_bill_number"),
        (~known, "unknown_student"),
    ]


def student_keys(students: DataFrame) -> DataFrame:
    """Distinct ``(tenant, key)`` of students, key = upper(enroll_no)."""
    return students.select("tenant", key("enroll_no").alias("key")).distinct()


def screen_payment_requests(requests: DataFrame, students: DataFrame) -> DataFrame:
    """Collapse re-delivered copies and flag requests failing the balance-free checks.

    ``status`` is 'valid' or the first failing check; ``copies`` counts identical
    rows of the request in the log.
    """
    grouped = requests.where(F.col("seq").isNotNull()).groupBy("tenant", "seq").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.any_value(c).alias(c) for c in ("submitted_at", "enroll_no", "bill_number", "fee_amount")],
    )
    known = student_keys(students).withColumn("known", F.lit(True))
    r = grouped.withColumn("key", key("enroll_no")).join(known, ["tenant", "key"], "left")
    amount = payment_amount()
    reason = first_failure(payment_request_checks(amount, F.coalesce(F.col("known"), F.lit(False))))
    return r.select(
        "tenant", "seq", "submitted_at", "enroll_no", "bill_number",
        amount.try_cast("decimal(10,2)").alias("amount"),
        F.coalesce(reason, F.lit("valid")).alias("status"),
        "copies",
    )
