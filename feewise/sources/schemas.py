"""Declared schemas of the platform's tables.

Tables are always read with these schemas, never inferred. Money is
``decimal(10,2)``; timestamps are local wall time without a zone
(``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()
S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TENANTS = _struct(
    ("id", L), ("tenant", S), ("db_user", S), ("created_at", TS), ("updated_at", TS),
    ("membership_plan", S), ("membership_payment", MONEY),
)

ACCOUNTS = _struct(("id", L), ("username", S), ("created_at", TS))

SETTINGS = _struct(
    ("tenant", S), ("id", L), ("user", S), ("email", S), ("phone", S),
    ("membership_plan", S), ("membership_payment", MONEY), ("logo_path", S),
    ("trial_start_date", TS), ("trial_end_date", TS), ("subscription_start_date", TS),
    ("subscription_end_date", TS), ("payment_status", S), ("last_payment_date", TS),
    ("next_renewal_date", TS), ("max_students", I), ("created_at", TS), ("updated_at", TS),
)

STUDENTS = _struct(
    ("tenant", S), ("id", L), ("enroll_no", S), ("course", S), ("sex", S), ("name", S),
    ("father_name", S), ("mobile_number1", S), ("mobile_number2", S), ("address1", S),
    ("address2", S), ("city", S), ("pincode", S), ("qualification", S), ("date_of_join", D),
    ("age", I), ("scheme", S), ("date_of_birth", D), ("concession", S), ("net_fees", MONEY),
    ("total_fees", MONEY), ("fees", MONEY), ("balance_fees", MONEY), ("created_at", TS),
    ("updated_at", TS),
)

PAYMENTS = _struct(
    ("tenant", S), ("id", L), ("enroll_no", S), ("fee_amount", MONEY), ("bill_number", S),
    ("payment_date", TS),
)

ENQUIRIES = _struct(
    ("tenant", S), ("id", L), ("sno", S), ("name", S), ("father_name", S),
    ("mobile_number1", S), ("mobile_number2", S), ("employment_status", S), ("address", S),
    ("pin_code", S), ("sex", S), ("qualification", S), ("reason", S),
    ("course_interested", S), ("joining_plan", S), ("source_info", S), ("scheme", S),
    ("status", S), ("created_at", TS), ("updated_at", TS),
)

INVOICES = _struct(
    ("tenant", S), ("id", L), ("user", S), ("order_id", S), ("payment_id", S),
    ("amount", MONEY), ("status", S), ("plan_type", S), ("invoice_number", S),
    ("created_at", TS),
)

PAYMENT_REQUESTS = _struct(
    ("tenant", S), ("seq", L), ("submitted_at", TS), ("enroll_no", S), ("bill_number", S),
    ("fee_amount", S),
)

STUDENT_REQUESTS = _struct(
    ("tenant", S), ("seq", L), ("submitted_at", TS), ("action", S), ("enroll_no", S),
    ("course", S), ("sex", S), ("name", S), ("father_name", S), ("mobile_number1", S),
    ("mobile_number2", S), ("address1", S), ("address2", S), ("city", S), ("pincode", S),
    ("qualification", S), ("date_of_join", S), ("age", S), ("scheme", S),
    ("date_of_birth", S), ("concession", S), ("net_fees", S), ("total_fees", S),
    ("bill_number", S), ("student_id", S),
)

ENQUIRY_REQUESTS = _struct(
    ("tenant", S), ("seq", L), ("submitted_at", TS), ("action", S), ("id", S), ("name", S),
    ("father_name", S), ("mobile_number1", S), ("mobile_number2", S),
    ("employment_status", S), ("address", S), ("pin_code", S), ("sex", S),
    ("qualification", S), ("reason", S), ("course_interested", S), ("joining_plan", S),
    ("source_info", S), ("scheme", S), ("status", S),
)

SIGNUPS = _struct(
    ("seq", L), ("submitted_at", TS), ("email", S), ("username", S), ("membership_plan", S),
)

ACCOUNT_REQUESTS = T.StructType(
    list(_struct(
        ("seq", L), ("submitted_at", TS), ("action", S), ("tenant", S), ("user", S),
        ("order_id", S), ("payment_id", S), ("plan", S), ("config_id", L), ("db_user", S),
        ("membership_plan", S), ("membership_payment", S), ("email", S), ("phone", S),
        ("logo_path", S), ("payment_status", S),
    ).fields)
    + [T.StructField("set_columns", T.ArrayType(S, True), True)]
)

SCHEMAS: dict[str, T.StructType] = {
    "tenants": TENANTS,
    "accounts": ACCOUNTS,
    "settings": SETTINGS,
    "students": STUDENTS,
    "payments": PAYMENTS,
    "enquiries": ENQUIRIES,
    "invoices": INVOICES,
    "payment_requests": PAYMENT_REQUESTS,
    "student_requests": STUDENT_REQUESTS,
    "enquiry_requests": ENQUIRY_REQUESTS,
    "signups": SIGNUPS,
    "account_requests": ACCOUNT_REQUESTS,
}

# Request logs and the columns that identify one request (re-deliveries repeat them).
REQUEST_LOGS: dict[str, tuple[str, ...]] = {
    "payment_requests": ("tenant", "seq"),
    "student_requests": ("tenant", "seq"),
    "enquiry_requests": ("tenant", "seq"),
    "signups": ("seq",),
    "account_requests": ("seq",),
}

# Length limits of the text columns, as declared by the application's tables.
STUDENT_TEXT_LIMITS: dict[str, int] = {
    "enroll_no": 50, "course": 100, "sex": 10, "name": 100, "father_name": 100,
    "mobile_number1": 20, "mobile_number2": 20, "address1": 255, "address2": 255,
    "city": 100, "pincode": 20, "qualification": 100, "scheme": 100, "concession": 100,
    "bill_number": 50,
}
