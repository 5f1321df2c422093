"""Runnable jobs: read the platform tables from a folder, run one operator or plan.

Every job takes ``(spark, data_dir)`` and returns the job's main table as a lazy
DataFrame with the columns it publishes. Report parameters are keyword arguments;
their defaults are the standard schedule: the 2025 reporting year as the date
window and 2026-06-30 12:00:00 as the reference time for subscription checks.
Jobs that change tables also accept ``out_dir``; when it is given, every output
table (updated tables, appended rows, rejected requests) is written under it.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feewise.functions.periods import DateWindow, resolve_period
from feewise.operators import account_replay, cleaning, insights, ledger, matching, prices, propensity, records, replay, reports, trends
from feewise.operators import enquiries as enquiry_ops
from feewise.operators import subscriptions as subs
from feewise.plans import admin_panel, course_report, dashboard
from feewise.plans.publish import publish, settled, write_table
from feewise.session import job_folder
from feewise.streaming import payments as stream_payments
from feewise.sources import exports, request_logs, screening
from feewise.sources.schemas import SCHEMAS
from feewise.sources.tables import read_conformed, read_table, registered_only, table_path

REPORT_WINDOW = DateWindow(date(2025, 1, 1), date(2025, 12, 31))
AS_OF = datetime(2026, 6, 30, 12, 0, 0)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------- reports


def course_performance_job(
    spark: SparkSession, data_dir: str, window: DateWindow | None = REPORT_WINDOW
) -> DataFrame:
    """Per course: all-time head count and what the window's intake paid in the window."""
    out = reports.course_performance(_t(spark, data_dir, "students"), _t(spark, data_dir, "payments"), window)
    return out.select("tenant", "course", "total_students", "collected", "position")


def period_collections_job(
    spark: SparkSession, data_dir: str, window: DateWindow | None = REPORT_WINDOW
) -> DataFrame:
    """Per upper-cased course: all-time head count and everything collected in the window."""
    out = reports.period_collections(_t(spark, data_dir, "students"), _t(spark, data_dir, "payments"), window)
    return out.select("tenant", "course", "total_students", "collected")


def learner_activity_job(
    spark: SparkSession, data_dir: str, window: DateWindow | None = REPORT_WINDOW
) -> DataFrame:
    """Active, inactive and dormant learners per registered institute."""
    return reports.learner_activity(
        _t(spark, data_dir, "tenants"), _t(spark, data_dir, "students"),
        _t(spark, data_dir, "payments"), window,
    )


def student_count_job(
    spark: SparkSession, data_dir: str, window: DateWindow | None = REPORT_WINDOW
) -> DataFrame:
    """Students joined in the window per registered institute."""
    return reports.student_count(_t(spark, data_dir, "tenants"), _t(spark, data_dir, "students"), window)


def course_enrollment_job(
    spark: SparkSession, data_dir: str, window: DateWindow | None = REPORT_WINDOW
) -> DataFrame:
    """Students per course label of the window's intake and the number of labels."""
    out = reports.course_enrollment(_t(spark, data_dir, "students"), window)
    return out.select("tenant", "course", "students", "total_courses")


def payment_status_counts_job(
    spark: SparkSession, data_dir: str, window: DateWindow | None = REPORT_WINDOW
) -> DataFrame:
    """Fully paid and pending students of the window's intake."""
    return reports.payment_status_counts(
        _t(spark, data_dir, "tenants"), _t(spark, data_dir, "students"), window
    ).select("tenant", "fully_paid_count", "pending_count")


def revenue_summary_job(
    spark: SparkSession, data_dir: str, window: DateWindow | None = REPORT_WINDOW
) -> DataFrame:
    """Billed, collected and pending amounts of the window's intake."""
    return reports.revenue_summary(
        _t(spark, data_dir, "tenants"), _t(spark, data_dir, "students"), window
    ).select("tenant", "total_revenue", "collected_revenue", "pending_payments")


def daily_enrollments_job(spark: SparkSession, data_dir: str, window: DateWindow | None = None) -> DataFrame:
    """New enrolments and billed amount per join date (all students by default)."""
    out = reports.daily_enrollments(_t(spark, data_dir, "students"), window)
    return out.select("tenant", "date_of_join", "new_enrollments", "billed")


def course_billing_job(
    spark: SparkSession, data_dir: str, window: DateWindow | None = REPORT_WINDOW
) -> DataFrame:
    """Students and billed amount per course label of the window's intake."""
    out = reports.course_billing(_t(spark, data_dir, "students"), window)
    return out.select("tenant", "course", "total_students", "billed")


def report_totals_job(
    spark: SparkSession, data_dir: str, window: DateWindow | None = REPORT_WINDOW
) -> DataFrame:
    """Course report totals per registered institute."""
    out = reports.report_totals(_t(spark, data_dir, "tenants"), _t(spark, data_dir, "students"), window)
    return out.select("tenant", "total_revenue", "total_students", "active_courses", "avg_fee_per_student")


def monthly_collections_job(
    spark: SparkSession, data_dir: str, window: DateWindow | None = REPORT_WINDOW
) -> DataFrame:
    """Amount collected per month of payment date inside the window."""
    return reports.monthly_collections(_t(spark, data_dir, "payments"), window).select(
        "tenant", "month", "collected"
    )


def monthly_enrollments_job(spark: SparkSession, data_dir: str, window: DateWindow | None = None) -> DataFrame:
    """Enrolments per month of join date (all students by default)."""
    return reports.monthly_enrollments(_t(spark, data_dir, "students"), window).select(
        "tenant", "month", "enrollments"
    )


def monthly_overview_job(
    spark: SparkSession, data_dir: str, window: DateWindow | None = REPORT_WINDOW
) -> DataFrame:
    """Collections and enrolments per month present in either, zero-filled."""
    out = reports.monthly_overview(_t(spark, data_dir, "students"), _t(spark, data_dir, "payments"), window)
    return out.select("tenant", "month", "label", "collected", "enrollments")


def course_trend_matrix_job(
    spark: SparkSession, data_dir: str, window: DateWindow | None = REPORT_WINDOW, k: int = 4
) -> DataFrame:
    """Monthly enrolments of the k largest course labels on the overview's months."""
    out = reports.course_trend_matrix(
        _t(spark, data_dir, "students"), _t(spark, data_dir, "payments"), window, k
    )
    return out.select("tenant", "month", "course", "enrollments")


def available_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months with a payment or an enrolment, newest first."""
    out = reports.available_months(_t(spark, data_dir, "students"), _t(spark, data_dir, "payments"))
    return out.select("tenant", "month", "position")


def revenue_share_job(spark: SparkSession, data_dir: str, window: DateWindow | None = None) -> DataFrame:
    """Each course label's share of the amount billed (all students by default)."""
    out = reports.revenue_share(_t(spark, data_dir, "students"), window, "share_pct")
    return out.select("tenant", "course", "total_students", "billed", "share_pct")


def top_courses_job(
    spark: SparkSession, data_dir: str, window: DateWindow | None = REPORT_WINDOW
) -> DataFrame:
    """Leading courses by collected and by students of the window's course performance."""
    perf = reports.course_performance(
        _t(spark, data_dir, "students"), _t(spark, data_dir, "payments"), window
    )
    return reports.top_courses(_t(spark, data_dir, "tenants"), perf)


def period_totals_job(
    spark: SparkSession, data_dir: str, window: DateWindow | None = REPORT_WINDOW
) -> DataFrame:
    """Totals and leaders of the per-course period collections."""
    per_course = reports.period_collections(
        _t(spark, data_dir, "students"), _t(spark, data_dir, "payments"), window
    )
    return reports.period_totals(_t(spark, data_dir, "tenants"), per_course)


# ---------------------------------------------------------------- record views


def student_roster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student with identity, course, fees, sex, mobiles and scheme."""
    return records.student_roster(_t(spark, data_dir, "students"))


def student_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full records of the students named by amendment requests, for the edit form."""
    keys = records.request_keys(_t(spark, data_dir, "student_requests"), "amend")
    out = records.student_profiles(_t(spark, data_dir, "students"), keys)
    return out.select(
        "tenant", "id", "enroll_no", "name", "course", "total_fees", "fees",
        "date_of_join_text", "date_of_birth_text",
    )


def fee_statements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee statement of every student."""
    return records.fee_statements(_t(spark, data_dir, "students"))


def search_enquiries_job(
    spark: SparkSession,
    data_dir: str,
    course: str | None = "PYTHON",
    status: str | None = "Pending",
    window: DateWindow | None = REPORT_WINDOW,
) -> DataFrame:
    """Enquiry search by course, status and creation dates, newest first."""
    out = records.search_enquiries(
        _t(spark, data_dir, "enquiries"), course, status,
        window.first if window else None, window.last if window else None,
    )
    return out.select(
        "tenant", "id", "position", "name", "mobile_number1", "course_interested", "status",
        "created_at",
    )


def open_enquiries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enquiries not yet joined, newest first."""
    out = records.open_enquiries(_t(spark, data_dir, "enquiries"))
    return out.select(
        "tenant", "id", "position", "name", "course_interested", "mobile_number1",
        "mobile_number2", "status", "created_at",
    )


def payment_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's ledger rows, newest first, numbered."""
    return records.payment_history(_t(spark, data_dir, "payments"))


def enquiry_facets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct interested courses and schemes for the search filters."""
    return records.enquiry_facets(_t(spark, data_dir, "enquiries"))


def payments_in_period_job(
    spark: SparkSession, data_dir: str, period: str = "week", as_of: datetime = AS_OF
) -> DataFrame:
    """Ledger rows inside a named period relative to ``as_of``."""
    out = records.payments_in_period(_t(spark, data_dir, "payments"), period, as_of)
    return out.select("tenant", "id", "enroll_no", "fee_amount", "payment_date")


# ---------------------------------------------------------------- cleaning and screening


def clean_admissions_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and normalise raw admission forms; rejected forms keep their reason."""
    out = cleaning.clean_admissions(_t(spark, data_dir, "student_requests"))
    out = publish(spark, out_dir, ("admission_forms", out), lambda d: {
        "rejected_admission_forms": d.where(F.col("decision") == cleaning.REJECTED)})
    return out.select(
        "tenant", "seq", "decision", "reason", "name", "course", "sex", "mobile_number1",
        "mobile_number2", "fees", "balance_fees",
    )


def clean_enquiries_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and normalise raw enquiry forms (new and amended)."""
    out = cleaning.clean_enquiries(_t(spark, data_dir, "enquiry_requests"))
    out = publish(spark, out_dir, ("enquiry_forms", out), lambda d: {
        "rejected_enquiry_forms": d.where(F.col("decision") == cleaning.REJECTED)})
    return out.select(
        "tenant", "seq", "decision", "reason", "name", "father_name", "mobile_number2",
        "course_interested", "reason_text", "status",
    )


def screen_signups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check platform sign-ups against taken names and the e-mail and username rules."""
    out = cleaning.screen_signups(
        _t(spark, data_dir, "signups"), _t(spark, data_dir, "accounts"), _t(spark, data_dir, "tenants")
    )
    return out.select("seq", "username", "taken", "errors", "decision")


def screen_payment_requests_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collapse re-delivered payment requests and quarantine the failing ones."""
    out = cleaning.screen_payment_requests(
        _t(spark, data_dir, "payment_requests"), _t(spark, data_dir, "students")
    )
    out = publish(spark, out_dir, ("screened_payment_requests", out), lambda d: {
        "valid_payment_requests": d.where(F.col("status") == "valid").repartitionByRange(
            "tenant", "seq").sortWithinPartitions("tenant", "seq"),
        "quarantined_payment_requests": d.where(F.col("status") != "valid"),
    })
    return out.select("tenant", "seq", "amount", "status", "copies")


# ---------------------------------------------------------------- ledger changes


def post_payments_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Post the payment request log against student balances in arrival order."""
    students = _t(spark, data_dir, "students")
    payments = _t(spark, data_dir, "payments")
    decisions = ledger.payment_decisions(_t(spark, data_dir, "payment_requests"), students)
    out = publish(spark, out_dir, ("payment_decisions", decisions), lambda d: {
        "students": ledger.posted_students(students, d),
        "payments": payments.unionByName(ledger.posted_ledger_rows(payments, d)),
        "rejected_payment_requests": d.where(F.col("decision") == cleaning.REJECTED),
    })
    return out.select(
        "tenant", "seq", "enroll_no", "amount", "decision", "reason", "paid_after", "balance_after"
    )


def admit_students_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Admit students from admission requests, with opening payments and joined enquiries."""
    students = _t(spark, data_dir, "students")
    payments = _t(spark, data_dir, "payments")
    enquiries = _t(spark, data_dir, "enquiries")
    requests = _t(spark, data_dir, "student_requests")
    decisions = ledger.admission_decisions(requests, students)

    def derive(d: DataFrame) -> dict[str, DataFrame]:
        adm = ledger.admit_students_from(d, students, payments, enquiries)
        return {
            "students": adm.students,
            "payments": payments.unionByName(adm.new_payments),
            "enquiries": adm.enquiries,
            "rejected_admissions": adm.rejected,
        }

    out = publish(spark, out_dir, ("admission_decisions", decisions), derive)
    return out.select(
        "tenant", "seq", "decision", "reason",
        *[F.when(F.col("decision") == cleaning.ACCEPTED, F.col(c)).alias(c)
          for c in ("total_fees", "net_fees", "balance_fees")],
    )


def amend_students_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply student amendment requests; paid amounts are kept and balances recomputed."""
    students = _t(spark, data_dir, "students")
    decisions = ledger.amendment_decisions(_t(spark, data_dir, "student_requests"), students)
    out = publish(spark, out_dir, ("amendment_decisions", decisions), lambda d: {
        "students": ledger.amended_students(students, d),
        "rejected_amendments": d.where(F.col("decision") == cleaning.REJECTED),
    })
    return out.select("tenant", "seq", "decision", "reason", "total_fees", "balance_fees")


def delete_students_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove students named by delete requests together with their ledger rows."""
    res = ledger.delete_students(
        _t(spark, data_dir, "student_requests"), _t(spark, data_dir, "students"),
        _t(spark, data_dir, "payments"),
    )
    out = publish(spark, out_dir, ("students", res.students), lambda d: {"payments": res.payments})
    return out.select("tenant", "id", "enroll_no", "fees", "balance_fees")


def replay_requests_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all student and payment requests in arrival order; returns the students left and their balances."""
    students, payments = _t(spark, data_dir, "students"), _t(spark, data_dir, "payments")
    decisions = replay.replay_decisions(
        _t(spark, data_dir, "student_requests"), _t(spark, data_dir, "payment_requests"), students)

    def derive(d: DataFrame) -> dict[str, DataFrame]:
        books = replay.books_after(d, students, payments, _t(spark, data_dir, "enquiries"))
        return {"students": books.students, "payments": books.payments, "enquiries": books.enquiries}

    if out_dir is None:
        books = derive(settled(decisions, "replay"))
    else:
        publish(spark, out_dir, ("request_decisions", decisions), derive)
        books = {t: spark.read.schema(SCHEMAS[t]).parquet(f"{out_dir}/{t}") for t in ("students", "payments")}
    return replay.student_balances(books["students"], books["payments"])


def ledger_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students whose stored totals disagree with the ledger, and orphan ledger keys."""
    return ledger.ledger_reconciliation(_t(spark, data_dir, "students"), _t(spark, data_dir, "payments"))


# ---------------------------------------------------------------- enquiry changes


def add_enquiries_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean new enquiry forms and append the accepted ones as pending enquiries."""
    requests = _t(spark, data_dir, "enquiry_requests")
    enquiries = _t(spark, data_dir, "enquiries")
    forms = cleaning.clean_enquiries(requests, actions=("add",))
    out = publish(spark, out_dir, ("enquiry_add_decisions", forms), lambda d: {
        "enquiries": enquiry_ops.add_enquiries_from(d, enquiries),
        "rejected_enquiry_additions": d.where(F.col("decision") == cleaning.REJECTED),
    })
    return out.select(
        "tenant", "seq", "decision", "reason", "name", "mobile_number1", "mobile_number2",
        "course_interested", "scheme", "status",
    )


def amend_enquiries_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply enquiry edits; status and creation time are kept."""
    enquiries = _t(spark, data_dir, "enquiries")
    decisions = enquiry_ops.amendment_decisions(_t(spark, data_dir, "enquiry_requests"), enquiries)
    out = publish(spark, out_dir, ("enquiry_amend_decisions", decisions), lambda d: {
        "enquiries": enquiry_ops.amended_enquiries(enquiries, d),
        "rejected_enquiry_amendments": d.where(F.col("decision") == cleaning.REJECTED)})
    return out.select("tenant", "seq", "id", "decision", "reason")


def set_enquiry_status_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Enquiries with statuses set by the latest status request per enquiry."""
    out = enquiry_ops.set_enquiry_status(_t(spark, data_dir, "enquiry_requests"), _t(spark, data_dir, "enquiries"))
    out = publish(spark, out_dir, ("enquiries", out), lambda d: {})
    return out.select("tenant", "id", "status", "updated_at")


def delete_enquiries_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The enquiries left after the delete requests."""
    remaining, _ = enquiry_ops.delete_enquiries(
        _t(spark, data_dir, "enquiry_requests"), _t(spark, data_dir, "enquiries")
    )
    out = publish(spark, out_dir, ("enquiries", remaining), lambda d: {})
    return out.select("tenant", "id", "name", "status")


def draft_admissions_job(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Admission drafts from chosen enquiries."""
    out = enquiry_ops.draft_admissions(
        _t(spark, data_dir, "enquiry_requests"), _t(spark, data_dir, "enquiries"), as_of
    )
    return out.select(
        "tenant", "seq", "id", "decision", "reason", "enroll_no", "name", "father_name", "course",
        "address1", "pincode", "date_of_join", "mobile_number1",
    )


# ---------------------------------------------------------------- accounts and subscriptions


def account_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account settings per registered institute, with defaults where none exist."""
    return subs.account_profiles(_t(spark, data_dir, "tenants"), _t(spark, data_dir, "settings"))


def access_status_job(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Login decision for every registered institute."""
    return subs.access_status(_t(spark, data_dir, "tenants"), _t(spark, data_dir, "settings"), as_of)


def membership_status_job(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Subscription class and days remaining per account."""
    return subs.membership_status(_t(spark, data_dir, "settings"), as_of)


def renewal_schedule_job(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The administrator's renewal list."""
    return subs.renewal_schedule(_t(spark, data_dir, "tenants"), _t(spark, data_dir, "settings"), as_of)


def tenant_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered institutes with plan, status and student and enquiry counts."""
    return subs.tenant_usage(
        _t(spark, data_dir, "tenants"), _t(spark, data_dir, "settings"),
        _t(spark, data_dir, "students"), _t(spark, data_dir, "enquiries"),
    )


def invoice_register_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printable invoice data."""
    return subs.invoice_register(_t(spark, data_dir, "invoices"), _t(spark, data_dir, "settings"))


def invoice_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's invoices newest first."""
    return subs.invoice_history(_t(spark, data_dir, "invoices")).select(
        "tenant", "id", "user", "position", "order_id", "payment_id", "amount", "status",
        "plan_type", "invoice_number",
    )


def subscription_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful subscription revenue per month and plan type."""
    return subs.subscription_revenue(_t(spark, data_dir, "invoices"))


def open_trials_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Screen sign-ups and open trial institutes for the accepted ones."""
    accounts = _t(spark, data_dir, "accounts")
    tenants = _t(spark, data_dir, "tenants")
    settings = _t(spark, data_dir, "settings")
    screened = cleaning.screen_signups(_t(spark, data_dir, "signups"), accounts, tenants)
    decisions = subs.open_trials_from(screened, accounts, tenants, settings).decisions

    def derive(d: DataFrame) -> dict[str, DataFrame]:
        t = subs.open_trials_from(d, accounts, tenants, settings)
        return {"tenants": t.tenants, "accounts": t.accounts, "settings": t.settings,
                "rejected_signups": t.rejected}

    out = publish(spark, out_dir, ("signup_decisions", screened), derive, partition_by=())
    if out_dir is not None:
        decisions = subs.open_trials_from(out, accounts, tenants, settings).decisions
    return decisions.select(
        "seq", "decision", "errors", "tenant", "membership_plan", "membership_payment", "trial_end"
    )


def apply_renewals_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply confirmed subscription payments to settings and record invoices."""
    settings = _t(spark, data_dir, "settings")
    invoices = _t(spark, data_dir, "invoices")
    decisions = subs.renewal_decisions(_t(spark, data_dir, "account_requests"), settings)
    out = publish(spark, out_dir, ("renewal_decisions", decisions), lambda d: {
        "settings": subs.renewed_settings(settings, d),
        "invoices": invoices.unionByName(subs.renewal_invoices(invoices, d)),
    })
    return out.select(
        "seq", "tenant", "user", "plan_type", "amount", "next_renewal_date", "invoice_number",
        "settings_matched",
    )


def upsert_settings_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply account settings changes; returns the resulting settings rows."""
    settings = _t(spark, data_dir, "settings")
    decisions = subs.settings_decisions(_t(spark, data_dir, "account_requests"))
    if out_dir is None:
        out = subs.upserted_settings(settings, decisions)
    else:
        d = publish(spark, out_dir, ("settings_change_decisions", decisions), lambda d: {
            "rejected_settings_changes": d.where(F.col("decision") == cleaning.REJECTED)},
            partition_by=())
        out = publish(spark, out_dir, ("settings", subs.upserted_settings(settings, d)), lambda _: {})
    return out.select(
        "tenant", "user", "email", "phone", "logo_path", "membership_plan", "membership_payment",
        "payment_status",
    )


def apply_registry_changes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply administrator registry changes; returns the resulting registry."""
    tenants = _t(spark, data_dir, "tenants")
    decisions = subs.registry_decisions(_t(spark, data_dir, "account_requests"), tenants)
    if out_dir is None:
        out = subs.registry_after(tenants, decisions)
    else:
        d = publish(spark, out_dir, ("registry_decisions", decisions), lambda d: {
            "rejected_registry_changes": d.where(F.col("decision") == cleaning.REJECTED)},
            partition_by=())
        out = publish(spark, out_dir, ("tenants", subs.registry_after(tenants, d)), lambda _: {},
                      partition_by=())
    return out.select("tenant", "db_user", "membership_plan", "membership_payment")


def replay_accounts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all sign-ups and account requests in arrival order; returns each institute's plan and renewal date."""
    tenants, accounts, settings, requests = (_t(spark, data_dir, t) for t in ("tenants", "accounts", "settings", "account_requests"))
    changes = account_replay.account_decisions(_t(spark, data_dir, "signups"), requests, tenants, accounts)
    # Written in any case: registry and settings both follow from the same decisions.
    base = out_dir or job_folder(spark, "replay_accounts")
    d = publish(spark, base, ("account_decisions", account_replay.all_decisions(changes, requests)), lambda _: {}, partition_by=())
    registry, current = account_replay.registry_after(tenants, d), account_replay.settings_after(settings, d)
    if out_dir is not None:
        invoices = _t(spark, data_dir, "invoices")
        registry = publish(spark, out_dir, ("tenants", registry), lambda _: {
            "accounts": account_replay.accounts_after(accounts, d), "invoices": account_replay.renewal_invoices(invoices, d)},
            partition_by=())
        current = publish(spark, out_dir, ("settings", current), lambda _: {}, partition_by=())
    return account_replay.institutes_with_plan(registry, current)


# ---------------------------------------------------------------- composite reports


def analytics_dashboard_job(
    spark: SparkSession, data_dir: str, window: DateWindow | None = REPORT_WINDOW,
    out_dir: str | None = None, period: str | None = None, as_of: datetime = AS_OF, not_joined: bool = False,
) -> DataFrame:
    """The dashboard figures per registered institute, with its companion table.

    A named ``period`` relative to ``as_of`` (see :func:`resolve_period`) replaces
    ``window``. With ``not_joined`` the figures cover all students and the companion
    table lists the enquiries that have not joined.
    """
    if period is not None:
        window = resolve_period(period, as_of)
    d = dashboard.analytics_dashboard(
        _t(spark, data_dir, "tenants"), _t(spark, data_dir, "students"),
        _t(spark, data_dir, "payments"), window, _t(spark, data_dir, "enquiries") if not_joined else None, not_joined,
    )
    companion = {"dashboard_open_enquiries": d.open_enquiries} if not_joined else {"dashboard_daily": d.daily}
    out = publish(spark, out_dir, ("dashboard", d.summary), lambda _: companion)
    return out.drop("range_label")


def dashboard_by_period_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, out_dir: str | None = None,
) -> DataFrame:
    """The dashboard figures for every period that users can pick, with their companion tables."""
    tenants, students, enquiries = (_t(spark, data_dir, t) for t in ("tenants", "students", "enquiries"))
    out = dashboard.dashboard_by_period(tenants, students, _t(spark, data_dir, "payments"), enquiries, as_of)
    return publish(spark, out_dir, ("dashboard_by_period", out), lambda _: {
        "dashboard_open_enquiries": records.open_enquiries(enquiries),
        "dashboard_daily": dashboard.daily_by_period(students, as_of)})


def current_reports_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, out_dir: str | None = None,
) -> DataFrame:
    """The periodic report for the day, week and month that ``as_of`` lies in."""
    totals, courses = reports.current_reports(
        _t(spark, data_dir, "tenants"), _t(spark, data_dir, "students"), _t(spark, data_dir, "payments"),
        {p: resolve_period(p, as_of) for p in ("day", "week", "month")})
    return publish(spark, out_dir, ("current_reports", totals), lambda _: {"current_report_courses": courses})


def course_report_job(
    spark: SparkSession, data_dir: str, window: DateWindow | None = REPORT_WINDOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Per-course billing and shares of the window's intake, with side tables."""
    rep = course_report.course_report(
        _t(spark, data_dir, "tenants"), _t(spark, data_dir, "students"),
        _t(spark, data_dir, "payments"), window,
    )
    out = publish(spark, out_dir, ("course_report", rep.courses), lambda _: {
        "course_report_totals": rep.totals, "course_report_monthly": rep.monthly,
        "course_report_trend": rep.trend})
    return out.select("tenant", "course", "total_students", "billed", "revenue_pct")


def periodic_report_job(
    spark: SparkSession, data_dir: str, month: str = "2025-03", out_dir: str | None = None,
    period: str = "named_month", as_of: datetime = AS_OF,
) -> DataFrame:
    """The periodic report: per-institute totals and leaders of the period's collections.

    ``period`` is ``named_month`` for ``month``, or the ``day``, ``week`` or ``month`` that
    ``as_of`` lies in.
    """
    if period not in ("day", "week", "month", "named_month"):
        raise ValueError(f"the periodic report covers a day, week or month, not {period!r}")
    window = resolve_period(period, as_of, month=month)
    rep = course_report.periodic_report(
        _t(spark, data_dir, "tenants"), _t(spark, data_dir, "students"),
        _t(spark, data_dir, "payments"), window,
    )
    return publish(spark, out_dir, ("periodic_report", rep.totals), lambda _: {
        "periodic_report_courses": rep.courses, "periodic_report_months": rep.months})


def admin_panel_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """The administrator's overview of every registered institute."""
    out = admin_panel.admin_panel(
        _t(spark, data_dir, "tenants"), _t(spark, data_dir, "settings"),
        _t(spark, data_dir, "students"), _t(spark, data_dir, "enquiries"), as_of,
    )
    return publish(spark, out_dir, ("admin_panel", out), lambda _: {}, partition_by=())


# ---------------------------------------------------------------- sources and sinks


def conform_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings snapshot upgraded to the current schema."""
    s = read_conformed(spark, table_path(data_dir, "settings"), "settings")
    return s.select("tenant", "id", "user", "email", "payment_status", "next_renewal_date", "max_students")


def consolidate_tenant_tables_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Registered institutes' students, conformed, published as one table partitioned by tenant."""
    students = read_conformed(spark, table_path(data_dir, "students"), "students")
    out = registered_only(students, _t(spark, data_dir, "tenants"))
    out = publish(spark, out_dir, ("students", out), lambda _: {})
    return out.select(
        "tenant", "id", "enroll_no", "course", "name", "date_of_join", "net_fees", "total_fees",
        "fees", "balance_fees", "created_at",
    )


def screen_snapshots_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows that a database would refuse; with ``out_dir`` they are set aside and the other rows written."""
    tables = {t: _t(spark, data_dir, t) for t in screening.SCREENED_TABLES}
    return publish(spark, out_dir, ("refused_rows", screening.refused_rows(tables)),
                   lambda refused: screening.split_refused(tables, refused))


def ingest_request_logs_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land every request log (distinct requests, quarantined rows) and report volumes."""
    logs = request_logs.land_logs(spark, data_dir)
    if out_dir is not None:
        for log in logs:
            parts = ["tenant"] if "tenant" in log.requests.columns else []
            write_table(log.requests.sortWithinPartitions(*parts, "seq"), out_dir, log.name, parts)
            write_table(log.quarantined, out_dir, f"{log.name}_quarantine")
    return request_logs.log_volumes(logs)


def export_students_job(
    spark: SparkSession, data_dir: str, course: str | None = "PYTHON", sex: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Export students (optionally by course and sex) as CSV, a folder per institute."""
    path = out_dir or job_folder(spark, "export_students")
    return exports.export_students(_t(spark, data_dir, "students"), path, course, sex)


def export_enquiries_job(
    spark: SparkSession, data_dir: str, course: str | None = None,
    date_from: date | None = date(2025, 1, 1), date_to: date | None = date(2025, 6, 30),
    out_dir: str | None = None,
) -> DataFrame:
    """Export enquiries (optionally by course and creation dates) as CSV, a folder per institute."""
    path = out_dir or job_folder(spark, "export_enquiries")
    return exports.export_enquiries(_t(spark, data_dir, "enquiries"), path, course, date_from, date_to)


def export_course_report_job(
    spark: SparkSession, data_dir: str, window: DateWindow | None = REPORT_WINDOW,
    out_dir: str | None = None, replace: bool = False,
) -> DataFrame:
    """Write the course report with revenue shares as one CSV file per institute."""
    path = out_dir or job_folder(spark, "export_course_report")
    report = reports.revenue_share(_t(spark, data_dir, "students"), window, "revenue_pct").select(
        "tenant", "course", "total_students", "billed", "revenue_pct"
    )
    return exports.export_course_report(report, path, replace)


# ---------------------------------------------------------------- streaming


def stream_payments_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Post the payment request files as a stream against the students snapshot.

    Runs until every present file is posted and returns the decisions that hold. A later
    run with the same ``out_dir`` goes on from there.
    """
    base = out_dir or job_folder(spark, "stream_payments")
    paths = stream_payments.PaymentStreamPaths.under(base, table_path(data_dir, "payment_requests"))
    out = stream_payments.run_backfill(spark, _t(spark, data_dir, "students"), paths)
    return out.select(
        "tenant", "seq", "enroll_no", "amount", "decision", "reason", "paid_after", "balance_after"
    )


def enquiry_join_propensity_job(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Open enquiries scored by their learned chance of joining."""
    return propensity.enquiry_join_propensity(_t(spark, data_dir, "enquiries"), as_of).scores


# ---------------------------------------------------------------- follow-up reports


def enquiry_conversion_job(
    spark: SparkSession, data_dir: str, window: DateWindow | None = REPORT_WINDOW
) -> DataFrame:
    """Enquiries, joins and conversion rate per institute and interested course."""
    return insights.enquiry_conversion(_t(spark, data_dir, "enquiries"), window)


def fee_defaulters_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, quiet_days: int = 30
) -> DataFrame:
    """Students who owe fees and have paid nothing recently."""
    return insights.fee_defaulters(
        _t(spark, data_dir, "students"), _t(spark, data_dir, "payments"), as_of, quiet_days
    )


def repeat_enquiries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enquiries by people who enquired more than once at the same institute."""
    return insights.repeat_enquiries(_t(spark, data_dir, "enquiries"))


def course_price_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each institute's median course fees beside those of the other institutes."""
    return prices.course_price_comparison(_t(spark, data_dir, "students"))


def unpaid_access_job(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Institutes with access they haven't paid for, or without access they have paid for."""
    return subs.unpaid_access(*(_t(spark, data_dir, t) for t in ("tenants", "settings", "invoices", "payments")), as_of)


def identify_unknown_students_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The students probably meant by payments, edits and deletions that name none."""
    return matching.identify_unknown_students(
        *(_t(spark, data_dir, t) for t in ("payment_requests", "student_requests", "students")))


# ---------------------------------------------------------------- development over months


def subscription_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribing accounts kept, gained, won back and lost per month."""
    return trends.subscription_retention(_t(spark, data_dir, "invoices"))


def intake_collections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each month's intake pays its fees."""
    return trends.intake_collections(_t(spark, data_dir, "students"), _t(spark, data_dir, "payments"))


def course_capacity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolments per course and month against the institutes' student limits."""
    return trends.course_capacity(
        _t(spark, data_dir, "tenants"), _t(spark, data_dir, "settings"), _t(spark, data_dir, "students"))


def collection_forecast_job(spark: SparkSession, data_dir: str, start: date = date(2026, 7, 1)) -> DataFrame:
    """Balances due per month, and what past collection rates say will be collected."""
    return trends.collection_forecast(
        _t(spark, data_dir, "tenants"), _t(spark, data_dir, "students"), _t(spark, data_dir, "payments"), start)
