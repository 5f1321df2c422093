"""Enrolment, billing and collection reports over students and the fee ledger.

Conventions shared by every report:

* ``tenant`` is part of every grouping and join key, so one job serves all
  institutes and one institute's rows never change another's figures.
* Students and payments are matched on ``(tenant, upper(enroll_no))``.
* ``window`` is an inclusive :class:`~feewise.functions.periods.DateWindow` (or
  None for no bound). It applies to ``date_of_join`` for students; payment times
  are compared with the window's days at midnight (see
  :func:`~feewise.functions.periods.in_midnight_bounds`).
* Money sums are ``decimal(20,2)``; a sum over nothing is 0.00.
* Per-institute figures come out as one row per registry row, zero-filled, by
  left-joining the small per-tenant aggregate to the registry.

Payments are aggregated per student before any join with students, so the join
sees at most one ledger row per student.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feewise.functions.dates import month_key, month_label
from feewise.functions.periods import DateWindow, flag, in_dates, in_midnight_bounds, in_whole_days
from feewise.functions.text import course_label, key

SUM = "decimal(20,2)"


def zero() -> Column:
    """0.00 as a money sum."""
    return F.lit(0).cast(SUM)


def _money_sum(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), zero()).cast(SUM)


def cohort(students: DataFrame, window: DateWindow | None) -> DataFrame:
    """Students whose join date lies in ``window`` (all students when None)."""
    if window is None:
        return students
    return students.where(in_dates("date_of_join", window))


def paid_in(col: str, window: DateWindow | None, whole_end_day: bool = False) -> Column:
    """Payment time inside ``window``: up to the last day at 00:00:00 (the reports'
    rule), or through the whole last day with ``whole_end_day``."""
    return in_whole_days(col, window) if whole_end_day else in_midnight_bounds(col, window)


def paid_per_student(payments: DataFrame, window: DateWindow | None, whole_end_day: bool = False) -> DataFrame:
    """``(tenant, key, paid)``: ledger total per student key for payments in ``window``."""
    return (
        payments.where(paid_in("payment_date", window, whole_end_day))
        .groupBy("tenant", key("enroll_no").alias("key"))
        .agg(F.sum("fee_amount").cast(SUM).alias("paid"))
    )


def paid_in_periods(payments: DataFrame, windows: Sequence[DateWindow | None]) -> DataFrame:
    """``(tenant, key, paid)``: per student key, an array with the ledger total of each window (NULL without payments)."""
    hits = [flag(paid_in("payment_date", w)) for w in windows]
    if None not in windows:
        span = DateWindow(min(w.first for w in windows), max(w.last for w in windows))
        payments = payments.where(paid_in("payment_date", span))
    sums = [F.sum(F.when(hit, F.col("fee_amount"))).cast(SUM).alias(f"paid{i}") for i, hit in enumerate(hits)]
    return payments.groupBy("tenant", key("enroll_no").alias("key")).agg(*sums).select(
        "tenant", "key", F.array(*[f"paid{i}" for i in range(len(windows))]).alias("paid"))


def per_registered_tenant(tenants: DataFrame, per_tenant: DataFrame, zeros: dict) -> DataFrame:
    """One row per registry row with the per-tenant figures, zero-filled."""
    out = tenants.select("tenant").join(per_tenant, "tenant", "left")
    for name, value in zeros.items():
        out = out.withColumn(name, F.coalesce(F.col(name), value))
    return out


# ---------------------------------------------------------------- head counts


def student_count(tenants: DataFrame, students: DataFrame, window: DateWindow | None) -> DataFrame:
    """``total_students``: students joined in ``window``, per registered institute."""
    counts = cohort(students, window).groupBy("tenant").agg(F.count(F.lit(1)).alias("total_students"))
    return per_registered_tenant(tenants, counts, {"total_students": F.lit(0).cast("long")})


def course_enrollment(students: DataFrame, window: DateWindow | None) -> DataFrame:
    """Students per course label of the window's intake, with the tenant's number of labels."""
    per_course = (
        cohort(students, window)
        .groupBy("tenant", course_label("course").alias("course"))
        .agg(F.count(F.lit(1)).alias("students"))
    )
    return per_course.withColumn(
        "total_courses", F.count(F.lit(1)).over(Window.partitionBy("tenant"))
    )


def payment_status_counts(
    tenants: DataFrame, students: DataFrame, window: DateWindow | None
) -> DataFrame:
    """Fully paid (balance 0) and pending (balance > 0) students of the window's intake."""
    counts = cohort(students, window).groupBy("tenant").agg(
        F.count_if(F.col("balance_fees") == 0).alias("fully_paid_count"),
        F.count_if(F.col("balance_fees") > 0).alias("pending_count"),
    )
    zero = F.lit(0).cast("long")
    return per_registered_tenant(tenants, counts, {"fully_paid_count": zero, "pending_count": zero})


def revenue_summary(tenants: DataFrame, students: DataFrame, window: DateWindow | None) -> DataFrame:
    """Billed, collected (lifetime paid of the cohort) and pending amounts of the window's intake."""
    sums = cohort(students, window).groupBy("tenant").agg(
        _money_sum("total_fees").alias("total_revenue"),
        _money_sum("fees").alias("collected_revenue"),
    )
    out = per_registered_tenant(tenants, sums, {"total_revenue": zero(), "collected_revenue": zero()})
    return out.withColumn(
        "pending_payments",
        (F.col("total_revenue") - F.col("collected_revenue")).cast("decimal(21,2)"),
    )


def daily_enrollments(students: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """New enrolments and billed amount per join date; no gap filling, NULL dates grouped."""
    return cohort(students, window).groupBy("tenant", "date_of_join").agg(
        F.count(F.lit(1)).alias("new_enrollments"), _money_sum("total_fees").alias("billed")
    )


def course_billing(students: DataFrame, window: DateWindow | None) -> DataFrame:
    """Students and billed amount per course label of the window's intake."""
    return (
        cohort(students, window)
        .groupBy("tenant", course_label("course").alias("course"))
        .agg(F.count(F.lit(1)).alias("total_students"), _money_sum("total_fees").alias("billed"))
    )


def report_totals(tenants: DataFrame, students: DataFrame, window: DateWindow | None) -> DataFrame:
    """Billed total, head count, active course labels and average fee per student."""
    sums = cohort(students, window).groupBy("tenant").agg(
        _money_sum("total_fees").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_students"),
        F.count_distinct(course_label("course")).alias("active_courses"),
    )
    out = per_registered_tenant(
        tenants,
        sums,
        {"total_revenue": zero(), "total_students": F.lit(0).cast("long"),
         "active_courses": F.lit(0).cast("long")},
    )
    return out.withColumn(
        "avg_fee_per_student",
        F.when(
            F.col("total_students") > 0,
            F.col("total_revenue").cast("double") / F.col("total_students"),
        ).otherwise(F.lit(0.0)),
    )


# ---------------------------------------------------------------- months


def monthly_collections(
    payments: DataFrame, window: DateWindow | None, whole_end_day: bool = False
) -> DataFrame:
    """Amount collected per ``yyyy-MM`` of payment date, every ledger row counted."""
    return (
        payments.where(paid_in("payment_date", window, whole_end_day))
        .groupBy("tenant", month_key("payment_date").alias("month"))
        .agg(F.sum("fee_amount").cast(SUM).alias("collected"))
    )


def monthly_enrollments(students: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Enrolments per ``yyyy-MM`` of join date; students without a date form a NULL month."""
    return (
        cohort(students, window)
        .groupBy("tenant", month_key("date_of_join").alias("month"))
        .agg(F.count(F.lit(1)).alias("enrollments"))
    )


def monthly_overview(
    students: DataFrame, payments: DataFrame, window: DateWindow | None
) -> DataFrame:
    """Collections and enrolments side by side per month present in either, zero-filled."""
    enrolled = monthly_enrollments(students, window).where(F.col("month").isNotNull())
    collected = monthly_collections(payments, window)
    return (
        collected.join(enrolled, ["tenant", "month"], "full")
        .select(
            "tenant",
            "month",
            month_label(F.col("month")).alias("label"),
            F.coalesce("collected", zero()).alias("collected"),
            F.coalesce("enrollments", F.lit(0).cast("long")).alias("enrollments"),
        )
    )


def course_trend_matrix(
    students: DataFrame, payments: DataFrame, window: DateWindow | None, k: int = 4
) -> DataFrame:
    """Monthly enrolments of the ``k`` largest course labels on the overview's month axis.

    The top labels rank by students descending, then label. Only the small
    per-tenant tables (months, top labels) are combined; enrolment counts come from
    one grouped aggregate and are left-joined to that grid.
    """
    intake = cohort(students, window).select(
        "tenant", course_label("course").alias("course"), month_key("date_of_join").alias("month")
    )
    sizes = intake.groupBy("tenant", "course").agg(F.count(F.lit(1)).alias("n"))
    rank = Window.partitionBy("tenant").orderBy(F.desc("n"), F.asc("course"))
    top = sizes.withColumn("r", F.row_number().over(rank)).where(F.col("r") <= k).select(
        "tenant", "course"
    )
    months = monthly_overview(students, payments, window).select("tenant", "month")
    counts = intake.where(F.col("month").isNotNull()).groupBy("tenant", "month", "course").agg(
        F.count(F.lit(1)).alias("enrollments")
    )
    grid = months.join(top, "tenant", "inner")
    return grid.join(counts, ["tenant", "month", "course"], "left").select(
        "tenant", "month", "course",
        F.coalesce("enrollments", F.lit(0).cast("long")).alias("enrollments"),
    )


def available_months(students: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct months with a payment or an enrolment, newest first; a NULL month sorts last."""
    months = (
        payments.select("tenant", month_key("payment_date").alias("month"))
        .unionByName(students.select("tenant", month_key("date_of_join").alias("month")))
        .distinct()
    )
    order = Window.partitionBy("tenant").orderBy(F.col("month").desc_nulls_last())
    return months.withColumn("position", F.row_number().over(order))


# ---------------------------------------------------------------- courses and collections


def _per_course(
    students: DataFrame,
    payments: DataFrame,
    window: DateWindow | None,
    label: Column,
    cohort_paid_only: bool,
    cohort_only: bool = False,
    whole_end_day: bool = False,
) -> DataFrame:
    """``(tenant, course, total_students, collected)`` over all students of each tenant.

    ``total_students`` counts distinct student keys of a label whatever their join
    date (only those joined in the window with ``cohort_only``). ``collected`` sums
    in-window payments of the label's students, only of those joined in the window
    when ``cohort_paid_only``.
    """
    s = students.select(
        "tenant",
        key("enroll_no").alias("key"),
        label.alias("course"),
        flag(in_dates("date_of_join", window)).alias("joined_in_window"),
    )
    if cohort_only:
        s = s.where(F.col("joined_in_window"))
    paid = paid_per_student(payments, window, whole_end_day)
    contrib = F.col("paid")
    if cohort_paid_only:
        contrib = F.when(F.col("joined_in_window"), F.col("paid"))
    per_student = (
        s.join(paid, ["tenant", "key"], "left")
        .groupBy("tenant", "course", "key")
        .agg(F.sum(contrib).alias("collected"))
    )
    return per_student.groupBy("tenant", "course").agg(
        F.count(F.lit(1)).alias("total_students"),
        _money_sum("collected").alias("collected"),
    )


def course_performance(
    students: DataFrame, payments: DataFrame, window: DateWindow | None,
    cohort_only: bool = False, whole_end_day: bool = False,
) -> DataFrame:
    """Per course label: all-time head count, and what the window's intake paid in the window.

    ``position`` ranks labels per tenant by collected, then students (both
    descending), then label. The head count covers all students, as the
    dashboard has always shown it; ``cohort_only`` counts the window's intake only.
    """
    perf = _per_course(students, payments, window, course_label("course"), cohort_paid_only=True,
                       cohort_only=cohort_only, whole_end_day=whole_end_day)
    order = Window.partitionBy("tenant").orderBy(
        F.desc("collected"), F.desc("total_students"), F.asc("course")
    )
    return perf.withColumn("position", F.row_number().over(order))


def period_collections(
    students: DataFrame, payments: DataFrame, window: DateWindow | None, whole_end_day: bool = False
) -> DataFrame:
    """Per upper-cased course: all-time head count and everything collected in the window.

    Courses are not relabelled here: NULL is its own group and so is ''.
    Payments that match no student are ignored.
    """
    return _per_course(students, payments, window, F.upper("course"), cohort_paid_only=False,
                       whole_end_day=whole_end_day)


def leader_aggregates() -> list[Column]:
    """Aggregates over a per-course table picking the two leading labels per group.

    ``tc``: the label with most collected (ties: more students, then the smallest
    label, NULL first); ``ts``: the label with most students (ties: more collected,
    then the smallest label). Also the sums and the number of courses.
    """
    by_collected = F.struct(
        (-F.col("collected")).alias("a"), (-F.col("total_students")).alias("b"),
        F.col("course").alias("c"),
    )
    by_students = F.struct(
        (-F.col("total_students")).alias("a"), (-F.col("collected")).alias("b"),
        F.col("course").alias("c"),
    )
    return [
        F.min_by(F.struct("course", "collected"), by_collected).alias("tc"),
        F.min_by(F.struct("course", "total_students"), by_students).alias("ts"),
        F.sum("total_students").alias("sum_students"),
        F.sum("collected").alias("sum_collected"),
        F.count(F.lit(1)).alias("n_courses"),
    ]


def _leaders(per_course: DataFrame) -> DataFrame:
    """Per tenant leaders and sums of a per-course table (see :func:`leader_aggregates`)."""
    return per_course.groupBy("tenant").agg(*leader_aggregates())


def _leader_columns() -> list[Column]:
    has = F.coalesce(F.col("n_courses"), F.lit(0)) > 0
    return [
        F.when(has, F.col("tc.course")).otherwise(F.lit("None")).alias("top_course_by_collected"),
        F.when(has, F.col("tc.collected")).otherwise(zero()).cast(SUM).alias("top_collected"),
        F.when(has, F.col("ts.course")).otherwise(F.lit("None")).alias("top_course_by_students"),
        F.when(has, F.col("ts.total_students")).otherwise(F.lit(0)).cast("long").alias("top_students"),
    ]


def top_courses(tenants: DataFrame, per_course: DataFrame) -> DataFrame:
    """Leading courses per registered institute from a per-course table; 'None' and 0 if empty."""
    leaders = _leaders(per_course)
    return tenants.select("tenant").join(leaders, "tenant", "left").select(
        "tenant", *_leader_columns()
    )


def period_totals(tenants: DataFrame, per_course: DataFrame) -> DataFrame:
    """Students and collections summed over a per-course table, with its two leaders."""
    leaders = _leaders(per_course)
    return tenants.select("tenant").join(leaders, "tenant", "left").select(
        "tenant",
        F.coalesce(F.col("sum_students"), F.lit(0)).cast("long").alias("total_students"),
        F.coalesce(F.col("sum_collected"), zero()).cast(SUM).alias("total_collected"),
        *_leader_columns(),
    )


def current_reports(
    tenants: DataFrame, students: DataFrame, payments: DataFrame, windows: Mapping[str, DateWindow],
) -> tuple[DataFrame, DataFrame]:
    """The periodic report for several periods at once: totals per institute, and students and collections per course.

    Both tables have a ``period`` column. Students and payments are read once for all periods. The label of a
    period of one day names that day once.
    """
    names = {n: w.label() if w.first < w.last else f"{w.first:%d %b %Y}" for n, w in windows.items()}
    paid = paid_in_periods(payments, list(windows.values()))
    s = students.select("tenant", key("enroll_no").alias("key"), F.upper("course").alias("course"))
    per_student = s.join(paid, ["tenant", "key"], "left").groupBy("tenant", "course", "key").agg(
        *[F.sum(F.get("paid", F.lit(i))).alias(f"paid{i}") for i in range(len(windows))])
    sums = per_student.groupBy("tenant", "course").agg(
        F.count(F.lit(1)).alias("total_students"), *[_money_sum(f"paid{i}").alias(f"paid{i}") for i in range(len(windows))])
    by_period = F.array(*[F.struct(F.lit(name).alias("period"), F.col(f"paid{i}").alias("collected")) for i, name in enumerate(windows)])
    courses = sums.select("tenant", "course", "total_students", F.explode(by_period).alias("p")).select(
        "tenant", "p.period", "course", "total_students", "p.collected")
    labels = F.array(*[F.struct(F.lit(n).alias("period"), F.lit(label).alias("date_range")) for n, label in names.items()])
    axis = tenants.select("tenant").distinct().select("tenant", F.explode(labels).alias("p")).select("tenant", "p.*")
    leaders = courses.groupBy("tenant", "period").agg(*leader_aggregates())
    totals = axis.join(leaders, ["tenant", "period"], "left").select(
        "tenant", "period", "date_range", F.coalesce("sum_students", F.lit(0)).cast("long").alias("total_students"),
        F.coalesce("sum_collected", zero()).cast(SUM).alias("total_collected"), *_leader_columns())
    return totals, courses


def learner_activity(
    tenants: DataFrame, students: DataFrame, payments: DataFrame, window: DateWindow | None
) -> DataFrame:
    """Active, inactive and dormant learners per registered institute.

    Active: distinct student keys joined in the window or paying in it (with no
    window: those with any payment). Inactive = window intake - active, which is
    never positive; dormant = all students - active.
    """
    s = students.select(
        "tenant", key("enroll_no").alias("key"), flag(in_dates("date_of_join", window)).alias("joined")
    )
    payers = paid_per_student(payments, window).select("tenant", "key", F.lit(True).alias("paid"))
    if window is None:
        active_flag = F.coalesce(F.col("paid"), F.lit(False))
    else:
        active_flag = F.col("joined") | F.coalesce(F.col("paid"), F.lit(False))
    per_key = (
        s.join(payers, ["tenant", "key"], "left")
        .groupBy("tenant", "key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("joined")).alias("joined_rows"),
            F.max(active_flag).alias("active"),
        )
    )
    per_tenant = per_key.groupBy("tenant").agg(
        F.sum("joined_rows").alias("total_students"),
        F.count_if(F.col("active")).alias("active_learners"),
        F.sum("rows").alias("all_students"),
    )
    zero = F.lit(0).cast("long")
    out = per_registered_tenant(
        tenants, per_tenant,
        {"total_students": zero, "active_learners": zero, "all_students": zero},
    )
    return out.select(
        "tenant",
        F.col("total_students").cast("long").alias("total_students"),
        F.col("active_learners").cast("long").alias("active_learners"),
        (F.col("total_students") - F.col("active_learners")).cast("long").alias("inactive_learners"),
        (F.col("all_students") - F.col("active_learners")).cast("long").alias("dormant_learners"),
    )


def revenue_share(students: DataFrame, window: DateWindow | None = None, name: str = "share_pct") -> DataFrame:
    """Course billing plus each label's percentage of the tenant's billed total.

    One decimal, ties to even (56.25 gives 56.2); 0.0 unless the total is positive.
    The tenant total is a window over the small per-course table.
    """
    billing = course_billing(students, window)
    total = F.sum("billed").over(Window.partitionBy("tenant"))
    pct = F.when(
        total > 0, F.bround(F.col("billed") * F.lit(100) / total, 1)
    ).otherwise(F.lit(0))
    return billing.withColumn(name, pct.cast("decimal(4,1)"))
