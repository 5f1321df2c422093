"""Development over months: retention, fee collection by age of an intake, course growth and a collection forecast.

Every report works on changes: the months in which something happens to a student or an account.
Running totals over those few rows give the state of all other months, so nothing is
expanded to every month of every student.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feewise.functions.dates import month_key
from feewise.functions.periods import ts_literal
from feewise.functions.text import course_label, key
from feewise.operators.reports import SUM

MONTHLY_DAYS, YEARLY_DAYS = 30, 365


def month_number(when: Column) -> Column:
    """Months since year 0; neighbouring months are one apart."""
    return F.year(when) * 12 + F.month(when) - 1


def month_text(number: Column) -> Column:
    """``yyyy-MM`` of a month number."""
    return F.format_string("%04d-%02d", F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"))


def number_of(month: str) -> int:
    """Month number of ``yyyy-MM``."""
    return int(month[:4]) * 12 + int(month[5:]) - 1


def subscription_retention(invoices: DataFrame, first: str = "2021-01", last: str = "2026-12") -> DataFrame:
    """Per month, accounts active, started, returned and lapsed.

    A successful invoice pays for 30 days (monthly plan) or 365 from its creation, the end itself
    excluded. An account is active in every month that one of its terms touches. ``started`` had never been
    active before, ``returned`` had, but not in the month before; ``lapsed`` was active in the month before only.
    """
    days = F.when(F.lower("plan_type") == "monthly", MONTHLY_DAYS).otherwise(YEARLY_DAYS)
    end = F.col("created_at") + F.make_dt_interval(days) - F.expr("INTERVAL '0.000001' SECOND")
    touched = F.sequence(month_number(F.col("created_at")), month_number(end))
    active = invoices.where((F.col("status") == "success") & F.col("created_at").isNotNull()).select(
        "tenant", "user", F.explode(touched).alias("month")).distinct()
    account = Window.partitionBy("tenant", "user").orderBy("month")
    before, after = F.lag("month").over(account), F.lead("month").over(account)
    marked = active.select("month", before.alias("before"), after.alias("after"))
    gap = F.coalesce(F.col("before") < F.col("month") - 1, F.lit(False))
    ended = F.coalesce(F.col("after") > F.col("month") + 1, F.lit(True))
    changes = marked.select(F.explode(F.array(
        F.struct("month", F.lit(1).alias("active"), F.col("before").isNull().cast("int").alias("started"),
                 gap.cast("int").alias("returned"), F.lit(0).alias("lapsed")),
        F.struct((F.col("month") + 1).alias("month"), F.lit(0).alias("active"), F.lit(0).alias("started"),
                 F.lit(0).alias("returned"), ended.cast("int").alias("lapsed")))).alias("c")).select("c.*")
    names = ("active", "started", "returned", "lapsed")
    sums = changes.groupBy("month").agg(*[F.sum(c).alias(c) for c in names])
    months = invoices.sparkSession.range(number_of(first), number_of(last) + 1).select(F.col("id").cast("int").alias("month"))
    return months.join(sums, "month", "left").select(
        month_text(F.col("month")).alias("month"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in names])


def intake_collections(students: DataFrame, payments: DataFrame) -> DataFrame:
    """What each month's intake has paid, by calendar months since joining.

    One row per institute, intake (month of joining) and ``month_no`` with a payment; payments dated before
    the join month count in month 0. ``billed`` covers the whole intake, students who never paid included.
    ``share_collected`` is NULL where nothing was billed.
    """
    s = students.where(F.col("date_of_join").isNotNull()).select(
        "tenant", key("enroll_no").alias("key"), month_number(F.col("date_of_join")).alias("intake"), "total_fees")
    billed = s.groupBy("tenant", "intake").agg(F.coalesce(F.sum("total_fees"), F.lit(0)).cast(SUM).alias("billed"))
    paid = payments.groupBy("tenant", key("enroll_no").alias("key"), month_number(F.col("payment_date")).alias("month")).agg(
        F.sum("fee_amount").alias("paid"))
    age = F.greatest(F.col("month") - F.col("intake"), F.lit(0))
    by_age = s.join(paid, ["tenant", "key"]).groupBy("tenant", "intake", age.alias("month_no")).agg(F.sum("paid").cast(SUM).alias("collected"))
    to_date = F.sum("collected").over(Window.partitionBy("tenant", "intake").orderBy("month_no")).cast(SUM)
    out = by_age.withColumn("collected_to_date", to_date).join(billed, ["tenant", "intake"])
    share = F.when(F.col("billed") != 0, F.col("collected_to_date").cast("double") / F.col("billed").cast("double"))
    return out.select(
        "tenant", month_text(F.col("intake")).alias("intake"), F.col("month_no").cast("int").alias("month_no"), "billed", "collected",
        "collected_to_date", share.alias("share_collected"))


def course_capacity(tenants: DataFrame, settings: DataFrame, students: DataFrame) -> DataFrame:
    """Enrolments per registered institute, course and month beside the institute's student limit.

    ``course_students`` and ``institute_students`` count who joined by the end of the month; students without join
    date count from the start. ``over_limit`` is NULL for institutes without a limit.
    """
    month = month_key("date_of_join")
    joined = students.groupBy("tenant", course_label("course").alias("course"), month.alias("month")).agg(F.count(F.lit(1)).alias("enrollments"))
    # The NULL month sorts first, so every running total starts with it.
    by_course = Window.partitionBy("tenant", "course").orderBy(F.col("month").asc_nulls_first())
    courses = joined.withColumn("course_students", F.sum("enrollments").over(by_course)).where(F.col("month").isNotNull())
    by_tenant = Window.partitionBy("tenant").orderBy(F.col("month").asc_nulls_first())
    institutes = joined.groupBy("tenant", "month").agg(F.sum("enrollments").alias("n")).select(
        "tenant", "month", F.sum("n").over(by_tenant).alias("institute_students"))
    limits = tenants.select("tenant", F.col("db_user").alias("user")).join(
        settings.select("tenant", "user", "max_students"), ["tenant", "user"], "left").groupBy("tenant").agg(
        F.min("max_students").alias("student_limit"))
    return courses.join(institutes, ["tenant", "month"]).join(limits, "tenant").select(
        "tenant", "course", "month", "enrollments", "course_students", "institute_students", "student_limit",
        (F.col("institute_students") > F.col("student_limit")).alias("over_limit"))


def collection_forecast(
    tenants: DataFrame, students: DataFrame, payments: DataFrame, start: date = date(2026, 7, 1), past: int = 12, ahead: int = 6,
) -> DataFrame:
    """Balances due per institute and month, and what is expected to be collected of them.

    ``balance_due`` is what students who joined before the month owed at its start. Of it, ``collected`` came in
    during the month; overpayment doesn't count. From ``start`` on, each month's balance is the one before less what was
    expected. ``collection_rate`` is the share collected over the ``past`` months before ``start``.
    """
    now = start.year * 12 + start.month - 1
    first = now - past
    s = students.select(
        "tenant", "id", key("enroll_no").alias("key"), F.coalesce("total_fees", F.lit(0)).cast(SUM).alias("total"),
        # A student first owes at the start of the month after joining.
        F.greatest(F.coalesce(month_number(F.col("date_of_join")) + 1, F.lit(first)), F.lit(first)).alias("entry")).where(F.col("entry") <= now)
    monthly = payments.where(F.col("payment_date") < ts_literal(start)).groupBy(
        "tenant", key("enroll_no").alias("key"), month_number(F.col("payment_date")).alias("month")).agg(F.sum("fee_amount").alias("paid"))
    # One row for each student and month with a payment, and one for students without any.
    rows = s.join(monthly, ["tenant", "key"], "left")
    order = Window.partitionBy("tenant", "key", "id").orderBy("month")
    paid = F.coalesce(F.sum("paid").over(order), F.lit(0))
    zero = F.lit(0).cast(SUM)
    rows = rows.withColumns({"after": F.greatest(F.col("total") - paid, zero), "before": F.greatest(
        F.col("total") - paid + F.coalesce("paid", F.lit(0)), zero), "next": F.lead("month").over(order),
        "first_row": F.row_number().over(order) == 1})
    late = F.coalesce(F.col("month") >= F.col("entry"), F.lit(False))
    # What a student owes on entry stands after the last payment before it, or before the first payment.
    last_before = ~late & F.coalesce(F.col("next") >= F.col("entry"), F.lit(True))
    entered = F.when(last_before, F.col("after")).when(F.col("first_row") & late, F.col("before")).otherwise(zero)
    changes = rows.select("tenant", F.explode(F.array(
        F.struct(F.col("entry").alias("month"), entered.alias("entered"), zero.alias("collected")),
        F.struct(F.when(late, F.col("month")).alias("month"), zero.alias("entered"), (F.col("before") - F.col("after")).alias("collected")),
    )).alias("c")).select("tenant", "c.*").where(F.col("month").isNotNull()).groupBy("tenant", "month").agg(
        F.sum("entered").alias("entered"), F.sum("collected").alias("collected"))
    axis = tenants.select("tenant").distinct().withColumn("month", F.explode(F.sequence(F.lit(first), F.lit(now + ahead - 1))))
    by_month = Window.partitionBy("tenant").orderBy("month")
    whole = Window.partitionBy("tenant")
    past_month = F.col("month") < now
    out = axis.join(changes, ["tenant", "month"], "left").fillna(0, ["entered", "collected"])
    out = out.withColumn("due", (F.sum("entered").over(by_month) - F.sum("collected").over(by_month) + F.col("collected")).cast("double"))
    due, got = (F.sum(F.when(past_month, F.col(c).cast("double"))).over(whole) for c in ("due", "collected"))
    out = out.withColumn("collection_rate", F.when(due > 0, got / due).otherwise(F.lit(0.0)))
    left = F.pow(1 - F.col("collection_rate"), F.greatest(F.col("month") - now, F.lit(0)))
    out = out.withColumn("balance_due", F.col("due") * left)
    return out.select(
        "tenant", month_text(F.col("month")).alias("month"), "balance_due", F.when(past_month, F.col("collected").cast(SUM)).alias("collected"),
        "collection_rate", (F.col("balance_due") * F.col("collection_rate")).alias("expected"))
