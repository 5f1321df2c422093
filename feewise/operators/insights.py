"""Follow-up reports for the front desk: enquiry conversion, fee defaulters, repeat enquiries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewise.functions.dates import whole_days_between
from feewise.functions.periods import DateWindow, in_whole_days, ts_literal
from feewise.functions.text import key, strip
from feewise.operators.reports import SUM


def interest_label(col: str = "course_interested"):
    """Report label of an enquiry's course: 'Unknown' for NULL, blank or 'NONE', else upper-cased."""
    s = F.upper(strip(col))
    return F.when(s.isNull() | (s == "") | (s == "NONE"), F.lit("Unknown")).otherwise(s)


def enquiry_conversion(enquiries: DataFrame, window: DateWindow | None) -> DataFrame:
    """Per institute and interested course: enquiries created in the window, how many
    joined (status 'Joined' in any case, spaces ignored) and the share that joined."""
    e = enquiries if window is None else enquiries.where(in_whole_days("created_at", window))
    joined = F.upper(strip("status")) == "JOINED"
    out = e.groupBy("tenant", interest_label().alias("course")).agg(
        F.count(F.lit(1)).alias("enquiries"), F.count_if(joined).alias("joined")
    )
    return out.withColumn("conversion_rate", F.col("joined") / F.col("enquiries"))


def fee_defaulters(students: DataFrame, payments: DataFrame, as_of: datetime, quiet_days: int = 30) -> DataFrame:
    """Students who still owe (balance > 0) and have paid nothing in the ``quiet_days``
    before ``as_of`` (or never): their balance, last payment and days since it."""
    last = payments.where(F.col("payment_date") <= ts_literal(as_of)).groupBy(
        "tenant", key("enroll_no").alias("key")
    ).agg(F.max("payment_date").alias("last_payment_date"), F.sum("fee_amount").cast(SUM).alias("paid_to_date"))
    s = students.where(F.col("balance_fees") > 0).withColumn("key", key("enroll_no"))
    j = s.join(last, ["tenant", "key"], "left")
    cutoff = ts_literal(as_of - timedelta(days=quiet_days))
    quiet = F.col("last_payment_date").isNull() | (F.col("last_payment_date") < cutoff)
    return j.where(quiet).select(
        "tenant", "id", "enroll_no", "name", "course", "balance_fees", "last_payment_date",
        whole_days_between(ts_literal(as_of), F.col("last_payment_date")).alias("days_since_payment"),
    )


# Entries in the mobile field that say there is no number.
PLACEHOLDER_MOBILES = ("", "NONE", "0000000000")


def repeat_enquiries(enquiries: DataFrame) -> DataFrame:
    """Enquiries by a person who enquired more than once at the same institute.

    A person is the upper-cased, stripped name with the stripped first mobile; numbers that
    stand for none are nobody's. One
    row per enquiry of such a person, with the number of their enquiries and the
    id of their first one; groups are counted, never gathered into lists.
    """
    e = enquiries.withColumns({
        "person_name": F.upper(strip("name")), "person_mobile": strip("mobile_number1"),
    }).where(F.col("person_name").isNotNull() & ~F.upper("person_mobile").isin(*PLACEHOLDER_MOBILES))
    groups = e.groupBy("tenant", "person_name", "person_mobile").agg(
        F.count(F.lit(1)).alias("enquiries"),
        F.min_by("id", F.struct("created_at", "id")).alias("first_id"),
    ).where(F.col("enquiries") > 1)
    return e.join(groups, ["tenant", "person_name", "person_mobile"], "inner").select(
        "tenant", "id", "person_name", "person_mobile", "created_at", "enquiries", "first_id",
        (F.col("id") == F.col("first_id")).alias("is_first"),
    )
