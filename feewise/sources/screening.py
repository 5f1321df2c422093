"""Rows that a database with the platform's table definitions would refuse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feewise.functions.text import key
from feewise.sources.schemas import SCHEMAS

SCREENED_TABLES = ("students", "settings", "enquiries", "invoices", "payments")
# Most characters that the text columns of the table definitions hold; all others hold DEFAULT_LENGTH.
COLUMN_LENGTHS = {
    10: ("sex",),
    20: ("mobile_number1", "mobile_number2", "pincode", "pin_code", "phone", "status", "payment_status", "plan_type"),
    50: ("enroll_no", "bill_number", "sno", "user", "invoice_number", "membership_plan"),
    255: ("address", "address1", "address2", "logo_path"),
}
DEFAULT_LENGTH = 100
UNLIMITED = ("tenant", "reason", "source_info")
# Columns that tell a tenant's rows apart, whatever their case.
UNIQUE = {"students": "enroll_no", "settings": "user"}


def length_limits(table: str) -> dict[str, int]:
    """Text columns of ``table`` with the most characters each may hold."""
    known = {c: n for n, columns in COLUMN_LENGTHS.items() for c in columns}
    return {f.name: known.get(f.name, DEFAULT_LENGTH) for f in SCHEMAS[table]
            if isinstance(f.dataType, T.StringType) and f.name not in UNLIMITED}


def with_too_long(df: DataFrame, table: str) -> DataFrame:
    """``df`` with ``too_long``: the columns, in ascending order, whose text is too long."""
    checks = [F.when(F.length(c) > n, F.lit(c)) for c, n in sorted(length_limits(table).items())]
    return df.withColumn("too_long", F.array_compact(F.array(*checks)))


def refused_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row for each row of :data:`SCREENED_TABLES` that breaks a rule, with the first broken one.

    ``too_long``: a text has more characters than its column holds. ``duplicate``: a row of the tenant
    with a lower id, itself not too long, has the same enrolment number or user. ``no_student``: a
    payment names no student that would be stored. NULLs break no rule.
    """
    found = []
    fits = F.size("too_long") == 0
    for table in SCREENED_TABLES:
        rows = with_too_long(tables[table], table)
        column = UNIQUE.get(table, "enroll_no")
        broken = F.lit(None).cast("string")
        if table in UNIQUE:
            first = rows.where(fits).groupBy("tenant", key(column).alias("key")).agg(F.min("id").alias("first_id"))
            rows = rows.withColumn("key", key(column)).join(first, ["tenant", "key"], "left")
            broken = F.when(F.col("id") > F.col("first_id"), "duplicate")
        if table == "payments":
            # Of students that share a number one is stored, so duplicates need no check here.
            stored = with_too_long(tables["students"], "students").where(fits).select(
                "tenant", key("enroll_no").alias("key"), F.lit(True).alias("stored")).distinct()
            rows = rows.withColumn("key", key("enroll_no")).join(stored, ["tenant", "key"], "left")
            broken = F.when(F.col("stored").isNull() & F.col("key").isNotNull(), "no_student")
        issue = F.when(~fits, "too_long").otherwise(broken)
        found.append(rows.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
            F.lit(table).alias("source_table"), "tenant", "id", "issue",
            F.when(fits, F.array(F.lit(column))).otherwise(F.col("too_long")).alias("fields")))
    return reduce(DataFrame.union, found)


def split_refused(tables: Mapping[str, DataFrame], refused: DataFrame) -> dict[str, DataFrame]:
    """Each screened table without its refused rows, and those rows with their issue as ``<table>_refused``."""
    out = {}
    for table in SCREENED_TABLES:
        issues = refused.where(F.col("source_table") == table).select("tenant", "id", "issue", "fields")
        out[table] = tables[table].join(issues, ["tenant", "id"], "left_anti").select(*tables[table].columns)
        out[f"{table}_refused"] = tables[table].join(issues, ["tenant", "id"]).select(*tables[table].columns, "issue", "fields")
    return out
