"""Delimited-text exports with the application's column headers.

Files are written by the executors, one folder per institute
(``tenant=<name>/``). The CSV dialect quotes any value holding the delimiter, a
quote or a line break and doubles embedded quotes, writes NULL as empty text and
keeps surrounding white space, so every value reads back unchanged with
:func:`read_export`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feewise.functions.periods import DateWindow, in_whole_days

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\r\n",
    "encoding": "UTF-8",
}
READ_OPTIONS = {**{k: v for k, v in CSV_OPTIONS.items() if k != "lineSep"}, "multiLine": "true"}

STUDENT_HEADERS = {
    "name": "Name", "mobile_number1": "Mobile Number 1", "mobile_number2": "Mobile Number 2",
    "course": "Course", "created_date": "Created Date",
}
ENQUIRY_HEADERS = {
    "name": "Name", "father_name": "Father Name", "mobile_number1": "Mobile Number 1",
    "mobile_number2": "Mobile Number 2", "course_interested": "Course Interested",
    "created_date": "Created Date",
}
COURSE_REPORT_HEADERS = {
    "course": "Course", "total_students": "Total Students", "billed": "Total Fees (₹)",
    "revenue_pct": "Percentage of Total Revenue (%)",
}


# About as many rows go into a file; an institute with fewer gets a single file.
ROWS_PER_FILE = 100_000


def write_csv(df: DataFrame, path: str, headers: dict[str, str], one_file_per_tenant: bool = False,
              replace: bool = False) -> None:
    """Write ``df``'s ``headers`` columns as CSV under ``path``, a folder per tenant.

    Without ``replace`` the folder must not exist; with it, Spark replaces the
    folder's contents as a whole, institutes that are no longer exported included.
    """
    out = df.select("tenant", *[F.col(c).cast("string").alias(h) for c, h in headers.items()])
    split = []
    if not one_file_per_tenant:
        # Only large institutes are split, so this table stays short.
        large = df.groupBy("tenant").agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_FILE).alias("__files")).where("__files > 1")
        out = out.join(F.broadcast(large), "tenant", "left")
        split = [F.pmod(F.xxhash64(*[F.col(f"`{h}`") for h in headers.values()]), F.coalesce("__files", F.lit(1)))]
    # Creating files takes longer than filling them. With a fixed number Spark doesn't merge small partitions into few tasks.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = out.repartition(tasks, "tenant", *split).drop("__files")
    out.write.mode("overwrite" if replace else "errorifexists").option(
        "partitionOverwriteMode", "static").options(**CSV_OPTIONS).partitionBy("tenant").csv(path)


def read_export(spark: SparkSession, path: str, headers: dict[str, str]) -> DataFrame:
    """Read an export back as text columns (plus ``tenant`` from the folder names)."""
    schema = T.StructType([T.StructField(h, T.StringType(), True) for h in headers.values()])
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def _blank(col: str):
    return F.coalesce(F.col(col), F.lit(""))


def students_export(students: DataFrame, course: str | None = None, sex: str | None = None) -> DataFrame:
    """Rows of the student export: optional course and sex filters (compared upper-cased)."""
    s = students
    if course is not None:
        s = s.where(F.upper("course") == F.lit(course.upper()))
    if sex is not None:
        s = s.where(F.upper("sex") == F.lit(sex.upper()))
    return s.select(
        "tenant", "id",
        *[_blank(c).alias(c) for c in ("name", "mobile_number1", "mobile_number2", "course")],
        F.coalesce(F.date_format("created_at", "yyyy-MM-dd"), F.lit("")).alias("created_date"),
    )


def enquiries_export(
    enquiries: DataFrame, course: str | None = None, date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Rows of the enquiry export; each date bound is optional and covers its whole day."""
    e = enquiries
    if course is not None:
        e = e.where(F.upper("course_interested") == F.lit(course.upper()))
    if date_from is not None:
        e = e.where(in_whole_days("created_at", DateWindow(date_from, date(9999, 12, 30))))
    if date_to is not None:
        e = e.where(in_whole_days("created_at", DateWindow(date(1, 1, 1), date_to)))
    return e.select(
        "tenant", "id",
        *[_blank(c).alias(c) for c in ("name", "father_name", "mobile_number1", "mobile_number2",
                                       "course_interested")],
        F.coalesce(F.date_format("created_at", "yyyy-MM-dd"), F.lit("")).alias("created_date"),
    )


def export_students(students: DataFrame, path: str, course: str | None = None,
                    sex: str | None = None, replace: bool = False) -> DataFrame:
    """Write the student export under ``path`` and return its rows."""
    rows = students_export(students, course, sex)
    write_csv(rows, path, STUDENT_HEADERS, replace=replace)
    return rows


def export_enquiries(enquiries: DataFrame, path: str, course: str | None = None,
                     date_from: date | None = None, date_to: date | None = None,
                     replace: bool = False) -> DataFrame:
    """Write the enquiry export under ``path`` and return its rows."""
    rows = enquiries_export(enquiries, course, date_from, date_to)
    write_csv(rows, path, ENQUIRY_HEADERS, replace=replace)
    return rows


def export_course_report(report: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write a course report (``course, total_students, billed, revenue_pct``) as one file per tenant.

    Money is written as plain two-decimal text without grouping separators.
    """
    write_csv(report, path, COURSE_REPORT_HEADERS, one_file_per_tenant=True, replace=replace)
    return report
