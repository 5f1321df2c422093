"""Students meant by requests whose enrolment number has a typing slip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewise.functions.text import key, strip
from feewise.operators.cleaning import distinct_requests, student_keys
from feewise.plans.publish import settled


def compact(number: Column) -> Column:
    """An enrolment number upper-cased and without any white space."""
    return F.upper(F.regexp_replace(number, r"(?U)\s+", ""))


def shortened(rows: DataFrame, number: str) -> DataFrame:
    """Every row with its number whole (``at`` 0), and once for each character left out, with the ``rest``."""
    text, at = F.col(number), F.col("at")
    return rows.withColumn("at", F.explode(F.sequence(F.lit(0), F.length(text)))).withColumns({
        "dropped": F.when(at > 0, F.substring(text, at, F.lit(1))).otherwise(""),
        "rest": F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text)))})


def unknown_requests(payment_requests: DataFrame, student_requests: DataFrame, students: DataFrame) -> DataFrame:
    """Distinct payments, edits and deletions that name no student, with the number as ``compact`` writes it."""
    payments = distinct_requests(payment_requests).select(
        "tenant", F.lit("payment").alias("log"), "seq", "enroll_no", key("enroll_no").alias("key"))
    changes = distinct_requests(student_requests.where(F.col("action").isin("amend", "delete"))).select(
        "tenant", F.lit("student").alias("log"), "seq", "enroll_no", key(strip("enroll_no")).alias("key"))
    # Both sides are shuffled: the keys of all students fit into no broadcast once there are many.
    return payments.union(changes).join(student_keys(students).hint("merge"), ["tenant", "key"], "left_anti").select(
        "tenant", "log", "seq", compact(F.col("enroll_no")).alias("number"))


def identify_unknown_students(payment_requests: DataFrame, student_requests: DataFrame, students: DataFrame) -> DataFrame:
    """For each request that names no student, the one student whose number is nearest, at most one slip away.

    A slip is a character too many, missing or wrong, or two neighbours swapped. Two numbers that are one
    slip apart become equal when at most one character is left out of each, so an equality join
    finds every such pair, and the places of those characters tell whether it is one slip. White
    space and case don't count. Requests without a number get no suggestion.

    The shortened numbers take many times the space that Spark expects of the students table, so
    that join never broadcasts them.
    """
    unknown = settled(unknown_requests(payment_requests, student_requests, students), "unknown-requests")
    typed = unknown.where(F.col("number") != "").select("tenant", "number").distinct()
    typed = shortened(typed, "number")
    held = students.select("tenant", "id", "enroll_no", compact(F.col("enroll_no")).alias("held_number"))
    held = shortened(held, "held_number").drop("held_number").withColumnsRenamed(
        {"at": "held_at", "dropped": "held_dropped"})
    at, held_at = F.col("at"), F.col("held_at")
    swapped = (F.abs(at - held_at) == 1) & (F.col("dropped") == F.col("held_dropped"))
    one_slip = (F.least(at, held_at) == 0) | (at == held_at) | swapped
    pairs = typed.join(held.hint("merge"), ["tenant", "rest"]).where(one_slip).groupBy("tenant", "number", "id", "enroll_no").agg(
        F.min(F.when(F.greatest(at, held_at) == 0, 0).otherwise(1)).alias("changes"))
    levels = pairs.groupBy("tenant", "number", "changes").agg(
        F.count(F.lit(1)).alias("candidates"), F.max("enroll_no").alias("enroll_no"))
    nearest = levels.groupBy("tenant", "number").agg(
        F.min_by(F.struct("changes", "candidates", "enroll_no"), "changes").alias("best")).select("tenant", "number", "best.*")
    return unknown.join(nearest, ["tenant", "number"], "left").select(
        "tenant", "log", "seq", "changes", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("enroll_no")).alias("suggested_enroll_no"))
