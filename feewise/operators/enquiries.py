"""Enquiry table changes: additions, amendments, status changes, deletions, drafts.

Requests name an enquiry by its id as text; it is stripped and read as an
integer, and an unreadable or unknown id changes nothing. When several
requests touch one enquiry, the accepted request with the highest ``seq``
decides (a ``max_by`` per enquiry, not a sequential pass).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewise.functions.text import is_empty, parse_int
from feewise.operators import cleaning
from feewise.operators.ledger import next_ids
from feewise.sources.schemas import ENQUIRIES


@dataclass
class EnquiryChange:
    """Outputs of an enquiry batch: decisions, the new table and rejected requests."""

    decisions: DataFrame
    enquiries: DataFrame
    rejected: DataFrame


def _rejected(decisions: DataFrame) -> DataFrame:
    return decisions.where(F.col("decision") == cleaning.REJECTED)


def add_enquiries(requests: DataFrame, enquiries: DataFrame) -> EnquiryChange:
    """Append accepted new-enquiry forms as 'Pending' enquiries (no de-duplication)."""
    forms = cleaning.clean_enquiries(requests, actions=("add",))
    return EnquiryChange(forms, add_enquiries_from(forms, enquiries), _rejected(forms))


def add_enquiries_from(forms: DataFrame, enquiries: DataFrame) -> DataFrame:
    """Enquiries plus the accepted rows of already cleaned new-enquiry ``forms``."""
    accepted = forms.where(F.col("decision") == cleaning.ACCEPTED)
    rows = next_ids(
        accepted.drop("reason").withColumnRenamed("reason_text", "reason").withColumns({
            "created_at": F.col("submitted_at"),
            "updated_at": F.col("submitted_at"),
            "sno": F.lit(None).cast("string"),
        }),
        enquiries,
    ).select(*ENQUIRIES.names)
    return enquiries.unionByName(rows)


def _with_enquiry(requests: DataFrame, enquiries: DataFrame, cols: list[str]) -> DataFrame:
    """Requests with the id read as an integer and the enquiry's ``cols`` (NULL when unknown)."""
    known = enquiries.select("tenant", "id", *cols, F.lit(True).alias("known"))
    return (
        requests.withColumn("id", parse_int(F.col("id_text")))
        .join(known, ["tenant", "id"], "left")
        .withColumn("known", F.coalesce(F.col("known"), F.lit(False)))
    )


def amendment_decisions(requests: DataFrame, enquiries: DataFrame) -> DataFrame:
    """Enquiry edits with their cleaned fields; first failure wins: 'unknown_enquiry', then the form checks."""
    forms = _with_enquiry(cleaning.clean_enquiries(requests, actions=("amend",)), enquiries, [])
    reason = F.when(~F.col("known"), F.lit("unknown_enquiry")).otherwise(F.col("reason"))
    return forms.withColumn("reason", reason).withColumn("decision", cleaning.decision(F.col("reason")))


def amended_enquiries(enquiries: DataFrame, decisions: DataFrame) -> DataFrame:
    """Enquiries with the 14 form fields and ``updated_at`` of their last accepted edit.

    Status and creation time never change.
    """
    fields = [c if c != "reason" else "reason_text" for c in cleaning.ENQUIRY_FIELDS]
    last = decisions.where(F.col("decision") == cleaning.ACCEPTED).groupBy("tenant", "id").agg(
        F.max_by(F.struct(*fields, "submitted_at"), "seq").alias("e")
    )
    e = enquiries.join(last, ["tenant", "id"], "left")
    hit = F.col("e").isNotNull()
    updates = {
        c: F.when(hit, F.col(f"e.{c if c != 'reason' else 'reason_text'}")).otherwise(F.col(c))
        for c in cleaning.ENQUIRY_FIELDS
    }
    updates["updated_at"] = F.when(hit, F.col("e.submitted_at")).otherwise(F.col("updated_at"))
    return e.withColumns(updates).select(*ENQUIRIES.names)


def amend_enquiries(requests: DataFrame, enquiries: DataFrame) -> EnquiryChange:
    """Apply enquiry edits; see :func:`amendment_decisions` and :func:`amended_enquiries`."""
    decisions = amendment_decisions(requests, enquiries)
    return EnquiryChange(decisions, amended_enquiries(enquiries, decisions), _rejected(decisions))


def set_enquiry_status(requests: DataFrame, enquiries: DataFrame) -> DataFrame:
    """Enquiries with the status of their latest non-empty status request (any text counts)."""
    r = cleaning.distinct_requests(requests.where(F.col("action") == "status"))
    latest = (
        r.where(~is_empty("status"))
        .withColumn("id", parse_int(F.col("id")))
        .where(F.col("id").isNotNull())
        .groupBy("tenant", "id")
        .agg(F.max_by(F.struct("status", "submitted_at"), "seq").alias("s"))
    )
    e = enquiries.join(latest, ["tenant", "id"], "left")
    hit = F.col("s").isNotNull()
    return e.withColumns({
        "status": F.when(hit, F.col("s.status")).otherwise(F.col("status")),
        "updated_at": F.when(hit, F.col("s.submitted_at")).otherwise(F.col("updated_at")),
    }).select(*ENQUIRIES.names)


def delete_enquiries(requests: DataFrame, enquiries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(remaining, removed) enquiries for the ids named by delete requests."""
    keys = (
        requests.where(F.col("action") == "delete")
        .select("tenant", parse_int(F.col("id")).alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    return (
        enquiries.join(keys, ["tenant", "id"], "left_anti"),
        enquiries.join(keys, ["tenant", "id"], "left_semi"),
    )


DRAFT_COPIED = {
    "name": "name", "father_name": "father_name", "course_interested": "course", "sex": "sex",
    "address": "address1", "pin_code": "pincode", "qualification": "qualification",
}


def draft_admissions(requests: DataFrame, enquiries: DataFrame, as_of: datetime) -> DataFrame:
    """Admission drafts from enquiries; unknown and 'Joined' enquiries are rejected.

    Drafts copy the enquiry's details ('NONE' included), join on ``as_of``'s date
    and carry an enrolment number 'ENR-' + 16 hex digits of a hash of tenant and
    id, stable across runs. Mobiles and scheme are left for the admission form.
    """
    r = cleaning.distinct_requests(requests.where(F.col("action") == "draft")).select(
        "tenant", "seq", F.col("id").alias("id_text")
    )
    r = _with_enquiry(r, enquiries.withColumnRenamed("status", "enquiry_status"),
                      [*DRAFT_COPIED, "enquiry_status"])
    reason = cleaning.first_failure([
        (~F.col("known"), "unknown_enquiry"),
        (F.coalesce(F.col("enquiry_status") == F.lit("Joined"), F.lit(False)), "already_joined"),
    ])
    r = r.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    number = F.concat(
        F.lit("ENR-"),
        F.upper(F.substring(F.sha2(F.concat_ws("|", F.col("tenant"), F.col("id").cast("string")), 256), 1, 16)),
    )
    return r.select(
        "tenant", "seq", "id", cleaning.decision(F.col("reason")).alias("decision"), "reason",
        F.when(ok, number).alias("enroll_no"),
        *[F.when(ok, F.col(src)).alias(dst) for src, dst in DRAFT_COPIED.items()],
        F.when(ok, F.lit(as_of.date())).alias("date_of_join"),
        F.lit(None).cast("string").alias("mobile_number1"),
        F.lit(None).cast("string").alias("mobile_number2"),
        F.lit(None).cast("string").alias("scheme"),
    )
