"""Chance that an open enquiry turns into an admission.

Labels come from past enquiries: 'Joined' (any case, surrounding spaces
ignored) is a positive; a closing status such as 'Not Interested' is a negative.
Open enquiries teach nothing, since they are the ones to score. The model is Spark
ML's logistic regression on hashed form fields and the words of the free-text reason
(hashing needs no vocabulary on the driver), trained and applied on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewise.functions.periods import ts_literal
from feewise.functions.ranking import position_within
from feewise.functions.text import strip

# Statuses of enquiries still being worked on (compared upper-cased and stripped).
OPEN_STATUSES = ("PENDING", "FOLLOW UP", "CALL BACK", "VISITED CENTRE")
JOINED = "JOINED"
# Values the enquiry form offers for the reason field; other text is free text.
FORM_REASONS = (
    "NONE", "FOR A JOB", "FOR ADDITIONAL QUALIFICATION", "FOR GAINING KNOWLEDGE",
    "SPONSORED BY COMPANY",
)
CATEGORICAL = (
    "tenant", "course", "source_info", "joining_plan", "employment_status", "qualification",
    "sex", "reason_kind", "has_second_mobile",
)


def _norm(col: str) -> Column:
    return F.coalesce(F.upper(strip(col)), F.lit("NULL"))


def status_class(col: str = "status") -> Column:
    """'joined', 'open' or 'closed' from the stored status (NULL is open)."""
    s = F.upper(strip(col))
    return (
        F.when(s == JOINED, F.lit("joined"))
        .when(s.isNull() | s.isin(*OPEN_STATUSES), F.lit("open"))
        .otherwise(F.lit("closed"))
    )


def enquiry_features(enquiries: DataFrame) -> DataFrame:
    """Normalised categorical fields the model reads."""
    reason = _norm("reason")
    return enquiries.withColumns({
        "course": _norm("course_interested"),
        "source_info": _norm("source_info"),
        "joining_plan": _norm("joining_plan"),
        "employment_status": _norm("employment_status"),
        "qualification": _norm("qualification"),
        "sex": _norm("sex"),
        "reason_kind": F.when(reason.isin(*FORM_REASONS), reason).otherwise(F.lit("FREE TEXT")),
        "reason_words": F.split(reason, r"[^\p{L}\p{N}]+"),
        "has_second_mobile": F.when(_norm("mobile_number2").isin("NONE", "NULL", ""), F.lit("no")).otherwise(F.lit("yes")),
        "status_class": status_class(),
    })


def labelled(enquiries: DataFrame, as_of: datetime) -> DataFrame:
    """Enquiries created before ``as_of`` whose outcome is known: ``label`` 1 (joined) or 0 (closed)."""
    label = F.when(F.col("status_class") == "joined", F.lit(1.0)).when(F.col("status_class") == "closed", F.lit(0.0))
    return enquiry_features(enquiries.where(F.col("created_at") < ts_literal(as_of))).withColumn("label", label).where(
        F.col("label").isNotNull())


def join_model(num_features: int = 1 << 12, reg: float = 0.2) -> Pipeline:
    """Feature hashing of the form fields and of the reason's words, then logistic regression."""
    fields = FeatureHasher(inputCols=list(CATEGORICAL), outputCol="field_features", numFeatures=num_features,
                           categoricalCols=list(CATEGORICAL))
    words = HashingTF(inputCol="reason_words", outputCol="word_features", numFeatures=num_features, binary=True)
    both = VectorAssembler(inputCols=["field_features", "word_features"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg)
    return Pipeline(stages=[fields, words, both, lr])


@dataclass
class Propensity:
    model: PipelineModel
    scores: DataFrame


def score(model: PipelineModel, enquiries: DataFrame) -> DataFrame:
    """``join_probability`` for each of ``enquiries``."""
    out = model.transform(enquiry_features(enquiries))
    return out.withColumn("join_probability", vector_to_array("probability")[1])


def enquiry_join_propensity(enquiries: DataFrame, as_of: datetime) -> Propensity:
    """Train on past enquiries and score the open ones.

    ``position`` orders each institute's open enquiries for follow-up: most likely
    to join first, ties by id.
    """
    model = join_model().fit(labelled(enquiries, as_of))
    open_ = enquiries.where(status_class() == "open")
    scored = score(model, open_).select(
        "tenant", "id", "course_interested", "status", "created_at", "join_probability"
    )
    ranked = position_within(scored, ["tenant"], [F.col("join_probability").desc(), F.col("id").asc()])
    ranked = ranked.withColumn("position", F.col("position").cast("int"))
    return Propensity(model, ranked)
