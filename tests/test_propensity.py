"""The join-propensity model learns a planted signal and is no worse than the base rate.

Names, mobiles, e-mails, usernames and payment ids in the rows built here are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from feewise.operators import propensity
from feewise.plans import jobs
from feewise.sources.schemas import ENQUIRIES

AS_OF = dt.datetime(2026, 6, 30, 12, 0, 0)


def _auc(pairs: list[tuple[float, float]]) -> float:
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_model_finds_a_planted_signal_on_held_out_rows(spark):
    # Made-up enquiries: the source strongly predicts joining.
    rnd = random.Random(7)
    rows = []
    old = AS_OF - dt.timedelta(days=400)
    for i in range(1, 2001):
        source = rnd.choice(["OLD STUDENTS", "BANNER", "POSTERS", "NEWSPAPER"])
        p = 0.85 if source == "OLD STUDENTS" else 0.1
        joined = rnd.random() < p
        d = {f: None for f in ENQUIRIES.names}
        d.update(tenant="t", id=i, name="N", course_interested="PY", source_info=source,
                 status="Joined" if joined else "Not Interested", created_at=old)
        rows.append(d)
    data = spark.createDataFrame(rows, ENQUIRIES)
    train = propensity.labelled(data.where(F.col("id") % 4 != 0), AS_OF)
    model = propensity.join_model().fit(train)
    held = propensity.score(model, data.where(F.col("id") % 4 == 0))
    pairs = [(r.join_probability, 1.0 if r.status == "Joined" else 0.0)
             for r in held.select("join_probability", "status").collect()]
    # The best possible AUC for this signal is about 0.84.
    assert _auc(pairs) > 0.8


def test_real_tables_score_every_open_enquiry_no_worse_than_base_rate(spark, sf001):
    scores = jobs.enquiry_join_propensity_job(spark, sf001)
    enquiries = spark.read.parquet(f"{sf001}/enquiries.parquet")
    open_count = enquiries.where(propensity.status_class() == "open").count()
    assert scores.count() == open_count
    assert scores.where((F.col("join_probability") < 0) | (F.col("join_probability") > 1)).count() == 0
    data = enquiries.withColumn("h", F.abs(F.hash("tenant", "id")) % 5)
    train = propensity.labelled(data.where(F.col("h") != 0), AS_OF)
    held = propensity.labelled(data.where(F.col("h") == 0), AS_OF)
    model = propensity.join_model().fit(train)
    base = train.agg(F.avg("label")).first()[0]
    rows = propensity.score(model, held).select("join_probability", "label").collect()

    def loss(p, y):
        p = min(max(p, 1e-9), 1 - 1e-9)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model_loss = sum(loss(r.join_probability, r.label) for r in rows) / len(rows)
    base_loss = sum(loss(base, r.label) for r in rows) / len(rows)
    assert model_loss <= base_loss * 1.02


def test_follow_up_positions_run_by_probability(spark, sf001):
    rows = jobs.enquiry_join_propensity_job(spark, sf001).collect()
    by_tenant: dict[str, list] = {}
    for r in rows:
        by_tenant.setdefault(r.tenant, []).append(r)
    for group in by_tenant.values():
        group.sort(key=lambda r: r.position)
        assert [r.position for r in group] == list(range(1, len(group) + 1))
        probs = [r.join_probability for r in group]
        assert probs == sorted(probs, reverse=True)
