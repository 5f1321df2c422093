"""Stages of the corpus pipeline on made-up texts."""

import random

import corpus_pipeline


def test_near_duplicates_leave_one_row_of_each_group(spark):
    rng = random.Random(3)
    a, b, c, d = (" ".join(f"word{rng.randint(0, 999)}" for _ in range(60)) for _ in range(4))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, c), (8, c), (None, c), (7, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, a), (None, b), (7, c), (7, d)], key=str)
