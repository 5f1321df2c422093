"""Benchmark items of very different lengths; all texts are made up."""

import random

from feewise.llm import decontamination


def test_short_items_are_found_beside_long_ones(spark):
    rng = random.Random(8)

    def prose(n):
        return " ".join(f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(n))

    items = [prose(12) for _ in range(60)] + [prose(300) for _ in range(20)]
    docs = spark.createDataFrame([(i, f"{prose(400)} {item} {prose(400)}") for i, item in enumerate(items)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert {(i, i) for i in range(len(items))} <= found
