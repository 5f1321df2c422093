"""Null ids, repeated ids and ids beyond the exact range of doubles.

Texts, credentials and benchmark items are made up for the tests.
"""

import random

from feewise.llm import credentials, decontamination, licences, substrings

BIG = 2 ** 60 + 1
RNG = random.Random(4)
PASSAGE = " ".join(f"word{RNG.randint(0, 9999)}" for _ in range(40))


def documents(spark, texts):
    return spark.createDataFrame(list(zip([None, None, BIG, 7, 7], texts, strict=True)), "doc_id long, text string").repartition(2)


def test_repeated_text_goes_whatever_the_ids(spark):
    docs = documents(spark, [PASSAGE + " a", PASSAGE + " b", PASSAGE + " c", "short", PASSAGE])
    out = [(r.doc_id, r.n_bytes, len(r.removed)) for r in substrings.without_repeats(docs).collect()]
    n = len(PASSAGE)
    # The text of document 7 comes first and stays whole.
    assert sorted(out, key=str) == sorted([(7, 5, 0), (7, n, 0), (BIG, n + 2, 1), (None, n + 2, 1), (None, n + 2, 1)], key=str)


def test_leaks_and_their_removal_keep_ids(spark):
    docs = documents(spark, [f"x {PASSAGE}", "clean text", f"{PASSAGE} y", "clean too", PASSAGE])
    items = spark.createDataFrame([(BIG + 1, PASSAGE)], "item_id long, text string")
    found = decontamination.find_leaks(docs, items).collect()
    assert sorted(((r.doc_id, r.item_id) for r in found), key=str) == sorted([(None, BIG + 1), (BIG, BIG + 1), (7, BIG + 1)], key=str)
    left = decontamination.without_leaks(docs, items).collect()
    assert sorted(map(tuple, left), key=str) == sorted([(None, "clean text"), (7, "clean too")], key=str)


def test_licence_notices_keep_ids(spark):
    notice = "Released under the MIT License."
    docs = documents(spark, [notice, "no notice here", notice, notice, ""])
    found = [r.doc_id for r in licences.find_licences(docs, licences.train(docs)).collect()]
    assert sorted(found, key=str) == sorted([None, BIG, 7], key=str)


def test_long_logins_in_addresses_are_masked(spark):
    # A made-up password of 100 characters.
    docs = documents(spark, [f"see ftp://anna:{'x7' * 50}@host.example/a", "", "a", "b", None])
    assert not any("x7x7" in (r.text or "") for r in credentials.redact_credentials(docs).collect())
