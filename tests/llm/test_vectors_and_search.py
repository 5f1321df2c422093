"""Vector search, whitening and ranked lexical search against brute-force versions on small tables."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from feewise.llm import lexical_search, metric_search, whitening

NAN, BIG_ID = float("nan"), 2 ** 53 + 1
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def clustered(seed: int, n: int, width: int = 6) -> list[list[float]]:
    """Vectors around a few centres, a third of them equal."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, width))
    rows = centres[rng.integers(0, 5, n)] + rng.normal(size=(n, width)) * 0.05
    rows[::3] = rows[0]
    return rows.tolist()


def embeddings(spark, vectors):
    """Rows with ties, a repeated row, unusable vectors, a null id, one above 2^53 and columns named like the operators' own."""
    rows = [(i * 10, v, 1, "x") for i, v in enumerate(vectors)]
    odd = [(50, None, 1, "x"), (51, [1.0, None], 1, "x"), (52, [NAN], 1, "x"), (53, [float("inf")], 1, "x"), (None, vectors[1], 1, "x"),
           (BIG_ID, vectors[1], 1, "x"), (61, vectors[2][:3], 1, "x"), (62, [], 1, "x"), rows[1]]
    return spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, cell int, x string").repartition(3)


def whole(vector, scale: int) -> list[int] | None:
    if vector is None or any(c is None or not math.isfinite(c) for c in vector):
        return None
    return [math.floor(scale * c) for c in vector]


@pytest.mark.parametrize("rules", [metric_search.TreeRules(), metric_search.TreeRules(tree_rows=20, cells=4)])
def test_largest_products_equal_a_full_scan(spark, rules):
    df = embeddings(spark, clustered(1, 300))
    rows = [(r.vec_id, x) for r in df.collect() if (x := whole(r.embedding, 256)) is not None and r.vec_id is not None]
    want = []
    for q, a in {i: a for i, a in rows if i % 50 == 0 or i == BIG_ID}.items():
        scores = sorted((-sum(p * r for p, r in zip(a, b, strict=False)), i) for i, b in rows if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    asked = df.where(f"vec_id % 50 = 0 or vec_id = {BIG_ID}")
    assert sorted(map(tuple, metric_search.largest_products(df, asked, rules=rules).collect())) == sorted(want)


def test_products_too_large_for_doubles_stay_exact(spark):
    rows = spark.createDataFrame([(1, [3e7, 1.0]), (2, [3e7, 2.0]), (3, [3e7, 3.0]), (4, [-3e7, 0.0])], "vec_id long, embedding array<double>")
    got = metric_search.largest_products(rows, rows.where("vec_id = 1"), scale=1).collect()
    assert [(r.id, r.score) for r in got] == [(3, 9 * 10 ** 14 + 3), (2, 9 * 10 ** 14 + 2), (4, -9 * 10 ** 14)]


def test_fewer_vectors_than_asked_for_and_none(spark):
    rows = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in metric_search.largest_products(rows, rows, scale=1).orderBy("query_id").collect()] == [(1, 1, 2, 2), (2, 1, 1, 2)]
    assert metric_search.largest_products(rows.limit(0), rows).count() == 0
    assert metric_search.largest_products(rows, rows.limit(0)).count() == 0


@pytest.mark.parametrize("weighted", [True, False])
def test_whitening_equals_one_covariance_over_all_rows(spark, weighted):
    df = embeddings(spark, clustered(2, 200))
    out = whitening.whitened_embeddings(df, components=4, weighted=weighted).collect()
    rows = [(r.vec_id, [*x, *[0] * (6 - len(x))]) for r in df.collect() if (x := whole(r.embedding, 64)) is not None]
    x = np.array([v for _, v in rows]) + 1_000_000
    fit = x if weighted else np.unique(x, axis=0)
    values, turn = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(-values)[:4]
    white = (x - fit.mean(axis=0)) @ turn[:, order] / np.sqrt(values[order])
    deviation = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert sorted((r.vec_id or 0, r.deviation) for r in out) == sorted((i or 0, int(d)) for (i, _), d in zip(rows, deviation, strict=True))
    assert {r.n for r in out} == {len(fit)} and out[0].identity_error < 1e-9
    assert np.allclose(out[0].explained, values[order] / values.sum())
    size = {i: np.abs(w) for (i, _), w in zip(rows, white, strict=True)}
    assert all(np.allclose(np.abs(r.whitened), size[r.vec_id], atol=1e-7) for r in out)


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert [(r.whitened, r.deviation) for r in whitening.whitened_embeddings(same).collect()] == [([], 0), ([], 0)]
    assert whitening.whitened_embeddings(same.limit(0)).count() == 0


def test_rows_of_a_frequent_vector_get_their_values(spark):
    rows = spark.range(30).selectExpr("id", "array(if(id < 20, 0, id)) as x")
    vectors = rows.groupBy("x").count().selectExpr("x", "`count` as copies", "x[0] * 2 as twice")
    out = whitening.joined_back(rows, vectors, 30, hot=5)
    assert sorted((r.id, r.twice) for r in out.collect()) == [(i, 0 if i < 20 else 2 * i) for i in range(30)]


def lexical_scan(docs, items, k):
    """Every document scored for every item."""
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    total, held = sum(c.total() for _, c in counts), Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        terms = set(TERM.findall((text or "").translate(LOWER)))
        weight = {t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[t] + 1))) for t in terms}
        scored = []
        for i, c in counts:
            m = 10 + 90 * c.total() * len(counts) // total
            score = sum(weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(item, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scored)[:k])]
    return out


def test_ranked_documents_equal_a_full_scan(spark):
    rng = np.random.default_rng(3)
    words = ["Alpha", "beta", "Gamma-ray", "délta", "ÉTA", "中文", "iota2", "k_l", "mu"]
    texts = [" ".join(rng.choice(words, rng.integers(1, 12))) for _ in range(150)]
    texts[::3] = [texts[0]] * 50
    docs = [*enumerate(texts), (200, None), (201, ""), (202, " -- "), (None, "alpha mu"), (BIG_ID, texts[1]), (203, "mu " * 5000)]
    items = [(1, "alpha beta"), (2, "MU! mu; kappa"), (3, None), (4, "nothing here"), (5, "中文 délta iota2 k"), (None, "gamma")]
    df = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, m int, first int").repartition(4)
    asked = spark.createDataFrame([(i, t, "z") for i, t in [*items, items[0]]], "item_id long, text string, bag string")
    for block in (10_000, 4):
        got = [tuple(r) for r in lexical_search.ranked_documents(df, asked, block=block).collect()]
        assert sorted(got, key=str) == sorted(lexical_scan(docs, items, 10), key=str)


def test_no_documents_and_no_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.ranked_documents(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_searches_over_the_tables_with_odd_rows(spark, odd):
    docs = [tuple(r) for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(os.path.join(odd, "benchmark.parquet")).select("item_id", "text").collect()]
    got = lexical_search.documents_like_items(spark, odd)
    assert sorted(map(tuple, got.collect())) == sorted(lexical_scan(docs, items, 10))
    found = metric_search.nearest_embeddings(spark, odd).collect()
    vectors = {r.vec_id: x for r in spark.read.parquet(os.path.join(odd, "embeddings.parquet")).collect() if (x := whole(r.embedding, 256))}
    scores = {q: sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q) for q in vectors if q % 50 == 0}
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == sorted(
        (q, n + 1, i, -s) for q, best in scores.items() for n, (s, i) in enumerate(best[:5]))
