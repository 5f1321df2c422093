"""Ranked lexical search with every bag of words scored once.

Only the words of the searched items matter for a document's score, besides its length. So
each document is reduced to the counts of those words and a whole number made from its length.
Documents that agree in both form a class and score alike for every item: they are grouped by
hash, and whole bags are compared, so no two different ones fall together. Each class is scored once,
and only the best classes of an item are expanded to documents, smallest ids first.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feewise.llm.expressions import read_table, settled

# A to Z are lowered; all other ASCII characters but letters and digits part terms.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
CLASS = "item int, score bigint, first bigint, m bigint, bag binary"


def term_counts(text: str | None) -> Counter:
    """How often each term occurs in a text."""
    counts = Counter((text or "").encode("utf-8", "replace").translate(TERM_BYTES).split(b" "))
    counts.pop(b"", None)
    return counts


def packed(counts: dict[int, int]) -> bytes:
    """Term numbers in rising order, then their counts, as 32-bit integers."""
    numbers = sorted(counts)
    return np.array([*numbers, *(counts[n] for n in numbers)], "<u4").tobytes()


def unpacked(bag: bytes) -> np.ndarray:
    """Term numbers and counts as two rows."""
    return np.frombuffer(bag, "<u4").reshape(2, -1)


def document_bags(docs: DataFrame, id_col: str, text_col: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id``, number of all terms ``n`` and packed counts of known terms ``bag`` of documents with terms."""

    @F.pandas_udf("n bigint, bag binary")
    def counted(texts: pd.Series) -> pd.DataFrame:
        lengths, found = [], []
        for text in texts:
            terms = term_counts(text)
            lengths.append(terms.total())
            found.append(packed({vocabulary[t]: terms[t] for t in terms.keys() & vocabulary.keys()}))
        return pd.DataFrame({"n": lengths, "bag": found})

    rows = settled(docs.select(F.col(id_col).alias("id"), counted(text_col).alias("terms")))
    return rows.select("id", "terms.n", "terms.bag").where("n > 0")


def documents_with(found: DataFrame, terms: int) -> np.ndarray:
    """Number of documents that hold each term."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(terms, np.int64)
        for rows in batches:
            for bag in rows["bag"]:
                total[unpacked(bag)[0]] += 1
        yield pd.DataFrame({"term": np.flatnonzero(total), "n": total[total > 0]})

    out = np.zeros(terms, np.int64)
    for r in found.select("bag").mapInPandas(counted, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[r["term"]] = r["n"]
    return out


class ItemScores:
    """Scores of document classes for all items; ``weights`` has a whole number for each term."""

    def __init__(self, items: list[list[int]], weights: np.ndarray) -> None:
        self.items, self.weights = len(items), weights
        pairs = np.array(sorted((t, i) for i, terms in enumerate(items) for t in terms), np.int64).reshape(-1, 2)
        self.holders = pairs[:, 1]
        self.start = np.searchsorted(pairs[:, 0], np.arange(len(weights) + 1))

    def of(self, bags: list[bytes], m: np.ndarray) -> np.ndarray:
        """One row for each class, one column for each item."""
        parts = [unpacked(b) for b in bags]
        row = np.repeat(np.arange(len(bags)), [p.shape[1] for p in parts])
        term, count = np.concatenate(parts, axis=1).astype(np.int64)
        value = self.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * m[row]))
        holders = self.start[term + 1] - self.start[term]
        # The place in ``holders`` of every item that has the term, term after term.
        place = np.arange(holders.sum()) + np.repeat(self.start[term] - np.cumsum(holders) + holders, holders)
        cell = np.repeat(row * self.items, holders) + self.holders[place]
        # Sums stay below 2^53, where double precision is exact.
        return np.bincount(cell, np.repeat(value, holders), len(bags) * self.items).astype(np.int64).reshape(len(bags), self.items)


def best_classes(classes: DataFrame, scores: ItemScores, k: int) -> DataFrame:
    """The ``k`` highest-scoring classes (first, m, bag) of every item; equal scores go by first id."""

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A task keeps ``k`` classes for each item, and new finds until they outnumber those."""
        kept, new, least = pd.DataFrame(), [], np.zeros(scores.items, np.int64)

        def settle() -> pd.DataFrame:
            rows = pd.concat([kept, *new]).sort_values(["item", "score", "first"], ascending=[True, False, True])
            rows = rows[rows.groupby("item").cumcount() < k]
            full = rows[rows.groupby("item").cumcount() == k - 1]
            least[full["item"]] = full["score"]
            return rows

        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                found = scores.of(list(part["bag"]), part["m"].to_numpy())
                rows, items = np.nonzero((found > 0) & (found >= least))
                new.append(part.iloc[rows].assign(item=items.astype(np.int32), score=found[rows, items]))
                if sum(map(len, new)) > k * scores.items:
                    kept, new = settle(), []
        if new or len(kept):
            yield settle()[["item", "score", "first", "m", "bag"]]

    best = Window.partitionBy("item").orderBy(F.desc("score"), "first")
    return classes.select("first", "m", "bag").mapInPandas(searched, CLASS).withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")


def ranked_block(docs: DataFrame, items: list[set[bytes]], k: int, id_col: str, text_col: str) -> DataFrame:
    """``item`` (place in ``items``), ``rank``, ``id`` and ``score`` of the best documents."""
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*items)))}
    found = document_bags(docs, id_col, text_col, vocabulary)
    total = found.agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    held = documents_with(found, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    length = F.expr(f"10 + (90 * n * {total['docs']}) div {total['terms'] or 1}")
    named = found.where(F.col("id").isNotNull() & (F.length("bag") > 0)).select("id", length.alias("m"), "bag")
    classes = named.groupBy("m", "bag").agg(F.min("id").alias("first"))
    best = settled(best_classes(classes, ItemScores([[vocabulary[t] for t in i] for i in items], weights), k))
    # At most k hashes for each item of the block, so this side of the join stays small.
    wanted = F.broadcast(best.select("m", F.xxhash64("bag").alias("hash")).distinct())
    first = Window.partitionBy("m", "bag").orderBy("id")
    members = named.withColumn("hash", F.xxhash64("bag")).join(wanted, ["m", "hash"], "left_semi").withColumn(
        "place", F.row_number().over(first)).where(F.col("place") <= k)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return members.select("id", "m", "bag").join(best.select("item", "score", "m", "bag"), ["m", "bag"]).withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item", "rank", "id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text", block: int = 10_000) -> DataFrame:
    """The ``k`` documents that score highest for each of ``items``: item id, ``rank`` from 1, id and ``score``.

    Terms are runs of letters and digits, or of any characters beyond ASCII; only A to Z are
    lowered. A term counts more the fewer documents hold it, less with every repetition, and less in
    longer documents. Scores are whole numbers and equal ones are ranked by id. Documents that
    share no term with an item aren't ranked for it. Null and empty texts have no
    terms. Documents without an id count in the statistics but are not ranked; equal rows are ranked
    each. Equal items are searched once, different texts under one item id each by itself.
    Items are searched in blocks of ``block``, whose terms every task knows; each block
    reads the documents once more. Other columns don't matter.
    """
    spark, types = docs.sparkSession, {**dict(docs.select(id_col).dtypes), **dict(items.select(item_col).dtypes)}
    out = spark.createDataFrame([], f"{item_col} {types[item_col]}, rank int, {id_col} {types[id_col]}, score bigint")
    asked = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct()
    for rows in batched(asked.toLocalIterator(), block):
        found = ranked_block(docs, [set(term_counts(r["text"])) for r in rows], k, id_col, text_col)
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"item int, name {types[item_col]}")
        out = out.union(found.join(names, "item").select("name", "rank", "id", "score"))
    return out


def documents_like_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
