"""Benchmark passages in documents, found by latent semantic retrieval.

Documents are read as overlapping passages. One that lacks too many of every item's rarer words
to pass the last check is left out at once. The other passages and the benchmark items become TF-IDF
vectors over the items' rarest words, and a randomised singular value decomposition,
computed over all passages on the cluster, gives the latent space in which both are compared
by cosine. What looks alike is then checked word by word: an item counts as leaked if most of
it, and most of its answer, occurs in the passage in the same order. Small changes of wording
don't hide it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feewise.llm.expressions import read_table, settled, unused_name, with_row_keys

WORDS = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class LeakRules:
    """Limits of the search.

    min_cosine: of passage and item in the latent space; a passage that
    holds several items is less like each. min_share: share of an item's words found in
    order. min_answer: the same for its answer. max_ratio: of the longest to the shortest item
    that are looked for in passages of one length; in longer passages a short item would be
    lost among other words. block: items compared in one latent space.
    max_items: most items of a benchmark, whose words every task keeps in memory.
    """

    min_cosine: float = 0.25
    min_share: float = 0.8
    min_answer: float = 0.5
    max_ratio: float = 4.0
    block: int = 256
    max_items: int = 200_000


def words_of(text: str | None) -> list[str]:
    """Lower-case words of a text without punctuation."""
    return WORDS.findall((text or "").lower())


def answer_of(text: str) -> str:
    """What follows an item's last question mark or answer label, else its last sentence."""
    parts = re.split(r"\?|(?i:\banswer\s*:)", text.strip())
    if len(parts) > 1 and WORDS.search(parts[-1]):
        return parts[-1]
    sentences = [s for s in re.split(r"[.!?]\s+", text.strip()) if WORDS.search(s)]
    return sentences[-1] if sentences else ""


def common_length(words: list[int], other: list[int]) -> int:
    """Length of the longest common subsequence; each step handles one word of ``other``.

    Bit i of the state is clear where the subsequence grows at word i.
    """
    places: dict[int, int] = {}
    for i, w in enumerate(words):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(words)) - 1
    state = full
    for w in other:
        hit = state & places.get(w, 0)
        state = ((state + hit) | (state - hit)) & full
    return len(words) - state.bit_count()


def term_counts(docs: DataFrame, text_col: str, vocabulary: dict[str, int]) -> np.ndarray:
    """Number of documents that hold each word of ``vocabulary``."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(vocabulary), np.int64)
        for rows in batches:
            for text in rows[text_col]:
                found = vocabulary.keys() & set(words_of(text))
                total[[vocabulary[w] for w in found]] += 1
        yield pd.DataFrame({"term": np.flatnonzero(total), "n": total[total > 0]})

    out = np.zeros(len(vocabulary), np.int64)
    for r in docs.select(text_col).mapInPandas(counted, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[r["term"]] = r["n"]
    return out


def length_groups(lengths: list[int], max_ratio: float) -> list[list[int]]:
    """Places of ``lengths`` in groups whose longest is at most ``max_ratio`` times the shortest."""
    groups: list[list[int]] = []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        if not groups or lengths[groups[-1][0]] > max_ratio * lengths[i]:
            groups.append([])
        groups[-1].append(i)
    return [sorted(g) for g in groups]


class ItemGroup:
    """Items of similar length, and what a passage must hold for one of them to lie in it.

    ``half`` is the longest item's length. ``postings`` lists the items of every index term, and
    ``needed`` how many different index terms of each item a passage must hold.
    """

    def __init__(self, half: int, chosen: list[list[int]], needed: list[int], words: int) -> None:
        places: dict[int, list[int]] = {}
        for i, terms in enumerate(chosen):
            for w in terms:
                places.setdefault(w, []).append(i)
        self.half, self.needed, self.fewest = half, np.array(needed), min(needed)
        self.postings = {w: np.array(i) for w, i in places.items()}
        self.index = np.zeros(words + 1, bool)
        self.index[list(places)] = True

    def possible(self, terms: list[int]) -> bool:
        """Whether a passage with these index terms could hold an item."""
        items, counts = np.unique(np.concatenate([self.postings[t] for t in terms]), return_counts=True)
        return bool((counts >= self.needed[items]).any())

    def passages(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """Passages of ``2 * half`` words that some item could lie in."""
        known = np.flatnonzero(self.index[words])
        if len(known) < self.fewest:
            return
        # Index terms in each stretch of half a passage, then in each passage.
        filled = np.bincount(known // self.half, minlength=2)
        for at in np.flatnonzero(filled + np.append(filled[1:], 0) >= self.fewest):
            part = words[at * self.half:(at + 2) * self.half]
            terms = set(part[self.index[part]].tolist())
            if len(terms) >= self.fewest and self.possible(list(terms)):
                yield part


def passages(docs: DataFrame, id_col: str, text_col: str, vocabulary: dict[str, int], groups: list[ItemGroup]) -> DataFrame:
    """Passages (group, id, words) that some item of a group could lie in.

    They start every ``half`` words, so any stretch of ``half`` words lies in one as a whole.
    Words are numbers in ``vocabulary``, -1 for others.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            numbers, ids, found = [], [], []
            for doc, text in zip(rows["id"], rows["text"], strict=True):
                words = np.array([vocabulary.get(w, -1) for w in words_of(text)], np.int32)
                for number, group in enumerate(groups):
                    for part in group.passages(words):
                        numbers.append(number)
                        ids.append(doc)
                        found.append(part)
            yield pd.DataFrame({"group": pd.Series(numbers, dtype="int32"), "id": pd.Series(ids, dtype=object), "words": pd.Series(found, dtype=object)})

    # As text, ids keep all their digits beside null ones.
    return docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).mapInPandas(cut, "group int, id string, words array<int>")


class TermSpace:
    """TF-IDF vectors over some of the vocabulary's words."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray) -> None:
        self.column = np.full(len(weights) + 1, -1)
        self.column[terms] = np.arange(len(terms))
        self.weights = weights[terms]

    def vectors(self, texts: list) -> np.ndarray:
        """One row of length one (or zero, without any term) for each list of word numbers."""
        out = np.zeros((len(texts), len(self.weights)))
        for row, words in zip(out, texts, strict=True):
            cells = self.column[np.asarray(words, np.int64)]
            np.add.at(row, cells[cells >= 0], 1)
        out *= self.weights
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)


def summed(found: DataFrame, part, shape: tuple[int, int]) -> np.ndarray:
    """Sum over all passages of the matrices that ``part`` gives for lists of them.

    Every task adds up its own, and the rows of these sums are added up on the cluster.
    """

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape)
        for rows in batches:
            for at in range(0, len(rows), 512):
                total += part(list(rows["words"].iloc[at:at + 512]))
        yield pd.DataFrame({"row": np.arange(shape[0]), "value": list(total)})

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": rows["row"].iloc[:1], "value": [np.sum(np.stack(rows["value"]), axis=0)]})

    out = np.zeros(shape)
    schema = "row int, value array<double>"
    tasks = found.select("words").coalesce(max(1, found.sparkSession.sparkContext.defaultParallelism))
    for r in tasks.mapInPandas(local, schema).groupBy("row").applyInPandas(merged, schema).collect():
        out[r["row"]] = r["value"]
    return out


def latent_basis(found: DataFrame, space: TermSpace, items: np.ndarray, seed: int = 7) -> np.ndarray:
    """Main directions of all passages and items by randomised singular value decomposition.

    A random projection of the matrix finds the space that its main directions span; the small
    matrix inside that space is then decomposed exactly. There is a direction for each item
    and a few to spare.
    """
    terms = len(space.weights)
    rank = min(terms, len(items) + 16)
    probe = np.random.default_rng(seed).standard_normal((terms, rank))

    def spread(texts: list) -> np.ndarray:
        a = space.vectors(texts)
        return a.T @ (a @ probe)

    frame, _ = np.linalg.qr(summed(found, spread, (terms, rank)) + items.T @ (items @ probe))

    def inner(texts: list) -> np.ndarray:
        b = space.vectors(texts) @ frame
        return b.T @ b

    values, turn = np.linalg.eigh(summed(found, inner, (rank, rank)) + (items @ frame).T @ (items @ frame))
    return frame @ turn[:, values > 1e-9 * max(values.max(), 1e-12)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules(), id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Benchmark items in documents: id, ``item_id``, ``share`` of the item found and ``cosine``.

    One row for each document id and item; documents without an id count as one. Items without words and null or empty texts match
    nothing; equal items are all reported, repeated documents once. Extra columns don't
    matter. Item words count over all documents when terms are weighted.
    """
    spark = docs.sparkSession
    rows = benchmark.select("item_id", "text").limit(rules.max_items + 1).collect()
    if len(rows) > rules.max_items:
        raise ValueError(f"the benchmark has more than {rules.max_items} items; search it in parts")
    items = [(r["item_id"], words_of(r["text"]), words_of(answer_of(r["text"] or ""))) for r in rows]
    items = [i for i in items if i[1]]
    id_type, numbers = dict(docs.dtypes)[id_col], dict(benchmark.dtypes)["item_id"]
    if not items:
        return spark.createDataFrame([], f"{id_col} {id_type}, item_id {numbers}, share double, cosine double")
    schema = f"{id_col} string, item_id string, share double, cosine double"
    vocabulary = {w: i for i, w in enumerate(sorted({w for _, words, _ in items for w in words}))}
    counts = term_counts(docs, text_col, vocabulary)
    weights = np.log((1 + counts.max()) / (1 + counts)) + 1
    numbered = [(i, [vocabulary[w] for w in words], [vocabulary[w] for w in answer]) for i, words, answer in items]
    # An item is found by its rarer words: those in few documents, and half of its different words at least.
    rare = max(1, counts.max() // 50)
    chosen, needed = [], []
    for _, words, _ in numbered:
        terms = sorted(set(words), key=lambda w: (counts[w], w))
        chosen.append([w for i, w in enumerate(terms) if counts[w] <= rare or 2 * i < len(terms)])
        # Every word that the passage may lack can be one of these, so fewer can't reach the share.
        needed.append(max(1, len(chosen[-1]) - int((1 - rules.min_share) * len(words) + 1e-9)))
    members = length_groups([len(words) for _, words, _ in numbered], rules.max_ratio)
    groups = [ItemGroup(max(len(numbered[i][1]) for i in g), [chosen[i] for i in g], [needed[i] for i in g], len(vocabulary)) for g in members]
    found = settled(passages(docs, id_col, text_col, vocabulary, groups))

    def compared(block: list, space: TermSpace, basis: np.ndarray):
        latent = space.vectors([words for _, words, _ in block]) @ basis
        latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                hits = []
                for at in range(0, len(rows), 512):
                    part = rows.iloc[at:at + 512]
                    vectors = space.vectors(list(part["words"])) @ basis
                    cosines = vectors @ latent.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
                    for p, i in zip(*np.nonzero(cosines >= rules.min_cosine), strict=True):
                        item, words, answer = block[i]
                        text = part["words"].iloc[p].tolist()
                        share = common_length(words, text) / len(words)
                        if share >= rules.min_share and common_length(answer, text) >= rules.min_answer * len(answer):
                            hits.append((part["id"].iloc[p], None if item is None else str(item), share, float(cosines[p, i])))
                yield pd.DataFrame(hits, columns=[id_col, "item_id", "share", "cosine"])

        return search

    leaks = None
    for number, at in [(k, at) for k, g in enumerate(members) for at in range(0, len(g), rules.block)]:
        places = members[number][at:at + rules.block]
        block = [numbered[i] for i in places]
        own = found.where(F.col("group") == number).select("id", "words")
        space = TermSpace(np.array(sorted({w for i in places for w in chosen[i]})), weights)
        basis = latent_basis(own, space, space.vectors([words for _, words, _ in block]))
        some = own.mapInPandas(compared(block, space, basis), schema)
        leaks = some if leaks is None else leaks.union(some)
    return leaks.groupBy(F.col(id_col).cast(id_type).alias(id_col), F.col("item_id").cast(numbers).alias("item_id")).agg(
        F.max("share").alias("share"), F.max("cosine").alias("cosine"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, whatever their ids."""
    row = unused_name(docs, "row")
    keyed = with_row_keys(docs, row)
    # Written first, so that Spark knows how few these are before it joins whole texts.
    found = settled(find_leaks(keyed, benchmark, rules, row).select(row).distinct())
    return keyed.join(found, row, "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
