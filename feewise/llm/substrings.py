"""Removal of long passages that occur earlier in the corpus, byte by byte.

Every byte covered by a string of ``length`` bytes that also starts earlier goes, wherever in
the corpus that is. A suffix array of the corpus would put equal strings side by side, but its
positions alone take many times the space of the text. Two ideas of its blockwise construction
remain. Equal strings contain the same cover sample; here it is picked by content (the smallest
hash among the string's short substrings), so it needs no common position. And suffixes are
compared one bucket at a time, a bucket being the strings around one sample. Neighbouring
strings mostly share their sample and travel as one stretch, about one for every thirty bytes.

- A sample that occurs once can't lie in a repeated string; most text ends here.
- Stretches with equal content repeat as a whole, so all but the first go.
- Where stretches around a sample differ, a string can still be common if the bytes on one side of the
  sample are. Only the strings of such stretches are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feewise.llm.expressions import read_table, settled

SAMPLE = 40  # bytes of a cover sample
BASE = 0x9E3779B97F4A7C15  # any odd number
LOW = np.uint64(0xFFFFFFFF)
ROWS_AT_ONCE = 2000  # texts whose stretches a task holds together


class StringHashes:
    """Hashes of substrings of one text, each from two running sums."""

    values = np.random.default_rng(11).integers(0, 2 ** 64, 256, dtype=np.uint64)
    powers = inverses = np.ones(1, np.uint64)

    @classmethod
    def grow(cls, size: int) -> None:
        """Powers of the base for texts of up to ``size`` bytes."""
        if len(cls.powers) < size:
            for name, base in (("powers", BASE), ("inverses", pow(BASE, -1, 2 ** 64))):
                factors = np.full(2 * size, base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.cumprod(factors, dtype=np.uint64))

    def __init__(self, text: bytes) -> None:
        self.grow(len(text) + 1)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.values[np.frombuffer(text, np.uint8)] * self.powers[:len(text)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each start to its end."""
        h = (self.sums[ends] - self.sums[starts]) * self.inverses[starts]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    size = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:size], before[width - 1:width - 1 + size])


def stretches(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Start, number of strings, sample hash, content hash and hashes of both sides of every stretch of a text.

    A stretch is a run of neighbouring ``length``-byte strings with the same sample. The sides are
    the bytes next to the sample, half as many on each side as a string has besides it.
    """
    hashes = StringHashes(text)
    at = np.arange(len(text) - SAMPLE + 1)
    samples = hashes.of(at, at + SAMPLE)
    # The position in the lower half makes the first of equal samples win.
    places = sliding_least((samples & ~LOW) | at.astype(np.uint64), length - SAMPLE + 1) & LOW
    starts = np.flatnonzero(np.diff(places, prepend=LOW))
    count = np.diff(starts, append=len(places))
    sample = places[starts].astype(np.int64)
    content = hashes.of(starts, starts + count - 1 + length) + (sample - starts).astype(np.uint64) * np.uint64(BASE)
    side = (length - SAMPLE) // 2
    left = np.where(sample >= side, hashes.of(np.maximum(sample - side, 0), sample), content)
    end = sample + SAMPLE + side
    right = np.where(end <= len(text), hashes.of(sample + SAMPLE, np.minimum(end, len(text))), content)
    sides = [(h >> np.uint64(32)).astype(np.uint32).view(np.int32) for h in (left, right)]
    return starts, count, samples[sample].view(np.int64), content.view(np.int64), *sides


def later_copies(content: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which stretches have the content of one at a smaller place."""
    order = np.lexsort((place, content))
    content, place = content[order], place[order]
    is_new = np.ones(len(order), bool)
    is_new[1:] = content[1:] != content[:-1]
    later = np.empty(len(order), bool)
    later[order] = place > place[is_new][np.cumsum(is_new) - 1]
    return later


def batch_stretches(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Stretches of a batch of texts (id, twin, body), found copies of one in the same batch having a negative ``n``.

    Such copies are settled: neighbours become one stretch, and each gets a sample of its own, so that
    one passage in very many texts doesn't gather in one place.
    """
    found = [stretches(body, length) for body in rows["body"]]
    text = np.repeat(np.arange(len(rows)), [len(f[0]) for f in found])
    start, n, sample, content, left, right = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.empty(0, np.int64)] * 6
    rank = rows.groupby(["id", "twin"]).ngroup().to_numpy(np.int64)
    later = later_copies(content, (rank[text] << 32) + start)
    heads = np.ones(len(text), bool)
    heads[1:] = ~(later[1:] & later[:-1] & (text[1:] == text[:-1]))
    heads = np.flatnonzero(heads)
    n = np.add.reduceat(n, heads) if len(heads) else n
    text, start, sample, content, left, right, later = (c[heads] for c in (text, start, sample, content, left, right, later))
    own = pd.util.hash_pandas_object(rows[["id", "twin"]], index=False).to_numpy(np.uint64)[text] + start.astype(np.uint64) * np.uint64(BASE)
    return pd.DataFrame({"id": rows["id"].to_numpy()[text], "twin": rows["twin"].to_numpy()[text], "start": start, "n": np.where(later, -n, n),
                         "sample": np.where(later, own.view(np.int64), sample), "content": content, "left": left, "right": right})


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Stretches (id, twin, start, n) of strings that start earlier too, for rows with id, twin and body.

    Joined with other rows by id and twin, ``texts`` is shuffled once for both joins.
    """
    id_type = dict(texts.dtypes)["id"]
    key = f"id {id_type}, twin bigint"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), ROWS_AT_ONCE):
                yield batch_stretches(rows.iloc[at:at + ROWS_AT_ONCE], length)

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            places = [np.concatenate([np.arange(p["start"], p["start"] + p["n"]) for p in parts]) for parts in rows["parts"]]
            hashes = [StringHashes(body).of(at, at + length).view(np.int64) for body, at in zip(rows["body"], places, strict=True)]
            many = [len(at) for at in places]
            yield pd.DataFrame({"id": np.repeat(rows["id"].to_numpy(), many), "twin": np.repeat(rows["twin"].to_numpy(), many),
                                "start": np.concatenate([*places, []]).astype(np.int64), "hash": np.concatenate([*hashes, np.empty(0, np.int64)])})

    long = texts.where(F.octet_length("body") >= length).select("id", "twin", "body")
    place = F.struct("id", "twin", "start")
    pieces = long.mapInPandas(cut, f"{key}, start int, n int, sample bigint, content bigint, left int, right int")

    def several(*columns: str) -> Column:
        """Whether rows that agree in ``columns`` differ in content."""
        alike = Window.partitionBy(*columns)
        return F.min("content").over(alike) != F.max("content").over(alike)

    # All windows start with the sample, so stretches are shuffled once. Equal strings of different stretches
    # share the sample and one of its sides at least.
    hits = pieces.withColumn("uses", F.count("*").over(Window.partitionBy("sample"))).where("uses > 1 or n < 0")
    judged = settled(hits.select(
        "id", "twin", "start", F.abs("n").alias("n"),
        ((F.col("n") > 0) & (place == F.min(place).over(Window.partitionBy("sample", "content")))).alias("is_first"),
        (several("sample", "left") | several("sample", "right")).alias("mixed")).where("mixed or not is_first"))
    # One by one: only strings of stretches that are the first with their content.
    parts = judged.where("is_first and mixed").groupBy("id", "twin").agg(F.collect_list(F.struct("start", "n")).alias("parts"))
    # All columns of the texts stay, as in the caller's join, or they would be shuffled a second time.
    single = texts.join(parts, ["id", "twin"]).mapInPandas(strings, f"{key}, start int, hash bigint")
    again = single.withColumn("first", F.min(place).over(Window.partitionBy("hash"))).where(place != F.col("first")).select(
        "id", "twin", "start", F.lit(1).alias("n"))
    whole = ["id", "twin", "start", "n"]
    return judged.where("not is_first").select(*whole).union(again)


def without_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's id, ``n_bytes``, the ``removed`` spans (start, end) and the ``kept`` bytes.

    Texts count as UTF-8. Earlier means a smaller id, or an earlier start in the same document;
    strings are judged on the texts as given. Null texts count as empty and, like texts shorter
    than ``length``, lose nothing but what repeats within other texts. Rows equal in id and text
    are one document and all get its result; different texts under one id are told apart by
    a 64-bit hash of the text. Documents without an id come last. Strings are compared by 64-bit
    hashes. Other columns don't matter.
    """
    id_type = dict(docs.dtypes)[id_col]
    last = {"bigint": 2 ** 63 - 1, "int": 2 ** 31 - 1, "string": "\U0010ffff"}[id_type]
    body = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    # As text, ids keep all their digits beside null ones.
    texts = docs.select(
        F.coalesce(id_col, F.lit(last)).alias("id"), F.xxhash64(text_col).alias("twin"), F.col(id_col).cast("string").alias("own"), body.alias("body"))
    spans = repeated_spans(texts, length).groupBy("id", "twin").agg(
        F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("n") - 1 + length).alias("end")))).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            removed, kept = [], []
            for text, parts in zip(rows["body"], rows["spans"], strict=True):
                merged: list[list[int]] = []
                for p in parts if parts is not None else ():
                    if merged and p["start"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], p["end"])
                    else:
                        merged.append([p["start"], p["end"]])
                edges = [0, *(e for span in merged for e in span), len(text)]
                removed.append([{"start": a, "end": b} for a, b in merged])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pd.DataFrame({"own": rows["own"], "n_bytes": rows["body"].map(len), "removed": removed, "kept": kept})

    out = texts.join(spans, ["id", "twin"], "left").select("own", "body", "spans").mapInPandas(
        cut, "own string, n_bytes bigint, removed array<struct<start:int,end:int>>, kept binary")
    return out.select(F.col("own").cast(id_type).alias(id_col), "n_bytes", "removed", "kept")


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to passages of 100 bytes that occur earlier."""
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
