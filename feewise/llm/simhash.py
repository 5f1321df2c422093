"""Near-duplicate groups by SimHash, with links found by covering hash tables.

A fingerprint has 64 bits; two documents are linked if their fingerprints differ in few.
Each hash table looks at the fingerprints through a bit mask. The masks come from one
rule: give every bit position a non-zero vector of radius + 1 bits, and let the mask of
table v hold the positions whose vector has an odd overlap with v. The vectors of
``radius`` positions never span the whole space, so some v is orthogonal to all of them,
and its mask covers none of the differing bits: every linked pair meets in some table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feewise.llm.components import connected_components
from feewise.llm.expressions import read_table, settled

BITS = 64
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a text: per bit, whether it is set in over half of the shingles' hashes.

    Shingles are ``shingle`` words in a row after lowering A to Z, repeats included; a
    shorter text is one shingle. A text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b - 1], 42) for a, b in zip(starts, ends.tolist()[width - 1:], strict=False)),
                         "<u8", len(words) - width + 1)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65536):  # keeps the bit table of a very long text small
        block = hashes[at:at + 65536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(radius: int, turn: int = 0) -> list[int]:
    """Masks of the covering tables as signed 64-bit numbers; ``turn`` deals the vectors out differently."""
    size = 2 ** (radius + 1)
    # A fixed step that shares no factor with the number of bits spreads neighbouring bits.
    vectors = [1 + (i * (2 * turn + 1) * 13 + turn) % BITS % (size - 1) for i in range(BITS)]
    masks = [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, size)]
    return [m - 2 ** BITS if m >= 2 ** (BITS - 1) else m for m in masks]


def bucket_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one bucket as far as they are within ``radius``.

    Each group found gives one link per member, to the group's first; pairs within a group
    are never listed. Every step compares one fingerprint with those not yet reached.
    """
    links, rest = [], prints
    while len(rest) > 1:
        first, queue, rest = int(rest[0]), [rest[0]], rest[1:]
        while queue and len(rest):
            near = np.bitwise_count((rest ^ queue.pop()).view(np.uint64)) <= radius
            if near.any():
                links += [(first, int(x)) for x in rest[near]]
                queue += list(rest[near])
                rest = rest[~near]
    return links


def fingerprint_links(prints: DataFrame, radius: int, most: int = 20_000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints of ``prints`` within ``radius`` bits.

    A bucket of more than ``most`` fingerprints is dealt out again: its members meet under
    the masks of a second set of tables on top of the first, which loses no pair, since two
    fingerprints that agree under one mask still differ in ``radius`` bits at most.
    """

    def dealt(rows: DataFrame, turn: int) -> DataFrame:
        masks = F.array(*[F.lit(m).cast("bigint") for m in covering_masks(radius, turn)])
        return rows.select("print", F.explode(F.transform(masks, lambda m: m.bitwiseOR(F.col("mask")))).alias("mask")).select(
            "print", "mask", F.col("print").bitwiseAND(F.col("mask")).alias("key"))

    schema = "a bigint, b bigint"

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by bucket; the last bucket of a batch may go on in the next."""
        kept = np.empty((3, 0), np.int64)

        def found(rows: np.ndarray) -> pd.DataFrame:
            mask, key, value = rows
            cuts = np.flatnonzero((np.diff(mask) != 0) | (np.diff(key) != 0)) + 1
            bounds = np.concatenate([[0], cuts, [len(mask)]])
            links = [link for k in np.flatnonzero(np.diff(bounds) > 1)
                     for link in bucket_links(value[bounds[k]:bounds[k + 1]], radius)]
            return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

        for batch in batches:
            rows = np.concatenate([kept, batch[["mask", "key", "print"]].to_numpy(np.int64).T], axis=1)
            if rows.shape[1]:
                last = int(np.argmax((rows[0] == rows[0, -1]) & (rows[1] == rows[1, -1])))
                kept = rows[:, last:]
                yield found(rows[:, :last]) if last else pd.DataFrame({"a": [], "b": []}, dtype="int64")
        if kept.shape[1]:
            yield found(kept)

    rows, links = dealt(prints.select("print", F.lit(0).cast("bigint").alias("mask")), 0), None
    for turn in (1, 2, 3):
        crowded = settled(rows.groupBy("mask", "key").count().where(F.col("count") > most).select("mask", "key"))
        full = not crowded.isEmpty() and turn < 3
        calm = rows.join(crowded, ["mask", "key"], "left_anti") if full else rows
        some = calm.repartition("mask", "key").sortWithinPartitions("mask", "key").mapInPandas(linked, schema)
        links = some if links is None else links.union(some)
        if not full:
            break
        rows = dealt(rows.join(crowded, ["mask", "key"], "left_semi"), turn).distinct()
    return links.distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Every document's id, ``fingerprint`` (signed 64-bit) and ``component_id``.

    Documents whose fingerprints differ in ``radius`` bits or fewer are linked, and
    ``component_id`` is the smallest id that can be reached over links. Equal fingerprints
    are handled once however many documents share them. Null, empty and blank texts have
    fingerprint zero and are linked like any other. Repeated rows stay; other columns of
    ``docs`` don't matter.
    """

    @F.pandas_udf("bigint")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="uint64").astype("int64")

    marked = settled(docs.select(F.col(id_col).alias("id"), prints(F.col(text_col)).alias("print")))
    firsts = settled(marked.groupBy("print").agg(F.min("id").alias("first")))
    roots = connected_components(fingerprint_links(firsts, radius)).withColumnRenamed("node", "print")
    # Only fingerprints with links have a root; the others are components of their own.
    rooted = firsts.join(roots, "print", "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("print", "component_id")
    return marked.join(groups, "print").select(
        F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
