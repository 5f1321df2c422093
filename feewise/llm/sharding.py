"""Training shards of nearly equal size by histogram sort.

Documents are ordered by a random-looking key and cut into consecutive shards. The cuts are
found without sorting: in each round the bytes below a set of probe keys are counted exactly
on every partition and added up, and the probes close in on the keys where a shard should end.
Only then do the documents move, once, each to its final place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feewise.llm.expressions import read_table, settled, unused_name

LOWEST, HIGHEST = -2 ** 63, 2 ** 63 - 1


def histogram(keyed: DataFrame, key: str, size: str, probes: list[int]) -> list[tuple[int, int]]:
    """Exact (bytes, rows) between neighbouring probes; the first entry lies below all of them."""
    bounds = np.array(probes, np.int64)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, len(bounds) + 1), np.int64)
        for rows in batches:
            cell = np.searchsorted(bounds, rows[key].to_numpy(), side="right")
            np.add.at(total[0], cell, rows[size].to_numpy())
            total[1] += np.bincount(cell, minlength=len(bounds) + 1)
        cells = np.flatnonzero(total[1])
        yield pd.DataFrame({"cell": cells, "bytes": total[0, cells], "rows": total[1, cells]})

    out = [(0, 0)] * (len(bounds) + 1)
    parts = keyed.select(key, size).mapInPandas(counted, "cell bigint, bytes bigint, rows bigint")
    for r in parts.groupBy("cell").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")).collect():
        out[r["cell"]] = (r["bytes"], r["rows"])
    return out


def splitters(keyed: DataFrame, key: str, size: str, shards: int, tolerance: float, fan: int = 32) -> list[int]:
    """Keys at which the second and later shards start.

    Each splitter is refined until the bytes below it miss its target by at most
    ``tolerance`` of a shard, or until no key lies between the probes around it.
    """
    ranges = {s: (LOWEST, HIGHEST) for s in range(1, shards)}
    found: dict[int, int] = {}
    while ranges:
        probes = sorted({low + (high - low) * k // fan for low, high in set(ranges.values()) for k in range(1, fan)}
                        | {edge for pair in ranges.values() for edge in pair if edge not in (LOWEST, HIGHEST)})
        below = np.cumsum([b for b, _ in histogram(keyed, key, size, probes)]).tolist()
        total = below[-1]
        edges = [(LOWEST, 0), *zip(probes, below, strict=False), (HIGHEST, total)]
        for s in list(ranges):
            target = total * s / shards
            probe, bytes_below = min(edges[1:-1], key=lambda e: abs(e[1] - target))
            after = next(i for i, e in enumerate(edges) if i and e[1] >= target)
            narrow = (edges[after - 1][0], edges[after][0])
            if abs(bytes_below - target) <= tolerance * total / shards or narrow[1] - narrow[0] <= 1 or narrow == ranges[s]:
                found[s] = probe
                del ranges[s]
            else:
                ranges[s] = narrow
    return [found[s] for s in range(1, shards)]


def balanced_shards(docs: DataFrame, size: str, shards: int = 16, tolerance: float = 0.001, bin_rows: int = 100_000) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (the place in its shard, from 0 without gaps).

    ``size`` names the column with each row's bytes, which must not be null. Shards hold
    nearly equal bytes: a cut misses its target by ``tolerance`` of a shard or by one row.
    Every row gets a key of its own, so repeated rows and ids spread like others. Columns
    named ``shard`` or ``slot`` are replaced. Shards are numbered within in bins of about
    ``bin_rows`` rows, so no task sorts a whole shard.
    """
    rest = docs.drop("shard", "slot")
    key, part = unused_name(rest, "key"), unused_name(rest, "bin")
    # Written before use: row numbers change when a lost partition is computed again.
    keyed = settled(rest.withColumn(key, F.xxhash64(F.monotonically_increasing_id())))
    cuts = splitters(keyed, key, size, shards, tolerance) if shards > 1 else []
    rows = keyed.count()
    fine = max(16, -(-rows // (shards * bin_rows)))
    starts = [LOWEST, *cuts]
    ends = [*cuts, HIGHEST]
    bounds = [a + (b - a) * k // fine for a, b in zip(starts, ends, strict=True) for k in range(fine)]
    sums = np.cumsum([0, *(n for _, n in histogram(keyed, key, size, bounds[1:]))])
    first = [int(sums[i] - sums[i // fine * fine]) for i in range(len(bounds))]
    edges = np.array(bounds[1:], np.int64)

    @F.pandas_udf("int")
    def bin_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, keys.to_numpy(), side="right").astype("int32"))

    placed = keyed.withColumn(part, bin_of(key))
    order = F.row_number().over(Window.partitionBy(part).orderBy(key))
    offsets = F.array(*[F.lit(n).cast("bigint") for n in first])
    return placed.withColumn("slot", order - 1 + F.get(offsets, F.col(part))).withColumn(
        "shard", F.floor(F.col(part) / fine).cast("int")).drop(key, part)


def histogram_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 16 shards of nearly equal bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return balanced_shards(docs, "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
