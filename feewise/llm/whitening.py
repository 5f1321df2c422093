"""Whitened embeddings: uncorrelated components of unit variance.

Equal vectors are grouped first. The covariance is taken over the different vectors, each
weighted by its number of copies or by one, and every vector is whitened once; the result is then
joined back to all its copies. Entries are whole numbers, so sums are exact, and
vectors are centred before they are multiplied, so nothing is lost to a large mean.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feewise.llm.expressions import read_table, settled
from feewise.llm.vectors import array_column, even_lengths, matrix, usable, whole_entries


def matrix_sum(rows: DataFrame, column: str, width: int, shape: tuple[int, int], kind: type,
               part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of the matrices that ``part`` makes of some vectors and their weights.

    Every task adds up its own, and the cluster adds those up row by row.
    """
    number = "bigint" if kind is np.int64 else "double"

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for b in batches:
            total += part(matrix(b[column], width), b["weight"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(shape[0], dtype=np.int32)), array_column(total)], names=["row", "value"])

    def merged(rows: pa.Table) -> pa.Table:
        total = matrix(rows["value"].combine_chunks(), shape[1]).sum(axis=0, keepdims=True)
        return pa.table({"row": rows["row"].slice(0, 1), "value": array_column(total)})

    schema = f"row int, value array<{number}>"
    tasks = rows.select(column, "weight").coalesce(max(1, rows.sparkSession.sparkContext.defaultParallelism))
    out = np.zeros(shape, kind)
    for r in tasks.mapInArrow(local, schema).groupBy("row").applyInArrow(merged, schema).collect():
        out[r["row"]] = r["value"]
    return out


@dataclass(frozen=True)
class Whitening:
    """What the fit found.

    weight: sum of the fit weights. total: weighted sum of each entry. values and components: of the
    covariance, largest first, as far as they carry variance; explained: their share of it.
    """

    weight: int
    total: np.ndarray
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray


def fitted(vectors: DataFrame, width: int, most: int) -> Whitening:
    """Mean and main components of ``vectors`` (x, weight)."""
    sums = matrix_sum(vectors, "x", width, (1, width + 1), np.int64,
                      lambda x, w: np.append(w @ x, w.sum())[None, :])[0]
    total, weight = sums[:-1], int(sums[-1])
    mean = total / max(weight, 1)

    def product(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ (centred * w[:, None])

    covariance = matrix_sum(vectors, "x", width, (width, width), np.float64, product) / max(weight, 1)
    values, components = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-values)[:most] if values[i] > 1e-12 * np.trace(covariance)]
    return Whitening(weight, total, values[order], components[:, order], values[order] / max(np.trace(covariance), 1e-300))


def projected(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``vectors`` (x, copies, weight) with ``whitened`` and ``deviation``."""
    width, turn = len(fit.total), fit.components / np.sqrt(fit.values)
    mean = fit.total / max(fit.weight, 1)

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = matrix(b["x"], width)
            # The estimate shows where whole numbers of 64 bits would overflow.
            size = ((fit.weight * (x - mean)) ** 2).sum(axis=1)
            far = (fit.weight * x - fit.total) ** 2
            deviation = pa.array(far.sum(axis=1), mask=size > 2 ** 62)
            yield pa.RecordBatch.from_arrays(
                [b["x"], b["copies"], b["weight"], deviation, array_column((x - mean) @ turn)],
                names=["x", "copies", "weight", "deviation", "whitened"])

    return vectors.mapInArrow(turned, "x array<bigint>, copies bigint, weight bigint, deviation bigint, whitened array<double>")


def joined_back(rows: DataFrame, vectors: DataFrame, count: int, hot: int = 1000) -> DataFrame:
    """``rows`` with the columns of their ``x`` in ``vectors``.

    A vector with more than a thousandth of all rows is one of fewer than ``hot``; those are
    broadcast, so that their rows stay where they are. The others are joined by shuffling.
    """
    often = F.col("copies") > max(count // hot, hot)
    frequent = F.broadcast(vectors.where(often))
    return rows.join(frequent, "x").unionByName(
        rows.join(frequent.select("x"), "x", "left_anti").join(vectors.where(~often), "x"))


def whitened_embeddings(rows: DataFrame, components: int = 16, weighted: bool = True, scale: int = 64, offset: int = 1_000_000,
                        id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row for each vector: id, ``whitened`` (array), ``deviation``, ``n``, ``explained`` and ``identity_error``.

    Entries count as ``x = floor(scale * entry) + offset``. ``weighted`` fits on all rows, otherwise
    each different vector counts once. ``n`` is the sum of the fit weights, ``deviation`` the squared
    distance from the mean times ``n`` squared, as a whole number (null if a long can't
    hold it), ``explained`` (array) each component's share of the variance, and ``identity_error`` how far
    the covariance of the whitened fit rows is from the identity. Components without variance are
    left out. Rows whose vector is null or holds null or non-finite entries are dropped; missing
    entries of shorter vectors count as zero. Repeated rows and null ids stay. Other columns
    don't matter.
    """
    found = rows.where(usable(F.col(vector_col))).select(F.col(id_col).alias("id"), whole_entries(F.col(vector_col), scale).alias("x"))
    found = settled(found)
    size = found.agg(F.count("*").alias("rows"), F.max(F.size("x")).alias("width")).first()
    width = size["width"] or 0
    found = even_lengths(found, "x", width).withColumn("x", F.transform("x", lambda c: c + offset))
    vectors = settled(found.groupBy("x").agg(F.count("*").alias("copies")).withColumn(
        "weight", F.col("copies") if weighted else F.lit(1).cast("bigint")))
    fit = fitted(vectors, width, components)
    done = settled(projected(vectors, fit))
    kept = len(fit.values)
    spread = matrix_sum(done, "whitened", kept, (kept, kept), np.float64, lambda z, w: z.T @ (z * w[:, None])) / max(fit.weight, 1)
    error = float(np.abs(spread - np.eye(kept)).max(initial=0))
    return joined_back(found, done.drop("weight"), size["rows"]).select(
        F.col("id").alias(id_col), "whitened", "deviation", F.lit(fit.weight).cast("bigint").alias("n"),
        F.lit(fit.explained.tolist()).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of all embeddings, fitted on each different vector once."""
    out = whitened_embeddings(read_table(spark, data_dir, "embeddings"), weighted=False)
    return out.select("vec_id", "n", "deviation", "identity_error", "explained", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("explained", F.col("place")).alias("explained"), "identity_error")
