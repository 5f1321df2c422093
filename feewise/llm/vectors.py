"""Embedding vectors as whole numbers, for operators whose results have to be exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Larger entries can't be told from their neighbours in double precision.
LARGEST = 2 ** 52


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))), F.lit(False))


def whole_entries(vector: Column, scale: int) -> Column:
    """``floor(scale * entry)`` of every entry, kept within ``LARGEST``."""
    return F.transform(vector, lambda c: F.floor(F.greatest(F.least(
        c.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("bigint"))


def even_lengths(df: DataFrame, vector: str, width: int) -> DataFrame:
    """``df`` with every vector cut to ``width`` entries, or filled up with zeros."""
    filled = F.concat(vector, F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size(vector)))
    return df.withColumn(vector, F.when(F.size(vector) == width, F.col(vector)).otherwise(F.slice(filled, 1, width)))


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The arrays of an Arrow column, all of length ``width``, as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def array_column(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column of arrays."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the whole-number rows of ``a`` and ``b``; what a long can't hold becomes its bound."""
    size = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if size < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    if size < 2 ** 62:
        return a @ b.T
    return np.clip(a.astype(object) @ b.astype(object).T, -2 ** 63 + 2, 2 ** 63 - 1).astype(np.int64)
