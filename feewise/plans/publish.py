"""Writing job outputs.

A job that produces several tables from one set of decisions writes the
decisions first and derives the other tables from the written copy, so the
decisions are computed once and the lineage of later outputs is short. Nothing
here deletes files: tables go to folders that must not exist yet, so every run
publishes to a fresh location and switching readers to it is the caller's step.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from feewise.session import job_folder


def write_table(df: DataFrame, out_dir: str, name: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet to ``out_dir/name`` (which must not exist) and return the path."""
    path = os.path.join(out_dir, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, out_dir: str, name: str,
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` and return a DataFrame reading the written copy."""
    path = write_table(df, out_dir, name, partition_by)
    return spark.read.schema(df.schema).parquet(path)


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the session's checkpoint folder and read back.

    Later steps then see the same rows whenever they run, also after executors are lost.
    """
    return materialize(df.sparkSession, df, job_folder(df.sparkSession, name), "rows")


def publish(
    spark: SparkSession,
    out_dir: str | None,
    first: tuple[str, DataFrame],
    derive: Callable[[DataFrame], Mapping[str, DataFrame]],
    partition_by: Sequence[str] = ("tenant",),
) -> DataFrame:
    """Write ``first`` and every table ``derive`` builds from it; return ``first``.

    With ``out_dir`` None nothing is written and the lazy ``first`` is returned.
    """
    name, df = first
    if out_dir is None:
        return df
    parts = [c for c in partition_by if c in df.columns]
    written = materialize(spark, df, out_dir, name, parts)
    for other, table in derive(written).items():
        write_table(table, out_dir, other, [c for c in partition_by if c in table.columns])
    return written
