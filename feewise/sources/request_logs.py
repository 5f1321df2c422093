"""Landing the raw request logs as typed tables.

Logs are delivered at least once, so a request may appear several times with
identical values; rows equal in the log's key (``tenant, seq`` or ``seq``) are
copies. Rows without ``seq`` cannot be placed in arrival order and are
quarantined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feewise.sources.schemas import REQUEST_LOGS
from feewise.sources.tables import read_table


@dataclass
class LandedLog:
    name: str
    requests: DataFrame
    quarantined: DataFrame
    volumes: DataFrame


def land_log(raw: DataFrame, name: str) -> LandedLog:
    """Split one log into distinct requests, quarantined rows and per-tenant volumes."""
    keys = list(REQUEST_LOGS[name])
    has_seq = F.col("seq").isNotNull()
    tenant = F.col("tenant") if "tenant" in raw.columns else F.lit(None).cast("string")
    volumes = raw.where(has_seq).groupBy(tenant.alias("tenant")).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_distinct("seq").alias("requests"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    volumes = volumes.select(
        F.lit(name).alias("log"), "tenant", "rows_read", "requests",
        (F.col("rows_read") - F.col("requests")).alias("copies_dropped"), "first_seq", "last_seq",
    )
    return LandedLog(
        name=name,
        requests=raw.where(has_seq).dropDuplicates(keys),
        quarantined=raw.where(~has_seq),
        volumes=volumes,
    )


def land_logs(spark: SparkSession, data_dir: str) -> list[LandedLog]:
    """Every request log under ``data_dir``, read with its declared schema."""
    return [land_log(read_table(spark, data_dir, name), name) for name in REQUEST_LOGS]


def log_volumes(logs: list[LandedLog]) -> DataFrame:
    """One volume row per (log, tenant) over all logs."""
    out = logs[0].volumes
    for log in logs[1:]:
        out = out.unionByName(log.volumes)
    return out
