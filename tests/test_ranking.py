"""Positions in groups of any size."""

from __future__ import annotations

from pyspark.sql import functions as F

from feewise.functions.ranking import newest_first, sorted_runs


def test_rows_with_one_time_stamp_spread_over_many_tasks(spark):
    rows = spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, "t1").when(F.col("id") % 3 == 1, "t2").alias("tenant"), "id",
        F.when(F.col("id") % 1000 > 0, F.lit("2025-01-01").cast("timestamp_ntz")).alias("at"))
    got = newest_first(rows.repartition(5), ["tenant"], "at", "id").collect()
    for tenant in ("t1", "t2", None):
        mine = sorted((r.at is None, -r.id, r.position) for r in got if r.tenant == tenant)
        assert [p for *_, p in mine] == list(range(1, 20_001))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        runs = sorted_runs(rows.where("tenant = 't1' and at is not null"), ["tenant"], [F.col("at"), F.col("id")])
        sizes = [r["count"] for r in runs.groupBy("__part").count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) > 3 and max(sizes) < 2 * sum(sizes) / len(sizes)


def test_positions_of_no_rows(spark):
    rows = spark.range(0).selectExpr("'t' as tenant", "id", "current_date() as at")
    assert newest_first(rows, ["tenant"], "at", "id").count() == 0
