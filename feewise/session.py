"""Spark session settings the jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every feewise job expects: zone-free wall-clock times, adaptive
# execution (partition coalescing, skew-join splitting, runtime broadcast of small
# join sides) and ANSI arithmetic.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Constraint inference over the wide, many-branched projections of the form
    # cleaning jobs grows combinatorially at planning time; the jobs gain nothing from it.
    "spark.sql.constraintPropagation.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "feewise", **conf: str) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if the session sets one."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        return jdir.get() if jdir.isDefined() else None
    except Exception:
        return None


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of job ``name``, not created yet.

    It lies under the session's checkpoint folder (shared storage on a cluster).
    Only a local-mode session without one falls back to a new temporary folder.
    """
    import tempfile
    import uuid

    base = checkpoint_dir(spark)
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        base = tempfile.mkdtemp(prefix="feewise-")
    return f"{base.rstrip('/')}/feewise-{name}-{uuid.uuid4().hex[:12]}"

