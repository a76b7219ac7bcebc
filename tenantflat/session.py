"""Session settings and the shared scratch folder.

Jobs write intermediate tables and streaming checkpoints only below the
folder that the cluster names in ``spark.checkpoint.dir``: on a cluster that is
a shared file system every executor can reach, never a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: instants are UTC, adaptive execution re-plans
# joins at run time (broadcast conversion from measured sizes, skew splitting,
# partition coalescing) and partition overwrites are dynamic, so a write
# replaces only the tenants it carries.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.ansi.enabled": "true",
    # A JSON object may repeat a key; that is no reason to refuse a row.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Flat rows repeat their document's texts; this stores them in much less space than the default.
    "spark.sql.parquet.compression.codec": "zstd",
}

# Settings that only a new Spark context takes: checkpoints of earlier rounds are deleted
# once nothing refers to them.
CONTEXT_CONF = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}


def build_session(app_name: str = "tenantflat", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**CONTEXT_CONF, **RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings of ``RECOMMENDED_CONF`` on a live session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, read from ``spark.checkpoint.dir``.

    The reliable checkpoint folder of the SparkContext is used as a fallback;
    a session with neither is a configuration error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        return context_dir.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors")


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh, unique folder name below the shared scratch folder."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def written(frame: DataFrame, path: str) -> DataFrame:
    """``frame``, worked out once and read from ``path``: Parquet takes a fraction of a checkpoint's space."""
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def checkpoint_partitioned(frame: DataFrame, *keys: str) -> DataFrame:
    """A checkpoint partitioned by ``keys``, which later joins and aggregates on them needn't shuffle.

    Spark forgets how a checkpoint is partitioned if adaptive execution made it.
    """
    spark, adaptive = frame.sparkSession, "spark.sql.adaptive.enabled"
    previous = spark.conf.get(adaptive)
    spark.conf.set(adaptive, "false")
    try:
        return frame.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys).checkpoint()
    finally:
        spark.conf.set(adaptive, previous)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``Dataset.checkpoint`` write below the shared scratch folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
