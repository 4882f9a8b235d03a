"""Spark session settings and the shared folders that jobs write to.

Jobs never pick a machine-local folder. Lineage cuts and job outputs go under the
folder the cluster names in ``spark.checkpoint.dir``; when a session has none (a
laptop or a test), the caller sets one with :func:`use_checkpoint_dir`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: AQE re-plans joins and coalesces partitions at
# runtime and splits skewed join partitions; sessions run in UTC so that dates and
# zone-less timestamps never shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str | None = None, app_name: str = "tallyhouse", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_checkpoint_dir(spark: SparkSession, path: str) -> None:
    """Set ``spark.checkpoint.dir`` only where the session has none."""
    if not _conf(spark, "spark.checkpoint.dir") and spark.sparkContext.getCheckpointDir() is None:
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    ``spark.checkpoint.dir`` wins; otherwise the folder already set on the context,
    and as a last resort the SQL warehouse folder, which is shared storage on a cluster.
    """
    sc = spark.sparkContext
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    fallback = _conf(spark, "spark.sql.warehouse.dir").rstrip("/") + "/_tallyhouse_checkpoints"
    sc.setCheckpointDir(fallback)
    return fallback


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root, one per call."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to reliable storage so later plans start from it.

    Used before numbering rows by partition, which needs a stable partitioning,
    and to parse CSV lines once before filtering them two ways. Iterative jobs
    cut their lineage by writing each step's tables and reading them back.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:  # an unset key without a default raises on some versions
        value = None
    return value or None
