"""Spark session settings and the shared work folder.

Jobs never pick a machine-local folder on their own. Anything they write
(exports, published tables, stream state) goes below the folder the cluster
names in ``spark.checkpoint.dir``; only a local-mode session without that
setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings the jobs are designed for. Adaptive execution turns
# small shuffle outputs into broadcasts after measuring them, splits skewed
# join partitions, and may add a shuffle to do so when a later operator needs
# the join's partitioning.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512MB",
    "spark.sql.parquet.filterPushdown": "true",
}

# Shuffle input one task should read; adaptive execution merges smaller partitions.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(shuffle_bytes: int, cores: int) -> int:
    """Initial shuffle partitions for the largest shuffle of a job.

    Enough partitions that each holds about ``TARGET_PARTITION_BYTES``, and at
    least three per core; adaptive execution coalesces what turns out small.
    For the visit table at 100 TB (about 30 TB after projecting the five
    visit columns) this gives about 120,000.
    """
    return max(3 * cores, -(-shuffle_bytes // TARGET_PARTITION_BYTES))


def build_session(
    master: str = "local[*]",
    app_name: str = "clickcredit",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the recommended settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in {**RECOMMENDED_SQL_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime SQL settings on an existing session."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(key, value)


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, exports and stream state.

    Uses the checkpoint folder already set on the SparkContext, else the
    ``spark.checkpoint.dir`` setting. A local-mode session with neither gets a
    fresh temporary folder; a cluster session without it is an error, because
    a machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="clickcredit-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path below the shared work folder."""
    return os.path.join(shared_work_dir(spark), f"{name}-{uuid.uuid4().hex}")
