"""A result table kept current by a streaming query.

Each micro-batch writes the rows it changed into its own folder,
``<table>/batch_id=<n>``, replacing that folder if the batch runs again after
a failure; so a batch is written once however often it is retried. Readers
take, per key, the row of the highest batch. Writers touch only changed keys,
and no batch rewrites the whole table.

Every ``compact_every`` batches the current rows are also written as a
snapshot, ``<table>_snapshots/upto_batch=<n>``. A reader starts from the
newest complete snapshot and folds in only the batches after it, so reading
costs the number of keys plus recent changes rather than the whole history.
A snapshot is never rewritten: a retried batch finds it in place, and a
snapshot left incomplete by a failure (no ``_SUCCESS`` marker) is ignored.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

BATCH = "batch_id"
SNAPSHOT = "upto_batch"
# Batches between two snapshots of a streaming result table.
COMPACT_EVERY = 100


def write_batch(changed: DataFrame, batch_id: int, table_path: str) -> None:
    """Write one micro-batch's changed rows, replacing an earlier try of the same batch."""
    changed.write.mode("overwrite").parquet(os.path.join(table_path, f"{BATCH}={batch_id}"))


def snapshot_root(table_path: str) -> str:
    return table_path.rstrip("/") + "_snapshots"


def latest_snapshot(spark: SparkSession, table_path: str, at_most: int | None = None) -> int | None:
    """The highest batch covered by a complete snapshot (at most ``at_most``), or None.

    Lists the snapshot folder through the cluster's file system, so it works
    on shared storage as well as on local disk.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(snapshot_root(table_path))
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith(f"{SNAPSHOT}="):
            continue
        upto = int(name.split("=", 1)[1])
        complete = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
        if complete and (at_most is None or upto <= at_most):
            found.append(upto)
    return max(found, default=None)


def write_snapshot(
    spark: SparkSession, table_path: str, keys: Sequence[str], schema: StructType, upto_batch: int
) -> None:
    """Write the current rows as of ``upto_batch``, unless that snapshot exists already."""
    current = read_current(spark, table_path, keys, schema, upto_batch=upto_batch)
    current.write.mode("ignore").parquet(
        os.path.join(snapshot_root(table_path), f"{SNAPSHOT}={upto_batch}")
    )


def batch_writer(
    table_path: str, keys: Sequence[str], schema: StructType, compact_every: int = COMPACT_EVERY
):
    """A ``foreachBatch`` function: write the batch, and every ``compact_every`` batches a snapshot."""

    def write(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, batch_id, table_path)
        if compact_every and (batch_id + 1) % compact_every == 0:
            write_snapshot(changed.sparkSession, table_path, keys, schema, batch_id)

    return write


def read_current(
    spark: SparkSession,
    table_path: str,
    keys: Sequence[str],
    schema: StructType,
    upto_batch: int | None = None,
) -> DataFrame:
    """The current row per key: the one written by the latest batch.

    ``schema`` describes the rows the batches write. Starts from the newest
    complete snapshot and reads only the batch folders after it (a filter on
    the folder's batch number, which prunes the others unread). With
    ``upto_batch`` later batches are left out. The ``max_by`` aggregation
    combines rows map-side, so keys updated by many batches do not gather in
    one task.
    """
    with_batch = StructType([*schema.fields, StructField(BATCH, IntegerType())])
    log = spark.read.schema(with_batch).parquet(table_path)
    if upto_batch is not None:
        log = log.filter(F.col(BATCH) <= upto_batch)
    snapshot = latest_snapshot(spark, table_path, upto_batch)
    if snapshot is not None:
        base = spark.read.schema(schema).parquet(
            os.path.join(snapshot_root(table_path), f"{SNAPSHOT}={snapshot}")
        )
        log = base.withColumn(BATCH, F.lit(snapshot)).unionByName(
            log.filter(F.col(BATCH) > snapshot)
        )
    values = [c for c in log.columns if c not in (*keys, BATCH)]
    latest = F.max_by(F.struct(*values), F.col(BATCH)).alias("row")
    return log.groupBy(*keys).agg(latest).select(
        *keys, *[F.col(f"row.{c}").alias(c) for c in values]
    )


def stream_source_path(path: str) -> tuple[str, dict[str, str]]:
    """Folder and options for streaming a table stored as a folder or as one file.

    A file source watches a folder; a table kept as a single file is read
    through its folder with a filter on its file name.
    """
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        return os.path.dirname(local), {"pathGlobFilter": os.path.basename(local)}
    return path, {}
