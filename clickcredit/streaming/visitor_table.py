"""The attribution table of a visit stream: one row per visitor, updated in place.

The table is a folder of Parquet files in one subfolder per bucket of visitor
ids, so a plain read of the folder gives the current attribution. A batch of
visits rewrites only the buckets of its visitors: each visitor keeps the later
of the stored and the new visit, and leads are attached again. Taking the
latest is the same however often it is done, so a batch that runs twice
changes nothing, and no state besides the table is kept.

A bucket's new rows are first written to a folder of their own and then take
the old ones' place. If a run is stopped in between, the next one finds the
complete new rows of that batch and only puts them in place again, so no
visitor is lost with a half-replaced bucket.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from clickcredit.operators.attribution import (
    ATTRIBUTED,
    CHANNEL,
    attach_first_lead,
    latest_visit_per_visitor,
)
from clickcredit.sources.schemas import LEADS, SESSIONS

BUCKET = "visitor_bucket"
# Buckets of a table; it must stay the same for as long as the table lives.
BUCKETS = 64

_VISIT_TYPES = {"visit_date": "visit_date", **dict(zip(CHANNEL, ["source", "medium", "campaign"], strict=True))}
ATTRIBUTION = StructType(
    [StructField("visitor_id", SESSIONS["visitor_id"].dataType)]
    + [StructField(name, SESSIONS[column].dataType) for name, column in _VISIT_TYPES.items()]
    + [StructField(name, LEADS[name].dataType) for name in ATTRIBUTED[1 + len(_VISIT_TYPES) :]]
)
_STORED = StructType([*ATTRIBUTION.fields, StructField(BUCKET, IntegerType())])


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def read_attribution(spark: SparkSession, table_path: str) -> DataFrame:
    """The attribution as of the last batch; no rows if no paid visit has arrived yet."""
    if not _exists(spark, table_path):
        return spark.createDataFrame([], ATTRIBUTION)
    return spark.read.schema(_STORED).parquet(table_path).select(*ATTRIBUTED)


def _merged(visits: DataFrame, leads: DataFrame, table_path: str, buckets: int) -> DataFrame:
    """The new rows of every bucket that holds a visitor of ``visits``."""
    spark = visits.sparkSession
    bucket = F.pmod(F.xxhash64("visitor_id"), F.lit(buckets)).cast("int")
    latest = visits
    if _exists(spark, table_path):
        touched = [row[0] for row in visits.select(bucket).distinct().collect()]
        stored = spark.read.schema(_STORED).parquet(table_path).where(F.col(BUCKET).isin(touched))
        latest = visits.unionByName(
            stored.select("visitor_id", "visit_date", *[F.col(c).alias(_VISIT_TYPES[c]) for c in CHANNEL])
        )
    credited = attach_first_lead(latest_visit_per_visitor(latest), leads)
    return credited.select(*ATTRIBUTED, bucket.alias(BUCKET))


def add_visits(
    visits: DataFrame, batch_id: int, leads: DataFrame, table_path: str, buckets: int = BUCKETS
) -> None:
    """Bring the table up to date with one batch of paid visits.

    The batch's rows wait in one of two folders beside the table, which the
    next batch but one overwrites.
    """
    spark = visits.sparkSession
    waiting = os.path.join(f"{table_path.rstrip('/')}_incoming", str(batch_id % 2))
    rows = os.path.join(waiting, f"batch_id={batch_id}")
    if not (_exists(spark, os.path.join(waiting, "_SUCCESS")) and _exists(spark, rows)):
        merged = _merged(visits, leads, table_path, buckets)
        merged.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").partitionBy(
            "batch_id"
        ).parquet(waiting)
        if not _exists(spark, rows):
            return
    (
        spark.read.schema(_STORED)
        .parquet(rows)
        .repartition(BUCKET)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(table_path)
    )
