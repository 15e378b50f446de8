"""Streaming jobs: attribution and daily traffic kept current as visits arrive.

Visits are read as a file stream in arrival order, late visits included; no
watermark is set, because no visit may be dropped for lateness. A stopped job
resumes from its last committed batch without losing or counting a visit
twice. The attribution is updated in the result table itself (see
:mod:`clickcredit.streaming.visitor_table`) and needs no streaming state; the
visits per day are running counts, one per calendar day, whose changes are
published batch by batch (see :mod:`clickcredit.streaming.keyed_log`).
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from clickcredit.functions.calendar import date_text, to_day, week_start
from clickcredit.operators.filters import ORGANIC, paid_sessions
from clickcredit.session import shared_work_dir
from clickcredit.sources.schemas import SESSIONS
from clickcredit.sources.tables import scan_leads, table_path
from clickcredit.streaming.keyed_log import COMPACT_EVERY, batch_writer, read_current, stream_source_path
from clickcredit.streaming.visitor_table import BUCKETS, add_visits, read_attribution

DAY_COUNT = StructType([StructField("day", DateType()), StructField("count_visitor", LongType())])


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job keeps its checkpoint and its result table."""

    checkpoint: str
    table: str

    @classmethod
    def below(cls, root: str) -> StreamFolders:
        return cls(os.path.join(root, "checkpoint"), os.path.join(root, "table"))

    @classmethod
    def of_job(cls, spark: SparkSession, job: str, tables_dir: str) -> StreamFolders:
        """The same folders for every run of a job over the same tables, so later runs resume."""
        tables = hashlib.sha256(tables_dir.encode()).hexdigest()[:16]
        return cls.below(os.path.join(shared_work_dir(spark), f"{job}-{tables}"))


def read_visit_stream(spark: SparkSession, sessions_path: str, files_per_batch: int | None = None) -> DataFrame:
    """Visits as a stream of files in arrival order, with the declared schema."""
    folder, options = stream_source_path(sessions_path)
    reader = spark.readStream.schema(SESSIONS).options(**options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(query_builder, folders: StreamFolders, process_available_only: bool):
    writer = query_builder.option("checkpointLocation", folders.checkpoint)
    if process_available_only:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if process_available_only:
        query.awaitTermination()
    return query


def start_last_paid_click(
    visits: DataFrame,
    leads: DataFrame,
    folders: StreamFolders,
    organic: str = ORGANIC,
    process_available_only: bool = True,
    buckets: int = BUCKETS,
):
    """Keep the last-paid-click table current; returns the streaming query.

    A late visit newer than the current choice replaces it; an older one
    changes nothing. Leads that arrive later are attached when a new visit
    next touches their visitor's bucket.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        add_visits(batch, batch_id, leads, folders.table, buckets)

    builder = paid_sessions(visits, organic).writeStream.foreachBatch(update)
    return _run(builder, folders, process_available_only)


def start_daily_visits(
    visits: DataFrame,
    folders: StreamFolders,
    process_available_only: bool = True,
    compact_every: int = COMPACT_EVERY,
):
    """Keep the visit count per calendar day current; returns the streaming query."""
    daily = visits.groupBy(to_day(F.col("visit_date")).alias("day")).agg(
        F.count("visitor_id").alias("count_visitor")
    )
    builder = daily.writeStream.outputMode("update").foreachBatch(
        batch_writer(folders.table, ["day"], DAY_COUNT, compact_every)
    )
    return _run(builder, folders, process_available_only)


def current_daily_visits(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Visits per day as of the last committed batch, labelled like the batch report."""
    daily = read_current(spark, folders.table, ["day"], DAY_COUNT)
    return daily.select(
        week_start(F.col("day")).alias("start_week"),
        date_text(F.col("day")).alias("dates"),
        F.col("count_visitor").cast("long").alias("count_visitor"),
    )


def last_paid_click_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the visits not seen yet into the attribution table and return it.

    The table and the stream's position lie in ``work_dir``, by default a
    folder of this job and these tables below the shared work folder.
    """
    folders = (
        StreamFolders.below(work_dir)
        if work_dir
        else StreamFolders.of_job(spark, "last_paid_click_stream", tables_dir)
    )
    visits = read_visit_stream(spark, table_path(tables_dir, "sessions"))
    start_last_paid_click(visits, scan_leads(spark, tables_dir), folders)
    return read_attribution(spark, folders.table)


def daily_visits_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the visits not seen yet into the counts per day and return them.

    ``work_dir`` as in :func:`last_paid_click_stream`.
    """
    folders = (
        StreamFolders.below(work_dir)
        if work_dir
        else StreamFolders.of_job(spark, "daily_visits_stream", tables_dir)
    )
    visits = read_visit_stream(spark, table_path(tables_dir, "sessions"))
    start_daily_visits(visits, folders)
    return current_daily_visits(spark, folders)
