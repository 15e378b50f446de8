"""Reading corpus tables and cutting lineage through the shared work folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.session import new_work_path

# Removes a query's shuffle files when it ends, instead of at some later garbage collection.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id and text of every document."""
    return texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def texts(docs: DataFrame) -> DataFrame:
    """The two columns the operators read; other columns never reach them."""
    return docs.select("doc_id", F.col("text").cast("string").alias("text"))


def unused_name(name: str, columns: Iterable[str]) -> str:
    """``name``, with underscores before it until no column is called that in any case."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def written(df: DataFrame, name: str, row_group_bytes: int | None = None) -> DataFrame:
    """Write a table below the shared work folder and read it back.

    Later jobs start from the files, so a lost executor costs no recomputation
    of what came before, and several readers do not repeat the work. Shuffle
    files behind the table are not needed after that and go at once.

    Writers hold a row group in memory and readers may decode all of one at
    once, so a table of very large rows needs small ``row_group_bytes``.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    writer = df.write.option("compression", "zstd")
    if row_group_bytes:
        # by default the size is first looked at after 100 rows
        writer = writer.option("parquet.block.size", row_group_bytes).option("parquet.page.size.row.check.min", 1)
    try:
        writer.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
