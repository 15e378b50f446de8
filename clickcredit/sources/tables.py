"""Readers for the tracker, CRM and ad-spend tables.

Every reader applies the declared schema instead of inferring one, and checks
the stored column types against it first, so a feed that changed a type fails
at once instead of producing nulls or shifted values. Nothing is cleaned:
repeated rows, nulls and case or white-space variants stay as stored.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickcredit.sources.schemas import AD_SPEND, LEAD_CLOSINGS, LEADS, SESSIONS


class SchemaMismatch(ValueError):
    """A stored table does not carry a declared column with its declared type."""


def check_stored_schema(stored: StructType, declared: StructType, where: str) -> None:
    """Raise if a declared column is missing from ``stored`` or has another type."""
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        found = stored_types.get(field.name)
        if found is None:
            problems.append(f"{field.name}: missing")
        elif found != field.dataType:
            problems.append(
                f"{field.name}: stored {found.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def listed_files(spark: SparkSession, path: str) -> str:
    """A digest of every file below ``path`` with its size and modification time.

    The file system is asked once for the whole listing; no file is read.
    """
    jvm = spark.sparkContext._jvm
    table = jvm.org.apache.hadoop.fs.Path(path)
    file_system = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = jvm.org.apache.hadoop.util.functional.RemoteIterators.toList(
        file_system.listFiles(table, True)
    )
    listing = re.sub(r"access_time=\d+", "", files.toString())
    return hashlib.sha256(listing.encode()).hexdigest()


# Files whose types were found right, by path and declared schema.
_checked_files: dict[tuple[str, str], str] = {}


def read_parquet_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking the stored types.

    The check reads the footers of all files, in parallel, and is repeated
    only when a file was added, removed or written again since. The returned
    DataFrame is a plain scan, so filters and column selections of later steps
    reach the Parquet reader.
    """
    table, files = (path, schema.json()), listed_files(spark, path)
    if _checked_files.get(table) != files:
        try:
            stored = spark.read.option("mergeSchema", "true").parquet(path).schema
        except (PySparkException, Py4JJavaError) as problem:
            if "MERGE" not in str(problem).upper():
                raise
            raise SchemaMismatch(f"{path}: files of different types: {problem}") from problem
        check_stored_schema(stored, schema, path)
        _checked_files[table] = files
    return spark.read.schema(schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def scan_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site visits: visitor_id, visit_date, source, medium, campaign."""
    return read_parquet_table(spark, table_path(tables_dir, "sessions"), SESSIONS)


def scan_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CRM leads; lead_id stays text so leading zeros survive."""
    return read_parquet_table(spark, table_path(tables_dir, "leads"), LEADS)


def scan_vk_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily spend lines of the VK ad platform."""
    return read_parquet_table(spark, table_path(tables_dir, "vk_ads"), AD_SPEND)


def scan_ya_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily spend lines of the Yandex ad platform."""
    return read_parquet_table(spark, table_path(tables_dir, "ya_ads"), AD_SPEND)


def scan_lead_closings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CRM's log of closed leads: closing_id, lead_id, closed_at, status_id."""
    return read_parquet_table(spark, table_path(tables_dir, "lead_closings"), LEAD_CLOSINGS)


class MarketingTables:
    """The inputs of the attribution jobs; a table is read when a job first uses it."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self._source = (spark, tables_dir)

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> MarketingTables:
        return cls(spark, tables_dir)

    @cached_property
    def sessions(self) -> DataFrame:
        return scan_sessions(*self._source)

    @cached_property
    def leads(self) -> DataFrame:
        return scan_leads(*self._source)

    @cached_property
    def lead_closings(self) -> DataFrame:
        return scan_lead_closings(*self._source)

    @cached_property
    def vk_ads(self) -> DataFrame:
        return scan_vk_ads(*self._source)

    @cached_property
    def ya_ads(self) -> DataFrame:
        return scan_ya_ads(*self._source)

    @property
    def ad_feeds(self) -> tuple[DataFrame, DataFrame]:
        return (self.vk_ads, self.ya_ads)
