"""CSV export for analysts, and reading an export back.

The format: UTF-8, a header row, null as an empty unquoted field, quotes
doubled inside quoted values, white space kept at both ends of a value, and
zoneless timestamps as ``yyyy-MM-dd HH:mm:ss.SSS``. Values with line breaks
are quoted, so the reader parses records across lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
DATE_FORMAT = "yyyy-MM-dd"

_COMMON_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
}

WRITE_OPTIONS = {
    **_COMMON_OPTIONS,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escapeQuotes": "true",
}

READ_OPTIONS = {
    **_COMMON_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV files in the new folder ``path``.

    ``single_file`` gathers the rows into one file; use it only for results of
    bounded size such as a top-k report. Large tables are written by every
    task in parallel.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export with its declared schema, failing on malformed rows."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
