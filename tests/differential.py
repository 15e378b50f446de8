"""Compare a job's DataFrame with its reference SQL run by DuckDB.

Both sides read the same Parquet files; DuckDB sees each table as a view
named after it. Results are compared as multisets of rows, with column names
and types checked first.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("sessions", "leads", "vk_ads", "ya_ads")

_DUCK_TO_SPARK = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
}


def duckdb_result(tables_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    con = duckdb.connect()
    try:
        for t in TABLES:
            path = os.path.join(tables_dir, f"{t}.parquet")
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
        cur = con.execute(sql)
        cols = [(d[0], _DUCK_TO_SPARK.get(str(d[1]), str(d[1]))) for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def compare(df: DataFrame, tables_dir: str, sql: str) -> list[str]:
    """Differences between ``df`` and ``sql`` (empty when they agree)."""
    problems = []
    duck_cols, duck_rows = duckdb_result(tables_dir, sql)
    spark_cols = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if [c for c, _ in spark_cols] != [c for c, _ in duck_cols]:
        problems.append(f"columns differ: spark {spark_cols} duckdb {duck_cols}")
        return problems
    if spark_cols != duck_cols:
        problems.append(f"types differ: spark {spark_cols} duckdb {duck_cols}")
    spark_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    duck_rows = [tuple(_norm(v) for v in r) for r in duck_rows]
    a, b = Counter(spark_rows), Counter(duck_rows)
    if a != b:
        only_spark = list((a - b).elements())
        only_duck = list((b - a).elements())
        problems.append(
            f"rows differ: spark {len(spark_rows)} duckdb {len(duck_rows)}; "
            f"only in spark {sorted(only_spark, key=_key)[:3]}; "
            f"only in duckdb {sorted(only_duck, key=_key)[:3]}"
        )
    return problems
