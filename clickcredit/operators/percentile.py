"""Exact discrete percentiles from counts per value."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_WHOLE = "decimal(20,0)"


def discrete_percentile(
    counts: DataFrame, keys: Sequence[str], value: str, count: str, share: float, out: str
) -> DataFrame:
    """The smallest value that at least ``share`` of a group's rows do not exceed.

    ``counts`` holds one row per group and value with the number of rows that
    have it, so a group costs as many rows as it has different values. Null
    values are not counted; a group with nothing else gets null. Adds the
    group's counted rows as ``rows``.
    """
    known = F.when(F.col(value).isNotNull(), F.col(count)).otherwise(F.lit(0))
    group = Window.partitionBy(*keys)
    running = group.orderBy(F.col(value).asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = counts.select(
        *keys,
        value,
        F.sum(known).over(group).alias("_rows"),
        F.sum(known).over(running).alias("_upto"),
    )
    # the share as the fraction it is written as, compared in whole numbers
    top, bottom = (F.lit(n).cast("decimal(18,0)") for n in Fraction(str(share)).as_integer_ratio())
    reached = F.col("_upto").cast(_WHOLE) * bottom >= F.col("_rows").cast(_WHOLE) * top
    return ranked.groupBy(*keys).agg(
        F.max("_rows").alias("rows"),
        F.min(F.when(reached, F.col(value))).alias(out),
    )
