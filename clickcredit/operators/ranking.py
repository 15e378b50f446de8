"""Numbering rows within a key without one task per key.

``row_number() over (partition by key order by ...)`` sends all rows of a key
to one task. That is fine for ordinary visitors but not for a bot owning a
large share of the visits. Keys with at least ``hot_key_rows`` rows take
another way: their equal rows are counted instead of carried, the rest is
numbered second by second, and every second's numbers are moved on by the
rows of the seconds before it. Last, each counted row is written out again, in
pieces of at most ``rows_per_slice`` rows that any task can take. So neither
many visits over time nor many in one instant gather in one task.

Each row of the visit table is shuffled once for its numbering; a pass over
the key column finds the hot keys first. Their list is broadcast: at most
``rows / hot_key_rows`` keys can be hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.calendar import period_of
from clickcredit.operators.filters import ORGANIC, paid_sessions
from clickcredit.operators.skew import HOT_KEY_ROWS

# Columns of the numbering of hot keys.
_HOT, _SECOND, _COPIES = "_hot_key", "_second", "_copies"
_BEFORE, _EARLIER, _FROM = "_before", "_earlier", "_from"
# The place of rows without a time: after every second, so first when newest come first.
_UNDATED = (1 << 63) - 1


def number_within_key(
    df: DataFrame,
    key: str,
    latest_first: str,
    order: Sequence[Column],
    out: str,
    hot_key_rows: int = HOT_KEY_ROWS,
    rows_per_slice: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each ``key`` in ``order``.

    ``order`` must start with the zoneless timestamp ``latest_first``
    descending, nulls first; later order columns break ties. Rows equal in
    every order column take their numbers in any order.
    """
    hot = df.groupBy(key).count().where(F.col("count") >= hot_key_rows).select(F.col(key).alias(_HOT))
    is_hot = df[key].eqNullSafe(hot[_HOT])
    ordinary = df.join(F.broadcast(hot), is_hot, "left_anti").withColumn(
        out, F.row_number().over(Window.partitionBy(key).orderBy(*order))
    )
    crowded = number_crowded_keys(
        df.join(F.broadcast(hot), is_hot, "left_semi"),
        key,
        latest_first,
        order,
        out,
        rows_per_slice or hot_key_rows,
    )
    return ordinary.unionByName(crowded)


def number_crowded_keys(
    df: DataFrame, key: str, latest_first: str, order: Sequence[Column], out: str, rows_per_slice: int
) -> DataFrame:
    """As :func:`number_within_key`, for keys with more rows than one task should take."""
    second = F.coalesce(period_of(F.col(latest_first), 1), F.lit(_UNDATED))
    alike = (
        df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(_COPIES)).withColumn(_SECOND, second)
    )

    def running(window) -> Column:
        before = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(_COPIES).over(before), F.lit(0))

    numbered = alike.withColumn(_BEFORE, running(Window.partitionBy(key, _SECOND).orderBy(*order)))
    seconds = alike.groupBy(F.col(key).alias(_HOT), F.col(_SECOND).alias(_EARLIER + _SECOND)).agg(
        F.sum(_COPIES).alias(_COPIES)
    )
    newest_first = Window.partitionBy(_HOT).orderBy(F.desc(_EARLIER + _SECOND))
    offsets = seconds.withColumn(_EARLIER, running(newest_first)).drop(_COPIES)
    placed = numbered.join(
        offsets, F.col(key).eqNullSafe(F.col(_HOT)) & (F.col(_SECOND) == F.col(_EARLIER + _SECOND))
    )
    pieces = placed.withColumn(
        _FROM, F.explode(F.sequence(F.lit(1).cast("long"), F.col(_COPIES), F.lit(rows_per_slice).cast("long")))
    ).repartition(_SECOND, _BEFORE, _FROM)
    last = F.least(F.col(_FROM) + rows_per_slice - 1, F.col(_COPIES))
    copies = pieces.withColumn(out, F.explode(F.sequence(F.col(_FROM), last)))
    number = F.col(_EARLIER) + F.col(_BEFORE) + F.col(out)
    return copies.select(*df.columns, number.cast("int").alias(out))


def session_recency_rank(sessions: DataFrame, organic: str = ORGANIC, **slicing) -> DataFrame:
    """Each paid visit with ``rang``: 1 for the visitor's newest paid visit.

    Visits without a time come first; visits at the same instant are ordered
    by source, medium and campaign. Columns as in sessions plus rang.
    """
    order = [
        F.col("visit_date").desc_nulls_first(),
        F.col("source").asc_nulls_last(),
        F.col("medium").asc_nulls_last(),
        F.col("campaign").asc_nulls_last(),
    ]
    return number_within_key(
        paid_sessions(sessions, organic), "visitor_id", "visit_date", order, "rang", **slicing
    )
