"""Splitting hot join keys.

A tracker's bot or a shared cookie can own a large share of all visits. In a
shuffle join every row of one key lands in one task, so such a key would make
one task read a large share of the table. Here the rows of a hot key are
spread over salt values on the large side, one per ``min_rows`` rows of the key, and the few matching
rows of the other side are copied once per salt value. Keys below the
threshold keep salt 0 and are not copied, so the join costs one extra
aggregation over the key column and nothing else.

The list of hot keys is broadcast. Its size is bounded: at most
``rows / min_rows`` keys can each hold ``min_rows`` rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of one key above which one task should not process the key alone.
HOT_KEY_ROWS = 2_000_000

# Keys are counted by hash in this many buckets where the exact count of each is not needed.
KEY_BUCKETS = 1 << 16

SALT = "_salt"
_HOT = "_hot"


def hot_keys(df: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Key values holding at least ``min_rows`` rows of ``df``, and how many ``pieces`` to cut.

    A key is cut into twice as many pieces as ``min_rows`` fits into its rows,
    so a piece stays below that size however large the key grows.

    The count is a partial (map-side) aggregation, so the hot keys themselves
    do not pile up in one task while they are counted.
    """
    return (
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") >= F.lit(min_rows))
        .select(*keys, F.ceil(F.col("count") * 2 / F.lit(min_rows)).cast("int").alias("pieces"))
    )


def _tag_hot(df: DataFrame, keys: Sequence[str], hot: DataFrame) -> DataFrame:
    renamed = hot.select(
        *[F.col(k).alias(f"_hot_{i}") for i, k in enumerate(hot.columns[:-1])],
        F.col("pieces").alias(_HOT),
    )
    cond = None
    for i, k in enumerate(keys):
        c = df[k].eqNullSafe(renamed[f"_hot_{i}"])
        cond = c if cond is None else cond & c
    tagged = df.join(F.broadcast(renamed), cond, "left")
    return tagged.drop(*[f"_hot_{i}" for i in range(len(keys))])


def salt_hot_keys(
    large: DataFrame,
    large_keys: Sequence[str],
    small: DataFrame,
    small_keys: Sequence[str],
    min_rows: int = HOT_KEY_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to both sides of a join on hot keys of ``large``.

    Join the results on the original keys plus ``_salt``. Each row of
    ``large`` gets one salt value (a hash of the whole row, so a recomputed
    task assigns the same value), and each row of ``small`` whose key is hot
    is repeated for every salt value. The join result is the same as without
    salt, for inner and for outer joins preserving ``large``.
    """
    hot = hot_keys(large, large_keys, min_rows)
    large_tagged = _tag_hot(large, large_keys, hot)
    row_hash = F.xxhash64(*[F.col(c) for c in large.columns])
    large_salted = large_tagged.withColumn(
        SALT,
        F.when(F.col(_HOT).isNotNull(), F.pmod(row_hash, F.col(_HOT))).otherwise(F.lit(0)).cast("int"),
    ).drop(_HOT)
    small_tagged = _tag_hot(small, small_keys, hot.toDF(*small_keys, "pieces"))
    small_salted = small_tagged.withColumn(
        SALT,
        F.explode(
            F.when(F.col(_HOT).isNotNull(), F.sequence(F.lit(0), F.col(_HOT) - 1)).otherwise(
                F.array(F.lit(0))
            )
        ),
    ).drop(_HOT)
    return large_salted, small_salted


def spread_hot_keys(
    large: DataFrame, key: str, by: Column, min_rows: int = HOT_KEY_ROWS
) -> tuple[DataFrame, Callable[[DataFrame, str], DataFrame]]:
    """Add a ``_salt`` column to ``large`` that keeps rows with equal ``key`` and ``by`` together.

    Also returns a function of (table, key column) that repeats the rows of a
    small table for every salt value of their key. Keys are counted in hash
    buckets, so counting shuffles a few rows per task however many keys there
    are; the other keys of a hot bucket are spread along with the hot one.
    """

    def bucket(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(KEY_BUCKETS))

    hot = F.broadcast(
        hot_keys(large.select(bucket(key).alias("_bucket")), ["_bucket"], min_rows).withColumnRenamed(
            "pieces", _HOT
        )
    )

    def tagged(df: DataFrame, column: str) -> DataFrame:
        pieces = F.coalesce(F.col(_HOT), F.lit(1))
        return df.withColumn("_bucket", bucket(column)).join(hot, "_bucket", "left").withColumn(_HOT, pieces)

    def repeated(df: DataFrame, column: str) -> DataFrame:
        salts = F.explode(F.sequence(F.lit(0), F.col(_HOT) - 1))
        return tagged(df, column).withColumn(SALT, salts).drop("_bucket", _HOT)

    salt = F.pmod(F.xxhash64(by), F.col(_HOT)).cast("int")
    return tagged(large, key).withColumn(SALT, salt).drop("_bucket", _HOT), repeated
