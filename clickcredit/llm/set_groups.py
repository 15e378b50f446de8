"""Comparing all sets of a group with each other, however large the group is."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups beyond one of these are spread over tasks.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 4_000_000


def dealt_to_tasks(members: DataFrame, threshold: int) -> DataFrame:
    """Add ``meeting`` to (member, n_shingles, neighbourhood); similar sets share one.

    Small neighbourhoods meet at once. In a large one, the size class of a set
    rises by one with each factor 100 / ``threshold``; similar sets are at most
    one class apart and meet by the higher one. Classes still too large are
    cut into pieces that meet two by two.
    """
    weight = F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)
    crowded = members.groupBy("neighbourhood").agg((weight > 1).alias("crowded"))
    size_class = F.floor(F.log(F.col("n_shingles")) / math.log(100 / threshold)).cast("int")
    ranges = members.join(crowded, "neighbourhood").select(
        "*",
        F.explode(F.when(F.col("crowded"), F.array(size_class, size_class + 1)).otherwise(F.array(F.lit(0)))).alias("range"),
        F.when(F.col("crowded"), size_class).otherwise(F.lit(0)).alias("class"),
    )
    pieces = (
        ranges.groupBy("neighbourhood", "range")
        .agg(F.max("class").alias("highest"), weight.alias("weight"))
        # without a set of its own class, a range only repeats the one below
        .where("highest = range")
        .withColumn("pieces", F.when(F.col("weight") > 1, F.ceil("weight") + 1).otherwise(1).cast("int"))
    )
    piece = F.pmod(F.xxhash64("member"), F.col("pieces")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("pieces") - 1), lambda p: (p != piece) | (F.col("pieces") == 1))
    return ranges.join(pieces, ["neighbourhood", "range"]).select(
        "member",
        F.explode(
            F.transform(
                others,
                lambda p: F.struct("neighbourhood", "range", F.least(p, piece).alias("one"), F.greatest(p, piece).alias("two")),
            )
        ).alias("meeting"),
    )


def shared_values(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two different sets share, by products of their incidence matrix."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # values of one set only add to no pair
    number = np.cumsum(count > 1) - 1
    several = count[column] > 1
    owners, column = owners[several], number[column[several]]
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 8192
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, (first, first + width)))
        held = np.zeros((len(sets), width), dtype=np.float32)
        held[owners[part], column[part] - first] = 1
        shared += held @ held.T
    return shared


def smallest_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links (the diagonal included), the first row it leads to."""
    group = np.arange(len(linked))
    while True:
        # the smallest place is handed on along links until nothing changes
        lowest = np.where(linked, group, len(group)).min(axis=1)
        if (lowest == group).all():
            return group
        group = lowest
