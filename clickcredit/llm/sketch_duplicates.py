"""Near duplicates by bottom-k sketches of word shingles.

A document's set is its distinct five-word shingles, hashed by one function;
its sketch keeps the smallest hashes. Documents with equal sets are one set
from then on. Sets take part in inverted lists of the values they retain,
rarest first and only as many as two similar sets could miss; sets on a common
list form a neighbourhood. Within one, sketches are compared as a sample of
both sets together, and pairs that could be similar are verified on the full
sets. What is returned are each set's connected links, never a group's pairs.

A neighbourhood too large for a task is cut: first into ranges of set size, as
similar sets are of similar size, then into pieces, of which every two meet in
some task. Sets that share nothing with others leave after the first count, so
most documents are read once.

Sizes of sketches are such that two sets over the threshold miss each other
with a chance of about one in a billion (sets below 64 shingles: never).

Odd input: case of A-Z does not matter. A text of fewer than five words has
its whole sequence as its only shingle. Null and empty texts and those without
words have an empty set, which is linked with nothing. Rows with equal ids are
one document for links. A very long text is handled by one task, with about 40
bytes per byte of text. Columns besides doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.components import connected_components
from clickcredit.llm.set_groups import dealt_to_tasks, shared_values, smallest_linked
from clickcredit.llm.tables import documents, texts, written
from clickcredit.llm.text_arrays import LOWER, find_words, hash_windows, hash_words, slices, text_bytes

SHINGLE_WORDS = 5
# Similar from this many hundredths of intersection by union on.
THRESHOLD = 85
RETAINED = 64
# Retained values that two similar sets share at least, but for one pair in a billion.
SHARED = 34


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    words = find_words(data, offsets)
    hashes = hash_words(data, words)
    for first, last in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        width = min(SHINGLE_WORDS, last - first)
        yield np.unique(hash_windows(hashes[first:last], width)) if width else hashes[:0]


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a digest of the whole set (null if empty) and the retained values."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch["text"]))
            # Two sums over the mixed values tell sets apart as 128 bits do.
            digests = [
                f"{int(s.sum()):016x}{int((s * (s >> np.uint64(7) | np.uint64(1))).sum()):016x}" if len(s) else None
                for s in sets
            ]
            kept = [s[:RETAINED].view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(digests, pa.string()),
                    pa.array(kept, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "digest", "retained"],
            )

    return texts(docs).mapInArrow(
        sketch, "doc_id long, n_shingles long, digest string, retained array<long>"
    )


def full_sets(docs: DataFrame) -> DataFrame:
    """doc_id and the whole set of each document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [s.view(np.int64) for s in shingle_sets(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"]
            )

    return docs.mapInArrow(read, "doc_id long, shingles array<long>")


def neighbourhoods(sets: DataFrame) -> DataFrame:
    """(doc_id, neighbourhood) of every set that shares a listed value with another.

    ``sets`` has doc_id, n_shingles and retained. Two similar sets share
    ``SHARED`` retained values or more, so they share one of the rarest ones
    that remain when all but ``SHARED`` - 1 are taken. Values of one set only
    are rarest of all; a set with too few others has no similar set.
    """
    values = sets.select("doc_id", "n_shingles", F.explode("retained").alias("value"))
    common = values.groupBy("value").count().where("count > 1")
    needed = F.least(F.lit(SHARED), F.ceil(F.col("n_shingles") * THRESHOLD / 100)).cast("int")
    lists = written(
        values.join(common, "value")
        .groupBy("doc_id", "n_shingles")
        .agg(F.array_sort(F.collect_list(F.struct("count", "value"))).alias("shared"))
        .where(F.size("shared") >= needed)
        .select("doc_id", F.explode(F.slice("shared", F.lit(1), F.size("shared") - needed + 1)).alias("entry"))
        .select("doc_id", "entry.value"),
        "retained-lists",
    )
    heads = lists.groupBy("value").agg(F.min("doc_id").alias("head"))
    near = lists.join(heads, "value").where("head != doc_id").select(F.col("head").alias("a"), F.col("doc_id").alias("b"))
    return connected_components(near.distinct()).select(
        F.col("node").alias("doc_id"), F.col("component").alias("neighbourhood")
    )


def similar_sets(sets: list[np.ndarray]) -> np.ndarray:
    """Which sets are over the threshold, as a matrix; each set is similar to itself.

    The sketches of two sets are merged to a sample of their union: all values
    up to the smaller of the two largest retained ones. The share of common
    values in it estimates the similarity; only sets with a partner that could
    pass are compared in full.
    """
    kept = [s[:RETAINED] for s in sets]
    # a set retained whole sets no bound
    upto = np.array([s[RETAINED - 1] if len(s) > RETAINED else ~np.uint64(0) for s in sets], np.uint64)
    within = np.array([np.searchsorted(k, upto, side="right") for k in kept], dtype=np.float32)
    common = shared_values(kept)
    possible = common >= SHARED / RETAINED * (within + within.T - common)
    np.fill_diagonal(possible, False)
    similar = np.eye(len(sets), dtype=bool)
    chosen = np.flatnonzero(possible.any(axis=1))
    if len(chosen):
        sizes = np.array([len(sets[i]) for i in chosen], dtype=np.int64)
        both = shared_values([sets[i] for i in chosen]).astype(np.int64)
        passes = 100 * both >= THRESHOLD * (sizes[:, None] + sizes - both)
        similar[np.ix_(chosen, chosen)] |= passes & possible[np.ix_(chosen, chosen)]
    return similar


def linked_sets(meetings: DataFrame) -> DataFrame:
    """(a, b) for sets connected by links within a meeting: a is the smallest id of b's group."""

    def link(table: pa.Table) -> pa.Table:
        ids, column = table["doc_id"].to_numpy(), table["shingles"].combine_chunks()
        values = column.values.to_numpy().view(np.uint64)
        bounds = column.offsets.to_numpy()
        order = np.argsort(ids, kind="stable")
        similar = similar_sets([values[bounds[i] : bounds[i + 1]] for i in order])
        group = smallest_linked(similar)
        ids = ids[order]
        moved = ids[group] != ids
        return pa.table({"a": ids[group][moved], "b": ids[moved]})

    return meetings.groupBy("meeting").applyInArrow(link, "a long, b long")


def link_near_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with n_shingles and component_id, the smallest id its links lead to."""
    sketched = written(sketches(docs), "sketches")
    sets = written(
        sketched.where("digest IS NOT NULL")
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.first("retained").alias("retained")),
        "distinct-sets",
    )
    members = neighbourhoods(sets).join(sets.select("doc_id", "n_shingles"), "doc_id")
    meetings = written(
        dealt_to_tasks(members.withColumnRenamed("doc_id", "member"), THRESHOLD).withColumnRenamed("member", "doc_id"),
        "meetings",
    )
    wanted = texts(docs).join(meetings.select("doc_id").distinct(), "doc_id", "left_semi")
    links = written(linked_sets(meetings.join(full_sets(wanted), "doc_id")), "set-links")
    components = connected_components(links).withColumnRenamed("node", "first_id")
    same_set = sets.select("digest", "n_shingles", F.col("doc_id").alias("first_id"))
    return (
        sketched.select("doc_id", "n_shingles", "digest")
        .join(same_set, ["digest", "n_shingles"], "left")
        .join(components, "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their group of near duplicates; one document of each group is kept."""
    linked = link_near_duplicates(documents(spark, tables_dir))
    return linked.withColumn("kept", F.col("doc_id") == F.col("component_id"))
