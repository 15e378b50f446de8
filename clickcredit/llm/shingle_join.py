"""Link documents whose sets of five-word shingles are alike (exact Jaccard join).

Equal sets are collapsed first. All shingles have one common order, and two
different sets that are alike share a good part of the first half of each. So
only these halves are joined: a shingle found in one set alone leaves there, and
a set left with too few shared shingles has no partner and leaves whole. Most
sets do. The others are listed under the rarest of their shared shingles, as
many as an alike set could lack and one more; sets connected by common entries
form a neighbourhood.

Whole sets travel only within neighbourhoods. There all sets are compared in one
task, or in several if they are many, so a large group never turns into a table
of its pairs. A few parity bits bound how many shingles two sets differ in and
spare most pairs the full comparison, which decides.

Odd input: a null or empty text has no shingles and links with nothing; one to
four words count as one shingle. Rows with equal ids are separate texts, each
with the component of its own text. Columns besides doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.components import connected_components
from clickcredit.llm.set_groups import dealt_to_tasks, shared_values, smallest_linked
from clickcredit.llm.slot_filter import passes, slot_filter
from clickcredit.llm.tables import documents, texts, written
from clickcredit.llm.text_arrays import (
    LOWER,
    find_words,
    hash_windows,
    hash_words,
    mix,
    slices,
    text_bytes,
    window_starts,
)

SHINGLE_WORDS = 5
# Two sets link if 100 * shared >= SIMILARITY * united.
SIMILARITY = 75
# Alike sets share this part of their shingles, in hundredths, within what is joined of them.
# More makes the join larger and leaves fewer sets after it.
JOINED_OVERLAP = 25
# Shingles are packed for the join in stretches of this many.
STRETCH_SHINGLES = 4_000_000
# They are joined range by range; a range holds a share of this many shingles.
SHINGLES_PER_RANGE = 4_000_000
# Slots of the filter for sets: 8 MB as bits.
SET_SLOTS = 1 << 26
# Parity bits of a set, at least and at most.
PARITY_BITS = (512, 4096)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    words = find_words(data, offsets)
    hashes = hash_words(data, words)
    windows = hash_windows(hashes, SHINGLE_WORDS)[window_starts(words, SHINGLE_WORDS)]
    ends = np.cumsum(np.maximum(words.counts - SHINGLE_WORDS + 1, 0))
    for k, count in enumerate(words.counts.tolist()):
        if count >= SHINGLE_WORDS:
            yield np.unique(windows[ends[k] - count + SHINGLE_WORDS - 1 : ends[k]])
        else:
            few = hashes[words.bounds[k] : words.bounds[k + 1]]
            yield hash_windows(few, count) if count else few


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit key of a whole set."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def profile(docs: DataFrame) -> DataFrame:
    """doc_id, set size and the key of the set (null if empty) of every document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                ],
                ["doc_id", "n_shingles", "set_key"],
            )

    return texts(docs).mapInArrow(read, "doc_id long, n_shingles long, set_key long")


def least_shared(size: int) -> int:
    """Shingles that a set of this size shares at least with an alike one."""
    return -(-SIMILARITY * size // 100)


def joined_part(size: int) -> int:
    """How many of its first shingles a set takes to the join.

    An alike set lacks at most ``size - least_shared(size)`` of them. The rest,
    ``JOINED_OVERLAP`` hundredths of the smaller set, is in the joined part of both.
    """
    return min(size, size - least_shared(size) + -(-JOINED_OVERLAP * size // 100))


def overlap_needed(size: Column) -> Column:
    """Shingles that the joined parts of a set and of any alike set have in common at least."""
    smallest_partner = F.ceil(size * SIMILARITY / 100)
    return F.ceil(smallest_partner * JOINED_OVERLAP / 100).cast("int")


# A shingle of a set on its way to the join: 40 bits of it beside its range, and the set.
_ENTRY = np.dtype([("low", "<u4"), ("high", "u1"), ("set", "<i8")])


def _distinct(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries in order of shingle and set, each once, and where a new shingle starts."""
    entries = entries[np.lexsort((entries["set"], entries["low"], entries["high"]))]
    new = np.ones(len(entries), dtype=bool)
    new[1:] = (entries["low"][1:] != entries["low"][:-1]) | (entries["high"][1:] != entries["high"][:-1])
    kept = new.copy()
    kept[1:] |= entries["set"][1:] != entries["set"][:-1]
    return entries[kept], new[kept]


def shared_shingles(docs: DataFrame, ranges: int) -> DataFrame:
    """(set_key, shingle, sets) for the joined shingles that several different sets have.

    ``sets`` is their number. Shingles travel in packed form, 13 bytes each,
    with repeats of equal sets dropped on the way. ``ranges`` is chosen so that
    a range fits one task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[np.ndarray]] = {}
        held = 0

        def packed() -> pa.RecordBatch:
            rows = {r: _distinct(np.concatenate(part))[0].tobytes() for r, part in parts.items()}
            return pa.RecordBatch.from_arrays(
                [pa.array(list(rows), pa.int32()), pa.array(list(rows.values()), pa.binary())],
                ["range", "entries"],
            )

        for batch in slices(batches):
            sets = [s for s in shingle_sets(batch["text"]) if len(s)]
            if not sets:
                continue
            first = [s[: joined_part(len(s))] for s in sets]
            found = mix(np.concatenate(first))
            entries = np.empty(len(found), dtype=_ENTRY)
            entries["low"] = found & np.uint64(0xFFFFFFFF)
            entries["high"] = found >> np.uint64(32) & np.uint64(0xFF)
            entries["set"] = np.repeat([set_key(s) for s in sets], [len(s) for s in first])
            number = ((found >> np.uint64(40)) % np.uint64(ranges)).astype(np.int32)
            order = np.argsort(number, kind="stable")
            entries, bounds = entries[order], np.searchsorted(number[order], np.arange(ranges + 1))
            for r in np.flatnonzero(np.diff(bounds)).tolist():
                parts.setdefault(r, []).append(entries[bounds[r] : bounds[r + 1]])
            held += len(entries)
            if held >= STRETCH_SHINGLES:
                yield packed()
                parts, held = {}, 0
        if parts:
            yield packed()

    def join(group: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        entries, new = _distinct(
            np.concatenate([np.frombuffer(e.as_py(), dtype=_ENTRY) for e in table["entries"]])
        )
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(entries)))
        count = np.repeat(count, count)
        entries, count = entries[count > 1], count[count > 1]
        shingle = entries["low"].astype(np.int64) | entries["high"].astype(np.int64) << 32
        return pa.table(
            {
                "set_key": pa.array(np.ascontiguousarray(entries["set"])),
                "shingle": pa.array(shingle | group[0].as_py() << 40),
                "sets": pa.array(count.astype(np.int32)),
            }
        )

    rows = texts(docs).mapInArrow(read, "range int, entries binary")
    return rows.groupBy("range").applyInArrow(join, "set_key long, shingle long, sets int")


def neighbourhoods(shared: DataFrame, sizes: DataFrame) -> DataFrame:
    """(member, n_shingles, neighbourhood) of every set that may have an alike one.

    ``shared`` are the shared shingles, ``sizes`` has one row per set. Alike sets
    have ``overlap_needed`` of them in common, so they have one of the rarest in
    common that remain when all but that many less one are taken.
    """
    needed = overlap_needed(F.col("n_shingles"))
    lists = written(
        shared.groupBy("set_key")
        .agg(F.array_sort(F.collect_list(F.struct("sets", "shingle"))).alias("shared"))
        .join(sizes, "set_key")
        .where(F.size("shared") >= needed)
        .select("set_key", F.explode(F.slice("shared", F.lit(1), F.size("shared") - needed + 1)).alias("entry"))
        .select("set_key", "entry.shingle"),
        "shingle-lists",
    )
    heads = lists.groupBy("shingle").agg(F.min("set_key").alias("a"))
    near = lists.join(heads, "shingle").where("a != set_key").select("a", F.col("set_key").alias("b"))
    groups = connected_components(near.distinct()).toDF("member", "neighbourhood")
    return groups.join(sizes.withColumnRenamed("set_key", "member"), "member")


def _packed_sets(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Shingles of the sets that pass a slot filter, as 40-bit numbers in one binary value."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [(set_key(s), s) for s in shingle_sets(batch["text"]) if len(s)]
            keys = np.array([key for key, _ in found], dtype=np.int64)
            kept = np.flatnonzero(passes(wanted, keys.view(np.uint64)))
            packed = [found[k][1].astype(">u8").view("u1").reshape(-1, 8)[:, :5] for k in kept]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[kept]), pa.array([p.tobytes() for p in packed], pa.binary())],
                ["set_key", "shingles"],
            )

    sets = texts(docs).mapInArrow(read, "set_key long, shingles binary")
    return sets.dropDuplicates(["set_key"])


def _unpacked(value: bytes) -> np.ndarray:
    wide = np.zeros((len(value) // 5, 8), dtype=np.uint8)
    wide[:, 3:] = np.frombuffer(value, dtype=np.uint8).reshape(-1, 5)
    return wide.view(">u8").reshape(-1)


def differing_bits(sets: list[np.ndarray]) -> np.ndarray:
    """For every two sets, a number of shingles in which they differ at least.

    A set's parity tells for each slot whether an odd number of its shingles
    falls into it; two sets differ in as many shingles as their parities in bits.
    """
    sizes = [len(s) for s in sets]
    least, most = PARITY_BITS
    bits = min(max(least, 2 << max(sizes).bit_length()), most)
    slot = (np.concatenate(sets) % np.uint64(bits)).astype(np.int64)
    slot += np.repeat(np.arange(len(sets)) * bits, sizes)
    odd = np.bincount(slot, minlength=len(sets) * bits).reshape(-1, bits) % 2
    signs = (1 - 2 * odd).astype(np.float32)
    return (bits - signs @ signs.T) / 2


def alike(sets: list[np.ndarray]) -> np.ndarray:
    """Which sets meet the similarity, as a matrix; each set is alike to itself."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    both = sizes[:, None] + sizes
    possible = (100 + SIMILARITY) * differing_bits(sets) <= (100 - SIMILARITY) * both
    possible &= 100 * np.minimum.outer(sizes, sizes) >= SIMILARITY * np.maximum.outer(sizes, sizes)
    linked = np.eye(len(sets), dtype=bool)
    group = smallest_linked(possible)
    order = np.argsort(group, kind="stable")
    for members in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        if len(members) > 1:
            shared = shared_values([sets[k] for k in members]).astype(np.int64)
            cell = np.ix_(members, members)
            linked[cell] |= 100 * shared >= SIMILARITY * (both[cell] - shared)
    return linked


def linked_sets(meetings: DataFrame) -> DataFrame:
    """(a, b) for sets connected by links within a meeting: a is the first of b's group."""

    def link(table: pa.Table) -> pa.Table:
        keys = table["set_key"].to_numpy()
        group = smallest_linked(alike([_unpacked(value.as_py()) for value in table["shingles"]]))
        moved = group != np.arange(len(keys))
        return pa.table({"a": keys[group][moved], "b": keys[moved]})

    return meetings.groupBy("meeting").applyInArrow(link, "a long, b long")


def link_documents(docs: DataFrame) -> DataFrame:
    """Set size and component (smallest linked doc_id) of every document."""
    rows = written(profile(docs), "shingle-profile")
    sets = rows.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.first("n_shingles").alias("n_shingles"), F.min("doc_id").alias("first_doc")
    )
    total = rows.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    shared = shared_shingles(docs, 32 + total // SHINGLES_PER_RANGE)
    members = neighbourhoods(shared, sets.select("set_key", "n_shingles"))
    meetings = written(
        dealt_to_tasks(members, SIMILARITY).withColumnRenamed("member", "set_key"), "meetings"
    )
    whole = _packed_sets(docs, slot_filter(meetings, "set_key", SET_SLOTS))
    links = written(linked_sets(meetings.join(whole, "set_key")), "set-links")
    groups = connected_components(links).withColumnRenamed("node", "set_key")

    classes = sets.join(groups, "set_key", "left")
    classes = classes.withColumn("component", F.coalesce("component", "set_key"))
    first = classes.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = classes.join(first, "component").select("set_key", "component_id")
    return rows.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components over every document."""
    return link_documents(documents(spark, tables_dir))
