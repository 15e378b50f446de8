"""Remove passages of 400 bytes or more that occur anywhere else in the corpus.

Strings get names by prefix doubling: the name of a string comes from the
names of its two halves, so names for growing lengths cost one step each.
Spark counts the names of all documents, and only places whose name repeats
go on to the next, longer names:

1. Anchors. Among the 32-byte names in any 400-byte string the smallest is its
   anchor, so equal strings have equal anchors. Strings whose anchor is unique
   in the corpus occur once.
2. Groups of 46 neighbouring strings with one anchor. If the bytes common to a
   group occur once, so do all its strings; if the bytes spanned by the group
   repeat, so do all its strings.
3. Single strings of 400 bytes, only in groups that stay undecided.

Passages of 50 words can be shorter than 400 bytes. They stay in the text, but
``has_repeats`` tells of them too. Only texts that lose nothing are in question:
their 50-word windows are compared with all others that have the same anchor.

Odd input: a null or empty text has no bytes and keeps the hash of an empty
string. Matches never cross documents. Rows with equal ids are judged one by
one; a repeated row is a copy, so its long passages go. Columns besides doc_id
and text are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.slot_filter import passes, slot_filter
from clickcredit.llm.tables import documents, texts, written
from clickcredit.llm.text_arrays import (
    find_words,
    hash_windows,
    hash_words,
    mix,
    slices,
    text_bytes,
)

PASSAGE = 400
ANCHOR = 32
# Neighbouring strings judged together; 8 groups cover all places an anchor can have in a string.
GROUP = 46
# Slots of the filters for repeated names: 8 MB as bits.
NAME_SLOTS = 1 << 26
# Passages of so many words are reported even where they are too short to be removed.
PASSAGE_WORDS = 50
ANCHOR_WORDS = 12
# Names and minima are made for so many places at a time, which keeps them in the processor's cache.
BLOCK = 1 << 15

_random = np.random.default_rng(400)
_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_LEVELS = _random.integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _blocks(size: int, reach: int) -> Iterator[tuple[int, int, int]]:
    """Ranges first:last that cover ``size`` places, and how far data up to ``reach`` further on goes."""
    for first in range(0, max(size - BLOCK, 0) + 1, BLOCK):
        last = first + BLOCK if first + 2 * BLOCK <= size else size
        yield first, last, min(last + reach, size)


def names(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """Names of the strings of each length at every byte (of no meaning where the data ends too soon)."""
    found = [np.empty(len(data), dtype=np.uint64) for _ in lengths]
    for first, last, end in _blocks(len(data), max(lengths)):
        for name, part in zip(found, _block_names(data[first:end], lengths), strict=True):
            name[first:last] = part[: last - first]
    return found


def _block_names(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    found = [(np.zeros(len(data), dtype=np.uint64), 0) for _ in lengths]
    half, size = _CODES[data], 1
    for level in range(max(lengths).bit_length()):
        for k, length in enumerate(lengths):
            if length & size:
                name, done = found[k]
                name[: len(data) - done] *= _LEVELS[level + 32]
                name[: len(data) - done] += half[done:]
                found[k] = name, done + size
        if 2 * size <= max(lengths):
            longer = half * _LEVELS[level]
            longer[:-size] += half[size:]
            half = longer ^ (longer >> np.uint64(31))
        size *= 2
    return [mix(name) for name, _ in found]


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value among ``width`` values from every place on."""
    found = np.empty_like(values)
    for first, last, end in _blocks(len(values), width):
        least, size = values[first:end].copy(), 1
        while 2 * size <= width:
            least[:-size] = np.minimum(least[:-size], least[size:])
            size *= 2
        rest = width - size
        if rest:
            least[:-rest] = np.minimum(least[:-rest], least[rest:])
        found[first:last] = least[: last - first]
    return found


def _anchor_runs(
    short: np.ndarray, offsets: np.ndarray, passage: int, anchor: int
) -> tuple[np.ndarray, ...]:
    """Runs of passages with one anchor, the least of the ``short`` names in each passage."""
    sizes = np.maximum(np.diff(offsets) - passage + 1, 0)
    text = np.repeat(np.arange(len(sizes)), sizes)
    if not len(text):
        return tuple(np.zeros(0, dtype=t) for t in ("u8", "i8", "i8", "i8", "i8"))
    starts = np.arange(len(text)) + (offsets[:-1] - (np.cumsum(sizes) - sizes))[text]
    low = np.uint64(0xFFFFFFFF)
    ranked = (short & ~low) | np.arange(len(short), dtype=np.uint64)
    place = (_sliding_least(ranked, passage - anchor + 1)[starts] & low).astype(np.int64)
    opens = np.ones(len(text), dtype=bool)
    opens[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(text)) - 1
    return short[place[first]], place[first], starts[first], starts[last], text[first]


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of 400-byte strings with one anchor: its name, its place, first and last string, text."""
    short = names(data, (ANCHOR,))[0] if len(data) >= PASSAGE else np.zeros(0, dtype=np.uint64)
    return _anchor_runs(short, offsets, PASSAGE, ANCHOR)


def word_anchors(column: pa.Array) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Hashes of all words, and runs of 50-word windows with one anchor as for strings."""
    data, offsets = text_bytes(column)
    words = find_words(data, offsets)
    hashes = hash_words(data, words)
    short = hash_windows(hashes, ANCHOR_WORDS)
    return hashes, _anchor_runs(short, words.bounds, PASSAGE_WORDS, ANCHOR_WORDS)


def _groups(data: np.ndarray, offsets: np.ndarray, filled: np.ndarray):
    """Groups of strings with a repeated anchor.

    Returns the names of common and spanned bytes (0: the span leaves the text),
    the first string of the group, its first and last string in the anchor's
    run, and the text.
    """
    name, place, first, last, text = anchors(data, offsets)
    kept = passes(filled, name)
    place, first, last, text = place[kept], first[kept], last[kept], text[kept]
    near, far = (place - last) // GROUP, (place - first) // GROUP
    count = far - near + 1
    run = np.repeat(np.arange(len(place)), count)
    number = near[run] + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    end = place[run] - GROUP * number
    start = end - GROUP + 1
    if not len(run):
        return start.astype("u8"), start.astype("u8"), start, start, start, run
    common, spanned = names(data, (PASSAGE - GROUP + 1, PASSAGE + GROUP - 1))
    text = text[run]
    inside = (start >= offsets[text]) & (end + PASSAGE <= offsets[text + 1])
    salt = number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (
        mix(common[end] + salt),
        np.where(inside, mix(spanned[np.maximum(start, 0)] + salt) | np.uint64(1), 0),
        start,
        np.maximum(start, first[run]),
        np.minimum(end, last[run]),
        text,
    )


def _text_keys(column: pa.Array) -> np.ndarray:
    """A 64-bit key of each text; equal texts are treated alike."""
    digests = [
        hashlib.blake2b((text or "").encode(), digest_size=8).digest() for text in column.to_pylist()
    ]
    return np.frombuffer(b"".join(digests), dtype=np.int64)


def _repeated_anchors(docs: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, counts = np.unique(anchors(*text_bytes(batch["text"]))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(counts)], ["name", "n"]
            )

    counted = docs.mapInArrow(read, "name long, n long").groupBy("name").agg(F.sum("n").alias("n"))
    return counted.where("n > 1")


def _group_table(docs: DataFrame, filled: np.ndarray) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch["text"])
            common, spanned, start, _, _, text = _groups(data, offsets, filled)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(_text_keys(batch["text"])[text]),
                    pa.array((start - offsets[text]).astype(np.int64)),
                    pa.array(common.view(np.int64)),
                    pa.array(spanned.view(np.int64), mask=spanned == 0),
                ],
                ["text_key", "start", "common", "spanned"],
            )

    return docs.mapInArrow(read, "text_key long, start long, common long, spanned long")


def _single_strings(
    docs: DataFrame, grouped: np.ndarray, filled: np.ndarray, undecided: np.ndarray, unique: np.ndarray
) -> DataFrame:
    """Names of the strings in undecided groups; only texts that pass ``grouped`` have groups.

    Strings of groups whose span is unique come with their place; of the
    others one per slice of input is enough, to be found by the former.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.filter(pa.array(passes(grouped, _text_keys(batch["text"]).view(np.uint64))))
            if not len(batch):
                continue
            data, offsets = text_bytes(batch["text"])
            common, spanned, _, first, last, text = _groups(data, offsets, filled)
            kept = passes(undecided, common)
            placed = (spanned == 0) | passes(unique, spanned)
            _, one = np.unique(spanned, return_index=True)
            chosen = np.zeros(len(spanned), dtype=bool)
            chosen[one] = True
            kept &= placed | chosen
            first, text, placed = first[kept], text[kept], placed[kept]
            count = last[kept] - first + 1
            group = np.repeat(np.arange(len(first)), count)
            start = first[group] + np.arange(len(group)) - np.repeat(np.cumsum(count) - count, count)
            name = names(data, (PASSAGE,))[0][start] if len(start) else start
            text, hidden = text[group], ~placed[group]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(name.view(np.int64)),
                    pa.array(_text_keys(batch["text"])[text], mask=hidden),
                    pa.array((start - offsets[text]).astype(np.int64), mask=hidden),
                ],
                ["name", "text_key", "start"],
            )

    return docs.mapInArrow(read, "name long, text_key long, start long")


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Where repeated 400-byte strings start: text_key, and runs of (start, count)."""
    filled = slot_filter(_repeated_anchors(docs), "name", NAME_SLOTS)
    groups = written(_group_table(docs, filled), "string-groups")
    spans = groups.groupBy("common", "spanned").agg(F.count("*").alias("n"))
    spans = written(spans, "string-spans")
    repeated = spans.where("spanned IS NOT NULL AND n > 1").select("spanned")
    whole = groups.join(repeated, "spanned").select("text_key", "start", F.lit(GROUP).alias("count"))
    single = (F.col("n") == 1) | F.col("spanned").isNull()
    undecided = (
        spans.groupBy("common")
        .agg(F.sum("n").alias("all"), F.max(single).alias("open"))
        .where("all > 1 AND open")
        .select("common")
    )
    unique = spans.where("n = 1 AND spanned IS NOT NULL").join(undecided, "common", "left_semi")
    strings = written(
        _single_strings(
            docs,
            slot_filter(groups, "text_key", NAME_SLOTS),
            filled,
            slot_filter(undecided, "common", NAME_SLOTS),
            slot_filter(unique, "spanned", NAME_SLOTS),
        ),
        "single-strings",
    )
    twice = strings.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    alone = (
        strings.where("text_key IS NOT NULL")
        .join(twice, "name")
        .select("text_key", "start", F.lit(1).alias("count"))
    )
    return (
        whole.union(alone)
        .distinct()
        .groupBy("text_key")
        .agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    )


def _shared_word_anchors(docs: DataFrame, whole: np.ndarray) -> DataFrame:
    """Anchors of 50-word windows found twice or more, at least once in a text that loses nothing."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, (name, _, _, _, text) = word_anchors(batch["text"])
            in_whole = passes(whole, _text_keys(batch["text"]).view(np.uint64))[text]
            found, number, counts = np.unique(name, return_inverse=True, return_counts=True)
            asked = np.bincount(number[in_whole], minlength=len(found)) > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(counts), pa.array(asked)],
                ["name", "n", "asked"],
            )

    counted = docs.mapInArrow(read, "name long, n long, asked boolean").groupBy("name")
    return counted.agg(F.sum("n").alias("n"), F.max("asked").alias("asked")).where("n > 1 AND asked")


def _word_windows(docs: DataFrame, whole: np.ndarray, shared: np.ndarray) -> DataFrame:
    """How often 50-word windows with a shared anchor occur, by text for texts that lose nothing."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, (name, _, first, last, text) = word_anchors(batch["text"])
            kept = passes(shared, name)
            first, last, text = first[kept], last[kept], text[kept]
            count = last - first + 1
            run = np.repeat(np.arange(len(first)), count)
            start = first[run] + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
            window = hash_windows(hashes, PASSAGE_WORDS)[start] if len(start) else start
            keys = _text_keys(batch["text"])
            other = ~passes(whole, keys.view(np.uint64))[text[run]]
            rows = pa.table(
                {
                    "name": pa.array(window.view(np.int64)),
                    "text_key": pa.array(keys[text[run]], mask=other),
                }
            )
            counted = rows.group_by(["name", "text_key"]).aggregate([([], "count_all")])
            yield from counted.select(["name", "text_key", "count_all"]).rename_columns(
                ["name", "text_key", "n"]
            ).to_batches()

    return docs.mapInArrow(read, "name long, text_key long, n long")


def texts_with_short_repeats(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """Keys of the texts not in ``repeated`` with 50 words in a row that occur elsewhere too."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_text_keys(batch["text"]))], ["text_key"])

    untouched = docs.select("text").mapInArrow(keys, "text_key long").join(repeated, "text_key", "left_anti")
    whole = slot_filter(untouched, "text_key", NAME_SLOTS)
    shared = slot_filter(_shared_word_anchors(docs, whole), "name", NAME_SLOTS)
    windows = written(_word_windows(docs, whole, shared), "word-windows")
    twice = windows.groupBy("name").agg(F.sum("n").alias("all")).where("all > 1").select("name")
    return (
        windows.where("text_key IS NOT NULL")
        .join(twice, "name")
        .select("text_key")
        .distinct()
        .join(repeated, "text_key", "left_anti")
    )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document the bytes left (``kept``), and how much was removed.

    ``has_repeats`` is 1 where 400 bytes or 50 words in a row occur elsewhere too, else 0.
    """
    docs = texts(docs)
    repeated = written(repeated_strings(docs), "repeated-strings")
    short = texts_with_short_repeats(docs, repeated.select("text_key"))
    found = repeated.unionByName(short, allowMissingColumns=True).withColumn("has_repeats", F.lit(1))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), batch["text"], pa.array(_text_keys(batch["text"]))],
                ["doc_id", "text", "text_key"],
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, runs in zip(batch["text"], batch["runs"], strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
                edges = np.zeros(len(data) + 1, dtype=np.int64)
                if runs.is_valid:
                    start = runs.values.field("start").to_numpy()
                    end = start + runs.values.field("count").to_numpy() + PASSAGE - 1
                    np.add.at(edges, start, 1)
                    np.add.at(edges, end, -1)
                gone = np.cumsum(edges)[:-1] > 0
                opens = int((gone[1:] & ~gone[:-1]).sum()) + int(gone[:1].sum())
                rows.append((len(data), int(gone.sum()), opens, data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"]]
                + [pa.array([row[k] for row in rows], pa.int64()) for k in range(3)]
                + [pa.array([row[3] for row in rows], pa.binary()), batch["has_repeats"]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "has_repeats"],
            )

    return (
        docs.mapInArrow(keyed, "doc_id long, text string, text_key long")
        .join(found, "text_key", "left")
        .select("doc_id", "text", "runs", F.coalesce("has_repeats", F.lit(0)).alias("has_repeats"))
        .mapInArrow(
            cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, has_repeats int"
        )
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated passages take from every document, with a hash of the rest."""
    return remove_repeated_passages(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "has_repeats"
    )
