"""Find benchmark questions inside documents, also with changed numbers and names.

Documents and questions become sequences of lower-cased words in which
numbers, names and units are replaced by typed placeholders. Windows of eight
such words are joined by hash; a shorter question is one window. Windows are
also joined on their words as written, so those made up mostly of placeholders
are found where their values are unchanged. A question has leaked into a
document if one copy in it holds most of the question's windows and the
placeholders fit: wherever the question repeats a value, the copy repeats one
too.

Odd input: a null or empty text, on either side, leaks nothing. A question of
one or two common words is found wherever they occur. Questions with equal ids
count as one, leaked if any of their texts is.
Rows of documents with equal ids count as one document. Columns besides the
ids and texts are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.license_scan import BREAKS
from clickcredit.llm.slot_filter import passes, slot_filter
from clickcredit.llm.tables import documents, texts
from clickcredit.llm.text_arrays import (
    LOWER,
    Words,
    find_words,
    hash_windows,
    hash_words,
    slices,
    text_bytes,
    window_starts,
)

WINDOW = 8
# A window with fewer words besides placeholders says too little once its values are changed.
MIN_LITERALS = 4
MIN_COVERAGE = 0.5
UNITS = (
    "mm cm m km inch inches foot feet yards miles mg g kg grams pounds tons ml l liters litres "
    "gallons seconds minutes hours days weeks months years percent dollars euros cents degrees mph"
).split()

_NUMBER, _NAME, _UNIT = np.uint64(11), np.uint64(13), np.uint64(17)
_ENDS = np.zeros(256, dtype=bool)
_ENDS[np.frombuffer(b".!?:\n\"", dtype=np.uint8)] = True


def _word_hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), dtype=np.uint8)
    return np.sort(hash_words(data, find_words(data, np.array([0, len(data)]))))


def canonical_words(data: np.ndarray, words: Words, raw: np.ndarray) -> np.ndarray:
    """Word hashes with numbers, names and units replaced by their placeholder."""
    if not len(raw):
        return raw
    digits = np.concatenate(([0], np.cumsum((data >= 48) & (data <= 57))))
    ends = np.concatenate(([0], np.cumsum(_ENDS[data])))
    before = np.concatenate(([0], words.ends[:-1]))
    opens = ends[words.starts] > ends[np.minimum(before, words.starts)]
    opens[words.bounds[:-1][words.counts > 0]] = True
    capital = (data[words.starts] >= 65) & (data[words.starts] <= 90)
    units = _word_hashes(UNITS)
    at = np.minimum(np.searchsorted(units, raw), len(units) - 1)
    words_out = np.where(units[at] == raw, _UNIT, raw)
    words_out = np.where(capital & ~opens, _NAME, words_out)
    return np.where(digits[words.ends] > digits[words.starts], _NUMBER, words_out)


def template_windows(
    rows: DataFrame, key: str, widths: list[int] | None = None, filled: np.ndarray | None = None
) -> DataFrame:
    """Windows of words: key, text, place in the text, hash, and the values behind placeholders.

    Every window comes with the hash of its words as they are, and once more
    with that of its canonical words if enough of them are no placeholders.
    Without ``widths``, texts shorter than a window give one of their whole
    length. With a slot filter, only windows that pass it are returned.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch["text"])
            words = find_words(data, offsets, BREAKS)
            raw = hash_words(LOWER[data], words)
            canonical = canonical_words(data, words, raw)
            literal = np.concatenate(([0], np.cumsum(canonical >= 20)))
            for width in widths or range(1, WINDOW + 1):
                every = window_starts(words, width)
                if widths is None and width < WINDOW:
                    every = every[words.counts[np.searchsorted(words.bounds, every, "right") - 1] == width]
                telling = every[literal[every + width] - literal[every] >= MIN_LITERALS]
                for as_written, starts in ((True, every), (False, telling)):
                    hashes = hash_windows(raw if as_written else canonical, width)[starts]
                    if filled is not None:
                        kept = passes(filled, hashes)
                        starts, hashes = starts[kept], hashes[kept]
                    if not len(starts):
                        continue
                    around = starts[:, None] + np.arange(width)
                    # The question's side tells which words are placeholders.
                    shown = (canonical[around] < 20) | (as_written and widths is not None)
                    values = np.where(shown, raw[around], np.uint64(0))
                    text = np.searchsorted(words.bounds, starts, "right") - 1
                    used, back = np.unique(text, return_inverse=True)
                    sums = [zlib.crc32(data[offsets[k] : offsets[k + 1]]) for k in used]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch[key].take(pa.array(text)).cast(pa.int64()),
                            pa.array(np.array(sums, dtype=np.int64)[back]),
                            pa.array(starts - words.bounds[text], pa.int64()),
                            pa.array(words.counts[text] - width + 1, pa.int64()),
                            pa.array(np.full(len(starts), width), pa.int32()),
                            pa.array(hashes.view(np.int64)),
                            pa.ListArray.from_arrays(
                                pa.array(np.arange(0, values.size + 1, width), pa.int32()),
                                pa.array(values.reshape(-1).view(np.int64)),
                            ),
                        ],
                        [c.split()[0] for c in columns.split(", ")],
                    )

    columns = (
        f"{key} long, text_sum long, place long, windows long, width int, window long, "
        "slots array<long>"
    )
    return rows.select(key, "text").mapInArrow(cut, columns)


def copies_of_question(matches: list[tuple[int, int]], reach: int) -> list[list[int]]:
    """Group matches (place in document, place in question) into copies of the question.

    ``matches`` are sorted. A copy goes through the question in order. Matches
    with the same distance between their two places belong together; words
    added or left out change the distance, by at most ``reach``.
    """
    copies, on_line, recent = [], {}, []
    for at, group in groupby(range(len(matches)), lambda k: matches[k][0]):
        moved = []
        for k in group:
            copy = on_line.get(at - matches[k][1])
            if copy and matches[copy[-1]][1] < matches[k][1]:
                copy.append(k)
            else:
                moved.append(k)
        recent = [copy for copy in recent if at - matches[copy[-1]][0] <= reach]
        for k in moved:
            place = matches[k][1]
            before = [c for c in recent if matches[c[-1]][0] < at and matches[c[-1]][1] < place]
            if before:
                copy = min(before, key=lambda c: abs(at - place - matches[c[-1]][0] + matches[c[-1]][1]))
                copy.append(k)
            else:
                copy = [k]
                copies.append(copy)
                recent.append(copy)
            on_line[at - place] = copy
    return copies


def judge_matches(matches: list[dict], min_coverage: float) -> tuple | None:
    """(windows found, windows, coverage, same values) of the fullest copy that counts as a leak."""
    best = None
    matches = sorted(matches, key=itemgetter("asked_sum", "text_sum", "at", "place"))
    for _, version in groupby(matches, itemgetter("asked_sum")):
        version = list(version)
        windows = version[0]["windows"]
        copies = []
        for _, found in groupby(version, itemgetter("text_sum")):
            places = {}
            for m in found:
                pairs = places.setdefault((m["at"], m["place"]), set())
                pairs.update((a, b) for a, b in zip(m["asked"], m["slots"], strict=True) if a)
            keys = list(places)
            for copy in copies_of_question(keys, windows + WINDOW):
                copies.append(({keys[k][1] for k in copy}, set().union(*(places[keys[k]] for k in copy))))
        # A question scattered over a document in pieces is judged as a whole.
        together = (set().union(*(c[0] for c in copies)), set().union(*(c[1] for c in copies)))
        for group in (copies, [together]):
            leaks = [
                (len(found) / windows, all(a == b for a, b in pairs), len(found), windows)
                for found, pairs in group
                # A value of the question may stand for one other value, with some room for stray edits.
                if len(found) >= min_coverage * windows and len(pairs) <= 1.5 * len({a for a, _ in pairs})
            ]
            if leaks:
                best = max(leaks) if best is None else max(best, *leaks)
                break
    return best and (best[2], best[3], best[0], best[1])


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per leaked question and document, for the fullest copy in the document.

    ``coverage`` is the share of the question's windows found, ``same_values``
    tells a verbatim copy from one with changed numbers, names or units.
    """
    questions = (
        template_windows(benchmark.where("item_id IS NOT NULL"), "item_id")
        .withColumnsRenamed({"text_sum": "asked_sum", "slots": "asked"})
        .distinct()
    )
    # At most one row per window width.
    widths = sorted(row.width for row in questions.select("width").distinct().collect())
    found = (
        template_windows(texts(docs), "doc_id", widths or [WINDOW], slot_filter(questions, "window"))
        .select("doc_id", "text_sum", F.col("place").alias("at"), "width", "window", "slots")
        .join(questions, ["window", "width"])
        .groupBy("doc_id", "item_id")
        .agg(
            F.collect_set(
                F.struct("asked_sum", "text_sum", "at", "place", "windows", "asked", "slots")
            ).alias("matches")
        )
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [judge_matches(m.as_py(), min_coverage) for m in batch["matches"]]
            leaked = pa.array([k for k, leak in enumerate(judged) if leak], pa.int64())
            leaks = list(zip(*filter(None, judged), strict=True)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(leaked), batch["item_id"].take(leaked)]
                + [pa.array(column, kind) for column, kind in zip(leaks, kinds, strict=True)],
                ["doc_id", "item_id", "matched_windows", "item_windows", "coverage", "same_values"],
            )

    return found.mapInArrow(
        judge,
        "doc_id long, item_id long, matched_windows long, item_windows long, coverage double, "
        "same_values boolean",
    )


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark questions that occur in the documents."""
    return find_leaks(
        documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
