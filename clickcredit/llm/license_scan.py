"""Find license phrases and license notices in documents.

Two kinds of finding per document:

* phrases: fixed word sequences such as "under the mit license";
* notices: runs of words, also across line breaks, that contain most of the
  words of a license notice, found by an exact set-similarity join of runs with
  notice templates. Template words are ordered from rare to frequent in the
  whole corpus. A run can reach the containment threshold only if it holds one
  of a template's first few words in that order (prefix filter); all runs
  around such words are counted exactly.

Odd input: a null or empty text gives zero words, null word positions, empty
labels and score 0. Rows with equal ids are scanned one by one. Columns
besides doc_id and text are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.tables import documents, texts
from clickcredit.llm.text_arrays import (
    LOWER,
    Words,
    find_words,
    hash_words,
    slices,
    text_bytes,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening sentences of common license notices.
NOTICES = {
    "apache": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "creative-commons": "this work is licensed under a creative commons attribution license",
    "gpl": "licensed under the gnu general public license",
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
    "reserved": "all rights reserved no part of this publication may be reproduced",
}
CONTAINMENT = 0.85
# Runs are this many times as long as the notice, so other words may stand in between.
ROOM = 2

# Digits, letters and bytes of non-ASCII characters make up words.
BREAKS = np.ones(256, dtype=bool)
BREAKS[0x30:0x3A] = BREAKS[0x41:0x5B] = BREAKS[0x61:0x7B] = BREAKS[0x80:] = False

COLUMNS = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double"
)


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return hash_words(data, find_words(data, np.array([0, len(data)]), BREAKS))


def _scanned(batches: Iterator[pa.RecordBatch]):
    """Each slice with its words and their hashes in lower case."""
    for batch in slices(batches):
        data, offsets = text_bytes(batch["text"])
        data = LOWER[data]
        words = find_words(data, offsets, BREAKS)
        yield batch, words, hash_words(data, words)


def template_word_counts(docs: DataFrame, notices: dict[str, str]) -> dict[int, int]:
    """How often each word of the templates occurs in the corpus, by word hash."""
    vocabulary = np.unique(np.concatenate([_hashes(text) for text in notices.values()]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for _, _, hashes in _scanned(batches):
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            total += np.bincount(at[vocabulary[at] == hashes], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays(
            [pa.array(vocabulary.view(np.int64)), pa.array(total)], ["word", "n"]
        )

    rows = docs.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = {int(np.int64(w).view(np.uint64)): 0 for w in vocabulary.view(np.int64)}
    counts.update({row.word % 2**64: row.n for row in rows.collect()})
    return counts


class NoticeIndex:
    """Templates with their words from rare to frequent, and the length of the runs compared."""

    def __init__(self, notices: dict[str, str], counts: dict[int, int], containment: float):
        self.templates: list[tuple[str, np.ndarray, int, int]] = []
        for label, text in notices.items():
            hashes = _hashes(text)
            ordered = sorted({int(h) for h in hashes}, key=lambda h: (counts.get(h, 0), h))
            needed = math.ceil(containment * len(ordered))
            self.templates.append(
                (label, np.array(ordered, dtype=np.uint64), needed, ROOM * len(hashes))
            )

    def matches(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, str, float]]:
        """(text number, label, best containment) of every text with a run that meets a template."""
        for label, ordered, needed, width in self.templates:
            openers = np.flatnonzero(np.isin(hashes, ordered[: len(ordered) - needed + 1]))
            if not len(openers):
                continue
            places = [np.flatnonzero(hashes == word) for word in ordered]
            # The best run starts with a word of the template and holds an opener.
            starts = np.sort(np.concatenate(places))
            following = np.append(openers, len(hashes) + width)[np.searchsorted(openers, starts)]
            starts = starts[following < starts + width]
            text = np.searchsorted(words.bounds, starts, side="right") - 1
            ends = np.minimum(starts + width, words.bounds[text + 1])
            shared = np.zeros(len(starts), dtype=np.int64)
            for place in places:
                shared += np.searchsorted(place, ends) > np.searchsorted(place, starts)
            best = np.zeros(len(words.bounds) - 1, dtype=np.int64)
            np.maximum.at(best, text, shared)
            for k in np.flatnonzero(best >= needed).tolist():
                yield k, label, best[k] / len(ordered)


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Per document: word count, places of license phrases, labels and a score.

    ``first_word`` and ``last_word`` are the smallest and largest word number
    at which a phrase starts. ``base_labels`` come from phrases alone;
    ``labels`` adds those of matching notices. The score is 1 for a phrase and
    otherwise the best notice containment. The word counts behind the template
    order cover every document; their number is that of the template words.
    """
    docs = texts(docs)
    index = NoticeIndex(notices, template_word_counts(docs, notices), containment)
    sequences = [(_hashes(phrase), label) for phrase, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, hashes in _scanned(batches):
            n = batch.num_rows
            count = np.zeros(n, dtype=np.int64)
            first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
            base = [set() for _ in range(n)]
            for sequence, label in sequences:
                starts = np.flatnonzero(hashes == sequence[0])
                for k, word in enumerate(sequence[1:], 1):
                    starts = starts[starts + k < len(hashes)]
                    starts = starts[hashes[starts + k] == word]
                text = np.searchsorted(words.bounds, starts, side="right") - 1
                whole = starts + len(sequence) <= words.bounds[text + 1]
                starts, text = starts[whole], text[whole]
                np.add.at(count, text, 1)
                np.minimum.at(first, text, starts - words.bounds[text])
                np.maximum.at(last, text, starts - words.bounds[text])
                for k in set(text.tolist()):
                    base[k].add(label)
            labels = [set(found) for found in base]
            score = np.array([1.0 if found else 0.0 for found in base])
            for text, label, share in index.matches(words, hashes):
                labels[text].add(label)
                score[text] = max(score[text], share)
            none = count == 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].cast(pa.int64()),
                    pa.array(words.counts.astype(np.int64)),
                    pa.array(count),
                    pa.array(first, mask=none),
                    pa.array(last, mask=none),
                    pa.array([",".join(sorted(found)) for found in base], pa.string()),
                    pa.array([",".join(sorted(found)) for found in labels], pa.string()),
                    pa.array(score),
                ],
                [c.split()[0] for c in COLUMNS.split(", ")],
            )

    return docs.mapInArrow(scan, COLUMNS)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(documents(spark, tables_dir))
