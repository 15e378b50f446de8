"""Decide which documents are good enough to train on.

Fixed rules reject very short documents and those that repeat themselves. The
rest is judged by a logistic regression over hashed word and character
n-grams, trained on documents labelled good or bad and calibrated on labelled
documents it did not see.

Odd input: a null or empty text has no words and is rejected. Without usable
labels of both kinds the regression keeps everything, so only the rules
decide. Rows with equal ids are judged one by one. Columns besides doc_id and
text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.tables import documents, texts
from clickcredit.llm.text_arrays import (
    SPACES,
    Words,
    find_words,
    hash_byte_runs,
    hash_windows,
    hash_words,
    mix,
    slices,
    sums_by_text,
    text_bytes,
    window_starts,
)

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
# Documents kept by the regression have at least this probability of being good.
KEEP_PROBABILITY = 0.5
# The regression is fitted on at most this many labelled documents, chosen by a hash of their id.
TRAINING_ROWS = 1200
# Weights per n-gram family: words, word pairs, three and five characters.
BUCKETS = 1 << 14
FAMILIES = 4

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[np.frombuffer(b"#*$%&|<>", dtype=np.uint8)] = True

COLUMNS = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean, probability double"
)


def ngram_buckets(data, offsets, words: Words, hashes) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed n-grams in text order and each text's range of them, family by family."""
    top = np.uint64(64 - 14)
    pairs = hash_windows(hashes, 2)
    inner = window_starts(words, 2)
    found = [
        ((hashes >> top).astype(np.int32), words.bounds),
        (
            (pairs[inner] >> top).astype(np.int32),
            np.concatenate(([0], np.cumsum(np.maximum(words.counts - 1, 0)))),
        ),
    ]
    for width in (3, 5):
        grams = hash_byte_runs(data, width)
        found.append(((grams >> np.uint32(32 - 14)).astype(np.int32), offsets))
    return found


@dataclass
class QualityModel:
    """Weights by family and bucket, and the calibrated line from margin to log-odds."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, found, n_texts: int) -> np.ndarray:
        total = np.full(n_texts, self.bias)
        for weights, (buckets, bounds) in zip(self.weights, found, strict=True):
            total += sums_by_text(weights[buckets], bounds) / np.maximum(np.diff(bounds), 1)
        return total

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -40, 40)))


def _labelled_features(docs: DataFrame, labels: DataFrame, max_rows: int):
    """(share of each hashed n-gram, label) of a bounded sample of labelled documents."""
    sample = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch["text"])
            words = find_words(data, offsets)
            found = ngram_buckets(data, offsets, words, hash_words(data, words))
            rows = []
            for k in range(batch.num_rows):
                row = np.zeros(FAMILIES * BUCKETS, dtype=np.float32)
                for family, (buckets, bounds) in enumerate(found):
                    part = buckets[bounds[k] : bounds[k + 1]]
                    row[family * BUCKETS : (family + 1) * BUCKETS] = np.bincount(
                        part, minlength=BUCKETS
                    ) / max(len(part), 1)
                used = np.flatnonzero(row).astype(np.int32)
                rows.append((used.tobytes(), row[used].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].cast(pa.int64()),
                    batch["quality"].cast(pa.int32()),
                    pa.array([r[0] for r in rows], pa.binary()),
                    pa.array([r[1] for r in rows], pa.binary()),
                ],
                ["doc_id", "quality", "buckets", "shares"],
            )

    # At most max_rows ids: a bounded broadcast.
    return (
        docs.join(F.broadcast(sample), "doc_id")
        .mapInArrow(features, "doc_id long, quality int, buckets binary, shares binary")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        .collect()
    )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS
) -> QualityModel:
    """Fit and calibrate the regression on at most ``max_rows`` labelled documents.

    Every fifth document is left out of the fit and used for calibration.
    """
    rows = _labelled_features(texts(docs), labels, max_rows)
    target = np.array([row.quality for row in rows], dtype=np.float64)
    blank = QualityModel(np.zeros((FAMILIES, BUCKETS), dtype=np.float32), 10.0)
    if len(set(target.tolist())) < 2:
        return blank
    used = [np.frombuffer(row.buckets, dtype=np.int32) for row in rows]
    column = np.concatenate(used)
    value = np.concatenate([np.frombuffer(row.shares, dtype=np.float32) for row in rows])
    row_of = np.repeat(np.arange(len(rows)), [len(u) for u in used])
    # Frequent and rare n-grams get a say of similar size.
    size = FAMILIES * BUCKETS
    scale = 1 / np.sqrt(np.bincount(column, value.astype(np.float64) ** 2, size) / len(rows) + 1e-8)
    value = value * scale[column]
    fitted = np.arange(len(rows)) % 5 != 4
    if len(set(target[fitted].tolist())) < 2:
        return blank
    share = target[fitted].mean()
    balance = np.where(target == 1, 0.5 / share, 0.5 / (1 - share)) * fitted / fitted.sum()
    weights, bias, step = np.zeros(size), 0.0, np.zeros(size)
    for _ in range(80):
        margin = np.bincount(row_of, value * weights[column], len(rows)) + bias
        error = balance * (1 / (1 + np.exp(-np.clip(margin, -40, 40))) - target)
        gradient = np.bincount(column, value * error[row_of], size) + 1e-4 * weights
        step = 0.9 * step - 0.02 * gradient
        weights += step
        bias -= 0.5 * error.sum()
    margin = np.bincount(row_of, value * weights[column], len(rows)) + bias
    held = ~fitted if len(set(target[~fitted].tolist())) == 2 else fitted
    slope, shift = calibrate(margin[held], target[held])
    return QualityModel(
        (weights * scale).astype(np.float32).reshape(FAMILIES, BUCKETS), bias, slope, shift
    )


def calibrate(margin: np.ndarray, target: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make a logistic curve of the margin match the labels (Platt)."""
    good, bad = target.sum(), len(target) - target.sum()
    soft = np.where(target == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    line = np.array([1.0, 0.0])
    inputs = np.stack([margin, np.ones(len(margin))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(line @ inputs, -40, 40)))
        slope = inputs @ (p - soft) + 1e-3 * (line - [1, 0])
        curve = (inputs * (p * (1 - p))) @ inputs.T + 1e-3 * np.eye(2)
        move = np.linalg.solve(curve, slope)
        line = line - move * min(1.0, 2.0 / max(np.abs(move).max(), 1e-9))
    return (float(line[0]), float(line[1])) if line[0] > 0 else (1.0, 0.0)


def repeated_words(words: Words, hashes: np.ndarray, width: int) -> np.ndarray:
    """Per text, the words inside windows of ``width`` words that the text has twice or more."""
    starts = window_starts(words, width)
    text_of = words.text_of
    keys = hash_windows(hashes, width)[starts] + mix(text_of[starts].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    twice = np.zeros(len(keys), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    edges[starts[twice]] += 1
    np.add.at(edges, starts[twice] + width, -1)
    return sums_by_text(np.cumsum(edges[:-1]) > 0, words.bounds)


def duplicate_lines(text: str | None) -> int:
    """Lines holding a word that equal an earlier line of the text."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def judge_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Counts, rule verdict and final verdict of every document."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch["text"])
            words = find_words(data, offsets)
            hashes = hash_words(data, words)
            n_words = words.counts.astype(np.int64)
            visible = ~SPACES[data] & ((data & 0xC0) != 0x80)
            repeated = repeated_words(words, hashes, REPEAT_WINDOW)
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
            found = ngram_buckets(data, offsets, words, hashes)
            probability = model.probabilities(model.margins(found, batch.num_rows))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].cast(pa.int64()),
                    pa.array(n_words),
                    pa.array(sums_by_text(visible, offsets)),
                    pa.array(sums_by_text(_SYMBOLS[data], offsets)),
                    pa.array([duplicate_lines(t) for t in batch["text"].to_pylist()], pa.int64()),
                    pa.array(repeated),
                    pa.array(failed),
                    pa.array(~failed & (probability >= KEEP_PROBABILITY)),
                    pa.array(probability),
                ],
                [c.split()[0] for c in COLUMNS.split(", ")],
            )

    return texts(docs).mapInArrow(judge, COLUMNS)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict of every document, learned from the table of labels."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return judge_quality(docs, train_quality_model(docs, labels))
