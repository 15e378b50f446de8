"""Vectorised text work on Arrow batches: words, word hashes and word windows.

The functions see a batch's texts as one run of UTF-8 bytes plus offsets, so
their cost per word is a few array operations instead of a Python call.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this many bytes, which bounds memory per task.
SLICE_BYTES = 2 << 20

_random = np.random.default_rng(20240902)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_POWERS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, dtype=np.uint64))
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)

# Space, tab, line feed, vertical tab, form feed and carriage return end a word.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def slices(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into row ranges of about ``slice_bytes`` of text; a longer text comes alone."""
    for batch in batches:
        sizes = np.asarray(
            pc.fill_null(pc.binary_length(batch["text"]), 0), dtype=np.int64
        )
        ends = np.cumsum(sizes)
        first = 0
        while first < len(sizes):
            base = ends[first] - sizes[first]
            last = max(first + 1, int(np.searchsorted(ends, base + slice_bytes, side="right")))
            yield batch.slice(first, last - first)
            first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and where each text starts and ends (null: empty)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(bounds) or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """Words of a slice in order: byte ranges, and for each text its range of words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def find_words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACES) -> Words:
    """Maximal runs of bytes that are not breaks; a word never crosses two texts."""
    inside = ~breaks[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(33))) * _MIX
    return values ^ (values >> np.uint64(29))


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    sizes = words.ends - words.starts
    if not len(sizes):
        return np.zeros(0, dtype=np.uint64)
    first = np.cumsum(sizes) - sizes
    within = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    codes = _BYTE_CODES[data[within + np.repeat(words.starts, sizes)]]
    return mix(np.add.reduceat(codes * _POWERS[within & 4095], first) + sizes.astype(np.uint64))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` hashes, by its first position."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        total = total * _STEP + hashes[k : k + count]
    return mix(total)


def hash_byte_runs(data: np.ndarray, width: int) -> np.ndarray:
    """A 32-bit hash of the ``width`` bytes from every byte on; of fewer at the end of the data."""
    codes = data.astype(np.uint32)
    hashes = np.zeros(len(data), dtype=np.uint32)
    for k in range(min(width, len(data))):
        hashes[: len(data) - k] = hashes[: len(data) - k] * np.uint32(0x01000193) + codes[k:]
    return hashes * np.uint32(0x9E3779B1)


def window_starts(words: Words, width: int) -> np.ndarray:
    """First words of the windows of ``width`` words that lie within one text."""
    counts = np.maximum(words.counts - width + 1, 0)
    total = int(counts.sum())
    skipped = np.repeat(words.bounds[:-1] - (np.cumsum(counts) - counts), counts)
    return np.arange(total) + skipped


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values in each range bounds[i]:bounds[i + 1]."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[bounds[1:]] - total[bounds[:-1]]
