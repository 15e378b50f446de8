"""Find personal data in documents, and the words that would give it away.

E-mail and IP addresses, card and phone numbers are found by pattern. Words
near such a value can reveal it even when the value itself is gone: over the
whole corpus, each nearby word is counted together with the value and on its
own. A word that is nearly always seen next to one value discloses it and is
removed or generalised wherever it stands. More texts with both make the finding surer, but
values that occur once are judged too.

Odd input: a null or empty text has no spans, and its hash is that of an empty
string. Rows with equal ids are scanned one by one; rows with equal id and
text get equal results. Columns besides doc_id and text are ignored, and
``sanitised`` passes them through.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.slot_filter import passes, slot_filter
from clickcredit.llm.tables import documents, texts, unused_name, written
from clickcredit.llm.text_arrays import find_words, hash_words, slices, text_bytes

KINDS = ("email", "ip", "card", "phone")
# Words within this many words of a value are counted with it.
CONTEXT_WORDS = 5
# A word discloses a value if its score for it is at least this. The score is the share of the
# word's places, or of its texts if larger, that have the value next to it, times n / (n + 1)
# for n different texts with both: 0.5 at most for one text, 0.75 for three.
GENERALISE_SCORE = 0.375
REMOVE_SCORE = 0.675
# Words near values are many; with fewer slots ever more other words would pass by chance.
SLOTS = 1 << 26
# A task keeps the counts of about this many words at a time.
COUNTED_TERMS = 4_000_000

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses by their @ signs, so long runs without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = at + 1
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", done)


def passes_luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def known_spans(text: str) -> list[Span]:
    """(kind number, start, end) of every value, by kind and then by start."""
    spans = [(0, start, end) for start, end in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return spans
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            spans.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", match[0]) if match.end() - match.start() >= 13 else ""
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((2, *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGITS.sub("", match[0])) <= 15:
                spans.append((3, *match.span()))
    return spans


def _key(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """doc_id and text, with a key that tells texts of equal ids apart."""
    return texts(docs).withColumn("text_key", F.xxhash64("text"))


def context_words(docs: DataFrame) -> DataFrame:
    """Every word near a value: text and value keys, word hash and place in the text."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text_key", "entity", "term", "start"]
        for batch in slices(batches):
            rows = []
            for doc_id, text, text_key in zip(
                *(batch[name].to_pylist() for name in ("doc_id", "text", "text_key")), strict=True
            ):
                spans = known_spans(text or "")
                if not spans:
                    continue
                data = np.frombuffer(text.encode(), dtype=np.uint8)
                words = find_words(data, np.array([0, len(data)]))
                hashes = hash_words(data, words).view(np.int64)
                chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                starts, ends = chars[words.starts], chars[words.ends]
                taken = np.zeros(len(starts), dtype=bool)
                reach = []
                for _, start, end in spans:
                    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(starts, end)
                    taken[first:last] = True
                    reach.append((first, last, _key(text[start:end])))
                for first, last, entity in reach:
                    for k in range(max(0, first - CONTEXT_WORDS), min(len(starts), last + CONTEXT_WORDS)):
                        if not taken[k]:
                            rows.append((doc_id, text_key, entity, hashes[k], starts[k]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[k] for row in rows], pa.int64()) for k in range(5)], names
            )

    return keyed_texts(docs).mapInArrow(
        near, "doc_id long, text_key long, entity long, term long, start long"
    )


def _merged(parts: list[np.ndarray]) -> np.ndarray:
    """Sum the counts (places, texts) of equal terms; rows are terms as numbers, places and texts."""
    rows = np.concatenate(parts, axis=1)
    rows = rows[:, np.argsort(rows[0], kind="stable")]
    first = np.flatnonzero(np.diff(rows[0], prepend=rows[0, :1] - 1))
    return np.stack([rows[0, first], *(np.add.reduceat(row, first) for row in rows[1:])]) if len(first) else rows


def word_counts(docs: DataFrame) -> DataFrame:
    """Places and texts of each word in the whole corpus.

    A task adds its counts up before it hands them on, so its rows are the
    different words of its texts.
    """

    def counted(batch: pa.RecordBatch) -> np.ndarray:
        data, offsets = text_bytes(batch["text"])
        words = find_words(data, offsets)
        hashes, text = hash_words(data, words).view(np.int64), words.text_of
        order = np.lexsort((text, hashes))
        hashes, text = hashes[order], text[order]
        opens = np.ones(len(hashes), dtype=np.int64)
        opens[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        return _merged([np.stack([hashes, np.ones_like(hashes), opens])])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, names = [np.zeros((3, 0), dtype=np.int64)], ["term", "n", "n_texts"]
        for batch in slices(batches):
            parts.append(counted(batch))
            if sum(part.shape[1] for part in parts) > COUNTED_TERMS:
                parts = [_merged(parts)]
                if parts[0].shape[1] > COUNTED_TERMS // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(row) for row in parts.pop()], names)
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(row) for row in _merged(parts)], names)

    return (
        texts(docs)
        .mapInArrow(count, "term long, n long, n_texts long")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("n_texts").alias("n_texts"))
    )


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """Hashes of the words that disclose a value, and whether to remove or generalise them."""
    together = (
        context_words(docs)
        .groupBy("entity", "term", "text_key")
        .agg(
            F.count_distinct("doc_id", "start").alias("places"),
            F.count_distinct("doc_id").alias("texts"),
        )
        .groupBy("entity", "term")
        .agg(
            F.sum("places").alias("places"),
            F.sum("texts").alias("texts"),
            F.count("*").alias("different_texts"),
        )
    )
    together = written(together, "words-near-values")
    return (
        together.join(word_counts(docs), "term")
        .withColumn("share", F.expr("greatest(places / n, texts / n_texts)"))
        .withColumn("score", F.expr("share * different_texts / (different_texts + 1)"))
        .where(F.col("score") >= GENERALISE_SCORE)
        .groupBy("term")
        .agg((F.max("score") >= REMOVE_SCORE).alias("remove"))
    )


def word_places(docs: DataFrame, filled: np.ndarray) -> DataFrame:
    """Every place outside of values of the words that pass a slot filter."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch["text"])
            words = find_words(data, offsets)
            hashes = hash_words(data, words)
            hits = np.flatnonzero(passes(filled, hashes))
            text = np.searchsorted(words.bounds, hits, side="right") - 1
            chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            starts, ends = (chars[at[hits]] - chars[offsets[text]] for at in (words.starts, words.ends))
            free = np.ones(len(hits), dtype=bool)
            for k in np.unique(text).tolist():
                first, last = np.searchsorted(text, [k, k + 1])
                for _, start, end in known_spans(batch["text"][k].as_py()):
                    free[first:last] &= (ends[first:last] <= start) | (starts[first:last] >= end)
            rows = pa.array(text[free])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(rows).cast(pa.int64()), batch["text_key"].take(rows)]
                + [pa.array(c[free], pa.int64()) for c in (hashes[hits].view(np.int64), starts, ends)],
                ["doc_id", "text_key", "term", "start", "end"],
            )

    return keyed_texts(docs).mapInArrow(
        find, "doc_id long, text_key long, term long, start long, end long"
    )


def disclosing_words(docs: DataFrame) -> DataFrame:
    """All places of words that disclose a value, near it or not: doc_id, text_key, terms.

    ``terms`` lists start, end and kind (generalise or remove).
    """
    disclosing = written(disclosing_terms(docs), "disclosing-words")
    return (
        word_places(docs, slot_filter(disclosing, "term", SLOTS))
        .join(disclosing, "term")
        .withColumn("kind", F.when(F.col("remove"), "remove").otherwise("generalise"))
        .groupBy("doc_id", "text_key")
        .agg(F.array_sort(F.collect_set(F.struct("start", "end", "kind"))).alias("terms"))
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts, places and a hash of the known values, and all spans with disclosing words."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [known_spans(text or "") for text in batch["text"].to_pylist()]
            listed = [",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans) for spans in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64())]
                + [
                    pa.array([sum(s[0] == kind for s in spans) for spans in found], pa.int64())
                    for kind in range(len(KINDS))
                ]
                + [pa.array(listed, pa.string()), batch["text_key"]],
                ["doc_id", *[f"n_{kind}" for kind in KINDS], "listed", "text_key"],
            )

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    known = keyed_texts(docs).mapInArrow(scan, f"doc_id long, {counts}, listed string, text_key long")
    terms = F.array_join(
        F.transform("terms", lambda t: F.concat_ws(":", F.lit("term"), t.start, t.end)), ","
    )
    every = F.concat_ws(",", F.when(F.col("listed") != "", F.col("listed")), terms)
    return known.join(disclosing_words(docs), ["doc_id", "text_key"], "left").select(
        "doc_id",
        *[f"n_{kind}" for kind in KINDS],
        F.sha2("listed", 256).alias("base_sha256"),
        every.alias("spans"),
    )


def redact(text: str, terms: list[dict] | None) -> str:
    """Replace values by their kind; remove disclosing words or replace them by a blank."""
    marks = [(start, end, f"[{KINDS[kind].upper()}]") for kind, start, end in known_spans(text)]
    marks += [(t["start"], t["end"], "" if t["kind"] == "remove" else "[WORD]") for t in terms or ()]
    out, done = [], 0
    for start, end, mark in sorted(marks):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])


def sanitised(docs: DataFrame) -> DataFrame:
    """The same rows and columns with personal data taken out of ``text``."""
    key, words = unused_name("text_key", docs.columns), unused_name("terms", docs.columns)
    terms = disclosing_words(docs).withColumnsRenamed({"text_key": key, "terms": words})
    schema = docs.schema

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            cleaned = [
                None if text is None else redact(text, found)
                for text, found in zip(
                    batch["text"].to_pylist(), batch[words].to_pylist(), strict=True
                )
            ]
            columns = {name: batch[name] for name in batch.schema.names if name != words}
            columns["text"] = pa.array(cleaned, batch["text"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    keyed = docs.withColumn(key, F.xxhash64(F.col("text").cast("string")))
    found = keyed.join(terms, ["doc_id", key], "left")
    return found.select(*docs.columns, words).mapInArrow(clean, schema)


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(documents(spark, tables_dir))
