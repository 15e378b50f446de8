"""Personal data, license phrases and quality counts of all documents against plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from clickcredit.llm import license_scan, personal_data, quality_rules

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def by_id(df, texts):
    rows = {r.doc_id: r for r in df.collect()}
    assert rows.keys() == texts.keys()
    return rows


def passes_luhn(digits):
    doubled = [int(d) * (2 if k % 2 else 1) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits_in(match):
    return re.sub("[^0-9]", "", match[0])


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits_in(m)) <= 19 and passes_luhn(digits_in(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits_in(m)) <= 15),
}


def test_personal_data(spark, odd_dir, texts):
    rows = by_id(personal_data.personal_data_in_documents(spark, odd_dir), texts)
    for doc_id, text in texts.items():
        spans = [
            (kind, *m.span())
            for kind, (pattern, holds) in PERSONAL.items()
            for m in re.finditer(pattern, text)
            if holds(m)
        ]
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        row, counts = rows[doc_id], Counter(kind for kind, _, _ in spans)
        assert [row[f"n_{kind}"] for kind in PERSONAL] == [counts[kind] for kind in PERSONAL], doc_id
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), doc_id
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(",")), doc_id


def test_license_phrases(spark, odd_dir, texts):
    rows = by_id(license_scan.document_licenses(spark, odd_dir), texts)
    for doc_id, text in texts.items():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = sorted(
            (k, label)
            for phrase, label in PHRASES.items()
            for k in range(len(words))
            if words[k : k + len(phrase.split())] == phrase.split()
        )
        row = rows[doc_id]
        ends = (places[0][0], places[-1][0]) if places else (None, None)
        assert (row.n_words, row.n_base) == (len(words), len(places)), doc_id
        assert (row.first_word, row.last_word) == ends, doc_id
        labels = {label for _, label in places}
        assert row.base_labels == ",".join(sorted(labels)), doc_id
        assert labels <= set(row.labels.split(",")), doc_id


def test_quality_counts(spark, odd_dir, texts):
    rows = by_id(quality_rules.document_quality(spark, odd_dir), texts)
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        found = Counter(windows)
        repeated = {k + i for k, window in enumerate(windows) if found[window] > 1 for i in range(8)}
        row = rows[doc_id]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words))), doc_id
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text)), doc_id
        assert row.n_dup_lines == len(lines) - len(set(lines)), doc_id
        assert row.n_repeat_words == len(repeated), doc_id
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert row.base_failed == failed and not (failed and row.kept), doc_id
