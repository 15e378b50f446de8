"""Token alignment against a plain reading of both tokenizers, token by token."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pyarrow.parquet as pq
import sentencepiece
from tokenizers import Tokenizer

from clickcredit.llm import token_alignment
from clickcredit.llm.tables import written
from clickcredit.llm.token_alignment import align_documents, aligned_documents

TEXTS = [
    None,
    "",
    " ",
    "Plain words, aligned.",
    "  two  spaces\n\nand\ttabs  ",
    "Füße 🙂 naïve ﬁ 漢字 1234567",
    "a mark ▁ that one side reads as a space",
    "the words <|endoftext|> and </s> written out",
    "\x00\x01 odd bytes ​﻿",
    "Plain words, aligned.",
    "long " * 3000 + "tail",
]


def byte_of():
    """The byte behind each character of the byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_tokens():
    folder, to_byte = os.environ["TOKENIZER_DIR"], byte_of()
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def piece(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if name.startswith("<0x") else name.replace("▁", " ").encode()

    def read(text):
        if not text:
            return [], []
        a = [(i, bytes(to_byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in second.encode(text)]
        joined = {b"".join(t for _, t in side) for side in (a, b)}
        return (a, b) if joined == {(" " + text).encode()} else ([], [])

    return read


def ends(side):
    place = 0
    for token, data in side:
        place += len(data)
        yield place, token


def expected(docs):
    read, rows, pairs = read_tokens(), [], Counter()
    for doc_id, text in docs:
        a, b = read(text)
        at_a, at_b = dict(ends(a)), dict(ends(b))
        both = sorted(at_a.keys() & at_b.keys())
        links = [(at_a[end], at_b[end]) for end in both]
        pairs.update(links)
        groups, start = [], 0
        for end in both:
            groups.append("|".join(",".join(str(i) for e, i in ends(side) if start < e <= end) for side in (a, b)))
            start = end
        rows.append((doc_id, len(a), len(b), links, ";".join(groups)))
    best = Counter()
    for (_, b), count in pairs.items():
        best[b] = max(best[b], count)
    for doc_id, n_a, n_b, links, groups in rows:
        digest = hashlib.sha256(groups.encode()).hexdigest() if n_a else ""
        n_best = sum(pairs[link] == best[link[1]] for link in links)
        yield (doc_id, n_a, n_b, len(links), len(links), n_best, sum(pairs[link] for link in links), digest)


def test_alignment(spark, tmp_path):
    docs = [(i, text) for i, text in enumerate(TEXTS)] + [(3, TEXTS[3])]
    frame = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, links int, pairs string")
    frame.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = aligned_documents(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == sorted(expected(docs))


def test_real_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").where("length(text) < 1500 OR text IS NULL")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = align_documents(docs).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    assert sorted(map(tuple, got.collect())) == sorted(e[:7] for e in expected(rows))


def test_groups_as_text(spark):
    frame = spark.createDataFrame([(1, "To be or"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: (r.groups, r.groups_sha256) for r in align_documents(frame, with_groups=True).collect()}
    assert rows[2] == ("", "")
    assert rows[1][0].count(";") == 2 and hashlib.sha256(rows[1][0].encode()).hexdigest() == rows[1][1]


def test_no_documents(spark):
    assert align_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_blocks_are_stored_in_small_row_groups(spark, tmp_path, monkeypatch):
    """A reader decodes a row group at once, so its size bounds the memory of a task."""
    stored = []

    def keep(*arguments):
        stored.append(written(*arguments))
        return stored[-1]

    monkeypatch.setattr(token_alignment, "written", keep)
    # Made-up words, about 5 MB of text in one task.
    text = " ".join(f"{k * 7919 % 100_003:x}" for k in range(100_000))
    docs = spark.createDataFrame([(k, text) for k in range(10)], "doc_id long, text string").coalesce(1)
    token_alignment.align_documents(docs)
    groups = [
        file.row_group(k).total_byte_size
        for path in stored[0].inputFiles()
        for file in [pq.ParquetFile(path.removeprefix("file://")).metadata]
        for k in range(file.num_row_groups)
    ]
    assert len(groups) > 1
    assert max(groups) < 2 * token_alignment.ROW_GROUP_BYTES
