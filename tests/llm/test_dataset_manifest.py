"""The manifest against one built leaf by leaf in plain Python."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest

from clickcredit.llm import dataset_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, path string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row, text):
    values = (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree_of(leaves):
    """(root, per leaf the list of (left, right) siblings)."""
    paths, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        parents = []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for k, (_, below) in enumerate(run):
                left, right = ("".join(d for d, _ in part) for part in (run[:k], run[k + 1 :]))
                for leaf in below:
                    paths[leaf].append((left, right))
            parents.append((sha("".join(d for d, _ in run)), [i for _, below in run for i in below]))
        nodes = parents
    return nodes[0][0], paths


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["lang"]].append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree_of([leaf_of(r, r["text"]) for r in sorted(groups[name], key=lambda r: r["doc_id"])]) for name in names}
    root, tops = tree_of([trees[name][0] for name in names])
    for name, top in zip(names, tops, strict=True):
        subroot, paths = trees[name]
        for row, path in zip(sorted(groups[name], key=lambda r: r["doc_id"]), paths, strict=True):
            text = row["text"]
            if text is not None and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0:
                text = "".join(c.lower() if c.isascii() else c for c in text)
            folded = leaf_of(row, text)
            for left, right in path + top:
                folded = sha(left + folded + right)
            siblings = sha("".join(left + right for left, right in path + top))
            leaf = leaf_of(row, row["text"])
            yield (row["doc_id"], leaf, subroot, root, siblings, folded, folded == root)


def made_up_documents():
    """One large language, ones of 8, 9 and 1 rows, nulls, empty and long texts."""
    langs = ["en"] * 700 + ["de"] * 9 + ["fr"] * 8 + [None] * 3 + [""] + ["é"]
    texts = [None, "", "Text With CAPITALS", "Ünï 1:2", "- ", "Long " * 50_000]
    for i, lang in enumerate(langs):
        source = None if i % 7 == 0 else f"s{i % 3}"
        yield (i * 37 % 1009 - 50, texts[i % 5 if i != 11 else 5], lang, source, None if i % 5 else i, "x")


@pytest.fixture
def small_blocks(monkeypatch):
    """Blocks of 64 leaves, so that the test needs several tiers of them."""
    monkeypatch.setattr(dataset_manifest, "BLOCK_LEVELS", 2)


def test_manifest(spark, tmp_path, small_blocks):
    docs = spark.createDataFrame(list(made_up_documents()), SCHEMA)
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = dataset_manifest.document_proofs(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == sorted(expected([r.asDict() for r in docs.collect()]))
    assert {r.verified for r in got} == {True, False}


def test_empty_table_and_single_row(spark, tmp_path):
    row = (5, "Only", None, None, None, None)
    for name, rows in (("none", []), ("one", [row])):
        docs = spark.createDataFrame(rows, SCHEMA)
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        got = dataset_manifest.document_proofs(spark, f"{tmp_path}/{name}").collect()
        assert list(map(tuple, got)) == list(expected([r.asDict() for r in docs.collect()]) if rows else [])
