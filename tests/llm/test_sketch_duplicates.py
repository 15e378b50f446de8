"""Near duplicates by sketches against the comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from clickcredit.llm import set_groups, shingle_join, sketch_duplicates

SCHEMA = "doc_id long, text string, value long, component string"


def word_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows, threshold=85):
    sets = {row[0]: word_set(row[1]) for row in rows}
    group = {i: i for i in sets}

    def first(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= threshold * len(sets[a] | sets[b]):
                low, high = sorted((first(a), first(b)))
                group[high] = low
    return sorted((i, len(s), first(i), first(i) == i) for i, s in sets.items())


def made_up_documents(seed=5):
    """Texts with few or many changed words, a passage many share, tiny, odd and long ones."""
    rng = random.Random(seed)

    def word():
        return f"w{rng.randrange(5000)}"

    texts = [None, "", " \t\n", "One", "one", "two words", "Two  words", "a b c d e", "a b c d e f", "ü Ü \x85 x"]
    passage = [word() for _ in range(60)]
    for length, copies in ((30, 20), (70, 30), (150, 90), (400, 20), (5000, 3)):
        base = [word() for _ in range(length)]
        for _ in range(copies):
            changed = list(base)
            for _ in range(rng.randrange(1 + length // 40)):
                changed[rng.randrange(length)] = word()
            texts.append(" ".join(changed))
    texts += [" ".join([*passage, *(word() for _ in range(rng.randrange(3, 60)))]) for _ in range(60)]
    texts += texts[-5:]
    rng.shuffle(texts)
    return [(7 * i - 90, text, 0, "x") for i, text in enumerate(texts)]


@pytest.mark.parametrize("block_sets", [1024, 20])
def test_same_groups_as_all_pairs(spark, tmp_path, monkeypatch, block_sets):
    monkeypatch.setattr(set_groups, "BLOCK_SETS", block_sets)
    rows = made_up_documents()
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = sketch_duplicates.near_duplicates(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == expected(rows)


def test_exact_join_finds_the_same_groups_as_all_pairs(spark):
    rows = made_up_documents(seed=9)
    got = shingle_join.link_documents(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, got)) == [row[:3] for row in expected(rows, threshold=75)]


def test_texts_with_a_long_common_passage_never_become_a_table_of_pairs(spark, monkeypatch):
    # made-up texts, each just below the similarity to every other one
    passage = " ".join(f"common{k}" for k in range(204))
    rows = [(i, " ".join([passage, *(f"own{i}x{k}" for k in range(35))]), 0, "x") for i in range(800)]
    tables, write = {}, shingle_join.written

    def counted(df, name):
        table = write(df, name)
        tables[name] = table.count()
        return table

    monkeypatch.setattr(shingle_join, "written", counted)
    got = shingle_join.link_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [(i, 235, i) for i in range(800)]
    assert max(tables.values()) <= sum(len(text.split()) for _, text, *_ in rows), tables


def test_no_documents(spark):
    assert sketch_duplicates.link_near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
