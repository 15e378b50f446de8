"""Steps that rewrite documents keep columns of any name."""

from __future__ import annotations

from clickcredit.llm.personal_data import sanitised, word_counts
from clickcredit.llm.tables import unused_name


def test_sanitising_keeps_columns_named_like_its_own(spark):
    # A made-up address.
    row = (1, "Write to ann@example.org today", "kept", 7, 8)
    docs = spark.createDataFrame([row], "doc_id long, text string, terms string, _terms int, text_key int")
    cleaned = sanitised(docs)
    assert cleaned.columns == docs.columns
    assert "example.org" not in cleaned.first().text
    assert tuple(cleaned.first())[2:] == row[2:]


def test_unused_name():
    assert unused_name("score", ["doc_id"]) == "score"
    assert unused_name("score", ["Score", "_score"]) == "__score"


def test_word_counts(spark):
    texts = ["a b a", "a", None, "", "a b a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    counts = sorted((r.n, r.n_texts) for r in word_counts(docs).collect())
    assert counts == [(2, 2), (5, 3)]
