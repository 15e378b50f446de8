"""Texts shorter than the byte sequences that the models read."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from clickcredit.llm import toxicity
from clickcredit.llm.quality_rules import ngram_buckets
from clickcredit.llm.text_arrays import find_words, hash_words, text_bytes


@pytest.mark.parametrize("text", ["", "a", "ab", "abc", "é", "a b"])
def test_a_short_text_alone_in_a_batch_has_a_toxicity_score(text):
    odds = np.linspace(-1, 1, 1 << toxicity.TABLE_BITS, dtype=np.float32)
    network = toxicity.RecurrentNetwork()
    model = toxicity.ToxicityModel(toxicity.Evidence(odds, odds), network, 1.0, 0.0)
    alone = model.scores(pa.array([text]))
    assert 0 <= alone[0] <= 1


@pytest.mark.parametrize("text", ["a", "ab", "abc", "abcd"])
def test_quality_features_of_a_short_text(text):
    data, offsets = text_bytes(pa.array([text]))
    words = find_words(data, offsets)
    families = ngram_buckets(data, offsets, words, hash_words(data, words))
    assert [len(buckets) for buckets, _ in families] == [1, 0, len(text), len(text)]
