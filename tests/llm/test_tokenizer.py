"""The fast tokenizer gives the ids of the tokenizer's own file."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from clickcredit.llm.tokenizer import text_encoder

TEXTS = [
    "",
    "It's 12 o'clock,  said\n\nJürgen 🙂",
    "before<|endoftext|> after <|endoftext|>",
    " " * 1_000_000 + "x",
    "a" + "\n" * 2_000_000,
]


@pytest.mark.parametrize("special", [True, False])
def test_same_ids(special):
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own.encode_special_tokens = not special
    encode = text_encoder(special=special)
    for text in TEXTS:
        assert encode(text) == own.encode(text, add_special_tokens=False).ids
