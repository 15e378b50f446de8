"""The public tokenizers used for counting, packing and aligning.

``byte_bpe_50k.tiktoken`` holds the same vocabulary as ``byte_bpe_50k.json``
and gives the same ids several times faster; tests compare the two. It runs
out of stack on white space of about a million characters, so texts with very
long runs of it take the slower reader.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable

import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
END_OF_TEXT = "<|endoftext|>"
END_OF_TEXT_ID = 50256
# White space of this many characters goes to the slower reader.
LONG_SPACE = 50_000
_LONG_SPACE = re.compile(rf"\s{{{LONG_SPACE}}}")


def _path(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.cache
def load_encoding(folder: str | None = None) -> tiktoken.Encoding:
    """Load the ranks from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(_path(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "byte_bpe_50k",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={END_OF_TEXT: END_OF_TEXT_ID},
    )


@functools.cache
def _slow_reader(folder: str | None, special: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_file(_path(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = not special
    return tokenizer


def text_encoder(folder: str | None = None, special: bool = True) -> Callable[[str], list[int]]:
    """A function from a text to its ids.

    With ``special``, the end mark written out in a text gets the mark's own
    id, as the tokenizer's file says; otherwise it is text like any other.
    """
    encoding = load_encoding(folder)

    def encode(text: str) -> list[int]:
        if len(text) >= LONG_SPACE and _LONG_SPACE.search(text):
            return _slow_reader(folder, special).encode(text, add_special_tokens=False).ids
        if special and END_OF_TEXT in text:
            return encoding.encode(text, allowed_special="all")
        return encoding.encode_ordinary(text)

    return encode


@functools.cache
def load_pieces(folder: str | None = None) -> SentencePieceProcessor:
    """The sentence-piece model ``piece_bpe_32k.model``."""
    return SentencePieceProcessor(model_file=_path(folder, "piece_bpe_32k.model"))


def piece_bytes(pieces: SentencePieceProcessor) -> list[bytes]:
    """The UTF-8 bytes that each id of a sentence-piece model stands for."""
    return [
        bytes([int(pieces.id_to_piece(i)[3:-1], 16)])
        if pieces.is_byte(i)
        else pieces.id_to_piece(i).replace("▁", " ").encode()
        for i in range(pieces.get_piece_size())
    ]
