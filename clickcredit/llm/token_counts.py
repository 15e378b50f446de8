"""Token counts that survive edits without encoding a document again.

A document is cut at places where the tokenizer always starts a new token
(single white space between two other characters). The pieces are the leaves
of a segment tree that holds, for every node, the characters and tokens below
it. An edit is located by walking down the character sums; only the leaves it
touches and one neighbour on each side are encoded again, and the sums on the
way to the root follow.

Odd input: a null or empty text has no tokens and a tree of one empty leaf.
Edits are given in places of the text before any of them, must not overlap,
and are clipped to the text; null edits change nothing. Rows with equal ids
are counted one by one. Columns besides those named are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from clickcredit.llm.text_arrays import slices
from clickcredit.llm.tokenizer import text_encoder

# A leaf ends at the first safe place after this many characters.
LEAF_CHARS = 256
_SAFE_CUT = re.compile(r"(?<=\S)\s(?=\S)")


def leaf_texts(text: str, leaf_chars: int = LEAF_CHARS) -> list[str]:
    """Cut a text where its tokens do not change by cutting."""
    leaves, start = [], 0
    while cut := _SAFE_CUT.search(text, start + leaf_chars):
        leaves.append(text[start : cut.start()])
        start = cut.start()
    return [*leaves, text[start:]]


class SegmentTree:
    """Characters and tokens per leaf (second half of each array) and their sums above."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def build(cls, text: str, count: Callable[[str], int]) -> SegmentTree:
        leaves = leaf_texts(text)
        half = 1 << (len(leaves) - 1).bit_length()
        sums = np.zeros((2, 2 * half), dtype=np.int64)
        sums[0, half : half + len(leaves)] = [len(leaf) for leaf in leaves]
        sums[1, half : half + len(leaves)] = [count(leaf) for leaf in leaves]
        for node in range(half - 1, 0, -1):
            sums[:, node] = sums[:, 2 * node] + sums[:, 2 * node + 1]
        return cls(*sums)

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start, half = 1, 0, len(self.chars) // 2
        while node < half:
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node - half, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        """Replace a leaf and the sums above it."""
        node = leaf + len(self.chars) // 2
        more = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more[0]
            self.tokens[node] += more[1]
            node //= 2

    def edit(
        self, text: str, start: int, removed: int, added: str, count: Callable[[str], int]
    ) -> tuple[str, int]:
        """Apply one edit; returns the new text and how many characters were encoded."""
        half, size = len(self.chars) // 2, len(text)
        start = min(max(start, 0), size)
        end = min(start + max(removed, 0), size)
        # Two characters of context decide whether a cut next to the edit is still safe.
        first, first_start = self.leaf_at(max(start - 2, 0))
        last, last_start = self.leaf_at(min(end + 2, max(size - 1, 0)))
        last_end = last_start + int(self.chars[half + last])
        part = text[first_start:start] + added + text[end:last_end]
        for leaf in range(first + 1, last + 1):
            self.put(leaf, 0, 0)
        self.put(first, len(part), count(part))
        return text[:start] + added + text[end:], len(part)


def _counter(tokenizer_dir: str | None) -> Callable[[str], int]:
    encode = text_encoder(tokenizer_dir)
    return lambda text: len(encode(text))


def build_token_trees(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``n_tokens`` and the tree (``tree_chars``, ``tree_tokens``) to every document."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer_dir)
        for batch in slices(batches):
            trees = [SegmentTree.build(text or "", count) for text in batch["text"].to_pylist()]
            arrays = {name: batch[name] for name in kept}
            arrays["n_tokens"] = pa.array([int(t.tokens[1]) for t in trees], pa.int64())
            arrays["tree_chars"] = pa.array([t.chars for t in trees], pa.list_(pa.int64()))
            arrays["tree_tokens"] = pa.array([t.tokens for t in trees], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(list(arrays.values()), list(arrays))

    made = {"n_tokens", "tree_chars", "tree_tokens"}
    kept = [name for name in docs.columns if name not in made]
    schema = StructType([*docs.select(*kept).schema.fields, StructField("n_tokens", LongType())])
    for name in ("tree_chars", "tree_tokens"):
        schema = schema.add(name, ArrayType(LongType()))
    return docs.select(*kept).mapInArrow(build, schema)


def recount_after_edits(trees: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Apply each row's ``edits`` and return new text, tree and counts.

    ``edits`` is an array of (start, removed, added): at character ``start``,
    ``removed`` characters give way to the string ``added``.
    ``n_encoded_chars`` tells how much text was encoded for it.
    """

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer_dir)
        for batch in slices(batches):
            rows = []
            for row in batch.to_pylist():
                text, encoded = row["text"] or "", 0
                tree = SegmentTree(np.array(row["tree_chars"]), np.array(row["tree_tokens"]))
                edits = [e for e in row["edits"] or () if e and e["start"] is not None]
                # From the end backwards, so earlier places keep their numbers.
                for edit in sorted(edits, key=lambda e: -e["start"]):
                    text, chars = tree.edit(
                        text, edit["start"], edit["removed"] or 0, edit["added"] or "", count
                    )
                    encoded += chars
                rows.append(
                    (row["doc_id"], text, row["n_tokens"], int(tree.tokens[1]), encoded)
                    + (tree.chars, tree.tokens)
                )
            types = [pa.int64(), pa.string(), *[pa.int64()] * 3, *[pa.list_(pa.int64())] * 2]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(types)],
                [column.split()[0] for column in columns.split(", ")],
            )

    columns = (
        "doc_id long, text string, n_tokens_before long, n_tokens long, n_encoded_chars long, "
        "tree_chars array<long>, tree_tokens array<long>"
    )
    return trees.select(
        "doc_id", "text", "n_tokens", "tree_chars", "tree_tokens", "edits"
    ).mapInArrow(recount, columns)
