"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut the bytes of a text, each in its own way. Within a batch,
``merge_asof`` finds for each token of one side the token of the other side
that covers its first byte; both directions together give every overlapping
pair. Where two tokens end at the same byte, both sides have a boundary, and
the tokens since the last such place form a group.

Two tokens that end together are linked. How often a pair of ids is linked is
counted over the whole corpus. The links of a batch are kept as numbers into
the batch's list of different pairs, so only that list is joined with the
counts, not the links themselves.

Odd input: a null or empty text has no tokens, nor has one whose bytes either
side does not give back (the piece model reads its own white-space mark as a
space). Strings of special tokens are plain text. Rows with equal ids are
aligned one by one. A very long text is a batch of its own: memory is a few
hundred bytes per token of it. Columns besides doc_id and text are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.llm.tables import documents, texts, written
from clickcredit.llm.text_arrays import slices
from clickcredit.llm.tokenizer import load_encoding, load_pieces, piece_bytes, text_encoder

# A pair of ids as one number: the first side's id times this, plus the second's.
PAIR_BASE = 1 << 32
# Text aligned at once; its tokens take some two hundred times as much memory.
BLOCK_BYTES = 512 << 10
# A block's row is about as large as its text and more; so much of them is written and read at once.
ROW_GROUP_BYTES = 2 << 20

ALIGNED = (
    "block long, pairs array<struct<pair: long, links: long>>, docs array<struct<doc_id: long, "
    "n_a: long, n_b: long, n_groups: long, groups_sha256: string, groups: string, links: array<int>>>"
)


@dataclass
class Tokens:
    """The tokens of one side of a batch: text, first and last byte, and id of each."""

    ids: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def frame(self, side: str) -> pd.DataFrame:
        return pd.DataFrame({"place": self.starts, side: np.arange(len(self.ids))})


class Vocabulary:
    """The bytes that each id of a tokenizer stands for."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens])
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ids, one after the other."""
        size = self.sizes[ids]
        first = np.repeat(self.firsts[ids] - (np.cumsum(size) - size), size)
        return self.data[first + np.arange(len(first))]


def true_to_text(vocabulary: Vocabulary, ids: np.ndarray, text: np.ndarray, whole: list[bytes]) -> np.ndarray:
    """Which texts are given back byte for byte by their tokens."""
    sizes = np.array([len(w) for w in whole], dtype=np.int64)
    right = np.bincount(text, vocabulary.sizes[ids], len(whole)) == sizes
    expected = np.frombuffer(b"".join([w for w, r in zip(whole, right, strict=True) if r]), np.uint8)
    different = vocabulary.joined(ids[right[text]]) != expected
    right[np.repeat(np.flatnonzero(right), sizes[right])[different]] = False
    return right


def overlaps(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of tokens that share a byte, as positions in ``a`` and ``b``, in order.

    Places rise from text to text over the whole batch and both sides cover
    every byte, so the latest token to start belongs to the same text.
    """
    left, right = a.frame("a"), b.frame("b")
    from_a = pd.merge_asof(left, right, on="place")
    from_b = pd.merge_asof(right, left, on="place", allow_exact_matches=False).dropna()
    # Tokens that start together were found from the first side; others start within their partner.
    from_b = from_b.astype({"a": np.int64})
    within = a.ends[from_b["a"]] > b.starts[from_b["b"]]
    both = pd.concat([from_a, from_b[within]])
    pairs = np.sort(both["a"].to_numpy() * max(len(b.ids), 1) + both["b"].to_numpy())
    return np.divmod(pairs, max(len(b.ids), 1))


class Aligner:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, tokenizer_dir: str | None = None):
        self.encode = text_encoder(tokenizer_dir, special=False)
        self.pieces = load_pieces(tokenizer_dir)
        encoding = load_encoding(tokenizer_dir)
        ids = range(encoding.max_token_value)
        self.vocabularies = (
            Vocabulary([encoding.decode_single_token_bytes(i) for i in ids]),
            Vocabulary(piece_bytes(self.pieces)),
        )
        # An id as text with what follows it: a sign for the next token, side or group, or nothing.
        most = max(len(v.sizes) for v in self.vocabularies)
        self.written = np.array([f"{i}{sign}" for i in range(most) for sign in (",", "|", ";", "")], object)

    def tokens(self, batch: list[str]) -> tuple[Tokens, Tokens]:
        """Both sides' tokens of each text with a space before it."""
        whole = [(" " + text).encode() if text else b"" for text in batch]
        sides = []
        for ids in (
            [self.encode(" " + text) if text else [] for text in batch],
            self.pieces.encode(batch, num_threads=1),
        ):
            text = np.repeat(np.arange(len(batch)), [len(row) for row in ids])
            sides.append((np.fromiter(chain.from_iterable(ids), np.int64, len(text)), text))
        right = np.ones(len(batch), dtype=bool)
        for vocabulary, (ids, text) in zip(self.vocabularies, sides, strict=True):
            right &= true_to_text(vocabulary, ids, text, whole)
        made = []
        for vocabulary, (ids, text) in zip(self.vocabularies, sides, strict=True):
            ids, text = ids[right[text]], text[right[text]]
            ends = np.cumsum(vocabulary.sizes[ids])
            made.append(Tokens(ids, text, ends - vocabulary.sizes[ids], ends))
        return made[0], made[1]

    def group_texts(
        self, a: Tokens, b: Tokens, last_a: np.ndarray, last_b: np.ndarray, texts: int
    ) -> list[str]:
        """Each text's groups as `a1,a2|b1;a3|b2`; ``last_a`` and ``last_b`` end the groups."""
        groups = [
            np.repeat(np.arange(len(last)), np.diff(last, prepend=-1)) for last in (last_a, last_b)
        ]
        # A token comes after all tokens of earlier groups, and the first side's of its own group.
        before_b = np.searchsorted(groups[1], groups[0], side="left")
        before_a = np.searchsorted(groups[0], groups[1], side="right")
        places = (np.arange(len(a.ids)) + before_b, np.arange(len(b.ids)) + before_a)
        codes = np.zeros(len(a.ids) + len(b.ids), dtype=np.int64)
        codes[places[0]], codes[places[1]] = 4 * a.ids, 4 * b.ids
        codes[places[0][last_a]] += 1
        codes[places[1][last_b]] += 2
        counts = np.bincount(a.text, minlength=texts) + np.bincount(b.text, minlength=texts)
        ends = np.cumsum(counts)
        codes[ends[counts > 0] - 1] += 1
        pieces = self.written[codes].tolist()
        return ["".join(pieces[end - n : end]) for end, n in zip(ends.tolist(), counts.tolist(), strict=True)]


def aligned_blocks(
    docs: DataFrame, tokenizer_dir: str | None = None, with_groups: bool = False
) -> DataFrame:
    """One row per batch of documents: its different id pairs with their links, and its documents.

    A document's ``links`` are places in the batch's ``pairs``. Its groups are
    several times as long as its text, so only their digest is kept unless
    ``with_groups`` asks for them.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizer_dir)
        # Numbers are written with the rows, so a task that runs again does no harm.
        number = TaskContext.get().partitionId() << 32
        for batch in slices(batches, BLOCK_BYTES):
            batch_texts = [text or "" for text in batch["text"].to_pylist()]
            a, b = aligner.tokens(batch_texts)
            in_a, in_b = overlaps(a, b)
            together = a.ends[in_a] == b.ends[in_b]
            in_a, in_b = in_a[together], in_b[together]
            pairs, links, counts = np.unique(
                a.ids[in_a] * PAIR_BASE + b.ids[in_b], return_inverse=True, return_counts=True
            )
            groups = aligner.group_texts(a, b, in_a, in_b, len(batch_texts))
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            bounds = np.searchsorted(a.text[in_a], np.arange(len(batch_texts) + 1))
            rows = pa.StructArray.from_arrays(
                [
                    batch["doc_id"].cast(pa.int64()),
                    *[pa.array(np.bincount(side.text, minlength=len(batch_texts))) for side in (a, b)],
                    pa.array(np.diff(bounds)),
                    pa.array(digests, pa.string()),
                    pa.array(groups if with_groups else [None] * len(groups), pa.string()),
                    pa.ListArray.from_arrays(bounds.astype(np.int32), links.astype(np.int32)),
                ],
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "groups", "links"],
            )
            found = pa.StructArray.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "links"])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([number], pa.int64()),
                    pa.ListArray.from_arrays([0, len(found)], found),
                    pa.ListArray.from_arrays([0, len(rows)], rows),
                ],
                ["block", "pairs", "docs"],
            )
            number += 1

    return texts(docs).mapInArrow(align, ALIGNED)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """For each linked pair of ids: its links in the corpus, and whether its second id has no better pair."""
    counts = blocks.select(F.inline("pairs")).groupBy("pair").agg(F.sum("links").alias("count"))
    partners = Window.partitionBy(F.col("pair") % PAIR_BASE)
    return counts.withColumn("best", F.col("count") == F.max("count").over(partners))


def align_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, with_groups: bool = False
) -> DataFrame:
    """Every document's groups and how common its links are.

    Columns: doc_id, n_a, n_b (tokens of each side), n_groups, groups_sha256
    (digest of their ids as text, empty without tokens), groups (that text if
    ``with_groups``, else null), n_links, n_best (links whose pair is the most frequent one
    of its second id) and count_sum (the pairs' counts, over all links).
    """
    blocks = written(aligned_blocks(docs, tokenizer_dir, with_groups), "aligned-tokens", ROW_GROUP_BYTES)
    places = blocks.select("block", F.posexplode("pairs").alias("place", "pair"))
    known = (
        places.select("block", "place", "pair.pair")
        .join(pair_counts(blocks), "pair")
        .groupBy("block")
        .agg(F.array_sort(F.collect_list(F.struct("place", "count", "best"))).alias("known"))
        .select(
            "block",
            F.transform("known", lambda k: k["count"]).alias("counts"),
            F.transform("known", lambda k: k["best"].cast("long")).alias("bests"),
        )
    )

    def total(values: str) -> Column:
        nothing = F.lit(0).cast("long")
        return F.aggregate("links", nothing, lambda sum_, place: sum_ + F.get(F.col(values), place))

    return (
        blocks.select("block", "docs")
        .join(known, "block", "left")
        .select("counts", "bests", F.inline("docs"))
        .select(
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            "groups_sha256",
            "groups",
            F.size("links").cast("long").alias("n_links"),
            total("bests").alias("n_best"),
            total("counts").alias("count_sum"),
        )
    )


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of every document's tokens, its groups as a digest."""
    return align_documents(documents(spark, tables_dir)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
