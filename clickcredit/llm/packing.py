"""Pack tokenized documents into training sequences of fixed length.

Every document becomes whole pieces of one sequence length plus one shorter
rest. Which rests share a sequence is a cutting-stock problem, solved by
column generation over the histogram of piece lengths: a linear program picks
how often each pattern of lengths is used, and a knapsack by dynamic
programming prices new patterns until none helps. The rounded patterns are
then filled with documents by their rank within a length class. The program's
size depends on the sequence length alone, not on the number of documents.

Odd input: a null or empty text is a document of one token, the end mark. An
empty table gives no pieces. Documents with equal ids are packed one by one.
Columns besides doc_id and text are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.llm.tables import documents, texts, written
from clickcredit.llm.text_arrays import slices
from clickcredit.llm.tokenizer import text_encoder

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
# Lengths are planned in steps of this many tokens, rounded up.
LENGTH_STEP = 16
# The linear program stops when its plan is proven this close to the fewest sequences.
PLAN_GAP = 0.002
# Ranks within a length class are counted in pieces of about this many rows.
ROWS_PER_RANK_BUCKET = 200_000

PIECES = "doc_id long, start long, length long, doc_tokens long, ids_crc32 long"


def token_pieces(
    docs: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize documents and cut them at multiples of the sequence length.

    One row per piece with the CRC-32 of its ids as little-endian 32-bit
    numbers; ``with_ids`` adds those bytes as column ``ids``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_dir)
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True
            ):
                ids = encode(text or "")
                ids.append(END_TOKEN)
                raw = np.array(ids, dtype="<u4").tobytes()
                for start in range(0, len(ids), sequence_tokens):
                    part = raw[4 * start : 4 * (start + sequence_tokens)]
                    row = (doc_id, start, len(part) // 4, len(ids), zlib.crc32(part))
                    rows.append((*row, part) if with_ids else row)
            columns = [pa.array(c, pa.int64()) for c in list(zip(*rows, strict=True))[:5]]
            names = [c.split()[0] for c in PIECES.split(", ")]
            if with_ids:
                columns.append(pa.array([row[5] for row in rows], pa.binary()))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return texts(docs).mapInArrow(cut, PIECES + (", ids binary" if with_ids else ""))


def best_pattern(values: np.ndarray, widths: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable multiset of widths that fits the capacity (unbounded knapsack)."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        usable = int(np.searchsorted(widths, room, side="right"))
        best[room] = best[room - 1]
        if usable:
            total = values[:usable] + best[room - widths[:usable]]
            k = int(total.argmax())
            if total[k] > best[room] + 1e-12:
                best[room], choice[room] = total[k], k
    pattern, room = np.zeros(len(widths), dtype=np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= widths[choice[room]]
    return pattern


def cutting_patterns(
    widths: np.ndarray, demand: np.ndarray, capacity: int, max_columns: int = 5000
) -> list[tuple[np.ndarray, int]]:
    """Patterns of widths and how often to use each, covering the demand exactly.

    Revised simplex on the linear program min sum(x), patterns * x = demand;
    the fractional use counts are rounded down and what is left over is packed
    first fit, longest first. ``max_columns`` only bounds the time spent on
    improving the plan.
    """
    if not len(widths):
        return []
    columns = np.diag(capacity // widths).astype(np.float64)
    inverse = np.diag(1 / np.diag(columns))
    used = demand / np.diag(columns)
    for _ in range(max_columns):
        prices = inverse.sum(axis=0)
        pattern = best_pattern(np.maximum(prices, 0), widths, capacity).astype(np.float64)
        # demand at these prices, divided by the best pattern's value, bounds every plan from below
        if used.sum() * (prices @ pattern) <= (1 + PLAN_GAP) * (prices @ demand):
            break
        change = inverse @ pattern
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.where(change > 1e-9, used / change, np.inf)
        leave = int(ratio.argmin())
        used = np.maximum(used - ratio[leave] * change, 0)
        used[leave] = ratio[leave]
        inverse[leave] /= change[leave]
        change[leave] = 0
        inverse -= np.outer(change, inverse[leave])
        columns[:, leave] = pattern
    left = demand.astype(np.int64).copy()
    plan = []
    for k in np.argsort(-used):
        pattern = columns[:, k].astype(np.int64)
        needed = pattern > 0
        times = min(int(used[k] + 1e-6), int((left[needed] // pattern[needed]).min()))
        if times > 0:
            plan.append((pattern, times))
            left -= times * pattern
    return plan + _first_fit(widths, left, capacity)


def _first_fit(widths: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Pack the remaining widths one sequence at a time, longest first."""
    left, plan = left.copy(), []
    while left.any():
        pattern, room = np.zeros(len(widths), dtype=np.int64), capacity
        for k in range(len(widths) - 1, -1, -1):
            take = min(int(left[k] - pattern[k]), room // int(widths[k]))
            pattern[k] += take
            room -= take * int(widths[k])
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        plan.append((pattern, times))
        left -= times * pattern
    return plan


def _slots(classes: np.ndarray, plan: list[tuple[np.ndarray, int]]) -> list[tuple]:
    """Rank ranges of each length class with the sequences they fill."""
    rows, rank, sequence = [], np.zeros(len(classes), dtype=np.int64), 0
    for pattern, times in plan:
        for k in np.flatnonzero(pattern):
            size = int(pattern[k])
            end = int(rank[k]) + size * times
            rows.append((int(classes[k]), int(rank[k]), end, sequence, size))
            rank[k] = end
        sequence += times
    return rows


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece.

    ``pieces`` needs doc_id, start and length and is read three times, so pass
    a written table. Pieces of a sequence follow each other without gaps.
    """
    spark = pieces.sparkSession
    pieces = pieces.withColumn("class", F.ceil(F.col("length") / LENGTH_STEP).cast("int"))
    histogram = sorted(pieces.groupBy("class").count().collect())
    classes = np.array([row[0] for row in histogram], dtype=np.int64)
    demand = np.array([row[1] for row in histogram], dtype=np.int64)
    plan = cutting_patterns(classes, demand, -(-sequence_tokens // LENGTH_STEP))
    slots = spark.createDataFrame(
        _slots(classes, plan) or [(0, 0, 0, 0, 1)],
        "class int, first long, end long, sequence long, size long",
    )
    # A class may hold any share of all pieces, so its ranks are counted in buckets.
    buckets = max(256, int(demand.sum()) // ROWS_PER_RANK_BUCKET)
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    sizes = pieces.groupBy("class", "bucket").count()
    before = sizes.select(
        "class",
        "bucket",
        (F.sum("count").over(Window.partitionBy("class").orderBy("bucket")) - F.col("count")).alias(
            "before"
        ),
    )
    within = Window.partitionBy("class", "bucket").orderBy("doc_id", "start", "ids_crc32")
    ranked = (
        pieces.withColumn("place", F.row_number().over(within) - 1)
        .join(before, ["class", "bucket"])
        .withColumn("rank", F.col("before") + F.col("place"))
    )
    # The slots are bounded by the number of length classes squared, whatever the input.
    placed = ranked.join(F.broadcast(slots), "class").where("rank >= first AND rank < end")
    placed = placed.withColumn("sequence_id", F.expr("sequence + (rank - first) div size"))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "rank")
    return placed.withColumn("offset", F.sum("length").over(order) - F.col("length")).drop(
        "class", "bucket", "place", "before", "rank", "first", "end", "sequence", "size"
    )


def pack_documents(
    docs: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize, cut and pack: one row per piece with its sequence and offset.

    Token ids stay where they were written while their pieces are placed, and
    are joined to them once at the end.
    """
    pieces = token_pieces(docs, sequence_tokens, tokenizer_dir, with_ids)
    if not with_ids:
        return pack_pieces(written(pieces, "token-pieces"), sequence_tokens)
    pieces = written(pieces.withColumn("piece", F.monotonically_increasing_id()), "token-pieces")
    placed = pack_pieces(pieces.drop("ids"), sequence_tokens)
    return placed.join(pieces.select("piece", "ids"), "piece").drop("piece")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens over every document."""
    return pack_documents(documents(spark, tables_dir))
