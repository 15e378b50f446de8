"""Score documents for toxicity with a small recurrent network.

Words enter the network as three numbers: how much more often the word itself,
and its five-byte character sequences, occur in toxic training documents. A
bidirectional gated recurrent network reads windows of words, attention pools
its states, and a document gets the score of its most toxic window. Scoring
reads every window, so it does not matter where in a text a passage falls. Training runs in numpy on a bounded
sample of labelled documents; scoring runs in Arrow batches.

Odd input: null and empty texts are scored like a window without any word.
Without labels of both kinds every score is 0. Rows with equal ids are scored
one by one. Other columns never influence a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from clickcredit.llm.quality_rules import calibrate
from clickcredit.llm.tables import documents, texts
from clickcredit.llm.text_arrays import (
    LOWER,
    Words,
    find_words,
    hash_byte_runs,
    hash_words,
    slices,
    text_bytes,
)

# The network is fitted on at most this many labelled documents, chosen by a hash of their id.
TRAINING_ROWS = 4000
REJECT_SCORE = 0.7
WINDOW_WORDS = 20
# Training windows start this many words apart; scoring reads the window at every word.
TRAINING_STEP = 24
# Each training document contributes its most suspicious windows, at most this many.
TRAINING_WINDOWS = 4

STATES = 8
INPUTS = 3
GRAM_BYTES = 5
TABLE_BITS = 18


def _grams(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the byte sequence at every byte, and which of them lie in a word."""
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[words.starts] = 1
    np.add.at(edges, np.maximum(words.starts + 1, words.ends - GRAM_BYTES + 1), -1)
    buckets = hash_byte_runs(data, GRAM_BYTES) >> np.uint32(32 - TABLE_BITS)
    return buckets.astype(np.int32), np.cumsum(edges[:-1], dtype=np.int8) > 0


def _word_buckets(data: np.ndarray, words: Words) -> np.ndarray:
    return (hash_words(data, words) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


def _read(column: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
    data, offsets = text_bytes(column)
    data = LOWER[data]
    return data, offsets, find_words(data, offsets)


@dataclass
class Evidence:
    """Log-odds of toxicity by hashed word and hashed character sequence."""

    words: np.ndarray
    grams: np.ndarray

    def inputs(self, data: np.ndarray, words: Words) -> np.ndarray:
        """One row of network inputs per word, with a last row of zeros for padding."""
        rows = np.zeros((len(words.starts) + 1, INPUTS), dtype=np.float32)
        if len(words.starts):
            buckets, within = _grams(data, words)
            odds = self.grams[buckets]
            total = np.concatenate(([0], np.cumsum(np.where(within, odds, 0), dtype=np.float64)))
            rows[:-1, 0] = self.words[_word_buckets(data, words)]
            rows[:-1, 1] = np.maximum.reduceat(np.where(within, odds, -9), words.starts)
            grams = np.maximum(words.ends - words.starts - GRAM_BYTES + 1, 1)
            rows[:-1, 2] = (total[words.ends] - total[words.starts]) / grams
        return rows


def _log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    odds = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    seen = toxic + clean
    return (odds * seen / (seen + 3)).astype(np.float32)


def windows_of(words: Words, step: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of every window; the last one reaches the end of its text."""
    counts = words.counts
    windows = 1 + np.maximum(-(-(counts - WINDOW_WORDS) // step), 0)
    text = np.repeat(np.arange(len(counts)), windows)
    number = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    return words.bounds[:-1][text] + number * step, text


def window_words(words: Words, first: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Word numbers of windows (windows x words); past the end of a text, that of the padding row."""
    places = first[:, None] + np.arange(WINDOW_WORDS)
    return np.where(places < words.bounds[1:][text][:, None], places, len(words.starts))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class RecurrentNetwork:
    """Two gated recurrent layers, one per reading direction, with attention pooling."""

    seed: int = 7
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        random = np.random.default_rng(self.seed)
        shapes = {"look": (2 * STATES,), "out": (2 * STATES,), "bias": (1,)}
        for side in "fb":
            shapes |= {
                f"x{side}": (INPUTS, 3 * STATES),
                f"h{side}": (STATES, 3 * STATES),
                f"c{side}": (3 * STATES,),
            }
        for name, shape in shapes.items():
            scale = 0.0 if name in ("bias", "cf", "cb") else 0.4
            self.weights[name] = (scale * random.standard_normal(shape)).astype(np.float32)

    def _direction(self, side: str, x: np.ndarray, trace: list | None) -> np.ndarray:
        w_h, two = self.weights[f"h{side}"], 2 * STATES
        gates = x @ self.weights[f"x{side}"] + self.weights[f"c{side}"]
        states = np.empty((*x.shape[:2], STATES), dtype=np.float32)
        h = np.zeros((x.shape[1], STATES), dtype=np.float32)
        for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
            carried = h @ w_h
            zr = _sigmoid(gates[t, :, :two] + carried[:, :two])
            z, r = zr[:, :STATES], zr[:, STATES:]
            new = np.tanh(gates[t, :, two:] + r * carried[:, two:])
            if trace is not None:
                trace.append((t, h, z, r, new, carried[:, two:]))
            h = new + z * (h - new)
            states[t] = h
        return states

    def margins(self, x: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Log-odds of toxicity for inputs of shape (words, windows, INPUTS)."""
        steps = {side: [] if trace is not None else None for side in "fb"}
        states = np.concatenate([self._direction(s, x, steps[s]) for s in "fb"], axis=2)
        look = states @ self.weights["look"]
        share = np.exp(look - look.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", share, states)
        if trace is not None:
            trace.update(steps=steps, states=states, share=share, pooled=pooled)
        return pooled @ self.weights["out"] + self.weights["bias"][0]

    def sliding_margins(self, x: np.ndarray, block: int = 4096) -> np.ndarray:
        """The margin of the window at every row of ``x`` (rows, INPUTS) that has one.

        The same network as in :meth:`margins`, arranged for windows that
        overlap: a block's inputs are projected once, a step of all its windows
        reads them side by side, and the attention's sums are taken along the way.
        """
        windows, w = len(x) - WINDOW_WORDS + 1, self.weights
        # A gate is (1 + tanh(x / 2)) / 2, so its inputs are halved here, once for all steps.
        scale = np.repeat(np.float32([0.5, 0.5, 1]), STATES)
        sides = []
        for k, side in enumerate("fb"):
            part = slice(k * STATES, (k + 1) * STATES)
            # One product carries the states to the next step and to the attention. What the
            # second gate multiplies is halved too, as that gate stays twice its size below.
            carry = np.vstack([0.5 * w[f"h{side}"].T, w["look"][part], w["out"][part]])
            sides.append((scale * w[f"x{side}"], scale * w[f"c{side}"], carry))
        found = np.empty(windows, dtype=np.float32)
        for first in range(0, windows, block):
            size = min(block, windows - first)
            rows = x[first : first + size + WINDOW_WORDS - 1]
            seen = np.empty((WINDOW_WORDS, 2, size), dtype=np.float32)
            total, weight = np.zeros((2, size), dtype=np.float32)
            carried = np.empty((3 * STATES + 2, size), dtype=np.float32)
            switches, new, heads = np.split(carried, [2 * STATES, 3 * STATES])
            for backward, (into, bias, carry) in enumerate(sides):
                # A transposed view would make every step read single numbers far apart.
                gates = np.ascontiguousarray((rows @ into + bias).T)
                h = np.zeros((STATES, size), dtype=np.float32)
                carried[:] = 0
                for t in range(WINDOW_WORDS)[:: -1 if backward else 1]:
                    step = gates[:, t : t + size]
                    switches += step[: 2 * STATES]
                    np.tanh(switches, out=switches)
                    switches += 1
                    new *= switches[STATES:]
                    new += step[2 * STATES :]
                    np.tanh(new, out=new)
                    h -= new
                    h *= switches[:STATES]
                    h *= 0.5
                    h += new
                    np.matmul(carry, h, out=carried)
                    if not backward:
                        seen[t] = heads
                        continue
                    look, value = seen[t] + heads
                    look = np.exp(look)
                    weight += look
                    total += look * value
            found[first : first + size] = total / weight + w["bias"][0]
        return found

    def gradients(self, x: np.ndarray, trace: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Back-propagation through pooling and both directions; error is d loss / d margin."""
        states, share, w = trace["states"], trace["share"], self.weights
        found = {"out": trace["pooled"].T @ error, "bias": error.sum(keepdims=True)}
        pooled = error[:, None] * w["out"]
        value = np.einsum("tnh,nh->tn", states, pooled)
        looked = share * (value - (share * value).sum(axis=0))
        found["look"] = np.einsum("tn,tnh->h", looked, states)
        above = share[:, :, None] * pooled + looked[:, :, None] * w["look"]
        for k, side in enumerate("fb"):
            w_h, two = w[f"h{side}"], 2 * STATES
            into = {name: np.zeros_like(w[f"{name}{side}"]) for name in "xhc"}
            back = np.zeros((x.shape[1], STATES), dtype=np.float32)
            for t, h, z, r, new, carried in reversed(trace["steps"][side]):
                back = back + above[t, :, k * STATES : (k + 1) * STATES]
                d_new = back * (1 - z) * (1 - new * new)
                d_z = back * (h - new) * z * (1 - z)
                d_r = d_new * carried * r * (1 - r)
                inner = np.concatenate([d_z, d_r, d_new], axis=1)
                outer = np.concatenate([d_z, d_r, d_new * r], axis=1)
                into["x"] += x[t].T @ inner
                into["c"] += inner.sum(axis=0)
                into["h"] += h.T @ outer
                back = back * z + outer @ w_h.T
            found |= {f"{name}{side}": value for name, value in into.items()}
        return found

    def fit(self, x: np.ndarray, target: np.ndarray, epochs: int = 12, batch: int = 256) -> None:
        """Minimise the logistic loss with Adam; both labels weigh the same in total."""
        random, rate = np.random.default_rng(self.seed), 0.01
        weight = np.where(target == 1, 0.5 / target.mean(), 0.5 / (1 - target.mean()))
        moments = {name: [np.zeros_like(v), np.zeros_like(v)] for name, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(target))
            for first in range(0, len(order), batch):
                rows, trace, step = order[first : first + batch], {}, step + 1
                part = x[:, rows]
                margin = self.margins(part, trace)
                error = (weight[rows] * (_sigmoid(margin) - target[rows]) / len(rows)).astype("f4")
                for name, slope in self.gradients(part, trace, error).items():
                    mean, square = moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope * slope - square)
                    fixed = mean / (1 - 0.9**step), square / (1 - 0.99**step)
                    self.weights[name] -= rate * fixed[0] / (np.sqrt(fixed[1]) + 1e-8)


@dataclass
class ToxicityModel:
    """Evidence tables, network, and the calibrated line from margin to log-odds."""

    evidence: Evidence
    network: RecurrentNetwork
    slope: float
    shift: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """The highest window score of each text."""
        data, _, words = _read(column)
        inputs = self.evidence.inputs(data, words)
        # Texts follow each other, short ones filled up with the padding row to a whole window.
        lengths = np.maximum(words.counts, WINDOW_WORDS)
        begins = np.cumsum(lengths) - lengths
        within = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
        places = within + np.repeat(words.bounds[:-1], lengths)
        places[within >= np.repeat(words.counts, lengths)] = len(words.starts)
        margins = self.network.sliding_margins(inputs[places])
        crosses = within > np.repeat(lengths - WINDOW_WORDS, lengths)
        margins[crosses[: len(margins)]] = -np.inf
        best = np.maximum.reduceat(margins, begins)
        return _sigmoid(self.slope * best + self.shift)


def _training_sample(labels: DataFrame, usable: Column, max_rows: int) -> DataFrame:
    return (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & usable)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        .withColumn("for_tables", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) < 3)
    )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, usable: Column, max_rows: int = TRAINING_ROWS
) -> ToxicityModel | None:
    """Fit on at most ``max_rows`` labelled documents for which ``usable`` holds.

    Three fifths of them give the evidence tables, the others train the network
    and calibrate it, so it learns how far the evidence can be trusted.
    """
    # At most max_rows ids: a bounded broadcast.
    sample = texts(docs).join(F.broadcast(_training_sample(labels, usable, max_rows)), "doc_id")

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for k in range(batch.num_rows):
                data, _, words = _read(batch["text"].slice(k, 1))
                buckets, within = _grams(data, words)
                rows.append(
                    [np.unique(_word_buckets(data, words)), np.unique(buckets[within[: len(buckets)]])]
                )
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"].cast(pa.int32())]
                + [pa.array([row[k].astype("i4").tobytes() for row in rows], pa.binary()) for k in (0, 1)],
                ["toxic", "words", "grams"],
            )

    size = 1 << TABLE_BITS
    counts, n = np.zeros((2, 2, size)), [0, 0]
    seen = sample.where("for_tables").mapInArrow(present, "toxic int, words binary, grams binary")
    for row in seen.collect():
        n[row.toxic] += 1
        for table in (0, 1):
            counts[table, row.toxic, np.frombuffer(row[1 + table], dtype="i4")] += 1
    if not all(n):
        return None
    evidence = Evidence(*(_log_odds(c[1], c[0], n[1], n[0]) for c in counts))

    def suspicious(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, _, words = _read(batch["text"])
            inputs = evidence.inputs(data, words)
            starts, text = windows_of(words, TRAINING_STEP)
            places = window_words(words, starts, text)
            weight = np.zeros(len(places))
            for first in range(0, len(places), 8192):
                part = inputs[places[first : first + 8192]]
                weight[first : first + 8192] = part[:, :, :2].max(axis=1).sum(axis=1)
            order = np.lexsort((-weight, text))
            rank = np.arange(len(text)) - np.searchsorted(text, text)
            top, rank = order[rank < TRAINING_WINDOWS], rank[rank < TRAINING_WINDOWS]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(text[top])).cast(pa.int64()),
                    batch["toxic"].take(pa.array(text[top])).cast(pa.int32()),
                    pa.array(rank, pa.int32()),
                    pa.array([inputs[places[k]].tobytes() for k in top], pa.binary()),
                ],
                ["doc_id", "toxic", "rank", "inputs"],
            )

    rows = (
        sample.where("NOT for_tables")
        .mapInArrow(suspicious, "doc_id long, toxic int, rank int, inputs binary")
        .orderBy("doc_id", "rank", "inputs")
        .collect()
    )
    target = np.array([row.toxic for row in rows])
    if len(set(target.tolist())) < 2:
        return None
    x = np.stack(
        [np.frombuffer(row.inputs, dtype="f4").reshape(WINDOW_WORDS, INPUTS) for row in rows], axis=1
    )
    rank = np.array([row["rank"] for row in rows])
    # Of a toxic document only the most suspicious window surely shows why.
    clear = (target == 0) | (rank == 0)
    network = RecurrentNetwork()
    network.fit(x[:, clear], target[clear])
    _, document = np.unique([row.doc_id for row in rows], return_inverse=True)
    best, label = np.full(document.max() + 1, -np.inf), np.zeros(document.max() + 1)
    np.maximum.at(best, document, network.margins(x))
    label[document] = target
    return ToxicityModel(evidence, network, *calibrate(best, label))


def with_toxicity(
    docs: DataFrame, model: ToxicityModel | None, column: str = "score"
) -> DataFrame:
    """Add a score from 0 to 1 to every row; needs a ``text`` column and keeps all others."""
    names = [name for name in docs.columns if name != column]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.zeros(batch.num_rows) if model is None else model.scores(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch[name] for name in names] + [pa.array(found, pa.float64())], [*names, column]
            )

    docs = docs.select(*names)
    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(column, DoubleType())]))


def held_out() -> Column:
    """A third of all ids, by CRC-32 of the id as text, never seen in training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = train_toxicity_model(docs, labels, ~held_out())
    return with_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= REJECT_SCORE).cast("int").alias("predicted"),
    )
