"""Find credentials in documents with built-in Spark expressions alone.

Known forms (assignments such as ``token = ...``, access keys, long
hexadecimal strings) are found by pattern. Further strings are reported if
they look random: the alphabet they are encoded in is inferred, and three
tests ask whether their characters could be uniform draws from it
(chi-squared over eight cells of the alphabet, runs above and below its
middle, serial correlation). Strings of similar length are judged together by
the Benjamini-Hochberg rule, which bounds the share of truly random strings
among those dismissed as ordinary text.

Odd input: a null or empty text has no spans, and its hash is that of an empty
string. Rows with equal ids are scanned one by one. Columns besides doc_id and
text are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.tables import documents, texts

ASSIGNMENT = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# Kind, pattern and the least length of a whole match, in the order spans are listed.
FORMS = (
    ("assign", ASSIGNMENT, 0),
    ("access", r"AKIA[A-Z0-9]+", 16),
    ("hex", r"[0-9a-f]+", 32),
)
# Only strings this long carry enough characters for the randomness tests.
RANDOM_FORM = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}"
# Upper length bounds of the classes that are judged together.
LENGTH_CLASSES = (32, 48, 96)
FALSE_DISCOVERY = 0.05
# Matches of one text whose places are added up together.
BLOCK = 128

_HEX = "0123456789abcdef"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_SPAN = "struct<kind:string,rank:int,start:int,end:int,value:string>"


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it in a loop."""
    return F.transform(F.array(value), use)[0]


def _walk(parts: Column, kind: str, rank: int) -> Column:
    """Length of the text that ``parts`` cover, and the matches in it with their places there."""
    return F.aggregate(
        parts,
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans")),
        lambda seen, part: F.struct(
            (seen.at + F.length(part.gap) + F.coalesce(F.length(part.value), F.lit(0))).alias("at"),
            F.when(part.value.isNull(), seen.spans)
            .otherwise(
                F.array_append(
                    seen.spans,
                    F.struct(
                        F.lit(kind).alias("kind"),
                        F.lit(rank).alias("rank"),
                        (seen.at + F.length(part.gap)).alias("start"),
                        (seen.at + F.length(part.gap) + F.length(part.value)).alias("end"),
                        part.value.alias("value"),
                    ),
                )
            )
            .alias("spans"),
        ),
    )


def find_spans(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """All leftmost matches with their places in characters.

    The text between matches comes from ``split``, the matches themselves from
    ``regexp_extract_all``; their running lengths give the places. They are
    added up in blocks of BLOCK matches and then over the blocks, because a
    fold copies its whole state at every step.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
    )

    def in_blocks(parts: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK)),
            lambda first: _walk(F.slice(parts, first, F.lit(BLOCK)), kind, rank),
        )

    def joined(blocks: Column) -> Column:
        starts = F.aggregate(
            blocks,
            F.array(F.lit(0)),
            lambda starts, block: F.array_append(starts, F.element_at(starts, -1) + block.at),
        )
        moved = F.zip_with(
            blocks,
            starts,
            lambda block, start: F.transform(
                F.coalesce(block.spans, none),
                lambda s: F.struct(
                    s.kind.alias("kind"),
                    s["rank"].alias("rank"),
                    (s.start + start).alias("start"),
                    (s.end + start).alias("end"),
                    s.value.alias("value"),
                ),
            ),
        )
        return F.flatten(moved)

    none = F.array().cast(f"array<{_SPAN}>")
    return F.when(text.rlike(pattern), _bound(_bound(parts, in_blocks), joined)).otherwise(none)


def known_spans(text: Column) -> Column:
    """Spans of the known credential forms, by start and then in the order of FORMS."""
    found = []
    for rank, (kind, pattern, least) in enumerate(FORMS):
        # A longer least run finds the same matches of a one-class form and skips short words.
        quick = pattern[:-1] + f"{{{least - len('AKIA') * (kind == 'access')},}}" if least else pattern
        spans = find_spans(text, quick, kind, rank)
        if kind == "assign":
            spans = F.filter(
                spans, lambda s: F.length(F.regexp_extract(s.value, ASSIGNMENT, 2)) >= 8
            )
        found.append(spans)
    return F.array_sort(
        F.concat(*found),
        lambda a, b: F.when(a.start != b.start, a.start - b.start).otherwise(a["rank"] - b["rank"]),
    )


def _tail(z: Column) -> Column:
    """Upper tail of the standard normal distribution, to about three digits."""
    size = F.abs(z)
    upper = F.exp(-0.717 * size - 0.416 * size * size) / 2
    return F.when(z >= 0, upper).otherwise(1 - upper)


def _total(values: Column, of) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + of(x))


def random_candidates(text: Column) -> Column:
    """Long mixed strings with the probability of looking so uneven by chance (p)."""
    spans = F.filter(
        find_spans(text, RANDOM_FORM, "random", len(FORMS)),
        lambda s: s.value.rlike("[0-9]") & s.value.rlike("[A-Za-z]"),
    )

    def coded(span: Column) -> Column:
        alphabet = (
            F.when(span.value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), F.lit(_HEX))
            .when(span.value.rlike("^[A-Z2-7]+$"), F.lit(_BASE32))
            .otherwise(F.lit(_BASE64))
        )
        value = F.when(alphabet == _HEX, F.lower(span.value)).otherwise(
            F.translate(span.value, "_-", "/+")
        )
        places = F.transform(
            F.sequence(F.lit(1), F.length(value)),
            lambda i: (F.instr(alphabet, F.substring(value, i, F.lit(1))) - 0.5)
            / F.length(alphabet),
        )
        return F.struct(span.start.alias("start"), span.end.alias("end"), places.alias("u"))

    def tested(s: Column) -> Column:
        n = (s.end - s.start).cast("double")
        square = _total(
            F.sequence(F.lit(0), F.lit(7)),
            lambda cell: F.pow(F.size(F.filter(s.u, lambda x: F.floor(x * 8) == cell)), 2),
        )
        high = F.size(F.filter(s.u, lambda x: x >= 0.5)).cast("double")
        steps = F.arrays_zip(F.slice(s.u, 1, F.size(s.u) - 1), F.slice(s.u, 2, F.size(s.u) - 1))
        changes = _total(steps, lambda x: ((x["0"] >= 0.5) != (x["1"] >= 0.5)).cast("double"))
        mean = _total(s.u, lambda x: x) / n
        return F.struct(
            s.start.alias("start"),
            s.end.alias("end"),
            n.alias("n"),
            (8 * square / n - n).alias("chi"),
            (changes + 1).alias("runs"),
            (2 * high * (n - high) / n + 1).alias("expected"),
            mean.alias("mean"),
            s.u.alias("u"),
            steps.alias("steps"),
        )

    def judged(s: Column) -> Column:
        uneven = (F.cbrt(s.chi / 7) - (1 - 2 / 63)) / (2 / 63) ** 0.5
        spread = F.sqrt((s.expected - 1) * (s.expected - 2) / (s.n - 1))
        runs = F.when(s.expected <= 2, F.lit(9.0)).otherwise(F.abs(s.runs - s.expected) / spread)
        around = _total(s.u, lambda x: (x - s.mean) * (x - s.mean))
        lagged = _total(s.steps, lambda x: (x["0"] - s.mean) * (x["1"] - s.mean))
        serial = F.when(around == 0, F.lit(9.0)).otherwise(
            F.abs(lagged / around + 1 / s.n) * F.sqrt(s.n)
        )
        p = F.least(F.lit(1.0), 3 * F.least(_tail(uneven), 2 * _tail(runs), 2 * _tail(serial)))
        group = sum((F.when(s.n >= top, 1).otherwise(0) for top in LENGTH_CLASSES), F.lit(0))
        return F.struct(
            s.start.alias("start"),
            s.end.alias("end"),
            group.alias("group"),
            F.greatest(p, F.lit(1e-40)).alias("p"),
        )

    return F.transform(F.transform(F.transform(spans, coded), tested), judged)


def dismissal_limits(docs: DataFrame, rate: float = FALSE_DISCOVERY) -> list[float]:
    """Per length class, the p-value up to which strings count as ordinary text.

    Counts p-values of all documents in steps of a tenth of a decade; the
    driver sees at most 401 counts per class.
    """
    step = F.floor(-10 * F.log10(F.col("found.p"))).cast("int")
    counts = (
        docs.select(F.explode(random_candidates(F.col("text"))).alias("found"))
        .groupBy(F.col("found.group").alias("group"), step.alias("step"))
        .count()
        .collect()
    )
    limits = []
    for group in range(len(LENGTH_CLASSES) + 1):
        steps = sorted(((r["step"], r["count"]) for r in counts if r["group"] == group), reverse=True)
        total, below, limit = sum(n for _, n in steps), 0, 0.0
        for at, n in steps:
            below += n
            if 10 ** (-at / 10) <= rate * below / total:
                limit = 10 ** (-at / 10) * (1 + 1e-9)
        limits.append(limit)
    return limits


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def scan_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERY) -> DataFrame:
    """Counts, places and a hash of the known forms, and all spans with the random ones."""
    docs = texts(docs).withColumn("text", F.coalesce("text", F.lit("")))
    limits = F.array(*[F.lit(limit) for limit in dismissal_limits(docs, rate)])
    spans = docs.select(
        "doc_id",
        known_spans(F.col("text")).alias("known"),
        random_candidates(F.col("text")).alias("candidates"),
    )
    extra = F.transform(
        F.filter(
            "candidates",
            lambda s: (s.p > F.get(limits, s.group))
            & ~F.exists("known", lambda k: (k.start < s.end) & (s.start < k.end)),
        ),
        lambda s: F.struct(F.lit("random").alias("kind"), s.start.alias("start"), s.end.alias("end")),
    )
    known = F.transform("known", lambda s: F.struct(s.kind, s.start, s.end))
    every = F.array_sort(F.concat(known, extra), lambda a, b: a.start - b.start)
    kinds = F.transform("known", lambda s: s.kind)
    counts = [
        (F.size("known") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind, _, _ in FORMS
    ]
    return spans.select(
        "doc_id",
        *counts,
        F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
        _listed(every).alias("spans"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    return scan_secrets(documents(spark, tables_dir))
