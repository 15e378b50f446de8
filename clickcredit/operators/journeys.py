"""Credit learned from journeys: a Markov chain over the channels visitors came from.

A journey is the series of a visitor's paid visits up to their latest
purchase, or all of them if they bought nothing afterwards. All journeys
together give the chances of moving from one (source, medium) to the next, to
a purchase or to nothing. A channel is worth the share of purchases that would
be lost if every visitor reaching it left.

Plan shape: visits are first gathered per visitor and minute, repeats dropped,
so a bot's visits are dealt to many tasks and leave at most one row per minute
for the window that follows each visitor through time. The transitions are
counted map-side; only the counted chain, whose size depends on the number of
channels and not on the number of visits, is solved on Spark's driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.calendar import period_of
from clickcredit.operators.filters import ORGANIC, PURCHASE_STATUS, paid_sessions, purchases

START, VISIT, PURCHASE, NOTHING = "start", "visit", "purchase", "nothing"
# The chain is solved as one dense matrix of this many channels squared (800 MB) at most.
MAX_CHANNELS = 10_000

CREDIT = "utm_source string, utm_medium string, removal_effect double, purchases_credit double"


def _state(kind: str | Column, source: Column | None = None, medium: Column | None = None) -> Column:
    nothing = F.lit(None).cast("string")
    return F.struct(
        F.lit(kind).alias("kind"),
        (nothing if source is None else source).alias("source"),
        (nothing if medium is None else medium).alias("medium"),
    )


def journey_transitions(
    sessions: DataFrame,
    leads: DataFrame,
    organic: str = ORGANIC,
    paid_status: int = PURCHASE_STATUS,
) -> DataFrame:
    """How often visitors went from one state straight to another.

    Columns: before, after (structs of kind, source and medium) and moves.
    Visits without a time take no part. Staying in a channel is no move: it
    changes no chance of ever leaving it for another state, and so repeated
    rows change nothing.
    """
    visit = F.struct("visit_date", "source", "medium")
    by_minute = (
        paid_sessions(sessions, organic)
        .where("visit_date IS NOT NULL")
        .groupBy("visitor_id", period_of(F.col("visit_date"), 60).alias("minute"))
        .agg(F.array_sort(F.collect_set(visit)).alias("visits"))
    )
    bought = purchases(leads, paid_status).groupBy("visitor_id").agg(
        F.max("created_at").alias("bought_at")
    )
    in_time = Window.partitionBy("visitor_id").orderBy("minute")
    buys = F.coalesce(F.first(F.col("visits")[0]["visit_date"]).over(in_time) <= F.col("bought_at"), F.lit(False))
    journeys = (
        by_minute.join(bought, "visitor_id", "left")
        .withColumn("buys", buys)
        .withColumn(
            "visits",
            F.filter("visits", lambda v: ~F.col("buys") | (v["visit_date"] <= F.col("bought_at"))),
        )
        .where(F.size("visits") > 0)
        .withColumn("states", F.transform("visits", lambda v: _state(VISIT, v["source"], v["medium"])))
    )
    before = F.coalesce(F.lag(F.element_at("states", -1)).over(in_time), _state(START))
    outcome = F.when(F.col("buys"), _state(PURCHASE)).otherwise(_state(NOTHING))
    is_last = F.lead("minute").over(in_time).isNull()
    path = journeys.select(
        F.concat(
            F.array(before),
            "states",
            F.when(is_last, F.array(outcome)).otherwise(F.slice(F.array(outcome), 1, 0)),
        ).alias("path")
    )
    moves = path.select(
        F.explode(
            F.zip_with(
                F.slice("path", 1, F.size("path") - 1),
                F.slice("path", 2, F.size("path") - 1),
                lambda a, b: F.struct(a.alias("before"), b.alias("after")),
            )
        ).alias("move")
    )
    return (
        moves.select("move.before", "move.after")
        .where("before != after")
        .groupBy("before", "after")
        .agg(F.count(F.lit(1)).alias("moves"))
    )


def removal_effects(moves: np.ndarray, purchases: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Share of all purchases lost when reaching a channel means leaving, per channel.

    ``moves[i, j]`` counts moves from channel i to j, ``purchases`` and
    ``ends`` those from a channel to a purchase and to anything at all, and
    ``starts`` the journeys that begin in it. With N the expected visits of a
    channel j from i (the inverse of 1 - moves / ends), a journey ever reaches
    j with chance (starts N)[j] / N[j, j]; what it buys from there on is lost.
    """
    visits = np.linalg.inv(np.eye(len(ends)) - moves / ends[:, None])
    buys_from = visits @ (purchases / ends)
    first = starts / starts.sum()
    reached = (first @ visits) / np.diag(visits)
    bought = first @ buys_from
    if bought <= 0:
        return np.zeros(len(ends))
    return np.clip(reached * buys_from / bought, 0.0, 1.0)


def data_driven_credit(sessions: DataFrame, leads: DataFrame, **rules) -> DataFrame:
    """Purchases credited to each (source, medium) by what its removal would cost.

    Columns: utm_source, utm_medium, removal_effect, purchases_credit. The
    credits add up to the number of purchasing journeys; both are 0 if nobody
    purchased. Runs the counting when called.
    """
    spark = sessions.sparkSession
    counted = journey_transitions(sessions, leads, **rules).persist()
    try:
        channels = counted.where(F.col("before.kind") == VISIT).select("before").distinct()
        if (found := channels.count()) > MAX_CHANNELS:
            raise ValueError(
                f"{found} different (source, medium) pairs, {MAX_CHANNELS} can be solved: "
                "bring their spellings together first"
            )
        rows = counted.collect()
    finally:
        counted.unpersist()
    names = sorted({(r.before.source, r.before.medium) for r in rows if r.before.kind == VISIT})
    place = {name: i for i, name in enumerate(names)}
    moves = np.zeros((len(names), len(names)))
    bought, starts, ends = (np.zeros(len(names)) for _ in range(3))
    for before, after, count in rows:
        if before.kind == START:
            starts[place[after.source, after.medium]] += count
            continue
        i = place[before.source, before.medium]
        ends[i] += count
        if after.kind == VISIT:
            moves[i, place[after.source, after.medium]] += count
        elif after.kind == PURCHASE:
            bought[i] += count
    effects = removal_effects(moves, bought, starts, ends) if names else np.zeros(0)
    shares = effects / effects.sum() if effects.sum() > 0 else effects
    credits = bought.sum() * shares
    result = [(*name, float(e), float(c)) for name, e, c in zip(names, effects, credits, strict=True)]
    return spark.createDataFrame(result, CREDIT)
