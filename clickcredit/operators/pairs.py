"""Visit-to-lead pairs: every visit with every lead of the same visitor.

These joins keep all visits, paid or not, and count repeated rows each time.
The unit they produce is the pair itself, which the format funnel and the
time-to-lead percentile count. Visitors owning very many visits are cut into
salted pieces (see :mod:`clickcredit.operators.skew`), so no task holds all
of one visitor's visits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.calendar import to_day, whole_days_since_day
from clickcredit.operators.filters import PURCHASE_STATUS, is_purchase
from clickcredit.operators.skew import HOT_KEY_ROWS, SALT, salt_hot_keys, spread_hot_keys

LEAD_COLUMNS = [
    "lead_id",
    "created_at",
    "amount",
    "closing_reason",
    "status_id",
    "learning_format",
]
VISIT_COLUMNS = ["visitor_id", "visit_date", "utm_source", "utm_medium", "utm_campaign"]
PAIR_COLUMNS = [*VISIT_COLUMNS, *LEAD_COLUMNS]


def _visits(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "visitor_id",
        "visit_date",
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
    )


def pair_visits_with_leads(
    sessions: DataFrame,
    leads: DataFrame,
    lead_after_visit: bool = True,
    how: str = "left",
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join visits to the leads of the same visitor.

    ``lead_after_visit`` requires visit_date <= created_at on full timestamps.
    ``how`` is 'left' (visits without a lead kept, lead columns null) or
    'inner'. Null visitor ids and null times never match.
    """
    visits = _visits(sessions)
    lead_side = leads.select(F.col("visitor_id").alias("lead_visitor_id"), *LEAD_COLUMNS)
    visits_s, leads_s = salt_hot_keys(
        visits, ["visitor_id"], lead_side, ["lead_visitor_id"], hot_key_rows
    )
    cond = (visits_s["visitor_id"] == leads_s["lead_visitor_id"]) & (
        visits_s[SALT] == leads_s[SALT]
    )
    if lead_after_visit:
        cond = cond & (visits_s["visit_date"] <= leads_s["created_at"])
    joined = visits_s.join(leads_s, cond, how)
    return joined.select(
        *[visits_s[c] for c in VISIT_COLUMNS], *[leads_s[c] for c in LEAD_COLUMNS]
    )


def touchpoints(sessions: DataFrame, leads: DataFrame, **skew) -> DataFrame:
    """Every visit with every lead of its visitor created at or after it.

    Visits without such a lead appear once with null lead columns.
    """
    return pair_visits_with_leads(sessions, leads, lead_after_visit=True, how="left", **skew)


def session_lead_pairs(sessions: DataFrame, leads: DataFrame, **skew) -> DataFrame:
    """Every visit with every lead of its visitor, whatever their times."""
    return pair_visits_with_leads(sessions, leads, lead_after_visit=False, how="left", **skew)


def days_to_lead(sessions: DataFrame, leads: DataFrame, **skew) -> DataFrame:
    """Whole days from the visit day to each later lead, one row per pair.

    Columns: visitor_id, visit_day, utm_source, utm_medium, lead_id, days.
    """
    pairs = pair_visits_with_leads(sessions, leads, lead_after_visit=True, how="inner", **skew)
    visit_day = to_day(F.col("visit_date"))
    return pairs.select(
        "visitor_id",
        visit_day.alias("visit_day"),
        "utm_source",
        "utm_medium",
        "lead_id",
        whole_days_since_day(visit_day, F.col("created_at")).alias("days"),
    )


def pair_totals_by_day(
    sessions: DataFrame,
    leads: DataFrame,
    visit_keys: Sequence[str],
    lead_keys: Sequence[str] = (),
    paid_status: int = PURCHASE_STATUS,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """What the pairs of visits and later leads add up to, without building the pairs.

    A lead created on a later day than a visit follows every visit of that
    day, so visits and leads are first counted per visitor and day and the
    counts are multiplied. Only where a visitor has visits and leads on the
    same day do their times decide, and only those are paired one by one.

    The visits are shuffled once, by visitor, to meet the days on which the
    visitor left leads. Visits after the last of these days go at once, and
    only those on one of them are shuffled again to be paired.

    ``visit_keys`` are utm columns, ``lead_keys`` lead columns. Returns rows
    to be summed up further: visit_day, lead_day, the keys, pairs, leads
    (different leads, as lead ids are unique), purchases and revenue (both
    counted once per pair).
    """
    days = ["visit_day", "lead_day"]
    visit_day = to_day(F.col("visit_date"))
    visits, repeated = spread_hot_keys(
        _visits(sessions)
        .where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
        .select("visitor_id", "visit_date", *visit_keys),
        "visitor_id",
        visit_day,
        hot_key_rows,
    )
    later = leads.select(
        F.col("visitor_id").alias("lead_visitor_id"),
        "lead_id",
        "created_at",
        to_day(F.col("created_at")).alias("lead_day"),
        *lead_keys,
        is_purchase("status_id", paid_status).cast("long").alias("purchase"),
        "amount",
    )
    days_with_leads = later.groupBy("lead_visitor_id").agg(
        F.collect_set("lead_day").alias("lead_days"), F.max("lead_day").alias("last_lead_day")
    )
    days_with_leads = repeated(days_with_leads, "lead_visitor_id")
    followed = visits.join(
        # one small row per visitor, so the visits need not be sorted to meet it
        days_with_leads.withColumnRenamed("lead_visitor_id", "visitor_id").hint("shuffle_hash"),
        ["visitor_id", SALT],
    ).where(visit_day <= F.col("last_lead_day"))
    followed = followed.withColumn("visit_day", visit_day)
    visit_days = followed.groupBy("visitor_id", SALT, "visit_day", *visit_keys).agg(
        F.count(F.lit(1)).alias("visits")
    )
    lead_days = later.groupBy("lead_visitor_id", "lead_day", *lead_keys).agg(
        F.count("lead_id").alias("leads"),
        F.sum("purchase").alias("purchases"),
        F.sum("amount").alias("amount"),
    )
    lead_days = repeated(lead_days, "lead_visitor_id").withColumnRenamed("lead_visitor_id", "visitor_id")
    on_later_days = visit_days.join(lead_days, ["visitor_id", SALT]).where("visit_day < lead_day").select(
        *days,
        *visit_keys,
        *lead_keys,
        (F.col("visits") * F.col("leads")).alias("pairs"),
        "leads",
        (F.col("visits") * F.col("purchases")).alias("purchases"),
        (F.col("visits") * F.col("amount")).alias("revenue"),
    )
    per_lead = (
        followed.where(F.array_contains("lead_days", F.col("visit_day")))
        .join(
            later,
            (F.col("visitor_id") == F.col("lead_visitor_id"))
            & (F.col("visit_day") == F.col("lead_day"))
            & (F.col("visit_date") <= F.col("created_at")),
        )
        .groupBy("lead_id", *days, *visit_keys, *lead_keys, "purchase", "amount")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
    on_the_same_day = per_lead.select(
        *days,
        *visit_keys,
        *lead_keys,
        "pairs",
        F.lit(1).cast("long").alias("leads"),
        (F.col("pairs") * F.col("purchase")).alias("purchases"),
        (F.col("pairs") * F.col("amount")).alias("revenue"),
    )
    return on_later_days.unionByName(on_the_same_day)
