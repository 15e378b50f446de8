"""Last-touch attribution: one visit and at most one lead per visitor.

Each visitor is credited to their latest competing visit. A visit without a
time counts as the latest. Among visits at the same instant the one with the
largest (source, medium, campaign) wins, a null value losing to any text. The
credited visit gets the visitor's earliest lead created at or after it
(smallest lead_id on equal times), or none.

The ranking reads only visit columns and the lead match keeps every visit, so
picking the visit first and the lead second returns the same rows as joining
every visit to every lead and keeping the first row per visitor, without
building visits x leads.

Plan shape: the visit is picked with ``max`` over a struct in an
aggregation that pre-combines each visitor's rows in every map task before
the shuffle, so a visitor owning a large share of the visits costs one row
per task, not a task of its own. The lead is picked by an inner join and a
``min`` over a struct, so a visitor owning a large share of the leads can be
split as well; the visit table is scanned and shuffled once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.operators.filters import AD_PLATFORMS, ORGANIC, is_from, is_paid

CHANNEL = ["utm_source", "utm_medium", "utm_campaign"]
ATTRIBUTED_LEAD = ["lead_id", "created_at", "amount", "closing_reason", "status_id"]
ATTRIBUTED = ["visitor_id", "visit_date", *CHANNEL, *ATTRIBUTED_LEAD]
# Field order of the struct whose minimum picks the lead: earliest first.
_LEAD_PREFERENCE = ["created_at", "lead_id", "amount", "closing_reason", "status_id"]


def _visit() -> Column:
    """A visit as a struct whose largest value is the latest visit, an undated one last."""
    return F.struct(
        F.col("visit_date").isNull().alias("undated"),
        F.col("visit_date"),
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
    )


def latest_visits_per_visitor(sessions: DataFrame, rules: Mapping[str, Column | None]) -> DataFrame:
    """The latest visit of each visitor under several rules, in one aggregation.

    ``rules`` maps a name to the condition a visit must meet to compete (None:
    all compete). One row per visitor_id with one struct column per name, null
    where no visit of the visitor competes.
    """
    return sessions.groupBy("visitor_id").agg(
        *[
            F.max(_visit() if rule is None else F.when(rule, _visit())).alias(name)
            for name, rule in rules.items()
        ]
    )


def credited_visits(attributed: DataFrame, name: str) -> DataFrame:
    """Rows like those of :func:`last_touch`, for one of the rules of :func:`attach_first_leads`."""
    return attributed.where(F.col(name).isNotNull()).select(
        "visitor_id",
        *[F.col(f"{name}.{c}").alias(c) for c in ["visit_date", *CHANNEL]],
        *[F.col(f"{name}_lead.{c}").alias(c) for c in ATTRIBUTED_LEAD],
    )


def latest_visit_per_visitor(sessions: DataFrame) -> DataFrame:
    """One row per visitor_id (null ids form one visitor): the latest visit.

    Columns: visitor_id, visit_date, utm_source, utm_medium, utm_campaign.
    """
    latest = sessions.groupBy("visitor_id").agg(F.max(_visit()).alias("v"))
    return latest.select("visitor_id", *[F.col(f"v.{c}").alias(c) for c in ["visit_date", *CHANNEL]])


def first_and_last_visit_per_visitor(sessions: DataFrame) -> DataFrame:
    """One row per visitor_id (null ids form one visitor): first and latest visit.

    The latest visit is the one :func:`latest_visit_per_visitor` picks. The
    first is the earliest dated visit; a visit without a time is first only
    when the visitor has no dated one, and among visits at the same instant
    the smallest (source, medium, campaign) wins, a null value before any
    text. Both are picked in the same aggregation, so the visits are
    shuffled once, pre-combined per visitor in every map task.

    Columns: visitor_id, first_visit_date, first_source, first_medium,
    first_campaign, last_visit_date, last_source, last_medium, last_campaign.
    """
    visit = F.struct(
        F.col("visit_date").isNull().alias("undated"),
        F.col("visit_date"),
        F.col("source"),
        F.col("medium"),
        F.col("campaign"),
    )
    picked = sessions.groupBy("visitor_id").agg(
        F.min(visit).alias("first"), F.max(visit).alias("last")
    )
    return picked.select(
        "visitor_id",
        *[
            F.col(f"{which}.{field}").alias(f"{which}_{field}")
            for which in ("first", "last")
            for field in ("visit_date", "source", "medium", "campaign")
        ],
    )


def attach_first_lead(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """Attach to each visit row its visitor's first lead at or after visit_date.

    ``visits`` must hold one row per visitor_id. Null visitor ids and null
    times never match. Adds lead_id, created_at, amount, closing_reason,
    status_id (null when no lead qualifies).

    The lead is picked by an inner join of the visits with the leads and a
    ``min`` per visitor; an inner join lets adaptive execution split a
    visitor with very many leads on either side. A one-to-one left join then
    restores visitors without a lead. Both joins read the same visits with
    the same filter, so their shuffle is computed once and reused; visits
    without a visitor id, which cannot match, are passed through on their own.
    """
    lead_cols = leads.select(F.col("visitor_id").alias("lead_visitor_id"), *ATTRIBUTED_LEAD)
    keyed = visits.filter(F.col("visitor_id").isNotNull())
    matched = (
        keyed.select("visitor_id", "visit_date")
        .join(
            lead_cols,
            (F.col("visitor_id") == F.col("lead_visitor_id"))
            & (F.col("visit_date") <= F.col("created_at")),
            "inner",
        )
        .groupBy("visitor_id")
        .agg(F.min(F.struct(*_LEAD_PREFERENCE)).alias("lead"))
    )
    lead_fields = [F.col(f"lead.{c}").alias(c) for c in ATTRIBUTED_LEAD]
    with_lead = keyed.join(matched, "visitor_id", "left").select(*visits.columns, *lead_fields)
    no_id = visits.filter(F.col("visitor_id").isNull()).select(
        *visits.columns,
        *[F.lit(None).cast(lead_cols.schema[c].dataType).alias(c) for c in ATTRIBUTED_LEAD],
    )
    return with_lead.unionByName(no_id)


def attach_first_leads(latest: DataFrame, leads: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Attach leads as :func:`attach_first_lead` does, for several rules at once.

    ``latest`` comes from :func:`latest_visits_per_visitor`. Each rule's lead
    is added as a struct ``<name>_lead``, null when none qualifies. Visits and
    leads are shuffled once for all rules; :func:`credited_visits` unfolds one.
    """
    lead_cols = leads.select(F.col("visitor_id").alias("lead_visitor_id"), *ATTRIBUTED_LEAD)
    keyed = latest.filter(F.col("visitor_id").isNotNull())
    matched = (
        keyed.select("visitor_id", *[F.col(f"{name}.visit_date").alias(f"{name}_at") for name in rules])
        .join(lead_cols, F.col("visitor_id") == F.col("lead_visitor_id"))
        .groupBy("visitor_id")
        .agg(
            *[
                F.min(
                    F.when(F.col(f"{name}_at") <= F.col("created_at"), F.struct(*_LEAD_PREFERENCE))
                ).alias(f"{name}_lead")
                for name in rules
            ]
        )
    )
    no_id = latest.filter(F.col("visitor_id").isNull())
    return keyed.join(matched, "visitor_id", "left").unionByName(no_id, allowMissingColumns=True)


def last_touch(sessions: DataFrame, leads: DataFrame, competes: Column | None = None) -> DataFrame:
    """Credit each visitor to the latest visit satisfying ``competes``.

    Returns one row per visitor with a competing visit: visitor_id,
    visit_date (full timestamp), utm_source, utm_medium, utm_campaign,
    lead_id, created_at, amount, closing_reason, status_id.
    """
    candidates = sessions if competes is None else sessions.filter(competes)
    return attach_first_lead(latest_visit_per_visitor(candidates), leads).select(*ATTRIBUTED)


def last_paid_click(sessions: DataFrame, leads: DataFrame, organic: str = ORGANIC) -> DataFrame:
    """Last paid click: every visit with a non-null medium other than ``organic`` competes."""
    return last_touch(sessions, leads, is_paid("medium", organic))


def last_paid_click_in_sources(
    sessions: DataFrame,
    leads: DataFrame,
    sources: Sequence[str] = AD_PLATFORMS,
    organic: str = ORGANIC,
) -> DataFrame:
    """Last paid click among visits from ``sources`` only.

    A visitor whose latest paid visit came from another source is credited to
    their latest listed paid visit, as the spend reports count it.
    """
    return last_touch(sessions, leads, is_paid("medium", organic) & is_from(sources, "source"))


def last_paid_click_then_sources(
    sessions: DataFrame,
    leads: DataFrame,
    sources: Sequence[str] = AD_PLATFORMS,
    organic: str = ORGANIC,
) -> DataFrame:
    """Last paid click over all sources, then only visitors credited to ``sources``.

    Unlike :func:`last_paid_click_in_sources`, a visitor whose latest paid
    visit came from an unlisted source is dropped.
    """
    return last_paid_click(sessions, leads, organic).filter(is_from(sources, "utm_source"))


def first_and_last_paid_click(sessions: DataFrame, organic: str = ORGANIC) -> DataFrame:
    """Each visitor's first paid click next to their last one.

    The same visits compete as in :func:`last_paid_click`; the last paid
    click here is the visit that attribution credits.
    """
    return first_and_last_visit_per_visitor(sessions.filter(is_paid("medium", organic)))


def last_click(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Last click of any kind; organic and direct visits compete too."""
    return last_touch(sessions, leads, None)
