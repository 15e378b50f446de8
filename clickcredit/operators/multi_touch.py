"""Multi-touch credit: each lead split over the paid visits before it.

Last-touch attribution gives a lead to one visit. Linear credit gives each of
the visitor's paid visits at or before the lead an equal share 1/n of it,
where n is the number of such visits (a repeated row is a visit of its own),
so channels that open or nurture a journey are credited too. Time-decay
credit weighs each such visit by 2^(-d / half-life), d being whole days from
the visit day to the lead day, so recent visits count more. Position-based credit gives 40% to
the first and 40% to the last of these visits and splits 20% evenly over the
visits between them (half each for two visits, all for one). A lead without
any such visit is not credited.

Plan shape: visit-lead pairs are built with hot visitors salted (see
:mod:`clickcredit.operators.pairs`) and are counted per lead and channel in
an aggregation combined map-side, so a visitor owning a large share of the
visits is reduced to one row per lead and channel before the next shuffle.
A lead's total count is a window over that reduced table, whose rows per lead
are bounded by the channels the visitor used. Channel sums come last.

Shares are decimals rounded to 18 places and are added exactly, so the sums
do not depend on the order in which tasks add them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.calendar import to_day, whole_days_since_day
from clickcredit.operators.filters import ORGANIC, PURCHASE_STATUS, is_paid, is_purchase
from clickcredit.operators.pairs import pair_visits_with_leads

CHANNEL = ["utm_source", "utm_medium", "utm_campaign"]
_WHOLE = "decimal(20,0)"
# Default half-life of time-decay credit, in days.
HALF_LIFE_DAYS = 7.0
# Time-decay weights are decimals, so their sums neither overflow nor depend on the order of rows.
_DECAY = "decimal(24,23)"


def lead_shares(
    sessions: DataFrame, leads: DataFrame, organic: str = ORGANIC, **skew
) -> DataFrame:
    """One row per lead and channel of its earlier paid visits, with the lead's share.

    Columns: lead_id, amount, status_id, utm_source, utm_medium,
    utm_campaign, touches (visits of the channel at or before the lead),
    share (touches / all the lead's touches, decimal(20,18)), revenue_share
    (amount x share, 0 for a null amount).
    """
    paid = sessions.filter(is_paid("medium", organic))
    pairs = pair_visits_with_leads(paid, leads, lead_after_visit=True, how="inner", **skew)
    per_channel = pairs.groupBy("lead_id", "amount", "status_id", *CHANNEL).agg(
        F.count(F.lit(1)).alias("touches")
    )
    total = F.sum("touches").over(Window.partitionBy("lead_id")).cast(_WHOLE)
    touches = F.col("touches").cast(_WHOLE)
    amount = F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(19,0)")
    return per_channel.select(
        "lead_id",
        "amount",
        "status_id",
        *CHANNEL,
        "touches",
        (touches / total).cast("decimal(20,18)").alias("share"),
    ).withColumn("revenue_share", amount * F.col("share"))


def decayed_lead_shares(
    sessions: DataFrame,
    leads: DataFrame,
    half_life_days: float = HALF_LIFE_DAYS,
    organic: str = ORGANIC,
    **skew,
) -> DataFrame:
    """Like :func:`lead_shares`, with each visit weighted by 2^(-days / ``half_life_days``).

    Visits are counted per lead, channel and whole days to the lead before
    any weight is taken. A weight is measured from the lead's most recent
    visit day (weight 1) and kept as a decimal with 23 places, so a lead's
    total weight is never 0 and visits up to 76 half-lives older count.
    """
    paid = sessions.filter(is_paid("medium", organic))
    pairs = pair_visits_with_leads(paid, leads, lead_after_visit=True, how="inner", **skew)
    days = whole_days_since_day(to_day(F.col("visit_date")), F.col("created_at"))
    per_day = pairs.groupBy("lead_id", "amount", "status_id", *CHANNEL, days.alias("days")).agg(
        F.count(F.lit(1)).alias("touches")
    )
    lead = Window.partitionBy("lead_id")
    decay = F.pow(
        F.lit(0.5), (F.col("days") - F.min("days").over(lead)) / F.lit(float(half_life_days))
    )
    weighted = per_day.withColumn(
        "weight", F.col("touches").cast("decimal(14,0)") * decay.cast(_DECAY)
    )
    total = F.sum("weight").over(lead).cast("double")
    share = (F.col("weight").cast("double") / total).cast("decimal(20,18)")
    amount = F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(19,0)")
    return weighted.select(
        "lead_id",
        "amount",
        "status_id",
        *CHANNEL,
        "touches",
        share.alias("share"),
    ).withColumn("revenue_share", amount * F.col("share"))


def _touch():
    """A visit as (visit_date, channel), ordered by time, then channel with null first."""
    return F.struct("visit_date", *CHANNEL)


def _position_share(touches: Column, ends: Column, n: Column) -> Column:
    """Share of ``touches`` visits, ``ends`` of them first or last, out of a lead's ``n``."""
    # in whole numbers: 4/10 per end, 2/10 over the n - 2 visits between
    num = F.when(n <= 2, touches).otherwise(ends * 4 * (n - 2) + (touches - ends) * 2)
    den = F.when(n <= 2, n).otherwise((n - 2) * 10)
    return (num.cast(_WHOLE) / den.cast(_WHOLE)).cast("decimal(20,18)")


def position_lead_shares(
    sessions: DataFrame, leads: DataFrame, organic: str = ORGANIC, **skew
) -> DataFrame:
    """Like :func:`lead_shares`, with 40% to the first visit, 40% to the last, 20% between.

    The first visit is the earliest, visits at the same instant ordered by
    (source, medium, campaign) with null before any text; the last is the
    latest, the largest channel winning a tie. With one visit it gets all;
    with two, half each. The first and last visit of a lead are found from
    the per-channel earliest and latest visits by a window over the lead, so
    no row per visit is kept.
    """
    paid = sessions.filter(is_paid("medium", organic))
    pairs = pair_visits_with_leads(paid, leads, lead_after_visit=True, how="inner", **skew)
    per_channel = pairs.groupBy("lead_id", "amount", "status_id", *CHANNEL).agg(
        F.count(F.lit(1)).alias("touches"),
        F.min(_touch()).alias("earliest"),
        F.max(_touch()).alias("latest"),
    )
    lead = Window.partitionBy("lead_id")
    channel = F.struct(*[F.col(c) for c in CHANNEL])
    first = F.min("earliest").over(lead)
    last = F.max("latest").over(lead)
    n = F.sum("touches").over(lead)
    marked = per_channel.select(
        "lead_id",
        "amount",
        "status_id",
        *CHANNEL,
        "touches",
        n.alias("n"),
        F.when(F.struct(*[first[c] for c in CHANNEL]).eqNullSafe(channel), 1).otherwise(0).alias("f"),
        F.when(F.struct(*[last[c] for c in CHANNEL]).eqNullSafe(channel), 1).otherwise(0).alias("l"),
    )
    share = _position_share(F.col("touches"), F.col("f") + F.col("l"), F.col("n"))
    amount = F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(19,0)")
    return marked.select(
        "lead_id", "amount", "status_id", *CHANNEL, "touches", share.alias("share")
    ).withColumn("revenue_share", amount * F.col("share"))


def all_lead_shares(
    sessions: DataFrame,
    leads: DataFrame,
    half_life_days: float = HALF_LIFE_DAYS,
    organic: str = ORGANIC,
    **skew,
) -> DataFrame:
    """Linear, time-decay and position-based shares from one pass over the visit-lead pairs.

    One row per lead, channel and whole days to the lead: lead_id, amount,
    utm_source, utm_medium, utm_campaign, linear_share, time_decay_share,
    position_based_share. Shares follow the rules of :func:`lead_shares`,
    :func:`decayed_lead_shares` and :func:`position_lead_shares`.
    """
    paid = sessions.filter(is_paid("medium", organic))
    pairs = pair_visits_with_leads(paid, leads, lead_after_visit=True, how="inner", **skew)
    days = whole_days_since_day(to_day(F.col("visit_date")), F.col("created_at"))
    per_day = pairs.groupBy("lead_id", "amount", *CHANNEL, days.alias("days")).agg(
        F.count(F.lit(1)).alias("touches"),
        F.min("visit_date").alias("earliest"),
        F.max("visit_date").alias("latest"),
    )
    lead = Window.partitionBy("lead_id")
    age = F.col("days") - F.min("days").over(lead)
    decay = F.pow(F.lit(0.5), age / F.lit(float(half_life_days))).cast(_DECAY)
    weighed = per_day.withColumns(
        {
            "n": F.sum("touches").over(lead),
            "weight": F.col("touches").cast("decimal(14,0)") * decay,
        }
    )
    # compared as whole visits only here, so that the pairs are counted by hash, without sorting them
    first, last = F.struct("earliest", *CHANNEL), F.struct("latest", *CHANNEL)
    marked = weighed.withColumns(
        {
            "total": F.sum("weight").over(lead),
            "ends": first.eqNullSafe(F.min(first).over(lead)).cast("long")
            + last.eqNullSafe(F.max(last).over(lead)).cast("long"),
        }
    )
    weight, total = F.col("weight").cast("double"), F.col("total").cast("double")
    return marked.select(
        "lead_id",
        "amount",
        *CHANNEL,
        (F.col("touches").cast(_WHOLE) / F.col("n").cast(_WHOLE))
        .cast("decimal(20,18)")
        .alias("linear_share"),
        (weight / total).cast("decimal(20,18)").alias("time_decay_share"),
        _position_share(F.col("touches"), F.col("ends"), F.col("n")).alias("position_based_share"),
    )


def credit_per_channel(shares: DataFrame, paid_status: int = PURCHASE_STATUS) -> DataFrame:
    """Channel sums of lead shares: touches, leads, purchases and revenue credit.

    Columns: utm_source, utm_medium, utm_campaign, touches (visit-lead pairs),
    leads_credit and purchases_credit (decimal(38,6)), revenue_credit
    (decimal(38,2)); rounded half up at the end. Ordered by revenue_credit
    descending, then channel.
    """
    purchase_share = F.when(is_purchase("status_id", paid_status), F.col("share")).otherwise(
        F.lit(0)
    )
    return (
        shares.groupBy(*CHANNEL)
        .agg(
            F.sum("touches").cast("long").alias("touches"),
            F.round(F.sum("share"), 6).cast("decimal(38,6)").alias("leads_credit"),
            F.round(F.sum(purchase_share), 6).cast("decimal(38,6)").alias("purchases_credit"),
            F.round(F.sum("revenue_share"), 2).cast("decimal(38,2)").alias("revenue_credit"),
        )
        .orderBy(
            F.col("revenue_credit").desc_nulls_last(),
            *[F.col(c).asc_nulls_last() for c in CHANNEL],
        )
    )


def linear_credit(
    sessions: DataFrame,
    leads: DataFrame,
    organic: str = ORGANIC,
    paid_status: int = PURCHASE_STATUS,
    **skew,
) -> DataFrame:
    """Leads, purchases and revenue per channel under linear credit.

    Columns as in :func:`credit_per_channel`. Over all channels leads_credit
    adds up to the number of leads with an earlier paid visit.
    """
    return credit_per_channel(lead_shares(sessions, leads, organic, **skew), paid_status)


def time_decay_credit(
    sessions: DataFrame,
    leads: DataFrame,
    half_life_days: float = HALF_LIFE_DAYS,
    organic: str = ORGANIC,
    paid_status: int = PURCHASE_STATUS,
    **skew,
) -> DataFrame:
    """Leads, purchases and revenue per channel under time-decay credit.

    Columns as in :func:`credit_per_channel`.
    """
    shares = decayed_lead_shares(sessions, leads, half_life_days, organic, **skew)
    return credit_per_channel(shares, paid_status)


def position_based_credit(
    sessions: DataFrame,
    leads: DataFrame,
    organic: str = ORGANIC,
    paid_status: int = PURCHASE_STATUS,
    **skew,
) -> DataFrame:
    """Leads, purchases and revenue per channel under position-based credit.

    Columns as in :func:`credit_per_channel`.
    """
    return credit_per_channel(position_lead_shares(sessions, leads, organic, **skew), paid_status)
