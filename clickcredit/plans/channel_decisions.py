"""Reports behind budget decisions: which channels pay, and what advertising brings.

They complement the dashboard in :mod:`clickcredit.plans.reports` and are
built from the same attribution and spend operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.calendar import to_day, week_start
from clickcredit.functions.exact import zero_if_null
from clickcredit.operators.attribution import last_paid_click, last_paid_click_in_sources
from clickcredit.operators.filters import (
    AD_PLATFORMS,
    ORGANIC,
    PURCHASE_STATUS,
    is_from,
    is_paid,
    is_purchase,
)
from clickcredit.operators.multi_touch import CHANNEL, all_lead_shares
from clickcredit.operators.spend import ad_feeds_union

# Days by which organic visits may follow the spend that caused them.
LONGEST_LAG_DAYS = 7


def attribution_model_comparison(sessions: DataFrame, leads: DataFrame, **skew) -> DataFrame:
    """Leads and revenue per channel under four attribution models side by side.

    The three multi-touch models come from one table of shares, so the
    visit-lead pairs are built once. Last-paid-click totals are joined by
    stacking and summing, which also matches channels with null parts.
    """
    models = ["linear", "time_decay", "position_based"]
    amount = zero_if_null(F.col("amount"))
    touched = all_lead_shares(sessions, leads, **skew).select(
        *CHANNEL,
        F.lit(0).cast("long").alias("last_paid_click_leads"),
        F.lit(0).cast("long").alias("last_paid_click_revenue"),
        *[F.col(f"{m}_share").alias(f"{m}_leads") for m in models],
        *[
            (amount.cast("decimal(19,0)") * F.col(f"{m}_share")).alias(f"{m}_revenue")
            for m in models
        ],
    )
    credited = (
        last_paid_click(sessions, leads)
        .where("lead_id IS NOT NULL")
        .select(
            *CHANNEL,
            F.lit(1).cast("long").alias("last_paid_click_leads"),
            amount.cast("long").alias("last_paid_click_revenue"),
        )
    )
    both = touched.unionByName(credited, allowMissingColumns=True)
    return both.groupBy(*CHANNEL).agg(
        F.sum("last_paid_click_leads").alias("last_paid_click_leads"),
        F.sum("last_paid_click_revenue").alias("last_paid_click_revenue"),
        *[
            zero_if_null(F.sum(f"{m}_{what}")).cast("double").alias(f"{m}_{what}")
            for m in models
            for what in ("leads", "revenue")
        ],
    )


def ad_channel_review(sessions: DataFrame, leads: DataFrame, *feeds: DataFrame) -> DataFrame:
    """Keep, improve or switch off: every advertised channel judged on its whole spend.

    All spend of a channel counts, also on days that brought no visitor. A
    channel that earned more than it cost is kept, one that sold something is
    worth improving, and the others are to be switched off.
    """
    cost = (
        ad_feeds_union(*feeds)
        .where(is_from(AD_PLATFORMS, "utm_source"))
        .dropna(subset=CHANNEL)
        .groupBy(*CHANNEL)
        .agg(F.sum("daily_spent").cast("long").alias("total_cost"))
        .where("total_cost > 0")
    )
    results = (
        last_paid_click_in_sources(sessions, leads)
        .groupBy(*CHANNEL)
        .agg(
            F.count(F.lit(1)).alias("visitors_count"),
            F.count("lead_id").alias("leads_count"),
            F.count_if(is_purchase("status_id", PURCHASE_STATUS)).alias("purchases_count"),
            F.sum("amount").cast("long").alias("revenue"),
        )
    )
    counts = ["visitors_count", "leads_count", "purchases_count", "revenue"]
    profit = F.col("revenue") - F.col("total_cost")
    return (
        cost.join(results, CHANNEL, "left")
        .select(*CHANNEL, "total_cost", *[zero_if_null(F.col(c)).alias(c) for c in counts])
        .withColumn("profit", profit)
        .withColumn(
            "action",
            F.when(F.col("profit") > 0, "keep")
            .when(F.col("purchases_count") > 0, "improve")
            .otherwise("switch off"),
        )
    )


def daily_advertising(sessions: DataFrame, *feeds: DataFrame) -> DataFrame:
    """Ad spend, paid and organic visits of every calendar day the visits span.

    Columns: day, ad_spend, paid_visits, organic_visits; 0 where nothing happened.
    """
    visits = (
        sessions.where("visit_date IS NOT NULL")
        .groupBy(to_day(F.col("visit_date")).alias("day"))
        .agg(
            F.count_if(is_paid("medium", ORGANIC)).alias("paid_visits"),
            F.count_if(F.col("medium") == ORGANIC).alias("organic_visits"),
        )
    )
    spend = (
        ad_feeds_union(*feeds)
        .groupBy(to_day(F.col("campaign_date")).alias("day"))
        .agg(F.sum("daily_spent").cast("long").alias("ad_spend"))
    )
    days = visits.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day")
    )
    columns = ["ad_spend", "paid_visits", "organic_visits"]
    return (
        days.join(visits, "day", "left")
        .join(spend, "day", "left")
        .select("day", *[zero_if_null(F.col(c)).alias(c) for c in columns])
    )


def _correlation(left: str, right: str) -> Column:
    """Pearson correlation over rows where both are present; null if either is constant."""
    varies = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    # corr() itself fails on a constant side in ANSI mode
    ratio = F.try_divide(F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right))
    return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))


def organic_correlation(series: DataFrame, longest_lag: int = LONGEST_LAG_DAYS) -> DataFrame:
    """How ad spend and paid visits go with the organic visits 0 to ``longest_lag`` days later.

    ``series`` is the table of :func:`daily_advertising`.
    """
    lags = series.sparkSession.range(longest_lag + 1).select(F.col("id").cast("int").alias("lag_days"))
    lagged = series.select(
        "ad_spend",
        "paid_visits",
        F.explode(F.sequence(F.lit(0), F.lit(longest_lag))).alias("lag_days"),
        "day",
    ).withColumn("day", F.date_add("day", F.col("lag_days")))
    per_lag = (
        lagged.join(series.select("day", "organic_visits"), "day")
        .groupBy("lag_days")
        .agg(
            F.count(F.lit(1)).alias("day_pairs"),
            _correlation("ad_spend", "organic_visits").alias("spend_correlation"),
            _correlation("paid_visits", "organic_visits").alias("paid_visits_correlation"),
        )
    )
    return lags.join(per_lag, "lag_days", "left").select(
        "lag_days",
        zero_if_null(F.col("day_pairs")).alias("day_pairs"),
        "spend_correlation",
        "paid_visits_correlation",
    )


def visitor_cohorts(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Returning visitors, leads and purchases by week since the visitors' first week.

    Visits are reduced to one row per visitor and week before anything else,
    so a visitor with very many visits weighs no more than others. Leads from
    before a visitor's first visit are left out.
    """
    weekly = (
        sessions.where("visitor_id IS NOT NULL AND visit_date IS NOT NULL")
        .groupBy("visitor_id", week_start(to_day(F.col("visit_date"))).cast("date").alias("week"))
        .agg(F.min("visit_date").alias("first_visit"))
    )
    first = weekly.groupBy("visitor_id").agg(
        F.min("first_visit").alias("first_visit"), F.min("week").alias("cohort_week")
    )
    visits = weekly.select("visitor_id", "week").join(first, "visitor_id").select(
        "cohort_week",
        "week",
        F.lit(1).alias("visitor"),
        F.lit(0).alias("lead"),
        F.lit(0).alias("purchase"),
        F.lit(0).cast("long").alias("amount"),
    )
    later_leads = (
        leads.join(first, "visitor_id")
        .where("created_at >= first_visit")
        .select(
            "cohort_week",
            week_start(to_day(F.col("created_at"))).cast("date").alias("week"),
            F.lit(0).alias("visitor"),
            F.lit(1).alias("lead"),
            F.when(is_purchase("status_id", PURCHASE_STATUS), 1).otherwise(0).alias("purchase"),
            zero_if_null(F.col("amount")).cast("long").alias("amount"),
        )
    )
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        visits.unionByName(later_leads)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(
            F.sum("visitor").alias("visitors_count"),
            F.sum("lead").alias("leads_count"),
            F.sum("purchase").alias("purchases_count"),
            F.sum("amount").alias("revenue"),
        )
        .join(sizes, "cohort_week")
        .select(
            "cohort_week",
            "weeks_since",
            "cohort_size",
            "visitors_count",
            "leads_count",
            "purchases_count",
            "revenue",
        )
    )


def platform_return_gap(
    sessions: DataFrame,
    leads: DataFrame,
    *feeds: DataFrame,
    platforms: tuple[str, str] = AD_PLATFORMS,
    paid_status: int = PURCHASE_STATUS,
) -> DataFrame:
    """What makes revenue per cost differ between two platforms, step by step.

    Each step is a ratio per platform, from cost over visitors, leads and
    purchases to revenue; the steps multiply to ``revenue_per_cost``.
    ``gap_factor`` is the first platform's ratio over the second's: above 1 the
    step favours the first. Ratios with a zero divisor are null. Cost is all
    that was spent on the platform, also on days without a visitor.
    """
    credited = last_paid_click_in_sources(sessions, leads, platforms)
    results = credited.groupBy("utm_source").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count("lead_id").alias("leads"),
        F.count_if(is_purchase("status_id", paid_status)).alias("purchases"),
        F.sum("amount").alias("revenue"),
    )
    spent = (
        ad_feeds_union(*feeds)
        .where(is_from(platforms, "utm_source"))
        .groupBy("utm_source")
        .agg(F.sum("daily_spent").alias("cost"))
    )
    measures = ["cost", "visitors", "leads", "purchases", "revenue"]
    totals = results.unionByName(spent, allowMissingColumns=True).agg(
        *[
            zero_if_null(F.sum(F.when(F.col("utm_source") == platform, F.col(measure))))
            .cast("double")
            .alias(f"{measure}_{k}")
            for k, platform in enumerate(platforms)
            for measure in measures
        ]
    )
    steps = [*zip(measures[1:], measures), ("revenue", "cost")]
    names = {"visitors": "visitor", "leads": "lead", "purchases": "purchase", "cost": "cost"}
    rows = [
        F.struct(
            F.lit(f"{gained}_per_{names[used]}").alias("step"),
            *[
                F.try_divide(F.col(f"{gained}_{k}"), F.col(f"{used}_{k}")).alias(platform)
                for k, platform in enumerate(platforms)
            ],
        )
        for gained, used in steps
    ]
    first, second = platforms
    return totals.select(F.inline(F.array(*rows))).withColumn(
        "gap_factor", F.try_divide(F.col(first), F.col(second))
    )
