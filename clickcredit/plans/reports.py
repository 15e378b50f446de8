"""The reports, as transformations of attributed tables, visits and leads.

Each function takes DataFrames and returns the report's DataFrame with its
published column names and types. Several reports look alike but differ in
one filter, one join multiplicity or one null-versus-zero choice; each
docstring says which, and the defaults reproduce the dashboard's figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.calendar import (
    date_text,
    iso_weekday,
    month_name,
    to_day,
    week_start,
    weekday_name,
    weekday_number_sunday_first,
)
from clickcredit.functions.exact import (
    rounded_percent,
    rounded_ratio_long,
    truncated_quotient,
    zero_if_null,
)
from clickcredit.operators.attribution import ATTRIBUTED
from clickcredit.operators.cells import cell_metrics, cell_spend, cell_totals, with_visit_day
from clickcredit.operators.filters import PURCHASE_STATUS, is_purchase, leads_with_status
from clickcredit.operators.pairs import pair_totals_by_day, pair_visits_with_leads
from clickcredit.operators.percentile import discrete_percentile
from clickcredit.operators.spend import CELL, SPEND_CELL, daily_ad_spend

CHANNEL = ["utm_source", "utm_medium", "utm_campaign"]

# Row limits of the two top-k reports.
VISITOR_REPORT_ROWS = 10
CHANNEL_REPORT_ROWS = 15
# The dashboard's month is five weeks.
WEEKS_PER_MONTH = 5
# Share of leads the time-to-lead report waits for.
LEAD_LAG_SHARE = 0.9


def _asc(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


# ---------------------------------------------------------------- visitor level


def attributed_visitors(
    attributed: DataFrame, order: str = "time", limit: int = VISITOR_REPORT_ROWS
) -> DataFrame:
    """First ``limit`` attributed visitors.

    ``order='time'``: visit_date, utm_source, utm_medium, utm_campaign
    ascending, then amount descending. ``order='amount'``: amount descending
    first (the order of the published export). Nulls last in every key;
    visitor_id breaks remaining ties. A top-k sort keeps only ``limit`` rows
    per task before the final merge.
    """
    by_time = [*_asc("visit_date", *CHANNEL), F.col("amount").desc_nulls_last()]
    if order == "time":
        keys = by_time
    elif order == "amount":
        keys = [F.col("amount").desc_nulls_last(), *_asc("visit_date", *CHANNEL)]
    else:
        raise ValueError(f"order must be 'time' or 'amount', not {order!r}")
    return attributed.select(*ATTRIBUTED).orderBy(*keys, *_asc("visitor_id")).limit(limit)


def channel_first_and_last_touch(first_and_last: DataFrame) -> DataFrame:
    """Per channel: visitors whose first paid click it was, and whose last.

    Takes one row per visitor with first_* and last_* channel columns (see
    :func:`clickcredit.operators.attribution.first_and_last_paid_click`) and
    counts non-null visitor ids on each side, so channels that open journeys
    can be told from channels that close them. Each visitor row becomes two
    rows in the same pass, one per side, before one aggregation per channel.
    Ordered by last_touch_visitors descending, then channel.
    """
    sides = F.explode(
        F.array(
            *[
                F.struct(
                    F.col(f"{side}_source").alias("utm_source"),
                    F.col(f"{side}_medium").alias("utm_medium"),
                    F.col(f"{side}_campaign").alias("utm_campaign"),
                    F.lit(side == "first").alias("is_first"),
                )
                for side in ("first", "last")
            ]
        )
    )
    touches = first_and_last.filter(F.col("visitor_id").isNotNull()).select(sides.alias("t"))
    return (
        touches.groupBy(*[F.col(f"t.{c}").alias(c) for c in CHANNEL])
        .agg(
            F.count(F.when(F.col("t.is_first"), F.lit(1))).alias("first_touch_visitors"),
            F.count(F.when(~F.col("t.is_first"), F.lit(1))).alias("last_touch_visitors"),
        )
        .orderBy(F.col("last_touch_visitors").desc(), *_asc(*CHANNEL))
    )


# ------------------------------------------------------------------- cell level


def cell_metrics_report(attributed: DataFrame, *feeds: DataFrame) -> DataFrame:
    """Visitors, spend, leads, purchases and revenue per cell and joined spend.

    visitors_count counts joined rows, so a cell in both feeds with equal
    spend counts its visitors twice; total_cost and revenue stay null when
    missing.
    """
    m = cell_metrics(attributed, *feeds)
    return m.select(
        "visit_date",
        F.col("visitors").alias("visitors_count"),
        *CHANNEL,
        "total_cost",
        F.col("leads").alias("leads_count"),
        F.col("purchases").alias("purchases_count"),
        "revenue",
    )


def daily_channel_performance(
    attributed: DataFrame, *feeds: DataFrame, limit: int = CHANNEL_REPORT_ROWS
) -> DataFrame:
    """Top cells by revenue (nulls last), then date, visitors descending, channel."""
    keys = [
        F.col("revenue").desc_nulls_last(),
        F.col("visit_date").asc_nulls_last(),
        F.col("visitors_count").desc_nulls_last(),
        *_asc(*CHANNEL, "total_cost"),
    ]
    return cell_metrics_report(attributed, *feeds).orderBy(*keys).limit(limit)


def cell_metrics_zero_filled(attributed: DataFrame, *feeds: DataFrame) -> DataFrame:
    """Per cell and spend (0 when none): distinct visitors and leads, purchases, revenue (0 when none)."""
    m = cell_metrics(attributed, *feeds, zero_fill=True)
    return m.select(
        *CELL,
        F.col("distinct_visitors").alias("visitors_count"),
        "total_cost",
        F.col("leads").alias("leads_count"),
        F.col("purchases").alias("purchases_count"),
        "revenue",
    )


def _channel_totals(cells: DataFrame, *keys: Column) -> DataFrame:
    """Sums of zero-filled cell metrics per ``keys``."""
    return cells.groupBy(*keys).agg(
        F.sum("visitors_count").cast("long").alias("visitors_sum"),
        F.sum("leads_count").cast("long").alias("leads_sum"),
        F.sum("purchases_count").cast("long").alias("purchases_sum"),
        F.sum("total_cost").cast("long").alias("total_cost_sum"),
        F.sum("revenue").cast("long").alias("revenue_sum"),
    )


def _unit_costs(totals: DataFrame, *keys: str) -> DataFrame:
    """Cost per visitor, lead and purchase, and ROI in percent, of summed totals.

    Ratios are rounded half away from zero and are 0 on a zero divisor; ROI
    is (revenue - cost) / cost x 100.
    """
    cost = F.col("total_cost_sum")

    def per(divisor: str) -> Column:
        d = F.col(divisor)
        return F.when(d == 0, F.lit(0).cast("long")).otherwise(rounded_ratio_long(cost, d))

    roi = F.when(cost == 0, F.lit(0).cast("long")).otherwise(
        rounded_ratio_long((F.col("revenue_sum") - cost) * 100, cost)
    )
    return totals.select(
        *keys,
        "visitors_sum",
        "leads_sum",
        "purchases_sum",
        "total_cost_sum",
        "revenue_sum",
        per("visitors_sum").alias("cpu"),
        per("leads_sum").alias("cpl"),
        per("purchases_sum").alias("cppu"),
        roi.alias("roi"),
    )


def unit_economics(attributed: DataFrame, *feeds: DataFrame) -> DataFrame:
    """Per channel: totals, cost per visitor, lead and purchase, and ROI in percent.

    Sums :func:`cell_metrics_zero_filled` per channel. Ordered by ROI
    descending.
    """
    cells = cell_metrics_zero_filled(attributed, *feeds)
    totals = _channel_totals(cells, *[F.col(c) for c in CHANNEL])
    return _unit_costs(totals, *CHANNEL).orderBy(F.col("roi").desc_nulls_last())


def channel_roi_by_week(attributed: DataFrame, *feeds: DataFrame) -> DataFrame:
    """Per week (its Monday) and channel: the :func:`unit_economics` figures.

    The same zero-filled cell metrics summed per week instead of over the
    whole span, so a channel's cost per purchase and ROI can be followed
    week by week. Ordered by week, then ROI descending.
    """
    cells = cell_metrics_zero_filled(attributed, *feeds)
    totals = _channel_totals(
        cells, week_start(F.col("visit_date")).alias("start_week"), *[F.col(c) for c in CHANNEL]
    )
    return _unit_costs(totals, "start_week", *CHANNEL).orderBy(
        F.col("start_week").asc_nulls_last(), F.col("roi").desc_nulls_last()
    )


def _spend_multiplier() -> Column:
    """How many joined rows one attributed row becomes: its cell's spend rows, or 1."""
    return F.greatest(F.col("spend_rows"), F.lit(1).cast("long"))


def channel_visitors_by_weekday(attributed: DataFrame, *feeds: DataFrame) -> DataFrame:
    """Attributed visitors per channel and weekday (Sunday '1' to Saturday '7').

    Counts rows of the visitor-to-spend join, so a visitor whose cell has two
    spend rows counts twice. Ordered by day_week_number.
    """
    cells = cell_spend(attributed, *feeds)
    return (
        cells.groupBy(
            *CHANNEL,
            weekday_name(F.col("visit_date")).alias("day_week"),
            weekday_number_sunday_first(F.col("visit_date")).alias("day_week_number"),
        )
        .agg(F.sum(F.col("visitors") * _spend_multiplier()).cast("long").alias("visitors_count"))
        .select(*CHANNEL, "visitors_count", "day_week", "day_week_number")
        .orderBy(F.col("day_week_number").asc_nulls_last())
    )


def channel_visitors_by_period(
    attributed: DataFrame, *feeds: DataFrame, grain: str = "day"
) -> DataFrame:
    """Attributed visitors per channel and day, week (its Monday) or month name.

    Counts rows of the visitor-to-spend join, like the weekday report. A month
    is its padded English name, so the same month of different years merges.
    """
    day = F.col("visit_date")
    periods = {"day": day, "week": week_start(day), "month": month_name(day)}
    if grain not in periods:
        raise ValueError(f"grain must be one of {sorted(periods)}, not {grain!r}")
    cells = cell_spend(attributed, *feeds)
    return cells.groupBy(periods[grain].alias("period"), *CHANNEL).agg(
        F.sum(F.col("visitors") * _spend_multiplier()).cast("long").alias("visitors_count")
    )


def spend_over_time(attributed: DataFrame, *feeds: DataFrame, spend: str = "per_visitor") -> DataFrame:
    """Cost per cell by day, with weekday name and ISO weekday number.

    ``spend='per_visitor'`` sums spend over the visitor-to-spend join, so a
    spend row counts once per visitor of its cell, as the dashboard shows it;
    ``spend='once'`` counts each joined spend row once. 0 when none.
    """
    cells = cell_spend(attributed, *feeds)
    if spend == "per_visitor":
        cost = F.col("rows") * F.col("spend_total")
    elif spend == "once":
        cost = F.col("spend_total")
    else:
        raise ValueError(f"spend must be 'per_visitor' or 'once', not {spend!r}")
    return cells.select(
        F.col("visit_date").alias("start_day"),
        *CHANNEL,
        zero_if_null(cost).cast("long").alias("total_cost"),
        weekday_name(F.col("visit_date")).alias("day_week"),
        iso_weekday(F.col("visit_date")).alias("day_week_number"),
    ).orderBy(F.col("start_day").asc_nulls_last())


def source_profit(attributed: DataFrame, *feeds: DataFrame, spend: str = "per_visitor") -> DataFrame:
    """Cost, revenue and profit per utm_source.

    ``spend='per_visitor'``: cost summed over the visitor-to-spend join (a
    spend row once per visitor), and profit = revenue - cost taken before
    replacing nulls, so a source with cost but no revenue shows profit 0.
    ``spend='once'``: each joined spend row counted once and profit computed
    after replacing nulls with 0. Revenue is summed over the join in both.
    """
    cells = cell_spend(attributed, *feeds)
    revenue_raw = F.sum(F.col("revenue") * _spend_multiplier())
    if spend == "per_visitor":
        cost_raw = F.sum(F.col("rows") * F.col("spend_total"))
        profit = zero_if_null(revenue_raw - cost_raw)
    elif spend == "once":
        cost_raw = F.sum("spend_total")
        profit = zero_if_null(revenue_raw) - zero_if_null(cost_raw)
    else:
        raise ValueError(f"spend must be 'per_visitor' or 'once', not {spend!r}")
    return cells.groupBy("utm_source").agg(
        zero_if_null(cost_raw).cast("long").alias("total_cost"),
        zero_if_null(revenue_raw).cast("long").alias("revenue"),
        profit.cast("long").alias("profit"),
    )


def profitable_campaign_days(
    attributed: DataFrame, *feeds: DataFrame, integer_division: bool = False
) -> DataFrame:
    """Distinct campaign days (date hidden) whose revenue exceeded their cost.

    Per cell and spend (0 when none): revenue (0 when none), profit, and ROI
    = profit / cost x 100 to 2 places, null at zero cost. With
    ``integer_division`` the quotient is truncated to a whole number first,
    as a database does for integer money columns. Ordered by revenue
    descending.
    """
    m = cell_metrics(attributed, *feeds, zero_fill=True)
    profit = F.col("revenue") - F.col("total_cost")
    if integer_division:
        roi = (truncated_quotient(profit, F.col("total_cost")) * 100).cast("double")
    else:
        roi = rounded_percent(profit, F.col("total_cost"), 2)
    return (
        m.select(*CHANNEL, "total_cost", "revenue", profit.alias("profit"), roi.alias("roi"))
        .filter(F.col("profit") > 0)
        .distinct()
        .orderBy(F.col("revenue").desc_nulls_last())
    )


def daily_last_click_performance(attributed: DataFrame) -> DataFrame:
    """Visitors, distinct leads, purchases and revenue (0 when none) per cell.

    Meant for last-click attribution, where organic visits get credit too.
    Ordered by revenue descending.
    """
    cells = cell_totals(attributed)
    return cells.select(
        *CELL,
        F.col("visitors").alias("visitors_count"),
        F.col("leads").alias("leads_count"),
        F.col("purchases").alias("purchases_count"),
        zero_if_null(F.col("revenue")).cast("long").alias("revenue"),
    ).orderBy(F.col("revenue").desc_nulls_last())


def unattributed_spend(attributed: DataFrame, *feeds: DataFrame) -> DataFrame:
    """Spend rows that no attributed visitor joins, which the cell reports drop.

    The reports keep visitors and attach spend, so spend on a day and
    campaign without an attributed visitor, or with a null key, never shows
    up in their cost. Returns those spend rows (feeds stacked, one row per
    feed and cell) so the missing cost can be reconciled.
    """
    spend = daily_ad_spend(*feeds)
    cells = with_visit_day(attributed).select(*CELL).distinct()
    cond = None
    for c, s in zip(CELL, SPEND_CELL):
        eq = spend[s] == cells[c]
        cond = eq if cond is None else cond & eq
    return spend.join(cells, cond, "left_anti")


# ------------------------------------------------------------------ visit level


def traffic_summary(sessions: DataFrame) -> DataFrame:
    """Total visits, a fifth of them as the week, and the mean per active day.

    Visits are rows with a visitor id, repeats included. Days without visits
    are not averaged; visits without a time form one extra day. Whole
    numbers, halves away from zero; one row of nulls for no visits.
    """
    daily = sessions.groupBy(to_day(F.col("visit_date")).alias("day")).agg(
        F.count("visitor_id").alias("visits")
    )
    total = F.sum("visits")
    return daily.agg(
        total.cast("long").alias("count_month"),
        rounded_ratio_long(total, F.lit(WEEKS_PER_MONTH)).alias("count_week"),
        rounded_ratio_long(total, F.count(F.lit(1))).alias("count_day"),
    )


def daily_visits(sessions: DataFrame) -> DataFrame:
    """Visits per calendar day with the Monday of its week and ISO date text."""
    day = to_day(F.col("visit_date"))
    return (
        sessions.groupBy(day.alias("day"))
        .agg(F.count("visitor_id").alias("count_visitor"))
        .select(
            week_start(F.col("day")).alias("start_week"),
            date_text(F.col("day")).alias("dates"),
            "count_visitor",
        )
    )


def calendar_labels(sessions: DataFrame) -> DataFrame:
    """For each visit day: ISO text, week start, weekday and month labels."""
    days = (
        sessions.select(to_day(F.col("visit_date")).alias("visit_day"))
        .filter(F.col("visit_day").isNotNull())
        .distinct()
    )
    d = F.col("visit_day")
    return days.select(
        d,
        date_text(d).alias("date_text"),
        week_start(d).alias("week_start"),
        weekday_name(d).alias("day_week"),
        weekday_number_sunday_first(d).alias("day_week_number"),
        iso_weekday(d).alias("iso_weekday"),
        month_name(d).alias("month_name"),
    )


def daily_unique_visitors_approx(sessions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct visitors per day and channel, with an HLL sketch.

    Each group keeps a DataSketches HLL sketch, merged across tasks. Small
    groups stay in the sketch's list mode, where the count is practically
    exact; large ones switch to a fixed 2^``lg_config_k`` register array
    (about 0.8% relative standard error at 14), so memory does not grow with
    the number of visitors.
    """
    sketch = F.hll_sketch_agg(F.col("visitor_id"), lg_config_k)
    return sessions.groupBy(
        to_day(F.col("visit_date")).alias("visit_date"),
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
    ).agg(F.hll_sketch_estimate(sketch).alias("visitors_estimate"))


# ------------------------------------------------------------------- lead level


def lead_count(leads: DataFrame) -> DataFrame:
    """Number of leads with a lead id, matched to a visit or not."""
    return leads.agg(F.count("lead_id").alias("count_leads"))


def conversion_funnel(
    sessions: DataFrame, leads: DataFrame, paid_status: int = PURCHASE_STATUS
) -> DataFrame:
    """Visitor-to-lead and lead-to-purchase rates over visits joined to leads by visitor.

    The join has no time condition and the purchase count is not distinct:
    a purchase counts once per visit of its visitor, so the second rate can
    pass 100. Rates are percentages to 2 places, null on a zero divisor.

    Computed without building visit x lead pairs: visits and leads are each
    counted per visitor, so the visits are read and shuffled once and the join
    has one row per visitor on both sides. Lead ids are unique in the CRM, so
    plain counts give the distinct counts.
    """
    visits = (
        sessions.filter(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    per_visitor = leads.groupBy("visitor_id").agg(
        F.count("lead_id").alias("leads"),
        F.count_if(is_purchase("status_id", paid_status)).alias("purchases"),
    )
    totals = visits.join(per_visitor, "visitor_id", "left").agg(
        F.count(F.lit(1)).alias("count_visitors"),
        zero_if_null(F.sum("leads")).alias("count_leads"),
        zero_if_null(F.sum(F.col("visits") * F.col("purchases"))).alias("purchases_count"),
    )
    return totals.select(
        "count_visitors",
        "count_leads",
        "purchases_count",
        rounded_percent(F.col("count_leads"), F.col("count_visitors")).alias("conversion_lead"),
        rounded_percent(F.col("purchases_count"), F.col("count_leads")).alias("conversion_amlead"),
    )


def lead_lag_percentile(
    sessions: DataFrame, leads: DataFrame, share: float = LEAD_LAG_SHARE
) -> DataFrame:
    """Discrete percentile of whole days from visit day to each later lead.

    Over every visit paired with every lead of its visitor created at or
    after it, per (utm_source, utm_medium): the smallest day count v with at
    least ``share`` of the pairs at or below v; null for a group without a
    lead. The pairs are counted, not built. Ordered descending, nulls last.
    """
    totals = pair_totals_by_day(sessions, leads, ["utm_source", "utm_medium"])
    return lead_lag_of_pairs(totals, sessions, share)


def lead_lag_of_pairs(
    totals: DataFrame, sessions: DataFrame, share: float = LEAD_LAG_SHARE
) -> DataFrame:
    """:func:`lead_lag_percentile` from the totals of its pairs."""
    channel = ["utm_source", "utm_medium"]
    counted = totals.select(
        *channel, F.datediff("lead_day", "visit_day").alias("days"), "pairs"
    )
    without_lead = sessions.select(
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.lit(None).cast("int").alias("days"),
        F.lit(0).cast("long").alias("pairs"),
    ).distinct()
    counts = counted.unionByName(without_lead).groupBy(*channel, "days").agg(
        F.sum("pairs").alias("pairs")
    )
    return (
        discrete_percentile(counts, channel, "days", "pairs", share, "days_to_lead")
        .select(*channel, F.col("days_to_lead").cast("int").alias("days_to_lead"))
        .orderBy(F.col("days_to_lead").desc_nulls_last())
    )


def lead_lag_percentile_approx(
    sessions: DataFrame, leads: DataFrame, share: float = LEAD_LAG_SHARE, accuracy: int = 10_000, **skew
) -> DataFrame:
    """Approximate version of :func:`lead_lag_percentile` with a quantile sketch.

    Rank error is at most about 1/``accuracy`` of the group's pairs.
    """
    pairs = pair_visits_with_leads(sessions, leads, **skew).select(
        "utm_source",
        "utm_medium",
        F.datediff(to_day(F.col("created_at")), to_day(F.col("visit_date"))).alias("days"),
    )
    return pairs.groupBy("utm_source", "utm_medium").agg(
        F.percentile_approx("days", share, accuracy).cast("int").alias("days_to_lead")
    )


def performance_by_format(
    sessions: DataFrame, leads: DataFrame, paid_status: int = PURCHASE_STATUS
) -> DataFrame:
    """Funnel per day, channel and learning format over visit-lead pairs.

    Every visit paired with every later lead of its visitor that has a CRM
    stage; each pair gets full credit, so visitors, purchases and revenue
    count once per pair. The pairs are counted, not built. Ordered by revenue
    descending.
    """
    totals = pair_totals_by_day(
        sessions, leads_with_status(leads), CHANNEL, ["learning_format"], paid_status
    )
    return format_funnel_of_pairs(totals)


def pair_totals_of_reports(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Totals of visit-lead pairs from which both reports on pairs can be made.

    ``has_status`` tells the pairs that :func:`performance_by_format` counts.
    """
    keys = [*CHANNEL, "learning_format", "has_status"]
    leads = leads.withColumn("has_status", F.col("status_id").isNotNull())
    totals = pair_totals_by_day(sessions, leads, CHANNEL, keys[len(CHANNEL) :])
    sums = [F.sum(name).alias(name) for name in ("pairs", "leads", "purchases", "revenue")]
    return totals.groupBy("visit_day", "lead_day", *keys).agg(*sums)


def format_funnel_of_pairs(totals: DataFrame) -> DataFrame:
    """:func:`performance_by_format` from the totals of its pairs."""
    return (
        totals.groupBy(F.col("visit_day").alias("visit_date"), *CHANNEL, "learning_format")
        .agg(
            F.sum("pairs").alias("visitors_count"),
            F.sum("leads").alias("leads_count"),
            F.sum("purchases").alias("purchases_count"),
            zero_if_null(F.sum("revenue")).cast("long").alias("revenue"),
        )
        .orderBy(F.col("revenue").desc_nulls_last())
    )
