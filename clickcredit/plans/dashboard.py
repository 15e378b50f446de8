"""Refresh the whole dashboard: every report published as its own table.

The three attribution tables several reports share are built first: one pass
over the visits picks each visitor's latest visit under all three rules and
attaches the leads. Another pass adds up the pairs of visits and later leads
for the two reports that count them. The reports then read them back. Writing them cuts the
lineage, so a lost executor recomputes a report from the written
attribution, not from the raw visits, and no attribution is computed twice.
The reports do not depend on each other, so they are submitted from a few
threads at once and Spark runs their jobs side by side; most of them are
small, and one at a time they would leave most executors idle.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.operators import attribution
from clickcredit.operators.cells import with_visit_day
from clickcredit.operators.filters import AD_PLATFORMS, is_from, is_paid
from clickcredit.plans import reports
from clickcredit.session import new_work_path
from clickcredit.sources.tables import MarketingTables


def _publish(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# Reports written at the same time by one refresh.
CONCURRENT_REPORTS = 4


def refresh_dashboard(
    spark: SparkSession,
    tables: MarketingTables,
    output_dir: str,
    concurrent_reports: int = CONCURRENT_REPORTS,
) -> DataFrame:
    """Write every report below ``output_dir`` and return what was published.

    Returns one row per table: its name, its folder and its row count, read
    from the written tables. A failing report fails the refresh.
    """
    feeds = tables.ad_feeds
    rules = {
        "last_paid_click": is_paid(),
        "last_paid_click_in_sources": is_paid() & is_from(AD_PLATFORMS),
        "last_click": None,
    }
    latest = attribution.latest_visits_per_visitor(tables.sessions, rules)
    credits = _publish(
        attribution.attach_first_leads(latest, tables.leads, list(rules)),
        new_work_path(spark, "credited-visits"),
    )
    pairs = _publish(
        reports.pair_totals_of_reports(tables.sessions, tables.leads), new_work_path(spark, "pair-totals")
    )
    published: dict[str, str] = {}
    attributed: dict[str, DataFrame] = {}
    for name in rules:
        path = os.path.join(output_dir, name)
        credited = attribution.credited_visits(credits, name)
        if name == "last_click":
            credited = with_visit_day(credited)
        attributed[name] = _publish(credited, path)
        published[name] = path

    lpc = attributed["last_paid_click"]
    in_sources = attributed["last_paid_click_in_sources"]
    then_sources = lpc.filter(is_from(AD_PLATFORMS, "utm_source"))
    builders: dict[str, Callable[[], DataFrame]] = {
        "attributed_visitors": lambda: reports.attributed_visitors(lpc),
        "daily_channel_performance": lambda: reports.daily_channel_performance(lpc, *feeds),
        "traffic_summary": lambda: reports.traffic_summary(tables.sessions),
        "channel_visitors_by_weekday": lambda: reports.channel_visitors_by_weekday(lpc, *feeds),
        "channel_visitors_by_day": lambda: reports.channel_visitors_by_period(lpc, *feeds, grain="day"),
        "channel_visitors_by_week": lambda: reports.channel_visitors_by_period(lpc, *feeds, grain="week"),
        "channel_visitors_by_month": lambda: reports.channel_visitors_by_period(lpc, *feeds, grain="month"),
        "lead_count": lambda: reports.lead_count(tables.leads),
        "conversion_funnel": lambda: reports.conversion_funnel(tables.sessions, tables.leads),
        "spend_over_time": lambda: reports.spend_over_time(in_sources, *feeds),
        "unit_economics": lambda: reports.unit_economics(in_sources, *feeds),
        "lead_lag_percentile": lambda: reports.lead_lag_of_pairs(pairs, tables.sessions),
        "daily_last_click_performance": lambda: reports.daily_last_click_performance(
            attributed["last_click"]
        ),
        "source_profit": lambda: reports.source_profit(in_sources, *feeds),
        "profitable_campaign_days": lambda: reports.profitable_campaign_days(then_sources, *feeds),
        "performance_by_format": lambda: reports.format_funnel_of_pairs(pairs.where("has_status")),
    }
    def write(name: str) -> None:
        builders[name]().write.mode("errorifexists").parquet(os.path.join(output_dir, name))

    with ThreadPoolExecutor(max_workers=max(1, concurrent_reports)) as pool:
        for future in [pool.submit(write, name) for name in builders]:
            future.result()
    for name in builders:
        published[name] = os.path.join(output_dir, name)

    counts = [
        spark.read.parquet(path).agg(
            F.lit(name).alias("table_name"),
            F.lit(path).alias("path"),
            F.count(F.lit(1)).alias("rows"),
        )
        for name, path in published.items()
    ]
    manifest = counts[0]
    for c in counts[1:]:
        manifest = manifest.unionByName(c)
    return manifest


def dashboard_refresh(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Refresh the dashboard from the tables in ``tables_dir``.

    Tables go to ``output_dir``, by default a new folder below the session's
    shared work folder.
    """
    out = output_dir or new_work_path(spark, "dashboard")
    return refresh_dashboard(spark, MarketingTables.load(spark, tables_dir), out)
