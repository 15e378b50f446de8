"""Jobs: each reads the tables in a folder and returns one result DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``sessions.parquet``, ``leads.parquet``, ``lead_closings.parquet``,
``vk_ads.parquet`` and ``ya_ads.parquet``, or those of them that the job uses.
Jobs return lazy DataFrames. Those that export files, publish tables or reuse a
step write it first (by default below the session's shared work folder) and
return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcredit.operators import attribution, cells, filters, ranking, spend
from clickcredit.operators import cleaning, journeys, multi_touch, pairs
from clickcredit.operators import conversion_paths as paths
from clickcredit.plans import channel_decisions, lead_credit, purchase_timing, reports
from clickcredit.plans import report_settling as settling
from clickcredit.session import new_work_path
from clickcredit.sources import csv_files
from clickcredit.sources.schemas import LEADS, SESSIONS
from clickcredit.sources.tables import (
    MarketingTables,
    scan_leads as _scan_leads,
    scan_sessions as _scan_sessions,
    scan_vk_ads as _scan_vk_ads,
    scan_ya_ads as _scan_ya_ads,
    table_path,
)

# -------------------------------------------------------------------- scans


def scan_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visit table with its declared schema."""
    return _scan_sessions(spark, tables_dir)


def scan_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lead table with its declared schema."""
    return _scan_leads(spark, tables_dir)


def scan_vk_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The VK spend feed with its declared schema."""
    return _scan_vk_ads(spark, tables_dir)


def scan_ya_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Yandex spend feed with its declared schema."""
    return _scan_ya_ads(spark, tables_dir)


# ------------------------------------------------------------ filters, spend


def paid_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits competing for paid attribution."""
    return filters.paid_sessions(_scan_sessions(spark, tables_dir))


def sessions_in_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid visits from vk and yandex."""
    return filters.sessions_in_sources(_scan_sessions(spark, tables_dir))


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads that became paid deals."""
    return filters.purchases(_scan_leads(spark, tables_dir))


def leads_with_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads at any CRM stage."""
    return filters.leads_with_status(_scan_leads(spark, tables_dir))


def ad_feeds_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both platforms' spend lines stacked."""
    t = MarketingTables.load(spark, tables_dir)
    return spend.ad_feeds_union(*t.ad_feeds)


def daily_ad_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per platform and cell, stacked."""
    t = MarketingTables.load(spark, tables_dir)
    return spend.daily_ad_spend(*t.ad_feeds)


# ---------------------------------------------------------------- attribution


def last_paid_click(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per visitor: last paid click and the lead it led to."""
    t = MarketingTables.load(spark, tables_dir)
    return attribution.last_paid_click(t.sessions, t.leads)


def last_paid_click_in_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last paid click among vk and yandex visits only."""
    t = MarketingTables.load(spark, tables_dir)
    return attribution.last_paid_click_in_sources(t.sessions, t.leads)


def last_paid_click_then_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last paid click, then only visitors credited to vk or yandex."""
    t = MarketingTables.load(spark, tables_dir)
    return attribution.last_paid_click_then_sources(t.sessions, t.leads)


def last_click(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last visit of any kind per visitor, visit day as a date."""
    t = MarketingTables.load(spark, tables_dir)
    return cells.with_visit_day(attribution.last_click(t.sessions, t.leads))


def first_touch_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's first paid click next to the last one."""
    return attribution.first_and_last_paid_click(_scan_sessions(spark, tables_dir))


def channel_first_and_last_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: visitors it brought first and visitors it brought last."""
    return reports.channel_first_and_last_touch(
        attribution.first_and_last_paid_click(_scan_sessions(spark, tables_dir))
    )


def linear_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads, purchases and revenue per channel, each lead split evenly over its earlier paid visits."""
    t = MarketingTables.load(spark, tables_dir)
    return multi_touch.linear_credit(t.sessions, t.leads)


def time_decay_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads, purchases and revenue per channel, recent paid visits weighing more (7-day half-life)."""
    t = MarketingTables.load(spark, tables_dir)
    return multi_touch.time_decay_credit(t.sessions, t.leads)


def position_based_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads, purchases and revenue per channel: 40% first paid visit, 40% last, 20% between."""
    t = MarketingTables.load(spark, tables_dir)
    return multi_touch.position_based_credit(t.sessions, t.leads)


def session_recency_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid visits numbered newest first within each visitor."""
    return ranking.session_recency_rank(_scan_sessions(spark, tables_dir))


def touchpoints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit with every later lead of its visitor."""
    t = MarketingTables.load(spark, tables_dir)
    return pairs.touchpoints(t.sessions, t.leads)


def session_lead_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit with every lead of its visitor, whatever the times."""
    t = MarketingTables.load(spark, tables_dir)
    return pairs.session_lead_pairs(t.sessions, t.leads)


def days_to_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole days from each visit day to each later lead."""
    t = MarketingTables.load(spark, tables_dir)
    return pairs.days_to_lead(t.sessions, t.leads)


def attributed_spend_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-paid-click visitors with the spend rows of their cell."""
    t = MarketingTables.load(spark, tables_dir)
    return cells.attributed_spend_rows(
        attribution.last_paid_click(t.sessions, t.leads), *t.ad_feeds
    )


# -------------------------------------------------------------------- reports


def attributed_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten last-paid-click visitors by visit time and channel."""
    t = MarketingTables.load(spark, tables_dir)
    return reports.attributed_visitors(attribution.last_paid_click(t.sessions, t.leads))


def attributed_visitors_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten last-paid-click visitors by deal amount."""
    t = MarketingTables.load(spark, tables_dir)
    return reports.attributed_visitors(
        attribution.last_paid_click(t.sessions, t.leads), order="amount"
    )


def cell_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel and spend per cell under last paid click."""
    t = MarketingTables.load(spark, tables_dir)
    return reports.cell_metrics_report(
        attribution.last_paid_click(t.sessions, t.leads), *t.ad_feeds
    )


def daily_channel_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 15 cells by revenue under last paid click."""
    t = MarketingTables.load(spark, tables_dir)
    return reports.daily_channel_performance(
        attribution.last_paid_click(t.sessions, t.leads), *t.ad_feeds
    )


def cell_metrics_zero_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """vk and yandex cells with spend, zeros for missing values."""
    t = MarketingTables.load(spark, tables_dir)
    return reports.cell_metrics_zero_filled(
        attribution.last_paid_click_in_sources(t.sessions, t.leads), *t.ad_feeds
    )


def unit_economics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vk and yandex campaign: totals, unit costs and ROI."""
    t = MarketingTables.load(spark, tables_dir)
    return reports.unit_economics(
        attribution.last_paid_click_in_sources(t.sessions, t.leads), *t.ad_feeds
    )


def channel_roi_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week and vk or yandex campaign: totals, unit costs and ROI."""
    t = MarketingTables.load(spark, tables_dir)
    return reports.channel_roi_by_week(
        attribution.last_paid_click_in_sources(t.sessions, t.leads), *t.ad_feeds
    )


def channel_visitors_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed visitors per channel and weekday."""
    t = MarketingTables.load(spark, tables_dir)
    return reports.channel_visitors_by_weekday(
        attribution.last_paid_click(t.sessions, t.leads), *t.ad_feeds
    )


def channel_visitors_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed visitors per channel and day."""
    t = MarketingTables.load(spark, tables_dir)
    return reports.channel_visitors_by_period(
        attribution.last_paid_click(t.sessions, t.leads), *t.ad_feeds, grain="day"
    )


def channel_visitors_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed visitors per channel and week."""
    t = MarketingTables.load(spark, tables_dir)
    return reports.channel_visitors_by_period(
        attribution.last_paid_click(t.sessions, t.leads), *t.ad_feeds, grain="week"
    )


def channel_visitors_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed visitors per channel and month name."""
    t = MarketingTables.load(spark, tables_dir)
    return reports.channel_visitors_by_period(
        attribution.last_paid_click(t.sessions, t.leads), *t.ad_feeds, grain="month"
    )


def spend_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """vk and yandex cost per cell, a spend row once per visitor."""
    t = MarketingTables.load(spark, tables_dir)
    return reports.spend_over_time(
        attribution.last_paid_click_in_sources(t.sessions, t.leads), *t.ad_feeds
    )


def spend_over_time_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """vk and yandex cost per cell, each spend row once."""
    t = MarketingTables.load(spark, tables_dir)
    return reports.spend_over_time(
        attribution.last_paid_click_in_sources(t.sessions, t.leads), *t.ad_feeds, spend="once"
    )


def source_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost, revenue and profit per platform, a spend row once per visitor."""
    t = MarketingTables.load(spark, tables_dir)
    return reports.source_profit(
        attribution.last_paid_click_in_sources(t.sessions, t.leads), *t.ad_feeds
    )


def source_profit_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost, revenue and profit per platform, each spend row once."""
    t = MarketingTables.load(spark, tables_dir)
    return reports.source_profit(
        attribution.last_paid_click_in_sources(t.sessions, t.leads), *t.ad_feeds, spend="once"
    )


def profitable_campaign_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """vk and yandex campaign days with revenue above cost, exact ROI."""
    t = MarketingTables.load(spark, tables_dir)
    return reports.profitable_campaign_days(
        attribution.last_paid_click_then_sources(t.sessions, t.leads), *t.ad_feeds
    )


def profitable_campaign_days_truncated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As profitable_campaign_days, ROI by whole-number division."""
    t = MarketingTables.load(spark, tables_dir)
    return reports.profitable_campaign_days(
        attribution.last_paid_click_then_sources(t.sessions, t.leads),
        *t.ad_feeds,
        integer_division=True,
    )


def unattributed_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per feed and cell that no last-paid-click visitor joins."""
    t = MarketingTables.load(spark, tables_dir)
    return reports.unattributed_spend(
        attribution.last_paid_click(t.sessions, t.leads), *t.ad_feeds
    )


def daily_last_click_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel per cell under last click of any kind."""
    t = MarketingTables.load(spark, tables_dir)
    return reports.daily_last_click_performance(attribution.last_click(t.sessions, t.leads))


def traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, weekly and daily visits."""
    return reports.traffic_summary(_scan_sessions(spark, tables_dir))


def daily_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per calendar day."""
    return reports.daily_visits(_scan_sessions(spark, tables_dir))


def calendar_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar labels of each visit day."""
    return reports.calendar_labels(_scan_sessions(spark, tables_dir))


def daily_unique_visitors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct visitors per day and channel."""
    return reports.daily_unique_visitors_approx(_scan_sessions(spark, tables_dir))


def lead_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of leads."""
    return reports.lead_count(_scan_leads(spark, tables_dir))


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor-to-lead and lead-to-purchase rates."""
    t = MarketingTables.load(spark, tables_dir)
    return reports.conversion_funnel(t.sessions, t.leads)


def lead_lag_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """90th percentile of days from visit to lead per source and medium."""
    t = MarketingTables.load(spark, tables_dir)
    return reports.lead_lag_percentile(t.sessions, t.leads)


def lead_lag_percentile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 90th percentile of days from visit to lead."""
    t = MarketingTables.load(spark, tables_dir)
    return reports.lead_lag_percentile_approx(t.sessions, t.leads)


def performance_by_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel per day, channel and learning format over visit-lead pairs."""
    t = MarketingTables.load(spark, tables_dir)
    return reports.performance_by_format(t.sessions, t.leads)


# ----------------------------------------------------------- budget decisions


def attribution_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads and revenue per channel under four attribution models.

    Every model credits paid visits of visitors who left a lead. These are
    written below the shared work folder first, so that the models read them
    and the whole visit table is read once.
    """
    t = MarketingTables.load(spark, tables_dir)
    path = new_work_path(spark, "paid_visits_with_leads")
    filters.visits_with_leads(filters.paid_sessions(t.sessions), t.leads).write.parquet(path)
    visits = spark.read.schema(SESSIONS).parquet(path)
    return channel_decisions.attribution_model_comparison(visits, t.leads)


def ad_channel_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertised channels to keep, improve or switch off."""
    t = MarketingTables.load(spark, tables_dir)
    return channel_decisions.ad_channel_review(t.sessions, t.leads, *t.ad_feeds)


def ad_spend_and_organic_traffic(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily advertising series; return its correlation with organic visits per lag."""
    t = MarketingTables.load(spark, tables_dir)
    path = output_dir or new_work_path(spark, "daily_advertising")
    channel_decisions.daily_advertising(t.sessions, *t.ad_feeds).write.parquet(path)
    return channel_decisions.organic_correlation(spark.read.parquet(path))


def visitor_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return visits, leads and purchases of each week's new visitors."""
    t = MarketingTables.load(spark, tables_dir)
    return channel_decisions.visitor_cohorts(t.sessions, t.leads)


def data_driven_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases credited per source and medium by a chain learned from all journeys."""
    t = MarketingTables.load(spark, tables_dir)
    return journeys.data_driven_credit(t.sessions, t.leads)


def campaign_payback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each advertising campaign had earned back what it cost."""
    t = MarketingTables.load(spark, tables_dir)
    return purchase_timing.campaign_payback(t.sessions, t.leads, *t.ad_feeds)


def lead_to_purchase_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days within which 90% of each channel's purchases were paid."""
    t = MarketingTables.load(spark, tables_dir)
    return purchase_timing.lead_to_purchase_days(t.sessions, t.leads, t.lead_closings)


def conversion_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series of paid channels before a lead, with what each series brought."""
    t = MarketingTables.load(spark, tables_dir)
    changes = new_work_path(spark, "channel_changes")
    paths.channel_changes(t.sessions, t.leads).write.parquet(changes)
    return paths.conversion_paths(spark.read.parquet(changes), t.leads)


def report_settling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a day's visitors and leads change in the reports of the following 28 days."""
    t = MarketingTables.load(spark, tables_dir)
    return settling.report_settling(t.sessions, t.leads)


def platform_return_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which step between cost and revenue sets vk and yandex apart."""
    t = MarketingTables.load(spark, tables_dir)
    return channel_decisions.platform_return_gap(t.sessions, t.leads, *t.ad_feeds)


def lead_credit_audit(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Leads that the last-paid-click reports leave out, by reason.

    Every lead is written with its outcome to ``output_dir``, by default a new
    folder below the shared work folder; the totals are read from there.
    """
    t = MarketingTables.load(spark, tables_dir)
    path = output_dir or new_work_path(spark, "lead_outcomes")
    lead_credit.leads_with_outcome(t.sessions, t.leads).write.parquet(path)
    return lead_credit.lead_credit_audit(spark.read.parquet(path))


def clean_marketing_tables(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write visits and ad spend with one spelling per channel; return the visits.

    ``output_dir``, by default a new folder below the shared work folder, gets
    sessions, vk_ads and ya_ads under the names that every other job reads, and
    undated_sessions with the visits set aside.
    """
    t = MarketingTables.load(spark, tables_dir)
    out = output_dir or new_work_path(spark, "clean_tables")
    tables = {
        "sessions": cleaning.clean_visits(t.sessions),
        "vk_ads": cleaning.clean_ad_feed(t.vk_ads),
        "ya_ads": cleaning.clean_ad_feed(t.ya_ads),
        "undated_sessions": cleaning.undated_visits(t.sessions),
    }
    for name, table in tables.items():
        table.write.parquet(table_path(out, name))
    return _scan_sessions(spark, out)


# -------------------------------------------------------------------- exports


def attributed_visitors_export(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the visitor report as one CSV file and return the file read back."""
    report = attributed_visitors(spark, tables_dir)
    path = output_dir or new_work_path(spark, "attributed_visitors_csv")
    csv_files.write_csv(report, path, single_file=True)
    return csv_files.read_csv(spark, path, report.schema)


def daily_channel_performance_export(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the top-15 channel report as one CSV file and return it read back."""
    report = daily_channel_performance(spark, tables_dir)
    path = output_dir or new_work_path(spark, "daily_channel_performance_csv")
    csv_files.write_csv(report, path, single_file=True)
    return csv_files.read_csv(spark, path, report.schema)


def leads_csv_round_trip(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the whole lead table as CSV (one file per task) and read it back."""
    leads = _scan_leads(spark, tables_dir)
    path = output_dir or new_work_path(spark, "leads_csv")
    csv_files.write_csv(leads, path)
    return csv_files.read_csv(spark, path, LEADS)
