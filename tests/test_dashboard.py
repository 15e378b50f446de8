"""The dashboard refresh publishes every report as its own table."""

from __future__ import annotations

import os

from clickcredit.operators import attribution
from clickcredit.operators.filters import is_paid
from clickcredit.plans import dashboard, jobs
from clickcredit.sources.tables import MarketingTables


def test_refresh_publishes_every_report(spark, odd_dir, tmp_path):
    out = os.path.join(tmp_path, "dashboard")
    manifest = {r.table_name: (r.path, r.rows) for r in dashboard.dashboard_refresh(spark, odd_dir, out).collect()}
    expected = {
        "last_paid_click", "last_paid_click_in_sources", "last_click", "attributed_visitors",
        "daily_channel_performance", "traffic_summary", "channel_visitors_by_weekday",
        "channel_visitors_by_day", "channel_visitors_by_week", "channel_visitors_by_month",
        "lead_count", "conversion_funnel", "spend_over_time", "unit_economics", "lead_lag_percentile",
        "daily_last_click_performance", "source_profit", "profitable_campaign_days", "performance_by_format",
    }
    assert set(manifest) == expected
    for name, (path, rows) in manifest.items():
        assert os.path.isdir(path) and path.startswith(out)
        assert spark.read.parquet(path).count() == rows
    for name in [
        "unit_economics", "daily_channel_performance", "source_profit", "channel_visitors_by_week", "last_click",
        "lead_lag_percentile", "performance_by_format", "last_paid_click", "last_paid_click_in_sources",
    ]:
        published = sorted(map(tuple, spark.read.parquet(manifest[name][0]).collect()), key=str)
        direct = sorted(map(tuple, getattr(jobs, name)(spark, odd_dir).collect()), key=str)
        assert published == direct, name


def test_leads_attached_for_all_rules_at_once_are_those_of_each_rule(spark, odd_dir):
    tables = MarketingTables.load(spark, odd_dir)
    rules = {"paid": is_paid(), "any": None}
    latest = attribution.latest_visits_per_visitor(tables.sessions, rules)
    together = attribution.attach_first_leads(latest, tables.leads, list(rules))
    for name, rule in rules.items():
        one = attribution.last_touch(tables.sessions, tables.leads, rule)
        found = attribution.credited_visits(together, name)
        assert found.columns == one.columns
        assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, one.collect()), key=str)
