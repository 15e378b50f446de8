"""Plan shape: no Python in the row path, no nested-loop or cartesian joins,
filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import pytest

from clickcredit.operators.multi_touch import all_lead_shares
from clickcredit.plans import jobs
from clickcredit.sources.tables import MarketingTables

REPORTS = [
    "daily_channel_performance",
    "attributed_visitors",
    "unit_economics",
    "spend_over_time",
    "source_profit",
    "profitable_campaign_days",
    "performance_by_format",
    "lead_lag_percentile",
    "conversion_funnel",
    "channel_visitors_by_weekday",
    "daily_last_click_performance",
    "session_recency_rank",
    "traffic_summary",
    "first_touch_channel",
    "channel_first_and_last_touch",
    "channel_roi_by_week",
    "linear_attribution",
    "time_decay_attribution",
    "position_based_attribution",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_pairwise_joins(spark, smallest_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, smallest_dir))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_paid_filter_and_pruning_reach_the_scan(spark, smallest_dir):
    plan = plan_text(jobs.traffic_summary(spark, smallest_dir))
    assert "ReadSchema: struct<visitor_id:string,visit_date:timestamp_ntz>" in plan
    lpc = plan_text(jobs.last_paid_click(spark, smallest_dir))
    assert "PushedFilters: [IsNotNull(medium), Not(EqualTo(medium,organic))" in lpc


def test_cell_reports_do_not_join_visitor_rows_to_spend(spark, smallest_dir):
    # the spend join happens after visitors are summed per cell
    df = jobs.daily_channel_performance(spark, smallest_dir)
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = logical.find("Join LeftOuter")
    assert join_at >= 0
    assert "count(distinct lead_id" in logical[join_at:] or "count(lead_id" in logical[join_at:]


def _exchanges(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_spend_feeds_share_one_shuffle(spark, smallest_dir):
    plan = plan_text(jobs.daily_ad_spend(spark, smallest_dir))
    assert len(_exchanges(plan)) == 1


def test_first_and_last_click_shuffle_visits_once(spark, smallest_dir):
    plan = plan_text(jobs.first_touch_channel(spark, smallest_dir))
    exchanges = _exchanges(plan)
    assert len(exchanges) == 1 and "visitor_id" in exchanges[0]


def test_multi_touch_reduces_pairs_before_the_lead_window(spark, smallest_dir):
    # the per-lead window reads rows already combined per lead and channel
    for name in ["linear_attribution", "time_decay_attribution", "position_based_attribution"]:
        plan = plan_text(getattr(jobs, name)(spark, smallest_dir))
        window_at = plan.find("Window [")
        assert window_at >= 0
        below = plan[window_at:]
        lead_shuffle = below.find("Exchange hashpartitioning(lead_id")
        assert lead_shuffle >= 0
        assert "Aggregate" in below[lead_shuffle:].split("Exchange hashpartitioning(")[1]


def test_shares_of_all_models_do_not_sort_the_pairs_to_count_them(spark, smallest_dir):
    tables = MarketingTables.load(spark, smallest_dir)
    plan = plan_text(all_lead_shares(tables.sessions, tables.leads))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
