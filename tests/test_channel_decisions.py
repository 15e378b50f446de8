"""Budget reports against row-by-row counts in plain Python on the tables with odd rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickcredit.plans import channel_decisions, jobs
from clickcredit.sources.tables import MarketingTables
from tests.fixture_tables import ts, write_fixture


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return MarketingTables.load(spark, odd_dir)


def test_models_side_by_side_equal_the_single_reports(spark, odd_dir):
    got = {tuple(r)[:3]: r for r in jobs.attribution_model_comparison(spark, odd_dir).collect()}
    for model, job in [
        ("linear", jobs.linear_attribution),
        ("time_decay", jobs.time_decay_attribution),
        ("position_based", jobs.position_based_attribution),
    ]:
        single = {tuple(r)[:3]: r for r in job(spark, odd_dir).collect()}
        assert single.keys() == got.keys()
        for channel, row in single.items():
            assert got[channel][f"{model}_leads"] == pytest.approx(float(row.leads_credit), abs=1e-5)
            assert got[channel][f"{model}_revenue"] == pytest.approx(
                float(row.revenue_credit), abs=0.01
            )
    last = Counter()
    for r in jobs.last_paid_click(spark, odd_dir).where("lead_id IS NOT NULL").collect():
        last[r.utm_source, r.utm_medium, r.utm_campaign] += 1
    assert last == Counter({c: r.last_paid_click_leads for c, r in got.items() if r[3]})


def test_models_read_the_visit_table_once(spark, tmp_path):
    # Made-up: a's last click has no time, b never clicked an ad, c and the visit without an id have no lead.
    sessions = [
        ("a", ts(1, 9), "vk", "cpc", "x"),
        ("a", ts(1, 9), "vk", "cpc", "x"),
        ("a", ts(2, 9), "vk", "cpm", None),
        ("a", None, "vk", "cpc", "y"),
        ("b", ts(1, 9), "google", "organic", None),
        ("c", ts(1, 9), "vk", "cpc", "z"),
        (None, ts(1, 9), "vk", "cpc", "z"),
        ("d", ts(1, 9), "vk", "cpc", "x"),
    ]
    leads = [
        (str(k), visitor, ts(3, 9), amount, None, None, None)
        for k, (visitor, amount) in enumerate([("a", 90), ("b", 5), (None, 7), ("d", None), ("d", 10)])
    ]
    folder = write_fixture(spark, str(tmp_path), sessions=sessions, leads=leads, vk=[], ya=[])
    found = jobs.attribution_model_comparison(spark, folder)
    assert {tuple(r)[:3]: tuple(r)[3:7] for r in found.collect()} == {
        ("vk", "cpc", "x"): pytest.approx((1, 0, 2 + 2 / 3, 70)),
        ("vk", "cpm", None): pytest.approx((0, 0, 1 / 3, 30)),
    }
    assert not [file for file in found.inputFiles() if "/sessions.parquet/" in file]


def test_channel_review_covers_all_spend(spark, odd_dir, tables):
    got = jobs.ad_channel_review(spark, odd_dir).collect()
    cost = Counter()
    for feed in tables.ad_feeds:
        for r in feed.collect():
            if r.utm_source in ("vk", "yandex") and r.utm_medium and r.utm_campaign:
                cost[r.utm_source, r.utm_medium, r.utm_campaign] += r.daily_spent or 0
    assert {tuple(r)[:3]: r.total_cost for r in got} == {c: n for c, n in cost.items() if n > 0}
    for r in got:
        assert r.profit == r.revenue - r.total_cost
        expected = "keep" if r.profit > 0 else "improve" if r.purchases_count else "switch off"
        assert r.action == expected


def test_correlation_follows_the_lag(spark):
    # Made-up days on which organic visits repeat the spend of two days before.
    spend = [5, 1, 4, 2, 8, 3]
    organic = [0, 0, *spend[:4]]
    start = dt.date(2024, 1, 1)
    rows = [(start + dt.timedelta(k), s, 1, o) for k, (s, o) in enumerate(zip(spend, organic))]
    series = spark.createDataFrame(
        rows, "day date, ad_spend long, paid_visits long, organic_visits long"
    )
    got = {r.lag_days: r for r in channel_decisions.organic_correlation(series).collect()}
    assert [got[k].day_pairs for k in range(8)] == [6, 5, 4, 3, 2, 1, 0, 0]
    assert got[2].spend_correlation == pytest.approx(1.0)
    assert got[0].spend_correlation < 0.9
    assert got[5].spend_correlation is None
    assert all(r.paid_visits_correlation is None for r in got.values())
    empty = channel_decisions.organic_correlation(series.limit(0)).collect()
    assert [r.day_pairs for r in empty] == [0] * 8


def test_daily_series_has_every_day(tables):
    got = {r.day: r for r in channel_decisions.daily_advertising(tables.sessions, *tables.ad_feeds).collect()}
    organic = Counter(
        r.visit_date.date()
        for r in tables.sessions.where(F.col("medium") == "organic").collect()
        if r.visit_date
    )
    assert len(got) == (max(got) - min(got)).days + 1
    assert {d: r.organic_visits for d, r in got.items() if r.organic_visits} == dict(organic)


def test_cohorts(spark, odd_dir, tables):
    first, weeks = {}, defaultdict(set)
    monday = lambda t: t.date() - dt.timedelta(t.weekday())
    for r in tables.sessions.where("visit_date IS NOT NULL AND visitor_id IS NOT NULL").collect():
        first[r.visitor_id] = min(first.get(r.visitor_id, r.visit_date), r.visit_date)
        weeks[r.visitor_id].add(monday(r.visit_date))
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for visitor, seen in weeks.items():
        cohort = monday(first[visitor])
        for week in seen:
            expected[cohort, (week - cohort).days // 7][0] += 1
    for r in tables.leads.collect():
        if r.visitor_id in first and r.created_at >= first[r.visitor_id]:
            cohort = monday(first[r.visitor_id])
            cell = expected[cohort, (monday(r.created_at) - cohort).days // 7]
            cell[1] += 1
            cell[2] += r.status_id == 142
            cell[3] += r.amount or 0
    sizes = Counter(monday(t) for t in first.values())
    got = {(r.cohort_week, r.weeks_since): r for r in jobs.visitor_cohorts(spark, odd_dir).collect()}
    assert {k: list(tuple(r)[3:]) for k, r in got.items()} == dict(expected)
    assert all(r.cohort_size == sizes[week] for (week, _), r in got.items())
