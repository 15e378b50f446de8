"""Campaign payback and days to purchase, by hand and row by row."""

from __future__ import annotations

from collections import defaultdict

from clickcredit.plans import jobs
from clickcredit.plans.purchase_timing import campaign_payback, lead_to_purchase_days
from clickcredit.sources import LEAD_CLOSINGS, MarketingTables
from tests.fixture_tables import fixture_frames, ts


def test_payback_by_hand(spark):
    # Made-up visitors: p pays back c1 on day 5, q pays c2 back before it starts, c3 never gets there.
    sessions = [
        ("p", ts(1, 9), "vk", "cpc", "c1"),
        ("q", ts(1, 9), "vk", "cpc", "c2"),
        ("r", ts(1, 9), "vk", "cpc", "c3"),
        ("s", ts(1, 9), "vk", "cpc", "free"),
    ]
    leads = [
        ("1", "p", ts(5, 10), 100, None, 142, None),
        ("2", "q", ts(2, 10), 70, None, 142, None),
        ("3", "r", ts(2, 10), 70, None, 143, None),
        ("4", "s", ts(2, 10), 70, None, 142, None),
    ]
    vk = [
        (ts(2, 0), "vk", "cpc", "c1", 0),
        (ts(3, 0), "vk", "cpc", "c1", 60),
        (ts(4, 12), "vk", "cpc", "c1", 40),
        (ts(9, 0), "vk", "cpc", "c1", 500),
        (ts(4, 0), "vk", "cpc", "c2", 70),
        (ts(4, 0), "vk", "cpc", "c3", 1),
        (ts(4, 0), "vk", "cpc", "free", 0),
        (ts(4, 0), "vk", "cpc", None, 9),
    ]
    t = fixture_frames(spark, sessions, leads, vk, [])
    rows = campaign_payback(t["sessions"], t["leads"], t["vk_ads"], t["ya_ads"]).collect()
    assert {r.utm_campaign: tuple(r)[3:] for r in rows} == {
        "c1": (ts(3, 0).date(), 600, 100, ts(5, 0).date(), 2),
        "c2": (ts(4, 0).date(), 70, 70, ts(4, 0).date(), 0),
        "c3": (ts(4, 0).date(), 1, 0, None, None),
    }


def test_payback_row_by_row(spark, odd_dir):
    days = defaultdict(lambda: defaultdict(lambda: [0, 0, False]))
    for feed in (jobs.scan_vk_ads, jobs.scan_ya_ads):
        for line in feed(spark, odd_dir).collect():
            day = days[tuple(line)[1:4]][line.campaign_date.date()]
            day[0] += line.daily_spent or 0
            day[2] |= (line.daily_spent or 0) > 0
    for r in jobs.last_paid_click(spark, odd_dir).collect():
        if r.status_id == 142:
            days[r.utm_source, r.utm_medium, r.utm_campaign][r.created_at.date()][1] += r.amount or 0
    expected = set()
    for channel, timeline in days.items():
        launch = min((d for d, (_, _, spent) in timeline.items() if spent), default=None)
        if launch is None or None in channel:
            continue
        cost = revenue = 0
        payback = None
        for day in sorted(timeline):
            cost, revenue = cost + timeline[day][0], revenue + timeline[day][1]
            if payback is None and day >= launch and revenue >= cost:
                payback = day
        expected.add((*channel, launch, cost, revenue, payback, payback and (payback - launch).days))
    assert {tuple(r) for r in jobs.campaign_payback(spark, odd_dir).collect()} == expected


def test_days_to_purchase_by_hand(spark):
    # Made-up purchases of one visitor; lead 3 was closed only before it was created.
    sessions = [
        ("v", ts(1, 9), "vk", "cpc", "c1"),
        ("v", ts(1, 9), "vk", "cpc", "c1"),
        ("v", ts(6, 9), "google", "organic", None),
        ("v", None, "vk", "cpm", None),
    ]
    leads = [(str(k), "v", ts(day, 23), 1, None, 142, None) for k, day in ((1, 2), (2, 7), (3, 8))]
    closings = [
        (1, "1", ts(4, 1), 143),
        (2, "1", ts(5, 1), 142),
        (3, "1", ts(9, 1), 142),
        (4, "2", ts(8, 0), 142),
        (5, "2", None, 142),
        (6, "3", ts(8, 22), 142),
    ]
    t = fixture_frames(spark, sessions, leads, [], [])
    log = spark.createDataFrame(closings, LEAD_CLOSINGS)
    for copies in (log, log.union(log)):
        rows = lead_to_purchase_days(t["sessions"], t["leads"], copies).collect()
        assert {tuple(r) for r in rows} == {
            ("vk", "cpc", "c1", 2, 3),
            ("google", "organic", None, 1, 1),
        }


def test_days_to_purchase_shuffles_few_visits_twice(spark):
    # Made-up visitors: v buys, w does not, x buys before the first visit; one visit and one purchase have no visitor.
    sessions = [
        *[("v", ts(1, 9, minute), "vk", "cpc", "c1") for minute in range(9)],
        ("v", ts(1, 9), "vk", None, None),
        ("v", ts(9, 9), "late", "cpc", "c1"),
        *[("w", ts(1, 9, minute), "vk", "cpc", "c1") for minute in range(9)],
        ("x", ts(5, 9), "vk", "cpc", "c1"),
        (None, ts(1, 9), "vk", "cpc", "c1"),
    ]
    leads = [
        ("1", "v", ts(2, 9), 1, None, 142, None),
        ("2", "v", ts(3, 9), 1, None, 142, None),
        ("3", "w", ts(2, 9), 1, None, 143, None),
        ("4", "x", ts(2, 9), 1, None, 142, None),
        ("5", None, ts(2, 9), 1, None, 142, None),
    ]
    t = fixture_frames(spark, sessions, leads, [], [])
    log = spark.createDataFrame([(k, str(k), ts(4, 1), 142) for k in range(1, 6)], LEAD_CLOSINGS)
    for hot_key_rows in (2, 1_000):
        found = lead_to_purchase_days(t["sessions"], t["leads"], log, hot_key_rows=hot_key_rows)
        assert {tuple(r) for r in found.collect()} == {
            ("vk", "cpc", "c1", 2, 2),
            ("vk", None, None, 2, 2),
        }
    # visits are grouped by channel only after those without a purchase are gone
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    grouped = plan.index("min(visit_date")
    assert "max(created_at" in plan[grouped:]


def test_days_to_purchase_row_by_row(spark, odd_dir):
    t = MarketingTables.load(spark, odd_dir)
    paid, visits, days = defaultdict(list), defaultdict(list), defaultdict(list)
    for c in t.lead_closings.collect():
        if c.status_id == 142 and c.closed_at:
            paid[c.lead_id].append(c.closed_at)
    for v in t.sessions.where("visit_date IS NOT NULL").collect():
        visits[v.visitor_id].append(v)
    for lead in t.leads.where("status_id = 142").collect():
        closed = [at for at in paid[lead.lead_id] if at >= lead.created_at]
        own = visits[lead.visitor_id] if closed and lead.visitor_id else []
        for channel in {tuple(v)[2:] for v in own if v.visit_date <= lead.created_at}:
            days[channel].append((min(closed).date() - lead.created_at.date()).days)
    expected = {
        (*channel, len(own), next(d for d in sorted(own) if sum(x <= d for x in own) * 10 >= 9 * len(own)))
        for channel, own in days.items()
    }
    assert {tuple(r) for r in jobs.lead_to_purchase_days(spark, odd_dir).collect()} == expected
