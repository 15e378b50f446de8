"""Reports recomputed row by row in plain Python on the copy with odd rows."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from clickcredit.plans import jobs

CHANNEL = ("utm_source", "utm_medium", "utm_campaign")


def day(moment):
    return moment.date() if moment else None


def rounded(top, bottom, places):
    """top / bottom, rounded half away from zero; None when dividing by zero."""
    if not bottom:
        return None
    return (Decimal(top) / Decimal(bottom)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def with_spend(spark, folder, attributed):
    """(visitor row, cost) for every spend row of a visitor's cell, cost None without one."""
    spend = defaultdict(list)
    for scan in (jobs.scan_vk_ads, jobs.scan_ya_ads):
        feed = defaultdict(list)
        for line in scan(spark, folder).collect():
            feed[(day(line.campaign_date), *line[1:4])].append(line.daily_spent)
        for cell, values in feed.items():
            known = [v for v in values if v is not None]
            if None not in cell:
                spend[cell].append(sum(known) if known else None)
    for row in attributed:
        for cost in spend.get((day(row.visit_date), *(row[c] for c in CHANNEL)), [None]):
            yield row, cost


def grouped(pairs, key):
    groups = defaultdict(list)
    for row, cost in pairs:
        groups[key(row, cost)].append((row, cost))
    return groups


def leads_of(members):
    return len({r.lead_id for r, _ in members if r.lead_id is not None})


def purchases_of(members):
    return sum(r.lead_id is not None and r.status_id == 142 for r, _ in members)


def revenue_of(members):
    amounts = [r.amount for r, _ in members if r.amount is not None]
    return sum(amounts) if amounts else None


def cell(row, cost):
    return (day(row.visit_date), *(row[c] for c in CHANNEL), cost)


def same_rows(got, expected):
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.fixture(scope="module")
def platform_rows(spark, odd_dir):
    attributed = jobs.last_paid_click_in_sources(spark, odd_dir).collect()
    return list(with_spend(spark, odd_dir, attributed))


def test_attribution_keeps_a_latest_paid_visit_and_a_later_lead(spark, odd_dir):
    visits, leads = defaultdict(list), defaultdict(list)
    for v in jobs.scan_sessions(spark, odd_dir).collect():
        if v.medium is not None and v.medium != "organic":
            visits[v.visitor_id].append(tuple(v)[1:])
    for lead in jobs.scan_leads(spark, odd_dir).collect():
        leads[lead.visitor_id].append(lead)
    rows = jobs.last_paid_click(spark, odd_dir).collect()
    assert sorted(r.visitor_id for r in rows) == sorted(visits)
    for row in rows:
        own = visits[row.visitor_id]
        dates = [v[0] for v in own]
        assert row.visit_date == (None if None in dates else max(dates))
        assert (row.visit_date, *(row[c] for c in CHANNEL)) in own
        later = [x for x in leads[row.visitor_id] if row.visit_date and x.created_at >= row.visit_date]
        picked = (row.lead_id, row.created_at, row.amount, row.status_id)
        assert picked in [(x.lead_id, x.created_at, x.amount, x.status_id) for x in later] or (
            not later and picked == (None, None, None, None)
        )


def test_cell_metrics(spark, odd_dir):
    joined = with_spend(spark, odd_dir, jobs.last_paid_click(spark, odd_dir).collect())
    expected = [
        (key[0], len(members), *key[1:], leads_of(members), purchases_of(members), revenue_of(members))
        for key, members in grouped(joined, cell).items()
    ]
    same_rows([tuple(r) for r in jobs.cell_metrics(spark, odd_dir).collect()], expected)


def test_unit_economics_and_its_order(spark, odd_dir, platform_rows):
    totals = defaultdict(lambda: [0] * 5)
    for key, members in grouped(platform_rows, lambda r, c: cell(r, c or 0)).items():
        values = (
            len({r.visitor_id for r, _ in members}),
            leads_of(members),
            purchases_of(members),
            key[-1],
            revenue_of(members) or 0,
        )
        totals[key[1:4]] = [a + b for a, b in zip(totals[key[1:4]], values, strict=True)]
    rows = jobs.unit_economics(spark, odd_dir).collect()
    sums = ("visitors_sum", "leads_sum", "purchases_sum", "total_cost_sum", "revenue_sum")
    same_rows(
        [(*(r[c] for c in CHANNEL), *(r[s] for s in sums)) for r in rows],
        [(*channel, *values) for channel, values in totals.items()],
    )
    for r in rows:
        cost, places = r.total_cost_sum, -Decimal(str(r.roi)).as_tuple().exponent
        roi = rounded((r.revenue_sum - cost) * 100, cost, places) or 0
        assert Decimal(str(r.roi)) == roi
    assert [r.roi for r in rows] == sorted((r.roi for r in rows), reverse=True)


def test_source_profit(spark, odd_dir, platform_rows):
    expected = []
    for source, members in grouped(platform_rows, lambda r, c: r.utm_source).items():
        costs = [c for _, c in members if c is not None]
        cost, revenue = sum(costs) if costs else None, revenue_of(members)
        profit = 0 if cost is None or revenue is None else revenue - cost
        expected.append((source, cost or 0, revenue or 0, profit))
    rows = jobs.source_profit(spark, odd_dir).collect()
    same_rows([(r.utm_source, r.total_cost, r.revenue, r.profit) for r in rows], expected)


def test_daily_last_click_performance_and_its_order(spark, odd_dir):
    attributed = [(r, None) for r in jobs.last_click(spark, odd_dir).collect()]
    expected = [
        (*key, len(members), leads_of(members), purchases_of(members), revenue_of(members) or 0)
        for key, members in grouped(
            attributed, lambda r, _: (r.visit_date, *(r[c] for c in CHANNEL))
        ).items()
    ]
    rows = jobs.daily_last_click_performance(spark, odd_dir).collect()
    measures = ("visitors_count", "leads_count", "purchases_count", "revenue")
    same_rows(
        [(r.visit_date, *(r[c] for c in CHANNEL), *(r[m] for m in measures)) for r in rows], expected
    )
    assert [r.revenue for r in rows] == sorted((r.revenue for r in rows), reverse=True)


def test_performance_by_format_and_its_order(spark, odd_dir):
    formats = defaultdict(list)
    pairs = jobs.scan_sessions(spark, odd_dir).join(
        jobs.scan_leads(spark, odd_dir).where("status_id IS NOT NULL"), "visitor_id"
    )
    for r in pairs.collect():
        if r.visit_date and r.visit_date <= r.created_at:
            formats[(day(r.visit_date), r.source, r.medium, r.campaign, r.learning_format)].append((r, None))
    rows = jobs.performance_by_format(spark, odd_dir).collect()
    measures = ("visitors_count", "leads_count", "purchases_count", "revenue")
    same_rows(
        [(r.visit_date, *(r[c] for c in CHANNEL), r.learning_format, *(r[m] for m in measures)) for r in rows],
        [(*k, len(m), leads_of(m), purchases_of(m), revenue_of(m) or 0) for k, m in formats.items()],
    )
    assert [r.revenue for r in rows] == sorted((r.revenue for r in rows), reverse=True)


def pairs_of(spark, folder, ordered=True):
    """Every visit row with each lead of its visitor (not before it, if ordered), or with None."""
    leads = defaultdict(list)
    for lead in jobs.scan_leads(spark, folder).collect():
        leads[lead.visitor_id].append(lead)
    for v in jobs.scan_sessions(spark, folder).collect():
        own = leads[v.visitor_id] if v.visitor_id is not None else []
        if ordered:
            own = [x for x in own if v.visit_date and x.created_at >= v.visit_date]
        for lead in own or [None]:
            yield v, lead


def test_touchpoints(spark, odd_dir):
    expected = [
        (*v, *((x.lead_id, *x[2:]) if x else [None] * 6)) for v, x in pairs_of(spark, odd_dir)
    ]
    same_rows([tuple(r) for r in jobs.touchpoints_job(spark, odd_dir).collect()], expected)


@pytest.mark.parametrize(
    ("job", "competes"),
    [
        ("last_paid_click_in_sources", lambda v: v.medium not in (None, "organic") and v.source in ("vk", "yandex")),
        ("last_click", lambda v: True),
    ],
)
def test_other_attribution_rules(spark, odd_dir, job, competes):
    visits = defaultdict(list)
    for v in jobs.scan_sessions(spark, odd_dir).collect():
        if competes(v):
            visits[v.visitor_id].append(v)
    as_shown = day if job == "last_click" else (lambda moment: moment)
    leads = {x.lead_id: x for x in jobs.scan_leads(spark, odd_dir).collect()}
    rows = getattr(jobs, job)(spark, odd_dir).collect()
    assert sorted(r.visitor_id for r in rows) == sorted(visits)
    for r in rows:
        dates = [v.visit_date for v in visits[r.visitor_id]]
        latest = None if None in dates else max(dates)
        assert r.visit_date == as_shown(latest)
        assert (latest, *(r[c] for c in CHANNEL)) in [tuple(v)[1:] for v in visits[r.visitor_id]]
        later = {i for i, x in leads.items() if x.visitor_id == r.visitor_id and latest and x.created_at >= latest}
        assert r.lead_id in later or (r.lead_id is None and not later)


def test_sources_after_the_last_click(spark, odd_dir):
    credited = jobs.last_paid_click(spark, odd_dir).collect()
    rows = jobs.last_paid_click_then_sources(spark, odd_dir).collect()
    same_rows([tuple(r) for r in rows], [tuple(r) for r in credited if r.utm_source in ("vk", "yandex")])


def test_visitor_reports_take_the_first_rows(spark, odd_dir):
    credited = jobs.last_paid_click(spark, odd_dir).collect()

    def last(value):
        return (value is None, value)

    def by_time(r):
        return [last(v) for v in (r.visit_date, *(r[c] for c in CHANNEL))]

    def by_amount(r):
        return last(None if r.amount is None else -r.amount)

    rows = jobs.attributed_visitors(spark, odd_dir).collect()
    assert [by_time(r) for r in rows] == sorted(map(by_time, credited))[:10]
    rows = jobs.attributed_visitors_by_amount(spark, odd_dir).collect()
    assert [by_amount(r) for r in rows] == sorted(map(by_amount, credited))[:10]


def test_visitors_with_their_spend_and_spend_without_visitors(spark, odd_dir):
    credited = jobs.last_paid_click(spark, odd_dir).collect()
    expected = [(r.visitor_id, day(r.visit_date), *r[2:], cost) for r, cost in with_spend(spark, odd_dir, credited)]
    same_rows([tuple(r) for r in jobs.attributed_spend_rows(spark, odd_dir).collect()], expected)
    reached = {(day(r.visit_date), *(r[c] for c in CHANNEL)) for r in credited}
    left = [r for r in jobs.daily_ad_spend(spark, odd_dir).collect() if None in r[:4] or tuple(r[:4]) not in reached]
    same_rows([tuple(r) for r in jobs.unattributed_spend(spark, odd_dir).collect()], [tuple(r) for r in left])


def test_conversion_funnel(spark, odd_dir):
    pairs = list(pairs_of(spark, odd_dir, ordered=False))
    visitors = len({v.visitor_id for v, _ in pairs if v.visitor_id is not None})
    leads = len({x.lead_id for _, x in pairs if x})
    bought = sum(x is not None and x.status_id == 142 for _, x in pairs)
    row = jobs.conversion_funnel(spark, odd_dir).first()
    assert tuple(row)[:3] == (visitors, leads, bought)
    rates = (rounded(leads * 100, visitors, 2), rounded(bought * 100, leads, 2))
    assert tuple(row)[3:] == tuple(map(float, rates))


def test_traffic_summary(spark, odd_dir):
    visits = [v for v in jobs.scan_sessions(spark, odd_dir).collect() if v.visitor_id is not None]
    days = len({day(v.visit_date) for v in visits})
    expected = (len(visits), rounded(len(visits), 5, 0), rounded(len(visits), days, 0))
    assert tuple(jobs.traffic_summary(spark, odd_dir).first()) == expected
