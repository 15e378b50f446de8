"""Conversion paths, lead audit, settling, return gap and cleaning against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from clickcredit.operators.cleaning import clean_visits
from clickcredit.operators.conversion_paths import channel_changes, conversion_paths
from clickcredit.plans import jobs
from clickcredit.plans.channel_decisions import platform_return_gap
from clickcredit.plans.lead_credit import lead_credit_audit, leads_with_outcome
from clickcredit.plans.report_settling import report_settling
from clickcredit.sources.tables import scan_leads, scan_sessions
from tests.fixture_tables import fixture_frames, ts


@pytest.fixture(scope="module")
def visits(spark, odd_dir):
    by_visitor = defaultdict(list)
    for r in scan_sessions(spark, odd_dir).collect():
        by_visitor[r.visitor_id].append(r)
    return by_visitor


@pytest.fixture(scope="module")
def leads(spark, odd_dir):
    return scan_leads(spark, odd_dir).collect()


def is_paid(visit):
    return visit.medium not in (None, "organic")


def rows_of(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_paths_row_by_row(spark, odd_dir, visits, leads):
    expected = defaultdict(lambda: [0, 0, 0])
    for lead in leads:
        clicks = sorted(
            (v.visit_date, v.source.encode(), v.medium.encode())
            for v in visits.get(lead.visitor_id, [])
            if is_paid(v) and v.visit_date and v.visit_date <= lead.created_at
        )
        steps = [f"{source.decode()}/{medium.decode()}" for _, source, medium in clicks]
        steps = [s for k, s in enumerate(steps) if k == 0 or s != steps[k - 1]]
        if steps:
            row = expected[" > ".join(steps)]
            row[0] += 1
            row[1] += lead.status_id == 142
            row[2] += lead.amount or 0
    found = jobs.conversion_paths(spark, odd_dir)
    assert rows_of(found) == {(path, *row) for path, row in expected.items()}


def test_paths_by_hand(spark):
    # Made-up visitor with visits of one instant, a repeat and a visit after the leads.
    sessions = [
        ("v", ts(1, 9), "yandex", "cpc", "a"),
        ("v", ts(1, 9), "vk", "cpc", "b"),
        ("v", ts(1, 9), "vk", "cpc", "c"),
        ("v", ts(2, 9), "yandex", "cpc", None),
        ("v", ts(2, 10), "google", "organic", None),
        ("v", ts(3, 9), "vk", "cpc", None),
        ("v", ts(8, 9), "vk", "cpm", None),
    ]
    leads = [
        ("1", "v", ts(1, 9), 5, None, 142, None),
        ("2", "v", ts(2, 12), None, None, 143, None),
        ("3", "v", ts(3, 9), None, None, None, None),
        ("4", "v", ts(1, 8), 9, None, 142, None),
        ("5", None, ts(4, 8), 9, None, 142, None),
    ]
    for copies in (sessions, sessions * 2):
        t = fixture_frames(spark, copies, leads, [], [])
        changes = channel_changes(t["sessions"], t["leads"])
        assert rows_of(conversion_paths(changes, t["leads"])) == {
            ("vk/cpc > yandex/cpc", 2, 1, 5),
            ("vk/cpc > yandex/cpc > vk/cpc", 1, 0, 0),
        }


def test_audit_row_by_row(spark, odd_dir, visits, leads, tmp_path):
    last = {}
    for visitor, own in visits.items():
        clicks = [v.visit_date for v in own if is_paid(v)]
        last[visitor] = None in clicks or max(clicks, default=None)
    after = Counter(
        r.visitor_id for r in leads
        if last.get(r.visitor_id) not in (None, True) and r.created_at >= last[r.visitor_id]
    )

    def outcome(lead):
        if lead.visitor_id is None:
            return "no visitor"
        if lead.visitor_id not in visits:
            return "never visited"
        click = last[lead.visitor_id]
        if click is None or click is True:
            return "undated click" if click else "no paid visit"
        if lead.created_at < click:
            return "before last click"
        return "one of several" if after[lead.visitor_id] > 1 else "credited"

    groups = defaultdict(list)
    for lead in leads:
        groups[outcome(lead)].append(lead)
    out = str(tmp_path / "outcomes")
    found = rows_of(jobs.lead_credit_audit(spark, odd_dir, out))
    assert found == {
        (
            name,
            len(own),
            len({r.visitor_id for r in own} - {None}),
            sum(r.status_id == 142 for r in own),
            sum(r.amount or 0 for r in own),
        )
        for name, own in groups.items()
    }
    assert spark.read.parquet(out).count() == len(leads)
    counts = {row[0]: row for row in found}
    shown = jobs.last_paid_click(spark, odd_dir).where("lead_id IS NOT NULL").count()
    assert shown == counts["credited"][1] + counts.get("one of several", (0, 0, 0))[2]


def test_every_outcome(spark):
    # Made-up leads, one or two for each outcome.
    sessions = [
        ("organic", ts(1, 9), "google", "organic", None),
        ("organic", ts(1, 9), "direct", None, None),
        ("undated", None, "vk", "cpc", None),
        ("undated", ts(1, 9), "vk", "cpc", None),
        ("late", ts(5, 9), "vk", "cpc", None),
        ("two", ts(1, 9), "vk", "cpc", None),
    ]
    visitors = [None, "nobody", "organic", "undated", "late", "late", "two", "two"]
    days = [2, 2, 2, 2, 2, 5, 2, 3]
    leads = [
        (str(k), visitor, ts(day, 9), None, None, 142, None)
        for k, (visitor, day) in enumerate(zip(visitors, days))
    ]
    t = fixture_frames(spark, sessions, leads, [], [])
    judged = leads_with_outcome(t["sessions"], t["leads"])
    assert [r.outcome for r in judged.orderBy("lead_id").collect()] == [
        "no visitor", "never visited", "no paid visit", "undated click",
        "before last click", "credited", "one of several", "one of several",
    ]
    assert lead_credit_audit(judged).where("revenue = 0").count() == 7


def settled(visits, leads, days):
    """The report of every observed day, computed anew for each day it is looked at."""
    own_leads = defaultdict(list)
    for lead in leads:
        own_leads[lead.visitor_id].append(lead.created_at)
    newest = max(v.visit_date for own in visits.values() for v in own if v.visit_date).date()
    counts = defaultdict(lambda: [0, 0])
    for visitor, own in visits.items():
        clicks = {(v.visit_date, v.source, v.medium) for v in own if is_paid(v) and v.visit_date}
        for day in {c[0].date() for c in clicks if c[0].date() <= newest - timedelta(days)}:
            for later in range(days + 1):
                seen = day + timedelta(later)
                known = [c for c in clicks if c[0].date() <= seen]
                latest = max(c[0] for c in known)
                if latest.date() == day:
                    _, source, medium = min(c for c in known if c[0] == latest)
                    row = counts[source, medium, later]
                    row[0] += 1
                    row[1] += any(at >= latest and at.date() <= seen for at in own_leads[visitor])
    channels = {key[:2] for key in counts}
    return {(*c, later, *counts[*c, later]) for c in channels for later in range(days + 1)}


def test_settling_row_by_row(spark, odd_dir, visits, leads):
    assert rows_of(jobs.report_settling(spark, odd_dir)) == settled(visits, leads, 28)


def test_settling_by_hand(spark):
    # Made-up: v is on day 1 until it clicks again on day 3; its lead comes on day 2.
    sessions = [
        ("v", ts(1, 9), "vk", "cpm", None),
        ("v", ts(1, 9), "vk", "cpc", None),
        ("v", ts(3, 9), "yandex", "cpc", None),
        ("w", ts(4, 9), "google", "organic", None),
    ]
    leads = [("1", "v", ts(1, 8), 5, None, 142, None), ("2", "v", ts(2, 8), 5, None, 142, None)]
    t = fixture_frames(spark, sessions, leads, [], [])
    assert rows_of(report_settling(t["sessions"], t["leads"], days=3)) == {
        ("vk", "cpc", 0, 1, 0), ("vk", "cpc", 1, 1, 1), ("vk", "cpc", 2, 0, 0), ("vk", "cpc", 3, 0, 0)
    }


def test_return_gap(spark, odd_dir):
    t = fixture_frames(spark)
    found = {r.step: tuple(r)[1:] for r in
             platform_return_gap(t["sessions"], t["leads"], t["vk_ads"], t["ya_ads"]).collect()}
    # vk: c, d and f for 1149; leads L4 (500) and L6 (200), both bought.
    # yandex: a and b for 300; leads L1 (1000, bought) and L2 (0).
    assert found == {
        "visitors_per_cost": pytest.approx((3 / 1149, 2 / 300, 3 / 1149 / (2 / 300))),
        "leads_per_visitor": pytest.approx((2 / 3, 1.0, 2 / 3)),
        "purchases_per_lead": pytest.approx((1.0, 0.5, 2.0)),
        "revenue_per_purchase": pytest.approx((350.0, 1000.0, 0.35)),
        "revenue_per_cost": pytest.approx((700 / 1149, 1000 / 300, 700 / 1149 / (1000 / 300))),
    }
    none = platform_return_gap(t["sessions"].limit(0), t["leads"], t["vk_ads"].limit(0))
    assert {tuple(r)[1:] for r in none.collect()} == {(None, None, None)}
    rows = {r.step: r for r in jobs.platform_return_gap(spark, odd_dir).collect()}
    whole = rows.pop("revenue_per_cost")
    for column in ("vk", "yandex", "gap_factor"):
        product = 1.0
        for row in rows.values():
            product *= row[column]
        assert product == pytest.approx(whole[column])


def test_cleaning(spark, odd_dir, visits, tmp_path):
    def clean(label):
        return (label or "").strip(" \t\n\r\u00a0").lower() or None

    out = str(tmp_path / "clean")
    found = jobs.clean_marketing_tables(spark, odd_dir, out)
    every = [v for own in visits.values() for v in own]
    assert rows_of(found) == {(*v[:2], *map(clean, v[2:])) for v in every if v.visit_date}
    undated = spark.read.parquet(f"{out}/undated_sessions.parquet").collect()
    assert Counter(undated) == Counter(v for v in every if not v.visit_date)
    for name, feed in (("vk_ads", jobs.scan_vk_ads), ("ya_ads", jobs.scan_ya_ads)):
        lines = Counter((r[0], *map(clean, r[1:4]), r[4]) for r in feed(spark, odd_dir).collect())
        assert Counter(map(tuple, spark.read.parquet(f"{out}/{name}.parquet").collect())) == lines
    again = jobs.clean_marketing_tables(spark, out, str(tmp_path / "again"))
    assert rows_of(again) == rows_of(found)


def test_cleaning_of_spellings(spark):
    labels = ["VK", "\u00a0 vk \u00a0", " vk\t", "\u00a0vK\r\n", "v k", "ЯНДЕКС ", " \u00a0"]
    t = fixture_frames(spark, [("v", ts(1, 9), "x", label, None) for label in labels], [], [], [])
    assert {r.medium for r in clean_visits(t["sessions"]).collect()} == {"vk", "v k", "яндекс", None}
    assert clean_visits(t["sessions"]).count() == 4
