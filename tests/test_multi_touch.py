"""Linear credit against hand-worked values and a brute-force count in Python."""

from __future__ import annotations

import decimal
import os
from collections import defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from clickcredit.operators import multi_touch
from clickcredit.plans import jobs
from tests.fixture_tables import ts, write_fixture


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    return write_fixture(spark, str(tmp_path_factory.mktemp("linear")))


def test_hand_worked(spark, tables):
    got = [tuple(r) for r in jobs.linear_attribution(spark, tables).collect()]
    D = decimal.Decimal
    assert got == [
        ("yandex", "cpc", "c2", 3, D("2.500000"), D("1.500000"), D("1200.00")),
        ("vk", "cpc", "c1", 2, D("1.500000"), D("1.500000"), D("1000.00")),
        ("vk", "cpc", None, 1, D("1.000000"), D("1.000000"), D("200.00")),
    ]


def brute_force(tables_dir: str, half_life: float | None = None) -> dict:
    """Per channel: touches and credits, pairing every paid visit with every later lead.

    Linear credit (``half_life`` None) is exact; time-decay weights are floats.
    """
    visits = pq.read_table(os.path.join(tables_dir, "sessions.parquet")).to_pylist()
    leads = pq.read_table(os.path.join(tables_dir, "leads.parquet")).to_pylist()
    by_visitor = defaultdict(list)
    for v in visits:
        if v["visitor_id"] is None or v["visit_date"] is None:
            continue
        if v["medium"] is None or v["medium"] == "organic":
            continue
        by_visitor[v["visitor_id"]].append(v)
    out = defaultdict(lambda: [0, Fraction(0), Fraction(0), Fraction(0)])
    for lead in leads:
        if lead["visitor_id"] is None:
            continue
        touches = [v for v in by_visitor.get(lead["visitor_id"], []) if v["visit_date"] <= lead["created_at"]]
        if half_life is None:
            weights = [Fraction(1)] * len(touches)
        else:
            days = [(lead["created_at"].date() - v["visit_date"].date()).days for v in touches]
            weights = [Fraction(0.5 ** ((d - min(days)) / half_life)) for d in days]
        for v, w in zip(touches, weights):
            share = w / sum(weights)
            row = out[(v["source"], v["medium"], v["campaign"])]
            row[0] += 1
            row[1] += share
            row[2] += share if lead["status_id"] == 142 else 0
            row[3] += share * (lead["amount"] or 0)
    return dict(out)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_against_brute_force(spark, test_data_dir, folder):
    tables_dir = os.path.join(test_data_dir, folder)
    expected = brute_force(tables_dir)
    got = {
        (r.utm_source, r.utm_medium, r.utm_campaign): r
        for r in jobs.linear_attribution(spark, tables_dir).collect()
    }
    assert set(got) == set(expected)
    for key, (touches, leads, purchases, revenue) in expected.items():
        r = got[key]
        assert r.touches == touches
        assert abs(Fraction(r.leads_credit) - leads) <= Fraction(1, 10**6)
        assert abs(Fraction(r.purchases_credit) - purchases) <= Fraction(1, 10**6)
        assert abs(Fraction(r.revenue_credit) - revenue) <= Fraction(1, 100)


def test_credits_add_up_to_credited_leads(spark, test_data_dir):
    tables_dir = os.path.join(test_data_dir, "sf0.001")
    shares = multi_touch.lead_shares(
        jobs.scan_sessions(spark, tables_dir), jobs.scan_leads(spark, tables_dir)
    )
    per_lead = shares.groupBy("lead_id").sum("share").collect()
    assert per_lead
    # each share is rounded to 18 places, so a lead's shares add up to 1 within that rounding
    assert all(abs(r[1] - 1) <= decimal.Decimal("1e-16") for r in per_lead)


def test_hot_visitor_salting_keeps_results(spark, tables):
    sessions, leads = jobs.scan_sessions(spark, tables), jobs.scan_leads(spark, tables)
    plain = multi_touch.linear_credit(sessions, leads).collect()
    salted = multi_touch.linear_credit(sessions, leads, hot_key_rows=1).collect()
    assert sorted(map(tuple, plain), key=str) == sorted(map(tuple, salted), key=str)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_time_decay_against_brute_force(spark, test_data_dir, folder):
    tables_dir = os.path.join(test_data_dir, folder)
    expected = brute_force(tables_dir, half_life=multi_touch.HALF_LIFE_DAYS)
    got = {
        (r.utm_source, r.utm_medium, r.utm_campaign): r
        for r in jobs.time_decay_attribution(spark, tables_dir).collect()
    }
    assert set(got) == set(expected)
    for key, (touches, leads, purchases, revenue) in expected.items():
        r = got[key]
        assert r.touches == touches
        assert abs(Fraction(r.leads_credit) - leads) <= Fraction(1, 10**5)
        assert abs(Fraction(r.purchases_credit) - purchases) <= Fraction(1, 10**5)
        assert abs(Fraction(r.revenue_credit) - revenue) <= Fraction(1, 10) + revenue / 10**8
    credited = sum(Fraction(r.leads_credit) for r in got.values())
    assert abs(credited - sum(e[1] for e in expected.values())) <= Fraction(len(got), 10**6)


def test_time_decay_halves_per_half_life(spark, tmp_path):
    # made-up visitor with a vk visit a week before a yandex visit, and a lead on the day of the second
    sessions = [("h", ts(1, 9), "vk", "cpc", "c1"), ("h", ts(8, 9), "yandex", "cpc", "c2")]
    leads = [("H1", "h", ts(8, 20), 900, "won", 142, "group")]
    folder = write_fixture(spark, str(tmp_path), sessions=sessions, leads=leads)
    D = decimal.Decimal
    got = [tuple(r) for r in jobs.time_decay_attribution(spark, folder).collect()]
    assert got == [
        ("yandex", "cpc", "c2", 1, D("0.666667"), D("0.666667"), D("600.00")),
        ("vk", "cpc", "c1", 1, D("0.333333"), D("0.333333"), D("300.00")),
    ]
    linear = [tuple(r)[4:] for r in jobs.linear_attribution(spark, folder).collect()]
    assert linear == [(D("0.500000"), D("0.500000"), D("450.00"))] * 2


def position_brute_force(tables_dir: str) -> dict:
    """Per channel: touches and exact position-based credits, from every visit-lead pair."""
    visits = pq.read_table(os.path.join(tables_dir, "sessions.parquet")).to_pylist()
    leads = pq.read_table(os.path.join(tables_dir, "leads.parquet")).to_pylist()
    by_visitor = defaultdict(list)
    for v in visits:
        if v["visitor_id"] is None or v["visit_date"] is None:
            continue
        if v["medium"] is None or v["medium"] == "organic":
            continue
        by_visitor[v["visitor_id"]].append(v)

    def channel(v):
        return (v["source"], v["medium"], v["campaign"])

    def order(v):
        # null before any text, as the aggregation orders it
        return (v["visit_date"], tuple((x is not None, x or "") for x in channel(v)))

    out = defaultdict(lambda: [0, Fraction(0), Fraction(0), Fraction(0)])
    for lead in leads:
        if lead["visitor_id"] is None:
            continue
        touches = [v for v in by_visitor.get(lead["visitor_id"], []) if v["visit_date"] <= lead["created_at"]]
        n = len(touches)
        if n == 0:
            continue
        first, last = channel(min(touches, key=order)), channel(max(touches, key=order))
        credit = defaultdict(Fraction)
        counts = defaultdict(int)
        for v in touches:
            counts[channel(v)] += 1
        for c, k in counts.items():
            if n == 1:
                credit[c] = Fraction(1)
            elif n == 2:
                credit[c] = Fraction(k, 2)
            else:
                ends = (c == first) + (c == last)
                credit[c] = Fraction(4, 10) * ends + Fraction(2, 10) * Fraction(k - ends, n - 2)
        for c, share in credit.items():
            row = out[c]
            row[0] += counts[c]
            row[1] += share
            row[2] += share if lead["status_id"] == 142 else 0
            row[3] += share * (lead["amount"] or 0)
    return dict(out)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_position_based_against_brute_force(spark, test_data_dir, folder):
    tables_dir = os.path.join(test_data_dir, folder)
    expected = position_brute_force(tables_dir)
    got = {
        (r.utm_source, r.utm_medium, r.utm_campaign): r
        for r in jobs.position_based_attribution(spark, tables_dir).collect()
    }
    assert set(got) == set(expected)
    for key, (touches, leads, purchases, revenue) in expected.items():
        r = got[key]
        assert r.touches == touches
        assert abs(Fraction(r.leads_credit) - leads) <= Fraction(1, 10**6)
        assert abs(Fraction(r.purchases_credit) - purchases) <= Fraction(1, 10**6)
        assert abs(Fraction(r.revenue_credit) - revenue) <= Fraction(1, 100)


def test_position_based_hand_worked(spark, tmp_path):
    # made-up journey: vk, yandex, telegram, vk again, then a paid lead
    sessions = [
        ("j", ts(1, 9), "vk", "cpc", "c1"),
        ("j", ts(2, 9), "yandex", "cpc", "c2"),
        ("j", ts(3, 9), "telegram", "social", "c3"),
        ("j", ts(4, 9), "vk", "cpc", "c1"),
    ]
    leads = [("J1", "j", ts(5, 9), 1000, "won", 142, "group")]
    folder = write_fixture(spark, str(tmp_path), sessions=sessions, leads=leads)
    D = decimal.Decimal
    got = [tuple(r) for r in jobs.position_based_attribution(spark, folder).collect()]
    assert got == [
        ("vk", "cpc", "c1", 2, D("0.800000"), D("0.800000"), D("800.00")),
        ("telegram", "social", "c3", 1, D("0.100000"), D("0.100000"), D("100.00")),
        ("yandex", "cpc", "c2", 1, D("0.100000"), D("0.100000"), D("100.00")),
    ]
