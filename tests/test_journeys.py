"""Credit learned from journeys, against removing each channel in turn and by hand."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from clickcredit.operators.journeys import data_driven_credit
from clickcredit.plans import jobs
from clickcredit.sources import MarketingTables
from tests.fixture_tables import fixture_frames, ts


def journeys_of(sessions, leads):
    """(states of the journey, whether it ended in a purchase) for every visitor."""
    visits, bought = defaultdict(list), defaultdict(list)
    for v in sessions:
        if v.visit_date is not None and v.medium not in (None, "organic"):
            visits[v.visitor_id].append((v.visit_date, v.source.encode(), v.medium.encode()))
    for lead in leads:
        if lead.status_id == 142 and lead.visitor_id is not None:
            bought[lead.visitor_id].append(lead.created_at)
    for visitor, own in visits.items():
        own.sort()
        later = [at for at in bought[visitor] if at >= own[0][0]]
        kept = [v for v in own if not later or v[0] <= max(later)]
        yield [(v[1].decode(), v[2].decode()) for v in kept], bool(later)


def chance_to_buy(moves, states, removed=None):
    """Chance of a purchase from the start, by following the chain until nothing changes."""
    index = {s: i for i, s in enumerate(["start", *states])}
    chain, buys = np.zeros((len(index), len(index))), np.zeros(len(index))
    for before, after in moves:
        total = sum(moves[m] for m in out_of[before])
        share = moves[before, after] / total
        if after == "purchase":
            buys[index[before]] += share
        elif after not in ("nothing", removed):
            chain[index[before], index[after]] += share
    return np.linalg.solve(np.eye(len(index)) - chain, buys)[0]


out_of = defaultdict(list)


def expected_credit(sessions, leads):
    moves, purchases = Counter(), 0
    for states, bought in journeys_of(sessions, leads):
        path = ["start", *states, "purchase" if bought else "nothing"]
        moves.update(zip(path, path[1:], strict=False))
        purchases += bought
    out_of.clear()
    for before, after in moves:
        out_of[before].append((before, after))
    states = sorted(s for s in out_of if s != "start")
    whole = chance_to_buy(moves, states)
    effects = {s: 1 - chance_to_buy(moves, states, s) / whole for s in states}
    return {s: (e, purchases * e / sum(effects.values())) for s, e in effects.items()}


def credit(rows):
    return {(r.utm_source, r.utm_medium): (r.removal_effect, r.purchases_credit) for r in rows}


def test_against_removing_each_channel(spark, odd_dir):
    t = MarketingTables.load(spark, odd_dir)
    expected = expected_credit(t.sessions.collect(), t.leads.collect())
    got = credit(jobs.data_driven_attribution(spark, odd_dir).collect())
    assert got.keys() == expected.keys()
    for channel, values in expected.items():
        assert got[channel] == pytest.approx(values, abs=1e-9)


def test_repeated_sessions_change_nothing(spark, odd_dir):
    t = MarketingTables.load(spark, odd_dir)
    once = credit(data_driven_credit(t.sessions, t.leads).collect())
    twice = credit(data_driven_credit(t.sessions.union(t.sessions), t.leads).collect())
    assert once.keys() == twice.keys()
    assert all(once[c] == pytest.approx(twice[c], abs=1e-9) for c in once)


def test_by_hand(spark):
    # Made-up journeys: vk > yandex > purchase, vk > nothing, and one visit after a purchase.
    sessions = [
        ("a", ts(1, 9), "vk", "cpc", None),
        ("a", ts(2, 9), "yandex", "cpc", None),
        ("a", ts(5, 9), "telegram", "social", None),
        ("b", ts(1, 9), "vk", "cpc", None),
        ("c", None, "google", "cpc", None),
    ]
    leads = [("1", "a", ts(2, 9), 10, None, 142, None), ("2", "b", ts(1, 8), 10, None, 142, None)]
    t = fixture_frames(spark, sessions, leads, [], [])
    got = credit(data_driven_credit(t["sessions"], t["leads"]).collect())
    assert got == {("vk", "cpc"): (1.0, 0.5), ("yandex", "cpc"): (1.0, 0.5)}


def test_nobody_buys_and_no_visits(spark):
    t = fixture_frames(spark, [("a", ts(1, 9), "vk", "cpc", None)], [], [], [])
    assert credit(data_driven_credit(t["sessions"], t["leads"]).collect()) == {("vk", "cpc"): (0.0, 0.0)}
    assert data_driven_credit(t["sessions"].limit(0), t["leads"]).collect() == []
