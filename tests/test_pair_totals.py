"""Sums over pairs of visits and later leads: one shuffle of the visits, hot visitors spread."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re
from collections import Counter

import pytest

from clickcredit.operators.attribution import CHANNEL
from clickcredit.operators.pairs import pair_totals_by_day
from clickcredit.plans import jobs

SESSIONS = "visitor_id string, visit_date timestamp_ntz, source string, medium string, campaign string"
LEADS = (
    "lead_id string, visitor_id string, created_at timestamp_ntz, amount long, "
    "closing_reason string, status_id int, learning_format string"
)
START = dt.datetime(2024, 9, 2)


def shuffles_of_visits(spark, report):
    """Shuffles of a plan without broadcasts that carry visitors with their channel."""
    plain = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    saved = {name: spark.conf.get(name) for name in plain}
    text = io.StringIO()
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        with contextlib.redirect_stdout(text):
            report().explain("formatted")
    finally:
        for name, value in saved.items():
            spark.conf.set(name, value)
    inputs = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", text.getvalue(), re.M)
    return sum("visitor_id#" in columns and "utm_source#" in columns for columns in inputs)


@pytest.mark.parametrize("name", ["performance_by_format", "lead_lag_percentile"])
def test_visits_are_shuffled_once_and_those_beside_a_lead_once_more(spark, smallest_dir, name):
    assert shuffles_of_visits(spark, lambda: getattr(jobs, name)(spark, smallest_dir)) == 2


def test_visits_meet_the_days_with_leads_without_being_sorted(spark):
    visits = spark.createDataFrame([("v1", START, "vk", "cpc", "a")], SESSIONS)
    leads = spark.createDataFrame([("1", "v1", START, 5, None, 142, "group")], LEADS)
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        pair_totals_by_day(visits, leads, CHANNEL).explain()
    assert re.search(r"ShuffledHashJoin \[visitor_id#\d+, _salt#\d+\]", text.getvalue())


def test_spreading_a_hot_visitor_changes_no_sum(spark):
    # A made-up bot with most visits, its leads, and a few people.
    visits = [("bot", START + dt.timedelta(hours=5 * k), "vk", "cpc", "ab"[k % 2]) for k in range(200)]
    visits += [(f"v{k % 7}", START + dt.timedelta(hours=9 * k), "yandex", "cpc", None) for k in range(30)]
    visits += [(None, START, "vk", "cpc", "a"), ("bot", None, "vk", "cpc", "a")]
    leads = [
        (str(k), ("bot", "v1", None)[k % 3], START + dt.timedelta(hours=31 * k), k, None, 142, "group")
        for k in range(40)
    ]
    expected = Counter()
    for visitor, at, *channel in visits:
        for _, by, created, amount, *_ in leads:
            if visitor and at and visitor == by and at <= created:
                key = (at.date(), created.date(), *channel)
                expected[key, "pairs"] += 1
                expected[key, "revenue"] += amount
    frames = spark.createDataFrame(visits, SESSIONS), spark.createDataFrame(leads, LEADS)
    leads_counted = []
    for hot_rows in (2_000_000, 20):
        found, total = Counter(), 0
        for row in pair_totals_by_day(*frames, CHANNEL, hot_key_rows=hot_rows).collect():
            key = (row.visit_day, row.lead_day, *(row[c] for c in CHANNEL))
            found[key, "pairs"] += row.pairs
            found[key, "revenue"] += row.revenue
            total += row.leads
        assert found == expected
        leads_counted.append(total)
    assert leads_counted[0] == leads_counted[1]
