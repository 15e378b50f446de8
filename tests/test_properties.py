"""Properties on generated tables with ties, nulls, repeats and case variants.

The generated rows are made up for the tests: a few visitors, channels and
instants, so that visits share instants, leads share creation times, and
cells appear in both spend feeds.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickcredit.plans import jobs, reference_sql
from clickcredit.sources.schemas import AD_SPEND, LEADS, SESSIONS
from tests.differential import compare

BASE = dt.datetime(2024, 9, 2)
VISITORS = st.sampled_from(["a", "b", "c", "d"])
MAYBE_VISITOR = st.one_of(st.none(), VISITORS)
INSTANT = st.one_of(st.none(), st.integers(0, 5).map(lambda h: BASE + dt.timedelta(hours=12 * h)))
SOURCE = st.sampled_from(["vk", "yandex", "VK", "google"])
MEDIUM = st.one_of(st.none(), st.sampled_from(["cpc", "organic", "Organic", "social"]))
CAMPAIGN = st.one_of(st.none(), st.sampled_from(["c1", "c2"]))

session_row = st.tuples(VISITORS, INSTANT, SOURCE, MEDIUM, CAMPAIGN)
lead_row = st.tuples(
    MAYBE_VISITOR,
    st.integers(0, 6).map(lambda h: BASE + dt.timedelta(hours=12 * h)),
    st.one_of(st.none(), st.integers(0, 5).map(lambda k: k * 100)),
    st.one_of(st.none(), st.sampled_from([142, 143, 41880001])),
    st.one_of(st.none(), st.sampled_from(["group", "solo"])),
)
spend_row = st.tuples(
    st.integers(0, 2).map(lambda d: BASE + dt.timedelta(days=d)),
    st.sampled_from(["vk", "yandex"]),
    st.just("cpc"),
    CAMPAIGN,
    st.one_of(st.none(), st.integers(0, 3).map(lambda k: k * 50)),
)

QUERIES = ["days_to_lead", "lead_lag_percentile", "session_recency_rank", "first_touch_channel"]


def _write(spark, folder, sessions, leads, vk, ya):
    with_ids = [(f"{i:08d}", *row[:2], row[2], None, row[3], row[4]) for i, row in enumerate(leads)]
    tables = {
        "sessions": spark.createDataFrame(sessions + sessions[:2], SESSIONS),
        "leads": spark.createDataFrame(with_ids, LEADS),
        "vk_ads": spark.createDataFrame(vk + vk[:1], AD_SPEND),
        "ya_ads": spark.createDataFrame(ya + vk[:1], AD_SPEND),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(session_row, min_size=1, max_size=25),
    st.lists(lead_row, max_size=10),
    st.lists(spend_row, max_size=6),
    st.lists(spend_row, max_size=6),
)
def test_generated_tables_match_reference_sql(spark, sessions, leads, vk, ya):
    folder = tempfile.mkdtemp(prefix="clickcredit-props-")
    _write(spark, folder, sessions, leads, vk, ya)
    for name in QUERIES:
        assert compare(getattr(jobs, name)(spark, folder), folder, reference_sql(name)) == [], name

    attributed = jobs.last_paid_click(spark, folder).collect()
    ids = [r.visitor_id for r in attributed]
    assert len(ids) == len(set(ids))
    assert all(r.created_at is None or r.created_at >= r.visit_date for r in attributed)
    paid_visitors = {s[0] for s in sessions if s[3] is not None and s[3] != "organic"}
    assert set(ids) == paid_visitors


def test_session_time_zone_does_not_move_visits(spark, odd_dir):
    before = {tuple(r) for r in jobs.cell_metrics(spark, odd_dir).collect()}
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = {tuple(r) for r in jobs.cell_metrics(spark, odd_dir).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_partition_count_does_not_change_results(spark, odd_dir):
    before = sorted(map(tuple, jobs.unit_economics(spark, odd_dir).collect()), key=str)
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = sorted(map(tuple, jobs.unit_economics(spark, odd_dir).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert before == after
