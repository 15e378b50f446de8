"""Hot keys cut into pieces give the same answers as unsplit joins and windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickcredit.operators import pairs, ranking
from clickcredit.operators.attribution import last_paid_click
from clickcredit.operators.cells import attributed_spend_rows
from clickcredit.operators.skew import hot_keys
from clickcredit.plans import reference_sql
from clickcredit.plans.reports import lead_lag_percentile
from clickcredit.sources import MarketingTables
from clickcredit.sources.schemas import AD_SPEND, LEADS, SESSIONS
from tests.differential import compare


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_salted_touchpoints_match_unsalted(spark, odd_dir):
    t = MarketingTables.load(spark, odd_dir)
    # every visitor with 20 or more visits is cut into pieces
    salted = pairs.touchpoints(t.sessions, t.leads, hot_key_rows=20)
    assert rows(salted) == rows(pairs.touchpoints(t.sessions, t.leads, hot_key_rows=10**9))


def test_salted_pairs_without_time_match_reference(spark, odd_dir):
    t = MarketingTables.load(spark, odd_dir)
    df = pairs.session_lead_pairs(t.sessions, t.leads, hot_key_rows=1)
    assert compare(df, odd_dir, reference_sql("session_lead_pairs")) == []


def test_hot_key_numbering_matches_reference(spark, odd_dir):
    t = MarketingTables.load(spark, odd_dir)
    # visitors with 30 or more paid visits are numbered in pieces of 7 visits
    df = ranking.session_recency_rank(t.sessions, hot_key_rows=30, rows_per_slice=7)
    assert compare(df, odd_dir, reference_sql("session_recency_rank")) == []


def test_bot_visitor_spread_over_pieces(spark):
    # A made-up bot with 5,000 visits and two ordinary visitors.
    base = dt.datetime(2024, 9, 2)
    visits = [("bot", base + dt.timedelta(minutes=i), "yandex", "cpc", f"c{i % 3}") for i in range(5000)]
    visits += [("u1", base, "vk", "cpc", "c1"), ("u1", base, "vk", "cpc", "c1"), ("u2", None, "vk", "cpc", "c2")]
    leads = [
        ("1", "bot", base + dt.timedelta(minutes=4000), 10, None, 142, "group"),
        ("2", "u1", base, 5, None, 143, None),
    ]
    sessions = spark.createDataFrame(visits, SESSIONS)
    lead_df = spark.createDataFrame(leads, LEADS)

    ranked = ranking.session_recency_rank(sessions, hot_key_rows=1000, rows_per_slice=300)
    bot = ranked.filter(F.col("visitor_id") == "bot").orderBy(F.col("rang"))
    got = [r.visit_date for r in bot.collect()]
    assert got == sorted((v[1] for v in visits if v[0] == "bot"), reverse=True)
    assert sorted(r.rang for r in ranked.filter(F.col("visitor_id") == "u1").collect()) == [1, 2]

    salted = pairs.touchpoints(sessions, lead_df, hot_key_rows=1000)
    plain = pairs.touchpoints(sessions, lead_df, hot_key_rows=10**9)
    assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    assert salted.filter(F.col("lead_id") == "1").count() == 4001


def test_hot_visitor_is_joined_in_several_tasks(spark):
    # A made-up bot with 4,000 visits; broadcasts and partition merging are off
    # so the join's shuffle partitions are visible.
    base = dt.datetime(2024, 9, 2)
    visits = [("bot", base + dt.timedelta(minutes=i), "yandex", "cpc", "c1") for i in range(4000)]
    sessions = spark.createDataFrame(visits, SESSIONS).repartition(8)
    leads = spark.createDataFrame([("1", "bot", base + dt.timedelta(days=9), 10, None, 142, None)], LEADS)
    off = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k) for k in off}
    try:
        for k, v in off.items():
            spark.conf.set(k, v)
        salted = pairs.touchpoints(sessions, leads, hot_key_rows=1000)
        tasks = salted.select(F.spark_partition_id().alias("p")).distinct().count()
        plain = pairs.touchpoints(sessions, leads, hot_key_rows=10**9)
        plain_tasks = plain.select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert plain_tasks == 1
    assert tasks > 1
    assert salted.count() == plain.count() == 4000


def test_pieces_grow_with_the_rows_of_a_visitor(spark):
    # Two made-up bots, one with ten times the visits of the other.
    rows = [("small",)] * 1000 + [("large",)] * 10_000 + [("person",)]
    pieces = dict(map(tuple, hot_keys(spark.createDataFrame(rows, "k string"), ["k"], 500).collect()))
    assert pieces == {"small": 4, "large": 40}


def test_percentile_share_is_not_rounded(spark):
    # One made-up visitor with 10,000 leads, one more day after the visit every 1,000 leads, the last 10 late.
    start = dt.datetime(2024, 9, 2)
    sessions = spark.createDataFrame([("v", start, "vk", "cpc", "c")], SESSIONS)
    days = [min(k // 1000, 9) + 90 * (k >= 9990) + 100 * (k >= 9996) for k in range(10_000)]
    leads = [(str(k), "v", start + dt.timedelta(days=d), 1, None, 142, None) for k, d in enumerate(days)]
    frame = spark.createDataFrame(leads, LEADS)
    assert lead_lag_percentile(sessions, frame, share=0.9995).first().days_to_lead == 99
    assert lead_lag_percentile(sessions, frame, share=0.9999).first().days_to_lead == 199


def test_visits_of_one_instant_are_numbered_in_several_tasks(spark):
    # A made-up bot with 900 of its 1,000 visits in one instant and 50 without a time.
    at = dt.datetime(2024, 9, 2, 12)
    visits = [("bot", at, "vk", "cpc", "c")] * 900 + [("bot", None, "vk", "cpc", "c")] * 50
    visits += [("bot", at + dt.timedelta(milliseconds=i), "vk", "cpc", "c") for i in range(1, 51)]
    sessions = spark.createDataFrame(visits, SESSIONS)
    off = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(off)
    try:
        spark.conf.set(off, "false")
        ranked = ranking.session_recency_rank(sessions, hot_key_rows=500, rows_per_slice=100)
        got = ranked.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(off, before)
    assert sorted(r.rang for r in got) == list(range(1, 1001))
    by_rank = [r.visit_date for r in sorted(got, key=lambda r: r.rang)]
    dated = sorted((v[1] for v in visits if v[1]), reverse=True)
    assert by_rank == [None] * 50 + dated
    assert len({r.task for r in got if r.visit_date == at}) > 2


def test_a_popular_campaign_day_is_joined_in_several_tasks(spark):
    # Half of 2,000 made-up visitors came on one campaign day.
    day = dt.datetime(2024, 9, 2, 12)
    visitors = [(f"v{i}", day, "vk", "cpc", "hot" if i % 2 else f"c{i}") for i in range(2000)]
    sessions = spark.createDataFrame(visitors, SESSIONS)
    credited = last_paid_click(sessions, spark.createDataFrame([], LEADS))
    feed = spark.createDataFrame([(day, "vk", "cpc", "hot", 5), (day, "vk", "cpc", "c0", 7)], AD_SPEND)
    off = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k) for k in off}
    try:
        for k, v in off.items():
            spark.conf.set(k, v)
        joined = attributed_spend_rows(credited, feed, hot_cell_rows=200)
        got = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert len(got) == 2000
    assert {(r.utm_campaign == "hot", r.daily_spent) for r in got} == {(True, 5), (False, 7), (False, None)}
    assert len({r.task for r in got if r.utm_campaign == "hot"}) > 2
