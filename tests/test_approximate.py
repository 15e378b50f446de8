"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from clickcredit.functions.calendar import to_day
from clickcredit.plans import jobs
from clickcredit.sources import MarketingTables


def test_unique_visitors_within_five_percent(spark, odd_dir):
    approx = jobs.daily_unique_visitors_approx(spark, odd_dir)
    s = MarketingTables.load(spark, odd_dir).sessions
    exact = s.groupBy(
        to_day(F.col("visit_date")).alias("visit_date"),
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
    ).agg(F.count_distinct("visitor_id").alias("exact"))
    keys = ["visit_date", "utm_source", "utm_medium", "utm_campaign"]
    joined = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in keys], "full").collect()
    assert len(joined) == approx.count() == exact.count()
    for r in joined:
        assert abs(r.visitors_estimate - r.exact) <= 0.05 * r.exact


def test_percentile_rank_within_one_percent(spark, odd_dir):
    approx = {(r.utm_source, r.utm_medium): r.days_to_lead for r in jobs.lead_lag_percentile_approx(spark, odd_dir).collect()}
    pairs = jobs.days_to_lead(spark, odd_dir).groupBy("utm_source", "utm_medium").agg(
        F.sort_array(F.collect_list("days")).alias("days")
    )
    seen = set()
    for r in pairs.collect():
        key = (r.utm_source, r.utm_medium)
        seen.add(key)
        values = r.days
        n = len(values)
        target = math.ceil(0.9 * n)
        v = approx[key]
        lo = values.index(v) + 1
        hi = n - values[::-1].index(v)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
    assert all(v is None for k, v in approx.items() if k not in seen)
