"""Every job with an exact answer against its reference SQL run by DuckDB.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from clickcredit import streaming
from clickcredit.plans import jobs, reference_sql, reference_sql_names
from tests.differential import compare

JOB_FOR = {
    "last_paid_click_stream": streaming.last_paid_click_stream,
    "daily_visits_stream": streaming.daily_visits_stream,
}


def job(name):
    return JOB_FOR.get(name) or getattr(jobs, name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_odd_rows(spark, odd_dir, name):
    assert compare(job(name)(spark, odd_dir), odd_dir, reference_sql(name)) == []


@pytest.mark.parametrize("name", reference_sql_names())
def test_smallest_scale(spark, smallest_dir, name):
    assert compare(job(name)(spark, smallest_dir), smallest_dir, reference_sql(name)) == []


def test_top_k_orders(spark, odd_dir):
    rows = jobs.daily_channel_performance(spark, odd_dir).collect()
    keys = [(-(r.revenue if r.revenue is not None else -(10**18)), r.visit_date) for r in rows]
    assert keys == sorted(keys)
    visitors = jobs.attributed_visitors(spark, odd_dir).collect()
    assert [r.visit_date for r in visitors] == sorted(r.visit_date for r in visitors)
    by_amount = jobs.attributed_visitors_by_amount(spark, odd_dir).collect()
    amounts = [r.amount for r in by_amount if r.amount is not None]
    assert amounts == sorted(amounts, reverse=True)
