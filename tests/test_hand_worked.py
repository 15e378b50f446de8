"""Every report on the hand-worked tables, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from clickcredit.plans import jobs, reference_sql
from tests.differential import compare
from tests.fixture_tables import VK_ROWS, YA_ROWS, ts, write_fixture


def d(day: int) -> dt.date:
    return dt.date(2024, 1, day)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    return write_fixture(spark, str(tmp_path_factory.mktemp("hand_worked")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_last_paid_click(spark, tables):
    got = {r.visitor_id: (r.utm_source, r.lead_id) for r in jobs.last_paid_click(spark, tables).collect()}
    assert got == {
        "a": ("yandex", "L1"),
        "b": ("yandex", "L2"),
        "c": ("telegram", None),
        "d": ("vk", None),
        "f": ("vk", "L6"),
    }


def test_attributed_visitors_order(spark, tables):
    got = [(r.visitor_id, r.lead_id) for r in jobs.attributed_visitors(spark, tables).collect()]
    assert got == [("d", None), ("a", "L1"), ("b", "L2"), ("c", None), ("f", "L6")]


def test_daily_channel_performance(spark, tables):
    assert rows(jobs.daily_channel_performance(spark, tables)) == [
        (d(2), 2, "yandex", "cpc", "c2", 300, 2, 1, 1000),
        (d(7), 1, "vk", "cpc", None, None, 1, 1, 200),
        (d(1), 1, "vk", "cpc", "c1", 100, 0, 0, None),
        (d(7), 1, "telegram", "social", "c3", None, 0, 0, None),
    ]


def test_traffic_summary_and_lead_count(spark, tables):
    assert rows(jobs.traffic_summary(spark, tables)) == [(9, 2, 2)]
    assert rows(jobs.lead_count(spark, tables)) == [(8,)]


def test_channel_visitors_by_weekday(spark, tables):
    got = {(r.utm_source, r.utm_campaign, r.visitors_count, r.day_week.rstrip(), r.day_week_number)
           for r in jobs.channel_visitors_by_weekday(spark, tables).collect()}
    assert got == {
        ("telegram", "c3", 1, "Sunday", "1"),
        ("vk", None, 1, "Sunday", "1"),
        ("vk", "c1", 1, "Monday", "2"),
        ("yandex", "c2", 2, "Tuesday", "3"),
    }


def test_spend_over_time(spark, tables):
    assert [(r.start_day, r.utm_source, r.total_cost, r.day_week, r.day_week_number)
            for r in jobs.spend_over_time(spark, tables).collect()] == [
        (d(1), "vk", 200, "Monday   ", 1),
        (d(2), "yandex", 600, "Tuesday  ", 2),
        (d(7), "vk", 0, "Sunday   ", 7),
    ]
    assert [r.total_cost for r in jobs.spend_over_time_once(spark, tables).collect()] == [100, 300, 0]


def test_unit_economics(spark, tables):
    assert set(rows(jobs.unit_economics(spark, tables))) == {
        ("vk", "cpc", "c1", 2, 1, 1, 100, 500, 50, 100, 100, 400),
        ("yandex", "cpc", "c2", 2, 2, 1, 300, 1000, 150, 150, 300, 233),
        ("vk", "cpc", None, 1, 1, 1, 0, 200, 0, 0, 0, 0),
    }


def test_lead_lag_percentile(spark, tables):
    assert rows(jobs.lead_lag_percentile(spark, tables))[:2] in (
        [("vk", "cpc", 4), ("yandex", "cpc", 4)],
        [("yandex", "cpc", 4), ("vk", "cpc", 4)],
    )
    assert set(rows(jobs.lead_lag_percentile(spark, tables))) == {
        ("vk", "cpc", 4),
        ("yandex", "cpc", 4),
        ("google", "organic", 2),
        ("vk", None, 1),
        ("telegram", "social", None),
    }


def test_daily_last_click_performance(spark, tables):
    assert set(rows(jobs.daily_last_click_performance(spark, tables))) == {
        (d(3), "google", "organic", None, 1, 1, 1, 1000),
        (d(7), "vk", "cpc", None, 1, 1, 1, 200),
        (d(1), "vk", "cpc", "c1", 1, 0, 0, 0),
        (d(2), "yandex", "cpc", "c2", 1, 1, 0, 0),
        (d(4), "vk", None, "c1", 1, 1, 0, 0),
        (d(7), "telegram", "social", "c3", 1, 0, 0, 0),
    }


def test_source_profit(spark, tables):
    assert set(rows(jobs.source_profit(spark, tables))) == {("vk", 200, 700, 500), ("yandex", 600, 1000, 400)}
    assert {(r.utm_source, r.profit) for r in jobs.source_profit_once(spark, tables).collect()} == {
        ("vk", 600),
        ("yandex", 700),
    }


def test_profitable_campaign_days(spark, tables):
    assert rows(jobs.profitable_campaign_days(spark, tables)) == [
        ("yandex", "cpc", "c2", 300, 1000, 700, 233.33),
        ("vk", "cpc", None, 0, 200, 200, None),
    ]
    assert rows(jobs.profitable_campaign_days_truncated(spark, tables))[0][-1] == 200.0


def test_performance_by_format(spark, tables):
    assert set(rows(jobs.performance_by_format(spark, tables))) == {
        (d(1), "vk", "cpc", "c1", "group", 2, 2, 2, 1500),
        (d(2), "yandex", "cpc", "c2", "group", 1, 1, 1, 1000),
        (d(3), "google", "organic", None, "group", 1, 1, 1, 1000),
        (d(2), "yandex", "cpc", "c2", "solo", 2, 2, 1, 700),
        (d(7), "vk", "cpc", None, None, 1, 1, 1, 200),
    }


def test_conversion_funnel(spark, tables):
    assert rows(jobs.conversion_funnel(spark, tables)) == [(6, 7, 8, 116.67, 114.29)]


def test_channel_visitors_by_week(spark, tables):
    assert set(rows(jobs.channel_visitors_by_week(spark, tables))) == {
        (d(1), "yandex", "cpc", "c2", 2),
        (d(1), "vk", "cpc", "c1", 1),
        (d(1), "vk", "cpc", None, 1),
        (d(1), "telegram", "social", "c3", 1),
    }


def test_cell_in_both_feeds_with_equal_spend_doubles_counts(spark, tmp_path):
    folder = write_fixture(spark, str(tmp_path), vk=VK_ROWS + YA_ROWS, ya=YA_ROWS)
    top = rows(jobs.daily_channel_performance(spark, folder))[0]
    assert top == (d(2), 4, "yandex", "cpc", "c2", 300, 2, 2, 2000)


def test_cell_in_both_feeds_with_other_spend_gives_two_rows(spark, tmp_path):
    other = [(ts(2, 0), "yandex", "cpc", "c2", 50)]
    folder = write_fixture(spark, str(tmp_path), vk=VK_ROWS + other)
    got = [r for r in rows(jobs.cell_metrics(spark, folder)) if r[4] == "c2"]
    assert sorted(got, key=lambda r: r[5]) == [
        (d(2), 2, "yandex", "cpc", "c2", 50, 2, 1, 1000),
        (d(2), 2, "yandex", "cpc", "c2", 300, 2, 1, 1000),
    ]


def test_undated_paid_visit_wins_and_matches_no_lead(spark, tmp_path):
    from tests.fixture_tables import SESSIONS_ROWS

    sessions = SESSIONS_ROWS + [("a", None, "vk", "cpc", "c9")]
    folder = write_fixture(spark, str(tmp_path), sessions=sessions)
    a = [r for r in jobs.last_paid_click(spark, folder).collect() if r.visitor_id == "a"][0]
    assert (a.visit_date, a.utm_campaign, a.lead_id) == (None, "c9", None)


def test_no_leads_gives_cost_without_loss(spark, tmp_path):
    folder = write_fixture(spark, str(tmp_path), leads=[])
    assert set(rows(jobs.source_profit(spark, folder))) == {("vk", 200, 0, 0), ("yandex", 600, 0, 0)}


def test_empty_tables(spark, tmp_path):
    folder = write_fixture(spark, str(tmp_path), sessions=[], leads=[], vk=[], ya=[])
    assert rows(jobs.traffic_summary(spark, folder)) == [(None, None, None)]
    assert rows(jobs.lead_count(spark, folder)) == [(0,)]
    assert rows(jobs.conversion_funnel(spark, folder)) == [(0, 0, 0, None, None)]
    assert rows(jobs.daily_channel_performance(spark, folder)) == []


@pytest.mark.parametrize(
    "name",
    ["lead_lag_percentile", "first_touch_channel"],
)
def test_hand_worked_matches_reference_sql(spark, tables, name):
    assert compare(getattr(jobs, name)(spark, tables), tables, reference_sql(name)) == []


def test_simultaneous_visits_go_to_the_largest_channel(spark, tmp_path):
    from tests.fixture_tables import SESSIONS_ROWS

    sessions = SESSIONS_ROWS + [("d", ts(1, 15), "yandex", "cpc", "c2")]
    folder = write_fixture(spark, str(tmp_path), sessions=sessions)
    d_row = [r for r in jobs.last_paid_click(spark, folder).collect() if r.visitor_id == "d"][0]
    assert (d_row.utm_source, d_row.utm_campaign) == ("yandex", "c2")


def test_first_touch_channel(spark, tables):
    got = {
        r.visitor_id: (r.first_visit_date, r.first_source, r.first_campaign, r.last_source, r.last_campaign)
        for r in jobs.first_touch_channel(spark, tables).collect()
    }
    assert got == {
        "a": (ts(1, 9), "vk", "c1", "yandex", "c2"),
        "b": (ts(2, 23, 50), "yandex", "c2", "yandex", "c2"),
        "c": (ts(1, 12), "vk", "c1", "telegram", "c3"),
        "d": (ts(1, 15), "vk", "c1", "vk", "c1"),
        "f": (ts(7, 18), "vk", None, "vk", None),
    }


def test_channel_first_and_last_touch(spark, tables):
    assert rows(jobs.channel_first_and_last_touch(spark, tables)) == [
        ("yandex", "cpc", "c2", 1, 2),
        ("telegram", "social", "c3", 0, 1),
        ("vk", "cpc", "c1", 3, 1),
        ("vk", "cpc", None, 1, 1),
    ]


def test_channel_roi_by_week(spark, tables):
    # every visit day falls in the week starting Monday 2024-01-01
    assert rows(jobs.channel_roi_by_week(spark, tables)) == [
        (d(1), "vk", "cpc", "c1", 2, 1, 1, 100, 500, 50, 100, 100, 400),
        (d(1), "yandex", "cpc", "c2", 2, 2, 1, 300, 1000, 150, 150, 300, 233),
        (d(1), "vk", "cpc", None, 1, 1, 1, 0, 200, 0, 0, 0, 0),
    ]


def test_first_touch_ties_and_undated_visits(spark, tmp_path):
    # made-up visits: two at the same instant, and one visitor with an undated visit
    sessions = [
        ("p", ts(3, 10), "yandex", "cpc", "z"),
        ("p", ts(3, 10), "vk", "cpc", "b"),
        ("p", ts(3, 10), "vk", "cpc", None),
        ("q", None, "vk", "cpc", "u"),
        ("q", ts(2, 8), "yandex", "cpc", "k"),
        ("r", None, "vk", "cpm", "only"),
    ]
    folder = write_fixture(spark, str(tmp_path), sessions=sessions)
    got = {
        r.visitor_id: (r.first_visit_date, r.first_campaign, r.last_visit_date, r.last_campaign)
        for r in jobs.first_touch_channel(spark, folder).collect()
    }
    assert got == {
        "p": (ts(3, 10), None, ts(3, 10), "z"),
        "q": (ts(2, 8), "k", None, "u"),
        "r": (None, "only", None, "only"),
    }
    assert compare(jobs.first_touch_channel(spark, folder), folder, reference_sql("first_touch_channel")) == []
