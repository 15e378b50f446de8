"""Per-cell spend profiles in one aggregation against the stacked per-feed sums."""

from __future__ import annotations

from clickcredit.operators import spend
from clickcredit.sources.schemas import AD_SPEND
from tests.fixture_tables import ts

# made-up spend lines: cells in both feeds with equal, different and null spend
VK = [
    (ts(1, 0), "vk", "cpc", "same", 100),
    (ts(1, 0), "vk", "cpc", "differ", 10),
    (ts(1, 0), "vk", "cpc", "nulls", None),
    (ts(1, 0), "vk", "cpc", "half", None),
    (ts(1, 0), "vk", "cpc", "only_vk", 5),
    (ts(1, 0), "vk", "cpc", None, 7),
]
YA = [
    (ts(1, 0), "vk", "cpc", "same", 60),
    (ts(1, 12), "vk", "cpc", "same", 40),
    (ts(1, 0), "vk", "cpc", "differ", 20),
    (ts(1, 0), "vk", "cpc", "nulls", None),
    (ts(1, 0), "vk", "cpc", "half", 0),
]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_values_and_rows_match_the_stacked_feeds(spark):
    feeds = (spark.createDataFrame(VK, AD_SPEND), spark.createDataFrame(YA, AD_SPEND))
    for zero_fill in (False, True):
        stacked = spend.daily_ad_spend(*feeds, zero_fill=zero_fill)
        assert _rows(spend.cell_spend_values(*feeds, zero_fill=zero_fill)) == _rows(
            spend.spend_values_per_cell(stacked, zero_fill)
        )
    assert _rows(spend.cell_spend_rows(*feeds)) == _rows(spend.spend_rows_per_cell(spend.daily_ad_spend(*feeds)))
    copies = {(r.utm_campaign, r.total_cost): r.copies for r in spend.cell_spend_values(*feeds).collect()}
    assert copies == {
        ("same", 100): 2,
        ("differ", 10): 1,
        ("differ", 20): 1,
        ("nulls", None): 2,
        ("half", None): 1,
        ("half", 0): 1,
        ("only_vk", 5): 1,
    }
