"""A hand-worked set of visits, leads and spend lines.

The rows are made up for the tests. 2024-01-01 is a Monday. Each row has a
purpose noted beside it; the expected report values in the tests were worked
out by hand from these rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from clickcredit.sources.schemas import AD_SPEND, LEADS, SESSIONS


def ts(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute)


SESSIONS_ROWS = [
    ("a", ts(1, 9), "vk", "cpc", "c1"),  # superseded paid click
    ("a", ts(2, 10), "yandex", "cpc", "c2"),  # last paid click of a
    ("a", ts(3, 8), "google", "organic", None),  # wins only under last click
    ("b", ts(2, 23, 50), "yandex", "cpc", "c2"),  # shares a's cell
    ("c", ts(1, 12), "vk", "cpc", "c1"),  # wins only when sources are filtered first
    ("c", ts(7, 12), "telegram", "social", "c3"),  # click after the purchase
    ("d", ts(1, 15), "vk", "cpc", "c1"),  # no lead after it
    ("e", ts(4, 11), "vk", None, "c1"),  # null medium is not paid
    ("f", ts(7, 18), "vk", "cpc", None),  # null campaign never joins spend
]

LEADS_ROWS = [
    ("L1", "a", ts(5, 10), 1000, "won", 142, "group"),  # three earlier touches
    ("L2", "b", ts(3, 0, 10), 0, None, 143, "solo"),  # 20 minutes later counts as 1 day
    ("L3", "b", ts(6, 9), 700, "won", 142, "solo"),  # later lead loses to L2
    ("L4", "c", ts(4, 12), 500, "won", 142, "group"),  # lost when c clicks again
    ("L5", "d", ts(1, 14), 300, "won", 142, "group"),  # same day, before the visit
    ("L6", "f", ts(7, 18), 200, "won", 142, None),  # equal times match
    ("L7", "z", ts(2, 0), 900, "won", 142, "group"),  # no visit at all
    ("L8", "e", ts(5, 11), None, None, None, None),  # null status and amount
]

VK_ROWS = [
    (ts(1, 0), "vk", "cpc", "c1", 60),  # summed with the next line
    (ts(1, 12), "vk", "cpc", "c1", 40),  # same cell after the date cast
    (ts(5, 0), "vk", "cpc", "c1", 999),  # spend without a visitor
    (ts(7, 0), "vk", "cpc", None, 50),  # must not join f
]

YA_ROWS = [
    (ts(2, 0), "yandex", "cpc", "c2", 300),  # two visitors in this cell
]


def fixture_frames(
    spark: SparkSession,
    sessions=SESSIONS_ROWS,
    leads=LEADS_ROWS,
    vk=VK_ROWS,
    ya=YA_ROWS,
) -> dict[str, DataFrame]:
    return {
        "sessions": spark.createDataFrame(list(sessions), SESSIONS),
        "leads": spark.createDataFrame(list(leads), LEADS),
        "vk_ads": spark.createDataFrame(list(vk), AD_SPEND),
        "ya_ads": spark.createDataFrame(list(ya), AD_SPEND),
    }


def write_fixture(spark: SparkSession, folder: str, **tables) -> str:
    """Write the fixture tables as ``<name>.parquet`` into ``folder``."""
    for name, df in fixture_frames(spark, **tables).items():
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
