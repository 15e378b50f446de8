"""Ad spend: raw feeds, daily totals per cell, and per-cell join profiles.

A *cell* is a day plus a channel (utm_source, utm_medium, utm_campaign).
Each platform's lines are summed per cell separately and the platforms are
then stacked, not merged: a cell present in both feeds has two spend rows,
and a visitor of that cell joins both.

The attributed reports join visitors to spend rows on the cell. Because every
visitor of a cell meets the same spend rows, the join can be taken at cell
level: the per-cell profiles below say how many spend rows a cell joins (and
with which values), so a report aggregates visitors per cell first and then
multiplies, instead of copying every visitor row once per spend row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.calendar import to_day

SPEND_CELL = ["campaign_date", "utm_source", "utm_medium", "utm_campaign"]
# Cell columns named as on the attributed side.
CELL = ["visit_date", "utm_source", "utm_medium", "utm_campaign"]
_FEED = "_feed"


def ad_feeds_union(*feeds: DataFrame) -> DataFrame:
    """All spend lines of all feeds, matched by column name, repeats kept."""
    first, *rest = feeds
    out = first
    for feed in rest:
        out = out.unionByName(feed)
    return out


def daily_ad_spend(*feeds: DataFrame, zero_fill: bool = False) -> DataFrame:
    """Spend per feed and cell, the feeds stacked.

    Columns: campaign_date (date), utm_source, utm_medium, utm_campaign,
    daily_spent. daily_spent is null when all lines of the cell are null,
    unless ``zero_fill`` makes it 0.

    The lines of all feeds are tagged with their feed and summed in one
    aggregation keyed by feed and cell, so the feeds share one shuffle and
    each map task combines a cell's lines before it.
    """
    tagged = ad_feeds_union(
        *[feed.withColumn(_FEED, F.lit(i)) for i, feed in enumerate(feeds)]
    )
    total = F.sum("daily_spent")
    if zero_fill:
        total = F.coalesce(total, F.lit(0).cast("long"))
    return tagged.groupBy(
        _FEED,
        to_day(F.col("campaign_date")).alias("campaign_date"),
        "utm_source",
        "utm_medium",
        "utm_campaign",
    ).agg(total.cast("long").alias("daily_spent")).drop(_FEED)


def _joinable(spend: DataFrame) -> DataFrame:
    """Spend rows that can join a visitor: every cell column non-null, named as visits."""
    keyed = spend.withColumnRenamed("campaign_date", "visit_date")
    cond = None
    for c in CELL:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return keyed.filter(cond)


def spend_rows_per_cell(spend: DataFrame) -> DataFrame:
    """Per joinable cell: how many spend rows it has and their summed spend.

    Columns: visit_date, utm_*, spend_rows, spend_total (null when all null).
    """
    return _joinable(spend).groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("spend_rows"),
        F.sum("daily_spent").alias("spend_total"),
    )


def spend_values_per_cell(spend: DataFrame, zero_fill: bool = False) -> DataFrame:
    """Per joinable cell and spend value: how many spend rows carry that value.

    Columns: visit_date, utm_*, total_cost, copies. With ``zero_fill`` a null
    value counts as 0.
    """
    value = F.col("daily_spent")
    if zero_fill:
        value = F.coalesce(value, F.lit(0).cast("long"))
    return _joinable(spend).groupBy(*CELL, value.alias("total_cost")).agg(
        F.count(F.lit(1)).alias("copies")
    )


def _joinable_lines(*feeds: DataFrame) -> DataFrame:
    """All spend lines tagged with their feed, keyed by cell as visits name it, joinable only."""
    tagged = ad_feeds_union(*[feed.withColumn(_FEED, F.lit(i)) for i, feed in enumerate(feeds)])
    keyed = tagged.select(
        _FEED,
        to_day(F.col("campaign_date")).alias("visit_date"),
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "daily_spent",
    )
    cond = None
    for c in CELL:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return keyed.filter(cond)


def cell_spend_rows(*feeds: DataFrame) -> DataFrame:
    """:func:`spend_rows_per_cell` of the stacked feeds, in one aggregation over the lines.

    A cell has one spend row per feed that has lines for it, and the summed
    spend of those rows is the sum of all its lines.
    """
    present = [
        F.max(F.when(F.col(_FEED) == i, F.lit(1)).otherwise(F.lit(0))) for i in range(len(feeds))
    ]
    rows = present[0]
    for p in present[1:]:
        rows = rows + p
    return _joinable_lines(*feeds).groupBy(*CELL).agg(
        rows.cast("long").alias("spend_rows"),
        F.sum("daily_spent").alias("spend_total"),
    )


def cell_spend_values(*feeds: DataFrame, zero_fill: bool = False) -> DataFrame:
    """:func:`spend_values_per_cell` of the stacked feeds, in one aggregation over the lines.

    Each feed's sum for the cell is taken in the same aggregation; the sums of
    the feeds present are then counted per value within the row, so no
    second shuffle is needed.
    """
    feed_values = []
    for i in range(len(feeds)):
        mine = F.col(_FEED) == i
        total = F.sum(F.when(mine, F.col("daily_spent")))
        if zero_fill:
            total = F.coalesce(total, F.lit(0).cast("long"))
        present = F.max(F.when(mine, F.lit(True)).otherwise(F.lit(False)))
        feed_values.append(F.struct(present.alias("present"), total.cast("long").alias("value")))
    per_cell = _joinable_lines(*feeds).groupBy(*CELL).agg(F.array(*feed_values).alias("_feeds"))
    values = F.transform(F.filter(F.col("_feeds"), lambda f: f["present"]), lambda f: f["value"])
    exploded = per_cell.select(
        *CELL, values.alias("_values"), F.explode(F.array_distinct(values)).alias("total_cost")
    )
    copies = F.size(F.filter(F.col("_values"), lambda v: v.eqNullSafe(F.col("total_cost"))))
    return exploded.select(*CELL, "total_cost", copies.cast("long").alias("copies"))
