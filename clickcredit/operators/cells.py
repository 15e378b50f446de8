"""Per-cell funnel metrics of attributed visitors, with and without spend.

An attributed table holds one row per visitor (see
:mod:`clickcredit.operators.attribution`). Its rows are first summed per cell
in a hash aggregation with map-side combine; cells are few compared to
visitors, so the spend join and everything after it work on small inputs.
Joined spend rows then multiply the per-cell sums exactly as copying each
visitor row once per spend row would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.calendar import to_day
from clickcredit.operators.filters import PURCHASE_STATUS
from clickcredit.operators.skew import HOT_KEY_ROWS, SALT, salt_hot_keys
from clickcredit.operators.spend import (
    CELL,
    cell_spend_rows,
    cell_spend_values,
    daily_ad_spend,
)


def with_visit_day(attributed: DataFrame) -> DataFrame:
    """The attributed rows with visit_date cast to a date."""
    if dict(attributed.dtypes)["visit_date"] == "date":
        return attributed
    return attributed.withColumn("visit_date", to_day(F.col("visit_date")))


def cell_totals(
    attributed: DataFrame, paid_status: int = PURCHASE_STATUS, lead_ids_unique: bool = True
) -> DataFrame:
    """Sums per cell of an attributed table.

    rows: attributed rows; visitors: non-null visitor ids; leads: distinct
    lead ids; purchases: rows with a lead at ``paid_status``; revenue: summed
    amount (null when no amount).

    The CRM keys leads by lead_id and attribution gives each visitor at most
    one lead, so a lead id occurs once in an attributed table and counting
    lead ids counts distinct leads, without the extra shuffle of a distinct
    aggregation. Pass ``lead_ids_unique=False`` for lead tables without that
    key.
    """
    leads = F.count("lead_id") if lead_ids_unique else F.count_distinct("lead_id")
    return with_visit_day(attributed).groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("visitor_id").alias("visitors"),
        leads.alias("leads"),
        F.count(F.when(F.col("status_id") == F.lit(paid_status), F.col("lead_id"))).alias(
            "purchases"
        ),
        F.sum("amount").alias("revenue"),
    )


def cell_metrics(
    attributed: DataFrame,
    *feeds: DataFrame,
    zero_fill: bool = False,
    paid_status: int = PURCHASE_STATUS,
) -> DataFrame:
    """Funnel and spend per cell and joined spend value.

    One row per cell and spend value joined to it (``total_cost``; null, or 0
    with ``zero_fill``, when the cell joins none). A spend value carried by k
    spend rows of the cell counts the cell's visitors, purchases and revenue
    k times, as the row-level join does; distinct lead ids are not
    multiplied.

    Columns: visit_date, utm_source, utm_medium, utm_campaign, total_cost,
    rows, visitors, distinct_visitors, leads, purchases, revenue (revenue
    null when there is no amount, 0 with ``zero_fill``). ``distinct_visitors``
    is not multiplied: an attributed table has one row per visitor.
    """
    cells = cell_totals(attributed, paid_status)
    values = cell_spend_values(*feeds, zero_fill=zero_fill)
    joined = cells.join(values, CELL, "left")
    copies = F.coalesce(F.col("copies"), F.lit(1))
    cost = F.col("total_cost")
    revenue = F.col("revenue") * copies
    if zero_fill:
        cost = F.coalesce(cost, F.lit(0).cast("long"))
        revenue = F.coalesce(revenue, F.lit(0).cast("long"))
    return joined.select(
        *CELL,
        cost.cast("long").alias("total_cost"),
        (F.col("rows") * copies).alias("rows"),
        (F.col("visitors") * copies).alias("visitors"),
        F.col("visitors").alias("distinct_visitors"),
        F.col("leads"),
        (F.col("purchases") * copies).alias("purchases"),
        revenue.cast("long").alias("revenue"),
    )


def cell_spend(attributed: DataFrame, *feeds: DataFrame, paid_status: int = PURCHASE_STATUS) -> DataFrame:
    """Per cell of an attributed table: its sums and the spend rows it joins.

    Columns: the :func:`cell_totals` columns plus spend_rows (0 when none)
    and spend_total (summed spend of the joined rows, null when none).
    """
    cells = cell_totals(attributed, paid_status)
    per_cell = cell_spend_rows(*feeds)
    return cells.join(per_cell, CELL, "left").withColumn(
        "spend_rows", F.coalesce(F.col("spend_rows"), F.lit(0).cast("long"))
    )


def attributed_spend_rows(
    attributed: DataFrame, *feeds: DataFrame, hot_cell_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Each attributed visitor with every spend row of their cell.

    One row per visitor and joined spend row, or one row with null
    daily_spent when none joins; visit_date is the date. One popular campaign
    day can hold a large share of all visitors, so cells with at least
    ``hot_cell_rows`` of them are cut into pieces.
    """
    spend = daily_ad_spend(*feeds).withColumnRenamed("campaign_date", "visit_date")
    visitors = with_visit_day(attributed)
    visitors_s, spend_s = salt_hot_keys(visitors, CELL, spend, CELL, hot_cell_rows)
    cond = visitors_s[SALT] == spend_s[SALT]
    for c in CELL:
        cond = cond & (visitors_s[c] == spend_s[c])
    return visitors_s.join(spend_s, cond, "left").select(
        *[visitors_s[c] for c in visitors.columns], spend_s["daily_spent"]
    )
