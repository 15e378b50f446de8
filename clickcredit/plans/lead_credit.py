"""Which leads the last-paid-click reports show, and why they leave out the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.exact import zero_if_null
from clickcredit.operators.filters import ORGANIC, PURCHASE_STATUS, is_paid, is_purchase


def leads_with_outcome(sessions: DataFrame, leads: DataFrame, organic: str = ORGANIC) -> DataFrame:
    """Every lead with its ``outcome``, the first of these that applies.

    ``no visitor``: it was left offline. ``never visited``: no visit has its
    visitor. ``no paid visit``: none of the visitor's visits is paid.
    ``undated click``: a paid visit without a time counts as the latest and
    matches no lead. ``before last click``: the visitor clicked again later.
    ``one of several``: reports show one of the visitor's leads after the last
    click. ``credited``: reports show it.

    The visits are reduced to one row per visitor in every map task; leads
    without a visitor, possibly many, take no part in a join.
    """
    paid = is_paid("medium", organic)
    visitors = sessions.groupBy("visitor_id").agg(
        F.max(paid).alias("clicked"),
        F.max(paid & F.col("visit_date").isNull()).alias("undated"),
        F.max(F.when(paid, F.col("visit_date"))).alias("last_click"),
    )
    online = leads.where("visitor_id IS NOT NULL")
    after_click = (
        online.select("visitor_id", "created_at")
        .join(visitors, "visitor_id")
        .where("created_at >= last_click")
        .groupBy("visitor_id")
        .agg(F.count(F.lit(1)).alias("leads_after_click"))
    )
    outcome = (
        F.when(F.col("clicked").isNull(), "never visited")
        .when(~F.col("clicked"), "no paid visit")
        .when(F.col("undated"), "undated click")
        .when(F.col("created_at") < F.col("last_click"), "before last click")
        .when(F.col("leads_after_click") > 1, "one of several")
        .otherwise("credited")
    )
    judged = (
        online.join(visitors, "visitor_id", "left")
        .join(after_click, "visitor_id", "left")
        .select(*leads.columns, outcome.alias("outcome"))
    )
    return judged.unionByName(
        leads.where("visitor_id IS NULL").withColumn("outcome", F.lit("no visitor"))
    )


def lead_credit_audit(judged: DataFrame, paid_status: int = PURCHASE_STATUS) -> DataFrame:
    """Leads, their visitors, purchases and revenue per outcome of :func:`leads_with_outcome`."""
    return judged.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("leads_count"),
        F.count_distinct("visitor_id").alias("visitors_count"),
        F.count_if(is_purchase("status_id", paid_status)).alias("purchases_count"),
        zero_if_null(F.sum("amount")).alias("revenue"),
    )
