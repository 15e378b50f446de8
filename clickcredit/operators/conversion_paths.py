"""The series of paid channels that visitors came through before they left a lead.

Plan shape: visits are gathered per visitor and minute, so a bot's visits are
dealt to many tasks, and only changes of channel go on from there. The leads of
a visitor whose path is equally long are added up before the path is written
out, so a long path is built once and not once per lead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.calendar import period_of
from clickcredit.functions.exact import zero_if_null
from clickcredit.operators.filters import ORGANIC, PURCHASE_STATUS, is_purchase, paid_sessions

ARROW = " > "


def channel_changes(sessions: DataFrame, leads: DataFrame, organic: str = ORGANIC) -> DataFrame:
    """Per visitor with a lead: ``changes``, an array of (visit_date, step) in order of time.

    A step is the text source/medium of a paid visit that came through another
    step than the visit before it. Simultaneous visits are ordered by source
    and medium; visits after the visitor's latest lead are left out.
    """
    last_lead = (
        leads.where("visitor_id IS NOT NULL").groupBy("visitor_id").agg(F.max("created_at").alias("last_lead"))
    )
    by_minute = (
        paid_sessions(sessions, organic)
        .where("visit_date IS NOT NULL")
        .groupBy("visitor_id", period_of(F.col("visit_date"), 60).alias("minute"))
        .agg(F.array_sort(F.collect_set(F.struct("visit_date", "source", "medium"))).alias("visits"))
        .join(last_lead, "visitor_id")
    )
    steps = by_minute.select(
        "visitor_id",
        "minute",
        F.transform(
            F.filter("visits", lambda v: v["visit_date"] <= F.col("last_lead")),
            lambda v: F.struct(
                v["visit_date"].alias("visit_date"),
                F.concat_ws("/", v["source"], v["medium"]).alias("step"),
            ),
        ).alias("steps"),
    ).where(F.size("steps") > 0)
    in_time = Window.partitionBy("visitor_id").orderBy("minute")
    before = steps.withColumn("before", F.lag(F.element_at("steps", -1)["step"]).over(in_time))
    changes = before.select(
        "visitor_id",
        "minute",
        F.filter(
            "steps",
            lambda s, i: ~s["step"].eqNullSafe(
                F.when(i == 0, F.col("before")).otherwise(F.get("steps", i - 1)["step"])
            ),
        ).alias("changes"),
    ).where(F.size("changes") > 0)
    return changes.groupBy("visitor_id").agg(
        F.flatten(
            F.transform(F.array_sort(F.collect_list(F.struct("minute", "changes"))), lambda m: m["changes"])
        ).alias("changes")
    )


def conversion_paths(
    changes: DataFrame, leads: DataFrame, paid_status: int = PURCHASE_STATUS
) -> DataFrame:
    """Leads, purchases and revenue per path, such as ``vk/cpc > yandex/cpc``.

    A lead's path covers its visitor's paid visits up to the lead. Leads
    without such a visit are left out. ``changes``, as :func:`channel_changes`
    returns them, are read twice and so best taken from a written table.
    """
    length = F.size(F.filter("changes", lambda c: c["visit_date"] <= F.col("created_at")))
    per_length = (
        leads.select("visitor_id", "created_at", "status_id", "amount")
        .join(changes, "visitor_id")
        .select("visitor_id", length.alias("length"), "status_id", "amount")
        .where("length > 0")
        .groupBy("visitor_id", "length")
        .agg(
            F.count(F.lit(1)).alias("leads_count"),
            F.count_if(is_purchase("status_id", paid_status)).alias("purchases_count"),
            F.sum("amount").alias("revenue"),
        )
    )
    steps = F.transform(F.slice("changes", F.lit(1), F.col("length")), lambda c: c["step"])
    return (
        per_length.join(changes, "visitor_id")
        .groupBy(F.array_join(steps, ARROW).alias("path"))
        .agg(
            F.sum("leads_count").alias("leads_count"),
            F.sum("purchases_count").alias("purchases_count"),
            zero_if_null(F.sum("revenue")).alias("revenue"),
        )
    )
