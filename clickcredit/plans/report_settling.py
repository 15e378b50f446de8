"""How the last-paid-click report for a day changes while later visits and leads arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.calendar import micros_since_epoch, to_day
from clickcredit.operators.filters import ORGANIC, paid_sessions

# Days after a visit day for which the report is followed.
DAYS_FOLLOWED = 28


def report_settling(
    sessions: DataFrame, leads: DataFrame, days: int = DAYS_FOLLOWED, organic: str = ORGANIC
) -> DataFrame:
    """Visitors and leads per source and medium, as seen 0 to ``days`` days after the visit day.

    A visitor leaves a day's report with their next paid visit on a later day
    and shows a lead from the day it was created. Only visit days that the
    tables follow for the full number of days count.

    Visits are reduced to a visitor's last one per day and leads to the last
    one per day before they meet, so repeats and bots add at most one row a day.
    """
    visit_day = to_day(F.col("visit_date"))
    last_day = sessions.agg(F.max(visit_day)).scalar()
    per_day = (
        paid_sessions(sessions, organic)
        .where("visit_date IS NOT NULL")
        .groupBy("visitor_id", visit_day.alias("day"), "source", "medium")
        .agg(F.max("visit_date").alias("visit_date"))
        .groupBy("visitor_id", "day")
        .agg(
            # The latest visit; of simultaneous ones the first by source and medium.
            F.min(
                F.struct(
                    (-micros_since_epoch(F.col("visit_date"))).alias("newest"),
                    "source",
                    "medium",
                    "visit_date",
                )
            ).alias("visit")
        )
    )
    next_day = F.lead("day").over(Window.partitionBy("visitor_id").orderBy("day"))
    shown = (
        per_day.withColumn("next_day", next_day)
        .where(F.datediff(last_day, "day") >= days)
        .select(
            "visitor_id",
            "day",
            "visit.source",
            "visit.medium",
            "visit.visit_date",
            F.least(F.lit(days), F.datediff("next_day", "day") - 1).alias("shown_until"),
        )
    )
    lead_days = (
        leads.where("visitor_id IS NOT NULL")
        .groupBy("visitor_id", to_day(F.col("created_at")).alias("lead_day"))
        .agg(F.max("created_at").alias("last_lead"))
    )
    in_time = (
        (F.col("v.visitor_id") == F.col("l.visitor_id"))
        & (F.col("last_lead") >= F.col("visit_date"))
        & (F.datediff("lead_day", "day") <= F.col("shown_until"))
    )
    first_lead = (
        shown.alias("v")
        .join(lead_days.alias("l"), in_time, "left")
        .groupBy("v.visitor_id", "day", "source", "medium", "shown_until")
        .agg(F.min(F.datediff("lead_day", "day")).alias("lead_from"))
    )
    alike = first_lead.groupBy("source", "medium", "shown_until", "lead_from").count()
    seen = F.col("days_later") <= F.col("shown_until")
    return (
        alike.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(days))))
        .groupBy(F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium"), "days_later")
        .agg(
            F.sum(F.when(seen, F.col("count")).otherwise(0)).alias("visitors_count"),
            F.sum(
                F.when(seen & (F.col("lead_from") <= F.col("days_later")), F.col("count")).otherwise(0)
            ).alias("leads_count"),
        )
    )
