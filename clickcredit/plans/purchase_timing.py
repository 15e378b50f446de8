"""How long money takes to come back: time from lead to payment, and campaign payback."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.calendar import to_day, whole_days_since_day
from clickcredit.functions.exact import zero_if_null
from clickcredit.operators.attribution import CHANNEL, last_paid_click
from clickcredit.operators.filters import purchases
from clickcredit.operators.percentile import discrete_percentile
from clickcredit.operators.skew import HOT_KEY_ROWS, SALT, spread_hot_keys
from clickcredit.operators.spend import ad_feeds_union

# Share of the purchases that the reported number of days covers.
PAID_SHARE = 0.9


def paid_leads(leads: DataFrame, lead_closings: DataFrame) -> DataFrame:
    """Purchases with the time they were first paid: the leads' columns and ``paid_at``.

    A lead may be closed several times. The earliest paid closing that is not
    older than the lead counts; purchases without one are left out.
    """
    paid = purchases(lead_closings).select(F.col("lead_id").alias("closed_lead"), "closed_at")
    bought = purchases(leads)
    return (
        bought.join(
            paid,
            (F.col("lead_id") == F.col("closed_lead")) & (F.col("closed_at") >= F.col("created_at")),
        )
        .groupBy(*bought.columns)
        .agg(F.min("closed_at").alias("paid_at"))
    )


def lead_to_purchase_days(
    sessions: DataFrame,
    leads: DataFrame,
    lead_closings: DataFrame,
    share: float = PAID_SHARE,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Per channel: its purchases, and within how many days ``share`` of them were paid.

    A purchase counts once for every channel its visitor came from before the
    lead, by a paid visit or not. The visits are shuffled once, by visitor, to
    meet the last purchase of each; those of other visitors and later ones go
    at once. What is left is reduced to the earliest visit per visitor and
    channel, which is all that the question whether a visit came before the
    lead needs.
    """
    visits, repeated = spread_hot_keys(
        sessions.where("visitor_id IS NOT NULL AND visit_date IS NOT NULL").select(
            "visitor_id",
            "visit_date",
            F.col("source").alias("utm_source"),
            F.col("medium").alias("utm_medium"),
            F.col("campaign").alias("utm_campaign"),
        ),
        "visitor_id",
        F.col("visit_date"),
        hot_key_rows,
    )
    buyers = purchases(leads).groupBy("visitor_id").agg(F.max("created_at").alias("last_purchase"))
    # one small row per visitor, so the visits need not be sorted to meet it
    buyers = repeated(buyers, "visitor_id").hint("shuffle_hash")
    first_visits = (
        visits.join(buyers, ["visitor_id", SALT])
        .where("visit_date <= last_purchase")
        .groupBy("visitor_id", *CHANNEL)
        .agg(F.min("visit_date").alias("first_visit"))
    )
    days = whole_days_since_day(to_day(F.col("created_at")), F.col("paid_at"))
    paid = paid_leads(leads, lead_closings).select("visitor_id", "created_at", days.alias("days"))
    counts = (
        first_visits.join(paid, "visitor_id")
        .where("first_visit <= created_at")
        .groupBy(*CHANNEL, "days")
        .count()
    )
    timed = discrete_percentile(counts, CHANNEL, "days", "count", share, "days_to_purchase")
    return timed.select(
        *CHANNEL,
        F.col("rows").cast("long").alias("purchases_count"),
        F.col("days_to_purchase").cast("int").alias("days_to_purchase"),
    )


def campaign_payback(sessions: DataFrame, leads: DataFrame, *feeds: DataFrame) -> DataFrame:
    """When each campaign that cost money had earned it back, if ever.

    Spend and the last-paid-click revenue of purchases are summed per campaign
    and day, both running sums are taken along that one timeline, and the
    first day from launch on when revenue has caught up with cost is the
    payback day. A campaign has at most one row per calendar day there.
    """
    cost = ad_feeds_union(*feeds).select(
        *CHANNEL, to_day(F.col("campaign_date")).alias("day"), F.col("daily_spent").alias("cost")
    )
    revenue = purchases(last_paid_click(sessions, leads)).select(
        *CHANNEL, to_day(F.col("created_at")).alias("day"), F.col("amount").alias("revenue")
    )
    launched = F.min(F.when(F.col("cost") > 0, F.col("day")))
    daily = (
        cost.unionByName(revenue, allowMissingColumns=True)
        .dropna(subset=CHANNEL)
        .groupBy(*CHANNEL, "day")
        .agg(
            zero_if_null(F.sum("cost")).alias("cost"),
            zero_if_null(F.sum("revenue")).alias("revenue"),
            launched.alias("launch_day"),
        )
    )
    to_date = Window.partitionBy(*CHANNEL).orderBy("day")
    running = daily.select(
        *CHANNEL,
        "day",
        "cost",
        "revenue",
        F.min("launch_day").over(to_date).alias("launch_day"),
        (F.sum("revenue").over(to_date) >= F.sum("cost").over(to_date)).alias("covered"),
    )
    paid_back = F.min(F.when(F.col("covered") & F.col("launch_day").isNotNull(), F.col("day")))
    return (
        running.groupBy(*CHANNEL)
        .agg(
            F.min("launch_day").alias("launch_day"),
            F.sum("cost").cast("long").alias("total_cost"),
            F.sum("revenue").cast("long").alias("revenue"),
            paid_back.alias("payback_day"),
        )
        .where("launch_day IS NOT NULL")
        .withColumn("days_to_payback", F.datediff("payback_day", "launch_day"))
    )
