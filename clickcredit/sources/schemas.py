"""Declared schemas of the input tables.

Timestamps are zoneless (``timestamp_ntz``): the tracker and the CRM record
local wall-clock time, and no session time zone may shift them. Lead ids are
text because some carry a leading zero. Money is whole roubles.
"""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SESSIONS = StructType(
    [
        StructField("visitor_id", StringType()),
        StructField("visit_date", TimestampNTZType()),
        StructField("source", StringType()),
        StructField("medium", StringType()),
        StructField("campaign", StringType()),
    ]
)

LEADS = StructType(
    [
        StructField("lead_id", StringType()),
        StructField("visitor_id", StringType()),
        StructField("created_at", TimestampNTZType()),
        StructField("amount", LongType()),
        StructField("closing_reason", StringType()),
        StructField("status_id", IntegerType()),
        StructField("learning_format", StringType()),
    ]
)

# One row per closing; a lead may be closed, reopened and closed again.
LEAD_CLOSINGS = StructType(
    [
        StructField("closing_id", LongType()),
        StructField("lead_id", StringType()),
        StructField("closed_at", TimestampNTZType()),
        StructField("status_id", IntegerType()),
    ]
)

# Both ad platforms deliver daily spend lines of the same shape.
AD_SPEND = StructType(
    [
        StructField("campaign_date", TimestampNTZType()),
        StructField("utm_source", StringType()),
        StructField("utm_medium", StringType()),
        StructField("utm_campaign", StringType()),
        StructField("daily_spent", LongType()),
    ]
)

SCHEMAS = {
    "sessions": SESSIONS,
    "leads": LEADS,
    "lead_closings": LEAD_CLOSINGS,
    "vk_ads": AD_SPEND,
    "ya_ads": AD_SPEND,
}
