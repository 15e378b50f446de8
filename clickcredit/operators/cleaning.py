"""One spelling per channel, and every visit once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space, tab, line breaks and no-break space.
OUTER_SPACE = " \t\n\r\u00a0"


def clean_label(label: Column) -> Column:
    """``label`` in lower case without white space around it; null if nothing is left."""
    return F.nullif(F.lower(F.btrim(label, F.lit(OUTER_SPACE))), F.lit(""))


def clean_visits(sessions: DataFrame) -> DataFrame:
    """Dated visits with clean channel names, those that are then equal only once."""
    labels = {name: clean_label(F.col(name)) for name in ("source", "medium", "campaign")}
    return sessions.where("visit_date IS NOT NULL").withColumns(labels).distinct()


def undated_visits(sessions: DataFrame) -> DataFrame:
    """The visits that cleaning sets aside, as they are."""
    return sessions.where("visit_date IS NULL")


def clean_ad_feed(feed: DataFrame) -> DataFrame:
    """Spend lines with channel names as :func:`clean_visits` spells them.

    Repeated lines stay: the lines of a campaign's day add up.
    """
    return feed.withColumns(
        {name: clean_label(F.col(name)) for name in ("utm_source", "utm_medium", "utm_campaign")}
    )
