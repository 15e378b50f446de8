"""Row filters that decide which visits and leads take part.

All text comparisons are byte for byte: 'Organic', 'organic ' and 'VK' are
values of their own, not spellings of 'organic' or 'vk'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The utm_medium of unpaid search traffic; every other non-null medium is paid.
ORGANIC = "organic"
# The ad platforms whose spend the feeds carry.
AD_PLATFORMS = ("vk", "yandex")
# The CRM stage of a paid deal.
PURCHASE_STATUS = 142


def is_paid(medium: Column | str = "medium", organic: str = ORGANIC) -> Column:
    """True for a visit that competes for paid attribution.

    A null medium (a direct visit) is not paid.
    """
    m = F.col(medium) if isinstance(medium, str) else medium
    return m.isNotNull() & (m != F.lit(organic))


def is_from(sources: Sequence[str], source: Column | str = "source") -> Column:
    """True for a visit whose source is one of ``sources``; null is never listed."""
    s = F.col(source) if isinstance(source, str) else source
    return s.isin(list(sources))


def paid_sessions(sessions: DataFrame, organic: str = ORGANIC) -> DataFrame:
    """The visits that compete for paid attribution, repeats kept."""
    return sessions.filter(is_paid("medium", organic))


def visits_with_leads(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """The visits of visitors who left a lead, before or after it, repeats kept."""
    # only the ids are hashed, each once, so the visits need not be sorted to meet them
    visitors = leads.select("visitor_id").hint("shuffle_hash")
    return sessions.join(visitors, "visitor_id", "left_semi")


def sessions_in_sources(
    sessions: DataFrame,
    sources: Sequence[str] = AD_PLATFORMS,
    organic: str = ORGANIC,
) -> DataFrame:
    """Paid visits from the listed sources."""
    return sessions.filter(is_paid("medium", organic) & is_from(sources, "source"))


def is_purchase(status: Column | str = "status_id", paid_status: int = PURCHASE_STATUS) -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return s == F.lit(paid_status)


def purchases(leads: DataFrame, paid_status: int = PURCHASE_STATUS) -> DataFrame:
    """Leads that became paid deals; amount is not consulted."""
    return leads.filter(is_purchase("status_id", paid_status))


def leads_with_status(leads: DataFrame) -> DataFrame:
    """Leads at any CRM stage (paid, lost or open)."""
    return leads.filter(F.col("status_id").isNotNull())
