"""DataFrame-to-DataFrame building blocks of the attribution reports."""

from clickcredit.operators.attribution import (
    attach_first_lead,
    first_and_last_paid_click,
    first_and_last_visit_per_visitor,
    last_click,
    last_paid_click,
    last_paid_click_in_sources,
    last_paid_click_then_sources,
    last_touch,
    latest_visit_per_visitor,
)
from clickcredit.operators.cells import (
    attributed_spend_rows,
    cell_metrics,
    cell_spend,
    cell_totals,
)
from clickcredit.operators.filters import (
    AD_PLATFORMS,
    ORGANIC,
    PURCHASE_STATUS,
    is_from,
    is_paid,
    leads_with_status,
    paid_sessions,
    purchases,
    sessions_in_sources,
    visits_with_leads,
)
from clickcredit.operators.multi_touch import (
    credit_per_channel,
    decayed_lead_shares,
    lead_shares,
    linear_credit,
    position_based_credit,
    position_lead_shares,
    time_decay_credit,
)
from clickcredit.operators.ranking import number_within_key, session_recency_rank
from clickcredit.operators.skew import hot_keys, salt_hot_keys
from clickcredit.operators.spend import (
    ad_feeds_union,
    cell_spend_rows,
    cell_spend_values,
    daily_ad_spend,
    spend_rows_per_cell,
    spend_values_per_cell,
)
from clickcredit.operators.pairs import (
    days_to_lead,
    pair_visits_with_leads,
    session_lead_pairs,
    touchpoints,
)

__all__ = [
    "AD_PLATFORMS",
    "ORGANIC",
    "PURCHASE_STATUS",
    "ad_feeds_union",
    "attach_first_lead",
    "attributed_spend_rows",
    "cell_metrics",
    "cell_spend_rows",
    "cell_spend_values",
    "cell_spend",
    "cell_totals",
    "credit_per_channel",
    "daily_ad_spend",
    "decayed_lead_shares",
    "days_to_lead",
    "first_and_last_paid_click",
    "first_and_last_visit_per_visitor",
    "hot_keys",
    "is_from",
    "is_paid",
    "last_click",
    "last_paid_click",
    "last_paid_click_in_sources",
    "last_paid_click_then_sources",
    "last_touch",
    "latest_visit_per_visitor",
    "lead_shares",
    "leads_with_status",
    "linear_credit",
    "number_within_key",
    "paid_sessions",
    "position_based_credit",
    "position_lead_shares",
    "pair_visits_with_leads",
    "purchases",
    "salt_hot_keys",
    "session_lead_pairs",
    "session_recency_rank",
    "sessions_in_sources",
    "spend_rows_per_cell",
    "spend_values_per_cell",
    "time_decay_credit",
    "touchpoints",
    "visits_with_leads",
]
