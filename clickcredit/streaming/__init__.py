"""Structured Streaming jobs that keep attribution and traffic current."""

from clickcredit.streaming.jobs import (
    StreamFolders,
    current_daily_visits,
    daily_visits_stream,
    last_paid_click_stream,
    read_visit_stream,
    start_daily_visits,
    start_last_paid_click,
)
from clickcredit.streaming.visitor_table import add_visits, read_attribution

__all__ = [
    "StreamFolders",
    "add_visits",
    "current_daily_visits",
    "daily_visits_stream",
    "last_paid_click_stream",
    "read_attribution",
    "read_visit_stream",
    "start_daily_visits",
    "start_last_paid_click",
]
