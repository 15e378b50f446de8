"""Column expressions shared by the reports."""

from clickcredit.functions.calendar import (
    date_text,
    iso_weekday,
    month_name,
    to_day,
    week_start,
    weekday_name,
    weekday_number_sunday_first,
    whole_days_since_day,
)
from clickcredit.functions.exact import (
    rounded_percent,
    rounded_ratio,
    rounded_ratio_long,
    truncated_quotient,
    zero_if_null,
)

__all__ = [
    "date_text",
    "iso_weekday",
    "month_name",
    "rounded_percent",
    "rounded_ratio",
    "rounded_ratio_long",
    "to_day",
    "truncated_quotient",
    "week_start",
    "weekday_name",
    "weekday_number_sunday_first",
    "whole_days_since_day",
    "zero_if_null",
]
