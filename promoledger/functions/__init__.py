"""Column-level helpers shared by all reports."""

from promoledger.functions.business_time import (
    BusinessWindow,
    business_day,
    calendar,
    days_between,
    in_window,
    parse_day,
    shift_day,
    utc_bound,
)
from promoledger.functions.ratios import fill_zero, rounded_ratio

__all__ = [
    "BusinessWindow",
    "business_day",
    "calendar",
    "days_between",
    "fill_zero",
    "in_window",
    "parse_day",
    "rounded_ratio",
    "shift_day",
    "utc_bound",
]
