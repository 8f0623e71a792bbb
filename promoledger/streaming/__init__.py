"""Continuously maintained daily aggregates over streams of source records."""

from promoledger.streaming.daily import (
    coupon_redemption_stream,
    point_spend_stream,
    read_daily_table,
    signup_cohort_stream,
    valid_order_stream,
)

__all__ = [
    "coupon_redemption_stream",
    "point_spend_stream",
    "read_daily_table",
    "signup_cohort_stream",
    "valid_order_stream",
]
