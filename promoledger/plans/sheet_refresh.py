"""Refreshing report sheets from the sources.

Each refresh computes a report for a window and writes it into a cell table
by key (see :mod:`promoledger.sinks.report_cells`).  The functions take the
current cell table and return the new one; :class:`ReportStore` persists it.
An empty report writes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoledger.functions.business_time import BusinessWindow
from promoledger.operators.classify import COUPON_CATEGORY_RULES, Classifier
from promoledger.operators.cohorts import repeat_conversion, signup_conversion
from promoledger.operators.coupon_reports import (
    USAGE_METRICS,
    coupon_spend_long,
    coupon_usage,
    coupon_usage_wide,
)
from promoledger.operators.coupons import coupon_issuance, coupon_redemptions
from promoledger.operators.points import point_spend, point_usage
from promoledger.operators.reshape import align_calendar, pivot_sum, present_labels
from promoledger.session import materialize
from promoledger.sinks.report_cells import upsert_blocks, upsert_columns, upsert_rows
from promoledger.sources.tables import Sources

# Header names of the grant-usage measures on the campaign sheet.
GRANT_HEADERS = {
    "granted_count": "grant_granted_count",
    "used_count": "grant_used_count",
    "used_amount": "grant_used_amount",
    "usage_rate": "grant_usage_rate",
}


def _is_empty(df: DataFrame) -> bool:
    return df.limit(1).count() == 0


def refresh_coupon_spend(
    spark: SparkSession,
    src: Sources,
    target: DataFrame,
    sheet: str,
    window: BusinessWindow,
    coupon_ids: Iterable | None = None,
    coupon_group_ids: Iterable | None = None,
    classifier: Classifier = COUPON_CATEGORY_RULES,
    written_at: dt.datetime | None = None,
    dimension: str | None = None,
) -> DataFrame:
    """Redeemed value per day and category, every window day, written column by column."""
    redemptions = coupon_redemptions(
        src.issued_coupons, src.coupons, src.coupon_issues, window, coupon_ids, coupon_group_ids, dimension
    )
    long = materialize(coupon_spend_long(redemptions, classifier))
    labels = present_labels(long, "category")
    if not labels:
        return target
    wide = pivot_sum(long, "used_day", "category", "used_amount", labels, fill=0)
    aligned = align_calendar(spark, wide, "used_day", window.start, window.end)
    return upsert_columns(target, sheet, aligned, "used_day", written_at, keys_unique=True)


def refresh_coupon_usage(
    spark: SparkSession,
    src: Sources,
    target: DataFrame,
    sheet: str,
    window: BusinessWindow,
    coupon_ids: Iterable | None = None,
    coupon_group_ids: Iterable | None = None,
    classifier: Classifier = COUPON_CATEGORY_RULES,
    written_at: dt.datetime | None = None,
    dimension: str | None = None,
) -> DataFrame:
    """Usage blocks per category present, every window day, zero where a day has no row."""
    issuance = coupon_issuance(
        src.issued_coupons, src.coupons, src.coupon_issues, window, coupon_ids, coupon_group_ids, dimension
    )
    usage = materialize(coupon_usage(issuance, classifier))
    labels = present_labels(usage, "category")
    if not labels:
        return target
    wide = coupon_usage_wide(usage, labels)
    aligned = align_calendar(spark, wide, "issued_day", window.start, window.end)
    blocks = F.array(
        *[
            F.struct(
                F.lit(c).alias("category"),
                *[F.col(f"`{c}__{m}`").alias(m) for m in USAGE_METRICS],
            )
            for c in labels
        ]
    )
    long = aligned.select("issued_day", F.explode(blocks).alias("b")).select("issued_day", "b.*")
    return upsert_blocks(
        target,
        sheet,
        long,
        "issued_day",
        "category",
        USAGE_METRICS,
        written_at,
        keys_unique=True,
        categories=labels,
    )


def refresh_signup_funnel(
    spark: SparkSession,
    src: Sources,
    target: DataFrame,
    sheet: str,
    window: BusinessWindow,
    written_at: dt.datetime | None = None,
) -> DataFrame:
    """Signup funnel rows, written by whole rows for the reported days."""
    rows = materialize(signup_conversion(src.users, src.purchases, window))
    if _is_empty(rows):
        return target
    return upsert_rows(target, sheet, rows, "cohort_day", written_at, keys_unique=True)


def refresh_repeat_funnel(
    spark: SparkSession,
    src: Sources,
    target: DataFrame,
    sheet: str,
    window: BusinessWindow,
    n: int,
    written_at: dt.datetime | None = None,
) -> DataFrame:
    """Repeat-order funnel rows for order number ``n``, written by whole rows."""
    rows = materialize(repeat_conversion(src.purchases, n, window))
    if _is_empty(rows):
        return target
    return upsert_rows(target, sheet, rows, "cohort_day", written_at, keys_unique=True)


def refresh_point_campaign(
    spark: SparkSession,
    src: Sources,
    target: DataFrame,
    sheet: str,
    spend_window: BusinessWindow,
    grant_window: BusinessWindow,
    written_at: dt.datetime | None = None,
) -> DataFrame:
    """Daily campaign spend (``used_amount``), then grant usage (``grant_*``) per grant day.

    Both parts are aligned to their window's calendar, so every day of each
    window is written, with 0 on days without spend or grants.
    """
    spend = point_spend(src.point_uses, src.point_grants, spend_window)
    aligned = materialize(align_calendar(spark, spend, "used_day", spend_window.start, spend_window.end))
    out = upsert_columns(target, sheet, aligned, "used_day", written_at, keys_unique=True)
    usage = point_usage(src.point_uses, src.point_grants, grant_window)
    renamed = usage.select("granted_day", *[F.col(k).alias(v) for k, v in GRANT_HEADERS.items()])
    aligned = materialize(
        align_calendar(spark, renamed, "granted_day", grant_window.start, grant_window.end)
    )
    return upsert_columns(out, sheet, aligned, "granted_day", written_at, keys_unique=True)
