"""The daily growth summary: one row per business day of a period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoledger.functions.business_time import BusinessWindow, business_day, calendar, in_window
from promoledger.operators.coupons import USED, distinct_coupons
from promoledger.operators.orders import first_valid_order, orders_until, valid_order_rows
from promoledger.operators.points import CAMPAIGN_STATUS

SUMMARY_MEASURES = (
    "signups",
    "valid_orders",
    "buyers",
    "first_orders",
    "coupons_issued",
    "coupons_used",
    "coupon_value_used",
    "campaign_points",
)


def _measure(df: DataFrame, **values) -> DataFrame:
    """Per-day partial rows carrying zeros for every measure not given."""
    cols = [F.col("day")]
    for m in SUMMARY_MEASURES:
        cols.append((values[m] if m in values else F.lit(0)).cast("bigint").alias(m))
    return df.select(*cols)


def daily_growth_summary(
    spark: SparkSession,
    users: DataFrame,
    purchases: DataFrame,
    issued: DataFrame,
    grants: DataFrame,
    uses: DataFrame,
    window: BusinessWindow,
    campaign_status: int = CAMPAIGN_STATUS,
) -> DataFrame:
    """Signups, orders, buyers, first orders, coupons and campaign points per day.

    Each measure is aggregated to one row per day on its own table, the
    small per-day results are unioned and summed, and the window's calendar
    supplies zero rows for quiet days.  Nothing joins fact tables to each other
    except the campaign-grant semi-join.
    """
    off = window.offset_hours

    def day_of(col):
        return business_day(col, off).alias("day")

    signups = in_window(users, "created_at", window).groupBy(day_of("created_at")).agg(
        F.count(F.lit(1)).alias("n")
    )
    orders = (
        in_window(valid_order_rows(purchases), "created_at", window)
        .dropDuplicates(["order_id"])
        .groupBy(day_of("created_at"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers"))
    )
    firsts = (
        in_window(first_valid_order(orders_until(purchases, window)), "first_order_at", window)
        .groupBy(day_of("first_order_at"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    issued_days = (
        in_window(issued, "issued_at", window)
        .groupBy(day_of("issued_at"))
        .agg(F.count_distinct("issued_id").alias("n"))
    )
    redeemed = distinct_coupons(
        in_window(issued.where(F.col("status") == USED), "used_at", window),
        "issued_id",
        "used_at",
        "benefit",
    )
    used_days = redeemed.groupBy(day_of("used_at")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("benefit"), F.lit(0)).alias("v")
    )
    campaign = grants.where(F.col("status") == campaign_status).select("grant_id")
    points = (
        in_window(uses, "used_at", window)
        .join(campaign, "grant_id", "left_semi")
        .dropDuplicates(["use_id"])
        .groupBy(day_of("used_at"))
        .agg(F.coalesce(F.sum("used_points"), F.lit(0)).alias("n"))
    )
    days = calendar(spark, window.start, window.end, "day")
    parts = [
        _measure(days),
        _measure(signups, signups=F.col("n")),
        _measure(orders, valid_orders=F.col("orders"), buyers=F.col("buyers")),
        _measure(firsts, first_orders=F.col("n")),
        _measure(issued_days, coupons_issued=F.col("n")),
        _measure(used_days, coupons_used=F.col("n"), coupon_value_used=F.col("v")),
        _measure(points, campaign_points=F.col("n")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("day").agg(*[F.sum(m).cast("bigint").alias(m) for m in SUMMARY_MEASURES])
