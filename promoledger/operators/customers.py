"""Reports with one row per customer, or per day, week or month of new customers.

They bring several fact tables together: orders, coupons and points. Each one
is first reduced to one row per customer and period, in which stored copies
count once. Only then are the tables joined, so no row of one table multiplies
the rows of another, and a customer with a large share of all records reaches the
join as a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promoledger.functions.business_time import business_day
from promoledger.functions.ratios import rounded_ratio
from promoledger.operators.cohorts import ORDINARY_LEVEL, signup_cohort
from promoledger.operators.coupons import USED, distinct_coupons
from promoledger.operators.orders import first_valid_order, valid_order_rows
from promoledger.operators.points import CAMPAIGN_STATUS, campaign_grants, points_per_grant_and_day


def _sum(column: str | Column) -> Column:
    """A sum that is 0, not null, when there is nothing to add."""
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")


def distinct_valid_orders(purchases: DataFrame) -> DataFrame:
    """user_id, created_at and paid_amount of every valid order, stored copies collapsed map-side."""
    return valid_order_rows(purchases).groupBy("user_id", "order_id").agg(
        F.min("created_at").alias("created_at"), F.max("paid_amount").alias("paid_amount")
    )


def campaign_points_per_user(
    uses: DataFrame, grants: DataFrame, status: int = CAMPAIGN_STATUS, offset_hours: int = 9
) -> DataFrame:
    """Points that owners of campaign grants spent from them: user_id, day, point_amount."""
    per_grant = points_per_grant_and_day(uses, offset_hours)
    owners = campaign_grants(grants, None, status).where(F.col("user_id").isNotNull()).select("grant_id", "user_id")
    return per_grant.join(owners, "grant_id").groupBy("user_id", "day").agg(_sum("points").alias("point_amount"))


def acquisition_cost(
    purchases: DataFrame,
    issued: DataFrame,
    grants: DataFrame,
    uses: DataFrame,
    status: int = CAMPAIGN_STATUS,
    offset_hours: int = 9,
) -> DataFrame:
    """Per day of first orders: customers won, and the coupon value and campaign points spent on them.

    What a customer redeems counts up to and including the day of their first
    valid order; later coupons and points keep a customer, they don't win one.
    """
    first = first_valid_order(purchases).select(
        "user_id", business_day("first_order_at", offset_hours).alias("first_order_day")
    )
    redeemed = issued.where((F.col("status") == USED) & F.col("used_at").isNotNull() & F.col("user_id").isNotNull())
    coupons = (
        distinct_coupons(redeemed, "issued_id", "user_id", "used_at", "benefit")
        .groupBy("user_id", business_day("used_at", offset_hours).alias("day"))
        .agg(_sum("benefit").alias("coupon_amount"))
    )
    points = campaign_points_per_user(uses, grants, status, offset_hours)
    spent = coupons.unionByName(points, allowMissingColumns=True)
    per_customer = (
        first.join(spent, "user_id", "left")
        .groupBy("user_id", "first_order_day")
        .agg(*[_sum(F.when(F.col("day") <= F.col("first_order_day"), F.col(c))).alias(c) for c in ("coupon_amount", "point_amount")])
    )
    per_day = per_customer.groupBy("first_order_day").agg(
        F.count(F.lit(1)).alias("new_customers"), _sum("coupon_amount").alias("coupon_amount"), _sum("point_amount").alias("point_amount")
    )
    return per_day.withColumn(
        "cost_per_customer", (F.col("coupon_amount") + F.col("point_amount")).cast("double") / F.col("new_customers")
    )


def customer_profile(
    users: DataFrame,
    purchases: DataFrame,
    issued: DataFrame,
    grants: DataFrame,
    uses: DataFrame,
    status: int = CAMPAIGN_STATUS,
    offset_hours: int = 9,
) -> DataFrame:
    """One row per account with its orders, coupons and campaign points; zeros where there are none."""
    orders = distinct_valid_orders(purchases).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("valid_orders"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
        _sum("paid_amount").alias("paid_amount"),
    )
    used = F.col("status") == USED
    coupons = distinct_coupons(issued.where("user_id is not null"), "issued_id", "user_id", "status", "benefit").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("coupons_issued"),
        F.count_if(used).alias("coupons_used"),
        _sum(F.when(used, F.col("benefit"))).alias("coupon_amount"),
    )
    points = campaign_points_per_user(uses, grants, status, offset_hours).groupBy("user_id").agg(_sum("point_amount").alias("campaign_points"))
    joined = users.join(orders, "user_id", "left").join(coupons, "user_id", "left").join(points, "user_id", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return joined.select(
        "user_id",
        "level",
        business_day("created_at", offset_hours).alias("signup_day"),
        count("valid_orders"),
        "first_order_at",
        "last_order_at",
        *map(count, ("paid_amount", "coupons_issued", "coupons_used", "coupon_amount", "campaign_points")),
    )


def _monday(day: Column) -> Column:
    return F.date_trunc("week", day).cast("date")


def signup_retention(
    users: DataFrame, purchases: DataFrame, level: int | None = ORDINARY_LEVEL, offset_hours: int = 9
) -> DataFrame:
    """Of each week's signups, how many ordered in the signup week and in every week after it.

    Weeks start on Monday. A week without an active user has no row, except
    the signup week, so every cohort appears.
    """
    cohort = signup_cohort(users, None, level, offset_hours).select("user_id", _monday(F.col("cohort_day")).alias("cohort_week"))
    # One row per customer and week, however many orders that holds; copies add nothing.
    active = valid_order_rows(purchases).select("user_id", _monday(business_day("created_at", offset_hours)).alias("week")).distinct()
    weeks = F.datediff("week", "cohort_week") / 7
    counted = (
        cohort.join(active, "user_id")
        .where(F.col("week") >= F.col("cohort_week"))
        .groupBy("cohort_week", weeks.cast("int").alias("week_offset"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    signup_week = sizes.select("cohort_week", F.lit(0).alias("week_offset"), F.lit(0).cast("bigint").alias("active_users"))
    rows = counted.unionByName(signup_week).groupBy("cohort_week", "week_offset").agg(F.sum("active_users").alias("active_users"))
    return rows.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_size", "active_users", rounded_ratio("active_users", "cohort_size").alias("retention_rate")
    )


def customer_lifetime_value(purchases: DataFrame, offset_hours: int = 9) -> DataFrame:
    """Per month of first orders and month since: active customers, their spending, and its running sum per customer.

    Every cohort has a row for each month up to the last one with a valid
    order, also for months in which none of its customers ordered.
    """
    month = F.date_trunc("month", business_day("created_at", offset_hours)).cast("date")
    monthly = distinct_valid_orders(purchases).groupBy("user_id", month.alias("month")).agg(_sum("paid_amount").alias("paid_amount"))
    # A customer has few months, so this window stays small for bulk buyers too.
    monthly = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    months_between = lambda later, earlier: ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
    rows = monthly.groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), _sum("paid_amount").alias("paid_amount")
    )
    # From here on there is one row per pair of months, few enough for one window over all of them.
    rows = rows.withColumn("last_month", F.max("month").over(Window.partitionBy(F.lit(0))))
    calendar = rows.where(F.col("month") == F.col("cohort_month")).select(
        "cohort_month",
        F.col("active_customers").alias("customers"),
        F.explode(F.sequence(F.lit(0), months_between("last_month", "cohort_month"))).alias("month_offset"),
    )
    found = rows.select("cohort_month", months_between("month", "cohort_month").alias("month_offset"), "active_customers", "paid_amount")
    filled = calendar.join(found, ["cohort_month", "month_offset"], "left").select(
        "cohort_month",
        "month_offset",
        "customers",
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        F.coalesce("paid_amount", F.lit(0)).cast("bigint").alias("paid_amount"),
    )
    so_far = F.sum("paid_amount").over(Window.partitionBy("cohort_month").orderBy("month_offset"))
    return filled.withColumn("cumulative_amount", so_far).withColumn(
        "value_per_customer", F.col("cumulative_amount").cast("double") / F.col("customers")
    )
