"""What coupon holders order before and after they get a coupon.

A coupon's periods hold all orders of its holder within some days. Pairing
coupons with orders would make a bulk account's rows grow with the square of
its size. Here every holder's orders are counted up over time instead, and a
period is the difference of two counts: three marks per coupon, whatever it covers.
The counting runs within hours first, then over the hours' totals, of which an
account has few however much it does. The number of partitions follows the
tables' size. So no task needs all orders or coupons of one account, nor more
memory for larger tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promoledger.functions.business_time import BusinessWindow, in_window
from promoledger.operators.coupons import USED, distinct_coupons
from promoledger.operators.customers import distinct_valid_orders

#: About so many marks and orders are counted in one task.
TASK_ROWS = 1_000_000


def _marks(issued: DataFrame, window: BusinessWindow, days: int) -> DataFrame:
    """Per coupon the start, middle and end of its periods, with the sign that the count there has in each."""
    held = in_window(issued.where(F.col("user_id").isNotNull()), "issued_at", window)
    same = ["coupon_id", F.coalesce(F.col("status") == USED, F.lit(False)).alias("redeemed"), "user_id", "issued_at"]
    alike = distinct_coupons(held, "issued_id", "coupon_id", "user_id", "issued_at", "status").groupBy(*same).agg(
        F.count(F.lit(1)).alias("issued")
    )
    period = F.make_dt_interval(F.lit(days))
    mark = lambda at, before, after: F.struct(at.alias("at"), F.lit(before).alias("before"), F.lit(after).alias("after"))
    at = F.col("issued_at")
    marks = F.inline(F.array(mark(at - period, -1, 0), mark(at, 1, -1), mark(at + period, 0, 1)))
    return alike.select("user_id", "coupon_id", "redeemed", "issued", marks)


def coupon_order_lift(issued: DataFrame, purchases: DataFrame, window: BusinessWindow, days: int = 14) -> DataFrame:
    """Per coupon and whether it was redeemed: its holders' orders in the ``days`` before and after they got it.

    Covers coupons issued in ``window``. An order counts once for every coupon it is near.
    """
    marks = _marks(issued, window, days)
    near = in_window(purchases, "created_at", window.extended(days).extended_by(days))
    orders = distinct_valid_orders(near).groupBy("user_id", F.col("created_at").alias("at")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("paid_amount").alias("amount")
    )
    tasks = (3 * issued.count() + purchases.count()) // TASK_ROWS + 1
    tasks = max(tasks, int(issued.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    events = marks.unionByName(orders, allowMissingColumns=True).withColumn(
        "hour", F.unix_date(F.col("at").cast("date")) * 24 + F.hour("at")
    ).repartition(tasks, "user_id", "hour")
    measures = ("orders", "amount")
    so_far = lambda m, over, name: F.coalesce(F.sum(m).over(over), F.lit(0)).alias(f"{m}_{name}")
    # Marks come before orders of the same instant: a count covers what is strictly earlier.
    earlier = Window.partitionBy("user_id", "hour").orderBy("at", F.col("orders").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    counted = events.select("*", *[so_far(m, earlier, "in_hour") for m in measures]).where(F.col("coupon_id").isNotNull())

    hours = events.groupBy("user_id", "hour").agg(*[F.sum(m).alias(m) for m in measures]).repartition(tasks, "user_id")
    past_hours = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    past = hours.select("user_id", "hour", *[so_far(m, past_hours, "past") for m in measures])

    def total(m: str, side: str) -> Column:
        count = F.col(f"{m}_in_hour") + F.col(f"{m}_past")
        return F.sum(F.col("issued") * F.col(side) * count).cast("bigint").alias(f"{m}_{side}")

    out = counted.join(past, ["user_id", "hour"]).groupBy("coupon_id", "redeemed").agg(
        F.sum(F.when(F.col("before") == 1, F.col("issued"))).alias("issued_count"),
        *[total(m, side) for m in measures for side in ("before", "after")],
    )
    return out.withColumn(
        "lift_per_coupon", (F.col("amount_after") - F.col("amount_before")).cast("double") / F.col("issued_count")
    )
