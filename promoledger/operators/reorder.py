"""Chance that a customer orders again soon, learned from how customers behaved before.

Customers are put into classes by the days since their last order and by their number
of orders, both on logarithmic scales. The share of each class that ordered
again after earlier days is the score of its members today. These shares are
exact counts over all customers, so runs agree, and the table of classes is
tiny however many customers there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoledger.functions.business_time import BusinessWindow, business_day, parse_day, shift_day
from promoledger.operators.customers import distinct_valid_orders
from promoledger.operators.orders import orders_until
from promoledger.session import materialize

# The last class of each scale is open: 127 days and more, 128 orders and more.
LONGEST_GAP_CLASS = 7
MOST_ORDERS_CLASS = 14
# Every class counts as if it also held this many customers who behave like the average.
AVERAGE_CUSTOMERS = 5


def _log2(number: Column) -> Column:
    """The whole part of the binary logarithm, from the number's binary digits."""
    return F.length(F.bin(number)) - 1


def reorder_propensity(
    purchases: DataFrame, today, days: int = 14, periods: int = 3, offset_hours: int = 9
) -> DataFrame:
    """user_id and score, the chance of a valid order in the ``days`` after ``today``.

    Covers every customer with a valid order up to ``today``; later orders are
    not read. The shares are learned at the start of each of the last ``periods``
    periods of ``days`` days. Without any earlier customers, every score is 0.5.
    """
    today = parse_day(today)
    known = orders_until(purchases, BusinessWindow.of(today, today, offset_hours=offset_hours))
    starts = [shift_day(today, -days * i) for i in range(periods + 1)]
    day = F.col("day")
    seen = lambda start: F.struct(
        F.lit(start == today).alias("current"),
        F.datediff(F.lit(start), F.max(F.when(day <= F.lit(start), day))).alias("gap"),
        F.count_if(day <= F.lit(start)).alias("orders"),
        (F.count_if((day > F.lit(start)) & (day <= F.lit(shift_day(start, days)))) > 0).cast("int").alias("again"),
    )
    per_customer = (
        distinct_valid_orders(known)
        .select("user_id", business_day("created_at", offset_hours).alias("day"))
        .groupBy("user_id")
        .agg(F.array(*map(seen, starts)).alias("periods"))
    )
    classes = per_customer.select("user_id", F.inline("periods")).where(F.col("orders") > 0).select(
        "user_id",
        "current",
        "again",
        F.least(_log2(F.col("gap") + 1), F.lit(LONGEST_GAP_CLASS)).alias("gap_class"),
        F.least(_log2(F.col("orders") * F.col("orders")), F.lit(MOST_ORDERS_CLASS)).alias("orders_class"),
    )
    # At most (LONGEST_GAP_CLASS + 1) * (MOST_ORDERS_CLASS + 1) rows.
    learned = materialize(
        classes.where("not current")
        .groupBy("gap_class", "orders_class")
        .agg(F.sum("again").alias("again"), F.count(F.lit(1)).alias("customers"))
    )
    average = learned.agg(F.coalesce(F.sum("again") / F.sum("customers"), F.lit(0.5))).first()[0]
    scored = (
        classes.where("current")
        .select("user_id", "gap_class", "orders_class")
        .join(F.broadcast(learned), ["gap_class", "orders_class"], "left")
    )
    count = lambda name: F.coalesce(name, F.lit(0))
    return scored.select(
        "user_id",
        ((count("again") + AVERAGE_CUSTOMERS * F.lit(average)) / (count("customers") + AVERAGE_CUSTOMERS)).alias("score"),
    )
