"""Valid orders and per-buyer order sequences.

A *valid order* is an ordinary order (``kind = 0``) that has progressed
(``status > 1``) with a known buyer and time.  Stored copies of an order
(rows sharing ``order_id``) are one order.

Per-buyer work is the skew risk here: one bulk account can hold a large
share of all orders.  Two shapes keep every task bounded:

* Reports that need only a buyer's first few orders collapse stored copies
  with a (buyer, order) aggregate and then use a ``row_number`` window with
  a rank limit.  Spark inserts a partial ``WindowGroupLimit`` before the
  window's shuffle, so at most *k* rows per buyer leave each map task,
  however large the buyer and however many copies an order has.
* Full numbering (:func:`sequence_orders`) splits buyers above
  ``hot_rows`` orders into time chunks at approximate quantiles, numbers
  each chunk in its own task and adds the sizes of the earlier chunks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promoledger.functions.business_time import BusinessWindow, business_day, in_window
from promoledger.session import broadcast_if_small, materialize

# Buyers with more valid orders than this are numbered in several chunks.
DEFAULT_HOT_ROWS = 2_000_000
# A hot-buyer split table above this many rows is joined without a broadcast hint.
SPLITS_BROADCAST_MAX_ROWS = 100_000


def valid_order_rows(purchases: DataFrame) -> DataFrame:
    """Purchases rows that count as valid orders, stored copies included."""
    return purchases.where(
        (F.col("kind") == 0)
        & (F.col("status") > 1)
        & F.col("user_id").isNotNull()
        & F.col("created_at").isNotNull()
    )


def valid_orders(purchases: DataFrame) -> DataFrame:
    """One row per valid order, all columns unchanged."""
    return valid_order_rows(purchases).dropDuplicates(["order_id"])


def first_valid_order(purchases: DataFrame) -> DataFrame:
    """Each buyer's earliest valid order time over the whole history.

    ``min`` is indifferent to copies, and partial aggregation reduces a bulk
    buyer to one row per map task before the shuffle.
    """
    return valid_order_rows(purchases).groupBy("user_id").agg(
        F.min("created_at").alias("first_order_at")
    )


def active_users(purchases: DataFrame, window: BusinessWindow) -> DataFrame:
    """Distinct buyers with a valid order in the window."""
    return in_window(valid_order_rows(purchases), "created_at", window).select("user_id").distinct()


def orders_until(purchases: DataFrame, window: BusinessWindow | None, days: int = 0) -> DataFrame:
    """Purchases made at most ``days`` business days after the window's end.

    Orders are numbered from a buyer's first one on, so later orders can't
    change what a report says about the window. The bound is on the raw
    time and reaches the scan.
    """
    if window is None:
        return purchases
    return purchases.where(F.col("created_at") < window.extended_by(days).upper_literal)


def approx_buyers_per_day(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers with a valid order per business day."""
    return valid_order_rows(purchases).groupBy(business_day("created_at").alias("order_day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("buyers")
    )


def first_orders(purchases: DataFrame, k: int) -> DataFrame:
    """Each buyer's first ``k`` valid orders: user_id, order_id, created_at, order_rank.

    Stored copies are collapsed by an aggregate on (buyer, order), which
    partial aggregation reduces map-side however many copies one order has;
    the rank limit then ships at most ``k`` rows per buyer from each map task.
    """
    orders = valid_order_rows(purchases).groupBy("user_id", "order_id").agg(
        F.min("created_at").alias("created_at")
    )
    w = Window.partitionBy("user_id").orderBy("created_at", "order_id")
    ranked = orders.select(
        "user_id", "order_id", "created_at", F.row_number().over(w).alias("order_rank")
    )
    return ranked.where(F.col("order_rank") <= k)


def order_times_per_user(purchases: DataFrame, k: int) -> DataFrame:
    """One row per buyer with ``order_<i>_at`` and ``order_<i>_id`` for i = 1..k (null past the end)."""
    top = first_orders(purchases, k)
    aggs = []
    for i in range(1, k + 1):
        hit = F.col("order_rank") == i
        aggs.append(F.max(F.when(hit, F.col("created_at"))).alias(f"order_{i}_at"))
        aggs.append(F.max(F.when(hit, F.col("order_id"))).alias(f"order_{i}_id"))
    return top.groupBy("user_id").agg(*aggs)


def nth_order(purchases: DataFrame, n: int, window: BusinessWindow) -> DataFrame:
    """Buyers whose n-th valid order falls in the window: user_id, order_id, cohort_day."""
    per_user = order_times_per_user(orders_until(purchases, window), n)
    at = F.col(f"order_{n}_at")
    return per_user.where(window.contains(at)).select(
        "user_id",
        F.col(f"order_{n}_id").alias("order_id"),
        business_day(at, window.offset_hours).alias("cohort_day"),
    )


def _hot_user_splits(valid: DataFrame, hot_rows: int) -> DataFrame | None:
    """Quantile split points of buyers with more than ``hot_rows`` stored orders, or None.

    Stored copies count here: splits only deal rows out, and counting them
    needs no pass that removes copies first.

    Both intermediate tables are bounded (at most ``rows / hot_rows`` buyers,
    each with fewer than ``max_rows / hot_rows`` split points) and are
    materialized once, so the main plan does not recompute them.
    """
    counts = valid.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    hot = materialize(counts.where(F.col("n") > hot_rows))
    top = hot.agg(F.max("n")).first()[0]
    if top is None:
        return None
    chunks = max(2, math.ceil(top / hot_rows))
    fractions = [i / chunks for i in range(1, chunks)]
    splits = (
        valid.join(broadcast_if_small(hot.select("user_id"), SPLITS_BROADCAST_MAX_ROWS), "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.percentile_approx("created_at", fractions, 10_000).alias("splits"))
    )
    return materialize(splits)


def sequence_orders(purchases: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Every valid order numbered within its buyer, with the previous order's time.

    Output: order_id, user_id, created_at, order_rank (1, 2, ... by
    created_at, ties by order_id), previous_created_at (null for the first).
    """
    valid = valid_orders(purchases).select("order_id", "user_id", "created_at")
    order = ["created_at", "order_id"]
    splits = _hot_user_splits(valid_order_rows(purchases).select("user_id", "created_at"), hot_rows)
    if splits is None:
        w = Window.partitionBy("user_id").orderBy(*order)
        return valid.select(
            "order_id",
            "user_id",
            "created_at",
            F.row_number().over(w).alias("order_rank"),
            F.lag("created_at").over(w).alias("previous_created_at"),
        )

    splits = broadcast_if_small(splits, SPLITS_BROADCAST_MAX_ROWS)
    chunked = valid.join(splits, "user_id", "left").select(
        "order_id",
        "user_id",
        "created_at",
        F.coalesce(
            F.size(F.filter("splits", lambda s: s < F.col("created_at"))), F.lit(0)
        ).alias("chunk"),
    )
    w = Window.partitionBy("user_id", "chunk").orderBy(*order)
    local = chunked.select(
        "*",
        F.row_number().over(w).alias("local_rank"),
        F.lag("created_at").over(w).alias("local_previous"),
    )
    # One row per (hot buyer, chunk): bounded by hot buyers x chunks.
    stats = (
        chunked.join(splits.select("user_id"), "user_id", "left_semi")
        .groupBy("user_id", "chunk")
        .agg(F.count(F.lit(1)).alias("chunk_rows"), F.max("created_at").alias("chunk_last"))
    )
    by_chunk = Window.partitionBy("user_id").orderBy("chunk")
    offsets = stats.select(
        "user_id",
        "chunk",
        (F.sum("chunk_rows").over(by_chunk) - F.col("chunk_rows")).alias("rank_offset"),
        F.lag("chunk_last").over(by_chunk).alias("before_chunk"),
    )
    offsets = broadcast_if_small(offsets, SPLITS_BROADCAST_MAX_ROWS)
    joined = local.join(offsets, ["user_id", "chunk"], "left")
    return joined.select(
        "order_id",
        "user_id",
        "created_at",
        (F.col("local_rank") + F.coalesce(F.col("rank_offset"), F.lit(0))).cast("int").alias("order_rank"),
        F.coalesce(F.col("local_previous"), F.col("before_chunk")).alias("previous_created_at"),
    )


def order_sequence(purchases: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """One row per valid order with its rank among the buyer's valid orders."""
    return sequence_orders(purchases, hot_rows).select(
        "order_id", "user_id", "created_at", "order_rank"
    )


def previous_order_gap(
    purchases: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS, offset_hours: int = 9
) -> DataFrame:
    """For every valid order: its day, the buyer's previous order day and the gap in days."""
    seq = sequence_orders(purchases, hot_rows)
    day = business_day("created_at", offset_hours)
    prev = business_day("previous_created_at", offset_hours)
    return seq.select(
        "order_id",
        "user_id",
        day.alias("order_day"),
        prev.alias("previous_order_day"),
        F.datediff(day, prev).alias("gap_days"),
    )


def attach_cohort_day(
    purchases: DataFrame, n: int, hot_rows: int = DEFAULT_HOT_ROWS, offset_hours: int = 9
) -> DataFrame:
    """Every valid order of buyers with at least ``n`` orders, with the day of their n-th.

    The history is numbered once and kept; the n-th orders are picked from it
    and joined back on the buyer, a one-row-per-buyer side that adaptive
    execution broadcasts or splits around a bulk buyer.
    """
    seq = materialize(order_sequence(purchases, hot_rows))
    nth = seq.where(F.col("order_rank") == n).select(
        "user_id", business_day("created_at", offset_hours).alias("cohort_day")
    )
    return seq.join(nth, "user_id", "inner").select(
        "order_id",
        "user_id",
        "order_rank",
        business_day("created_at", offset_hours).alias("order_day"),
        "cohort_day",
    )
