"""Signup and repeat-order cohort funnels.

Signup funnel: users of an eligible level who signed up in the window form a
cohort per signup day; each user's *first valid order over the whole
history* (not just the window) gives the gap in calendar days, negative when
the order came first.  Repeat funnel: users whose n-th valid order falls in
the window form a cohort per day of that order; the gap runs to order n+1,
which may fall after the window.

Counts per horizon are cumulative (``gap <= k``), computed in one pass with
one conditional count per horizon.  By default a cohort day whose shortest
horizon has no conversion is left out, as the reports have always done;
``keep_empty_cohorts=True`` returns it with its real size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoledger.functions.business_time import BusinessWindow, business_day, in_window
from promoledger.operators.orders import (
    first_valid_order,
    orders_until,
    order_times_per_user,
)

SIGNUP_HORIZONS = (4, 7, 10)
REPEAT_HORIZONS = (4, 7, 10, 14)
ORDINARY_LEVEL = 1


def horizon_columns(gap: Column, horizons: Sequence[int]) -> list[Column]:
    return [F.count_if(gap <= k).alias(f"within_{k}d") for k in horizons]


def _drop_empty(df: DataFrame, horizons: Sequence[int], keep_empty: bool) -> DataFrame:
    if keep_empty:
        return df
    return df.where(F.col(f"within_{min(horizons)}d") > 0)


def signup_cohort(
    users: DataFrame,
    window: BusinessWindow | None,
    level: int | None = ORDINARY_LEVEL,
    offset_hours: int = 9,
) -> DataFrame:
    """Users of ``level`` who signed up in the window: user_id, cohort_day."""
    eligible = users.where(F.col("created_at").isNotNull())
    if level is not None:
        eligible = eligible.where(F.col("level") == level)
    return in_window(eligible, "created_at", window).select(
        "user_id", business_day("created_at", offset_hours).alias("cohort_day")
    )


def join_first_order(
    users: DataFrame,
    purchases: DataFrame,
    window: BusinessWindow | None = None,
    level: int | None = ORDINARY_LEVEL,
    offset_hours: int = 9,
    horizon: int | None = None,
) -> DataFrame:
    """Cohort users with the day of their first valid order (null when none).

    With a ``horizon``, first orders more than so many days after the window
    are not looked for, and their days stay null.
    """
    cohort = signup_cohort(users, window, level, offset_hours)
    history = purchases if horizon is None else orders_until(purchases, window, horizon)
    first = first_valid_order(history).select(
        "user_id", business_day("first_order_at", offset_hours).alias("first_order_day")
    )
    return cohort.join(first, "user_id", "left")


def signup_gaps(
    users: DataFrame,
    purchases: DataFrame,
    window: BusinessWindow | None = None,
    level: int | None = ORDINARY_LEVEL,
    offset_hours: int = 9,
    horizon: int | None = None,
) -> DataFrame:
    """Cohort users with first order day and the signed gap in days."""
    joined = join_first_order(users, purchases, window, level, offset_hours, horizon)
    return joined.withColumn("gap_days", F.datediff("first_order_day", "cohort_day"))


def within_horizon(
    users: DataFrame, purchases: DataFrame, window: BusinessWindow, horizon: int
) -> DataFrame:
    """Cohort users whose first valid order came at most ``horizon`` days after signup."""
    gaps = signup_gaps(users, purchases, window, horizon=horizon)
    return gaps.where(F.col("gap_days") <= horizon).select(
        "user_id", "cohort_day", "first_order_day", "gap_days"
    )


def days_between_signup_and_first_order(
    users: DataFrame, purchases: DataFrame, offset_hours: int = 9
) -> DataFrame:
    """Every user with a valid order: days from signup to first order (null without signup time)."""
    first = first_valid_order(purchases)
    return users.join(first, "user_id", "inner").select(
        "user_id",
        F.datediff(
            business_day("first_order_at", offset_hours), business_day("created_at", offset_hours)
        ).alias("gap_days"),
    )


def signup_conversion(
    users: DataFrame,
    purchases: DataFrame,
    window: BusinessWindow | None,
    horizons: Sequence[int] = SIGNUP_HORIZONS,
    keep_empty_cohorts: bool = False,
    level: int | None = ORDINARY_LEVEL,
) -> DataFrame:
    """Per signup day: cohort size and users converting within each horizon."""
    offset = 9 if window is None else window.offset_hours
    gaps = signup_gaps(users, purchases, window, level, offset, max(horizons))
    out = gaps.groupBy("cohort_day").agg(
        F.count(F.lit(1)).alias("cohort_size"), *horizon_columns(F.col("gap_days"), horizons)
    )
    return _drop_empty(out, horizons, keep_empty_cohorts)


def _repeat_rows(per_user: DataFrame, ns: Sequence[int], window: BusinessWindow) -> DataFrame:
    """One row per (n, cohort user): n, cohort_day, gap_days to order n+1.

    All order numbers come from the same per-buyer row through one explode,
    so the ranking is computed once however many funnels are asked for.
    """
    pairs = F.array(
        *[
            F.struct(
                F.lit(n).alias("n"),
                F.col(f"order_{n}_at").alias("nth_at"),
                F.col(f"order_{n + 1}_at").alias("next_at"),
            )
            for n in ns
        ]
    )
    rows = per_user.select(F.explode(pairs).alias("p")).select("p.*")
    day = business_day("nth_at", window.offset_hours)
    return rows.where(window.contains("nth_at")).select(
        "n",
        day.alias("cohort_day"),
        F.datediff(business_day("next_at", window.offset_hours), day).alias("gap_days"),
    )


def repeat_conversion(
    purchases: DataFrame,
    n: int,
    window: BusinessWindow,
    horizons: Sequence[int] = REPEAT_HORIZONS,
    keep_empty_cohorts: bool = False,
) -> DataFrame:
    """Per day of the n-th valid order: cohort size and next orders within each horizon."""
    if n < 1:
        raise ValueError("n counts orders from 1")
    history = orders_until(purchases, window, max(horizons))
    rows = _repeat_rows(order_times_per_user(history, n + 1), [n], window)
    out = rows.groupBy("cohort_day").agg(
        F.count(F.lit(1)).alias("cohort_size"), *horizon_columns(F.col("gap_days"), horizons)
    )
    return _drop_empty(out, horizons, keep_empty_cohorts)


def repeat_conversion_ladder(
    purchases: DataFrame,
    ns: Sequence[int],
    window: BusinessWindow,
    horizons: Sequence[int] = REPEAT_HORIZONS,
    keep_empty_cohorts: bool = True,
) -> DataFrame:
    """Repeat funnels for several order numbers from one ranking pass."""
    ns = sorted(set(ns))
    history = orders_until(purchases, window, max(horizons))
    per_user = order_times_per_user(history, max(ns) + 1)
    rows = _repeat_rows(per_user, ns, window)
    out = rows.groupBy("n", "cohort_day").agg(
        F.count(F.lit(1)).alias("cohort_size"), *horizon_columns(F.col("gap_days"), horizons)
    )
    return _drop_empty(out, horizons, keep_empty_cohorts)


def conversion_rates(funnel: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """A funnel's counts as shares of the cohort, rounded half to even at three decimals."""
    from promoledger.functions.ratios import rounded_ratio

    return funnel.select(
        "*",
        *[rounded_ratio(f"within_{k}d", "cohort_size").alias(f"rate_{k}d") for k in horizons],
    )
