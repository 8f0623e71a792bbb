"""Loyalty point reports: campaign spend and campaign grant usage.

Stored copies of a point use (rows sharing ``use_id``) are one use.  A
campaign grant has a configurable status code (11 for the phone-order
campaign).  Spend counts uses in the window whose grant is a campaign grant
made in the window *or the lookback days before its start*; the use time is
never compared with its grant's time.

A single popular grant can take a large share of uses; the grant join is a
left-semi join on ``grant_id`` whose build side is small enough for an
adaptive broadcast, and otherwise is split around the hot key by adaptive
skew handling.  Sums use partial aggregation, so the hot grant is reduced
per map task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promoledger.functions.business_time import BusinessWindow, business_day, in_window, shift_day
from promoledger.functions.ratios import rounded_ratio
from promoledger.session import materialize

CAMPAIGN_STATUS = 11
LOOKBACK_DAYS = 8


def one_row_per_use(uses: DataFrame) -> DataFrame:
    return uses.dropDuplicates(["use_id"])


def campaign_grants(
    grants: DataFrame, window: BusinessWindow | None = None, status: int = CAMPAIGN_STATUS
) -> DataFrame:
    """Grants with the campaign status, granted in the window when one is given."""
    return in_window(grants.where(F.col("status") == status), "granted_at", window)


def lookback_grants(grants: DataFrame, window: BusinessWindow, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Grants made in the window extended ``lookback_days`` days before its start, any status."""
    return in_window(grants, "granted_at", window.extended(lookback_days))


def campaign_point_uses(
    uses: DataFrame, grants: DataFrame, status: int = CAMPAIGN_STATUS
) -> DataFrame:
    """One row per use of a campaign grant, at any time."""
    keys = campaign_grants(grants, None, status).select("grant_id")
    return one_row_per_use(uses.join(keys, "grant_id", "left_semi")).select(*uses.columns)


def point_spend(
    uses: DataFrame,
    grants: DataFrame,
    window: BusinessWindow,
    lookback_days: int = LOOKBACK_DAYS,
    status: int = CAMPAIGN_STATUS,
) -> DataFrame:
    """Per use day: points spent in the window from recent campaign grants.

    Null amounts are ignored (a day of only nulls sums to null); reversals
    (negative amounts) are included.
    """
    keys = campaign_grants(grants, window.extended(lookback_days), status).select("grant_id")
    # Copies are collapsed first (map-side), so the grant join never sees a
    # heavily copied use as a hot key.
    spent = one_row_per_use(in_window(uses, "used_at", window)).join(keys, "grant_id", "left_semi")
    return spent.groupBy(business_day("used_at", window.offset_hours).alias("used_day")).agg(
        F.sum("used_points").alias("used_amount")
    )


def point_usage(
    uses: DataFrame,
    grants: DataFrame,
    window: BusinessWindow,
    status: int = CAMPAIGN_STATUS,
) -> DataFrame:
    """Per grant day: campaign grants made, grants ever used, points spent on them, usage rate.

    Uses are counted at any time, before or after the window.
    """
    granted = campaign_grants(grants, window, status).select("grant_id", "granted_at")
    spent = (
        one_row_per_use(uses.join(granted.select("grant_id"), "grant_id", "left_semi"))
        .groupBy("grant_id")
        .agg(F.count(F.lit(1)).alias("uses"), F.sum("used_points").alias("points"))
    )
    per_grant = granted.join(spent, "grant_id", "left")
    out = per_grant.groupBy(business_day("granted_at", window.offset_hours).alias("granted_day")).agg(
        F.count(F.lit(1)).alias("granted_count"),
        F.count_if(F.col("uses") > 0).alias("used_count"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("bigint").alias("used_amount"),
    )
    return out.withColumn("usage_rate", rounded_ratio("used_count", "granted_count"))


def uses_per_day(uses: DataFrame, offset_hours: int = 9) -> DataFrame:
    """Per use day: uses, uses with a known amount, and the points spent."""
    return one_row_per_use(uses).groupBy(business_day("used_at", offset_hours).alias("used_day")).agg(
        F.count(F.lit(1)).alias("use_count"),
        F.count("used_points").alias("points_count"),
        F.sum("used_points").alias("used_points"),
    )


def uses_in_report_terms(uses: DataFrame, offset_hours: int = 9) -> DataFrame:
    """One row per use: use_id, grant_id, used_day, used_amount."""
    return one_row_per_use(uses).select(
        "use_id",
        "grant_id",
        business_day("used_at", offset_hours).alias("used_day"),
        F.col("used_points").alias("used_amount"),
    )


def points_per_grant_and_day(uses: DataFrame, offset_hours: int = 9) -> DataFrame:
    """grant_id, day and the points spent.

    Joins with grants take these sums, so a grant with a large share of all uses is no hot key.
    """
    day = business_day("used_at", offset_hours).alias("day")
    return uses.select("use_id", "grant_id", "used_points", day).distinct().groupBy("grant_id", "day").agg(
        F.coalesce(F.sum("used_points"), F.lit(0)).alias("points")
    )


def point_liability(grants: DataFrame, uses: DataFrame, offset_hours: int = 9) -> DataFrame:
    """Per grant type and day: points granted, points used, and those still outstanding at the day's end.

    Every type has every day from the first to the last with any grant or use
    of a known grant. Uses may come before their grant, so the balance can be negative.
    """
    none = F.lit(0).cast("bigint")
    granted = grants.select(
        "status", business_day("granted_at", offset_hours).alias("day"), F.col("granted_points"), none.alias("used_points")
    )
    used = points_per_grant_and_day(uses, offset_hours).join(grants.select("grant_id", "status"), "grant_id").select(
        "status", "day", none.alias("granted_points"), F.col("points").alias("used_points")
    )

    def per_day(rows: DataFrame) -> DataFrame:
        sums = [F.coalesce(F.sum(c), none).alias(c) for c in ("granted_points", "used_points")]
        return rows.groupBy("status", "day").agg(*sums)

    # One row per type and day: few enough to keep, and for windows over all of them.
    changes = materialize(per_day(granted.unionByName(used)))
    everything = Window.partitionBy(F.lit(0))
    ends = changes.select("status", F.min("day").over(everything).alias("first"), F.max("day").over(everything).alias("last")).distinct()
    calendar = ends.select(
        "status", F.explode(F.sequence("first", "last")).alias("day"), none.alias("granted_points"), none.alias("used_points")
    )
    so_far = Window.partitionBy("status").orderBy("day")
    return per_day(changes.unionByName(calendar)).withColumn(
        "outstanding_points", F.sum(F.col("granted_points") - F.col("used_points")).over(so_far)
    )


def weekly_point_spend(
    uses: DataFrame,
    grants: DataFrame,
    start,
    weeks: int,
    lookback_days: int = LOOKBACK_DAYS,
    status: int = CAMPAIGN_STATUS,
    offset_hours: int = 9,
) -> DataFrame:
    """Spend of ``weeks`` consecutive seven-day windows from ``start`` in one pass.

    Each use belongs to the week of its use day; its grant must be a
    campaign grant whose day lies from ``lookback_days`` before that week's
    start to the week's end, exactly as if each week had been run alone.
    Output: used_day, week (0-based), used_amount (null when all amounts are null).
    """
    window = BusinessWindow.of(start, shift_day(start, 7 * weeks - 1), offset_hours=offset_hours)
    first = F.lit(window.start)
    use_day = business_day("used_at", offset_hours)
    # Copies are collapsed before the grant join, so a heavily copied use
    # never becomes a hot join key.
    in_range = one_row_per_use(
        in_window(uses, "used_at", window).select(
            "use_id", "grant_id", "used_points", use_day.alias("used_day")
        )
    )
    week = F.floor(F.datediff(F.col("used_day"), first) / 7).cast("int")
    keyed = in_range.withColumn("week", week)
    camp = campaign_grants(grants, window.extended(lookback_days), status).select(
        "grant_id", business_day("granted_at", offset_hours).alias("grant_day")
    )
    week_start = F.date_add(first, F.col("week") * 7)
    matched = keyed.join(camp, "grant_id", "inner").where(
        (F.col("grant_day") >= F.date_sub(week_start, lookback_days))
        & (F.col("grant_day") <= F.date_add(week_start, 6))
    )
    return matched.groupBy("used_day", "week").agg(F.sum("used_points").alias("used_amount"))

