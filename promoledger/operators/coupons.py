"""Coupon selection, catalog and history joins, redemption and issuance measures.

The issue history can hold zero, one or several rows per issued coupon.
Reports count a coupon once per history row (a coupon without history drops
out), which is how the figures have always been defined, so history is never
deduplicated.  Stored copies of an issued coupon (rows sharing
``issued_id``) are collapsed to one coupon first.

Plan shape: time and status filters on the raw columns reach the scan; the
coupon catalog, a fixed-size dimension, is broadcast behind a row-count
check; the copy removal shuffles on ``issued_id`` and the history join
reuses that partitioning, so the issued side is shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoledger.functions.business_time import BusinessWindow, business_day, in_window
from promoledger.session import broadcast_if_small

# A coupon catalog above this many rows is joined without a broadcast hint.
CATALOG_BROADCAST_MAX_ROWS = 200_000

USED, AVAILABLE, EXPIRED = "USED", "AVAILABLE", "EXPIRED"


def distinct_coupons(issued: DataFrame, *columns: str) -> DataFrame:
    """One row per issued coupon, keeping only ``columns`` (which must include ``issued_id``).

    Rows sharing ``issued_id`` are stored copies, so a ``distinct`` over the
    projection removes them with a hash aggregate over just these columns.
    Use it where coupons are only aggregated afterwards; before a join on
    ``issued_id`` the key-based ``dropDuplicates`` leaves the rows
    partitioned and sorted for that join.
    """
    if "issued_id" not in columns:
        raise ValueError("distinct coupons need issued_id among the columns")
    return issued.select(*columns).distinct()


def _ids(values: Iterable | None) -> list | None:
    return None if values is None else list(values)


def select_by_ids(issued: DataFrame, coupon_ids: Iterable) -> DataFrame:
    """Issued coupons whose ``coupon_id`` is listed; an empty list selects nothing."""
    ids = list(coupon_ids)
    if not ids:
        return issued.where(F.lit(False))
    return issued.where(F.col("coupon_id").isin(ids))


def catalog_for_groups(catalog: DataFrame, coupon_group_ids: Iterable) -> DataFrame:
    """Catalog rows of the listed coupon groups; an empty list selects nothing."""
    groups = list(coupon_group_ids)
    if not groups:
        return catalog.where(F.lit(False))
    return catalog.where(F.col("coupon_group_id").isin(groups))


def join_coupon_catalog(issued: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach ``coupon_name`` and ``coupon_group_id``; coupons missing from the catalog drop out."""
    dim = broadcast_if_small(
        catalog.select("coupon_id", "coupon_name", "coupon_group_id"),
        CATALOG_BROADCAST_MAX_ROWS,
    )
    return issued.join(dim, "coupon_id", "inner")


def join_issue_history(issued: DataFrame, history: DataFrame) -> DataFrame:
    """One row per history row of each issued coupon, with its ``issue_kind``."""
    return issued.join(history.select("issued_id", "issue_kind"), "issued_id", "inner")


def selected_coupons(
    issued: DataFrame,
    catalog: DataFrame,
    coupon_ids: Iterable | None = None,
    coupon_group_ids: Iterable | None = None,
) -> DataFrame:
    """Issued coupons of the selection, with catalog name and group attached.

    Groups win over ids when both are given; giving neither is an error.
    """
    groups, ids = _ids(coupon_group_ids), _ids(coupon_ids)
    if groups is None and ids is None:
        raise ValueError("select coupons by coupon_ids or coupon_group_ids")
    if groups is not None:
        return join_coupon_catalog(issued, catalog_for_groups(catalog, groups))
    return join_coupon_catalog(select_by_ids(issued, ids), catalog)


def _contributions(
    issued: DataFrame,
    catalog: DataFrame,
    history: DataFrame,
    coupon_ids,
    coupon_group_ids,
) -> DataFrame:
    # Copies share their coupon id, so the selection comes first and reaches the scan.
    chosen = selected_coupons(issued, catalog, coupon_ids, coupon_group_ids).dropDuplicates(["issued_id"])
    return join_issue_history(chosen, history)


def redemption_contributions(
    issued: DataFrame,
    catalog: DataFrame,
    history: DataFrame,
    window: BusinessWindow | None,
    coupon_ids: Iterable | None = None,
    coupon_group_ids: Iterable | None = None,
) -> DataFrame:
    """Redeemed coupons (status exactly ``USED``) in the window, once per history row."""
    used = in_window(issued.where(F.col("status") == USED), "used_at", window)
    rows = _contributions(used, catalog, history, coupon_ids, coupon_group_ids)
    return rows.withColumn("used_day", business_day("used_at", _offset(window)))


def issuance_contributions(
    issued: DataFrame,
    catalog: DataFrame,
    history: DataFrame,
    window: BusinessWindow | None,
    coupon_ids: Iterable | None = None,
    coupon_group_ids: Iterable | None = None,
) -> DataFrame:
    """Coupons issued in the window, any status, once per history row."""
    rows = _contributions(
        in_window(issued, "issued_at", window), catalog, history, coupon_ids, coupon_group_ids
    )
    return rows.withColumn("issued_day", business_day("issued_at", _offset(window)))


def _offset(window: BusinessWindow | None) -> int:
    return 9 if window is None else window.offset_hours


def _dimension(dimension: Column | str | None, name: str | None) -> tuple[Column, str]:
    """The second grouping key: ``coupon_id`` unless the caller supplies one."""
    if dimension is None:
        return F.col("coupon_id"), "coupon_id"
    if isinstance(dimension, str):
        return F.col(dimension), name or dimension
    if not name:
        raise ValueError("a Column dimension needs a dimension_name")
    return dimension, name


def coupon_redemptions(
    issued: DataFrame,
    catalog: DataFrame,
    history: DataFrame,
    window: BusinessWindow,
    coupon_ids: Iterable | None = None,
    coupon_group_ids: Iterable | None = None,
    dimension: Column | str | None = None,
    dimension_name: str | None = None,
) -> DataFrame:
    """Count and value of redeemed coupons per day and coupon attributes.

    Groups by ``used_day``, the dimension (``coupon_id`` unless the caller
    passes another column, e.g. ``coupon_group_id``), ``issue_kind``,
    ``benefit`` and ``coupon_name``; nulls group together.
    """
    dim, dim_name = _dimension(dimension, dimension_name)
    rows = redemption_contributions(
        issued, catalog, history, window, coupon_ids, coupon_group_ids
    ).withColumn(dim_name, dim)
    return rows.groupBy("used_day", dim_name, "issue_kind", "benefit", "coupon_name").agg(
        F.count(F.lit(1)).alias("used_count"),
        F.sum("benefit").alias("used_amount"),
    )


def _issuance_per_user(rows: DataFrame, keys: list[str]) -> DataFrame:
    """First level: one row per (keys, user) with that holder's partial measures.

    Distinct users then become plain counts of these rows, so the report
    needs no ``Expand`` of the detail rows for its two distinct counts; a
    coupon that holds a third of all rows is spread over its holders.
    """
    status = F.col("status")
    used = status == USED

    def count_when(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return rows.groupBy(*keys, "user_id").agg(
        F.count("issued_id").alias("issued_count"),
        count_when(status == AVAILABLE).alias("available_count"),
        count_when(used).alias("used_count"),
        count_when(status == EXPIRED).alias("expired_count"),
        count_when(~status.isin(AVAILABLE, USED, EXPIRED)).alias("other_count"),
        F.sum(F.when(used, F.col("benefit")).otherwise(F.lit(0))).alias("used_amount"),
    )


def issuance_measures_from_users() -> list[Column]:
    """Second level: the eight per-group measures from per-user partial rows."""
    return [
        F.sum("issued_count").cast("bigint").alias("issued_count"),
        F.count("user_id").alias("issued_users"),
        F.sum("available_count").cast("bigint").alias("available_count"),
        F.sum("used_count").cast("bigint").alias("used_count"),
        F.count_if(F.col("user_id").isNotNull() & (F.col("used_count") > 0)).alias("used_users"),
        F.sum("expired_count").cast("bigint").alias("expired_count"),
        F.sum("other_count").cast("bigint").alias("other_count"),
        F.sum("used_amount").alias("used_amount"),
    ]


def coupon_issuance(
    issued: DataFrame,
    catalog: DataFrame,
    history: DataFrame,
    window: BusinessWindow,
    coupon_ids: Iterable | None = None,
    coupon_group_ids: Iterable | None = None,
    dimension: Column | str | None = None,
    dimension_name: str | None = None,
) -> DataFrame:
    """Issue and status measures per issue day and coupon attributes.

    Status is whatever the row holds now, so a past day's figures change as
    coupons are used or expire.  A null status is issued but lands in no
    bucket; ``other_count`` takes every other non-null status.
    """
    dim, dim_name = _dimension(dimension, dimension_name)
    rows = issuance_contributions(
        issued, catalog, history, window, coupon_ids, coupon_group_ids
    ).withColumn(dim_name, dim)
    keys = ["issued_day", dim_name, "min_order_amount", "benefit", "issue_kind"]
    return _issuance_per_user(rows, keys).groupBy(*keys).agg(*issuance_measures_from_users())


def distinct_holders_per_day(issued: DataFrame, only_used: bool = False) -> DataFrame:
    """Exact distinct non-null holders per issue day (optionally only of used coupons).

    Stored copies and null users add nothing, so no copy removal is needed.
    """
    user = F.col("user_id")
    if only_used:
        user = F.when(F.col("status") == USED, user)
    name = "used_users" if only_used else "issued_users"
    return issued.groupBy(business_day("issued_at").alias("issued_day")).agg(
        F.count_distinct(user).alias(name)
    )


def approx_holders_per_day(issued: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct holders per issue day (relative error ``rsd``)."""
    return issued.groupBy(business_day("issued_at").alias("issued_day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("issued_users")
    )


def status_breakdown(issued: DataFrame) -> DataFrame:
    """Per issue day: coupons by current status, a catch-all bucket and used value."""
    status = F.col("status")
    one = distinct_coupons(issued, "issued_id", "issued_at", "status", "benefit")
    return one.groupBy(business_day("issued_at").alias("issued_day")).agg(
        F.count(F.lit(1)).alias("issued_count"),
        F.count_if(status == AVAILABLE).alias("available_count"),
        F.count_if(status == USED).alias("used_count"),
        F.count_if(status == EXPIRED).alias("expired_count"),
        F.count_if(~status.isin(AVAILABLE, USED, EXPIRED)).alias("other_count"),
        F.coalesce(F.sum(F.when(status == USED, F.col("benefit"))), F.lit(0)).alias("used_amount"),
    )


def redeemed_value_by_issue_kind(
    issued: DataFrame, history: DataFrame, kinds: Iterable[str]
) -> DataFrame:
    """Per redemption day, the redeemed value with one column per listed issue kind.

    Every redemption (status ``USED`` with a redemption time) counts once per
    history row; kinds outside the list belong to no column.
    """
    kinds = list(kinds)
    used = issued.where((F.col("status") == USED) & F.col("used_at").isNotNull())
    rows = join_issue_history(used.dropDuplicates(["issued_id"]), history).where(
        F.col("issue_kind").isin(kinds)
    )
    wide = (
        rows.groupBy(business_day("used_at").alias("used_day"))
        .pivot("issue_kind", kinds)
        .agg(F.coalesce(F.sum("benefit"), F.lit(0)))
    )
    return wide.select("used_day", *[F.coalesce(F.col(k), F.lit(0)).alias(k) for k in kinds])
