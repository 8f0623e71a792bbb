"""Coupon spend and usage reports by caller-defined category.

Both reports aggregate twice on purpose.  The first aggregation groups
coupons by day and attributes; the classifier labels those aggregated rows
(it may read their measures); the second aggregation re-sums by day and
category.  Distinct users are distinct *within* an attribute group and are
then summed, so one user can count several times in a category - that is how
the usage rate has always been defined.  ``coupon_usage_exact_users`` counts
each user once per day and category instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoledger.functions.business_time import BusinessWindow, business_day
from promoledger.functions.ratios import rounded_ratio
from promoledger.operators.classify import (
    COUPON_CATEGORY_RULES,
    Classifier,
    RuleClassifier,
    classify_rows,
    drop_outliers,
)
from promoledger.operators.coupons import (
    CATALOG_BROADCAST_MAX_ROWS,
    USED,
    coupon_issuance,
    issuance_contributions,
)
from promoledger.operators.reshape import pivot_metrics, pivot_sum, present_labels
from promoledger.session import broadcast_if_small

CATEGORY_SUMS = (
    "issued_count",
    "issued_users",
    "available_count",
    "used_count",
    "used_users",
    "expired_count",
)

# The five measures of a usage block, in the order the sheet shows them.
USAGE_METRICS = ("issued_count", "available_count", "used_count", "user_usage_rate", "usage_rate")

# Attribute-level rows above this count are joined back without a broadcast hint.
GROUP_ROWS_BROADCAST_MAX = 1_000_000


def classified(df: DataFrame, classifier: Classifier) -> DataFrame:
    """Aggregated rows with their category, outliers and unlabelled rows removed."""
    sentinel = classifier.sentinel
    return drop_outliers(classify_rows(df, classifier), sentinel)


def coupon_spend_long(
    redemptions: DataFrame, classifier: Classifier = COUPON_CATEGORY_RULES
) -> DataFrame:
    """Redeemed value per (used_day, category) present, null amounts adding 0."""
    return (
        classified(redemptions, classifier)
        .groupBy("used_day", "category")
        .agg(F.coalesce(F.sum("used_amount"), F.lit(0)).cast("bigint").alias("used_amount"))
    )


def coupon_spend(
    redemptions: DataFrame,
    classifier: Classifier = COUPON_CATEGORY_RULES,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Day x category matrix of redeemed value, zero-filled.

    Columns are ``labels`` (by default every non-outlier label the rule can
    produce), so a category absent from the window still has a column.
    """
    long = coupon_spend_long(redemptions, classifier)
    if labels is None:
        labels = classifier.reported_labels() or present_labels(long, "category")
    return pivot_sum(long, "used_day", "category", "used_amount", labels, fill=0)


def category_totals(
    issuance: DataFrame, classifier: Classifier = COUPON_CATEGORY_RULES
) -> DataFrame:
    """Attribute-level issuance measures re-summed by issue day and category."""
    return (
        classified(issuance, classifier)
        .groupBy("issued_day", "category")
        .agg(*[F.sum(m).cast("bigint").alias(m) for m in CATEGORY_SUMS])
    )


def usage_rates(totals: DataFrame) -> DataFrame:
    """Counts and both usage rates of category totals, in sheet order."""
    return totals.select(
        "issued_day",
        "category",
        "issued_count",
        "available_count",
        "used_count",
        rounded_ratio("used_users", "issued_users").alias("user_usage_rate"),
        rounded_ratio("used_count", "issued_count").alias("usage_rate"),
    )


def coupon_usage(issuance: DataFrame, classifier: Classifier = COUPON_CATEGORY_RULES) -> DataFrame:
    """Long-form usage report: one row per (issued_day, category) present."""
    return usage_rates(category_totals(issuance, classifier))


def coupon_usage_wide(
    usage: DataFrame, labels: Sequence[str], metrics: Sequence[str] = USAGE_METRICS
) -> DataFrame:
    """One row per issue day with a ``<category>__<metric>`` block per label."""
    return pivot_metrics(usage, "issued_day", "category", metrics, labels)


def coupon_usage_exact_users(
    issued: DataFrame,
    catalog: DataFrame,
    history: DataFrame,
    window: BusinessWindow,
    coupon_ids: Iterable | None = None,
    coupon_group_ids: Iterable | None = None,
    classifier: Classifier = COUPON_CATEGORY_RULES,
) -> DataFrame:
    """User usage rate with each user counted once per issue day and category.

    Each contribution takes the category of the attribute-level row it
    falls in.  When the classifier only reads grouping keys the label is
    computed on the contributions directly; otherwise the labels of the
    attribute rows are joined back on the five keys with null-safe equality.
    """
    rows = issuance_contributions(issued, catalog, history, window, coupon_ids, coupon_group_ids)
    keys = ["issued_day", "coupon_id", "min_order_amount", "benefit", "issue_kind"]
    if isinstance(classifier, RuleClassifier) and classifier.reads and set(classifier.reads) <= set(keys):
        labelled = classified(rows, classifier)
    else:
        groups = classified(
            coupon_issuance(issued, catalog, history, window, coupon_ids, coupon_group_ids),
            classifier,
        ).select(*[F.col(k).alias(f"g_{k}") for k in keys], "category")
        groups = broadcast_if_small(groups, GROUP_ROWS_BROADCAST_MAX)
        cond = [rows[k].eqNullSafe(groups[f"g_{k}"]) for k in keys]
        labelled = rows.join(groups, cond, "inner").drop(*[f"g_{k}" for k in keys])
    per_user = labelled.where(F.col("user_id").isNotNull()).groupBy("issued_day", "category", "user_id").agg(
        F.max(F.when(F.col("status") == USED, 1).otherwise(0)).alias("used")
    )
    counts = per_user.groupBy("issued_day", "category").agg(
        F.count(F.lit(1)).alias("issued_users"), F.sum("used").cast("bigint").alias("used_users")
    )
    return counts.withColumn("user_usage_rate", rounded_ratio("used_users", "issued_users"))


def coupon_report_reconciliation(
    issued: DataFrame, catalog: DataFrame, history: DataFrame, offset_hours: int = 9
) -> DataFrame:
    """Per redemption day: what was really redeemed, what the reports show, and what makes the difference.

    Coupon reports drop coupons that the catalog or the issue history lacks,
    and count a coupon once per history row. ``reported_amount`` is
    ``redeemed_amount`` less the first two, plus ``repeated_amount``. It is
    summed on its own, from the history rows, so the equation is a check.
    """
    used = issued.where((F.col("status") == USED) & F.col("used_at").isNotNull())
    one = used.dropDuplicates(["issued_id"]).select(
        "issued_id", "coupon_id", F.coalesce("benefit", F.lit(0)).alias("benefit"), business_day("used_at", offset_hours).alias("used_day")
    )
    known = broadcast_if_small(catalog.select("coupon_id").distinct().withColumn("in_catalog", F.lit(True)), CATALOG_BROADCAST_MAX_ROWS)
    # A coupon with many history rows is counted map-side, before the join.
    times = history.groupBy("issued_id").agg(F.count(F.lit(1)).alias("times"))
    rows = one.join(times, "issued_id", "left").join(known, "coupon_id", "left").select(
        "used_day", "benefit", F.coalesce("times", F.lit(0)).alias("times"), F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")
    )
    total = lambda condition, amount: F.coalesce(F.sum(F.when(condition, amount)), F.lit(0)).cast("bigint")
    listed, benefit, times = F.col("in_catalog"), F.col("benefit"), F.col("times")
    return rows.groupBy("used_day").agg(
        F.count(F.lit(1)).alias("redeemed_count"),
        F.sum("benefit").cast("bigint").alias("redeemed_amount"),
        total(listed, times * benefit).alias("reported_amount"),
        total(~listed, benefit).alias("no_catalog_amount"),
        total(listed & (times == 0), benefit).alias("no_history_amount"),
        total(listed & (times > 1), (times - 1) * benefit).alias("repeated_amount"),
    )
