"""Configured report jobs, each reading a folder of source tables.

Every function here takes ``(spark, source_dir)``, reads the sources it
needs with their declared schemas and returns the report as a lazy
DataFrame (streaming and store-writing jobs run to completion first and
return what they wrote).  The parameters are those of the tracked reports:
the coupon window and campaign groups, the signup and order windows, the
campaign grant window and the half-year of the daily summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoledger.functions.business_time import (
    BusinessWindow,
    business_day,
    in_window,
    window_bound_columns,
)
from promoledger.functions import ratios
from promoledger.operators import cohorts, coupon_lift, coupon_reports, coupons, customers, order_updates, orders, points, reorder, reshape, summary
from promoledger.operators import classify
from promoledger.operators.classify import COUPON_CATEGORY_RULES, PythonClassifier
from promoledger.operators.reshape import align_calendar as with_calendar
from promoledger.plans import metric_runs, nightly_update, sheet_audit, sheet_refresh, source_audit
from promoledger.session import new_work_dir
from promoledger.sinks.report_cells import ReportStore, upsert_blocks, upsert_columns, upsert_rows
from promoledger.sources.order_export import exported_orders
from promoledger.sources.tables import Sources, snapshot_counts
from promoledger.streaming import daily

# Parameters of the tracked reports.
COUPON_WINDOW = BusinessWindow.of("2024-03-04", "2024-03-17")
COUPON_GROUPS = (1, 2, 3, 5)
WELCOME_COUPONS = (1001, 1002, 1004)
SIGNUP_WINDOW = BusinessWindow.of("2024-02-26", "2024-03-10")
ORDER_WINDOW = BusinessWindow.of("2024-03-04", "2024-03-17")
SPEND_WINDOW = BusinessWindow.of("2024-03-04", "2024-03-17")
GRANT_WINDOW = BusinessWindow.of("2024-02-19", "2024-03-03")
LATE_USAGE_WINDOW = BusinessWindow.of("2024-03-08", "2024-03-21")
SIGNUP_UPDATE_WINDOW = BusinessWindow.of("2024-06-25", "2024-07-04")
HALF_YEAR = BusinessWindow.of("2024-01-01", "2024-06-30")
# Coupons whose periods before and after lie within the half-year.
LIFT_WINDOW = BusinessWindow.of("2024-01-15", "2024-06-16")
SCORING_DAY = "2024-06-16"
ISSUE_KINDS = ("ADMIN", "AUTO", "DOWNLOAD", "REISSUE")
SIGNUP_HORIZON_DAYS = 7
BACKFILL_WEEKS = 26


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


# ---------------------------------------------------------------- coupons


def coupon_redemption_rows(spark, source_dir, window=COUPON_WINDOW, **kw) -> DataFrame:
    s = _src(spark, source_dir)
    return coupons.coupon_redemptions(
        s.issued_coupons, s.coupons, s.coupon_issues, window, coupon_group_ids=COUPON_GROUPS, **kw
    )


def coupon_issuance_rows(spark, source_dir, window=COUPON_WINDOW) -> DataFrame:
    s = _src(spark, source_dir)
    return coupons.coupon_issuance(
        s.issued_coupons, s.coupons, s.coupon_issues, window, coupon_group_ids=COUPON_GROUPS
    )


def coupon_redemptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Redeemed coupons per day and coupon attributes, campaign groups, half-open bounds."""
    return coupon_redemption_rows(spark, source_dir)


def coupon_redemptions_legacy_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """As :func:`coupon_redemptions` with the closed bounds ending at 14:59:59."""
    w = BusinessWindow.of(COUPON_WINDOW.start, COUPON_WINDOW.end, legacy_bounds=True)
    return coupon_redemption_rows(spark, source_dir, w)


def coupon_redemptions_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Redemptions grouped by coupon group instead of coupon id."""
    return coupon_redemption_rows(spark, source_dir, dimension="coupon_group_id")


def coupon_issuance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issue and status measures per issue day and coupon attributes."""
    return coupon_issuance_rows(spark, source_dir)


def coupon_issuance_legacy_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """As :func:`coupon_issuance` with the closed bounds that include the next local midnight."""
    w = BusinessWindow.of(
        COUPON_WINDOW.start, COUPON_WINDOW.end, legacy_bounds=True, legacy_upper_inclusive_midnight=True
    )
    return coupon_issuance_rows(spark, source_dir, w)


def coupon_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day x category matrix of redeemed coupon value."""
    return coupon_reports.coupon_spend(coupon_redemption_rows(spark, source_dir))


def coupon_spend_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Redeemed value per (used_day, category) present, outliers removed."""
    return coupon_reports.coupon_spend_long(coupon_redemption_rows(spark, source_dir))


def coupon_spend_welcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coupon spend matrix of the welcome and repeat-order coupons, selected by coupon id."""
    s = _src(spark, source_dir)
    rows = coupons.coupon_redemptions(
        s.issued_coupons, s.coupons, s.coupon_issues, COUPON_WINDOW, coupon_ids=WELCOME_COUPONS
    )
    return coupon_reports.coupon_spend(rows)


def coupon_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usage counts and rates per issue day and category, long form."""
    return coupon_reports.coupon_usage(coupon_issuance_rows(spark, source_dir))


def category_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issuance measures re-summed by issue day and category."""
    return coupon_reports.category_totals(coupon_issuance_rows(spark, source_dir))


def coupon_usage_exact_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """User usage rate with users counted once per day and category."""
    s = _src(spark, source_dir)
    return coupon_reports.coupon_usage_exact_users(
        s.issued_coupons, s.coupons, s.coupon_issues, COUPON_WINDOW, coupon_group_ids=COUPON_GROUPS
    )


def coupon_report_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported coupon spend against the coupons really redeemed, per day."""
    s = _src(spark, source_dir)
    return coupon_reports.coupon_report_reconciliation(s.issued_coupons, s.coupons, s.coupon_issues)


def pivot_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide usage report with a five-metric block per category."""
    usage = coupon_usage(spark, source_dir)
    return coupon_reports.coupon_usage_wide(usage, COUPON_CATEGORY_RULES.reported_labels())


def fill_zero(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide usage report with empty cells written as zero."""
    return ratios.fill_zero(pivot_metrics(spark, source_dir))


def unpivot_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usage report rows turned into (metric, value) rows."""
    return reshape.unpivot_metrics(
        coupon_usage(spark, source_dir), ["issued_day", "category"], coupon_reports.USAGE_METRICS
    )


def sort_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usage report ordered by issue day, then category."""
    return reshape.sort_report(coupon_usage(spark, source_dir), "issued_day", "category")


def earliest_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """First day present in the redemption report."""
    return reshape.earliest_day(coupon_redemption_rows(spark, source_dir), "used_day")


def classify_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Redemption rows labelled with their coupon category, outliers included."""
    return classify.classify_rows(coupon_redemption_rows(spark, source_dir), COUPON_CATEGORY_RULES)


def drop_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled redemption rows without outliers and unlabelled rows."""
    return classify.drop_outliers(classify_rows(spark, source_dir))


def coupon_category_of_row(row) -> str | None:
    """The coupon category of one aggregated row, written as plain Python."""
    import math

    def missing(v):
        return v is None or (isinstance(v, float) and math.isnan(v))

    if not missing(row["coupon_id"]) and row["coupon_id"] == 0:
        return "outlier"
    if row["issue_kind"] == "REISSUE":
        return "reissue"
    if not missing(row["benefit"]) and row["benefit"] >= 3000:
        return "premium"
    return "basic"


def classify_rows_python(spark: SparkSession, source_dir: str) -> DataFrame:
    """Redemption rows labelled by a Python function of the whole row."""
    fn = PythonClassifier(coupon_category_of_row, labels_hint=COUPON_CATEGORY_RULES.labels)
    return classify.classify_rows(coupon_redemption_rows(spark, source_dir), fn)


def coupon_selector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issued coupons of the welcome and repeat-order coupon ids, one row per coupon."""
    s = _src(spark, source_dir)
    return coupons.select_by_ids(s.issued_coupons, WELCOME_COUPONS).dropDuplicates(["issued_id"])


def coupon_group_selector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issued coupons of groups 2 and 3 (the groups win over the ids also given)."""
    s = _src(spark, source_dir)
    chosen = coupons.selected_coupons(
        s.issued_coupons, s.coupons, coupon_ids=(1001,), coupon_group_ids=(2, 3)
    ).dropDuplicates(["issued_id"])
    return chosen.select(*s.issued_coupons.columns, "coupon_group_id")


def join_coupon_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every issued coupon with its catalog name and group."""
    s = _src(spark, source_dir)
    joined = coupons.join_coupon_catalog(s.issued_coupons.dropDuplicates(["issued_id"]), s.coupons)
    return joined.select(
        "issued_id", "coupon_id", "user_id", "benefit", "status", "issued_at", "used_at",
        "coupon_name", "coupon_group_id",
    )


def join_issue_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every history row of an issued coupon with the coupon's id, benefit and status."""
    s = _src(spark, source_dir)
    one = s.issued_coupons.dropDuplicates(["issued_id"]).select("issued_id", "coupon_id", "benefit", "status")
    return s.coupon_issues.select("history_id", "issued_id", "issue_kind").join(one, "issued_id", "inner").select(
        "history_id", "issued_id", "issue_kind", "coupon_id", "benefit", "status"
    )


def pivot_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per redemption day, redeemed value with one column per issue kind."""
    s = _src(spark, source_dir)
    return coupons.redeemed_value_by_issue_kind(s.issued_coupons, s.coupon_issues, ISSUE_KINDS)


def distinct_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct coupon holders per issue day."""
    return coupons.distinct_holders_per_day(_src(spark, source_dir).issued_coupons)


def distinct_users_if(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct holders of now-used coupons per issue day."""
    return coupons.distinct_holders_per_day(_src(spark, source_dir).issued_coupons, only_used=True)


def approx_issued_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct coupon holders per issue day."""
    return coupons.approx_holders_per_day(_src(spark, source_dir).issued_coupons)


def status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issued coupons per issue day split by current status."""
    return coupons.status_breakdown(_src(spark, source_dir).issued_coupons)


def rounded_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of issued coupons now used, per issue day, rounded half to even."""
    one = coupons.distinct_coupons(_src(spark, source_dir).issued_coupons, "issued_id", "issued_at", "status")
    daily_counts = one.groupBy(business_day("issued_at").alias("issued_day")).agg(
        F.count(F.lit(1)).alias("issued_count"),
        F.count_if(F.col("status") == coupons.USED).alias("used_count"),
    )
    return daily_counts.withColumn("usage_rate", ratios.rounded_ratio("used_count", "issued_count"))


# ---------------------------------------------------------------- orders and funnels


def valid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per valid order."""
    return orders.valid_orders(_src(spark, source_dir).purchases)


def business_day_of_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored purchases row with the business day of its time."""
    p = _src(spark, source_dir).purchases
    return p.select("order_id", "created_at", business_day("created_at").alias("business_day"))


def business_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored purchases rows whose time falls in the order window."""
    return in_window(_src(spark, source_dir).purchases, "created_at", ORDER_WINDOW)


def first_valid_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each buyer's earliest valid order time."""
    return orders.first_valid_order(_src(spark, source_dir).purchases)


def active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buyers with a valid order in the order window."""
    return orders.active_users(_src(spark, source_dir).purchases, ORDER_WINDOW)


def approx_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct buyers per business day over the whole history."""
    return orders.approx_buyers_per_day(_src(spark, source_dir).purchases)


def order_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every valid order numbered within its buyer."""
    return orders.order_sequence(_src(spark, source_dir).purchases)


def nth_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers whose second valid order falls in the order window."""
    return orders.nth_order(_src(spark, source_dir).purchases, 2, ORDER_WINDOW)


def previous_order_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every valid order with the buyer's previous order day and the gap."""
    return orders.previous_order_gap(_src(spark, source_dir).purchases)


def attach_cohort_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid orders of buyers with two or more, with the day of their second order."""
    return orders.attach_cohort_day(_src(spark, source_dir).purchases, 2)


def signup_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signup cohorts and first orders within 4, 7 and 10 days."""
    s = _src(spark, source_dir)
    return cohorts.signup_conversion(s.users, s.purchases, SIGNUP_WINDOW)


def signup_conversion_all_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signup conversion keeping cohorts without early conversion."""
    s = _src(spark, source_dir)
    return cohorts.signup_conversion(s.users, s.purchases, SIGNUP_WINDOW, keep_empty_cohorts=True)


def signup_conversion_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signup funnel of every cohort day in the window with conversion shares per horizon."""
    return cohorts.conversion_rates(signup_conversion_all_cohorts(spark, source_dir), cohorts.SIGNUP_HORIZONS)


def horizon_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signup conversion for every signup day in the data."""
    s = _src(spark, source_dir)
    return cohorts.signup_conversion(s.users, s.purchases, None, keep_empty_cohorts=True)


def join_first_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ordinary account with its signup day and first valid order day."""
    s = _src(spark, source_dir)
    return cohorts.join_first_order(s.users, s.purchases)


def within_horizon(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signup-cohort users whose first valid order came within seven days."""
    s = _src(spark, source_dir)
    return cohorts.within_horizon(s.users, s.purchases, SIGNUP_WINDOW, SIGNUP_HORIZON_DAYS)


def days_between(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from signup to first valid order for every user who ordered."""
    s = _src(spark, source_dir)
    return cohorts.days_between_signup_and_first_order(s.users, s.purchases)


def repeat_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Second-order cohorts and third orders within 4 to 14 days."""
    return cohorts.repeat_conversion(_src(spark, source_dir).purchases, 2, ORDER_WINDOW)


def repeat_conversion_all_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeat conversion keeping cohorts without a reorder within 4 days."""
    return cohorts.repeat_conversion(
        _src(spark, source_dir).purchases, 2, ORDER_WINDOW, keep_empty_cohorts=True
    )


def repeat_conversion_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Second-order funnel of every cohort day with reorder shares per horizon."""
    return cohorts.conversion_rates(repeat_conversion_all_cohorts(spark, source_dir), cohorts.REPEAT_HORIZONS)


def merge_horizons(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-to-second order funnel, cohorts without a 4-day conversion left out."""
    return cohorts.repeat_conversion(_src(spark, source_dir).purchases, 1, ORDER_WINDOW)


def repeat_conversion_ladder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeat funnels for order numbers 1 to 5 in one pass."""
    return cohorts.repeat_conversion_ladder(_src(spark, source_dir).purchases, range(1, 6), ORDER_WINDOW)


# ---------------------------------------------------------------- customers


def signup_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of each week's signups, how many ordered in the signup week and in every week after it."""
    s = _src(spark, source_dir)
    return customers.signup_retention(s.users, s.purchases)


def acquisition_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers won per day, and the coupons and campaign points they had used by then."""
    s = _src(spark, source_dir)
    return customers.acquisition_cost(s.purchases, s.issued_coupons, s.point_grants, s.point_uses)


def customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per account with its orders, coupons and campaign points."""
    s = _src(spark, source_dir)
    return customers.customer_profile(s.users, s.purchases, s.issued_coupons, s.point_grants, s.point_uses)


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spending per customer, month by month since the month of their first order."""
    return customers.customer_lifetime_value(_src(spark, source_dir).purchases)


def coupon_order_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per coupon, its holders' orders in the two weeks before and after they got it."""
    s = _src(spark, source_dir)
    return coupon_lift.coupon_order_lift(s.issued_coupons, s.purchases, LIFT_WINDOW)


def reorder_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer's chance of ordering again within two weeks."""
    return reorder.reorder_propensity(_src(spark, source_dir).purchases, SCORING_DAY)


# ---------------------------------------------------------------- points


def point_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily spend from campaign grants of the window and the eight days before it."""
    s = _src(spark, source_dir)
    return points.point_spend(s.point_uses, s.point_grants, SPEND_WINDOW)


def point_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per grant day: campaign grants made and used, points spent, usage rate."""
    s = _src(spark, source_dir)
    return points.point_usage(s.point_uses, s.point_grants, GRANT_WINDOW)


def point_liability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily balance of granted points still unspent, per grant type."""
    s = _src(spark, source_dir)
    return points.point_liability(s.point_grants, s.point_uses)


def campaign_point_uses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uses of campaign grants, one row per use."""
    s = _src(spark, source_dir)
    return points.campaign_point_uses(s.point_uses, s.point_grants)


def lookback_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grants of the spend window extended eight days back."""
    return points.lookback_grants(_src(spark, source_dir).point_grants, SPEND_WINDOW)


def group_count_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per use day: uses, uses with an amount, points spent."""
    return points.uses_per_day(_src(spark, source_dir).point_uses)


def project_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Point uses in report vocabulary."""
    return points.uses_in_report_terms(_src(spark, source_dir).point_uses)


def align_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Point spend with every day of the window present, zero where none."""
    return reshape.align_calendar(
        spark, point_spend(spark, source_dir), "used_day", SPEND_WINDOW.start, SPEND_WINDOW.end
    )


# ---------------------------------------------------------------- summary and sources


def daily_growth_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per business day of the half-year with the headline growth measures."""
    s = _src(spark, source_dir)
    return summary.daily_growth_summary(
        spark, s.users, s.purchases, s.issued_coupons, s.point_grants, s.point_uses, HALF_YEAR
    )


def source_snapshot_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read and distinct ids of the seven source tables."""
    return snapshot_counts(spark, Sources(spark, source_dir, every_file=True).operational())


def source_quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows checked and failed per check of the source tables; the failing rows go to a table of their own."""
    return source_audit.audit_sources(spark, _src(spark, source_dir), f"{new_work_dir(spark, 'source-audit')}/failures")


def order_snapshot_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored orders with the database's exported changes merged in."""
    s = _src(spark, source_dir)
    return order_updates.merge_orders(s.purchases, exported_orders(s.order_export))


def shift_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """UTC bounds, lookback day and text dates of every configured metric window."""
    m = _src(spark, source_dir).tracked_metrics
    return m.select("metric_name", *window_bound_columns("start_day", "end_day"))


# ---------------------------------------------------------------- sheets


def coupon_spend_sheet_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cell table after refreshing the coupon spend sheet."""
    s = _src(spark, source_dir)
    return sheet_refresh.refresh_coupon_spend(
        spark, s, s.report_cells, "coupon_spend", COUPON_WINDOW, coupon_group_ids=COUPON_GROUPS
    )


def coupon_usage_sheet_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cell table after refreshing the coupon usage sheet."""
    s = _src(spark, source_dir)
    return sheet_refresh.refresh_coupon_usage(
        spark, s, s.report_cells, "coupon_usage", COUPON_WINDOW, coupon_group_ids=COUPON_GROUPS
    )


def signup_funnel_sheet_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cell table after refreshing the signup funnel sheet."""
    s = _src(spark, source_dir)
    return sheet_refresh.refresh_signup_funnel(spark, s, s.report_cells, "signup_funnel", SIGNUP_WINDOW)


def repeat_funnel_sheet_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cell table after refreshing the second-order funnel sheet."""
    s = _src(spark, source_dir)
    return sheet_refresh.refresh_repeat_funnel(spark, s, s.report_cells, "repeat_funnel_n2", ORDER_WINDOW, 2)


def point_campaign_sheet_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cell table after refreshing the campaign point sheet."""
    s = _src(spark, source_dir)
    return sheet_refresh.refresh_point_campaign(
        spark, s, s.report_cells, "point_campaign", SPEND_WINDOW, GRANT_WINDOW
    )


def stale_report_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored sheet figures of the half-year that the sources no longer confirm."""
    s = _src(spark, source_dir)
    current = sheet_audit.current_cells(s, HALF_YEAR, COUPON_GROUPS)
    return sheet_audit.stale_cells(s.report_cells, current, HALF_YEAR)


def signup_update(spark: SparkSession, users: DataFrame) -> DataFrame:
    """Per day of a window: ``basic``, all signups, and ``vip``, those of level 2."""
    per_day = (
        in_window(users, "created_at", SIGNUP_UPDATE_WINDOW)
        .groupBy(business_day("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("basic"), F.count_if(F.col("level") == 2).alias("vip"))
    )
    return with_calendar(spark, per_day, "day", SIGNUP_UPDATE_WINDOW.start, SIGNUP_UPDATE_WINDOW.end)


def upsert_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signup counts written column by column into the spend sheet, past the end of its calendar.

    The sheet has no ``vip`` header, so that column is skipped.
    """
    s = _src(spark, source_dir)
    return upsert_columns(s.report_cells, "coupon_spend", signup_update(spark, s.users), "day")


def coupon_metrics_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cell table after refreshing every tracked coupon metric by its own rules and grouping key."""
    s = _src(spark, source_dir)
    return metric_runs.refresh_coupon_metrics(spark, s, s.report_cells, s.tracked_metrics, s.coupon_metric_settings)


def upsert_blocks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usage rows of a later window written as category blocks into the usage sheet."""
    s = _src(spark, source_dir)
    usage = coupon_reports.coupon_usage(
        coupons.coupon_issuance(
            s.issued_coupons, s.coupons, s.coupon_issues, LATE_USAGE_WINDOW, coupon_group_ids=COUPON_GROUPS
        )
    )
    return upsert_blocks(
        s.report_cells, "coupon_usage", usage, "issued_day", "category", coupon_reports.USAGE_METRICS
    )


def upsert_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Third-order funnel rows written by whole rows into their sheet."""
    s = _src(spark, source_dir)
    rows = cohorts.repeat_conversion(s.purchases, 3, ORDER_WINDOW)
    return upsert_rows(s.report_cells, "repeat_funnel_n3", rows, "cohort_day")


def _fresh_store(spark: SparkSession, s: Sources, kind: str) -> tuple[ReportStore, str]:
    work = new_work_dir(spark, kind)
    return ReportStore.create(spark, f"{work}/report_cells", s.report_cells), work


def tracked_metrics_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every configured metric in order into a copy of the report cells."""
    s = _src(spark, source_dir)
    store, _ = _fresh_store(spark, s, "tracked-metrics")
    return metric_runs.run_tracked_metrics(
        spark, s, store, s.tracked_metrics, *metric_runs.settings_of_metrics(s.coupon_metric_settings)
    )


def nightly_funnel_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cell table after merging the export and correcting the signup funnel of the days it changes."""
    s = _src(spark, source_dir)
    store, work = _fresh_store(spark, s, "nightly-update")
    return nightly_update.nightly_funnel_update(
        spark, s.users, s.purchases, s.order_export, store, f"{work}/merged", HALF_YEAR
    )


def sheet_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the campaign spend column week by week over the half-year."""
    s = _src(spark, source_dir)
    store, work = _fresh_store(spark, s, "sheet-backfill")
    metric_runs.backfill_point_spend(spark, s, store, f"{work}/progress", HALF_YEAR.start, BACKFILL_WEEKS)
    cells = store.read().where(
        (F.col("sheet_name") == "point_campaign")
        & F.col("block").isNull()
        & (F.col("header") == "used_amount")
        & F.col("row_day").between(F.lit(HALF_YEAR.start), F.lit(HALF_YEAR.end))
    )
    return cells.select("row_day", F.col("cell_value").cast("bigint").alias("used_amount"))


# ---------------------------------------------------------------- streams


def _stream_dirs(spark: SparkSession, kind: str) -> tuple[str, str]:
    work = new_work_dir(spark, kind)
    return f"{work}/checkpoint", f"{work}/table"


def point_spend_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily campaign spend maintained from the stream of point uses."""
    s = _src(spark, source_dir)
    ckpt, out = _stream_dirs(spark, "point-spend-stream")
    daily.point_spend_stream(spark, daily.stream_source(spark, source_dir, "point_uses"), s.point_grants, ckpt, out)
    return daily.read_daily_table(spark, out, daily.POINT_SPEND_SCHEMA, "used_day")


def coupon_redemption_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily redemptions maintained from the stream of issued coupons."""
    ckpt, out = _stream_dirs(spark, "coupon-redemption-stream")
    daily.coupon_redemption_stream(spark, daily.stream_source(spark, source_dir, "issued_coupons"), ckpt, out)
    return daily.read_daily_table(spark, out, daily.COUPON_REDEMPTION_SCHEMA, "used_day")


def signup_cohort_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily signups maintained from the stream of accounts."""
    ckpt, out = _stream_dirs(spark, "signup-cohort-stream")
    daily.signup_cohort_stream(spark, daily.stream_source(spark, source_dir, "users"), ckpt, out)
    return daily.read_daily_table(spark, out, daily.SIGNUP_SCHEMA, "cohort_day")


def valid_order_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily valid orders and buyers maintained from the stream of orders."""
    ckpt, out = _stream_dirs(spark, "valid-order-stream")
    daily.valid_order_stream(spark, daily.stream_source(spark, source_dir, "purchases"), ckpt, out)
    return daily.read_valid_order_days(spark, out)
