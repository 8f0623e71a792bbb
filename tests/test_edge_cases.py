"""Small hand-built cases for the report rules (bounds, history rows, users, rounding, funnels, points)."""

# The accounts, orders, coupons, grants and sheet cells built in this module are
# made up for the tests.

import datetime as dt

from pyspark.sql import functions as F

from promoledger.functions.business_time import BusinessWindow
from promoledger.operators import cohorts, coupon_reports, coupons, points
from promoledger.operators.classify import COUPON_CATEGORY_RULES, classify_rows, drop_outliers
from promoledger.sources.schemas import SCHEMAS

T = dt.datetime
DAY10 = BusinessWindow.of("2024-01-10", "2024-01-10")


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def catalog(spark, rows=((1, "c1", 7), (2, "c2", 8))):
    return frame(spark, "coupons", list(rows))


def history(spark, rows):
    return frame(spark, "coupon_issues", [(i, issued, kind, T(2024, 1, 1)) for i, (issued, kind) in enumerate(rows)])


def issued_row(iid, coupon, user, benefit, status, issued_at, used_at=None, min_order=5000):
    return (iid, coupon, user, benefit, min_order, status, issued_at, used_at)


def test_redemption_bounds_half_open_and_legacy(spark):
    times = [T(2024, 1, 9, 14, 59, 59), T(2024, 1, 9, 15), T(2024, 1, 10, 14, 59, 59, 500000), T(2024, 1, 10, 15)]
    issued = frame(spark, "issued_coupons", [issued_row(i, 1, i, 1000, "USED", T(2024, 1, 1), t) for i, t in enumerate(times)])
    hist = history(spark, [(i, "AUTO") for i in range(4)])
    cat = catalog(spark)
    half_open = coupons.coupon_redemptions(issued, cat, hist, DAY10, coupon_ids=[1])
    assert half_open.agg(F.sum("used_count")).first()[0] == 2
    legacy = BusinessWindow.of("2024-01-10", "2024-01-10", legacy_bounds=True)
    closed = coupons.coupon_redemptions(issued, cat, hist, legacy, coupon_ids=[1])
    assert closed.agg(F.sum("used_count")).first()[0] == 1


def test_issuance_at_local_midnight_after_window(spark):
    issued = frame(spark, "issued_coupons", [issued_row(1, 1, 1, 1000, "AVAILABLE", T(2024, 1, 10, 15))])
    hist = history(spark, [(1, "AUTO")])
    assert coupons.coupon_issuance(issued, catalog(spark), hist, DAY10, coupon_ids=[1]).count() == 0
    legacy = BusinessWindow.of("2024-01-10", "2024-01-10", legacy_bounds=True, legacy_upper_inclusive_midnight=True)
    rows = coupons.coupon_issuance(issued, catalog(spark), hist, legacy, coupon_ids=[1]).collect()
    assert [r["issued_day"] for r in rows] == [dt.date(2024, 1, 11)]


def test_groups_win_over_ids(spark):
    issued = frame(
        spark,
        "issued_coupons",
        [issued_row(1, 1, 1, 1000, "USED", T(2024, 1, 10), T(2024, 1, 10)),
         issued_row(2, 2, 2, 1000, "USED", T(2024, 1, 10), T(2024, 1, 10))],
    )
    hist = history(spark, [(1, "AUTO"), (2, "AUTO")])
    rows = coupons.coupon_redemptions(issued, catalog(spark), hist, DAY10, coupon_ids=[1], coupon_group_ids=[8]).collect()
    assert [r["coupon_id"] for r in rows] == [2]


def test_empty_selection_selects_nothing(spark):
    issued = frame(spark, "issued_coupons", [issued_row(1, 1, 1, 1000, "USED", T(2024, 1, 10), T(2024, 1, 10))])
    hist = history(spark, [(1, "AUTO")])
    assert coupons.coupon_redemptions(issued, catalog(spark), hist, DAY10, coupon_ids=[]).count() == 0


def test_history_rows_multiply_and_missing_history_drops(spark):
    issued = frame(
        spark,
        "issued_coupons",
        [issued_row(1, 1, 1, 1000, "USED", T(2024, 1, 10), T(2024, 1, 10)),
         issued_row(2, 1, 2, 500, "USED", T(2024, 1, 10), T(2024, 1, 10))],
    )
    hist = history(spark, [(1, "AUTO"), (1, "AUTO")])
    out = coupons.coupon_redemptions(issued, catalog(spark), hist, DAY10, coupon_ids=[1]).collect()
    assert [(r["used_count"], r["used_amount"]) for r in out] == [(2, 2000)]


def test_users_summed_across_attribute_rows_unless_exact(spark):
    issued = frame(
        spark,
        "issued_coupons",
        [issued_row(1, 1, 9, 1000, "USED", T(2024, 1, 10), T(2024, 1, 10)),
         issued_row(2, 1, 9, 2000, "AVAILABLE", T(2024, 1, 10))],
    )
    hist = history(spark, [(1, "AUTO"), (2, "AUTO")])
    cat = catalog(spark)
    usage = coupon_reports.coupon_usage(coupons.coupon_issuance(issued, cat, hist, DAY10, coupon_ids=[1])).collect()
    assert [r["user_usage_rate"] for r in usage] == [0.5]
    exact = coupon_reports.coupon_usage_exact_users(issued, cat, hist, DAY10, coupon_ids=[1]).collect()
    assert [r["user_usage_rate"] for r in exact] == [1.0]


def test_rounding_half_to_even(spark):
    from promoledger.functions.ratios import rounded_ratio

    df = spark.createDataFrame([(1, 16), (203, 400), (1, 0), (None, 3)], "a long, b long")
    got = [r[0] for r in df.select(rounded_ratio("a", "b")).collect()]
    assert got == [0.062, 0.507, 0.0, 0.0]


def test_outlier_and_null_labels_dropped(spark):
    df = spark.createDataFrame([("a",), ("outlier",), (None,)], "category string")
    assert [r[0] for r in drop_outliers(df).collect()] == ["a"]


def test_null_status_and_user_land_in_no_bucket(spark):
    issued = frame(spark, "issued_coupons", [issued_row(1, 1, None, 1000, None, T(2024, 1, 10))])
    hist = history(spark, [(1, "AUTO")])
    rows = coupons.coupon_issuance(issued, catalog(spark), hist, DAY10, coupon_ids=[1]).collect()
    r = rows[0]
    assert (r["issued_count"], r["available_count"], r["used_count"], r["expired_count"], r["other_count"]) == (1, 0, 0, 0, 0)
    usage = coupon_reports.coupon_usage(coupons.coupon_issuance(issued, catalog(spark), hist, DAY10, coupon_ids=[1])).first()
    assert (usage["usage_rate"], usage["user_usage_rate"]) == (0.0, 0.0)


def users_frame(spark, rows):
    return frame(spark, "users", rows)


def orders_frame(spark, rows):
    return frame(spark, "purchases", [(i, u, t, 0, 2, 100) for i, (u, t) in enumerate(rows)])


def test_cohort_without_early_conversion_dropped_unless_kept(spark):
    users = users_frame(spark, [(1, T(2024, 1, 10), 1)])
    orders = orders_frame(spark, [(1, T(2024, 1, 15))])
    assert cohorts.signup_conversion(users, orders, DAY10).count() == 0
    kept = cohorts.signup_conversion(users, orders, DAY10, keep_empty_cohorts=True).first()
    assert (kept["cohort_size"], kept["within_4d"], kept["within_7d"], kept["within_10d"]) == (1, 0, 1, 1)


def test_signup_gaps_are_signed_calendar_days(spark):
    gaps = [-1, 0, 4, 5, 10, 11]
    users = users_frame(spark, [(i, T(2024, 1, 10), 1) for i in range(7)])
    orders = orders_frame(spark, [(i, T(2024, 1, 10) + dt.timedelta(days=g)) for i, g in enumerate(gaps)])
    r = cohorts.signup_conversion(users, orders, DAY10).first()
    assert (r["cohort_size"], r["within_4d"], r["within_7d"], r["within_10d"]) == (7, 3, 4, 5)


def test_orders_of_users_outside_the_window_have_no_effect(spark):
    users = users_frame(spark, [(1, T(2024, 1, 10), 1), (2, T(2024, 1, 1), 1)])
    orders = orders_frame(spark, [(1, T(2024, 1, 11)), (2, T(2024, 1, 11))])
    r = cohorts.signup_conversion(users, orders, DAY10).collect()
    assert [(x["cohort_size"], x["within_4d"]) for x in r] == [(1, 1)]


def test_repeat_funnel_orders_by_time_and_ignores_invalid_rows(spark):
    # Local days 1, 10 and 15 for user 7 (given out of order), a null-time order and
    # two null-user orders on the 10th.
    rows = [
        (1, 7, T(2024, 1, 14, 16), 0, 2, 1),
        (2, 7, T(2024, 1, 1, 1), 0, 2, 1),
        (3, 7, T(2024, 1, 10, 1), 0, 2, 1),
        (4, 7, None, 0, 2, 1),
        (5, None, T(2024, 1, 10, 1), 0, 2, 1),
        (6, None, T(2024, 1, 10, 2), 0, 2, 1),
    ]
    orders = frame(spark, "purchases", rows)
    r = cohorts.repeat_conversion(orders, 2, DAY10, keep_empty_cohorts=True).collect()
    assert [(x["cohort_size"], x["within_4d"], x["within_7d"], x["within_10d"], x["within_14d"]) for x in r] == [(1, 0, 1, 1, 1)]


def test_lookback_measured_from_window_start(spark):
    w = BusinessWindow.of("2024-01-10", "2024-01-10")
    grants = frame(spark, "point_grants", [(1, 1, 11, T(2024, 1, 1, 14, 59, 59), 100), (2, 1, 11, T(2024, 1, 1, 15), 100)])
    uses = frame(spark, "point_uses", [(1, 1, 100, T(2024, 1, 10), T(2024, 1, 10)), (2, 2, 100, T(2024, 1, 10), T(2024, 1, 10))])
    r = points.point_spend(uses, grants, w).collect()
    assert [x["used_amount"] for x in r] == [100]


def test_stored_copies_count_once(spark):
    issued = frame(
        spark,
        "issued_coupons",
        [issued_row(1, 1, 1, 1000, "USED", T(2024, 1, 10), T(2024, 1, 10))] * 3,
    )
    hist = history(spark, [(1, "AUTO")])
    out = coupons.coupon_redemptions(issued, catalog(spark), hist, DAY10, coupon_ids=[1]).first()
    assert (out["used_count"], out["used_amount"]) == (1, 1000)


def test_classifier_sees_measures_and_labels_in_order(spark):
    df = spark.createDataFrame(
        [(0, "REISSUE", 5000), (1, "REISSUE", 5000), (1, "AUTO", 3000), (1, "AUTO", None), (1, "reissue", 100)],
        "coupon_id long, issue_kind string, benefit long",
    )
    got = [r["category"] for r in classify_rows(df, COUPON_CATEGORY_RULES).collect()]
    assert got == ["outlier", "reissue", "premium", "basic", "basic"]


def test_rounded_ratio_agrees_with_half_even_rounding(spark):
    import random

    from promoledger.functions.ratios import rounded_ratio

    rng = random.Random(7)
    pairs = [(rng.randint(0, 5000), rng.randint(1, 5000)) for _ in range(3000)]
    pairs += [(1, 16), (203, 400), (5, 8), (1, 8000), (0, 1)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = df.select("a", "b", rounded_ratio("a", "b").alias("r")).collect()
    for row in got:
        assert row["r"] == round(row["a"] / row["b"] * 1000) / 1000, (row["a"], row["b"])


def test_caller_dimension_replaces_the_coupon_id(spark):
    issued = frame(
        spark,
        "issued_coupons",
        [issued_row(i, 1 + i % 2, i, 1000, "USED", T(2024, 1, 10), T(2024, 1, 10)) for i in range(6)],
    )
    hist = history(spark, [(i, "AUTO") for i in range(6)])
    cat = catalog(spark, ((1, "same", 7), (2, "same", 7)))
    out = coupons.coupon_redemptions(
        issued, cat, hist, DAY10, coupon_group_ids=[7],
        dimension=F.concat(F.lit("group-"), F.col("coupon_group_id").cast("string")), dimension_name="campaign",
    ).collect()
    assert [(r["campaign"], r["used_count"], r["used_amount"]) for r in out] == [("group-7", 6, 6000)]
    assert "coupon_id" not in out[0].asDict()


def test_business_day_and_windows_agree_with_python_arithmetic(spark):
    import random

    from promoledger.functions.business_time import business_day

    rng = random.Random(3)
    base = T(2024, 3, 1, 15)
    times = []
    for _ in range(3000):
        day = rng.randint(-2, 20)
        jitter = rng.choice([0, 1, -1, 500_000, -500_000, rng.randint(-86_400_000_000, 86_400_000_000)])
        times.append(base + dt.timedelta(days=day, microseconds=jitter))
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    w = BusinessWindow.of("2024-03-04", "2024-03-17")
    legacy = BusinessWindow.of("2024-03-04", "2024-03-17", legacy_bounds=True)
    rows = df.select("t", business_day("t").alias("d"), w.contains("t").alias("in"), legacy.contains("t").alias("legacy")).collect()
    lo, hi = T(2024, 3, 3, 15), T(2024, 3, 17, 15)
    for r in rows:
        assert r["d"] == (r["t"] + dt.timedelta(hours=9)).date()
        assert r["in"] == (lo <= r["t"] < hi)
        assert r["legacy"] == (lo <= r["t"] <= hi - dt.timedelta(seconds=1))


def test_an_order_with_many_copies_counts_once_and_keeps_ranks(spark):
    from promoledger.operators import orders

    # Order 2 of user 7 is stored 4,000 times; orders 1 and 3 once each.
    rows = [(2, 7, T(2024, 1, 10, 1), 0, 2, 1)] * 4000
    rows += [(1, 7, T(2024, 1, 9, 1), 0, 2, 1), (3, 7, T(2024, 1, 12, 1), 0, 2, 1)]
    purchases = frame(spark, "purchases", rows).repartition(8)
    got = sorted((r["order_id"], r["order_rank"]) for r in orders.first_orders(purchases, 3).collect())
    assert got == [(1, 1), (2, 2), (3, 3)]
    r = cohorts.repeat_conversion(purchases, 2, DAY10, keep_empty_cohorts=True).first()
    assert (r["cohort_size"], r["within_4d"]) == (1, 1)
