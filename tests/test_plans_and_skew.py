"""Plan shape (pushdown, rank limits, no Python stages) and the skew-safe order sequence."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle_compare import data_dir
from oracle_compare import diff, spark_rows
from promoledger.operators import cohorts, orders
from promoledger.operators.classify import PythonClassifier, classify_rows
from promoledger.plans import jobs
from promoledger.sources.tables import Sources


def plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_time_window_reaches_the_scan(spark, sf001):
    text = plan(jobs.coupon_redemptions(spark, sf001))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(used_at), EqualTo(status,USED)" in text
    assert "GreaterThanOrEqual(used_at,2024-03-03T15:00)" in text


def test_only_needed_columns_are_read(spark, sf001):
    text = plan(jobs.point_spend(spark, sf001))
    assert "ReadSchema: struct<grant_id:bigint,status:int,granted_at:timestamp_ntz>" in text


def test_repeat_funnel_limits_rows_per_buyer_before_the_shuffle(spark, sf001):
    text = plan(jobs.repeat_conversion(spark, sf001))
    assert "WindowGroupLimit" in text and ", Partial" in text
    assert text.count("Window (") == 1


def test_catalog_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(jobs.coupon_spend(spark, sf001))


def test_column_classifier_adds_no_python_stage(spark, sf001):
    text = plan(jobs.classify_rows(spark, sf001))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_python_classifier_agrees_with_rules(spark, sf001):
    rules = spark_rows(jobs.classify_rows(spark, sf001))[1]
    python = spark_rows(jobs.classify_rows_python(spark, sf001))[1]
    assert diff(rules, python) is None


def test_vectorized_python_classifier(spark, sf001):
    import numpy as np

    def label(rows):
        return np.where(rows["benefit"] >= 3000, "big", "small")

    base = jobs.coupon_redemptions(spark, sf001)
    got = classify_rows(base, PythonClassifier(label, vectorized=True)).groupBy("category").count()
    expected = base.select(F.when(F.col("benefit") >= 3000, "big").otherwise("small").alias("category")).groupBy("category").count()
    assert diff(spark_rows(expected)[1], spark_rows(got)[1]) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chunked_sequence_matches_a_plain_window(spark, folder):
    purchases = Sources(spark, data_dir(folder)).purchases
    # A threshold far below the bulk buyer's order count forces the chunked path.
    chunked = orders.sequence_orders(purchases, hot_rows=50)
    v = orders.valid_orders(purchases)
    w = Window.partitionBy("user_id").orderBy("created_at", "order_id")
    plain = v.select(
        "order_id", "user_id", "created_at",
        F.row_number().over(w).alias("order_rank"),
        F.lag("created_at").over(w).alias("previous_created_at"),
    )
    assert diff(spark_rows(plain)[1], spark_rows(chunked)[1]) is None


def test_results_do_not_depend_on_partitioning_or_time_zone(spark, sf001):
    base = spark_rows(jobs.repeat_conversion_ladder(spark, sf001))[1]
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = spark_rows(jobs.repeat_conversion_ladder(spark, sf001))[1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
    assert diff(base, other) is None


def test_horizon_counts_never_decrease(spark, odd):
    for r in jobs.repeat_conversion_ladder(spark, odd).collect():
        assert r["within_4d"] <= r["within_7d"] <= r["within_10d"] <= r["within_14d"] <= r["cohort_size"]
    for r in jobs.horizon_counts(spark, odd).collect():
        assert r["within_4d"] <= r["within_7d"] <= r["within_10d"] <= r["cohort_size"]


def test_status_buckets_add_up(spark, odd):
    s = Sources(spark, odd)
    nulls = (
        s.issued_coupons.dropDuplicates(["issued_id"]).where(F.col("status").isNull())
        .groupBy(jobs.business_day("issued_at").alias("issued_day")).count()
    )
    got = jobs.status_breakdown(spark, odd).join(nulls, "issued_day", "left").fillna(0, ["count"])
    for r in got.collect():
        assert r["available_count"] + r["used_count"] + r["expired_count"] + r["other_count"] + r["count"] == r["issued_count"]


def test_spend_total_equals_non_outlier_redemptions(spark, sf001):
    spend = jobs.coupon_spend(spark, sf001).agg(F.sum(F.col("basic") + F.col("premium") + F.col("reissue"))).first()[0]
    red = jobs.drop_outliers(spark, sf001).agg(F.sum("used_amount")).first()[0]
    assert spend == red


def test_funnels_read_no_orders_after_their_last_horizon(spark, sf001):
    text = plan(jobs.repeat_conversion(spark, sf001))
    assert "LessThan(created_at,2024-03-31T15:00" in text
    assert "LessThan(created_at,2024-03-17T15:00" in plan(jobs.nth_order(spark, sf001))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_later_orders_do_not_change_a_funnel(spark, folder):
    purchases = Sources(spark, data_dir(folder)).purchases
    window, horizons = jobs.ORDER_WINDOW, cohorts.REPEAT_HORIZONS
    rows = cohorts._repeat_rows(orders.order_times_per_user(purchases, 3), [2], window)
    whole = rows.groupBy("cohort_day").agg(F.count("*"), *cohorts.horizon_columns(F.col("gap_days"), horizons))
    bounded = cohorts.repeat_conversion(purchases, 2, window, keep_empty_cohorts=True)
    assert diff(spark_rows(whole)[1], spark_rows(bounded)[1]) is None


def test_coupon_ids_are_selected_in_the_scan(spark, sf001):
    text = plan(jobs.coupon_spend_welcome(spark, sf001))
    assert "In(coupon_id, [1001,1002,1004])" in text


def test_exact_users_join_back_path_matches_direct_labels(spark, odd):
    from promoledger.operators.coupon_reports import coupon_usage_exact_users

    s = Sources(spark, odd)
    args = (s.issued_coupons, s.coupons, s.coupon_issues, jobs.COUPON_WINDOW)
    direct = coupon_usage_exact_users(*args, coupon_group_ids=jobs.COUPON_GROUPS)
    python = PythonClassifier(jobs.coupon_category_of_row, labels_hint=["basic", "outlier", "premium", "reissue"])
    joined = coupon_usage_exact_users(*args, coupon_group_ids=jobs.COUPON_GROUPS, classifier=python)
    assert "ArrowEvalPython" in plan(joined)
    assert diff(spark_rows(direct)[1], spark_rows(joined)[1]) is None
