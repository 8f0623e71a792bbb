"""Key-based sheet updates, the report store, the metric runner and the backfill."""

# The accounts, orders, coupons, grants and sheet cells built in this module are
# made up for the tests.

import datetime as dt
import logging

import pytest

from pyspark.sql import functions as F

from oracle_compare import data_dir
from promoledger.plans import jobs
from promoledger.sources.schemas import SCHEMAS
from promoledger.sources.tables import Sources

D = dt.date
STAMP = dt.datetime(2024, 1, 1)


def cells(spark, rows):
    return spark.createDataFrame(
        [(s, d, b, h, v, STAMP) for s, d, b, h, v in rows], SCHEMAS["report_cells"]
    )


def as_dict(df):
    return {(r["sheet_name"], r["row_day"], r["block"], r["header"]): r["cell_value"] for r in df.collect()}


def target(spark):
    rows = []
    for day in (D(2024, 1, 10), D(2024, 1, 11), D(2024, 1, 12)):
        for h in ("a", "b"):
            rows.append(("s", day, None, h, 1.0))
    rows.append(("other", D(2024, 1, 10), None, "a", 5.0))
    return cells(spark, rows)


def test_absent_category_keeps_old_cells_present_one_zero_filled(spark, sf001):
    new = jobs.coupon_spend_sheet_refresh(spark, sf001)
    old = as_dict(Sources(spark, sf001).report_cells)
    got = as_dict(new)
    legacy = [k for k in old if k[0] == "coupon_spend" and k[3] == "legacy"]
    assert legacy and all(got[k] == old[k] for k in legacy)
    window_days = [D(2024, 3, 4) + dt.timedelta(days=i) for i in range(14)]
    for day in window_days:
        for h in ("basic", "premium", "reissue"):
            assert got[("coupon_spend", day, None, h)] is not None


def test_sheet_refreshes_are_idempotent(spark, sf001):
    s = Sources(spark, sf001)
    from promoledger.plans import sheet_refresh as r

    w = jobs.COUPON_WINDOW
    once = r.refresh_coupon_usage(spark, s, s.report_cells, "coupon_usage", w, coupon_group_ids=jobs.COUPON_GROUPS)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = r.refresh_coupon_usage(spark, s, once, "coupon_usage", w, coupon_group_ids=jobs.COUPON_GROUPS)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_refresh_values_equal_the_report(spark, sf001):
    new = as_dict(jobs.signup_funnel_sheet_refresh(spark, sf001))
    for r in jobs.signup_conversion(spark, sf001).collect():
        for h in ("cohort_size", "within_4d", "within_7d", "within_10d"):
            assert new[("signup_funnel", r["cohort_day"], None, h)] == float(r[h])


def test_metric_runner_records_failures_and_goes_on(spark, odd):
    out = {r["metric_name"]: r["outcome"] for r in jobs.tracked_metrics_run(spark, odd).collect()}
    assert out["revenue_daily"] == "failed"
    assert out["coupon_usage_none"] == "ok"
    assert out["signup_funnel"] == "ok"


def _expected_cells(old, sheet, updates):
    out = dict(old)
    for key, value in updates.items():
        out[(sheet,) + key] = value
    return out


def _window_days(start, n):
    return [start + dt.timedelta(days=i) for i in range(n)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_campaign_refresh_writes_both_windows(spark, folder):
    sf001 = data_dir(folder)
    from oracle_compare import duckdb_over, duckdb_rows
    from promoledger.plans.oracles import oracle_queries

    con = duckdb_over(sf001)
    sql = oracle_queries()
    old = as_dict(Sources(spark, sf001).report_cells)
    updates = {}
    for d, amount in duckdb_rows(con, sql["align_calendar"])[1]:
        updates[(d, None, "used_amount")] = float(amount)
    usage = {r[0]: r[1:] for r in duckdb_rows(con, sql["point_usage"])[1]}
    names = ["grant_granted_count", "grant_used_count", "grant_used_amount", "grant_usage_rate"]
    for d in _window_days(D(2024, 2, 19), 14):
        for i, h in enumerate(names):
            updates[(d, None, h)] = float(usage[d][i]) if d in usage else 0.0
    assert as_dict(jobs.point_campaign_sheet_refresh(spark, sf001)) == _expected_cells(old, "point_campaign", updates)
