"""Database exports, the nightly funnel update, coupon lift, reorder scores and the source audit."""

# The accounts, orders, coupons and export lines built in this module are made up
# for the tests.

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from oracle_compare import data_dir
from promoledger.functions.business_time import BusinessWindow
from promoledger.operators import coupon_lift
from promoledger.operators.coupon_lift import coupon_order_lift
from promoledger.operators.order_updates import merge_orders
from promoledger.operators.reorder import reorder_propensity
from promoledger.plans import jobs, source_audit
from promoledger.plans.nightly_update import nightly_funnel_update
from promoledger.session import new_work_dir
from promoledger.sources import Sources
from promoledger.sources.order_export import exported_orders, unreadable_lines
from promoledger.sources.schemas import SCHEMAS

T, D = dt.datetime, dt.date
DAY = "2024-07-01 00:00:00"


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def line(*fields):
    return "\t".join(r"\N" if f is None else str(f) for f in fields)


def test_lines_are_read_whole_or_not_at_all(spark):
    good = {
        1: line(1, 2, "2024-07-01 01:02:03.5", 0, 4, -900, r"a\tb\\tc\\\nd\r", DAY),
        2: line(*[None] * 8),
        3: line(3, None, None, 0, 4, 5, "", DAY),
        4: line(4, None, None, 0, 4, 5, "null", None),
    }
    bad = {
        5: line(5, 2, DAY, 0, 4, "12,300", None, DAY),
        6: line(6, 2, DAY, 0),
        7: line(7, 2, DAY, 0, 4, 5, None, DAY[:-1]),
        8: line(8, 2, DAY, 0, 4, 5, None, DAY, ""),
        9: "",
        10: line(10, 2, DAY, 0, 4, "1.5", None, DAY),
        11: line(11, 2, "2024-02-30 00:00:00", 0, 4, 5, None, DAY),
        12: line(12, 2, DAY, 3_000_000_000, 4, 5, None, DAY),
        13: None,
    }
    lines = frame(spark, "order_export", [*good.items(), *bad.items()])
    rows = {r["line_id"]: tuple(r)[1:] for r in exported_orders(lines).collect()}
    assert rows == {
        1: (1, 2, T(2024, 7, 1, 1, 2, 3, 500_000), 0, 4, -900, "a\tb\\tc\\\nd\r", T(2024, 7, 1)),
        2: (None,) * 8,
        3: (3, None, None, 0, 4, 5, "", T(2024, 7, 1)),
        4: (4, None, None, 0, 4, 5, "null", None),
    }
    assert {tuple(r) for r in unreadable_lines(lines).collect()} == set(bad.items())


def test_last_change_of_an_order_wins_with_its_nulls(spark):
    stored = frame(spark, "purchases", [(1, 1, T(2024, 1, 1), 0, 2, 100)] * 2 + [(2, 1, None, 0, 2, 100)])
    lines = frame(
        spark,
        "order_export",
        [
            (1, line(1, 1, DAY, 0, 9, 9, None, None)),
            (2, line(1, None, None, 0, 3, None, None, "2024-07-02 00:00:00")),
            (3, line(1, 1, DAY, 0, 4, 9, None, DAY)),
            (5, line(7, 7, DAY, 0, 5, 9, None, DAY)),
            (4, line(7, 7, DAY, 0, 6, 9, None, DAY)),
            (6, line(None, 7, DAY, 0, 6, 9, None, DAY)),
        ],
    )
    merged = merge_orders(stored, exported_orders(lines))
    expected = [(1, None, None, 0, 3, None), (2, 1, None, 0, 2, 100), (7, 7, T(2024, 7, 1), 0, 5, 9)]
    assert sorted(map(tuple, merged.collect())) == expected
    assert sorted(map(tuple, merge_orders(merged, exported_orders(lines)).collect())) == expected


def test_lift_periods_are_exact_to_the_microsecond(spark):
    got, micro, period = T(2024, 2, 1, 3), dt.timedelta(microseconds=1), dt.timedelta(days=14)
    times = [got - period - micro, got - period, got - micro, got, got + period - micro, got + period]
    purchases = frame(spark, "purchases", [(i, 1, t, 0, 2, 10**i) for i, t in enumerate(times)] * 2 + [(9, 1, got, 0, 2, None)])
    coupon = lambda number, user, status: (number, 5, user, 0, 0, status, got, None)
    issued = frame(
        spark,
        "issued_coupons",
        [coupon(1, 1, "USED"), coupon(1, 1, "USED"), coupon(2, 1, "USED"), coupon(3, 2, "USED"), coupon(4, 1, None), coupon(5, None, "USED")],
    )
    rows = sorted(map(tuple, coupon_order_lift(issued, purchases, BusinessWindow.of("2024-02-01", "2024-02-01")).collect()))
    assert rows == [(5, False, 1, 2, 3, 110, 11_000, 10_890.0), (5, True, 3, 4, 6, 220, 22_000, 7260.0)]


def test_lift_tasks_stay_small_for_large_tables_and_accounts(spark, monkeypatch):
    monkeypatch.setattr(coupon_lift, "TASK_ROWS", 20, raising=False)
    day = lambda i: T(2024, 2, 1) + dt.timedelta(hours=i)
    purchases = frame(spark, "purchases", [(i, 1, day(i), 0, 2, 10) for i in range(400)])
    issued = frame(spark, "issued_coupons", [(i, i % 50, 1, 0, 0, "USED", day(200), None) for i in range(200)])
    lift = coupon_order_lift(issued, purchases, BusinessWindow.of("2024-02-01", "2024-02-28"))
    assert sorted(map(tuple, lift.collect())) == [(c, True, 4, 800, 800, 8000, 8000, 0.0) for c in range(50)]
    plan = lift._jdf.queryExecution().optimizedPlan().toString()
    tasks = re.findall(r"RepartitionByExpression \[(.*?)\], (\d+)", plan)
    assert tasks and all(int(n) == 51 for _, n in tasks)
    # What is counted over a whole account has a row an hour, not one for each coupon.
    windows = [line for line in plan.splitlines() if re.search(r"Window .*\], \[user_id#\d+L?\], \[hour", line)]
    assert windows and not any("coupon_id" in line or "before" in line for line in windows)


def test_reorder_scores_rank_customers_and_ignore_later_orders(spark):
    purchases = Sources(spark, data_dir("sf0.1")).purchases
    score = lambda orders: {r["user_id"]: r["score"] for r in reorder_propensity(orders, jobs.SCORING_DAY).collect()}
    scores = score(purchases)
    later = BusinessWindow.of("2024-06-17", "2024-06-30")
    valid = purchases.where("kind = 0 and status > 1 and user_id is not null")
    buyers = {r[0] for r in valid.where(later.contains("created_at")).select("user_id").distinct().collect()}
    earlier = F.col("created_at") < BusinessWindow.of(jobs.SCORING_DAY, jobs.SCORING_DAY).upper_literal
    assert scores == score(purchases.where(earlier))
    assert set(scores) == {r[0] for r in valid.where(earlier).select("user_id").distinct().collect()}

    share = sum(u in buyers for u in scores) / len(scores)
    error = sum((s - (u in buyers)) ** 2 for u, s in scores.items()) / len(scores)
    assert all(0 <= s <= 1 for s in scores.values()) and error < 0.75 * share * (1 - share)
    # The share of pairs in which the customer who ordered has the higher score.
    groups = {}
    for user, s in scores.items():
        groups.setdefault(s, [0, 0])[user in buyers] += 1
    below = won = 0
    for _, (others, ordered) in sorted(groups.items()):
        won += ordered * (below + others / 2)
        below += others
    assert won / (below * (len(scores) - below)) > 0.83


def test_reorder_scores_without_history_are_even(spark):
    today = frame(spark, "purchases", [(1, 1, T(2024, 6, 16), 0, 2, 5), (2, 2, T(2024, 6, 17), 0, 2, 5)])
    assert [tuple(r) for r in reorder_propensity(today, "2024-06-16").collect()] == [(1, 0.5)]
    assert reorder_propensity(today.limit(0), "2024-06-16").count() == 0


def test_audit_keeps_the_failing_rows(spark):
    path = f"{new_work_dir(spark, 'audit-test')}/failures"
    src = Sources(spark, data_dir("odd"))
    counts = {(r["table_name"], r["check_name"]): r["failed_rows"] for r in source_audit.audit_sources(spark, src, path).collect()}
    stored = spark.read.parquet(path)
    sums = {tuple(r)[:2]: r[2] for r in stored.groupBy("table_name", "check_name").agg(F.sum("failed_rows")).collect()}
    assert {k: n for k, n in counts.items() if n} == sums and len(counts) == 14
    unknown = stored.where("table_name = 'point_uses' and check_name = 'unknown_grant'")
    grants = src.point_uses.join(unknown, F.col("use_id") == F.col("row_id")).select("grant_id")
    assert grants.count() and grants.join(src.point_grants, "grant_id").isEmpty()
