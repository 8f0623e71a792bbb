"""Customer reports, the spend reconciliation and the sheet audit on small hand-built cases."""

# The accounts, orders, coupons, grants and sheet cells built in this module are
# made up for the tests.

import datetime as dt

import pytest

from oracle_compare import data_dir
from promoledger.functions.business_time import BusinessWindow
from promoledger.operators import customers
from promoledger.plans import jobs, sheet_audit
from promoledger.sources.schemas import SCHEMAS

T, D = dt.datetime, dt.date


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def order(number, user, at, paid=100):
    return (number, user, at, 0, 2, paid)


def coupon(number, user, benefit, used_at, status="USED"):
    return (number, 1, user, benefit, 5000, status, T(2024, 1, 1), used_at)


def test_cohort_that_never_ordered_is_shown_for_its_signup_week(spark):
    users = frame(spark, "users", [(1, T(2024, 1, 7, 15), 1), (2, T(2024, 1, 7, 14, 59), 1), (3, T(2024, 1, 8), 2), (4, None, 1)])
    # Monday the 8th begins at 15:00 UTC on the 7th. User 2 ordered before signing up, and two weeks after.
    purchases = frame(spark, "purchases", [order(1, 2, T(2023, 12, 20)), order(2, 2, T(2024, 1, 16)), order(2, 2, T(2024, 1, 16)), order(3, 2, T(2024, 1, 17))])
    rows = {tuple(r) for r in customers.signup_retention(users, purchases).collect()}
    assert rows == {(D(2024, 1, 8), 0, 1, 0, 0.0), (D(2024, 1, 1), 0, 1, 0, 0.0), (D(2024, 1, 1), 2, 1, 1, 1.0)}


def test_acquisition_cost_stops_at_each_customers_first_order(spark):
    purchases = frame(spark, "purchases", [order(1, 1, T(2024, 1, 10)), order(2, 1, T(2024, 1, 20)), order(3, 2, T(2024, 1, 10)), order(4, 3, T(2024, 1, 12))])
    issued = frame(
        spark,
        "issued_coupons",
        [
            coupon(1, 1, 500, T(2024, 1, 10, 14, 59)),  # still the first order's local day
            coupon(1, 1, 500, T(2024, 1, 10, 14, 59)),
            coupon(2, 1, 70, T(2024, 1, 10, 15)),  # the day after
            coupon(3, 2, 30, T(2024, 1, 2)),
            coupon(4, 2, None, T(2024, 1, 2)),
            coupon(5, 9, 1000, T(2024, 1, 2)),  # never ordered
            coupon(6, 3, 40, T(2024, 1, 2), "CANCELED"),
        ],
    )
    grants = frame(spark, "point_grants", [(1, 1, 11, T(2024, 1, 1), 100), (2, 1, 1, T(2024, 1, 1), 100), (3, None, 11, T(2024, 1, 1), 100)])
    uses = frame(
        spark,
        "point_uses",
        [(i, g, p, t, t) for i, g, p, t in ((1, 1, 20, T(2024, 1, 5)), (1, 1, 20, T(2024, 1, 5)), (2, 1, -5, T(2024, 1, 6)), (3, 1, 900, T(2024, 1, 11)), (4, 2, 900, T(2024, 1, 5)), (5, 3, 900, T(2024, 1, 5)))],
    )
    rows = {tuple(r) for r in customers.acquisition_cost(purchases, issued, grants, uses).collect()}
    assert rows == {(D(2024, 1, 10), 2, 530, 15, 272.5), (D(2024, 1, 12), 1, 0, 0, 0.0)}


def test_profile_of_a_bulk_buyer_multiplies_nothing(spark):
    n = 300
    users = frame(spark, "users", [(1, T(2024, 1, 1), 1), (2, None, None)])
    purchases = frame(spark, "purchases", [order(i, 1, T(2024, 1, 1) + dt.timedelta(hours=i), i) for i in range(n)] * 2)
    issued = frame(spark, "issued_coupons", [coupon(i, 1, i, None, "USED" if i % 2 else "EXPIRED") for i in range(n)] * 2 + [coupon(n, None, 9, None)])
    grants = frame(spark, "point_grants", [(g, 1, 11, T(2024, 1, 1), 100) for g in range(n)])
    uses = frame(spark, "point_uses", [(i, i % n, 3, T(2024, 1, 5), T(2024, 1, 5)) for i in range(3 * n)] * 2)
    found = {r["user_id"]: tuple(r)[1:] for r in customers.customer_profile(users, purchases, issued, grants, uses).collect()}
    last = T(2024, 1, 1) + dt.timedelta(hours=n - 1)
    assert found[1] == (1, D(2024, 1, 1), n, T(2024, 1, 1), last, n * (n - 1) // 2, n, n // 2, sum(range(1, n, 2)), 9 * n)
    assert found[2] == (None, None, 0, None, None, 0, 0, 0, 0, 0)


def test_lifetime_value_has_months_without_orders(spark):
    purchases = frame(spark, "purchases", [order(1, 1, T(2023, 12, 31, 15), 10), order(2, 1, T(2024, 3, 5), None), order(3, 2, T(2023, 12, 30), 7), order(4, 1, T(2024, 3, 6), 5)])
    rows = sorted(map(tuple, customers.customer_lifetime_value(purchases).collect()))
    january = [(D(2024, 1, 1), 0, 1, 1, 10, 10, 10.0), (D(2024, 1, 1), 1, 1, 0, 0, 10, 10.0), (D(2024, 1, 1), 2, 1, 1, 5, 15, 15.0)]
    assert rows == [(D(2023, 12, 1), k, 1, int(k == 0), 7 if k == 0 else 0, 7, 7.0) for k in range(4)] + january


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reported_spend_is_redeemed_less_lost_plus_repeated(spark, folder):
    days = jobs.coupon_report_reconciliation(spark, data_dir(folder)).collect()
    assert days and all(
        d["reported_amount"] == d["redeemed_amount"] - d["no_catalog_amount"] - d["no_history_amount"] + d["repeated_amount"] for d in days
    )
    assert sum(d["repeated_amount"] for d in days) > 0 < sum(d["no_history_amount"] for d in days)


def test_audit_lists_vanished_days_and_categories(spark):
    cells = lambda rows: frame(spark, "report_cells", [(*r, None) for r in rows])
    first, second = D(2024, 1, 1), D(2024, 1, 2)
    stored = cells(
        [
            ("usage", first, "basic", "used", 3.0),  # confirmed
            ("usage", second, "basic", "used", 4.0),  # the sources have nothing on this day any more
            ("usage", first, "premium", "used", 2.0),  # this category is gone on this day, not on the next
            ("usage", first, "legacy", "used", 9.0),  # no report fills this block
            ("usage", first, None, "used", 9.0),
            ("usage", D(2024, 2, 1), "basic", "used", 9.0),  # outside the window
            ("funnel", first, None, "size", 5.0),
            ("funnel", second, None, "size", 0.0),  # nothing then, nothing now
            ("funnel", first, None, "memo", 5.0),
            ("funnel", D(2024, 1, 3), None, "size", None),
        ]
    )
    current = cells([("usage", first, "basic", "used", 3.0), ("usage", second, "premium", "used", 1.0), ("funnel", first, None, "size", 6.0)]).drop("written_at")
    found = {tuple(r) for r in sheet_audit.stale_cells(stored, current, BusinessWindow.of(first, D(2024, 1, 31))).collect()}
    assert found == {
        ("usage", second, "basic", "used", 4.0, 0.0),
        ("usage", first, "premium", "used", 2.0, 0.0),
        ("funnel", first, None, "size", 5.0, 6.0),
    }
