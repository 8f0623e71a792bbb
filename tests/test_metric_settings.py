"""Configured metrics write what a row-by-row run with their own rules and grouping keys writes."""

import pytest

from oracle_compare import data_dir
from plain_sheets import Sheets
from promoledger.plans import jobs

COUPON_METRICS = {"used_amount", "using_rate"}
ALL_METRICS = COUPON_METRICS | {"first_funnel", "order_funnel", "point_campaign"}


def values(cells):
    return {(c["sheet_name"], c["row_day"], c["block"], c["header"]): c["cell_value"] for c in cells.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_coupon_metrics_follow_their_own_rules(spark, folder):
    cells = values(jobs.coupon_metrics_refresh(spark, data_dir(folder)))
    assert cells == Sheets(data_dir(folder)).run(COUPON_METRICS)
