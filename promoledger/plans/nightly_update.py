"""Nightly run: take over the database's changed orders and correct the signup funnel where they matter."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoledger.functions.business_time import BusinessWindow
from promoledger.operators.cohorts import SIGNUP_HORIZONS, signup_conversion
from promoledger.operators.order_updates import merge_orders
from promoledger.session import materialize
from promoledger.sinks.report_cells import ReportStore, upsert_rows
from promoledger.sources.order_export import exported_orders, unreadable_lines

log = logging.getLogger(__name__)


def changed_cohorts(users: DataFrame, before: DataFrame, after: DataFrame, window: BusinessWindow) -> DataFrame:
    """Signup funnel rows, by the orders in ``after``, of the days whose conversions differ from those in ``before``."""
    old, new = (signup_conversion(users, orders, window, keep_empty_cohorts=True) for orders in (before, after))
    counts = [f"within_{k}d" for k in SIGNUP_HORIZONS]
    old = old.select("cohort_day", F.struct(*counts).alias("old"))
    return new.join(old, "cohort_day").where(F.struct(*counts) != F.col("old")).drop("old")


def nightly_funnel_update(
    spark: SparkSession,
    users: DataFrame,
    purchases: DataFrame,
    lines: DataFrame,
    store: ReportStore,
    folder: str,
    window: BusinessWindow,
    sheet: str = "signup_funnel",
) -> DataFrame:
    """Merge an export into the orders and rewrite the funnel of exactly the days that this changes.

    The merged orders become the table ``orders`` below the new ``folder``, and
    lines that can't be read the table ``unreadable_lines``. The sheet is written
    last, in one step, so a run that broke off can simply be repeated. A repeated run
    finds the figures in place and writes nothing to the sheet. Returns all cells.
    """
    unreadable_lines(lines).write.parquet(f"{folder}/unreadable_lines")
    merge_orders(purchases, exported_orders(lines)).write.parquet(f"{folder}/orders")
    changed = materialize(changed_cohorts(users, purchases, spark.read.parquet(f"{folder}/orders"), window))

    def rewritten(cells: DataFrame) -> DataFrame:
        new = upsert_rows(cells, sheet, changed, "cohort_day", keys_unique=True)
        return cells if new.exceptAll(cells).isEmpty() else new

    log.info("sheet %s %s", sheet, "updated" if store.apply(sheet, rewritten) else "is up to date")
    return store.read()
