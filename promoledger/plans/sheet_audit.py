"""Auditing report sheets: which stored figures the sources no longer confirm.

A sheet keeps what a report said when it was written. Coupons are used or
expire later, and orders arrive late, so past days drift away from the
sources. The audit recomputes several reports for a long window, turns them
into cells and compares them with the stored ones. It changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoledger.functions.business_time import BusinessWindow
from promoledger.operators.classify import COUPON_CATEGORY_RULES, Classifier
from promoledger.operators.cohorts import repeat_conversion_ladder, signup_conversion
from promoledger.operators.coupon_reports import USAGE_METRICS, coupon_usage
from promoledger.operators.coupons import coupon_issuance
from promoledger.session import materialize
from promoledger.sinks.report_cells import block_cells, row_cells
from promoledger.sources.tables import Sources

USAGE_SHEET, SIGNUP_SHEET = "coupon_usage", "signup_funnel"
#: Sheet of each order number's repeat funnel.
REPEAT_SHEETS = {2: "repeat_funnel_n2", 3: "repeat_funnel_n3"}


def current_cells(
    src: Sources,
    window: BusinessWindow,
    coupon_group_ids: Iterable[int],
    classifier: Classifier = COUPON_CATEGORY_RULES,
    repeat_sheets: Mapping[int, str] = REPEAT_SHEETS,
) -> DataFrame:
    """The cells that the usage, signup and repeat sheets would get if ``window`` were written today.

    All repeat funnels come from one ranking of the orders.
    """
    issuance = coupon_issuance(src.issued_coupons, src.coupons, src.coupon_issues, window, coupon_group_ids=coupon_group_ids)
    usage = block_cells(coupon_usage(issuance, classifier), "issued_day", "category", USAGE_METRICS)
    signups = row_cells(signup_conversion(src.users, src.purchases, window, keep_empty_cohorts=True), "cohort_day")
    ladder = materialize(repeat_conversion_ladder(src.purchases, list(repeat_sheets), window))
    sheets = [(USAGE_SHEET, usage), (SIGNUP_SHEET, signups)]
    sheets += [(sheet, row_cells(ladder.where(F.col("n") == n).drop("n"), "cohort_day")) for n, sheet in repeat_sheets.items()]
    return reduce(DataFrame.unionByName, [cells.withColumn("sheet_name", F.lit(sheet)) for sheet, cells in sheets])


def stale_cells(stored: DataFrame, current: DataFrame, window: BusinessWindow) -> DataFrame:
    """Cells of ``window`` whose stored value differs from ``current``, with both values.

    ``current`` has a row per recomputed cell. A stored cell is compared if
    its sheet has such cells with the same block and header on any day; on a
    day that ``current`` lacks, the value is 0 now. Empty cells, and blocks and
    headers that no report fills any more, are left out.
    """
    # As fields of a struct, null blocks equal each other.
    place, cell = F.struct("sheet_name", "block", "header"), F.struct("sheet_name", "block", "header", "row_day")
    current = materialize(current.select(place.alias("place"), cell.alias("cell"), F.col("cell_value").alias("current")))
    asked = stored.where(F.col("cell_value").isNotNull() & F.col("row_day").between(F.lit(window.start), F.lit(window.end)))
    compared = asked.withColumn("place", place).withColumn("cell", cell).join(current.select("place").distinct(), "place", "left_semi")
    joined = compared.join(current.drop("place"), "cell", "left").withColumn("current_value", F.coalesce("current", F.lit(0.0)))
    return joined.where("cell_value != current_value").select(
        "sheet_name", "row_day", "block", "header", F.col("cell_value").alias("stored_value"), "current_value"
    )
