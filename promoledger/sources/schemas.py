"""Declared schemas of the operational extracts and the report tables.

Timestamps are zone-less UTC (``TIMESTAMP_NTZ``); business days are derived
from them with :func:`promoledger.functions.business_day`.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()
_TS, _D, _DBL = T.TimestampNTZType(), T.DateType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(("user_id", _L), ("created_at", _TS), ("level", _I)),
    "purchases": _schema(
        ("order_id", _L),
        ("user_id", _L),
        ("created_at", _TS),
        ("kind", _I),
        ("status", _I),
        ("paid_amount", _L),
    ),
    "coupons": _schema(("coupon_id", _L), ("coupon_name", _S), ("coupon_group_id", _L)),
    "issued_coupons": _schema(
        ("issued_id", _L),
        ("coupon_id", _L),
        ("user_id", _L),
        ("benefit", _L),
        ("min_order_amount", _L),
        ("status", _S),
        ("issued_at", _TS),
        ("used_at", _TS),
    ),
    "coupon_issues": _schema(
        ("history_id", _L), ("issued_id", _L), ("issue_kind", _S), ("created_at", _TS)
    ),
    "point_grants": _schema(
        ("grant_id", _L),
        ("user_id", _L),
        ("status", _I),
        ("granted_at", _TS),
        ("granted_points", _L),
    ),
    "point_uses": _schema(
        ("use_id", _L),
        ("grant_id", _L),
        ("used_points", _L),
        ("used_at", _TS),
        ("recorded_at", _TS),
    ),
    "order_export": _schema(("line_id", _L), ("line", _S)),
    "report_cells": _schema(
        ("sheet_name", _S),
        ("row_day", _D),
        ("block", _S),
        ("header", _S),
        ("cell_value", _DBL),
        ("written_at", _TS),
    ),
    "tracked_metrics": _schema(
        ("metric_name", _S),
        ("run_order", _I),
        ("metric_type", _S),
        ("start_day", _D),
        ("end_day", _D),
        ("second_start_day", _D),
        ("second_end_day", _D),
        ("coupon_ids", T.ArrayType(_L, True)),
        ("coupon_group_ids", T.ArrayType(_L, True)),
        ("n_funnel", _I),
        ("sheet_name", _S),
    ),
    "coupon_metric_settings": _schema(
        ("metric_name", _S),
        ("dimension", _S),
        (
            "rules",
            T.ArrayType(_schema(("dimension_value", _L), ("issue_kind", _S), ("min_benefit", _L), ("category", _S))),
        ),
    ),
}

# The seven operational tables, in the order reports list them.
SOURCE_TABLES = (
    "users",
    "purchases",
    "coupons",
    "issued_coupons",
    "coupon_issues",
    "point_grants",
    "point_uses",
)

# The id column of each operational table.  Rows that repeat an id in
# purchases, issued_coupons and point_uses are stored copies of one record.
ID_COLUMNS = {
    "users": "user_id",
    "purchases": "order_id",
    "coupons": "coupon_id",
    "issued_coupons": "issued_id",
    "coupon_issues": "history_id",
    "point_grants": "grant_id",
    "point_uses": "use_id",
}
