"""Ratios and zero filling as the report sheets expect them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rounded_ratio(numerator, denominator, digits: int = 3) -> Column:
    """``numerator / denominator`` rounded half to even at ``digits`` decimals.

    The quotient is scaled by ``10**digits``, rounded to the nearest integer
    with ties to even (``rint``) and scaled back, which is what the sheets
    have always shown (1/16 gives 0.062, 203/400 gives 0.507).  A zero or
    null divisor gives 0 instead of failing under ANSI mode.
    """
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    scale = float(10**digits)
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    return F.coalesce(F.rint(ratio * F.lit(scale)) / F.lit(scale), F.lit(0.0))


def fill_zero(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace nulls with 0 in ``columns`` (all numeric columns by default)."""
    numeric = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    if columns is None:
        columns = [
            name
            for name, typ in df.dtypes
            if typ in numeric or typ.startswith("decimal")
        ]
    columns = list(columns)
    return df.select(
        *[
            F.coalesce(F.col(f"`{c}`"), F.lit(0).cast(dict(df.dtypes)[c])).alias(c)
            if c in columns
            else F.col(f"`{c}`")
            for c in df.columns
        ]
    )
