"""Business time: UTC instants, local business days and day windows.

Source timestamps are zone-less UTC (``TIMESTAMP_NTZ``).  The business day
is the calendar date of the instant shifted by a fixed offset (UTC+9 by
default), so local midnight is 15:00:00 UTC of the previous date.  All
arithmetic here is on zone-less values, so results never depend on the
session time zone.

Windows are expressed on the raw timestamp column (``ts >= lo AND ts < hi``)
so that the bounds reach the Parquet scan as pushed filters; a predicate on
the derived day would not.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_UTC_OFFSET_HOURS = 9


def parse_day(day) -> dt.date:
    """Accept a ``YYYY-MM-DD`` string or a date."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.datetime.strptime(str(day), "%Y-%m-%d").date()


def shift_day(day, days: int) -> dt.date:
    """The day ``days`` calendar days after ``day`` (negative for earlier)."""
    return parse_day(day) + dt.timedelta(days=days)


def _ntz_literal(value: dt.datetime) -> Column:
    # A string cast to TIMESTAMP_NTZ is folded to a zone-less literal.
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def utc_bound(day, offset_hours: int = DEFAULT_UTC_OFFSET_HOURS) -> dt.datetime:
    """The UTC instant at which local ``day`` begins."""
    start = dt.datetime.combine(parse_day(day), dt.time())
    return start - dt.timedelta(hours=offset_hours)


def business_day(ts, offset_hours: int = DEFAULT_UTC_OFFSET_HOURS) -> Column:
    """Local business date of a zone-less UTC timestamp; null stays null."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col + F.make_dt_interval(F.lit(0), F.lit(offset_hours))).cast("date")


def days_between(later, earlier) -> Column:
    """Signed whole calendar days from ``earlier`` to ``later``; null if either is."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.datediff(a, b)


@dataclass(frozen=True)
class BusinessWindow:
    """An inclusive range of local business days ``[start, end]``.

    ``legacy_bounds`` reproduces the closed second-resolution bounds that
    earlier reports used: the upper bound becomes ``end 14:59:59`` inclusive (losing
    the fractions of the last second), or ``end 15:00:00`` inclusive when
    ``legacy_upper_inclusive_midnight`` is set, which admits instants at
    exactly local midnight after the window.
    """

    start: dt.date
    end: dt.date
    offset_hours: int = DEFAULT_UTC_OFFSET_HOURS
    legacy_bounds: bool = False
    legacy_upper_inclusive_midnight: bool = False

    @classmethod
    def of(cls, start, end, **kwargs) -> "BusinessWindow":
        s, e = parse_day(start), parse_day(end)
        if e < s:
            raise ValueError(f"window end {e} is before its start {s}")
        return cls(s, e, **kwargs)

    def extended(self, lookback_days: int) -> "BusinessWindow":
        """The same window started ``lookback_days`` days earlier."""
        return BusinessWindow(
            shift_day(self.start, -lookback_days),
            self.end,
            self.offset_hours,
            self.legacy_bounds,
            self.legacy_upper_inclusive_midnight,
        )

    def extended_by(self, days: int) -> "BusinessWindow":
        """The plain half-open window that ends ``days`` days later."""
        return BusinessWindow(self.start, shift_day(self.end, days), self.offset_hours)

    @property
    def lower(self) -> dt.datetime:
        return utc_bound(self.start, self.offset_hours)

    @property
    def upper(self) -> dt.datetime:
        """Exclusive upper instant of the half-open window."""
        return utc_bound(shift_day(self.end, 1), self.offset_hours)

    @property
    def upper_literal(self) -> Column:
        """``upper`` as a zone-less timestamp to compare columns with."""
        return _ntz_literal(self.upper)

    def days(self) -> list[dt.date]:
        n = (self.end - self.start).days
        return [self.start + dt.timedelta(days=i) for i in range(n + 1)]

    def contains(self, ts) -> Column:
        """Predicate on the raw UTC timestamp column; null timestamps are excluded."""
        col = F.col(ts) if isinstance(ts, str) else ts
        lo = _ntz_literal(self.lower)
        if not self.legacy_bounds:
            return (col >= lo) & (col < _ntz_literal(self.upper))
        if self.legacy_upper_inclusive_midnight:
            return (col >= lo) & (col <= _ntz_literal(self.upper))
        return (col >= lo) & (col <= _ntz_literal(self.upper - dt.timedelta(seconds=1)))


def in_window(df: DataFrame, ts: str, window: BusinessWindow | None) -> DataFrame:
    """Rows of ``df`` whose ``ts`` falls in ``window``; all rows when it is None."""
    if window is None:
        return df
    return df.where(window.contains(ts))


def calendar(spark: SparkSession, start, end, name: str = "day") -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive."""
    s, e = parse_day(start), parse_day(end)
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))
        ).alias(name)
    )


def day_start_utc(day_col, offset_hours: int = DEFAULT_UTC_OFFSET_HOURS) -> Column:
    """UTC instant (zone-less) at which the local day in ``day_col`` begins."""
    col = F.col(day_col) if isinstance(day_col, str) else day_col
    return col.cast("timestamp_ntz") - F.make_dt_interval(F.lit(0), F.lit(offset_hours))


def window_bound_columns(
    start_col, end_col, lookback_days: int = 8, offset_hours: int = DEFAULT_UTC_OFFSET_HOURS
) -> list[Column]:
    """The UTC bounds, lookback day and text dates of a business-day window held in columns.

    ``lower_bound`` is inclusive, ``upper_bound`` exclusive; ``prior_day_text``
    is the day before the start as ``YYYY-MM-DD``.
    """
    s = F.col(start_col) if isinstance(start_col, str) else start_col
    e = F.col(end_col) if isinstance(end_col, str) else end_col
    return [
        day_start_utc(s, offset_hours).alias("lower_bound"),
        day_start_utc(F.date_add(e, 1), offset_hours).alias("upper_bound"),
        F.date_sub(s, lookback_days).alias("lookback_day"),
        F.date_format(F.date_sub(s, 1), "yyyy-MM-dd").alias("prior_day_text"),
    ]


def utc_instant(ts) -> Column:
    """The zone-aware ``TIMESTAMP`` for a zone-less UTC timestamp, independent of the session zone.

    Built from the calendar fields, so no session time zone (or its
    daylight-saving gaps) is involved.  Streaming watermarks need this
    type.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = (
        F.unix_date(col.cast("date")).cast("long") * F.lit(86_400_000_000)
        + F.hour(col).cast("long") * F.lit(3_600_000_000)
        + F.minute(col).cast("long") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), col) * F.lit(1_000_000)).cast("long")
    )
    return F.timestamp_micros(micros)
