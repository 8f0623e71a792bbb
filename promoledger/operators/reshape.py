"""Pivots, unpivots, calendar alignment and report ordering."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promoledger.functions.business_time import calendar


def _check_labels(labels: Sequence[str]) -> None:
    seen: dict[str, str] = {}
    for label in labels:
        key = label.lower()
        if key in seen and seen[key] != label:
            raise ValueError(f"pivot labels {seen[key]!r} and {label!r} differ only by case")
        seen[key] = label


def pivot_sum(
    df: DataFrame,
    index: str,
    columns: str,
    values: str,
    labels: Sequence[str],
    fill: object = 0,
) -> DataFrame:
    """One row per ``index``; one column per label holding the summed ``values``.

    Labels are given explicitly so the pivot needs no extra pass to find
    them, and every label gets a column even when absent from the data.
    Cells without data get ``fill`` (``None`` keeps them null).
    """
    labels = list(labels)
    _check_labels(labels)
    wide = df.groupBy(index).pivot(columns, labels).agg(F.sum(values))
    cells = [
        (F.coalesce(F.col(f"`{x}`"), F.lit(fill)) if fill is not None else F.col(f"`{x}`")).alias(x)
        for x in labels
    ]
    return wide.select(index, *cells)


def unpivot_metrics(
    df: DataFrame,
    ids: Sequence[str],
    metrics: Sequence[str],
    metric_name: str = "metric",
    value_name: str = "value",
) -> DataFrame:
    """One row per (ids, metric) with the metric's value widened to double."""
    widened = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics])
    return widened.unpivot(list(ids), list(metrics), metric_name, value_name)


def pivot_metrics(
    df: DataFrame,
    index: str,
    columns: str,
    metrics: Sequence[str],
    labels: Sequence[str],
    separator: str = "__",
) -> DataFrame:
    """Wide form of a long (index, label, metrics...) report.

    Columns are ``<label><separator><metric>``, labels in the given order and
    metrics in the given order within each label.  A cell is null when the
    index value has no row for the label.  Each (index, label) must be
    unique, so every cell takes exactly one value.
    """
    labels = list(labels)
    _check_labels(labels)
    aggs = [F.first(m).alias(m) for m in metrics]
    wide = df.groupBy(index).pivot(columns, labels).agg(*aggs)
    out = [F.col(index)]
    for label in labels:
        for m in metrics:
            src = f"{label}_{m}" if len(metrics) > 1 else label
            out.append(F.col(f"`{src}`").alias(f"{label}{separator}{m}"))
    return wide.select(*out)


def align_calendar(
    spark: SparkSession,
    df: DataFrame,
    day: str,
    start,
    end,
    measures: Sequence[str] | None = None,
) -> DataFrame:
    """One row per calendar day of ``[start, end]``; days without data get 0.

    Both sides hold at most one row per day of the window, so the join never
    grows with the data; adaptive execution broadcasts whichever side its
    run-time size allows.
    """
    measures = [c for c in df.columns if c != day] if measures is None else list(measures)
    days = calendar(spark, start, end, day)
    types = dict(df.dtypes)
    joined = days.join(df.select(day, *[f"`{m}`" for m in measures]), day, "left")
    return joined.select(
        day, *[F.coalesce(F.col(f"`{m}`"), F.lit(0).cast(types[m])).alias(m) for m in measures]
    ).orderBy(day)


def earliest_day(df: DataFrame, day: str, name: str = "first_day") -> DataFrame:
    """Exactly one row: the smallest ``day`` of the report, null when it is empty."""
    return df.agg(F.min(day).alias(name))


def sort_report(df: DataFrame, *keys: str | Column) -> DataFrame:
    """The report in ascending key order (strings by code point)."""
    return df.orderBy(*keys)


def present_labels(df: DataFrame, column: str) -> list[str]:
    """Distinct non-null labels of a report column, ascending.

    The label set is bounded by the classifier, not by the data, so it is
    safe to bring to the driver.
    """
    return sorted(
        r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect()
    )
