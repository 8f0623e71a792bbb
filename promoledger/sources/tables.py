"""Strict Parquet loading of the source tables.

A table is read with its declared column names and types.  A column stored
with another type fails the load instead of being silently cast, so a
producer-side schema change surfaces at the source rather than as wrong
numbers in a report.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promoledger.session import path_exists
from promoledger.sources.schemas import ID_COLUMNS, SCHEMAS, SOURCE_TABLES


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def table_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Location of table ``name`` below ``source_dir``: ``name.parquet`` (a file or
    folder) when it exists, else the folder ``name``."""
    base = source_dir.rstrip("/")
    single = f"{base}/{name}.parquet"
    if path_exists(spark, single):
        return single
    return f"{base}/{name}"


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is stored with its type."""
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def load_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    schema: T.StructType | None = None,
    every_file: bool = False,
) -> DataFrame:
    """Read table ``name`` from ``source_dir`` with its declared schema.

    Only the footer schema is inspected before the scan is planned; the
    declared columns are then selected in declared order so later column
    pruning and filter pushdown act on the Parquet scan directly. With
    ``every_file``, the schemas of all files are read and must agree.
    """
    declared = schema or SCHEMAS[name]
    df = spark.read.option("mergeSchema", every_file).parquet(table_path(spark, source_dir, name))
    check_schema(name, df.schema, declared)
    return df.select(*[F.col(f.name) for f in declared.fields])


def snapshot_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: every stored row counted, and the distinct values of its id column."""
    parts = []
    for name, df in tables.items():
        id_col = ID_COLUMNS[name]
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct(F.col(id_col)).alias("distinct_ids"),
            ).select(F.lit(name).alias("table_name"), "row_count", "distinct_ids")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class Sources:
    """Lazy handles on the source tables of one folder.

    Each property reads its table once per ``Sources`` object; nothing is
    scanned until a report that uses it runs.
    """

    def __init__(self, spark: SparkSession, source_dir: str, every_file: bool = False):
        self.spark = spark
        self.source_dir = source_dir
        self.every_file = every_file

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.source_dir, name, every_file=self.every_file)

    @cached_property
    def users(self) -> DataFrame:
        return self.table("users")

    @cached_property
    def purchases(self) -> DataFrame:
        return self.table("purchases")

    @cached_property
    def coupons(self) -> DataFrame:
        return self.table("coupons")

    @cached_property
    def issued_coupons(self) -> DataFrame:
        return self.table("issued_coupons")

    @cached_property
    def coupon_issues(self) -> DataFrame:
        return self.table("coupon_issues")

    @cached_property
    def point_grants(self) -> DataFrame:
        return self.table("point_grants")

    @cached_property
    def point_uses(self) -> DataFrame:
        return self.table("point_uses")

    @cached_property
    def order_export(self) -> DataFrame:
        return self.table("order_export")

    @cached_property
    def report_cells(self) -> DataFrame:
        return self.table("report_cells")

    @cached_property
    def tracked_metrics(self) -> DataFrame:
        return self.table("tracked_metrics")

    @cached_property
    def coupon_metric_settings(self) -> DataFrame:
        return self.table("coupon_metric_settings")

    def operational(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SOURCE_TABLES}
