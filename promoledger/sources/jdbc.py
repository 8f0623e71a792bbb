"""Parallel extraction of a table from a relational database.

The table is read in slices of a numeric id column.  Spark's JDBC source
turns ``lowerBound``/``upperBound``/``numPartitions`` into one ``WHERE``
range per slice; the first slice also takes ids below the lower bound and
null ids, and the last takes ids above the upper bound, so no row is lost or
read twice at slice edges.  Bounds are read from the table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def id_bounds(
    spark: SparkSession, url: str, table: str, id_column: str, properties: dict | None = None
) -> tuple[int | None, int | None]:
    """Smallest and largest id, computed by the database."""
    query = f"(SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}) bounds"
    row = (
        spark.read.format("jdbc")
        .options(url=url, dbtable=query, **(properties or {}))
        .load()
        .first()
    )
    # Databases differ in the case they report unquoted aliases in.
    values = {k.lower(): v for k, v in row.asDict().items()}
    return values["lo"], values["hi"]


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    id_column: str,
    num_partitions: int,
    schema: T.StructType | None = None,
    properties: dict | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel slices of ``id_column``.

    With ``schema`` the result is cast to the declared types and names, so a
    database extract lines up with the Parquet extracts of the same table.
    """
    props = dict(properties or {})
    lo, hi = id_bounds(spark, url, table, id_column, props)
    reader = spark.read.format("jdbc").options(
        url=url, dbtable=table, fetchsize=str(fetch_size), **props
    )
    if lo is not None and hi is not None and hi > lo and num_partitions > 1:
        reader = reader.options(
            partitionColumn=id_column,
            lowerBound=str(lo),
            upperBound=str(hi + 1),
            numPartitions=str(num_partitions),
        )
    df = reader.load()
    if schema is None:
        return df
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(
        *[df[by_lower[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema.fields]
    )
