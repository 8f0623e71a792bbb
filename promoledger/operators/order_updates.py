"""Keeps the stored copy of the orders current with the database's exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_orders(purchases: DataFrame, exported: DataFrame) -> DataFrame:
    """One row per stored or exported order, with the columns of ``purchases``.

    An exported order takes all its values from the row that the database
    changed last: the latest ``updated_at`` (null is the oldest), then the
    largest ``line_id``. Other orders stay as stored. Merging the same export
    again changes nothing.

    An export is small beside the history. Its order ids are what the history is
    joined with, so that side is broadcast while it is small, and otherwise joined on
    the partitioning that removing stored copies needs anyway.
    """
    values = [c for c in purchases.columns if c != "order_id"]
    newest = exported.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max(F.struct("updated_at", "line_id", *values)).alias("last")
    )
    changed = newest.select("order_id", *[F.col(f"last.{c}").alias(c) for c in values])
    unchanged = purchases.dropDuplicates(["order_id"]).join(changed.select("order_id"), "order_id", "left_anti")
    return unchanged.unionByName(changed)
