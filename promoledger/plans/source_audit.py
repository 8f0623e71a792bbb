"""Checks of the source tables for rows that reports would silently drop or misread.

Each check is a plan of its own that keeps only failing rows, so what is
joined, compared and written shrinks early, and null keys never meet in one task.
Stored copies are removed from the failures, not from the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoledger.operators.coupons import USED
from promoledger.sources.schemas import ID_COLUMNS
from promoledger.sources.tables import Sources, snapshot_counts

REPEATED = "repeated_rows"


def _missing_in(rows: DataFrame, key: str, reference: DataFrame) -> DataFrame:
    return rows.where(F.col(key).isNotNull()).join(reference.select(key), key, "left_anti")


def _used_before_grant(uses: DataFrame, grants: DataFrame) -> DataFrame:
    return uses.join(grants.select("grant_id", "granted_at"), "grant_id").where("used_at < granted_at")


def failing_rows(src: Sources) -> dict[tuple[str, str], DataFrame]:
    """The failing rows of every check, by table and check; stored copies may appear more than once."""
    orders, issued, uses = src.purchases, src.issued_coupons, src.point_uses
    return {
        ("users", "missing_time"): src.users.where("created_at is null"),
        ("purchases", "missing_user"): orders.where("user_id is null"),
        ("purchases", "unknown_user"): _missing_in(orders, "user_id", src.users),
        ("purchases", "missing_time"): orders.where("created_at is null"),
        ("issued_coupons", "unknown_coupon"): _missing_in(issued, "coupon_id", src.coupons),
        ("issued_coupons", "no_history"): _missing_in(issued, "issued_id", src.coupon_issues),
        ("issued_coupons", "used_without_time"): issued.where((F.col("status") == USED) & F.col("used_at").isNull()),
        ("issued_coupons", "used_before_issue"): issued.where("used_at < issued_at"),
        ("coupon_issues", "unknown_issued_coupon"): _missing_in(src.coupon_issues, "issued_id", issued),
        ("point_uses", "unknown_grant"): _missing_in(uses, "grant_id", src.point_grants),
        ("point_uses", "used_before_grant"): _used_before_grant(uses, src.point_grants),
    }


def failures(src: Sources) -> DataFrame:
    """table_name, check_name, row_id and failed_rows of every row that fails a check.

    ``failed_rows`` is 1, except for repeated rows: there it is the number of copies beyond the first.
    """
    found = None
    parts = [
        (table, check, rows.select(F.col(ID_COLUMNS[table]).alias("row_id")).distinct().withColumn("failed_rows", F.lit(1).cast("bigint")))
        for (table, check), rows in failing_rows(src).items()
    ]
    for table in ("purchases", "issued_coupons", "point_uses"):
        copies = getattr(src, table).groupBy(F.col(ID_COLUMNS[table]).alias("row_id")).agg((F.count(F.lit(1)) - 1).alias("failed_rows"))
        parts.append((table, REPEATED, copies.where("failed_rows > 0")))
    for table, check, rows in parts:
        part = rows.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), "row_id", "failed_rows")
        found = part if found is None else found.unionByName(part)
    return found


def audit_sources(spark: SparkSession, src: Sources, path: str) -> DataFrame:
    """Write all failures to a new table at ``path`` and return rows checked and failed per check.

    Every check has a row, also one that nothing fails. Stored copies count as
    one row, except in the check for repeated rows.
    """
    failures(src).write.parquet(path)
    failed = spark.read.parquet(path).groupBy("table_name", "check_name").agg(F.sum("failed_rows").alias("failed_rows"))
    checks: dict[str, list[str]] = {}
    for table, check in failing_rows(src):
        checks.setdefault(table, []).append(check)
    for table in ("purchases", "issued_coupons", "point_uses"):
        checks[table].append(REPEATED)
    sizes = snapshot_counts(spark, {table: getattr(src, table) for table in checks})
    names = F.create_map(*[F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x)) for item in checks.items() for x in item])
    every = sizes.withColumn("check_name", F.explode(names[F.col("table_name")]))
    return every.join(failed, ["table_name", "check_name"], "left").select(
        "table_name",
        "check_name",
        F.when(F.col("check_name") == REPEATED, F.col("row_count")).otherwise(F.col("distinct_ids")).alias("checked_rows"),
        F.coalesce("failed_rows", F.lit(0)).cast("bigint").alias("failed_rows"),
    )
