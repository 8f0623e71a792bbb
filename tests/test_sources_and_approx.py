"""Strict source loading and the approximate distinct counts."""

# The accounts, orders, coupons, grants and sheet cells built in this module are
# made up for the tests.

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle_compare import data_dir
from oracle_compare import diff, duckdb_over, duckdb_rows, spark_rows
from promoledger.plans import jobs
from promoledger.plans.oracles import oracle_queries
from promoledger.sources.tables import SchemaMismatch, Sources, load_table


def test_mistyped_column_fails_the_load(spark):
    folder = tempfile.mkdtemp(prefix="mistyped-", dir="/tmp")
    table = pa.table({"user_id": pa.array([1, 2], pa.int32()), "created_at": pa.array([None, None], pa.timestamp("us")),
                      "level": pa.array([1, 1], pa.int32())})
    pq.write_table(table, os.path.join(folder, "users.parquet"))
    with pytest.raises(SchemaMismatch, match="user_id is int, declared bigint"):
        load_table(spark, folder, "users")


def test_zoned_timestamps_fail_the_load(spark):
    folder = tempfile.mkdtemp(prefix="zoned-", dir="/tmp")
    table = pa.table({"user_id": pa.array([1], pa.int64()), "created_at": pa.array([0], pa.timestamp("us", tz="UTC")),
                      "level": pa.array([1], pa.int32())})
    pq.write_table(table, os.path.join(folder, "users.parquet"))
    with pytest.raises(SchemaMismatch, match="created_at"):
        load_table(spark, folder, "users")


def test_declared_schema_and_zone_less_timestamps(spark, sf001):
    s = Sources(spark, sf001)
    assert dict(s.purchases.dtypes)["created_at"] == "timestamp_ntz"
    assert [c for c, _ in s.issued_coupons.dtypes][:3] == ["issued_id", "coupon_id", "user_id"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_counts_within_five_percent_every_day(spark, folder):
    path = data_dir(folder)
    con = duckdb_over(path)
    exact_holders = dict(duckdb_rows(con, oracle_queries()["distinct_users"])[1])
    approx = dict(spark_rows(jobs.approx_issued_users(spark, path))[1])
    assert set(approx) == set(exact_holders)
    for day, n in exact_holders.items():
        assert abs(approx[day] - n) <= 0.05 * n, day
    exact_buyers = dict(
        con.execute(
            "SELECT CAST(created_at + INTERVAL 9 HOUR AS DATE), COUNT(DISTINCT user_id) FROM purchases "
            "WHERE kind = 0 AND status > 1 AND user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    buyers = dict(spark_rows(jobs.approx_active_users(spark, path))[1])
    assert set(buyers) == set(exact_buyers)
    for day, n in exact_buyers.items():
        assert abs(buyers[day] - n) <= 0.05 * n, day
