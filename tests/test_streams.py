"""Streaming daily aggregates: copies across batches, late rows and restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle_compare import data_dir
from oracle_compare import diff, duckdb_over, duckdb_rows, spark_rows
from promoledger.plans.oracles import oracle_queries
from promoledger.session import new_work_dir
from promoledger.sources.tables import Sources
from promoledger.streaming import daily

SQL = oracle_queries()


def split_table(folder, name, parts):
    """Write the stored rows of a table as ``parts`` files in stored order."""
    table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    size = -(-table.num_rows // parts)
    root = tempfile.mkdtemp(prefix=f"stream-{name}-", dir="/tmp")
    out = os.path.join(root, name)
    os.makedirs(out)
    paths = []
    for i in range(parts):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return root, paths


def staged(name, paths, upto):
    """A source folder whose table holds the first ``upto`` files, the rest added later."""
    root = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    os.makedirs(os.path.join(root, name))
    for p in paths[:upto]:
        os.link(p, os.path.join(root, name, os.path.basename(p)))
    return root


def add_rest(root, name, paths, upto):
    for p in paths[upto:]:
        os.link(p, os.path.join(root, name, os.path.basename(p)))


def expected(name, folder):
    return duckdb_rows(duckdb_over(folder), SQL[name])[1]


def test_point_spend_survives_restart(spark):
    src = data_dir("sf0.01")
    _, paths = split_table(src, "point_uses", 6)
    live = staged("point_uses", paths, 3)
    work = new_work_dir(spark, "test-point-stream")
    grants = Sources(spark, src).point_grants
    stream = lambda: daily.read_table_stream(spark, live, "point_uses", max_files_per_trigger=1)
    daily.point_spend_stream(spark, stream(), grants, f"{work}/ckpt", f"{work}/out")
    add_rest(live, "point_uses", paths, 3)
    daily.point_spend_stream(spark, stream(), grants, f"{work}/ckpt", f"{work}/out")
    daily.point_spend_stream(spark, stream(), grants, f"{work}/ckpt", f"{work}/out")
    got = spark_rows(daily.read_daily_table(spark, f"{work}/out", daily.POINT_SPEND_SCHEMA, "used_day"))[1]
    assert diff(expected("point_spend_stream", src), got) is None


def test_valid_orders_survive_restart(spark):
    src = data_dir("odd")
    _, paths = split_table(src, "purchases", 5)
    live = staged("purchases", paths, 2)
    work = new_work_dir(spark, "test-order-stream")
    stream = lambda: daily.read_table_stream(spark, live, "purchases", max_files_per_trigger=2)
    daily.valid_order_stream(spark, stream(), f"{work}/ckpt", f"{work}/out")
    add_rest(live, "purchases", paths, 2)
    daily.valid_order_stream(spark, stream(), f"{work}/ckpt", f"{work}/out")
    got = spark_rows(daily.read_valid_order_days(spark, f"{work}/out"))[1]
    assert diff(expected("valid_order_stream", src), got) is None


def test_redemptions_and_signups_stream(spark):
    src = data_dir("odd")
    for name, run, schema, day, table in [
        ("coupon_redemption_stream", daily.coupon_redemption_stream, daily.COUPON_REDEMPTION_SCHEMA, "used_day", "issued_coupons"),
        ("signup_cohort_stream", daily.signup_cohort_stream, daily.SIGNUP_SCHEMA, "cohort_day", "users"),
    ]:
        _, paths = split_table(src, table, 4)
        live, work = staged(table, paths, 2), new_work_dir(spark, f"test-{name}")
        for step in range(3):  # a start, a restart with more files, and one with nothing new
            run(spark, daily.read_table_stream(spark, live, table, max_files_per_trigger=1), f"{work}/ckpt", f"{work}/out")
            if step == 0:
                add_rest(live, table, paths, 2)
        got = spark_rows(daily.read_daily_table(spark, f"{work}/out", schema, day))[1]
        assert diff(expected(name, src), got) is None, name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_point_spend_over_many_batches(spark, folder):
    src = data_dir(folder)
    root, _ = split_table(src, "point_uses", 6)
    work = new_work_dir(spark, "test-point-stream-batches")
    grants = Sources(spark, src).point_grants
    uses = daily.read_table_stream(spark, root, "point_uses", max_files_per_trigger=1)
    daily.point_spend_stream(spark, uses, grants, f"{work}/ckpt", f"{work}/out")
    got = spark_rows(daily.read_daily_table(spark, f"{work}/out", daily.POINT_SPEND_SCHEMA, "used_day"))[1]
    assert diff(expected("point_spend_stream", src), got) is None


def test_utc_instant_ignores_the_session_zone(spark):
    from promoledger.functions.business_time import utc_instant

    df = spark.createDataFrame([("2024-03-10 02:30:00.250001",), ("2024-11-03 01:30:00",)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("t")
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        out = []
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            out.append([r[0] for r in df.select(F.unix_micros(utc_instant("t"))).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert out[0] == out[1] == [1710037800250001, 1730597400000000]


def test_stream_without_any_redemption_gives_no_rows(spark):
    work = new_work_dir(spark, "test-no-redemption")
    Sources(spark, data_dir("odd")).issued_coupons.where("status = 'EXPIRED'").write.parquet(f"{work}/in/issued_coupons.parquet")
    issued = daily.read_table_stream(spark, f"{work}/in", "issued_coupons")
    daily.coupon_redemption_stream(spark, issued, f"{work}/ckpt", f"{work}/out")
    assert daily.read_daily_table(spark, f"{work}/out", daily.COUPON_REDEMPTION_SCHEMA, "used_day").count() == 0
