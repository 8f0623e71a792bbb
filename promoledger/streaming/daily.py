"""Daily aggregates kept current by Structured Streaming.

Each job reads a source table as a stream of files, removes stored copies
of a record across micro-batches with streaming deduplication on its id,
aggregates by business day, and writes the running totals of the days a
batch touched into a Parquet table partitioned by day.  Late records simply
update their own day, whatever batch they arrive in.

Exactly-once results across restarts come from the checkpoint: offsets and
state (seen ids, per-day totals) are recovered, and a replayed batch
rewrites the same day partitions with the same totals.  Deduplication keeps
every id it has seen, because nothing promises that a copy arrives within a
bounded delay; the RocksDB state store keeps that state on local disk of
each executor and in the checkpoint, not in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from promoledger.functions.business_time import business_day
from promoledger.operators.coupons import USED
from promoledger.operators.orders import valid_order_rows
from promoledger.operators.points import CAMPAIGN_STATUS
from promoledger.session import path_exists
from promoledger.sources.streams import read_table_stream

#: Files that a micro-batch reads at most, so that a long backlog is worked off in parts.
FILES_PER_BATCH = 1000
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _write_days(day_col: str, output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(day_col)
            .parquet(output)
        )

    return write


def _start(spark: SparkSession, writer, state_store_provider: str | None) -> StreamingQuery:
    """Start a query with its own kind of state store; a query keeps the settings it started with."""
    if not state_store_provider:
        return writer.start()
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, state_store_provider)
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def run_daily_aggregate(
    spark: SparkSession,
    daily: DataFrame,
    day_col: str,
    checkpoint: str,
    output: str,
    available_now: bool = True,
    state_store_provider: str | None = ROCKSDB_PROVIDER,
) -> StreamingQuery:
    """Start the streaming aggregate ``daily`` writing day partitions of ``output``.

    With ``available_now`` the query processes everything available and
    stops; otherwise it keeps running and the caller owns the returned query.
    """
    writer = (
        daily.writeStream.outputMode("update")
        .foreachBatch(_write_days(day_col, output))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = _start(spark, writer, state_store_provider)
    if available_now:
        query.awaitTermination()
    return query


def read_daily_table(spark: SparkSession, output: str, schema: T.StructType, day_col: str) -> DataFrame:
    """The current contents of a daily table (empty with ``schema`` before the first batch)."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(output)
    return df.select(*schema.names).where(
        F.col(day_col).isNotNull()
    )


POINT_SPEND_SCHEMA = T.StructType(
    [T.StructField("used_day", T.DateType()), T.StructField("used_amount", T.LongType())]
)


def point_spend_stream(
    spark: SparkSession,
    uses: DataFrame,
    grants: DataFrame,
    checkpoint: str,
    output: str,
    status: int = CAMPAIGN_STATUS,
    available_now: bool = True,
) -> StreamingQuery:
    """Daily campaign point spend from a stream of point uses and a static grant table.

    Every use id ever seen is kept, so that copies count once however late they come.
    """
    campaign = grants.where(F.col("status") == status).select("grant_id")
    uses = uses.join(campaign, "grant_id", "left_semi")
    unique = uses.dropDuplicates(["use_id"])
    daily = unique.groupBy(business_day("used_at").alias("used_day")).agg(
        F.sum("used_points").alias("used_amount")
    )
    return run_daily_aggregate(spark, daily, "used_day", checkpoint, output, available_now)


COUPON_REDEMPTION_SCHEMA = T.StructType(
    [
        T.StructField("used_day", T.DateType()),
        T.StructField("used_count", T.LongType()),
        T.StructField("used_amount", T.LongType()),
    ]
)


def coupon_redemption_stream(
    spark: SparkSession,
    issued: DataFrame,
    checkpoint: str,
    output: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Daily count and value of redeemed coupons from a stream of issued-coupon records."""
    daily = (
        issued.where((F.col("status") == USED) & F.col("used_at").isNotNull())
        .dropDuplicates(["issued_id"])
        .groupBy(business_day("used_at").alias("used_day"))
        .agg(
            F.count(F.lit(1)).alias("used_count"),
            F.sum(F.coalesce(F.col("benefit"), F.lit(0))).alias("used_amount"),
        )
    )
    return run_daily_aggregate(spark, daily, "used_day", checkpoint, output, available_now)


SIGNUP_SCHEMA = T.StructType(
    [
        T.StructField("cohort_day", T.DateType()),
        T.StructField("signups", T.LongType()),
        T.StructField("level1_signups", T.LongType()),
    ]
)


def signup_cohort_stream(
    spark: SparkSession,
    users: DataFrame,
    checkpoint: str,
    output: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Daily signups and ordinary-level signups from a stream of accounts."""
    daily = (
        users.where(F.col("created_at").isNotNull())
        .groupBy(business_day("created_at").alias("cohort_day"))
        .agg(
            F.count(F.lit(1)).alias("signups"),
            F.count_if(F.col("level") == 1).alias("level1_signups"),
        )
    )
    return run_daily_aggregate(spark, daily, "cohort_day", checkpoint, output, available_now)


VALID_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_day", T.DateType()),
        T.StructField("valid_orders", T.LongType()),
        T.StructField("buyers", T.LongType()),
    ]
)


def valid_order_stream(
    spark: SparkSession,
    purchases: DataFrame,
    checkpoint: str,
    output: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Daily valid orders and distinct buyers from a stream of orders.

    Streaming aggregation has no exact distinct count, so buyers are kept by
    a second query that deduplicates (day, buyer) pairs; each query writes
    its own day table under ``output`` and :func:`read_valid_order_days`
    joins them.
    """
    valid = valid_order_rows(purchases).withColumn("order_day", business_day("created_at"))
    orders = (
        valid.dropDuplicates(["order_id"])
        .groupBy("order_day")
        .agg(F.count(F.lit(1)).alias("valid_orders"))
    )
    buyers = (
        valid.select("order_day", "user_id")
        .dropDuplicates(["order_day", "user_id"])
        .groupBy("order_day")
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    return [
        run_daily_aggregate(spark, orders, "order_day", f"{checkpoint}/orders", f"{output}/orders", available_now),
        run_daily_aggregate(spark, buyers, "order_day", f"{checkpoint}/buyers", f"{output}/buyers", available_now),
    ]


def read_valid_order_days(spark: SparkSession, output: str) -> DataFrame:
    orders = read_daily_table(
        spark,
        f"{output}/orders",
        T.StructType([T.StructField("order_day", T.DateType()), T.StructField("valid_orders", T.LongType())]),
        "order_day",
    )
    buyers = read_daily_table(
        spark,
        f"{output}/buyers",
        T.StructType([T.StructField("order_day", T.DateType()), T.StructField("buyers", T.LongType())]),
        "order_day",
    )
    return orders.join(buyers, "order_day", "full_outer").select(
        "order_day",
        F.coalesce("valid_orders", F.lit(0)).cast("bigint").alias("valid_orders"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
    )


def stream_source(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """The source table ``name`` read as a stream (see :func:`read_table_stream`)."""
    return read_table_stream(spark, source_dir, name, max_files_per_trigger)
