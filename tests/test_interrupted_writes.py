"""Sheet updates and backfills that break off part-way, and sources with a mistyped file."""

import pytest
from pyspark.sql import functions as F

from promoledger.operators.classify import PythonClassifier, classify_rows
from promoledger.session import new_work_dir
from promoledger.sources.tables import Sources, load_table

COLUMN = ("point_campaign", "used_amount")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_folder_with_one_mistyped_file_does_not_load(spark, sf001):
    folder = new_work_dir(spark, "test-types")
    grants = Sources(spark, sf001).point_grants.limit(5)
    grants.write.parquet(f"{folder}/point_grants.parquet")
    grants.withColumn("granted_points", F.col("granted_points").cast("int")).write.mode("append").parquet(f"{folder}/point_grants.parquet")
    with pytest.raises(Exception, match="(?i)merge|type"):
        load_table(spark, folder, "point_grants", every_file=True).count()


def test_python_classifier_labels_equal_rows_alike(spark):
    label = PythonClassifier(lambda row: f"b{row['benefit']}")
    alone = spark.sql("SELECT 3000L AS benefit")
    mixed = spark.sql("SELECT * FROM VALUES (3000L), (NULL) AS t(benefit)").coalesce(1)
    assert classify_rows(alone, label).first()["category"] == "b3000"
    assert {r["category"] for r in classify_rows(mixed, label).collect()} == {"b3000", "bNone"}
