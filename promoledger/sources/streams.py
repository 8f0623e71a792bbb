"""Reading a source table as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promoledger.session import is_file
from promoledger.sources.schemas import SCHEMAS
from promoledger.sources.tables import table_path


def read_table_stream(
    spark: SparkSession,
    source_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream table ``name`` with its declared schema, file by file in arrival order.

    A table stored as one file is streamed from its folder through a file
    name filter, because the file source watches folders.
    """
    path = table_path(spark, source_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, file_name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)
