"""Read the input tables of a folder with their declared schemas.

Each table lives at ``<folder>/<name>.parquet``. Declaring the schema keeps the
column types fixed whatever the files say, and lets Catalyst prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas

TABLE_SCHEMAS = {
    "store_events": schemas.STORE_EVENTS,
    "store_device_events": schemas.STORE_DEVICE_EVENTS,
    "app_usage_log": schemas.APP_USAGE_LOG,
    "forum_comments": schemas.FORUM_COMMENTS,
    "comment_csv_lines": schemas.CSV_LINES,
    "usage_csv_lines": schemas.CSV_LINES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one input table under ``folder``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def store_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "store_events")


def store_device_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "store_device_events")


def app_usage_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "app_usage_log")


def forum_comments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forum_comments")


def read_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Streaming read of a folder of Parquet files holding rows of table ``name``.

    Files are taken in modification-time order; ``max_files`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)
