"""Headerless CSV exports read with a fixed positional schema (never inferred).

Empty fields come back as null from Spark's CSV reader; text columns that the
jobs treat as text are turned back into '' so that a filter such as
"app name does not contain Screen" keeps those rows, as an empty field would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas


def _reader(spark: SparkSession, ddl: str):
    return (spark.read.schema(ddl)
            .option("header", "false")
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .option("encoding", "UTF-8"))


def read_comment_csv(spark: SparkSession, path: str) -> DataFrame:
    """Comment exports: comment_id, time_ms, user_name, topic, acronym, seq.

    Empty text fields read as '' (an empty time stays null: it has no value)."""
    df = _reader(spark, schemas.COMMENT_CSV).csv(path)
    return df.select(
        F.coalesce(F.col("comment_id"), F.lit("")).alias("comment_id"),
        "time_ms",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("user_name", "topic", "acronym")],
        "seq",
    )


def read_usage_csv(spark: SparkSession, path: str) -> DataFrame:
    """Usage exports: app_name, usage_date, start_time, duration, seq (all text but seq)."""
    df = _reader(spark, schemas.USAGE_CSV).csv(path)
    return df.select(
        "seq",
        F.col("_metadata.file_path").alias("source_file"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c)
          for c in ("app_name", "usage_date", "start_time", "duration")],
    )
