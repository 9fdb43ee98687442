"""Each week's most installed and uninstalled apps, from small summaries of each store's days.

The log is read once. A week's report merges seven days' summaries, and late events are
added to the summary of their day, so neither reads older events again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import app_summaries as ops
from ..session import cut_lineage, scratch_folder
from ..sources import tables


def add_events(events: DataFrame, path: str, load: str | None = None, size: int = ops.SIZE) -> None:
    """Add ``events`` to the table of daily summaries at ``path``; only the days they fall on are written.

    Each summary remembers the names of its loads. A load that was stopped midway can run
    again under the same name: days that have it already are left as they are.
    """
    spark, load = events.sparkSession, load or uuid.uuid4().hex
    new = cut_lineage(ops.summarise_days(events, size))
    loads = F.array(F.lit(load)).alias("loads")
    try:
        kept = spark.read.parquet(path)
    except AnalysisException:
        merged = new.select("*", loads)
    else:
        # One value per day, of the few days that a load falls on.
        done = [r.day for r in kept.filter(F.array_contains("loads", load)).select("day").distinct().collect()]
        new = new.filter(~F.col("day").isin(done)) if done else new
        old = kept.join(new.select("day").distinct(), "day", "left_semi")
        both = cut_lineage(old.unionByName(new.select("*", loads)))
        names = both.groupBy("day").agg(F.array_distinct(F.flatten(F.collect_list("loads"))).alias("loads"))
        # The table's own files are replaced, so what is read from them is materialized first.
        merged = cut_lineage(ops.merge_summaries(both, size).join(names, "day"))
    (merged.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def rolling_top_apps_job(spark: SparkSession, input_path: str, summary_path: str, output_path: str,
                         load: str | None = None) -> DataFrame:
    """Add a log of store events to the daily summaries and write each week's top ten from all summaries."""
    add_events(spark.read.schema(tables.TABLE_SCHEMAS["store_events"]).parquet(input_path), summary_path, load)
    ops.rolling_top_apps(spark.read.parquet(summary_path)).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def store_rolling_top_apps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise a folder's store events by day; the ten most installed and uninstalled apps of each seven days."""
    out = scratch_folder(spark, "rolling-top-apps")
    return rolling_top_apps_job(spark, tables.table_path(folder, "store_events"), f"{out}/summaries", f"{out}/top_apps")
