"""Session settings and lineage helpers shared by jobs and command-line entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC session clock, adaptive execution (runtime
# coalescing, skew-join splitting and size-checked broadcast conversion).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "tallyfold", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result feeds several later stages (so it is computed once) and
    where a lost executor should not force a recomputation from the raw tables.
    The checkpointed plan keeps its output partitioning, so a later grouping on
    the same keys does not shuffle again. Without a checkpoint folder the plan
    is returned unchanged and Spark recomputes it from lineage when needed.
    """
    if checkpoint_dir(df.sparkSession) is None:
        return df
    return df.checkpoint(eager=True)


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once for several uses: checkpointed, or persisted without a checkpoint folder.

    Spark leaves a persisted result in as many partitions as a shuffle has, however few
    its rows; a checkpointed one has them merged. Callers unpersist it after use.
    """
    return df.persist() if checkpoint_dir(df.sparkSession) is None else cut_lineage(df)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder for job outputs under the shared checkpoint folder.

    Falls back to the session's warehouse folder when no checkpoint folder is
    configured. Each call returns a fresh path, so runs never overwrite each other.
    """
    import uuid

    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/tallyfold-{name}/{uuid.uuid4().hex}"
