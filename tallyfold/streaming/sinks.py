"""Idempotent micro-batch sinks: per-batch folders and merge-on-read keyed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
VERSION_COLUMN = "version"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder; a replay replaces that folder."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows written by :func:`write_batch` under ``root`` (empty if none yet)."""
    try:
        return spark.read.parquet(root).drop(BATCH_COLUMN)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _versions(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(root)
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of a small versioned table (older than ``before`` if given)."""
    versions = _versions(spark, root)
    if versions is None:
        return None
    candidates = versions if before is None else versions.filter(F.col(VERSION_COLUMN) < before)
    newest = candidates.agg(F.max(VERSION_COLUMN)).first()[0]
    if newest is None:
        return None
    return candidates.filter(F.col(VERSION_COLUMN) == newest).drop(VERSION_COLUMN)


# Keyed results tables are merge-on-read: micro-batch b writes only the rows it
# changed under changes/batch_id=b, and every COMPACT_EVERY micro-batches the
# table so far is folded into snapshot/upto=b. Readers take the newest snapshot
# plus later changes and keep, per key, the row of the latest micro-batch.

COMPACT_EVERY = 50
CHANGES, SNAPSHOT, UPTO = "changes", "snapshot", "upto"


def _resolve(rows: DataFrame, match: list[str]) -> DataFrame:
    """Per ``match`` group (null-safe), the rows written by the latest micro-batch."""
    newest = F.max(BATCH_COLUMN).over(Window.partitionBy(*match))
    return rows.withColumn("__newest", newest).filter(F.col(BATCH_COLUMN) == F.col("__newest")) \
        .drop("__newest", BATCH_COLUMN)


def _rows_as_of(spark: SparkSession, root: str, upto: int | None) -> DataFrame | None:
    """Rows of the newest snapshot and of later micro-batches, none of them after ``upto``.

    A micro-batch that is replayed while it compacts the table starts from the snapshot
    before its own.
    """
    root = root.rstrip("/")
    snapshots = _versions(spark, f"{root}/{SNAPSHOT}")
    base, base_upto = None, -1
    if snapshots is not None:
        eligible = snapshots if upto is None else snapshots.filter(F.col(UPTO) < upto)
        newest = eligible.agg(F.max(UPTO)).first()[0]
        if newest is not None:
            base_upto = newest
            base = eligible.filter(F.col(UPTO) == newest).drop(UPTO).withColumn(BATCH_COLUMN, F.lit(newest))
    changes = _versions(spark, f"{root}/{CHANGES}")
    if changes is not None:
        changes = changes.filter(F.col(BATCH_COLUMN) > base_upto)
        if upto is not None:
            changes = changes.filter(F.col(BATCH_COLUMN) <= upto)
    parts = [df for df in (base, changes) if df is not None]
    if not parts:
        return None
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("bigint"))


def _table_as_of(spark: SparkSession, root: str, match: list[str], upto: int | None) -> DataFrame | None:
    rows = _rows_as_of(spark, root, upto)
    return None if rows is None else _resolve(rows, match)


def read_keyed_table(spark: SparkSession, root: str, schema: str, match: list[str], before: int | None = None) -> DataFrame:
    """Contents of a keyed table, current or ``before`` a micro-batch: one row per ``match``
    key (the keys, or the replaced group given to :func:`upsert_keyed`)."""
    table = _table_as_of(spark, root, match, None if before is None else before - 1)
    if table is None:
        return spark.createDataFrame([], schema)
    return table.select(*[column.split()[0] for column in schema.split(", ")])


def upsert_keyed(changed: DataFrame, root: str, keys: list[str], batch_id: int,
                 replace_by: list[str] | None = None, compact_every: int = COMPACT_EVERY) -> None:
    """Merge micro-batch ``batch_id``'s changed rows into a keyed table.

    Keys match null-safely (a null key is a key of its own). With ``replace_by``
    all rows sharing those columns are replaced together, e.g. all of a store's
    leaderboard rows when it gets a new one. Writing is O(changed rows); every
    ``compact_every`` micro-batches the table is compacted into a snapshot.
    A replayed micro-batch rewrites exactly the same files.
    """
    spark = changed.sparkSession
    root = root.rstrip("/")
    match = replace_by or keys
    changed.write.mode("overwrite").parquet(batch_path(f"{root}/{CHANGES}", batch_id))
    if batch_id % compact_every == compact_every - 1:
        table = _table_as_of(spark, root, match, batch_id)
        table.write.mode("overwrite").parquet(f"{root}/{SNAPSHOT}/{UPTO}={batch_id:012d}")


# Tables of sums have the same layout, but their rows of one key are added up instead
# of replaced. Sums don't depend on the order in which micro-batches bring them.

def _sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    amounts = [c for c in rows.columns if c not in (*keys, BATCH_COLUMN)]
    return rows.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in amounts])


def add_sums(sums: DataFrame, root: str, keys: list[str], batch_id: int, compact_every: int = COMPACT_EVERY) -> None:
    """Add micro-batch ``batch_id``'s sums per key to a table; a replay adds nothing twice."""
    root = root.rstrip("/")
    sums.write.mode("overwrite").parquet(batch_path(f"{root}/{CHANGES}", batch_id))
    if batch_id % compact_every == compact_every - 1:
        _sums(_rows_as_of(sums.sparkSession, root, batch_id), keys).write.mode("overwrite").parquet(
            f"{root}/{SNAPSHOT}/{UPTO}={batch_id:012d}")


def read_sums(spark: SparkSession, root: str, schema: str, keys: list[str], before: int | None = None) -> DataFrame:
    """Sums per key of a table written by :func:`add_sums`: current ones, or those ``before`` a micro-batch."""
    return _sums(read_addends(spark, root, schema, before), keys)


def read_addends(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """What :func:`read_sums` adds up: for a reader that goes on to group by the same keys."""
    rows = _rows_as_of(spark, root, None if before is None else before - 1)
    return spark.createDataFrame([], schema) if rows is None else rows.drop(BATCH_COLUMN)
