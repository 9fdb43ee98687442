"""Rows of conversations in order, and digests of what they say.

A conversation may hold a large share of all rows. So rows are dealt out by
conversation and turn, and every task reads a stretch of them in order; a long
conversation is spread over several tasks. What is then brought together for each
conversation is one row per stretch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.session import checkpoint_dir, scratch_folder

#: Consecutive turn numbers of a conversation that one task reads together.
STRETCH_TURNS = 4096
#: Rows that are Python objects at a time.
ROWS_AT_ONCE = 1000


def in_order(rows: DataFrame, *more: str) -> DataFrame:
    """Rows of each conversation by turn (nulls first) and the columns ``more``, over all tasks.

    ``part`` numbers the tasks in this order. Rows of one turn are in the same task.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.repartitionByRange(partitions, "conv_id", "turn").sortWithinPartitions("conv_id", "turn", *more)
            .withColumn("part", F.spark_partition_id()))


def stretch() -> Column:
    """Number of the stretch that a row's turn is in."""
    return F.floor(F.col("turn") / STRETCH_TURNS).cast("long")


def in_stretches(rows: DataFrame) -> DataFrame:
    """Deal rows out by conversation and stretch of turns; ``part`` numbers the stretches (null turns first, as null).

    Unlike :func:`in_order` this doesn't look at the rows beforehand, so what made them runs once.
    """
    return rows.withColumn("part", stretch()).repartition("conv_id", "part")


def written(rows: DataFrame) -> DataFrame:
    """The same rows, task by task, from the checkpoint folder, so that later steps see the same stretches."""
    spark = rows.sparkSession
    if checkpoint_dir(spark) is None:
        spark.sparkContext.setCheckpointDir(scratch_folder(spark, "checkpoints"))
    return rows.checkpoint()


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield from batch.slice(start, ROWS_AT_ONCE).to_pylist()


def batches_of(rows: Iterator[dict], schema: pa.Schema, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Record batches of rows, each closed once its texts have ``size`` characters or it has 10,000 rows."""
    held, length = [], 0
    for row in rows:
        held.append(row)
        length += sum(len(x) for x in row.values() if isinstance(x, (str, bytes)))
        if length >= size or len(held) >= 10_000:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held, length = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=schema)


def digests(stretches: DataFrame, between: bytes, hashed: list[str], summed: list[str]) -> DataFrame:
    """One row per conversation: SHA-256 of each column of ``hashed``, joined in order, and sums.

    ``stretches`` has conv_id, part, at (the order within a part), and the columns
    named. SHA-256 reads its input in order, so one task reads a conversation's
    bytes, but it holds only one batch of them.
    """
    schema = pa.schema([("conv_id", pa.int64()), *((x, pa.string()) for x in hashed), *((x, pa.int64()) for x in summed)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[dict]:
            for conv_id, rows in groupby(rows_of(batches), itemgetter("conv_id")):
                found, sums, gap = {x: hashlib.sha256() for x in hashed}, dict.fromkeys(summed, 0), b""
                for row in rows:
                    for x in hashed:
                        found[x].update(gap)
                        found[x].update(row[x])
                    for x in summed:
                        sums[x] += row[x]
                    gap = between
                yield {"conv_id": conv_id, **{x: h.hexdigest() for x, h in found.items()}, **sums}
        yield from batches_of(conversations(), schema)

    return (stretches.select("conv_id", "part", "at", *hashed, *summed)
            .repartition("conv_id").sortWithinPartitions("conv_id", "part", "at")
            .mapInArrow(read, ", ".join(["conv_id long", *(f"{x} string" for x in hashed), *(f"{x} long" for x in summed)])))
