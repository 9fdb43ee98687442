"""Connected groups, within a task and across a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.session import cut_lineage

#: Share of all rows from which on a key is hot.
HOT = 0.001


def joined(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest member of each of ``n`` nodes' group, given links between nodes."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def look_up(rows: DataFrame, values: DataFrame, key: str, spread: str, total: int) -> DataFrame:
    """Add the columns of ``values``, which has one row per ``key``, to the ``rows`` with that key.

    ``values`` also tells how many ``times`` a key occurs in about ``total`` rows. Keys that
    hold more than :data:`HOT` of them, which only a bounded number can, are broadcast; their
    rows are then dealt by the column ``spread``, so no task gets all rows of a key.
    """
    found = F.struct(*[c for c in values.columns if c not in (key, "times")])
    hot = values.where(F.col("times") > HOT * total).select(F.col(key).alias("__hot"), found.alias("__known"))
    every = values.select(F.col(key).alias("__key"), found.alias("__found"))
    probe = F.when(F.col("__hot").isNull(), F.col(key)).otherwise(F.col(spread))
    return (rows.join(F.broadcast(hot), F.col(key) == F.col("__hot"), "left").withColumn("__probe", probe)
            .join(every, F.col("__probe") == F.col("__key"), "left")
            .select(*rows.columns, F.coalesce("__known", "__found").alias("__value")).select(*rows.columns, "__value.*"))


def connect(links: DataFrame) -> DataFrame:
    """Group of each node of ``links`` (a, b): node and root, the smallest node reachable.

    Each round links a node's larger neighbours, then its smaller ones, to the
    smallest neighbour, until each group is a star (Kiveris et al.). The number of
    rounds grows with the logarithm of the longest chain, and rounds only hold as
    many rows as there are links. Null ends are left out.
    """
    def pairs(*ends: tuple[str, str]) -> Column:
        return F.inline(F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in ends]))

    def hook(links: DataFrame, larger: bool) -> DataFrame:
        both = links.select(pairs(("a", "b"), ("b", "a"))) if larger else links
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        found = both.join(least, "a")
        if larger:
            return found.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        return found.select(pairs(("b", "least"), ("a", "least"))).where("a <> b").distinct()

    # Each round reads the links several times, so they are computed and written first.
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        links = cut_lineage(hook(hook(links, True), False))
        # A star has no node that is both below one node and above another.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())
