"""Approximate nearest neighbours with an inverted multi-index.

Both halves of the vectors are quantised on their own, so few centroids make many
cells. A query visits the pairs of centroids by their summed distance, which a heap
gives in order, until the visited cells hold a share of all vectors. The vectors of
those cells are ranked by their true distance.

Neighbouring cells make a shard, and a cell with very many vectors is dealt over several.
Each vector goes to one shard. A query goes to the shards with cells that it visits, and
streams past their vectors, so a task holds one shard however many queries there are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the centroids are fitted on, on average.
SAMPLE = 20_000
#: Centroids of each half. More of them find the same neighbours among fewer vectors.
CENTROIDS = 160
STEPS = 12
#: Share of all vectors that a query ranks, and how many it ranks at least.
VISITED, LEAST = 0.35, 1000
#: Vectors of a shard, on average.
SHARD = 16_384
#: Rows that a query block sends on at a time.
SENT = 4096


def matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def squared(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1), 0)


def quantise(points: np.ndarray, count: int = CENTROIDS, steps: int = STEPS) -> np.ndarray:
    """Centroids of ``points`` by k-means; fewer points than centroids are centroids themselves."""
    points = np.unique(points, axis=0)
    centroids = points[np.random.default_rng(5).permutation(len(points))[:count]]
    for _ in range(steps):
        nearest = squared(points, centroids).argmin(1)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.stack([np.bincount(nearest, x, len(centroids)) for x in points.T], 1)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def visit(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> np.ndarray:
    """Which cells to rank: pairs by summed distance until they hold ``wanted`` vectors."""
    one, two = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    near, far, held = first[one].tolist(), second[two].tolist(), sizes[np.ix_(one, two)].tolist()
    heap, taken, ranked = [(near[0] + far[0], 0, 0)], [], 0
    while heap and ranked < wanted:
        _, i, j = heapq.heappop(heap)
        taken.append((i, j))
        ranked += held[i][j]
        if j + 1 < len(far):
            heapq.heappush(heap, (near[i] + far[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(near):
            heapq.heappush(heap, (near[i + 1] + far[0], i + 1, 0))
    i, j = np.array(taken).T
    chosen = np.zeros(sizes.shape, bool)
    chosen[one[i], two[j]] = True
    return chosen.reshape(-1)


class Shards:
    """Runs of cells with about ``size`` vectors; a larger cell spreads over several shards."""

    def __init__(self, sizes: np.ndarray, size: int):
        self.first = (np.cumsum(sizes) - sizes) // size
        self.pieces = np.maximum(-(-sizes // size), 1)
        numbers = np.arange(self.first[-1] + self.pieces[-1])
        #: The cells of shard s are those from start[s] to before stop[s].
        self.start = np.searchsorted(self.first + self.pieces - 1, numbers)
        self.stop = np.searchsorted(self.first, numbers, side="right")

    def of(self, cells: np.ndarray, ids: np.ndarray) -> np.ndarray:
        mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
        return self.first[cells] + mixed % self.pieces[cells]

    def visited(self, chosen: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Shards that hold some of the ``chosen`` cells, and which of their cells those are."""
        before = np.append(0, np.cumsum(chosen))
        for shard in np.flatnonzero(before[self.stop] > before[self.start]).tolist():
            yield shard, np.packbits(chosen[self.start[shard]:self.stop[shard]]).tobytes()


def closest(q: np.ndarray, query: int, points: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the ``count`` points nearest to ``q``, the query's own id left out."""
    far = np.sqrt(((points - q) ** 2).sum(1))
    far[ids == query] = np.inf
    if len(far) > count:
        close = far <= np.partition(far, count - 1)[count - 1]
        ids, far = ids[close], far[close]
    order = np.lexsort((ids, far))[:count]
    order = order[np.isfinite(far[order])]
    return ids[order], far[order]


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 10, visited: float = VISITED) -> DataFrame:
    """The nearest ``vectors`` (vec_id, embedding) of each row of ``queries`` (the same columns).

    Returns query_id, rank (from 1), vec_id and score (Euclidean distance), ties to
    the smaller vec_id, the query's own id left out. Vectors that are null, all zero,
    of another length than most, or hold a null or a number that isn't finite take no
    part. With ``visited`` 1 the result is exact.
    """
    spark = vectors.sparkSession
    usable = ("vec_id is not null and embedding is not null and exists(embedding, x -> x <> 0) "
              "and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    clean = vectors.where(usable).selectExpr("cast(vec_id as long) vec_id", "cast(embedding as array<double>) v")
    asked = queries.where(usable).selectExpr("cast(vec_id as long) query_id", "cast(embedding as array<double>) q")
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    widths = clean.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").limit(1).collect()
    if not widths:
        return empty
    width, total = widths[0]
    clean, asked = clean.where(F.size("v") == width), asked.where(F.size("q") == width)
    share = int(min(1.0, SAMPLE / total) * 1_000_000)
    sample = matrix(clean.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) <= share).select("v").toArrow().column(0))
    if not len(sample):
        return empty
    half = width // 2
    one, two = quantise(sample[:, :half]), quantise(sample[:, half:])

    def cells(points: np.ndarray) -> np.ndarray:
        return squared(points[:, :half], one).argmin(1) * len(two) + squared(points[:, half:], two).argmin(1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(len(one) * len(two), np.int64)
        for batch in batches:
            if batch.num_rows:
                sizes += np.bincount(cells(matrix(batch.column("v"))), minlength=len(sizes))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sizes))), pa.array(sizes)], ["cell", "n"])

    sizes = np.zeros((len(one), len(two)), np.int64)
    for row in clean.select("v").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        sizes.reshape(-1)[row[0]] = row[1]

    shards = Shards(sizes.reshape(-1), SHARD)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                shard = shards.of(cells(matrix(batch.column("v"))), batch.column("vec_id").to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array(shard), *batch.columns], ["shard", "id", "v"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = max(visited * total, LEAST, neighbours + 1)  # the query's own vector may be among them
        for batch in batches:
            if not batch.num_rows:
                continue
            q = matrix(batch.column("q"))
            near = zip(squared(q[:, :half], one), squared(q[:, half:], two), strict=True)
            stops = ((row, *stop) for row, (a, b) in enumerate(near)
                     for stop in shards.visited(visit(a, b, sizes, wanted) & (sizes.reshape(-1) > 0)))
            while some := list(islice(stops, SENT)):
                rows, shard, bits = zip(*some, strict=True)
                sent = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int64()), *sent.columns, pa.array(bits, pa.binary())],
                                                 ["shard", "id", "v", "cells"])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by shard, its vectors before its queries."""
        at, held, points, ids, cell = -1, [], None, None, None
        for batch in batches:
            shard = batch.column("shard").to_numpy()
            edges = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])) if len(shard) else []
            out: list[tuple] = []
            for start, stop in zip(edges, [*edges[1:], len(shard)], strict=True):
                rows = batch.slice(start, stop - start)
                if shard[start] != at:
                    at, held, points = shard[start], [], None
                own = rows.column("cells").null_count
                if own:
                    held.append(rows.slice(0, own).select(["id", "v"]))
                if own == len(rows) or points is None and not held:
                    continue
                if points is None:
                    table = pa.Table.from_batches(held)
                    points, ids, held = matrix(table.column("v")), table.column("id").to_numpy(), []
                    cell = cells(points) - shards.start[at]
                asked = rows.slice(own)
                for query, q, bits in zip(asked.column("id").to_pylist(), matrix(asked.column("v")),
                                          asked.column("cells").to_pylist(), strict=True):
                    here = np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8))[cell])
                    out += [(query, *x) for x in zip(*closest(q, query, points[here], ids[here], neighbours), strict=True)]
            columns = list(zip(*out, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                              pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])

    row = "shard long, id long, v array<double>"
    placed = clean.mapInArrow(place, row).withColumn("cells", F.lit(None).cast("binary"))
    meeting = placed.unionByName(asked.mapInArrow(send, f"{row}, cells binary"))
    found = (meeting.repartition("shard").sortWithinPartitions("shard", F.col("cells").isNotNull())
             .mapInArrow(rank, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
