"""Near-duplicate documents by HyperMinHash.

1. Each document becomes its set of word shingles. Equal sets are one class.
2. A sketch splits the shingle hashes over buckets and keeps of each bucket's
   smallest hash only the number of leading zeros and ten bits after them.
3. Classes that agree on a band of registers meet, and their sketches estimate the
   Jaccard similarity, corrected for registers that agree by chance. Pairs that
   could reach the threshold join a candidate group.
4. Within a candidate group the full shingle sets confirm each link.

Large bands and groups are dealt in blocks, so no task holds a whole group, and a cell
of blocks gives back one link per member, not all pairs. A candidate group's blocks first
meet its centre, which nearly all copies of one text are linked with. Then only the members
left over meet the other blocks, as two members that are connected need no comparison. A link is only lost if a pair disagrees in every band; at the default
settings that happens to one in 100,000 pairs right at the threshold 0.85.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.components import connect, joined, look_up
from tallyfold.llm.text_blocks import blocks, ranges, split_words
from tallyfold.session import cut_lineage

REGISTERS = 64
BAND = 4
MANTISSA = 10
#: Standard errors of the estimate below the threshold at which a pair is still a candidate.
MARGIN = 4.0
#: Members of a band or of a candidate group that one block holds.
BAND_BLOCK = 1024
GROUP_BLOCK = 128


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct 64-bit shingle hashes of each text, and the texts' bounds in them.

    A text with fewer than ``words`` words is one shingle, one without words has none.
    """
    found = split_words(column)
    codes = pd.util.hash_array(np.array(found.words.to_pylist(), object), categorize=False) if len(found.words) else np.zeros(0, np.uint64)
    word = codes[found.codes]
    counts = np.diff(found.bounds)
    number = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    starts = ranges(found.bounds[:-1], number)
    texts = np.repeat(np.arange(len(counts)), number)
    code = np.zeros(len(starts), np.uint64)
    length = np.minimum(counts, words)[texts]
    for step in range(words):
        at = np.minimum(starts + step, max(len(word) - 1, 0))
        mixed = (code ^ word[at]) * np.uint64(0x9E3779B97F4A7C15)
        code = np.where(step < length, mixed ^ mixed >> np.uint64(32), code)
    order = np.lexsort((code, texts))
    code, texts = code[order], texts[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (texts[1:] != texts[:-1])
    code, texts = code[new], texts[new]
    return code, np.searchsorted(texts, np.arange(len(counts) + 1))


def sketches(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Registers of each set: leading zeros and mantissa of each bucket's smallest hash, 0 if it is empty."""
    n = len(bounds) - 1
    out = np.zeros((n, REGISTERS), np.uint16)
    if not len(codes):
        return out
    width = 64 - (REGISTERS.bit_length() - 1)
    texts, bucket = np.repeat(np.arange(n), np.diff(bounds)), (codes >> np.uint64(width)).astype(np.int64)
    first = np.ones(len(codes), bool)  # codes ascend, so the first of a bucket is its smallest
    first[1:] = (bucket[1:] != bucket[:-1]) | (texts[1:] != texts[:-1])
    rest = codes[first] & np.uint64((1 << width) - 1)
    _, size = np.frexp((rest >> np.uint64(6)).astype(np.float64))  # 52 bits, exact in a double
    zeros = 52 - size.astype(np.int64)
    shift = np.maximum(size.astype(np.int64) - 1 - MANTISSA, 0).astype(np.uint64)
    mantissa = (rest >> np.uint64(6) >> shift) & np.uint64((1 << MANTISSA) - 1)
    out[texts[first], bucket[first]] = (np.minimum(zeros, 62) + 1 << MANTISSA) | mantissa.astype(np.int64)
    return out


def similarity(equal: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Jaccard estimate from the registers that agree, less those that agree by chance.

    Two different hashes have equal leading zeros with probability 1/3 and then
    equal mantissas with probability 2 ** -MANTISSA.
    """
    chance = 2.0 ** -MANTISSA / 3
    return np.maximum(equal / np.maximum(filled, 1) - chance, 0) / (1 - chance)


def in_cells(rows: DataFrame, key: str, size: str, block: int) -> DataFrame:
    """Deal each key's rows into blocks of about ``block`` rows, and each pair of blocks into a cell.

    Adds ``cell`` and ``side`` (0 or 1; both sides meet within a cell of two blocks).
    """
    count = F.ceil(F.col(size) / block).cast("int")
    own = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    return (rows.withColumn("blocks", count).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("cell", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
            .drop("blocks", "own", "other"))


def around_centres(members: DataFrame) -> DataFrame:
    """Cells of one block each of the ``members`` (member, root, size) of a group, with its centre, ``root``, in all."""
    count = F.ceil(F.col("size") / GROUP_BLOCK).cast("int")
    own = F.pmod(F.xxhash64("member"), count).cast("int")
    block = F.explode(F.when(F.col("member") == F.col("root"), F.sequence(F.lit(0), count - 1)).otherwise(F.array(own)))
    return members.select("member", "root", block.alias("block")).select("member", F.xxhash64("root", "block").alias("cell"))


def left_over(members: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """Cells in which members not connected with their group's centre meet all others.

    ``groups`` (node, root) are the connections found so far. A centre is the smallest
    member, so those connected with it have it as root there too. Groups of one block have
    met as a whole.
    """
    connected = groups.select(F.col("node").alias("member"), F.col("root").alias("with"))
    large = (members.where(F.col("size") > GROUP_BLOCK).join(connected, "member", "left")
             .withColumn("apart", ~F.col("with").eqNullSafe(F.col("root"))).drop("with"))
    apart = large.groupBy("root").agg(F.count_if("apart").alias("others"), F.count("*").alias("times"))
    first, more = [F.ceil(F.greatest(n, F.lit(1)) / GROUP_BLOCK).cast("int") for n in ("others", F.col("size") - F.col("others"))]
    name = F.xxhash64("member")
    return (look_up(large, apart, "root", "member", total).where("others > 0")
            .withColumn("own", F.when(F.col("apart"), F.pmod(name, first)).otherwise(first + F.pmod(name, more)).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.when(F.col("apart"), first + more).otherwise(first) - 1)))
            .select("member", F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("cell")))


def by_cell(rows: DataFrame, link: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Links (a, b) between members of each cell; ``link`` gets whole cells, many at a time, in cell order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(table: pa.Table) -> pa.RecordBatch:
            left, right = link(table)
            members = table.column("member").combine_chunks()
            return pa.RecordBatch.from_arrays([members.take(pa.array(left)), members.take(pa.array(right))], ["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = batch.column("cell").to_numpy()
            last = int(np.searchsorted(cells, cells[-1]))  # the last cell may go on in the next batch
            if last or held and held[-1].column("cell")[-1].as_py() != cells[0]:
                yield found(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield found(pa.Table.from_batches(held))

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a binary, b binary")


def _cell_pairs(cells: np.ndarray, most: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within runs of equal cells, about ``most`` at a time."""
    ends = np.searchsorted(cells, cells, side="right")
    after = ends - np.arange(len(cells)) - 1
    total = np.cumsum(after)
    start = 0
    while start < len(cells):
        stop = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + most, side="right")))
        rows = np.arange(start, stop)
        yield np.repeat(rows, after[rows]), ranges(rows + 1, after[rows])
        start = stop


def near_duplicates(docs: DataFrame, shingle_words: int = 5, threshold: tuple[int, int] = (80, 100)) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) whose shingle sets are similar.

    Two documents are linked if their Jaccard similarity is at least the ratio
    ``threshold``. Returns one row per row of ``docs``: doc_id, n_shingles,
    component_id (the smallest doc_id reachable over links, its own included) and
    kept (whether it is that document). Null and empty texts are linked with nothing.
    """
    over, under = threshold
    limit = over / under
    least = limit - MARGIN * np.sqrt(limit * (1 - limit) / REGISTERS)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            codes, bounds = shingle_sets(block.column("text"), shingle_words)
            registers = sketches(codes, bounds)
            # Two sums of mixed hashes name a set; equal sets have equal names.
            names = np.stack([np.add.reduceat(np.append(x, np.uint64(0)), bounds[:-1]) for x in (
                codes * (codes >> np.uint64(7) | np.uint64(1)), (codes ^ codes >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93))], 1)
            full = np.diff(bounds) > 0
            members = pa.array([x.tobytes() if y else None for x, y in zip(names, full, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), members, pa.array(np.diff(bounds)),
                 pa.array([x.tobytes() for x in registers], pa.binary())], ["doc_id", "member", "n", "registers"])

    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    sketched = cut_lineage(docs.mapInArrow(sketch, "doc_id long, member binary, n long, registers binary"))
    classes = (sketched.where("member is not null").groupBy("member")
               .agg(F.first("registers").alias("registers"), F.first("n").alias("n")))
    width = 2 * BAND
    bands = classes.select("member", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)),
        lambda i: F.substring("registers", i * width + 1, F.lit(width)))).alias("band", "part")).where(
            F.col("part") != F.lit(bytes(width))).select("member", F.xxhash64("band", "part").alias("key"))
    shared = bands.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")

    def estimate(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        registers = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        sizes = table.column("n").to_numpy()
        left, right = [], []
        for a, b in _cell_pairs(table.column("cell").to_numpy()):
            near = np.minimum(sizes[a], sizes[b]) >= limit * np.maximum(sizes[a], sizes[b])
            a, b = a[near], b[near]
            equal, filled = np.zeros(len(a), np.int16), np.zeros(len(a), np.int16)
            for register in registers.T:
                x, y = register[a], register[b]
                some = (x | y) > 0
                equal += (x == y) & some
                filled += some
            close = similarity(equal, filled) >= np.where(filled < REGISTERS // 2, least - 0.25, least)
            left.append(a[close])
            right.append(b[close])
        group = joined(len(sizes), np.concatenate(left), np.concatenate(right))
        linked = np.flatnonzero(group != np.arange(len(group)))
        return group[linked], linked

    meeting = bands.join(shared, "key").join(classes, "member")
    candidates = connect(by_cell(in_cells(meeting, "key", "size", BAND_BLOCK), estimate))
    total = candidates.count()
    sizes = candidates.groupBy("root").agg(F.count("*").alias("size"), F.count("*").alias("times"))
    chosen = sketched.where("member is not null").groupBy("member").agg(F.min("doc_id").alias("doc_id"))
    members = cut_lineage(look_up(candidates.withColumnRenamed("node", "member"), sizes, "root", "member", total))

    def with_text(rows: DataFrame) -> DataFrame:
        return rows.join(members.select("member").join(chosen, "member").join(docs, "doc_id").drop("doc_id"), "member")

    def confirm(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        cells = table.column("cell").to_numpy()
        left, right = [], []
        edges = np.append(np.flatnonzero(np.append(True, cells[1:] != cells[:-1])), len(cells))
        texts = table.column("text")
        for start, stop in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            codes, bounds = shingle_sets(texts.slice(start, stop - start).combine_chunks(), shingle_words)
            a, b = np.nonzero(np.triu(_linked(codes, bounds, over, under), 1))
            group = joined(stop - start, a, b)
            linked = np.flatnonzero(group != np.arange(len(group)))
            left.append(start + group[linked])
            right.append(start + linked)
        return np.concatenate(left), np.concatenate(right)

    near = by_cell(with_text(around_centres(members)), confirm)
    groups = connect(near)
    rest = cut_lineage(left_over(members, groups, total))
    if not rest.isEmpty():
        groups = connect(groups.toDF("a", "b").union(by_cell(with_text(rest), confirm)))
    groups = groups.withColumnRenamed("node", "member")
    named = (chosen.join(groups, "member", "left").withColumn("root", F.coalesce("root", "member")))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("times"))
    component = look_up(named, smallest, "root", "member", sketched.count()).select("member", "component_id")
    return (sketched.select("doc_id", "member", "n").join(component, "member", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _linked(codes: np.ndarray, bounds: np.ndarray, over: int, under: int) -> np.ndarray:
    """Which pairs of sets have intersection * under >= union * over."""
    sizes = np.diff(bounds)
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    new = np.append(True, codes[1:] != codes[:-1])
    number = np.cumsum(new) - 1
    times = np.bincount(number)
    common = times[number] > 1  # others count for no intersection
    column = (np.cumsum(times > 1) - 1)[number[common]]
    owner = owner[common]
    both = np.zeros((n, n), np.float32)
    total = int(column[-1]) + 1 if len(column) else 0
    for start in range(0, total, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((n, 4096), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        both += has @ has.T
    return both * under >= (sizes[:, None] + sizes - both) * over
