"""Class-based bigram language model (Brown et al.) over a document table.

Words fall into classes, and a text's probability is the product of each word's
class given the previous word's class, and of the word given its class. Exchange
clustering finds the classes: the most frequent words each move on their own, the
others at first together with the words that end alike, so the table of neighbour
counts that this needs has a fixed size. Then every other word goes to the class that
its own neighbours make most likely. Only words never seen in training keep the class
of their ending.

Probabilities sum to one: absolute discounting gives part of each class to its
unseen words, and part of each transition row to the classes' overall shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.text_blocks import blocks, split_words
from tallyfold.session import cut_lineage

#: Clustered units: the text end, the most frequent words, and endings of all other words.
OWN_UNITS = 512
ENDINGS = 512
UNITS = OWN_UNITS + ENDINGS
CLASSES = 40
SWEEPS = 8
#: Words whose counts every task holds. Longer or rarer words are looked up by a join.
HELD_WORDS = 1 << 18
HELD_BYTES = 64


def endings(words: pa.Array) -> np.ndarray:
    """Unit of each word's last three bytes."""
    _, offsets, data = words.buffers()
    ends = np.frombuffer(offsets, np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(1, np.uint8)
    code = np.zeros(len(words), np.int64)
    for back in (1, 2, 3):
        at = ends[1:] - back
        code = code * 257 + np.where(at >= ends[:-1], data[np.maximum(at, 0)], 0)
    return OWN_UNITS + code * 2654435761 % (1 << 32) * ENDINGS // (1 << 32)


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each unit, from counts of neighbouring units; unit 0, the text end, keeps class 0.

    Each unit in turn moves to the class that raises the likelihood of the class
    bigrams most, until a sweep moves none or ``sweeps`` are done.
    """
    def gain(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    pairs = pairs.astype(np.float64)
    units = len(pairs)
    order = np.argsort(-pairs.sum(1), kind="stable")
    order = order[order != 0]
    of = np.zeros(units, np.int64)
    of[order] = 1 + np.arange(len(order)) % (classes - 1)
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for unit in order:
            own = pairs[unit, unit]
            after = np.bincount(of, pairs[unit], classes)
            before = np.bincount(of, pairs[:, unit], classes)
            old = of[unit]
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            rows, columns = table.sum(1), table.sum(0)
            known = gain(table)
            to = gain(table + after) - known
            back = gain(table + before[:, None]) - known
            both = np.diag(table)
            better = (to.sum(1) - np.diag(to) + back.sum(0) - np.diag(back)
                      + gain(both + after + before + own) - gain(both)
                      - gain(rows + after.sum() + own) + gain(rows)
                      - gain(columns + before.sum() + own) + gain(columns))
            better[0] = -np.inf
            new = int(np.argmax(better))
            if better[new] <= better[old] + 1e-9:
                new = old
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            of[unit] = new
            moved += new != old
        if not moved:
            break
    return of


@dataclass
class ClassModel:
    """Fitted model. ``counts`` holds every training word's count and class; the rest has a fixed size."""

    counts: DataFrame
    tokens: int
    types: int
    texts: int
    held: pa.Array
    held_counts: np.ndarray
    held_class: np.ndarray
    unit_class: np.ndarray
    transitions: np.ndarray
    class_tokens: np.ndarray
    class_types: np.ndarray
    discount: float


def _units(words: pa.Array, alone: pa.Array) -> np.ndarray:
    """Unit of each word; ``alone`` lists the words that are units of their own."""
    place = pc.index_in(words, value_set=alone).fill_null(-1).to_numpy().astype(np.int64)
    return np.where(place >= 0, place + 1, endings(words))


def _sequence(codes: np.ndarray, bounds: np.ndarray, values: np.ndarray, end: int) -> np.ndarray:
    """Values of all words in order, with ``end`` after each text."""
    return np.insert(values[codes] if len(codes) else np.zeros(0, values.dtype), bounds[1:], end)


def _smooth(table: np.ndarray) -> np.ndarray:
    """Log10 probability of each class after each class, from their counts."""
    overall = (table.sum(0) + 1) / (table.sum() + CLASSES)
    left = table.sum(1, keepdims=True)
    cut = np.minimum(table, 0.5)
    return np.log10(np.where(left > 0, (table - cut + cut.sum(1, keepdims=True) * overall) / np.maximum(left, 1), overall))


def _pair_counts(found: DataFrame, size: int) -> np.ndarray:
    """Square table of summed counts from rows of (pair, n)."""
    pairs = np.zeros(size * size, np.int64)
    rows = found.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()  # size squared rows at most
    pairs[rows.column("pair").to_numpy()] = rows.column("n").to_numpy()
    return pairs.reshape(size, size)


def _assign(texts: DataFrame, alone: pa.Array, unit_class: np.ndarray, table: np.ndarray) -> DataFrame:
    """Count and class (word, n, kind) of every word of ``texts``.

    Words of ``alone`` keep their class. Each other word gets the class that makes its
    neighbours' classes and the word itself most likely.
    """
    shared = texts.sparkSession.sparkContext.broadcast((alone, unit_class))
    sides = 2 * CLASSES
    steps = _smooth(table)
    # Gain of each class (columns) from one neighbour: the classes before, then those after.
    gains = np.concatenate([steps, steps.T - np.log10(np.maximum(table.sum(0), 1))])
    gains[:, 0] = -np.inf

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alone, unit_class = shared.value
        for block in blocks(batches):
            found = split_words(block.column("text"))
            if not len(found.codes):
                continue
            kind = _sequence(found.codes, found.bounds, unit_class[_units(found.words, alone)], 0)
            word = _sequence(found.codes, found.bounds, np.arange(len(found.words)), -1)
            at = np.flatnonzero(word >= 0)
            before, after = np.append(0, kind[:-1])[at], kind[at + 1]
            keys, n = np.unique(np.append(word[at] * sides + before, word[at] * sides + CLASSES + after), return_counts=True)
            bounds = np.searchsorted(keys, np.arange(len(found.words) + 1) * sides)
            yield pa.RecordBatch.from_arrays(
                [found.words.cast(pa.string()), pa.ListArray.from_arrays(bounds.astype(np.int32), n * sides + keys % sides)],
                ["word", "near"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alone, unit_class = shared.value

        def chosen(words: pa.Array, near: np.ndarray) -> pa.RecordBatch:
            place = pc.index_in(words.cast(pa.binary()), value_set=alone).fill_null(-1).to_numpy().astype(np.int64)
            best = 1 + (near @ gains[:, 1:]).argmax(1)
            return pa.RecordBatch.from_arrays(
                [words, pa.array(near[:, CLASSES:].sum(1).astype(np.int64)),
                 pa.array(np.where(place >= 0, unit_class[place + 1], best).astype(np.int32))], ["word", "n", "kind"])

        last, held = None, None  # a word's rows may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            coded, near = batch.column("word").dictionary_encode(), batch.column("near")
            n, side = np.divmod(near.flatten().to_numpy(), sides)
            code = np.repeat(coded.indices.to_numpy().astype(np.int64), np.diff(near.offsets.to_numpy()))
            words = coded.dictionary
            sums = np.bincount(code * sides + side, n, len(words) * sides).reshape(-1, sides)
            if last is not None and words[0] == last[0]:
                sums[0] += held[0]
            elif last is not None:
                yield chosen(last, held)
            if len(words) > 1:
                yield chosen(words[:-1], sums[:-1])
            last, held = words[-1:], sums[-1:]
        if last is not None:
            yield chosen(last, held)

    return (texts.mapInArrow(neighbours, "word string, near array<long>").repartition("word").sortWithinPartitions("word")
            .mapInArrow(choose, "word string, n long, kind int"))


def fit(docs: DataFrame) -> ClassModel:
    """Learn from all of ``docs`` (text). Null texts are empty; an empty table gives a uniform model."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = split_words(block.column("text"))
            yield pa.RecordBatch.from_arrays(
                [found.words.cast(pa.string()), pa.array(np.bincount(found.codes, minlength=len(found.words)))], ["word", "n"])

    def frequent(counts: DataFrame, limit: int) -> pa.Table:
        return counts.where(F.octet_length("word") <= HELD_BYTES).orderBy(F.desc("n"), "word").limit(limit).toArrow()

    texts = docs.select("text")
    count_texts = texts.count()
    words = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    alone = frequent(words, OWN_UNITS - 1).column("word").cast(pa.binary()).combine_chunks()
    shared = docs.sparkSession.sparkContext.broadcast(alone)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(UNITS * UNITS, np.int64)
        for block in blocks(batches):
            found = split_words(block.column("text"))
            unit = _sequence(found.codes, found.bounds, _units(found.words, shared.value), 0)
            seen += np.bincount(np.append(0, unit[:-1]) * UNITS + unit, minlength=len(seen))
        pairs = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(seen[pairs])], ["pair", "n"])

    pairs = _pair_counts(texts.mapInArrow(neighbours, "pair long, n long"), UNITS)
    unit_class = exchange(pairs)
    member = np.eye(CLASSES)[unit_class]
    counts = cut_lineage(_assign(texts, alone, unit_class, member.T @ pairs @ member))
    top = frequent(counts, HELD_WORDS)
    sizes = np.zeros((CLASSES, 4), np.int64)
    for kind, *row in counts.groupBy("kind").agg(  # one row per class at most
            F.sum("n"), F.count("*"), F.count(F.when(F.col("n") == 1, 1)), F.count(F.when(F.col("n") == 2, 1))).collect():
        sizes[kind] = row
    sizes[0, :2] = count_texts, count_texts > 0
    tokens, types, once, twice = sizes.sum(0).tolist()
    model = ClassModel(counts, tokens, types, count_texts, top.column("word").cast(pa.binary()).combine_chunks(),
                       top.column("n").to_numpy(), top.column("kind").to_numpy(), unit_class, np.zeros((CLASSES, CLASSES)),
                       sizes[:, 0], sizes[:, 1], once / (once + 2 * twice) if once and twice else 0.5)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            if batch.num_rows:
                before, kind, _ = _steps(batch)
                seen += np.bincount(before * CLASSES + kind, minlength=len(seen))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], ["pair", "n"])

    classed = _classed(texts.selectExpr("cast(null as long) doc_id", "text"), model).select("classes", "rest")
    model.transitions = _smooth(_pair_counts(classed.mapInArrow(follow, "pair long, n long"), CLASSES))
    return model


def _steps(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class before each token, its own class, and where each text begins, from rows of (classes, rest)."""
    column, rest = batch.column("classes").cast(pa.large_binary()), batch.column("rest")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    kind = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]].astype(np.int64)
    starts = bounds[:-1] - bounds[0]
    at, found = np.divmod(rest.flatten().to_numpy(), CLASSES)
    kind[np.repeat(starts, np.diff(rest.offsets.to_numpy())) + at] = found
    return np.append(0, kind[:-1]), kind, starts


def _classed(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Classes of all tokens of each text of ``docs`` (doc_id, text), with its counts and the tokens' probabilities.

    ``classes`` has a byte per token, the text end included. Words that tasks don't hold
    are looked up by a join; ``rest`` has their places and classes, as place * CLASSES + class.
    """
    context = docs.sparkSession.sparkContext
    counts, shared = model.counts, context.broadcast({k: v for k, v in vars(model).items() if k != "counts"})
    floor = 0.1 * (model.types + 1) + model.tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = ClassModel(None, **shared.value)
        row = TaskContext.get().partitionId() << 40
        base = np.log10((m.held_counts + 0.1) / floor)
        fitted = np.log10(np.maximum(m.held_counts - m.discount, 1e-9) / np.maximum(m.class_tokens[m.held_class], 1))
        end_base = np.log10((m.texts + 0.1) / floor)
        for block in blocks(batches):
            found, n = split_words(block.column("text")), len(block)
            place = pc.index_in(found.words, value_set=m.held).fill_null(-1).to_numpy().astype(np.int64)
            here = place >= 0
            kind = m.unit_class[endings(found.words)]
            kind[here] = m.held_class[place[here]]
            word = np.zeros((len(kind), 3))
            word[here] = np.stack([base[place[here]], fitted[place[here]], np.ones(np.count_nonzero(here))], 1)
            of = np.repeat(np.arange(n), np.diff(found.bounds))
            sums = np.stack([np.bincount(of, x[found.codes], n) for x in word.T], 1)
            classes = _sequence(found.codes, found.bounds, kind.astype(np.uint8), 0)
            ends = found.bounds + np.arange(n + 1)
            # Words that the task doesn't hold: one row per token.
            rare = np.flatnonzero(~here[found.codes])
            code, none = found.codes[rare], np.zeros(len(rare))
            keys = pa.array([f" {row + x}" for x in range(n)], pa.string())  # no word holds a space
            sequences = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(classes)])
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([block.column("doc_id"), pa.nulls(len(rare), pa.int64())]),
                pa.array(np.append(np.arange(n), of[rare]) + row),
                pa.concat_arrays([keys, found.words.take(pa.array(code)).cast(pa.string())]),
                pa.concat_arrays([sequences, pa.nulls(len(rare), pa.binary())]),
                pa.array(np.append(np.full(n, -1), rare - found.bounds[of[rare]])),
                pa.array(np.append(np.full(n, -1), kind[code]).astype(np.int32)),
                pa.array(np.append(np.diff(ends), none.astype(np.int64))),
                pa.array(np.append(sums[:, 2].astype(np.int64) + (m.texts > 0), none.astype(np.int64))),
                pa.array(np.append(sums[:, 0] + end_base, none)),
                pa.array(np.append(sums[:, 1], none))],
                ["doc_id", "row", "word", "classes", "at", "ending", "n", "known", "base", "fitted"])
            row += n

    parts = docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, row long, word string, classes binary, at long, ending int, n long, known long, base double, fitted double")
    kind = F.coalesce("kind", "ending")
    tokens = F.array(*[F.lit(float(x)) for x in model.class_tokens])[kind]
    types = F.array(*[F.lit(float(x)) for x in model.class_types])[kind]
    seen, whole = F.coalesce("seen", F.lit(0)), F.col("at") < 0
    emitted = (F.when(F.col("seen").isNotNull(), F.log10((seen - model.discount) / tokens))
               .when(tokens > 0, F.log10(types * model.discount / tokens)).otherwise(0.0))
    return (parts.join(counts.select("word", "kind", F.col("n").alias("seen")), "word", "left")
            .groupBy("row").agg(
                F.max("doc_id").alias("doc_id"),
                F.sum("n").alias("n_tokens"),
                F.sum(F.when(whole, F.col("known")).otherwise(F.col("seen").isNotNull().cast("long"))).alias("n_known"),
                F.sum(F.when(whole, F.col("base")).otherwise(F.log10((seen + 0.1) / floor))).alias("base_score"),
                F.sum(F.when(whole, F.col("fitted")).otherwise(emitted)).alias("fitted"),
                F.max("classes").alias("classes"),
                F.collect_list(F.when(~whole, F.col("at") * CLASSES + kind)).alias("rest")))


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Log10 probability of each text of ``docs`` (doc_id, text), which ends with a text-end token.

    Returns one row per row of ``docs``: doc_id, n_tokens, n_known (tokens seen in
    training), base_score (unigrams with 0.1 added to each count, for comparison) and
    score. A null text is empty and has just the end token.
    """
    transitions = model.transitions

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                before, kind, starts = _steps(batch)
                steps = np.add.reduceat(transitions[before, kind], starts)
                kept = [batch.column(x) for x in ("doc_id", "n_tokens", "n_known", "base_score")]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(batch.column("fitted").to_numpy() + steps)],
                                                 ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return _classed(docs, model).drop("row").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double")
