"""Packing of token sequences into training windows by multiway differencing."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyfold.llm.text_blocks import blocks
from tallyfold.llm.token_ids import text_encoder

#: Windows that one differencing run fills. Runs are independent, so memory is bounded.
RUN_WINDOWS = 64
#: One token in so many is in a small piece; small pieces come last and even the windows out.
SMALL_SHARE = 16
SMALL_PIECE = 32
#: Tokens per window left free, so that nearly every run fits into its windows.
SPARE = 12

PACKED = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


def spread_evenly(sizes: list[int], windows: int) -> np.ndarray:
    """Window of each size, by Karmarkar-Karp differencing over ``windows`` windows.

    Each size starts as a partition of its own. The two partitions with the largest
    imbalance are merged again and again, the fullest window of one with the
    emptiest of the other, until one partition is left.
    """
    first = np.zeros((len(sizes), windows), np.int64)
    first[:, 0] = sizes
    loads = list(first)
    heap = [(-size, node) for node, size in enumerate(sizes)]
    heapq.heapify(heap)
    merged = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        total = loads[a] + loads[b][::-1]
        order = np.argsort(-total, kind="stable")
        total = total[order]
        total -= total[-1]
        loads[a] = loads[b] = None
        heapq.heappush(heap, (-int(total[0]), len(loads)))
        loads.append(total)
        merged.append((a, b, order))
    label = {len(loads) - 1: np.arange(windows)}
    for node in range(len(loads) - 1, len(sizes) - 1, -1):
        a, b, order = merged[node - len(sizes)]
        inner = np.empty(windows, np.int64)
        inner[order] = label.pop(node)
        label[a], label[b] = inner, inner[::-1]
    return np.array([label[item][0] for item in range(len(sizes))], np.int64)


def fill_windows(sizes: list[int], capacity: int) -> np.ndarray:
    """Window of each size; there is one window more whenever one would exceed ``capacity``."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        placed = spread_evenly(sizes, windows)
        if np.bincount(placed, sizes, windows).max() <= capacity:
            return placed
        windows += 1


def _run(pieces: list[tuple], window: int) -> list[list[tuple]]:
    """Pieces by window. The last pieces are first cut small until they hold their share of the tokens."""
    small, share = [], sum(len(x[3]) for x in pieces) // SMALL_SHARE
    while pieces and share > 0:
        doc, total, start, ids = pieces.pop()
        share -= len(ids)
        small += [(doc, total, start + at, ids[at:at + SMALL_PIECE]) for at in range(0, len(ids), SMALL_PIECE)]
    pieces = pieces + small
    out: dict[int, list[tuple]] = {}
    for piece, at in zip(pieces, fill_windows([len(x[3]) for x in pieces], window).tolist(), strict=True):
        out.setdefault(at, []).append(piece)
    return list(out.values())


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2, window: int = 4096) -> DataFrame:
    """Pack the token ids of ``docs`` (doc_id, text) into sequences of at most ``window`` ids.

    Whole windows are cut from long documents. What remains of all documents of a
    partition is dealt into near-equal windows. Returns one row per piece: doc_id,
    start (ids of the document before the piece), doc_tokens, sequence_id, offset in
    the sequence and ids (little-endian unsigned 32-bit). A null text is empty and
    holds just ``end_id``; repeated rows are packed each; an empty table gives no row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, end_id, ignores_case_and_space=True)
        target = RUN_WINDOWS * (window - SPARE)
        sequence, waiting, held = TaskContext.get().partitionId() << 40, [], 0

        def rows(sequences: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal sequence
            columns: list[list] = [[] for _ in PACKED.names]
            for pieces in sequences:
                offset = 0
                for doc, total, start, ids in pieces:
                    for column, value in zip(columns, (doc, start, total, sequence, offset, ids.tobytes()), strict=True):
                        column.append(value)
                    offset += len(ids)
                sequence += 1
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PACKED.types, strict=True)],
                                              schema=PACKED)

        for block in blocks(batches):
            ids, bounds = encoder(block.column("text"))
            whole = []
            for doc, a, b in zip(block.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                rest = a + (b - a) // window * window
                whole += [[(doc, b - a, at - a, ids[at:at + window])] for at in range(a, rest, window)]
                if rest < b:
                    waiting.append((doc, b - a, rest - a, ids[rest:b]))
                    held += b - rest
                if held >= target:
                    doc, total, start, last = waiting.pop()
                    keep = len(last) - (held - target)
                    whole += _run([*waiting, (doc, total, start, last[:keep])], window)
                    held -= target
                    waiting = [(doc, total, start + keep, last[keep:])] if held else []
            if whole:
                yield rows(whole)
            waiting = [(*x[:3], x[3].copy()) for x in waiting]  # else they keep the whole block in memory
        if waiting:
            yield rows(_run(waiting, window))

    return (docs.selectExpr("cast(doc_id as long) doc_id", "text")
            .mapInArrow(run, "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"))
