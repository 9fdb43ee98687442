"""Benchmark items in training documents, found by rare shared word pairs and local alignment.

A copy may have changed, missing and added words. Its similarity is the score of the
best local alignment (Smith-Waterman) as a share of a full match. Such a copy keeps a
least number of the item's pairs of neighbouring words, near each other on the
alignment's diagonals, as each edit costs a point and breaks one run of words. So half of
the pairs that must remain can be left out beforehand, the most frequent ones, and where
the other half isn't found together there is nothing to align. No copy is lost this way,
however often its phrases occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.text_blocks import WordBlock, blocks, ranges, split_words

#: Items looked for in one scan of the documents. More items take more scans, so what tasks hold is bounded.
SCAN_ITEMS = 20_000
#: Pairs of a shared n-gram and an item that are held at once, unless one document has more.
HELD_SEEDS = 1 << 20
#: Items of fewer words must occur word for word: parts of them stand in any text.
SHORT_ITEM = 6
MATCH, CHANGE, GAP = 2, -1, -1


def grams(found: WordBlock, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the n-gram that starts at each place, and the places, in a block of texts."""
    names = np.array(found.words.to_pylist(), object)
    hashed = pd.util.hash_array(names, categorize=False) if len(names) else np.zeros(0, np.uint64)
    number = np.maximum(np.diff(found.bounds) - words + 1, 0)
    places = ranges(found.bounds[:-1], number)
    code, word = np.zeros(len(places), np.uint64), hashed[found.codes]
    for step in range(words):
        code = (code ^ word[places + step]) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(32)
    return code, places


def align(items: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Best local alignment score of each row of word codes with its window; negative codes match nothing."""
    columns = np.arange(windows.shape[1] + 1, dtype=np.int32) * -GAP
    above = np.zeros((len(items), windows.shape[1] + 1), np.int32)
    best = np.zeros(len(items), np.int32)
    for word in items.T:
        now = np.maximum(above + GAP, 0)
        same = (windows == word[:, None]) & (word >= 0)[:, None]
        np.maximum(now[:, 1:], above[:, :-1] + np.where(same, MATCH, CHANGE), out=now[:, 1:])
        above = np.maximum.accumulate(now + columns, axis=1) - columns
        np.maximum(best, above.max(1), out=best)
    return best


def seeds_needed(sizes: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For items of some sizes: word pairs that each copy keeps, how many are looked for, and the copy's widest drift.

    With m equal words and e edits, a copy scores 2m - e >= 2 * similarity * size. Its at
    most e + 1 runs keep m - e - 1 pairs, and e words can be missing or added.
    """
    short = sizes < SHORT_ITEM
    kept = np.where(short, sizes - 1, np.maximum(np.ceil((2 * similarity - 1) * sizes - 1 - 1e-9), 1)).astype(np.int64)
    drift = np.where(short, 0, np.floor((2 - 2 * similarity) * sizes + 1e-9)).astype(np.int64)
    return kept, np.where(short, kept, -(-kept // 2)), drift


def find_items(docs: DataFrame, items: DataFrame, similarity: float = 0.6) -> DataFrame:
    """Copies of ``items`` (item_id, text) in ``docs`` (doc_id, text).

    Returns one row per document, item and place: doc_id, item_id, similarity (the
    alignment's score as a share of a full match) and first_word (where the item would
    begin in the document, counted in words from 0). Items of less than
    :data:`SHORT_ITEM` words are found word for word only, those of a single word not at
    all. Null texts and empty tables give no row. ``similarity`` must be above 0.5.
    """
    if similarity <= 0.5:
        raise ValueError("similarity must be above 0.5")
    spark = docs.sparkSession
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    items = items.where("text is not null").selectExpr("cast(item_id as long) item_id", "text")
    scans = -(-items.count() // SCAN_ITEMS)
    found = [spark.createDataFrame([], "doc_id long, item_id long, similarity double, first_word long")]
    for scan in range(scans):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(scans)) == scan).orderBy("item_id", "text").toArrow()
        if len(rows):
            found.append(_scan(docs, rows, similarity))
    whole = found[0] if len(found) == 1 else found[1]
    for more in found[2:]:
        whole = whole.union(more)
    return whole


def _scan(docs: DataFrame, rows: pa.Table, similarity: float) -> DataFrame:
    context = docs.sparkSession.sparkContext
    texts = split_words(rows.column("text").combine_chunks())
    codes, places = grams(texts, 2)
    item = np.searchsorted(texts.bounds, places, side="right") - 1
    # Leave out each item's most frequent pairs, as many as its copies can do without.
    _, which, times = np.unique(codes, return_inverse=True, return_counts=True)
    kept, wanted, _ = seeds_needed(np.diff(texts.bounds), similarity)
    order = np.lexsort((places, -times[which], item))
    rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
    order = order[rank >= (kept - wanted)[item[order]]]
    order = order[np.argsort(codes[order], kind="stable")]
    shared = context.broadcast({
        "seeds": codes[order], "item": item[order], "offset": (places - texts.bounds[item])[order],
        "words": texts.words, "codes": texts.codes, "bounds": texts.bounds, "ids": rows.column("item_id").to_numpy()})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = shared.value
        for block in blocks(batches):
            found = split_words(block.column("text"))
            here, at = grams(found, 2)
            low, high = (np.searchsorted(s["seeds"], here, side=side) for side in ("left", "right"))
            hits = np.flatnonzero(high > low)
            if not len(hits):
                continue
            low, number, at = low[hits], (high - low)[hits], at[hits]
            code = np.asarray(pa.compute.index_in(found.words, value_set=s["words"]).fill_null(-2)).astype(np.int32)
            of_hit = np.searchsorted(found.bounds, at, side="right") - 1
            # Whole documents go together, as their places must be told apart.
            opens = np.flatnonzero(np.append(True, np.diff(of_hit) != 0))
            part = np.add.reduceat(number, opens).cumsum() // HELD_SEEDS
            cuts = opens[np.flatnonzero(np.append(True, np.diff(part) != 0))]
            for start, stop in zip(cuts, np.append(cuts[1:], len(hits)), strict=True):
                some = slice(start, stop)
                seed = ranges(low[some], number[some])
                begin = np.repeat(at[some], number[some]) - s["offset"][seed]
                doc, of, begin, scores = _places(
                    s, found, code, np.repeat(of_hit[some], number[some]), s["item"][seed], begin, similarity)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").take(pa.array(doc)), pa.array(s["ids"][of]), pa.array(scores),
                     pa.array(np.maximum(begin - found.bounds[doc], 0))], ["doc_id", "item_id", "similarity", "first_word"])

    return docs.mapInArrow(search, "doc_id long, item_id long, similarity double, first_word long")


def _places(items: dict, found: WordBlock, code: np.ndarray, doc: np.ndarray, of: np.ndarray, begin: np.ndarray,
            similarity: float) -> tuple[np.ndarray, ...]:
    """Document, item, first word and similarity of the copies that seeds lead to.

    ``begin`` is each seed's diagonal: where the item would begin in the document. Only
    diagonals that start a stretch with enough seeds, no wider than a copy's drift, are
    followed. A run of near ones is one place; it is aligned in windows that together
    cover all its diagonals, and the best one counts.
    """
    sizes = np.diff(items["bounds"])
    _, wanted, drift = seeds_needed(sizes, similarity)
    order = np.lexsort((begin, of, doc))
    doc, of, begin = doc[order], of[order], begin[order]
    last = np.arange(len(of)) + wanted[of] - 1
    end = np.minimum(last, len(of) - 1)
    follow = np.flatnonzero((last == end) & (doc[end] == doc) & (of[end] == of) & (begin[end] - begin <= drift[of]))
    doc, of, begin = doc[follow], of[follow], begin[follow]

    apart = np.append(True, (np.diff(doc) != 0) | (np.diff(of) != 0) | (np.diff(begin) > drift[of[1:]]))[:len(of)]
    run = np.cumsum(apart) - 1
    step = (begin - begin[apart][run]) // (drift[of] + 1)
    first = np.flatnonzero(apart | np.append(True, np.diff(step) != 0)[:len(of)])
    # The diagonal with most seeds tells where a window's copy begins.
    window = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(of))))
    opens = np.flatnonzero(np.append(True, (np.diff(window) != 0) | (np.diff(begin) != 0))[:len(of)])
    seeds = np.diff(np.append(opens, len(of)))
    opens = opens[np.lexsort((-seeds, window[opens]))]
    begins = begin[opens[np.append(True, np.diff(window[opens]) != 0)[:len(opens)]]]

    doc, of, begin, run = doc[first], of[first], begin[first], run[first]
    scores, sizes = np.zeros(len(doc)), sizes[of]
    least = np.where(sizes < SHORT_ITEM, 1, similarity)
    for size in np.unique(sizes):  # items of one length are aligned together
        same = np.flatnonzero(sizes == size)
        wide = int(drift[of[same[0]]])
        for part in np.array_split(same, -(-len(same) * int(size + 3 * wide) // 200_000)):
            wanted = items["codes"][items["bounds"][of[part], None] + np.arange(size)]
            place = begin[part, None] + np.arange(-wide, size + 2 * wide)
            inside = (place >= found.bounds[doc[part], None]) & (place < found.bounds[doc[part] + 1, None])
            words = np.where(inside, code[found.codes[np.clip(place, 0, len(found.codes) - 1)]], -2)
            # No alignment matches more words than the window holds.
            held = sum((words == word[:, None]).any(1).astype(np.int64) for word in wanted.T)
            able = held / size >= similarity
            scores[part[able]] = align(wanted[able], words[able]) / (MATCH * size)
    best = np.lexsort((begins, -scores, run))
    best = best[np.append(True, np.diff(run[best]) != 0)[:len(best)]]
    best = best[scores[best] >= least[best] - 1e-9]
    return doc[best], of[best], begins[best], scores[best]
