"""Alignment of two tokenizers' ids over the same texts.

Both tokenizers cut the same bytes. Where both end a token at the same byte, a
group of corresponding tokens ends. Groups come from merging the two sorted lists
of token ends along a merge path: binary searches on its diagonals cut the merge
into pieces of equal work, all pieces merge side by side, each emits its overlaps
of tokens, and groups that cross pieces are stitched by the ends counted before.

How often two ids correspond is counted over the whole corpus. Texts are handled in
blocks; only a block's distinct id pairs are shuffled, so a pair that nearly every
document holds is one row per block.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.text_blocks import blocks, ranges
from tallyfold.llm.token_ids import BYTE_NAMES, text_encoder
from tallyfold.session import scratch_folder

BLOCK_BYTES = 2 << 20
#: Steps of each piece of a merge.
PIECE_STEPS = 256
#: A sentence-piece model starts a piece here if no piece has a space after another character.
BEFORE_WORDS = re.compile("(?<=[^ ]) ")
#: Words whose ids a Python worker keeps for its next texts.
KEPT = 150_000
#: Linked id pairs that are expanded at a time.
AT_ONCE = 1 << 21

BLOCK = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("totals", pa.list_(pa.int64())),
                   ("hashes", pa.list_(pa.string())), ("ids_a", pa.list_(pa.int32())), ("ids_b", pa.list_(pa.int32())),
                   ("docs", pa.list_(pa.int32())), ("doc_pairs", pa.list_(pa.int32())),
                   ("pair_at", pa.list_(pa.int32())), ("links", pa.list_(pa.int64()))])
BLOCK_DDL = ("block long, doc_ids array<long>, totals array<long>, hashes array<string>, ids_a array<int>, ids_b array<int>, "
             "docs array<int>, doc_pairs array<int>, pair_at array<int>, links array<long>")
ALIGNED = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                     ("n_links", pa.int64()), ("n_best", pa.int64()), ("count_sum", pa.int64()),
                     ("groups_sha256", pa.string())])

#: Columns of a block that its documents' results need.
KEPT_OF_BLOCK = ("doc_ids", "totals", "hashes", "doc_pairs", "pair_at", "links")
#: Blocks of a file. Parquet buffers and reads many rows at a time, and a block's row is large.
FILE_BLOCKS = 4
#: Place of a block's own row before the counts of its pairs.
BLOCK_ROW = -1


class PieceEncoder:
    """Ids of a sentence-piece model. Each word is encoded once, unless the model's pieces reach over spaces."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.pieces = list(map(self.model.id_to_piece, range(self.model.get_piece_size())))
        self.by_word = not any(re.search("[^\u2581]\u2581", piece) for piece in self.pieces)
        # After a space that ends a text comes no word, only the space's own piece.
        self.kept = {"": array("i", [self.model.piece_to_id("\u2581")])}

    def token_bytes(self) -> list[bytes]:
        return [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("\u2581", " ").encode()
                for i, piece in enumerate(self.pieces)]

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; none of them is empty."""
        texts = [BEFORE_WORDS.split(text) if self.by_word else [text] for text in texts]
        new = list({word for words in texts for word in words if word not in self.kept})
        found = dict(zip(new, (array("i", ids) for ids in self.model.encode(new)), strict=True))
        if self.by_word and len(self.kept) + len(found) <= KEPT:
            self.kept |= found
        return [np.frombuffer(b"".join([self.kept.get(x) or found[x] for x in words]), np.int32) for words in texts]


class TokenizerPair(NamedTuple):
    """Two tokenizers: the bytes of each one's ids, and all ids in decimal with the sign that follows them.

    ``listed`` has the ids of A before ``,`` and ``|``, then those of B before ``,``, ``;`` and nothing.
    """

    path_a: str
    encode_b: PieceEncoder
    bytes_a: pa.Array
    bytes_b: pa.Array
    listed: pa.Array


@lru_cache(maxsize=1)
def tokenizer_pair(path_a: str, path_b: str) -> TokenizerPair:
    """A byte-level tokenizer file and a sentence-piece model, kept by this Python worker for all its tasks."""
    byte_of = {chr(BYTE_NAMES.get(byte, byte)): byte for byte in range(256)}
    ids = text_encoder(path_a, 0).tokenizer.get_vocab()
    bytes_a = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        bytes_a[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    encode_b = PieceEncoder(path_b)
    bytes_b = encode_b.token_bytes()
    listed = [f"{i}{sign}".encode() for found, signs in ((bytes_a, (",", "|")), (bytes_b, (",", ";", "")))
              for sign in signs for i in range(len(found))]
    return TokenizerPair(path_a, encode_b, *(pa.array(x, pa.binary()) for x in (bytes_a, bytes_b, listed)))


def joined(strings: pa.Array, codes: np.ndarray) -> memoryview:
    """The coded strings, one after the other."""
    taken = strings.take(pa.array(codes))
    bounds = np.frombuffer(taken.buffers()[1], np.int32)
    return memoryview(taken.buffers()[2] or b"").cast("B")[bounds[taken.offset]:bounds[taken.offset + len(taken)]]


def merge_groups(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Group of each token, from two rising lists of token ends whose last ends are equal.

    Each step of the merge passes the lower of two ends, that of ``a`` first among
    equals. A step emits the overlap of the two tokens it is in, unless it passes an
    end of ``b`` right after the same end of ``a``: then it closes a group.
    """
    total = len(a) + len(b)
    if not total:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    diagonal = np.arange(0, total, steps)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        before = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - 1 - middle, 0, len(b) - 1)])
        low, high = np.where(before, middle + 1, low), np.where(open_ & ~before, middle, high)
    # Side by side, each piece now walks its own steps from its place on the path.
    i, j = low, diagonal - low
    a, b = np.append(a, np.iinfo(np.int64).max), np.append(b, np.iinfo(np.int64).max)
    in_a, in_b, closes = (np.empty((steps, len(diagonal)), kind) for kind in (np.int32, np.int32, bool))
    for step in range(steps):
        i, j = np.minimum(i, len(a) - 1), np.minimum(j, len(b) - 1)
        in_a[step], in_b[step] = i, j
        closes[step] = (i > 0) & (a[i - 1] == b[j])
        take = a[i] <= b[j]
        i, j = i + take, j + ~take
    # Groups closed within the piece so far, and those of all pieces before it.
    group = np.cumsum(closes, 0) - closes
    closed = closes.sum(0)
    group += np.cumsum(closed) - closed
    in_a, in_b, group, overlap = (x.T.ravel()[:total] for x in (in_a, in_b, group, ~closes))
    of_a, of_b = np.empty(len(a) - 1, np.int64), np.empty(len(b) - 1, np.int64)
    of_a[in_a[overlap]] = of_b[in_b[overlap]] = group[overlap]
    return of_a, of_b


def summed(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in rising order, and the sum of each one's amounts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[first], np.add.reduceat(amounts[order], first) if len(keys) else amounts


def linked_pairs(a: np.ndarray, of_a: np.ndarray, b: np.ndarray, of_b: np.ndarray, doc_of: np.ndarray,
                 sizes: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, id of a, id of b) as one number each, and the links between occurrences that each stands for."""
    one = np.ones(max(len(a), len(b)), np.int64)
    keys_a, times_a = summed(of_a * sizes[0] + a, one[:len(a)])
    keys_b, times_b = summed(of_b * sizes[1] + b, one[:len(b)])
    group = keys_a // sizes[0]
    start = np.searchsorted(keys_b, group * sizes[1])
    width = np.searchsorted(keys_b, (group + 1) * sizes[1]) - start
    ends, found, at = np.cumsum(width), [(np.zeros(0, np.int64),) * 2], 0
    while at < len(group):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + AT_ONCE, side="right")))
        left, right = np.repeat(np.arange(at, to), width[at:to]), ranges(start[at:to], width[at:to])
        pair = keys_a[left] % sizes[0] * sizes[1] + keys_b[right] % sizes[1]
        found.append(summed(doc_of[group[left]] * (sizes[0] * sizes[1]) + pair, times_a[left] * times_b[right]))
        at = to
    return summed(*map(np.concatenate, zip(*found, strict=True)))


def align_block(block: pa.RecordBatch, tokenizers: TokenizerPair) -> dict:
    """Row of a block of documents: their token groups, the distinct id pairs, and each document's links of them."""
    texts = block.column("text").fill_null("").cast(pa.large_string())
    empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    ids, bounds = text_encoder(tokenizers.path_a, 0)(pc.binary_join_element_wise(space, texts, empty))
    kept, all_a, all_b = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    filled = [(n, text) for n, text in enumerate(texts.to_pylist()) if text]
    for (n, text), own_b in zip(filled, tokenizers.encode_b([text for _, text in filled]), strict=True):
        own_a = ids[bounds[n]:bounds[n + 1] - 1]
        if joined(tokenizers.bytes_a, own_a) == joined(tokenizers.bytes_b, own_b) == b" " + text.encode():
            kept.append(n)
            all_a.append(own_a)
            all_b.append(own_b)
    rows, sizes = len(texts), (len(tokenizers.bytes_a), len(tokenizers.bytes_b))
    totals = np.zeros((rows, 4), np.int64)
    totals[kept, 0], totals[kept, 1] = list(map(len, all_a[1:])), list(map(len, all_b[1:]))
    a, b = np.concatenate(all_a), np.concatenate(all_b)
    of_a, of_b = merge_groups(*(np.cumsum(pc.binary_length(table).to_numpy()[x], dtype=np.int64)
                                for table, x in ((tokenizers.bytes_a, a), (tokenizers.bytes_b, b))))
    in_a, in_b = np.bincount(of_a), np.bincount(of_b)
    doc_of = np.zeros(len(in_a), np.int64)
    doc_of[of_a] = np.repeat(np.arange(rows), totals[:, 0])
    totals[:, 2] = np.bincount(doc_of, minlength=rows)

    # Each document's groups as text: the ids of A, then those of B, group by group.
    last_a, last_b = (np.append(x[1:] != x[:-1], True)[:len(x)].astype(np.int64) for x in (of_a, of_b))
    last_b[np.cumsum(totals[kept, 1]) - 1] = 2
    listed = np.empty(len(a) + len(b), np.int64)
    listed[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[of_a]] = a + last_a * sizes[0]
    listed[np.arange(len(b)) + np.cumsum(in_a)[of_b]] = b + last_b * sizes[1] + 2 * sizes[0]
    hashes, ends = [""] * rows, np.cumsum(totals[:, 0] + totals[:, 1])
    for n in kept:
        own = listed[ends[n] - totals[n, 0] - totals[n, 1]:ends[n]]
        hashes[n] = hashlib.sha256(joined(tokenizers.listed, own)).hexdigest()

    keys, links = linked_pairs(a, of_a, b, of_b, doc_of, sizes)
    doc, pair = np.divmod(keys, sizes[0] * sizes[1])
    totals[:, 3] = np.bincount(doc, links, minlength=rows)
    pairs, pair_at, docs = np.unique(pair, return_inverse=True, return_counts=True)
    return {"doc_ids": block.column("doc_id"), "totals": totals.ravel(), "hashes": hashes, "ids_a": pairs // sizes[1],
            "ids_b": pairs % sizes[1], "docs": docs, "doc_pairs": np.bincount(doc, minlength=rows), "pair_at": pair_at,
            "links": links}


def summed_links(block: dict[str, pa.Array], counts: np.ndarray, best: np.ndarray) -> pa.RecordBatch:
    """Result rows of a block's documents, from the count of each of its id pairs and whether it is the highest."""
    pair_at, links, doc_pairs = (block[k].to_numpy() for k in ("pair_at", "links", "doc_pairs"))
    starts = np.cumsum(doc_pairs) - doc_pairs
    sums = [np.add.reduceat(np.append(links * of[pair_at], 0), starts) * (doc_pairs > 0) for of in (best, counts)]
    totals = block["totals"].to_numpy().reshape(-1, 4).T
    return pa.RecordBatch.from_arrays([block["doc_ids"], *map(pa.array, totals), *map(pa.array, sums), block["hashes"]], schema=ALIGNED)


def with_counts(written: DataFrame) -> DataFrame:
    """Each block's own ``row`` at :data:`BLOCK_ROW`, and the corpus-wide count of each of its id pairs.

    A count's ``row`` has empty lists, not nulls: Arrow batches are measured after each
    row, which takes time in proportion to the nulls since the last list.
    """
    columns = (*KEPT_OF_BLOCK, "docs")
    seen = written.select("block", F.posexplode(F.arrays_zip("ids_a", "ids_b", "docs")).alias("at", "x")).select(
        "block", "at", F.col("x.ids_a").alias("a"), F.col("x.ids_b").alias("b"), F.col("x.docs").alias("docs"))
    pairs = seen.groupBy("a", "b").agg(F.sum("docs").alias("n"))
    # An id of A has at most as many rows here as B has ids.
    pairs = pairs.select("a", "b", "n", (F.col("n") == F.max("n").over(Window.partitionBy("a"))).cast("long").alias("best"))
    no_row = F.struct(*[F.array().cast(written.schema[k].dataType).alias(k) for k in columns])
    counted = seen.join(pairs, ["a", "b"]).select("block", "at", "n", "best", no_row.alias("row"))
    zero = F.lit(0).cast("long")
    rows = written.select("block", F.lit(BLOCK_ROW).alias("at"), zero.alias("n"), zero.alias("best"), F.struct(*columns).alias("row"))
    return rows.unionByName(counted)


def align(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align the ids of a byte-level tokenizer file (A) and a sentence-piece model (B) over whole texts.

    ``docs`` has doc_id and text. A reads each text after a space, which B adds itself.
    Token bytes at which both end a token cut the text into groups; all pairs of an
    occurrence in A and one in B that share a group are linked. An id pair counts the
    documents that hold it linked. Returns for each row of ``docs``:

    * ``n_a``, ``n_b``, ``n_groups`` and ``n_links``,
    * ``n_best``: links whose pair has the highest count of all pairs of its id of A,
    * ``count_sum``: the sum of all links' counts,
    * ``groups_sha256``: SHA-256 of the groups' ids, written ``a1,a2|b1;a3|b2,b3``.

    Texts that are null or empty, or that a tokenizer doesn't give back byte by byte,
    have no tokens: all numbers are 0 and the digest is empty. Repeated rows count as
    documents of their own; other columns are ignored.
    """
    spark = docs.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, part = tokenizer_pair(byte_level, pieces), TaskContext.get().partitionId()
        for n, block in enumerate(blocks(batches, limit=BLOCK_BYTES)):
            row = {"block": part << 32 | n, **align_block(block, tokenizers)}
            yield pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in BLOCK], schema=BLOCK)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts, best = None, None, None
        for batch in batches:
            at, n, is_best = (batch.column(k).to_numpy() for k in ("at", "n", "best"))
            heads = np.flatnonzero(at == BLOCK_ROW).tolist()
            for start, stop in zip([-1, *heads], [*heads, len(at)], strict=True):
                if start >= 0:
                    if held:
                        yield summed_links(held, counts, best)
                    row = batch.column("row")[start]
                    held = {k: row[k].values for k in KEPT_OF_BLOCK}
                    counts, best = (np.zeros(len(row["docs"]), np.int64) for _ in range(2))
                own = slice(start + 1, stop)
                if own.start < stop:
                    counts[at[own]], best[at[own]] = n[own], is_best[own]
        if held:
            yield summed_links(held, counts, best)

    path = scratch_folder(spark, "token-alignment")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, BLOCK_DDL).write.option("maxRecordsPerFile", FILE_BLOCKS).parquet(path)
    found = with_counts(spark.read.schema(BLOCK_DDL).parquet(path))
    # Each block's row comes first, then the counts of its pairs, so that no task holds more than a few blocks.
    return found.repartition("block").sortWithinPartitions("block", "at").drop("block").mapInArrow(
        count, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
