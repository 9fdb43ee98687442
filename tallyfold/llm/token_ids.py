"""Token ids of documents, and a compact file format for them.

Texts are cut where no token can cross, so each distinct piece of a block is
tokenized once; the ids equal those of the whole text.

The file format is a Parquet table with one row per block of documents in
ascending ``doc_id`` order. Each block replaces ids by their rank in the block's
own frequency order and stores ranks in one to four bytes. The byte counts stand
apart, four to a control byte, so reading needs a table lookup and no branching:

=========== =====================================================================
part, first output partition, and the tokens that stand before the block in it
doc_ids     the block's documents; ``counts`` has their numbers of ids
ranked      the ids by falling frequency, little-endian unsigned 32-bit
control     two bits per id, its byte count less one, lowest bits first
data        the ranks' low bytes, little-endian
=========== =====================================================================
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.llm.text_blocks import blocks, ranges, split_before_spaces, split_words

FILE_SCHEMA = ("part int, first long, tokens long, doc_ids array<long>, counts array<int>, "
               "ranked binary, control binary, data binary")
#: Byte counts of the four ids that each control byte describes.
LENGTHS = np.stack([(np.arange(256) >> shift & 3) + 1 for shift in (0, 2, 4, 6)], 1).astype(np.uint8)
BYTE = np.arange(4, dtype=np.uint8)

#: Byte-level tokenizers name bytes by characters: printable Latin-1 by itself, the rest from U+0100 in order.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_NAMES = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in PRINTABLE)}
#: Lower-case Latin letters, maybe after a space: always a single word to a byte-level tokenizer.
ONE_WORD = re.compile(" ?[a-zà-öø-ÿ]+")
#: Other pieces that are tokenized at a time, since the tokenizer's results take much memory.
AT_ONCE = 20_000
#: Repeated pieces whose ids a Python worker keeps for its next texts.
KEPT = 150_000


class TextEncoder:
    """Encodes text columns with a byte-level BPE tokenizer file, ending each document with ``end_id``.

    Single words go straight to the tokenizer's model, which gives the same ids in a
    fraction of the time; all other pieces take the tokenizer's whole path.

    ``ignores_case_and_space`` is for tokenizers that lower-case texts and drop white
    space: words are then encoded without either, so fewer of them are distinct.
    Strings of special tokens within a text are ordinary text.
    """

    def __init__(self, path: str, end_id: int, ignores_case_and_space: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.end_id = end_id
        self.kept: dict[str, array] = {}
        self.split = split_words if ignores_case_and_space else split_before_spaces

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column's texts, and each text's bounds in them."""
        block = self.split(column)
        pieces = block.words.cast(pa.string()).to_pylist()
        found = [self.kept.get(piece) for piece in pieces]
        tokenize, other = self.tokenizer.model.tokenize, []
        new = [at for at, ids in enumerate(found) if ids is None]
        for at in new:
            piece = pieces[at]
            if ONE_WORD.fullmatch(piece):
                found[at] = array("I", [x.id for x in tokenize(piece.encode().decode("latin-1").translate(BYTE_NAMES))])
            else:
                other.append(at)
        for start in range(0, len(other), AT_ONCE):
            part = other[start:start + AT_ONCE]
            for at, x in zip(part, self.tokenizer.encode_batch_fast([pieces[i] for i in part], add_special_tokens=False), strict=True):
                found[at] = array("I", x.ids)
        times = np.bincount(block.codes, minlength=len(pieces))
        for at in new:
            if len(self.kept) >= KEPT:
                break
            if times[at] > 1:
                self.kept[pieces[at]] = found[at]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.frombuffer(b"".join(found), np.uint32)
        ids = ids[ranges((np.cumsum(sizes) - sizes)[block.codes], sizes[block.codes])]
        lengths = sizes[block.codes]
        bounds = np.append(0, np.cumsum(lengths))[block.bounds]
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))


@lru_cache(maxsize=2)
def text_encoder(path: str, end_id: int, ignores_case_and_space: bool = False) -> TextEncoder:
    """The encoder of this Python worker, which serves all its tasks."""
    return TextEncoder(path, end_id, ignores_case_and_space)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    extra = ((ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF))
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[BYTE <= extra[:, None]]
    four = np.append(extra, np.zeros(-len(extra) % 4, np.uint8)).reshape(-1, 4)
    control = four[:, 0] | four[:, 1] << 2 | four[:, 2] << 4 | four[:, 3] << 6
    return control.astype(np.uint8).tobytes(), data.tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that :func:`encode_ranks` wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    out = np.zeros((count, 4), np.uint8)
    out[BYTE < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the token ids of ``docs`` (doc_id, text) to ``path`` in ascending doc_id order.

    A null text is empty and holds just ``end_id``; null ids come first, and
    repeated rows are all kept. An empty table gives an empty set of files.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = text_encoder(tokenizer, end_id), 0
        part = TaskContext.get().partitionId()
        for block in blocks(batches):
            ids, bounds = encoder(block.column("text"))
            seen = np.bincount(ids)
            ranked = np.argsort(-seen, kind="stable")[:np.count_nonzero(seen)].astype("<u4")
            rank = np.zeros(len(seen), np.uint32)
            rank[ranked] = np.arange(len(ranked))
            control, data = encode_ranks(rank[ids])
            row = {"part": part, "first": before, "tokens": len(ids),
                   "doc_ids": block.column("doc_id").to_pylist(), "counts": np.diff(bounds),
                   "ranked": ranked.tobytes(), "control": control, "data": data}
            before += len(ids)
            yield pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("first", pa.int64()), ("tokens", pa.int64()),
                ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())),
                ("ranked", pa.binary()), ("control", pa.binary()), ("data", pa.binary())]))

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, FILE_SCHEMA)
     .write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: doc_id, start (tokens of all documents before it) and ids.

    ``ids`` holds little-endian unsigned 32-bit numbers, the end id included.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x = {k: batch.column(k)[row] for k in batch.schema.names}
                counts = x["counts"].values.to_numpy().astype(np.int64)
                ranked = np.frombuffer(x["ranked"].as_buffer(), "<u4")
                ids = ranked[decode_ranks(x["control"].as_buffer(), x["data"].as_buffer(), counts.sum())]
                ends = np.cumsum(counts)
                bounds = pa.py_buffer(np.append(0, ends * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [x["doc_ids"].values, pa.array(ends - counts + x["before"].as_py()),
                     pa.Array.from_buffers(pa.binary(), len(counts), [None, bounds, pa.py_buffer(ids)])],
                    ["doc_id", "start", "ids"])

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per output partition, so its size is bounded by their number.
    parts = (files.groupBy("part").agg(F.sum("tokens").alias("tokens"))
             .select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("earlier")))
    return (files.join(F.broadcast(parts), "part")
            .select((F.col("earlier") + F.col("first")).alias("before"),
                    "doc_ids", "counts", "ranked", "control", "data")
            .mapInArrow(decode, "doc_id long, start long, ids binary"))
