"""Alignment of two tokenizers, compared with a plain merge of their token ends."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyfold.llm import token_alignment

BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# Invented odd texts: null, empty, blank, special tokens, other white space, repeated rows, long words, a U+2581 that isn't a space.
ODD = [None, "", " ", " \n\t ", "word", "<|endoftext|></s> it's   fine\r\n", "Été　你好，世界 \U0001f600\U0001f468‍\U0001f469!", "x" * 3000,
       "a b", "a b", "12345 67.8", "a▁b", "\x00\x7f", "שלום עולם"]


def plain_alignment(texts):
    byte_level, pieces = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    byte_level.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in visible} | {chr(256 + n): x for n, x in enumerate(sorted({*range(256)} - {*visible}))}
    found, counts = [], Counter()
    for text in texts:
        ids = byte_level.encode(f" {text}", add_special_tokens=False).ids if text else []
        left = [(i, bytes(byte_of[c] for c in byte_level.id_to_token(i))) for i in ids]
        right = [(i, bytes([int(x[3:5], 16)]) if pieces.is_byte(i) else x.replace("▁", " ").encode())
                 for i in (pieces.encode(text) if text else []) for x in [pieces.id_to_piece(i)]]
        groups = []
        if text and b"".join(x for _, x in left) == b"".join(x for _, x in right) == f" {text}".encode():
            ends = [dict(zip(np.cumsum([len(x) for _, x in side]).tolist(), range(1, len(side) + 1), strict=True)) for side in (left, right)]
            starts = 0, 0
            for end in sorted(ends[0].keys() & ends[1].keys()):
                groups.append(tuple([i for i, _ in side[a:e[end]]] for side, a, e in zip((left, right), starts, ends, strict=True)))
                starts = ends[0][end], ends[1][end]
        links = Counter((a, b) for x, y in groups for a in x for b in y)
        counts.update(links.keys())
        found.append((groups, links))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for groups, links in found:
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), links.total(),
               sum(n for pair, n in links.items() if counts[pair] == best[pair[0]]), sum(n * counts[pair] for pair, n in links.items()),
               hashlib.sha256(text.encode()).hexdigest() if groups else "")


def test_alignment_equals_plain_merge(spark):
    rng = random.Random(11)
    texts = ODD + ["".join(rng.choice(["the", " ", "é", "你", "\n", "ing", "0", " of", "--", "Q"]) for _ in range(rng.randint(1, 300))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    rows = sorted(token_alignment.align(docs, BYTE_LEVEL, PIECES).collect())
    assert [tuple(r) for r in rows] == [(i, *x) for i, x in enumerate(plain_alignment(texts))]


def test_alignment_of_an_empty_table(spark):
    assert token_alignment.align(spark.createDataFrame([], "doc_id long, text string"), BYTE_LEVEL, PIECES).count() == 0


@pytest.mark.parametrize("steps", [1, 3, 64])
def test_merge_groups_do_not_depend_on_pieces(steps):
    rng = np.random.default_rng(steps)
    for _ in range(50):
        ends = [np.append(np.sort(rng.choice(60, rng.integers(0, 40), replace=False)), 60) for _ in "ab"]
        common = np.intersect1d(*ends)
        assert all((found == np.searchsorted(common, own)).all() for found, own in zip(token_alignment.merge_groups(*ends, steps), ends, strict=True))


def test_links_of_large_groups_are_counted_in_parts(monkeypatch):
    monkeypatch.setattr(token_alignment, "AT_ONCE", 7)
    a, b = np.array([1, 2, 1, 3, 1]), np.array([4, 4, 5, 6, 4])
    of = np.array([0, 0, 0, 0, 1])
    keys, links = token_alignment.linked_pairs(a, of, b, of, np.array([0, 1]), (10, 10))
    expected = Counter((int(g), int(x), int(y)) for x, g in zip(a, of) for y, h in zip(b, of) if g == h)
    assert {(k // 100, k // 10 % 10, k % 10): n for k, n in zip(keys.tolist(), links.tolist())} == expected


def test_files_hold_few_blocks(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 30)
    monkeypatch.setattr(token_alignment, "scratch_folder", lambda *_: scratch + "/blocks")
    docs = spark.range(60).selectExpr("id doc_id", "concat('some words and number ', id) text").coalesce(1)
    assert token_alignment.align(docs, BYTE_LEVEL, PIECES).count() == 60
    rows = spark.read.parquet(scratch + "/blocks").groupBy(F.input_file_name()).count().collect()
    assert len(rows) > 1 and all(row["count"] <= token_alignment.FILE_BLOCKS for row in rows)


def test_counts_have_empty_lists_instead_of_nulls(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_alignment, "scratch_folder", lambda *_: scratch + "/blocks")
    docs = spark.range(20).selectExpr("id doc_id", "concat('some words and number ', id) text")
    assert token_alignment.align(docs, BYTE_LEVEL, PIECES).count() == 20
    found = token_alignment.with_counts(spark.read.schema(token_alignment.BLOCK_DDL).parquet(scratch + "/blocks"))
    counts = found.where(F.col("at") != token_alignment.BLOCK_ROW)
    assert counts.count() > 0
    assert counts.where(" or ".join(f"row.{name} is null" for name in token_alignment.KEPT_OF_BLOCK)).count() == 0
