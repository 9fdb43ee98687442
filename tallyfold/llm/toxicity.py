"""Toxicity scores from subword embeddings.

A word's vector is the mean of the vectors of its character n-grams, a text's
vector the mean over its distinct words, and a linear softmax over the text's
vector gives the probability of each class. Vectors and softmax are trained
jointly, so a misspelling that was never seen still shares most of its n-grams
with the words it imitates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.text_blocks import WordBlock, blocks, ranges, split_words

#: Labelled texts per class that training uses, on average.
SAMPLE_TEXTS = 1500
GRAMS = (3, 4, 5)
BUCKETS = 1 << 16
WIDTH = 2
STEPS = 200
RATE = 0.03
#: Text vectors are multiplied by this in training, since few words of a toxic text are toxic.
SCALE = 300.0
#: Slopes much smaller than this hardly move a value, so chance words stay near zero.
FLOOR = 1e-4
THRESHOLD = 0.3
#: Shares of all clean and all toxic texts in training, so that evidence is even at the threshold.
CLASS_WEIGHTS = np.array([1 - THRESHOLD, THRESHOLD])


def word_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of each word in angle brackets, and the words' bounds in them."""
    _, offsets, data = words.buffers()
    at = np.frombuffer(offsets, np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    at = at - at[0]
    marked = np.insert(data, np.repeat(at, 2)[1:-1], np.tile([60, 62], len(words)).astype(np.uint8)).astype(np.uint64)
    at = at + 2 * np.arange(len(at))
    lengths = np.diff(at)
    grams = np.stack([np.maximum(lengths - n + 1, 0) for n in GRAMS], 1)
    bounds = np.append(0, np.cumsum(grams.sum(1)))
    out = np.empty(bounds[-1], np.int64)
    place = bounds[:-1].copy()
    for column, n in enumerate(GRAMS):
        code = np.full(max(len(marked) - n + 1, 0), n, np.uint64)
        for step in range(n):
            code = (code ^ marked[step:step + len(code)]) * np.uint64(0x100000001B3)
        code = ((code ^ code >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(BUCKETS)
        out[ranges(place, grams[:, column])] = code[ranges(at[:-1], grams[:, column])]
        place += grams[:, column]
    return out, bounds


def distinct_words(found: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Text and word code of each distinct word of each text."""
    texts = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
    return np.divmod(np.unique(texts * max(len(found.words), 1) + found.codes), max(len(found.words), 1))


def _sums(values: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(of, column, n) for column in values.T], 1)


@dataclass
class ToxicityModel:
    """Weight of each n-gram bucket and the bias; a text's log odds are their mean over words, plus the bias."""

    weights: np.ndarray
    bias: float


def train(found: WordBlock, toxic: np.ndarray, steps: int = STEPS) -> ToxicityModel:
    """Full-batch training of n-gram vectors and softmax with Adam.

    Words of very few texts can't tell the classes apart and are left out of training.
    """
    texts, words = distinct_words(found)
    n = len(toxic)
    per_text = np.maximum(np.bincount(texts, minlength=n), 1)[:, None] / SCALE
    often = np.bincount(words, minlength=len(found.words)) >= max(2, n // 400)
    kept, code = often[words], np.cumsum(often) - 1
    texts, words = texts[kept], code[words[kept]]
    vocabulary = found.words.filter(pa.array(often))
    grams, bounds = word_grams(vocabulary)
    owner = np.repeat(np.arange(len(vocabulary)), np.diff(bounds))
    per_word = np.maximum(np.diff(bounds), 1)[:, None]
    target = np.eye(2)[toxic]
    weight = (target * CLASS_WEIGHTS / np.maximum(target.sum(0), 1)).sum(1, keepdims=True)
    random = np.random.default_rng(7)
    values = random.normal(0, 0.01, (BUCKETS, WIDTH)), random.normal(0, 1, (WIDTH, 2)), np.zeros(2)
    means, squares = ([np.zeros_like(x) for x in values] for _ in range(2))
    for step in range(steps):
        vectors, softmax, bias = values
        word = _sums(vectors[grams], owner, len(vocabulary)) / per_word
        text = _sums(word[words], texts, n) / per_text
        logits = text @ softmax + bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        error = (odds / odds.sum(1, keepdims=True) - target) * weight
        to_text = error @ softmax.T / per_text
        to_word = _sums(to_text[texts], words, len(vocabulary)) / per_word
        slopes = _sums(to_word[owner], grams, BUCKETS), text.T @ error, error.sum(0)
        for value, slope, mean, square in zip(values, slopes, means, squares, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            value -= (RATE * (1 - step / steps) * mean / (1 - 0.9 ** (step + 1))
                      / (np.sqrt(square / (1 - 0.99 ** (step + 1))) + FLOOR))
    vectors, softmax, bias = values
    return ToxicityModel(SCALE * (vectors @ (softmax[:, 1] - softmax[:, 0])), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) marked 0 or 1 in ``labels`` (doc_id, toxic).

    Draws about ``sample_texts`` texts of each class by a hash of their id; null labels
    are left out and null texts are empty. With fewer than two classes every text
    gets the score 0 or, if all are toxic, 1.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
    sizes = {row[0]: row[1] for row in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(BUCKETS), 50.0 if 1 in sizes else -50.0)
    share = F.when(F.col("toxic") == 1, sample_texts / sizes[1]).otherwise(sample_texts / sizes[0])
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # The sample's size bounds both the broadcast and what reaches the driver.
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").orderBy("doc_id").toArrow().combine_chunks()
    if not len(rows):
        return ToxicityModel(np.zeros(BUCKETS), -50.0)
    return train(split_words(rows.column("text").combine_chunks()), rows.column("toxic").to_numpy())


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Probability that each text of ``docs`` (doc_id, text) is toxic: doc_id and score.

    Null and empty texts get the score of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = ToxicityModel(**shared.value)
        for block in blocks(batches):
            found = split_words(block.column("text"))
            grams, bounds = word_grams(found.words)
            owner = np.repeat(np.arange(len(found.words)), np.diff(bounds))
            word = np.bincount(owner, m.weights[grams], len(found.words)) / np.maximum(np.diff(bounds), 1)
            texts, words = distinct_words(found)
            n = len(block)
            odds = np.bincount(texts, word[words], n) / np.maximum(np.bincount(texts, minlength=n), 1) + m.bias
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(odds, -700, 700))))], ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, score double")
