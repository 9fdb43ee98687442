"""Language identification by cross-parsing.

Each language has a reference string of words from labelled texts and a suffix
automaton that accepts every substring of it. A text is parsed into the longest
phrases that occur in the reference; a phrase costs about the logarithm of the
reference's length, so the language that needs the fewest phrases describes the
text best (Ziv and Merhav). Phrases don't cross white space, so each distinct
word of a block is parsed once, all words side by side.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.text_blocks import blocks, ranges, split_words

#: Labelled texts per language that the references are drawn from, on average.
SAMPLE_TEXTS = 300
#: Bytes of each reference string.
REFERENCE_BYTES = 12_000
#: Longer words are parsed in parts of this many bytes.
PART_BYTES = 64
#: Bytes of text that a task handles at a time; splitting them into words takes many times as much memory.
BLOCK_BYTES = 4 << 20
UNDETERMINED = "und"


def suffix_automaton(text: bytes) -> np.ndarray:
    """Transitions [state, byte] of the automaton of all substrings; state 1 is the start, 0 means none."""
    links, lengths, steps = [0, 0], [0, 0], [{}, {}]
    last = 1
    for byte in text:
        new, at = len(steps), last
        links.append(1)
        lengths.append(lengths[last] + 1)
        steps.append({})
        while at and byte not in steps[at]:
            steps[at][byte] = new
            at = links[at]
        if at:
            to = steps[at][byte]
            if lengths[to] > lengths[at] + 1:
                twin = len(steps)
                links.append(links[to])
                lengths.append(lengths[at] + 1)
                steps.append(dict(steps[to]))
                while at and steps[at].get(byte) == to:
                    steps[at][byte] = twin
                    at = links[at]
                links[to] = links[new] = twin
            else:
                links[new] = to
        last = new
    table = np.zeros((len(steps), 256), np.int32)
    for state, row in enumerate(steps):
        for byte, to in row.items():
            table[state, byte] = to
    return table


@dataclass
class LanguageModel:
    """Languages in ascending order, the symbol of each byte, and an automaton per language over symbols."""

    languages: list[str]
    symbols: np.ndarray
    automata: list[np.ndarray]


def fit(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS, reference_bytes: int = REFERENCE_BYTES) -> LanguageModel:
    """Learn from labelled ``docs`` (doc_id, text, lang); rows without text or language are left out.

    Draws about ``sample_texts`` texts of each language by a hash of their id and
    keeps their most frequent words, ties in the order of a checksum. Longer words than
    :data:`PART_BYTES`, as whole clauses of languages without spaces are, count in parts.
    Without labelled rows the model knows no language and every text is undetermined.
    """
    docs = docs.where("text is not null and lang is not null")
    sizes = {row[0]: row[1] for row in docs.groupBy("lang").count().collect()}  # one row per language
    if not sizes:
        return LanguageModel([], np.zeros(256, np.uint8), [])
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, max(1, round(1e6 * sample_texts / n)))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, limit=BLOCK_BYTES):
            found = split_words(block.column("text"))
            langs = block.column("lang").dictionary_encode()
            lang = np.repeat(langs.indices.to_numpy(), np.diff(found.bounds)).astype(np.int64)
            pairs, n = np.unique(lang * len(found.words) + found.codes, return_counts=True)
            of, word = np.divmod(pairs, max(len(found.words), 1))
            whole, starts, lengths = word_parts(words := found.words.take(pa.array(word)))
            parts = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(np.append(starts, (starts + lengths)[-1:]).astype(np.int32)),
                                                                     words.buffers()[2]])
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(of[whole])), parts, pa.array(n[whole])],
                                             ["lang", "word", "n"])

    words = (docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")])
             .select("lang", "text").mapInArrow(count, "lang string, word binary, n long").toArrow())  # words of the sample only
    counts: dict[str, Counter] = {lang: Counter() for lang in sorted(sizes)}
    for lang, word, n in zip(*(words.column(i).to_pylist() for i in range(3)), strict=True):
        counts[lang][word] += n
    references = []
    for seen in counts.values():
        text = b" "
        for word, _ in sorted(seen.items(), key=lambda x: (-x[1], crc32(x[0]))):
            if len(text) + len(word) >= reference_bytes:
                break
            text += word + b" "
        references.append(text)
    tables = [suffix_automaton(text) for text in references]
    used = sorted(set(b"".join(references)))
    symbols = np.zeros(256, np.uint8)
    symbols[used] = np.arange(1, len(used) + 1)
    return LanguageModel(list(counts), symbols, [np.insert(t[:, used], 0, 0, axis=1) for t in tables])


def word_parts(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of :data:`PART_BYTES` bytes at most that words are cut into: word, first byte and length of each."""
    at = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    parts = np.maximum(-(-np.diff(at) // PART_BYTES), 1)
    word = np.repeat(np.arange(len(words)), parts)
    starts = at[word] + PART_BYTES * ranges(np.zeros(len(words), np.int64), parts)
    return word, starts, np.minimum(at[word + 1] - starts, PART_BYTES)


def phrases(words: pa.Array, model: LanguageModel) -> np.ndarray:
    """Phrases that each word, with the space before it, needs in each language."""
    data = words.buffers()[2]
    symbols = model.symbols[np.frombuffer(data, np.uint8)] if data else np.zeros(0, np.uint8)
    word, starts, lengths = word_parts(words)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths, word = starts[order], lengths[order], word[order]
    active = np.searchsorted(-lengths, -np.arange(1, PART_BYTES + 1), side="right")
    found = np.ones((len(words), len(model.languages)))
    for language, table in enumerate(model.automata):
        flat, width, space = table.reshape(-1), table.shape[1], model.symbols[32]
        state = np.full(len(starts), table[1, space], np.int64)
        breaks = np.zeros(len(starts), np.int64)
        for step, n in enumerate(active):
            if not n:
                break
            symbol = symbols[starts[:n] + step]
            to = flat[state[:n] * width + symbol]
            none = np.flatnonzero(to == 0)
            to[none] = np.maximum(flat[width + symbol[none]], 1)
            breaks[none] += 1
            state[:n] = to
        found[:, language] = np.bincount(word, breaks + 1, len(words))
    return found


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of each text of ``docs``, from its text alone.

    Adds nothing to and drops nothing from the rows: returns doc_id, lang_pred,
    score (the language's share of the probability that the phrase counts give) and
    phrase_bytes (mean bytes per phrase; near 1 if no known language fits). A text
    that is null or has no letter is ``und`` with score 0. Ties go to the language
    that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = LanguageModel(**shared.value)
        bits = np.array([math.log(len(t)) for t in m.automata])
        for block in blocks(batches, limit=BLOCK_BYTES):
            found = split_words(block.column("text"))
            texts, n = np.repeat(np.arange(len(block)), np.diff(found.bounds)), len(block)
            letters = np.array([any(map(str.isalpha, w)) for w in found.words.cast(pa.string()).to_pylist()], bool)
            lettered = np.bincount(texts, letters[found.codes] if len(texts) else None, n) > 0
            sizes = np.array(pa.compute.binary_length(found.words)) + 1
            length = np.bincount(texts, sizes[found.codes], n) if len(texts) else np.zeros(n)
            best, score, run = np.zeros(n, np.int64), np.zeros(n), np.zeros(n)
            if m.languages and len(texts):
                needed = phrases(found.words, m)
                cost = np.stack([np.bincount(texts, x[found.codes], n) for x in needed.T], 1)
                best = np.argmin(cost, 1)
                least = cost.min(1)
                score = 1 / np.exp(np.maximum((least[:, None] - cost) * bits, -700)).sum(1)
                run = length / np.maximum(least, 1)
            known = lettered & bool(m.languages)
            names = np.array([*m.languages, UNDETERMINED], object)[np.where(known, best, len(m.languages))]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(known, np.clip(score, 0, 1), 0.0)),
                 pa.array(np.where(known, run, 0.0))], ["doc_id", "lang_pred", "score", "phrase_bytes"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, phrase_bytes double")
