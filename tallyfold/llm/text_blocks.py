"""Vectorised word and piece splitting of whole text columns inside Arrow tasks.

Corpus operators read documents in Arrow batches. Instead of looping over words
in Python, a block of texts is cut at byte level, its distinct strings are
dictionary-encoded, and each distinct string is handled once. A block holds at
most ``BLOCK_BYTES`` of text (one text at least), so a task's memory does not
depend on partition or batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 16 << 20

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32
#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


@dataclass
class WordBlock:
    """Words of a block: ``words[codes]`` lists them; document i owns codes[bounds[i]:bounds[i + 1]]."""

    words: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into row ranges of at most ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(text))[1][1:]
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each text's bounds in them; a null text is empty."""
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_string()).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def _encode(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Distinct byte strings between consecutive bounds, and the code of each."""
    if len(bounds) < 2:
        return pa.array([], pa.binary()), np.zeros(0, np.int64)
    column = pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                   [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])
    coded = column.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy()


def split_words(column: pa.Array) -> WordBlock:
    """ASCII-lower-cased words between white space (space and \\x09 to \\x0D) of each text."""
    data, bounds = text_bytes(column)
    data = LOWER_ASCII[data]
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    opens = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[opens] = inside[opens]
    starts = np.flatnonzero(first)
    # Positions once the white space between words is removed.
    packed = np.cumsum(inside)[starts] - 1 if len(starts) else starts
    words, codes = _encode(data[inside], np.append(packed, np.count_nonzero(inside)))
    return WordBlock(words, codes, np.searchsorted(starts, bounds))


def split_before_spaces(column: pa.Array) -> WordBlock:
    """Cut texts before white space that follows a visible character; pieces join to the whole text.

    Only characters surely visible open a cut: ASCII from ``!`` to ``~``, and two-byte
    characters from U+00C0. Byte-pair tokenizers never merge across such a place.
    """
    data, bounds = text_bytes(column)
    visible = (data > 32) & (data < 127)
    if len(data) > 1:
        visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    cut = np.zeros(len(data), bool)
    cut[1:] = IS_SPACE[data[1:]] & visible[:-1]
    cut[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    starts = np.flatnonzero(cut)
    words, codes = _encode(data, np.append(starts, len(data)))
    return WordBlock(words, codes, np.searchsorted(starts, bounds))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenated index ranges starts[i] .. starts[i] + lengths[i] - 1."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
