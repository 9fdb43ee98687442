"""Chat records of different layouts as training text with a loss mask.

Chat data comes as prompts with completions, instructions with outputs, lists of
messages and more. The set of nested field paths tells a record's layout: its hash
selects a mapping that says where roles and texts are. Layouts are data; a new one
is a new entry of ``LAYOUTS``.

The text of a conversation is ``<|im_start|>role<|im_sep|>text<|im_end|>`` for each
turn. Strings that act as controls, here or in other common templates, get a
backslash after their first character where they occur in roles and texts, and
strings that already look so get one more. So no text can forge a turn, and removing
one backslash gives every text back.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.conversations import batches_of, in_stretches, rows_of, stretch

#: Control strings: ``<|``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``, with any backslashes after the first character.
CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\])")
START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)
#: Characters of formatted text after which a conversation goes on in another row. Spark hands
#: thousands of rows at once to Python, so rows of a long conversation must be small.
ROW_CHARS = 1 << 13
#: Names of roles in lists of ``from`` and ``value``.
SPEAKERS = {"human": "user", "gpt": "assistant"}


class Layout(NamedTuple):
    """Where a record keeps its turns.

    ``turns`` has pairs of a role and the fields that hold its text, joined by blank
    lines; a role that is a field itself is written ``@field``. If ``each`` names a
    list, the pairs apply to each of its elements, else to the record.
    """

    turns: tuple[tuple[str, tuple[str, ...]], ...]
    each: str = ""
    roles: dict[str, str] = {}


LAYOUTS = (
    Layout((("@role", ("content",)),), "messages"),
    Layout((("@from", ("value",)),), "conversations", SPEAKERS),
    Layout((("@role", ("content",)),)),
    Layout((("@role", ("text",)),)),
    Layout((("@from", ("value",)),), roles=SPEAKERS),
    Layout((("user", ("prompt",)),)),
    Layout((("assistant", ("completion",)),)),
    Layout((("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout((("user", ("prompt",)), ("assistant", ("response",)))),
    Layout((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Layout((("user", ("question",)), ("assistant", ("answer",)))),
    Layout((("user", ("instruction",)), ("assistant", ("output",)))),
    Layout((("user", ("instruction", "input")), ("assistant", ("output",)))),
)


def fingerprint(paths: set[str]) -> bytes:
    return blake2b("\n".join(sorted(paths)).encode(), digest_size=8).digest()


def layout_paths(layout: Layout) -> set[str]:
    """Nested field paths of a layout: ``list[].field`` for fields of a list's elements."""
    fields = {x for role, texts in layout.turns for x in (*texts, *([role[1:]] if role[0] == "@" else []))}
    return {f"{layout.each}[].{x}" for x in fields} if layout.each else fields


BY_FINGERPRINT = {fingerprint(layout_paths(layout)): layout for layout in LAYOUTS}
KNOWN_PATHS = set().union(*map(layout_paths, LAYOUTS))


def field_paths(value: object, above: str = "") -> set[str]:
    """Paths of all fields within a value that hold no others; elements of lists share a path."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(x, f"{above}.{name}" if above else name) for name, x in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(x, above + "[]") for x in value))
    return {above}


def turns_of(record: dict) -> list[tuple[str, str]] | None:
    """Roles and texts of a record, or None if its layout is unknown. Fields that no layout names don't matter."""
    layout = BY_FINGERPRINT.get(fingerprint(field_paths(record) & KNOWN_PATHS))
    if layout is None:
        return None
    found = []
    for part in record[layout.each] if layout.each else [record]:
        for role, texts in layout.turns:
            role = part.get(role[1:]) or "" if role[0] == "@" else role
            found.append((layout.roles.get(role, role), "\n\n".join(str(x) for x in map(part.get, texts) if x not in (None, ""))))
    return found


def read_turns(records: DataFrame) -> DataFrame:
    """Turns of chat records, given as conv_id, turn and ``record``, a JSON object in text.

    A record holds one or more turns; a conversation may be one record or many.
    Returns conv_id, turn, ``within`` (the place within the record), role, text and
    ``unknown``: the field paths of a record whose layout no mapping covers (empty if
    it is no JSON object). Such a record is one row without role and text. Null roles
    and texts are empty.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("within", pa.int32()), ("role", pa.string()),
                        ("text", pa.string()), ("unknown", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turns() -> Iterator[dict]:
            for row in rows_of(batches):
                try:
                    record = json.loads(row["record"] or "null")
                except ValueError:
                    record = None
                place = {"conv_id": row["conv_id"], "turn": row["turn"]}
                found = turns_of(record) if isinstance(record, dict) else None
                if found is None:
                    yield {**place, "within": 0, "unknown": " ".join(sorted(field_paths(record))) if isinstance(record, dict) else ""}
                for within, (role, text) in enumerate(found or ()):
                    yield {**place, "within": within, "role": role, "text": text}
        yield from batches_of(turns(), schema)

    return in_stretches(records.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "record")).mapInArrow(
        read, "conv_id long, turn long, within int, role string, text string, unknown string")


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return CONTROL.sub(lambda x: x[1] + x[2][1:] + x[3], text)


def format_turns(turns: DataFrame, dealt: bool = False) -> DataFrame:
    """Conversations as training text, from conv_id, turn, within, role and text.

    Turns are read by turn (nulls first), place within their record, role and text.
    ``dealt`` says that they come straight from :func:`read_turns` and lie together already.
    Returns conv_id, part and at (the order of a conversation's rows; most have one),
    ``formatted``, and ``loss``: the start and end of each of the assistant's texts,
    in characters of ``formatted``.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("at", pa.int64()), ("formatted", pa.string()),
                        ("loss", pa.list_(pa.int64()))])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for (conv_id, part), turns in groupby(rows_of(batches), itemgetter("conv_id", "part")):
                written, length, loss, at = [], 0, [], 0
                for turn in turns:
                    if length >= ROW_CHARS:
                        yield {"conv_id": conv_id, "part": part, "at": at, "formatted": "".join(written), "loss": loss}
                        written, length, loss, at = [], 0, [], at + 1
                    head, text = START + escape(turn["role"] or "") + SEPARATOR, escape(turn["text"] or "")
                    if turn["role"] == "assistant":
                        loss += length + len(head), length + len(head) + len(text)
                    written += head, text, END
                    length += len(head) + len(text) + len(END)
                yield {"conv_id": conv_id, "part": part, "at": at, "formatted": "".join(written), "loss": loss}
        yield from batches_of(rows(), schema)

    rows = turns.select("conv_id", "turn", "within", "role", "text")
    rows = rows.withColumn("part", stretch()) if dealt else in_stretches(rows)
    return rows.sortWithinPartitions("conv_id", "turn", "within", "role", "text").mapInArrow(
        render, "conv_id long, part long, at long, formatted string, loss array<long>")


def read_formatted(spark: SparkSession, path: str) -> DataFrame:
    """Turns and loss text from files of :func:`format_turns`.

    Returns conv_id, part, at, ``turns`` (role and text of each turn, given back from
    the text alone), ``loss_text`` (all text under the loss mask) and ``n_chars``.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("at", pa.int64()),
                        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                        ("loss_text", pa.string()), ("n_chars", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for row in rows_of(batches):
                text, loss = row["formatted"], row["loss"]
                yield {"conv_id": row["conv_id"], "part": row["part"], "at": row["at"], "n_chars": len(text),
                       "turns": [{"role": unescape(role), "text": unescape(said)} for role, said in TURN.findall(text)],
                       "loss_text": "".join(unescape(text[a:b]) for a, b in zip(loss[::2], loss[1::2], strict=True))}
        yield from batches_of(rows(), schema)

    return spark.read.parquet(path).mapInArrow(
        read, "conv_id long, part long, at long, turns array<struct<role: string, text: string>>, loss_text string, n_chars long")
