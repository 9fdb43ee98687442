"""Repair of conversations whose turns are missing, repeated, blank or out of turn.

A repaired conversation is empty, or an optional system message followed by pairs of
a user's and an assistant's message. Of all ways to edit a conversation into this
form the cheapest is taken:

====== ======================================================================= ====
Keep   leaves a message as it is                                                  0
Rerole makes it the user's or the assistant's                                     3
Delete removes it; blank and repeated messages must be deleted                    4
Insert adds an empty message of the user or the assistant                         3
====== ======================================================================= ====

Each message that is cut short and not deleted costs 3 more.

The edits are a shortest path over a lattice: its nodes are places between messages,
each with the role written last. An auction finds it (Bertsekas, 1991). Every node
has a price; a path grows from its start along arcs whose cost equals the difference
in price, and where there is none, the price rises and the path shrinks. Of such
tight arcs the first initial in ASCII order is taken, so the path is the least of all
cheapest ones.

Long conversations are solved in short pieces, for each role before and after a
piece. Pieces are then joined pairwise: the cheapest way through both, the least
initials among equals. This needs no order between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.conversations import batches_of, in_order, rows_of, written

REROLE, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
WHITE_SPACE = " \t\n\x0b\f\r"
#: Messages of a piece that one auction solves.
PIECE_ROWS = 8
#: Role written last: none, system, user, assistant.
LAST = "-sua"
#: The role that may follow each of them, besides a system message at the start.
FOLLOWS = {"-": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}

#: For each role written last before a piece, and each after it: cost and edits, or None if there is no way.
Ways = tuple[tuple[tuple[int, str] | None, ...], ...]

STRETCH = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("first", pa.string()), ("last", pa.string()),
                     ("least", pa.int64()), ("most", pa.int64()), ("turns", pa.int64()), ("blank", pa.int64()),
                     ("duplicate", pa.int64()), ("truncated", pa.int64()), ("illegal", pa.int64()),
                     ("costs", pa.list_(pa.int64())), ("edits", pa.list_(pa.string()))])
STRETCH_DDL = ("conv_id long, part int, first string, last string, least long, most long, turns long, blank long, "
               "duplicate long, truncated long, illegal long, costs array<long>, edits array<string>")
PLAN = pa.schema([*((x, pa.int64()) for x in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                  ("parts", pa.list_(pa.int32())), ("edits", pa.list_(pa.string()))])
PLAN_DDL = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
            "parts array<int>, edits array<string>")
REPAIRED = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("at", pa.int64()), ("turn", pa.int64()),
                      ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])


class Repairs(NamedTuple):
    """``conversations`` has one row per conversation, ``messages`` the repaired messages."""

    conversations: DataFrame
    messages: DataFrame


def leaving(messages: str, place: int, last: str) -> list[tuple[str, int, int]]:
    """Arcs that leave a node, by their initials: initial, cost and the node that each leads to."""
    follows = FOLLOWS[last]
    to = [("I", INSERT, place * 4 + LAST.index(follows))]
    if place < len(messages) // 2:
        role, fault = messages[place * 2:place * 2 + 2]
        below = place * 4 + 4
        to.append(("D", DELETE, below + LAST.index(last)))
        if fault in "-t":
            more = CUT_SHORT * (fault == "t")
            if role == follows or (role, last) == ("s", "-"):
                to.append(("K", more, below + LAST.index(role)))
            to.append(("R", REROLE + more, below + LAST.index(follows)))
    return sorted(to)


@lru_cache(maxsize=1 << 16)
def auctioned(messages: str) -> Ways:
    """Cheapest edits of a piece. ``messages`` has two characters for each message: its role's initial and its fault."""
    places = len(messages) // 2 + 1
    arcs = [leaving(messages, place, last) for place in range(places) for last in LAST]
    # Wherever a path leads, one leads that deletes all messages but a system message and inserts two at most.
    dearest = places * DELETE + 2 * INSERT
    ways = [[None] * 4 for _ in LAST]
    for end in range(4):
        goal, price = len(arcs) - 4 + end, [0] * len(arcs)
        for start in range(4) if end > 1 else {0, end}:
            path, edits = [start], []
            while path[-1] != goal and price[start] <= dearest:
                node = path[-1]
                least = min(cost + price[to] for _, cost, to in arcs[node])
                if price[node] < least:
                    price[node] = least
                    if edits:
                        path.pop()
                        edits.pop()
                else:
                    initial, _, to = next(arc for arc in arcs[node] if arc[1] + price[arc[2]] == least)
                    path.append(to)
                    edits.append(initial)
            if path[-1] == goal:
                ways[start][end] = price[start], "".join(edits)
    return tuple(map(tuple, ways))


def joined(first: Ways, second: Ways) -> Ways:
    """Cheapest edits through two pieces, the least initials among equals."""
    return tuple(tuple(min(((a[0] + b[0], a[1] + b[1]) for a, b in ((start[k], second[k][end]) for k in range(4)) if a and b),
                           default=None) for end in range(4)) for start in first)


def cheapest(messages: str) -> Ways:
    """Cheapest edits of any number of messages."""
    pieces = [auctioned(messages[at:at + 2 * PIECE_ROWS]) for at in range(0, len(messages), 2 * PIECE_ROWS)]
    while len(pieces) > 1:
        pieces = [joined(*pieces[at:at + 2]) if at + 1 < len(pieces) else pieces[at] for at in range(0, len(pieces), 2)]
    return pieces[0]


def mark_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each row its place in the task, and mark a message that repeats the one before it in the same turn."""
    before, at = None, 0
    for batch in batches:
        said = list(zip(*(batch.column(x).to_pylist() for x in ("conv_id", "turn", "role", "said")), strict=True))
        copies = [a == b for a, b in zip(said, [before, *said])]
        faults = ["d" if copy and fault in "-t" else fault for copy, fault in zip(copies, batch.column("fault").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(x) for x in ("conv_id", "turn", "role", "text", "part")), pa.array(faults),
             pa.array(range(at, at + len(said)), pa.int64())], ["conv_id", "turn", "role", "text", "part", "fault", "at"])
        before, at = said[-1] if said else before, at + len(said)


def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each stretch of a conversation within a task: counts, and its cheapest edits for all roles around it."""
    def stretches() -> Iterator[dict]:
        for conv_id, rows in groupby(rows_of(batches), itemgetter("conv_id")):
            messages, turns, least, most = [], 0, None, None
            for row in rows:
                messages.append(row["initial"] + row["fault"])
                if (turn := row["turn"]) is not None and turn != most:
                    turns, least, most = turns + 1, turn if least is None else least, turn
            initials, faults = [x[0] for x in messages], [x[1] for x in messages]
            ways = [way or (None, None) for start in cheapest("".join(messages)) for way in start]
            yield {"conv_id": conv_id, "part": row["part"], "first": initials[0], "last": initials[-1], "least": least,
                   "most": most, "turns": turns, "blank": faults.count("b"), "duplicate": faults.count("d"),
                   "truncated": faults.count("t"), "illegal": out_of_turn(initials),
                   "costs": [x[0] for x in ways], "edits": [x[1] for x in ways]}
    yield from batches_of(stretches(), STRETCH)


def out_of_turn(initials: list[str]) -> int:
    """Neighbours that are not system and user, user and assistant, or assistant and user."""
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join a conversation's stretches, of which each task had one at most.

    The edits of each stretch begin with the role written last before it.
    """
    def plans() -> Iterator[dict]:
        for conv_id, rows in groupby(rows_of(batches), itemgetter("conv_id")):
            rows = list(rows)
            best = {0: (0, "", [])}
            for row in rows:
                found = {}
                for start, (cost, initials, edits) in best.items():
                    for end in range(4):
                        more, own = row["costs"][start * 4 + end], row["edits"][start * 4 + end]
                        if more is not None:
                            way = cost + more, initials + own, [*edits, LAST[start] + own]
                            found[end] = min(found.get(end, way), way)
                best = found
            cost, _, edits = min(best[end] for end in (0, 3) if end in best)
            turns = [row for row in rows if row["turns"]]
            yield {"conv_id": conv_id, "cost": cost, "parts": [row["part"] for row in rows], "edits": edits,
                   "gaps": turns[-1]["most"] - turns[0]["least"] + 1 - sum(row["turns"] for row in turns) if turns else 0,
                   "illegal": sum(row["illegal"] for row in rows) + sum(out_of_turn([a["last"], b["first"]]) for a, b in zip(rows, rows[1:])),
                   **{x: sum(row[x] for row in rows) for x in ("blank", "duplicate", "truncated")}}
    yield from batches_of(plans(), PLAN)


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired messages of each stretch. Its first row holds the edits as text, the others are messages in order."""
    def messages() -> Iterator[dict]:
        for (conv_id, part), rows in groupby(rows_of(batches), itemgetter("conv_id", "part")):
            last, *edits = next(rows)["text"]
            for at, edit in enumerate(edits):
                row = {"turn": None, "text": ""} if edit == "I" else next(rows)
                if edit != "D":
                    role = row["role"] if edit == "K" else NAMES[FOLLOWS[last]]
                    last = role[0]
                    yield {"conv_id": conv_id, "part": part, "at": at, "turn": row["turn"], "edit": edit, "role": role,
                           "text": row["text"]}
    yield from batches_of(messages(), REPAIRED)


def repair(messages: DataFrame) -> Repairs:
    """Repair conversations, given as rows of conv_id, turn, role and text.

    Rows are read by turn, nulls first, then by role and text; rows without conv_id
    are one conversation. A null role or text is empty; other columns are ignored.
    A message has one fault at most, the first of these: ``blank`` (nothing but white
    space), ``duplicate`` (role and text were said before), ``truncated`` (its last
    visible character isn't ``.``, ``!`` or ``?``).

    ``conversations`` has conv_id; gaps (turn numbers missing between the first and
    the last); how many messages have each fault; ``illegal`` (neighbours whose roles
    don't follow each other); ``cost``; and ``audit``, the initials of the edits in
    order. ``messages`` has conv_id, part and at (its place), turn (null if
    inserted), edit, role and text. Conversations without rows have neither.
    """
    visible = F.rtrim("text", F.lit(WHITE_SPACE))
    place = F.coalesce("turn", F.lit(-2**63))
    rows = messages.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumns({
        "said": F.md5("text"),
        "fault": F.when(visible == "", "b").when(F.right(visible, F.lit(1)).isin(".", "!", "?"), "-").otherwise("t")})
    repeated = (rows.where("fault <> 'b'").groupBy("conv_id", "role", "said").agg(F.min(place).alias("since"), F.max(place).alias("until"))
                .where("until > since").select(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("said").alias("s"), "since"))
    rows = rows.join(repeated, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("said") == F.col("s"))
                     & (F.col("fault") != "b"), "left")
    rows = rows.select("conv_id", "turn", "role", "text", "said", F.when(place > F.col("since"), "d").otherwise(F.col("fault")).alias("fault"))
    rows = written(in_order(rows, "role", "text").mapInArrow(
        mark_copies, "conv_id long, turn long, role string, text string, part int, fault string, at long"))

    initial = F.when(F.col("role") == "", "?").otherwise(F.left("role", F.lit(1)))
    stretches = rows.select("conv_id", "part", "turn", initial.alias("initial"), "fault").mapInArrow(summarise, STRETCH_DDL)
    plans = written(stretches.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(choose, PLAN_DDL))
    edits = plans.select("conv_id", F.explode(F.arrays_zip("parts", "edits")).alias("x")).select(
        "conv_id", F.col("x.parts").alias("part"), F.lit(-1).cast("long").alias("at"), F.lit(None).cast("long").alias("turn"),
        F.lit(None).cast("string").alias("role"), F.col("x.edits").alias("text"))
    repaired = (edits.union(rows.select(edits.columns)).repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "at")
                .mapInArrow(apply_edits, "conv_id long, part int, at long, turn long, edit string, role string, text string"))
    audit = F.array_join(F.transform("edits", lambda x: F.substr(x, F.lit(2))), "")
    return Repairs(plans.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", audit.alias("audit")), repaired)
