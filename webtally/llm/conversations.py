"""Conversations repaired with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation, the assistant's last.  Edits are a lattice: a place is
the number of turns passed and the role that came out last, and from each place a turn
can be kept, given the other role or deleted, or an empty turn inserted, at a cost.

Two searches by Dijkstra's method run at once, from the start and from the end.  When
they have met and neither can add another crossing of equal cost, all cheapest repairs
are known, and the one whose edits come first in the alphabet is taken.

The search sees a whole conversation, but only about a hundred bytes of each turn:
checksums stand for the texts, which join their edits afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webtally.llm.common import written

START, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
# The roles that may follow each one; the last of them can be given or inserted.
FOLLOWING = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
GOALS = (START, ASSISTANT)

# Costs of the edits D, I and R; K is free.  A truncated turn that stays costs extra.
DELETE, INSERT, RENAME, STAYS_TRUNCATED = 2, 5, 1, 5

WHITE_SPACE = " \t\n\v\f\r"
FAR = 1 << 60


@lru_cache(maxsize=None)
def _edits(initial: str, fault: str | None, last: int) -> list[tuple[str, int, int, int]]:
    """What can happen in front of a turn: edit, cost, turns passed, next role out."""
    found = [("D", DELETE, 1, last), ("I", INSERT, 0, FOLLOWING[last][-1])]
    if fault in (None, "truncated"):
        extra = STAYS_TRUNCATED if fault else 0
        if INITIALS.get(initial) in FOLLOWING[last]:
            found.append(("K", extra, 1, INITIALS[initial]))
        found.append(("R", RENAME + extra, 1, FOLLOWING[last][-1]))
    return found


@lru_cache(maxsize=None)
def _arrivals(initial: str, fault: str | None, passed: int, role: int) -> list[tuple[int, int]]:
    """Cost and earlier role of every edit that leads to ``role``."""
    return [(cost, last) for last in range(4) for _, cost, n, after in _edits(initial, fault, last)
            if n == passed and after == role]


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and letters of the best repair for turns given as (role's initial, fault).

    The place after i turns with role r last is number 4 i + r.
    """
    end = 4 * len(turns)

    def exits(place: int) -> list[tuple[str, int, int]]:
        if place >= end:
            return [("I", INSERT, end + FOLLOWING[place - end][-1])]
        at, last = divmod(place, 4)
        return [(letter, cost, 4 * (at + n) + role) for letter, cost, n, role in _edits(*turns[at], last)]

    def entries(place: int) -> list[tuple[int, int]]:
        at, role = divmod(place, 4)
        found = [(cost, 4 * at + last) for cost, last in _arrivals("", None, 0, role)]
        if at:
            found += [(cost, 4 * (at - 1) + last) for cost, last in _arrivals(*turns[at - 1], 1, role)]
        return found

    ahead, back = [FAR] * (end + 4), [FAR] * (end + 4)
    forward, reverse = [(0, START)], [(0, -end - role) for role in GOALS]
    ahead[START] = 0
    for role in GOALS:
        back[end + role] = 0
    heapify(reverse)
    settled, best = [], FAR
    while forward and reverse and forward[0][0] + reverse[0][0] <= best:
        if forward[0][0] <= reverse[0][0]:
            cost, place = heappop(forward)
            if cost == ahead[place]:
                settled.append(place)
                for _, extra, after in exits(place):
                    if cost + extra < ahead[after]:
                        ahead[after] = cost + extra
                        heappush(forward, (cost + extra, after))
        else:
            cost, place = heappop(reverse)
            place = -place
            if cost == back[place]:
                for extra, before in entries(place):
                    if cost + extra < back[before]:
                        back[before] = cost + extra
                        heappush(reverse, (cost + extra, -before))
        best = min(best, ahead[place] + back[place])

    # What is left to pay from each place on a cheapest way: known behind the crossings
    # from the reverse search, and before them from the forward one.
    known = reverse[0][0] if reverse else FAR
    left = [cost if cost <= known else FAR for cost in back]
    for place in reversed(settled):
        if any(ahead[place] + cost + left[after] == best for _, cost, after in exits(place)):
            left[place] = best - ahead[place]
    place, rest, letters = START, best, []
    while place < end or rest:
        letter, cost, place = next(e for e in exits(place) if e[1] + left[e[2]] == rest)
        letters.append(letter)
        rest -= cost
    return best, "".join(letters)


def _repaired(turns: list[dict]) -> dict:
    """Counts, cost and audit of one conversation, and the turns that it comes out with."""
    turns.sort(key=lambda t: (t["turn"] is not None, t["turn"], t["copy"]))
    seen, faults = set(), []
    for t in turns:
        repeated = t["content"] in seen
        seen.add(t["content"])
        faults.append("blank" if t["blank"] else "duplicate" if repeated else "truncated" if t["truncated"] else None)
    initials = [t["initial"] for t in turns]
    cost, audit = cheapest_edits(list(zip(initials, faults)))
    numbers = {t["turn"] for t in turns} - {None}
    kept, last, rows = [], START, iter(turns)
    for letter in audit:
        t = next(rows) if letter != "I" else {"turn": None, "copy": 0, "initial": ""}
        if letter != "D":
            last = INITIALS[t["initial"]] if letter == "K" else FOLLOWING[last][-1]
            kept.append({"edit": letter, "turn": t["turn"], "copy": t["copy"], "role": None if letter == "K" else NAMES[last]})
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "kept": kept}


REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "kept array<struct<edit string, turn long, copy int, role string>>")


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair ``conversations`` (conv_id, turn, role, text; other columns are left out).

    Returns two tables.  The first has one row per conversation: missing turn numbers
    (``gaps``), turns by their first fault (``blank``, ``duplicate``, ``truncated``),
    neighbours whose roles do not fit (``illegal``), the ``cost`` and the ``audit``, one
    letter an edit.  The second has the repaired turns: conv_id, ``seq`` from 0,
    ``edit``, ``role`` and ``text``.

    Turns go by number, null first; equal numbers by role, then text.  A null text is
    blank and a null role is no role.  Repeated rows are duplicates, and a null conv_id
    is a conversation of its own.  An empty table gives two empty ones.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    ordered = written(conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
                      .withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("role", "text"))),
                      "conversations")
    visible = F.btrim("text", F.lit(WHITE_SPACE))
    sketch = F.struct(
        "turn", "copy", F.left("role", F.lit(1)).alias("initial"), (visible == "").alias("blank"),
        (~F.right(visible, F.lit(1)).isin(*".!?")).alias("truncated"),
        F.md5(F.concat_ws(":", F.length("role"), "role", "text")).alias("content"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.Table.from_pylist([_repaired(turns.as_py()) for turns in batch.column(1)], schema).to_batches()
            for part in found:
                yield pa.RecordBatch.from_arrays([batch.column(0), *part.columns], [batch.schema.names[0], *schema.names])

    kept = pa.struct([("edit", pa.string()), ("turn", pa.int64()), ("copy", pa.int32()), ("role", pa.string())])
    schema = pa.schema([*((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                        ("audit", pa.string()), ("kept", pa.list_(kept))])
    fields = T.StructType([ordered.schema["conv_id"], *T._parse_datatype_string(REPORT).fields])
    reports = written(ordered.groupBy("conv_id").agg(F.collect_list(sketch).alias("turns")).mapInArrow(work, fields), "repairs")
    kept = reports.select("conv_id", F.posexplode("kept").alias("seq", "kept")).select("conv_id", "seq", "kept.*").alias("k")
    same = [F.col(f"k.{c}").eqNullSafe(F.col(f"o.{c}")) for c in ("conv_id", "turn", "copy")]
    turns = kept.join(ordered.alias("o"), same, "left").select(
        "k.conv_id", "seq", "edit", F.coalesce("k.role", "o.role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return reports.drop("kept"), turns
