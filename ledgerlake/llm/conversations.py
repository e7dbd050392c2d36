"""Repairing damaged conversations with a weighted grammar.

A sound conversation reads: perhaps a system turn, then user and assistant turns in pairs.
Turns that are blank, repeated, cut off or in the wrong role break it. Every edit has a
cost, and the cheapest edits that give a sound conversation are found by parsing spans of
turns bottom-up, as Cocke, Younger and Kasami do.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import WHITE_SPACE

# A keyword's first letter names its edit in an audit.
KEEP, REROLE, DELETE, INSERT = ("K", 0), ("R", 2), ("D", 3), ("I", 2)
CUT_OFF = 1  # more for a turn that stays although it is cut off
FOLLOWS = {"su", "ua", "au"}  # initials of roles that may stand side by side
# A span is named by the initials of its first and last role, an empty one by "".
SPANS = ("ss", "su", "sa", "uu", "ua", "au", "aa")
RULES = {(x, y): x[0] + y[1] for x in SPANS for y in SPANS if x[1] + y[0] in FOLLOWS} | {("", ""): ""}
RULES |= {pair: x for x in SPANS for pair in ((x, ""), ("", x))}
SOUND = ("", "ua", "sa")
COLUMNS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "turns array<struct<role: string, text: string>>")
BATCH = 1000

Cell = dict[str, tuple[int, str]]  # the least (cost, audit) that makes a span of this name


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of a span, given those of its two parts."""
    cell: Cell = {}
    for x, (cost, audit) in left.items():
        for y, (more, rest) in right.items():
            if (name := RULES.get((x, y))) is not None:
                best, total = cell.get(name), cost + more
                if best is None or total < best[0] or total == best[0] and audit + rest < best[1]:
                    cell[name] = (total, audit + rest)
    return cell


@lru_cache(maxsize=None)
def turn_cell(initial: str, fault: str) -> Cell:
    """What one turn can become, with any turns inserted around it."""
    cell: Cell = {"": (DELETE[1], DELETE[0])}
    if fault not in ("blank", "duplicate"):
        more = CUT_OFF if fault == "truncated" else 0
        cell |= {role: (REROLE[1] + more, REROLE[0]) for role in ("uu", "aa")}
        if initial in ("s", "u", "a"):
            cell[2 * initial] = (KEEP[1] + more, KEEP[0])
    inserted: Cell = {role: (INSERT[1], INSERT[0]) for role in ("uu", "aa")}
    while True:
        wider = dict(cell)
        for other in (joined(inserted, cell), joined(cell, inserted)):
            for name, value in other.items():
                wider[name] = min(wider.get(name, value), value)
        if wider == cell:
            return cell
        cell = wider


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """(cost, audit) for turns given as (initial of the role, fault).

    A span's name says all that its neighbours need to know, so however a span is cut in
    two, its parts give the same cell. One cut for each span is enough, and of all spans
    only those of 1, 2, 4, 8 ... turns are needed: the work grows with n log n."""
    row = [turn_cell(*turn) for turn in turns]
    while len(row) > 1:
        row = [joined(*row[i:i + 2]) if i + 1 < len(row) else row[i] for i in range(0, len(row), 2)]
    return min(row[0][name] for name in SOUND if name in row[0]) if row else (0, "")


def fault_of(role: str, text: str, seen: set[tuple[str, str]]) -> str:
    """The first fault of a turn, given the turns before it, which it joins."""
    stripped = text.rstrip(WHITE_SPACE)
    if not stripped:
        return "blank"
    if (role, text) in seen:
        return "duplicate"
    seen.add((role, text))
    return "" if stripped[-1] in ".!?" else "truncated"


def edited(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The (role, text) turns that an audit's edits leave."""
    out, left = [], iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == INSERT[0] else next(left)
        if edit != DELETE[0]:
            changed = "assistant" if out and out[-1][0][:1] == "u" else "user"
            out.append((role if edit == KEEP[0] else changed, text))
    return out


def repair(turns: list[tuple[int | None, str | None, str | None]]) -> tuple:
    """One conversation's report, audit and repaired turns, from its (turn, role, text) in order."""
    seen: set[tuple[str, str]] = set()
    said = [(" " if role is None else role, " " if text is None else text) for _, role, text in turns]
    faults = [fault_of(role, text, seen) for role, text in said]
    initials = [role[:1] for role, _ in said]
    numbers = {number for number, _, _ in turns if number is not None}
    cost, audit = cheapest_edits(list(zip(initials, faults)))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a + b not in FOLLOWS for a, b in zip(initials, initials[1:])), cost, audit,
            [{"role": role, "text": text} for role, text in edited(said, audit)])


def _repair_all(batches):
    """Repairs conversations whose rows stand together, in order, across Arrow batches."""
    kind = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                      ("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
    out, turns, current = [], [], None
    for batch in batches:
        for conv, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if turns and conv != current:
                out.append((current, *repair(turns)))
                turns = []
                if len(out) == BATCH:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), kind)], schema=kind)
                    out = []
            current = conv
            turns.append(tuple(turn))
    if turns:
        out.append((current, *repair(turns)))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), kind)], schema=kind)


def repaired(conversations: DataFrame) -> DataFrame:
    """One row per conversation of a (conv_id, turn, role, text) table: its faults, the
    cheapest edits, and its turns after them.

    Turns are taken by `turn`, nulls first, then by role and text. Each counts for its first
    fault: `blank`; `duplicate`, an equal turn came earlier; `truncated`, it doesn't end in
    `.`, `!` or `?`. `gaps` counts missing turn numbers and `illegal` neighbours whose roles
    may not follow each other. `audit` has one letter per edit, in order: Keep (cost 0), Rerole to
    user or assistant (2), Insert an empty turn (2), Delete (3), the only choice for blank
    and duplicate turns; a truncated turn that stays costs 1 more. Of equally cheap audits
    the first by code point is taken.

    A null role or text counts as one space, rows without a conv_id as one conversation,
    and repeated rows as duplicates. Other columns are ignored; an empty table gives an
    empty result. A conversation becomes one row, so one must fit into a task's memory."""
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_repair_all, COLUMNS)
