"""Repair the turns of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by user and
assistant turns in alternation, beginning with a user's. Turns are kept (K, free),
given the role that fits (R, 3), deleted (D, 4) or inserted without text (I, 3).
Blank turns and repeats of an earlier turn must go. A turn that stays although it
breaks off costs 3 more.

The cheapest edits are the shortest path through states (turns passed, last role).
A path's weight is one integer: its high digits are the cost, its low digits the
letters of its edits, one digit each, left-aligned in a fixed width with zeros at
the end. The least integer is so the least cost and, among equals, the letters that
come first in the alphabet, and ordinary minima decide everything.

Long conversations are solved in blocks of turns, from the last to the first, so that
the integers stay short. Only the states' costs pass from block to block: edits up to a
block's last turn can't be the beginning of other such edits, so that letters after it
never decide between them.

A null role or text counts as one space. Turns with the same number follow role and text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.places import places
from tillroll.sources.checkpoints import staged

KEEP, ROLE, DELETE, INSERT, BROKEN_OFF = 0, 3, 4, 3, 3  # costs
LETTERS = "\0DIKR"  # a letter's digit is its place; zero ends the edits
BITS = 3  # of a digit
BLOCK = 256  # turns solved together
BLANKS = " \t\n\x0b\x0c\r"
START, SYSTEM, USER, ASSISTANT = range(4)  # what the last turn was
FITTING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {(START, "s"): SYSTEM} | {(state, "_sua"[role]): role for state, role in FITTING.items()}
ROLES = {USER: "user", ASSISTANT: "assistant"}
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)  # a turn's first fault
NEVER = 1 << 60  # cost of what must not happen

Turn = tuple[str, int]  # initial of its role, fault


def solve_block(turns: list[Turn], after: list[int]) -> tuple[list[int], list[str]]:
    """From each state before a block of turns, the least cost and its edits; ``after`` has each state's cost behind it.

    An empty block stands for the end of the conversation, where turns can still be inserted.
    """
    width = BITS * (3 * len(turns) + 2)
    letters = (1 << width) - 1

    def edit(letter: str, cost: int, rest: int) -> int:
        return (rest & ~letters) + (cost << width) + (LETTERS.index(letter) << width - BITS) + ((rest & letters) >> BITS)

    def insertions(best: list[int]) -> list[int]:
        best = list(best)
        for state in (USER, START, SYSTEM, ASSISTANT):
            best[state] = min(best[state], edit("I", INSERT, best[FITTING[state]]))
        return best

    best = [cost << width for cost in after]
    if not turns:
        best = insertions(best)
    for initial, fault in reversed(turns):
        options = [[edit("D", DELETE, best[state])] for state in FITTING]
        if fault in (SOUND, TRUNCATED):
            more = BROKEN_OFF if fault == TRUNCATED else 0
            for state, found in enumerate(options):
                found.append(edit("R", ROLE + more, best[FITTING[state]]))
                if (state, initial) in KEPT:
                    found.append(edit("K", KEEP + more, best[KEPT[state, initial]]))
        best = insertions([min(found) for found in options])
    digits = [[b >> at & 7 for at in range(width - BITS, -1, -BITS)] for b in best]
    return [b >> width for b in best], ["".join(LETTERS[d] for d in found if d) for found in digits]


def walk(state: int, initials: Iterator[str], edits: str) -> int:
    """The state after some edits of turns with these initials."""
    for letter in edits:
        initial = next(initials) if letter != "I" else ""
        state = KEPT[state, initial] if letter == "K" else state if letter == "D" else FITTING[state]
    return state


def cheapest_edits(turns: list[Turn], block: int = BLOCK) -> tuple[int, str]:
    """The least cost of a sound conversation, and the letters of its edits."""
    costs, ends = solve_block([], [0, NEVER, NEVER, 0])
    blocks = [turns[i : i + block] for i in range(0, len(turns), block)]
    edits = []
    for part in reversed(blocks):
        costs, found = solve_block(part, costs)
        edits.append(found)
    state, audit = START, []
    for part, found in zip(blocks, reversed(edits), strict=True):
        audit.append(found[state])
        state = walk(state, iter([t[0] for t in part]), found[state])
    return costs[START], "".join([*audit, ends[state]])


def order_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with each turn's ``place`` in its conversation; turns without a number come first."""
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    return staged(places(rows, "conv_id", ["turn", "role", "text"]).drop("size"), "turns")


def _fault(first: Column) -> Column:
    trimmed = F.rtrim(F.col("text"), F.lit(BLANKS))
    return (
        F.when(trimmed == "", BLANK).when(F.col("place") > first, DUPLICATE)
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    )


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    """Conversations with their rows, which arrive together and in order."""
    rows = (row for batch in batches for few in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)) for row in few.to_pylist())
    return groupby(rows, key=lambda r: r["conv_id"])


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def find_repairs(ordered: DataFrame) -> DataFrame:
    """One row for each conversation of ``ordered`` (see :func:`order_turns`): its faults and cheapest edits.

    ``gaps`` counts turn numbers missing between the first and the last, ``blank``,
    ``duplicate`` and ``truncated`` turns by their first fault, ``illegal`` neighbours
    whose roles may not follow each other. ``audit`` has the edits' letters. Texts stay
    behind: a task holds two small values for each turn of one conversation.
    """
    turn = ordered.withColumn("key", F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    repeated = (
        turn.groupBy(F.col("conv_id").alias("_conv"), F.col("key").alias("_key"))
        .agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1")
    )
    judged = turn.join(repeated, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("key") == F.col("_key")), "left").select(
        "conv_id", "place", "turn", F.left("role", F.lit(1)).alias("initial"), _fault(F.col("first")).alias("fault"))
    schema = "conv_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", audit string"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        for conv_id, rows in _by_conversation(batches):
            turns: list[Turn] = []
            faults, illegal, numbers, first, last = [0] * 4, 0, 0, None, None
            for r in rows:
                illegal += bool(turns) and turns[-1][0] + r["initial"] not in ("su", "ua", "au")
                turns.append((r["initial"], r["fault"]))
                faults[r["fault"]] += 1
                if r["turn"] is not None:
                    numbers += r["turn"] != last
                    first, last = r["turn"] if first is None else first, r["turn"]
            cost, audit = cheapest_edits(turns)
            gaps = last - first + 1 - numbers if numbers else 0
            done.append({"conv_id": conv_id, "audit": audit} | dict(zip(COUNTS, [gaps, *faults[1:], illegal, cost], strict=True)))
            if len(done) == 1000:
                yield pa.RecordBatch.from_pylist(done, found)
                done = []
        yield pa.RecordBatch.from_pylist(done, found)

    found = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string())])
    return judged.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(scan, schema)


def apply_repairs(ordered: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired turns, ``conv_id, turn, role, text``, numbered from 0; a conversation's lie together, in order.

    A conversation's edits reach its task ahead of its turns, which then pass through one by one.
    """
    edits = repairs.select("conv_id", F.lit(-1).cast("long").alias("place"), F.col("audit").alias("text"))
    rows = ordered.select("conv_id", "place", "role", "text").unionByName(edits, allowMissingColumns=True)

    def repaired(rows: Iterator[dict]) -> Iterator[dict]:
        state, number = START, 0
        for letter in next(rows)["text"]:
            turn = next(rows) if letter != "I" else {"role": "", "text": ""}
            if letter == "D":
                continue
            state = KEPT[state, turn["role"][0]] if letter == "K" else FITTING[state]
            yield {"turn": number, "role": turn["role"] if letter == "K" else ROLES[state], "text": turn["text"]}
            number += 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = ({"conv_id": conv_id} | t for conv_id, rows in _by_conversation(batches) for t in repaired(rows))
        while few := list(islice(turns, 256)):
            yield pa.RecordBatch.from_pylist(few, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return dealt.mapInArrow(scan, "conv_id long, turn long, role string, text string")


def hash_conversations(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of the ``role:text`` lines of each conversation in the result of :func:`apply_repairs`."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in _by_conversation(batches):
            total = sha256()
            for i, r in enumerate(rows):
                total.update(("\n" if i else "").encode() + f"{r['role']}:{r['text']}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([total.hexdigest()])], ["conv_id", "sha256"])

    return repaired.mapInArrow(scan, "conv_id long, sha256 string")
